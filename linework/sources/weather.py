"""Fixed-width surface weather observations.

Positions count from 1, as in the record layout: characters 5-10 are the
USAF station, 11-15 the WBAN number, 16-23 the date, 24-27 the time, 29-34
latitude, 35-41 longitude, 47-51 elevation, 88-92 air temperature in tenths
of a degree with its sign, 93 the temperature quality code, 94-98 the dew
point, 100-104 the pressure; the variable section starts at 106.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.functions import date_from_parts, digits_of, integer_of

# Length of the fixed part of an observation line.
FIXED_PART = 105
# Absolute value that marks a missing temperature or dew point.
MISSING_TENTHS = 9999
# Value that marks a missing pressure.
MISSING_PRESSURE = 99999


def chars(line: Column, first: int, last: int) -> Column:
    """Characters ``first`` to ``last`` of the line, counting from 1."""
    return F.substring(line, first, last - first + 1)


def observation_time(line: Column) -> Column:
    """The date and hhmm of the line as a timestamp without zone, or null."""
    y = digits_of(chars(line, 16, 19), "int")
    m = digits_of(chars(line, 20, 21), "int")
    d = digits_of(chars(line, 22, 23), "int")
    hh = digits_of(chars(line, 24, 25), "int")
    mm = digits_of(chars(line, 26, 27), "int")
    day = date_from_parts(y, m, d)
    ok = day.isNotNull() & hh.between(0, 23) & mm.between(0, 59)
    return F.when(ok, F.make_timestamp_ntz(y, m, d, hh, mm, F.lit(0)))


def station_of(line: Column) -> Column:
    """Station id of a line: USAF number, a dash, WBAN number."""
    return F.concat(chars(line, 5, 10), F.lit("-"), chars(line, 11, 15))


def tenths_or_null(text: Column) -> Column:
    """Signed integer text in tenths, null when missing (absolute value 9999)."""
    v = integer_of(text, "int")
    return F.when(F.abs(v) != MISSING_TENTHS, v)


def with_observation_fields(weather: DataFrame) -> DataFrame:
    """Keep lines with the whole fixed part and a valid timestamp, and parse them."""
    line = F.col("line")
    ts = observation_time(line)
    return (
        weather.filter((F.length(line) >= FIXED_PART) & ts.isNotNull())
        .withColumn("station", station_of(line))
        .withColumn("obs_time", ts)
        .withColumn("temp_tenths", tenths_or_null(chars(line, 88, 92)))
    )


def parse_observations(weather: DataFrame) -> DataFrame:
    """The typed observation table (lines that are too short or undated drop out)."""
    line = F.col("line")
    pressure = integer_of(chars(line, 100, 104), "int")
    return with_observation_fields(weather).select(
        "station",
        "obs_time",
        (integer_of(chars(line, 29, 34), "int") / 1000).alias("latitude"),
        (integer_of(chars(line, 35, 41), "int") / 1000).alias("longitude"),
        integer_of(chars(line, 47, 51), "int").alias("elevation_m"),
        "temp_tenths",
        chars(line, 93, 93).alias("temp_quality"),
        tenths_or_null(chars(line, 94, 98)).alias("dew_point_tenths"),
        F.when(pressure != MISSING_PRESSURE, pressure).alias("pressure_tenths"),
        F.coalesce(F.expr("substring(line, 106)"), F.lit("")).alias("extra"),
        "source_file",
    )


def unparsable_observations(weather: DataFrame) -> DataFrame:
    """Quarantine: lines too short for the fixed part or without a valid timestamp."""
    line = F.col("line")
    ok = (F.length(line) >= FIXED_PART) & observation_time(line).isNotNull()
    return weather.filter(~F.coalesce(ok, F.lit(False))).select("line", "source_file")


def daily_reading(line: Column) -> tuple[Column, Column]:
    """Date text and temperature of a line for the daily-maximum job.

    The reading is characters 88-93 (sign, four digits, quality digit) as an
    integer divided by 10 toward zero, which is the signed four-digit value
    itself. Lines shorter than 93 characters or with another shape give null.
    """
    reading = chars(line, 88, 93)
    ok = (F.length(line) >= 93) & reading.rlike(r"^[+-][0-9]{5}\z")
    value = F.when(ok, chars(line, 88, 92).try_cast("int"))
    valid = F.when(F.abs(value) != MISSING_TENTHS, value)
    return chars(line, 16, 23), valid
