"""Airline on-time records.

A delivered on-time file is comma-separated, unquoted text with 29 fields per
line and a header line starting with ``Year``. Files are concatenated, so
header lines can occur anywhere. Every field stays text until a job parses
it; ``NA`` marks a missing value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions import text_or_missing

# The 29 on-time fields in file order.
FLIGHT_FIELDS = (
    "year", "month", "day_of_month", "day_of_week", "dep_time", "crs_dep_time",
    "arr_time", "crs_arr_time", "unique_carrier", "flight_num", "tail_num",
    "actual_elapsed_time", "crs_elapsed_time", "air_time", "arr_delay", "dep_delay",
    "origin", "dest", "distance", "taxi_in", "taxi_out", "cancelled",
    "cancellation_code", "diverted", "carrier_delay", "weather_delay", "nas_delay",
    "security_delay", "late_aircraft_delay",
)

# The first field of a header line.
HEADER_YEAR = "Year"


def flight_records(flights: DataFrame) -> DataFrame:
    """Drop header lines wherever they occur; every other row is a record.

    Written as ``year != 'Year' OR year IS NULL`` so the Parquet reader gets the
    predicate as a pushed filter.
    """
    year = F.col("year")
    return flights.filter((year != HEADER_YEAR) | year.isNull())


def flight_line() -> Column:
    """The record as its delivered line: the 29 fields joined by commas."""
    return F.concat_ws(",", *(text_or_missing(c) for c in FLIGHT_FIELDS))


def record_digest() -> Column:
    """16 bytes that stand for all 29 fields of a record; a null field equals only null.

    The digest covers the length of each field, so text can't move from one
    field to the next unnoticed. Grouping by it moves and keeps far less than
    grouping by the fields themselves.
    """
    fields = F.array(*FLIGHT_FIELDS)
    lengths = F.array_join(F.transform(fields, F.length).cast("array<string>"), ",", "-")
    return F.unhex(F.md5(F.concat(lengths, F.lit(":"), F.array_join(fields, "")).cast("binary")))


def flight_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of raw on-time files with their fields as delivered: ``line``, ``fields``, ``source_file``."""
    return spark.read.text(path).select(
        F.col("value").alias("line"),
        F.split("value", ",", -1).alias("fields"),
        F.regexp_extract(F.input_file_name(), r"([^/]*)\z", 1).alias("source_file"),
    )


def read_flights(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load on-time records from a Parquet table or from raw text files.

    Raw lines are cut at every comma, without quoting, and all fields stay text:
    empty ones stay empty and ``NA`` stays ``NA``, so joining them again gives
    the delivered line. Lines with more or fewer than 29 fields are no records;
    ``misshapen_lines`` returns them.
    """
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt != "text":
        raise ValueError(f"unknown flight input format {fmt!r}")
    lines = flight_text_lines(spark, path).filter(F.size("fields") == len(FLIGHT_FIELDS))
    return lines.select(*[F.col("fields")[i].alias(name) for i, name in enumerate(FLIGHT_FIELDS)], "source_file")


def misshapen_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines that don't have exactly 29 fields, as ``line`` and ``source_file``."""
    return flight_text_lines(spark, path).filter(F.size("fields") != len(FLIGHT_FIELDS)).select("line", "source_file")
