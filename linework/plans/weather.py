"""Weather observation jobs over fixed-width lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.functions import integer_of
from linework.sources.tables import read_table
from linework.sources.weather import (
    MISSING_TENTHS,
    chars,
    daily_reading,
    parse_observations,
    with_observation_fields,
)


def _weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_obs")


def daily_maxima(weather: DataFrame) -> DataFrame:
    """Highest valid temperature per date text, over all stations, in tenths."""
    date, temp = daily_reading(F.col("line"))
    rows = weather.select(date.alias("obs_date"), temp.alias("_t")).filter(F.col("_t").isNotNull())
    return rows.groupBy("obs_date").agg(F.max("_t").cast("int").alias("max_temp_tenths"))


def max_daily_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest valid air temperature per day over all stations, in tenths of a degree."""
    return daily_maxima(_weather(spark, data_dir))


def weather_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed observation table; short or undated lines are left for the quarantine."""
    return parse_observations(_weather(spark, data_dir))


def station_inventory(weather: DataFrame) -> DataFrame:
    """Per station: lines, distinct lines, first and last observation, missing temperatures, late lines."""
    obs = with_observation_fields(weather)
    temp = integer_of(chars(F.col("line"), 88, 92), "int")
    missing = temp.isNull() | (F.abs(temp) == MISSING_TENTHS)
    file_year = F.regexp_extract("source_file", r"([0-9]{4})\z", 1)
    late = (file_year != "") & (file_year != chars(F.col("line"), 16, 19))
    return obs.groupBy("station").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("line").alias("distinct_lines"),
        F.min("obs_time").alias("first_obs"),
        F.max("obs_time").alias("last_obs"),
        F.count_if(missing).alias("missing_temp"),
        F.count_if(late).alias("late_lines"),
    )


def weather_station_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weather station: observation counts, first and last observation, missing and late lines."""
    return station_inventory(_weather(spark, data_dir))


def valid_readings(weather: DataFrame) -> DataFrame:
    """(station, obs_time, temp_tenths, quality) of distinct lines with a valid temperature."""
    distinct_lines = weather.select("line").distinct()
    obs = with_observation_fields(distinct_lines)
    return obs.filter(F.col("temp_tenths").isNotNull()).select(
        "station", "obs_time", "temp_tenths", chars(F.col("line"), 93, 93).alias("quality")
    )


def station_daily_stats(weather: DataFrame) -> DataFrame:
    """Per station and day: count, minimum, maximum and mean of valid temperatures in degrees."""
    r = valid_readings(weather)
    c = F.col("temp_tenths")
    return r.groupBy("station", F.to_date("obs_time").alias("obs_date")).agg(
        F.count(F.lit(1)).alias("readings"),
        (F.min(c) / 10).alias("min_c"),
        (F.max(c) / 10).alias("max_c"),
        (F.avg(c) / 10).alias("mean_c"),
    )


def station_daily_temperature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and day: count, minimum, maximum and mean valid temperature in degrees Celsius."""
    return station_daily_stats(_weather(spark, data_dir))


def monthly_anomalies(weather: DataFrame) -> DataFrame:
    """Monthly means and their difference from the station's mean for that calendar month.

    The normal is the mean of the monthly means, so each year weighs equally;
    the window runs over one aggregated row per station and month.
    """
    r = valid_readings(weather)
    monthly = r.groupBy(
        "station", F.year("obs_time").alias("year"), F.month("obs_time").alias("month")
    ).agg(F.count(F.lit(1)).alias("readings"), (F.avg("temp_tenths") / 10).alias("mean_c"))
    normal = F.avg("mean_c").over(Window.partitionBy("station", "month"))
    return monthly.withColumn("normal_c", normal).select(
        "station", "year", "month", "readings", "mean_c", "normal_c",
        (F.col("mean_c") - F.col("normal_c")).alias("anomaly_c"),
    )


def station_monthly_temperature_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's monthly mean temperature and its anomaly against the same calendar month."""
    return monthly_anomalies(_weather(spark, data_dir))


def yearly_record_highs(weather: DataFrame) -> DataFrame:
    """Per station and year: the highest temperature, the earliest time reaching it and its quality code.

    One mergeable minimum over (-temperature, time, quality) picks the row.
    """
    obs = with_observation_fields(weather).filter(F.col("temp_tenths").isNotNull())
    best = F.min(F.struct((-F.col("temp_tenths")).alias("neg"), "obs_time", chars(F.col("line"), 93, 93).alias("q")))
    per = obs.groupBy("station", F.year("obs_time").alias("year")).agg(best.alias("_b"))
    return per.select(
        "station", "year", (-F.col("_b.neg")).cast("int").alias("temp_tenths"),
        F.col("_b.obs_time").alias("obs_time"), F.col("_b.q").alias("quality"),
    )


def station_yearly_record_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each station and year, the observation with the highest valid temperature."""
    return yearly_record_highs(_weather(spark, data_dir))


# ---------------------------------------------------------------- the same results as DuckDB SQL

_OBS_SQL = """
obs AS (
  SELECT line, source_file,
         substr(line, 5, 6) || '-' || substr(line, 11, 5) AS station,
         CASE WHEN length(line) >= 105 AND regexp_full_match(substr(line, 16, 12), '[0-9]{12}')
              THEN TRY_CAST(strptime(substr(line, 16, 12), '%Y%m%d%H%M') AS TIMESTAMP) END AS obs_time,
         CASE WHEN regexp_full_match(substr(line, 88, 5), '[+-]?[0-9]+')
              THEN TRY_CAST(substr(line, 88, 5) AS INTEGER) END AS t_raw,
         substr(line, 93, 1) AS quality
  FROM weather_obs),
valid AS (SELECT *, CASE WHEN abs(t_raw) <> 9999 THEN t_raw END AS temp FROM obs
          WHERE obs_time IS NOT NULL AND year(obs_time) >= 1)
"""

MAX_DAILY_TEMPERATURE_SQL = """
WITH r AS (
  SELECT substr(line, 16, 8) AS obs_date,
         CASE WHEN length(line) >= 93 AND regexp_full_match(substr(line, 88, 6), '[+-][0-9]{5}')
              THEN CAST(substr(line, 88, 5) AS INTEGER) END AS t
  FROM weather_obs)
SELECT obs_date, CAST(max(t) AS INTEGER) AS max_temp_tenths FROM r
WHERE abs(t) <> 9999 GROUP BY 1
"""

WEATHER_STATION_INVENTORY_SQL = f"""
WITH {_OBS_SQL}
SELECT station, count(*) AS lines, count(DISTINCT line) AS distinct_lines,
       min(obs_time) AS first_obs, max(obs_time) AS last_obs,
       count(*) FILTER (WHERE t_raw IS NULL OR abs(t_raw) = 9999) AS missing_temp,
       count(*) FILTER (WHERE regexp_extract(source_file, '([0-9]{{4}})$', 1) <> ''
                        AND regexp_extract(source_file, '([0-9]{{4}})$', 1) <> substr(line, 16, 4)) AS late_lines
FROM valid GROUP BY 1
"""

STATION_DAILY_TEMPERATURE_STATS_SQL = f"""
WITH {_OBS_SQL.replace("FROM weather_obs", "FROM (SELECT DISTINCT line, '' AS source_file FROM weather_obs)")}
SELECT station, CAST(obs_time AS DATE) AS obs_date, count(*) AS readings,
       min(temp) / 10 AS min_c, max(temp) / 10 AS max_c, avg(temp) / 10 AS mean_c
FROM valid WHERE temp IS NOT NULL GROUP BY 1, 2
"""

STATION_MONTHLY_TEMPERATURE_ANOMALY_SQL = f"""
WITH {_OBS_SQL.replace("FROM weather_obs", "FROM (SELECT DISTINCT line, '' AS source_file FROM weather_obs)")},
m AS (SELECT station, CAST(year(obs_time) AS INTEGER) AS year, CAST(month(obs_time) AS INTEGER) AS month,
             count(*) AS readings, avg(temp) / 10 AS mean_c
      FROM valid WHERE temp IS NOT NULL GROUP BY 1, 2, 3)
SELECT station, year, month, readings, mean_c,
       avg(mean_c) OVER (PARTITION BY station, month) AS normal_c,
       mean_c - avg(mean_c) OVER (PARTITION BY station, month) AS anomaly_c
FROM m
"""

STATION_YEARLY_RECORD_HIGH_SQL = f"""
WITH {_OBS_SQL},
r AS (SELECT station, CAST(year(obs_time) AS INTEGER) AS year, temp, obs_time, quality,
             row_number() OVER (PARTITION BY station, year(obs_time) ORDER BY temp DESC, obs_time, quality) AS k
      FROM valid WHERE temp IS NOT NULL)
SELECT station, year, CAST(temp AS INTEGER) AS temp_tenths, obs_time, quality FROM r WHERE k = 1
"""

WEATHER_LOAD_SQL = f"""
WITH {_OBS_SQL}
SELECT station, obs_time,
       CASE WHEN regexp_full_match(substr(line, 29, 6), '[+-]?[0-9]+') THEN TRY_CAST(substr(line, 29, 6) AS INTEGER) END / 1000 AS latitude,
       CASE WHEN regexp_full_match(substr(line, 35, 7), '[+-]?[0-9]+') THEN TRY_CAST(substr(line, 35, 7) AS INTEGER) END / 1000 AS longitude,
       CASE WHEN regexp_full_match(substr(line, 47, 5), '[+-]?[0-9]+') THEN TRY_CAST(substr(line, 47, 5) AS INTEGER) END AS elevation_m,
       temp AS temp_tenths, quality AS temp_quality,
       CASE WHEN regexp_full_match(substr(line, 94, 5), '[+-]?[0-9]+') AND abs(TRY_CAST(substr(line, 94, 5) AS INTEGER)) <> 9999
            THEN TRY_CAST(substr(line, 94, 5) AS INTEGER) END AS dew_point_tenths,
       CASE WHEN regexp_full_match(substr(line, 100, 5), '[+-]?[0-9]+') AND TRY_CAST(substr(line, 100, 5) AS INTEGER) <> 99999
            THEN TRY_CAST(substr(line, 100, 5) AS INTEGER) END AS pressure_tenths,
       coalesce(substr(line, 106), '') AS extra, source_file
FROM valid
"""

SQL_CASES = [
    (max_daily_temperature, MAX_DAILY_TEMPERATURE_SQL),
    (weather_load, WEATHER_LOAD_SQL),
    (weather_station_inventory, WEATHER_STATION_INVENTORY_SQL),
    (station_daily_temperature_stats, STATION_DAILY_TEMPERATURE_STATS_SQL),
    (station_monthly_temperature_anomaly, STATION_MONTHLY_TEMPERATURE_ANOMALY_SQL),
    (station_yearly_record_high, STATION_YEARLY_RECORD_HIGH_SQL),
]


def quality_breakdown(weather: DataFrame) -> DataFrame:
    """Per station, observation year and temperature quality code: lines and missing readings.

    Shows which stations report suspect (code 3) or missing (code 9) values, so
    a feed can be checked before its temperatures are trusted.
    """
    obs = with_observation_fields(weather)
    return obs.groupBy(
        "station", F.year("obs_time").alias("year"), chars(F.col("line"), 93, 93).alias("quality")
    ).agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("temp_tenths").isNull()).alias("missing_temp"))


def weather_quality_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and missing temperatures per station, year and temperature quality code."""
    return quality_breakdown(_weather(spark, data_dir))


WEATHER_QUALITY_BREAKDOWN_SQL = f"""
WITH {_OBS_SQL}
SELECT station, CAST(year(obs_time) AS INTEGER) AS year, quality, count(*) AS lines,
       count(*) FILTER (WHERE temp IS NULL) AS missing_temp
FROM valid GROUP BY 1, 2, 3
"""

SQL_CASES.append((weather_quality_breakdown, WEATHER_QUALITY_BREAKDOWN_SQL))
