"""Jobs over the mixed station feed (station lines and reading lines in one input)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions import integer_of
from linework.sources.feeds import classify_feed, feed_readings, feed_stations
from linework.sources.tables import read_table


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_feed(read_table(spark, data_dir, "station_feed"))


def station_feed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line tagged station, reading or rejected, with its fields."""
    return _classified(spark, data_dir).select("kind", "station_id", "station_name", "ts", "temperature", "line")


def readings_with_station(classified: DataFrame) -> DataFrame:
    """Inner join of readings to stations on the exact id text; repeated lines multiply.

    Spark chooses the join strategy at run time: a small station side is
    broadcast, otherwise both sides are shuffled on the id and a hot station's
    partition is split by AQE's skew handling.
    """
    joined = feed_readings(classified).join(feed_stations(classified), "station_id", "inner")
    cols = ["station_id", "station_name", "ts", "temperature"]
    return joined.select(*cols, F.concat_ws(",", *cols).alias("line"))


def station_readings_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading joined to its station's name, as station, name, time, temperature lines."""
    return readings_with_station(_classified(spark, data_dir))


def orphan_readings(classified: DataFrame) -> DataFrame:
    """Reading lines whose station id has no station line."""
    stations = feed_stations(classified).select("station_id")
    return feed_readings(classified).join(stations, "station_id", "left_anti")


def orphan_station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading lines whose station id has no station line anywhere in the feed."""
    return orphan_readings(_classified(spark, data_dir))


def reading_summary(classified: DataFrame) -> DataFrame:
    """Per defined station: name, reading counts, numeric temperature range and time span.

    Readings are aggregated per id before the join, so a busy station sends
    one row, not all its readings, into the join.
    """
    stations = feed_stations(classified).groupBy("station_id").agg(F.min("station_name").alias("station_name"))
    temp = integer_of("temperature", "int")
    per = feed_readings(classified).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(temp).alias("numeric_readings"),
        F.min(temp).alias("min_temp"),
        F.max(temp).alias("max_temp"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    out = stations.join(per, "station_id", "left")
    return out.select(
        "station_id", "station_name",
        F.coalesce("readings", F.lit(0)).alias("readings"),
        F.coalesce("numeric_readings", F.lit(0)).alias("numeric_readings"),
        "min_temp", "max_temp", "first_ts", "last_ts",
    )


def station_reading_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per defined station: name, number of readings and temperature range, stations without readings included."""
    return reading_summary(_classified(spark, data_dir))


# ---------------------------------------------------------------- the same results as DuckDB SQL

_CLASSIFIED_SQL = """
parts AS (SELECT line, source_file, string_split(line, ',') AS f FROM station_feed),
classified AS (
  SELECT CASE len(f) WHEN 2 THEN 'station' WHEN 3 THEN 'reading' ELSE 'rejected' END AS kind,
         CASE WHEN len(f) IN (2, 3) THEN f[1] END AS station_id,
         CASE WHEN len(f) = 2 THEN f[2] END AS station_name,
         CASE WHEN len(f) = 3 THEN f[2] END AS ts,
         CASE WHEN len(f) = 3 THEN f[3] END AS temperature,
         line, source_file
  FROM parts)
"""

STATION_FEED_SPLIT_SQL = f"""
WITH {_CLASSIFIED_SQL}
SELECT kind, station_id, station_name, ts, temperature, line FROM classified
"""

STATION_READINGS_JOIN_SQL = f"""
WITH {_CLASSIFIED_SQL}
SELECT r.station_id, s.station_name, r.ts, r.temperature,
       concat_ws(',', r.station_id, s.station_name, r.ts, r.temperature) AS line
FROM classified r JOIN classified s ON r.station_id = s.station_id
WHERE r.kind = 'reading' AND s.kind = 'station'
"""

ORPHAN_STATION_READINGS_SQL = f"""
WITH {_CLASSIFIED_SQL}
SELECT station_id, ts, temperature, source_file FROM classified r
WHERE kind = 'reading'
  AND NOT EXISTS (SELECT 1 FROM classified s WHERE s.kind = 'station' AND s.station_id = r.station_id)
"""

STATION_READING_SUMMARY_SQL = f"""
WITH {_CLASSIFIED_SQL},
s AS (SELECT station_id, min(station_name) AS station_name FROM classified WHERE kind = 'station' GROUP BY 1),
r AS (SELECT station_id, count(*) AS readings,
             count(CASE WHEN regexp_full_match(temperature, '[+-]?[0-9]+') THEN TRY_CAST(temperature AS INTEGER) END) AS numeric_readings,
             min(CASE WHEN regexp_full_match(temperature, '[+-]?[0-9]+') THEN TRY_CAST(temperature AS INTEGER) END) AS min_temp,
             max(CASE WHEN regexp_full_match(temperature, '[+-]?[0-9]+') THEN TRY_CAST(temperature AS INTEGER) END) AS max_temp,
             min(ts) AS first_ts, max(ts) AS last_ts
      FROM classified WHERE kind = 'reading' GROUP BY 1)
SELECT s.station_id, s.station_name, coalesce(r.readings, 0) AS readings,
       coalesce(r.numeric_readings, 0) AS numeric_readings, r.min_temp, r.max_temp, r.first_ts, r.last_ts
FROM s LEFT JOIN r ON s.station_id = r.station_id
"""

SQL_CASES = [
    (station_feed_split, STATION_FEED_SPLIT_SQL),
    (station_readings_join, STATION_READINGS_JOIN_SQL),
    (orphan_station_readings, ORPHAN_STATION_READINGS_SQL),
    (station_reading_summary, STATION_READING_SUMMARY_SQL),
]
