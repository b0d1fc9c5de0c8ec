"""Weather stations that fall silent, reported while their observations arrive.

A silence of more than three days lies between the last observation of one day
and the first of a later one. So the stream keeps, per station and day, only
the first and last observation; late lines just widen a day, and repeated lines
change nothing. After every batch the silences are listed anew from these days,
measured up to the latest observation of any station: a station is reported as
soon as the others are three days ahead of it, and late lines shorten, split or
remove what was reported before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.session import scratch_path
from linework.sources.tables import stream_table
from linework.sources.weather import with_observation_fields
from linework.streaming.keyed_totals import BATCH_COLUMN, current_totals, write_batch

LONGEST_PAUSE_HOURS = 72
_DAY_KEYS = ["station", "day"]


def silences_of(days: DataFrame, hours: float = LONGEST_PAUSE_HOURS) -> DataFrame:
    """Silences of more than ``hours`` from one row per station and day with its ``first`` and ``last`` observation."""
    latest = days.select(F.max("last")).scalar()
    following = days.select("station", F.col("last").alias("silent_from"), F.expr("lead(first) over (partition by station order by day)").alias("silent_until"))
    end, start = (F.unix_seconds(c.cast("timestamp")) for c in (F.coalesce("silent_until", latest), F.col("silent_from")))
    return following.withColumn("hours", (end - start) / 3600).where(F.col("hours") > hours)


def silence_stream(stream: DataFrame, table_path: str, checkpoint_path: str, once: bool = True, hours: float = LONGEST_PAUSE_HOURS) -> None:
    """Keep the silences of a stream of observation lines below ``table_path``: ``days`` and one report per batch.

    A batch that runs again after a stop replaces its own days and report.
    """
    upsert_days = write_batch(f"{table_path}/days", _DAY_KEYS, snapshot_every=100)

    def report(changed: DataFrame, batch_id: int) -> None:
        upsert_days(changed, batch_id)
        found = silences_of(current_totals(changed.sparkSession, f"{table_path}/days", _DAY_KEYS, upto=batch_id), hours)
        # A row without a station marks the report of a batch that finds no silence.
        mark = changed.sparkSession.range(1).select(*[F.lit(None).cast(found.schema[c].dataType).alias(c) for c in found.columns])
        write_batch(f"{table_path}/reports")(found.unionByName(mark), batch_id)

    seen = with_observation_fields(stream).select("station", F.to_date("obs_time").alias("day"), "obs_time")
    days = seen.groupBy(*_DAY_KEYS).agg(F.min("obs_time").alias("first"), F.max("obs_time").alias("last"))
    running = days.writeStream.outputMode("update").foreachBatch(report).option("checkpointLocation", checkpoint_path)
    if once:
        running.trigger(availableNow=True).start().awaitTermination()
    else:
        running.start()


def reported_silences(spark: SparkSession, table_path: str, batch_id: int | None = None) -> DataFrame:
    """The report of the newest batch, or of ``batch_id``."""
    reports = spark.read.parquet(f"{table_path}/reports")
    wanted = reports.agg(F.max(BATCH_COLUMN)).first()[0] if batch_id is None else batch_id
    return reports.where((F.col(BATCH_COLUMN) == wanted) & F.col("station").isNotNull()).drop(BATCH_COLUMN)


def silent_weather_stations(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stations that fell silent for more than three days, after all observations have arrived."""
    run = scratch_path(spark, "silent-weather-stations")
    silence_stream(stream_table(spark, data_dir, "weather_obs", max_files_per_trigger), f"{run}/table", f"{run}/checkpoint")
    return reported_silences(spark, f"{run}/table")


# ---------------------------------------------------------------- the same result as DuckDB SQL

SILENT_WEATHER_STATIONS_SQL = """
WITH observed AS (
  SELECT DISTINCT line[5:10] || '-' || line[11:15] AS station,
         CASE WHEN regexp_full_match(line[16:27], '[0-9]{12}') AND line[16:19] >= '0001' THEN try_strptime(line[16:27], '%Y%m%d%H%M') END AS seen
  FROM weather_obs WHERE length(line) >= 105),
next AS (SELECT station, seen AS silent_from, lead(seen) OVER (PARTITION BY station ORDER BY seen) AS silent_until FROM observed WHERE seen IS NOT NULL)
SELECT *, (epoch(coalesce(silent_until, (SELECT max(seen) FROM observed))) - epoch(silent_from)) / 3600 AS hours
FROM next WHERE coalesce(silent_until, (SELECT max(seen) FROM observed)) - silent_from > INTERVAL 72 HOURS
"""

SQL_CASES = [(silent_weather_stations, SILENT_WEATHER_STATIONS_SQL)]
