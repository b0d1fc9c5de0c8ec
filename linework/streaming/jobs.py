"""Streaming versions of the monthly punctuality, phone totals, word count and daily maximum jobs.

Each job reads its raw table as a file stream, keeps running totals per key
in checkpointed state and upserts changed keys into a result table. Late
records simply update their key again: nothing is dropped for lateness, so
no watermark is set, and state holds one row per key (months, phones, words,
days), not per record.

The ``*_stream`` functions run one job given explicit table and checkpoint
folders. The functions named after a query run the job over everything
available in a data folder, in a fresh folder under ``spark.checkpoint.dir``,
and return the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions import SPACE, is_flag_set, is_positive_text, pad_left, tokens_of
from linework.plans.flights import punctuality_shares
from linework.session import scratch_path
from linework.sources.feeds import traffic_volumes
from linework.sources.flights import flight_records
from linework.sources.tables import stream_table
from linework.sources.weather import daily_reading
from linework.streaming.keyed_totals import current_totals, run_keyed_totals


def punctuality_stream(stream: DataFrame, table_path: str, checkpoint_path: str, once: bool = True) -> None:
    """Run the monthly punctuality counts over a stream of flight rows."""
    records = flight_records(stream).select(
        pad_left(F.col("month"), 2).alias("month"),
        is_positive_text("arr_delay").alias("_arr_late"),
        is_positive_text("dep_delay").alias("_dep_late"),
        is_flag_set("cancelled").alias("_cancelled"),
        is_flag_set("diverted").alias("_diverted"),
    )
    totals = [
        F.count(F.lit(1)).alias("flights"),
        F.count_if("_arr_late").alias("arr_late_n"),
        F.count_if("_dep_late").alias("dep_late_n"),
        F.count_if("_cancelled").alias("cancelled_n"),
        F.count_if("_diverted").alias("diverted_n"),
    ]
    run_keyed_totals(records, [F.col("month")], totals, table_path, checkpoint_path, once)


def punctuality_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Monthly shares from the counts table of ``punctuality_stream``."""
    return punctuality_shares(current_totals(spark, table_path, ["month"]))


def streaming_monthly_punctuality(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly punctuality shares maintained over a stream of flight records."""
    run = scratch_path(spark, "streaming_monthly_punctuality")
    stream = stream_table(spark, data_dir, "flights", max_files_per_trigger)
    punctuality_stream(stream, f"{run}/table", f"{run}/checkpoint")
    return punctuality_table(spark, f"{run}/table")


def phone_totals_stream(stream: DataFrame, table_path: str, checkpoint_path: str, once: bool = True) -> None:
    """Run the per-phone byte totals over a stream of log lines."""
    volumes = traffic_volumes(stream)
    totals = [F.sum("up").alias("up"), F.sum("down").alias("down")]
    run_keyed_totals(volumes, [F.col("phone")], totals, table_path, checkpoint_path, once)


def phone_totals_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Per-phone totals, with their sum, from the table of ``phone_totals_stream``."""
    t = current_totals(spark, table_path, ["phone"])
    return t.select("phone", "up", "down", (F.col("up") + F.col("down")).alias("total"))


def streaming_phone_traffic_totals(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-phone traffic totals upserted per batch while log lines arrive."""
    run = scratch_path(spark, "streaming_phone_traffic_totals")
    stream = stream_table(spark, data_dir, "phone_log", max_files_per_trigger)
    phone_totals_stream(stream, f"{run}/table", f"{run}/checkpoint")
    return phone_totals_table(spark, f"{run}/table")


def word_count_stream(stream: DataFrame, table_path: str, checkpoint_path: str, once: bool = True) -> None:
    """Run single-space word counts over a stream of text lines."""
    words = stream.select(F.explode(tokens_of(F.col("line"), SPACE)).alias("word"))
    run_keyed_totals(words, [F.col("word")], [F.count(F.lit(1)).alias("n")], table_path, checkpoint_path, once)


def streaming_word_count(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Word counts (single-space tokens) maintained while text lines arrive."""
    run = scratch_path(spark, "streaming_word_count")
    stream = stream_table(spark, data_dir, "text_lines", max_files_per_trigger)
    word_count_stream(stream, f"{run}/table", f"{run}/checkpoint")
    return current_totals(spark, f"{run}/table", ["word"])


def daily_maximum_stream(stream: DataFrame, table_path: str, checkpoint_path: str, once: bool = True) -> None:
    """Run the daily maximum temperature over a stream of observation lines."""
    date, temp = daily_reading(F.col("line"))
    rows = stream.select(date.alias("obs_date"), temp.alias("_t")).filter(F.col("_t").isNotNull())
    totals = [F.max("_t").cast("int").alias("max_temp_tenths")]
    run_keyed_totals(rows, [F.col("obs_date")], totals, table_path, checkpoint_path, once)


def streaming_max_daily_temperature(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily maximum temperatures maintained while observation lines arrive, late lines included."""
    run = scratch_path(spark, "streaming_max_daily_temperature")
    stream = stream_table(spark, data_dir, "weather_obs", max_files_per_trigger)
    daily_maximum_stream(stream, f"{run}/table", f"{run}/checkpoint")
    return current_totals(spark, f"{run}/table", ["obs_date"])


STREAMS = {
    "flights": (punctuality_stream, punctuality_table, ["month"]),
    "phone_log": (phone_totals_stream, phone_totals_table, ["phone"]),
    "text_lines": (word_count_stream, None, ["word"]),
    "weather_obs": (daily_maximum_stream, None, ["obs_date"]),
}


def run_stream(spark: SparkSession, kind: str, source_dir: str, table_path: str, checkpoint_path: str,
               once: bool = False, max_files_per_trigger: int | None = None) -> None:
    """Run one streaming job over new Parquet files arriving in ``source_dir``.

    ``kind`` names the input (flights, phone_log, text_lines or weather_obs).
    Without ``once`` the query keeps running and picks up files as they land;
    stopping and starting it again with the same checkpoint resumes where it
    left off.
    """
    job = STREAMS[kind][0]
    schema = spark.read.parquet(source_dir).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    job(reader.parquet(source_dir), table_path, checkpoint_path, once)


def read_stream_table(spark: SparkSession, kind: str, table_path: str) -> DataFrame:
    """The current result table of a streaming job."""
    _, reader, keys = STREAMS[kind]
    return reader(spark, table_path) if reader else current_totals(spark, table_path, keys)
