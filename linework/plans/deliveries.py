"""One stored table of distinct flight records, kept current while files are delivered in batches.

The table is kept by calendar month of the records. A merge reads and writes
only the months its new files touch:

    records/run=<id>/record_month=<yyyy-mm>/   records of one month, as one merge wrote them
    files/run=<id>/                            source files that this merge added
    commits/                                   per version, which run holds each month

A merge writes its records and files first and its commit, one small file,
last. Whatever a stopped merge left behind is in no commit and is never read, so
running it again neither loses nor repeats anything. Merges into one table must
not run at the same time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions import integer_of
from linework.plans.flights import flight_delivery_dedup_of, merge_deliveries
from linework.session import scratch_path
from linework.sources.flights import FLIGHT_FIELDS, flight_records
from linework.sources.tables import read_table

#: Where records without a usable year and month go.
OTHER = "other"
#: Tasks that share a month's records in a merge, and so the most files that it writes for a month.
PARTS_OF_MONTH = 16


def record_month() -> Column:
    """The record's month as ``yyyy-mm``."""
    y, m = integer_of("year"), integer_of("month")
    return F.when(y.between(1, 9999) & m.between(1, 12), F.format_string("%04d-%02d", y, m)).otherwise(OTHER)


def _commits(spark: SparkSession, table_path: str) -> DataFrame | None:
    try:
        return spark.read.schema("version long, month string, run string").parquet(f"{table_path}/commits")
    except AnalysisException:
        return None


def current_version(spark: SparkSession, table_path: str) -> int | None:
    """The newest complete version, or None when there is none yet."""
    commits = _commits(spark, table_path)
    return None if commits is None else commits.agg(F.max("version")).first()[0]


def _month_runs(spark: SparkSession, table_path: str, version: int) -> dict[str, str]:
    """Which run holds each month; the driver keeps one entry per calendar month."""
    rows = _commits(spark, table_path).where((F.col("version") == version) & F.col("month").isNotNull()).collect()
    return {r["month"]: r["run"] for r in rows}


def _read_months(spark: SparkSession, table_path: str, runs: dict[str, str]) -> DataFrame:
    if not runs:
        return spark.createDataFrame([], ", ".join([*[f"{f} string" for f in FLIGHT_FIELDS], "deliveries long, first_file string, late boolean"]))
    paths = [f"{table_path}/records/run={run}/record_month={month}" for month, run in sorted(runs.items())]
    return spark.read.parquet(*paths)


def merge_into_table(rows: DataFrame, table_path: str) -> int:
    """Merge delivered rows into the table at ``table_path`` and return its new version.

    Rows of files that were merged before are skipped. Months without new rows
    keep their files.
    """
    spark = rows.sparkSession
    version = current_version(spark, table_path)
    runs = {} if version is None else _month_runs(spark, table_path, version)
    if version is None:
        applied = rows.select("source_file").limit(0)
    else:
        known = _commits(spark, table_path).where("month is null").select("run")
        applied = spark.read.parquet(f"{table_path}/files").join(known, "run", "left_semi").select("source_file")
    fresh = flight_records(rows).join(applied, "source_file", "left_anti")
    touched = [r["month"] for r in fresh.select(record_month().alias("month")).distinct().collect()]
    existing = _read_months(spark, table_path, {m: runs[m] for m in touched if m in runs})
    part = F.pmod(F.xxhash64(*FLIGHT_FIELDS), F.lit(PARTS_OF_MONTH))
    merged, _ = merge_deliveries(existing, applied, rows, {"record_month": record_month(), "part": part})
    # The letter keeps the id from being read as a number.
    run = f"r{uuid.uuid4().hex}"
    if touched:
        merged.drop("part").write.partitionBy("record_month").parquet(f"{table_path}/records/run={run}")
    fresh.select("source_file").distinct().write.parquet(f"{table_path}/files/run={run}")
    version = 0 if version is None else version + 1
    commit = [(version, None, run), *[(version, m, r) for m, r in (runs | dict.fromkeys(touched, run)).items()]]
    spark.createDataFrame(commit, "version long, month string, run string").coalesce(1).write.mode("append").parquet(f"{table_path}/commits")
    return version


def read_deliveries(spark: SparkSession, table_path: str) -> DataFrame:
    """The table as of its newest version: each record with its deliveries, first file and lateness."""
    version = current_version(spark, table_path)
    if version is None:
        raise FileNotFoundError(f"no complete version under {table_path}")
    return _read_months(spark, table_path, _month_runs(spark, table_path, version))


def _digest(table: DataFrame) -> tuple:
    """Number of rows and two sums of row hashes; equal for equal rows in any order."""
    columns = sorted(table.columns)
    hashes = [F.sum(F.xxhash64(F.lit(seed), *columns, *[F.col(c).isNull() for c in columns]).cast("decimal(38,0)")) for seed in (1, 2)]
    return tuple(table.agg(F.count(F.lit(1)), *hashes).first())


def flight_delivery_upsert(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Merge all delivered files in ``batches``, one of them twice, and return the table.

    Fails if the table differs from a single merge of all files.
    """
    rows = read_table(spark, data_dir, "flights")
    path = scratch_path(spark, "flight-deliveries")
    for batch in [*range(batches), 0]:
        merge_into_table(rows.where(F.pmod(F.xxhash64("source_file"), F.lit(batches)) == batch), path)
    table = read_deliveries(spark, path)
    if _digest(table) != _digest(flight_delivery_dedup_of(flight_records(rows))):
        raise RuntimeError("the merged table differs from a single merge of all files")
    return table
