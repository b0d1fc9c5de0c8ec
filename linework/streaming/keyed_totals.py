"""Streaming totals per key, upserted into a table after every micro-batch.

The running totals live in Spark's checkpointed state store: the streaming
query is a ``groupBy(key).agg(...)`` in ``update`` mode, so each micro-batch
emits only the keys it changed, carrying their full new totals. A
``foreachBatch`` sink writes those rows into the table folder as partition
``batch_id=<n>``, replacing that partition if the batch is re-run after a
failure. Because every written row is a full total, not a delta, reading the
table means taking each key's row from its newest batch.

Restarting from the same checkpoint resumes at the first uncommitted batch:
committed input is not read again and state is not double counted.

``snapshot_totals`` writes the table as it stands up to some batch into
``_snapshots/upto=<n>``; reads then start from the newest snapshot and only
scan batches after it, so read cost does not grow with the stream's age.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"
SNAPSHOTS = "_snapshots"


def write_batch(table_path: str, keys: Sequence[str] = (), snapshot_every: int | None = None
                ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that upserts the changed keys of one micro-batch.

    With ``snapshot_every``, every that many batches the table is also frozen
    into a snapshot after the batch is written, so reads stay bounded while
    the stream runs.
    """

    def upsert(changed: DataFrame, batch_id: int) -> None:
        (
            changed.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(table_path)
        )
        if snapshot_every and keys and (batch_id + 1) % snapshot_every == 0:
            snapshot_totals(changed.sparkSession, table_path, keys)

    return upsert


def run_keyed_totals(stream: DataFrame, keys: Sequence[Column], totals: Sequence[Column], table_path: str,
                     checkpoint_path: str, once: bool = True, snapshot_every: int | None = 100) -> None:
    """Run the streaming aggregate into ``table_path``.

    With ``once`` the query processes everything available now (in as many
    micro-batches as the source's rate limits make) and stops; otherwise it
    keeps running until stopped. Every ``snapshot_every`` batches the table is
    frozen into a snapshot (see ``snapshot_totals``).
    """
    agg = stream.groupBy(*keys).agg(*totals)
    key_names = [k for k in agg.columns[: len(keys)]]
    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(write_batch(table_path, key_names, snapshot_every))
        .option("checkpointLocation", checkpoint_path)
    )
    if once:
        writer.trigger(availableNow=True).start().awaitTermination()
    else:
        writer.start()


def _latest_snapshot(spark: SparkSession, table_path: str, upto: int | None = None) -> int | None:
    """The newest snapshot (at or before batch ``upto``), or None."""
    try:
        snaps = spark.read.parquet(f"{table_path}/{SNAPSHOTS}")
    except AnalysisException:
        return None
    if upto is not None:
        snaps = snaps.filter(F.col("upto") <= upto)
    return snaps.agg(F.max("upto")).first()[0]


def current_totals(spark: SparkSession, table_path: str, keys: Sequence[str], upto: int | None = None) -> DataFrame:
    """The table as it stands (or as it stood after batch ``upto``): each key's newest totals."""
    rows = spark.read.parquet(table_path)
    if upto is not None:
        rows = rows.filter(F.col(BATCH_COLUMN) <= upto)
    base_upto = _latest_snapshot(spark, table_path, upto)
    if base_upto is not None:
        base = spark.read.parquet(f"{table_path}/{SNAPSHOTS}").filter(F.col("upto") == base_upto)
        base = base.drop("upto").withColumn(BATCH_COLUMN, F.lit(base_upto).cast("bigint"))
        rows = base.unionByName(rows.filter(F.col(BATCH_COLUMN) > base_upto))
    values = [c for c in rows.columns if c not in (*keys, BATCH_COLUMN)]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_COLUMN).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def snapshot_totals(spark: SparkSession, table_path: str, keys: Sequence[str]) -> int | None:
    """Write the totals as they stand after the newest batch as a snapshot; returns that batch id.

    Safe to run while the stream is running: batches written later are newer
    than the snapshot and are read on top of it.
    """
    upto = spark.read.parquet(table_path).agg(F.max(BATCH_COLUMN)).first()[0]
    if upto is None or upto == _latest_snapshot(spark, table_path):
        return upto
    (
        current_totals(spark, table_path, keys, upto)
        .withColumn("upto", F.lit(upto).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("upto")
        .parquet(f"{table_path}/{SNAPSHOTS}")
    )
    return upto
