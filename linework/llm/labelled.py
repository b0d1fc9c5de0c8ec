"""Bounded samples of labelled texts, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``text`` and ``label`` (0 or 1) of about ``limit`` labelled documents at most.

    The ids are chosen by a hash before any text is read, so only their texts
    leave the scan. Ids and texts that are null are left out. An id counts once,
    with its highest label and smallest text.
    """
    known = labels.where(F.col(doc_id).isNotNull() & F.col(label).isin(0, 1)).groupBy(F.col(doc_id).alias("id")).agg(F.max(label).cast("int").alias("label"))
    share = min(1.0, limit / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1_000_000 * share))
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("text is not null")
    # At most about ``limit`` ids and labels are broadcast.
    return texts.join(F.broadcast(chosen), "id").groupBy("id", "label").agg(F.min("text").alias("text")).select("text", "label")
