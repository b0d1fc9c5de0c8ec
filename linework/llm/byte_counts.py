"""Counts of short byte sequences over a whole column of text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 22


def sequence_counts(df: DataFrame, text: str, width: int, encode: Callable[[str], bytes],
                    label: str | None = None) -> DataFrame:
    """Rows ``(label, key, n)``: how often each sequence of ``width`` bytes (at most 4) occurs per label.

    ``key`` holds the bytes, first byte highest. Each text is preceded by
    ``width - 1`` zero bytes, so sequences at its start are counted too. Every
    task adds up its own rows first; one row per sequence and task is shuffled.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def add(name: str, parts: list[bytes]) -> None:
            raw = np.frombuffer(b"".join(parts), dtype=np.uint8).astype(np.uint32)
            key = np.zeros(len(raw) - width + 1, dtype=np.uint32)
            for i in range(width):
                key = (key << np.uint32(8)) | raw[i:i + len(key)]
            key = key[(key & np.uint32(255)) != 0]
            keys, n = np.unique(key, return_counts=True)
            if name in totals:
                old_keys, old_n = totals[name]
                keys, inverse = np.unique(np.concatenate((old_keys, keys)), return_inverse=True)
                n = np.bincount(inverse, weights=np.concatenate((old_n, n))).astype(np.int64)
            totals[name] = keys, n

        pad = bytes(width - 1)
        for batch in batches:
            for name, texts in batch.groupby("label", sort=False)["text"]:
                parts, size = [], 0
                for t in texts:
                    data = encode(t)
                    for i in range(0, len(data), SLICE_BYTES):
                        parts += [pad if i == 0 else data[i - width + 1:i], data[i:i + SLICE_BYTES]]
                        size += len(parts[-1])
                        if size >= SLICE_BYTES:
                            add(name, parts)
                            parts, size = [], 0
                if parts:
                    add(name, parts)
        for name, (keys, n) in totals.items():
            yield pd.DataFrame({"label": name, "key": keys.astype(np.int64), "n": n.astype(np.int64)})

    rows = df.select((F.col(label) if label else F.lit("")).cast("string").alias("label"),
                     F.col(text).alias("text")).where("label is not null and text is not null")
    return rows.mapInPandas(count, "label string, key long, n long").groupBy("label", "key").agg(F.sum("n").alias("n"))
