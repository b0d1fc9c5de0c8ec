"""Language identification by prediction by partial matching (PPM).

For every language a tree of byte contexts (up to three bytes long) holds how
often each next byte followed. A text is charged, byte by byte, the exact
length in bits that an arithmetic coder would need under each tree: a byte seen
after the longest known context costs ``-log2(n / (total + distinct))``; an
unseen one costs the escape ``-log2(distinct / (total + distinct))`` and is
looked up again one context shorter, down to 256 equally likely bytes. The
language with the shortest code wins. The statistics are frozen while scoring,
so a byte's cost depends only on it and the three bytes before it, and is
looked up once for all places where these four occur. The trees have an entry for
every sequence that was seen, however rare.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm.byte_counts import sequence_counts
from linework.llm.wordhash import utf8_buffer
from linework.sources.tables import read_table

UNDETERMINED = "und"
ORDER = 3
SLICE = 1 << 21


def _find(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the wanted numbers in a sorted table, and whether they are there."""
    place = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return place, table[place] == wanted


@dataclass
class ContextLevel:
    """The contexts of one length: ``bits`` of each sequence seen (a context and the byte after it), ``escapes`` of each context.

    Both tables are sorted by the number of the language and then by their bytes.
    """

    sequences: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


@dataclass
class LanguageModel:
    """Context trees of all languages; ``levels[k]`` has the contexts of ``k`` bytes."""

    languages: list[str]
    levels: list[ContextLevel]

    def byte_bits(self, keys: np.ndarray) -> np.ndarray:
        """Code length of the last byte of each key, a byte after three others, under each language (keys by languages)."""
        label = np.repeat(np.arange(len(self.languages), dtype=np.int64) << 32, len(keys))
        key = np.tile(keys.astype(np.int64), len(self.languages))
        bits, left = np.zeros(len(key)), np.arange(len(key))
        for k in range(ORDER, -1, -1):
            level, key = self.levels[k], key & ((1 << 8 * (k + 1)) - 1)
            place, seen = _find(level.sequences, label | key)
            bits[left[seen]] += level.bits[place[seen]]
            left, label, key = left[~seen], label[~seen], key[~seen]
            place, known = _find(level.contexts, label | key >> 8)
            bits[left[known]] += level.escapes[place[known]]
        bits[left] += 8
        return bits.reshape(len(self.languages), len(keys)).T

    def code_lengths(self, column: pa.Array) -> np.ndarray:
        """Bits that each whole text takes under each language (rows by languages)."""
        raw, offsets = utf8_buffer(column)
        total = np.zeros((len(column), len(self.languages)))
        row_start = np.zeros(len(raw) + 1, dtype=bool)
        row_start[offsets] = True
        for at in range(0, len(raw), SLICE):
            end = min(at + SLICE, len(raw))
            key = raw[at:end].astype(np.uint32)
            known = np.ones(end - at, dtype=bool)
            for back in range(1, ORDER + 1):
                # Bytes before the slice's first one count as well; there are none before the buffer.
                lead, stop = max(back - at, 0), max(end - back, 0)
                known[:lead] = False
                known[lead:] &= ~row_start[at + lead - back + 1:stop + 1]
                key[lead:] |= np.where(known[lead:], raw[at + lead - back:stop], 0).astype(np.uint32) << np.uint32(8 * back)
            which, keys = pd.factorize(key)
            order = np.argsort(keys)
            bits = np.empty((len(self.languages), len(keys)), dtype=np.float32)
            bits[:, order] = self.byte_bits(keys[order]).T
            first = np.searchsorted(offsets, at, side="right") - 1
            last = np.searchsorted(offsets, end, side="left")
            rows = np.arange(first, last)
            rows = rows[offsets[rows] < offsets[rows + 1]]
            starts = np.maximum(offsets[rows], at) - at
            # One language at a time, since a number per byte and language would take far more than the text.
            for i, costs in enumerate(bits):
                total[rows, i] += np.add.reduceat(costs[which], starts, dtype=np.float64)
        return total


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count byte sequences over all labelled texts and freeze them as context trees.

    Rows with a null text or language are ignored. Every sequence that occurs is
    kept, so the trees grow with the different sequences of four bytes in the
    texts, not with their length; the driver and each worker hold them.
    """
    rows = sequence_counts(labelled, text, ORDER + 1, lambda t: t.encode("utf-8", "replace"), lang).toPandas()
    which, languages = pd.factorize(rows["label"], sort=True)
    label, key, n = which.astype(np.int64) << 32, rows["key"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)
    levels = []
    for k in range(ORDER + 1):
        sequences, inverse = np.unique(label | key & ((1 << 8 * (k + 1)) - 1), return_inverse=True)
        seen = np.bincount(inverse, weights=n, minlength=len(sequences))
        contexts, inverse, distinct = np.unique(
            sequences >> 32 << 32 | (sequences & 0xFFFFFFFF) >> 8, return_inverse=True, return_counts=True)
        whole = np.bincount(inverse, weights=seen, minlength=len(contexts)) + distinct
        levels.append(ContextLevel(sequences, -np.log2(seen / whole[inverse]).astype(np.float32),
                                   contexts, -np.log2(distinct / whole).astype(np.float32)))
    return LanguageModel([str(x) for x in languages], levels)


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text", keep: tuple[str, ...] = (),
                      lang_col: str = "lang_pred", score_col: str = "score", bits_col: str = "bits_per_byte") -> DataFrame:
    """The ``keep`` columns, the predicted language, its posterior probability and its code length per byte.

    Null or empty texts, texts without a letter, and every text when the model
    knows no language, give ``und`` with score 0 and null bits. Equal code
    lengths go to the language first in order. Whole texts are scored.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    kept = docs.select(*[F.col(c).alias(f"k{i}") for i, c in enumerate(keep)], F.col(text).alias("text"),
                       F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    schema = ", ".join([*[f"k{i} {kept.schema[f'k{i}'].dataType.simpleString()}" for i in range(len(keep))],
                        "lang string, score double, bits double"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            column, lettered = batch.column("text"), batch.column("lettered").to_numpy(zero_copy_only=False)
            size = np.diff(utf8_buffer(column)[1])
            if m.languages:
                bits = m.code_lengths(column)
                best = bits.argmin(axis=1)
                least = bits[np.arange(len(bits)), best]
                posterior = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1)
                known = lettered.astype(bool)
            else:
                best, least, posterior, known = size * 0, size * 0.0, size * 0.0, np.zeros(len(size), bool)
            names = np.array([*m.languages, UNDETERMINED], dtype=object)[np.where(known, best, -1)]
            out = [batch.column(f"k{i}") for i in range(len(keep))]
            out += [pa.array(names, pa.string()), pa.array(np.where(known, posterior, 0.0)),
                    pa.array(least / np.maximum(size, 1), mask=~known)]
            yield pa.RecordBatch.from_arrays(out, names=[*[f"k{i}" for i in range(len(keep))], "lang", "score", "bits"])

    found = kept.mapInArrow(score, schema)
    return found.select(*[F.col(f"k{i}").alias(c) for i, c in enumerate(keep)], F.col("lang").alias(lang_col),
                        F.col("score").alias(score_col), F.col("bits").alias(bits_col))


def held_out(doc_id: str = "doc_id", parts: int = 4, part: int = 2) -> Column:
    """Whether a row belongs to the part that no statistics are learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the three quarters that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.where(~held_out()))
    found = identify_language(docs.withColumn("held_out", held_out()), model, keep=("doc_id", "held_out"))
    return found.select("doc_id", "held_out", "lang_pred", "score", "bits_per_byte")
