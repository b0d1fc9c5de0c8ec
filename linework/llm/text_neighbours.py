"""Quality scores by the labels of the most similar labelled texts.

A text is a bag of terms: its words, pairs of neighbouring characters by class
(letters, digits, white space, every sign by itself), and how much of it repeats
the words just before. Weighted by how rare they are in the corpus and reduced
to the main directions of the labelled texts (latent semantic analysis), texts
become short vectors. Each document is compared with every labelled vector, in
blocks of exact cosine products, and the labels of its nearest neighbours vote,
weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm.labelled import labelled_sample
from linework.llm.language_id import held_out
from linework.llm.wordhash import utf8_buffer, word_hashes
from linework.sources.tables import read_table

GOOD_FROM = 0.3
#: Labelled texts that documents are compared with; this bounds the model.
MAX_LABELLED = 8_000
NEIGHBOURS = 15
DIMENSIONS = 48
WORD_BUCKETS = 1024
#: Shares of words that equal the one 1, 2, 3 or 4 words before, each a term of its own.
REPEATED_SHARES = (1 / 16, 1 / 8, 1 / 4, 1 / 2)
REPEAT_DISTANCES = (1, 2, 3, 4)
SLICE_BYTES = 1 << 20
BLOCK_ROWS = 512


def _character_classes() -> np.ndarray:
    """Class of each byte: control characters, small letters, capitals, digits, other alphabets, space, line feed, then each sign."""
    classes = np.zeros(256, dtype=np.int64)
    for number, (first, last) in enumerate(["az", "AZ", "09", "\x80\xff", "  ", "\n\n"], start=1):
        classes[ord(first):ord(last) + 1] = number
    signs = [b for b in range(ord("!"), 0x7F) if not chr(b).isalnum()]
    classes[signs] = np.arange(len(signs)) + 7
    return classes


_CLASSES = _character_classes()
_KINDS = int(_CLASSES.max()) + 1
_REPEATS = _KINDS * _KINDS
_WORDS = _REPEATS + len(REPEAT_DISTANCES) * len(REPEATED_SHARES)
TERMS = _WORDS + WORD_BUCKETS


def term_shares(column: pa.Array) -> Iterator[np.ndarray]:
    """For each whole text, every term's share of its kind (pairs of characters, or words); nothing but zeros without text."""
    raw, offsets = utf8_buffer(column)
    words, first = word_hashes(column, lower=True)
    for row in range(len(column)):
        shares = np.zeros(TERMS, dtype=np.float32)
        size, own = int(offsets[row + 1] - offsets[row]), words[first[row]:first[row + 1]]
        for at in range(offsets[row], offsets[row + 1] - 1, SLICE_BYTES):
            part = _CLASSES[raw[at:min(at + SLICE_BYTES + 1, offsets[row + 1])]]
            shares[:_REPEATS] += np.bincount(part[:-1] * _KINDS + part[1:], minlength=_REPEATS)
        shares[:_REPEATS] /= max(size - 1, 1)
        if len(own):
            at = _REPEATS
            for distance in REPEAT_DISTANCES:
                repeated = np.count_nonzero(own[distance:] == own[:-distance]) / len(own)
                for least in REPEATED_SHARES:
                    shares[at] = repeated * (repeated >= least)
                    at += 1
            shares[_WORDS:] = np.bincount((own % np.uint64(WORD_BUCKETS)).astype(np.int64), minlength=WORD_BUCKETS) / len(own)
        yield shares


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class NeighbourModel:
    """Term weights, the latent directions, and the vectors of the labelled texts with their labels."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def place(self, shares: np.ndarray) -> np.ndarray:
        """Latent vectors of unit length for rows of term shares."""
        return _unit(_unit(np.sqrt(shares) * self.weights) @ self.directions)

    def score(self, shares: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled texts, weighted by cosine."""
        if not len(self.labels):
            return np.zeros(len(shares))
        near = self.place(shares) @ self.vectors.T
        k = min(self.neighbours, near.shape[1])
        which = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, which, axis=1), 0).astype(np.float64)
        total = weight.sum(axis=1)
        return np.where(total > 0, (weight * self.labels[which]).sum(axis=1) / np.where(total > 0, total, 1), self.labels.mean())


def term_weights(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Weight of each term by the number of texts in ``docs`` that hold it."""

    def holding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts = np.zeros(TERMS, dtype=np.int64), 0
        for batch in batches:
            texts += len(batch)
            for shares in term_shares(batch.column(0)):
                held += shares > 0
        yield pa.RecordBatch.from_arrays([pa.array([*range(TERMS), -1]), pa.array([*held.tolist(), texts])], names=["term", "n"])

    rows = docs.select(text).where(F.col(text).isNotNull()).mapInArrow(holding, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    held = np.zeros(TERMS + 1)
    for row in rows:
        held[row["term"]] = row["n"]
    return np.log((2 + held[-1]) / (1 + held[:-1])).astype(np.float32)


def fit_neighbours(labelled: DataFrame, weights: np.ndarray, text: str = "text", label: str = "label", dimensions: int = DIMENSIONS,
                   neighbours: int = NEIGHBOURS) -> NeighbourModel:
    """Place the ``labelled`` texts, a bounded sample, in the space of their main directions."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = list(term_shares(batch.column(0)))
            held = [np.flatnonzero(s) for s in shares]
            yield pa.RecordBatch.from_arrays(
                [pa.array(held, pa.list_(pa.int32())), pa.array([s[h] for s, h in zip(shares, held)], pa.list_(pa.float32())), batch.column(1)],
                names=["terms", "shares", "label"])

    rows = labelled.select(text, F.col(label).cast("int").alias("label")).mapInArrow(terms, "terms array<int>, shares array<float>, label int").toArrow()
    shares = np.zeros((len(rows), TERMS), dtype=np.float32)
    if len(rows):
        held, found = rows["terms"].combine_chunks(), rows["shares"].combine_chunks()
        shares[np.repeat(np.arange(len(rows)), held.value_lengths().to_numpy()), held.flatten().to_numpy()] = found.flatten().to_numpy()
    found = _unit(np.sqrt(shares) * weights)
    strength, directions = np.linalg.eigh((found.T @ found).astype(np.float64))
    model = NeighbourModel(weights, directions[:, np.argsort(-strength)[:dimensions]].astype(np.float32), np.zeros((0, dimensions), np.float32),
                           rows["label"].to_numpy().astype(np.float64), neighbours)
    model.vectors = model.place(shares)
    return model


def score_by_neighbours(docs: DataFrame, model: NeighbourModel, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                        score_col: str = "score") -> DataFrame:
    """The ``keep`` columns and each whole text's chance of label 1.

    Null and empty texts resemble nothing and get the share of label 1 among
    the labelled texts; without any labelled text every score is 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [f"k{i}" for i in range(len(keep))]
    rows = docs.select(*[F.col(c).alias(k) for k, c in zip(kept, keep)], F.col(text).alias("text"))
    schema = ", ".join([*[f"{k} {rows.schema[k].dataType.simpleString()}" for k in kept], "score double"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                found = shared.value.score(np.stack(list(term_shares(part.column("text")))))
                yield pa.RecordBatch.from_arrays([*[part.column(k) for k in kept], pa.array(np.clip(found, 0, 1))], names=[*kept, "score"])

    found = rows.mapInArrow(score, schema)
    return found.select(*[F.col(k).alias(c) for k, c in zip(kept, keep)], F.col("score").alias(score_col))


def document_quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, learning labels only from the four fifths that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    kept_back = held_out(parts=5, part=0)
    sample = labelled_sample(docs, read_table(spark, data_dir, "labels").where(~kept_back), "quality", MAX_LABELLED)
    model = fit_neighbours(sample, term_weights(docs))
    scored = score_by_neighbours(docs.withColumn("held_out", kept_back), model, keep=("doc_id", "held_out"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
