"""The best documents for each of a set of queries, by the words they share.

Documents are searched in blocks, where they lie. Within a block, every query
word has a bitmap of the documents that hold it. For one query the bitmaps of
its words give each document a mask of matched words, and documents with the
same mask form a group. A group can score no more than its words at their best,
so groups are scored from the highest such bound down, until the places to fill
are taken by scores that no later group reaches. Each block passes on its best
few documents per query, and Spark ranks those.

Scores are whole numbers: a word's weight by how rare it is among all
documents, times how often the document holds it, levelled off and set against
the document's length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from linework.llm.wordhash import SIGNS, word_hashes
from linework.operators.ranking import top_n_per_group
from linework.sources.tables import read_table

BEST = 50
#: Bytes of query texts searched for at once; each such block reads the documents again.
BLOCK_BYTES = 8 << 20
#: Parts in which a query's candidates are ranked before they meet.
PARTS = 32


@dataclass
class QueryBlock:
    """Queries with the places of their words in a sorted ``vocabulary`` of word hashes."""

    ids: list
    words: list[np.ndarray]
    vocabulary: np.ndarray

    @classmethod
    def read(cls, ids: list, texts: pa.Array) -> QueryBlock:
        """Rows with the same id are one query with the words of all of them."""
        hashes, first = word_hashes(texts, lower=True, between=SIGNS)
        own: dict = {}
        for i, a, b in zip(ids, first[:-1], first[1:]):
            own.setdefault(i, []).append(hashes[a:b])
        held = {i: np.unique(np.concatenate(parts)) for i, parts in own.items()}
        held = {i: words for i, words in held.items() if len(words)}
        vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *held.values()]))
        return cls(list(held), [np.searchsorted(vocabulary, w) for w in held.values()], vocabulary)

    def postings(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Length of each text in words, and ``vocabulary word * rows + row`` of every match, ascending, with how often it occurs."""
        hashes, first = word_hashes(column, lower=True, between=SIGNS)
        length = np.diff(first)
        place = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        found = self.vocabulary[place] == hashes
        row = np.repeat(np.arange(len(length)), length)[found]
        return length, *np.unique(place[found] * len(length) + row, return_counts=True)


def query_blocks(queries: DataFrame, query_id: str, text: str, block_bytes: int) -> Iterator[QueryBlock]:
    """All queries in blocks of about ``block_bytes``; rows with the same id come together."""
    rows = queries.select(F.col(query_id).alias("id"), F.col(text).alias("text")).where("text is not null").distinct()
    blocks = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0] // block_bytes + 1
    for b in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b).toArrow()
        block = QueryBlock.read(part["id"].to_pylist(), part["text"].combine_chunks())
        if block.ids:
            yield block


@dataclass
class Statistics:
    """Documents with words, all their words, and the weight of each vocabulary word."""

    documents: int
    words: int
    weights: np.ndarray

    @classmethod
    def count(cls, docs: DataFrame, text: str, block: QueryBlock) -> Statistics:
        """Count over all documents; one row per vocabulary word comes back."""
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            holding = np.zeros(len(shared.value.vocabulary) + 2, dtype=np.int64)
            for batch in batches:
                length, matches, _ = shared.value.postings(batch.column(0))
                holding[:-2] += np.bincount(matches // max(len(length), 1), minlength=len(holding) - 2)
                holding[-2:] += np.count_nonzero(length), length.sum()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(holding))), pa.array(holding)], names=["word", "n"])

        counted = docs.select(text).where(F.col(text).isNotNull()).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
        holding = np.zeros(len(block.vocabulary) + 2, dtype=np.int64)
        holding[counted["word"].to_numpy()] = counted["n"].to_numpy()
        documents = int(holding[-2])
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding[:-2].tolist()]
        return cls(documents, int(holding[-1]), np.array(weights, dtype=np.int64))


def group_by_mask(present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group columns of a bit matrix: a column of each group, and every column's group."""
    group = np.zeros(present.shape[1], dtype=np.uint64)
    sample = np.zeros(1, dtype=np.int64)
    for at in range(0, len(present), 32):
        bits = np.packbits(present[at:at + 32], axis=0)
        mask = group << np.uint64(32)
        for byte, line in enumerate(bits):
            mask |= line.astype(np.uint64) << np.uint64(8 * byte)
        _, sample, inverse = np.unique(mask, return_index=True, return_inverse=True)
        group = inverse.astype(np.uint64)
    return sample, group.astype(np.int64)


class BlockSearch:
    """One block of documents, ready to be searched."""

    def __init__(self, column: pa.Array, queries: QueryBlock, statistics: Statistics):
        length, matches, times = queries.postings(column)
        self.rows, words = len(length), len(queries.vocabulary)
        self.word, self.row = np.divmod(matches, max(self.rows, 1))
        self.first = np.searchsorted(self.word, np.arange(words + 1))
        levelled = 50 + 50 * length * statistics.documents // max(statistics.words, 1)
        self.gain = statistics.weights[self.word] * (1_000_000_000 * times // (1000 * times + 20 * levelled[self.row]))
        self.most = np.zeros(words, dtype=np.int64)
        held = np.flatnonzero(np.diff(self.first))
        if len(held):
            self.most[held] = np.maximum.reduceat(self.gain, self.first[held])

    def best(self, words: np.ndarray, n: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the ``n`` best documents, as far as they score at least ``least``; equal scores by row."""
        words = words[np.diff(self.first)[words] > 0]
        present = np.zeros((len(words), self.rows), dtype=bool)
        for line, word in zip(present, words):
            line[self.row[self.first[word]:self.first[word + 1]]] = True
        sample, group = group_by_mask(present)
        bound = self.most[words] @ present[:, sample]
        order = np.argsort(-bound, kind="stable")
        members = np.argsort(group, kind="stable")
        start = np.searchsorted(group[members], np.arange(len(sample) + 1))
        # A document's place in a word's postings is the number of documents before it that hold the word.
        place = np.cumsum(present, axis=1, dtype=np.int32) + (self.first[words] - 1)[:, None]
        rows, scores, at, step = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, n
        while at < len(order) and bound[order[at]] >= max(least, 1):
            end = at + 1
            taken = start[order[at] + 1] - start[order[at]]
            while end < len(order) and taken < step:
                taken += start[order[end] + 1] - start[order[end]]
                end += 1
            chosen = np.concatenate([members[start[g]:start[g + 1]] for g in order[at:end]])
            found = np.where(present[:, chosen], self.gain[place[:, chosen]], 0).sum(axis=0)
            rows, scores = np.concatenate([rows, chosen]), np.concatenate([scores, found])
            kept = np.lexsort((rows, -scores))[:n]
            rows, scores = rows[kept], scores[kept]
            if len(scores) == n:
                least = max(least, int(scores[-1]))
            at, step = end, 2 * step
        good = scores >= max(least, 1)
        return rows[good], scores[good]


def search_documents(docs: DataFrame, queries: DataFrame, doc_id: str = "doc_id", text: str = "text", query_id: str = "item_id",
                     query_text: str = "text", best: int = BEST, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``best`` highest-scoring documents of every query: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    Words are runs of letters and digits, and of all characters beyond ASCII;
    A to Z count as a to z. Equal scores are ranked by document id, null ids
    last. Only documents that share a word with the query are ranked. Rows of
    ``queries`` with the same id are one query; those without words, null texts
    and empty tables give no rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("text is not null")
    query_type, doc_type = queries.schema[query_id].dataType, rows.schema["id"].dataType
    arrow_type = to_arrow_type(query_type)
    schema = f"item {query_type.simpleString()}, id {doc_type.simpleString()}, score long"
    found = spark.createDataFrame([], schema)
    for block in query_blocks(queries, query_id, query_text, block_bytes):
        shared = spark.sparkContext.broadcast((block, Statistics.count(docs, text, block)))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            queries, statistics = shared.value
            least = [1] * len(queries.ids)
            for batch in batches:
                batch = batch.take(pc.sort_indices(batch.column("id")))
                documents = BlockSearch(batch.column("text"), queries, statistics)
                for q, words in enumerate(queries.words):
                    row, score = documents.best(words, best, least[q])
                    if len(row) == best:
                        least[q] = int(score[-1])
                    if len(row):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([queries.ids[q]] * len(row), arrow_type), batch.column("id").take(pa.array(row)), pa.array(score)],
                            names=["item", "id", "score"])

        found = found.unionByName(rows.mapInArrow(search, schema))
    order = [F.desc("score"), F.asc_nulls_last("id")]
    parts = found.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS)))
    ranked = top_n_per_group(top_n_per_group(parts, ["item", "part"], order, best).drop("rank"), ["item"], order, best)
    return ranked.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
