"""Groups of documents whose sets of word n-grams are nearly the same.

Two documents are linked when the Jaccard similarity of their n-gram sets
reaches a threshold; the result is the connected groups of these links.

All n-grams stand in one global order, from rare to frequent. Two linked sets
always share an n-gram in the short beginning of each (the prefix), which is
where candidates come from. The global order is cut into fragments of equal
weight, and every set with it: how much a candidate pair has in common is
counted in each fragment separately and summed per pair. A task so never holds
more than one fragment of two sets, however long the texts are.

Copies count as one set. In a large group of near copies most sets share their
prefixes, so comparing all pairs is out of the question. Each prefix n-gram
first compares its sets with a few leaders, which already connects most of the
group. What remains are pairs between sets that are still in different
groups. These are all compared.

Before any set is moved for a pair, a check that cannot lose a link passes over
pairs of unlike sets: each set has a vector of parity bits, and two vectors
never differ in more bits than the sets do in n-grams. The vector has at least
as many bits as the set has n-grams; the first check folds it to 512 of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from linework.llm.wordhash import mix, shingle_hashes, word_hashes
from linework.operators.graph import connected_components
from linework.session import scratch_path
from linework.sources.tables import read_table

SIMILAR_PERCENT = 85
NGRAM_WORDS = 4
FRAGMENTS = 4
#: Leaders that the sets of each prefix n-gram are compared with before the remaining pairs are.
LEADERS = 12
#: Numbers of counters for n-gram frequencies, and of bits to recognise sets with candidates; both only save work.
_BUCKET_BITS, _FILTER_BITS = 19, 26
_CODE_BYTES = 6
_PARITIES = [f"s{i}" for i in range(8)]
_FOLDED_BYTES = 8 * len(_PARITIES)


@dataclass
class GlobalOrder:
    """Ranks n-grams by how frequent their bucket is, and cuts the ranks into fragments."""

    classes: np.ndarray
    cuts: np.ndarray
    words: int
    percent: int

    @classmethod
    def count(cls, docs: DataFrame, text: str, words: int, percent: int, fragments: int) -> GlobalOrder:
        """Count the n-grams of all texts in buckets; every order gives the same result, this one the fewest candidates."""

        def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(1 << _BUCKET_BITS, dtype=np.int64)
            for batch in batches:
                hashes, first = word_hashes(batch.column(0), lower=True)
                for _, grams in _row_shingles(hashes, first, words):
                    total += np.bincount((grams >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64), minlength=len(total))
            held = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

        rows = docs.select(text).where(F.col(text).isNotNull()).mapInArrow(buckets, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
        counts = np.zeros(1 << _BUCKET_BITS)
        counts[rows["bucket"].to_numpy(np.int64)] = rows["n"]
        # Rare n-grams fill all buckets about equally. What a bucket has beyond the spread to expect belongs to a frequent one.
        usual = max(1.0, float(np.median(counts)))
        classes = np.clip(2 * np.log2(np.maximum(counts - usual, 1) / np.sqrt(usual)) - 2, 0, 63).astype(np.int64)
        order = np.lexsort((np.arange(len(counts)), classes))
        reached = np.searchsorted(np.cumsum(counts[order]), counts.sum() * np.arange(1, fragments) / fragments)
        edge = order[np.minimum(reached, len(order) - 1)]
        return cls(classes, (classes[edge] << 57) | (edge << (57 - _BUCKET_BITS)), words, percent)

    def sets(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        """Row number and ordered set of ranks for each row with words. Ranks tell n-grams apart by 57 bits of hash."""
        hashes, first = word_hashes(column, lower=True)
        for row, grams in _row_shingles(hashes, first, self.words):
            bucket = (grams >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)
            yield row, np.unique((self.classes[bucket] << 57) | (grams >> np.uint64(7)).astype(np.int64))


def _row_shingles(hashes: np.ndarray, first: np.ndarray, words: int) -> Iterator[tuple[int, np.ndarray]]:
    for row in np.flatnonzero(np.diff(first)).tolist():
        yield row, shingle_hashes(hashes[first[row]:first[row + 1]], words)


def _digest(ranks: np.ndarray) -> int:
    return int(mix(mix(ranks.view(np.uint64)).sum(keepdims=True) + np.uint64(len(ranks)))[0].view(np.int64))


def parity_bits(ranks: np.ndarray) -> np.ndarray:
    """Packed parities of how many n-grams fall on each bit; as many bits as n-grams, up to a power of two, at least 512."""
    size = max(8 * _FOLDED_BYTES, 1 << (len(ranks) - 1).bit_length())
    return np.packbits((np.bincount((mix(ranks.view(np.uint64)) & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1).astype(np.uint8))


def fold(bits: np.ndarray, size: int) -> np.ndarray:
    """The vector that the same set has with ``size`` bytes."""
    while len(bits) > size:
        bits = bits[:len(bits) // 2] ^ bits[len(bits) // 2:]
    return bits


def describe_sets(docs: DataFrame, order: GlobalOrder, doc_id: str, text: str) -> DataFrame:
    """Per row: ``id``, ``n`` (set size), ``node`` (digest of the set, null if empty), its ``prefix``,
    parity bits folded to 512, all of them in ``bits`` if there are more, and ``copy`` (hash of the text)."""
    shared = docs.sparkSession.sparkContext.broadcast(order)
    id_type = docs.schema[doc_id].dataType
    arrow_id = to_arrow_type(id_type)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        o = shared.value
        for batch in batches:
            size, node, prefix, every = [0] * len(batch), [None] * len(batch), [None] * len(batch), [None] * len(batch)
            parity = np.zeros((len(batch), len(_PARITIES)), dtype=np.int64)
            for row, ranks in o.sets(batch.column("text")):
                n = len(ranks)
                size[row], node[row] = n, _digest(ranks)
                prefix[row] = ranks[:n - -(-o.percent * n // 100) + 1]
                bits = parity_bits(ranks)
                parity[row] = fold(bits, _FOLDED_BYTES).view(np.int64)
                every[row] = bits.tobytes() if len(bits) > _FOLDED_BYTES else None
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").cast(arrow_id), pa.array(size, pa.int64()), pa.array(node, pa.int64()), pa.array(prefix, pa.list_(pa.int64())),
                 *[pa.array(parity[:, i]) for i in range(len(_PARITIES))], batch.column("copy"), pa.array(every, pa.binary())],
                names=["id", "n", "node", "prefix", *_PARITIES, "copy", "bits"])

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("copy"))
    return rows.mapInArrow(describe, f"id {id_type.simpleString()}, n long, node long, prefix array<long>, " + ", ".join(f"{s} long" for s in [*_PARITIES, "copy"]) + ", bits binary")


def cut_sets(docs: DataFrame, order: GlobalOrder, text: str, wanted: DataFrame) -> DataFrame:
    """The sets of all texts whose hash is a ``copy`` in ``wanted`` (and perhaps a few more), cut into fragments: ``node``, ``parts``.

    Few documents have a near copy, so sets are made from the texts again instead
    of being stored for all. A bit map of the wanted hashes passes over most
    others before they are cut into words.
    """
    spot = F.shiftrightunsigned("copy", 64 - _FILTER_BITS)
    words = wanted.select(F.shiftright(spot, 6).alias("word"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(copy, {64 - _FILTER_BITS}) & 63 as int))").alias("bit"))
    held = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    bitmap = np.zeros(1 << (_FILTER_BITS - 6), dtype=np.uint64)
    bitmap[held["word"].to_numpy(np.int64)] = held["bits"].to_numpy(np.int64).view(np.uint64)
    shared = docs.sparkSession.sparkContext.broadcast((order, bitmap))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        o, bits = shared.value
        for batch in batches:
            spots = batch.column("copy").to_numpy().view(np.uint64) >> np.uint64(64 - _FILTER_BITS)
            held = (bits[spots >> np.uint64(6)] >> (spots & np.uint64(63)) & np.uint64(1)).astype(bool)
            if not held.any():
                continue
            nodes, parts = [], []
            for _, ranks in o.sets(batch.column("text").filter(pa.array(held))):
                codes = (mix(ranks.view(np.uint64)) >> np.uint64(64 - 8 * _CODE_BYTES)).view(np.uint8).reshape(-1, 8)[:, :_CODE_BYTES]
                nodes.append(_digest(ranks))
                parts.append([p.tobytes() for p in np.split(codes, np.searchsorted(ranks, o.cuts))])
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(parts, pa.list_(pa.binary()))], names=["node", "parts"])

    rows = docs.select(F.col(text).alias("text"), F.xxhash64(text).alias("copy")).where("text is not null").mapInArrow(cut, "node long, parts array<binary>")
    return rows.groupBy("node").agg(F.first("parts").alias("parts"))


def _codes(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // _CODE_BYTES, 8), dtype=np.uint8)
    out[:, :_CODE_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, _CODE_BYTES)
    return out.view(np.int64).ravel()


def linked_pairs(pairs: DataFrame, docs: DataFrame, order: GlobalOrder, text: str) -> DataFrame:
    """Those ``pairs`` (``a``, ``b``, their set sizes and text hashes) that reach the threshold, by summed partial overlaps."""
    percent = order.percent
    sets = cut_sets(docs, order, text, pairs.select(F.explode(F.array("copy_a", "copy_b")).alias("copy")))

    def overlap(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            common = [len(np.intersect1d(_codes(x), _codes(y), assume_unique=True)) for x, y in zip(batch["x"], batch["y"])]
            yield batch[["a", "b", "n_a", "n_b"]].assign(common=common)

    left = pairs.join(sets.withColumnRenamed("node", "a"), "a").select("a", "b", "n_a", "n_b", F.posexplode("parts").alias("fragment", "x"))
    both = left.join(sets.select(F.col("node").alias("b"), F.col("parts").alias("other")), "b").select(
        "a", "b", "n_a", "n_b", "x", F.get("other", F.col("fragment")).alias("y"))
    counted = both.where("length(x) > 0 and length(y) > 0").mapInPandas(overlap, "a long, b long, n_a long, n_b long, common long")
    summed = counted.groupBy("a", "b").agg(F.sum("common").alias("c"), F.first("n_a").alias("n_a"), F.first("n_b").alias("n_b"))
    return summed.where(F.col("c") * 100 >= percent * (F.col("n_a") + F.col("n_b") - F.col("c"))).select("a", "b")


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes and parity bits allow a link: a necessary condition."""
    n_a, n_b = F.col(f"{a}.n"), F.col(f"{b}.n")
    differing = sum((F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in _PARITIES), F.lit(0))
    return (F.least(n_a, n_b) * 100 >= percent * F.greatest(n_a, n_b)) & (differing * (100 + percent) <= (100 - percent) * (n_a + n_b))


def _early_enough(a: str, b: str, percent: int) -> Column:
    """Whether the shared n-gram can be the first that linked sets have in common: enough others must follow it in both."""
    common = F.ceil(percent * (F.col(f"{a}.n") + F.col(f"{b}.n")) / (100 + percent))
    return (F.col(f"{a}.n") - F.col(f"{a}.at") >= common) & (F.col(f"{b}.n") - F.col(f"{b}.at") >= common)


def possible_links(pairs: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """``pairs`` without those that the whole parity vectors rule out. Sets of up to 512 n-grams have no more bits than were compared before."""
    bits = described.where("bits is not null").groupBy("node").agg(F.first("bits").alias("bits"))
    both = pairs.join(bits.select(F.col("node").alias("a"), F.col("bits").alias("x")), "a", "left").join(
        bits.select(F.col("node").alias("b"), F.col("bits").alias("y")), "b", "left")

    columns = pairs.columns

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            possible = np.ones(len(batch), dtype=bool)
            total = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
            for i, (x, y) in enumerate(zip(batch.column("x"), batch.column("y"))):
                if x.is_valid and y.is_valid:
                    one, other = (np.frombuffer(v.as_buffer(), dtype=np.uint8) for v in (x, y))
                    size = min(len(one), len(other))
                    differing = int(np.bitwise_count(fold(one, size) ^ fold(other, size)).sum())
                    possible[i] = differing * (100 + percent) <= (100 - percent) * total[i]
            yield batch.select(columns).filter(pa.array(possible))

    return both.mapInArrow(compare, pairs.schema)


def _facts() -> list[Column]:
    """Set sizes and text hashes of the pair ``p`` and ``q``."""
    return [F.col(f"{side}.{fact}").alias(f"{fact}_{end}") for side, end in (("p", "a"), ("q", "b")) for fact in ("n", "copy")]


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = NGRAM_WORDS, percent: int = SIMILAR_PERCENT,
                   fragments: int = FRAGMENTS, leaders: int = LEADERS) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles`` (size of its n-gram set) and ``component_id`` (smallest id in its group).

    A text with fewer than ``words`` words has one n-gram, all of it. Null and
    empty texts and texts without words have none and stay alone. Letters A to
    Z are compared without case. Null ids count as larger than all others.
    Intermediate tables are written below the session's checkpoint folder.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "similar-groups")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    order = GlobalOrder.count(docs, text, words, percent, fragments)
    described = stored(describe_sets(docs, order, doc_id, text), "sets")
    entries = described.where("node is not null").select(F.posexplode("prefix").alias("at", "rank"), "node")
    shared = entries.groupBy("rank").agg(F.min("node").alias("lo"), F.max("node").alias("hi")).where("lo < hi").select("rank")
    postings = stored(entries.join(shared, "rank").distinct(), "postings")
    # One text stands for all that have the same set; the smallest hash, so that every use of this plan picks the same.
    info = described.where("node is not null").groupBy("node").agg(F.min("copy").alias("copy"), *[F.min(c).alias(c) for c in ["n", *_PARITIES]])

    # Small groups have fewer leaders than that, so they are not compared twice.
    chosen = F.array_distinct(F.array(*[F.min(F.struct(F.xxhash64("node", F.lit(i)), "node"))["node"] for i in range(leaders)]))
    led = postings.join(postings.groupBy("rank").agg(chosen.alias("leaders")), "rank").select("node", F.explode("leaders").alias("leader"))
    pairs = led.where("node != leader").select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()
    pairs = pairs.join(info.alias("p"), F.col("a") == F.col("p.node")).join(info.alias("q"), F.col("b") == F.col("q.node")).where(_may_link("p", "q", percent))
    pairs = stored(possible_links(pairs.select("a", "b", *_facts()), described, percent), "led")
    links = stored(linked_pairs(pairs, docs, order, text), "led-links")

    labels = connected_components(links, "a", "b")
    grouped = postings.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = grouped.groupBy("rank").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi").select("rank")
    rest = grouped.join(apart, "rank").join(info, "node")
    pairs = rest.alias("p").join(rest.alias("q"), (F.col("p.rank") == F.col("q.rank")) & (F.col("p.component") < F.col("q.component"))
                                   & _may_link("p", "q", percent) & _early_enough("p", "q", percent))
    pairs = pairs.select(F.col("p.node").alias("a"), F.col("q.node").alias("b"), *_facts()).distinct()
    pairs = stored(possible_links(pairs, described, percent), "rest")
    more = stored(linked_pairs(pairs, docs, order, text), "rest-links")
    # Groups found so far shrink to stars, so only the new links make further rounds.
    stars = labels.where("node != component").select(F.col("node").alias("a"), F.col("component").alias("b"))
    labels = connected_components(stars.unionByName(more), "a", "b")

    placed = described.select("id", "n", "node").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = placed.where("component is not null").groupBy("component").agg(F.min("id").alias("least"))
    return placed.join(least, "component", "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("least", "id").alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return similar_groups(read_table(spark, data_dir, "documents"))


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near copies, by n-grams of ``words`` words.

    The smallest ``doc_id`` stays; rows without an id only where none of the
    group has one. Rows that repeat an id and text are dropped as well. Rows
    without words stay.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]
    plain = docs.toDF(*names)
    own, body = F.col(names[docs.columns.index(doc_id)]), F.col(names[docs.columns.index(text)])
    # A key that no two different documents share, whatever their ids; those without an id come last.
    plain = plain.withColumn("key", F.struct(own.isNull().alias("unnamed"), own.alias("id"), F.xxhash64(body).alias("digest")))
    groups = similar_groups(plain.select("key", body.alias("text")), "key", "text", words, percent)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select(F.to_json("doc_id", {"ignoreNullFields": "false"}).alias("row")).distinct()
    rows = plain.withColumn("row", F.to_json("key", {"ignoreNullFields": "false"})).join(kept, "row", "left_semi")
    return rows.dropDuplicates(["row"]).select(*[F.col(n).alias(c) for n, c in zip(names, docs.columns)])
