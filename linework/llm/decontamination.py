"""Search for benchmark items inside documents.

A short item has next to no Jaccard similarity with a long document, so a
MinHash of the whole document cannot find it. Items are therefore partitioned
by size, and for each size class documents are looked at through overlapping
windows about twice as long as the items. A window that holds an item shares
enough of its shingles for one of ``HASHES`` minima to agree (a miss has a
chance below one in ten thousand). Every candidate is then verified: the exact
share of the item's shingles that occur in the document.

Only windows that hold enough shingles of any item get a signature; the others
could not contain one. An item may also be spread over a document, with other
text between its parts. Its own minima then still occur somewhere, so every item
with a minimum among the document's shingles is verified as well. Items of
fewer than five words are a single shingle, which is looked up as such. Items are taken in blocks of bounded size, and each
block is compared with all documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from linework.llm.wordhash import mix, shingle_hashes, word_hashes
from linework.sources.tables import read_table

SHINGLE_WORDS = 5
CONTAINED_FROM = 0.8
HASHES = 48
#: Bytes of item texts in one block; a block's index is sent to every executor.
BLOCK_BYTES = 8 << 20
_FILTER_BITS = 22


class ItemIndex:
    """Signatures and shingles of one block of items."""

    def __init__(self, ids: list, texts: pa.Array, contained_from: float):
        words, first = word_hashes(pc.utf8_lower(texts))
        sets = [np.unique(shingle_hashes(words[a:b], SHINGLE_WORDS)) for a, b in zip(first[:-1], first[1:])]
        kept = [i for i, s in enumerate(sets) if len(s)]
        self.ids = [ids[i] for i in kept]
        sets = [sets[i] for i in kept]
        self.contained_from = contained_from
        self.shingles = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]))
        self.members = [np.searchsorted(self.shingles, s) for s in sets]
        sizes = [min(int(n), SHINGLE_WORDS) for n in np.diff(first)[kept]]
        #: Lengths of shingles below five words, and the items that are one such shingle.
        self.lengths = sorted({n for n in sizes if n < SHINGLE_WORDS})
        self.short: dict[tuple[int, int], list[int]] = defaultdict(list)
        #: Items by each shingle that is a minimum of theirs.
        self.least: dict[int, set[int]] = defaultdict(set)
        self.filter = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.filter[self.shingles >> np.uint64(64 - _FILTER_BITS)] = True
        self.seeds = mix(np.arange(1, HASHES + 1, dtype=np.uint64))
        #: Per size class: shingles a window must share at least, and the items with each minimum.
        self.classes: dict[int, tuple[int, dict[tuple[int, int], list[int]]]] = {}
        for i, s in enumerate(sets):
            if sizes[i] < SHINGLE_WORDS:
                self.short[sizes[i], int(self.members[i][0])].append(i)
                continue
            for place in np.unique(mix(s[:, None] ^ self.seeds).argmin(axis=0)).tolist():
                self.least[int(self.members[i][place])].add(i)
            size = 1 << (len(s) - 1).bit_length()
            least, minima = self.classes.get(size, (len(s), defaultdict(list)))
            for key in enumerate(self._minima(s)):
                minima[key].append(i)
            self.classes[size] = min(least, len(s)), minima

    def _minima(self, shingles: np.ndarray) -> list[int]:
        return mix(shingles[:, None] ^ self.seeds).min(axis=0).tolist()

    def _search(self, shingles: np.ndarray, places: np.ndarray, found: np.ndarray) -> Iterator[tuple[int, float]]:
        """Items in one document; ``places`` and ``found`` say where it has which shingles of the index."""
        held, tested = np.unique(found), set()

        def verified(items: Iterable[int]) -> Iterator[tuple[int, float]]:
            for item in items:
                if item not in tested:
                    tested.add(item)
                    share = np.isin(self.members[item], held, assume_unique=True).mean()
                    if share >= self.contained_from:
                        yield item, float(share)

        for size, (least, minima) in self.classes.items():
            blocks, n = np.unique(places // size, return_counts=True)
            counts = dict(zip(blocks.tolist(), n.tolist()))
            for b in sorted({*counts, *(b - 1 for b in counts if b)}):
                if counts.get(b, 0) + counts.get(b + 1, 0) >= self.contained_from * least:
                    for key in enumerate(self._minima(shingles[b * size:(b + 2) * size])):
                        yield from verified(minima.get(key, ()))
        for shingle in held.tolist():
            yield from verified(self.least.get(shingle, ()))

    def _hits(self, words: np.ndarray, first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All runs of ``k`` words, and where one of the index starts: its place among all words, its number and its row."""
        # Runs of all rows at once; those that run into the next row are passed over below.
        every = shingle_hashes(words, k) if len(words) >= k else np.zeros(0, np.uint64)
        hits = np.flatnonzero(self.filter[every >> np.uint64(64 - _FILTER_BITS)])
        index = np.minimum(np.searchsorted(self.shingles, every[hits]), len(self.shingles) - 1)
        exact = self.shingles[index] == every[hits]
        hits, index = hits[exact], index[exact]
        row = np.searchsorted(first, hits, side="right") - 1
        inside = hits + k <= first[row + 1]
        return every, hits[inside], index[inside], row[inside]

    def search(self, column: pa.Array) -> Iterator[tuple[int, int, float]]:
        """``(row, item, share)`` for every item that a row's text contains."""
        words, first = word_hashes(pc.utf8_lower(column))
        if not len(words) or not len(self.shingles):
            return
        every, hits, index, row = self._hits(words, first, SHINGLE_WORDS)
        rows, begin = np.unique(row, return_index=True)
        for r, a, b in zip(rows.tolist(), begin, [*begin[1:], len(row)]):
            own = every[first[r]:first[r + 1] - SHINGLE_WORDS + 1]
            for item, share in self._search(own, hits[a:b] - first[r], index[a:b]):
                yield r, item, share
        for k in self.lengths:
            _, _, index, row = self._hits(words, first, k)
            for r, shingle in sorted(set(zip(row.tolist(), index.tolist()))):
                for item in self.short.get((k, shingle), ()):
                    yield r, item, 1.0


def item_blocks(items: DataFrame, item_id: str, text: str, contained_from: float, block_bytes: int) -> Iterator[ItemIndex]:
    """Indexes over all items, each made from about ``block_bytes`` of their texts."""
    rows = items.select(F.col(item_id).alias("id"), F.col(text).alias("text")).where("text is not null")
    total = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = total // block_bytes + 1
    for b in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("text", "id"), F.lit(blocks)) == b).toArrow()
        yield ItemIndex(part["id"].to_pylist(), part["text"].combine_chunks(), contained_from)


def find_items(docs: DataFrame, items: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), item_id: str = "item_id",
               item_text: str = "text", contained_from: float = CONTAINED_FROM, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document and item it contains: the ``keep`` columns, ``item_id`` and ``containment``.

    Words are compared without case. An item is contained when at least
    ``contained_from`` of its distinct shingles of five words occur in the
    document, wherever they lie. Items with fewer words are found where all
    their words follow each other. Null and empty texts contain nothing and
    are contained nowhere.
    """
    kept = [f"k{i}" for i in range(len(keep))]
    rows = docs.select(*[F.col(c).alias(k) for k, c in zip(kept, keep)], F.col(text).alias("text")).where("text is not null")
    schema = ", ".join([*[f"{k} {rows.schema[k].dataType.simpleString()}" for k in kept],
                        f"item {items.schema[item_id].dataType.simpleString()}, containment double"])
    item_type = to_arrow_type(items.schema[item_id].dataType)
    found = None
    for index in item_blocks(items, item_id, item_text, contained_from, block_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matches = list(shared.value.search(batch.column("text")))
                if matches:
                    row, item, share = zip(*matches)
                    ids = shared.value.ids
                    yield pa.RecordBatch.from_arrays(
                        [*[batch.column(k).take(pa.array(row)) for k in kept], pa.array([ids[i] for i in item], item_type), pa.array(share)],
                        names=[*kept, "item", "containment"])

        part = rows.mapInArrow(search, schema)
        found = part if found is None else found.unionByName(part)
    return found.select(*[F.col(k).alias(c) for k, c in zip(kept, keep)], F.col("item").alias("item_id"), "containment")


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
                      contained_from: float = CONTAINED_FROM, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` without the rows whose text contains an item, decided where the rows lie."""
    for index in item_blocks(items, item_id, item_text, contained_from, block_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clear = np.ones(len(batch), dtype=bool)
                clear[[row for row, _, _ in shared.value.search(batch.column(text))]] = False
                yield batch.filter(pa.array(clear))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the share of it that is there."""
    return find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
