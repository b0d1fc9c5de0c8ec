"""How the tokens of two tokenizers lie over each other, and which ids go together.

Both tokenizers cut the same bytes, so each token is known by where it ends.
Merging the two lists of ends gives everything: an end that both have closes a
group, and every end tells one pair of tokens that overlap. The texts of a
batch form one long merge. Binary searches along its diagonals (a merge path)
cut it into pieces of equal work, whatever the length of a text. Each piece
finds its own overlaps and common ends; groups that run across pieces close
where the next common end is.

How many documents link an id pair is counted over the whole corpus. A bounded
table of the most frequent pairs goes to every worker, which settles most
links where they are; only the rare pairs are joined by a shuffle.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm.piece_codec import MODEL_FILE, tokenizer_folder
from linework.llm.wordhash import utf8_buffer
from linework.session import scratch_path
from linework.sources.tables import read_table

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
#: Where byte-level BPE cuts a text before merging.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Ends that one piece of the merge holds, and bytes of text that are merged together.
PIECE_ENDS = 1 << 18
SLICE_BYTES = 4 << 20
#: Most id pairs in the table that every worker gets.
FREQUENT_PAIRS = 1 << 20


@dataclass
class Tokens:
    """Token ids of several texts, one after the other; text ``i`` has ``ids[first[i]:first[i + 1]]``."""

    ids: np.ndarray
    first: np.ndarray


def _joined(parts: list[np.ndarray]) -> Tokens:
    return Tokens(np.concatenate([np.zeros(0, np.int64), *parts]), np.cumsum([0, *map(len, parts)]))


class Vocabulary:
    """The bytes of every token, by id."""

    def __init__(self, tokens: list[bytes]):
        self.size = np.array([len(t) for t in tokens], dtype=np.int64)
        self.begin = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def text(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of a run of tokens."""
        size = self.size[ids]
        shift = self.begin[ids] - (np.cumsum(size) - size)
        return self.data[np.repeat(shift, size) + np.arange(size.sum())]


class ByteLevelTokenizer:
    """Byte-level BPE from a ``tokenizers`` file; the strings of special tokens are plain text to it."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        # Printable bytes stand for themselves in such a file, the others for the characters from 256 on.
        plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        special = {t["id"] for t in content["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if i not in special}
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            tokens[i] = token
        self.vocabulary = Vocabulary(tokens)
        self.encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> Tokens:
        return _joined([self.encoding.encode_to_numpy(t, disallowed_special=()) for t in texts])


class PieceTokenizer:
    """SentencePiece BPE with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.encoder = SentencePieceProcessor(model_file=path)
        pieces = range(self.encoder.get_piece_size())
        self.vocabulary = Vocabulary([
            bytes([int(self.encoder.id_to_piece(i)[1:-1], 16)]) if self.encoder.is_byte(i)
            else self.encoder.id_to_piece(i).replace("▁", " ").encode() for i in pieces])

    def encode(self, texts: list[str]) -> Tokens:
        return _joined([np.array(ids, dtype=np.int64) for ids in self.encoder.encode(texts, num_threads=1)])


@functools.lru_cache(maxsize=2)
def tokenizers(byte_level_path: str, piece_path: str) -> tuple[ByteLevelTokenizer, PieceTokenizer]:
    """Both tokenizers, loaded once per worker."""
    return ByteLevelTokenizer(byte_level_path), PieceTokenizer(piece_path)


def merge_path(a: np.ndarray, b: np.ndarray, step: int) -> list[tuple[int, int]]:
    """Cut the merge of two sorted arrays into pieces of ``step`` elements: how many of each come before every cut.

    Elements that both arrays have stay in one piece, which may so hold one more.
    """
    cuts = []
    for diagonal in range(0, len(a) + len(b), step):
        low, high = max(0, diagonal - len(b)), min(diagonal, len(a))
        while low < high:
            middle = (low + high) // 2
            if a[middle] <= b[diagonal - middle - 1]:
                low = middle + 1
            else:
                high = middle
        rest = diagonal - low
        cuts.append((low, rest + bool(low and rest < len(b) and a[low - 1] == b[rest])))
    return [*cuts, (len(a), len(b))]


@dataclass
class Alignment:
    """Overlapping tokens ``(left[i], right[i])``, and the last token of either side in every group."""

    left: np.ndarray
    right: np.ndarray
    last_left: np.ndarray
    last_right: np.ndarray


def align_ends(a: np.ndarray, b: np.ndarray, step: int = PIECE_ENDS) -> Alignment:
    """Align two lists of token ends (ascending, no empty token) that cover the same bytes."""
    left, right, last_left, last_right = [], [], [], []
    cuts = merge_path(a, b, step)
    for (i, j), (i_end, j_end) in zip(cuts, cuts[1:]):
        x, y = a[i:i_end], b[j:j_end]
        # Each end is where one overlap stops; the other token of it is the next to end.
        at, back = np.searchsorted(y, x), np.searchsorted(x, y)
        common = np.zeros(len(y), dtype=bool)
        inside = back < len(x)
        common[inside] = x[back[inside]] == y[inside]
        single = np.flatnonzero(~common)
        left += [np.arange(i, i_end), i + back[single]]
        right += [j + at, j + single]
        last_left.append(i + back[common])
        last_right.append(j + np.flatnonzero(common))
    return Alignment(*[np.concatenate([np.zeros(0, np.int64), *parts]) for parts in (left, right, last_left, last_right)])


def _names(size: int, width: int, end: str) -> np.ndarray:
    return np.array([f"{i}{end}" for i in range(size)], dtype=f"S{width}")


class Aligner:
    """Aligns the tokens of two tokenizers over batches of texts."""

    def __init__(self, a: ByteLevelTokenizer, b: PieceTokenizer):
        self.a, self.b = a, b
        sizes = len(a.vocabulary.size), len(b.vocabulary.size)
        width = len(str(max(sizes))) + 1
        # Each id as text, followed by what stands behind it within a group and at its end.
        self.names_a = np.concatenate([_names(sizes[0], width, end) for end in ",|"])
        self.names_b = np.concatenate([_names(sizes[1], width, end) for end in ",;"])

    def _usable(self, texts: list[str]) -> tuple[np.ndarray, Tokens, Tokens]:
        """Which texts both tokenizers give back byte for byte after a space, and the tokens of these."""
        a, b = self.a.encode([" " + t for t in texts]), self.b.encode(texts)
        spaced = [(" " + t).encode() for t in texts]
        size = np.array([len(t) for t in spaced])
        good = np.array([len(t) > 1 for t in spaced])
        for tokens, vocabulary in ((a, self.a.vocabulary), (b, self.b.vocabulary)):
            reached = np.concatenate(([0], np.cumsum(vocabulary.size[tokens.ids])))[tokens.first]
            good &= np.diff(reached) == size
        for tokens, vocabulary in ((a, self.a.vocabulary), (b, self.b.vocabulary)):
            rows = np.flatnonzero(good)
            kept = np.repeat(good, np.diff(tokens.first))
            same = vocabulary.text(tokens.ids[kept]) == np.frombuffer(b"".join([spaced[r] for r in rows]), dtype=np.uint8)
            if not same.all():
                bad = np.searchsorted(np.cumsum(size[rows]), np.flatnonzero(~same), side="right")
                good[rows[bad]] = False
        out = []
        for tokens in (a, b):
            count = np.diff(tokens.first)
            out.append(Tokens(tokens.ids[np.repeat(good, count)], np.concatenate(([0], np.cumsum(count[good])))))
        return good, *out

    def align(self, texts: list[str], digest: bool) -> dict[str, np.ndarray | pa.Array | list]:
        """Per text its numbers of tokens, groups and links, the groups as text or digest, and its different id pairs."""
        good, a, b = self._usable(texts)
        rows = np.flatnonzero(good)
        ends_a, ends_b = np.cumsum(self.a.vocabulary.size[a.ids]), np.cumsum(self.b.vocabulary.size[b.ids])
        found = align_ends(ends_a, ends_b)

        def per_text(numbers: np.ndarray) -> np.ndarray:
            out = np.zeros(len(texts), dtype=np.int64)
            out[rows] = numbers
            return out

        groups = ["" for _ in texts]
        written = self._written(a, b, found)
        for row, start, end in zip(rows.tolist(), a.first + b.first, (a.first + b.first)[1:]):
            line = written[start:end].tobytes().translate(None, b"\0")[:-1]
            groups[row] = sha256(line).hexdigest() if digest else line.decode()

        pairs = a.ids[found.left] * len(self.b.vocabulary.size) + b.ids[found.right]
        text = np.searchsorted(a.first, found.left, side="right") - 1
        bits = (len(self.a.vocabulary.size) * len(self.b.vocabulary.size)).bit_length()
        different, times = np.unique(text << bits | pairs, return_counts=True)
        held = per_text(np.bincount(different >> bits, minlength=len(rows)))
        offsets = pa.array(np.concatenate(([0], np.cumsum(held))), pa.int32())
        last = np.searchsorted(found.last_left, a.first)
        return {
            "n_a": per_text(np.diff(a.first)), "n_b": per_text(np.diff(b.first)), "n_groups": per_text(np.diff(last)),
            "n_links": per_text(np.bincount(text, minlength=len(rows))), "groups": groups,
            "pairs": pa.ListArray.from_arrays(offsets, pa.array(different & ((1 << bits) - 1))),
            "times": pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32))),
        }

    def _written(self, a: Tokens, b: Tokens, found: Alignment) -> np.ndarray:
        """All ids as text in the order of their groups, the ids of ``a`` first in each."""
        out = np.zeros(len(a.ids) + len(b.ids), dtype=self.names_a.dtype)
        for tokens, names, last, other in ((a, self.names_a, found.last_left, np.concatenate(([0], found.last_right + 1))),
                                           (b, self.names_b, found.last_right, found.last_left + 1)):
            ends = np.zeros(len(tokens.ids), dtype=np.int64)
            ends[last] = 1
            out[np.arange(len(ends)) + other[np.cumsum(ends) - ends]] = names[tokens.ids + ends * (len(names) // 2)]
        return out


def align_tokens(docs: DataFrame, byte_level_path: str, piece_path: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                 digest: bool = False) -> DataFrame:
    """The ``keep`` columns and how both tokenizers' tokens of each whole text lie over each other.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and
    overlapping pairs. ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3``, or is
    the SHA-256 of that with ``digest``. ``pairs`` holds each linked id pair
    once, as ``a * (size of the second vocabulary) + b``, and ``times`` how often it is linked.
    Both files must lie at the same paths on every worker. Null and empty texts, and texts whose tokens do not give back the text
    after a space byte for byte, have no tokens: zeros, empty text, empty lists.
    """
    kept = [f"k{i}" for i in range(len(keep))]
    rows = docs.select(*[F.col(c).alias(k) for k, c in zip(kept, keep)], F.col(text).alias("text"))
    schema = ", ".join([*[f"{k} {rows.schema[k].dataType.simpleString()}" for k in kept],
                        "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*tokenizers(byte_level_path, piece_path))
        for batch in batches:
            reached = utf8_buffer(batch.column("text"))[1]
            at = 0
            while at < len(batch):
                end = max(at + 1, int(np.searchsorted(reached, reached[at] + SLICE_BYTES, side="right")) - 1)
                part = batch.slice(at, end - at)
                found = aligner.align([t or "" for t in part.column("text").to_pylist()], digest)
                yield pa.RecordBatch.from_arrays([*[part.column(k) for k in kept], *[v if isinstance(v, pa.Array) else pa.array(v) for v in found.values()]],
                                                 names=[*kept, *found])
                at = end

    found = rows.mapInArrow(align, schema)
    return found.select(*[F.col(k).alias(c) for k, c in zip(kept, keep)], "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times")


def pair_counts(aligned: DataFrame, second_size: int) -> DataFrame:
    """In how many rows each id pair is linked: ``pair``, ``n``, and whether no pair with the same first id has more (``best``)."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    first = F.expr(f"pair div {second_size}")
    # One row per id of the first vocabulary.
    most = counts.groupBy(first.alias("first")).agg(F.max("n").alias("most"))
    return counts.join(most, first == F.col("first")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def frequent_from(counts: DataFrame, limit: int) -> int:
    """The smallest power of two that at most ``limit`` pairs reach."""
    sizes = counts.groupBy(F.length(F.bin("n")).alias("digits")).agg(F.count(F.lit(1)).alias("pairs")).collect()
    least, held = 63, 0
    for row in sorted(sizes, key=lambda r: -r["digits"]):
        held += row["pairs"]
        if held > limit:
            break
        least = row["digits"]
    return 1 << (least - 1)


def with_support(aligned: DataFrame, second_size: int, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` for ``pairs`` and ``times``.

    A pair's count is the number of rows that link it. ``count_sum`` adds the
    counts of all links of a row, ``n_best`` counts the links whose pair has the
    highest count of all pairs with its first id, ties included. Intermediate
    tables are written below the session's checkpoint folder.
    """
    spark = aligned.sparkSession
    folder = scratch_path(spark, "token-alignment")
    columns = [c for c in aligned.columns if c not in ("pairs", "times")]
    names = [f"c{i}" for i in range(len(columns))]
    stored = aligned.select(*[F.col(c).alias(n) for n, c in zip(names, columns)], "pairs", "times", F.monotonically_increasing_id().alias("row"))
    stored.write.option("compression", "zstd").parquet(f"{folder}/aligned")
    stored = spark.read.parquet(f"{folder}/aligned")
    pair_counts(stored, second_size).write.option("compression", "zstd").parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    least = frequent_from(counts, frequent)
    table = counts.where(F.col("n") >= least).toArrow().sort_by("pair")
    shared = spark.sparkContext.broadcast(tuple(table[c].to_numpy() for c in ("pair", "n", "best")))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = shared.value
        for batch in batches:
            lists = batch.column("pairs")
            first = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            wanted, times = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy().astype(np.int64)
            known = np.zeros(len(wanted), dtype=bool)
            totals = np.zeros((2, len(wanted) + 1), dtype=np.int64)
            if len(pair):
                at = np.minimum(np.searchsorted(pair, wanted), len(pair) - 1)
                known = pair[at] == wanted
                totals[0, 1:] = np.cumsum(times * known * best[at])
                totals[1, 1:] = np.cumsum(times * known * n[at])
            rare = np.concatenate(([0], np.cumsum(~known)))[first]
            offsets = pa.array(rare.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *[pa.array(np.diff(t[first])) for t in totals],
                 pa.ListArray.from_arrays(offsets, pa.array(wanted[~known])), pa.ListArray.from_arrays(offsets, pa.array(times[~known]))],
                names=["row", "n_best", "count_sum", "pairs", "times"])

    looked_up = stored.select("row", "pairs", "times").mapInArrow(look_up, "row long, n_best long, count_sum long, pairs array<long>, times array<long>")
    looked_up.write.option("compression", "zstd").parquet(f"{folder}/looked-up")
    looked_up = spark.read.parquet(f"{folder}/looked-up")
    rare = looked_up.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times")
    joined = rare.join(counts.where(F.col("n") < least), F.col("pairs") == F.col("pair")).select(
        "row", F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum"))
    totals = looked_up.select("row", "n_best", "count_sum").unionByName(joined).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return stored.join(totals, "row").select(*[F.col(n).alias(c) for n, c in zip(names, columns)], "n_best", "count_sum")


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both tokenizers' tokens of every document aligned, with digests of the groups."""
    folder = tokenizer_folder()
    paths = f"{folder}/{BYTE_LEVEL_FILE}", f"{folder}/{MODEL_FILE}"
    aligned = align_tokens(read_table(spark, data_dir, "documents"), *paths, digest=True)
    found = with_support(aligned, len(tokenizers(*paths)[1].vocabulary.size))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
