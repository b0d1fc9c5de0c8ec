"""Exact byte-pair encoding and decoding with a SentencePiece model file.

Encoding keeps a table over the prefixes of a text: for each prefix, the last
piece of its encoding. That piece is unique. An automaton over the vocabulary
gives the pieces that end at a position; the right one is the piece whose
left neighbour, the last piece of the prefix before it, would not merge with
it differently. Whether two pieces can stand side by side depends on these two
alone and is remembered. Reading the table from the end gives the pieces.

No piece of such a model has a word mark after another character, so merges
never cross the start of a word. Texts are therefore cut there, and words seen
before in a task are looked up instead of encoded again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.sources.tables import read_table

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Words whose pieces a task remembers; it starts afresh beyond that.
REMEMBERED_WORDS = 300_000
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceCodec:
    """Encodes and decodes texts with the vocabulary of a SentencePiece BPE model.

    The model must have byte fallback, an identity normaliser, a word mark
    added in front and no pieces defined by the user.
    """

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.byte_ids = [0] * 256
        self.pieces: list[bytes] = []
        for i in range(library.get_piece_size()):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.pieces.append(bytes([int(piece[3:5], 16)]))
            elif library.is_control(i) or library.is_unknown(i):
                self.pieces.append(b"")
            else:
                self.ids[piece] = i
                self.scores[piece] = library.get_score(i)
                self.pieces.append(piece.replace(SPACE, " ").encode())
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("the model has pieces that cross the start of a word")
        if any(c not in self.ids for p in self.ids for c in p):
            raise ValueError("the model has pieces with characters that are no pieces themselves")
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if self.merge(piece) == [piece]:
                self.automaton.add_word(piece, (len(piece), self.ids[piece]))
        self.automaton.make_automaton()
        self.by_id = {i: piece for piece, i in self.ids.items()}
        self.lengths = {i: len(piece) for i, piece in self.by_id.items()}
        self.side_by_side = _Neighbours(self)
        self.words = _Words(self)

    def merge(self, text: str) -> list[str]:
        """The defining procedure: join the best-scored neighbours, leftmost first, until none can be joined."""
        parts, score, never = list(text), self.scores.get, float("-inf")
        gains = [score(a + b, never) for a, b in zip(parts, parts[1:])]
        while gains and (best := max(gains)) > never:
            i = gains.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del gains[i]
            if i:
                gains[i - 1] = score(parts[i - 1] + parts[i], never)
            if i < len(gains):
                gains[i] = score(parts[i] + parts[i + 1], never)
        return parts

    def encode_word(self, word: str) -> list[int]:
        """Ids of one stretch of text that starts at a word mark."""
        # The last piece of each prefix; 0 for a character outside the vocabulary, which merges with nothing.
        last = [0] * len(word)
        done, fits = -1, self.side_by_side
        for end, (length, piece) in self.automaton.iter(word):
            if end != done:
                start = end - length
                if start < 0 or not last[start] or fits[last[start] << 32 | piece]:
                    last[end], done = piece, end
        ids, end, lengths = [], len(word) - 1, self.lengths
        while end >= 0:
            piece = last[end]
            if piece:
                ids.append(piece)
                end -= lengths[piece]
            else:
                ids.extend([self.byte_ids[b] for b in reversed(word[end].encode())])
                end -= 1
        return ids[::-1]

    def words_of(self, text: str) -> list[str]:
        """``text`` with a word mark in front, cut before each word's marks; empty for an empty text."""
        return _WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def encode(self, text: str) -> list[int]:
        """The ids of ``text``, as the library's ``encode`` gives them."""
        return list(chain.from_iterable([self.words[w][0] for w in self.words_of(text)]))

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``: pieces joined, bytes put back together, the added word mark removed."""
        return self.spelled(ids).removeprefix(b" ").decode("utf-8", "replace")

    def spelled(self, ids: Iterable[int]) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join([self.pieces[i] for i in ids])

    def digests(self, text: str) -> tuple[list[int], str, str]:
        """The ids, digest of the ids in decimal joined by commas, and digest of the text decoded from them."""
        found = [self.words[w] for w in self.words_of(text)]
        if not found:
            return [], hashlib.sha256(b"").hexdigest(), hashlib.sha256(b"").hexdigest()
        ids, decimal, spelled = zip(*found)
        decoded = b"".join(spelled).removeprefix(b" ")
        return list(chain.from_iterable(ids)), hashlib.sha256(b",".join(decimal)).hexdigest(), hashlib.sha256(decoded).hexdigest()


class _Neighbours(dict):
    """Whether two pieces, given as ``left << 32 | right``, stay apart when they stand side by side."""

    def __init__(self, codec: PieceCodec):
        super().__init__()
        self.codec = codec

    def __missing__(self, key: int) -> bool:
        pair = [self.codec.by_id[key >> 32], self.codec.by_id[key & 0xFFFFFFFF]]
        if len(self) >= 4 * REMEMBERED_WORDS:
            self.clear()
        self[key] = apart = self.codec.merge("".join(pair)) == pair
        return apart


class _Words(dict):
    """Remembers, for words met before, their ids, these in decimal, and the bytes decoded from them."""

    def __init__(self, codec: PieceCodec):
        super().__init__()
        self.codec = codec

    def __missing__(self, word: str) -> tuple[tuple[int, ...], bytes, bytes]:
        # Tuples of plain values cost the garbage collector nothing, however many are remembered.
        ids = tuple(self.codec.encode_word(word))
        entry = ids, ",".join(map(str, ids)).encode(), self.codec.spelled(ids)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(word) < 64:
            self[word] = entry
        return entry


@lru_cache(maxsize=1)
def _codec_of_worker(path: str) -> PieceCodec:
    """The codec of a model file, with the words it remembers, for all tasks that a worker process runs."""
    with open(path, "rb") as f:
        return PieceCodec(f.read())


def with_pieces(docs: DataFrame, model_path: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                with_ids: bool = True) -> DataFrame:
    """The ``keep`` columns, the ids of each whole text, their number and digest, and the digest of the decoded text.

    A null text counts as empty: no ids. Columns: ``ids`` (array, unless
    ``with_ids`` is off), ``n_tokens``, ``ids_sha256`` over the decimal ids
    joined by commas, ``decoded_sha256`` over the decoded text in UTF-8.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(model_path)
    name = model_path.rstrip("/").rpartition("/")[2]
    rows = docs.select(*[F.col(c).alias(f"k{i}") for i, c in enumerate(keep)], F.coalesce(F.col(text), F.lit("")).alias("text"))
    kept = [f"k{i} {rows.schema[f'k{i}'].dataType.simpleString()}" for i in range(len(keep))]
    schema = ", ".join([*kept, *["ids array<int>"] * with_ids, "n_tokens long, ids_sha256 string, decoded_sha256 string"])

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = _codec_of_worker(SparkFiles.get(name))
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                out = {c: part[c] for c in part.columns if c != "text"}
                found, ids, decoded = zip(*map(codec.digests, part["text"]))
                if with_ids:
                    out["ids"] = [np.array(f, dtype=np.int32) for f in found]
                yield pd.DataFrame(out | {"n_tokens": list(map(len, found)), "ids_sha256": ids, "decoded_sha256": decoded})
        # The worker lives on, and other jobs need the memory.
        codec.words.clear()

    found = rows.mapInPandas(encode, schema)
    return found.select(*[F.col(f"k{i}").alias(c) for i, c in enumerate(keep)],
                        *[c for c in found.columns if c not in {f"k{i}" for i in range(len(keep))}])


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document; the folder of the model defaults to ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or tokenizer_folder()
    found = with_pieces(read_table(spark, data_dir, "documents"), f"{folder}/{MODEL_FILE}", with_ids=False)
    return found.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def tokenizer_folder() -> str:
    """The folder of tokenizer files that the environment names."""
    import os

    return os.environ["TOKENIZER_DIR"].rstrip("/")
