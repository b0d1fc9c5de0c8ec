"""Word and shingle hashes of whole Arrow string columns, computed with numpy.

Words are maximal runs of bytes outside a class of ASCII bytes, by default the
white space ``[\\x20\\x09-\\x0D]``. A word's hash is a polynomial over its bytes
modulo 2**64, read off running sums, so no Python string is made per word. The
running sums are taken over slices of a few megabytes that end between words,
so memory stays bounded by the word hashes themselves however long a text is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Bytes that stand between words: white space; or everything in ASCII but letters and digits.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
SIGNS = np.arange(256) < 0x80
SIGNS[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def utf8_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's text bytes and each row's start offset (one more offset than rows; null: empty)."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(column: pa.Array, lower: bool = False, between: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in row order, and the index of each row's first word (one more than rows).

    ``between`` tells for every byte whether it separates words.
    """
    raw, offsets = utf8_buffer(column)
    hashes, begins = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    is_row_start = np.zeros(len(raw) + 1, dtype=bool)
    is_row_start[offsets] = True
    at, powers, inverse = 0, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    while at < len(raw):
        end = min(at + SLICE_BYTES, len(raw))
        while end < len(raw) and not (is_row_start[end] or between[raw[end]]):
            rest = between[raw[end:end + 4096]] | is_row_start[end:end + len(raw[end:end + 4096])]
            end += int(rest.argmax()) if rest.any() else len(rest)
        part = raw[at:end]
        inside = ~between[part]
        edge = is_row_start[at:end + 1]
        before = np.concatenate(([False], inside[:-1])) & ~edge[:-1]
        after = np.concatenate((inside[1:], [False])) & ~edge[1:]
        starts = np.flatnonzero(inside & ~before)
        ends = np.flatnonzero(inside & ~after) + 1
        if len(starts):
            if len(powers) < len(part):
                powers, inverse = _powers(_BASE, len(part)), _powers(_INVERSE, len(part))
            chars = (_LOWER[part] if lower else part).astype(np.uint64) + np.uint64(1)
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(chars * powers[:len(part)], dtype=np.uint64)))
            hashes.append(mix((sums[ends] - sums[starts]) * inverse[starts]))
            begins.append(starts + at)
        at = end
    words = np.concatenate(hashes)
    return words, np.searchsorted(np.concatenate(begins), offsets, side="left")


def shingle_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all runs of ``k`` consecutive words; fewer than ``k`` words give one shingle, none give none."""
    if not len(words):
        return words
    if len(words) < k:
        k = len(words)
    n = len(words) - k + 1
    total = np.full(n, k, dtype=np.uint64)
    for i in range(k):
        total = total * np.uint64(0xD1342543DE82EF95) + words[i:i + n]
    return mix(total)
