"""Word hashes of whole texts, computed on Arrow buffers with NumPy.

A word is a maximal run of bytes that are not separators. All separators are ASCII, so
working on UTF-8 bytes gives the same words as working on code points. Texts are handled
in blocks of bounded size, also within one very long text, so memory doesn't follow the
length of a document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 16
_FACTOR = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1

#: White space that separates words: blank, tab, line feed, vertical tab, form feed, return.
BLANKS = np.zeros(256, bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True
#: Everything in ASCII but digits and letters.
NOT_ALPHANUMERIC = np.zeros(256, bool)
NOT_ALPHANUMERIC[:128] = [not chr(i).isalnum() for i in range(128)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (finaliser of SplitMix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_FACTOR, BLOCK_BYTES + 1)
_DOWN = _powers(pow(_FACTOR, -1, 1 << 64), BLOCK_BYTES + 1)
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTES_LOWER = _BYTES[_LOWER]


@dataclass
class Words:
    """Words of some whole documents: row number of each document, where its words begin
    in ``hashes`` (one more entry than documents), and each word's byte span in the batch."""

    rows: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and 64-bit offsets of a string column; nulls become empty texts."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), bounds


def _hash_block(data: np.ndarray, cuts: np.ndarray, separators: np.ndarray, table: np.ndarray):
    """Hashes and spans of the words in ``data``; no word crosses a position in ``cuts``."""
    inside = ~separators[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * _UP[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[begins]) * _DOWN[begins] + (ends - begins).astype(np.uint64)), begins, ends


def _hash_long(data: np.ndarray, separators: np.ndarray, table: np.ndarray):
    """As ``_hash_block``, for one text longer than a block, cut at its separators. A single
    word longer than a block is hashed in pieces whose hashes are combined."""
    found, at = [], 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        if end < len(data):
            gaps = np.flatnonzero(separators[data[at:end]])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
        hashes, begins, ends = _hash_block(data[at:end], np.empty(0, np.int64), separators, table)
        begins, ends = begins + at, ends + at
        if found and len(begins) and len(found[-1][0]) and found[-1][2][-1] == begins[0]:
            last = found[-1]
            last[0][-1] = mix(last[0][-1:] * np.uint64(_FACTOR) + hashes[:1])[0]
            last[2][-1] = ends[0]
            hashes, begins, ends = hashes[1:], begins[1:], ends[1:]
        if len(begins) or not found:
            found.append((hashes, begins, ends))
        at = end
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def word_blocks(column: pa.Array, separators: np.ndarray = BLANKS, lower: bool = False) -> Iterator[Words]:
    """The words of every text in ``column``, some documents at a time.

    lower: A to Z count as a to z. Null texts have no words.
    """
    table = _BYTES_LOWER if lower else _BYTES
    data, bounds = text_buffers(column)
    row, n = 0, len(column)
    while row < n:
        last = int(np.searchsorted(bounds, bounds[row] + BLOCK_BYTES, side="right")) - 1
        last = min(max(last, row + 1), n)
        low, high = int(bounds[row]), int(bounds[last])
        cuts = bounds[row : last + 1] - low
        if high - low > BLOCK_BYTES:
            hashes, begins, ends = _hash_long(data[low:high], separators, table)
        else:
            hashes, begins, ends = _hash_block(data[low:high], cuts[:-1], separators, table)
        yield Words(np.arange(row, last), np.searchsorted(begins, cuts), hashes, begins + low, ends + low)
        row = last


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words that lies in one document, and the position of
    its first word in ``words.hashes``."""
    n = len(words.hashes)
    if n < size:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    room = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(n)
    at = np.flatnonzero(room >= size)
    if n > BLOCK_BYTES:  # one long document: sums over each run directly
        total = np.zeros(n - size + 1, np.uint64)
        for i in range(size):
            total += words.hashes[i : i + n - size + 1] * _UP[i]
        return mix(total[at]), at
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hashes * _UP[:n], out=sums[1:])
    return mix((sums[at + size] - sums[at]) * _DOWN[at]), at
