"""The words of whole texts as one Arrow string array, cut out of the UTF-8 bytes with NumPy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from roadlens.llm.words import text_buffers

_SAME = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_SAME >= 65) & (_SAME <= 90), _SAME + 32, _SAME).astype(np.uint8)


def bytes_in(characters: str) -> np.ndarray:
    """Table of the ASCII ``characters``, to look up bytes in."""
    table = np.zeros(256, bool)
    table[[ord(c) for c in characters]] = True
    return table


@dataclass
class Spans:
    """``words`` of the texts ``rows``; text i has words first[i] to first[i + 1]. ``opens``
    marks words that don't follow the word before them within one piece of text."""

    rows: np.ndarray
    first: np.ndarray
    words: pa.StringArray
    opens: np.ndarray


def _spans(data: np.ndarray, cuts: np.ndarray, rows: np.ndarray, blanks: np.ndarray, breaks: np.ndarray, lower: bool) -> Spans:
    inside = ~(blanks | breaks)[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    inner = cuts[(cuts > 0) & (cuts < len(data))]
    begins[inner], ends[inner - 1] = inside[inner], inside[inner - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(begins, cuts)
    opens = np.zeros(len(begins), bool)
    opens[first[:-1][first[:-1] < len(begins)]] = True
    stops = np.flatnonzero(breaks[data])
    opens[1:] |= np.searchsorted(stops, begins[1:]) > np.searchsorted(stops, begins[:-1])
    # Words stand in order and don't overlap, so their bytes put together need only new offsets.
    letters = (_LOWER if lower else _SAME)[data[inside]]
    offsets = np.concatenate([[0], np.cumsum(ends - begins)]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(begins), pa.py_buffer(offsets), pa.py_buffer(letters))
    return Spans(rows, first, words, opens)


def read_spans(column: pa.Array, blanks: np.ndarray, breaks: np.ndarray | None = None, *, lower: bool = False, size: int = 1 << 21) -> Iterator[Spans]:
    """The words of every text in ``column``, about ``size`` bytes of text at a time.

    Words end at ``blanks`` and at ``breaks``, tables of ASCII bytes; a break also ends a piece.
    A longer text comes whole, unless it has breaks: then it is cut after one of them and
    comes in several parts with the same row. Null texts have no words. lower: A to Z as a to z.
    """
    none = np.zeros(256, bool)
    breaks = none if breaks is None else breaks
    data, bounds = text_buffers(column)
    row, n = 0, len(column)
    while row < n:
        last = int(np.searchsorted(bounds, bounds[row] + size, side="right")) - 1
        last = min(max(last, row + 1), n)
        low, high = int(bounds[row]), int(bounds[last])
        while breaks.any() and high - low > size:  # one long text
            stops = np.flatnonzero(breaks[data[low : low + size]])
            at = int(stops[-1]) + 1 if len(stops) else size
            while not len(stops) and low + at < high and not breaks[data[low + at - 1]]:
                at += 1
            yield _spans(data[low : low + at], np.array([0, at]), np.array([row]), blanks, breaks, lower)
            low += at
        cuts = np.maximum(bounds[row : last + 1] - low, 0)
        yield _spans(data[low:high], cuts, np.arange(row, last), blanks, breaks, lower)
        row = last
