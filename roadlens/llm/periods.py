"""Find stretches of text that repeat with a period, such as looping model output, and collapse them.

A run of two periods or more repeats every group of half its shortest length one period later.
Words outside such repeats, which is nearly all text, are ruled out by hash; suffix trees then
find the exact runs of what is left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.suffixtree import periodic_runs
from roadlens.llm.words import BLANKS, Words, mix, shingles, text_buffers, word_blocks

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
_SPACED = np.where(BLANKS, 32, np.arange(256)).astype(np.uint8)


def _repeating_stretches(words: Words, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last word (exclusive) of the stretches in which a run can lie."""
    size = -(-shortest // 2)
    hashes, at = shingles(words, size)
    rows = np.searchsorted(words.first, at, side="right").astype(np.uint64)
    order = np.argsort(hashes := mix(hashes + rows))
    same = hashes[order][1:] == hashes[order][:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    change = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(change, at[twice], 1)
    np.add.at(change, at[twice] + size, -1)
    covered = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
    edge = covered[1:] != covered[:-1]
    # Texts are apart even where the last words of one and the first of the next repeat.
    inner = words.first[1:-1]
    cut = inner[covered[inner] & covered[inner + 1]]
    begins = np.union1d(np.flatnonzero(edge & covered[1:]), cut)
    ends = np.union1d(np.flatnonzero(edge & covered[:-1]), cut)
    long = ends - begins >= shortest
    return begins[long], ends[long]


def _runs(words: Words, data: bytes, shortest: int) -> np.ndarray:
    """First word in the block, length and period of every run."""
    found = [np.empty((0, 3), np.int64)]
    for begin, end in zip(*_repeating_stretches(words, shortest), strict=True):
        codes: dict[bytes, int] = {}
        spans = zip(words.starts[begin:end].tolist(), words.ends[begin:end].tolist(), strict=True)
        values = np.array([codes.setdefault(data[a:b], len(codes) + 1) for a, b in spans])
        found.append(periodic_runs(values, shortest) + [begin, 0, 0])
    return np.concatenate(found)


def _collapsed(words: Words, data: np.ndarray, runs: np.ndarray) -> list[str]:
    """Each text without the words of a run after its first period."""
    change = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    texts = np.searchsorted(kept, words.first)
    if not len(kept):
        return [""] * len(words.rows)
    # Every kept word takes the blank after it along, but for the last of a text.
    low, high = int(words.starts[kept[0]]), int(words.ends[kept[-1]])
    ends = words.ends[kept] + 1
    ends[texts[1:][np.diff(texts) > 0] - 1] -= 1
    inside = np.zeros(high - low + 1, np.int8)
    np.add.at(inside, words.starts[kept] - low, 1)
    np.add.at(inside, ends - low, -1)
    letters = _SPACED[data[low:high][np.cumsum(inside[:-1], dtype=np.int8) > 0]].tobytes()
    stops = np.concatenate([[0], np.cumsum(ends - words.starts[kept])])[texts]
    return [letters[a:b].decode() for a, b in zip(stops[:-1], stops[1:], strict=True)]


def collapse_periodic_runs(docs: DataFrame, *, key: str = "doc_id", text: str = "text", shortest: int = 12) -> DataFrame:
    """``key``, ``n_words``, ``runs`` and ``collapsed`` of every row.

    runs: start (word number), length and smallest period of every stretch of at least
    ``shortest`` words and two periods that can't be extended with the same period, by start,
    then period. collapsed: the words joined by blanks, without those that stand in a run after
    its first period. Words are case-sensitive and split at white space; null and empty texts have
    none. Keys may be of any type, null or repeated. Memory follows the longest repeating
    stretch of one text.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches):
        for batch in batches:
            column = batch.column(1)
            data, _ = text_buffers(column)
            raw = data.tobytes()
            for words in word_blocks(column):
                runs = _runs(words, raw, shortest)
                runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
                at = np.searchsorted(runs[:, 0], words.first)
                starts = runs[:, 0] - words.first[np.searchsorted(words.first, runs[:, 0], side="right") - 1]
                fields = pa.StructArray.from_arrays([pa.array(starts), pa.array(runs[:, 1]), pa.array(runs[:, 2])], fields=list(RUNS.value_type))
                arrays = [
                    batch.column(0).take(pa.array(words.rows)), pa.array(np.diff(words.first)),
                    pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), fields), pa.array(_collapsed(words, data, runs), pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(arrays, [key, "n_words", "runs", "collapsed"])

    schema = f"`{key}` {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select(F.col(key), F.col(text)).mapInArrow(run, schema)
