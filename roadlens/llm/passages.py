"""Remove word passages that also stand elsewhere in the corpus.

Every window of ``length`` words contains the smallest hash among its shorter word runs, its
anchor, and equal windows have equal anchors. Anchors that occur once rule out most of the
text cheaply; the remaining windows are counted exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.words import Words, shingles, word_blocks

ANCHOR_WORDS = 8
#: Bits of the filter for repeated anchors. It is sent to every task, so its size is fixed;
#: when it fills up, more windows are counted and the result stays the same.
FILTER_BITS = 1 << 26


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` values in a row."""
    out, reach = values, 1
    while 2 * reach <= width:
        out, reach = pick(out[:-reach], out[reach:]), 2 * reach
    return pick(out[: len(out) - (width - reach)], out[width - reach :]) if width > reach else out


def _windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and first word of every window, the anchor of each, and all anchors with repeats."""
    hashes, at = shingles(words, length)
    if not len(at):
        return hashes, at, hashes, hashes
    runs, begins = shingles(words, ANCHOR_WORDS)
    every = np.full(len(words.hashes), np.iinfo(np.uint64).max)
    every[begins] = runs
    width = length - ANCHOR_WORDS + 1
    least = np.zeros(len(every), np.uint64)
    least[at] = _sliding(every, width, np.minimum)[at]
    # A run is an anchor if it is the smallest of some window that it lies in.
    reach = _sliding(np.concatenate([np.zeros(width - 1, np.uint64), least]), width, np.maximum)
    return hashes, at, least[at], every[reach == every]


def _bit(anchors: np.ndarray) -> np.ndarray:
    return (anchors & np.uint64(FILTER_BITS - 1)).astype(np.int64)


def _repeated_anchors(docs: DataFrame, text: str, length: int) -> np.ndarray:
    """Bit filter of the anchors that occur at two places or more."""

    def run(batches):
        for batch in batches:
            for words in word_blocks(batch.column(0)):
                anchors = _windows(words, length)[3]
                if len(anchors):
                    yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64))], ["anchor"])

    anchors = docs.select(text).mapInArrow(run, "anchor long").groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    bit = F.col("anchor").bitwiseAND(FILTER_BITS - 1)
    cells = anchors.groupBy(F.shiftright(bit, 6).alias("cell")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(anchor & 63 as int))")).alias("bits")
    )
    found = cells.toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[found["cell"].to_numpy()] = found["bits"].to_numpy()
    return bits


def repeated_passages(docs: DataFrame, *, key: str = "doc_id", text: str = "text", length: int = 35) -> DataFrame:
    """``doc``, ``body`` (a hash of the text) and ``starts``: the first words of all windows of
    ``length`` words that also start anywhere else in ``docs``, in the same text or another."""
    spark = docs.sparkSession
    bits = spark.sparkContext.broadcast(_repeated_anchors(docs, text, length))
    kind = docs.schema[key].dataType.simpleString()

    def run(batches):
        for batch in batches:
            for words in word_blocks(batch.column(1)):
                hashes, at, anchors, _ = _windows(words, length)
                if not len(at):
                    continue
                bit = _bit(anchors)
                maybe = (bits.value[bit >> 6] >> (bit & 63)) & 1 == 1
                hashes, at = hashes[maybe], at[maybe]
                rows = np.searchsorted(words.first, at, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(words.rows[rows])), batch.column(2).take(pa.array(words.rows[rows])),
                     pa.array((at - words.first[rows]).astype(np.int32)), pa.array(hashes.view(np.int64))],
                    ["doc", "body", "start", "window"],
                )

    windows = docs.select(key, text, F.xxhash64(text).alias("_body")).mapInArrow(run, f"doc {kind}, body long, start int, window long")
    common = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    return windows.join(common, "window").groupBy("doc", "body").agg(F.collect_set("start").alias("starts"))


def remove_repeated_passages(docs: DataFrame, *, key: str = "doc_id", text: str = "text", length: int = 35) -> DataFrame:
    """``key``, ``n_words``, ``n_removed`` and ``kept`` (the words left, joined by blanks) of every row.

    A word goes if any repeated window covers it. Windows are judged on the input, so all
    copies of a passage go. Words are case-sensitive; null and empty texts have none. Repeated
    rows are copies of each other.
    """
    found = repeated_passages(docs, key=key, text=text, length=length)
    found = found.select(F.col("doc").alias("_doc"), F.col("body").alias("_of"), "starts")
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"), F.xxhash64(text).alias("_body"))
    joined = rows.join(found, F.col("_key").eqNullSafe(F.col("_doc")) & (F.col("_body") == F.col("_of")), "left")
    kind = docs.schema[key].dataType.simpleString()

    def run(batches):
        for batch in batches:
            total, removed, kept = [], [], []
            for body, starts in zip(batch.column(1), batch.column(2), strict=True):
                words = (body.as_py() or "").encode().split()
                total.append(len(words))
                if starts.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    begins = starts.values.to_numpy()
                    np.add.at(change, begins, 1)
                    np.add.at(change, begins + length, -1)
                    stay = np.cumsum(change[:-1]) == 0
                    words = [words[i] for i in np.flatnonzero(stay)]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            arrays = [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, [key, "n_words", "n_removed", "kept"])

    return joined.select(F.col("_key"), "_text", "starts").mapInArrow(run, f"`{key}` {kind}, n_words long, n_removed long, kept string")
