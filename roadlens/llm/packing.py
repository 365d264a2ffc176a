"""Pack tokenised documents into as few fixed-length sequences as best fit finds.

Pieces of one length are interchangeable, so the packing is planned in rounds over length
classes: the longest class left goes to the gaps that leave the least room, the gaps shrink,
and the next round follows. There are never more classes than tokens in a sequence, however
many documents there are. Each piece then finds its place by its rank among the pieces of
its length, which the cluster counts in parallel.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens import config
from roadlens.llm.staging import stage

#: How the vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
_TEXTS = 256


def load_encoding(path: str):
    """A byte-level BPE encoder from a file of ranked tokens (base64 token and id per line)."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranked", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


def tokenize_pieces(docs: DataFrame, vocabulary: str, *, key: str = "doc_id", text: str = "text", size: int = 1024, end: int = 2) -> DataFrame:
    """Token ids of every document, followed by ``end``, in pieces of at most ``size``.

    Only documents longer than ``size`` are cut; all their pieces are full but the first.
    ids: 32-bit little-endian. task and place number the pieces of each length.
    """
    names = ["key", "piece", "start", "length", "ids", "task", "place"]
    kinds = [docs.schema[key].dataType.simpleString(), "int", "long", "long", "binary", "int", "long"]

    def run(batches):
        encoding, seen, task = load_encoding(vocabulary), np.zeros(size + 1, np.int64), TaskContext.get().partitionId()
        for whole in batches:
            for begin in range(0, whole.num_rows, _TEXTS):
                batch, rows = whole.slice(begin, _TEXTS), []
                for i, body in enumerate(batch.column(1).to_pylist()):
                    ids = np.append(encoding.encode_to_numpy(body or "", allowed_special="all"), end).astype("<u4")
                    first = len(ids) % size or size
                    for piece, stop in enumerate(range(first, len(ids) + 1, size)):
                        start = max(0, stop - size) if piece else 0
                        seen[stop - start] += 1
                        rows.append((i, piece, start, stop - start, ids[start:stop].tobytes(), task, int(seen[stop - start])))
                at, *columns = zip(*rows, strict=True)
                arrays = [batch.column(0).take(pa.array(at))]
                arrays += [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()), strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names)

    return docs.select(key, text).mapInArrow(run, ", ".join(f"{n} {t}" for n, t in zip(names, kinds, strict=True)))


def plan_best_fit(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts`` pieces of each length: (length, first rank, last rank, sequence of
    the first, offset), longest pieces first, each into the smallest gap that holds it."""
    gaps: dict[int, list[tuple[int, int]]] = {}  # room left: (first sequence, how many)
    rooms: list[int] = []
    places, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 1, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, many = gaps[room].pop()
                if not gaps[room]:
                    del gaps[room], rooms[at]
            else:
                room, first, many = size, sequences, -(-left // (size // length))
                sequences += many
            # Pieces fill a sequence before the next one is begun.
            each = min(room // length, -(-left // many))
            full = min(many, left // each)
            use = [(first, full, each)] + ([(first + full, 1, left - full * each)] if full < many and left > full * each else [])
            for begin, sequence_count, pieces in use:
                for i in range(pieces if sequence_count else 0):
                    places.append((length, rank, rank + sequence_count - 1, begin, size - room + i * length))
                    rank, left = rank + sequence_count, left - sequence_count
            used = sum(c for _, c, _ in use)
            rests = [(room - p * length, b, c) for b, c, p in use if c] + [(room, first + used, many - used)]
            for rest, begin, sequence_count in rests:
                if rest and sequence_count:
                    if rest not in gaps:
                        insort(rooms, rest)
                    gaps.setdefault(rest, []).append((begin, sequence_count))
    return places


def pack_documents(
    docs: DataFrame, vocabulary: str | None = None, *, key: str = "doc_id", text: str = "text", size: int = 1024, end: int = 2
) -> DataFrame:
    """One row per piece: ``key``, ``piece``, ``start``, ``length``, ``ids``, ``sequence_id``, ``offset``.

    vocabulary: file of ranked tokens that every executor has, by default
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names. Null and empty texts are
    one ``end`` token; repeated rows are packed as often as they stand.
    """
    spark = docs.sparkSession
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = stage(tokenize_pieces(docs, vocabulary, key=key, text=text, size=size, end=end), "pieces")
    tallies = stage(pieces.groupBy("task", "length").agg(F.count("*").alias("n")), "piece-counts")
    counts = {r["length"]: r["n"] for r in tallies.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = plan_best_fit(counts, size)
    plan = spark.createDataFrame(places or [(0,) * 5], "_length long, _from long, _to long, _first long, offset long")

    before = F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    tallies = tallies.select("task", "length", F.coalesce(before, F.lit(0)).alias("_before"))
    ranked = pieces.join(config.small_side(tallies), ["task", "length"]).withColumn("_rank", F.col("place") + F.col("_before"))
    here = (F.col("length") == F.col("_length")) & F.col("_rank").between(F.col("_from"), F.col("_to"))
    packed = ranked.join(F.broadcast(plan), here)
    return packed.select(
        F.col("key").alias(key), "piece", "start", "length", "ids", (F.col("_first") + F.col("_rank") - F.col("_from")).alias("sequence_id"), "offset"
    )
