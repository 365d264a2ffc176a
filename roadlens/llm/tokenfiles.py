"""Token ids in binary files that hold each id in as few bits as the vocabulary needs.

A file is a header, the keys and lengths of its documents, the offset of each block of ids and
the blocks. Every block but the last has the same number of ids, so any range of ids is read
from the blocks that hold it. All numbers are little-endian:

==============  =========================================================================
``TOKENIDS``    8 bytes
header          7 integers of 64 bits: bits of an id, ids in a block, number of documents and
                of ids, shard, place of the file in its shard, ids in the shard's earlier files
documents       key (64 bits), then length (64 bits) of each; the smallest integer is a null key
blocks          offset of each from the start of the file (64 bits)
ids             packed, lowest bit first
``TOKENEND``    8 bytes
==============  =========================================================================

Shards are ranges of the key. Each shard also has a file with nothing but its number and its
ids (24 bytes and the end mark), from which readers learn where a shard begins in the corpus.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens import config
from roadlens.llm.spans import bytes_in, read_spans

MAGIC, TOTAL, END = b"TOKENIDS", b"TOKENSUM", b"TOKENEND"
HEADER = 7
NO_KEY = -(1 << 63)
_AT_ONCE = 100  # words sent to the tokenizer as one text; longer texts take more time for each word
_BLANKS = bytes_in(" \t\n\x0b\x0c\r")
_TOTAL_BYTES = len(TOTAL) + 16 + len(END)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, lowest first, filled up to a whole number of bytes."""
    rows = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    rows.reshape(-1)[: len(ids)] = ids
    # Eight ids take ``bits`` bytes, so each of the eight always begins at the same bit.
    out = np.zeros((len(rows), bits + 8), np.uint8)
    for i in range(8):
        byte, shift = divmod(i * bits, 8)
        moved = rows[:, i] << np.uint64(shift)
        for k in range(-(-(shift + bits) // 8)):
            out[:, byte + k] |= (moved >> np.uint64(8 * k)).astype(np.uint8)
    return out[:, :bits].tobytes()[: -(-len(ids) * bits // 8)]


def unpack(data: bytes | memoryview, n: int, bits: int) -> np.ndarray:
    """The first ``n`` ids of ``data``."""
    rows = -(-n // 8)
    whole = np.zeros(rows * bits, np.uint8)
    whole[: -(-n * bits // 8)] = np.frombuffer(data, np.uint8, -(-n * bits // 8))
    whole = np.pad(whole.reshape(rows, bits), ((0, 0), (0, 8)))
    out = np.empty((rows, 8), np.uint32)
    for i in range(8):
        byte, shift = divmod(i * bits, 8)
        value = np.zeros(rows, np.uint64)
        for k in range(-(-(shift + bits) // 8)):
            value |= whole[:, byte + k].astype(np.uint64) << np.uint64(8 * k)
        out[:, i] = (value >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return out.reshape(-1)[:n]


class TokenFile:
    """One file in memory. ``keys`` and ``lengths`` list its documents in order."""

    def __init__(self, content: bytes):
        if content[:8] != MAGIC or content[-8:] != END:
            raise ValueError("not a whole token file")
        self.content, at = content, 8 + 8 * HEADER
        head = np.frombuffer(content, "<i8", HEADER, 8).tolist()
        self.bits, self.block, docs, self.n_ids, self.shard, self.place, self.before = head
        self.keys = np.frombuffer(content, "<i8", docs, at)
        self.lengths = np.frombuffer(content, "<i8", docs, at + 8 * docs)
        self.blocks = np.frombuffer(content, "<i8", -(-self.n_ids // self.block), at + 16 * docs)

    def read(self, start: int, n: int) -> np.ndarray:
        """Ids ``start`` to ``start + n`` of this file; only their blocks are unpacked."""
        first, last = start // self.block, -(-(start + n) // self.block)
        found = [
            unpack(memoryview(self.content)[self.blocks[b] :], min(self.block, self.n_ids - b * self.block), self.bits)
            for b in range(first, last)
        ]
        begin = start - first * self.block
        return np.concatenate(found)[begin : begin + n] if found else np.empty(0, np.uint32)


def build_file(keys: np.ndarray, lengths: np.ndarray, ids: np.ndarray, bits: int, block: int, shard: int, place: int, before: int) -> bytes:
    """The bytes of a file, without the end mark."""
    packed = [pack(ids[i : i + block], bits) for i in range(0, len(ids), block)]
    begin = 8 + 8 * (HEADER + 2 * len(keys) + len(packed))
    offsets = begin + np.cumsum([0, *map(len, packed)])[:-1]
    head = np.array([bits, block, len(keys), len(ids), shard, place, before])
    return b"".join([MAGIC, *(np.asarray(a, "<i8").tobytes() for a in (head, keys, lengths, offsets)), *packed])


class WordEncoder:
    """Encodes texts word by word and remembers the ids of the last ``most`` to twice as many words.

    This needs a tokenizer that drops white space, so that words never share a token. Others
    encode whole texts.
    """

    def __init__(self, path: str, most: int = 200_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs as many tasks as there are cores
        from tokenizers import Tokenizer

        self.tokenizer, self.most = Tokenizer.from_file(path), most
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        sample = ["one", "(Two)", "3"]
        alone = [self._encode(word) for word in sample]
        self.by_word = self._encode("\n one \t(Two)\r\n 3 ") == b"".join(alone) and self._encode_words(sample) == alone
        # If case makes no difference, fewer words differ. Only the tokenizer's special texts must keep theirs.
        self.any_case = self._encode(ascii_uppercase) == self._encode(ascii_lowercase)
        self.special = "(?i)" + "|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())

    def _encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word, from one text of all of them: each token belongs to the word it begins in."""
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        begins = np.fromiter((start for start, _ in found.offsets), np.int64, len(found.ids))
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        stops = (4 * np.searchsorted(begins, ends)).tolist()
        ids = array("I", found.ids).tobytes()
        return [ids[a:b] for a, b in zip([0, *stops], stops)]

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of each word. Words not met for long are forgotten."""
        if len(self.recent) > self.most:
            self.older, self.recent = self.recent, {}
        recent, older = self.recent, self.older
        found = list(map(recent.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        new = []
        for i in missing:
            found[i] = older.get(words[i])
            if found[i] is None:
                new.append(i)
        for begin in range(0, len(new), _AT_ONCE):
            part = new[begin : begin + _AT_ONCE]
            for i, ids in zip(part, self._encode_words([words[i] for i in part]), strict=True):
                found[i] = ids
        recent.update((words[i], found[i]) for i in missing)
        return found

    def documents(self, column: pa.Array, end: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Rows, number of ids and ids of the texts, some at a time, each followed by ``end``."""
        if not self.by_word:
            for row, text in enumerate(column):
                ids = np.append(np.frombuffer(self._encode(text.as_py() or ""), np.uint32), np.uint32(end))
                yield np.array([row]), np.array([len(ids)]), ids
            return
        lower = self.any_case and (self.special == "(?i)" or not pc.any(pc.match_substring_regex(column, self.special)).as_py())
        for spans in read_spans(column, _BLANKS, lower=lower, size=1 << 23):
            coded = spans.words.dictionary_encode()
            # The end of a document counts as one more word.
            known = [*self._words(coded.dictionary.to_numpy(zero_copy_only=False).tolist()), array("I", [end]).tobytes()]
            words = np.insert(coded.indices.to_numpy(), spans.first[1:], len(known) - 1)
            sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
            lengths = sizes[words]
            stops = np.cumsum(lengths)
            # Each id's place in the list of all known words: where its word begins there, and how far in it is.
            places = np.repeat((np.cumsum(sizes) - sizes)[words] - stops + lengths, lengths) + np.arange(stops[-1])
            ids = np.frombuffer(b"".join(known), np.uint32)[places]
            ends = stops[spans.first[1:] + np.arange(len(spans.rows))]
            yield spans.rows, np.diff(ends, prepend=0), ids


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a worker process, so that they share the known words."""
    return WordEncoder(path)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, *, key: str = "doc_id", text: str = "text", end: int = 2, vocabulary: int | None = None,
    block: int = 1 << 14, file_ids: int = 1 << 22, shards: int | None = None,
) -> None:
    """Write the ids of all documents, each followed by ``end``, below the new ``folder``.

    tokenizer: a tokenizer file that every executor has. vocabulary: how many ids there are, by
    default those of the tokenizer. ``key`` holds whole numbers; documents stand in its order,
    null keys first, and rows with one key in the order of a hash of their texts. Null and empty
    texts are just ``end``. A file is closed with the document that brings it to ``file_ids`` ids.
    """
    from tokenizers import Tokenizer

    largest = max((vocabulary or Tokenizer.from_file(tokenizer).get_vocab_size()) - 1, end)
    bits = max(1, int(largest).bit_length())
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    order = ["key", F.xxhash64("text")]
    dealt = rows.repartitionByRange(shards or config.shuffle_partitions(docs.sparkSession), *order).sortWithinPartitions(*order)

    def run(batches):
        encoder, shard = _encoder(tokenizer), TaskContext.get().partitionId()
        place, before, held, parts = 0, 0, 0, []

        def close() -> pa.RecordBatch:
            keys, lengths, ids = (np.concatenate(p) for p in zip(*parts, strict=True))
            return _one(build_file(keys, lengths, ids, bits, block, shard, place, before))

        for batch in batches:
            keys = batch.column(0).to_numpy()
            for at, lengths, ids in encoder.documents(batch.column(1), end):
                parts.append((keys[at], lengths, ids))
                held += len(ids)
                if held >= file_ids:
                    yield close()
                    place, before, held, parts = place + 1, before + held, 0, []
        if parts:
            yield close()
        yield _one(TOTAL + np.array([shard, before + held], "<i8").tobytes())

    # Spark's text writer gives each row a file of its own here and puts the end mark after it.
    files = dealt.mapInArrow(run, "file binary").select(F.col("file").cast("string"))
    files.write.option("maxRecordsPerFile", 1).option("lineSep", END.decode()).text(folder)


def _one(content: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["file"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: ``key``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids`` (32-bit little-endian)."""
    files = spark.read.format("binaryFile").load(folder)
    # Spark compares the length before it opens a file, so this reads the small files alone.
    totals = files.where(F.col("length") == _TOTAL_BYTES).select("content")

    def shard_sizes(batches):
        for batch in batches:
            heads = [np.frombuffer(c.as_py(), "<i8", 2, len(TOTAL)) for c in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array([h[i] for h in heads], pa.int64()) for i in (0, 1)], ["shard", "n"])

    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = totals.mapInArrow(shard_sizes, "shard long, n long").select("shard", F.coalesce(before, F.lit(0)).alias("_before"))

    def documents(batches):
        for batch in batches:
            for content in batch.column(0):
                file = TokenFile(content.as_py())
                stops = np.cumsum(file.lengths)
                first = 0
                while first < len(stops):  # about 4 MB of ids at a time
                    begin = int(stops[first] - file.lengths[first])
                    last = max(first + 1, int(np.searchsorted(stops, begin + (1 << 20), side="right")))
                    ids = file.read(begin, int(stops[last - 1]) - begin)
                    offsets = np.concatenate([[begin], stops[first:last]]) - begin
                    data = pa.LargeBinaryArray.from_buffers(
                        pa.large_binary(), last - first, [None, pa.py_buffer(4 * offsets), pa.py_buffer(ids.astype("<u4"))]
                    )
                    keys = pa.array(file.keys[first:last], mask=file.keys[first:last] == NO_KEY)
                    starts = pa.array(file.before + stops[first:last] - file.lengths[first:last])
                    arrays = [pa.array(np.full(last - first, file.shard)), keys, starts, pa.array(file.lengths[first:last]), data.cast(pa.binary())]
                    yield pa.RecordBatch.from_arrays(arrays, ["shard", "key", "_start", "n_tokens", "ids"])
                    first = last

    whole = files.where(F.col("length") != _TOTAL_BYTES).select("content")
    rows = whole.mapInArrow(documents, "shard long, key long, _start long, n_tokens long, ids binary")
    # One row for each shard, as many as the writer had tasks.
    placed = rows.join(F.broadcast(shards), "shard")
    return placed.select("key", (F.col("_start") + F.col("_before")).alias("start"), "n_tokens", "ids")
