"""Packed token files hold exactly the ids that the tokenizer gives for whole texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from roadlens.llm import tokenfiles
from roadlens.llm.staging import shared_path

WORDS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
BYTES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.parametrize("bits", [1, 2, 7, 8, 13, 16, 17, 24, 31, 32])
def test_packing_is_reversible(bits):
    rng = np.random.default_rng(bits)
    for n in (0, 1, 7, 8, 9, 1000):
        ids = rng.integers(0, 1 << bits, n).astype(np.uint32)
        packed = tokenfiles.pack(ids, bits)
        assert len(packed) == -(-n * bits // 8)
        assert (tokenfiles.unpack(packed, n, bits) == ids).all()


def test_any_range_of_a_file_can_be_read():
    ids = np.arange(1000, dtype=np.uint32)
    content = tokenfiles.build_file(np.array([4, 9]), np.array([300, 700]), ids, 10, 64, 3, 1, 50)
    file = tokenfiles.TokenFile(content + tokenfiles.END)
    assert (file.shard, file.place, file.before, file.lengths.tolist()) == (3, 1, 50, [300, 700])
    for start, n in ((0, 1000), (63, 2), (300, 700), (999, 1), (128, 64), (5, 0)):
        assert (file.read(start, n) == ids[start : start + n]).all()
    with pytest.raises(ValueError):
        tokenfiles.TokenFile(content)


@pytest.mark.parametrize("path", [WORDS, BYTES])
def test_files_hold_the_ids_of_all_documents(spark, path):
    from tokenizers import Tokenizer

    rng = random.Random(1)
    say = lambda n: "".join(rng.choice("aBcÉßİΣσ.'- \n\t ́漢1!") for _ in range(n))
    texts = [None, "", " \n ", "<|endoftext|> and <|startoftext|>x", "é É ΟΔΟΣ", "long " * 30_000, *(say(rng.randrange(200)) for _ in range(60))]
    rows = [(i * 7 % 101, "own", t, i) for i, t in enumerate(texts)] + [(None, "own", "no key", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, ids string, text string, shard int").repartition(4)
    folder = shared_path(spark, "tokens")
    tokenfiles.write_token_files(docs, folder, path, file_ids=500, block=64, shards=5)
    found = tokenfiles.read_token_files(spark, folder).collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    expected = []
    for key, _, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((key, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert sorted((tuple(r) for r in found), key=lambda r: r[1]) == expected


def test_many_words_are_encoded_at_once():
    import pyarrow as pa

    encoder, texts = tokenfiles.WordEncoder(WORDS), []

    class Counting:
        def __init__(self, tokenizer):
            self.encode = lambda text, **options: texts.append(text) or tokenizer.encode(text, **options)
            self.encode_batch_fast = lambda many, **options: texts.extend(many) or tokenizer.encode_batch_fast(many, **options)

    special = ["<|EndOfText|>", "<|endoftext|>x"]
    for words in ([f"Word{i}," for i in range(1000)], special):
        expected = encoder.tokenizer.encode(" ".join(words), add_special_tokens=False).ids + [2]
        whole, encoder.tokenizer = encoder.tokenizer, Counting(encoder.tokenizer)
        ((_, _, ids),) = encoder.documents(pa.array([" ".join(words)]), 2)
        encoder.tokenizer = whole
        assert ids.tolist() == expected
    assert len(texts) < 20


def test_no_documents_give_an_empty_corpus(spark):
    folder = shared_path(spark, "tokens")
    tokenfiles.write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder, WORDS, shards=2)
    assert tokenfiles.read_token_files(spark, folder).count() == 0
