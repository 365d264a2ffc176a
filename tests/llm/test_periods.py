"""Periodic runs against a search over all periods."""

from __future__ import annotations

import random

import numpy as np

from roadlens.llm import periods
from roadlens.llm.suffixtree import SuffixTree, periodic_runs


def plain_runs(words, shortest):
    out = []
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            run = words[i : j + q]
            if len(run) >= max(shortest, 2 * q) and not any(run[p:] == run[:-p] for p in range(1, q)):
                out.append((i, len(run), q))
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_search_over_all_periods():
    rng = np.random.default_rng(2)
    for _ in range(500):
        values = rng.integers(1, rng.integers(2, 5), rng.integers(1, 60))
        shortest = int(rng.integers(1, 9))
        assert [tuple(r) for r in periodic_runs(values, shortest).tolist()] == plain_runs(values.tolist(), shortest)


def test_common_prefixes_of_suffixes():
    values = np.array([1, 2, 1, 2, 1, 3, 1, 2])
    tree = SuffixTree(values)
    a, b = (x.ravel() for x in np.indices((9, 9)))
    a, b = a[a != b], b[a != b]
    same = lambda i, j: next((k for k in range(9) if i + k >= 8 or j + k >= 8 or values[i + k] != values[j + k]), 8)
    assert tree.common(a, b).tolist() == [same(i, j) for i, j in zip(a, b, strict=True)]
    assert np.argsort(tree.rank).tolist() == sorted(range(9), key=lambda i: values[i:].tolist())


def test_texts_are_collapsed(spark):
    rng = random.Random(4)
    say = lambda n: [rng.choice(["a", "B", "é", "dog", "漢"]) + rng.choice("12") for _ in range(n)]
    texts = {0: None, 1: "", 2: " \n ", 3: "one two", 4: "x " * 12, 5: "x " * 11, 6: " ".join(say(9) * 3), 7: "\t" + "\n ".join(say(9) * 3)}
    for i in range(8, 60):
        parts = [say(rng.randrange(12)) * rng.randrange(1, 5) for _ in range(6)]
        texts[i] = rng.choice([" ", "  ", "\n"]).join(w for p in parts for w in p)
    texts[60] = " ".join(say(30_000) + say(40) * 5)
    rows = [(i, t, "own", 1) for i, t in texts.items()] + [(None, texts[6], "own", 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int").repartition(3)
    found = periods.collapse_periodic_runs(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        words = (texts[6 if row["doc_id"] is None else row["doc_id"]] or "").split()
        assert row["n_words"] == len(words)
        runs = [tuple(r) for r in row["runs"]]
        if len(words) < 10_000:
            assert runs == plain_runs(words, 12)
        else:
            assert any(length >= 200 and period == 40 for _, length, period in runs)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert periods.collapse_periodic_runs(docs.limit(0)).count() == 0
