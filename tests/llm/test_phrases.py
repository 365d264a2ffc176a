"""Phrase counts and scores against a plain count of all word runs."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

from roadlens.llm import phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(rows, min_count, top):
    counts, totals = {}, Counter()
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            found.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p, a in frequent.items():
            score, _, l, r = min((2000000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
            longer = [b for q, b in frequent.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if not any(100 * b >= 80 * a for b in longer):
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def test_collocations_equal_a_plain_count(spark):
    rng = random.Random(3)
    vocabulary = ["the", "The", "of", "straße", "ÉTÉ", "new", "york", "x", "don't", "—"]
    rows = [("en", None), ("en", ""), (None, " \t "), ("xx", "!!!"), ("en", "one"), ("fr", "w " * 40_000)]
    for i in range(200):
        words = [rng.choice(vocabulary) + rng.choice(["", "", "", " ", ".", "\n", ",\t", "\x0b"]) for _ in range(60)]
        rows.append((rng.choice(["en", "fr", None, "und"]), " ".join(words) + " new york city hall"))
    rows += [rows[-1]] * 3
    df = spark.createDataFrame([(i, "own", *r, 1) for i, r in enumerate(rows)], "doc_id long, phrase string, lang string, text string, n int")
    for top in (2000, 7):
        found = phrases.find_collocations(df.repartition(3), min_count=8, top=top)
        assert sorted(tuple(r) for r in found.collect()) == plain_collocations(rows, 8, top)
    assert phrases.find_collocations(df.limit(0)).count() == 0


def test_long_texts_are_cut_between_pieces(spark, monkeypatch):
    read = phrases.read_spans
    monkeypatch.setattr(phrases, "read_spans", lambda *a, size, **k: read(*a, size=50, **k))
    import pyarrow as pa

    text = "a bb ccc. dd e, " * 20 + "no break at all in this long piece of text that goes on and on and on"
    parts = [lang_spans[1] for lang_spans in phrases._by_language([pa.record_batch([["en"], [text]], ["lang", "text"])])]
    assert len(parts) > 3 and [w for p in parts for w in p.words.to_pylist()] == re.findall(r"\w+", text)
    assert sum(p.opens.sum() for p in parts) == 41


def test_passes_leave_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def stored() -> set[str]:
        files = disk.getAllFiles()
        names = (files.apply(i).getName() for i in range(files.size()))
        return {name for name in names if name.startswith("shuffle_")}

    docs = spark.createDataFrame([("en", "one two three four " * 50)] * 8, "lang string, text string")
    before = stored()
    phrases.count_phrases(docs)  # fills the filter, but does not count yet
    for _ in range(50):  # files go in the background
        if not (left := stored() - before):
            break
        time.sleep(0.2)
    assert not left
