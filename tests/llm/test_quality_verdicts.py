"""Verdicts of the adaptive quality rules against a plain version, for groups of all sizes."""

from __future__ import annotations

import math
import random
import re

from roadlens.llm import rules


def plain_verdicts(rows, weight=50, spread=3.0):
    """kept of every row, from quartiles of the values rounded to steps of 1 %."""

    def measures(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
        chars = sum(map(len, words))
        per = lambda a, b: a / b if b else 0.0
        ratios = (per(len(re.findall(r"[#*$%&|<>]", text or "")), chars), per(len(lines) - len(set(lines)), len(lines)), per(chars, len(words)))
        return len(words) >= 20, ratios

    def quartile(values, q):
        value = sorted(values)[math.ceil(q * len(values)) - 1]
        return math.exp(round(100 * math.log(value)) / 100) if value else 0.0

    measured = [(lang, source, *measures(text)) for lang, source, text in rows]
    kept = []
    for lang, source, enough, ratios in measured:
        usual = enough
        for i, room in enumerate(rules.RATIOS.values()) if enough else ():
            groups = [[m[3][i] for m in measured if m[2] and (m[0], m[1])[:k] == (lang, source)[:k]] for k in (2, 1, 0)]
            own, of_lang, share = *(len(g) / (len(g) + weight) for g in groups[:2]), lambda q: [quartile(g, q) for g in groups]
            blend = lambda q: own * share(q)[0] + (1 - own) * (of_lang * share(q)[1] + (1 - of_lang) * share(q)[2])
            usual = usual and ratios[i] <= blend(0.75) + spread * (blend(0.75) - blend(0.25)) + room
        kept.append(usual)
    return kept


def test_verdicts_equal_a_plain_version(spark):
    rng, rows = random.Random(8), []
    for lang, source, n, marks in (("en", "web", 120, 0.02), ("en", "tables", 40, 0.4), (None, "web", 15, 0.1), ("fr", None, 3, 0.0), ("fr", "web", 60, 0.05)):
        for _ in range(n):
            odd = rng.random() < 0.1
            words = ["w" * rng.randrange(1, 30 if odd else 8) + str(rng.randrange(10_000)) for _ in range(rng.randrange(10, 60))]
            words = [w + ("|" if rng.random() < (0.9 if odd else marks) else "") for w in words]
            text = " ".join(words) + "\n" + "\n".join(["same line"] * (rng.randrange(9) if odd else 0))
            rows.append((lang, source, text))
    rows += [("en", "web", None), ("xx", "rare", "")]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, lang string, source string, text string").repartition(5)
    expected = plain_verdicts(rows)
    assert 0.02 < expected[:238].count(False) / 238 < 0.5
    for _ in range(2):
        found = {r["doc_id"]: r["kept"] for r in rules.judge_quality(docs).collect()}
        assert [found[i] for i in range(len(rows))] == expected
