"""Each text operator against a plain Python version, on small made-up documents that include
null and empty texts, copies, shared passages and columns with clashing names."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from roadlens.llm import classifier, components, licenses, lines, mixing, near, neighbours, packing, passages, rules, warc
from roadlens.llm.staging import shared_path

BLANK = " \t\n\x0b\x0c\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, copy string, count int"


def make_texts() -> dict[int, str | None]:
    rng = random.Random(5)
    vocabulary = [f"{a}{b}" for a in ("ab", "Éc", "de", "FO", "gu") for b in ("la", "mi", "no", "ße", "ru", "ta")]
    say = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    base, passage = say(300), " ".join(say(40))
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "one two", 4: "one two", 5: "ONE Two"}
    for i in range(6, 12):  # edited copies of one document
        words = list(base)
        for _ in range(i - 5):
            words[rng.randrange(300)] = f"edit{i}"
        texts[i] = " ".join(words)
    texts[12] = texts[6]
    for i in range(13, 22):
        texts[i] = "\n".join([" ".join(say(30)), "  A line that MANY documents share ", passage if i % 2 else " ".join(say(20)), "short"])
    texts[22] = " ".join(["again and again"] * 30)
    texts[23] = "x" * 200_000 + " " + " ".join(say(40_000))
    return texts


@pytest.fixture(scope="module")
def texts():
    return make_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, "big" if i % 4 else None, "own", 7) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_line_dedup_keeps_common_lines_in_the_last_document(docs, texts, nothing):
    holders: dict[str, set[int]] = {}
    key = lambda line: line.strip(BLANK).translate(LOWER)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    common = {k for k, ids in holders.items() if len(k) >= 20 and len(ids) >= 3}
    assert common
    found = {r["doc"]["doc_id"]: (r["lines"], r["kept"]) for r in lines.split_repeated_lines(docs).collect()}
    for i, text in texts.items():
        whole = (text or "").split("\n")
        kept = [line for line in whole if key(line) not in common or max(holders[key(line)]) == i]
        assert found[i] == (whole, kept)
    cleaned = lines.drop_repeated_lines(docs)
    assert cleaned.columns == docs.columns and cleaned.count() == len(texts)
    assert lines.drop_repeated_lines(nothing).count() == 0


def test_line_runs_count_documents_and_keep_the_first_keeper(spark):
    runs = lines.LineRuns(spark, fanout=2, buckets=2)
    batch = lambda *rows: spark.createDataFrame(list(rows), "line_a long, line_b long, docs long, keeper long")
    runs.absorb(batch((1, 1, 1, 9), (2, 2, 4, 9)))
    runs.absorb(batch((2, 2, 1, 50), (3, 3, 2, 5)))
    runs.absorb(batch((1, 1, 1, 1), (3, 3, 1, 70), (4, 4, 1, None)))
    assert [len(level) for level in runs.levels] == [1, 1]
    found = sorted(tuple(r) for r in runs.close().select("line_a", "line_b", "docs", "keeper").collect())
    assert found == [(1, 1, 2, 9), (2, 2, 5, 9), (3, 3, 3, 5), (4, 4, 1, None)]


def test_near_duplicates_equal_all_pairs(docs, texts, nothing):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").translate(LOWER))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, min(len(words), 1)))}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r["doc_id"]: tuple(r)[1:] for r in near.near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near.near_duplicates(nothing).count() == 0


def test_shared_boilerplate_brings_no_texts_together(spark):
    common = [f"menu{k}" for k in range(140)]
    own = lambda i: [f"own{i}x{k}" for k in range(60)]
    texts = {i: common + own(i) for i in range(300)}
    texts[300] = common + own(7)[:50] + ["changed"]  # a near copy of text 7
    df = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], "doc_id long, text string")
    groups = {r["doc_id"]: r["component_id"] for r in near.near_duplicates(df).collect()}
    assert groups == {i: 7 if i == 300 else i for i in texts}
    sets = [(i, [hash(tuple(w[k : k + 5])) for k in range(len(w) - 4)]) for i, w in texts.items()]
    full = spark.createDataFrame(sets, "set_id long, shingles array<long>")
    holders: dict[int, set[int]] = {}
    for r in near._rarest_shingles(full, 75).collect():
        holders.setdefault(r["shingle"], set()).add(r["set_id"])
    assert set().union(*holders.values()) == {7, 300}


def test_likelihood_estimates_similarity():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 3000).astype(np.uint64)
    a, b = np.sort(pool[:2000]), np.sort(pool[500:2500])
    sketches = near.registers(np.concatenate([a, b]), np.array([0, 2000]))
    both = near.registers(np.sort(pool[:2500]), np.array([0]))
    assert (both[0] == sketches.max(axis=0)).all()
    likely = near.likely_similarity(sketches[:1], sketches[1:], np.array([2000.0]), np.array([2000.0]))[0]
    assert abs(likely - 0.6) < 0.15


def test_components_follow_long_chains(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (7, 7)]
    found = {r["node"]: r["root"] for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_passages_that_repeat_are_removed_everywhere(docs, texts, nothing):
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    windows = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    found = {r["doc_id"]: tuple(r)[1:] for r in passages.remove_repeated_passages(docs).collect()}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 34) if windows[tuple(w[k : k + 35])] > 1 for j in range(35)}
        assert found[i] == (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert found[13][1] >= 40 and found[22][1] == 90
    assert passages.remove_repeated_passages(nothing).count() == 0


def test_quality_measures_and_limits(spark, docs, texts, nothing):
    found = {r["doc_id"]: r for r in rules.judge_quality(docs).collect()}
    for i, text in texts.items():
        w = WORD.findall(text or "")
        windows = Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
        repeated = len({k + j for k in range(len(w) - 7) if windows[tuple(w[k : k + 8])] > 1 for j in range(8)})
        full = [line for line in (text or "").split("\n") if WORD.search(line)]
        expected = (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(full) - len(set(full)), repeated)
        assert tuple(found[i][1:6]) == expected
        assert found[i]["base_failed"] == (len(w) < 20 or 100 * repeated > 30 * len(w))
    assert rules.judge_quality(nothing).count() == 0
    # A group's own habits set its limits: the same markup is usual in one source and odd in another.
    marked, plain = "word | " * 30 + "{}", "word and " * 3 + "some others here {} that do not come again in any way at all today or so"
    rows = [(i, marked.format(i).replace("word", f"w{i}x") if i < 300 else plain.format(i), "en", "tables" if i < 300 else "prose", "", 0) for i in range(600)]
    rows.append((600, " ".join(f"u{k} |" for k in range(40)), "en", "prose", "", 0))
    kept = {r["doc_id"]: r["kept"] for r in rules.judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept[400] and not kept[600]


def test_packing_round_trip(docs, texts, nothing):
    import os

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs).collect()
    pieces: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        pieces.setdefault(r["doc_id"], []).append(r)
    for i, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(b"".join(p["ids"] for p in pieces[i]), "<u4").tolist() == ids
        assert all(p["length"] == 1024 for p in pieces[i][1:])
    filled: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 1024
    assert packing.pack_documents(nothing).count() == 0


def test_best_fit_plan_places_every_piece_once():
    rng = random.Random(2)
    for _ in range(30):
        size = rng.choice([10, 64, 1024])
        counts = {rng.randint(1, size): rng.randint(1, 500) for _ in range(20)}
        used: dict[int, list[tuple[int, int]]] = {}
        ranks: dict[int, list[int]] = {}
        for length, first, last, sequence, offset in packing.plan_best_fit(counts, size):
            for rank in range(first, last + 1):
                ranks.setdefault(length, []).append(rank)
                used.setdefault(sequence + rank - first, []).append((offset, length))
        assert {k: sorted(v) for k, v in ranks.items()} == {k: list(range(1, n + 1)) for k, n in counts.items()}
        for spans in used.values():
            at = 0
            for offset, length in sorted(spans):
                assert offset == at
                at += length
            assert at <= size


def test_license_wording(spark, nothing):
    cases = {
        "Released under the MIT License.": ("mit", "mit", 1),
        "Apache License, Version 2.0 and CC BY-NC 4.0; apache license version 2": ("apache-2,cc-by-nc", "apache-2,cc-by-nc", 3),
        "licensed under the GNU General Public License, version 3": ("", "gpl-3", 0),
        "licensed under the GNU General Public License 3": ("", "gpl-3", 0),
        "licensed under the GNU General Private License, version 3": ("", "", 0),
        "under the mit": ("", "", 0),
        "": ("", "", 0),
    }
    rows = [(i, t, 1.5) for i, t in enumerate(cases)] + [(99, None, 1.5)]
    found = {r["i"]: r for r in licenses.find_licenses(spark.createDataFrame(rows, "i int, text string, score double")).collect()}
    for i, (base, labels, places) in enumerate(cases.values()):
        assert (found[i]["notice_labels"], found[i]["labels"], found[i]["n_notices"]) == (base, labels, places)
        assert 0 <= found[i]["score"] <= 1
    assert (found[0]["first_word"], found[99]["n_words"], found[99]["first_word"]) == (1, 0, None)
    assert licenses.find_licenses(nothing).count() == 0


def test_archives_round_trip(spark, texts):
    pages = [(i, f"http://a.example/{i}?q=é ü" if i % 5 else None, t) for i, t in texts.items()] + [(None, None, "one two"), (3, "again", "one two")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = shared_path(spark, "archives")
    manifest = warc.write_archives(df, folder, file_bytes=3_000, shards=2)
    found = warc.read_archives(spark, folder).collect()
    last: dict[bytes, int] = {}
    for i, _, html in pages:
        body = (html or "").encode()
        last[body] = max(last.get(body, -1), -1 if i is None else i)
    expected = []
    for i, _, html in pages:
        body = (html or "").encode()
        first = last[body] == i
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        expected.append((i, body if first else None, len(body), digest, "response" if first else "revisit", None if first else last[body]))
    order = lambda r: (-1 if r[0] is None else r[0], r[3])
    assert sorted([(r[0], None if r[2] is None else bytes(r[2]), *r[3:]) for r in found], key=order) == sorted(expected, key=order)
    again = shared_path(spark, "archives")
    warc.write_archives(df.repartition(5), again, file_bytes=3_000, shards=2)
    content = lambda where: [bytes(r[0]) for r in spark.read.format("binaryFile").load(f"{where}/*.warc.gz").orderBy("path").select("content").collect()]
    assert manifest.count() > 2 and content(folder) == content(again)
    empty = shared_path(spark, "archives")
    warc.write_archives(df.limit(0), empty)
    assert warc.read_archives(spark, empty).count() == 0


def test_neighbours_reach_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 24)).round(3)
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5050, [0.0] * 24), (5100, [float("nan")] * 24), (5150, [None] + [1.0] * 23), (5200, [1.0]), (None, [1.0] * 24), (7, vectors[7].tolist())]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in neighbours.nearest_neighbours(df, df.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for q in range(0, 1500, 50):
        scores = unit @ unit[q]
        scores[q] = -2
        best = np.lexsort((np.arange(1500), -scores.round(12)))[:5]
        hits += len({int(i) for i in best} & {i for i, _ in found[q]})
        assert all(abs(score - scores[i]) < 1e-12 for i, score in found[q])
    assert len(found) == 30 and hits >= 0.9 * 150
    assert [i for i, _ in found[100]] == [101, 102, 103, 104, 105]
    few = df.where("vec_id < 3")
    assert neighbours.nearest_neighbours(few, few).groupBy("query_id").count().collect()[0]["count"] == 2
    assert neighbours.nearest_neighbours(df.limit(0), df.limit(0)).count() == 0


def test_classifier_separates_held_out_rows(spark, docs):
    rng = random.Random(3)
    good = lambda: " ".join(rng.choice(["the", "of", "river", "stone", "walks", "slowly", "home", "green"]) + rng.choice("aeiou") for _ in range(80)) + "."
    bad = lambda: " ".join(["buy### now$$$"] * rng.randint(20, 60))
    rows = [(i, good() if i % 2 else bad()) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(1, None), (None, 1)], "doc_id long, quality int")
    model = classifier.fit_quality_model(df, labels, labels["doc_id"] % 5 != 0)
    held = classifier.score_quality(df.where("doc_id % 5 = 0"), model).collect()
    assert np.mean([(r["score"] >= 0.5) == bool(r["doc_id"] % 2) for r in held]) > 0.95
    scores = [r["score"] for r in classifier.score_quality(docs, model).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    unfitted = classifier.fit_quality_model(df, labels.limit(0))
    assert {r["score"] for r in classifier.score_quality(docs, unfitted).collect()} == {0.5}


def test_mixture_reaches_target_weights(spark, docs, nothing):
    rows = [(i, "word " * 4, "a" if i % 10 else "b") for i in range(20_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(df, {"a": 1.0, "b": 1.0}).cache()
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["a"] - 10_000) < 500 and abs(counts["b"] - 10_000) < 500
    copies = Counter(r["n"] for r in mixed.where("source = 'b'").groupBy("doc_id").agg({"*": "count"}).toDF("doc_id", "n").collect())
    expected = 2000 * np.exp(-5) * 5**5 / 120
    assert abs(copies[5] - expected) < 6 * expected**0.5
    again = mixing.mix_sources(df.repartition(7), {"a": 1.0, "b": 1.0})
    assert mixed.exceptAll(again).isEmpty() and again.exceptAll(mixed).isEmpty()
    assert mixing.mix_sources(docs).columns == docs.columns
    assert mixing.mix_sources(nothing).count() == 0


def test_checksum_matches_zlib(spark):
    ids = np.array([1, 2, 50_000], "<u4").tobytes()
    assert spark.createDataFrame([(ids,)], "ids binary").selectExpr("crc32(ids)").first()[0] == zlib.crc32(ids)
