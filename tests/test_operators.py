"""Golden cases and brute-force checks of the distributed operators on small made-up rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlens.operators import history, labels, metrics, quantiles, sampling
from roadlens.operators.trips import completeness, trip_span


def _scored(spark, rows):
    return spark.createDataFrame(
        [(i, y, 1 if p > 0.5 else 0, p) for i, (y, p) in enumerate(rows)],
        "bookingID long, label int, prediction int, probability double",
    )


EXAMPLE = [(1, 0.9), (0, 0.8), (1, 0.7), (1, 0.5), (0, 0.5), (0, 0.3), (0, 0.2), (0, 0.1)]


def brute_auc(rows):
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    s = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return s / (len(pos) * len(neg))


def test_binary_metrics_example(spark):
    df = _scored(spark, EXAMPLE)
    r = metrics.with_rates(metrics.confusion_counts(df)).first()
    assert (r["tp"], r["fp"], r["fn"], r["tn"]) == (2, 1, 1, 4)
    assert r["accuracy"] == pytest.approx(0.75)
    assert r["f1"] == pytest.approx(2 / 3)
    assert r["auc_hard"] == pytest.approx(0.733333, abs=1e-6)
    assert metrics.score_auc(df).first()["auc"] == pytest.approx(0.833333, abs=1e-6)
    report = {x["row_label"]: x for x in metrics.classification_report(df).collect()}
    assert report["weighted avg"]["f1"] == pytest.approx(0.75)
    assert report["macro avg"]["support"] == 8


def test_auc_matches_brute_force_with_ties(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 1), round(rng.random(), 2)) for _ in range(400)]
    df = _scored(spark, rows)
    assert metrics.score_auc(df).first()["auc"] == pytest.approx(brute_auc(rows), abs=1e-12)
    assert abs(metrics.approx_score_auc(df).first()["auc"] - brute_auc(rows)) < 0.005


def test_roc_and_pr_curves(spark):
    df = _scored(spark, EXAMPLE)
    roc = sorted((r["point"], r["threshold"], r["fpr"], r["tpr"]) for r in metrics.roc_curve(df).collect())
    assert roc[0] == (0, None, 0.0, 0.0)
    assert [p for p, *_ in roc] == list(range(len(roc)))
    assert roc[-1][2:] == (1.0, 1.0)
    pr = metrics.pr_curve(df).collect()
    assert (None, 1.0, 0.0) in [(r["threshold"], r["precision"], r["recall"]) for r in pr]
    assert min(r["threshold"] for r in pr if r["threshold"] is not None) == 0.5


def test_label_repair_policies(spark):
    rows = [(1, 0), (2, 1), (3, 0), (3, 1), (4, 1), (4, 1), (5, 0), (5, 0), (6, None)]
    df = spark.createDataFrame(rows, "bookingID long, label int")
    got = {r["bookingID"]: (r["label"], r["was_repeated"]) for r in labels.resolve_labels(df).collect()}
    assert got == {1: (0, False), 2: (1, False), 3: (1, True), 4: (1, True), 5: (1, True), 6: (None, False)}
    by_max = {r["bookingID"]: r["label"] for r in labels.resolve_labels(df, "max").collect()}
    assert by_max[5] == 0
    dup = labels.duplicate_label_rows(df).collect()
    assert len(dup) == 6 and all(r["occurrences"] == 2 for r in dup)


def test_completeness_golden(spark):
    rows = [(1, s) for s in (0.0, 1.0, 2.0, 3.0)] + [(2, s) for s in (0.0, 1.0, 4.0)]
    rows += [(3, s) for s in (0.0, 0.0, 2.0)] + [(4, float(s)) for s in range(128) if s != 5] + [(5, None)]
    df = spark.createDataFrame(rows, "bookingID long, second double")
    got = {r["bookingID"]: r for r in completeness(trip_span(df)).collect()}
    assert (got[1]["full_rec_ind"], got[1]["percent_diff"]) == (1, 0.0)
    assert (got[2]["full_rec_ind"], got[2]["percent_diff"]) == (0, -0.4)
    assert got[3]["full_rec_ind"] == 1
    assert got[4]["percent_diff"] == -0.007812
    assert (got[5]["full_rec_ind"], got[5]["percent_diff"], got[5]["rec_cnt"]) == (0, None, 0)


def test_ranked_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    rows = [("hot", float(v)) for v in rng.normal(size=3000)]
    rows += [("small", float(v)) for v in rng.integers(0, 5, size=7)] + [("one", 2.5), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r["g"], r["q"]): r["value"] for r in quantiles.ranked_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75, 0.9]).collect()}
    for g in ("hot", "small", "one"):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        for q in (0.25, 0.5, 0.75, 0.9):
            assert got[(g, q)] == pytest.approx(float(np.quantile(vals, q)), abs=1e-12)
    assert not any(k == "none" for k, _ in got)


@pytest.mark.parametrize("accuracy", [10, 1_000])
def test_group_quantiles_sort_only_values_near_them(spark, monkeypatch, accuracy):
    rng = np.random.default_rng(6)
    groups = {"spread": rng.normal(size=9000), "half": np.where(rng.random(9000) < 0.5, 0.0, rng.normal(size=9000)), "same": np.full(50, 2.0)}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("half", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    sorted_rows = []

    def numbered(near, *args, **more):
        sorted_rows.append(near.count())
        return number(near, *args, **more)

    number = quantiles.range_numbered
    monkeypatch.setattr(quantiles, "range_numbered", numbered)
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {(r["g"], r["q"]): r["value"] for r in quantiles.ranked_quantiles(df, ["g"], "v", probs, accuracy=accuracy).collect()}
    assert len(got) == len(groups) * len(probs)
    for (g, q), value in got.items():
        assert value == pytest.approx(float(np.quantile(groups[g], q)), abs=1e-12)
    assert accuracy == 10 or sum(sorted_rows) < 18_000 * len(probs) * 6 / accuracy + 100


@pytest.mark.parametrize("accuracy", [10, 10_000])
def test_column_quantiles_match_numpy(spark, accuracy):
    rng = np.random.default_rng(4)
    spread, half = rng.normal(size=4000), np.where(rng.random(4000) < 0.5, 0.0, rng.normal(size=4000))
    rows = [(float(a), float(b) if i % 9 else None, None, 3.5 if i == 0 else None) for i, (a, b) in enumerate(zip(spread, half))]
    df = spark.createDataFrame(rows, "spread double, half double, none double, one double").repartition(6)
    probs = [0.0, 0.001, 0.25, 0.5, 0.75, 1.0]
    got = {(r["column_name"], r["q"]): r["value"] for r in quantiles.column_quantiles(df, df.columns, probs, accuracy).collect()}
    assert len(got) == 3 * len(probs)
    for i, c in enumerate(df.columns):
        present = [r[i] for r in rows if r[i] is not None]
        for q in probs if present else []:
            assert got[(c, q)] == pytest.approx(float(np.quantile(present, q)), abs=1e-12)


def test_number_rows_hot_and_cold_agree(spark):
    rng = random.Random(5)
    rows = [(k, float(rng.randint(0, 50))) for k in (1, 2, 3) for _ in range(rng.randint(5, 300))]
    df = spark.createDataFrame(rows, "k long, t double")
    order = [F.col("t").asc()]
    cold = quantiles.number_rows(df, "k", order, "seq", hot_rows=10**9)
    hot = quantiles.number_rows(df, "k", order, "seq", hot_rows=10)
    a = sorted((r["k"], r["seq"], r["t"]) for r in cold.collect())
    b = sorted((r["k"], r["seq"], r["t"]) for r in hot.collect())
    assert a == b
    for k in (1, 2, 3):
        seqs = sorted(s for kk, s, _ in a if kk == k)
        assert seqs == list(range(len(seqs)))


def test_running_totals_match_cumsum(spark):
    rows = [(g, i, float(i % 7)) for g in ("a", "b") for i in range(500)]
    df = spark.createDataFrame(rows, "g string, i long, x double")
    out = quantiles.running_totals(df, ["g"], [F.col("i").asc()], ["x"], num_partitions=6).collect()
    for r in out:
        assert r["pos"] == r["i"]
        assert r["cum_x"] == sum(float(j % 7) for j in range(r["i"] + 1))


def test_holdout_and_folds_are_exact_and_partition_independent(spark):
    rows = [(i, i % 4 == 0 and 1 or 0) for i in range(1, 91)]
    df = spark.createDataFrame(rows, "bookingID long, label int")
    split = sampling.holdout_split(df, 0.2, 1234)
    test = {r["bookingID"] for r in split.where("split = 'test'").collect()}
    assert len(test) == math.ceil(0.2 * 90) == 18
    again = sampling.holdout_split(df.repartition(7), 0.2, 1234)
    assert test == {r["bookingID"] for r in again.where("split = 'test'").collect()}
    folds = sampling.stratified_folds(df, 5, 1234).collect()
    for lab in (0, 1):
        sizes = [sum(1 for r in folds if r["label"] == lab and r["fold"] == f) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1
    picked = sampling.sample_keys(df, 5, 1234).collect()
    assert len({r["bookingID"] for r in picked}) == 5
    per = sampling.sample_per_class(df, 3, 1234).collect()
    assert sorted(r["label"] for r in per) == [0, 0, 0, 1, 1, 1]


def test_early_stopping_example(spark):
    losses = [0.7, 0.6, 0.6, 0.65, 0.5]
    df = spark.createDataFrame(
        [("r", "fam", i + 1, v) for i, v in enumerate(losses)], "run_id string, model_family string, round int, val_loss double"
    )
    r = history.early_stopping(df, patience=2, max_rounds=200).first()
    assert (r["stop_round"], r["best_round"], r["patience_hit"]) == (4, 2, True)
    assert r["best_val_loss"] == pytest.approx(0.6)
    r = history.early_stopping(df, patience=20, max_rounds=3).first()
    assert (r["stop_round"], r["best_round"], r["patience_hit"]) == (3, 2, False)
