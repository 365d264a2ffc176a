"""Jobs without reference SQL, compared with plain pandas and NumPy on the same tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from roadlens.operators import metrics
from roadlens.plans import evaluation, features, models, profile
from roadlens.schema import KEY, LABEL, TRIP_FEATURES

QUICK = {"n_rounds": 3, "max_depth": 2}


def resolved(base: str) -> pd.Series:
    """One label per trip: 1 for a repeated key, else its own."""
    labels = pd.read_parquet(f"{base}/trip_labels.parquet").groupby(KEY)[LABEL].agg(["size", "max"])
    return labels["max"].where(labels["size"] == 1, 1).dropna().astype(int).rename(LABEL)


def test_approximate_profiles_stay_within_their_bounds(spark, sf001):
    t = pd.read_parquet(f"{sf001}/telemetry.parquet")
    trips = {r["table_name"]: r["approx_trips"] for r in profile.approx_distinct_trips(spark, sf001).collect()}
    assert trips["telemetry"] == t[KEY].nunique()
    for row in profile.approx_motion_channel_summary(spark, sf001).collect():
        values = np.sort(t[row["channel"]].dropna())
        assert (row["min"], row["max"]) == (values[0], values[-1])
        for name, q in (("p25", 0.25), ("median", 0.5), ("p75", 0.75)):
            assert abs(np.searchsorted(values, row[name]) / len(values) - q) < 0.002


def test_feature_label_correlation_matches_pandas(spark, sf001):
    got = {(r["col_a"], r["col_b"]): r["abs_corr"] for r in profile.feature_label_correlation(spark, sf001).collect()}
    assert len(got) == 84 * 84
    table = features.labelled_trip_features_wide(spark, sf001).toPandas().astype(float)
    columns = ["mean_acc_x", "std_acc_x", "skew_gyro_y", "max_sec", LABEL]
    want = table[columns].corr().abs()
    for a in columns:
        for b in columns:
            assert got[(a, b)] == pytest.approx(want.loc[a, b], abs=1e-9)


def test_leaderboard_matches_pandas(spark, sf001):
    board = {r["model_tag"]: r for r in evaluation.model_tag_leaderboard(spark, sf001).collect()}
    p = pd.read_parquet(f"{sf001}/trip_predictions.parquet").dropna(subset=["prediction", "probability"])
    p = p.sort_values(["scored_at", "probability"]).drop_duplicates(["model_tag", KEY], keep="last")
    p = p.join(resolved(sf001), on=KEY, how="inner")
    for tag, rows in p.groupby("model_tag"):
        hit = (rows["prediction"] == rows[LABEL]).mean()
        ranks, pos = rows["probability"].rank(), rows[LABEL] == 1
        auc = (ranks[pos].sum() - pos.sum() * (pos.sum() + 1) / 2) / (pos.sum() * (~pos).sum())
        assert board[tag]["n"] == len(rows)
        assert (board[tag]["accuracy"], board[tag]["auc"]) == pytest.approx((hit, auc))
    assert [r["rank"] for r in sorted(board.values(), key=lambda r: -r["auc"])][0] == 1


def test_family_summary_follows_the_runs(spark, sf001):
    runs = evaluation.best_round_early_stopping(spark, sf001).toPandas().groupby("model_family")
    got = {r["model_family"]: r for r in evaluation.fit_history_family_summary(spark, sf001).collect()}
    assert got.keys() == set(runs.groups)
    for family, rows in runs:
        assert got[family]["runs"] == len(rows) and got[family]["runs_patience_hit"] == rows["patience_hit"].sum()
        assert got[family]["mean_best_round"] == pytest.approx(rows["best_round"].mean())
        assert got[family]["mean_best_val_loss"] == pytest.approx(rows["best_val_loss"].mean())


def test_boosted_holdout_and_its_ranking(spark, sf001):
    scored = models.boosted_trees_holdout(spark, sf001, QUICK)
    assert metrics.score_auc(scored).first()["auc"] >= 0.6
    ranking = models.feature_ranking(spark, sf001, QUICK).orderBy("rank").collect()
    assert sorted(r["feature"] for r in ranking) == sorted(TRIP_FEATURES)
    assert sum(r["importance"] for r in ranking) == pytest.approx(1) and ranking[0]["importance"] > ranking[-1]["importance"]


def test_newest_row_without_prediction_leaves_a_trip_out(spark, tmp_path):
    at = lambda hour: dt.datetime(2026, 3, 1, hour)
    rows = [(1, 1, 0.9, at(1)), (1, None, None, at(2)), (2, 1, 0.8, at(1)), (3, 0, 0.1, at(1)), (3, 1, 0.7, at(0))]
    preds = [(key, evaluation.DEFAULT_TAG, p, q, t) for key, p, q, t in rows]
    schema = "bookingID bigint, model_tag string, prediction int, probability double, scored_at timestamp_ntz"
    spark.createDataFrame(preds, schema).write.parquet(f"{tmp_path}/trip_predictions.parquet")
    spark.createDataFrame([(1, 1), (2, 1), (3, 0)], "bookingID bigint, label int").write.parquet(f"{tmp_path}/trip_labels.parquet")
    row = evaluation.evaluate_scoring_run(spark, str(tmp_path)).first()
    assert (row["n"], row["accuracy"], row["auc_hard"]) == (2, 1.0, 1.0)
