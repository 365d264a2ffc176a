"""Tuning, saving, loading and scoring with one model location; cross-validation."""

from __future__ import annotations

import shutil
import statistics
import uuid

import pytest

from roadlens.config import checkpoint_dir
from roadlens.operators import models as estimators
from roadlens.operators.boosting import BoostedTreesModel
from roadlens.operators.labels import resolve_labels
from roadlens.plans import models
from roadlens.schema import TRIP_FEATURES
from roadlens.sources import sinks, tables

SMALL = {"learning_rate": [0.1], "max_depth": [2, 3], "n_rounds": [2, 3], "min_child_weight": [1]}


def test_tuned_model_is_the_one_that_scores(spark, sf0001):
    root = f"{checkpoint_dir(spark)}/{uuid.uuid4().hex}"
    with pytest.raises(FileNotFoundError, match="tune_train_save_model"):
        models.score_trips_batch(spark, sf0001, out_root=root)
    with pytest.raises(FileNotFoundError):
        models.score_trips_batch(spark, sf0001, f"{root}/nothing", root)
    tuned = models.tune_train_save_model(spark, sf0001, SMALL, k=2, out_root=root).first()
    assert tuned["parity"] and tuned["n_rounds"] in (2, 3) and 0 <= tuned["cv_auc"] <= 1
    scored = models.score_trips_batch(spark, sf0001, out_root=root, evaluate=True).collect()
    trips = [r[0] for r in tables.telemetry(spark, sf0001).select("bookingID").distinct().orderBy("bookingID").collect()]
    assert [r["bookingID"] for r in scored] == trips
    assert all(r["prediction"] == (r["probability"] > 0.5) for r in scored)
    assert sinks.read_latest(spark, root, "trip_predictions_batch_evaluation").first()["n"] > 0


def test_one_fit_serves_fewer_rounds(spark, sf0001):
    data = models.labelled_feature_table(spark, sf0001)
    long, short = (estimators.fit(data, TRIP_FEATURES, estimators.tuned_boosted_trees(n_rounds=n, max_depth=2)) for n in (5, 2))
    want, got, all_rounds = (
        {r["bookingID"]: r["probability"] for r in estimators.score(m, data).collect()}
        for m in (short, estimators.after_rounds(long, 2), long)
    )
    assert got == want and got != all_rounds


def test_scoring_with_evaluation(spark, sf0001):
    root = f"{checkpoint_dir(spark)}/{uuid.uuid4().hex}"
    path, _ = models.holdout_model(spark, sf0001, root, {"n_rounds": 2, "max_depth": 2})
    row = models.score_and_evaluate_trips(spark, sf0001, path, root).first()
    labels = {r["bookingID"] for r in resolve_labels(tables.trip_labels(spark, sf0001)).where("label IS NOT NULL").collect()}
    trips = {r["bookingID"] for r in tables.telemetry(spark, sf0001).select("bookingID").distinct().collect()}
    assert row["trips"] == len(trips) and row["n"] == len(trips & labels) == row["tp"] + row["fp"] + row["fn"] + row["tn"]
    assert row["accuracy"] == pytest.approx((row["tp"] + row["tn"]) / row["n"])


def test_model_of_another_kind_is_refused(spark, sf0001):
    root = f"{checkpoint_dir(spark)}/{uuid.uuid4().hex}"
    tree = estimators.fit(models.labelled_feature_table(spark, sf0001), TRIP_FEATURES, estimators.decision_tree())
    path = sinks.save_model(tree, root, "tree")
    with pytest.raises(TypeError, match=BoostedTreesModel.__name__):
        models.score_trips_batch(spark, sf0001, path, root)


def test_corrected_label_gives_another_model(spark, sf0001, tmp_path):
    for name in ("telemetry", "trip_labels"):
        shutil.copyfile(f"{sf0001}/{name}.parquet", tmp_path / f"{name}.parquet")
    base, quick = str(tmp_path), {"n_rounds": 2, "max_depth": 2}
    first, _ = models.holdout_model(spark, base, base, quick)
    assert models.holdout_model(spark, sf0001, base, quick)[0] == first
    assert models.holdout_model(spark, base, base, quick | {"n_rounds": 3})[0] != first
    labels = spark.read.parquet(f"{sf0001}/trip_labels.parquet")
    corrected = labels.selectExpr("bookingID", "1 - label AS label").toPandas().astype({"label": "Int32"})
    corrected.to_parquet(tmp_path / "trip_labels.parquet")
    assert models.holdout_model(spark, base, base, quick)[0] != first


def test_cross_validation_rows_and_means(spark, sf0001):
    rows = models.cross_validate_boosted_trees(spark, sf0001, k=3, settings={"n_rounds": 3, "max_depth": 2}).collect()
    folds = [r for r in rows if r["fold"] is not None]
    mean = next(r for r in rows if r["fold"] is None)
    assert sorted(r["fold"] for r in folds) == [0, 1, 2] and len(rows) == 4
    for name in ("accuracy", "f1"):
        assert mean[name] == pytest.approx(statistics.fmean(r[name] for r in folds))
