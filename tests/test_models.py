"""Holdout models score exactly the test trips, consistently, and beat chance."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadlens.operators import metrics
from roadlens.operators.models import packed
from roadlens.plans import models, trips
from roadlens.schema import FILTERED_MODEL_FEATURES


@pytest.mark.parametrize(
    "job,floor",
    [(models.decision_tree_holdout, 0.6), (models.random_forest_holdout, 0.65), (models.logistic_holdout, 0.6)],
)
def test_holdout_models(spark, sf001, job, floor):
    preds = job(spark, sf001).cache()
    test = {r["bookingID"] for r in trips.holdout_split(spark, sf001).where("split = 'test'").collect()}
    rows = preds.collect()
    assert {r["bookingID"] for r in rows} == test and len(rows) == len(test)
    assert all(0.0 <= r["probability"] <= 1.0 for r in rows)
    assert all(r["prediction"] == (1 if r["probability"] > 0.5 else 0) for r in rows)
    assert metrics.score_auc(preds).first()["auc"] >= floor


def test_holdout_report_is_consistent(spark, sf001):
    rows = models.holdout_evaluation_report(spark, sf001).collect()
    held_out = trips.holdout_split(spark, sf001, 0.25).where("split = 'test'").count()
    for name in ("decision_tree", "random_forest", "boosted_trees"):
        part = {s: sorted((r for r in rows if (r["model"], r["section"]) == (name, s)), key=lambda r: r["position"])
                for s in ("confusion", "report", "roc", "pr", "ranking")}
        assert all([r["position"] for r in p] == list(range(1, len(p) + 1)) for p in part.values())
        cells = {r["item"]: r["x"] for r in part["confusion"]}
        report = {r["item"]: r["x"] for r in part["report"]}
        assert sum(cells.values()) == held_out
        assert report["accuracy"] == pytest.approx((cells["00"] + cells["11"]) / held_out)
        assert report["recall_1"] == pytest.approx(cells["11"] / (cells["10"] + cells["11"]))
        roc = part["roc"]
        area = sum((b["x"] - a["x"]) * (a["y"] + b["y"]) / 2 for a, b in zip(roc, roc[1:]))
        assert report["auc"] == pytest.approx(area)
        assert (part["pr"][-1]["x"], part["pr"][-1]["y"]) == (0.0, 1.0)
        weights = [r["x"] for r in part["ranking"]]
        assert len(weights) == 83 and weights == sorted(weights, reverse=True) and sum(weights) == pytest.approx(1)


def test_coefficients_rank_danger(spark, sf001):
    rows = models.logistic_coefficient_ranking(spark, sf001).orderBy("rank").collect()
    assert sorted(r["feature"] for r in rows) == sorted(FILTERED_MODEL_FEATURES)
    assert [r["rank"] for r in rows] == list(range(1, 79))
    assert [r["coefficient"] for r in rows] == sorted((r["coefficient"] for r in rows), reverse=True)
    means = {r["feature"]: r["coefficient"] for r in rows}
    data = models.labelled_filtered_features(spark, sf001).na.fill(0.0)
    margin = sum((F.col(f) * c for f, c in means.items()), F.lit(0.0))
    assert metrics.score_auc(data.withColumn("probability", margin)).first()["auc"] >= 0.6


def test_training_tables_have_partitions_by_size(spark):
    trips_seen = spark.range(100).withColumnRenamed("id", "bookingID").repartition(40)
    for rows, parts in ((1000, 1), (30, 4)):
        table = packed(trips_seen, rows)
        assert table.rdd.getNumPartitions() == parts
        assert sorted(r[0] for r in table.collect()) == list(range(100))
