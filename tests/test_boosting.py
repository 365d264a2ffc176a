"""Boosting on histograms against a plain version that tries every split."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors

from roadlens.operators import boosting
from roadlens.operators.boosting import BoostedTrees, BoostedTreesModel, Settings
from roadlens.operators.models import feature_ranking


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(7)
    x = np.round(rng.normal(size=(300, 5)), 1)
    x[:, 4] = 1.0
    y = ((x[:, 0] > 0.2) ^ (x[:, 1] > 0)) | (rng.random(300) < 0.05)
    return x, y.astype(float)


@pytest.fixture(scope="module")
def data(spark, rows):
    x, y = rows
    return spark.createDataFrame([(Vectors.dense(a), float(b), i % 3) for i, (a, b) in enumerate(zip(x, y))], ["features", "label", "fold"]).repartition(4)


def plain_margins(x, y, settings):
    """Trees grown by trying every value of every feature as a threshold."""
    margin = np.zeros(len(y))

    def grow(rows, depth):
        p = 1 / (1 + np.exp(-margin[rows]))
        g, h = p - y[rows], p * (1 - p)
        score = lambda m: g[m].sum() ** 2 / (h[m].sum() + settings.penalty)
        best = (1e-9, None)
        for f in range(x.shape[1]) if depth else ():
            for cut in np.unique(x[rows, f])[:-1]:
                left = x[rows, f] <= cut
                if min(h[left].sum(), h[~left].sum()) >= settings.min_child_weight:
                    gain = score(left) + score(~left) - score(np.ones(len(rows), bool))
                    if gain > best[0] + 1e-9:
                        best = (gain, left)
        if best[1] is None:
            return [(rows, -settings.learning_rate * g.sum() / (h.sum() + settings.penalty))]
        return grow(rows[best[1]], depth - 1) + grow(rows[~best[1]], depth - 1)

    for _ in range(settings.n_rounds):
        for rows, value in grow(np.arange(len(y)), settings.max_depth):
            margin[rows] = margin[rows] + value
    return margin


def test_trees_equal_those_of_a_full_search(rows):
    x, y = rows
    bins = np.stack([np.unique(c, return_inverse=True)[1] for c in x.T], 1).astype(np.uint8)
    assert bins.max() < boosting.N_BINS
    for weight in (1, 4, 20):
        settings = Settings(0.3, 3, 4, weight, 1.0, 1.0)
        *_, (_, margin) = boosting.boost(bins, y, np.arange(300), np.ones(300, bool), settings)
        assert margin == pytest.approx(plain_margins(x, y, settings))


def test_spread_tables_grow_the_same_trees(data, monkeypatch):
    table = boosting.cut_into_bins(data, "fold")
    jobs = [(Settings(0.2, 3, 3), -1), (Settings(0.1, 2, 4, 4.0), 1)]
    monkeypatch.setattr(boosting, "ROUNDS_KEPT", 2)
    near = boosting.fit_trees(table, jobs)
    monkeypatch.setattr(boosting, "IN_TASK_BYTES", 0)
    far = boosting.fit_trees(table, jobs)
    for a, b in zip(near, far, strict=True):
        assert len(a) == len(b)
        for s, t in zip(a, b, strict=True):
            assert (s.feature == t.feature).all() and (s.split == t.split).all() and s.value == pytest.approx(t.value)


def test_saved_model_predicts_alike(data, rows, tmp_path):
    model = BoostedTrees(Settings(0.2, 3, 40)).fit(data)
    score = lambda m: [r["probability"][1] for r in m.transform(data).collect()]
    model.write().save(str(tmp_path / "model"))
    assert score(BoostedTreesModel.load(str(tmp_path / "model"))) == score(model)
    assert score(model.after_rounds(5)) == score(BoostedTrees(Settings(0.2, 3, 5)).fit(data))
    labels = np.array([r["label"] for r in data.collect()])
    assert boosting.auc(labels, np.array(score(model))) > 0.95
    weights = model.featureImportances.toArray()
    assert weights.sum() == pytest.approx(1) and weights[:2].sum() > 0.7 and weights[4] == 0


def test_training_stops_without_progress(data, monkeypatch):
    table = boosting.cut_into_bins(data.withColumn("fold", (data["fold"] == 2).cast("int")), "fold")
    near, trees = boosting.fit_until_no_better(table, Settings(0.9, 3, 30), 2)
    losses = [r[2] for r in near]
    assert len(trees) == losses.index(min(losses)) + 1 == len(near) - 2 and near[-1][1] < near[0][1]
    monkeypatch.setattr(boosting, "IN_TASK_BYTES", 0)
    far, same = boosting.fit_until_no_better(table, Settings(0.9, 3, 30), 2)
    assert len(same) == len(trees) and np.array(far) == pytest.approx(np.array(near))


def test_held_out_scores_of_spread_tables(data, monkeypatch):
    table = boosting.cut_into_bins(data, "fold")
    jobs = [(Settings(0.3, 2, 4), fold) for fold in range(3)]
    near = boosting.held_out_scores(table, jobs, [2, 4])
    monkeypatch.setattr(boosting, "IN_TASK_BYTES", 0)
    assert len(near) == 6 and boosting.held_out_scores(table, jobs, [2, 4]) == pytest.approx(near)


def test_equal_importances_keep_the_order_of_features(spark):
    inputs = VectorAssembler(inputCols=["_im_speed", "_im_gyro", "_im_acc"], outputCol="features")
    trees = [boosting.Tree.empty(1)]
    trees[0].feature[0], trees[0].gain[0] = 2, 3.0
    model = PipelineModel([inputs, BoostedTreesModel.of(trees, np.zeros((3, 2)))])
    assert feature_ranking(model) == [("speed", 0.0, 2), ("gyro", 0.0, 3), ("acc", 1.0, 1)]


def test_sums_of_a_level_cover_its_rows_alone():
    rng = np.random.default_rng(5)
    bins, node = rng.integers(0, boosting.N_BINS, (200, 4)).astype(np.uint8), rng.integers(0, 7, 200)
    g, h, features = rng.normal(size=200), rng.random(200), np.array([0, 2, 3])
    for level in (0, 2):
        nodes = node if level else np.zeros(200, np.int64)
        expected = np.zeros((2, 2**level, 3, boosting.N_BINS))
        for i in np.flatnonzero(nodes >= 2**level - 1):
            for at, feature in enumerate(features):
                expected[:, nodes[i] - 2**level + 1, at, bins[i, feature]] += g[i], h[i]
        found = boosting._drawn_sums(np.ascontiguousarray(bins.T), g, h, nodes, level, features)
        assert (found == expected).all()
