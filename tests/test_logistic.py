"""Jointly fitted logistic regressions minimise the loss of each separate fit."""

from __future__ import annotations

import numpy as np
import pytest

from roadlens.operators import logistic


def test_each_model_is_at_its_own_minimum(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(90, 4)) * [1, 100, 0.01, 5] + [0, 300, 0, -2]
    y = (x[:, 0] + rng.normal(size=90) * 0.3 > 0).astype(int)
    x[rng.random((90, 4)) < 0.05] = np.nan
    fold = np.arange(90) % 3
    rows = [([None if np.isnan(v) else float(v) for v in a], int(b), int(f)) for a, b, f in zip(x, y, fold)]
    table = spark.createDataFrame(rows, "x array<double>, label int, fold int").repartition(4)
    penalties = (0.01, 1.0, 100.0)
    weights, fills = logistic.fit_folds(table, 4, penalties, 3)
    for f in range(3):
        assert fills[f] == pytest.approx(np.nanmean(x[fold != f], 0))
        a = np.column_stack([np.where(np.isnan(x), fills[f], x), np.ones(90)])[fold != f]
        for i, c in enumerate(penalties):
            w = weights[i, f]
            p = 1 / (1 + np.exp(-a @ w))
            gradient = c * a.T @ (p - y[fold != f]) + np.append(w[:4], 0)
            assert np.abs(gradient / np.abs(a).max(0)).max() < 1e-4 * max(c, 1)
    scored = logistic.score_folds(table, weights, fills).collect()
    assert len(scored) == 270 and all(r["loss"] == pytest.approx(-np.log(r["probability"] if r["label"] else 1 - r["probability"]), abs=1e-6) for r in scored)
