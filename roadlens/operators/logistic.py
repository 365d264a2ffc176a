"""Logistic regressions for many penalties and folds, fitted together.

Each pass over the rows adds up loss, gradient and curvature of every model at its own weights,
leaving out the model's fold. The sums are small whatever the number of rows, and a Newton step
from them brings all models forward at once.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.config import shuffle_partitions


def _filled(x: np.ndarray, fill: np.ndarray) -> np.ndarray:
    """Missing values replaced, and a last column of ones for the intercept."""
    return np.column_stack([np.where(np.isnan(x), fill, x), np.ones(len(x))])


def _matrix(frame: pd.DataFrame) -> np.ndarray:
    return np.array([[np.nan if v is None else v for v in row] for row in frame["x"]], float)


def _sums(rows: DataFrame, fills: np.ndarray, weights: np.ndarray, folds: Sequence[int]) -> list[tuple[float, np.ndarray, np.ndarray]]:
    """Summed log loss, gradient and curvature of each model over the rows outside its fold."""
    size = weights.shape[1]
    shared = rows.sparkSession.sparkContext.broadcast((fills, weights))

    def part(frames):
        fills, weights = shared.value
        total = np.zeros((len(weights), 1 + size + size * size))
        for frame in frames:
            x, y, fold = _matrix(frame), frame["label"].to_numpy(float), frame["fold"].to_numpy()
            for left_out in set(folds):
                use = fold != left_out
                a = _filled(x[use], fills[left_out])
                for m in (i for i, f in enumerate(folds) if f == left_out):
                    z = a @ weights[m]
                    p = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
                    loss = np.sum(np.logaddexp(0, z) - y[use] * z)
                    total[m] += np.concatenate([[loss], a.T @ (p - y[use]), ((a * (p * (1 - p))[:, None]).T @ a).ravel()])
        yield pd.DataFrame({"model": range(len(total)), "sums": [t.tobytes() for t in total]})

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"model": frame["model"][:1], "sums": [sum(np.frombuffer(s) for s in frame["sums"]).tobytes()]})

    found = rows.mapInPandas(part, "model int, sums binary").groupBy("model").applyInPandas(add, "model int, sums binary").collect()
    whole = {r["model"]: np.frombuffer(r["sums"]) for r in found}
    return [(whole[m][0], whole[m][1 : size + 1], whole[m][size + 1 :].reshape(size, size)) for m in range(len(weights))]


def fit_folds(rows: DataFrame, width: int, penalties: Sequence[float], k: int, most_passes: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Weights of each penalty and fold, intercept last, and each fold's values for missing inputs.

    rows: ``x`` (array of ``width`` numbers or NULLs), ``label`` and ``fold``, 0 to k - 1. A model
    minimises c times the summed log loss outside its fold plus half the squared weights; the
    intercept is free. Missing inputs become the means outside the fold.
    """
    stored = rows.coalesce(shuffle_partitions(rows.sparkSession)).checkpoint(eager=True)
    each = [f(F.get("x", i)) for i in range(width) for f in (F.sum, F.count)]
    found = {r[0]: np.array([v or 0.0 for v in r[1:]], float).reshape(width, 2) for r in stored.groupBy("fold").agg(*each).collect()}
    total = sum(found.values(), np.zeros((width, 2)))
    others = np.stack([total - found.get(f, 0) for f in range(k)])
    fills = others[:, :, 0] / np.maximum(others[:, :, 1], 1)

    models = [(c, f) for c in penalties for f in range(k)]
    folds, ridge = [f for _, f in models], np.append(np.ones(width), 0.0)
    at = np.zeros((len(models), width + 1))
    step, length, slope = np.zeros_like(at), np.ones(len(models)), np.zeros(len(models))
    least, done = np.full(len(models), np.inf), np.zeros(len(models), bool)
    for _ in range(most_passes):
        tried = at + length[:, None] * step
        for m, (loss, gradient, curvature) in enumerate(_sums(stored, fills, tried, folds)):
            if done[m]:
                continue
            c, w = models[m][0], tried[m]
            value = c * loss + 0.5 * np.sum(ridge * w * w)
            if value > least[m] + 1e-4 * length[m] * slope[m] + 1e-12 * abs(value):
                length[m] /= 2  # too far: try half the way
                done[m] = length[m] < 1e-10
                continue
            at[m], least[m], length[m] = w, value, 1.0
            down = c * gradient + ridge * w
            step[m] = -np.linalg.lstsq(c * curvature + np.diag(ridge), down, rcond=None)[0]
            slope[m] = down @ step[m]
            done[m] = -slope[m] < 1e-12 * max(1.0, abs(value))
        step[done] = 0
        if done.all():
            break
    return at.reshape(len(penalties), k, -1), fills


def score_folds(rows: DataFrame, weights: np.ndarray, fills: np.ndarray) -> DataFrame:
    """``penalty`` (its place), ``fold``, ``label``, ``probability`` and ``loss`` of every row under
    the models that left its fold out."""

    def run(frames):
        for frame in frames:
            x, y = _matrix(frame), frame["label"].to_numpy(float)
            for fold in frame["fold"].unique():
                own = (frame["fold"] == fold).to_numpy()
                for i, w in enumerate(weights[:, fold]):
                    z = _filled(x[own], fills[fold]) @ w
                    yield pd.DataFrame({
                        "penalty": i, "fold": fold, "label": y[own].astype(int),
                        "probability": 1 / (1 + np.exp(-np.clip(z, -500, 500))), "loss": np.logaddexp(0, z) - y[own] * z,
                    })

    return rows.mapInPandas(run, "penalty int, fold int, label int, probability double, loss double")
