"""Document quality scores: random Fourier features of text statistics, ridge regression
fitted from sums that every partition adds to, and isotonic calibration.

The model sees only statistics of the text (never its language, source or id).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens import config
from roadlens.llm.staging import append_columns
from roadlens.llm.words import shingles, text_buffers, word_blocks

STATISTICS = (
    "words", "characters", "word length", "word length spread", "distinct words", "longest word",
    "repeated 3-word runs", "lines", "repeated lines", "capitals", "digits", "symbols", "sentence marks",
    "commas", "bytes beyond ASCII", "words with symbols",
)

_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>{}[]~^=+_\\/@", b".!?", b",;:",
)
_KIND = np.zeros((len(_CLASSES) + 1, 256), bool)
for _i, _c in enumerate(_CLASSES):
    _KIND[_i, list(_c)] = True
_KIND[-1, 128:] = True
_LINE_FEED = np.zeros(256, bool)
_LINE_FEED[0x0A] = True


def _repeats(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Share of each document's values that equal an earlier one of the same document."""
    n = np.diff(first)
    rows = np.repeat(np.arange(len(n)), n)
    order = np.lexsort((hashes, rows))
    h, r = hashes[order], rows[order]
    same = np.zeros(len(h), bool)
    same[1:] = (h[1:] == h[:-1]) & (r[1:] == r[:-1])
    return np.bincount(r[same], minlength=len(n)) / np.maximum(n, 1)


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; null and empty texts give the same row."""
    data, bounds = text_buffers(column)
    out = np.zeros((len(column), len(STATISTICS)))
    for w in word_blocks(column):
        n = np.diff(w.first)
        some = np.maximum(n, 1)
        rows = np.repeat(np.arange(len(n)), n)
        length = (w.ends - w.starts).astype(float)
        low, high = int(bounds[w.rows[0]]), int(bounds[w.rows[-1] + 1])
        size = np.diff(bounds[w.rows[0] : w.rows[-1] + 2])
        cuts = bounds[w.rows[0] : w.rows[-1] + 2] - low
        block = data[low:high]
        x = out[w.rows]
        mean = np.bincount(rows, length, len(n)) / some
        x[:, 0] = np.log1p(n)
        x[:, 1] = np.log1p(size)
        x[:, 2] = mean
        x[:, 3] = np.sqrt(np.maximum(np.bincount(rows, length**2, len(n)) / some - mean**2, 0))
        x[:, 4] = 1 - _repeats(w.hashes, w.first)
        longest = np.zeros(len(n))
        np.maximum.at(longest, rows, length)
        x[:, 5] = np.log1p(longest)
        runs, at = shingles(w, 3)
        x[:, 6] = _repeats(runs, np.searchsorted(at, w.first))
        marked = np.zeros(len(block) + 1, np.int64)
        for i, kind in enumerate(_KIND):
            np.cumsum(kind[block], out=marked[1:])
            x[:, 9 + i] = np.diff(marked[cuts]) / np.maximum(size, 1)
            if i == 2:
                x[:, 15] = np.bincount(rows, marked[w.ends - low] > marked[w.starts - low], len(n)) / some
        out[w.rows] = x
    for w in word_blocks(column, _LINE_FEED):
        n = np.diff(w.first)
        out[w.rows, 7] = np.log1p(n)
        out[w.rows, 8] = _repeats(w.hashes, w.first)
    return out


@dataclass
class QualityModel:
    """Fitted scorer: standardisation, random frequencies, ridge weights and the isotonic
    curve from raw to calibrated scores."""

    centre: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Cosine features whose inner products approximate a Gaussian kernel."""
        z = np.clip((statistics - self.centre) / self.scale, -6, 6)
        waves = np.cos(z @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.concatenate([np.ones((len(z), 1)), waves], axis=1)

    def __call__(self, column: pa.Array) -> np.ndarray:
        return np.interp(self.features(text_statistics(column)) @ self.weights, self.raw, self.calibrated)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, learn: Column | None = None, *, text: str = "text", key: str = "doc_id",
    label: str = "quality", features: int = 256, width: float = 8.0, ridge: float = 0.01, seed: int = 7,
) -> QualityModel:
    """Fit on the documents that ``labels`` marks 0 or 1 and ``learn`` (a condition on the key) admits.

    Every partition sums its own normal equations; the sums are merged in a tree, so the
    driver holds one matrix of ``features`` squared whatever the number of rows. Null labels
    are ignored and repeated label rows count as often as they stand. Without any labelled
    row, every score is 0.5.
    """
    marks = labels.select(F.col(key), F.col(label).cast("double").alias("_mark")).where(F.col("_mark").isin(0.0, 1.0))
    if learn is not None:
        marks = marks.where(learn)
    rows = docs.select(key, text).join(config.small_side(marks), key).select("_mark", text)
    inputs = append_columns(
        rows, text, "_statistics array<double>",
        lambda column: [pa.array(list(text_statistics(column)), pa.list_(pa.float64()))],
    ).drop(text)
    inputs = inputs.checkpoint()

    n = len(STATISTICS)
    moments = inputs.agg(
        F.count("*"), *(f(F.col("_statistics")[i]) for f in (F.avg, F.stddev_pop) for i in range(n))
    ).first()
    random = np.random.default_rng(seed)
    frequencies, phases = random.normal(size=(n, features)) / width, random.uniform(0, 2 * np.pi, features)
    if not moments[0]:
        return QualityModel(np.zeros(n), np.ones(n), frequencies, phases, np.zeros(features + 1), np.zeros(1), np.full(1, 0.5))
    centre, scale = np.array(moments[1 : n + 1]), np.maximum(np.array(moments[n + 1 :]), 1e-6)
    model = QualityModel(centre, scale, frequencies, phases, np.zeros(features + 1), np.zeros(1), np.zeros(1))

    def sums(batches):
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            x = model.features(np.array(batch.column("_statistics").flatten()).reshape(-1, n))
            total += x.T @ np.column_stack([x, batch.column("_mark").to_numpy(zero_copy_only=False)])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    parts = inputs.mapInArrow(sums, "sums binary").rdd.map(lambda row: np.frombuffer(row[0]))
    total = parts.treeReduce(np.add).reshape(features + 1, features + 2)
    model.weights = np.linalg.solve(total[:, :-1] + ridge * np.eye(features + 1), total[:, -1])

    def raw_scores(batches):
        for batch in batches:
            x = model.features(np.array(batch.column("_statistics").flatten()).reshape(-1, n))
            yield pa.RecordBatch.from_arrays([pa.array(np.round(x @ model.weights, 3)), batch.column("_mark")], ["raw", "mark"])

    # Scores are rounded to thousandths, which bounds the rows of the calibration.
    curve = inputs.mapInArrow(raw_scores, "raw double, mark double").groupBy("raw").agg(
        F.avg("mark").alias("mark"), F.count("*").cast("double").alias("weight")
    )
    fitted = IsotonicRegression(labelCol="mark", weightCol="weight").fit(
        VectorAssembler(inputCols=["raw"], outputCol="features").transform(curve)
    )
    model.raw, model.calibrated = fitted.boundaries.toArray(), fitted.predictions.toArray()
    return model


def score_quality(docs: DataFrame, model: QualityModel, *, text: str = "text", column: str = "score") -> DataFrame:
    """``docs`` with the calibrated probability of good quality in ``column`` (an input column
    of that name is replaced). Null and empty texts are scored alike, by their statistics."""
    return append_columns(docs, text, f"{column} double", lambda texts: [pa.array(model(texts))])
