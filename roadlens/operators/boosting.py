"""Gradient boosting on histograms, for many settings at once.

Features are cut into bins once. A tree grows level by level: gradients and curvatures of the
logistic loss are summed per node, feature and bin, and these sums alone decide all splits of a
level. A table whose bins fit the ``IN_TASK_BYTES`` limit is sent to the tasks and every model is
fitted in a task of its own. A larger one stays spread: each partition sums its own rows for all
models in one pass per level, and only the sums reach the driver.

Rows and features that a tree may use are drawn from hashes of the row and the round, so both
ways grow the same trees.
"""

from __future__ import annotations

import base64
import io
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.config import checkpoint_dir
from roadlens.operators.metrics import score_auc
from roadlens.schema import LABEL

IN_TASK_BYTES = 64 << 20
N_BINS = 64
#: After so many rounds a spread table stores its margins anew.
ROUNDS_KEPT = 10


@dataclass(frozen=True)
class Settings:
    """min_child_weight: least sum of curvatures on each side of a split. penalty: added to the
    curvature of every node. Fractions of rows and features are drawn for each tree."""

    learning_rate: float = 0.05
    max_depth: int = 6
    n_rounds: int = 500
    min_child_weight: float = 1.0
    row_fraction: float = 0.7
    feature_fraction: float = 0.7
    penalty: float = 1.0
    seed: int = 1234


@dataclass
class Tree:
    """Node i has the children 2i + 1 (bins up to ``split``) and 2i + 2; ``feature`` is -1 in leaves."""

    feature: np.ndarray
    split: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    @classmethod
    def empty(cls, depth: int) -> Tree:
        n = 2 ** (depth + 1) - 1
        return cls(np.full(n, -1, np.int16), np.zeros(n, np.uint8), np.zeros(n), np.zeros(n))

    def descend(self, bins: np.ndarray, node: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
        """One level down for the rows (by default all of ``bins``) whose node is split."""
        feature = self.feature[node]
        right = bins[np.arange(len(bins)) if rows is None else rows, np.maximum(feature, 0)] > self.split[node]
        return np.where(feature >= 0, 2 * node + 1 + right, node)

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        node = np.zeros(len(bins), np.int64)
        for _ in range((len(self.feature) + 1).bit_length() - 2):
            node = self.descend(bins, node)
        return node


def _share(row: np.ndarray, seed: int, turn: int) -> np.ndarray:
    """A number from 0 to 1 for each row and round."""
    x = row.astype(np.uint64) + np.uint64((seed * 1_000_003 + turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) / float(1 << 53)


def _features(settings: Settings, turn: int, n: int) -> np.ndarray:
    """The features that the tree of a round may use."""
    order = np.argsort(_share(np.arange(n), settings.seed + 1, turn))
    return np.sort(order[: max(1, int(settings.feature_fraction * n))])


def _drawn_sums(columns: np.ndarray, g: np.ndarray, h: np.ndarray, node: np.ndarray, level: int, features: np.ndarray) -> np.ndarray:
    """Gradient and curvature per node of the level, feature and bin. ``columns`` has a row of bins
    for each feature of the table."""
    first, width = 2**level - 1, 2**level
    use = np.flatnonzero(node >= first)
    everything = len(use) == len(node)
    g, h, start = (g, h, (node - first) * N_BINS) if everything else (g[use], h[use], (node[use] - first) * N_BINS)
    out = np.empty((2, width, len(features), N_BINS))
    # One feature at a time, so that its sums stay in the processor's cache.
    for i, feature in enumerate(features):
        cell = start + (columns[feature] if everything else columns[feature][use])
        for side, values in enumerate((g, h)):
            out[side, :, i] = np.bincount(cell, values, width * N_BINS).reshape(width, N_BINS)
    return out


def _sums(bins: np.ndarray, label: np.ndarray, row: np.ndarray, margin: np.ndarray, node: np.ndarray, settings: Settings, turn: int, level: int, features: np.ndarray) -> np.ndarray:
    """As ``_drawn_sums``, over the rows that are drawn for the round."""
    use = np.flatnonzero((_share(row, settings.seed, turn) < settings.row_fraction) & (node >= 2**level - 1))
    p = 1 / (1 + np.exp(-margin[use]))
    return _drawn_sums(np.ascontiguousarray(bins[use].T), p - label[use], p * (1 - p), node[use], level, features)


def _grow(tree: Tree, level: int, sums: np.ndarray, settings: Settings, features: np.ndarray) -> None:
    """Split the nodes of a level where that lowers the loss, and set the values of the new nodes."""
    g, h = sums
    first, width = 2**level - 1, 2**level
    whole_g, whole_h = g[:, 0].sum(1)[:, None, None], h[:, 0].sum(1)[:, None, None]
    left_g, left_h = g.cumsum(2)[:, :, :-1], h.cumsum(2)[:, :, :-1]
    right_g, right_h = whole_g - left_g, whole_h - left_h
    loss = lambda a, b: a * a / (b + settings.penalty)
    gain = loss(left_g, left_h) + loss(right_g, right_h) - loss(whole_g, whole_h)
    gain[(left_h < settings.min_child_weight) | (right_h < settings.min_child_weight)] = -1
    # Sums from different partitions differ in their last digits; rounding keeps ties the same.
    flat = np.round(gain.reshape(width, -1), 9)
    best = flat.argmax(1)
    at, (feature, cut) = np.arange(width), np.unravel_index(best, gain.shape[1:])
    split = flat[at, best] > 0
    value = lambda a, b: -settings.learning_rate * a / (b + settings.penalty)
    nodes = first + at
    if level == 0:
        tree.value[0] = value(whole_g, whole_h).item()
    tree.feature[nodes[split]], tree.split[nodes[split]] = features[feature[split]], cut[split]
    tree.gain[nodes[split]] = flat[at, best][split]
    for side, (a, b) in enumerate(((left_g, left_h), (right_g, right_h)), 1):
        tree.value[2 * nodes[split] + side] = value(a[at, feature, cut], b[at, feature, cut])[split]


def boost(bins: np.ndarray, label: np.ndarray, row: np.ndarray, fitted: np.ndarray, settings: Settings) -> Iterator[tuple[Tree, np.ndarray]]:
    """Each round's tree, fitted on the rows marked in ``fitted``, and the margins of all rows after it."""
    margin, inner = np.zeros(len(bins)), np.flatnonzero(fitted)
    columns, inner_label, inner_row = np.ascontiguousarray(bins[inner].T), label[inner], row[inner]
    for turn in range(settings.n_rounds):
        drawn = np.flatnonzero(_share(inner_row, settings.seed, turn) < settings.row_fraction)
        tree, features, node = Tree.empty(settings.max_depth), _features(settings, turn, bins.shape[1]), np.zeros(len(drawn), np.int64)
        p = 1 / (1 + np.exp(-margin[inner[drawn]]))
        g, h, mine = p - inner_label[drawn], p * (1 - p), columns[:, drawn]
        for level in range(settings.max_depth):
            _grow(tree, level, _drawn_sums(mine, g, h, node, level, features), settings, features)
            if (tree.feature[2**level - 1 : 2 ** (level + 1) - 1] < 0).all():
                break
            node = tree.descend(bins, node, inner[drawn])
        margin = margin + tree.value[tree.leaves(bins)]
        yield tree, margin


@dataclass
class Binned:
    """A table cut into bins: ``rows`` has blocks of bytes for bins, labels, row hashes and folds."""

    rows: DataFrame
    edges: np.ndarray
    n: int

    @property
    def small(self) -> bool:
        return self.n * (self.edges.shape[0] + 24) <= IN_TASK_BYTES


_BLOCK = "bins binary, label binary, row binary, fold binary"


def _read(bins: bytes, label: bytes, row: bytes, fold: bytes) -> tuple[np.ndarray, ...]:
    y = np.frombuffer(label, np.float64)
    return np.frombuffer(bins, np.uint8).reshape(len(y), -1), y, np.frombuffer(row, np.int64), np.frombuffer(fold, np.int32)


def cut_into_bins(data: DataFrame, fold: str | None = None) -> Binned:
    """``features`` (a vector) of the labelled rows in at most ``N_BINS`` bins of about equal counts."""
    checkpoint_dir(data.sparkSession)
    columns = [vector_to_array("features").alias("features"), F.col(LABEL).cast("double").alias("label")]
    wide = data.select(*columns, (F.col(fold) if fold else F.lit(0)).cast("int").alias("fold")).checkpoint(eager=True)
    width = F.size("features")
    n, size = wide.agg(F.count("*"), F.max(width)).first()
    if not n:
        raise ValueError("no labelled trips to learn from")
    cuts = [i / N_BINS for i in range(1, N_BINS)]
    ranks = wide.agg(*[F.percentile_approx(F.get("features", i), cuts, 10_000).alias(str(i)) for i in range(size)]).first()
    edges = np.array([ranks[i] for i in range(size)], np.float64)

    def run(frames):
        for frame in frames:
            x = np.stack(frame["features"].to_numpy())
            bins = np.stack([np.searchsorted(np.unique(e), x[:, i]) for i, e in enumerate(edges)], 1).astype(np.uint8)
            arrays = bins, frame["label"].to_numpy(np.float64), frame["row"].to_numpy(np.int64), frame["fold"].to_numpy(np.int32)
            yield pd.DataFrame([[a.tobytes() for a in arrays]], columns=["bins", "label", "row", "fold"])

    blocks = wide.withColumn("row", F.xxhash64("features", "label")).mapInPandas(run, _BLOCK)
    return Binned(blocks.checkpoint(eager=True), edges, n)


def auc(label: np.ndarray, score: np.ndarray) -> float | None:
    """Share of pairs of both classes that ``score`` puts in order; ties count half."""
    ranks = pd.Series(score).rank().to_numpy()
    ones = label == 1
    n1, n0 = int(ones.sum()), int((~ones).sum())
    return float((ranks[ones].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)) if n1 and n0 else None


def run_in_tasks(table: Binned, jobs: Sequence[tuple], function: Callable[..., Iterator[tuple]], schema: str) -> DataFrame:
    """``function(bins, label, row, fold, *job)`` for every job, each in a task of its own."""
    spark = table.rows.sparkSession
    if not table.small:
        raise ValueError(f"{table.n} rows are too many for one task")
    parts = [_read(*r) for r in table.rows.collect()]
    shared = spark.sparkContext.broadcast(tuple(np.concatenate(p) for p in zip(*parts, strict=True)))
    jobs = list(jobs)
    names = [c.split()[0] for c in schema.split(",")]

    def run(frames):
        for frame in frames:
            for i in frame["id"]:
                yield pd.DataFrame(list(function(*shared.value, *jobs[i])), columns=names)

    return spark.range(0, len(jobs), 1, len(jobs)).mapInPandas(run, schema)


def _boost_spread(table: Binned, jobs: Sequence[tuple[Settings, int]]) -> Iterator[tuple[list[list[Tree]], Callable[[], DataFrame]]]:
    """After each round the trees of all jobs, and a function for the ``fold``, label and
    probability of all rows under the first job. Each level of a round is a pass over the partitions."""
    sc, width = table.rows.sparkSession.sparkContext, table.edges.shape[0]
    stored = table.rows.select("*", F.lit(None).cast("binary").alias("margins"))
    trees: list[list[Tree]] = [[] for _ in jobs]
    kept = 0

    def margins(block, old: bytes | None, new: list[list[Tree]]) -> np.ndarray:
        start = np.frombuffer(old, np.float64).reshape(len(jobs), -1) if old else np.zeros((len(jobs), len(block[1])))
        return np.stack([m + sum(t.value[t.leaves(block[0])] for t in ts) for m, ts in zip(start, new, strict=True)])

    for turn in range(max(s.n_rounds for s, _ in jobs)):
        active = [j for j, (s, _) in enumerate(jobs) if turn < s.n_rounds]
        features = {j: _features(jobs[j][0], turn, width) for j in active}
        growing = {j: Tree.empty(jobs[j][0].max_depth) for j in active}
        for level in range(max(jobs[j][0].max_depth for j in active)):
            here = [j for j in active if level < jobs[j][0].max_depth]
            state = sc.broadcast(([t[kept:] for t in trees], growing))

            def run(frames, state=state, level=level, here=here, turn=turn, features=features):
                recent, partial = state.value
                for frame in frames:
                    for *block, old in frame.itertuples(index=False):
                        bins, label, row, fold = block = _read(*block)
                        margin = margins(block, old, recent)
                        for j in here:
                            use = fold != jobs[j][1]
                            node = np.zeros(int(use.sum()), np.int64)
                            for _ in range(level):
                                node = partial[j].descend(bins[use], node)
                            sums = _sums(bins[use], label[use], row[use], margin[j][use], node, jobs[j][0], turn, level, features[j])
                            flat = sums.reshape(2, -1)
                            cell = np.flatnonzero(flat[1])
                            yield pd.DataFrame({"job": j, "cell": cell, "g": flat[0][cell], "h": flat[1][cell]})

            sums = stored.mapInPandas(run, "job int, cell int, g double, h double").groupBy("job", "cell").agg(F.sum("g").alias("g"), F.sum("h").alias("h"))
            found = sums.toPandas()  # at most one row per job, node, feature and bin
            for j in here:
                whole = np.zeros((2, 2**level * len(features[j]) * N_BINS))
                mine = found[found["job"] == j]
                whole[:, mine["cell"]] = mine[["g", "h"]].to_numpy().T
                _grow(growing[j], level, whole.reshape(2, 2**level, len(features[j]), N_BINS), jobs[j][0], features[j])
        for j in active:
            trees[j].append(growing[j])
        if (turn + 1) % ROUNDS_KEPT == 0:
            recent = sc.broadcast([t[kept:] for t in trees])

            def add(frames, recent=recent):
                for frame in frames:
                    frame["margins"] = [margins(_read(*b), old, recent.value).tobytes() for *b, old in frame.itertuples(index=False)]
                    yield frame

            stored, kept = stored.mapInPandas(add, f"{_BLOCK}, margins binary").checkpoint(eager=True), turn + 1

        def scored(stored=stored, recent=[t[kept:] for t in trees]) -> DataFrame:
            def run(frames):
                for frame in frames:
                    for *block, old in frame.itertuples(index=False):
                        block = _read(*block)
                        yield pd.DataFrame({"fold": block[3], LABEL: block[1].astype(int), "probability": 1 / (1 + np.exp(-margins(block, old, recent)[0]))})

            return stored.mapInPandas(run, f"fold int, {LABEL} int, probability double")

        yield trees, scored


def _fit_spread(table: Binned, jobs: Sequence[tuple[Settings, int]]) -> list[list[Tree]]:
    trees: list[list[Tree]] = [[] for _ in jobs]
    for trees, _ in _boost_spread(table, jobs):
        pass
    return trees


def fit_trees(table: Binned, jobs: Sequence[tuple[Settings, int]]) -> list[list[Tree]]:
    """The trees for each pair of settings and fold left out (-1: none)."""
    if not table.small:
        return _fit_spread(table, jobs)

    def one(bins, label, row, fold, job, settings, left_out):
        yield job, pack_trees([t for t, _ in boost(bins, label, row, fold != left_out, settings)])

    found = run_in_tasks(table, [(i, *j) for i, j in enumerate(jobs)], one, "job int, trees string").collect()
    return [unpack_trees(r["trees"]) for r in sorted(found, key=lambda r: r["job"])]


def _log_loss(label, p):
    p = np.clip(p, 1e-15, 1 - 1e-15)
    return -float(np.mean(label * np.log(p) + (1 - label) * np.log(1 - p)))


class EarlyStop:
    """Says when ``patience`` rounds have passed since the loss was last below all earlier ones."""

    def __init__(self, patience: int):
        self.patience, self.least, self.best, self.round = patience, np.inf, 0, 0

    def after(self, loss: float | None) -> bool:
        self.round += 1
        if loss is not None and loss < self.least:
            self.least, self.best = loss, self.round
        return self.round - self.best >= self.patience


def fit_until_no_better(table: Binned, settings: Settings, patience: int) -> tuple[list[tuple], list[Tree]]:
    """Fit on the rows of fold 0 and watch those of fold 1, which the trees never see.

    Returns (round, loss, val_loss, acc, val_acc, auc, val_auc) of every round, and the trees up
    to the round with the lowest validation loss.
    """
    schema = "round int, loss double, val_loss double, acc double, val_acc double, auc double, val_auc double, trees string"
    if table.small:

        def one(bins, label, row, fold, settings):
            stop, grown = EarlyStop(patience), []
            parts = fold == 0, fold == 1
            for turn, (tree, margin) in enumerate(boost(bins, label, row, parts[0], settings), 1):
                grown.append(tree)
                p = 1 / (1 + np.exp(-margin))
                loss, acc, areas = zip(
                    *[(_log_loss(label[m], p[m]), float(np.mean((p[m] > 0.5) == label[m])), auc(label[m], p[m])) if m.any() else (None,) * 3 for m in parts],
                    strict=True,
                )
                done = stop.after(loss[1]) or turn == settings.n_rounds
                yield turn, *loss, *acc, *areas, pack_trees(grown[: stop.best or turn]) if done else None
                if done:
                    return

        rows = sorted(run_in_tasks(table, [(settings,)], one, schema).collect(), key=lambda r: r["round"])
        return [tuple(r)[:-1] for r in rows], unpack_trees(rows[-1]["trees"])
    history, stop = [], EarlyStop(patience)
    p = F.least(F.greatest("probability", F.lit(1e-15)), F.lit(1 - 1e-15))
    loss = F.avg(-F.log(F.when(F.col(LABEL) == 1, p).otherwise(1 - p))).alias("loss")
    right = F.avg(((F.col("probability") > 0.5).cast("int") == F.col(LABEL)).cast("double")).alias("acc")
    for turn, (trees, scored) in enumerate(_boost_spread(table, [(settings, 1)]), 1):
        now = scored()
        found = {r["fold"]: r for r in now.groupBy("fold").agg(loss, right).collect()}
        areas = {r["fold"]: r["auc"] for r in score_auc(now, ["fold"]).collect()}
        of = lambda name: [found[f][name] if f in found else None for f in (0, 1)]
        history.append((turn, *of("loss"), *of("acc"), areas.get(0), areas.get(1)))
        if stop.after(history[-1][2]):
            break
    return history, trees[0][: stop.best or turn]


def held_out_scores(table: Binned, jobs: Sequence[tuple[Settings, int]], rounds: Sequence[int]) -> dict[tuple[int, int], float | None]:
    """For each job and each of ``rounds``: the AUC on the fold left out, after so many rounds."""
    if table.small:

        def one(bins, label, row, fold, job, settings, left_out):
            held = fold == left_out
            for turn, (_, margin) in enumerate(boost(bins, label, row, ~held, settings), 1):
                if turn in rounds:
                    yield job, turn, auc(label[held], margin[held])

        found = run_in_tasks(table, [(i, *j) for i, j in enumerate(jobs)], one, "job int, rounds int, auc double")
        return {(r["job"], r["rounds"]): r["auc"] for r in found.collect()}
    trees = table.rows.sparkSession.sparkContext.broadcast(_fit_spread(table, jobs))

    def score(frames):
        for frame in frames:
            for block in frame.itertuples(index=False):
                bins, label, _, fold = _read(*block)
                for j, (_, left_out) in enumerate(jobs):
                    held, margin = fold == left_out, 0.0
                    for turn, tree in enumerate(trees.value[j], 1):
                        margin = margin + tree.value[tree.leaves(bins[held])]
                        if turn in rounds:
                            yield pd.DataFrame({"job": j, "rounds": turn, LABEL: label[held].astype(int), "probability": margin})

    scored = table.rows.mapInPandas(score, f"job int, rounds int, {LABEL} int, probability double")
    return {(r["job"], r["rounds"]): r["auc"] for r in score_auc(scored, ["job", "rounds"]).collect()}


def pack_trees(trees: list[Tree]) -> str:
    """Trees of one depth as text."""
    file = io.BytesIO()
    np.savez_compressed(file, **{k: np.stack([getattr(t, k) for t in trees]) for k in ("feature", "split", "value", "gain")})
    return base64.b64encode(file.getvalue()).decode()


def unpack_trees(text: str) -> list[Tree]:
    with np.load(io.BytesIO(base64.b64decode(text))) as found:
        return [Tree(*t) for t in zip(*(found[k] for k in ("feature", "split", "value", "gain")), strict=True)]


class BoostedTrees(Estimator):
    """Boosted trees as a stage of a pipeline; reads ``features`` and ``label``."""

    def __init__(self, settings: Settings):
        super().__init__()
        self.settings = settings

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        table = cut_into_bins(dataset)
        return BoostedTreesModel.of(fit_trees(table, [(self.settings, -1)])[0], table.edges)


class BoostedTreesModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``probability``, a vector of the chances of both classes. It is saved with its trees."""

    trees = Param(Params._dummy(), "trees", "the trees as text", typeConverter=TypeConverters.toString)
    edges = Param(Params._dummy(), "edges", "upper ends of each feature's bins", typeConverter=TypeConverters.identity)

    @keyword_only
    def __init__(self, *, trees: str = "", edges: list | None = None):
        super().__init__()
        self._set(trees=trees, edges=edges or [])

    @classmethod
    def of(cls, trees: list[Tree], edges: np.ndarray) -> BoostedTreesModel:
        return cls(trees=pack_trees(trees), edges=[np.unique(e).tolist() for e in edges])

    def after_rounds(self, n_rounds: int) -> BoostedTreesModel:
        """The model as it was after its first ``n_rounds`` rounds."""
        return BoostedTreesModel(trees=pack_trees(unpack_trees(self.getOrDefault("trees"))[:n_rounds]), edges=self.getOrDefault("edges"))

    @property
    def featureImportances(self):
        """Each feature's share of the loss that all splits together saved."""
        gains = np.zeros(len(self.getOrDefault("edges")))
        for tree in unpack_trees(self.getOrDefault("trees")):
            split = tree.feature >= 0
            np.add.at(gains, tree.feature[split], tree.gain[split])
        return Vectors.dense(gains / gains.sum() if gains.any() else np.full(len(gains), 1 / max(len(gains), 1)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        text, edges = self.getOrDefault("trees"), [np.array(e) for e in self.getOrDefault("edges")]

        @F.pandas_udf("double")
        def chance(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            trees = unpack_trees(text)
            for values in batches:
                if not len(values):
                    yield pd.Series([], dtype=float)
                    continue
                x = np.stack(values.to_numpy())
                bins = np.stack([np.searchsorted(e, x[:, i]) for i, e in enumerate(edges)], 1)
                yield pd.Series(1 / (1 + np.exp(-sum(t.value[t.leaves(bins)] for t in trees))))

        p = chance(vector_to_array("features"))
        return dataset.withColumn("_p", p).withColumn("probability", array_to_vector(F.array(1 - F.col("_p"), F.col("_p")))).drop("_p")
