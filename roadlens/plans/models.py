"""Training, tuning, evaluation and batch scoring of danger classifiers on trip features.

The labelled feature table is checkpointed (materialised in the shared checkpoint folder)
before any fit, so the many passes of tree training never recompute the feature
aggregation. Splits and folds are the seeded, partition-independent ones of
:mod:`roadlens.operators.sampling`.
"""

from __future__ import annotations

import hashlib
import statistics
from functools import reduce
from itertools import product

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.config import checkpoint_dir, output_root
from roadlens.operators import boosting, logistic, metrics, models
from roadlens.operators.boosting import BoostedTreesModel, Settings
from roadlens.operators.features import trip_features
from roadlens.operators.labels import resolve_labels
from roadlens.operators.quantiles import range_numbered
from roadlens.operators.sampling import holdout_split, stratified_folds
from roadlens.plans.signal import filtered_features_wide
from roadlens.schema import FILTERED_MODEL_FEATURES, KEY, LABEL, TRIP_FEATURES
from roadlens.sources import tables
from roadlens.sources.sinks import latest_snapshot, load_model, read_latest, save_model, write_predictions_csv, write_snapshot

PRODUCTION_MODEL = "danger_model"
BATCH_EVALUATION = "trip_predictions_batch_evaluation"


def labelled_feature_table(spark: SparkSession, base: str) -> DataFrame:
    """Trips with a non-NULL resolved label: key, 83 features and label, materialised."""
    checkpoint_dir(spark)
    wide = trip_features(tables.telemetry(spark, base))
    labels = resolve_labels(tables.trip_labels(spark, base)).where(F.col(LABEL).isNotNull())
    data = wide.join(labels.select(KEY, LABEL), KEY, "inner")
    return data.checkpoint(eager=True)


def labelled_filtered_features(spark: SparkSession, base: str) -> DataFrame:
    """As :func:`labelled_feature_table`, with the features of the low-passed signals."""
    labels = resolve_labels(tables.trip_labels(spark, base)).where(F.col(LABEL).isNotNull())
    return filtered_features_wide(spark, base).join(labels.select(KEY, LABEL), KEY, "inner").checkpoint(eager=True)


def _with_split(data: DataFrame, test_size: float, seed: int) -> DataFrame:
    split = holdout_split(data.select(KEY, LABEL), test_size, seed).select(KEY, "split")
    return models.packed(data.join(split, KEY))


def _classifier(kind: str, n_train: int):
    if kind == "decision_tree":
        return models.decision_tree()
    if kind == "random_forest":
        return models.random_forest()
    if kind == "boosted_trees":
        return models.tuned_boosted_trees()
    if kind == "boosted_trees_default":
        return GBTClassifier(lossType="logistic", seed=models.SEED, labelCol=LABEL)
    if kind == "logistic":
        return models.logistic(n_train)
    raise ValueError(f"unknown model kind {kind!r}")


def _holdout_fit(spark: SparkSession, base: str, kind: str, test_size: float = 0.2, seed: int = 1234):
    data = _with_split(labelled_feature_table(spark, base), test_size, seed)
    train = data.where(F.col("split") == "train")
    test = data.where(F.col("split") == "test")
    model = models.fit(train, TRIP_FEATURES, _classifier(kind, train.count()))
    return model, test


def _holdout_predictions(spark: SparkSession, base: str, kind: str) -> DataFrame:
    model, test = _holdout_fit(spark, base, kind)
    return models.score(model, test, keep=(KEY, LABEL))


def decision_tree_holdout(spark: SparkSession, base: str) -> DataFrame:
    """Default decision tree (Gini, full depth) scored on the 20% holdout trips."""
    return _holdout_predictions(spark, base, "decision_tree")


def random_forest_holdout(spark: SparkSession, base: str) -> DataFrame:
    """Ten-tree random forest scored on the 20% holdout trips."""
    return _holdout_predictions(spark, base, "random_forest")


def logistic_holdout(spark: SparkSession, base: str) -> DataFrame:
    """L2 logistic regression (C = 1, unscaled inputs) scored on the holdout trips."""
    return _holdout_predictions(spark, base, "logistic")


def input_fingerprint(spark: SparkSession, base: str, settings: str) -> str:
    """Name part of a saved model: its settings and a checksum of all samples and labels,
    which any changed, added or missing row alters and their order does not."""
    parts = [settings]
    for table in (tables.telemetry(spark, base), tables.trip_labels(spark, base)):
        row = F.xxhash64(*table.columns).cast("decimal(20,0)")
        parts += map(str, table.agg(F.count("*"), F.sum(row)).first())
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def holdout_model(
    spark: SparkSession, base: str, out_root: str | None = None, settings: dict | None = None
) -> tuple[str, DataFrame]:
    """The folder of a boosted-tree pipeline fitted on the training part of the holdout split,
    and the holdout trips. One saved earlier for the same settings and rows is reused.

    settings: as for ``models.tuned_boosted_trees``, by default its production values."""
    chosen = settings or {}
    root = output_root(spark, out_root)
    name = f"models/holdout-{input_fingerprint(spark, base, repr(sorted((models.TUNED_GBT | chosen).items())))}"
    data = _with_split(labelled_feature_table(spark, base), 0.2, 1234)
    path = latest_snapshot(spark, root, name)
    if path is None:
        train = data.where(F.col("split") == "train")
        path = save_model(models.fit(train, TRIP_FEATURES, models.tuned_boosted_trees(**chosen)), root, name)
    return path, data.where(F.col("split") == "test")


def boosted_trees_holdout(spark: SparkSession, base: str, settings: dict | None = None) -> DataFrame:
    """Production-style boosted trees (rate 0.05, depth 6, 500 rounds, 0.7 subsampling, unless
    ``settings`` differ) scored on the holdout trips."""
    path, test = holdout_model(spark, base, settings=settings)
    return models.score(load_model(path, BoostedTreesModel), test, keep=(KEY, LABEL))


def feature_ranking(spark: SparkSession, base: str, settings: dict | None = None) -> DataFrame:
    """The 83 features ranked by importance in the model of :func:`boosted_trees_holdout`."""
    path, _ = holdout_model(spark, base, settings=settings)
    return spark.createDataFrame(
        models.feature_ranking(load_model(path, BoostedTreesModel)), "feature string, importance double, rank int"
    )


def _fold_metrics(scored: DataFrame) -> dict:
    r = metrics.with_rates(metrics.confusion_counts(scored)).first()
    return {"auc_hard": r["auc_hard"], "accuracy": r["accuracy"], "f1": r["f1"]}


def _cross_validate(data: DataFrame, make, k: int, seed: int, parallelism: int = 8) -> list[dict]:
    folds = stratified_folds(data.select(KEY, LABEL), k, seed).select(KEY, "fold")
    with_folds = models.packed(data.join(folds, KEY))

    def one(fold: int):
        def run():
            train = with_folds.where(F.col("fold") != fold)
            test = with_folds.where(F.col("fold") == fold)
            model = models.fit(train, TRIP_FEATURES, make(train))
            return {"fold": fold, **_fold_metrics(models.score(model, test, keep=(KEY, LABEL)))}

        return run

    return models.run_parallel([one(f) for f in range(k)], parallelism)


def _with_mean(rows: list[dict]) -> list[dict]:
    aucs = [r["auc_hard"] for r in rows if r["auc_hard"] is not None]
    mean = {
        "fold": None,
        "auc_hard": statistics.fmean(aucs) if aucs else None,
        "accuracy": statistics.fmean(r["accuracy"] for r in rows),
        "f1": statistics.fmean(r["f1"] for r in rows),
        "auc_std": statistics.pstdev(aucs) if aucs else None,
    }
    return [{**r, "auc_std": None} for r in rows] + [mean]


def cross_validate_boosted_trees(
    spark: SparkSession, base: str, k: int = 5, seed: int = 1234, settings: dict | None = None
) -> DataFrame:
    """Five-fold stratified cross-validation of boosted trees: per-fold hard-label AUC,
    accuracy and F1, plus their means and the spread of AUC.

    settings: as for ``models.tuned_boosted_trees``, by default its production values."""
    data = labelled_feature_table(spark, base)
    rows = _with_mean(_cross_validate(data, lambda _: models.tuned_boosted_trees(**(settings or {})), k, seed))
    return spark.createDataFrame(
        [(r["fold"], r["auc_hard"], r["accuracy"], r["f1"], r["auc_std"]) for r in rows],
        "fold int, auc_hard double, accuracy double, f1 double, auc_std double",
    )


def compare_raw_feature_models(spark: SparkSession, base: str, k: int = 5, seed: int = 1234) -> DataFrame:
    """Leaderboard of decision tree, random forest and boosted trees (library defaults)
    under five-fold stratified cross-validation on the 83 raw features."""
    data = labelled_feature_table(spark, base)
    out = []
    for name, kind in [("decision_tree", "decision_tree"), ("random_forest", "random_forest"), ("boosted_trees", "boosted_trees_default")]:
        rows = _with_mean(_cross_validate(data, lambda train, kind=kind: _classifier(kind, 0), k, seed))
        out += [(name, r["fold"], r["auc_hard"], r["accuracy"], r["f1"], r["auc_std"]) for r in rows]
    return spark.createDataFrame(
        out, "model string, fold int, auc_hard double, accuracy double, f1 double, auc_std double"
    )


def grid_candidates(grid: dict = models.GBT_GRID) -> list[dict]:
    keys = ["learning_rate", "max_depth", "n_rounds", "min_child_weight"]
    return [dict(zip(keys, vals)) for vals in product(*[grid[k] for k in keys])]


def _grid_scores(train: DataFrame, grid: dict, k: int, seed: int) -> list[dict]:
    """Every candidate with the mean and spread of its AUC over the folds; the first best is marked.

    Trees don't depend on later rounds, so one fit with the most rounds serves all round counts.
    Missing values are filled from the whole of ``train``.
    """
    folds = stratified_folds(train.select(KEY, LABEL), k, seed).select(KEY, "fold")
    filled = Pipeline(stages=models.input_stages(TRIP_FEATURES)).fit(train)
    table = boosting.cut_into_bins(filled.transform(train.join(folds, KEY)), "fold")
    cands, rounds = grid_candidates(grid), sorted(grid["n_rounds"])
    jobs = [(Settings(**c), fold) for c in grid_candidates({**grid, "n_rounds": rounds[-1:]}) for fold in range(k)]
    found = boosting.held_out_scores(table, jobs, rounds)
    out = []
    for cand in cands:
        longest = Settings(**{**cand, "n_rounds": rounds[-1]})
        aucs = [found[j, cand["n_rounds"]] for j, (settings, _) in enumerate(jobs) if settings == longest]
        aucs = [a for a in aucs if a is not None]
        out.append({**cand, "mean_auc": statistics.fmean(aucs) if aucs else None, "std_auc": statistics.pstdev(aucs) if aucs else None})
    best = max(range(len(out)), key=lambda i: (out[i]["mean_auc"] is not None, out[i]["mean_auc"] or 0.0, -i))
    for i, r in enumerate(out):
        r["is_best"] = i == best
    return out


def grid_search_boosted_trees(
    spark: SparkSession, base: str, grid: dict = models.GBT_GRID, k: int = 3, seed: int = 1234
) -> DataFrame:
    """Every boosted-tree candidate of the tuning grid scored by mean cross-validated score
    AUC on the training part of the holdout split; the best is marked."""
    data = _with_split(labelled_feature_table(spark, base), 0.2, seed)
    rows = _grid_scores(data.where(F.col("split") == "train"), grid, k, seed)
    return spark.createDataFrame(
        [(float(r["learning_rate"]), r["max_depth"], r["n_rounds"], r["min_child_weight"], r["mean_auc"], r["std_auc"], r["is_best"]) for r in rows],
        "learning_rate double, max_depth int, n_rounds int, min_child_weight int, mean_auc double, std_auc double, is_best boolean",
    )


def tune_train_save_model(
    spark: SparkSession, base: str, grid: dict = models.GBT_GRID, k: int = 3, seed: int = 1234,
    out_root: str | None = None,
) -> DataFrame:
    """Grid-search boosted trees, refit the best on the training part, evaluate it on
    the holdout, save it, reload it and check that it predicts every holdout trip alike."""
    data = _with_split(labelled_feature_table(spark, base), 0.2, seed)
    train = data.where(F.col("split") == "train")
    test = data.where(F.col("split") == "test")
    rows = _grid_scores(train, grid, k, seed)
    best = next(r for r in rows if r["is_best"])
    params = {p: best[p] for p in ("learning_rate", "max_depth", "n_rounds", "min_child_weight")}
    model = models.fit(train, TRIP_FEATURES, models.tuned_boosted_trees(**params))
    scored = models.score(model, test, keep=(KEY, LABEL)).cache()
    m = _fold_metrics(scored)
    path = save_model(model, output_root(spark, out_root), f"models/{PRODUCTION_MODEL}")
    reloaded = load_model(path, BoostedTreesModel)
    again = models.score(reloaded, test, keep=(KEY,))
    parity = metrics.prediction_parity(scored.select(KEY, "prediction", "probability"), again).first()["identical"]
    return spark.createDataFrame(
        [(float(params["learning_rate"]), params["max_depth"], params["n_rounds"], params["min_child_weight"],
          best["mean_auc"], m["auc_hard"], m["accuracy"], m["f1"], bool(parity))],
        "learning_rate double, max_depth int, n_rounds int, min_child_weight int, cv_auc double, "
        "holdout_auc_hard double, holdout_accuracy double, holdout_f1 double, parity boolean",
    )


def train_boosted_trees_early_stopping(
    spark: SparkSession, base: str, patience: int = 20, max_rounds: int = 1000, seed: int = 1234, out_root: str | None = None
) -> DataFrame:
    """How many rounds the danger classifier needs: loss, accuracy and score AUC after every
    round on the trips it learns from and on a fifth of them set aside.

    Training stops ``patience`` rounds after the lowest validation loss. That round is marked, its
    model is saved as ``danger_model_stopped``, and ``test_auc`` is its score AUC on the test trips.
    """
    data = _with_split(labelled_feature_table(spark, base), 0.2, seed)
    rest, test = (data.where(F.col("split") == part).drop("split") for part in ("train", "test"))
    valid = holdout_split(rest.select(KEY, LABEL), 0.2, seed + 1).select(KEY, (F.col("split") == "test").cast("int").alias("fold"))
    inner = rest.join(valid, KEY)
    filled = Pipeline(stages=models.input_stages(TRIP_FEATURES)).fit(inner.where("fold = 0"))
    table = boosting.cut_into_bins(filled.transform(inner), "fold")
    history, trees = boosting.fit_until_no_better(table, Settings(**{**models.TUNED_GBT, "n_rounds": max_rounds, "seed": seed}), patience)
    model = PipelineModel([*filled.stages, BoostedTreesModel.of(trees, table.edges)])
    save_model(model, output_root(spark, out_root), f"models/{PRODUCTION_MODEL}_stopped")
    reached = metrics.score_auc(models.score(model, test, keep=(KEY, LABEL))).first()
    return spark.createDataFrame(
        [(*row, row[0] == len(trees), reached["auc"] if reached else None) for row in history],
        "round int, loss double, val_loss double, acc double, val_acc double, auc double, val_auc double, is_best boolean, test_auc double",
    )


def score_trips_batch(
    spark: SparkSession, base: str, model_path: str | None = None, out_root: str | None = None, evaluate: bool = False
) -> DataFrame:
    """Build trip features from all telemetry, apply the saved danger classifier and
    write one prediction per trip as headed CSV ordered by key.

    model_path: a saved pipeline that ends in a boosted-tree classifier, by default the one
    that ``tune_train_save_model`` saved last below the output root. Scoring never trains:
    without a model it fails. With ``evaluate``, accuracy, F1 and AUC against the labels are
    written beside the predictions, as ``trip_predictions_batch_evaluation``.
    """
    root = output_root(spark, out_root)
    model_path = model_path or latest_snapshot(spark, root, f"models/{PRODUCTION_MODEL}")
    if model_path is None:
        raise FileNotFoundError(f"no danger classifier below {root}/models: run tune_train_save_model first or name a model")
    model = load_model(model_path, BoostedTreesModel)
    preds = models.score(model, trip_features(tables.telemetry(spark, base)), keep=(KEY,))
    path = write_predictions_csv(preds, root, "trip_predictions_batch")
    written = spark.read.schema("bookingID bigint, prediction int, probability double").option("header", True).csv(path)
    if evaluate:
        write_snapshot(evaluate_batch_predictions(spark, base, written), root, BATCH_EVALUATION)
    return written


def score_and_evaluate_trips(
    spark: SparkSession, base: str, model_path: str | None = None, out_root: str | None = None
) -> DataFrame:
    """``score_trips_batch`` with its evaluation, which is returned: one row with the number of
    trips scored, of those with a label, their confusion counts and metrics."""
    root = output_root(spark, out_root)
    score_trips_batch(spark, base, model_path, root, evaluate=True)
    return read_latest(spark, root, BATCH_EVALUATION)


def compare_filtered_feature_models(
    spark: SparkSession, base: str, test_size: float = 0.25, seed: int = 1234
) -> DataFrame:
    """Leaderboard on the low-pass filtered features (77 statistics and mean filtered
    magnitude): decision tree, random forest, boosted trees and L2 logistic regression on
    one 75/25 holdout, with hard-label AUC, accuracy, F1 and score AUC."""
    data = _with_split(labelled_filtered_features(spark, base), test_size, seed)
    train = data.where(F.col("split") == "train")
    test = data.where(F.col("split") == "test")
    n_train = train.count()
    kinds = [
        ("decision_tree", "decision_tree"),
        ("random_forest", "random_forest"),
        ("boosted_trees", "boosted_trees_default"),
        ("logistic_regression", "logistic"),
    ]

    def task(name: str, kind: str):
        def run():
            model = models.fit(train, FILTERED_MODEL_FEATURES, _classifier(kind, n_train))
            scored = models.score(model, test, keep=(KEY, LABEL)).cache()
            m = _fold_metrics(scored)
            auc = metrics.score_auc(scored).first()["auc"]
            return (name, m["auc_hard"], m["accuracy"], m["f1"], auc)

        return run

    rows = models.run_parallel([task(n, k) for n, k in kinds], 4)
    return spark.createDataFrame(rows, "model string, auc_hard double, accuracy double, f1 double, auc double")


def evaluate_batch_predictions(spark: SparkSession, base: str, predictions: DataFrame) -> DataFrame:
    """Evaluation mode of batch scoring: ``trips`` predicted, and the confusion counts, hard-label
    AUC, accuracy and F1 of the ``n`` trips among them that have a resolved label."""
    labels = resolve_labels(tables.trip_labels(spark, base)).where(F.col(LABEL).isNotNull())
    pairs = predictions.where(F.col("prediction").isNotNull()).join(labels.select(KEY, LABEL), KEY)
    return metrics.with_rates(metrics.confusion_counts(pairs)).select(
        F.lit(predictions.count()).cast("long").alias("trips"), "n", "tp", "fp", "fn", "tn", "auc_hard", "accuracy", "f1"
    )


def _section(df: DataFrame, name: str, order: list, x: str, y: str | None = None, item: str | None = None) -> DataFrame:
    """Rows of one part of a model report, numbered from 1 in ``order``."""
    numbered = range_numbered(df.withColumn("_section", F.lit(name)), ["_section"], order, "_n")
    return numbered.select(
        F.lit(name).alias("section"),
        (F.col("_n") + 1).cast("int").alias("position"),
        (F.col(item) if item else F.lit(None)).cast("string").alias("item"),
        F.col(x).cast("double").alias("x"),
        (F.col(y) if y else F.lit(None)).cast("double").alias("y"),
    )


def _items(row: DataFrame, section: str, values: dict) -> DataFrame:
    """One-row ``row`` turned into items of a model report, in the order of ``values``."""
    cells = F.array(*[F.struct(F.lit(k).alias("item"), v.cast("double").alias("x")) for k, v in values.items()])
    return row.select(F.posexplode(cells).alias("i", "c")).select(
        F.lit(section).alias("section"), (F.col("i") + 1).alias("position"), "c.item", "c.x", F.lit(None).cast("double").alias("y")
    )


def model_report(model, scored: DataFrame) -> DataFrame:
    """``(section, position, item, x, y)``: confusion matrix, class report, ROC and
    precision-recall curve of ``scored`` trips, and the features ranked by importance."""
    spark = scored.sparkSession
    counts = metrics.with_rates(metrics.confusion_counts(scored))
    cells = {"00": F.col("tn"), "01": F.col("fp"), "10": F.col("fn"), "11": F.col("tp")}
    per_class = metrics.classification_report(scored).where("row_label IN ('0', '1')").groupBy().pivot("row_label", ["0", "1"])
    rates = per_class.agg(*[F.first(m).alias(m) for m in ("precision", "recall", "f1")])
    overall = counts.select("accuracy", "auc_hard").join(F.broadcast(metrics.score_auc(scored).select("auc")), how="left")
    report = {f"{m}_{c}": F.col(f"{c}_{m}") for c in "01" for m in ("precision", "recall", "f1")}
    report |= {m: F.col(m) for m in ("accuracy", "auc_hard", "auc")}
    ranking = spark.createDataFrame(models.feature_ranking(model), "feature string, importance double, rank int")
    parts = [
        _items(counts, "confusion", cells),
        _items(rates.join(F.broadcast(overall), how="left"), "report", report),
        _section(metrics.roc_curve(scored), "roc", [F.col("point")], "fpr", "tpr"),
        _section(metrics.pr_curve(scored), "pr", [F.col("threshold").desc_nulls_last()], "recall", "precision"),
        _section(ranking, "ranking", [F.col("rank")], "importance", item="feature"),
    ]
    return reduce(DataFrame.unionByName, parts)


def holdout_evaluation_report(
    spark: SparkSession, base: str, test_size: float = 0.25, seed: int = 1234
) -> DataFrame:
    """Full report of a decision tree, a random forest and boosted trees, each fitted with its
    default settings and judged on the same held-out trips: ``(model, section, position, item,
    x, y)``, sections as in :func:`model_report`."""
    data = _with_split(labelled_feature_table(spark, base), test_size, seed)
    train, test = (data.where(F.col("split") == part) for part in ("train", "test"))

    def report(name: str, kind: str):
        def run():
            model = models.fit(train, TRIP_FEATURES, _classifier(kind, 0))
            scored = models.score(model, test, keep=(KEY, LABEL)).checkpoint(eager=True)
            return model_report(model, scored).select(F.lit(name).alias("model"), "*")

        return run

    kinds = {"decision_tree": "decision_tree", "random_forest": "random_forest", "boosted_trees": "boosted_trees_default"}
    return reduce(DataFrame.unionByName, models.run_parallel([report(n, k) for n, k in kinds.items()], 3))


def logistic_coefficient_ranking(
    spark: SparkSession, base: str, test_size: float = 0.2, seed: int = 1234
) -> DataFrame:
    """What raises and what lowers the danger score: ``(feature, coefficient, rank)`` of the L2
    logistic regression on the low-pass filtered features, largest coefficient first."""
    data = _with_split(labelled_filtered_features(spark, base), test_size, seed)
    train = data.where(F.col("split") == "train")
    model = models.fit(train, FILTERED_MODEL_FEATURES, models.logistic(train.count()))
    return spark.createDataFrame(models.coefficient_ranking(model), "feature string, coefficient double, rank int")


def tune_logistic_penalty(
    spark: SparkSession, base: str, penalties: tuple[float, ...] = (0.01, 0.1, 1.0, 10.0, 100.0), k: int = 5
) -> DataFrame:
    """``(c, fold, log_loss, auc, is_best)`` of the logistic regression on the low-pass filtered
    features, c being the inverse penalty; the row without a fold has the means. The c with the
    highest mean AUC is best, the smaller of equal ones."""
    data = labelled_filtered_features(spark, base)
    inputs = [F.col(f).cast("double") if models.fill_value(f) is None else F.coalesce(f, F.lit(models.fill_value(f))) for f in FILTERED_MODEL_FEATURES]
    folds = range_numbered(data.select(KEY, LABEL), [LABEL], [F.col(KEY)], "_n").select(KEY, F.pmod("_n", F.lit(k)).cast("int").alias("fold"))
    rows = data.join(folds, KEY).select(F.array(*inputs).alias("x"), F.col(LABEL).cast("int").alias(LABEL), "fold").checkpoint(eager=True)
    classes = {f: {r[LABEL] for r in rows.where(F.col("fold") != f).select(LABEL).distinct().collect()} for f in range(k)}
    scored = logistic.score_folds(rows, *logistic.fit_folds(rows, len(inputs), penalties, k)).checkpoint(eager=True)
    losses = {(r["penalty"], r["fold"]): r["loss"] for r in scored.groupBy("penalty", "fold").agg(F.avg("loss").alias("loss")).collect()}
    areas = {(r["penalty"], r["fold"]): r["auc"] for r in metrics.score_auc(scored, ["penalty", "fold"]).collect()}
    mean = lambda values: statistics.fmean(v) if (v := [x for x in values if x is not None]) else None
    found = {i: [(losses.get((i, f)), areas.get((i, f))) if len(classes[f]) == 2 else (None, None) for f in range(k)] for i in range(len(penalties))}
    means = {i: (mean(x[0] for x in pairs), mean(x[1] for x in pairs)) for i, pairs in found.items()}
    best = min(means, key=lambda i: (means[i][1] is None, -round(means[i][1] or 0.0, 9), penalties[i]))
    out = [(float(penalties[i]), f, *pair, i == best) for i, pairs in found.items() for f, pair in [*enumerate(pairs), (None, means[i])]]
    return spark.createDataFrame(out, "c double, fold int, log_loss double, auc double, is_best boolean")
