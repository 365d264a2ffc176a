"""Danger classifiers on trip features with Spark ML.

A model is one ``PipelineModel``: a SQL stage filling undefined moment statistics with
their constant-signal values (skew, var and std 0, kurtosis -3), an ``Imputer`` filling
the remaining NULLs with training means, a ``VectorAssembler`` fixing feature order, and
the classifier. Saving the pipeline therefore saves the feature order and the imputation
with the model. Fits run on executors; independent fits (folds, grid candidates) are
submitted concurrently from driver threads.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import Imputer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.operators.boosting import BoostedTrees, Settings
from roadlens.schema import KEY, LABEL

SEED = 1234
# Boosted-tree settings of the production model.
TUNED_GBT = {"learning_rate": 0.05, "max_depth": 6, "n_rounds": 500, "min_child_weight": 1}
# Tuning grid of the production model.
GBT_GRID = {
    "learning_rate": [0.05, 0.025],
    "max_depth": [6, 7],
    "n_rounds": [500, 1000],
    "min_child_weight": [1, 2, 4],
}


def fill_value(feature: str) -> float | None:
    """What an undefined moment statistic counts as; None for other features."""
    stat = feature.split("_", 1)[0]
    if stat in ("skew", "var", "std"):
        return 0.0
    if stat == "kurt":
        return -3.0
    return None


def packed(table: DataFrame, rows: int = 5000) -> DataFrame:
    """``table`` stored in partitions of about ``rows`` trips.

    Training passes over its table hundreds of times, and each pass costs a task per partition,
    so a small table must not stay spread over as many partitions as a shuffle makes."""
    whole = table.checkpoint(eager=True)
    return whole.repartition(max(1, -(-whole.count() // rows)), KEY).checkpoint(eager=True)


def input_stages(features: Sequence[str]) -> list:
    """Fill, impute and assemble ``features`` into a ``features`` vector."""
    exprs = []
    for f in features:
        fill = fill_value(f)
        e = f"CAST(`{f}` AS DOUBLE)" if fill is None else f"COALESCE(CAST(`{f}` AS DOUBLE), {fill!r}D)"
        exprs.append(f"{e} AS `_in_{f}`")
    fill_stage = SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")
    inputs = [f"_in_{f}" for f in features]
    imputed = [f"_im_{f}" for f in features]
    imputer = Imputer(inputCols=inputs, outputCols=imputed, strategy="mean")
    assembler = VectorAssembler(inputCols=imputed, outputCol="features", handleInvalid="keep")
    return [fill_stage, imputer, assembler]


def tuned_boosted_trees(**overrides) -> BoostedTrees:
    """Boosted trees with the production settings, unless ``overrides`` differ."""
    return BoostedTrees(Settings(**{**TUNED_GBT, **overrides}))


def decision_tree() -> DecisionTreeClassifier:
    """Gini impurity, as deep as Spark allows (30 levels)."""
    return DecisionTreeClassifier(impurity="gini", maxDepth=30, seed=SEED, labelCol=LABEL)


def random_forest() -> RandomForestClassifier:
    """Ten trees, square-root feature subsets per split, deep trees."""
    return RandomForestClassifier(
        numTrees=10, featureSubsetStrategy="sqrt", maxDepth=30, seed=SEED, labelCol=LABEL
    )


def logistic(n_train: int) -> LogisticRegression:
    """L2 penalty with inverse strength C = 1 on unscaled inputs: Spark's objective
    averages the loss over rows, so C = 1 corresponds to regParam = 1 / n."""
    return LogisticRegression(
        regParam=1.0 / max(n_train, 1), elasticNetParam=0.0, standardization=False,
        fitIntercept=True, maxIter=200, labelCol=LABEL,
    )


def fit(train: DataFrame, features: Sequence[str], classifier) -> PipelineModel:
    return Pipeline(stages=[*input_stages(features), classifier]).fit(train)


def score(model: PipelineModel, df: DataFrame, keep: Sequence[str] = (KEY,)) -> DataFrame:
    """``(*keep, prediction, probability)``: probability of class 1; prediction = 1
    exactly when it exceeds 0.5."""
    out = model.transform(df)
    p1 = vector_to_array("probability")[1]
    return out.select(
        *keep,
        F.when(p1 > 0.5, 1).otherwise(0).cast("int").alias("prediction"),
        p1.alias("probability"),
    )


def after_rounds(model: PipelineModel, n_rounds: int) -> PipelineModel:
    """The boosted-tree pipeline as it was after its first ``n_rounds`` rounds: later trees do
    not change earlier ones, so one fit serves several round counts."""
    return PipelineModel([*model.stages[:-1], model.stages[-1].after_rounds(n_rounds)])


def run_parallel(tasks: Sequence[Callable], parallelism: int = 8) -> list:
    """Run independent fits concurrently; each submits its own Spark jobs."""
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tasks)))) as pool:
        return list(pool.map(lambda t: t(), tasks))


def _ranked(model: PipelineModel, weights, by_name: bool = False) -> list[tuple[str, float, int]]:
    """``(feature, weight, rank)`` in the assembler's input order; rank 1 is the largest. Ties go
    by that order, or by name."""
    assembler = next(s for s in model.stages if isinstance(s, VectorAssembler))
    names = [c[len("_im_"):] for c in assembler.getInputCols()]
    order = sorted(range(len(names)), key=lambda i: (-weights[i], names[i] if by_name else i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    return [(names[i], float(weights[i]), rank[i]) for i in range(len(names))]


def feature_ranking(model: PipelineModel) -> list[tuple[str, float, int]]:
    """Features by importance in a tree model, ties in the order of the feature table."""
    return _ranked(model, model.stages[-1].featureImportances.toArray())


def coefficient_ranking(model: PipelineModel) -> list[tuple[str, float, int]]:
    """Features by signed coefficient in a logistic regression, ties by name."""
    return _ranked(model, model.stages[-1].coefficients.toArray(), by_name=True)
