"""Evaluation of scoring runs: confusion counts, metrics, AUC, ROC and PR curves.

Inputs are ``scored`` tables of ``(bookingID, label, prediction, probability)`` (with an
optional run column). Counting metrics are global aggregates; rank metrics (AUC, curves)
group by distinct probability first and then take distributed running totals, so no
task ever sorts all predictions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from roadlens.operators.quantiles import range_numbered, running_totals
from roadlens.schema import KEY, LABEL


def latest_per_trip(preds: DataFrame, extra_groups: Sequence[str] = ()) -> DataFrame:
    """One row per trip (and run): exact repeats collapse, then the row with the latest
    ``scored_at`` and, among those, the higher probability wins (NULL ranks lowest).
    A max over a struct is a partial aggregate, so a trip with many rows is combined on
    each task before the shuffle."""
    groups = [*extra_groups, KEY]
    best = F.max(F.struct("scored_at", "probability", "prediction")).alias("_b")
    return preds.groupBy(*groups).agg(best).select(
        *groups, F.col("_b.prediction").alias("prediction"), F.col("_b.probability").alias("probability")
    )


def scored_pairs(preds: DataFrame, resolved: DataFrame, tag_col: str | None = "model_tag") -> DataFrame:
    """Predictions (NULL ones dropped, one per trip) inner-joined with non-NULL labels."""
    cond = F.col("prediction").isNotNull() & F.col("probability").isNotNull()
    groups = [tag_col] if tag_col else []
    latest = latest_per_trip(preds.where(cond), groups)
    labels = resolved.where(F.col(LABEL).isNotNull()).select(KEY, LABEL)
    return latest.join(labels, KEY, "inner")


def _counts(groups: Sequence[str]):
    y, p = F.col(LABEL), F.col("prediction")
    return [
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    ]


def confusion_counts(scored: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """``(*groups, tp, fp, fn, tn)``; empty cells count 0."""
    if groups:
        return scored.groupBy(*groups).agg(*_counts(groups))
    return scored.agg(*_counts(groups))


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Four rows ``(actual, predicted, trips)``, all present."""
    c = confusion_counts(scored)
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(n).alias("trips"))
            for a, p, n in [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
        ]
    )
    return c.select(F.explode(cells).alias("c")).select("c.actual", "c.predicted", "c.trips")


def _ratio(num: Column, den: Column) -> Column:
    """num / den, or 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def with_rates(counts: DataFrame) -> DataFrame:
    """Adds n, accuracy, precision, recall, f1 (0 on a zero denominator) and auc_hard
    = (TPR + TNR) / 2 (NULL when a class is absent)."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    tnr = tn.cast("double") / (tn + fp)
    tpr = tp.cast("double") / (tp + fn)
    auc_hard = F.when(((tp + fn) > 0) & ((tn + fp) > 0), (tpr + tnr) / 2.0)
    return counts.select(
        "*",
        n.cast("long").alias("n"),
        _ratio(tp + tn, n).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
        auc_hard.cast(DoubleType()).alias("auc_hard"),
    )


def _score_counts(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    y = F.col(LABEL)
    return scored.groupBy(*groups, "probability").agg(
        F.count_if(y == 1).alias("n_pos"), F.count_if(y == 0).alias("n_neg")
    )


def score_auc(scored: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """``(*groups, positives, negatives, auc)``: the share of (positive, negative) pairs
    ranked correctly by probability, ties counting half; NULL if a class is absent.

    Probabilities are first reduced to per-value counts; a distributed running total of
    negatives in ascending probability order then gives, for every value, the negatives
    strictly below it.
    """
    groups = list(groups)
    counts = _score_counts(scored, groups)
    run = running_totals(counts, groups, [F.col("probability").asc()], ["n_neg"])
    below = F.col("cum_n_neg") - F.col("n_neg")
    contrib = F.col("n_pos") * (below + 0.5 * F.col("n_neg"))
    agg = [
        F.sum("n_pos").alias("_p"),
        F.sum("n_neg").alias("_n"),
        F.sum(contrib).alias("_num"),
    ]
    out = run.groupBy(*groups).agg(*agg) if groups else run.agg(*agg)
    positives = F.coalesce(F.col("_p"), F.lit(0)).cast("long")
    negatives = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    auc = F.when((positives > 0) & (negatives > 0), F.col("_num") / (positives.cast("double") * negatives))
    return out.select(*groups, positives.alias("positives"), negatives.alias("negatives"), auc.alias("auc"))


def approx_score_auc(scored: DataFrame, bins: int = 2000, accuracy: int = 20000) -> DataFrame:
    """Score AUC from per-class quantile bins, with error at most about ``1 / bins``.

    The bin edges are the quantiles of positives' and of negatives' probabilities
    (mergeable sketches, one pass); only pairs falling in the same bin are counted as
    ties, and each class puts at most ``1/bins + 1/accuracy`` of its rows in one bin, so
    the absolute error is at most half of that.
    """
    from pyspark.ml.feature import Bucketizer

    probs = [i / bins for i in range(1, bins)]
    y = F.col(LABEL)
    counts = scored.agg(F.count_if(y == 1).alias("P"), F.count_if(y == 0).alias("N")).first()
    P, N = int(counts["P"]), int(counts["N"])
    spark = scored.sparkSession
    schema = "positives bigint, negatives bigint, auc double"
    if P == 0 or N == 0:
        return spark.createDataFrame([(P, N, None)], schema)
    edges_rows = (
        scored.groupBy(LABEL)
        .agg(F.percentile_approx("probability", probs, accuracy).alias("e"))
        .collect()
    )
    edges = sorted({float(e) for r in edges_rows for e in (r["e"] or [])})
    splits = [-float("inf")] + edges + [float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="probability", outputCol="_bin").transform(scored)
    per_bin = bucketed.groupBy("_bin").agg(
        F.count_if(y == 1).alias("n_pos"), F.count_if(y == 0).alias("n_neg")
    )
    # At most 2 * bins rows: the per-bin counts are summed on the driver.
    rows = sorted((r["_bin"], r["n_pos"], r["n_neg"]) for r in per_bin.collect())
    below = 0
    num = 0.0
    for _, pos, neg in rows:
        num += pos * (below + 0.5 * neg)
        below += neg
    return spark.createDataFrame([(P, N, num / (P * N))], schema)


def classification_report(scored: DataFrame) -> DataFrame:
    """Rows '0', '1', 'macro avg', 'weighted avg' with precision, recall, f1, support."""
    c = confusion_counts(scored)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))

    def cls(label: str, hit: Column, pred: Column, actual: Column):
        p = _ratio(hit, pred)
        r = _ratio(hit, actual)
        f = F.when((p + r) == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))
        return F.struct(F.lit(label).alias("row_label"), p.alias("precision"), r.alias("recall"), f.alias("f1"), actual.cast("long").alias("support"))

    per = c.select(
        cls("0", tn, tn + fn, tn + fp).alias("c0"),
        cls("1", tp, tp + fp, tp + fn).alias("c1"),
    )
    total = F.col("c0.support") + F.col("c1.support")

    def avg(name: str, weighted: bool) -> Column:
        if weighted:
            return F.when(total == 0, F.lit(0.0)).otherwise(
                (F.col(f"c0.{name}") * F.col("c0.support") + F.col(f"c1.{name}") * F.col("c1.support")) / total
            )
        return (F.col(f"c0.{name}") + F.col(f"c1.{name}")) / 2.0

    rows = per.select(
        F.array(
            F.col("c0"),
            F.col("c1"),
            F.struct(F.lit("macro avg").alias("row_label"), *[avg(m, False).alias(m) for m in ("precision", "recall", "f1")], total.alias("support")),
            F.struct(F.lit("weighted avg").alias("row_label"), *[avg(m, True).alias(m) for m in ("precision", "recall", "f1")], total.alias("support")),
        ).alias("r")
    )
    return rows.select(F.explode("r").alias("x")).select("x.*")


def _descending_curve(scored: DataFrame) -> DataFrame:
    """Per distinct probability, descending: its counts ``n_pos``/``n_neg``, cumulative
    counts at or above it ``cum_n_pos``/``cum_n_neg`` and its 0-based position ``pos``."""
    counts = _score_counts(scored, [])
    return running_totals(counts, [], [F.col("probability").desc()], ["n_pos", "n_neg"])


def _class_totals(scored: DataFrame) -> tuple[int, int]:
    y = F.col(LABEL)
    tot = scored.agg(F.count_if(y == 1).alias("P"), F.count_if(y == 0).alias("N")).first()
    return int(tot["P"]), int(tot["N"])


def roc_curve(scored: DataFrame) -> DataFrame:
    """``(point, threshold, fpr, tpr)``: a (0, 0) start, then one point per distinct
    probability (descending) except those whose (fp, tp) step from the previous point
    equals the step to the next; first and last stay."""
    spark = scored.sparkSession
    P, N = _class_totals(scored)
    curve = _descending_curve(scored)
    following = curve.select(
        (F.col("pos") - 1).alias("pos"), F.col("n_pos").alias("_next_p"), F.col("n_neg").alias("_next_n")
    )
    joined = curve.join(following, "pos", "left")
    keep = (
        (F.col("pos") == 0)
        | F.col("_next_p").isNull()
        | (F.col("_next_p") != F.col("n_pos"))
        | (F.col("_next_n") != F.col("n_neg"))
    )
    kept = joined.where(keep).select(
        F.col("probability").alias("threshold"),
        F.col("cum_n_neg").cast("long").alias("fp"),
        F.col("cum_n_pos").cast("long").alias("tp"),
        F.col("pos").alias("_order"),
    )
    start = spark.createDataFrame([(None, 0, 0, -1)], "threshold double, fp bigint, tp bigint, _order long")
    pts = start.unionByName(kept).withColumn("_g", F.lit(0))
    numbered = range_numbered(pts, ["_g"], [F.col("_order")], "point")
    fpr = F.col("fp") / F.lit(float(N)) if N > 0 else F.lit(None).cast("double")
    tpr = F.col("tp") / F.lit(float(P)) if P > 0 else F.lit(None).cast("double")
    return numbered.select(F.col("point").cast("int"), "threshold", fpr.alias("fpr"), tpr.alias("tpr"))


def pr_curve(scored: DataFrame) -> DataFrame:
    """``(threshold, precision, recall)`` from the highest probability down to the highest
    one at which recall reaches 1, plus (NULL, 1, 0). Empty without positives."""
    spark = scored.sparkSession
    P, _ = _class_totals(scored)
    schema = "threshold double, precision double, recall double"
    if not P:
        return spark.createDataFrame([], schema)
    curve = _descending_curve(scored)
    full = curve.where(F.col("cum_n_pos") == P).agg(F.max("probability")).first()[0]
    rows = curve.where(F.col("probability") >= F.lit(full)).select(
        F.col("probability").alias("threshold"),
        (F.col("cum_n_pos") / (F.col("cum_n_pos") + F.col("cum_n_neg"))).alias("precision"),
        (F.col("cum_n_pos") / F.lit(float(P))).alias("recall"),
    )
    return rows.unionByName(spark.createDataFrame([(None, 1.0, 0.0)], schema))


def prediction_parity(a: DataFrame, b: DataFrame) -> DataFrame:
    """Compare two runs (one row per trip each): trips per run, trips in one run only,
    trips whose prediction or probability differ (NULL equals NULL only)."""
    x = a.select(KEY, F.col("prediction").alias("pa"), F.col("probability").alias("qa"), F.lit(True).alias("_a"))
    y = b.select(KEY, F.col("prediction").alias("pb"), F.col("probability").alias("qb"), F.lit(True).alias("_b"))
    j = x.join(y, KEY, "full_outer")
    both = F.col("_a").isNotNull() & F.col("_b").isNotNull()
    differ = both & ~(F.col("pa").eqNullSafe(F.col("pb")) & F.col("qa").eqNullSafe(F.col("qb")))
    out = j.agg(
        F.count_if(F.col("_a").isNotNull()).alias("trips_a"),
        F.count_if(F.col("_b").isNotNull()).alias("trips_b"),
        F.count_if(F.col("_b").isNull()).alias("only_a"),
        F.count_if(F.col("_a").isNull()).alias("only_b"),
        F.count_if(differ).alias("differing"),
    )
    return out.withColumn(
        "identical", (F.col("only_a") == 0) & (F.col("only_b") == 0) & (F.col("differing") == 0)
    )
