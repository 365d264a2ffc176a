"""Evaluation jobs over stored scoring runs (``trip_predictions``) and training logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.operators import history, metrics
from roadlens.operators.labels import resolve_labels
from roadlens.sources import tables

DEFAULT_TAG = "gbt-2026.03a"


def _pairs(spark: SparkSession, base: str, model_tag: str) -> DataFrame:
    preds = tables.trip_predictions(spark, base).where(F.col("model_tag") == model_tag)
    labels = resolve_labels(tables.trip_labels(spark, base))
    return metrics.scored_pairs(preds, labels, tag_col=None)


def evaluate_scoring_run(spark: SparkSession, base: str, model_tag: str = DEFAULT_TAG) -> DataFrame:
    """Hard-label AUC, accuracy and F1 of one scoring run against resolved labels. A trip whose
    newest row has no prediction doesn't count, whatever its older rows say."""
    newest = metrics.latest_per_trip(tables.trip_predictions(spark, base).where(F.col("model_tag") == model_tag))
    labels = resolve_labels(tables.trip_labels(spark, base)).where(F.col("label").isNotNull()).select("bookingID", "label")
    rates = metrics.with_rates(metrics.confusion_counts(newest.where(F.col("prediction").isNotNull()).join(labels, "bookingID")))
    return rates.select(F.lit(model_tag).alias("model_tag"), "n", "auc_hard", "accuracy", "f1")


def confusion_matrix(spark: SparkSession, base: str, model_tag: str = DEFAULT_TAG) -> DataFrame:
    """Actual by predicted counts of one scoring run."""
    return metrics.confusion_matrix(_pairs(spark, base, model_tag))


def binary_metrics(spark: SparkSession, base: str, model_tag: str = DEFAULT_TAG) -> DataFrame:
    """Counts, accuracy, positive-class precision/recall/F1, hard-label and score AUC."""
    pairs = _pairs(spark, base, model_tag)
    rates = metrics.with_rates(metrics.confusion_counts(pairs))
    auc = metrics.score_auc(pairs).select(F.lit(1).alias("_one"), "auc")
    return rates.withColumn("_one", F.lit(1)).join(auc, "_one", "left").select(
        F.lit(model_tag).alias("model_tag"),
        "n",
        F.col("tp").cast("long").alias("tp"),
        F.col("fp").cast("long").alias("fp"),
        F.col("fn").cast("long").alias("fn"),
        F.col("tn").cast("long").alias("tn"),
        "accuracy",
        "precision",
        "recall",
        "f1",
        "auc_hard",
        "auc",
    )


def score_auc(spark: SparkSession, base: str, model_tag: str = DEFAULT_TAG) -> DataFrame:
    """Exact score AUC of one run (ties count half)."""
    return metrics.score_auc(_pairs(spark, base, model_tag)).select(
        F.lit(model_tag).alias("model_tag"), "positives", "negatives", "auc"
    )


def approx_score_auc(spark: SparkSession, base: str, model_tag: str = DEFAULT_TAG) -> DataFrame:
    """Score AUC from quantile bins, absolute error below 0.005, for huge runs."""
    return metrics.approx_score_auc(_pairs(spark, base, model_tag)).select(
        F.lit(model_tag).alias("model_tag"), "positives", "negatives", "auc"
    )


def classification_report(spark: SparkSession, base: str, model_tag: str = DEFAULT_TAG) -> DataFrame:
    """Per-class precision, recall, F1 and support with macro and weighted means."""
    return metrics.classification_report(_pairs(spark, base, model_tag))


def roc_curve(spark: SparkSession, base: str, model_tag: str = DEFAULT_TAG) -> DataFrame:
    """ROC points of one run."""
    return metrics.roc_curve(_pairs(spark, base, model_tag))


def pr_curve(spark: SparkSession, base: str, model_tag: str = DEFAULT_TAG) -> DataFrame:
    """Precision-recall points of one run."""
    return metrics.pr_curve(_pairs(spark, base, model_tag))


def prediction_parity(
    spark: SparkSession, base: str, tag_a: str = DEFAULT_TAG, tag_b: str = "gbt-2026.03a-reloaded"
) -> DataFrame:
    """Whether two runs predict every trip identically."""
    preds = tables.trip_predictions(spark, base)
    a = metrics.latest_per_trip(preds.where(F.col("model_tag") == tag_a))
    b = metrics.latest_per_trip(preds.where(F.col("model_tag") == tag_b))
    return metrics.prediction_parity(a, b)


def model_tag_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """Every stored run against the labels, ranked by score AUC (ties share a rank,
    undefined AUC last)."""
    preds = tables.trip_predictions(spark, base)
    labels = resolve_labels(tables.trip_labels(spark, base))
    pairs = metrics.scored_pairs(preds, labels, tag_col="model_tag")
    tags = preds.select("model_tag").distinct()
    rates = metrics.with_rates(metrics.confusion_counts(pairs, ["model_tag"]))
    auc = metrics.score_auc(pairs, ["model_tag"]).select("model_tag", "auc")
    board = tags.join(rates, "model_tag", "left").join(auc, "model_tag", "left")
    # One row per run: ranking the few runs in one window is bounded by the number of runs.
    rank = F.rank().over(Window.orderBy(F.col("auc").desc_nulls_last()))
    return board.select(
        "model_tag",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        "auc",
        "auc_hard",
        F.coalesce("accuracy", F.lit(0.0)).alias("accuracy"),
        F.coalesce("f1", F.lit(0.0)).alias("f1"),
        rank.cast("int").alias("rank"),
    )


def clean_fit_history(spark: SparkSession, base: str) -> DataFrame:
    """One training-log line per run and round after restarts."""
    return history.clean_history(tables.fit_history(spark, base))


def best_round_early_stopping(
    spark: SparkSession, base: str, patience: int = 20, max_rounds: int = 200
) -> DataFrame:
    """Stop round and kept round of every logged run under the early-stopping rule."""
    return history.early_stopping(clean_fit_history(spark, base), patience, max_rounds)


def fit_history_family_summary(spark: SparkSession, base: str) -> DataFrame:
    """Runs, training length and best validation results per model family."""
    clean = clean_fit_history(spark, base)
    return history.family_summary(clean, history.early_stopping(clean))



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) used by the tests to check the Spark jobs.

_RESOLVED = (
    "SELECT bookingID, CASE WHEN count(*) > 1 THEN 1 ELSE max(label) END AS label FROM trip_labels GROUP BY bookingID"
)


def _pairs_sql(tag: str, newest_first: bool = False) -> str:
    """newest_first: choose each trip's newest row before rows without a prediction are dropped."""
    cond = "TRUE" if newest_first else "prediction IS NOT NULL AND probability IS NOT NULL"
    return f"""
p AS (SELECT bookingID, prediction, probability, row_number() OVER (PARTITION BY bookingID
        ORDER BY scored_at DESC, probability DESC NULLS LAST) AS k
      FROM (SELECT DISTINCT * FROM trip_predictions WHERE model_tag = '{tag}' AND {cond}) d),
r AS ({_RESOLVED}),
pairs AS (SELECT p.bookingID, r.label, p.prediction, p.probability FROM p JOIN r ON p.bookingID = r.bookingID
          WHERE p.k = 1 AND p.prediction IS NOT NULL AND r.label IS NOT NULL),
cm AS (SELECT count_if(label = 1 AND prediction = 1) AS tp, count_if(label = 0 AND prediction = 1) AS fp,
              count_if(label = 1 AND prediction = 0) AS fn, count_if(label = 0 AND prediction = 0) AS tn FROM pairs),
auc AS (SELECT sum(CASE WHEN a.probability > b.probability THEN 1.0 WHEN a.probability = b.probability THEN 0.5 ELSE 0 END)
               / nullif((SELECT count_if(label = 1) FROM pairs) * (SELECT count_if(label = 0) FROM pairs), 0) AS auc
        FROM pairs a JOIN pairs b ON a.label = 1 AND b.label = 0)"""


_RATES = """
tp + fp + fn + tn AS n,
CASE WHEN tp + fp + fn + tn = 0 THEN 0 ELSE (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp / (tp + fn) + tn / (tn + fp)) / 2 END AS auc_hard"""

EVALUATE_SCORING_RUN_SQL = f"""
WITH {_pairs_sql(DEFAULT_TAG, newest_first=True)}, m AS (SELECT {_RATES} FROM cm)
SELECT '{DEFAULT_TAG}' AS model_tag, n, auc_hard, accuracy, f1 FROM m"""

CONFUSION_MATRIX_SQL = f"""
WITH {_pairs_sql(DEFAULT_TAG)}
SELECT 0 AS actual, 0 AS predicted, tn AS trips FROM cm UNION ALL SELECT 0, 1, fp FROM cm
UNION ALL SELECT 1, 0, fn FROM cm UNION ALL SELECT 1, 1, tp FROM cm"""

BINARY_METRICS_SQL = f"""
WITH {_pairs_sql(DEFAULT_TAG)}
SELECT '{DEFAULT_TAG}' AS model_tag, tp + fp + fn + tn AS n, tp, fp, fn, tn, accuracy, precision, recall, f1, auc_hard,
       (SELECT auc FROM auc) AS auc
FROM (SELECT *, {_RATES} FROM cm) m"""

SCORE_AUC_SQL = f"""
WITH {_pairs_sql(DEFAULT_TAG)}
SELECT '{DEFAULT_TAG}' AS model_tag, (SELECT count_if(label = 1) FROM pairs) AS positives,
       (SELECT count_if(label = 0) FROM pairs) AS negatives, (SELECT auc FROM auc) AS auc"""

CLASSIFICATION_REPORT_SQL = f"""
WITH {_pairs_sql(DEFAULT_TAG)},
c AS (SELECT '0' AS row_label, CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p,
             CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r, tn + fp AS support FROM cm
      UNION ALL SELECT '1', CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END,
             CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END, tp + fn FROM cm),
f AS (SELECT row_label, p AS precision, r AS recall, CASE WHEN p + r = 0 THEN 0 ELSE 2 * p * r / (p + r) END AS f1, support FROM c)
SELECT * FROM f
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support) FROM f"""

PREDICTION_PARITY_SQL = """
WITH d AS (SELECT DISTINCT * FROM trip_predictions),
k AS (SELECT *, row_number() OVER (PARTITION BY model_tag, bookingID ORDER BY scored_at DESC, probability DESC NULLS LAST) AS k FROM d),
a AS (SELECT * FROM k WHERE model_tag = 'gbt-2026.03a' AND k = 1),
b AS (SELECT * FROM k WHERE model_tag = 'gbt-2026.03a-reloaded' AND k = 1),
j AS (SELECT a.bookingID AS ka, b.bookingID AS kb, a.prediction AS pa, b.prediction AS pb, a.probability AS qa, b.probability AS qb
      FROM a FULL OUTER JOIN b ON a.bookingID = b.bookingID)
SELECT count(ka) AS trips_a, count(kb) AS trips_b, count_if(kb IS NULL) AS only_a, count_if(ka IS NULL) AS only_b,
       count_if(ka IS NOT NULL AND kb IS NOT NULL AND (pa IS DISTINCT FROM pb OR qa IS DISTINCT FROM qb)) AS differing,
       count_if(kb IS NULL) + count_if(ka IS NULL)
       + count_if(ka IS NOT NULL AND kb IS NOT NULL AND (pa IS DISTINCT FROM pb OR qa IS DISTINCT FROM qb)) = 0 AS identical
FROM j"""

CLEAN_FIT_HISTORY_SQL = """
WITH h AS (SELECT run_id, round, model_family,
                  CASE WHEN lower(loss::VARCHAR) IN ('nan', '-nan') THEN NULL ELSE loss END AS loss, CASE WHEN lower(val_loss::VARCHAR) IN ('nan', '-nan') THEN NULL ELSE val_loss END AS val_loss,
                  CASE WHEN lower(acc::VARCHAR) IN ('nan', '-nan') THEN NULL ELSE acc END AS acc, CASE WHEN lower(val_acc::VARCHAR) IN ('nan', '-nan') THEN NULL ELSE val_acc END AS val_acc,
                  CASE WHEN lower(auc::VARCHAR) IN ('nan', '-nan') THEN NULL ELSE auc END AS auc, CASE WHEN lower(val_auc::VARCHAR) IN ('nan', '-nan') THEN NULL ELSE val_auc END AS val_auc,
                  logged_at FROM fit_history),
k AS (SELECT *, row_number() OVER (PARTITION BY run_id, round ORDER BY logged_at DESC, val_loss ASC NULLS LAST) AS k,
             count(DISTINCT logged_at) OVER (PARTITION BY run_id, round) > 1 AS relogged FROM h)
SELECT run_id, round, model_family, loss, val_loss, acc, val_acc, auc, val_auc, logged_at, relogged FROM k WHERE k = 1"""
