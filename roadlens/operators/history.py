"""Training-log operators: restart-aware cleaning, early stopping and family summaries.

A run's log is small (one line per round, at most a few hundred rounds), so per-run
windows are cheap; cleaning is a partial aggregate keyed by (run, round).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

METRICS = ["loss", "val_loss", "acc", "val_acc", "auc", "val_auc"]


def clean_history(log: DataFrame) -> DataFrame:
    """One line per (run_id, round): the latest ``logged_at`` wins (a restart re-logs
    rounds), then the lowest ``val_loss`` (NULL last); exact repeats count once.
    ``relogged`` marks pairs logged at more than one time. NaN is NULL on input."""
    # Lowest val_loss wins among lines of the same time; NULL sorts below every value.
    loss_key = F.coalesce(-F.col("val_loss"), F.lit(float("-inf")))
    best = F.max(
        F.struct(
            F.col("logged_at").alias("t"),
            loss_key.alias("k"),
            *[F.col(c) for c in ["model_family", *METRICS]],
        )
    ).alias("_b")
    grouped = log.groupBy("run_id", "round").agg(
        best, (F.count_distinct("logged_at") > 1).alias("relogged")
    )
    return grouped.select(
        "run_id",
        "round",
        F.col("_b.model_family").alias("model_family"),
        *[F.col(f"_b.{c}").alias(c) for c in METRICS],
        F.col("_b.t").alias("logged_at"),
        "relogged",
    )


def early_stopping(clean: DataFrame, patience: int = 20, max_rounds: int = 200) -> DataFrame:
    """Per run: where the stop rule ends training and which round's model is kept.

    A round improves when its val_loss is strictly below every earlier one (NULL never
    improves). Training stops at the first round ``patience`` rounds after the last
    improvement, else at the smaller of ``max_rounds`` and the last logged round; the
    kept round is the last improvement at or before the stop.
    """
    by_run = Window.partitionBy("run_id").orderBy("round")
    earlier = by_run.rowsBetween(Window.unboundedPreceding, -1)
    upto = by_run.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_min = F.min("val_loss").over(earlier)
    improves = F.col("val_loss").isNotNull() & (prev_min.isNull() | (F.col("val_loss") < prev_min))
    marked = clean.withColumn("_imp", improves)
    marked = marked.withColumn("_last_imp", F.max(F.when(F.col("_imp"), F.col("round"))).over(upto))
    fires = F.col("_last_imp").isNotNull() & ((F.col("round") - F.col("_last_imp")) >= patience)
    per_run = marked.groupBy("run_id").agg(
        F.first("model_family").alias("model_family"),
        F.count_distinct("round").cast("int").alias("rounds_logged"),
        F.min(F.when(fires, F.col("round"))).alias("_fire"),
        F.max("round").alias("_last"),
        F.collect_list(F.struct(F.col("round").alias("r"), F.col("_imp").alias("i"), F.col("val_loss").alias("v"))).alias("_rows"),
    )
    limit = F.least(F.col("_last"), F.lit(max_rounds))
    hit = F.col("_fire").isNotNull() & (F.col("_fire") <= limit)
    stop = F.when(hit, F.col("_fire")).otherwise(limit).cast("int")
    staged = per_run.withColumn("stop_round", stop).withColumn("patience_hit", hit)
    kept = F.filter("_rows", lambda x: x["i"] & (x["r"] <= F.col("stop_round")))
    best = F.array_max(F.transform(kept, lambda x: F.struct(x["r"].alias("r"), x["v"].alias("v"))))
    return staged.select(
        "run_id",
        "model_family",
        "rounds_logged",
        "stop_round",
        best["r"].cast("int").alias("best_round"),
        best["v"].alias("best_val_loss"),
        "patience_hit",
    )


def family_summary(clean: DataFrame, stops: DataFrame) -> DataFrame:
    """Per model family: runs, mean kept round, longest training, mean best validation
    loss, mean validation AUC at the kept round (NULL skipped), runs stopped by patience."""
    at_best = stops.join(
        clean.select("run_id", F.col("round").alias("best_round"), F.col("val_auc").alias("_auc")),
        ["run_id", "best_round"],
        "left",
    )
    return at_best.groupBy("model_family").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("best_round").alias("mean_best_round"),
        F.max("stop_round").cast("int").alias("max_stop_round"),
        F.avg("best_val_loss").alias("mean_best_val_loss"),
        F.avg("_auc").alias("mean_best_val_auc"),
        F.count_if(F.col("patience_hit")).alias("runs_patience_hit"),
    )
