"""How far the distribution of each feature has moved between two groups of trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.operators.quantiles import running_totals


def feature_drift(values: DataFrame, features: Sequence[str]) -> DataFrame:
    """``(feature, trips_old, trips_new, median_old, median_new, ks)``, one row per name in
    ``features``.

    ``values`` holds ``(feature, value, is_new)``. ``ks`` is the largest difference between the
    two shares of values at or below any number (Kolmogorov-Smirnov); it is NULL if a group has
    no value. Values are counted first, so equal ones are one row, and distributed running
    totals then give the shares and the medians.
    """
    new = F.col("is_new")
    counts = values.where(F.col("value").isNotNull()).groupBy("feature", "value").agg(
        F.count_if(~new).alias("old"), F.count_if(new).alias("new")
    )
    run = running_totals(counts, ["feature"], [F.col("value").asc()], ["old", "new"])
    totals = run.groupBy("feature").agg(F.sum("old").alias("trips_old"), F.sum("new").alias("trips_new"))

    def share(group: str) -> Column:
        return F.col(f"cum_{group}") / F.nullif(F.col(f"trips_{group}"), F.lit(0))

    def median(group: str) -> Column:
        n = F.col(f"trips_{group}")
        low, high = (F.min(F.when((n > 0) & (F.col(f"cum_{group}") > f((n - 1) / 2)), F.col("value"))) for f in (F.floor, F.ceil))
        return ((low + high) / 2).alias(f"median_{group}")

    # One row of totals per feature name.
    moved = run.join(F.broadcast(totals), "feature").groupBy("feature", "trips_old", "trips_new").agg(
        median("old"), median("new"), F.max(F.abs(share("old") - share("new"))).alias("ks")
    )
    names = values.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return names.join(F.broadcast(moved), "feature", "left").select(
        "feature",
        *[F.coalesce(f"trips_{g}", F.lit(0)).cast("long").alias(f"trips_{g}") for g in ("old", "new")],
        "median_old",
        "median_new",
        "ks",
    )
