"""Label repair and label-side reports.

Raw labels can repeat a trip key, sometimes with conflicting values. The repair rule:
a key on more than one row is dangerous (1) whatever its values; a key on one row keeps
its label, which may be NULL. The alternative ``policy='max'`` takes the largest label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.schema import KEY, LABEL


def resolve_labels(labels: DataFrame, policy: str = "repeat_is_danger") -> DataFrame:
    """``(bookingID, label, was_repeated)``: one row per distinct key."""
    if policy not in ("repeat_is_danger", "max"):
        raise ValueError(f"unknown label policy {policy!r}")
    grouped = labels.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("_rows"), F.max(LABEL).alias("_max")
    )
    repeated = F.col("_rows") > 1
    if policy == "max":
        label = F.col("_max")
    else:
        label = F.when(repeated, F.lit(1)).otherwise(F.col("_max"))
    return grouped.select(KEY, label.cast("int").alias(LABEL), repeated.alias("was_repeated"))


def duplicate_label_rows(labels: DataFrame) -> DataFrame:
    """Every raw row whose key occurs more than once, with the key's row count."""
    counts = labels.groupBy(KEY).agg(F.count(F.lit(1)).alias("occurrences")).where(
        F.col("occurrences") > 1
    )
    return labels.join(counts, KEY).select(KEY, LABEL, "occurrences")


def class_balance(resolved: DataFrame) -> DataFrame:
    """Count and share of each non-NULL resolved label, most frequent first."""
    counts = resolved.where(F.col(LABEL).isNotNull()).groupBy(LABEL).agg(
        F.count(F.lit(1)).alias("trips")
    )
    total = F.sum("trips").over(Window.partitionBy())
    return counts.select(LABEL, "trips", (F.col("trips") / total).alias("share"))


def key_coverage(telemetry_keys: DataFrame, label_keys: DataFrame) -> DataFrame:
    """Keys present on exactly one side, tagged ``telemetry_only`` or ``labels_only``."""
    t = telemetry_keys.select(KEY).distinct().withColumn("_t", F.lit(True))
    lab = label_keys.select(KEY).distinct().withColumn("_l", F.lit(True))
    both = t.join(lab, KEY, "full_outer")
    side = F.when(F.col("_l").isNull(), F.lit("telemetry_only")).when(
        F.col("_t").isNull(), F.lit("labels_only")
    )
    return both.where(F.col("_t").isNull() | F.col("_l").isNull()).select(KEY, side.alias("side"))
