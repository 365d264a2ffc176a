"""Trip-level operators: span and completeness, sample ordering, selections and traces."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.config import checkpoint_dir, small_side
from roadlens.functions.columns import sample_order
from roadlens.operators.quantiles import column_quantiles, number_rows
from roadlens.schema import KEY, LABEL, TIME

# Tie-break order of samples that share a second (after the time itself).
TIE_CHANNELS = [
    "acceleration_x",
    "acceleration_y",
    "acceleration_z",
    "gyro_x",
    "gyro_y",
    "gyro_z",
    "Speed",
]
FULL_ORDER_CHANNELS = TIE_CHANNELS + ["Accuracy", "Bearing", "recv_ts"]

TRACE_GROUPS = [
    ("acceleration", "acceleration_x"),
    ("acceleration", "acceleration_y"),
    ("acceleration", "acceleration_z"),
    ("gyro", "gyro_x"),
    ("gyro", "gyro_y"),
    ("gyro", "gyro_z"),
    ("gps", "Speed"),
    ("gps", "Accuracy"),
    ("gps", "Bearing"),
]


def trip_span(samples: DataFrame) -> DataFrame:
    """``(bookingID, rec_cnt, min_sec, max_sec)``: timed samples and first/last second."""
    return samples.groupBy(KEY).agg(
        F.count(TIME).alias("rec_cnt"), F.min(TIME).alias("min_sec"), F.max(TIME).alias("max_sec")
    )


def completeness(span: DataFrame) -> DataFrame:
    """Adds ``full_rec_ind`` (every second 0..last recorded, judged by count) and
    ``percent_diff`` = rec_cnt / (max_sec + 1) - 1, half-even to 6 places."""
    length = F.col("max_sec") + F.lit(1.0)
    full = F.when(F.col("max_sec").isNotNull() & (F.col("rec_cnt") == length), 1).otherwise(0)
    diff = F.bround(F.try_divide(F.col("rec_cnt").cast("double"), length) - F.lit(1.0), 6)
    return span.withColumn("full_rec_ind", full.cast("int")).withColumn(
        "percent_diff", F.when(F.col("max_sec").isNotNull(), diff)
    )


def completeness_counts(trips: DataFrame) -> DataFrame:
    """Trips per ``full_rec_ind``; both 0 and 1 present, zero-filled."""
    counts = trips.groupBy("full_rec_ind").agg(F.count(F.lit(1)).alias("trips"))
    both = trips.sparkSession.range(2).select(F.col("id").cast("int").alias("full_rec_ind"))
    return both.join(F.broadcast(counts), "full_rec_ind", "left").select(
        "full_rec_ind", F.coalesce("trips", F.lit(0)).cast("long").alias("trips")
    )


def box_summary(values: DataFrame, col: str) -> DataFrame:
    """Box-plot numbers of one column: n, quartiles, IQR, whiskers, outliers, min, max.

    The values, one number per row, are checkpointed for the passes of the exact quartiles;
    the fences are three scalars that then drive one more aggregate.
    """
    spark = values.sparkSession
    checkpoint_dir(spark)
    v = values.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull()).checkpoint(eager=True)
    q = column_quantiles(v, ["v"], [0.25, 0.5, 0.75])
    got = {r["q"]: r["value"] for r in q.collect()}
    q1, med, q3 = got.get(0.25), got.get(0.5), got.get(0.75)
    if q1 is None:
        schema = (
            "n bigint, q1 double, median double, q3 double, iqr double, lower_whisker double, "
            "upper_whisker double, outliers bigint, min double, max double"
        )
        return spark.createDataFrame([(0, None, None, None, None, None, None, 0, None, None)], schema)
    iqr = q3 - q1
    lo, hi = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    x = F.col("v")
    return v.agg(
        F.count(F.lit(1)).alias("n"),
        F.lit(q1).alias("q1"),
        F.lit(med).alias("median"),
        F.lit(q3).alias("q3"),
        F.lit(iqr).alias("iqr"),
        F.min(F.when(x >= F.lit(lo), x)).alias("lower_whisker"),
        F.max(F.when(x <= F.lit(hi), x)).alias("upper_whisker"),
        F.count_if((x < F.lit(lo)) | (x > F.lit(hi))).alias("outliers"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
    )


def ordered_samples(
    samples: DataFrame, order_channels: Sequence[str] = FULL_ORDER_CHANNELS, hot_rows: int | None = None
) -> DataFrame:
    """Adds ``seq``: the 0-based position of each sample in its trip's time order
    (second, then the given channels, NULLs last)."""
    return number_rows(samples, KEY, sample_order(list(order_channels)), "seq", hot_rows)


def last_samples(samples: DataFrame, n: int, hot_rows: int | None = None) -> DataFrame:
    """The last ``n`` samples of each trip with ``pos_from_end`` (1 = last).

    Numbering runs in reverse time order; for ordinary trips the rank filter lets Spark
    keep only ``n`` rows per trip in each task before the shuffle.
    """
    reverse = [F.col(TIME).desc_nulls_first()] + [F.col(c).desc_nulls_first() for c in FULL_ORDER_CHANNELS]
    numbered = number_rows(samples, KEY, reverse, "_back", hot_rows)
    return numbered.where(F.col("_back") < n).withColumn(
        "pos_from_end", (F.col("_back") + 1).cast("int")
    ).drop("_back")


def first_rows(samples: DataFrame, n: int) -> DataFrame:
    """First ``n`` rows in key, time and channel order (a top-n sort, not a full sort)."""
    order = [F.col(KEY).asc()] + sample_order(FULL_ORDER_CHANNELS)
    return samples.orderBy(*order).limit(n)


def select_trips(samples: DataFrame, trip_ids: Sequence[int]) -> DataFrame:
    """Samples of the chosen trips (the key filter reaches the Parquet scan)."""
    return samples.where(F.col(KEY).isin([int(t) for t in trip_ids]))


def with_labels(samples: DataFrame, resolved: DataFrame) -> DataFrame:
    """Attach the resolved label to each sample (NULL for trips without a label).

    The label table has one row per trip; it is broadcast when its checked size allows,
    otherwise the join shuffles both sides on the key (adaptive execution splits a skewed key).
    """
    return samples.join(small_side(resolved.select(KEY, LABEL)), KEY, "left")


def traces(samples: DataFrame, resolved: DataFrame) -> DataFrame:
    """Long ``(bookingID, second, sensor_group, channel, value, label)`` traces."""
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(g).alias("sensor_group"), F.lit(c).alias("channel"), F.col(c).alias("value"))
                for g, c in TRACE_GROUPS
            ]
        )
    )
    long = samples.select(KEY, TIME, pairs.alias("t")).select(KEY, TIME, "t.*")
    return with_labels(long, resolved).select(KEY, TIME, "sensor_group", "channel", "value", LABEL)


def rows_at_max(samples: DataFrame, value: str) -> DataFrame:
    """All rows whose ``value`` equals its global maximum (ties kept; none if no value)."""
    top = samples.agg(F.max(value).alias("_top"))
    return samples.join(F.broadcast(top), F.col(value) == F.col("_top"), "left_semi")
