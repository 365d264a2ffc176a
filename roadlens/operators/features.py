"""The per-trip feature table: 77 sensor statistics and 6 support features.

All 83 features come out of one grouped aggregation over the samples (no second pass and
no join between a sensor block and a support block); the only shuffle that moves
sample-level data is the exchange on the trip key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.operators.stats import grouped_stats
from roadlens.schema import (
    FEATURE_CHANNELS,
    KEY,
    SENSOR_FEATURES,
    STATS,
    SUPPORT_FEATURES,
    TIME,
    TRIP_FEATURES,
)

_MAX_SECOND = "_max_second"


def sensor_spec(channels: Mapping[str, str] = FEATURE_CHANNELS) -> dict[str, dict[str, str]]:
    """``{column: {stat: '<stat>_<channel>'}}`` for the eleven statistics of each channel."""
    return {col: {s: f"{s}_{name}" for s in STATS} for name, col in channels.items()}


def support_spec() -> dict[str, dict[str, str]]:
    return {
        "Accuracy": {
            "min": "min_accuracy",
            "p50": "median_accuracy",
            "p75": "p75_accuracy",
            "max": "max_accuracy",
        },
        TIME: {"count": "rec_cnt", "max": _MAX_SECOND},
    }


def _finish_support(df: DataFrame) -> DataFrame:
    """``max_sec`` is the last second plus one (the trip length in seconds)."""
    return df.withColumn("max_sec", F.col(_MAX_SECOND) + F.lit(1.0)).drop(_MAX_SECOND)


def trip_features(samples: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """Wide table: ``bookingID`` then the 83 features in feature-table order.

    ``samples`` is clean telemetry (NaN already NULL); repeated rows count each time.
    """
    spec = {**sensor_spec(), **support_spec()}
    stats = grouped_stats(samples, KEY, spec, hot_rows)
    return _finish_support(stats).select(KEY, *TRIP_FEATURES)


def trip_sensor_features(samples: DataFrame, hot_rows: int | None = None) -> DataFrame:
    return grouped_stats(samples, KEY, sensor_spec(), hot_rows).select(KEY, *SENSOR_FEATURES)


def trip_support_features(samples: DataFrame, hot_rows: int | None = None) -> DataFrame:
    stats = grouped_stats(samples, KEY, support_spec(), hot_rows)
    return _finish_support(stats).select(KEY, *SUPPORT_FEATURES)


def session_features(samples: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """Like :func:`trip_features`, but per ``session_id``. The seconds of a session need not
    start at 0, so ``max_sec`` counts from its first one."""
    support = support_spec()
    spec = {**sensor_spec(), **support, TIME: {**support[TIME], "min": "_min_second"}}
    stats = grouped_stats(samples, "session_id", spec, hot_rows)
    length = F.col(_MAX_SECOND) - F.col("_min_second") + F.lit(1.0)
    return stats.withColumn("max_sec", length).select("session_id", *TRIP_FEATURES)


def to_long(wide: DataFrame, features: list[str], keep: list[str] | None = None, key: str = KEY) -> DataFrame:
    """``(key, [keep...], feature, value)``: one row per trip and feature."""
    ids = [key] + list(keep or [])
    cast = wide.selectExpr(*[f"`{c}`" for c in ids], *[f"cast(`{f}` as double) AS `{f}`" for f in features])
    return cast.unpivot(ids, features, "feature", "value")


def compare_features(table: DataFrame, other: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Two long feature tables side by side: ``(bookingID, feature, value, other_value, same)``,
    rows of either. ``same`` allows a difference of ``tolerance`` times the larger of 1 and
    ``|value|``, as sums taken in another order differ in their last digits."""
    ids = [KEY, "feature"]
    both = table.select(*ids, "value", F.lit(True).alias("_a")).join(
        other.select(*ids, F.col("value").alias("other_value"), F.lit(True).alias("_b")), ids, "full_outer"
    )
    value, second = F.col("value"), F.col("other_value")
    close = F.abs(value - second) <= tolerance * F.greatest(F.lit(1.0), F.abs(value))
    same = F.col("_a").isNotNull() & F.col("_b").isNotNull() & (value.eqNullSafe(second) | F.coalesce(close, F.lit(False)))
    return both.select(*ids, "value", "other_value", same.alias("same"))
