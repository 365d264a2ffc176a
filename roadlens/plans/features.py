"""Trip feature jobs: the 83-feature table, its labelled form and its two halves.

``base`` is the folder holding the input tables (``telemetry.parquet``, ...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.config import output_root
from roadlens.operators.features import (
    to_long,
    trip_features,
    trip_sensor_features as _sensor,
    trip_support_features as _support,
)
from roadlens.operators.labels import resolve_labels
from roadlens.schema import FEATURE_CHANNELS, KEY, LABEL, SENSOR_FEATURES, STATS, TRIP_FEATURES
from roadlens.sources import tables
from roadlens.sources.sinks import write_snapshot


def build_trip_feature_table(
    spark: SparkSession, base: str, out_root: str | None = None, hot_rows: int | None = None
) -> DataFrame:
    """Reduce every trip's samples to its 83 features and write them as the trip feature
    table ``(bookingID, feature, value)``; returns the written snapshot.

    A rerun writes a new snapshot that replaces the old one for readers; a stopped run
    leaves no listed snapshot, so rerunning yields the same table.
    """
    long = to_long(trip_features(tables.telemetry(spark, base), hot_rows), TRIP_FEATURES)
    path = write_snapshot(long, output_root(spark, out_root), "trip_features")
    return spark.read.parquet(path)


def labelled_trip_features_wide(
    spark: SparkSession, base: str, hot_rows: int | None = None
) -> DataFrame:
    """One row per telemetry trip: key, 83 features and the resolved label (NULL if none)."""
    wide = trip_features(tables.telemetry(spark, base), hot_rows)
    labels = resolve_labels(tables.trip_labels(spark, base)).select(KEY, LABEL)
    return wide.join(labels, KEY, "left")


def build_labelled_trip_features(spark: SparkSession, base: str) -> DataFrame:
    """The 83 features of each trip with its resolved danger label on every row."""
    return to_long(labelled_trip_features_wide(spark, base), TRIP_FEATURES, keep=[LABEL]).select(
        KEY, "feature", "value", LABEL
    )


def trip_sensor_features(spark: SparkSession, base: str) -> DataFrame:
    """The 77 sensor statistics per trip, long form."""
    return to_long(_sensor(tables.telemetry(spark, base)), SENSOR_FEATURES)


def trip_support_features(spark: SparkSession, base: str) -> DataFrame:
    """GPS accuracy quantiles, sample count and length in seconds per trip (wide)."""
    return _support(tables.telemetry(spark, base)).select(
        KEY,
        "min_accuracy",
        "median_accuracy",
        "p75_accuracy",
        "max_accuracy",
        F.col("rec_cnt").cast("long"),
        "max_sec",
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) used by the tests to check the Spark jobs.


def _clean(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _stat_sql(stat: str, x: str, m: str) -> str:
    d = f"({x} - {m})"
    m2 = f"avg({d} * {d})"
    return {
        "min": f"min({x})",
        "max": f"max({x})",
        "mean": f"avg({x})",
        "p50": f"quantile_cont({x}, 0.5)",
        "p25": f"quantile_cont({x}, 0.25)",
        "p75": f"quantile_cont({x}, 0.75)",
        "var": f"var_samp({x})",
        "std": f"stddev_samp({x})",
        "skew": f"CASE WHEN {m2} = 0 THEN NULL ELSE avg({d} * {d} * {d}) / pow({m2}, 1.5) END",
        "kurt": f"CASE WHEN {m2} = 0 THEN NULL ELSE avg({d} * {d} * {d} * {d}) / ({m2} * {m2}) - 3 END",
        "mad": f"avg(abs({d}))",
    }[stat]


def trip_features_sql(samples: str = "telemetry") -> str:
    cols = ", ".join(
        f"{_clean(c)} AS {c}"
        for c in ["Accuracy", "acceleration_x", "acceleration_y", "acceleration_z", "gyro_x", "gyro_y", "gyro_z", "second", "Speed"]
    )
    means = ", ".join(f"avg({c}) AS m_{n}" for n, c in FEATURE_CHANNELS.items())
    stats = ", ".join(
        f"{_stat_sql(s, c, 'm_' + n)} AS {s}_{n}" for n, c in FEATURE_CHANNELS.items() for s in STATS
    )
    return f"""
WITH t AS (SELECT bookingID, {cols} FROM {samples}),
m AS (SELECT bookingID, {means} FROM t GROUP BY bookingID)
SELECT t.bookingID, {stats},
       min(Accuracy) AS min_accuracy, quantile_cont(Accuracy, 0.5) AS median_accuracy,
       quantile_cont(Accuracy, 0.75) AS p75_accuracy, max(Accuracy) AS max_accuracy,
       CAST(count(second) AS DOUBLE) AS rec_cnt, max(second) + 1 AS max_sec
FROM t JOIN m ON t.bookingID = m.bookingID
GROUP BY t.bookingID"""


def unpivot_sql(inner: str, features: list[str], extra: str = "") -> str:
    cols = ", ".join(features)
    return f"""
WITH w AS ({inner})
SELECT bookingID, feature, CAST(value AS DOUBLE) AS value{extra}
FROM w UNPIVOT INCLUDE NULLS (value FOR feature IN ({cols}))"""


TRIP_FEATURE_TABLE_SQL = unpivot_sql(trip_features_sql(), TRIP_FEATURES)

RESOLVED_LABELS_SQL = """
SELECT bookingID, CASE WHEN count(*) > 1 THEN 1 ELSE max(label) END AS label,
       count(*) > 1 AS was_repeated
FROM trip_labels GROUP BY bookingID"""

LABELLED_TRIP_FEATURES_SQL = f"""
WITH f AS ({TRIP_FEATURE_TABLE_SQL}), l AS ({RESOLVED_LABELS_SQL})
SELECT f.bookingID, f.feature, f.value, l.label
FROM f LEFT JOIN l ON f.bookingID = l.bookingID"""

TRIP_SENSOR_FEATURES_SQL = f"""
SELECT * FROM ({TRIP_FEATURE_TABLE_SQL}) x
WHERE feature NOT IN ('min_accuracy', 'median_accuracy', 'p75_accuracy', 'max_accuracy', 'rec_cnt', 'max_sec')"""

TRIP_SUPPORT_FEATURES_SQL = """
WITH t AS (SELECT bookingID, CASE WHEN isnan(Accuracy) THEN NULL ELSE Accuracy END AS a,
                  CASE WHEN isnan(second) THEN NULL ELSE second END AS s FROM telemetry)
SELECT bookingID, min(a) AS min_accuracy, quantile_cont(a, 0.5) AS median_accuracy,
       quantile_cont(a, 0.75) AS p75_accuracy, max(a) AS max_accuracy,
       CAST(count(s) AS BIGINT) AS rec_cnt, max(s) + 1 AS max_sec
FROM t GROUP BY bookingID"""
