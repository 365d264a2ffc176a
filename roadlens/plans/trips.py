"""Label repair and trip-level inspection jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.config import output_root
from roadlens.functions.columns import GRAVITY, magnitude, to_degrees, to_g
from roadlens.operators import labels as lab
from roadlens.operators import trips as ops
from roadlens.operators.sampling import (
    holdout_split as _holdout,
    sample_keys,
    sample_per_class,
    stratified_folds as _folds,
)
from roadlens.operators.stats import grouped_stats
from roadlens.schema import ACCEL, GYRO, KEY, LABEL, TELEMETRY_COLUMNS, TIME
from roadlens.sources import tables
from roadlens.sources.sinks import write_snapshot


def resolved_labels(spark: SparkSession, base: str) -> DataFrame:
    return lab.resolve_labels(tables.trip_labels(spark, base))


def resolve_trip_labels(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Deduplicate raw labels (a repeated key becomes dangerous) and write the clean table."""
    path = write_snapshot(resolved_labels(spark, base), output_root(spark, out_root), "trip_labels_resolved")
    return spark.read.parquet(path)


def label_class_balance(spark: SparkSession, base: str) -> DataFrame:
    """Count and share of safe and dangerous trips after label repair."""
    return lab.class_balance(resolved_labels(spark, base)).orderBy(F.col("trips").desc(), F.col(LABEL).asc())


def duplicate_label_rows(spark: SparkSession, base: str) -> DataFrame:
    """Raw label rows of keys that occur more than once, for inspection before repair."""
    return lab.duplicate_label_rows(tables.trip_labels(spark, base)).orderBy(
        F.col(KEY).asc(), F.col(LABEL).asc_nulls_first()
    )


def label_key_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Trip keys present in only one of telemetry and labels."""
    return lab.key_coverage(tables.read_raw(spark, base, "telemetry"), tables.trip_labels(spark, base))


def trip_span(spark: SparkSession, base: str) -> DataFrame:
    """Timed sample count and first/last second of every trip."""
    return ops.trip_span(tables.telemetry(spark, base))


def _completeness(spark: SparkSession, base: str) -> DataFrame:
    return ops.completeness(ops.trip_span(tables.telemetry(spark, base)))


def trip_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Whether each trip recorded every second, its shortfall, and its resolved label."""
    comp = _completeness(spark, base)
    labels = resolved_labels(spark, base).select(KEY, LABEL)
    return comp.join(labels, KEY, "left").select(
        KEY, "rec_cnt", "min_sec", "max_sec", LABEL, "full_rec_ind", "percent_diff"
    )


def completeness_counts(spark: SparkSession, base: str) -> DataFrame:
    """Number of complete and incomplete trip recordings."""
    return ops.completeness_counts(_completeness(spark, base))


def percent_diff_box_summary(spark: SparkSession, base: str) -> DataFrame:
    """Box-plot numbers of the per-trip missing-seconds share."""
    return ops.box_summary(_completeness(spark, base), "percent_diff")


def class_balance_by_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Label mix of complete versus incomplete recordings."""
    comp = _completeness(spark, base).select(KEY, "full_rec_ind")
    labels = resolved_labels(spark, base).select(KEY, LABEL)
    counts = comp.join(labels, KEY, "left").groupBy("full_rec_ind", LABEL).agg(
        F.count(F.lit(1)).alias("trips")
    )
    totals = counts.groupBy("full_rec_ind").agg(F.sum("trips").alias("_all"))
    return counts.join(totals, "full_rec_ind").select(
        "full_rec_ind", LABEL, "trips", (F.col("trips") / F.col("_all")).alias("share")
    )


def trip_acceleration_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Per-trip min and max of the three acceleration axes."""
    spec = {c: {"min": f"min_{c}", "max": f"max_{c}"} for c in ACCEL}
    return grouped_stats(tables.telemetry(spark, base), KEY, spec)


def trip_gyro_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per-trip min, mean, exact median and max of the three gyro axes."""
    spec = {c: {"min": f"min_{c}", "mean": f"mean_{c}", "p50": f"median_{c}", "max": f"max_{c}"} for c in GYRO}
    return grouped_stats(tables.telemetry(spark, base), KEY, spec)


def trip_samples(spark: SparkSession, base: str, trip_id: int | None = None) -> DataFrame:
    """Every sample of one trip in time order. Without ``trip_id`` the smallest trip key is
    inspected."""
    t = tables.telemetry(spark, base)
    if trip_id is None:
        trip_id = t.agg(F.min(KEY)).first()[0]
    return ops.select_trips(t, [trip_id]).orderBy(F.col(TIME).asc_nulls_last())


def class_samples(spark: SparkSession, base: str, label_value: int = 1) -> DataFrame:
    """Every sample of trips whose resolved label is ``label_value``."""
    labels = resolved_labels(spark, base).where(F.col(LABEL) == label_value).select(KEY, LABEL)
    t = tables.telemetry(spark, base)
    return t.join(labels, KEY, "inner").select(*TELEMETRY_COLUMNS, LABEL)


def samples_at_max_gyro(spark: SparkSession, base: str) -> DataFrame:
    """Samples with the largest x-axis rotation rate in degrees per second, ties kept."""
    t = tables.telemetry(spark, base).withColumn("gyro_x_degree", to_degrees("gyro_x"))
    return ops.rows_at_max(t, "gyro_x_degree")


def _default_trips(t: DataFrame, n: int = 3) -> list[int]:
    return [r[0] for r in t.select(KEY).distinct().orderBy(KEY).limit(n).collect()]


def trip_sensor_traces(spark: SparkSession, base: str, trip_ids: Sequence[int] | None = None) -> DataFrame:
    """Long traces of nine channels (acceleration, gyro, GPS groups) for chosen trips."""
    t = tables.telemetry(spark, base)
    ids = list(trip_ids) if trip_ids is not None else _default_trips(t)
    return ops.traces(ops.select_trips(t, ids), resolved_labels(spark, base))


def labelled_samples(spark: SparkSession, base: str) -> DataFrame:
    """Every sample with its trip's resolved label."""
    t = tables.telemetry(spark, base)
    return ops.with_labels(t, lab.resolve_labels(tables.trip_labels(spark, base))).select(*TELEMETRY_COLUMNS, LABEL)


def ordered_trip_samples(spark: SparkSession, base: str) -> DataFrame:
    """Every sample numbered from 0 in its trip's time order."""
    return ops.ordered_samples(tables.telemetry(spark, base)).select(*TELEMETRY_COLUMNS, "seq")


def first_samples(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """First rows of the table in key and time order."""
    return ops.first_rows(tables.telemetry(spark, base), n).select(*TELEMETRY_COLUMNS)


def last_trip_samples(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """Last ``n`` samples of every trip."""
    return ops.last_samples(tables.telemetry(spark, base), n).select(*TELEMETRY_COLUMNS, "pos_from_end")


def acceleration_magnitude(spark: SparkSession, base: str, g: float = GRAVITY) -> DataFrame:
    """Per-sample acceleration in g and total magnitude in m/s² and in g."""
    t = tables.telemetry(spark, base)
    gx, gy, gz = (to_g(c, g) for c in ACCEL)
    return t.select(
        KEY,
        TIME,
        gx.alias("acceleration_x_g"),
        gy.alias("acceleration_y_g"),
        gz.alias("acceleration_z_g"),
        magnitude(*ACCEL).alias("magnitude"),
        magnitude(gx, gy, gz).alias("magnitude_g"),
    )


def gyro_degrees(spark: SparkSession, base: str) -> DataFrame:
    """Per-sample gyro rates in degrees per second."""
    t = tables.telemetry(spark, base)
    return t.select(KEY, TIME, *[to_degrees(c).alias(f"{c}_degree") for c in GYRO])


def _complete_keys(spark: SparkSession, base: str) -> DataFrame:
    return _completeness(spark, base).where(F.col("full_rec_ind") == 1).select(KEY)


def sample_trips(
    spark: SparkSession, base: str, n: int = 5, seed: int = 1234, cohort: str = "all"
) -> DataFrame:
    """A reproducible draw of ``n`` trips from all trips or complete recordings only."""
    if cohort == "all":
        keys = tables.telemetry(spark, base).select(KEY)
    elif cohort == "complete":
        keys = _complete_keys(spark, base)
    else:
        raise ValueError(f"cohort must be 'all' or 'complete', not {cohort!r}")
    return sample_keys(keys, n, seed)


def labelled_trips(spark: SparkSession, base: str) -> DataFrame:
    """Distinct telemetry trips with a non-NULL resolved label: ``(bookingID, label)``."""
    keys = tables.telemetry(spark, base).select(KEY).distinct()
    labels = resolved_labels(spark, base).where(F.col(LABEL).isNotNull()).select(KEY, LABEL)
    return keys.join(labels, KEY, "inner")


def sample_trips_per_class(spark: SparkSession, base: str, n: int = 5, seed: int = 1234) -> DataFrame:
    """The same reproducible number of trips from each danger class."""
    return sample_per_class(labelled_trips(spark, base), n, seed)


def holdout_split(spark: SparkSession, base: str, test_size: float = 0.2, seed: int = 1234) -> DataFrame:
    """Reproducible unstratified train/test split of labelled trips."""
    return _holdout(labelled_trips(spark, base), test_size, seed)


def stratified_folds(spark: SparkSession, base: str, k: int = 5, seed: int = 1234) -> DataFrame:
    """Reproducible stratified cross-validation folds of labelled trips."""
    return _folds(labelled_trips(spark, base), k, seed)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) used by the tests to check the Spark jobs.

_RESOLVED = (
    "SELECT bookingID, CASE WHEN count(*) > 1 THEN 1 ELSE max(label) END AS label, "
    "count(*) > 1 AS was_repeated FROM trip_labels GROUP BY bookingID"
)
_NUM = ["Accuracy", "Bearing", "acceleration_x", "acceleration_y", "acceleration_z", "gyro_x", "gyro_y", "gyro_z", "second", "Speed"]
_T = "SELECT bookingID, " + ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in _NUM) + ", recv_ts FROM telemetry"
_COLS = ", ".join(TELEMETRY_COLUMNS)
_SPAN = "SELECT bookingID, count(second) AS rec_cnt, min(second) AS min_sec, max(second) AS max_sec FROM t GROUP BY bookingID"
_COMP = (
    "SELECT *, CASE WHEN max_sec IS NOT NULL AND rec_cnt = max_sec + 1 THEN 1 ELSE 0 END AS full_rec_ind, "
    "round_even(rec_cnt / (max_sec + 1) - 1, 6) AS percent_diff FROM span"
)
_ORDER = "second ASC NULLS LAST, acceleration_x ASC NULLS LAST, acceleration_y ASC NULLS LAST, acceleration_z ASC NULLS LAST, gyro_x ASC NULLS LAST, gyro_y ASC NULLS LAST, gyro_z ASC NULLS LAST, Speed ASC NULLS LAST, Accuracy ASC NULLS LAST, Bearing ASC NULLS LAST, recv_ts ASC NULLS LAST"

RESOLVE_TRIP_LABELS_SQL = _RESOLVED

LABEL_CLASS_BALANCE_SQL = f"""
WITH r AS ({_RESOLVED}), c AS (SELECT label, count(*) AS trips FROM r WHERE label IS NOT NULL GROUP BY label)
SELECT label, trips, trips / (SELECT sum(trips) FROM c) AS share FROM c"""

DUPLICATE_LABEL_ROWS_SQL = """
SELECT l.bookingID, l.label, c.n AS occurrences FROM trip_labels l
JOIN (SELECT bookingID, count(*) AS n FROM trip_labels GROUP BY bookingID HAVING count(*) > 1) c USING (bookingID)"""

LABEL_KEY_COVERAGE_SQL = """
SELECT bookingID, 'telemetry_only' AS side FROM (SELECT DISTINCT bookingID FROM telemetry) t
WHERE bookingID NOT IN (SELECT bookingID FROM trip_labels)
UNION ALL
SELECT bookingID, 'labels_only' FROM (SELECT DISTINCT bookingID FROM trip_labels) l
WHERE bookingID NOT IN (SELECT bookingID FROM telemetry)"""

TRIP_SPAN_SQL = f"WITH t AS ({_T}) {_SPAN}"

TRIP_COMPLETENESS_SQL = f"""
WITH t AS ({_T}), span AS ({_SPAN}), comp AS ({_COMP}), r AS ({_RESOLVED})
SELECT c.bookingID, rec_cnt, min_sec, max_sec, r.label, full_rec_ind, percent_diff
FROM comp c LEFT JOIN r ON c.bookingID = r.bookingID"""

COMPLETENESS_COUNTS_SQL = f"""
WITH t AS ({_T}), span AS ({_SPAN}), comp AS ({_COMP})
SELECT f AS full_rec_ind, (SELECT count(*) FROM comp WHERE full_rec_ind = f) AS trips FROM (VALUES (0), (1)) v(f)"""

PERCENT_DIFF_BOX_SUMMARY_SQL = f"""
WITH t AS ({_T}), span AS ({_SPAN}), comp AS ({_COMP}),
v AS (SELECT percent_diff AS x FROM comp WHERE percent_diff IS NOT NULL),
q AS (SELECT count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
             min(x) AS mn, max(x) AS mx FROM v)
SELECT n, q1, median, q3, q3 - q1 AS iqr,
       (SELECT min(x) FROM v WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       (SELECT max(x) FROM v WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       (SELECT count(*) FROM v WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers,
       mn AS min, mx AS max
FROM q"""

CLASS_BALANCE_BY_COMPLETENESS_SQL = f"""
WITH t AS ({_T}), span AS ({_SPAN}), comp AS ({_COMP}), r AS ({_RESOLVED}),
j AS (SELECT c.full_rec_ind, r.label FROM comp c LEFT JOIN r ON c.bookingID = r.bookingID),
g AS (SELECT full_rec_ind, label, count(*) AS trips FROM j GROUP BY full_rec_ind, label)
SELECT full_rec_ind, label, trips, trips / sum(trips) OVER (PARTITION BY full_rec_ind) AS share FROM g"""

TRIP_ACCELERATION_RANGES_SQL = f"""
WITH t AS ({_T})
SELECT bookingID, min(acceleration_x) AS min_acceleration_x, max(acceleration_x) AS max_acceleration_x,
       min(acceleration_y) AS min_acceleration_y, max(acceleration_y) AS max_acceleration_y,
       min(acceleration_z) AS min_acceleration_z, max(acceleration_z) AS max_acceleration_z
FROM t GROUP BY bookingID"""

TRIP_GYRO_SUMMARY_SQL = "WITH t AS (" + _T + ") SELECT bookingID, " + ", ".join(
    f"min({c}) AS min_{c}, avg({c}) AS mean_{c}, quantile_cont({c}, 0.5) AS median_{c}, max({c}) AS max_{c}"
    for c in ["gyro_x", "gyro_y", "gyro_z"]
) + " FROM t GROUP BY bookingID"

TRIP_SAMPLES_SQL = f"WITH t AS ({_T}) SELECT {_COLS} FROM t WHERE bookingID = (SELECT min(bookingID) FROM telemetry)"

CLASS_SAMPLES_SQL = f"WITH t AS ({_T}), r AS ({_RESOLVED}) SELECT t.*, r.label FROM t JOIN r ON t.bookingID = r.bookingID WHERE r.label = 1"

SAMPLES_AT_MAX_GYRO_SQL = f"""
WITH t AS (SELECT *, gyro_x * 180 / pi() AS gyro_x_degree FROM ({_T}) x)
SELECT * FROM t WHERE gyro_x_degree = (SELECT max(gyro_x_degree) FROM t)"""

TRIP_SENSOR_TRACES_SQL = f"""
WITH t AS ({_T}), r AS ({_RESOLVED}),
ids AS (SELECT DISTINCT bookingID FROM telemetry ORDER BY bookingID LIMIT 3),
sel AS (SELECT * FROM t WHERE bookingID IN (SELECT bookingID FROM ids)),
g AS (SELECT * FROM (VALUES ('acceleration', 'acceleration_x'), ('acceleration', 'acceleration_y'), ('acceleration', 'acceleration_z'),
       ('gyro', 'gyro_x'), ('gyro', 'gyro_y'), ('gyro', 'gyro_z'), ('gps', 'Speed'), ('gps', 'Accuracy'), ('gps', 'Bearing')) v(sensor_group, channel))
SELECT s.bookingID, s.second, g.sensor_group, g.channel,
       CASE g.channel WHEN 'acceleration_x' THEN acceleration_x WHEN 'acceleration_y' THEN acceleration_y
            WHEN 'acceleration_z' THEN acceleration_z WHEN 'gyro_x' THEN gyro_x WHEN 'gyro_y' THEN gyro_y
            WHEN 'gyro_z' THEN gyro_z WHEN 'Speed' THEN Speed WHEN 'Accuracy' THEN Accuracy ELSE Bearing END AS value,
       r.label
FROM sel s CROSS JOIN g LEFT JOIN r ON s.bookingID = r.bookingID"""

LABELLED_SAMPLES_SQL = f"WITH t AS ({_T}), r AS ({_RESOLVED}) SELECT t.*, r.label FROM t LEFT JOIN r ON t.bookingID = r.bookingID"

ORDERED_TRIP_SAMPLES_SQL = f"WITH t AS ({_T}) SELECT *, row_number() OVER (PARTITION BY bookingID ORDER BY {_ORDER}) - 1 AS seq FROM t"

FIRST_SAMPLES_SQL = f"WITH t AS ({_T}) SELECT * FROM t ORDER BY bookingID, {_ORDER} LIMIT 5"

LAST_TRIP_SAMPLES_SQL = f"""
WITH t AS ({_T}), o AS (SELECT *, row_number() OVER (PARTITION BY bookingID ORDER BY {_ORDER}) AS k,
                              count(*) OVER (PARTITION BY bookingID) AS n FROM t)
SELECT {_COLS}, CAST(n - k + 1 AS INTEGER) AS pos_from_end FROM o WHERE n - k + 1 <= 5"""

ACCELERATION_MAGNITUDE_SQL = f"""
WITH t AS ({_T})
SELECT bookingID, second, acceleration_x / 9.8 AS acceleration_x_g, acceleration_y / 9.8 AS acceleration_y_g,
       acceleration_z / 9.8 AS acceleration_z_g,
       sqrt(acceleration_x * acceleration_x + acceleration_y * acceleration_y + acceleration_z * acceleration_z) AS magnitude,
       sqrt((acceleration_x / 9.8) * (acceleration_x / 9.8) + (acceleration_y / 9.8) * (acceleration_y / 9.8)
            + (acceleration_z / 9.8) * (acceleration_z / 9.8)) AS magnitude_g
FROM t"""

GYRO_DEGREES_SQL = f"""
WITH t AS ({_T})
SELECT bookingID, second, gyro_x * 180 / pi() AS gyro_x_degree, gyro_y * 180 / pi() AS gyro_y_degree,
       gyro_z * 180 / pi() AS gyro_z_degree FROM t"""
