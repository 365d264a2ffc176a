"""Profiling and data-quality jobs over the raw trip tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.config import checkpoint_dir, output_root
from roadlens.functions.columns import is_missing
from roadlens.operators import quality
from roadlens.operators.features import trip_features
from roadlens.operators.labels import resolve_labels
from roadlens.operators.trips import completeness, trip_span
from roadlens.schema import KEY, LABEL, MEASURES, MOTION, TELEMETRY_COLUMNS, TRIP_FEATURES
from roadlens.sources import tables
from roadlens.sources.sinks import write_snapshot

TRIP_TABLES = ["telemetry", "trip_labels", "trip_predictions"]


def table_shape(spark: SparkSession, base: str) -> DataFrame:
    """Rows, columns and exact distinct trip keys of each trip table."""
    return quality.table_shape({t: tables.read_raw(spark, base, t) for t in TRIP_TABLES})


def approx_distinct_trips(spark: SparkSession, base: str) -> DataFrame:
    """Sketch-based distinct trip keys per table, for sizing at scale."""
    return quality.approx_distinct_keys({t: tables.read_raw(spark, base, t) for t in TRIP_TABLES})


def missing_value_report(spark: SparkSession, base: str, table: str = "telemetry") -> DataFrame:
    """Missing (NULL or NaN) count and percentage per column, most missing first."""
    return quality.missing_values(tables.read_raw(spark, base, table))


def describe_telemetry(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of every numeric telemetry column."""
    return quality.describe(tables.telemetry(spark, base), [KEY, *MEASURES])


def column_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Global min/max of each measurement; the ``second`` row also carries the smallest
    and largest per-trip first second (trips should start at 0)."""
    t = tables.telemetry(spark, base)
    mm = t.agg(*[F.struct(F.min(c).alias("lo"), F.max(c).alias("hi")).alias(c) for c in MEASURES])
    long = mm.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("m")) for c in MEASURES])).alias("r")
    ).select("r.column_name", F.col("r.m.lo").alias("min_value"), F.col("r.m.hi").alias("max_value"))
    starts = (
        t.groupBy(KEY)
        .agg(F.min("second").alias("_start"))
        .agg(F.min("_start").alias("min_trip_start"), F.max("_start").alias("max_trip_start"))
        .withColumn("column_name", F.lit("second"))
    )
    return long.join(F.broadcast(starts), "column_name", "left").select(
        "column_name", "min_value", "max_value", "min_trip_start", "max_trip_start"
    )


def motion_channel_summary(spark: SparkSession, base: str) -> DataFrame:
    """Exact global distribution summary of the six motion channels."""
    return quality.channel_summary(tables.telemetry(spark, base), MOTION)


def approx_motion_channel_summary(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """One-pass motion channel summary with sketch quartiles (rank error <= n / accuracy)."""
    return quality.channel_summary(tables.telemetry(spark, base), MOTION, approx_accuracy=accuracy)


def validate_sensor_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Per dictionary column: rows, missing values, values below min and above max."""
    raw = tables.read_raw(spark, base, "telemetry")
    bounds = quality.value_bounds(tables.sensor_dictionary(spark, base), MEASURES)
    return quality.range_report(raw, bounds)


def ingest_telemetry(
    spark: SparkSession, base: str, out_root: str | None = None
) -> DataFrame:
    """Typed telemetry (NaN as NULL, every row kept) with ``in_range`` from the sensor
    dictionary; writes the typed table and a quarantine table of out-of-range rows.

    The stored layout must match the declared schema exactly (no missing or reordered
    columns).
    """
    clean = tables.telemetry(spark, base, strict_order=True)
    bounds = quality.value_bounds(tables.sensor_dictionary(spark, base), TELEMETRY_COLUMNS)
    bad = F.lit(False)
    for c, (lo, hi, _) in bounds.items():
        if c in MEASURES:
            bad = bad | quality.out_of_range(c, lo, hi)
    typed = clean.withColumn("in_range", ~bad)
    root = output_root(spark, out_root)
    path = write_snapshot(typed, root, "telemetry_typed")
    written = spark.read.parquet(path)
    write_snapshot(written.where(~F.col("in_range")), root, "telemetry_quarantine")
    return written


def channel_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Absolute pairwise-complete Pearson correlation of the ten measurement columns."""
    return quality.abs_correlations(tables.telemetry(spark, base), MEASURES)


def feature_label_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Absolute Pearson correlation of every pair among the 83 features and the label."""
    wide = trip_features(tables.telemetry(spark, base))
    labels = resolve_labels(tables.trip_labels(spark, base)).select(KEY, LABEL)
    checkpoint_dir(spark)
    # Stored once: the correlations pass over the features twice.
    rows = wide.join(labels, KEY, "left").checkpoint()
    return quality.abs_correlations(rows, TRIP_FEATURES + [LABEL])


def profile_telemetry_quality(spark: SparkSession, base: str) -> DataFrame:
    """One data-quality report ``(metric, value)`` over raw telemetry and labels: shape,
    missing cells, label duplicates, key coverage and trip completeness."""
    raw = tables.read_raw(spark, base, "telemetry")
    labels = tables.trip_labels(spark, base)
    t = raw.agg(
        F.count(F.lit(1)).alias("telemetry_rows"),
        *[F.count_if(is_missing(c)).alias(f"missing_{c}") for c in MEASURES],
        F.count_if(F.col("Bearing").isNotNull() & ~F.isnan("Bearing") & ((F.col("Bearing") < 0) | (F.col("Bearing") > 360))).alias("bearing_out_of_range"),
    )
    span = completeness(trip_span(tables.telemetry(spark, base)))
    trips = span.agg(
        F.count(F.lit(1)).alias("telemetry_trips"),
        F.count_if(F.col("full_rec_ind") == 1).alias("complete_trips"),
        F.count_if(F.col("full_rec_ind") == 0).alias("incomplete_trips"),
        F.count_if(F.col("min_sec").isNull() | (F.col("min_sec") != 0)).alias("trips_not_starting_at_zero"),
    )
    per_key = labels.groupBy(KEY).agg(F.count(F.lit(1)).alias("_n"))
    lab = per_key.agg(
        F.sum("_n").alias("label_rows"),
        F.count(F.lit(1)).alias("label_keys"),
        F.sum(F.when(F.col("_n") > 1, F.col("_n")).otherwise(0)).alias("duplicate_label_rows"),
    )
    cover = quality_coverage(span.select(KEY), per_key.select(KEY))
    metrics = [
        (t, ["telemetry_rows", *[f"missing_{c}" for c in MEASURES], "bearing_out_of_range"]),
        (trips, ["telemetry_trips", "complete_trips", "incomplete_trips", "trips_not_starting_at_zero"]),
        (lab, ["label_rows", "label_keys", "duplicate_label_rows"]),
        (cover, ["trips_without_label", "labels_without_trip"]),
    ]
    out = None
    for df, names in metrics:
        part = df.select(
            F.explode(
                F.array(*[F.struct(F.lit(n).alias("metric"), F.coalesce(F.col(n), F.lit(0)).cast("long").alias("value")) for n in names])
            ).alias("m")
        ).select("m.*")
        out = part if out is None else out.unionByName(part)
    return out


def quality_coverage(trip_keys: DataFrame, label_keys: DataFrame) -> DataFrame:
    """Distinct keys only in telemetry and only in labels (one row)."""
    t = trip_keys.withColumn("_t", F.lit(1))
    lab = label_keys.withColumn("_l", F.lit(1))
    j = t.join(lab, KEY, "full_outer")
    return j.agg(
        F.count_if(F.col("_l").isNull()).alias("trips_without_label"),
        F.count_if(F.col("_t").isNull()).alias("labels_without_trip"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) used by the tests to check the Spark jobs.


def _missing_sql(c: str) -> str:
    return f"count_if({c} IS NULL OR isnan({c}))"


_MEASURE_LIST = ", ".join(f"'{c}'" for c in MEASURES)

TABLE_SHAPE_SQL = """
SELECT 'telemetry' AS table_name, count(*) AS rows, 12 AS columns, count(DISTINCT bookingID) AS distinct_keys FROM telemetry
UNION ALL SELECT 'trip_labels', count(*), 2, count(DISTINCT bookingID) FROM trip_labels
UNION ALL SELECT 'trip_predictions', count(*), 5, count(DISTINCT bookingID) FROM trip_predictions"""

MISSING_VALUE_REPORT_SQL = (
    "WITH c AS (SELECT count(*) AS total, "
    + ", ".join(f"count_if({c} IS NULL) AS {c}" for c in ["bookingID", "recv_ts"])
    + ", "
    + ", ".join(f"{_missing_sql(c)} AS {c}" for c in MEASURES)
    + " FROM telemetry) "
    + "SELECT column_name, CAST(missing AS BIGINT) AS missing, round_even(missing * 100.0 / total, 1) AS percent "
    + "FROM (UNPIVOT c ON "
    + ", ".join(["bookingID", *MEASURES, "recv_ts"])
    + " INTO NAME column_name VALUE missing) WHERE missing > 0"
)

_CLEAN_T = "SELECT " + ", ".join(
    ["CAST(bookingID AS DOUBLE) AS bookingID"] + [f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in MEASURES]
) + " FROM telemetry"

DESCRIBE_TELEMETRY_SQL = f"WITH t AS ({_CLEAN_T})\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, min({c}) AS min, "
    f"quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75, max({c}) AS max FROM t"
    for c in [KEY, *MEASURES]
)

COLUMN_RANGES_SQL = f"WITH t AS ({_CLEAN_T}), s AS (SELECT min(st) AS a, max(st) AS b FROM (SELECT bookingID, min(second) AS st FROM t GROUP BY bookingID) x WHERE st IS NOT NULL)\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, min({c}) AS min_value, max({c}) AS max_value, "
    + ("(SELECT a FROM s), (SELECT b FROM s)" if c == "second" else "CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)")
    + " FROM t"
    for c in MEASURES
)

MOTION_CHANNEL_SUMMARY_SQL = f"WITH t AS ({_CLEAN_T})\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS channel, min({c}) AS min, max({c}) AS max, quantile_cont({c}, 0.5) AS median, avg({c}) AS mean, "
    f"quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.75) AS p75 FROM t"
    for c in MOTION
)

VALIDATE_SENSOR_RANGES_SQL = "WITH d AS (SELECT * FROM sensor_dictionary)\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, (SELECT unit FROM d WHERE column_name = '{c}') AS unit, count(*) AS rows, "
    f"{_missing_sql(c)} AS nulls, "
    f"coalesce(count_if(NOT isnan({c}) AND {c} < (SELECT valid_min FROM d WHERE column_name = '{c}')), 0) AS below_min, "
    f"coalesce(count_if(NOT isnan({c}) AND {c} > (SELECT valid_max FROM d WHERE column_name = '{c}')), 0) AS above_max "
    f"FROM telemetry WHERE EXISTS (SELECT 1 FROM d WHERE column_name = '{c}')"
    for c in MEASURES
)

_IN_RANGE_PARTS = " OR ".join(
    f"(NOT isnan({c}) AND ({c} < coalesce((SELECT valid_min FROM sensor_dictionary WHERE column_name = '{c}'), -1e308) "
    f"OR {c} > coalesce((SELECT valid_max FROM sensor_dictionary WHERE column_name = '{c}'), 1e308)))"
    for c in MEASURES
)

INGEST_TELEMETRY_SQL = (
    "SELECT bookingID, "
    + ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in MEASURES)
    + f", recv_ts, NOT coalesce({_IN_RANGE_PARTS}, false) AS in_range FROM telemetry"
)

PROFILE_TELEMETRY_QUALITY_SQL = f"""
WITH t AS ({_CLEAN_T}),
span AS (SELECT bookingID, count(second) AS rec_cnt, min(second) AS min_sec, max(second) AS max_sec FROM t GROUP BY bookingID),
lk AS (SELECT bookingID, count(*) AS n FROM trip_labels GROUP BY bookingID),
tk AS (SELECT DISTINCT bookingID FROM telemetry)
SELECT 'telemetry_rows' AS metric, (SELECT count(*) FROM telemetry) AS value
UNION ALL SELECT 'telemetry_trips', (SELECT count(*) FROM span)
{''.join(f"UNION ALL SELECT 'missing_{c}', (SELECT {_missing_sql(c)} FROM telemetry) " for c in MEASURES)}
UNION ALL SELECT 'label_rows', (SELECT count(*) FROM trip_labels)
UNION ALL SELECT 'label_keys', (SELECT count(*) FROM lk)
UNION ALL SELECT 'duplicate_label_rows', (SELECT coalesce(sum(n), 0) FROM lk WHERE n > 1)
UNION ALL SELECT 'trips_without_label', (SELECT count(*) FROM tk WHERE bookingID NOT IN (SELECT bookingID FROM lk))
UNION ALL SELECT 'labels_without_trip', (SELECT count(*) FROM lk WHERE bookingID NOT IN (SELECT bookingID FROM tk))
UNION ALL SELECT 'complete_trips', (SELECT count_if(max_sec IS NOT NULL AND rec_cnt = max_sec + 1) FROM span)
UNION ALL SELECT 'incomplete_trips', (SELECT count_if(NOT (max_sec IS NOT NULL AND rec_cnt = max_sec + 1)) FROM span)
UNION ALL SELECT 'trips_not_starting_at_zero', (SELECT count_if(min_sec IS NULL OR min_sec <> 0) FROM span)
UNION ALL SELECT 'bearing_out_of_range', (SELECT count_if(NOT isnan(Bearing) AND (Bearing < 0 OR Bearing > 360)) FROM telemetry)"""

CHANNEL_CORRELATION_SQL = f"""
WITH t AS ({_CLEAN_T}), cols AS (SELECT unnest([{_MEASURE_LIST}]) AS c),
long AS (SELECT row_number() OVER () AS rid, * FROM t),
pairs AS (
  SELECT a.c AS col_a, b.c AS col_b FROM cols a, cols b
)
SELECT col_a, col_b, abs_corr FROM pairs JOIN (
  {" UNION ALL ".join(f"SELECT '{a}' AS ca, '{b}' AS cb, CASE WHEN regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0 THEN abs(regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b}))) END AS abs_corr FROM t" for a in MEASURES for b in MEASURES)}
) v ON v.ca = col_a AND v.cb = col_b"""
