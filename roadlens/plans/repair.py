"""Repair of delivered telemetry: repeated samples, and trips stuck under one stale key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.config import checkpoint_dir, output_root, small_side
from roadlens.operators.cleaning import newest_versions
from roadlens.operators.features import session_features, to_long
from roadlens.operators.sessions import assign_sessions
from roadlens.plans.features import trip_features_sql, unpivot_sql
from roadlens.schema import KEY, TRIP_FEATURES
from roadlens.sources import tables
from roadlens.sources.sinks import write_snapshot

# The booking key that phones keep sending when they miss a new booking.
STALE_KEY = 1099511627776


def deduplicate_telemetry(
    spark: SparkSession, base: str, shared_keys: Sequence[int] = (STALE_KEY,), out_root: str | None = None
) -> DataFrame:
    """Telemetry without repeated deliveries and without the older versions of re-sent seconds,
    written as table ``clean_telemetry``. ``copies`` counts the delivered rows behind each row.

    shared_keys: keys under which many phones report, so that equal seconds are different
    samples; they only lose exact repeats."""
    clean = newest_versions(tables.telemetry(spark, base), shared_keys)
    return spark.read.parquet(write_snapshot(clean, output_root(spark, out_root), "clean_telemetry"))


def rebuild_stale_key_trips(
    spark: SparkSession, base: str, stale_key: int = STALE_KEY, out_root: str | None = None
) -> DataFrame:
    """The 83 features of each real trip under the stale key, told apart by the session log:
    ``(session_id, device_id, feature, value)``. Samples that fit no session are written as
    table ``samples_without_session``."""
    checkpoint_dir(spark)
    sessions = tables.device_sessions(spark, base)
    stuck = tables.telemetry(spark, base).where(F.col(KEY) == stale_key)
    placed = assign_sessions(stuck, sessions).checkpoint(eager=True)
    lost = placed.where("session_id IS NULL").drop("session_id", "device_id")
    write_snapshot(lost, output_root(spark, out_root), "samples_without_session")
    wide = session_features(placed.where("session_id IS NOT NULL"))
    wide = wide.join(small_side(sessions.select("session_id", "device_id")), "session_id")
    return to_long(wide, TRIP_FEATURES, keep=["device_id"], key="session_id")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) used by the tests to check the Spark jobs.

_DOUBLES = "Accuracy, Bearing, acceleration_x, acceleration_y, acceleration_z, gyro_x, gyro_y, gyro_z, second, Speed"

DEDUPLICATED_TELEMETRY_SQL = f"""
WITH t AS (
    SELECT bookingID, {", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in _DOUBLES.split(", "))}, recv_ts
    FROM telemetry),
g AS (SELECT *, count(*) AS repeats FROM t GROUP BY ALL),
v AS (
    SELECT *, bookingID = {STALE_KEY} OR second IS NULL AS alone,
           sum(repeats) OVER (PARTITION BY bookingID, second) AS versions,
           row_number() OVER (
               PARTITION BY bookingID, second
               ORDER BY recv_ts DESC, acceleration_x NULLS LAST, acceleration_y NULLS LAST, acceleration_z NULLS LAST,
                        gyro_x NULLS LAST, gyro_y NULLS LAST, gyro_z NULLS LAST, Speed NULLS LAST,
                        Accuracy NULLS LAST, Bearing NULLS LAST) AS version
    FROM g)
SELECT bookingID, {_DOUBLES}, recv_ts, CAST(CASE WHEN alone THEN repeats ELSE versions END AS BIGINT) AS copies
FROM v WHERE alone OR version = 1"""

_SESSION_SAMPLES_SQL = f"""(
    SELECT * REPLACE (second - min(CASE WHEN isnan(second) THEN NULL ELSE second END) OVER (PARTITION BY bookingID) AS second)
    FROM (
        SELECT t.* EXCLUDE (n) REPLACE (s.session_id AS bookingID)
        FROM (SELECT *, row_number() OVER () AS n FROM telemetry WHERE bookingID = {STALE_KEY}) t
        JOIN device_sessions s ON s.opened_at <= t.recv_ts AND (s.closed_at IS NULL OR t.recv_ts < s.closed_at)
        QUALIFY row_number() OVER (PARTITION BY t.n ORDER BY s.opened_at DESC, s.session_id DESC) = 1))"""

STALE_KEY_TRIPS_SQL = f"""
SELECT f.bookingID AS session_id, s.device_id, f.feature, f.value
FROM ({unpivot_sql(trip_features_sql(_SESSION_SAMPLES_SQL), TRIP_FEATURES)}) f
JOIN device_sessions s ON s.session_id = f.bookingID"""
