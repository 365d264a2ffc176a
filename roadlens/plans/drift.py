"""Check before scoring: have trip features moved since the model's trips were recorded?"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.drift import feature_drift
from roadlens.operators.features import to_long, trip_features
from roadlens.plans.features import TRIP_FEATURE_TABLE_SQL
from roadlens.schema import KEY, TRIP_FEATURES
from roadlens.sources import tables

DEFAULT_CUTOFF = dt.datetime(2026, 3, 20)


def trip_feature_drift(spark: SparkSession, base: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Per feature: medians of the trips that began to arrive before ``cutoff`` and of those
    since, and the largest gap between their distributions (0 alike, 1 fully apart).

    Values are rounded to 9 decimals, so that rounding errors do not tell equal ones apart."""
    samples = tables.telemetry(spark, base)
    start = F.lit(str(cutoff)).cast("timestamp_ntz")  # receive times have no zone
    groups = samples.groupBy(KEY).agg((F.min("recv_ts") >= start).alias("is_new"))
    long = to_long(trip_features(samples), TRIP_FEATURES).withColumn("value", F.round("value", 9))
    return feature_drift(long.join(groups, KEY), TRIP_FEATURES)


# Reference SQL (DuckDB) used by the tests to check the Spark job.
TRIP_FEATURE_DRIFT_SQL = f"""
WITH g AS (SELECT bookingID, min(recv_ts) >= TIMESTAMP '{DEFAULT_CUTOFF}' AS is_new FROM telemetry GROUP BY bookingID),
f AS (SELECT feature, round(value, 9) AS value, is_new FROM ({TRIP_FEATURE_TABLE_SQL}) t JOIN g USING (bookingID)),
m AS (
    SELECT feature, count(value) FILTER (NOT is_new) AS trips_old, count(value) FILTER (is_new) AS trips_new,
           median(value) FILTER (NOT is_new) AS median_old, median(value) FILTER (is_new) AS median_new
    FROM f GROUP BY feature),
c AS (
    SELECT DISTINCT feature, value,
           count(*) FILTER (NOT is_new) OVER w AS below_old, count(*) FILTER (is_new) OVER w AS below_new
    FROM f WHERE value IS NOT NULL
    WINDOW w AS (PARTITION BY feature ORDER BY value))
SELECT m.*, max(abs(below_old / nullif(trips_old, 0) - below_new / nullif(trips_new, 0))) AS ks
FROM m LEFT JOIN c USING (feature) GROUP BY ALL"""
