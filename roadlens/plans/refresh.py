"""Incremental refresh of a stored trip feature table for samples that arrived late.

The table is a log of feature rows. The first build writes every trip, a refresh only the
trips that received samples since; readers take the newest rows of each trip.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.features import to_long, trip_features
from roadlens.schema import KEY, TRIP_FEATURES
from roadlens.sources import tables
from roadlens.streaming.batchlog import BatchLog, latest_per_key

DEFAULT_CUTOFF = dt.datetime(2026, 3, 20)
TABLE = "refreshed_trip_features"
_ROWS = "bookingID bigint, feature string, value double"


def _received_from(cutoff: dt.datetime):
    return F.col("recv_ts") >= F.lit(str(cutoff)).cast("timestamp_ntz")  # receive times have no zone


def build_features_before(spark: SparkSession, base: str, cutoff: dt.datetime, root: str) -> None:
    """Start the table below ``root`` from the samples received before ``cutoff``."""
    early = tables.telemetry(spark, base).where(~_received_from(cutoff))
    BatchLog(root, TABLE).write(to_long(trip_features(early), TRIP_FEATURES), 0)


def refresh_features(spark: SparkSession, base: str, cutoff: dt.datetime, root: str) -> DataFrame:
    """The feature table with all samples received so far, ``touched`` where a trip has some
    from ``cutoff`` on.

    Only touched trips are computed and written. A rerun with the same cutoff replaces its
    own rows, so the table stays as it is.
    """
    samples = tables.telemetry(spark, base)
    touched = samples.where(_received_from(cutoff)).select(KEY).distinct()
    log, batch = BatchLog(root, TABLE), int((cutoff - dt.datetime(1970, 1, 1)).total_seconds())
    log.write(to_long(trip_features(samples.join(touched, KEY, "left_semi")), TRIP_FEATURES), batch)
    table = latest_per_key(log.read(spark, _ROWS, upto=batch), KEY)
    return table.select(KEY, "feature", "value", (F.col("batch_id") == batch).alias("touched"))
