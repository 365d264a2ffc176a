"""Watching the sensors over time from stored daily profiles."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.config import output_root
from roadlens.operators import dayprofiles
from roadlens.schema import MEASURES
from roadlens.sources import sinks, tables

DAY_PROFILES = "telemetry_day_profiles"


def store_day_profiles(spark: SparkSession, base: str, out_root: str | None = None, since: datetime.date | None = None) -> DataFrame:
    """Profile telemetry by the day it was received, store the profiles and return them.

    since: read only samples received from this day on, and take the profiles of earlier days
    from the last run.
    """
    root, samples = output_root(spark, out_root), tables.telemetry(spark, base)
    if since is not None:
        samples = samples.where(F.col("recv_ts") >= F.lit(since).cast("timestamp_ntz"))
    days = dayprofiles.profile_days(samples, MEASURES)
    if since is not None:
        days = days.unionByName(sinks.read_latest(spark, root, DAY_PROFILES).where(F.col("day") < F.lit(since)))
    return spark.read.parquet(sinks.write_snapshot(days, root, DAY_PROFILES))


def rolling_week_profile(spark: SparkSession, base: str, out_root: str | None = None, since: datetime.date | None = None) -> DataFrame:
    """For every day and telemetry column, what the last seven days looked like: rows, missing
    values, range, mean, quartiles and number of trips. Only stored daily profiles are merged;
    ``since`` says from which day on samples are new (see ``store_day_profiles``)."""
    return dayprofiles.trailing_profiles(store_day_profiles(spark, base, out_root, since))
