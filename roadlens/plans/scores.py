"""Publishing stored scoring runs for readers of one table name."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.config import output_root
from roadlens.sources import tables
from roadlens.sources.publishing import Publication


def publish_scoring_runs(spark: SparkSession, base: str, out_root: str | None = None, table: str = "danger_scores") -> DataFrame:
    """Publish every scoring run under ``table``, oldest first, then withdraw the last one.

    Returns what a reader of the name finds after each of these steps, numbered from 1: the newest
    row of each trip in exactly one run.
    """
    stored = tables.trip_predictions(spark, base)
    newest = F.max(F.struct("scored_at", "probability", "prediction")).alias("_row")  # NULL ranks lowest
    runs = stored.groupBy("model_tag", "bookingID").agg(newest)
    runs = runs.select("bookingID", "model_tag", "_row.prediction", "_row.probability", "_row.scored_at")
    published = Publication(spark, table, f"{output_root(spark, out_root)}/published-{uuid.uuid4().hex}")
    readings = []
    for run in stored.groupBy("model_tag").agg(F.min("scored_at").alias("at")).orderBy("at", "model_tag").collect():
        published.publish(run["model_tag"], runs.where(F.col("model_tag") == run["model_tag"]))
        readings.append(published.read())
    if not readings:
        return runs.select(F.lit(1).alias("reading"), "*")
    published.withdraw()
    found = None
    for i, reading in enumerate([*readings, published.read()], 1):
        reading = reading.select(F.lit(i).alias("reading"), "*")
        found = reading if found is None else found.union(reading)
    return found
