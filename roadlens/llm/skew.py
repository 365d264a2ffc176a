"""Joins in which a few keys may hold a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than one row in so many is hot, so there are never more hot keys than this.
MOST_HOT_KEYS = 1000


def join_facts(rows: DataFrame, facts: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join of ``rows`` with ``facts``, which has one row for each key.

    The facts of hot keys are broadcast, so rows of one key spread over all tasks; other keys
    are joined by a shuffle. Both frames are read several times, so they should be stored ones.
    """
    on = list(on)
    total = rows.count()
    hot = rows.groupBy(*on).agg(F.count("*").alias("_n")).where(F.col("_n") * MOST_HOT_KEYS > total).where(F.col("_n") > MOST_HOT_KEYS)
    keys = [tuple(r) for r in hot.select(*on).collect()]
    if not keys:
        return rows.join(facts, on)
    hot = F.broadcast(rows.sparkSession.createDataFrame(keys, facts.select(*on).schema))
    spread = rows.join(F.broadcast(facts.join(hot, on, "left_semi")), on)
    return spread.unionByName(rows.join(hot, on, "left_anti").join(facts, on))
