"""Reproducible trip sampling, holdout splits and stratified folds.

Every draw orders trips by a seeded hash of (seed, purpose, key), with the key breaking
ties, so membership depends only on the parameters, never on partitioning or row order.
Exact-size cuts (``ceil(test_size * n)`` test trips, folds within one trip of each other)
rank trips with the range-partitioned numbering of :mod:`roadlens.operators.quantiles`,
so no single task ever ranks all trips.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.columns import seeded_hash
from roadlens.operators.quantiles import range_numbered
from roadlens.schema import KEY, LABEL


def exact_ceil(fraction: float, n: int) -> int:
    """``ceil(fraction * n)`` in decimal arithmetic (0.2 * 90 is 18, not 18.000000000000004)."""
    return int(math.ceil(Decimal(str(fraction)) * n))


def sample_keys(keys: DataFrame, n: int, seed: int, purpose: str = "sample") -> DataFrame:
    """Exactly ``min(n, distinct keys)`` keys without replacement (a top-n by seeded hash)."""
    distinct = keys.select(KEY).distinct()
    h = seeded_hash(seed, purpose)
    return distinct.orderBy(h, F.col(KEY)).limit(int(n)).select(KEY)


def sample_per_class(trips: DataFrame, n: int, seed: int, purpose: str = "per_class") -> DataFrame:
    """``min(n, class size)`` trips of each label; ``trips`` holds (bookingID, label)."""
    h = seeded_hash(seed, purpose)
    labels = [r[0] for r in trips.select(LABEL).distinct().limit(1001).collect()]
    if len(labels) > 1000:
        raise ValueError("too many label values for per-class sampling")
    parts = [
        trips.where(F.col(LABEL) == v).orderBy(h, F.col(KEY)).limit(int(n)).select(KEY, LABEL)
        for v in labels
    ]
    if not parts:
        return trips.select(KEY, LABEL).limit(0)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def holdout_split(trips: DataFrame, test_size: float = 0.2, seed: int = 1234) -> DataFrame:
    """``(bookingID, label, split)``: exactly ``ceil(test_size * n)`` trips are 'test'."""
    trips = trips.select(KEY, LABEL)
    n = trips.count()
    n_test = exact_ceil(test_size, n)
    ranked = range_numbered(
        trips.withColumn("_h", seeded_hash(seed, "holdout")).withColumn("_g", F.lit(0)),
        ["_g"],
        [F.col("_h"), F.col(KEY)],
        "_rank",
    )
    split = F.when(F.col("_rank") < n_test, F.lit("test")).otherwise(F.lit("train"))
    return ranked.select(KEY, LABEL, split.alias("split"))


def stratified_folds(trips: DataFrame, k: int = 5, seed: int = 1234) -> DataFrame:
    """``(bookingID, label, fold)``: within each label the seeded order deals trips to
    folds 0..k-1 in turn, so fold sizes per label differ by at most one."""
    trips = trips.select(KEY, LABEL)
    ranked = range_numbered(
        trips.withColumn("_h", seeded_hash(seed, "folds")), [LABEL], [F.col("_h"), F.col(KEY)], "_rank"
    )
    return ranked.select(KEY, LABEL, F.pmod(F.col("_rank"), F.lit(k)).cast("int").alias("fold"))
