"""Ranks and exact quantiles that scale: no group is ever gathered into one task.

``range_numbered`` numbers the rows of each group in a sort order with a range
partitioning on (group, order), so a group larger than a task's share is spread over
several tasks. Each row learns its position from per-partition block counts (a table of
at most ``partitions + groups`` rows). It serves the few oversized groups of a table
(``split_hot``) and global ranks; ordinary groups use a plain window. Quantiles of oversized
groups and of whole columns sort only the values near each quantile.

Quantiles interpolate linearly between the order statistics at position ``q * (n - 1)``,
the same definition as Spark's ``percentile`` aggregate. Per-trip jobs read them from the
sorted values of groups known to be small.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.config import checkpoint_dir, hot_key_rows, shuffle_partitions, small_side

# Above this many hot keys the split uses joins instead of an IN-list filter.
_MAX_INLIST_KEYS = 10_000


def interpolate(lo_v: Column, hi_v: Column, pos: Column, lo: Column, hi: Column) -> Column:
    """Linear interpolation between the order statistics at ranks ``lo`` and ``hi``."""
    return (
        F.when(lo == hi, lo_v)
        .when(lo_v == hi_v, lo_v)
        .otherwise((hi - pos) * lo_v + (pos - lo) * hi_v)
    )


def range_numbered(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    seq: str = "seq",
    num_partitions: int | None = None,
    with_size: str | None = None,
) -> DataFrame:
    """Adds ``seq``: the 0-based position of each row within its group in ``order``.

    Rows are range-partitioned on (groups, order) and sorted within partitions; a row id
    increasing along each partition, minus the first id of the row's (partition, group)
    block, plus the sizes of the group's blocks in earlier partitions, gives the position.
    The sorted data is checkpointed so both passes see one layout. ``with_size`` also
    attaches the group's row count. Group columns must not be NULL.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    groups = list(groups)
    parts = num_partitions or shuffle_partitions(spark)
    sort_cols = [F.col(g) for g in groups] + list(order)
    ordered = (
        df.repartitionByRange(parts, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    blocks = ordered.groupBy("_pid", *groups).agg(
        F.count(F.lit(1)).alias("_c"), F.min("_rid").alias("_r0")
    )
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_off", F.coalesce(F.sum("_c").over(earlier), F.lit(0)))
    if with_size:
        blocks = blocks.withColumn(with_size, F.sum("_c").over(Window.partitionBy(*groups)))
    keep = ["_pid", *groups, "_off", "_r0"] + ([with_size] if with_size else [])
    out = ordered.join(small_side(blocks.select(*keep)), ["_pid", *groups])
    out = out.withColumn(seq, (F.col("_off") + F.col("_rid") - F.col("_r0")).cast("long"))
    return out.drop("_pid", "_rid", "_off", "_r0")


def ranked_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    probs: Sequence[float],
    num_partitions: int | None = None,
    accuracy: int = 1_000,
) -> DataFrame:
    """Exact quantiles of ``value`` per group, by a distributed sort of the values near them,
    at most about ``6 / accuracy`` of the group for each.

    Returns ``(*groups, q, value)`` for every group with at least one non-NULL value and
    every requested ``q``. Group columns must not be NULL.
    """
    checkpoint_dir(df.sparkSession)
    groups = list(groups)
    data = df.select(*[F.col(g) for g in groups], F.col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull()
    )
    ranges = _quantile_ranges(data, groups, probs, accuracy)
    v, low, high = F.col("_v"), F.col("_low"), F.col("_high")
    inside = (low.isNull() | (v > low)) & (high.isNull() | (v < high))
    near = data.join(small_side(ranges), groups).where(inside).select(*groups, "_q", "_v")
    numbered = range_numbered(near, [*groups, "_q"], [v], "_rank", num_partitions)

    def at(rank: str) -> Column:
        ranked = F.max(F.when(F.col("_rank") == F.col(rank) - F.col("_upto_low"), v))
        return F.when(F.col(rank) < F.col("_upto_low"), low).when(F.col(rank) >= F.col("_below_high"), high).otherwise(ranked)

    found = ranges.join(numbered, [*groups, "_q"], "left").groupBy(*ranges.columns).agg(at("_lo").alias("_lo_v"), at("_hi").alias("_hi_v"))
    result = interpolate(F.col("_lo_v"), F.col("_hi_v"), F.col("_pos"), F.col("_lo"), F.col("_hi"))
    return found.select(*groups, F.col("_q").alias("q"), result.alias("value"))


def _quantile_ranges(data: DataFrame, groups: list[str], probs: Sequence[float], accuracy: int) -> DataFrame:
    """For each group and quantile of ``_v``: its position and the order statistics ``_lo`` and
    ``_hi`` around it, all of which lie between the values ``_low`` and ``_high``.

    ``_upto_low`` values are at most ``_low`` and ``_below_high`` are less than ``_high``, so only
    the few between them need sorting, however often a value repeats. The limits come from a
    mergeable sketch; they are NULL at the ends of a group, and where they miss the quantile.
    """
    margin = 2.0 / accuracy
    edges = [min(1.0, max(0.0, q + side)) for q in probs for side in (-margin, margin)]
    sketch = data.groupBy(*groups).agg(F.count("*").alias("_n"), F.percentile_approx("_v", edges, accuracy).alias("_e")).checkpoint()
    v, counts = F.col("_v"), []
    for i, q in enumerate(probs):
        low = F.col("_e")[2 * i] if q > margin else F.lit(None).cast("double")
        high = F.col("_e")[2 * i + 1] if q < 1 - margin else F.lit(None).cast("double")
        counts.append(F.struct(
            F.lit(float(q)).alias("_q"), F.first(low).alias("_low"), F.first(high).alias("_high"),
            F.count_if(v < low).alias("_below_low"), F.count_if(v <= low).alias("_upto_low"),
            F.count_if((v < high) | high.isNull()).alias("_below_high"), F.count_if((v <= high) | high.isNull()).alias("_upto_high"),
        ))
    counted = data.join(small_side(sketch), groups).groupBy(*groups, "_n").agg(F.array(*counts).alias("_r"))
    found = counted.select(*groups, "_n", F.inline("_r")).withColumn("_pos", F.col("_q") * (F.col("_n") - 1))
    found = found.withColumn("_lo", F.floor("_pos")).withColumn("_hi", F.ceil("_pos"))
    hit = (F.col("_below_low") <= F.col("_lo")) & (F.col("_hi") < F.col("_upto_high"))
    return found.select(
        *groups, "_q", "_pos", "_lo", "_hi",
        F.when(hit, F.col("_low")).alias("_low"),
        F.when(hit, F.col("_high")).alias("_high"),
        F.when(hit, F.col("_upto_low")).otherwise(0).alias("_upto_low"),
        F.when(hit, F.col("_below_high")).otherwise(F.col("_n")).alias("_below_high"),
    ).checkpoint()


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float], accuracy: int = 10_000
) -> DataFrame:
    """Exact quantiles of whole columns: ``(column_name, q, value)``, no row for a column
    without values.

    A mergeable sketch first gives a narrow range around each quantile. Then the values below
    the range are counted, and only those inside it, about ``4 / accuracy`` of the column, are
    grouped by value and sorted. A value that fills half the column is therefore one row. Should
    a range miss its quantile, the whole column is taken instead.
    """
    x = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    margin = 2.0 / accuracy
    edges = [min(1.0, max(0.0, q + side)) for q in probs for side in (-margin, margin)]
    sketch = x.agg(*[F.percentile_approx(c, edges, accuracy).alias(c) for c in columns]).first()
    ranges = []  # (column, quantile, lowest and highest value of its range)
    for c in columns:
        for i, q in enumerate(probs):
            low, high = sketch[c][2 * i : 2 * i + 2] if sketch[c] else (0.0, 0.0)
            ranges.append((c, float(q), low if q > margin else -math.inf, high if q < 1 - margin else math.inf))
    counted = x.agg(
        *[F.count(c).alias(f"n_{c}") for c in columns],
        *[F.count_if(F.col(c) < low).alias(f"below_{i}") for i, (c, _, low, _) in enumerate(ranges)],
        *[F.count_if(F.col(c).between(low, high)).alias(f"inside_{i}") for i, (c, _, low, high) in enumerate(ranges)],
    ).first()
    targets, inside = [], []
    for i, (c, q, low, high) in enumerate(ranges):
        n, below = counted[f"n_{c}"], counted[f"below_{i}"]
        if n == 0:
            continue
        pos = q * (n - 1)
        if not below <= math.floor(pos) <= math.ceil(pos) < below + counted[f"inside_{i}"]:
            low, high, below = -math.inf, math.inf, 0
        targets.append((i, c, q, pos - below, math.floor(pos) - below, math.ceil(pos) - below))
        inside.append(F.when(F.col(c).between(low, high), F.struct(F.lit(i).alias("_i"), F.col(c).alias("_v"))))
    wanted = df.sparkSession.createDataFrame(
        targets, "_i int, column_name string, q double, _pos double, _lo long, _hi long"
    )
    if not targets:
        return wanted.select("column_name", "q", F.lit(None).cast("double").alias("value"))
    values = x.select(F.explode(F.array_compact(F.array(*inside))).alias("_p")).groupBy("_p._i", "_p._v").agg(F.count("*").alias("_n"))
    run = running_totals(values, ["_i"], [F.col("_v").asc()], ["_n"]).join(F.broadcast(wanted), "_i")
    at = [F.min(F.when(F.col("cum__n") > F.col(rank), F.col("_v"))).alias(f"{rank}_v") for rank in ("_lo", "_hi")]
    found = run.groupBy("column_name", "q", "_pos", "_lo", "_hi").agg(*at)
    value = interpolate(F.col("_lo_v"), F.col("_hi_v"), F.col("_pos"), F.col("_lo"), F.col("_hi"))
    return found.select("column_name", "q", value.alias("value"))


def hot_keys(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Keys with more than ``limit`` rows (a partially aggregated count over the key column)."""
    return df.groupBy(key).count().where(F.col("count") > limit).select(key)


def split_hot(
    df: DataFrame, key: str, hot_rows: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """``(ordinary rows, rows of oversized keys or None)``.

    A key is oversized above ``hot_rows`` rows (default: the ``roadlens.hotKey.rows``
    setting). The hot-key list is small by construction; up to a bound it becomes an
    IN-list filter pushed to the scan, beyond it a size-checked semi/anti join.
    """
    limit = hot_key_rows(df.sparkSession) if hot_rows is None else hot_rows
    hot = hot_keys(df, key, limit)
    n_hot = hot.count()
    if n_hot == 0:
        return df, None
    if n_hot <= _MAX_INLIST_KEYS:
        keys = [r[0] for r in hot.collect()]
        is_hot = F.col(key).isin(keys)
        return df.where(~is_hot), df.where(is_hot)
    side = small_side(hot)
    return df.join(side, key, "left_anti"), df.join(side, key, "left_semi")


def number_rows(
    df: DataFrame, key: str, order: Sequence[Column], seq: str = "seq", hot_rows: int | None = None
) -> DataFrame:
    """``row_number() - 1`` within ``key`` in ``order``, safe for oversized keys.

    Ordinary keys use one window (one exchange on the key); keys above the hot-key limit
    are numbered by the range-partitioned sort instead of a single task.
    """
    cold, hot = split_hot(df, key, hot_rows)
    w = Window.partitionBy(key).orderBy(*order)
    numbered = cold.withColumn(seq, (F.row_number().over(w) - 1).cast("long"))
    if hot is None:
        return numbered
    return numbered.unionByName(range_numbered(hot, [key], order, seq))


def running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    values: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Adds, per group in ``order``, inclusive running sums ``cum_<v>`` of each value
    column and the 0-based position ``pos``.

    A distributed prefix sum: rows are range-partitioned on (groups, order) and sorted;
    per-partition totals (one small row per partition and group) give each block its
    offset, and a window within each range partition adds the local running sum. No task
    holds more than its range, however large a group is.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    groups = list(groups)
    parts = num_partitions or shuffle_partitions(spark)
    sort_cols = [F.col(g) for g in groups] + list(order)
    ordered = (
        df.repartitionByRange(parts, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    blocks = ordered.groupBy("_pid", *groups).agg(
        F.count(F.lit(1)).alias("_c"),
        F.min("_rid").alias("_r0"),
        *[F.sum(v).alias(f"_s_{v}") for v in values],
    )
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "_pid",
        *groups,
        "_r0",
        F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_s_{v}").over(earlier), F.lit(0)).alias(f"_o_{v}") for v in values],
    )
    local = Window.partitionBy("_pid", *groups).orderBy("_rid").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = ordered.join(small_side(blocks), ["_pid", *groups])
    out = out.select(
        *[c for c in df.columns],
        (F.col("_off") + F.col("_rid") - F.col("_r0")).cast("long").alias("pos"),
        *[(F.col(f"_o_{v}") + F.sum(v).over(local)).alias(f"cum_{v}") for v in values],
    )
    return out
