"""Per-group statistics of sensor channels, fused into as few passes as possible.

A statistic spec maps an input column to ``{stat: output_name}``. Supported stats:
``min max mean var std skew kurt mad count`` and quantiles written ``p<percent>``
(``p50``, ``p25``, ``p75``, ...). Definitions, over the group's non-NULL values with
repeats counted:

* ``var``/``std``: sample (n - 1) variance and its root, NULL for one value;
* ``skew`` = m3 / m2^1.5 and ``kurt`` = m4 / m2^2 - 3 from population central moments,
  NULL when m2 = 0;
* ``mad``: mean absolute deviation about the mean;
* quantiles: linear interpolation at position q * (n - 1) of the sorted values.

Groups are split by size. Ordinary groups take one exchange on the key: a window mean
(for ``mad``) and one aggregate share it. Quantiles are read from each group's sorted values,
which takes far less time than Spark's ``percentile`` and its table of counts. Groups above
the hot-key limit (for telemetry, a stale key collecting many devices) never land in one
task: their moments come from partial aggregation of the deviations from their few means,
which are broadcast, and their quantiles from the distributed sort in
:mod:`roadlens.operators.quantiles`.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.config import checkpoint_dir, small_side
from roadlens.operators.quantiles import ranked_quantiles, split_hot

Spec = Mapping[str, Mapping[str, str]]
_PLAIN = {"min": "min", "max": "max", "mean": "avg", "count": "count"}
_QUANTILE = re.compile(r"^p(\d+(?:\.\d+)?)$")


def quantile_of(stat: str) -> float | None:
    m = _QUANTILE.match(stat)
    return float(m.group(1)) / 100.0 if m else None


def _mean_name(column: str) -> str:
    return f"_mean__{column}"


def _quantile_list(stats: Mapping[str, str]) -> list[float]:
    return sorted({q for s in stats if (q := quantile_of(s)) is not None})


def _centred(c: str) -> dict[str, str]:
    """Moment statistics from the deviations ``x - mean``, whose sums are much cheaper per row than
    Spark's running moments. Equal values have no spread, whatever the rounding of their mean."""
    x, d = f"`{c}`", f"(`{c}` - `{_mean_name(c)}`)"
    n, spread = f"count({x})", f"min({x}) < max({x})"
    second = f"(CASE WHEN {spread} THEN sum({d} * {d}) WHEN {n} > 0 THEN 0D END)"
    var = f"(CASE WHEN {n} > 1 THEN {second} / ({n} - 1) END)"
    return {
        "mad": f"avg(abs({d}))",
        "var": var,
        "std": f"sqrt({var})",
        "skew": f"CASE WHEN {spread} THEN try_divide(sqrt({n}) * sum({d} * {d} * {d}), {second} * sqrt({second})) END",
        "kurt": f"CASE WHEN {spread} THEN try_divide({n} * sum({d} * {d} * {d} * {d}), {second} * {second}) - 3D END",
    }


def _centred_columns(spec: Spec) -> list[str]:
    return [c for c, stats in spec.items() if {"mad", "var", "std", "skew", "kurt"} & set(stats)]


def _moments(c: str, centred: bool) -> dict[str, str]:
    """The aggregate of each statistic of column ``c`` but quantiles."""
    return {s: f"{f}(`{c}`)" for s, f in _PLAIN.items()} | (_centred(c) if centred else {})


def _pick(ordered: str, q: float) -> str:
    """The quantile ``q`` of a sorted array, NULL if it is empty."""
    pos = f"({q!r}D * (size({ordered}) - 1))"
    low, high = (f"get({ordered}, cast({side}({pos}) as int))" for side in ("floor", "ceil"))
    between = f"(ceil({pos}) - {pos}) * {low} + ({pos} - floor({pos})) * {high}"
    return f"CASE WHEN {low} = {high} THEN {low} ELSE {between} END"


def _cold_stats(df: DataFrame, key: str, spec: Spec) -> DataFrame:
    """One exchange on ``key``: window means and a single fused aggregate.

    Expressions are SQL text, since hundreds of column objects take seconds to build, and
    streams build them for every micro-batch."""
    centred = _centred_columns(spec)
    if centred:
        df = df.selectExpr("*", *[f"avg(`{c}`) OVER (PARTITION BY `{key}`) AS `{_mean_name(c)}`" for c in centred])
    aggs: list[str] = []
    post: list[str] = []
    for c, stats in spec.items():
        ordered = f"`_q__{c}`"
        if any(quantile_of(s) is not None for s in stats):
            aggs.append(f"sort_array(collect_list(cast(`{c}` as double))) AS {ordered}")
        moments = _moments(c, c in centred)
        for stat, name in stats.items():
            q = quantile_of(stat)
            if q is None:
                aggs.append(f"{moments[stat]} AS `{name}`")
            post.append(f"`{name}`" if q is None else f"{_pick(ordered, q)} AS `{name}`")
    return df.groupBy(key).agg(*map(F.expr, aggs)).selectExpr(f"`{key}`", *post)


def _hot_stats(df: DataFrame, key: str, spec: Spec) -> DataFrame:
    """Statistics of oversized groups without gathering any group in one task."""
    centred = _centred_columns(spec)
    aggs: list[Column] = []
    names: list[str] = []
    for c, stats in spec.items():
        moments = _moments(c, c in centred)
        for stat, name in stats.items():
            if quantile_of(stat) is None:
                aggs.append(F.expr(moments[stat]).alias(name))
                names.append(name)
    # Partial aggregation combines each task's share of a group before the shuffle.
    rows = df
    if centred:
        checkpoint_dir(df.sparkSession)
        means = df.groupBy(key).agg(*[F.avg(c).alias(_mean_name(c)) for c in centred]).checkpoint()
        rows = df.join(small_side(means), key)
    out = rows.groupBy(key).agg(*aggs) if aggs else df.select(key).distinct()
    quantile_cols = [c for c, stats in spec.items() if _quantile_list(stats)]
    if quantile_cols:
        probs = sorted({q for c in quantile_cols for q in _quantile_list(spec[c])})
        stacked = df.select(
            key,
            F.explode(
                F.array(
                    *[F.struct(F.lit(c).alias("_ch"), F.col(c).cast("double").alias("_x")) for c in quantile_cols]
                )
            ).alias("_p"),
        ).select(key, "_p._ch", "_p._x")
        qv = ranked_quantiles(stacked, [key, "_ch"], "_x", probs)
        picks = []
        for c in quantile_cols:
            for stat, name in spec[c].items():
                q = quantile_of(stat)
                if q is not None:
                    picks.append(
                        F.max(F.when((F.col("_ch") == c) & (F.col("q") == q), F.col("value"))).alias(name)
                    )
                    names.append(name)
        out = out.join(qv.groupBy(key).agg(*picks), key, "left")
    return out.select(key, *names)


def grouped_stats(
    df: DataFrame, key: str, spec: Spec, hot_rows: int | None = None
) -> DataFrame:
    """One row per distinct ``key`` with every statistic of ``spec`` as a column.

    Output column order is the spec's order (channel, then statistic).
    """
    order = [name for stats in spec.values() for name in stats.values()]
    cold_rows, hot_rows_df = split_hot(df, key, hot_rows)
    cold = _cold_stats(cold_rows, key, spec).select(key, *order)
    if hot_rows_df is None:
        return cold
    heavy = _hot_stats(hot_rows_df, key, spec).select(key, *order)
    return cold.unionByName(heavy)
