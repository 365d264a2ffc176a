"""Data-quality profiles: shapes, missing cells, ranges, distributions and correlations.

Every report is a handful of global aggregates (partial aggregation on each task, one
small final merge); exact quantiles sort only the values near each quantile
(:mod:`roadlens.operators.quantiles`), never a whole column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from roadlens.functions.columns import is_missing
from roadlens.operators.quantiles import column_quantiles
from roadlens.schema import KEY

# Cardinalities below this are counted exactly after the sketch has sized them.
EXACT_DISTINCT_BELOW = 1_500


def _missing(df: DataFrame, c: str) -> Column:
    dt = df.schema[c].dataType
    return is_missing(c) if isinstance(dt, (DoubleType, FloatType)) else F.col(c).isNull()


def table_shape(tables: Mapping[str, DataFrame], key: str = KEY) -> DataFrame:
    """``(table_name, rows, columns, distinct_keys)`` for each named table."""
    parts = [
        df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            F.lit(len(df.columns)).alias("columns"),
            F.count_distinct(key).alias("distinct_keys"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_distinct_keys(tables: Mapping[str, DataFrame], key: str = KEY, rsd: float = 0.01) -> DataFrame:
    """``(table_name, approx_trips)``: a HyperLogLog++ estimate per table; small
    cardinalities, where an exact count is cheap, are counted exactly."""
    rows = []
    spark = None
    for name, df in tables.items():
        spark = df.sparkSession
        est = df.agg(F.approx_count_distinct(key, rsd).alias("n")).first()["n"]
        if est < EXACT_DISTINCT_BELOW:
            est = df.agg(F.count_distinct(key).alias("n")).first()["n"]
        rows.append((name, int(est)))
    return spark.createDataFrame(rows, "table_name string, approx_trips bigint")


def missing_values(df: DataFrame) -> DataFrame:
    """``(column_name, missing, percent)`` for columns with a NULL or NaN, most missing first
    (ties by name); percent is rounded half-even to one decimal."""
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(_missing(df, c)).alias(c) for c in cols],
    )
    long = counts.unpivot(["_total"], cols, "column_name", "missing")
    return (
        long.where(F.col("missing") > 0)
        .select(
            "column_name",
            F.col("missing").cast("long").alias("missing"),
            F.bround(F.col("missing") * 100.0 / F.col("_total"), 1).alias("percent"),
        )
        .orderBy(F.col("missing").desc(), F.col("column_name").asc())
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of each column (as doubles)."""
    x = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    moments = x.agg(
        *[
            F.struct(
                F.count(c).alias("count"),
                F.avg(c).alias("mean"),
                F.stddev_samp(c).alias("std"),
                F.min(c).alias("min"),
                F.max(c).alias("max"),
            ).alias(c)
            for c in columns
        ]
    )
    moments = moments.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("m")) for c in columns])).alias("r")
    ).select("r.column_name", "r.m.*")
    q = column_quantiles(x, columns, [0.25, 0.5, 0.75]).groupBy("column_name").agg(
        *[F.max(F.when(F.col("q") == p, F.col("value"))).alias(n) for p, n in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]]
    )
    return moments.join(q, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def channel_summary(df: DataFrame, channels: Sequence[str], approx_accuracy: int | None = None) -> DataFrame:
    """Per channel: min, max, median, mean, p25, p75.

    Exact quantiles by default; with ``approx_accuracy`` the quartiles come from Spark's
    mergeable quantile sketch (rank error at most n / accuracy) in the same single pass.
    """
    x = df.select(*[F.col(c).cast("double").alias(c) for c in channels])
    base = [F.min, F.max, F.avg]
    if approx_accuracy:
        aggs = [
            F.struct(
                *[f(c).alias(n) for f, n in zip(base, ["min", "max", "mean"])],
                F.percentile_approx(c, [0.25, 0.5, 0.75], approx_accuracy).alias("q"),
            ).alias(c)
            for c in channels
        ]
        one = x.agg(*aggs)
        rows = one.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("channel"), F.col(c).alias("m")) for c in channels])).alias("r")
        )
        return rows.select(
            "r.channel",
            "r.m.min",
            "r.m.max",
            F.col("r.m.q")[1].alias("median"),
            "r.m.mean",
            F.col("r.m.q")[0].alias("p25"),
            F.col("r.m.q")[2].alias("p75"),
        )
    d = describe(x, channels)
    return d.select(
        F.col("column_name").alias("channel"),
        "min",
        "max",
        F.col("p50").alias("median"),
        "mean",
        "p25",
        "p75",
    )


def value_bounds(dictionary: DataFrame, columns: Sequence[str], max_rows: int = 10_000) -> dict[str, tuple]:
    """``{column: (valid_min, valid_max, unit)}`` from the sensor dictionary.

    The dictionary has one row per telemetry column and does not grow with the data; its
    size is still checked before it is brought to the driver.
    """
    rows = dictionary.where(F.col("column_name").isin(list(columns))).limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError("sensor dictionary is unexpectedly large")
    return {r["column_name"]: (r["valid_min"], r["valid_max"], r["unit"]) for r in rows}


def _nan_free(v):
    return None if v is None or v != v else float(v)


def out_of_range(c: str, lo, hi) -> Column:
    """True when a non-missing value lies outside [lo, hi]; NULL bounds do not bound."""
    x = F.col(c)
    present = x.isNotNull() & ~F.isnan(x)
    cond = F.lit(False)
    if _nan_free(lo) is not None:
        cond = cond | (present & (x < F.lit(float(lo))))
    if _nan_free(hi) is not None:
        cond = cond | (present & (x > F.lit(float(hi))))
    return cond


def range_report(telemetry_raw: DataFrame, bounds: Mapping[str, tuple]) -> DataFrame:
    """Per dictionary column: rows, NULL/NaN values, values below min and above max."""
    cols = [c for c in bounds if isinstance(telemetry_raw.schema[c].dataType, DoubleType)] if bounds else []
    aggs = []
    for c in cols:
        lo, hi, unit = bounds[c]
        lo, hi = _nan_free(lo), _nan_free(hi)
        x = F.col(c)
        present = x.isNotNull() & ~F.isnan(x)
        aggs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(unit).alias("unit"),
                F.count(F.lit(1)).alias("rows"),
                F.count_if(~present).alias("nulls"),
                (F.count_if(present & (x < F.lit(lo))) if lo is not None else F.lit(0).cast("long")).alias("below_min"),
                (F.count_if(present & (x > F.lit(hi))) if hi is not None else F.lit(0).cast("long")).alias("above_max"),
            ).alias(c)
        )
    one = telemetry_raw.agg(*aggs)
    return one.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("r")).select("r.*")


def _comoment_kernel(columns: list[str], shift: list[float]):
    """Per-partition co-moment sums over pairwise-complete rows (NumPy inside the task)."""

    def kernel(batches):
        import numpy as np
        import pandas as pd

        k = len(columns)
        c = np.asarray(shift, dtype="float64")
        n = np.zeros((k, k))
        s = np.zeros((k, k))
        ss = np.zeros((k, k))
        xy = np.zeros((k, k))
        for b in batches:
            x = b[columns].to_numpy(dtype="float64", na_value=np.nan)
            m = (~np.isnan(x)).astype("float64")
            xc = np.where(m > 0, x - c, 0.0)
            n += m.T @ m
            s += xc.T @ m
            ss += (xc * xc).T @ m
            xy += xc.T @ xc
        yield pd.DataFrame(
            {"n": [n.ravel()], "s": [s.ravel()], "ss": [ss.ravel()], "xy": [xy.ravel()]}
        )

    return kernel


def abs_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(col_a, col_b, abs_corr)`` for every ordered pair, diagonal included.

    Pearson correlation over rows where both values are present (pairwise complete);
    NULL with fewer than two such rows or a constant side. Each task reduces its rows to
    four k x k co-moment matrices (count, sum, sum of squares, cross products, after a
    per-column shift for numerical stability); Spark sums them element-wise, so only
    O(k^2) numbers per task leave it, whatever the number of rows.
    """
    import numpy as np

    columns = list(columns)
    k = len(columns)
    x = df.select(*[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) for c in columns])
    shift_row = x.agg(*[F.avg(c).alias(c) for c in columns]).first()
    shift = [float(shift_row[c]) if shift_row[c] is not None else 0.0 for c in columns]
    schema = "n array<double>, s array<double>, ss array<double>, xy array<double>"
    parts = x.mapInPandas(_comoment_kernel(columns, shift), schema)
    cells = parts.select(
        F.posexplode(F.arrays_zip("n", "s", "ss", "xy")).alias("idx", "v")
    ).groupBy("idx").agg(
        *[F.sum(f"v.{m}").alias(m) for m in ("n", "s", "ss", "xy")]
    )
    # k * k summed cells: a bounded summary, turned into correlations on the driver.
    got = {r["idx"]: r for r in cells.collect()}
    n = np.zeros((k, k))
    s = np.zeros((k, k))
    ss = np.zeros((k, k))
    xy = np.zeros((k, k))
    for idx, r in got.items():
        i, j = divmod(idx, k)
        n[i, j], s[i, j], ss[i, j], xy[i, j] = r["n"], r["s"], r["ss"], r["xy"]
    rows = []
    for i in range(k):
        for j in range(k):
            m = n[i, j]
            value = None
            if m >= 2:
                sa, sb = s[i, j], s[j, i]
                sxx = ss[i, j] - sa * sa / m
                syy = ss[j, i] - sb * sb / m
                sxy = xy[i, j] - sa * sb / m
                scale_a = max(ss[i, j], 1e-300)
                scale_b = max(ss[j, i], 1e-300)
                if sxx > 1e-12 * scale_a and syy > 1e-12 * scale_b:
                    value = 1.0 if i == j else float(min(1.0, abs(sxy) / np.sqrt(sxx * syy)))
            rows.append((columns[i], columns[j], value))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, abs_corr double")
