"""Profiles of single days that merge into profiles of any longer time.

A day is kept as counts, sums, extremes and sketches (KLL for quantiles, theta for distinct
trips). Merging them gives what one profile of all the days' rows would give, so a longer
period never needs the samples again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.schema import KEY

#: Size of the quantile sketches; ranks are off by about 0.2 % of the values.
KLL_SIZE = 1600
#: Distinct trips are exact up to 2 to this power, then off by about 1 %.
THETA_BITS = 14
QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}


def profile_days(samples: DataFrame, columns: list[str], received: str = "recv_ts") -> DataFrame:
    """One row per day of ``received``: ``(day, rows, trips, columns)``, the last an array with the
    profile of each column. Missing values must be NULL."""
    profiles = [
        F.struct(
            F.lit(c).alias("column_name"), F.count(c).alias("n"), F.min(c).alias("min"), F.max(c).alias("max"),
            F.sum(c).alias("sum"), F.kll_sketch_agg_double(c, KLL_SIZE).alias("sketch"),
        )
        for c in columns
    ]
    return samples.groupBy(F.to_date(received).alias("day")).agg(
        F.count("*").alias("rows"), F.theta_sketch_agg(KEY, THETA_BITS).alias("trips"), F.array(*profiles).alias("columns")
    )


def _quantile(name: str, q: float) -> Column:
    return F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q))).alias(name)


def trailing_profiles(days: DataFrame, width: int = 7) -> DataFrame:
    """For every profiled day and column, the profile of the ``width`` calendar days that end on it."""
    ends = days.select(F.col("day").alias("end"))
    reach = F.explode(F.sequence("day", F.date_add("day", width - 1))).alias("end")
    parts = days.select(reach, "rows", "trips", "columns").join(ends, "end")
    whole = parts.groupBy("end").agg(
        F.sum("rows").alias("rows"), F.theta_sketch_estimate(F.theta_union_agg("trips", THETA_BITS)).alias("trips")
    )
    columns = parts.select("end", F.inline("columns")).groupBy("end", "column_name").agg(
        F.sum("n").alias("n"), F.min("min").alias("min"), F.max("max").alias("max"), F.sum("sum").alias("sum"),
        F.kll_merge_agg_double(F.when(F.col("n") > 0, F.col("sketch")), KLL_SIZE).alias("sketch"),
    )
    return columns.join(whole, "end").select(
        F.col("end").alias("day"), "column_name", "rows", (F.col("rows") - F.col("n")).alias("missing"), "min", "max",
        F.try_divide("sum", "n").alias("mean"), *[_quantile(name, q) for name, q in QUARTILES.items()], "trips",
    )
