"""Mix sources to target weights by Poisson replication.

Each document is repeated a Poisson-distributed number of times whose mean is the
repetition rate its source needs to reach its target share; then all copies are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens import config


def repetition_rates(
    docs: DataFrame, weights: Mapping[str, float] | None = None, *, source: str = "source", text: str = "text",
    smoothing: float = 0.7, epochs: float = 1.0,
) -> DataFrame:
    """One row per source: ``source``, its size in characters and the mean ``rate`` of copies.

    weights: target share of each source in the mixture's characters; sources that it doesn't
    name get rate 0. By default a source's share is its size to the power ``smoothing``, which
    lifts small sources. The mixture has ``epochs`` times the characters of the input in
    expectation. Documents without source form a source of their own; empty ones have size 1.
    """
    size = F.sum(F.greatest(F.coalesce(F.char_length(text), F.lit(0)), F.lit(1)).cast("double"))
    sizes = docs.groupBy(F.col(source).alias("source")).agg(size.alias("size"))
    if weights is None:
        sizes = sizes.withColumn("target", F.pow("size", F.lit(smoothing)))
    else:
        shares = docs.sparkSession.createDataFrame(list(weights.items()), "source string, target double")
        sizes = sizes.join(shares, "source", "left").withColumn("target", F.coalesce("target", F.lit(0.0)))
    whole = Window.partitionBy(F.lit(0))  # one row per source
    share = F.try_divide("target", F.sum("target").over(whole))
    return sizes.select("source", "size", F.coalesce(share * epochs * F.sum("size").over(whole) / F.col("size"), F.lit(0.0)).alias("rate"))


def _cumulative(rate):
    """Probabilities of at most 0, 1, 2, ... copies, as far as a double tells them from 1."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    # log P(k) = log P(k - 1) + log(rate / k), which no large rate makes underflow
    start = F.struct((-rate).alias("log"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("all"))

    def step(state, k):
        log = state["log"] + F.log(rate / k)
        total = state["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.concat(state["all"], F.array(total)).alias("all"))

    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda state: state["all"])


def mix_sources(
    docs: DataFrame, weights: Mapping[str, float] | None = None, *, key: str = "doc_id", source: str = "source",
    text: str = "text", copy: str | None = None, seed: int = 17, **options,
) -> DataFrame:
    """Documents repeated to the target weights, in a random order that ``seed`` fixes.

    The number of copies inverts the Poisson distribution of the source's rate at a uniform
    value hashed from key and text, so a rerun gives the same mixture. Equal rows get equal
    counts. The columns are those of ``docs``; ``copy`` names a column to add (or replace)
    with the number of each copy from 1. A third of all rows in one source is no burden:
    the rates are joined as a small table and copies are dealt out by random hash.
    """
    spark = docs.sparkSession
    rates = repetition_rates(docs, weights, source=source, text=text, **options)
    rates = rates.where("rate > 0").select(F.col("source").alias("_source"), _cumulative(F.col("rate")).alias("_steps"))
    rows = docs.select(F.struct("*").alias("_doc"), F.col(source).alias("_own"), F.xxhash64(F.lit(seed), key, text).alias("_hash"))
    uniform = (F.shiftrightunsigned("_hash", 11) + F.lit(0.5)) * 2.0**-53
    copies = rows.join(config.small_side(rates), F.col("_own").eqNullSafe(F.col("_source"))).select(
        "_doc", "_hash", F.size(F.filter("_steps", lambda step: step <= uniform)).alias("_copies")
    )
    copies = copies.where("_copies > 0").select("_doc", "_hash", F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy"))
    place = F.xxhash64(F.lit(seed + 1), "_hash", "_copy")
    shuffled = copies.withColumn("_place", place).repartition(config.shuffle_partitions(spark), "_place").sortWithinPartitions("_place")
    if copy is None:
        return shuffled.select("_doc.*")
    others = [F.col(f"_doc.`{name}`") for name in docs.columns if name.lower() != copy.lower()]
    return shuffled.select(*others, F.col("_copy").alias(copy))
