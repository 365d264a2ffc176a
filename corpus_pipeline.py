"""Prepare a corpus for training: drop poor documents, shared lines and near-duplicates, mix
the sources and pack what is left into sequences.

Every stage takes the session, the documents its predecessor kept and the folder of the
input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens import config
from roadlens.llm import classifier, lines, mixing, near, packing, queries
from roadlens.llm.staging import stage


def _unused(name: str, docs: DataFrame) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    quality = _unused("quality", docs)
    scored = classifier.score_quality(docs, queries.quality_model(spark, base, docs), column=quality)
    return scored.where(F.col(quality) >= queries.GOOD_SCORE).select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, without the lines that others hold too."""
    return lines.drop_repeated_lines(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One row of every group of near-duplicates, that with the smallest key; null keys come last.

    Rows are told apart by a number of their own, since keys may repeat or be null.
    """
    row = _unused("row", docs)
    rows = stage(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    groups = stage(near.near_duplicates(rows, key=row).select(row, F.col("component_id").alias("_group")), "groups")
    # A row that is alone in its group stays anyway.
    several = groups.groupBy("_group").agg(F.count("*").alias("_n")).where("_n > 1").select("_group")
    keys = rows.select(F.col(row), F.col("doc_id").alias("_key"))
    members = stage(keys.join(groups.join(several, "_group"), row), "members")
    order = F.struct(F.col("_key").isNull(), "_key", F.col(row).alias("_row"))
    first = members.groupBy("_group").agg(F.min(order).alias("_first")).select(F.col("_first._row").alias(row))
    others = stage(members.select(row).join(first, row, "left_anti"), "others")
    return rows.join(config.small_side(others), row, "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents repeated to their sources' target weights."""
    return mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token sequences, one row per piece of a document."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over ``documents``, each written to shared storage before the next."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, base), name.replace(" ", "-"))
    return docs
