"""Shared helpers: intermediate tables in shared storage and Arrow column functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadlens import config

#: White space that separates words and is stripped from lines: blank, tab, line feed,
#: vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
_RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def shared_path(spark: SparkSession, label: str) -> str:
    """A new path below ``spark.checkpoint.dir``, which every executor sees."""
    return f"{config.checkpoint_dir(spark)}/{label}-{uuid4().hex}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs the tasks it ran, not the whole history.
    """
    path = shared_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Results collected inside leave no shuffle files behind. Otherwise these stay until the
    driver's JVM collects garbage, and the files of several passes add up on disk."""
    before = spark.conf.get(_RELEASE, None)
    spark.conf.set(_RELEASE, "true")
    try:
        yield
    finally:
        spark.conf.unset(_RELEASE) if before is None else spark.conf.set(_RELEASE, before)


def ascii_lower(text: Column) -> Column:
    """A to Z in lower case; every other character stays, unlike ``lower``."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower())
    )


def append_columns(
    df: DataFrame, text: str, columns: str, function: Callable[[pa.Array], list[pa.Array]]
) -> DataFrame:
    """``df`` with new columns that ``function`` computes from whole Arrow batches of ``text``.

    columns: their schema as DDL. Input columns with the same names are replaced.
    """
    added = StructType.fromDDL(columns)
    names = {name.lower() for name in added.names}
    at = [name.lower() for name in df.columns].index(text.lower())
    keep = [i for i, name in enumerate(df.columns) if name.lower() not in names]
    schema = StructType([df.schema[i] for i in keep] + added.fields)

    def run(batches):
        for batch in batches:
            arrays = [batch.column(i) for i in keep] + function(batch.column(at))
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return df.mapInArrow(run, schema)
