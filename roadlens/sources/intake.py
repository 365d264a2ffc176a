"""Take in a folder of CSV files that grows and is corrected over time.

A ledger records every file taken in, with its size and time of last change. Each intake reads
only the files that the ledger doesn't have in that state, writes their rows to a folder of their
own and then writes the next ledger. The table is made of the rows that the newest ledger names,
so an intake that stops half-way changes nothing and can simply be run again.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from roadlens.config import small_side
from roadlens.sources import sinks, tables

LEDGER = "files"
LEDGER_SCHEMA = "file string, length long, modified timestamp, intake int, rows_at string"


def read_ledger(spark: SparkSession, store: str) -> DataFrame:
    """The files that make up the table, the intake that read each, and the folder of its rows."""
    if sinks.latest_snapshot(spark, store, LEDGER) is None:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return sinks.read_latest(spark, store, LEDGER)


def take_in(spark: SparkSession, folder: str, schema: StructType, store: str, suffix: str = ".csv") -> int:
    """Bring the table in ``store`` up to date with ``folder`` and return how many files were read.

    Files count as changed when their size or time of last change differs. Rows of changed and
    removed files leave the table. The list of files to read passes through the driver, as it does
    whenever Spark reads files.
    """
    known = read_ledger(spark, store)
    done = sinks.snapshots(spark, store, LEDGER)
    number = 1 + (done.count() if done else 0)
    listed = tables.list_input_files(spark, folder, suffix).select(
        F.substring_index("path", "/", -1).alias("file"), "length", F.col("modificationTime").alias("modified")
    )
    state = ["file", "length", "modified"]
    stayed = listed.join(known, state).select(*known.columns)
    fresh = listed.join(known, state, "left_anti").collect()
    if fresh:
        rows_at = f"{store.rstrip('/')}/rows/{uuid.uuid4().hex}"
        names = [re.sub(r"([\[\]{}*?\\])", r"\\\1", f["file"]) for f in fresh]  # taken literally, not as patterns
        rows = tables.read_csv_parts(spark, [f"{folder.rstrip('/')}/{name}" for name in names], schema, suffix, "_file")
        rows.write.parquet(rows_at)
        stayed = stayed.union(spark.createDataFrame([(*f, number, rows_at) for f in fresh], LEDGER_SCHEMA))
    sinks.write_snapshot(stayed.coalesce(1), store, LEDGER)
    return len(fresh)


def read_table(spark: SparkSession, schema: StructType, store: str) -> DataFrame:
    """The rows of all files taken in, with ``intake``, the number of the intake that read them."""
    ledger = read_ledger(spark, store)
    folders = [r[0] for r in ledger.select("rows_at").distinct().collect()]  # at most one per intake
    stored = StructType([*schema.fields, StructField("_file", StringType())])
    rows = spark.createDataFrame([], stored).withColumn("_at", F.lit(""))
    for place in folders:
        rows = rows.union(spark.read.schema(stored).parquet(place).withColumn("_at", F.lit(place)))
    current = small_side(ledger.select(F.col("file").alias("_file"), F.col("rows_at").alias("_at"), "intake"))
    return rows.join(current, ["_file", "_at"]).drop("_file", "_at")
