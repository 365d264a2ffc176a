"""Readers for the trip tables: declared schemas, checked layouts, NaN made NULL.

Tables live as Parquet (or headed CSV parts) under a base folder as ``<name>.parquet``.
Schemas are declared, never inferred, and the stored layout is checked against the
declaration from file metadata before any data is read.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from roadlens.functions.columns import nan_to_null
from roadlens.schema import SCHEMAS


class SchemaMismatch(ValueError):
    """Stored columns do not match the declared schema."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def check_layout(stored: StructType, declared: StructType, where: str, strict_order: bool) -> None:
    """Raise when a declared column is missing or typed differently, or (strict) when the
    stored order differs from the declared one."""
    stored_types = {f.name: f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        if f.name not in stored_types:
            problems.append(f"missing column {f.name}")
        elif stored_types[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {stored_types[f.name].simpleString()}, "
                f"expected {f.dataType.simpleString()}"
            )
    if strict_order and not problems:
        names = [f.name for f in stored.fields if f.name in {d.name for d in declared.fields}]
        if names != [f.name for f in declared.fields]:
            problems.append(f"columns reordered: {names}")
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def read_declared(
    spark: SparkSession, path: str, schema: StructType, strict_order: bool = False
) -> DataFrame:
    """Read Parquet with a declared schema after checking the stored layout."""
    check_layout(spark.read.parquet(path).schema, schema, path, strict_order)
    return spark.read.schema(schema).parquet(path)


def clean_doubles(df: DataFrame) -> DataFrame:
    """NaN becomes NULL in every DOUBLE column; other columns pass through."""
    return df.select(
        *[
            nan_to_null(f.name).alias(f.name) if isinstance(f.dataType, DoubleType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def read_raw(spark: SparkSession, base: str, name: str, strict_order: bool = False) -> DataFrame:
    """A table as stored (NaN kept), with its declared schema."""
    return read_declared(spark, table_path(base, name), SCHEMAS[name], strict_order)


def telemetry(spark: SparkSession, base: str, strict_order: bool = False) -> DataFrame:
    """Telemetry with NaN made NULL; one row per stored sample, repeats kept."""
    return clean_doubles(read_raw(spark, base, "telemetry", strict_order))


def trip_labels(spark: SparkSession, base: str) -> DataFrame:
    return read_raw(spark, base, "trip_labels")


def trip_predictions(spark: SparkSession, base: str) -> DataFrame:
    return clean_doubles(read_raw(spark, base, "trip_predictions"))


def fit_history(spark: SparkSession, base: str) -> DataFrame:
    return clean_doubles(read_raw(spark, base, "fit_history"))


def sensor_dictionary(spark: SparkSession, base: str) -> DataFrame:
    return read_raw(spark, base, "sensor_dictionary")


def logger_samples(spark: SparkSession, base: str) -> DataFrame:
    """Samples of loggers mounted in vehicles, NaN made NULL."""
    return clean_doubles(read_raw(spark, base, "logger_samples"))


def device_sessions(spark: SparkSession, base: str) -> DataFrame:
    return read_raw(spark, base, "device_sessions")


def list_input_files(spark: SparkSession, path: str, suffix: str = ".csv") -> DataFrame:
    """Files directly in ``path`` whose name ends with ``suffix`` (not recursive), with size and
    time of the last change. Only file metadata is read."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place = place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toString()
    # Looking into subfolders and leaving their files out accepts any folder names.
    reader = spark.read.format("binaryFile").option("pathGlobFilter", f"*{suffix}").option("recursiveFileLookup", "true")
    files = reader.load(path).select("path", "length", "modificationTime")
    return files.where(F.col("path") == F.concat(F.lit(f"{place}/"), F.substring_index("path", "/", -1)))


def read_csv_parts(
    spark: SparkSession, path: str | list[str], schema: StructType, suffix: str = ".csv", file_column: str | None = None
) -> DataFrame:
    """Headed CSV parts in one folder, or a list of them, as one table.

    Columns bind by position in CSV, so every part's header is checked against the declared
    names (``enforceSchema=False``): a part with reordered or missing columns fails the read
    instead of silently swapping values. Files not ending in ``suffix`` are ignored.
    ``file_column`` names a further column for the name of each row's file.
    """
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("pathGlobFilter", f"*{suffix}")
        .csv(path)
    )
    if file_column is not None:  # Spark gives the name as in a URL, but with a plain "+"
        name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
        df = df.select("*", name.alias(file_column))
    return clean_doubles(df)


def union_csv_parts(spark: SparkSession, path: str, schema: StructType, suffix: str = ".csv") -> DataFrame:
    """Headed CSV parts in one folder as one table, columns matched by exact name.

    Parts may order their columns differently, lack some (NULL in their rows) or have others
    (left out). Spark binds CSV columns by position, so the first line of every part is read
    first, and all parts with the same header are then read together.
    """
    lines = spark.read.option("pathGlobFilter", f"*{suffix}").text(path)
    starts = lines.select("value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("_n"))
    headers = starts.where("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "_n").alias("header"))
    layouts: dict[str, list[str]] = {}
    for part in headers.collect():  # one short line per file, as many as the reader lists anyway
        layouts.setdefault(part["header"], []).append(part["file_path"])
    types = {f.name: f.dataType for f in schema.fields}
    table = spark.createDataFrame([], StructType([StructField(n, t) for n, t in types.items()]))
    for header, files in sorted(layouts.items()):
        names = next(csv.reader([header.removeprefix("\ufeff")]))
        if len(set(names)) < len(names):
            raise SchemaMismatch(f"{files[0]}: a column name occurs twice in {header}")
        stored = StructType([StructField(n if n in types else f"_other_{i}", types.get(n, StringType())) for i, n in enumerate(names)])
        part = spark.read.schema(stored).option("header", True).option("mode", "FAILFAST").csv(files)
        table = table.unionByName(part.select(*[n for n in names if n in types]), allowMissingColumns=True)
    return clean_doubles(table)
