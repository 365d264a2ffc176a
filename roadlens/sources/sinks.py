"""Writing tables, predictions and models as immutable snapshots.

Each write goes to a fresh ``snapshot=<stamp>`` folder under ``<root>/<name>``; a small
append-only manifest beside it records completed snapshots, and readers take the newest.
A rerun therefore replaces what readers see without deleting anything, and a run that
stops half-way leaves an unlisted folder that no reader picks up.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "_manifest"


def _stamp() -> str:
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def _record(spark: SparkSession, root: str, name: str, path: str, stamp: str, kind: str) -> None:
    entry = spark.createDataFrame(
        [(name, stamp, path, kind)], "name string, stamp string, path string, kind string"
    )
    entry.coalesce(1).write.mode("append").parquet(f"{root}/{name}/{MANIFEST}")


def snapshot_path(root: str, name: str) -> tuple[str, str]:
    stamp = _stamp()
    return f"{root.rstrip('/')}/{name}/snapshot={stamp}", stamp


def write_snapshot(
    df: DataFrame,
    root: str,
    name: str,
    fmt: str = "parquet",
    options: dict | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` as a new snapshot of table ``name`` and return its folder."""
    path, stamp = snapshot_path(root, name)
    writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    _record(df.sparkSession, root.rstrip("/"), name, path, stamp, fmt)
    return path


def snapshots(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The completed snapshots of ``name`` (stamp, path, kind), or None before the first."""
    try:
        return spark.read.parquet(f"{root.rstrip('/')}/{name}/{MANIFEST}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None  # nothing written yet


def latest_snapshot(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the newest completed snapshot of ``name``, or None."""
    manifest = snapshots(spark, root, name)
    row = manifest.orderBy(F.col("stamp").desc()).select("path").first() if manifest else None
    return row["path"] if row else None


def read_latest(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    path = latest_snapshot(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no snapshot of {name} under {root}")
    return spark.read.format(fmt).load(path)


def write_predictions_csv(df: DataFrame, root: str, name: str = "predictions") -> str:
    """Headed CSV of key, class and probability, sorted by key across the part files
    (a range-partitioned sort, so no single task writes everything)."""
    ordered = df.select("bookingID", "prediction", "probability").orderBy("bookingID")
    return write_snapshot(ordered, root, name, fmt="csv", options={"header": "true"})


def save_model(model, root: str, name: str) -> str:
    """Persist a fitted Spark ML model as a new snapshot and return its folder; for a
    ``PipelineModel`` the assembler is saved too, so feature order travels with it."""
    path, stamp = snapshot_path(root, name)
    model.write().save(path)
    _record(_active_session(), root.rstrip("/"), name, path, stamp, "model")
    return path


def load_model(path: str, expected_last_stage: type | tuple[type, ...] | None = None):
    """Load a saved ``PipelineModel``; fail clearly if it is missing or of the wrong kind."""
    from pyspark.ml import PipelineModel

    try:
        model = PipelineModel.load(path)
    except Exception as exc:  # the loader's own error names neither cause nor path clearly
        raise FileNotFoundError(f"no saved pipeline model at {path}: {exc}") from exc
    if expected_last_stage is not None and not isinstance(model.stages[-1], expected_last_stage):
        raise TypeError(
            f"model at {path} ends in {type(model.stages[-1]).__name__}, "
            f"expected {expected_last_stage}"
        )
    return model


def _active_session() -> SparkSession:
    spark = SparkSession.getActiveSession()
    if spark is None:
        raise RuntimeError("no active Spark session")
    return spark
