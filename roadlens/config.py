"""Settings shared by the jobs: checkpoint folder, output root and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "roadlens.output.dir"
BROADCAST_ROWS_CONF = "roadlens.broadcast.maxRows"
HOT_KEY_ROWS_CONF = "roadlens.hotKey.rows"

# A side of at most this many rows may be broadcast once its count has been checked.
DEFAULT_BROADCAST_ROWS = 1_000_000
# Groups above this many rows are split across tasks instead of being gathered in one.
DEFAULT_HOT_KEY_ROWS = 100_000


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or already set on the context).

    Jobs that cut lineage or keep streaming state need it; it must be a folder every
    executor can reach, so no local default is invented here.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: name a shared folder (HDFS, object store or a "
        "mount all executors see) before running jobs that checkpoint"
    )


def output_root(spark: SparkSession, out_root: str | None = None) -> str:
    """Where jobs write tables when the caller names no folder.

    The explicit argument wins, then ``roadlens.output.dir``, then a ``roadlens-output``
    folder beside the checkpoints (both are shared storage).
    """
    if out_root:
        return out_root.rstrip("/")
    conf = spark.conf.get(OUTPUT_CONF, None)
    if conf:
        return conf.rstrip("/")
    return checkpoint_dir(spark) + "/roadlens-output"


def broadcast_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))


def hot_key_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))


def small_side(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Broadcast ``df`` only when its row count is within the limit; otherwise leave it
    to the planner (sort-merge join, with adaptive skew handling)."""
    limit = broadcast_rows(df.sparkSession) if max_rows is None else max_rows
    n = df.count()
    return F.broadcast(df) if n <= limit else df


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
