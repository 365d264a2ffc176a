"""Cleaning of delivered samples: repeated deliveries and re-sent seconds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.operators.trips import FULL_ORDER_CHANNELS
from roadlens.schema import KEY, TELEMETRY_COLUMNS, TIME

# Order among versions of one second that were received at the same time.
_VERSION_ORDER = [c for c in FULL_ORDER_CHANNELS if c != "recv_ts"]


def newest_versions(samples: DataFrame, shared_keys: Sequence[int] = ()) -> DataFrame:
    """One row per trip and second, the version received last, with ``copies``: how many
    delivered rows it stands for.

    Versions received together are told apart by their values, smallest first, NULLs last.
    Rows without a second, and rows of ``shared_keys`` under which many devices report, only
    lose exact repeats. One aggregate does both: such rows have their whole content in the
    grouping key. It combines on each task before the shuffle, so a second that was sent very
    often never fills one task.
    """
    content = [c for c in TELEMETRY_COLUMNS if c not in (KEY, TIME)]
    alone = F.col(TIME).isNull() | F.col(KEY).isin([int(k) for k in shared_keys])
    newest_first = F.struct("recv_ts", *[x for c in _VERSION_ORDER for x in (F.col(c).isNotNull(), -F.col(c))])
    grouped = samples.groupBy(KEY, TIME, F.when(alone, F.struct(*content)).alias("_content")).agg(
        F.max_by(F.struct(*content), newest_first).alias("_row"), F.count("*").alias("copies")
    )
    return grouped.select(KEY, TIME, "_row.*", "copies").select(*TELEMETRY_COLUMNS, "copies")
