"""Notice when a trip has fallen silent, from per-trip state and timers instead of old samples.

The state of a trip is a handful of numbers. Its timer fires once the stream's receive time has
moved past the allowed silence; later samples open the trip again. Samples of one micro-batch are
first summed per stretch of receive time no longer than that silence, inside which no trip can
close, so an oversized trip is never held or sorted as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roadlens.config import checkpoint_dir, output_root
from roadlens.schema import KEY, TIME
from roadlens.streaming.batchlog import BatchLog

#: Samples come in receive order; this only keeps those that share the last receive time of a
#: micro-batch with the next one.
SLACK = "1 second"
# Watermarks need a time with a zone. Receive times have none, so they count as if in UTC.
_MICROSECONDS = (
    "(unix_date(cast(recv_ts as date)) * 86400L + hour(recv_ts) * 3600 + minute(recv_ts) * 60) * 1000000"
    " + cast(extract(SECOND FROM recv_ts) * 1000000 as bigint)"
)
STATE = "last bigint, closing int, new_rows bigint, rec_cnt bigint, max_sec double, open boolean"
CLOSINGS = f"{KEY} bigint, closing int, last_recv_ts timestamp_ntz, new_rows bigint, rec_cnt bigint, max_sec double, closed boolean"


def _stretches(frames: Iterator[pd.DataFrame], silence: int) -> list[tuple]:
    """First and last receive time (microseconds), rows, timed rows and largest second of each
    stretch of time that has samples, in order."""
    found: dict[int, tuple] = {}
    for frame in frames:
        sums = frame.groupby(frame["at"] // silence).agg(
            first=("at", "min"), last=("at", "max"), n=("at", "size"), timed=(TIME, "count"), top=(TIME, "max")
        )
        for stretch, *new in sums.itertuples():
            old = found.get(stretch, (new[0], new[1], 0, 0, float("nan")))
            top = max((x for x in (old[4], new[4]) if x == x), default=float("nan"))
            found[stretch] = min(old[0], new[0]), max(old[1], new[1]), old[2] + new[2], old[3] + new[3], top
    return [found[s] for s in sorted(found)]


def _follow(silence: int):
    """The state function: closings of one trip, and how it stands after this micro-batch."""

    def step(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, closing, new_rows, timed, top, is_open = state.get if state.exists else (0, 1, 0, 0, None, False)
        rows = []

        def report(closed: bool) -> None:
            rows.append((key[0], closing, pd.Timestamp(last, unit="us"), new_rows, timed, top, closed))

        if state.hasTimedOut:
            report(True)
            closing, new_rows, is_open = closing + 1, 0, False
        else:
            for first, until, n, with_second, largest in _stretches(frames, silence):
                if is_open and first - last > silence:
                    report(True)
                    closing, new_rows = closing + 1, 0
                last, new_rows, timed, is_open = max(last, until), new_rows + n, timed + with_second, True
                if largest == largest:
                    top = largest if top is None else max(top, largest)
            report(False)
        state.update((int(last), int(closing), int(new_rows), int(timed), None if top is None else float(top), is_open))
        if is_open:
            due = (last + silence) // 1000 + 1
            state.setTimeoutTimestamp(int(max(due, state.getCurrentWatermarkMs() + 1)))
        yield pd.DataFrame(rows, columns=[KEY, "closing", "last_recv_ts", "new_rows", "rec_cnt", "max_sec", "closed"])

    return step


def start_trip_closings(
    telemetry: DataFrame, out_root: str | None = None, checkpoint: str | None = None, quiet_seconds: int = 6 * 3600
) -> StreamingQuery:
    """Follow a stream of samples in receive order and report each trip that has received nothing
    for more than ``quiet_seconds``. A restart goes on from ``checkpoint``."""
    spark = telemetry.sparkSession
    log = BatchLog(output_root(spark, out_root), "stream_trip_closings")
    rows = telemetry.select(KEY, TIME, F.expr(_MICROSECONDS).alias("at"))
    rows = rows.withColumn("event_time", F.timestamp_micros("at")).withWatermark("event_time", SLACK)
    followed = rows.groupBy(KEY).applyInPandasWithState(
        _follow(quiet_seconds * 1_000_000), CLOSINGS, STATE, "update", GroupStateTimeout.EventTimeTimeout
    )
    return (
        followed.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: log.write(df, batch_id))
        .option("checkpointLocation", checkpoint or f"{checkpoint_dir(spark)}/streams/trip_closings")
        .trigger(availableNow=True)
        .start()
    )


def trip_closings(spark: SparkSession, out_root: str | None = None, ended: bool = False) -> DataFrame:
    """All closings so far, numbered from 1 per trip. ended: no more samples will come, so trips
    still open close as well."""
    rows = BatchLog(output_root(spark, out_root), "stream_trip_closings").read(spark, CLOSINGS)
    # An open trip is reported with every batch; the newest report of a closing counts.
    facts = ["last_recv_ts", "new_rows", "rec_cnt", "max_sec", "closed"]
    newest = rows.groupBy(KEY, "closing").agg(F.max_by(F.struct(*facts), F.struct("batch_id", "closed")).alias("r")).select(KEY, "closing", "r.*")
    full = F.coalesce((F.col("rec_cnt") == F.col("max_sec") + 1).cast("int"), F.lit(0)).alias("full_rec_ind")
    return newest.where(F.lit(ended) | F.col("closed")).select(KEY, "closing", *facts[:-1], full)
