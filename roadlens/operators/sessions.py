"""Assign samples to the device session that was open when they were received."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.config import small_side


def _seconds(t: str) -> Column:
    """Whole seconds since 1970 of a timestamp without zone, whatever the session's zone is."""
    clock = F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    return F.unix_date(F.to_date(t)).cast("long") * 86400 + clock


def assign_sessions(samples: DataFrame, sessions: DataFrame) -> DataFrame:
    """``samples`` with the ``session_id`` and ``device_id`` of the session in which
    ``opened_at <= recv_ts < closed_at``; both NULL where none fits.

    A session without ``closed_at`` is still open. Of several that fit, the one opened last
    counts, then the largest id. Time is cut into as many slots as there are sessions, and a
    sample is compared only with the sessions of its slot, so each sample stays one row and the
    work grows with the samples and the sessions, not with their product. A slot holds the
    sessions open at one time, which are few where devices follow one another.
    """
    first, last = samples.agg(F.min(_seconds("recv_ts")), F.max(_seconds("recv_ts"))).first()
    first, last = first or 0, last or 0
    width = max(1, (last - first + 1) // max(1, sessions.count()))
    spans = sessions.where(F.col("closed_at").isNull() | (F.col("closed_at") > F.col("opened_at"))).select(
        F.struct("opened_at", "session_id", "device_id", "closed_at").alias("_session"),
        F.greatest(_seconds("opened_at"), F.lit(first)).alias("_from"),
        F.least(F.coalesce(_seconds("closed_at"), F.lit(last)), F.lit(last)).alias("_to"),
    )
    slots = (
        spans.where("_from <= _to")
        .select("_session", F.explode(F.sequence(F.floor(F.col("_from") / width), F.floor(F.col("_to") / width))).alias("_slot"))
        .groupBy("_slot")
        .agg(F.collect_list("_session").alias("_sessions"))
    )

    def fits(s: Column) -> Column:
        open_still = s["closed_at"].isNull() | (F.col("recv_ts") < s["closed_at"])
        return (s["opened_at"] <= F.col("recv_ts")) & open_still

    placed = samples.withColumn("_slot", F.floor(_seconds("recv_ts") / width)).join(small_side(slots), "_slot", "left")
    chosen = F.array_max(F.filter("_sessions", fits))
    return placed.withColumn("_chosen", chosen).select(
        *samples.columns, F.col("_chosen.session_id").alias("session_id"), F.col("_chosen.device_id").alias("device_id")
    )
