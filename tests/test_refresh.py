"""Refreshing the feature table for late samples: same result as a rebuild, small writes."""

from __future__ import annotations

import uuid

import pytest

from roadlens.config import checkpoint_dir
from roadlens.plans import features, refresh
from roadlens.plans.refresh import DEFAULT_CUTOFF, TABLE
from roadlens.sources import tables


def _by_key(rows):
    return {(r["bookingID"], r["feature"]): r["value"] for r in rows}


def test_refresh_equals_rebuild_and_writes_only_touched_trips(spark, sf0001):
    root = f"{checkpoint_dir(spark)}/{uuid.uuid4().hex}"
    refresh.build_features_before(spark, sf0001, DEFAULT_CUTOFF, root)
    late = {r[0] for r in tables.telemetry(spark, sf0001).where(f"recv_ts >= timestamp_ntz'{DEFAULT_CUTOFF}'").select("bookingID").distinct().collect()}
    runs = []
    for zone in ("UTC", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            runs.append(refresh.refresh_features(spark, sf0001, DEFAULT_CUTOFF, root).collect())
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    rebuilt = _by_key(features.build_trip_feature_table(spark, sf0001).collect())
    for rows in runs:
        assert len(rows) == len(rebuilt)
        assert {r["bookingID"] for r in rows if r["touched"]} == late
        found = _by_key(rows)
        assert found.keys() == rebuilt.keys()
        assert all(found[k] == pytest.approx(v, rel=1e-9, abs=1e-9) if v is not None else found[k] is None for k, v in rebuilt.items())
    written = spark.read.parquet(f"{root}/{TABLE}").where("batch_id > 0")
    assert {r[0] for r in written.select("bookingID").distinct().collect()} == late
