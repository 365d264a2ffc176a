"""Cleaning, session assignment, drift and CSV parts on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from roadlens.operators.cleaning import newest_versions
from roadlens.operators.drift import feature_drift
from roadlens.operators.features import compare_features
from roadlens.operators.sessions import assign_sessions
from roadlens.schema import SESSIONS_SCHEMA, TELEMETRY_SCHEMA
from roadlens.sources import tables

START = dt.datetime(2026, 3, 29)


def at(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def sample(key, second, speed, minutes):
    return (key, *[None] * 8, second, speed, at(minutes))


def test_cleaning_keeps_newest_version_and_counts_copies(spark):
    rows = [sample(1, 0.0, 5.0, 0)] * 3 + [sample(1, 0.0, 6.0, 9), sample(1, 0.0, None, 9), sample(1, 1.0, 5.0, 0)]
    rows += [sample(1, None, 5.0, 0)] * 2 + [sample(1, None, 6.0, 0)]
    rows += [sample(7, 0.0, 5.0, 0)] * 2 + [sample(7, 0.0, 6.0, 1)]
    df = spark.createDataFrame(rows, TELEMETRY_SCHEMA)
    clean = newest_versions(df, shared_keys=[7])
    got = sorted(((r["bookingID"], r["second"], r["Speed"], r["copies"]) for r in clean.collect()), key=str)
    assert got == [
        (1, 0.0, 6.0, 5), (1, 1.0, 5.0, 1), (1, None, 5.0, 2), (1, None, 6.0, 1), (7, 0.0, 5.0, 2), (7, 0.0, 6.0, 1)
    ]
    again = newest_versions(clean.drop("copies"), shared_keys=[7])
    assert again.count() == len(got) and again.agg(F.max("copies")).first()[0] == 1
    assert newest_versions(df.limit(0)).count() == 0


def test_sessions_match_brute_force(spark):
    rng = random.Random(2)
    sessions = [(i, i % 5, at(rng.randint(0, 600)), None) for i in range(60)]
    sessions = [(i, d, o, None if i % 20 == 0 else o + dt.timedelta(minutes=rng.randint(-5, 60))) for i, d, o, _ in sessions]
    samples = [sample(i, 0.0, 1.0, rng.randint(-60, 700)) for i in range(500)]
    want = {}
    for s in samples:
        fits = [(o, i, d) for i, d, o, c in sessions if o <= s[-1] and (c is None or s[-1] < c)]
        want[s[0]] = max(fits)[1:] if fits else (None, None)
    df, log = spark.createDataFrame(samples, TELEMETRY_SCHEMA), spark.createDataFrame(sessions, SESSIONS_SCHEMA)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "Europe/Berlin"):  # clocks change in Berlin on this day
            spark.conf.set("spark.sql.session.timeZone", other)
            got = {r["bookingID"]: (r["session_id"], r["device_id"]) for r in assign_sessions(df, log).collect()}
            assert got == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert assign_sessions(df, log.limit(0)).where("session_id IS NULL").count() == 500
    assert assign_sessions(df.limit(0), log).count() == 0


def test_drift_of_moved_equal_and_missing_features(spark):
    rows = [("moved", float(i), i >= 4) for i in range(8)]
    rows += [("equal", float(i % 4), i >= 4) for i in range(8)] + [("new only", 1.0, True), ("new only", None, False)]
    df = spark.createDataFrame(rows, "feature string, value double, is_new boolean")
    got = {r[0]: tuple(r[1:]) for r in feature_drift(df, ["moved", "equal", "new only", "absent"]).collect()}
    assert got == {
        "moved": (4, 4, 1.5, 5.5, 1.0), "equal": (4, 4, 1.5, 1.5, 0.0),
        "new only": (0, 1, None, 1.0, None), "absent": (0, 0, None, None, None),
    }


def test_csv_parts_join_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("bookingID,Speed,second\n1,2.5,0\n1,NaN,1\n")
    (tmp_path / "b.csv").write_text('second,extra,bookingID,speed\n4,"x,y",2,9\n')
    (tmp_path / "c.csv").write_text("bookingID,Speed,second\n3,,7\n")
    (tmp_path / "notes.txt").write_text("not,a,part\n")
    table = tables.union_csv_parts(spark, str(tmp_path), TELEMETRY_SCHEMA)
    assert table.columns == TELEMETRY_SCHEMA.names
    got = sorted((r["bookingID"], r["second"], r["Speed"]) for r in table.collect() if r["Speed"] is not None)
    assert got == [(1, 0.0, 2.5)]
    assert sorted((r["bookingID"], r["second"]) for r in table.where("Speed IS NULL").collect()) == [(1, 1.0), (2, 4.0), (3, 7.0)]
    (tmp_path / "d.csv").write_text("bookingID,Speed,Speed\n3,1,7\n")
    with pytest.raises(tables.SchemaMismatch, match="twice"):
        tables.union_csv_parts(spark, str(tmp_path), TELEMETRY_SCHEMA)


def test_feature_tables_compared(spark):
    schema = "bookingID long, feature string, value double"
    a = spark.createDataFrame([(1, "x", 1.0), (1, "y", None), (2, "x", 1.0), (3, "x", None)], schema)
    b = spark.createDataFrame([(1, "x", 1.0 + 1e-12), (1, "y", None), (2, "x", 1.1)], schema)
    got = {(r["bookingID"], r["feature"]): r["same"] for r in compare_features(a, b).collect()}
    assert got == {(1, "x"): True, (1, "y"): True, (2, "x"): False, (3, "x"): False}
