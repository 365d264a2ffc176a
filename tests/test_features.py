"""Trip features against reference SQL, plus the hot-key path and golden statistics."""

from __future__ import annotations

import contextlib
import io

import numpy as np
import pytest

from sqlcheck import assert_rows_match, duck
from roadlens.operators.features import to_long, trip_features
from roadlens.operators.stats import grouped_stats
from roadlens.plans import features as plan
from roadlens.schema import TELEMETRY_SCHEMA, TRIP_FEATURES
from roadlens.sources import tables


def test_feature_table_matches_sql(spark, sf001):
    got = plan.build_trip_feature_table(spark, sf001).collect()
    want = duck(sf001, plan.TRIP_FEATURE_TABLE_SQL)
    assert_rows_match(got, want, key_len=2, rel=1e-6, abs_=1e-7)
    n_trips = duck(sf001, "SELECT count(DISTINCT bookingID) FROM telemetry")[0][0]
    assert len(got) == 83 * n_trips


def test_hot_key_path_equals_cold_path(spark, sf001):
    samples = tables.telemetry(spark, sf001)
    cold = to_long(trip_features(samples, hot_rows=10**9), TRIP_FEATURES).collect()
    # A low limit sends the stale key and the longest trips down the split path.
    hot = to_long(trip_features(samples, hot_rows=150), TRIP_FEATURES).collect()
    assert_rows_match(hot, cold, key_len=2, rel=1e-9, abs_=1e-9)


def test_labelled_features_match_sql(spark, sf0001):
    got = plan.build_labelled_trip_features(spark, sf0001).collect()
    want = duck(sf0001, plan.LABELLED_TRIP_FEATURES_SQL)
    assert_rows_match(got, want, key_len=2, rel=1e-6, abs_=1e-7)


def test_support_features_match_sql(spark, sf0001):
    got = plan.trip_support_features(spark, sf0001).collect()
    want = duck(sf0001, plan.TRIP_SUPPORT_FEATURES_SQL)
    assert_rows_match(got, want, key_len=1)


@pytest.mark.parametrize("hot_rows", [10**9, 2])
def test_golden_statistics(spark, hot_rows):
    rows = [(1, v) for v in (1.0, 2.0, 3.0, 4.0, 10.0)]
    rows += [(2, v) for v in (1.0, 2.0, 4.0, 8.0)]
    rows += [(3, 5.0)] * 3 + [(4, 7.0), (5, 1.0), (5, None), (5, 3.0), (6, None)]
    df = spark.createDataFrame(rows, "k long, x double")
    spec = {"x": {s: s for s in ["mean", "p25", "p50", "p75", "var", "skew", "kurt", "mad"]}}
    got = {r["k"]: r for r in grouped_stats(df, "k", spec, hot_rows=hot_rows).collect()}
    expect = {
        1: (4, 2, 3, 4, 12.5, 1.138420, -0.212, 2.4),
        2: (3.75, 1.75, 3, 5, 9.583333, 0.656808, -1.098979, 2.25),
        3: (5, 5, 5, 5, 0, None, None, 0),
        4: (7, 7, 7, 7, None, None, None, 0),
        5: (2, 1.5, 2, 2.5, 2, 0, -2, 1),
        6: (None,) * 8,
    }
    names = ["mean", "p25", "p50", "p75", "var", "skew", "kurt", "mad"]
    for k, values in expect.items():
        for name, v in zip(names, values):
            g = got[k][name]
            if v is None:
                assert g is None, (k, name, g)
            else:
                assert g == pytest.approx(v, abs=1e-6), (k, name, g)


def test_nan_counts_as_missing(spark):
    row = {f.name: None for f in TELEMETRY_SCHEMA.fields}
    import datetime

    base = dict(row, bookingID=1, recv_ts=datetime.datetime(2026, 3, 1))
    data = [dict(base, Speed=1.0, second=0.0), dict(base, Speed=float("nan"), second=1.0), dict(base, Speed=3.0, second=2.0)]
    df = tables.clean_doubles(spark.createDataFrame(data, TELEMETRY_SCHEMA))
    wide = trip_features(df).first()
    assert wide["mean_Speed"] == pytest.approx(2.0)
    assert wide["p25_Speed"] == pytest.approx(1.5)
    assert wide["rec_cnt"] == 3 and wide["max_sec"] == 3.0


def test_feature_plan_has_one_sample_exchange(spark, sf001):
    df = trip_features(tables.telemetry(spark, sf001), hot_rows=10**9)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    plan_text = buf.getvalue()
    assert "EvalPython" not in plan_text
    assert plan_text.count("Exchange hashpartitioning") == 1, plan_text


@pytest.mark.parametrize("hot_rows", [10**9, 0])
def test_moments_come_from_deviations(spark, hot_rows):
    rows = [(1, float(x)) for x in (3, 1, 4, 1, 5)] + [(2, 0.1)] * 3 + [(3, 7.0), (4, None)]
    spec = {"x": {s: s for s in ("var", "std", "skew", "kurt", "mad")}}
    found = grouped_stats(spark.createDataFrame(rows, "k long, x double"), "k", spec, hot_rows)
    assert "skewness(" not in found._jdf.queryExecution().toString() and "kurtosis(" not in found._jdf.queryExecution().toString()
    by_key = {r["k"]: tuple(r)[1:] for r in found.collect()}
    d = np.array([3, 1, 4, 1, 5]) - 2.8
    m2 = np.mean(d**2)
    want = m2 * 5 / 4, np.sqrt(m2 * 5 / 4), np.mean(d**3) / m2**1.5, np.mean(d**4) / m2**2 - 3, np.mean(np.abs(d))
    assert by_key[1] == pytest.approx(want)
    assert by_key[2][:4] == (0.0, 0.0, None, None) and by_key[3] == (None, None, None, None, 0.0) and by_key[4] == (None,) * 5


def test_quantiles_come_from_sorted_values(spark):
    values = np.random.default_rng(5).normal(size=40).round(1)
    rows = [(1, float(x)) for x in values] + [(1, None), (2, None)]
    spec = {"x": {"p25": "low", "p50": "middle", "p97.5": "high"}}
    found = grouped_stats(spark.createDataFrame(rows, "k long, x double"), "k", spec)
    assert "percentile(" not in found._jdf.queryExecution().toString()
    by_key = {r["k"]: tuple(r)[1:] for r in found.collect()}
    assert by_key[1] == pytest.approx(np.percentile(values, [25, 50, 97.5])) and by_key[2] == (None,) * 3
