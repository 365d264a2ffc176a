"""Weekly profiles from stored days, against the samples themselves."""

from __future__ import annotations

import datetime
import tempfile

import duckdb
import pytest

from roadlens.plans import monitoring
from roadlens.schema import MEASURES
from roadlens.sources import tables


def _check_week(samples, row):
    """``samples`` is a DuckDB connection with the view ``week`` of the rows the profile covers."""
    name, n = row["column_name"], row["rows"] - row["missing"]
    total, count, low, high, mean, trips = samples.execute(
        f'SELECT count(*), count(v), min(v), max(v), avg(v), count(DISTINCT "bookingID") '
        f'FROM (SELECT "bookingID", CASE WHEN isnan("{name}") THEN NULL ELSE "{name}" END AS v FROM week)'
    ).fetchone()
    assert (row["rows"], n, row["min"], row["max"]) == (total, count, low, high)
    assert row["trips"] == trips if trips < 1000 else row["trips"] == pytest.approx(trips, rel=0.05)
    assert row["mean"] == (None if mean is None else pytest.approx(mean, rel=1e-9, abs=1e-9))
    for q, column in ((0.25, "p25"), (0.5, "median"), (0.75, "p75")):
        if not n:
            assert row[column] is None
            continue
        below, equal = samples.execute(
            f'SELECT count(*) FILTER ("{name}" < $1), count(*) FILTER ("{name}" = $1) FROM week WHERE NOT isnan("{name}")', [row[column]]
        ).fetchone()
        assert equal > 0 and below - (0.01 * n + 1) <= q * (n - 1) <= below + equal - 1 + 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_weeks_match_the_samples(spark, folder, request):
    base = request.getfixturevalue(folder)
    found = monitoring.rolling_week_profile(spark, base, tempfile.mkdtemp(prefix="roadlens-week-")).collect()
    con = duckdb.connect()
    con.execute(f"CREATE TABLE t AS SELECT * FROM read_parquet('{tables.table_path(base, 'telemetry')}')")
    days = [r[0] for r in con.sql("SELECT DISTINCT CAST(recv_ts AS DATE) FROM t ORDER BY 1").fetchall()]
    assert sorted((r["day"], r["column_name"]) for r in found) == sorted((d, c) for d in days for c in MEASURES)
    for day in {days[0], days[len(days) // 2], days[-1]}:
        first = day - datetime.timedelta(days=6)
        con.execute(f"CREATE OR REPLACE VIEW week AS SELECT * FROM t WHERE CAST(recv_ts AS DATE) BETWEEN '{first}' AND '{day}'")
        for row in found:
            if row["day"] == day:
                _check_week(con, row)


def test_new_days_join_stored_ones(spark, sf0001):
    exact = ["day", "column_name", "rows", "missing", "min", "max", "trips"]
    root = tempfile.mkdtemp(prefix="roadlens-week-")
    whole = monitoring.rolling_week_profile(spark, sf0001, root).select(*exact).collect()
    middle = sorted({r["day"] for r in whole})[len({r["day"] for r in whole}) // 2]
    assert sorted(monitoring.rolling_week_profile(spark, sf0001, root, since=middle).select(*exact).collect()) == sorted(whole)
