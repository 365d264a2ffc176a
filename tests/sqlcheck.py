"""Compare results with reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["telemetry", "trip_labels", "trip_predictions", "fit_history", "sensor_dictionary", "device_sessions"]


def duck(base: str, sql: str):
    """Run ``sql`` in DuckDB over the tables of ``base`` registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _norm(v):
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def assert_rows_match(spark_rows, duck_rows, key_len: int, rel: float = 1e-6, abs_: float = 1e-9):
    """Compare two row sets keyed on their first ``key_len`` columns."""
    s = {tuple(_norm(r[:key_len])): tuple(_norm(x) for x in r[key_len:]) for r in spark_rows}
    d = {tuple(_norm(r[:key_len])): tuple(_norm(x) for x in r[key_len:]) for r in duck_rows}
    assert len(s) == len(spark_rows), "duplicate keys in Spark result"
    assert set(s) == set(d), f"key sets differ: {sorted(set(s) ^ set(d), key=str)[:10]}"
    bad = []
    for k, sv in s.items():
        dv = d[k]
        if len(sv) != len(dv) or not all(_close(x, y, rel, abs_) for x, y in zip(sv, dv)):
            bad.append((k, sv, dv))
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"


def assert_multiset_match(spark_rows, duck_rows, rel: float = 1e-6, abs_: float = 1e-9):
    """Compare two row multisets (no key), after sorting on a NULL-safe representation."""

    def key(r):
        return tuple((x is None, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in r)

    s = sorted([tuple(_norm(x) for x in r) for r in spark_rows], key=key)
    d = sorted([tuple(_norm(x) for x in r) for r in duck_rows], key=key)
    assert len(s) == len(d), f"row counts differ: {len(s)} vs {len(d)}"
    for a, b in zip(s, d):
        assert all(_close(x, y, rel, abs_) for x, y in zip(a, b)), f"{a} != {b}"
