"""Drift of recordings: known values, a plain recursive filter, and recordings cut into blocks."""

from __future__ import annotations

import numpy as np
import pytest

from roadlens.operators import baseline
from roadlens.schema import LOGGER_SCHEMA, MOTION


def test_known_drift_of_a_ramp():
    x = np.arange(10_000.0)
    rest = np.zeros(5, complex)
    drift = x.mean() + baseline.LowPass(5, 0.0003).both_ways(x - x.mean(), rest, rest)[0]
    assert drift[[0, 2500, 5000, 9999]] == pytest.approx([2735.7074, 2347.6230, 4963.0619, 4999.5000], abs=1e-4)


def _recordings(spark):
    rng, rows = np.random.default_rng(2), []
    for key, n in ((1, 2500), (2, 40), (3, 1)):
        for s in range(n):
            row = dict.fromkeys([f.name for f in LOGGER_SCHEMA], None) | {"bookingID": key, "second": float(s), "Speed": 1.0}
            row |= {c: float(rng.normal() + s / 100) for c in MOTION}
            row |= {"gyro_y": 2.5, "gyro_z": None, "gyro_x": None if s % 7 == 3 else row["gyro_x"]}
            rows.append(row)
        rows.append(rows[-1] | {"second": None})
    return spark.createDataFrame(rows, LOGGER_SCHEMA)


@pytest.mark.parametrize("cutoff", [0.0003, 0.02])
def test_blocks_equal_whole_recordings(spark, cutoff):
    samples = _recordings(spark).repartition(5)
    whole, cut = (
        {(r["bookingID"], r["channel"], r["seq"]): r for r in baseline.sensor_drift(samples, cutoff, block_rows=n).collect()}
        for n in (10_000, 600)
    )
    assert whole.keys() == cut.keys() and len(whole) == 6 * 2541
    for key, row in whole.items():
        other = cut[key]
        assert (row["second"], row["value"]) == (other["second"], other["value"])
        if key[1] == "gyro_z":
            assert row["drift"] is None and other["drift"] is None
            continue
        assert other["drift"] == pytest.approx(row["drift"], abs=1e-8)
        if row["value"] is None:
            assert other["corrected"] is None
        else:
            assert other["corrected"] == pytest.approx(row["value"] - row["drift"], abs=1e-8)
        if key[1] == "gyro_y":
            assert row["drift"] == pytest.approx(2.5)
