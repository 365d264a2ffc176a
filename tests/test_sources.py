"""Readers fail clearly on bad layouts; CSV parts round-trip; missing models are reported."""

from __future__ import annotations

import os
import tempfile

import pytest

from roadlens.schema import LABELS_SCHEMA
from roadlens.sources import sinks, tables


def test_csv_parts_round_trip_and_reordered_part_fails(spark):
    folder = tempfile.mkdtemp(prefix="roadlens-csv-")
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("bookingID,label\n1,0\n2,1\n")
    with open(os.path.join(folder, "b.csv"), "w") as f:
        f.write("bookingID,label\n3,\n")
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("not a table\n")
    files = tables.list_input_files(spark, folder).collect()
    assert sorted(os.path.basename(r["path"]) for r in files) == ["a.csv", "b.csv"]
    rows = sorted(tuple(r) for r in tables.read_csv_parts(spark, folder, LABELS_SCHEMA).collect())
    assert rows == [(1, 0), (2, 1), (3, None)]
    with open(os.path.join(folder, "c.csv"), "w") as f:
        f.write("label,bookingID\n0,4\n")
    with pytest.raises(Exception):
        tables.read_csv_parts(spark, folder, LABELS_SCHEMA).collect()


def test_missing_parquet_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="roadlens-pq-")
    spark.createDataFrame([(1,)], "bookingID long").write.parquet(f"{folder}/trip_labels.parquet")
    with pytest.raises(tables.SchemaMismatch):
        tables.trip_labels(spark, folder)


def test_missing_model_is_reported():
    with pytest.raises(FileNotFoundError):
        sinks.load_model(os.path.join(tempfile.mkdtemp(), "no-model"))


def test_snapshots_replace_for_readers(spark):
    root = tempfile.mkdtemp(prefix="roadlens-snap-")
    sinks.write_snapshot(spark.createDataFrame([(1,)], "x int"), root, "t")
    second = sinks.write_snapshot(spark.createDataFrame([(2,)], "x int"), root, "t")
    assert sinks.latest_snapshot(spark, root, "t") == second
    assert [r["x"] for r in sinks.read_latest(spark, root, "t").collect()] == [2]
