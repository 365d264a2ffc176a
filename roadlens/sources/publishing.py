"""Publish runs under one fixed table name, and withdraw bad ones.

Every run is written to a folder of its own; only then does the catalog table move to it.
Readers of the name therefore find exactly one whole run at any time, and earlier runs stay
where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.sources import sinks

LOG = "_published"


class Publication:
    """One table name in the catalog and the runs published under it, kept below ``root``."""

    def __init__(self, spark: SparkSession, table: str, root: str):
        self.spark, self.table, self.root = spark, table, root.rstrip("/")

    def _standing(self) -> list[tuple[str, str]]:
        """Name and folder of the published runs that were not withdrawn, oldest first."""
        if sinks.latest_snapshot(self.spark, self.root, LOG) is None:
            return []
        runs = sinks.read_latest(self.spark, self.root, LOG).orderBy("position").collect()  # a line per run
        return [(r["run"], r["path"]) for r in runs]

    def _show(self, place: str) -> None:
        """Point the table name at a run's folder."""
        place = place.replace("'", "\\'")
        if self.spark.catalog.tableExists(self.table):
            self.spark.sql(f"ALTER TABLE {self.table} SET LOCATION '{place}'")
        else:
            self.spark.sql(f"CREATE TABLE {self.table} USING parquet LOCATION '{place}'")

    def _record(self, runs: list[tuple[str, str]]) -> None:
        lines = [(i, *run) for i, run in enumerate(runs)]
        sinks.write_snapshot(self.spark.createDataFrame(lines, "position int, run string, path string").coalesce(1), self.root, LOG)

    def publish(self, run: str, rows: DataFrame) -> None:
        """Show ``rows`` under the table name. Publishing the newest run again changes nothing, except
        that it finishes a publication that was cut off."""
        runs = self._standing()
        if not runs:  # what readers find if the first run is withdrawn
            runs = [("", sinks.write_snapshot(rows.where(F.lit(False)), self.root, "runs"))]
        if runs[-1][0] != run:
            runs = [*runs, (run, sinks.write_snapshot(rows, self.root, "runs"))]
            self._record(runs)
        self._show(runs[-1][1])

    def withdraw(self) -> None:
        """Show the run before the present one again, or an empty table if there was none."""
        runs = self._standing()
        if len(runs) > 1:
            self._record(runs[:-1])
            self._show(runs[-2][1])

    def read(self) -> DataFrame:
        return self.spark.table(self.table)
