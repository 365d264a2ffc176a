"""A growing folder is read once per file; a published name always shows one whole run."""

from __future__ import annotations

import os
import tempfile

from sqlcheck import assert_rows_match, duck

from roadlens.plans import scores
from roadlens.schema import LABELS_SCHEMA
from roadlens.sources import intake
from roadlens.sources.publishing import Publication

PUBLISHED_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY model_tag, bookingID
    ORDER BY scored_at DESC, CASE WHEN isnan(probability) THEN NULL ELSE probability END DESC NULLS LAST, prediction DESC NULLS LAST) AS nth
  FROM trip_predictions),
runs AS (SELECT model_tag, row_number() OVER (ORDER BY min(scored_at), model_tag) AS reading FROM trip_predictions GROUP BY model_tag),
shown AS (
  SELECT reading, model_tag FROM runs UNION ALL
  SELECT (SELECT max(reading) + 1 FROM runs), model_tag FROM runs WHERE reading = (SELECT max(reading) - 1 FROM runs))
SELECT reading, bookingID, model_tag, prediction, CASE WHEN isnan(probability) THEN NULL ELSE probability END, scored_at
FROM shown JOIN ranked USING (model_tag) WHERE nth = 1
"""


def _write(folder: str, name: str, *rows: str) -> None:
    with open(os.path.join(folder, name), "w") as f:
        f.write("\n".join(["bookingID,label", *rows]) + "\n")


def test_only_new_and_changed_files_are_read(spark):
    folder, store = tempfile.mkdtemp(prefix="roadlens-inbox-"), tempfile.mkdtemp(prefix="roadlens-store-")
    take = lambda: intake.take_in(spark, folder, LABELS_SCHEMA, store)
    table = lambda: sorted(tuple(r) for r in intake.read_table(spark, LABELS_SCHEMA, store).collect())
    assert take() == 0 and table() == []
    _write(folder, "a+b 5%é.csv", "1,0", "1,0")
    _write(folder, "[x]*.csv", "2,1")
    _write(folder, "gone.csv", "3,1")
    _write(folder, "notes.txt", "9,9")
    for sub in ("old", "day=1"):
        os.mkdir(os.path.join(folder, sub))
        _write(os.path.join(folder, sub), "c.csv", "8,1")
    assert take() == 3 and table() == [(1, 0, 2), (1, 0, 2), (2, 1, 2), (3, 1, 2)]
    assert take() == 0
    _write(folder, "[x]*.csv", "2,0", "4,1")
    _write(folder, "x.csv", "5,1")
    os.remove(os.path.join(folder, "gone.csv"))
    assert take() == 2 and table() == [(1, 0, 2), (1, 0, 2), (2, 0, 4), (4, 1, 4), (5, 1, 4)]
    assert take() == 0 and len(table()) == 5


def test_name_shows_one_whole_run(spark):
    shown = Publication(spark, "test_scores", tempfile.mkdtemp(prefix="roadlens-publish-"))
    rows = lambda *xs: spark.createDataFrame([(x,) for x in xs], "x int")
    found = lambda frame: sorted(r[0] for r in frame.collect())
    shown.publish("a", rows(1, 2))
    before = shown.read()
    shown.publish("b", rows(3))
    shown.publish("b", rows(4))
    assert found(shown.read()) == [3] and found(before) == [1, 2]
    shown.withdraw()
    assert found(shown.read()) == [1, 2]
    shown.publish("c", rows(5))
    shown.withdraw()
    assert found(shown.read()) == [1, 2]
    shown.withdraw()
    shown.withdraw()
    assert found(shown.read()) == [] and shown.read().columns == ["x"]


def test_scoring_runs_are_published_in_turn(spark, sf0001, odd):
    for base in (sf0001, odd):
        found = scores.publish_scoring_runs(spark, base, tempfile.mkdtemp(prefix="roadlens-publish-"))
        assert found.columns == ["reading", "bookingID", "model_tag", "prediction", "probability", "scored_at"]
        assert_rows_match(found.collect(), duck(base, PUBLISHED_SQL), 2)
