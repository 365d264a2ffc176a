"""Remove lines that many documents share, with an index of line hashes.

The index is a set of sorted runs in levels. A new batch of lines is merge-joined against
the runs: lines that no run holds are new, and the batch names the document that keeps them; of
the others it only adds how many documents hold them. The batch then becomes a run of its own.
When a level is full, its runs are merged into one run of the next level.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens import config
from roadlens.llm.staging import BLANKS, ascii_lower, shared_path, stage

HASH = ["line_a", "line_b"]


class LineRuns:
    """Levelled sorted runs of (line hash, number of documents, document that keeps the line).

    Each run is a bucketed table sorted by hash, so joins read it in place without a shuffle.
    """

    def __init__(self, spark: SparkSession, *, fanout: int = 3, buckets: int | None = None):
        self.spark, self.fanout = spark, fanout
        self.buckets = buckets or config.shuffle_partitions(spark)
        self.levels: list[list[str]] = []
        self.folders: dict[str, str] = {}

    def _write(self, lines: DataFrame, level: int) -> None:
        name = f"line_run_{uuid4().hex}"
        dealt = lines.repartition(self.buckets, *HASH)
        self.folders[name] = shared_path(self.spark, "line-run")
        dealt.write.bucketBy(self.buckets, *HASH).sortBy(*HASH).option("path", self.folders[name]).saveAsTable(name)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(name)

    def absorb(self, lines: DataFrame) -> None:
        """Add a batch of (line hash, ``docs``, ``keeper``), each hash once. Lines that an earlier
        batch had stay with the keeper named there."""
        new = F.lit(True)
        for i, name in enumerate(self.names()):
            held = self.spark.table(name).select(*HASH, F.lit(True).alias(f"_held{i}"))
            lines = lines.join(held.hint("merge"), HASH, "left")
            new &= F.col(f"_held{i}").isNull()
        self._write(lines.select(*HASH, "docs", F.when(new, F.col("keeper")).alias("keeper")), 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)
            self._forget(full)
            level += 1

    def names(self) -> list[str]:
        return [name for level in self.levels for name in level]

    def _merged(self, names: list[str]) -> DataFrame:
        """The lines of some runs, each once. Only the first batch with a line names a keeper.

        The files are read as they are: Spark 4.1 takes a union of bucketed tables for grouped by
        bucket, which it isn't, and would leave lines of different runs apart.
        """
        lines = self.spark.read.schema(self.spark.table(names[0]).schema).parquet(*[self.folders[name] for name in names])
        return lines.groupBy(*HASH).agg(F.sum("docs").alias("docs"), F.max("keeper").alias("keeper"))

    def _forget(self, names: list[str]) -> None:
        """Take names out of the catalog; the files stay for frames that still read them."""
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")

    def close(self) -> DataFrame:
        """All lines with their documents' number and keeper; the runs leave the catalog."""
        lines = self._merged(self.names())
        self._forget(self.names())
        self.levels = []
        return lines


def _hashes(line: Column) -> list[Column]:
    return [F.xxhash64(F.lit(i), line).alias(name) for i, name in enumerate(HASH)]


def repeated_lines(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", min_chars: int = 20, min_docs: int = 3, batches: int = 4
) -> DataFrame:
    """Hash of each line found in at least ``min_docs`` rows, with the largest key holding it.

    Documents arrive in ``batches`` ranges of their key, largest first, so the first batch
    that has a line also has its keeper.
    """
    low, high = docs.agg(F.min(key), F.max(key)).first()
    low, high = low or 0, high or 0
    width = (high - low) // batches + 1
    batch = F.coalesce(F.floor((F.lit(high) - F.col("_key")) / width), F.lit(batches - 1))
    lines = F.split(ascii_lower(F.coalesce(text, F.lit(""))), "\n")
    keys = F.array_distinct(F.transform(lines, lambda line: F.btrim(line, F.lit(BLANKS))))
    rows = docs.select(F.col(key).alias("_key"), F.explode(keys).alias("_line")).where(F.char_length("_line") >= min_chars)
    found = stage(rows.select("_key", batch.alias("_batch"), *_hashes(F.col("_line"))), "line-hashes")
    runs = LineRuns(docs.sparkSession)
    for i in range(batches):
        arrived = found.where(F.col("_batch") == i).groupBy(*HASH)
        runs.absorb(arrived.agg(F.count("*").alias("docs"), F.max("_key").alias("keeper")))
    return stage(runs.close().where(F.col("docs") >= min_docs).select(*HASH, "keeper"), "common-lines")


def split_repeated_lines(docs: DataFrame, *, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """Each row of ``docs`` as struct ``doc``, with all its ``lines`` and the ``kept`` ones.

    Lines compare without case (A to Z) and surrounding white space. A common line stays only
    in the row or rows with the largest key; null keys rank lowest and count as equal.
    Null and empty texts are one empty line. Other columns don't matter.
    """
    keepers = repeated_lines(docs, key=key, text=text, **options)
    body = F.coalesce(F.col(text), F.lit(""))
    at = F.posexplode(F.split(ascii_lower(body), "\n")).alias("_at", "_line")
    rows = docs.select(F.col(key).alias("_key"), F.xxhash64(body).alias("_body"), at)
    rows = rows.select("_key", "_body", "_at", F.btrim("_line", F.lit(BLANKS)).alias("_line"))
    rows = rows.where(F.char_length("_line") >= options.get("min_chars", 20)).select("_key", "_body", "_at", *_hashes(F.col("_line")))
    dropped = rows.join(keepers, HASH).where(~F.col("_key").eqNullSafe(F.col("keeper")))
    dropped = dropped.groupBy("_key", "_body").agg(F.collect_set("_at").alias("_dropped"))
    dropped = dropped.select(F.col("_key").alias("_of"), F.col("_body").alias("_text"), "_dropped")
    whole = docs.select(F.struct("*").alias("doc"), F.col(key).alias("_key"), body.alias("_whole"))
    joined = whole.join(dropped, F.col("_key").eqNullSafe(F.col("_of")) & (F.xxhash64("_whole") == F.col("_text")), "left")
    lines = F.split("_whole", "\n")
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "_dropped")
    kept = F.when(F.col("_dropped").isNull(), F.col("lines")).otherwise(F.transform(places, lambda i: F.get("lines", i)))
    return joined.select("doc", lines.alias("lines"), "_dropped").select("doc", "lines", kept.alias("kept"))


def drop_repeated_lines(docs: DataFrame, *, text: str = "text", **options) -> DataFrame:
    """``docs`` with common lines taken out of ``text``; all rows and columns stay, and null texts stay null."""
    split = split_repeated_lines(docs, text=text, **options)
    whole = F.when(F.col(f"doc.`{text}`").isNotNull(), F.array_join("kept", "\n"))
    columns = [whole.alias(c) if c == text else F.col(f"doc.`{c}`") for c in docs.columns]
    return split.select(*columns)
