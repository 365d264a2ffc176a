"""The operators over the tables ``documents``, ``labels``, ``pages`` and ``embeddings``.

Each function takes the session and the folder that holds the tables, and returns one row
per document, page, piece or neighbour.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import classifier, licenses, lines, mixing, near, neighbours, packing, passages, periods, phrases, rules, tokenfiles, warc
from roadlens.llm.staging import shared_path

#: A document is predicted to be of good quality from this score.
GOOD_SCORE = 0.3


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """Documents repeated to their sources' target weights, in random order."""
    return mixing.mix_sources(_table(spark, base, "documents"), copy="copy")


def line_deduplication(spark: SparkSession, base: str) -> DataFrame:
    """How many lines each document has and loses, and the digest of what stays."""
    split = lines.split_repeated_lines(_table(spark, base, "documents").select("doc_id", "text"))
    return split.select(
        "doc.doc_id", F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
        F.sha2(F.array_join("kept", "\n"), 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """The group of near-duplicates each document belongs to."""
    return near.near_duplicates(_table(spark, base, "documents"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages as WARC archives and list the records read back from them."""
    folder = shared_path(spark, "archives")
    warc.write_archives(_table(spark, base, "pages"), folder)
    return warc.read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Text measures of each document and whether the rules keep it."""
    judged = rules.judge_quality(_table(spark, base, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def repeated_passage_removal(spark: SparkSession, base: str) -> DataFrame:
    """How many words each document has and loses, and the digest of what stays."""
    removed = passages.remove_repeated_passages(_table(spark, base, "documents"))
    return removed.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1,024 tokens."""
    packed = packing.pack_documents(_table(spark, base, "documents"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def license_scan(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices and wordings in each document."""
    found = licenses.find_licenses(_table(spark, base, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", "n_words", F.col("n_notices").alias("n_base"), "first_word", "last_word", F.col("notice_labels").alias("base_labels"), "labels", "score"
    )


def similar_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all others."""
    vectors = _table(spark, base, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def _held_out(key: str = "doc_id"):
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % 5 == 0


def quality_model(spark: SparkSession, base: str, docs: DataFrame) -> classifier.QualityModel:
    """Fitted on the labelled documents, without the fifth that is held out by key."""
    return classifier.fit_quality_model(docs, _table(spark, base, "labels"), ~_held_out())


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """The calibrated quality score of each document."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    scored = classifier.score_quality(docs, quality_model(spark, base, docs)).drop("text")
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def collocations(spark: SparkSession, base: str) -> DataFrame:
    """The phrases of each language whose words belong together, best first."""
    return phrases.find_collocations(_table(spark, base, "documents").select("lang", "text"))


def stored_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Write the token ids of all documents and list where each document stands in the files."""
    folder = shared_path(spark, "tokens")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenfiles.write_token_files(_table(spark, base, "documents"), folder, vocabulary)
    found = tokenfiles.read_token_files(spark, folder)
    return found.select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def run_report(docs: DataFrame) -> DataFrame:
    """How many periodic runs each document has, the longest one, and digests of all runs and of
    the collapsed text."""
    found = periods.collapse_periodic_runs(docs)
    longest = F.array_max(F.expr("transform(runs, r -> struct(r.length as length, -r.start as start, -r.period as period))"))
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), lines.alias("lines"), "collapsed")
    return found.select(
        "doc_id", "n_runs", (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
