"""The stages of the pipeline one after the other on the small tables."""

from __future__ import annotations

import os

import corpus_pipeline

from roadlens.llm.staging import stage


def test_stages_keep_columns_and_pack_everything(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    columns, counts = docs.columns, [docs.count()]
    for name, function in corpus_pipeline.STAGES[:-1]:
        docs = stage(function(spark, docs, sf001), "test-stage")
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[0] > counts[1] == counts[2] > counts[3] > 0
    packed = corpus_pipeline.pack_sequences(spark, docs, sf001)
    assert packed.where("piece = 0").count() == counts[4]


def test_one_row_of_each_group_stays_whatever_its_key(spark):
    text = lambda name: " ".join(f"{name}{k}" for k in range(100))
    rows = [
        (5, text("a")), (5, text("a")), (3, text("a") + " more"),  # a repeated row and a near copy with a smaller key
        (None, text("b")), (None, text("b")),
        (3, text("c")), (5, text("d")),  # other texts under the same keys
        (None, ""), (None, None), (8, ""), (8, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([rows[2], rows[3], *rows[5:]], key=str)


def test_columns_of_any_name_pass_through(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    docs = docs.selectExpr("*", "doc_id * 2 AS row", "doc_id * 3 AS quality", "doc_id * 5 AS _row", "doc_id * 7 AS _quality")
    for function in (corpus_pipeline.keep_good_documents, corpus_pipeline.keep_one_of_each_group):
        kept = function(spark, docs, sf001)
        assert kept.columns == docs.columns
        rows = kept.select("doc_id", "row", "quality", "_row", "_quality").collect()
        assert rows and all(tuple(r)[1:] == tuple(r["doc_id"] * k for k in (2, 3, 5, 7)) for r in rows)
