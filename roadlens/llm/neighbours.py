"""Approximate nearest neighbours by cross-polytope hashing.

A table of the index turns every unit vector by fast pseudo-random rotations and files it
under the signed axis it comes closest to. A query looks into the cells of its closest axes
in every table, and what it finds there is ranked by exact cosine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens import config
from roadlens.llm.staging import stage

#: Rows of one cell that a task compares at once; larger cells are cut into blocks.
BLOCK_ROWS = 20_000


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    n, width, half = len(x), x.shape[1], 1
    while half < width:
        pairs = x.reshape(n, -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        half *= 2
    return x


def nearest_axes(vectors: np.ndarray, table: int, probes: int, seed: int) -> np.ndarray:
    """The ``probes`` closest signed axes of each vector after the rotations of ``table``."""
    width = 1 << max(vectors.shape[1] - 1, 1).bit_length()
    signs = np.random.default_rng([seed, table]).choice([-1.0, 1.0], size=(3, width))
    x = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    for turn in signs:
        x = _hadamard(x * turn)
    axes = np.argsort(-np.abs(x), axis=1, kind="stable")[:, :probes]
    return 2 * axes + (np.take_along_axis(x, axes, axis=1) > 0)


def _matrix(column: pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return flat.reshape(len(column), -1)


def _cells(vectors: DataFrame, tables: int, probes: int, seed: int) -> DataFrame:
    """``id``, ``vector`` and one row for each cell in which the vector is filed or sought."""

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(1))
                codes = [nearest_axes(x, t, probes, seed) + (t << 32) for t in range(tables)]
                cells = pa.array(list(np.concatenate(codes, axis=1).astype(np.int64)), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), cells], ["id", "vector", "cells"])

    found = vectors.mapInArrow(run, "id long, vector array<double>, cells array<long>")
    return found.select("id", "vector", F.explode("cells").alias("cell"))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k largest scores and of all that may tie with the last of them."""
    if len(scores) <= k:
        return np.arange(len(scores))
    return np.flatnonzero(scores >= np.partition(scores, -k)[-k] - 1e-9)


def _compare(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Each query's best candidates in each cell: ``query_id``, ``vec_id`` and exact ``score``."""
    spark = rows.sparkSession
    blocks = rows.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    blocks = config.small_side(stage(blocks, "cells"))
    rows = rows.join(blocks, "cell").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    queries = queries.join(blocks, "cell").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def run(found: pa.Table, asked: pa.Table) -> pa.Table:
        out = []
        if found.num_rows and asked.num_rows:
            x, ids = _matrix(found["vector"]), found["id"].to_numpy()
            x_norm = np.sqrt((x * x).sum(axis=1))
            for query, vector in zip(asked["id"].to_pylist(), _matrix(asked["vector"]), strict=True):
                rough = (x @ vector) / x_norm / np.sqrt((vector * vector).sum())
                rough[ids == query] = -np.inf
                near = _best(rough, ids, k)
                near = near[ids[near] != query]
                exact = (x[near] * vector).sum(axis=1) / (x_norm[near] * np.sqrt((vector * vector).sum()))
                order = np.lexsort((ids[near], -exact))[:k]
                out.append((np.full(len(order), query), ids[near][order], exact[order]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [[], [], []]
        types = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["query_id", "vec_id", "score"])

    keys = ["cell", "block"]
    found = rows.select(*keys, "id", "vector").groupBy(*keys).cogroup(queries.select(*keys, "id", "vector").groupBy(*keys))
    return found.applyInArrow(run, "query_id long, vec_id long, score double")


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, *, key: str = "vec_id", vector: str = "embedding", k: int = 5,
    tables: int = 28, probes: int = 4, seed: int = 11,
) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and cosine ``score`` of the k nearest rows found.

    Both inputs need ``key`` and ``vector``; a query never finds rows with its own key. Equal
    scores rank by smaller key, and repeated rows count once. Vectors that are null, zero, of
    another length than most, or hold a null, NaN or infinite component take no part, and
    neither do null keys. A query that finds fewer than k rows in its cells is compared with
    all rows, in blocks.
    """
    length = vectors.agg(F.mode(F.size(vector))).first()[0]

    def clean(df: DataFrame) -> DataFrame:
        values = F.transform(vector, lambda x: x.cast("double"))
        bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        rows = df.select(F.col(key).cast("long").alias("id"), values.alias("vector")).where("id IS NOT NULL AND vector IS NOT NULL")
        return rows.where((F.size("vector") == F.lit(length)) & ~bad & F.exists("vector", lambda x: x != 0)).distinct()

    if not length or length < 0:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, asked = clean(vectors), clean(queries)
    found = stage(_compare(_cells(rows, tables, 1, seed), _cells(asked, tables, probes, seed), k), "neighbours").distinct()
    enough = found.groupBy("query_id").count().where(F.col("count") >= k).select(F.col("query_id").alias("id"))
    short = stage(asked.join(enough, "id", "left_anti"), "short-queries")
    if not short.isEmpty():
        everything = _compare(rows.withColumn("cell", F.lit(0)), short.withColumn("cell", F.lit(0)), k)
        found = found.union(everything).distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
