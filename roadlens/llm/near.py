"""Near-duplicate documents with SetSketch registers.

A document's distinct word shingles are summarised in registers: truncated logarithms of
exponentially distributed minima. Registers of similar sets agree often, so bands of them
select candidates; their joint likelihood estimates the similarity of a pair, and full
shingle sets confirm it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens import config
from roadlens.llm.components import connected_components
from roadlens.llm.staging import stage
from roadlens.llm.words import Words, mix, shingles, word_blocks

REGISTERS, BAND = 128, 4
#: Spacing of register values, and rate of the exponential variables.
BASE, RATE = 1.001, 20.0
#: Estimates this far below the threshold still go to the exact comparison (four standard errors).
MARGIN = 0.15
#: Pairs of the sets that hold a shingle are listed up to this many sets.
LISTED = 50
_FACTORS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each document, and where each document begins in
    them. A document with fewer words than ``size`` has one shingle, all its words."""
    hashes, at = shingles(words, size)
    rows = np.searchsorted(words.first, at, side="right") - 1
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = np.zeros(len(short), np.uint64)
    for i in range(size - 1):
        more = counts[short] > i
        whole[more] = mix(whole[more] * np.uint64(2 * size + 1) + words.hashes[words.first[short[more]] + i])
    hashes, rows = np.append(hashes, whole), np.append(rows, short)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    hashes, rows = hashes[new], rows[new]
    return hashes, np.searchsorted(rows, np.arange(len(counts) + 1))


def registers(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """SetSketch registers of each non-empty set. Those of a union are the maxima of its parts."""
    least = np.stack([np.minimum.reduceat(hashes * factor, first) for factor in _FACTORS], axis=1)
    smallest = -np.log1p(-(least.astype(float) + 0.5) * 2.0**-64) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, 65535).astype("<u2")


def likely_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of pairs of sets with known sizes, from how often
    one register exceeds the other."""
    above, below = (a > b).sum(axis=1), (a < b).sum(axis=1)
    u = (n_a / (n_a + n_b))[:, None]
    v = 1 - u
    j = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)

    def exceeds(share: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.maximum(share, 0) * (BASE - 1) / BASE) / np.log(BASE)

    more, less = exceeds(u - v * j), exceeds(v - u * j)
    tiny = 1e-12
    likelihood = (
        above[:, None] * np.log(more + tiny) + below[:, None] * np.log(less + tiny)
        + (a.shape[1] - above - below)[:, None] * np.log(np.maximum(1 - more - less, tiny))
    )
    return np.take_along_axis(j, likelihood.argmax(axis=1)[:, None], axis=1)[:, 0]


def sketch_documents(docs: DataFrame, *, key: str = "doc_id", text: str = "text", size: int = 5) -> DataFrame:
    """``key``, ``n_shingles``, ``set_id`` (a hash of the shingle set, null if empty) and ``registers``."""
    kind = docs.schema[key].dataType.simpleString()

    def run(batches):
        for batch in batches:
            for words in word_blocks(batch.column(1), lower=True):
                hashes, first = shingle_sets(words, size)
                counts = np.diff(first)
                some = np.flatnonzero(counts)
                ids, sketches = [None] * len(counts), [None] * len(counts)
                if len(some):
                    sums = np.add.reduceat(mix(hashes), first[some]).view(np.int64)
                    for i, total, values in zip(some, sums.tolist(), registers(hashes, first[some]), strict=True):
                        ids[i], sketches[i] = total, values.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(words.rows)), pa.array(counts.astype(np.int64)), pa.array(ids, pa.int64()), pa.array(sketches, pa.binary())],
                    ["doc", "n_shingles", "set_id", "registers"],
                )

    return docs.select(key, text).mapInArrow(run, f"doc {kind}, n_shingles long, set_id long, registers binary")


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(-1, REGISTERS)


def _band_cells(sets: DataFrame) -> DataFrame:
    """``set_id`` and one ``cell`` for each band of registers."""

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                values = _matrix(batch.column(1)).astype(np.uint64).reshape(batch.num_rows, -1, BAND)
                cells = np.broadcast_to(np.arange(1, values.shape[1] + 1, dtype=np.uint64), values.shape[:2]).copy()
                for i in range(BAND):
                    cells = mix(cells * np.uint64(0x9E3779B97F4A7C15) + values[:, :, i])
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(cells.view(np.int64)), pa.list_(pa.int64()))], ["set_id", "cells"])

    return sets.select("set_id", "registers").mapInArrow(run, "set_id long, cells array<long>").select("set_id", F.posexplode("cells").alias("band", "cell"))


def _estimate(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs of sets (``a``, ``b``) that may reach the threshold, with their ``likely`` similarity."""
    side = lambda name: sets.select(F.col("set_id").alias(name), F.col("registers").alias(f"r{name}"), F.col("n_shingles").alias(f"n{name}"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "ra", "rb", "na", "nb")

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                sizes = [part.column(i).to_numpy().astype(float) for i in (4, 5)]
                likely = likely_similarity(_matrix(part.column(2)), _matrix(part.column(3)), *sizes)
                rows = pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(likely)], ["a", "b", "likely"])
                yield rows.filter(pa.array(likely >= threshold - MARGIN))

    return joined.mapInArrow(run, "a long, b long, likely double")


def _linked(one: pa.ListScalar, other: pa.ListScalar, percent: int) -> bool:
    """Whether two sets of shingle hashes share enough of their union."""
    x, y = one.values.to_numpy(), other.values.to_numpy()
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= percent * (len(x) + len(y) - common)


def _confirm(pairs: DataFrame, full: DataFrame, threshold: float) -> DataFrame:
    """Pairs whose full shingle sets reach the threshold."""
    side = lambda name: full.select(F.col("set_id").alias(name), F.col("shingles").alias(f"s{name}"))
    joined = pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b").select("a", "b", "sa", "sb")
    percent = round(100 * threshold)

    def run(batches):
        for batch in batches:
            linked = [_linked(one, other, percent) for one, other in zip(batch.column(2), batch.column(3), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return joined.mapInArrow(run, "a long, b long")


def _full_sets(docs: DataFrame, sketches: DataFrame, wanted: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """Shingle sets of the wanted ``set_id``s, each from the text of one document that has it."""
    owners = sketches.join(wanted, "set_id").groupBy("set_id").agg(F.min("doc").alias("_doc"))
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(config.small_side(stage(owners, "owners")), F.col("_key").eqNullSafe(F.col("_doc")))

    def run(batches):
        for batch in batches:
            for words in word_blocks(batch.column(1), lower=True):
                hashes, first = shingle_sets(words, size)
                asked = batch.column(0).take(pa.array(words.rows)).to_pylist()
                rows = []
                for i, want in enumerate(asked):
                    own = hashes[first[i] : first[i + 1]]
                    if len(own) and int(mix(own).sum().view(np.int64)) == want:  # another row may share the key
                        rows.append((want, own.view(np.int64)))
                if rows:
                    ids, found = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.list_(pa.int64()))], ["set_id", "shingles"])

    return texts.select("set_id", "_text").mapInArrow(run, "set_id long, shingles array<long>").dropDuplicates(["set_id"])


def _rarest_shingles(full: DataFrame, percent: int) -> DataFrame:
    """``set_id`` and ``shingle``: the rarest shingles of each set, as far as other sets have them.

    Two sets that share ``percent`` of their union share one of these: each set lacks at most
    the rest of its own shingles in the other, so that many and one more can't all be missing
    there. Text that many sets have comes last in this order.
    """
    every = full.select("set_id", F.size("shingles").alias("n_shingles"), F.explode("shingles").alias("shingle"))
    common = every.join(every.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1"), "shingle")
    own = Window.partitionBy("set_id")
    unique = F.col("n_shingles") - F.count("*").over(own)
    common = common.withColumn("place", unique + F.row_number().over(own.orderBy("n", "shingle")))
    return common.where(F.col("place") <= F.floor(F.col("n_shingles") * (100 - percent) / 100) + 1).select("set_id", "shingle")


def _links_across(cells: DataFrame, roots: DataFrame, sets: DataFrame, full: DataFrame, threshold: float) -> DataFrame:
    """Links between sets that share a cell with another component.

    Sets meet by their rarest shingles. Members of a shingle's largest component meet the
    others alone: pairs within a component cost nothing. Where few sets hold a shingle, their
    pairs are listed, estimated and confirmed; where many do, the join itself compares full
    sets, so only links leave it.
    """
    percent = round(100 * threshold)
    rooted = lambda df: df.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    placed = rooted(cells.select("set_id", "cell"))
    mixed = placed.groupBy("cell").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least <> most")
    wanted = stage(placed.join(mixed, "cell").select("set_id").distinct(), "wanted")
    rare = stage(rooted(_rarest_shingles(full.join(config.small_side(wanted), "set_id"), percent)), "rare-shingles")

    marks = ["mark0", "mark1"]
    parts = rare.groupBy("shingle", "root").agg(F.count("*").alias("n"), *(F.bit_xor(F.xxhash64("set_id", F.lit(name))).alias(name) for name in marks))
    holders = parts.groupBy("shingle").agg(F.max(F.struct("n", "root")).alias("main"), F.count("*").alias("parts"), F.sum("n").alias("n"), *(F.bit_xor(name).alias(name) for name in marks))
    # Shingles that the same sets hold bring the same pairs together, so one of them is enough.
    met = holders.where("parts > 1").groupBy("n", *marks).agg(F.min(F.struct("shingle", "main.root")).alias("one"))
    met = met.select("one.shingle", F.col("one.root").alias("main"), (F.col("n") > LISTED).alias("many"))
    members = rare.join(met, "shingle").groupBy("set_id", "root").agg(F.collect_list(F.struct("shingle", "main", "many")).alias("met"))
    members = stage(members.join(sets.select("set_id", "n_shingles"), "set_id"), "members")

    def meet(rows: DataFrame, many: bool, *more: str) -> DataFrame:
        """Each pair at the least shingle that both hold, as structs ``a`` and ``b``."""
        rows = rows.select(F.explode(F.filter("met", lambda x: x["many"] == F.lit(many))).alias("at"), F.col("met.shingle").alias("rare"), "set_id", "root", "n_shingles", *more)
        side = lambda name: rows.select("at.shingle", "at.main", F.struct("set_id", "root", "rare", "n_shingles", *more).alias(name))
        fits = (F.col("a.root") != F.col("b.root")) & (100 * F.least("a.n_shingles", "b.n_shingles") >= percent * F.greatest("a.n_shingles", "b.n_shingles"))
        once = (F.col("b.root") == F.col("main")) | (F.col("a.set_id") < F.col("b.set_id"))
        first = F.array_min(F.array_intersect("a.rare", "b.rare")) == F.col("shingle")
        linked = (100 + percent) * F.size(F.array_intersect("a.shingles", "b.shingles")) >= percent * (F.col("a.n_shingles") + F.col("b.n_shingles")) if more else F.lit(True)
        pairs = side("a").where("a.root <> main").drop("main").join(side("b"), "shingle").where(fits & once & first & linked)
        return pairs.select("a.set_id", "b.set_id").toDF("a", "b")

    crowded = members.where(F.exists("met", lambda x: x["many"]))
    whole = stage(full.join(config.small_side(crowded.select("set_id")), "set_id").join(crowded, "set_id"), "crowded")
    listed = stage(_estimate(meet(members, False), sets, threshold), "listed")
    return _confirm(listed, full, threshold).union(meet(whole, True, "shingles"))


def _apart(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs whose ends are not connected yet."""
    side = lambda name: roots.select(F.col("node").alias(name), F.col("root").alias(f"root_{name}"))
    joined = pairs.join(side("a"), "a", "left").join(side("b"), "b", "left")
    return joined.where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b")


def _merge(roots: DataFrame, links: DataFrame) -> DataFrame:
    """Components after more ``links``."""
    links = stage(links, "links")
    return roots if links.isEmpty() else connected_components(links.union(roots.select("node", "root")))


def near_duplicates(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", size: int = 5, threshold: float = 0.75
) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Documents are linked when the Jaccard similarity of their sets of ``size``-word shingles
    reaches ``threshold``; component_id is the smallest key that links lead to, and kept marks
    the document with that key. Equal sets are one node of the graph, so copies cost one
    sketch. First every set is compared with the likeliest of its cells' leaders, then with the
    others that are not connected to it, and at last sets of different components that share
    one of their rarest shingles are compared. A text without words is linked
    with nothing. Rows that share a key share the fate of that key.
    """
    sketches = stage(sketch_documents(docs, key=key, text=text, size=size), "sketches")
    sets = sketches.where("set_id IS NOT NULL").groupBy("set_id").agg(F.first("registers").alias("registers"), F.first("n_shingles").alias("n_shingles"))
    sets = stage(sets, "sets")
    cells = _band_cells(sets)
    common = cells.groupBy("cell").agg(F.count("*").alias("n"), F.min(F.struct(F.xxhash64("cell", "set_id"), "set_id")).alias("leader")).where("n > 1")
    cells = stage(cells.join(common.select("cell", F.col("leader.set_id").alias("leader")), "cell"), "cells")

    full = stage(_full_sets(docs, sketches, cells.select("set_id").distinct(), key, text, size), "shingle-sets")
    pairs = cells.where("set_id <> leader").select(F.col("set_id").alias("a"), F.col("leader").alias("b")).distinct()
    pairs = stage(_estimate(pairs, sets, threshold), "leader-pairs")
    best = Window.partitionBy("a").orderBy(F.desc("likely"), "b")
    likeliest = pairs.withColumn("n", F.row_number().over(best)).where("n = 1")
    roots = connected_components(_confirm(likeliest, full, threshold))
    roots = _merge(roots, _confirm(_apart(pairs, roots), full, threshold))
    roots = _merge(roots, _links_across(cells, roots, sets, full, threshold))

    placed = sketches.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    least = placed.where("root IS NOT NULL").groupBy("root").agg(F.min("doc").alias("least"))
    joined = placed.join(least, "root", "left")
    component = F.when(F.col("root").isNull(), F.col("doc")).otherwise(F.col("least"))
    return joined.select(F.col("doc").alias(key), "n_shingles", component.alias("component_id"), F.col("doc").eqNullSafe(component).alias("kept"))
