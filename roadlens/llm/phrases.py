"""Find phrases whose words stand together more often than their parts would suggest.

Each word opens a window with the words that follow it in its piece of text, up to the longest
phrase and padded at the end of the piece. Only these windows are counted. A rollup over the
window's columns sums them for every shorter prefix, which gives the frequency of all phrases
of all lengths without a pass for each.

A phrase can't be more frequent than the shorter phrases in it. Windows are therefore cut where
a run of words would be too rare, which leaves every frequent phrase its exact count and makes most
windows short and alike. The frequent runs reach the tasks as a bit filter of fixed size: runs that
share a bit with a frequent one pass as well, at the cost of longer windows, not of wrong counts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens import config
from roadlens.llm.skew import join_facts
from roadlens.llm.spans import Spans, bytes_in, read_spans
from roadlens.llm.staging import shuffles_released, stage
from roadlens.llm.words import mix, word_blocks

WORD_ENDS = bytes_in(" \t")
PIECE_ENDS = bytes_in(".,;:!?\n\x0b\x0c\r")
#: Size of the filter for frequent word runs, 16 MB as bits.
FILTER_BITS = 27
_BUCKET = 1 << 15  # bits in one value of Spark's bitmap aggregate
UNKNOWN = "und"


def _by_language(batches, size: int = 1 << 21):
    """Language and words, some texts at a time, from batches of language and text."""
    for batch in batches:
        kinds = batch.column(0).dictionary_encode()
        for code, lang in enumerate(kinds.dictionary.to_pylist()):
            texts = batch.column(1).filter(pc.equal(kinds.indices, code))
            for spans in read_spans(texts, WORD_ENDS, PIECE_ENDS, lower=True, size=size):
                if len(spans.words):
                    yield lang, spans


def _runs(lang: str, spans: Spans, coded: pa.DictionaryArray, bits: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For 1 to ``most`` words: a hash of the run that begins at each word, whether it lies in one
    piece and both runs that are a word shorter pass the filter, and whether it passes itself."""
    hashes = np.concatenate([w.hashes for w in word_blocks(coded.dictionary, WORD_ENDS)])[coded.indices.to_numpy()]
    runs, possible, joined = hashes + np.uint64(zlib.crc32(lang.encode())), np.ones(len(hashes), bool), ~spans.opens[1:]
    for size in range(1, most + 1):
        if size > 1:
            runs = mix(runs[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[size - 1 :])
            possible = possible[:-1] & possible[1:] & joined[: len(runs)]
        bit = (runs & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
        passes = possible & ((bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1)
        yield runs, possible, passes
        possible = passes


def _add_frequent_runs(texts: DataFrame, size: int, bits: np.ndarray, min_count: int) -> np.ndarray:
    """The filter with the runs of ``size`` words found at least ``min_count`` times in one language."""
    known = texts.sparkSession.sparkContext.broadcast(bits)

    def run(batches):
        for lang, spans in _by_language(batches):
            *_, (runs, possible, _) = _runs(lang, spans, spans.words.dictionary_encode(), known.value, size)
            counts = pa.array(runs[possible].view(np.int64)).value_counts()
            yield pa.RecordBatch.from_arrays([counts.field(0), counts.field(1)], ["run", "n"])

    bit = F.col("run").bitwiseAND((1 << FILTER_BITS) - 1) + 1
    with shuffles_released(texts.sparkSession):
        runs = texts.mapInArrow(run, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
        buckets = runs.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
        found = buckets.collect()
    bits = bits.copy()
    for row in found:
        at = (row["bucket"] - 1) * _BUCKET // 8
        bits[at : at + _BUCKET // 8] |= np.frombuffer(row["bits"], np.uint8)
    return bits


def count_phrases(docs: DataFrame, *, text: str = "text", lang: str = "lang", max_words: int = 4, min_count: int = 30) -> DataFrame:
    """``lang``, ``phrase``, ``size`` (its words) and ``n``: how often every phrase of up to
    ``max_words`` words with ``min_count`` places or more occurs. The empty phrase of size 0 has
    the number of all words of the language.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for size in range(1, max_words):
        bits = _add_frequent_runs(texts, size, bits, min_count)
    frequent = spark.sparkContext.broadcast(bits)
    columns = [f"w{i}" for i in range(max_words)]

    def run(batches):
        for lang, spans in _by_language(batches):
            coded = spans.words.dictionary_encode()
            words, codes = coded.indices.to_numpy(), []
            for size, (_, possible, passes) in enumerate(_runs(lang, spans, coded, frequent.value, max_words), 1):
                codes.append(np.full(len(words), -1, np.int32))
                codes[-1][: len(passes)] = np.where(passes if size < max_words else possible, words[size - 1 :], -1)
            counts = pa.table(codes, columns).group_by(columns, use_threads=False).aggregate([([], "count_all")])
            words = pa.concat_arrays([coded.dictionary, pa.array([""])])
            at = [pc.if_else(pc.less(c, 0), len(words) - 1, c) for c in (counts[name].combine_chunks() for name in columns)]
            arrays = [pa.array([lang] * len(counts)), *[words.take(i) for i in at], counts["count_all"].combine_chunks()]
            yield from pa.table(arrays, ["lang", *columns, "n"]).to_batches(max_chunksize=100_000)

    windows = texts.mapInArrow(run, f"lang string, {', '.join(f'{c} string' for c in columns)}, n long")
    windows = windows.groupBy("lang", *columns).agg(F.sum("n").alias("n"))
    sums = windows.rollup("lang", *columns).agg(F.sum("n").alias("n"), F.grouping_id().alias("open"))
    size = F.lit(max_words) - F.bit_count("open")
    padded = F.greatest(*[(F.col(c) == "") & (size > i) for i, c in enumerate(columns)])
    found = sums.where(F.col("lang").isNotNull() & ((size == 0) | ((F.col("n") >= min_count) & ~F.coalesce(padded, F.lit(False)))))
    return found.select("lang", F.concat_ws(" ", *columns).alias("phrase"), size.cast("int").alias("size"), "n")


def find_collocations(
    docs: DataFrame, *, text: str = "text", lang: str = "lang", max_words: int = 4, min_count: int = 30, top: int = 2000,
    absorbed_percent: int = 80,
) -> DataFrame:
    """The ``top`` phrases of every language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase has 2 to ``max_words`` words and stands at ``a`` >= ``min_count`` places. Cut in two, its
    parts stand at l and r places, and the cut with the lowest score 2,000,000 * a / (l + r) counts
    (rounded down; of equal ones the first). n: all words of the language. A phrase goes if a
    longer one that contains it has at least ``absorbed_percent`` of its places. Order: score, then a,
    both falling, then phrase.

    Text is split at punctuation and line ends, A to Z count as a to z, null languages are
    ``und``, and null or empty texts have no words. Repeated rows count as often as they stand.
    """
    counts = stage(count_phrases(docs, text=text, lang=lang, max_words=max_words, min_count=min_count), "phrases")
    part = counts.where("size > 0").select("lang", F.col("phrase").alias("part"), F.col("n").alias("places"))
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    sides = F.expr("posexplode(array(substring_index(phrase, ' ', cut), substring_index(phrase, ' ', cut - size))) as (side, part)")
    sides = stage(cuts.select("lang", "phrase", "a", "cut", sides), "phrase-parts")
    placed = join_facts(sides, part, ["lang", "part"]).groupBy("lang", "phrase", "a", "cut").agg(
        F.max(F.when(F.col("side") == 0, F.col("places"))).alias("l"), F.max(F.when(F.col("side") == 1, F.col("places"))).alias("r")
    )
    # Decimals, since the product can pass 64 bits.
    score = F.expr("cast(2000000 * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r) as bigint)").alias("score")
    weakest = placed.select("*", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))

    within = phrases.where("size > 2").select("lang", "a", "size", F.split("phrase", " ").alias("words"), F.expr("explode(sequence(1, size - 1)) as start"))
    within = within.select("*", F.expr("explode(sequence(2, least(size - 1, size - start + 1))) as length"))
    within = within.groupBy("lang", F.expr("array_join(slice(words, start, length), ' ')").alias("phrase")).agg(F.max("a").alias("longer"))
    alone = weakest.join(within, ["lang", "phrase"], "left")
    alone = alone.where(F.coalesce(100 * F.col("longer") < absorbed_percent * F.col("a"), F.lit(True)))
    scored = alone.select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First the best of each share of a language, so that no task ranks all of its phrases.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(config.shuffle_partitions(docs.sparkSession)))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    total = counts.where("size = 0").select("lang", "n")
    return best.join(config.small_side(total), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
