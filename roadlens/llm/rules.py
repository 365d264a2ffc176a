"""Quality rules whose thresholds follow the data of each language and source.

Text measures are summarised in mergeable quantile sketches, one per language and source.
A document fails when a measure lies far outside what is usual for its own group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens import config
from roadlens.llm.staging import BLANKS, stage

WINDOW = 8
#: Ratios that the adaptive rules judge, each with the distance above its group's upper
#: quartile that is always allowed, however alike the group's documents are.
RATIOS = {"symbol_ratio": 0.04, "line_ratio": 0.5, "word_length": 1.5}
_ZERO = -(1 << 20)


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once although ``body`` may use it often."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column) -> Column:
    """How many of ``words`` lie in a window of eight that occurs twice or more in the text."""

    def covered(windows: Column) -> Column:
        marked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

        def places(order: Column) -> Column:
            twin = lambda e, i: (F.get(order, i - 1)["hash"] == e["hash"]) | (F.get(order, i + 1)["hash"] == e["hash"])
            return F.sort_array(F.transform(F.filter(order, twin), lambda e: e["at"]))

        def count(at: Column) -> Column:
            steps = F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)))
            return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_let(_let(marked, places), count))

    def windows(hashes: Column) -> Column:
        begins = F.slice(hashes, 1, F.size(hashes) - (WINDOW - 1))
        return F.transform(begins, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + j) for j in range(1, WINDOW))))

    found = _let(_let(F.transform(words, lambda w: F.xxhash64(w)), windows), covered)
    return F.when(F.size(words) < WINDOW + 1, 0).otherwise(found).cast("long")


def measure_texts(docs: DataFrame, *, text: str = "text", keep: tuple[str, ...] = ("doc_id", "lang", "source")) -> DataFrame:
    """Counts over each whole text: words, characters in words, symbols, non-blank lines,
    repeated lines and words in repeated windows. A null text is empty."""
    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(body, F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    rows = docs.select(*keep, body.alias("_body"), words.alias("_words"), lines.alias("_lines"))
    return rows.select(
        *keep,
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_body", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_words")).alias("n_repeat_words"),
    )


def _ratio(name: str) -> Column:
    above, below = {
        "symbol_ratio": ("n_symbols", "word_chars"),
        "line_ratio": ("n_dup_lines", "n_lines"),
        "word_length": ("word_chars", "n_words"),
    }[name]
    return F.coalesce(F.try_divide(above, below), F.lit(0.0))


def _bin(value: Column) -> Column:
    """``value`` on a scale of 1 % steps; 0 has a bin of its own below all others."""
    return F.when(value > 0, F.round(F.log(value) * 100).cast("int")).otherwise(_ZERO)


def _quartiles(sketches: DataFrame, *by: str) -> DataFrame:
    """Rows and quartiles of each ratio in the merged sketches of each group."""
    bins = sketches.groupBy(*by, "ratio", "bin").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*by, "ratio")
    bins = bins.withColumns({"_upto": F.sum("n").over(group.orderBy("bin")), "_all": F.sum("n").over(group)})
    value = F.when(F.col("bin") == _ZERO, 0.0).otherwise(F.exp(F.col("bin") / 100))
    at = lambda q: F.min(F.when(F.col("_upto") >= q * F.col("_all"), value))
    return bins.groupBy(*by, "ratio").agg(F.max("_all").alias("rows"), at(0.25).alias("q25"), at(0.75).alias("q75"))


def _limits(sketches: DataFrame, spread: float, weight: int) -> DataFrame:
    """The largest usual value of each ratio for each language and source."""
    own, langs, whole = (_quartiles(sketches, *by) for by in (("lang", "source"), ("lang",), ()))
    langs = langs.select(F.col("lang").alias("_of"), F.col("ratio").alias("_r"), *(F.col(c).alias(f"_lang_{c}") for c in ("rows", "q25", "q75")))
    whole = whole.select(F.col("ratio").alias("_every"), F.col("q25").alias("_all_q25"), F.col("q75").alias("_all_q75"))
    levels = own.join(langs, F.col("lang").eqNullSafe(F.col("_of")) & (F.col("ratio") == F.col("_r")))
    levels = levels.join(F.broadcast(whole), F.col("ratio") == F.col("_every"))  # one row per ratio

    def blend(q: str) -> Column:
        share = lambda rows: F.col(rows) / (F.col(rows) + weight)
        lang = share("_lang_rows") * F.col(f"_lang_{q}") + (1 - share("_lang_rows")) * F.col(f"_all_{q}")
        return share("rows") * F.col(q) + (1 - share("rows")) * lang

    upper = blend("q75") + spread * (blend("q75") - blend("q25"))
    limits = [F.max(F.when(F.col("ratio") == name, upper + room)).alias(name) for name, room in RATIOS.items()]
    return levels.groupBy(F.col("lang").alias("_l"), F.col("source").alias("_s")).agg(*limits)


def judge_quality(
    docs: DataFrame, *, text: str = "text", key: str = "doc_id", lang: str = "lang", source: str = "source",
    min_words: int = 20, max_repeated: int = 30, spread: float = 3.0, weight: int = 50,
) -> DataFrame:
    """The measures of each row with ``base_failed`` and ``kept``.

    base_failed: fewer than ``min_words`` words, or over ``max_repeated`` percent of them in
    repeated windows. The other rows fill one quantile sketch per language and source for
    each ratio: counts of values in steps of 1 %, which merge exactly, so every run gives the same
    verdicts. A row is kept unless a ratio exceeds the upper quartile by more than ``spread``
    interquartile ranges plus a small allowance.

    The quartiles of a group of n rows count n / (n + ``weight``), and those of its language the
    rest; a language is blended with all rows in the same way. Null languages and sources are
    groups of their own.
    """
    measured = measure_texts(docs.select(F.col(key).alias("doc_id"), F.col(lang).alias("lang"), F.col(source).alias("source"), F.col(text).alias("text")))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    measured = stage(measured.withColumn("base_failed", failed), "text-measures")

    ratios = F.explode(F.array(*[F.struct(F.lit(name).alias("ratio"), _bin(_ratio(name)).alias("bin")) for name in RATIOS])).alias("r")
    sketches = measured.where("NOT base_failed").select("lang", "source", ratios).groupBy("lang", "source", "r.ratio", "r.bin")
    sketches = stage(sketches.agg(F.count("*").alias("n")), "quality-sketches")
    limits = stage(_limits(sketches, spread, weight), "quality-limits")
    same = F.col("lang").eqNullSafe(F.col("_l")) & F.col("source").eqNullSafe(F.col("_s"))
    judged = measured.join(config.small_side(limits), same, "left")
    usual = F.lit(True)
    for name in RATIOS:
        usual = usual & (_ratio(name) <= F.col(name))
    kept = ~F.col("base_failed") & F.coalesce(usual, F.lit(True))
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    return judged.select(*columns, kept.alias("kept"), "lang", "source", "n_lines")
