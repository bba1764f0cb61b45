"""Quality rules whose thresholds follow the data.

Each document gets counts of words, symbols, repeated lines and repeated passages. Quantile
sketches (KLL) of the resulting rates are built per language and source and merged upwards, a
source with few documents borrowing the sketch of its language. From them come the thresholds: a
rate is out of line when it lies far above the bulk of comparable documents. How far is read off
their lower half, which bad documents do not stretch, and no source may go further than its
language and the corpus do, so a mostly bad source does not set its own standard. The thresholds
are joined back and decide, after a short fixed base rule, which documents stay.

Everything is DataFrame expressions; a document is measured within its own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.tables import WORD_BREAKS, keep, read_corpus, words_of

SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
#: Rates that are compared, each with the least distance from the median that counts as out of
#: line. It keeps a source whose documents are all alike from rejecting harmless differences.
RATES = {"symbol_rate": 0.05, "dup_line_rate": 0.5, "repeat_rate": 0.3, "shout_rate": 0.3}
#: How many times the distance from the lower quartile to the median a rate may lie above the middle.
RANGES_ABOVE = 7.0
#: What the upper third of a language or of the corpus has in common is a style, not an outlier.
COMMON_QUANTILE = 2 / 3
#: Groups with fewer documents use the sketch of their language, then of the whole corpus.
LEAST_DOCUMENTS = 200


def _covered_words(words: Column) -> Column:
    """Words inside windows of eight that occur at least twice in the text, the first included."""
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW_WORDS + 1),
                          lambda i: F.xxhash64(F.slice(words, i, WINDOW_WORDS)))
    def repeated(sorted_windows: Column) -> Column:
        # In hash order, a repeated window equals one of its neighbours.
        hits = F.filter(sorted_windows, lambda w, j: (w["h"] == F.get(sorted_windows, j - 1)["h"])
                        | (w["h"] == F.get(sorted_windows, j + 1)["h"]))
        return F.array_sort(F.transform(hits, lambda w: w["i"]))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, j: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(starts, j + 1) - s, F.lit(WINDOW_WORDS))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def in_text(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _let(_let(placed, repeated), covered)).otherwise(0)

    return F.when(F.size(words) > WINDOW_WORDS, _let(windows, in_text)).otherwise(0)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts of every text; a NULL text counts as empty."""
    content = F.coalesce(F.col(text), F.lit(""))
    counted = docs.withColumn("__words", words_of(F.col(text)))
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(f"[^{WORD_BREAKS}]"))
    return counted.withColumns({
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.length(F.array_join("__words", "")).cast("long"),
        "n_symbols": F.regexp_count(content, F.lit(SYMBOLS)).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": _covered_words(F.col("__words")).cast("long"),
        "n_capitals": F.regexp_count(content, F.lit(r"\p{Lu}")).cast("long"),
    }).drop("__words")


def rates() -> dict[str, Column]:
    """The compared rates, from 0 to 1; a text without words has rates of 0."""
    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))

    return {"symbol_rate": share("n_symbols", "word_chars"), "dup_line_rate": share("n_dup_lines", "n_lines"),
            "repeat_rate": share("n_repeat_words", "n_words"), "shout_rate": share("n_capitals", "word_chars")}


def thresholds(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """One row per language and source: the highest accepted value of every rate.

    Sketches merge upwards from (language, source) to the language and the corpus; each group is
    judged by the narrowest of the three that saw enough documents, within the bounds of the wider ones.
    """
    sketches = keep(measured.groupBy(F.col(lang).alias("lang"), F.col(source).alias("source")).agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(rate).alias(name) for name, rate in rates().items()]), "sketches")

    def merged(by: list[str], prefix: str) -> DataFrame:
        return sketches.groupBy(*by).agg(F.sum("n").alias(f"{prefix}_n"),
                                         *[F.kll_merge_agg_double(r).alias(f"{prefix}_{r}") for r in RATES])

    by_lang = merged(["lang"], "lang").withColumnRenamed("lang", "of_lang")
    whole = merged([], "all").withColumn("one", F.lit(1))
    out = sketches.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang"))).withColumn("one", F.lit(1)).join(whole, "one")

    def reach(sketch: Column, centre: float, least: float) -> Column:
        low, middle, high = [F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5, centre)]
        return high + F.greatest(RANGES_ABOVE * (middle - low), F.lit(least))

    def limit(rate: str, least: float) -> Column:
        of_lang, of_all, lang_counts = F.col(f"lang_{rate}"), F.col(f"all_{rate}"), F.col("lang_n") >= LEAST_DOCUMENTS
        sketch = F.when(F.col("n") >= LEAST_DOCUMENTS, F.col(rate)).when(lang_counts, of_lang).otherwise(of_all)
        bounds = [F.when(lang_counts, reach(of_lang, COMMON_QUANTILE, least)), reach(of_all, COMMON_QUANTILE, least)]
        return F.least(reach(sketch, 0.5, least), *bounds).alias(f"most_{rate}")

    return out.select("lang", "source", *[limit(rate, least) for rate, least in RATES.items()])


def judge(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``; NULL languages and sources are groups of their own."""
    # Stored first, so that Spark knows how few rows they are and joins them without moving the documents.
    limits = keep(thresholds(measured, lang, source), "limits").withColumnsRenamed({"lang": "__lang", "source": "__source"})
    joined = measured.join(limits, F.col(lang).eqNullSafe(F.col("__lang")) & F.col(source).eqNullSafe(F.col("__source")))
    out_of_line = F.lit(False)
    for name, rate in rates().items():
        out_of_line = out_of_line | (rate > F.col(f"most_{name}"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return joined.withColumn("base_failed", failed).withColumn("kept", ~failed & ~out_of_line) \
        .drop("__lang", "__source", *[f"most_{name}" for name in RATES])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = read_corpus(spark, folder).select("doc_id", "lang", "source", "text")
    measured = keep(measure(docs).drop("text"), "quality-counts")
    return judge(measured).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                                  "kept", "n_lines", "n_capitals", "lang", "source")
