"""Removing repeated runs of lines, keeping the first copy of each.

Lines become integers, so a document is a sequence of line ids and equal runs of lines are equal
prefixes of its suffixes. Every suffix is named by its first line, then by pairs of names that cover
one line more each time, up to ``RUN_LINES``; a suffix whose name nobody shares drops out. A prefix
counts as a run once it has that many lines and words or holds ``RUN_WORDS`` words, so a passage on a single
line is found too. Overlapping runs that have an earlier copy join up to the maximal repeated runs,
the intervals of long common prefixes in the suffix array, and those are deleted. The first copy of
every run stays whole: a line that it shares with a later copy of another run is not deleted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.llm.membership import split_by_membership
from pitlane.llm.naming import sorted_names
from pitlane.llm.tables import WORD_BREAKS, keep, read_corpus, settle

#: A repeated run is removed from so many lines on, or with fewer lines from so many words on.
RUN_LINES = 3
RUN_WORDS = 50
#: A word has a letter or digit, and a run has at least as many words as lines, so closing braces and blank lines are none.
WORD = rf"[\p{{L}}\p{{N}}][^{WORD_BREAKS}]*"
#: What identifies a line: its document (key and text, as keys may repeat) and its number.
DOCUMENT = ["missing", "key", "text_id"]
PLACE = [*DOCUMENT, "line"]


def _shared_names(suffixes: DataFrame) -> DataFrame:
    """Suffixes whose ``left`` and ``right`` occur more than once, with one integer ``name`` for them."""
    columns = ["left", "right"]
    shared = suffixes.groupBy(*columns).count().filter("count > 1")
    named = suffixes.join(sorted_names(shared, columns, "named"), columns)
    return keep(named.select(*PLACE, F.col("named").alias("name"), "line_words", "words"), "named-suffixes")


def _copies(suffixes: DataFrame, span: int) -> DataFrame:
    """Every copy of each run of ``span`` lines, with whether it is the first."""
    first = suffixes.groupBy("name").agg(F.min(F.struct(*PLACE)).alias("first"))
    return suffixes.join(first, "name").select(*PLACE, (F.col("line") + span).alias("stop"), (F.struct(*PLACE) == F.col("first")).alias("is_first"))


def repeated_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", run_lines: int = RUN_LINES, run_words: int = RUN_WORDS) -> DataFrame:
    """Per document with repeated runs their line ranges ``runs`` (``start``, ``stop`` exclusive), without any line of a first copy.

    Documents are ordered by key (NULL last), then lines by number. Documents are given by
    ``missing``, ``key`` and ``text_id``; a fully repeated row is the same document again.
    """
    lines = _documents(docs, key, text).select(*DOCUMENT, F.posexplode(F.split("text", "\n")).alias("line", "content"))
    words = F.regexp_count("content", F.lit(WORD))
    suffixes = _shared_names(keep(lines.select(*PLACE, F.xxhash64("content").alias("left"), F.xxhash64(F.lit(1), "content").alias("right"),
                                               words.alias("line_words"), words.alias("words")), "line-ids"))
    copies = []
    for span in range(1, run_lines):
        copies.append(_copies(suffixes.filter(F.col("words") >= run_words), span))
        following = suffixes.select(*DOCUMENT, (F.col("line") - 1).alias("line"), F.col("name").alias("right"), F.col("words").alias("more"))
        suffixes = _shared_names(suffixes.withColumnRenamed("name", "left").join(following, PLACE).withColumn("words", F.col("line_words") + F.col("more")))
    covered = reduce(DataFrame.union, copies, _copies(suffixes.filter(F.col("words") >= run_lines), run_lines)) \
        .select(*DOCUMENT, F.explode(F.sequence("line", F.col("stop") - 1)).alias("line"), "is_first")
    # A line of a first copy stays, also where it belongs to a later copy of another run.
    gone = covered.groupBy(*PLACE).agg(F.max("is_first").alias("stays")).filter(~F.col("stays"))
    # Lines in a row belong to one run.
    run = F.col("line") - F.row_number().over(Window.partitionBy(*DOCUMENT).orderBy("line"))
    runs = gone.withColumn("run", run).groupBy(*DOCUMENT, "run").agg(F.min("line").alias("start"), (F.max("line") + 1).alias("stop"))
    return runs.groupBy(*DOCUMENT).agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("runs"))


def _documents(docs: DataFrame, key: str, text: str) -> DataFrame:
    content = F.coalesce(F.col(text), F.lit(""))
    # Joins compare keys that are never NULL.
    return docs.select(F.col(key).isNull().alias("missing"), F.coalesce(F.col(key), F.lit(0)).alias("key"),
                       F.xxhash64(content).alias("text_id"), content.alias("text"))


def remove_line_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", run_lines: int = RUN_LINES, run_words: int = RUN_WORDS) -> DataFrame:
    """``key``, ``text`` without its repeated runs of lines, ``n_lines`` before, and the removed ``runs``.

    One row per input row. NULL counts as an empty text, which is one empty line.
    """
    runs = settle("line-runs", lambda: repeated_runs(docs, key, text, run_lines, run_words))
    concerned, others = split_by_membership(_documents(docs, key, text), runs, DOCUMENT)
    lines = F.split("text", "\n")

    def stays(_: Column, i: Column) -> Column:
        return ~F.exists("runs", lambda run: (run["start"] <= i) & (i < run["stop"]))

    own, none = F.when(~F.col("missing"), F.col("key")).alias(key), F.array().cast(runs.schema["runs"].dataType)
    left = F.when(F.col("runs").isNull(), F.col("text")).otherwise(F.array_join(F.filter(lines, stays), "\n"))
    # Only texts that may lose lines go through the join.
    cut = concerned.join(runs, DOCUMENT, "left").select(own, left.alias(text), F.size(lines).alias("n_lines"), F.coalesce("runs", none).alias("runs"))
    return others.select(own, F.col("text").alias(text), F.size(lines).alias("n_lines"), none.alias("runs")).unionByName(cut)


def documents_without_line_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its lines, those removed as later copies, in how many runs, and a digest of the rest."""
    cut = remove_line_runs(read_corpus(spark, folder))
    removed = F.aggregate("runs", F.lit(0), lambda total, run: total + run["stop"] - run["start"])
    return cut.select("doc_id", F.col("n_lines").cast("long").alias("n_lines"), removed.cast("long").alias("n_removed"),
                      F.size("runs").cast("long").alias("n_runs"), F.sha2("text", 256).alias("kept_sha256"))
