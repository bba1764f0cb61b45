"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Every stage takes the documents that the one before it kept and returns a DataFrame, which is
written before the next stage reads it. All but the last return the columns of the documents.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.byte_bpe import tokenize
from pitlane.llm.exact_dedup import exact_groups
from pitlane.llm.membership import split_by_membership
from pitlane.llm.ngram_join import near_duplicates
from pitlane.llm.quality_rules import judge, measure
from pitlane.llm.source_mix import mix_sources
from pitlane.llm.tables import keep, read_corpus, settle, words_of

ROW = "__row"


def _marked(docs: DataFrame) -> DataFrame:
    """The documents with what identifies them: their id and 128 bits of hashes of their text, as ids may repeat."""
    return docs.withColumn(ROW, F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("one"), F.xxhash64(F.lit(1), "text").alias("two")))


def _without(docs: DataFrame, verdicts: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents that ``verdicts`` keeps: it returns one row per document, with ``ROW`` and ``kept``.

    Whole texts are joined only where a document may have to go. Repeated rows share one identity, and one of them stays.
    """
    marked = _marked(docs)
    gone = settle("verdicts", lambda: verdicts(marked).groupBy(ROW).agg(F.max("kept").alias("kept"), (F.count(F.lit(1)) > 1).alias("repeated"))
                  .filter(~F.col("kept") | F.col("repeated")))
    concerned, others = split_by_membership(marked, gone, [ROW])
    checked = concerned.join(gone, ROW, "left").filter("coalesce(kept, true)")
    if not gone.filter("kept").isEmpty():
        checked = checked.filter("repeated is null").unionByName(checked.filter("repeated").dropDuplicates([ROW]))
    return others.select(*docs.columns).unionByName(checked.select(*docs.columns))


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base rules and are in line with their language and source.

    Missing and empty texts have too few words and go; repeated rows share their fate. The counts are stored beside the
    texts, so that each row is judged where it lies.
    """
    return judge(keep(measure(docs), "measured-documents")).filter("kept").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group with equal texts, white space aside; missing and empty texts are one group."""
    return _without(docs, lambda marked: exact_groups(marked, key=ROW))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group linked by similar word shingles; texts without words are linked with nothing."""
    return _without(docs, lambda marked: near_duplicates(marked, key=ROW).withColumn("kept", F.col("component_id") == F.col(ROW)))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often as the mix takes them; one taken in part counts when it is at least half.

    Documents without words are never taken. Of repeated rows one stands for all, as often as the mix takes them together.
    """
    marked = _marked(docs)

    def taken() -> DataFrame:
        sized = keep(marked.select(ROW, F.col("source"), F.size(words_of(F.col("text"))).cast("long").alias("size")), "document-sizes")
        times = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
        return mix_sources(sized, key=ROW).filter("taken > 0").groupBy(ROW).agg(F.sum(times).alias("__times"), F.count(F.lit(1)).alias("__rows")).filter("__times > 0")

    times = settle("taken-documents", taken)
    picked = marked.join(times, ROW)
    if not times.filter("__rows > 1").isEmpty():
        picked = picked.filter("__rows = 1").unionByName(picked.filter("__rows > 1").dropDuplicates([ROW]))
    return picked.withColumn("__time", F.explode(F.sequence(F.lit(1), F.col("__times").cast("int")))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, packed as little-endian unsigned 32-bit integers."""
    coded = tokenize(docs.select("doc_id", "lang", "source", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return coded.select("doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality rules", drop_low_quality),
    ("exact dedup", drop_exact_copies),
    ("n-gram join", drop_near_copies),
    ("source mix", mix_to_weights),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_corpus(spark, folder)
    for name, stage in STAGES:
        docs = settle(name.replace(" ", "-"), partial(stage, spark, docs, folder))
    return docs
