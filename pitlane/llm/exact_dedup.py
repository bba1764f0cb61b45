"""Exact deduplication by deterministic block naming.

Each text is cut into fixed-size blocks. The distinct blocks are sorted and numbered, so equal
blocks and only they share an integer name; then adjacent names are paired and the distinct pairs
numbered again, until one name stands for the whole text. Names compare contents, never hashes, so
two different texts cannot collide. Texts that no other text matches in length and first block
are settled before the naming starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.naming import sorted_names
from pitlane.llm.tables import keep, read_corpus, without_breaks

#: Bytes in a block. Small enough to sort as a key, large enough that most texts are one or two.
BLOCK_BYTES = 4096
#: Bytes of the first block that take part in settling texts early.
HEAD_BYTES = 64


def name_texts(texts: DataFrame, row: str, content: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``row`` and ``identity``: two rows have equal identities exactly when their binary ``content`` is equal."""
    blocks = texts.select(row, F.posexplode(F.transform(
        F.sequence(F.lit(0), F.greatest(F.ceil(F.octet_length(content) / block_bytes).cast("int") - 1, F.lit(0))),
        lambda i: F.substring(F.col(content), i * block_bytes + 1, F.lit(block_bytes)))).alias("place", "block"))
    names = sorted_names(blocks, ["block"], "name")
    level = keep(blocks.join(names, "block").select(row, "place", "name"), "block-names")
    settled, depth = [], 0
    while True:
        # A text that has come down to one name is done; the level keeps it apart from longer ones.
        length = level.groupBy(row).agg(F.max("place").alias("last"))
        marked = level.join(length, row)
        settled.append(marked.filter("last = 0").select(row, F.struct(F.lit(depth).alias("level"), "name").alias("identity")))
        open_rows = marked.filter("last > 0")
        if open_rows.isEmpty():
            break
        pairs = open_rows.groupBy(row, F.floor(F.col("place") / 2).cast("int").alias("place")).agg(
            F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
            F.max(F.when(F.col("place") % 2 == 1, F.col("name"))).alias("right"))
        pairs = keep(pairs.withColumn("right", F.coalesce("right", F.lit(-1))), "block-pairs")
        names = sorted_names(pairs, ["left", "right"], "name")
        level = keep(pairs.join(names, ["left", "right"]).select(row, "place", "name"), "block-names")
        depth += 1
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out


def _profile(docs: DataFrame, key: str, text: str) -> DataFrame:
    bare = F.encode(without_breaks(F.col(text)), "UTF-8")
    return docs.select(F.col(key).alias("key"), F.coalesce(F.length(text), F.lit(0)).alias("length"), bare.alias("bare")) \
        .withColumn("head", F.xxhash64(F.octet_length("bare"), F.substring("bare", 1, HEAD_BYTES)))


def exact_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of texts that are equal once word breaks are deleted; one row per input row.

    Columns: ``key``, ``keep_id`` (the key of the row that stays), ``group_size``, ``kept`` and
    ``text_sha256`` of the bare text. Of a group stays the row with the most code points, then the
    smallest key (NULL last); of fully equal rows exactly one. NULL, empty and blank texts are equal.
    """
    # Texts that agree in length and head may be equal; all others are alone in their group.
    light = keep(_profile(docs, key, text).select("key", "length", "head", F.sha2("bare", 256).alias("text_sha256")), "profiles")
    shared = keep(light.groupBy("head").count().filter("count > 1").select("head"), "shared-heads")
    alone = light.join(shared, "head", "left_anti").select(
        "key", F.col("key").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256")
    alike = keep(_profile(docs, key, text).join(shared, "head", "left_semi")
                 .select(F.monotonically_increasing_id().alias("row"), "key", "length", "bare"), "alike-texts")
    named = keep(name_texts(alike, "row", "bare"), "identities")
    rows = alike.select("row", "key", "length", F.sha2("bare", 256).alias("text_sha256")).join(named, "row")
    # The least (fewer code points last, key, row) is the row that stays.
    order = F.struct((-F.col("length")).alias("length"), F.col("key").isNull().alias("no_key"), "key", "row")
    best = rows.groupBy("identity").agg(F.min(order).alias("best"), F.count(F.lit(1)).alias("group_size"))
    grouped = rows.join(best, "identity").select(
        "key", F.col("best.key").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256")
    return alone.unionByName(grouped).withColumnRenamed("key", key)


def documents_with_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of it that stays."""
    return exact_groups(read_corpus(spark, folder))
