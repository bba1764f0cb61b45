"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is handed out in blocks of equally many words. Sources get blocks one after another by the
highest quotient target / (2 k + 1), k being the blocks a source already has, which gives every
source a whole number of blocks as near its target as can be. The blocks of a source are dealt to
its shards the same way, and a shard takes a seeded run of blocks from its documents in seeded
order: all of them as often as the quota covers the shard, and the rest once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.llm.tables import keep, read_corpus, words_of

#: Words in a block. A quota misses its target by about half a block.
BLOCK_WORDS = 16
#: Words that a shard holds on average; a large source has more shards, not larger ones.
SHARD_WORDS = 2_000_000
#: No source, and so no document, is taken more often than this.
MOST_REPEATS = 3
#: Weights of the sources in code point order, NULL last, repeating.
WEIGHTS = (1, 2, 3)
SEED = 17


def _number(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Row numbers from 0 in ``order`` over all rows, without bringing them into one task."""
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = keep(df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
                  .withColumn("__at", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("__at", 33)
    counts = placed.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition, whatever the input.
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    return placed.withColumn("__part", part).join(offsets, "__part") \
        .withColumn(name, F.col("__before") + F.col("__at").bitwiseAND((1 << 33) - 1)).drop("__at", "__part", "__before")


def apportion(votes: DataFrame, by: list[str], name: list[str], vote: str, seats: str) -> DataFrame:
    """``votes`` with ``quota``: the ``seats`` of each group ``by``, dealt to its rows by highest quotient.

    A row is sure of the quotients above an upper divisor; only the few between the two bounding
    divisors are compared, and the highest of them get what is left. Equal quotients go by ``name``.
    """
    group = votes.groupBy(*by).agg(F.sum(vote).alias("__votes"), F.count(F.lit(1)).alias("__rows"), F.max(seats).alias("__seats"))
    joined = votes.join(group, by)
    per_seat = F.try_divide(F.col(vote), F.col("__votes"))

    def seats_for(total: Column) -> Column:
        return F.floor(F.greatest(total, F.lit(0)) * F.coalesce(per_seat, F.lit(0.0)) + 0.5).cast("long")

    bounded = keep(joined.withColumn("__least", seats_for(F.col("__seats") - F.col("__rows") / 2 - 1))
                   .withColumn("__most", seats_for(F.col("__seats") + F.col("__rows") / 2 + 1)), "seat-bounds")
    contested = bounded.filter(F.col("__most") > F.col("__least")).select(
        *by, *name, F.explode(F.sequence(F.col("__least"), F.col("__most") - 1)).alias("__k"), vote) \
        .withColumn("__quotient", F.col(vote) / (2 * F.col("__k") + 1))
    ranked = _number(contested, [*[F.col(c).asc() for c in by], F.col("__quotient").desc(), *[F.col(c) for c in name], F.col("__k")], "__place")
    sure = bounded.groupBy(*by).agg((F.max("__seats") - F.sum("__least")).alias("__left"))
    first = ranked.groupBy(*by).agg(F.min("__place").alias("__first"))
    won = ranked.join(sure.join(first, by), by).filter(F.col("__place") - F.col("__first") < F.col("__left")) \
        .groupBy(*by, *name).agg(F.count(F.lit(1)).alias("__won"))
    return bounded.join(won, [*by, *name], "left").withColumn("quota", F.col("__least") + F.coalesce("__won", F.lit(0))) \
        .select(*votes.columns, "quota")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """``source_key``, ``source_size`` and ``target`` for per-source word counts.

    Targets share the words of the corpus by weight. One that exceeds ``most`` times its source
    stops there, and the excess is shared among the rest by weight until none is above.
    """
    numbered = _number(sizes, [F.col("source_key.missing"), F.col("source_key.name")], "__n")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("__n") % len(weights) + 1).cast("int"))
    weighed = keep(numbered.withColumn("__weight", weight).drop("__n"), "source-weights")
    limit = most * F.col("source_size")
    total = weighed.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    per_weight, stopped = 0.0, -1
    while True:
        above = F.col("__weight") * per_weight >= limit
        count, taken, free = weighed.agg(F.count_if(above), F.coalesce(F.sum(F.when(above, limit)), F.lit(0)),
                                         F.coalesce(F.sum(F.when(~above, F.col("__weight"))), F.lit(0))).first()
        if count == stopped or not free:
            break
        stopped, per_weight = count, (total - taken) / free
    return weighed.withColumn("target", F.least(F.col("__weight") * F.lit(per_weight), limit.cast("double"))).drop("__weight")


def mix_sources(docs: DataFrame, key: str = "doc_id", source: str = "source", size: str = "size") -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``taken``, the words the mix takes of each document.

    ``docs`` has a word count ``size``. A document is taken whole zero or more times; at the two ends of
    a shard's run it may be taken in part. NULL sources form one source. Rows that agree in
    key, source and size are interchangeable. The same rows give the same mix on every run.
    """
    source_key = F.struct(F.col(source).isNull().alias("missing"), F.coalesce(F.col(source), F.lit("")).alias("name"))
    rows = docs.withColumn("source_key", source_key)
    sizes = keep(rows.groupBy("source_key").agg(F.sum(size).alias("source_size")), "source-sizes")
    targets = source_targets(sizes)
    total = targets.agg(F.sum("source_size")).first()[0] or 0
    seats = targets.withColumn("everything", F.lit(0)).withColumn("blocks", F.lit(round(total / BLOCK_WORDS)))
    quotas = keep(apportion(seats, ["everything"], ["source_key"], "target", "blocks")
                  .select("source_key", "source_size", "target", F.col("quota").alias("source_quota"),
                          F.ceil((F.col("source_size") + 1) / SHARD_WORDS).alias("shards")), "source-quotas")

    draw = F.xxhash64(F.lit(SEED), F.col(key))
    placed = rows.join(quotas, "source_key").withColumn("__draw", draw).withColumn("shard", F.pmod("__draw", F.col("shards")))
    shards = keep(placed.groupBy("source_key", "shard").agg(F.sum(size).alias("shard_size"), F.max("source_quota").alias("source_quota")), "shard-sizes")
    dealt = apportion(shards, ["source_key"], ["shard"], "shard_size", "source_quota")
    # Words to take from the shard, and where its seeded run begins.
    dealt = dealt.select("source_key", "shard", "shard_size",
                         F.least(F.col("quota") * BLOCK_WORDS, MOST_REPEATS * F.col("shard_size")).alias("words")) \
        .withColumn("passes", F.expr("coalesce(try_divide(words, shard_size), 0)").cast("long")) \
        .withColumn("rest", F.col("words") - F.col("passes") * F.col("shard_size")) \
        .withColumn("start", BLOCK_WORDS * F.pmod(F.xxhash64(F.lit(SEED), "source_key", "shard"), F.greatest(F.ceil(F.col("shard_size") / BLOCK_WORDS), F.lit(1))))
    order = Window.partitionBy("source_key", "shard").orderBy(F.xxhash64(F.lit(SEED + 1), F.col(key)), key, size)
    end = F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0))
    run = placed.withColumn("__end", end).join(keep(dealt, "shard-quotas"), ["source_key", "shard"])

    def overlap(start: Column, stop: Column) -> Column:
        return F.greatest(F.least("__end", stop) - F.greatest(F.col("__end") - F.col(size), start), F.lit(0))

    # The run is a stretch of the shard's words that wraps around its end.
    once = overlap(F.col("start"), F.col("start") + F.col("rest")) + overlap(F.lit(0), F.col("start") + F.col("rest") - F.col("shard_size"))
    return run.withColumn("taken", (F.col("passes") * F.col(size) + once).cast("long")) \
        .select(*[c for c in docs.columns if c not in ("source_size", "target", "taken")], F.col("source_size").cast("long"), "target", "taken")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's share of a mix that weighs the sources 1, 2, 3 in turn."""
    docs = read_corpus(spark, folder).select("doc_id", "source", F.size(words_of(F.col("text"))).cast("long").alias("size"))
    return mix_sources(keep(docs, "document-sizes")).select("doc_id", "size", "source_size", "target", "taken", "source")
