"""A test of fixed size for whether a row may be among others, so that whole texts need not be joined to find out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.llm.tables import keep

#: Bits of the test, whatever the number of rows. They are sent to every executor as a table of at most a million words.
BITS = 1 << 26


def _bit(columns: list[Column]) -> Column:
    return F.pmod(F.xxhash64(F.lit(11), *columns), F.lit(BITS))


def _mask(bit: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(bit, F.lit(64)).cast("int"))


def split_by_membership(docs: DataFrame, rows: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """``docs`` whose values of ``columns`` may be among those of ``rows``, and all others.

    It is a Bloom filter with one hash function. With far fewer rows than bits the first part is nearly always right; with very
    many it holds more and more of ``docs``, so it has to be joined with ``rows`` as without the test.
    """
    bit = _bit([F.col(c) for c in columns])
    words = keep(rows.select(F.shiftright(bit, 6).alias("__word"), _mask(bit).alias("__mask")).groupBy("__word").agg(F.bit_or("__mask").alias("__mask")), "membership")
    marked = docs.withColumn("__word", F.shiftright(bit, 6)).join(F.broadcast(words), "__word", "left")
    found = F.coalesce(F.col("__mask").bitwiseAND(_mask(bit)) != 0, F.lit(False))
    return marked.filter(found).select(*docs.columns), marked.filter(~found).select(*docs.columns)
