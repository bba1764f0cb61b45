"""Numbering the rows of sorted groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.llm.tables import keep


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with their ``position`` in their group, from 0, and the group's ``size``.

    Rows are range-partitioned, so a large group spans many tasks; each task counts its own part
    and adds the rows of the group in earlier tasks. NULLs come first.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(partitions, group, *order).sortWithinPartitions(group, *order)
    ranged = keep(ranged.withColumn("__row", F.monotonically_increasing_id()).withColumn("__task", F.shiftright("__row", 33)), "ordered-rows")
    parts = ranged.groupBy(group, "__task").agg(F.min("__row").alias("__first"), F.count(F.lit(1)).alias("__rows"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(group, "__task", "__first", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__before"), F.sum("__rows").over(whole).alias("size"))
    return ranged.join(parts, [group, "__task"]).select(*rows.columns, (F.col("__before") + F.col("__row") - F.col("__first")).alias("position"), "size")
