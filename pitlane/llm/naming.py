"""Integer names for sorted keys, the step that block naming and prefix doubling share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.tables import keep


def sorted_names(keys: DataFrame, columns: list[str], name: str) -> DataFrame:
    """The distinct rows of ``columns`` with an integer ``name`` each, increasing in their sort order.

    The distinct keys are range-partitioned and sorted, so a frequent key costs no more than a
    rare one and no task holds them all. Names are unique but leave gaps between partitions.
    """
    distinct = keys.select(*columns).distinct()
    partitions = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = distinct.repartitionByRange(partitions, *columns).sortWithinPartitions(*columns)
    return keep(ranged.withColumn(name, F.monotonically_increasing_id()), "names")
