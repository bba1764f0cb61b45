"""Table maintenance on processed tables: conditional updates and deletes, and adopting a table
as the first version of a row history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.operators import changes, history
from pitlane.plans.processed import LINEAGE, processed


def update_where(spark: SparkSession, root: str, max_position: int = 10, base: int = 21) -> DataFrame:
    """Rescore top-``max_position`` results to ``base - position`` points; other rows unchanged."""
    res = processed(spark, root, "results")
    out = changes.update_where(res, F.col("position") <= max_position,
                               {"points": (F.lit(base) - F.col("position")).cast("float")})
    return out.select("result_id", "race_id", "position", "points")


def delete_where(spark: SparkSession, root: str, max_position: int = 10) -> DataFrame:
    """Remove classified results outside the top ``max_position``; NULL positions stay."""
    res = processed(spark, root, "results")
    return changes.delete_where(res, F.col("position") > max_position).select("result_id", "race_id", "position", "points")


def history_seed(spark: SparkSession, root: str, ts: datetime = datetime(2021, 3, 21)) -> DataFrame:
    """The processed circuits table adopted as version 0 of a row history."""
    circuits = processed(spark, root, "circuits").drop(*LINEAGE)
    return history.history_seed(circuits, ["circuit_id"], ts)
