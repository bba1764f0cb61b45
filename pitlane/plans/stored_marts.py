"""Jobs that store the presentation marts by season and record how many rows went in and came out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.plans import marts
from pitlane.plans.pipeline import merge_calculated, merge_race_results, new_warehouse, record_counts
from pitlane.session import run_clock
from pitlane.sources.warehouse import Warehouse


class RepeatedKeys(ValueError):
    """A delivery holds one merge key several times, so nothing of it was written."""


def store_race_results(spark: SparkSession, root: str, up_to: str | None = None, wh: Warehouse | None = None) -> DataFrame:
    """Merge every delivery up to ``up_to`` into the stored race results mart and return the table.

    Only the seasons that the deliveries touch are rewritten. Without ``wh`` the table is a new one.
    """
    wh = wh or new_warehouse(spark, "race-results")
    batch = wh.stage(marts.race_results_batches(spark, root, up_to=up_to, clock=run_clock()), "mart-batch")
    merge_race_results(spark, wh, batch)
    table = wh.read("presentation", "race_results", batch.select(*marts.RACE_RESULTS_COLUMNS).schema)
    record_counts(wh, "presentation", "race_results", batch, table)
    return table


def _store_standings(spark: SparkSession, name: str, standings: DataFrame) -> DataFrame:
    wh = new_warehouse(spark, name)
    wh.overwrite(standings, "presentation", name, "race_year")
    return wh.read("presentation", name, standings.schema)


def store_driver_standings(spark: SparkSession, root: str, up_to: str | None = None) -> DataFrame:
    """Season driver standings, stored by season."""
    return _store_standings(spark, "driver_standings", marts.driver_standings(spark, root, up_to))


def store_constructor_standings(spark: SparkSession, root: str, up_to: str | None = None) -> DataFrame:
    """Season team standings, stored by season."""
    return _store_standings(spark, "constructor_standings", marts.constructor_standings(spark, root, up_to))


def store_calculated_results(spark: SparkSession, root: str, up_to: str | None = None, wh: Warehouse | None = None) -> DataFrame:
    """Merge the top-ten finishes of every delivery up to ``up_to`` into the stored dominance table and return it.

    A delivery that scores one driver twice in one race fails the merge before anything is written.
    """
    wh = wh or new_warehouse(spark, "calculated-results")
    batch = wh.stage(marts.calculated_batches(spark, root, up_to=up_to), "dominance-batch")
    repeated = batch.groupBy("file_date", "driver_id", "race_id").count().filter("count > 1").agg(F.min("file_date")).first()[0]
    if repeated:
        raise RepeatedKeys(f"delivery {repeated} scores a driver more than once in one race")
    merge_calculated(spark, wh, batch, run_clock())
    table = wh.read("presentation", "calculated_race_results").select(*marts.CALCULATED_COLUMNS, "created_date", "updated_date")
    record_counts(wh, "presentation", "calculated_race_results", batch, table)
    return table
