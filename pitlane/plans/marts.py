"""Presentation marts: denormalised race results, season standings and the dominance table.

Each delivery's freshly written results are joined to the dimensions and merged into the mart.
Over many deliveries the merges collapse into one pass: for a merge key, the rows of the newest
delivery that carries the key are the ones the mart holds. No join carries a broadcast hint: the
planner broadcasts a side only when its file statistics, or adaptive execution's measured shuffle
size, are under the broadcast threshold, and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.functions.columns import clock_literal, position_score, truncate_to_int
from pitlane.operators.ranking import standings
from pitlane.plans.processed import delivery_writes, processed_dimension
from pitlane.sources.warehouse import stored_layer_table

RACE_RESULTS_COLUMNS = ["race_id", "race_year", "race_name", "race_date", "circuit_location", "driver_name",
                        "driver_number", "driver_nationality", "team", "grid", "fastest_lap", "race_time",
                        "points", "position", "file_date", "created_date"]


def _dims(spark: SparkSession, root: str):
    races = processed_dimension(spark, root, "races").select(
        "race_id", "race_year", F.col("name").alias("race_name"), F.col("race_timestamp").alias("race_date"),
        "circuit_id")
    circuits = processed_dimension(spark, root, "circuits").select(
        "circuit_id", F.col("location").alias("circuit_location"))
    drivers = processed_dimension(spark, root, "drivers").select(
        "driver_id", F.col("name").alias("driver_name"), F.col("number").alias("driver_number"),
        F.col("nationality").alias("driver_nationality"))
    constructors = processed_dimension(spark, root, "constructors").select(
        "constructor_id", F.col("name").alias("team"))
    return races, circuits, drivers, constructors


def race_results_batches(spark: SparkSession, root: str, file_dates: list[str] | None = None, up_to: str | None = None,
                         clock: datetime | None = None, rows: DataFrame | None = None) -> DataFrame:
    """Rows each delivery contributes to the race results mart (only those of ``file_dates`` when given).

    ``rows`` are the cleaned results of the deliveries, where the caller has them.
    """
    rows = delivery_writes(spark, root, "results", up_to=up_to, file_dates=file_dates) if rows is None else rows
    races, circuits, drivers, constructors = _dims(spark, root)
    joined = (rows.join(races.join(circuits, "circuit_id"), "race_id")
              .join(drivers, "driver_id")
              .join(constructors, "constructor_id"))
    return joined.select(
        "race_id", "race_year", "race_name", "race_date", "circuit_location", "driver_name", "driver_number",
        "driver_nationality", "team", "grid", "fastest_lap", F.col("time").alias("race_time"), "points",
        "position", "file_date", clock_literal(clock).alias("created_date"))


def merge_by_latest_batch(batches: DataFrame, keys: list[str], batch_col: str = "file_date") -> DataFrame:
    """Mart merge over many batches: for each non-NULL key, all rows of the newest batch holding it;
    rows with a NULL key never match and all stay. One window pass over one scan."""
    any_null = None
    for k in keys:
        term = F.col(k).isNull()
        any_null = term if any_null is None else any_null | term
    newest = F.max(batch_col).over(Window.partitionBy(*keys))
    return batches.withColumn("__newest", newest) \
        .filter(any_null | (F.col(batch_col) == F.col("__newest"))).drop("__newest")


def race_results(spark: SparkSession, root: str, up_to: str | None = None, clock: datetime | None = None) -> DataFrame:
    """The race results mart after every delivery up to ``up_to``, merged on (driver_name, race_id).

    Read as stored when ``root`` is a warehouse holding the mart.
    """
    stored = stored_layer_table(spark, root, "presentation", "race_results") if up_to is None else None
    if stored is not None:
        return stored.select(*RACE_RESULTS_COLUMNS)
    return merge_by_latest_batch(race_results_batches(spark, root, up_to=up_to, clock=clock),
                                 ["driver_name", "race_id"]).select(*RACE_RESULTS_COLUMNS)


def driver_standings(spark: SparkSession, root: str, up_to: str | None = None) -> DataFrame:
    """Season standings per (driver name, nationality): points, wins, rank by points then wins."""
    return standings(race_results(spark, root, up_to), ["driver_name", "driver_nationality"]).select(
        "race_year", "driver_name", "driver_nationality", "total_points", "wins", "rank")


def constructor_standings(spark: SparkSession, root: str, up_to: str | None = None) -> DataFrame:
    """Season standings per team display name."""
    return standings(race_results(spark, root, up_to), ["team"]).select(
        "race_year", "team", "total_points", "wins", "rank")


CALCULATED_COLUMNS = ["race_year", "team_name", "driver_id", "driver_name", "race_id", "position", "points",
                      "calculated_points"]


def calculated_batches(spark: SparkSession, root: str, file_dates: list[str] | None = None,
                       up_to: str | None = None, rows: DataFrame | None = None) -> DataFrame:
    """Top-ten finishes of each delivery with a points-independent score ``11 - position``.

    NULL positions drop out; the awarded points are stored truncated to an integer. ``rows`` are as in ``race_results_batches``.
    """
    rows = (delivery_writes(spark, root, "results", up_to=up_to, file_dates=file_dates) if rows is None else rows).filter(F.col("position") <= 10)
    races, _, drivers, constructors = _dims(spark, root)
    joined = (rows.join(drivers.select("driver_id", "driver_name"), "driver_id")
              .join(constructors.withColumnRenamed("team", "team_name"), "constructor_id")
              .join(races.select("race_id", "race_year"), "race_id"))
    return joined.select("race_year", "team_name", "driver_id", "driver_name", "race_id", "position",
                         truncate_to_int(F.col("points")).alias("points"),
                         position_score(F.col("position")).alias("calculated_points"), "file_date")


def calculated_race_results(spark: SparkSession, root: str, file_date: str = "2021-03-21") -> DataFrame:
    """One delivery's scored top-ten finishes, ready to merge into the dominance table."""
    return calculated_batches(spark, root, [file_date]).select(*CALCULATED_COLUMNS)


def calculated_results_merge(spark: SparkSession, root: str, up_to: str | None = None,
                             clock: datetime | None = None) -> DataFrame:
    """The dominance table after merging every delivery on (driver_id, race_id).

    A later delivery updates only position, points and score and stamps ``updated_date``; year,
    team and driver name keep the values of the first delivery; rows are never deleted.
    """
    stored = stored_layer_table(spark, root, "presentation", "calculated_race_results") if up_to is None else None
    if stored is not None:
        return stored.select(*CALCULATED_COLUMNS, "created_date", "updated_date")
    b = calculated_batches(spark, root, up_to=up_to)
    now = clock_literal(clock)
    agg = b.groupBy("driver_id", "race_id").agg(
        F.min(F.struct("file_date", "race_year", "team_name", "driver_name")).alias("first"),
        F.max(F.struct("file_date", "position", "points", "calculated_points")).alias("last"),
        F.count_distinct("file_date").alias("batches"))
    return agg.select(
        "first.race_year", "first.team_name", "driver_id", "first.driver_name", "race_id", "last.position",
        "last.points", "last.calculated_points", now.alias("created_date"),
        F.when(F.col("batches") > 1, now).alias("updated_date"))
