"""What the archive holds per season, per circuit and per race."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.plans.processed import processed
from pitlane.session import new_work_dir
from pitlane.sources.archive import read_raw
from pitlane.sources.schemas import FACTS


def season_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per season and fact dataset the races with data, their drivers and the latest delivery that brought any."""
    races = read_raw(spark, root, "races").filter("year is not null").select("raceId", F.col("year").alias("race_year"))
    # One row per driver and race is left of the deliveries before seasons are counted.
    held = reduce(DataFrame.union, [read_raw(spark, root, d).select(F.lit(d).alias("dataset"), "raceId", "driverId", "file_date") for d in FACTS]) \
        .groupBy("dataset", "raceId", "driverId").agg(F.max("file_date").alias("file_date"))
    covered = held.join(races, "raceId").groupBy("race_year", "dataset").agg(
        F.count_distinct("raceId").alias("covered_races"), F.count_distinct("driverId").alias("drivers"), F.max("file_date").alias("last_file_date"))
    seasons = races.groupBy("race_year").agg(F.count(F.lit(1)).alias("races")).withColumn("dataset", F.explode(F.array(*map(F.lit, FACTS))))
    return seasons.join(covered, ["race_year", "dataset"], "left").select(
        "race_year", "dataset", "races", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("covered_races", "drivers")], "last_file_date")


def circuit_profile(spark: SparkSession, root: str) -> DataFrame:
    """Racing record of every circuit: races, seasons, winners, the drivers with most wins, wins from pole and share of non-finishes."""
    races = processed(spark, root, "races").filter("circuit_id is not null").select("race_id", "race_year", "circuit_id")
    won = F.col("position") == 1
    # Races and drivers are few beside their results, and every later step starts from them.
    by_driver = processed(spark, root, "results").groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("position").isNull()).alias("unplaced"), F.count_if(won).alias("wins"),
        F.count_if(won & (F.col("grid") == 1)).alias("pole_wins")).join(races, "race_id")
    record = by_driver.groupBy("circuit_id", "race_id", "race_year").agg(*[F.sum(c).alias(c) for c in ("rows", "unplaced", "wins", "pole_wins")]) \
        .groupBy("circuit_id").agg(F.count(F.lit(1)).alias("races"), F.min("race_year").alias("first_season"), F.max("race_year").alias("last_season"),
                                   F.sum("wins").alias("wins"), F.sum("pole_wins").alias("pole_wins"), (F.sum("unplaced") / F.sum("rows")).alias("dnf_rate"))
    winners = by_driver.filter("wins > 0 and driver_id is not null").groupBy("circuit_id", "driver_id").agg(F.sum("wins").alias("top_wins"))
    most = winners.groupBy("circuit_id").agg(F.count(F.lit(1)).alias("winners"), F.max("top_wins").alias("top_wins"))
    top = winners.join(most, ["circuit_id", "top_wins"]).groupBy("circuit_id", "winners", "top_wins").agg(F.sort_array(F.collect_list("driver_id")).alias("top_winners"))
    circuits = processed(spark, root, "circuits").select("circuit_id", "name")

    def number(column: str):
        return F.coalesce(column, F.lit(0)).alias(column)

    return circuits.join(record, "circuit_id", "left").join(top, "circuit_id", "left").select(
        "circuit_id", "name", number("races"), "first_season", "last_season", number("wins"), number("pole_wins"), number("winners"), number("top_wins"),
        F.coalesce("top_winners", F.array().cast("array<bigint>")).alias("top_winners"), "dnf_rate")


def nested_races(spark: SparkSession, root: str) -> DataFrame:
    """One row per race with its circuit and its whole classification, one element per result.

    An array holds the entries of one race, which don't grow with the archive.
    """
    results = processed(spark, root, "results")
    for dataset, key, name in (("drivers", "driver_id", "driver"), ("constructors", "constructor_id", "team")):
        results = results.join(processed(spark, root, dataset).select(key, F.col("name").alias(name)), key, "left")
    element = F.struct("result_id", "position", "driver_id", "driver", "team", "grid", "laps", "time", "points").alias("element")
    order = [F.col("position_order").isNull().alias("unplaced"), "position_order", "result_id"]
    entries = results.groupBy("race_id").agg(F.array_sort(F.collect_list(F.struct(*order, element))).alias("entries")) \
        .select("race_id", F.col("entries.element").alias("classification"))
    circuits = processed(spark, root, "circuits").select("circuit_id", F.col("name").alias("circuit_name"), "country")
    races = processed(spark, root, "races").join(circuits, "circuit_id", "left").join(entries, "race_id", "left")
    none = F.array().cast(entries.schema["classification"].dataType)
    return races.withColumn("classification", F.coalesce("classification", none)).select(
        "race_id", "race_year", "round", F.col("name").alias("race_name"), "race_timestamp", "circuit_name", "country",
        F.size("classification").cast("long").alias("entries"), "classification")


def race_documents(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write one JSON document per race and line to the new folder ``target`` and return the documents as read from there.

    Missing values are written as null, so that every document has every field.
    """
    target = target or new_work_dir(spark, "race-documents")
    documents = nested_races(spark, root)
    documents.write.option("ignoreNullFields", "false").json(target)
    return spark.read.schema(documents.schema).option("mode", "FAILFAST").json(target)
