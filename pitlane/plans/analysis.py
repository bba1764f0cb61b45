"""Dominance reports and season analyses over the presentation marts and processed tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.functions.columns import day_first_date, split_token
from pitlane.operators.ranking import dominance, rank_within, top_k_with_ties
from pitlane.plans.marts import calculated_results_merge, driver_standings, race_results
from pitlane.plans.processed import processed
from pitlane.session import ensure_checkpoint_dir

# ---------------------------------------------------------------- dominance


def dominant_drivers(spark: SparkSession, root: str, min_races: int = 50) -> DataFrame:
    """Drivers with at least ``min_races`` scored top-ten finishes, best average score first."""
    return dominance(calculated_results_merge(spark, root), ["driver_name"], min_races)


def dominant_teams(spark: SparkSession, root: str, min_races: int = 100) -> DataFrame:
    """Teams with at least ``min_races`` scored top-ten finishes (each car counts)."""
    return dominance(calculated_results_merge(spark, root), ["team_name"], min_races)


def _by_era(c: DataFrame, key: str, min_races: int, eras) -> DataFrame:
    out = None
    for first, last in eras:
        part = dominance(c.filter(F.col("race_year").between(first, last)), [key], min_races, sort=False) \
            .select(F.lit(f"{first}-{last}").alias("era"), "*")
        out = part if out is None else out.unionByName(part)
    return out.orderBy("era", F.col("avg_points").desc())


def dominant_drivers_by_era(spark: SparkSession, root: str, min_races: int = 50,
                            eras=((2011, 2020), (2001, 2010))) -> DataFrame:
    """Dominant drivers within each inclusive season era; the threshold applies inside the era."""
    return _by_era(calculated_results_merge(spark, root), "driver_name", min_races, eras)


def dominant_teams_by_era(spark: SparkSession, root: str, min_races: int = 100,
                          eras=((2011, 2020), (2001, 2011))) -> DataFrame:
    """Dominant teams within each inclusive season era; eras may overlap."""
    return _by_era(calculated_results_merge(spark, root), "team_name", min_races, eras)


def _ranked(df: DataFrame, name: str) -> DataFrame:
    return rank_within(df, [], [F.col("avg_points").desc()], name).orderBy(name)


def dominant_drivers_ranked(spark: SparkSession, root: str, min_races: int = 50) -> DataFrame:
    """Dominant drivers with a global rank by average score (ties share, next rank skips)."""
    return _ranked(dominance(calculated_results_merge(spark, root), ["driver_name"], min_races, sort=False),
                   "driver_rank")


def dominant_teams_ranked(spark: SparkSession, root: str, min_races: int = 100) -> DataFrame:
    """Dominant teams with a global rank by average score."""
    return _ranked(dominance(calculated_results_merge(spark, root), ["team_name"], min_races, sort=False),
                   "team_rank")


def _top_by_season(c: DataFrame, key: str, min_races: int, top: int) -> DataFrame:
    leaders = top_k_with_ties(dominance(c, [key], min_races, sort=False), "avg_points", top).select(key)
    return dominance(c.join(leaders, key, "left_semi"), ["race_year", key], 0, sort=False) \
        .orderBy("race_year", F.col("avg_points").desc())


def top_drivers_by_season(spark: SparkSession, root: str, min_races: int = 50, top: int = 10) -> DataFrame:
    """Per-season measures for the all-time top ``top`` dominant drivers, ties included."""
    return _top_by_season(calculated_results_merge(spark, root), "driver_name", min_races, top)


def top_teams_by_season(spark: SparkSession, root: str, min_races: int = 100, top: int = 5) -> DataFrame:
    """Per-season measures for the all-time top ``top`` dominant teams, ties included."""
    return _top_by_season(calculated_results_merge(spark, root), "team_name", min_races, top)


# ---------------------------------------------------------------- seasons


def _season_table(standings: DataFrame, season: int, suffix: str) -> DataFrame:
    return (standings.filter((F.col("race_year") == season) & F.col("driver_name").isNotNull())
            .groupBy("driver_name")
            .agg(F.sum("total_points").alias(f"points_{suffix}"), F.min("rank").alias(f"rank_{suffix}")))


def season_comparison(spark: SparkSession, root: str, season_a: int = 2018, season_b: int = 2020) -> DataFrame:
    """Who stayed, left or joined between two seasons' driver standings, matched by name."""
    st = driver_standings(spark, root)
    a, b = _season_table(st, season_a, "a"), _season_table(st, season_b, "b")
    both = a.withColumn("__a", F.lit(True)).join(b.withColumn("__b", F.lit(True)), "driver_name", "full")
    status = (F.when(F.col("__a") & F.col("__b"), "stayed").when(F.col("__a"), "left").otherwise("joined"))
    return both.select("driver_name", status.alias("status"), "points_a", "rank_a", "points_b", "rank_b")


def drivers_by_nationality(spark: SparkSession, root: str, min_drivers: int = 0) -> DataFrame:
    """Drivers per nationality, kept above ``min_drivers``, by nationality."""
    return (processed(spark, root, "drivers").groupBy("nationality").agg(F.count(F.lit(1)).alias("drivers"))
            .filter(F.col("drivers") > min_drivers).orderBy(F.col("nationality").asc_nulls_first()))


def youngest_by_nationality(spark: SparkSession, root: str) -> DataFrame:
    """Drivers ranked within their nationality from youngest to oldest; unknown birth dates last."""
    d = processed(spark, root, "drivers").select("driver_id", "nationality", "name", "dob")
    return rank_within(d, ["nationality"], [F.col("dob").desc_nulls_last()], "age_rank")


def season_points_by_driver(spark: SparkSession, root: str) -> DataFrame:
    """Per season and driver name: total points, distinct race names, rank by points in the season."""
    agg = race_results(spark, root).groupBy("race_year", "driver_name").agg(
        F.sum(F.col("points").cast("double")).alias("total_points"),
        F.count_distinct("race_name").alias("number_of_races"))
    return rank_within(agg, ["race_year"], [F.col("total_points").desc_nulls_last()], "rank")


def season_totals(spark: SparkSession, root: str, season: int = 2020) -> DataFrame:
    """One season's headline counts over the race results mart."""
    rr = race_results(spark, root).filter(F.col("race_year") == season)
    return rr.agg(F.count(F.lit(1)).alias("rows"), F.count("race_name").alias("named_rows"),
                  F.count_distinct("race_name").alias("distinct_races"),
                  F.sum(F.col("points").cast("double")).alias("total_points"),
                  F.max("race_date").alias("latest_race_date")) \
        .select(F.lit(season).cast("int").alias("season"), "*")


def driver_profile_text(spark: SparkSession, root: str) -> DataFrame:
    """Display texts per driver: ref-code tag, first/second name tokens, day-first birth date."""
    d = processed(spark, root, "drivers")
    latest = d.agg(F.max("dob")).scalar()
    return d.select("driver_id",
                    F.concat(F.col("driver_ref"), F.lit("-"), F.col("code")).alias("ref_code"),
                    split_token(F.col("name"), 0).alias("first_token"),
                    split_token(F.col("name"), 1).alias("second_token"),
                    day_first_date(F.col("dob")).alias("dob_text"),
                    latest.alias("latest_dob"))


# ---------------------------------------------------------------- results analyses


def _results_with_year(spark: SparkSession, root: str) -> DataFrame:
    races = processed(spark, root, "races").select("race_id", "race_year")
    return processed(spark, root, "results").join(races, "race_id")


def race_winners(spark: SparkSession, root: str) -> DataFrame:
    """Every position-1 result with its race, season, driver, team and winning time."""
    res = processed(spark, root, "results").filter(F.col("position") == 1)
    races = processed(spark, root, "races").select("race_id", "race_year", F.col("name").alias("race_name"))
    drivers = processed(spark, root, "drivers").select("driver_id", F.col("name").alias("driver_name"))
    teams = processed(spark, root, "constructors").select("constructor_id", F.col("name").alias("team"))
    return (res.join(races, "race_id", "left").join(drivers, "driver_id", "left").join(teams, "constructor_id", "left")
            .select("race_id", "race_year", "race_name", "driver_id", "driver_name", "team",
                    F.col("time").alias("winning_time")))


def driver_career_summary(spark: SparkSession, root: str) -> DataFrame:
    """Career totals per driver id over all results with a known race."""
    r = _results_with_year(spark, root).filter(F.col("driver_id").isNotNull())
    agg = r.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.count_if(F.col("position").between(1, 3)).alias("podiums"),
        F.count_if(F.col("grid") == 1).alias("poles"),
        F.coalesce(F.sum(F.col("points").cast("double")), F.lit(0.0)).alias("points"),
        F.count_if(F.col("position").isNull()).alias("dnfs"),
        F.min("race_year").alias("first_season"), F.max("race_year").alias("last_season"))
    names = processed(spark, root, "drivers").select("driver_id", "name")
    return agg.join(names, "driver_id", "left").select(
        "driver_id", "name", "starts", "wins", "podiums", "poles", "points", "dnfs", "first_season", "last_season")


def nationality_points_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Points, distinct drivers and wins per season and driver nationality."""
    return race_results(spark, root).groupBy("race_year", "driver_nationality").agg(
        F.sum(F.col("points").cast("double")).alias("points"),
        F.count_distinct("driver_name").alias("drivers"),
        F.count_if(F.col("position") == 1).alias("wins"))


def constructor_reliability(spark: SparkSession, root: str) -> DataFrame:
    """Entries, non-finishes and non-finish rate per season and constructor id."""
    r = _results_with_year(spark, root)
    agg = r.groupBy("race_year", "constructor_id").agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(F.col("position").isNull()).alias("dnfs"))
    teams = processed(spark, root, "constructors").select("constructor_id", F.col("name").alias("team"))
    return agg.join(teams, "constructor_id", "left").select(
        "race_year", "constructor_id", "team", "entries", "dnfs",
        (F.col("dnfs") / F.col("entries")).cast("double").alias("dnf_rate"))


def teammate_head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """Per season and team, shared classified races and wins over each teammate, both orders.

    Pairs are formed inside one (race, constructor): at most the team's cars in that race, so
    the self-join is bounded by entries per team per race, never a whole race or season.
    """
    r = _results_with_year(spark, root).filter(
        F.col("constructor_id").isNotNull() & F.col("driver_id").isNotNull() & F.col("position").isNotNull()) \
        .select("race_year", "race_id", "constructor_id", "driver_id", "position")
    a, b = r.alias("a"), r.alias("b")
    pairs = a.join(b, (F.col("a.race_id") == F.col("b.race_id")) & (F.col("a.constructor_id") == F.col("b.constructor_id"))
                   & (F.col("a.driver_id") != F.col("b.driver_id")))
    per_race = pairs.groupBy(F.col("a.race_year").alias("race_year"), F.col("a.race_id").alias("race_id"),
                             F.col("a.constructor_id").alias("constructor_id"), F.col("a.driver_id").alias("driver_id"),
                             F.col("b.driver_id").alias("teammate_id")).agg(
        F.min("a.position").alias("pa"), F.min("b.position").alias("pb"))
    return per_race.groupBy("race_year", "constructor_id", "driver_id", "teammate_id").agg(
        F.count(F.lit(1)).alias("races"), F.count_if(F.col("pa") < F.col("pb")).alias("ahead"))


def season_wins_by_grid_slot(spark: SparkSession, root: str) -> DataFrame:
    """Per season and starting grid slot: starts, wins, podiums and win rate — what a slot is worth.

    Grid 0 (pit-lane start) and NULL grid are their own slots.
    """
    r = _results_with_year(spark, root)
    agg = r.groupBy("race_year", "grid").agg(
        F.count(F.lit(1)).alias("starts"), F.count_if(F.col("position") == 1).alias("wins"),
        F.count_if(F.col("position").between(1, 3)).alias("podiums"))
    return agg.withColumn("win_rate", (F.col("wins") / F.col("starts")).cast("double"))


def constructor_points_share(spark: SparkSession, root: str) -> DataFrame:
    """Each team's share of a season's points beside its share of the season's entries.

    Season totals are a window over the per-team rows; a season has at most one row per
    constructor, and constructors are a fixed, small set, so each window group is bounded.
    """
    r = _results_with_year(spark, root)
    per_team = r.groupBy("race_year", "constructor_id").agg(
        F.coalesce(F.sum(F.col("points").cast("double")), F.lit(0.0)).alias("points"),
        F.count(F.lit(1)).alias("entries"))
    season = Window.partitionBy("race_year")
    season_points = F.sum("points").over(season)
    return per_team.select(
        "race_year", "constructor_id", "points", "entries",
        F.when(season_points > 0, F.col("points") / season_points).alias("points_share"),
        (F.col("entries") / F.sum("entries").over(season)).cast("double").alias("entry_share"))


# Points awarded to positions 1-10 by the single scale the backtest applies to every season.
BACKTEST_SCALE = [25, 18, 15, 12, 10, 8, 6, 4, 2, 1]


def points_system_backtest(spark: SparkSession, root: str, scale: list[int] | None = None) -> DataFrame:
    """Season champions had every season used one points scale, beside their official points.

    Positions 1..len(scale) score the scale's points, others and NULL score 0. Per season, every
    driver with the highest rescored total is returned (ties give several rows). The season
    maximum is an aggregate joined back on (season, total), so no season is ranked in one task.
    """
    points = scale or BACKTEST_SCALE
    table = F.array(*[F.lit(float(p)) for p in points])
    pos = F.col("position")
    scored = F.when(pos.between(1, len(points)), F.element_at(table, pos)).otherwise(F.lit(0.0))
    per_driver = _results_with_year(spark, root).filter(F.col("driver_id").isNotNull()) \
        .groupBy("race_year", "driver_id").agg(
            F.sum(scored).alias("rescored"),
            F.coalesce(F.sum(F.col("points").cast("double")), F.lit(0.0)).alias("official"))
    best = per_driver.groupBy("race_year").agg(F.max("rescored").alias("best"))
    on = per_driver["race_year"].eqNullSafe(best["race_year"]) & (per_driver["rescored"] == best["best"])
    return per_driver.join(best, on, "left_semi").select("race_year", "driver_id", "rescored", "official")


def championship_progression(spark: SparkSession, root: str, block: int = 64, task_rows: int = 1_000_000) -> DataFrame:
    """After each race of a season, every driver's running points total and running rank.

    Races of a season are numbered by date (unknown dates last), then race id. A driver's total stays the same
    from one race to their next, so until the last step a driver has one row per race they took part in, cut at
    every ``block`` races. Only the tasks that rank a block's races write out a row for each race, about
    ``task_rows`` of them at a time; these rows, which grow with drivers times races, are never shuffled or stored.
    """
    ensure_checkpoint_dir(spark)
    rr = race_results(spark, root).select("race_year", "race_id", "race_date", "driver_name", "points")
    races = rr.select("race_year", "race_id", "race_date").distinct()
    in_block = F.floor((F.col("race_no") - 1) / block).cast("int")
    numbered = rank_within(races, ["race_year"], [F.col("race_date").asc_nulls_last(), F.col("race_id").asc()],
                           "race_no").select("race_year", "race_id", "race_no")
    season_size = numbered.groupBy("race_year").agg(F.max("race_no").alias("races"))
    raced = rr.filter(F.col("driver_name").isNotNull()).groupBy("race_year", "race_id", "driver_name") \
        .agg(F.coalesce(F.sum(F.col("points").cast("double")), F.lit(0.0)).alias("race_points")) \
        .join(numbered, ["race_year", "race_id"]).join(season_size, "race_year")
    season = Window.partitionBy("race_year", "driver_name").orderBy("race_no")
    spans = raced.select("race_year", "driver_name", F.col("race_no").alias("since"),
                         F.coalesce(F.lead("race_no").over(season) - 1, "races").alias("until"),
                         F.sum("race_points").over(season.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cumulative_points"))
    pieces = spans.withColumn("block", F.explode(F.sequence(F.floor((F.col("since") - 1) / block).cast("int"), F.floor((F.col("until") - 1) / block).cast("int")))) \
        .withColumns({"since": F.greatest("since", F.col("block") * block + 1), "until": F.least("until", (F.col("block") + 1) * block)}).checkpoint()
    rows = pieces.agg(F.sum(F.col("until") - F.col("since") + 1)).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), math.ceil(rows / task_rows))
    ids = numbered.groupBy("race_year", in_block.alias("block")).agg(F.sort_array(F.collect_list(F.struct("race_no", "race_id"))).alias("ids"))
    # The number of tasks is given, since these rows are few and small until each task writes them out.
    totals = pieces.join(ids, ["race_year", "block"]).repartition(tasks, "race_year", "block") \
        .select("race_year", "block", "driver_name", "cumulative_points",
                F.explode(F.slice("ids", F.col("since") - F.col("block") * block, F.col("until") - F.col("since") + 1)).alias("race"))
    after_race = Window.partitionBy("race_year", "block", "race_id").orderBy(F.col("cumulative_points").desc())
    return totals.select("race_year", "block", F.col("race.race_id").alias("race_id"), "driver_name", "cumulative_points") \
        .withColumn("cumulative_rank", F.rank().over(after_race)).drop("block")
