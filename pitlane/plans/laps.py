"""Lap-time, pit-stop and qualifying analyses over the processed fact tables.

The marathon race holds a large share of all lap rows, so no job groups a whole race into one
task: per-lap facts are first reduced per (race, driver) with map-side combining, and running
totals over a driver's laps are split into fixed-size lap chunks whose offsets come from a small
chunk-total table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.operators.changes import first_per_key
from pitlane.plans.processed import processed


def _laps(spark: SparkSession, root: str) -> DataFrame:
    return processed(spark, root, "lap_times")


def fastest_lap_per_race(spark: SparkSession, root: str) -> DataFrame:
    """Per race, every driver who set its fastest timed lap, with that driver's first such lap."""
    per_driver = _laps(spark, root).filter(F.col("milliseconds").isNotNull()) \
        .groupBy("race_id", "driver_id").agg(F.min(F.struct("milliseconds", "lap", "time")).alias("b"))
    best = F.min("b.milliseconds").over(Window.partitionBy("race_id"))
    return per_driver.withColumn("best_ms", best).filter(F.col("b.milliseconds") == F.col("best_ms")) \
        .select("race_id", "driver_id", F.col("b.lap").alias("lap"), "best_ms", F.col("b.time").alias("lap_time"))


def circuit_lap_records(spark: SparkSession, root: str) -> DataFrame:
    """The fastest lap ever timed at each circuit, with every lap that equals it."""
    laps = _laps(spark, root).filter(F.col("milliseconds").isNotNull())
    races = processed(spark, root, "races").select("race_id", "race_year", "circuit_id")
    race_best = laps.groupBy("race_id").agg(F.min("milliseconds").alias("race_ms")).join(races, "race_id")
    record = F.min("race_ms").over(Window.partitionBy("circuit_id"))
    holders = race_best.withColumn("record_ms", record).filter(F.col("race_ms") == F.col("record_ms")) \
        .select("race_id", "race_year", "circuit_id", F.col("record_ms").alias("milliseconds"))
    # Joining on (race, time) rather than race alone spreads a long race's laps over many keys.
    return laps.join(holders, ["race_id", "milliseconds"]).select(
        "circuit_id", "race_id", "race_year", "driver_id", "lap", F.col("milliseconds").alias("record_ms"))


def driver_race_pace(spark: SparkSession, root: str) -> DataFrame:
    """Laps, timed laps, best, mean and exact median lap time per race and driver."""
    return _laps(spark, root).groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("laps"), F.count("milliseconds").alias("timed_laps"),
        F.min("milliseconds").alias("best_ms"), F.avg("milliseconds").alias("mean_ms"),
        F.percentile(F.col("milliseconds"), 0.5).cast("double").alias("median_ms"))


def pit_stop_summary(spark: SparkSession, root: str) -> DataFrame:
    """Stops, total/shortest/longest stop time and last stop lap per race and driver."""
    return processed(spark, root, "pit_stops").groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("stops"), F.sum("milliseconds").cast("bigint").alias("total_ms"),
        F.min("milliseconds").alias("shortest_ms"), F.max("milliseconds").alias("longest_ms"),
        F.max("lap").alias("last_lap"))


def race_position_changes(spark: SparkSession, root: str) -> DataFrame:
    """Position after lap one and on the last recorded lap, places gained and laps led."""
    agg = _laps(spark, root).groupBy("race_id", "driver_id").agg(
        F.max(F.when(F.col("lap") == 1, F.col("position"))).alias("first_position"),
        F.max("lap").alias("last_lap"),
        F.max_by("position", "lap").alias("last_position"),
        F.count_if(F.col("position") == 1).alias("laps_led"))
    return agg.select("race_id", "driver_id", "first_position", "last_lap", "last_position",
                      (F.col("first_position") - F.col("last_position")).alias("places_gained"), "laps_led")


def gap_to_leader(spark: SparkSession, root: str, chunk_laps: int = 256) -> DataFrame:
    """Elapsed race time after every lap and the gap to the leader on that lap.

    Elapsed time is a running sum over a driver's laps 1..lap, NULL once a lap is missing or
    untimed. The running sum is split into chunks of ``chunk_laps`` laps so a driver with
    thousands of laps spreads over many tasks.
    """
    laps = _laps(spark, root).select("race_id", "driver_id", "lap", "milliseconds") \
        .withColumn("chunk", F.floor(F.col("lap") / chunk_laps))
    good = (F.col("milliseconds").isNotNull() & (F.col("lap") >= 1)).cast("int")
    laps = laps.withColumn("good", good)
    totals = laps.groupBy("race_id", "driver_id", "chunk").agg(
        F.sum("milliseconds").alias("chunk_ms"), F.sum("good").alias("chunk_good"))
    before = Window.partitionBy("race_id", "driver_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("race_id", "driver_id", "chunk",
                            F.coalesce(F.sum("chunk_ms").over(before), F.lit(0)).alias("ms_before"),
                            F.coalesce(F.sum("chunk_good").over(before), F.lit(0)).alias("good_before"))
    running = Window.partitionBy("race_id", "driver_id", "chunk").orderBy("lap") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = laps.withColumns({"ms_run": F.sum(F.coalesce("milliseconds", F.lit(0))).over(running),
                               "good_run": F.sum("good").over(running)})
    # Joined per driver in a race, as the laps already lie; with the chunk in the key they would be shuffled again.
    offsets = offsets.groupBy("race_id", "driver_id").agg(
        F.map_from_entries(F.collect_list(F.struct("chunk", F.struct("ms_before", "good_before")))).alias("before"))
    elapsed = within.join(offsets, ["race_id", "driver_id"]).withColumn("before", F.col("before")[F.col("chunk")]).select(
        "race_id", "driver_id", "lap", "ms_run", "good_run", "before.*").select(
        "race_id", "driver_id", "lap",
        F.when(F.col("good_before") + F.col("good_run") == F.col("lap"),
               (F.col("ms_before") + F.col("ms_run")).cast("bigint")).alias("elapsed_ms"))
    leader = F.min("elapsed_ms").over(Window.partitionBy("race_id", "lap"))
    return elapsed.withColumn("leader_ms", leader).select(
        "race_id", "driver_id", "lap", "elapsed_ms", "leader_ms",
        (F.col("elapsed_ms") - F.col("leader_ms")).alias("gap_ms"))


def qualifying_vs_finish(spark: SparkSession, root: str) -> DataFrame:
    """Qualifying position, grid and finish per result, with places gained from the grid."""
    q = first_per_key(processed(spark, root, "qualifying").select("race_id", "driver_id", "qualify_id", "position"),
                      ["race_id", "driver_id"], ["qualify_id"]) \
        .select("race_id", "driver_id", F.col("position").alias("qualifying_position"))
    r = processed(spark, root, "results").select("result_id", "race_id", "driver_id", "grid", "position")
    gained = F.when(F.col("position").isNotNull() & (F.col("grid") != 0), F.col("grid") - F.col("position"))
    return r.join(q, ["race_id", "driver_id"], "left").select(
        "result_id", "race_id", "driver_id", "qualifying_position", "grid", "position", gained.alias("places_gained"))


def lap_results_consistency(spark: SparkSession, root: str, from_season: int = 1996) -> DataFrame:
    """Per result from ``from_season`` on, laps and race time compared with the lap-time rows."""
    races = processed(spark, root, "races").filter(F.col("race_year") >= from_season).select("race_id")
    r = processed(spark, root, "results").filter(F.col("driver_id").isNotNull()).join(races, "race_id") \
        .select("result_id", "race_id", "driver_id", "laps", "milliseconds")
    per = _laps(spark, root).groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("lap_rows"), F.count("milliseconds").alias("timed"),
        F.sum("milliseconds").cast("bigint").alias("ms"))
    lap_ms = F.when(F.col("timed") == F.col("lap_rows"), F.col("ms"))
    out = r.join(per, ["race_id", "driver_id"], "left").select(
        "result_id", "race_id", "driver_id", "laps", F.coalesce("lap_rows", F.lit(0)).alias("lap_rows"),
        "milliseconds", lap_ms.alias("lap_ms"))
    return out.withColumns({"laps_match": F.col("laps") == F.col("lap_rows"),
                            "time_match": F.col("milliseconds") == F.col("lap_ms")})


def stint_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Per race and driver, each stint between pit stops: its number, first and last lap and length.

    Stint 1 starts on lap 1; a stop on lap k ends a stint on lap k and the next starts on k + 1;
    the last stint ends on the driver's last recorded lap. Stops are ordered by lap within a
    (race, driver), a group bounded by that driver's stops; last laps come from a per-driver
    aggregate of the lap times. Drivers with stops but no lap rows end their last stint at the
    last stop.
    """
    stops = processed(spark, root, "pit_stops").filter(F.col("lap").isNotNull()) \
        .groupBy("race_id", "driver_id", "lap").agg(F.count(F.lit(1)).alias("n")).select("race_id", "driver_id", "lap")
    last = _laps(spark, root).groupBy("race_id", "driver_id").agg(F.max("lap").alias("last_lap"))
    w = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    ends = stops.withColumns({"stint": F.row_number().over(w), "start_lap": F.coalesce(F.lag("lap").over(w) + 1, F.lit(1))}) \
        .select("race_id", "driver_id", "stint", "start_lap", F.col("lap").alias("end_lap"))
    final = stops.groupBy("race_id", "driver_id").agg(F.max("lap").alias("stop_lap"), F.count(F.lit(1)).alias("stops")) \
        .join(last, ["race_id", "driver_id"], "left") \
        .filter(F.col("last_lap") > F.col("stop_lap")) \
        .select("race_id", "driver_id", (F.col("stops") + 1).cast("int").alias("stint"),
                (F.col("stop_lap") + 1).alias("start_lap"), F.col("last_lap").alias("end_lap"))
    out = ends.unionByName(final)
    return out.withColumn("laps", F.col("end_lap") - F.col("start_lap") + 1)


# Qualifying times are text such as 1:31.553 (minutes, seconds, thousandths).
LAP_TEXT = r"^(\d+):(\d{1,2})\.(\d{3})$"


def lap_text_ms(text: Column) -> Column:
    """Milliseconds of an ``m:ss.fff`` time text; NULL for empty, missing or malformed text."""
    t = F.trim(text)
    ms = (F.regexp_extract(t, LAP_TEXT, 1).cast("long") * 60000 + F.regexp_extract(t, LAP_TEXT, 2).cast("long") * 1000
          + F.regexp_extract(t, LAP_TEXT, 3).cast("long"))
    return F.when(t.rlike(LAP_TEXT), ms)


def qualifying_gap_to_pole(spark: SparkSession, root: str) -> DataFrame:
    """Per qualifying row: the best of its session times and the gap to the race's fastest.

    The pole time is a window minimum over one race's qualifying rows, a group bounded by the
    entry list. Rows without any readable time get NULL best and gap.
    """
    q = processed(spark, root, "qualifying")
    best = F.least(lap_text_ms(F.col("q1")), lap_text_ms(F.col("q2")), lap_text_ms(F.col("q3")))
    timed = q.select("qualify_id", "race_id", "driver_id", best.alias("best_ms"))
    pole = F.min("best_ms").over(Window.partitionBy("race_id"))
    return timed.withColumn("pole_ms", pole).withColumn("gap_ms", F.col("best_ms") - F.col("pole_ms"))
