"""Plan checks: no Python evaluation in batch queries, no Cartesian products, and filters that
reach the Parquet scan (row-group pushdown on raw tables, partition pruning on stored ones)."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from pitlane.plans import analysis, laps, marts, pipeline, quality, ratings


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


BATCH_QUERIES = {
    "race_results": marts.race_results,
    "driver_standings": marts.driver_standings,
    "calculated_results_merge": marts.calculated_results_merge,
    "dominant_drivers_ranked": analysis.dominant_drivers_ranked,
    "top_drivers_by_season": analysis.top_drivers_by_season,
    "season_comparison": analysis.season_comparison,
    "teammate_head_to_head": analysis.teammate_head_to_head,
    "championship_progression": analysis.championship_progression,
    "fastest_lap_per_race": laps.fastest_lap_per_race,
    "gap_to_leader": laps.gap_to_leader,
    "circuit_lap_records": laps.circuit_lap_records,
    "validate_delivery": quality.validate_delivery,
    "late_arrivals": quality.late_arrivals,
    "lap_time_quantiles": ratings.lap_time_quantiles,
}


@pytest.mark.parametrize("name", sorted(BATCH_QUERIES))
def test_no_python_and_no_cartesian_product(spark, data_dir, name):
    plan = plan_text(BATCH_QUERIES[name](spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plan has {node}"


def test_delivery_filter_reaches_the_scan(spark, data_dir):
    plan = plan_text(quality.validate_delivery(spark, f"{data_dir}/sf0.001", "2021-03-28"))
    assert "EqualTo(file_date,2021-03-28)" in plan


def test_season_filter_prunes_stored_partitions(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    wh = pipeline.new_warehouse(spark, "test-prune")
    pipeline.catch_up(spark, root, wh)
    plan = plan_text(analysis.season_totals(spark, wh.root, 2020))
    assert "PartitionFilters: [isnotnull(race_year" in plan and "= 2020)" in plan


def test_partition_with_most_rows_is_written_by_several_tasks(spark):
    wh = pipeline.new_warehouse(spark, "test-hot-partition")
    rows = spark.range(0, 400_000, 1, 8).select("id", F.xxhash64("id").alias("value"), F.when(F.col("id") % 10 == 0, F.col("id") % 7).otherwise(7).alias("part"))
    advisory = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(advisory, "512k")
    try:
        wh.overwrite(rows, "processed", "skewed", "part")
    finally:
        spark.conf.unset(advisory)
    stored = wh.read("processed", "skewed").withColumn("file", F.input_file_name())
    files = {r.part: r.files for r in stored.groupBy("part").agg(F.countDistinct("file").alias("files")).collect()}
    assert stored.count() == 400_000 and files[7] > 1 and min(files.values()) == 1
