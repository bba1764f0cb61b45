"""Streamed deliveries of results: units of several files, applied in the order of their arrival."""

from pyspark.sql import functions as F

from pitlane.plans import pipeline
from pitlane.session import new_work_dir
from pitlane.streaming import deliveries


def test_late_delivery_of_several_files_applies_as_a_unit(spark, data_dir):
    raw = pipeline.read_raw(spark, f"{data_dir}/sf0.001", "results")
    newest = raw.agg(F.max("file_date")).first()[0]
    first = raw.filter(F.col("file_date") == newest)
    root, wh = new_work_dir(spark, "notices"), pipeline.new_warehouse(spark, "streamed")

    def deliver(date, rows):
        rows.withColumn("file_date", F.lit(date)).repartition(5).write.parquet(f"{root}/{date}")
        deliveries.announce(spark, f"{root}/notices", date, f"{root}/{date}")
        deliveries.stream_results_into(deliveries.announced(spark, f"{root}/notices"), wh, f"{root}/checkpoint").awaitTermination()
        return pipeline.stored(spark, wh, "results")

    want = pipeline.latest_per_key(pipeline.delivery_writes(spark, "", "results", raw=first), ["result_id", "race_id"], ["file_date"])
    assert deliver(newest, first).count() == want.count()
    # The same results again, dated earlier but arriving later, with other points.
    late = deliver("1999-01-01", first.withColumn("points", F.lit(77.0).cast("float")))
    assert {tuple(r) for r in late.select("file_date", "points").distinct().collect()} == {("1999-01-01", 77.0)}
    assert late.count() == want.count()
