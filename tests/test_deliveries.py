"""Loads from delivery folders, published names and retracted deliveries against the archive itself."""

import pytest
from pyspark.sql import functions as F

from pitlane.plans import pipeline, quality

STAMPS = ("ingestion_date", "created_date", "updated_date", "season_file_date")


def same(a, b):
    a, b = (df.drop(*STAMPS) for df in (a, b))
    columns = sorted(a.columns)
    assert columns == sorted(b.columns)
    return a.select(*columns).exceptAll(b.select(*columns)).isEmpty() and b.select(*columns).exceptAll(a.select(*columns)).isEmpty()


def test_screened_delivery(spark, data_dir):
    root, wh, date = f"{data_dir}/sf0.001", pipeline.new_warehouse(spark, "screened"), "2021-03-21"
    rows = quality.screen_delivery(spark, root, date, wh)
    assert rows.count() > 0 and same(rows, quality.validate_delivery(spark, root, date))
    known = pipeline.read_raw(spark, root, "drivers").select(F.col("driverId").alias("driver_id"))
    held = pipeline.stored(spark, wh, "results")
    assert held.count() > 0 and held.join(known, "driver_id", "left_anti").isEmpty()
