"""Stored marts equal the derived ones, and loads record their counts and refuse bad deliveries whole."""

import pytest
from pyspark.sql import functions as F

from pitlane.plans import marts, pipeline, stored_marts


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_marts_equal_derived_ones(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    wh = pipeline.new_warehouse(spark, "stored-marts")
    table = stored_marts.store_race_results(spark, root, wh=wh)
    assert _same(table.drop("created_date"), marts.race_results(spark, root).drop("created_date"))
    counts = wh.read("presentation", pipeline.LOAD_COUNTS).first()
    assert counts.table_rows == table.count() <= counts.source_rows
    assert any("race_year=" in f for f in table.inputFiles())
    assert _same(stored_marts.store_driver_standings(spark, root), marts.driver_standings(spark, root))
    assert _same(stored_marts.store_constructor_standings(spark, root), marts.constructor_standings(spark, root))
    stamps = ("created_date", "updated_date")
    assert _same(stored_marts.store_calculated_results(spark, root).drop(*stamps), marts.calculated_results_merge(spark, root).drop(*stamps))


def test_repeated_keys_fail_before_anything_is_written(spark, data_dir, monkeypatch):
    root = f"{data_dir}/sf0.001"
    once = marts.calculated_batches
    monkeypatch.setattr(marts, "calculated_batches", lambda *args, **kw: once(*args, **kw).union(once(*args, **kw).limit(1)))
    wh = pipeline.new_warehouse(spark, "repeated-keys")
    with pytest.raises(stored_marts.RepeatedKeys):
        stored_marts.store_calculated_results(spark, root, wh=wh)
    assert not wh.exists("presentation", "calculated_race_results")


def test_pit_stops_keep_the_deliveries_before_a_refused_one(spark, data_dir):
    root = f"{data_dir}/odd"
    raw = pipeline.read_raw(spark, root, "pit_stops")
    first_refused = min(pipeline.conflicting_deliveries("pit_stops", raw))
    wh = pipeline.new_warehouse(spark, "refused-pit-stops")
    with pytest.raises(Exception, match="differing rows for key"):
        pipeline.ingest_pit_stops(spark, root, wh=wh)
    before = {r.file_date for r in raw.filter(F.col("file_date") < first_refused).select("file_date").distinct().collect()}
    held = {r.file_date for r in pipeline.stored(spark, wh, "pit_stops").select("file_date").distinct().collect()} \
        if wh.exists("processed", "pit_stops") else set()
    assert held <= before and bool(held) == bool(before)


def test_loads_take_source_and_delivery(spark, data_dir):
    rows = pipeline.ingest_circuits(spark, f"{data_dir}/sf0.001", data_source="archive", file_date="2021-04-18")
    assert {tuple(r) for r in rows.select("data_source", "file_date").distinct().collect()} == {("archive", "2021-04-18")}
    rows = pipeline.ingest_qualifying(spark, f"{data_dir}/sf0.001", data_source="archive")
    assert [r[0] for r in rows.select("data_source").distinct().collect()] == ["archive"]
