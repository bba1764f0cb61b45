"""What deliveries change, against states rebuilt from scratch."""

import pytest

from pitlane.plans import marts, pipeline


def test_a_delivery_tried_again_keeps_newer_results(spark, data_dir, monkeypatch):
    root = f"{data_dir}/sf0.001"
    dates = [r.file_date for r in pipeline.all_delivery_dates(spark, root).collect()][:4]
    monkeypatch.setattr(pipeline, "failing_loads", lambda *_: {("pit_stops", dates[0])})
    wh = pipeline.new_warehouse(spark, "tried-again")
    for date in (dates[1], dates[-1]):
        pipeline.catch_up(spark, root, wh, up_to=date)
    stamps = ("created_date", "updated_date")
    stored = wh.read("presentation", "calculated_race_results").select(*marts.CALCULATED_COLUMNS)
    derived = marts.calculated_results_merge(spark, root, dates[-1]).drop(*stamps)
    assert stored.exceptAll(derived).isEmpty() and derived.exceptAll(stored).isEmpty()
    assert dates[0] not in {r.file_date for r in pipeline.completed_deliveries(spark, wh).collect()}
