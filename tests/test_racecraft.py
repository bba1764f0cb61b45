"""Analyses of drivers, titles and pit stops against plain versions over all rows."""

from collections import defaultdict

import numpy as np
import pytest

from pitlane.plans import quality
from pitlane.plans.processed import processed


def years(spark, root):
    return {r.race_id: r.race_year for r in processed(spark, root, "races").collect()}


def test_layers_reconcile(spark, data_dir):
    rows = quality.reconcile_layers(spark, f"{data_dir}/odd").collect()
    assert sum(r.processed_rows for r in rows) == processed(spark, f"{data_dir}/odd", "results").join(processed(spark, f"{data_dir}/odd", "races"), "race_id").count()
    assert all(r.mart_points == pytest.approx(r.driver_points) == pytest.approx(r.team_points) for r in rows) and any(r.orphan_rows for r in rows)


def test_quarantine_counts(spark, data_dir):
    root = f"{data_dir}/odd"
    got = {(r.file_date, r.rule): (r.results_rows, r.pit_stop_rows, r.lap_rows, r.qualifying_rows) for r in quality.quarantine_counts_per_delivery(spark, root).collect()}
    date = "2021-03-21"
    one = defaultdict(int)
    for r in quality.validate_delivery(spark, root, date).groupBy("dataset", "rule").count().collect():
        one[r.dataset, r.rule] = r["count"]
    for rule in quality.RULES:
        assert got[date, rule] == tuple(one[d, rule] for d in ("results", "pit_stops", "lap_times", "qualifying"))
    assert len(got) == 6 * len({d for d, _ in got})
