"""Jobs checked against brute-force versions, exact round trips and held-out accuracy."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitlane.plans import laps, pipeline, quality, ratings
from pitlane.plans.processed import processed


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_incremental_catch_up_equals_one_pass(spark, data_dir, monkeypatch):
    root = f"{data_dir}/sf0.001"
    wh = pipeline.new_warehouse(spark, "test-catch-up")
    load, calls = pipeline.load_group, []

    def stop_in_the_second_group(*args, **kwargs):
        calls.append(args)
        if len(calls) == 12:
            raise RuntimeError("stopped")
        load(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(pipeline, "load_group", stop_in_the_second_group)
        pipeline.catch_up(spark, root, wh, group_size=2, refresh_marts=False)
    first = sorted(r.file_date for r in pipeline.completed_deliveries(spark, wh).collect())
    assert len(first) == 2
    rest = pipeline.catch_up(spark, root, wh, group_size=4, refresh_marts=False)
    all_dates = [r.file_date for r in pipeline.all_delivery_dates(spark, root).collect()]
    assert first + rest == all_dates
    for dataset in ("results", "pit_stops", "lap_times", "qualifying"):
        stored = pipeline.stored(spark, wh, dataset).drop("ingestion_date")
        assert _same(stored, processed(spark, root, dataset).drop("ingestion_date")), dataset
    assert pipeline.catch_up(spark, root, wh, refresh_marts=False) == []


def test_marts_refresh_equals_one_pass(spark, data_dir):
    from pitlane.plans import marts
    root = f"{data_dir}/sf0.01"
    wh = pipeline.new_warehouse(spark, "test-marts")
    pipeline.catch_up(spark, root, wh, group_size=7)
    stored_rr = wh.read("presentation", "race_results").drop("created_date")
    assert _same(stored_rr.select(*sorted(stored_rr.columns)),
                 marts.race_results(spark, root).drop("created_date").select(*sorted(stored_rr.columns)))
    ds = wh.read("presentation", "driver_standings").drop("season_file_date")
    assert _same(ds.select(*sorted(ds.columns)), marts.driver_standings(spark, root).select(*sorted(ds.columns)))
    calc_cols = ["race_year", "team_name", "driver_id", "driver_name", "race_id", "position", "points", "calculated_points"]
    stored_calc = wh.read("presentation", "calculated_race_results")
    assert _same(stored_calc.select(*calc_cols), marts.calculated_results_merge(spark, root).select(*calc_cols))
    one_pass = marts.calculated_results_merge(spark, root)
    assert stored_calc.filter(F.col("updated_date").isNotNull()).count() >= \
        one_pass.filter(F.col("updated_date").isNotNull()).count()


def test_gap_to_leader_chunking_is_exact(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    assert _same(laps.gap_to_leader(spark, root, chunk_laps=3), laps.gap_to_leader(spark, root, chunk_laps=100000))


def test_teammate_components_match_union_find(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {r.driver_id: (r.component, r.size) for r in ratings.teammate_components(spark, root).collect()}
    res = processed(spark, root, "results").filter(F.col("driver_id").isNotNull()) \
        .select("race_id", "constructor_id", "driver_id").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    groups = defaultdict(list)
    for r in res:
        find(r.driver_id)
        if r.constructor_id is not None:
            groups[(r.race_id, r.constructor_id)].append(r.driver_id)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for d in parent:
        comps[find(d)].append(d)
    want = {d: (min(ms), len(ms)) for ms in comps.values() for d in ms}
    assert got == want


def test_head_to_head_rank_matches_dense_power_iteration(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = {r.driver_id: r.score for r in ratings.head_to_head_rank(spark, root).collect()}
    rows = processed(spark, root, "results").filter(F.col("position").isNotNull() & F.col("driver_id").isNotNull()) \
        .groupBy("race_id", "driver_id").agg(F.min("position").alias("p")).collect()
    ids = sorted({r.driver_id for r in rows})
    ix = {d: i for i, d in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    by_race = defaultdict(list)
    for r in rows:
        by_race[r.race_id].append((r.driver_id, r.p))
    for entries in by_race.values():
        for a, pa in entries:
            for b, pb in entries:
                if pa < pb:
                    w[ix[b], ix[a]] += 1
    s = np.full(n, 1.0 / n)
    out = w.sum(axis=1)
    for _ in range(2000):
        flow = np.where(out > 0, s / np.where(out > 0, out, 1), 0.0) @ w
        new = 0.15 / n + 0.85 * (flow + s[out == 0].sum() / n)
        if np.abs(new - s).sum() < 1e-14:
            s = new
            break
        s = new
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for d in ids:
        assert abs(got[d] - s[ix[d]]) < 1e-8


def test_sketches_within_stated_error(spark, data_dir):
    for scale in ("sf0.01", "sf0.1", "odd"):
        root = f"{data_dir}/{scale}"
        est = ratings.approx_drivers_per_season(spark, root)
        exact = processed(spark, root, "results").join(processed(spark, root, "races").select("race_id", "race_year"),
                                                      "race_id").groupBy("race_year") \
            .agg(F.count_distinct("driver_id").alias("exact"))
        for r in est.join(exact, "race_year").collect():
            if r.exact < 100:
                assert r.drivers_est == r.exact, r
            else:
                assert abs(r.drivers_est - r.exact) <= 0.05 * r.exact, r
    q = ratings.lap_time_quantiles(spark, f"{data_dir}/sf0.01")
    lap_rows = processed(spark, f"{data_dir}/sf0.01", "lap_times").filter(F.col("milliseconds").isNotNull()) \
        .join(processed(spark, f"{data_dir}/sf0.01", "races").select("race_id", "circuit_id"), "race_id") \
        .groupBy("circuit_id").agg(F.sort_array(F.collect_list("milliseconds")).alias("v"))
    values = {r.circuit_id: r.v for r in lap_rows.collect()}
    for r in q.collect():
        v = values[r.circuit_id]
        n = len(v)
        for target, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            lo, hi = np.searchsorted(v, got, "left"), np.searchsorted(v, got, "right")
            assert lo - 0.01 * n <= target * n <= hi + 0.01 * n


def test_top_ten_model_auc(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    scored = ratings.top_ten_finish_model(spark, root)
    truth = processed(spark, root, "results").select(
        "result_id", "race_id", F.coalesce(F.col("position").between(1, 10), F.lit(False)).cast("int").alias("y"))
    pairs = [(r.p_top_ten, r.y) for r in scored.join(truth, ["result_id", "race_id"]).collect()]
    assert all(0.0 <= p <= 1.0 for p, _ in pairs)
    pos = np.array([p for p, y in pairs if y == 1])
    neg = np.array([p for p, y in pairs if y == 0])
    auc = (np.sum(pos[:, None] > neg[None, :]) + 0.5 * np.sum(pos[:, None] == neg[None, :])) / (len(pos) * len(neg))
    assert auc >= 0.70


def test_quarantine_then_load_passing_rows(spark, data_dir):
    root = f"{data_dir}/odd"
    wh = pipeline.new_warehouse(spark, "test-quarantine")
    counts = {(r.dataset, r.rule): r.rows for r in quality.quarantine_and_load(spark, root, wh, "2021-03-21").collect()}
    report = quality.validate_delivery(spark, root, "2021-03-21").groupBy("dataset", "rule").count().collect()
    assert counts == {(r.dataset, r.rule): r["count"] for r in report}
    assert counts.get(("lap_times", "conflicting_key"), 0) > 0
    laps_held = pipeline.stored(spark, wh, "lap_times")
    assert laps_held.groupBy("race_id", "driver_id", "lap").count().filter(F.col("count") > 1).count() == 0


def test_corrected_resend_of_a_failed_delivery_loads(spark, data_dir, tmp_path):
    root, wh = f"{data_dir}/odd", pipeline.new_warehouse(spark, "test-resend")
    dates = [r.file_date for r in pipeline.all_delivery_dates(spark, root).collect()]
    failed = {d for _, d in pipeline.failing_loads(spark, root, dates)}
    done = pipeline.catch_up(spark, root, wh, refresh_marts=False)
    assert failed and sorted(failed | set(done)) == dates and not failed & set(done)
    # A conflict in one dataset keeps no other dataset of its delivery out.
    assert _same(pipeline.stored(spark, wh, "results").drop("ingestion_date"), processed(spark, root, "results").drop("ingestion_date"))

    keys = {"lap_times": ["raceId", "driverId", "lap"], "pit_stops": ["raceId", "driverId", "stop"], "qualifying": ["qualifyId", "raceId"]}
    for name in ("circuits", "races", "constructors", "drivers", "results", *keys):
        raw = spark.read.parquet(f"{root}/raw_{name}.parquet")
        if name in keys:
            raw = raw.dropDuplicates(["file_date", *keys[name]])
        raw.write.parquet(f"{tmp_path}/raw_{name}.parquet")
    assert set(pipeline.catch_up(spark, str(tmp_path), wh, refresh_marts=False)) == failed
    for dataset in ("lap_times", "pit_stops", "qualifying"):
        held, want = pipeline.stored(spark, wh, dataset), processed(spark, str(tmp_path), dataset)
        assert held.count() == want.count(), dataset


def test_queries_over_a_warehouse_read_stored_layers(spark, data_dir):
    from pitlane.plans import analysis, marts
    root = f"{data_dir}/sf0.001"
    wh = pipeline.new_warehouse(spark, "test-stored")
    pipeline.catch_up(spark, root, wh)
    for fn in (analysis.dominant_drivers, analysis.driver_career_summary, marts.driver_standings,
               laps.race_position_changes, analysis.season_points_by_driver):
        from_raw, from_stored = fn(spark, root), fn(spark, wh.root)
        assert _same(from_raw, from_stored), fn.__name__


def test_ingest_batch_stops_at_the_failing_load(spark, data_dir):
    root = f"{data_dir}/odd"
    wh = pipeline.new_warehouse(spark, "test-stop")
    with pytest.raises(pipeline.LoadFailed, match="loading pit_stops failed"):
        pipeline.ingest_batch_into(spark, root, wh, "2021-03-21")
    assert wh.exists("processed", "results") and not wh.exists("processed", "lap_times")


def test_replaying_a_delivery_changes_only_audit_stamps(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    wh = pipeline.new_warehouse(spark, "test-replay")
    dates = pipeline.catch_up(spark, root, wh, refresh_marts=False)
    before = {d: pipeline.stored(spark, wh, d).drop("ingestion_date").collect()
              for d in ("results", "lap_times", "pit_stops", "qualifying")}
    pipeline.load_group(spark, root, wh, [dates[len(dates) // 2]])
    for d, rows in before.items():
        after = pipeline.stored(spark, wh, d).drop("ingestion_date").collect()
        assert sorted(map(tuple, after), key=repr) == sorted(map(tuple, rows), key=repr), d


def test_rebuild_counts_equal_one_pass(spark, data_dir):
    from pitlane.plans import marts
    root = f"{data_dir}/sf0.001"
    counts = {r.table_name: r.rows for r in pipeline.rebuild_from_scratch(spark, root).collect()}
    for dataset in ("circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times", "qualifying"):
        assert counts[dataset] == processed(spark, root, dataset).count(), dataset
    assert counts["race_results"] == marts.race_results(spark, root).count()
    assert counts["driver_standings"] == marts.driver_standings(spark, root).count()
    assert counts["constructor_standings"] == marts.constructor_standings(spark, root).count()
    assert counts["calculated_race_results"] == marts.calculated_results_merge(spark, root).count()


def test_ingest_batch_holds_every_delivery_up_to_it(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    report = {r.dataset: (r.delivery_rows, r.table_rows) for r in pipeline.ingest_batch(spark, root, "2021-03-28").collect()}
    for dataset in ("results", "pit_stops", "lap_times", "qualifying"):
        assert report[dataset][1] == processed(spark, root, dataset, up_to="2021-03-28").count(), dataset
