"""Queries whose intermediate rows once outgrew their input, on rows made up for the tests."""

from collections import defaultdict

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F

from pitlane.operators import graph
from pitlane.operators.changes import latest_per_key
from pitlane.plans import analysis, laps, pipeline, processed, quality, ratings
from pitlane.plans.processed import delivery_rows
from pitlane.session import new_work_dir
from pitlane.sources.schemas import DATASETS
from pitlane.sources.warehouse import Warehouse
from pitlane.streaming import deliveries


def test_progression_writes_out_races_only_where_they_are_ranked(spark, monkeypatch):
    rows = [(2000 + season, 100 * season + race, f"driver {d}", float((d * race) % 7)) for season in (0, 1) for race in range(1, 12) for d in range(9) if (d + race) % 3]
    results = spark.createDataFrame(rows, "race_year int, race_id long, driver_name string, points float").selectExpr("*", "timestamp_seconds(race_id) as race_date")
    monkeypatch.setattr(analysis, "race_results", lambda *_: results)
    got = analysis.championship_progression(spark, "", block=4)
    found = {(r.race_year, r.race_id, r.driver_name): (r.cumulative_points, r.cumulative_rank) for r in got.collect()}

    want, total = {}, defaultdict(dict)
    for year, race in sorted({r[:2] for r in rows}):
        for _, _, driver, points in (r for r in rows if r[:2] == (year, race)):
            total[year][driver] = total[year].get(driver, 0.0) + points
        want |= {(year, race, d): (p, 1 + sum(q > p for q in total[year].values())) for d, p in total[year].items()}
    assert found == want
    # The rows per driver and race come after the last shuffle.
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.find("Generate explode(slice(") < plan.find("Exchange")


def test_streamed_laps_and_stops_keep_the_newest_delivery(spark):
    folder = new_work_dir(spark, "streamed-laps")
    lap_schema = "raceId long, driverId long, lap int, position int, time string, milliseconds int, file_date string"
    stops = "raceId long, driverId long, stop string, lap int, time string, duration string, milliseconds int, file_date string"
    arrivals = [  # the second delivery is older than the first, the third resends a lap without a time
        ([(1, 7, 1, 3, "", 100, "2021-02-02"), (1, 7, 2, 2, "", 90, "2021-02-02"), (1, 8, 1, 1, "", None, "2021-02-02")], [(1, 7, "1", 5, "", "", 20, "2021-02-02")]),
        ([(1, 7, 2, 9, "", 999, "2021-01-01"), (1, 7, 3, 4, "", 80, "2021-01-01")], [(1, 7, "1", 5, "", "", 70, "2021-01-01"), (1, 7, "2", 9, "", "", 30, "2021-01-01")]),
        ([(1, 7, 1, None, "", None, "2021-03-03")], [(1, 8, "1", 5, "", "", None, "2021-03-03")]),
    ]
    wh = Warehouse(spark, new_work_dir(spark, "streamed-order"))
    for arrived in arrivals:
        for rows, schema, dataset, updates in zip(arrived, (lap_schema, stops), ("lap_times", "pit_stops"), (deliveries.race_order_updates, deliveries.pit_activity_updates)):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{dataset}")
            changed = updates(deliveries.raw_stream(spark, f"{folder}/{dataset}", dataset))
            assert "Python" not in changed._jdf.queryExecution().analyzed().toString() and "InPandas" not in changed._jdf.queryExecution().analyzed().toString()
            deliveries.keep_latest_into(changed, wh, dataset, ["race_id", "driver_id"], f"{folder}/{dataset}-state").awaitTermination()
    order = wh.read("presentation", "lap_times").select("race_id", "driver_id", "laps", "latest_lap", "position", "elapsed_ms").collect()
    assert sorted(map(tuple, order)) == [(1, 7, 3, 3, 4, 170), (1, 8, 1, 1, 1, 0)]
    held = wh.read("presentation", "pit_stops").select("race_id", "driver_id", "stops", "timed_stops", "total_ms").collect()
    assert sorted(map(tuple, held)) == [(1, 7, 2, 2, 50), (1, 8, 1, 0, 0)]


def lap_rows(spark, rows):
    return spark.createDataFrame(rows, "raceId long, driverId long, lap int, position int, time string, milliseconds int, file_date string")


def shuffles(frame):
    return frame._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_laps_are_shuffled_once_for_loading_and_for_steps_per_driver(spark, monkeypatch):
    raw = lap_rows(spark, [(1, d, lap, d, "", 100 * d, "2021-01-01") for d in (1, 2) for lap in (1, 2, 3)])
    held = latest_per_key(delivery_rows(DATASETS["lap_times"], raw), DATASETS["lap_times"].keys, ["file_date"])
    assert shuffles(held.withColumn("n", F.count("lap").over(Window.partitionBy("race_id", "driver_id")))) == 1
    monkeypatch.setattr(laps, "_laps", lambda *_: held)
    gaps = laps.gap_to_leader(spark, "", chunk_laps=2)
    # Once for the laps, once for the totals behind them (the same shuffle, used again) and once to find the leader.
    assert shuffles(gaps) == 3
    assert sorted((r.driver_id, r.lap, r.elapsed_ms, r.gap_ms) for r in gaps.collect()) == [(d, lap, 100 * d * lap, 100 * (d - 1) * lap) for d in (1, 2) for lap in (1, 2, 3)]


def test_only_runs_with_a_repeated_lap_are_searched_for_conflicts(spark):
    rows = [(1, 1, lap, 1, "", 100, date) for lap in (-3, 1, 63, 64, 65, 130) for date in ("2021-01-01", "2021-02-02", "2021-03-03")]
    # Made up for the test: one delivery repeats a lap, another holds it with another time.
    raw = lap_rows(spark, [*rows, (1, 1, 64, 1, "", 100, "2021-02-02"), (1, 1, 130, 1, "", 999, "2021-03-03")])
    assert pipeline.conflicting_deliveries("lap_times", raw) == {"2021-03-03"}
    searched = pipeline._with_repeated_laps(processed.shape(DATASETS["lap_times"], raw))
    assert sorted((r.file_date, r.lap) for r in searched.collect()) == [("2021-02-02", 64), ("2021-02-02", 64), ("2021-03-03", 130), ("2021-03-03", 130)]


def test_only_rows_that_another_may_replace_are_shuffled_for_a_load(spark):
    # Made up for the test: lap 2 is resent, lap 3 comes three times, so that its whole run counts as repeated.
    rows = [(1, 1, 1, 1, "", 100, "a"), (1, 1, 2, 1, "", 100, "a"), (1, 1, 2, 1, "", 90, "b"), (2, 1, 3, 1, "", 1, "a"), (2, 1, 3, 1, "", 2, "b"), (2, 1, 3, 1, "", 3, "c"), (2, 1, 4, 1, "", 4, "a"), (2, 1, 70, 1, "", 5, "a")]
    once, again = processed.split_repeated(DATASETS["lap_times"], lap_rows(spark, rows))
    assert sorted((r.raceId, r.lap) for r in once.collect()) == [(1, 1), (2, 70)]
    assert sorted((r.raceId, r.lap) for r in again.collect()) == [(1, 2), (1, 2), (2, 3), (2, 3), (2, 3), (2, 4)]
    assert shuffles(once) == 0
    wh = Warehouse(spark, new_work_dir(spark, "merged-laps"))
    for date in ("b", "c", "a"):  # the oldest delivery comes last and replaces nothing
        pipeline.merge_raw(spark, wh, "lap_times", lap_rows(spark, [r for r in rows if r[-1] == date]))
    held = pipeline.stored(spark, wh, "lap_times").select("race_id", "lap", "milliseconds", "file_date").collect()
    assert sorted(map(tuple, held)) == [(1, 1, 100, "a"), (1, 2, 90, "b"), (2, 3, 3, "c"), (2, 4, 4, "a"), (2, 70, 5, "a")]


def test_replaced_races_share_folders_and_leave_other_races_alone(spark):
    wh = Warehouse(spark, new_work_dir(spark, "replaced-races"))
    pipeline.replace_races(wh, "by_race", spark.createDataFrame([(race, 1) for race in range(40)], "race_id long, result_id long"))
    pipeline.replace_races(wh, "by_race", spark.createDataFrame([(3, 2), (3, 2)], "race_id long, result_id long"))
    table = wh.read("processed", "by_race")
    assert sorted((r.race_id, r.result_id) for r in table.collect()) == sorted([(race, 1) for race in range(40) if race != 3] + [(3, 2)] * 2)
    assert len({name.rsplit("/", 2)[1] for name in table.inputFiles()}) == 1


def test_sums_of_the_finish_model_are_added_up_on_the_executors(spark, data_dir, monkeypatch):
    depths, fit = [], LogisticRegression._fit
    monkeypatch.setattr(LogisticRegression, "_fit", lambda self, rows: depths.append(self.getAggregationDepth()) or fit(self, rows))
    ratings.top_ten_finish_model(spark, f"{data_dir}/sf0.001")
    assert depths and depths[0] > 2


def test_only_rows_that_share_a_key_are_grouped_for_validation(spark):
    root = new_work_dir(spark, "checked-laps")
    rows = [(1, 7, lap, 1, "", 90, "2021-01-01") for lap in range(1, 200)] + [(1, 7, 5, 1, "", 90, "2021-01-01"), (1, 7, 6, 2, "", 91, "2021-01-01"), (9, 7, 1, 1, "", 90, "2021-01-01")]
    lap_rows(spark, rows).write.parquet(f"{root}/raw_lap_times.parquet")
    spark.createDataFrame([(1,)], "raceId long").write.parquet(f"{root}/raw_races.parquet")
    spark.createDataFrame([(7,)], "driverId long").write.parquet(f"{root}/raw_drivers.parquet")
    once, again = quality.checked_rows(spark, root, "2021-01-01", "lap_times")
    assert (once.count(), again.count()) == (198, 4)
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "SortMergeJoin" not in plan
    found = sorted((r.raceId, r.lap, r.rule) for r in quality.failures((once, again)).collect())
    assert found == [(1, 5, "repeated_row"), (1, 6, "conflicting_key"), (1, 6, "conflicting_key"), (9, 1, "unknown_race")]
    assert quality.passing(once).count() == 197 and [r.lap for r in quality.passing(again).collect()] == [5]


def test_races_stay_in_place_while_drivers_are_ranked(spark, monkeypatch):
    races = {race: [(race * step) % 11 for step in range(1, 8)] for race in range(1, 9)}
    rows = spark.createDataFrame([(race, driver, at) for race, order in races.items() for at, driver in enumerate(order)], "race long, driver long, position int")
    placed, keep = [], graph._checkpoint_in_place
    monkeypatch.setattr(graph, "_checkpoint_in_place", lambda df: placed.append(keep(df)) or placed[-1])
    scores = {r.driver: r.score for r in graph.finishing_order_rank(rows, "race", "driver", "position").collect()}
    ranked = placed[0].withColumn("total", F.sum("pos").over(Window.partitionBy("race").orderBy("pos")))
    assert "Exchange" not in ranked._jdf.queryExecution().executedPlan().toString()

    ahead = defaultdict(lambda: defaultdict(int))
    for order in races.values():
        for at, driver in enumerate(order):
            for better in order[:at]:
                ahead[driver][better] += 1
    want = dict.fromkeys(scores, 1 / len(scores))
    for _ in range(300):
        free = sum(want[d] for d in want if not ahead[d])
        new = dict.fromkeys(want, 0.15 / len(want) + 0.85 * free / len(want))
        for driver, betters in ahead.items():
            for better, times in betters.items():
                new[better] += 0.85 * want[driver] * times / sum(betters.values())
        want = new
    assert all(abs(scores[d] - want[d]) < 1e-9 for d in want) and len(scores) == 10


def test_folders_of_a_stored_table_are_listed_once_to_find_it(spark, monkeypatch):
    wh = Warehouse(spark, new_work_dir(spark, "found-once"))
    assert not wh.exists("processed", "laps")
    wh.overwrite(spark.range(3), "processed", "laps")
    assert wh.exists("processed", "laps")
    monkeypatch.setattr(wh, "spark", None)
    assert wh.exists("processed", "laps")


def test_stored_partitions_are_written_without_sorting_their_rows(spark, monkeypatch):
    folder, rows = new_work_dir(spark, "unsorted"), spark.range(200).selectExpr("id", "id % 7 as part")
    spark.sql(f"CREATE TABLE unsorted_parts (id long, part long) USING parquet PARTITIONED BY (part) LOCATION '{folder}/plan'")
    plans, write = [], DataFrameWriter.parquet

    def planned(writer, path):
        plans.append(spark.sql("EXPLAIN INSERT INTO unsorted_parts SELECT id, id % 7 FROM range(200)").first()[0])
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", planned)
    wh = Warehouse(spark, folder)
    wh.overwrite(rows, "processed", "numbers", "part")
    wh.overwrite_partitions(rows.filter("part = 3").withColumn("id", -F.col("id")), "processed", "numbers", "part", staged=False)
    assert len(plans) == 2 and not any("Sort [" in plan for plan in plans)
    # Other writes of the session are planned as before.
    assert "Sort [" in spark.sql("EXPLAIN INSERT INTO unsorted_parts SELECT id, id % 7 FROM range(200)").first()[0]
    assert sorted(r.id for r in wh.read("processed", "numbers").collect()) == sorted(-i if i % 7 == 3 else i for i in range(200))
    spark.sql("DROP TABLE unsorted_parts")
