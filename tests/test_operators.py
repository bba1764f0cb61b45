"""Small hand-built cases for the operators: ties, NULLs, half points, merges and history."""

import random
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pitlane.operators import changes, history
from pitlane.operators.ranking import dominance, rank_within, standings, top_k_with_ties


def test_standings_small_case(spark):
    rows = [(1, 2020, "A", "X", 1, 25.0), (1, 2020, "B", "X", 2, 18.0), (1, 2020, "C", "Y", 3, 15.0),
            (2, 2020, "A", "X", 2, 18.0), (2, 2020, "B", "X", 1, 25.0), (2, 2020, "C", "Y", None, 0.0),
            (3, 2021, "A", "Y", 1, 12.5), (3, 2021, "B", "X", 11, 0.0), (3, 2021, "C", "Y", 3, 7.5)]
    df = spark.createDataFrame(rows, "race int, race_year int, driver string, team string, position int, points float")
    drivers = {(r.race_year, r.driver): (r.total_points, r.wins, r["rank"]) for r in standings(df, ["driver"]).collect()}
    assert drivers == {(2020, "A"): (43.0, 1, 1), (2020, "B"): (43.0, 1, 1), (2020, "C"): (15.0, 0, 3),
                       (2021, "A"): (12.5, 1, 1), (2021, "C"): (7.5, 0, 2), (2021, "B"): (0.0, 0, 3)}
    teams = {(r.race_year, r.team): (r.total_points, r.wins, r["rank"]) for r in standings(df, ["team"]).collect()}
    assert teams == {(2020, "X"): (86.0, 2, 1), (2020, "Y"): (15.0, 0, 2), (2021, "Y"): (20.0, 1, 1),
                     (2021, "X"): (0.0, 0, 2)}
    scored = df.filter(F.col("position") <= 10).withColumn("calculated_points", (11 - F.col("position")).cast("int"))
    dom = {r.driver: (r.total_races, r.total_points) for r in dominance(scored, ["driver"], 2).collect()}
    assert dom == {"A": (3, 29), "B": (2, 19), "C": (2, 16)}


def test_rank_within_matches_window_rank(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice([None, 1, 2, 3]), rnd.choice([None, 1.0, 2.0, 2.0, 3.5]), rnd.randint(0, 3)) for _ in range(400)]
    rows += [(1, 2.0, 1)] * 150  # a hot group with many equal keys
    df = spark.createDataFrame(rows, "g int, x double, y int").withColumn("id", F.monotonically_increasing_id())
    order = [F.col("x").desc_nulls_last(), F.col("y").asc()]
    got = {r.id: r.r for r in rank_within(df, ["g"], order, "r", num_partitions=7).collect()}
    want = {r.id: r.r for r in df.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy(*order))).collect()}
    assert got == want
    got_all = {r.id: r.r for r in rank_within(df, [], order, "r", num_partitions=5).collect()}
    want_all = {r.id: r.r for r in df.withColumn("r", F.rank().over(Window.orderBy(*order))).collect()}
    assert got_all == want_all


def test_top_k_with_ties_keeps_all_tied(spark):
    df = spark.createDataFrame([(n, v) for n, v in zip("abcdef", [5.0, 4.0, 4.0, 4.0, 1.0, None])], "n string, v double")
    assert sorted(r.n for r in top_k_with_ties(df, "v", 2).collect()) == ["a", "b", "c", "d"]
    assert sorted(r.n for r in top_k_with_ties(df, "v", 1).collect()) == ["a"]


SCHEMA = "id int, v string"


def test_upsert_rows_null_key_and_duplicates(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], SCHEMA)
    source = spark.createDataFrame([(2, None), (3, "c"), (None, "m")], SCHEMA)
    out = sorted(changes.upsert_rows(target, source, ["id"]).collect(), key=lambda r: (r.id is None, r.id or 0, r.v or ""))
    assert [(r.id, r.v) for r in out] == [(1, "a"), (2, None), (3, "c"), (None, "m"), (None, "n")]
    with pytest.raises(changes.DuplicateKeyError):
        changes.upsert_rows(target, spark.createDataFrame([(5, "x"), (5, "y")], SCHEMA), ["id"])


def test_upsert_columns_stamps(spark):
    schema = "id int, v string, keep string, created_date date, updated_date date"
    target = spark.createDataFrame([(1, "a", "k1", datetime(2021, 1, 1).date(), None)], schema)
    source = spark.createDataFrame([(1, None, "zz"), (2, "b", "k2")], "id int, v string, keep string")
    out = {r.id: r for r in changes.upsert_columns(target, source, ["id"], ["v"], clock=datetime(2021, 2, 2)).collect()}
    assert out[1].v is None and out[1].keep == "k1" and str(out[1].updated_date) == "2021-02-02"
    assert str(out[2].created_date) == "2021-02-02" and out[2].updated_date is None


def test_insert_missing_update_delete(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA)
    source = spark.createDataFrame([(2, "B"), (3, "c"), (None, "n")], SCHEMA)
    got = sorted((r.id or 0, r.v) for r in changes.insert_missing(target, source, ["id"]).collect())
    assert got == [(0, "n"), (1, "a"), (2, "b"), (3, "c")]
    pos = spark.createDataFrame([(1, 3), (2, 12), (3, None)], "id int, position int")
    upd = {r.id: r.position for r in changes.update_where(pos, F.col("position") <= 10,
                                                          {"position": F.lit(21) - F.col("position")}).collect()}
    assert upd == {1: 18, 2: 12, 3: None}
    kept = sorted(r.id for r in changes.delete_where(pos, F.col("position") > 10).collect())
    assert kept == [1, 3]


def test_history_versions(spark, tmp_path):
    s = "k int, v string"
    v1 = spark.createDataFrame([(1, "a"), (2, "b")], s)
    v2 = spark.createDataFrame([(1, "a"), (2, "B"), (3, "c")], s)
    v3 = spark.createDataFrame([(2, "B"), (3, None)], s)
    h = history.empty_history(v1.schema, spark)
    times = [datetime(2021, 1, d) for d in (1, 2, 3)]
    for version, (state, ts) in enumerate(zip([v1, v2, v3], times), start=1):
        h = history.history_record(h, state, ["k"], version, ts)
    assert h.count() == 5
    for version, state in ((1, v1), (2, v2), (3, v3)):
        assert history.as_of_version(h, version).exceptAll(state).count() == 0
        assert state.exceptAll(history.as_of_version(h, version)).count() == 0
    assert history.as_of_time(h, datetime(2020, 12, 31)).count() == 0
    assert sorted(r.k for r in history.as_of_time(h, datetime(2021, 1, 2, 12)).collect()) == [1, 2, 3]
    versions = spark.createDataFrame([(v, t) for v, t in zip([1, 2, 3], times)], "version int, committed_at timestamp")
    summary = [(r.version, r.inserted, r.updated, r.deleted) for r in history.history_summary(h, ["k"], versions).collect()]
    assert summary == [(1, 2, 0, 0), (2, 1, 1, 0), (3, 0, 1, 1)]
    restored = history.restore_rows(h, 3, 2, ["k"])
    assert sorted((r.k, r.v) for r in restored.collect()) == [(1, "a"), (2, "B"), (3, None)]
    pruned = history.prune(h, datetime(2021, 1, 2))
    assert pruned.filter(F.col("valid_to").isNull()).drop(*history.HISTORY_COLUMNS).exceptAll(v3).count() == 0
    # Stored, read back and recorded on, a pruned history still knows where it begins.
    pruned.write.parquet(str(tmp_path / "history"))
    later = history.history_record(spark.read.parquet(str(tmp_path / "history")), v1, ["k"], 4, datetime(2021, 1, 4))
    for left in (pruned, later):
        assert history.as_of_version(left, 2).exceptAll(v2).count() == 0 and history.as_of_version(left, 2).count() == 3
        assert history.as_of_time(left, datetime(2021, 1, 2)).count() == 3
        with pytest.raises(history.HistoryRangeError):
            history.as_of_version(left, 1)
        with pytest.raises(history.HistoryRangeError):
            history.as_of_time(left, datetime(2021, 1, 1, 23))
    with pytest.raises(changes.DuplicateKeyError):
        history.history_seed(spark.createDataFrame([(1, "a"), (1, "b")], s), ["k"], times[0])
    assert history.history_seed(spark.createDataFrame([(1, "a"), (1, "a")], s), ["k"], times[0]).count() == 1


def test_rank_within_after_a_shuffle(spark):
    # Rows arriving from a shuffle come in no fixed order, so range bounds drawn from a sample can
    # differ between executions; the ranks must still match the window rank every time.
    rnd = random.Random(3)
    rows = [(rnd.choice([1970, 1971, None]), rnd.choice([None, 1, 2, 3, 4]), i) for i in range(300)]
    base = spark.createDataFrame(rows, "g int, d int, id int").repartition(5).distinct()
    order = [F.col("d").asc_nulls_last(), F.col("id").asc()]
    want = {r.id: r.r for r in base.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy(*order))).collect()}
    for _ in range(3):
        ranked = rank_within(base, ["g"], order, "r", num_partitions=6)
        assert {r.id: r.r for r in ranked.collect()} == want
