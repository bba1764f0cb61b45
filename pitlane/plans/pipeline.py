"""Operational jobs: load deliveries into stored tables, keep the marts current, catch up after a
stop and rebuild everything.

A load takes a *group* of one or more consecutive deliveries. Within a group, each delivery is
cleaned on its own and the newest delivery wins per key, exactly as if the deliveries were merged
one after another; only the partitions the group touches are rewritten. Completed deliveries are
recorded in a ledger table, so a restarted catch-up resumes with the first incomplete delivery,
and replaying a delivery rewrites the same rows (only audit stamps change).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlane.functions.columns import DEFAULT_DATA_SOURCE, add_lineage, clock_literal
from pitlane.operators.changes import align_to, in_partitions, latest_per_key, partition_values, split_by_keys
from pitlane.operators.ranking import standings
from pitlane.plans.marts import (CALCULATED_COLUMNS, RACE_RESULTS_COLUMNS, calculated_batches,
                                 race_results_batches)
from pitlane.plans.processed import delivery_rows, delivery_writes, lineage_last, processed_dimension, processed_schema, shape, split_repeated, split_repeated_laps
from pitlane.session import new_work_dir, run_clock
from pitlane.sources.archive import read_raw
from pitlane.sources.schemas import DATASETS, FACTS, LOAD_ORDER
from pitlane.sources.warehouse import Warehouse, together

LEDGER = "_ledger"
LOADS = "loaded_datasets"
LOAD_RECORD = "dataset string, file_date string"
LOAD_COUNTS = "load_counts"


class LoadFailed(RuntimeError):
    """A load in a delivery's fixed sequence failed; earlier loads stay, later ones did not run."""


def new_warehouse(spark: SparkSession, label: str = "warehouse") -> Warehouse:
    return Warehouse(spark, new_work_dir(spark, label))


# ---------------------------------------------------------------- processed layer


def load_dimension(spark: SparkSession, root: str, wh: Warehouse, dataset: str, file_date: str,
                   data_source: str = DEFAULT_DATA_SOURCE, clock: datetime | None = None) -> None:
    """Replace a dimension table with the delivery's snapshot."""
    spec = DATASETS[dataset]
    df = processed_dimension(spark, root, dataset, file_date, data_source, clock)
    wh.overwrite(df, "processed", dataset, spec.partition)


# Facts are stored in partitions of consecutive race ids: one folder per race would mean a few
# kilobytes per file however large the archive grows, since rows per race do not grow with it.
# Because rows per race stay roughly constant, the range width alone sets the partition size; it
# is a session setting so a deployment can choose it to give partitions of about 1 GB.
RACE_RANGE_CONF = "pitlane.storage.raceRange"
DEFAULT_RACE_RANGE = 100
STORAGE_PARTITION = "race_range"


def race_range_width(spark: SparkSession) -> int:
    return int(spark.conf.get(RACE_RANGE_CONF, str(DEFAULT_RACE_RANGE)))


def with_race_range(df: DataFrame) -> DataFrame:
    width = race_range_width(df.sparkSession)
    return df.withColumn(STORAGE_PARTITION, (F.floor(F.col("race_id") / width) * width).cast("long"))


def _stored_schema(spark: SparkSession, dataset: str) -> T.StructType:
    return T.StructType(processed_schema(spark, dataset).fields + [T.StructField(STORAGE_PARTITION, T.LongType())])


def merge_fact_batch(spark: SparkSession, wh: Warehouse, dataset: str, batch: DataFrame, by_arrival: bool = False,
                     single: DataFrame | None = None) -> None:
    """Merge cleaned, lineage-stamped delivery rows into a stored fact table.

    The first load creates the table. Later loads read only the race ranges the batch touches, keep the newest delivery's row per key, and
    overwrite those partitions only. A delivery loaded again replaces its own rows, and one that
    arrives late never undoes a newer one, unless deliveries apply ``by_arrival``. ``single`` are further rows of the same
    deliveries, read from files, whose keys occur only once in all of them: they are stored without a shuffle.
    """
    spec = DATASETS[dataset]
    columns = processed_schema(spark, dataset).fieldNames()
    batch = batch.select(*columns)
    if not wh.exists("processed", dataset):
        rows = together(with_race_range(latest_per_key(batch, spec.keys, ["file_date"])), STORAGE_PARTITION)
        if single is not None:
            single = with_race_range(single.select(*columns))
            rows = together(single, STORAGE_PARTITION, source=single).unionByName(rows)
        wh.overwrite(rows, "processed", dataset, STORAGE_PARTITION, as_they_lie=True)
        return
    target = wh.read("processed", dataset, _stored_schema(spark, dataset))
    batch = wh.stage(with_race_range(batch if single is None else batch.unionByName(single.select(*columns))), f"{dataset}-batch")
    old = in_partitions(target, STORAGE_PARTITION, partition_values(batch, STORAGE_PARTITION))
    # Most stored laps keep their place: only those that share a key with the batch are merged with it. The other tables
    # are small, and finding such rows would take longer than merging them all.
    kept, met = split_by_keys(old, batch, spec.keys) if dataset == "lap_times" else (old.limit(0), old)
    order = ["__src", "file_date"] if by_arrival else ["file_date", "__src"]
    merged = latest_per_key(met.withColumn("__src", F.lit(0)).unionByName(batch.withColumn("__src", F.lit(1))), spec.keys, order).drop("__src")
    wh.overwrite_partitions(kept.unionByName(merged), "processed", dataset, STORAGE_PARTITION)


def fact_batch(spark: SparkSession, root: str, dataset: str, file_dates: list[str],
               data_source: str = DEFAULT_DATA_SOURCE, clock: datetime | None = None) -> DataFrame:
    """Cleaned rows of the given deliveries with lineage stamps."""
    return lineage_last(add_lineage(delivery_writes(spark, root, dataset, file_dates=file_dates), data_source, None, clock))


def merge_raw(spark: SparkSession, wh: Warehouse, dataset: str, raw: DataFrame, data_source: str = DEFAULT_DATA_SOURCE, clock: datetime | None = None) -> None:
    """Clean raw rows of one or more deliveries and merge them into a stored fact table; only rows that another one may replace are shuffled."""
    spec = DATASETS[dataset]
    once, again = split_repeated(spec, raw)
    cleaned, single = [lineage_last(add_lineage(rows, data_source, None, clock)) for rows in (delivery_rows(spec, again), shape(spec, once))]
    merge_fact_batch(spark, wh, dataset, cleaned, single=single)


def load_group(spark: SparkSession, root: str, wh: Warehouse, file_dates: list[str],
               data_source: str = DEFAULT_DATA_SOURCE, clock: datetime | None = None,
               datasets=LOAD_ORDER) -> None:
    """Load a group of consecutive deliveries into the processed layer, datasets in fixed order."""
    file_dates = sorted(file_dates)
    clock = clock or run_clock()
    for dataset in datasets:
        if DATASETS[dataset].fact:
            merge_raw(spark, wh, dataset, read_raw(spark, root, dataset, file_dates=file_dates), data_source, clock)
        else:
            load_dimension(spark, root, wh, dataset, file_dates[-1], data_source, clock)


def stored_with_range(spark: SparkSession, wh: Warehouse, dataset: str) -> DataFrame:
    """A stored fact table with its storage partition column."""
    return wh.read("processed", dataset, _stored_schema(spark, dataset))


def stored(spark: SparkSession, wh: Warehouse, dataset: str) -> DataFrame:
    """A stored processed table with its declared columns (the storage partition column dropped)."""
    schema = processed_schema(spark, dataset)
    if DATASETS[dataset].fact:
        return wh.read("processed", dataset, _stored_schema(spark, dataset)).select(*schema.fieldNames())
    return wh.read("processed", dataset, schema)


def _delivery_counts(spark: SparkSession, root: str, file_date: str) -> dict[str, int]:
    counts = {}
    for dataset in LOAD_ORDER:
        if DATASETS[dataset].fact:
            counts[dataset] = read_raw(spark, root, dataset, file_date=file_date).count()
        else:
            counts[dataset] = read_raw(spark, root, dataset).count()
    return counts


def ingest_batch_into(spark: SparkSession, root: str, wh: Warehouse, file_date: str,
                      data_source: str = DEFAULT_DATA_SOURCE, clock: datetime | None = None) -> DataFrame:
    """Load all eight datasets of one delivery in order; report rows read and rows held."""
    delivered = _delivery_counts(spark, root, file_date)
    rows = []
    for dataset in LOAD_ORDER:
        if DATASETS[dataset].fact and delivered[dataset] == 0 and wh.exists("processed", dataset):
            pass  # a delivery without rows leaves the table unchanged
        else:
            try:
                load_group(spark, root, wh, [file_date], data_source, clock, datasets=(dataset,))
            except Exception as err:
                done = ", ".join(f"{d}: {n} read, {h} held" for d, n, h in rows)
                raise LoadFailed(f"delivery {file_date}: loading {dataset} failed after [{done}]") from err
        held = stored(spark, wh, dataset).count() if wh.exists("processed", dataset) else 0
        rows.append((dataset, delivered[dataset], held))
    return spark.createDataFrame(rows, "dataset string, delivery_rows bigint, table_rows bigint")


def ingest_batch(spark: SparkSession, root: str, file_date: str = "2021-03-28",
                 data_source: str = DEFAULT_DATA_SOURCE) -> DataFrame:
    """Load delivery ``file_date`` on top of tables that already hold every earlier delivery.

    A dataset that an earlier delivery holds conflicting rows for lacks that delivery in the
    starting tables, as a catch-up would have left it out.
    """
    wh = new_warehouse(spark, "ingest-batch")
    earlier = [r.file_date for r in all_delivery_dates(spark, root).filter(F.col("file_date") < file_date).collect()]
    clock = run_clock()
    _load_sound(spark, root, wh, earlier, failing_loads(spark, root, earlier), data_source, clock)
    return ingest_batch_into(spark, root, wh, file_date, data_source, clock)


# ---------------------------------------------------------------- catch-up and ledger


def all_delivery_dates(spark: SparkSession, root: str) -> DataFrame:
    frames = [read_raw(spark, root, d).select("file_date") for d in FACTS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct().orderBy("file_date")


def completed_deliveries(spark: SparkSession, wh: Warehouse) -> DataFrame:
    schema = T.StructType([T.StructField("file_date", T.StringType()), T.StructField("completed_at", T.TimestampType())])
    if not wh.exists("processed", LEDGER):
        return spark.createDataFrame([], schema)
    return wh.read("processed", LEDGER, schema)


def _with_repeated_laps(laps: DataFrame) -> DataFrame:
    """All rows of the laps that a delivery holds more than once for a driver in a race."""
    return split_repeated_laps(laps, ("file_date",))[1]


def conflicting_deliveries(dataset: str, raw: DataFrame) -> set[str]:
    """Dates of the deliveries that hold differing rows for one merge key, which makes their load fail."""
    if dataset not in ("pit_stops", "lap_times", "qualifying"):
        return set()
    spec = DATASETS[dataset]
    shaped = shape(spec, raw)
    if dataset == "lap_times":
        shaped = _with_repeated_laps(shaped)
    else:
        by = ["file_date", *spec.keys]
        shaped = split_by_keys(shaped, shaped.groupBy(*by).agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1"), by)[1]
    rest = F.struct(*[c for c in shaped.columns if c not in ("file_date", *spec.keys)])
    bad = shaped.groupBy("file_date", *spec.keys).agg(F.min(rest).alias("lo"), F.max(rest).alias("hi")).filter(~F.col("lo").eqNullSafe(F.col("hi")))
    return {r.file_date for r in bad.select("file_date").distinct().collect()}


def failing_loads(spark: SparkSession, root: str, file_dates: list[str], datasets=LOAD_ORDER) -> set[tuple[str, str]]:
    """(dataset, delivery date) of the loads that would fail."""
    return {(dataset, d) for dataset in datasets if DATASETS[dataset].fact and file_dates
            for d in conflicting_deliveries(dataset, read_raw(spark, root, dataset, file_dates=file_dates))}


def recorded_loads(spark: SparkSession, wh: Warehouse) -> set[tuple[str, str]]:
    """(dataset, delivery date) of the loads that ``wh`` has seen; a refresh of the marts counts as one."""
    schema = spark.createDataFrame([], LOAD_RECORD).schema
    return {tuple(r) for r in wh.read("processed", LOADS, schema).collect()} if wh.exists("processed", LOADS) else set()


def _load_sound(spark: SparkSession, root: str, wh: Warehouse, file_dates: list[str], failing: set[tuple[str, str]],
                data_source: str, clock: datetime, datasets=LOAD_ORDER) -> None:
    """Load the deliveries, leaving out only the datasets of a delivery whose own load would fail.

    Each load is recorded, so that a delivery tried again loads just the datasets it still lacks.
    """
    loaded = recorded_loads(spark, wh)
    for dataset in datasets:
        sound = [d for d in file_dates if (dataset, d) not in failing | loaded]
        if sound:
            load_group(spark, root, wh, sound, data_source, clock, datasets=(dataset,))
            wh.append(spark.createDataFrame([(dataset, d) for d in sound], LOAD_RECORD), "processed", LOADS)
        elif not wh.exists("processed", dataset):
            wh.overwrite(spark.createDataFrame([], _stored_schema(spark, dataset)), "processed", dataset)


def catch_up(spark: SparkSession, root: str, wh: Warehouse, group_size: int | None = None, refresh_marts: bool = True,
             data_source: str = DEFAULT_DATA_SOURCE, datasets=LOAD_ORDER, up_to: str | None = None) -> list[str]:
    """Load every delivery (up to ``up_to``) not yet in the ledger, oldest first, ``group_size`` deliveries per commit.

    A dataset whose load would fail (differing rows for one key in the delivery) is left out while
    the delivery's other datasets load; the delivery stays out of the ledger, so the next call tries it
    again and picks up a corrected resend. Only ``datasets`` are checked and loaded. Returns the
    delivery dates completed by this call.
    """
    done = completed_deliveries(spark, wh)
    pending = [r.file_date for r in all_delivery_dates(spark, root).join(done, "file_date", "left_anti")
               .orderBy("file_date").collect() if up_to is None or r.file_date <= up_to]
    failing = failing_loads(spark, root, pending, datasets)
    incomplete = {d for _, d in failing}
    size = group_size or max(1, len(pending))
    loaded = []
    for i in range(0, len(pending), size):
        group = pending[i:i + size]
        clock = run_clock()
        _load_sound(spark, root, wh, group, failing, data_source, clock, datasets)
        if refresh_marts:
            # A delivery tried again for another dataset must not put its old results over newer ones.
            refreshed = recorded_loads(spark, wh)
            if new := [d for d in group if ("marts", d) not in refreshed]:
                refresh_marts_for(spark, root, wh, new, clock)
                wh.append(spark.createDataFrame([("marts", d) for d in new], LOAD_RECORD), "processed", LOADS)
        complete = [d for d in group if d not in incomplete]
        if complete:
            ledger = spark.createDataFrame([(d, clock) for d in complete], "file_date string, completed_at timestamp")
            wh.append(ledger, "processed", LEDGER)
        loaded += complete
    return loaded


def catch_up_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Catch up a fresh warehouse on every delivery; per delivery date, the raw rows it carried."""
    wh = new_warehouse(spark, "catch-up")
    catch_up(spark, root, wh, refresh_marts=False)
    names = {"results": "results_rows", "lap_times": "lap_rows", "pit_stops": "pit_stop_rows",
             "qualifying": "qualifying_rows"}
    out = all_delivery_dates(spark, root)
    for dataset, col in names.items():
        counts = read_raw(spark, root, dataset).groupBy("file_date").agg(F.count(F.lit(1)).alias(col))
        out = out.join(counts, "file_date", "left")
    return out.select("file_date", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in names.values()])


# ---------------------------------------------------------------- presentation layer


def refresh_marts_for(spark: SparkSession, root: str, wh: Warehouse, file_dates: list[str],
                      clock: datetime | None = None) -> None:
    """Merge the deliveries' results into race_results, recompute the touched seasons' standings,
    and merge their top-ten finishes into the dominance table."""
    clock = clock or run_clock()
    spec = DATASETS["results"]
    once, again = split_repeated(spec, read_raw(spark, root, "results", file_dates=file_dates), ("file_date",))
    written = wh.stage(shape(spec, once).unionByName(delivery_rows(spec, again)), "results-written")
    batch = wh.stage(race_results_batches(spark, root, clock=clock, rows=written), "mart-batch")
    merge_race_results(spark, wh, batch)
    refresh_standings(spark, wh, batch)
    merge_calculated(spark, wh, wh.stage(calculated_batches(spark, root, rows=written), "dominance-batch"), clock)


def merge_race_results(spark: SparkSession, wh: Warehouse, batch: DataFrame) -> None:
    """Upsert mart rows on (driver_name, race_id) within the touched seasons."""
    from pitlane.plans.marts import merge_by_latest_batch

    batch, keys = batch.select(*RACE_RESULTS_COLUMNS), ["driver_name", "race_id"]
    if not wh.exists("presentation", "race_results"):
        once, again = split_by_keys(batch, batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1"), keys)
        rows = together(once, "race_year", source=batch).unionByName(together(merge_by_latest_batch(again, keys), "race_year"))
        wh.overwrite(rows, "presentation", "race_results", "race_year", as_they_lie=True)
        return
    target = wh.read("presentation", "race_results", batch.schema)
    old = in_partitions(target, "race_year", partition_values(batch, "race_year"))
    kept, met = split_by_keys(old, batch, keys)
    merged = merge_by_latest_batch(met.unionByName(batch), keys)
    wh.overwrite_partitions(kept.unionByName(merged), "presentation", "race_results", "race_year")


def refresh_standings(spark: SparkSession, wh: Warehouse, batch: DataFrame) -> None:
    """Replace the standings of every season the batch touches, computed from all its mart rows."""
    touched = batch.groupBy("race_year").agg(F.max("file_date").alias("season_file_date"))
    mart = in_partitions(wh.read("presentation", "race_results"), "race_year", partition_values(batch, "race_year"))

    def with_touch_date(df: DataFrame) -> DataFrame:
        t = touched.withColumnRenamed("race_year", "__year")
        return df.join(t, df["race_year"].eqNullSafe(t["__year"])).drop("__year")

    drivers = with_touch_date(standings(mart, ["driver_name", "driver_nationality"])) \
        .select("race_year", "driver_name", "driver_nationality", "total_points", "wins", "rank", "season_file_date")
    teams = with_touch_date(standings(mart, ["team"])) \
        .select("race_year", "team", "total_points", "wins", "rank", "season_file_date")
    wh.overwrite_partitions(drivers, "presentation", "driver_standings", "race_year")
    wh.overwrite_partitions(teams, "presentation", "constructor_standings", "race_year")


def merge_calculated(spark: SparkSession, wh: Warehouse, batch: DataFrame, clock: datetime | None) -> None:
    """Column merge into the dominance table on (driver_id, race_id); rows are never deleted."""
    now = clock_literal(clock)
    cols = CALCULATED_COLUMNS + ["created_date", "updated_date"]
    new = batch.select(*CALCULATED_COLUMNS, "file_date", F.lit(1).alias("__src"),
                       F.lit(None).cast("timestamp").alias("created_date"),
                       F.lit(None).cast("timestamp").alias("updated_date"))
    if wh.exists("presentation", "calculated_race_results"):
        old = in_partitions(wh.read("presentation", "calculated_race_results"), "race_year", partition_values(batch, "race_year")).select(
            *CALCULATED_COLUMNS, F.lit("").alias("file_date"), F.lit(0).alias("__src"), "created_date", "updated_date")
        rows = old.unionByName(new)
    else:
        rows = new
    agg = rows.groupBy("driver_id", "race_id").agg(
        F.min(F.struct("__src", "file_date", "race_year", "team_name", "driver_name", "created_date",
                       "updated_date")).alias("first"),
        F.max(F.struct("__src", "file_date", "position", "points", "calculated_points")).alias("last"),
        F.count_distinct("__src", "file_date").alias("writes"))
    from_target = F.col("first.__src") == 0
    out = agg.select(
        "first.race_year", "first.team_name", "driver_id", "first.driver_name", "race_id", "last.position",
        "last.points", "last.calculated_points",
        F.when(from_target, F.col("first.created_date")).otherwise(now).alias("created_date"),
        F.when(F.col("writes") > 1, now).otherwise(F.col("first.updated_date")).alias("updated_date"))
    wh.overwrite_partitions(out.select(*cols), "presentation", "calculated_race_results", "race_year")


def standings_incremental(spark: SparkSession, root: str, group_size: int | None = None) -> DataFrame:
    """Driver standings kept current season by season as deliveries arrive, with the delivery
    that last touched each season."""
    wh = new_warehouse(spark, "standings")
    catch_up(spark, root, wh, group_size=group_size, datasets=("circuits", "races", "constructors", "drivers", "results"))
    return wh.read("presentation", "driver_standings").select(
        "race_year", "driver_name", "driver_nationality", "total_points", "wins", "rank", "season_file_date")


TABLES = ("circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times", "qualifying")
MARTS = ("race_results", "driver_standings", "constructor_standings", "calculated_race_results")


def rebuild_into(spark: SparkSession, root: str, wh: Warehouse, group_size: int | None = None) -> DataFrame:
    """Replay every delivery into the empty layers of ``wh``; final row count per table."""
    catch_up(spark, root, wh, group_size=group_size)
    rows = [(t, wh.read("processed", t).count()) for t in TABLES]
    rows += [(t, wh.read("presentation", t).count()) for t in MARTS]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def rebuild_from_scratch(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the processed and presentation layers from all deliveries; row count per table.

    The layers are rebuilt in a fresh warehouse folder, so the previous build stays readable
    until callers switch to the new one, and nothing outside this run's folder is deleted.
    """
    return rebuild_into(spark, root, new_warehouse(spark, "rebuild"))


def race_results_archive_append(spark: SparkSession, root: str) -> DataFrame:
    """Append every delivery's mart rows to an archive created empty and typed, by column name."""
    wh = new_warehouse(spark, "archive")
    batches = race_results_batches(spark, root).drop("created_date")
    empty = spark.createDataFrame([], batches.schema)
    wh.overwrite(empty, "presentation", "race_results_archive")
    archive_schema = wh.read("presentation", "race_results_archive").schema
    wh.append(align_to(batches, archive_schema), "presentation", "race_results_archive")
    return wh.read("presentation", "race_results_archive", batches.schema)


def replace_races(wh: Warehouse, table: str, rows: DataFrame) -> None:
    """Make ``rows`` the whole content of their races in a stored table; all other races keep theirs.

    Races are stored in ranges, since a folder for each one would hold a few kilobytes.
    """
    rows, stored_before = with_race_range(rows), wh.exists("processed", table)
    if stored_before:
        rows = wh.stage(rows, f"{table}-batch")
        old = in_partitions(wh.read("processed", table, rows.schema), STORAGE_PARTITION, partition_values(rows, STORAGE_PARTITION))
        rows = old.join(rows.select("race_id").distinct(), "race_id", "left_anti").unionByName(rows)
    wh.overwrite_partitions(rows, "processed", table, STORAGE_PARTITION, staged=stored_before)


def overwrite_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Results loaded by replacing whole race partitions: each race holds the rows of the newest
    delivery that carried it (all of them, repeats kept)."""
    raw = read_raw(spark, root, "results")
    newest = raw.groupBy("raceId").agg(F.max("file_date").alias("file_date"))
    rows = raw.join(newest, ["raceId", "file_date"], "left_semi").select(
        F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"), "position", "points", "file_date")
    wh = new_warehouse(spark, "partition-replace")
    replace_races(wh, "results_by_race", rows)
    return wh.read("processed", "results_by_race").select(*rows.columns)


def ingest_dataset(spark: SparkSession, root: str, dataset: str, up_to: str | None = None, file_date: str = "2021-03-21",
                   data_source: str = DEFAULT_DATA_SOURCE, wh: Warehouse | None = None) -> DataFrame:
    """Load one dataset into a processed table (all deliveries up to ``up_to`` for a fact) and return the stored table.

    Without ``wh`` the table is a new one. The rows delivered and the rows held afterwards are
    recorded in the warehouse's table of load counts. A delivery that holds differing rows for one
    key fails the load before anything is written.
    """
    wh = wh or new_warehouse(spark, f"ingest-{dataset}")
    if DATASETS[dataset].fact:
        raw = read_raw(spark, root, dataset, up_to=up_to)
        dates = [r.file_date for r in raw.select("file_date").distinct().orderBy("file_date").collect()]
        load_group(spark, root, wh, dates, data_source, datasets=(dataset,))
    else:
        raw = read_raw(spark, root, dataset)
        load_dimension(spark, root, wh, dataset, file_date, data_source, run_clock())
    table = stored(spark, wh, dataset)
    record_counts(wh, "processed", dataset, raw, table)
    return table


def record_counts(wh: Warehouse, layer: str, table: str, source: DataFrame, target: DataFrame) -> None:
    """Note how many rows a load was given and how many its table holds after it."""
    counts = [(table, source.count(), target.count(), run_clock())]
    wh.append(wh.spark.createDataFrame(counts, "table_name string, source_rows bigint, table_rows bigint, loaded_at timestamp"), layer, LOAD_COUNTS)


def ingest_circuits(spark: SparkSession, root: str, data_source: str = DEFAULT_DATA_SOURCE, file_date: str = "2021-03-21") -> DataFrame:
    """Processed circuits: snake_case names, lineage, the whole table replaced."""
    return ingest_dataset(spark, root, "circuits", file_date=file_date, data_source=data_source)


def ingest_races(spark: SparkSession, root: str, data_source: str = DEFAULT_DATA_SOURCE, file_date: str = "2021-03-21") -> DataFrame:
    """Processed races with a parsed UTC start time, partitioned by season."""
    return ingest_dataset(spark, root, "races", file_date=file_date, data_source=data_source)


def ingest_constructors(spark: SparkSession, root: str, data_source: str = DEFAULT_DATA_SOURCE, file_date: str = "2021-03-21") -> DataFrame:
    """Processed constructors with lineage."""
    return ingest_dataset(spark, root, "constructors", file_date=file_date, data_source=data_source)


def ingest_drivers(spark: SparkSession, root: str, data_source: str = DEFAULT_DATA_SOURCE, file_date: str = "2021-03-21") -> DataFrame:
    """Processed drivers with the nested name joined into one text."""
    return ingest_dataset(spark, root, "drivers", file_date=file_date, data_source=data_source)


def ingest_results(spark: SparkSession, root: str, up_to: str | None = None, data_source: str = DEFAULT_DATA_SOURCE) -> DataFrame:
    """Processed results after every delivery up to ``up_to``: one row per result, newest wins."""
    return ingest_dataset(spark, root, "results", up_to, data_source=data_source)


def ingest_pit_stops(spark: SparkSession, root: str, up_to: str | None = None, data_source: str = DEFAULT_DATA_SOURCE,
                     wh: Warehouse | None = None) -> DataFrame:
    """Processed pit stops keyed by race, driver and stop.

    When a delivery holds differing rows for one key, the load fails and the table in ``wh`` keeps
    every delivery before that one.
    """
    wh = wh or new_warehouse(spark, "ingest-pit_stops")
    try:
        return ingest_dataset(spark, root, "pit_stops", up_to, data_source=data_source, wh=wh)
    except Exception:
        raw = read_raw(spark, root, "pit_stops", up_to=up_to)
        if refused := conflicting_deliveries("pit_stops", raw):
            before = [r.file_date for r in raw.filter(F.col("file_date") < min(refused)).select("file_date").distinct().collect()]
            if before:
                load_group(spark, root, wh, before, data_source, datasets=("pit_stops",))
        raise


def ingest_lap_times(spark: SparkSession, root: str, up_to: str | None = None, data_source: str = DEFAULT_DATA_SOURCE) -> DataFrame:
    """Processed lap times keyed by race, driver and lap."""
    return ingest_dataset(spark, root, "lap_times", up_to, data_source=data_source)


def ingest_qualifying(spark: SparkSession, root: str, up_to: str | None = None, data_source: str = DEFAULT_DATA_SOURCE) -> DataFrame:
    """Processed qualifying keyed by qualify id and race."""
    return ingest_dataset(spark, root, "qualifying", up_to, data_source=data_source)
