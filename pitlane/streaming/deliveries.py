"""Streaming jobs over raw delivery rows.

Each job reads a streaming DataFrame (a file source over a landing folder in production) and
writes with a checkpoint, so a stopped query resumes exactly after the last committed
micro-batch. Merges into stored tables are idempotent: replaying a micro-batch after a failure
rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlane.functions.columns import DEFAULT_DATA_SOURCE, add_lineage
from pitlane.operators.changes import in_partitions, latest_per_key, partition_values
from pitlane.plans.pipeline import STORAGE_PARTITION, merge_fact_batch, with_race_range
from pitlane.plans.processed import delivery_rows, lineage_last
from pitlane.sources.schemas import DATASETS
from pitlane.sources.warehouse import Warehouse


#: What the stream of results learns about a delivery: its date and the folder of its files.
NOTICE = "file_date string, path string"


def raw_stream(spark: SparkSession, landing: str, dataset: str, files_per_batch: int | None = None) -> DataFrame:
    """A streaming read of raw delivery rows (Parquet, with ``file_date``) dropped into ``landing``.

    Files are taken oldest first; ``files_per_batch`` bounds each micro-batch.
    """
    spec = DATASETS[dataset]
    schema = T.StructType(spec.schema.fields + [T.StructField("file_date", T.StringType())])
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def upsert_partitions(wh: Warehouse, layer: str, table: str, batch: DataFrame, keys, partition: str) -> None:
    """Batch rows replace stored rows with the same key inside the partitions the batch touches."""
    if not wh.exists(layer, table):
        wh.overwrite(batch, layer, table, partition)
        return
    target = wh.read(layer, table, batch.schema)
    old = in_partitions(target, partition, partition_values(batch, partition)).withColumn("__src", F.lit(0))
    merged = latest_per_key(old.unionByName(batch.withColumn("__src", F.lit(1))), keys, ["__src"]).drop("__src")
    wh.overwrite_partitions(merged, layer, table, partition)


def announce(spark: SparkSession, notices: str, file_date: str, path: str) -> None:
    """Tell the stream over ``notices`` that the delivery in folder ``path`` is complete."""
    spark.createDataFrame([(file_date, path)], NOTICE).coalesce(1).write.mode("append").parquet(notices)


def announced(spark: SparkSession, notices: str, per_batch: int = 4) -> DataFrame:
    """A stream of complete deliveries in the order of their arrival, one row for each."""
    return spark.readStream.schema(NOTICE).option("maxFilesPerTrigger", per_batch).parquet(notices) \
        .withColumn("arrived", F.col("_metadata.file_modification_time"))


def _ascending(notices: list) -> list[list]:
    """Notices in order of arrival, cut wherever a delivery is not newer than the one before it."""
    runs: list[list] = []
    for notice in notices:
        if runs and notice.file_date > runs[-1][-1].file_date:
            runs[-1].append(notice)
        else:
            runs.append([notice])
    return runs


def stream_results_into(notices: DataFrame, wh: Warehouse, checkpoint: str,
                        data_source: str = DEFAULT_DATA_SOURCE, available_now: bool = True):
    """Keep the processed results table current from a stream of announced deliveries of raw results.

    A delivery is read whole once it is announced, however many files it has, and cleaned like a
    batch load: the lowest result id per (race, driver) stays. Deliveries apply in the order in
    which they arrive, so an older one that comes late still replaces the rows it holds. The stream
    carries one small row per delivery; the rows themselves are read and merged by the executors.
    """
    spec = DATASETS["results"]
    schema = T.StructType(spec.schema.fields + [T.StructField("file_date", T.StringType())])

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        for run in _ascending(batch.orderBy("arrived", "file_date").collect()):
            rows = delivery_rows(spec, spark.read.schema(schema).parquet(*[notice.path for notice in run]))
            merge_fact_batch(spark, wh, "results", lineage_last(add_lineage(rows, data_source, None, None)), by_arrival=True)

    writer = notices.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _held(stream: DataFrame, item: str, *values: str) -> DataFrame:
    """Streamed rows kept as state per driver in a race, ordered by ``item``, its repeats by delivery date, then as they came."""
    rows = stream.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), F.struct(item, "file_date", *values).alias("row"))
    numbered = F.transform(F.collect_list("row"), lambda row, i: F.struct(row[item].alias(item), row["file_date"].alias("file_date"), i.alias("came"), *[row[v].alias(v) for v in values]))
    return rows.groupBy("race_id", "driver_id").agg(F.array_sort(numbered).alias("items"))


def race_order_updates(stream: DataFrame) -> DataFrame:
    """Running order per (race, driver): laps held, latest lap, its position and elapsed time.

    State per (race, driver) is its laps so far, so a late lap is added whenever it arrives, and of a resent
    lap the newest delivery's row counts. Emits the rows a micro-batch changed.
    """
    def add(so_far, row):
        again = (so_far["laps"] > 0) & so_far["lap"].eqNullSafe(row["lap"])
        time = F.coalesce(row["milliseconds"], F.lit(0)).cast("long")
        return F.struct((so_far["laps"] + F.when(again, 0).otherwise(1)).alias("laps"), row["lap"].alias("lap"), row["position"].alias("position"), time.alias("ms"),
                        (so_far["total"] - F.when(again, so_far["ms"]).otherwise(0) + time).alias("total"))

    none = F.expr("named_struct('laps', 0L, 'lap', int(null), 'position', int(null), 'ms', 0L, 'total', 0L)")
    return _held(stream, "lap", "position", "milliseconds").select("race_id", "driver_id", F.aggregate("items", none, add).alias("race")) \
        .select("race_id", "driver_id", "race.laps", F.col("race.lap").alias("latest_lap"), "race.position", F.col("race.total").alias("elapsed_ms"))


def pit_activity_updates(stream: DataFrame) -> DataFrame:
    """Per driver in a race the distinct stops, those with a time and their total; state holds one driver's stops in one race.

    Of a resent stop the newest delivery's row counts.
    """
    def add(so_far, row):
        again = (so_far["stops"] > 0) & so_far["stop"].eqNullSafe(row["stop"])
        timed, time = row["milliseconds"].isNotNull().cast("long"), F.coalesce(row["milliseconds"], F.lit(0)).cast("long")
        return F.struct((so_far["stops"] + F.when(again, 0).otherwise(1)).alias("stops"), row["stop"].alias("stop"), timed.alias("timed"), time.alias("ms"),
                        (so_far["timed_stops"] - F.when(again, so_far["timed"]).otherwise(0) + timed).alias("timed_stops"),
                        (so_far["total_ms"] - F.when(again, so_far["ms"]).otherwise(0) + time).alias("total_ms"))

    none = F.expr("named_struct('stops', 0L, 'stop', string(null), 'timed', 0L, 'ms', 0L, 'timed_stops', 0L, 'total_ms', 0L)")
    return _held(stream, "stop", "milliseconds").select("race_id", "driver_id", F.aggregate("items", none, add).alias("race")) \
        .select("race_id", "driver_id", "race.stops", "race.timed_stops", "race.total_ms")


def race_pit_activity(by_driver: DataFrame) -> DataFrame:
    """Stops, drivers and mean stop time of every race from the stored rows of ``pit_activity_updates``."""
    timed = F.sum("timed_stops")
    return by_driver.groupBy("race_id").agg(F.sum("stops").alias("stops"), F.count(F.lit(1)).alias("drivers"),
                                            F.when(timed > 0, F.sum("total_ms") / timed).alias("mean_ms"))


#: State grows with the archive, so it lies on the executors' disks, with a fixed share of memory, and each micro-batch saves only its changes.
STATE_CONF = {"spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
              "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
              "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true"}


def keep_latest_into(updates: DataFrame, wh: Warehouse, table: str, keys, checkpoint: str,
                     available_now: bool = True):
    """Sink for update-mode output keyed by race: each micro-batch's rows replace the stored rows
    of their keys, rewriting only the race-id ranges the batch touches."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        # Materialise the micro-batch once: every action on it would otherwise rerun the
        # stateful step that produced it.
        upsert_partitions(wh, "presentation", table, with_race_range(wh.stage(batch, table)), keys, STORAGE_PARTITION)

    writer = updates.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    # A query keeps the settings that it starts with; the session gets its own back.
    conf = updates.sparkSession.conf
    before = {name: conf.get(name, None) for name in STATE_CONF}
    try:
        for name, value in STATE_CONF.items():
            conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)
