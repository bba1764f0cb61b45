"""The processed layer: typed, snake_case, lineage-stamped tables built from raw deliveries.

Dimensions are full snapshots and are replaced whole. Facts are keyed: each delivery is first
cleaned on its own (identical repeats collapse; for results the lowest result id per race and
driver is kept; differing rows for one key fail the load), then merged by key with the latest
delivery winning. Applying N deliveries in date order equals one aggregation that keeps, per
key, the row of the newest delivery — so a catch-up over many deliveries is one shuffle, not N
merges, and gives the same table as replaying them one by one.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.functions.columns import (DEFAULT_DATA_SOURCE, add_lineage, full_name, race_timestamp,
                                       rename_snake)
from pitlane.operators.changes import fail_on_conflicts, latest_per_key, split_by_keys
from pitlane.sources.archive import read_raw
from pitlane.sources.schemas import DATASETS, DatasetSpec
from pitlane.sources.warehouse import stored_layer_table

DEFAULT_FILE_DATE = "2021-03-21"
LINEAGE = ("data_source", "file_date", "ingestion_date")


def shape(spec: DatasetSpec, raw: DataFrame) -> DataFrame:
    """Rename to snake_case, derive columns and drop unused ones; lineage is stamped separately.

    A fact keeps its ``file_date`` column; a dimension has none yet.
    """
    df = raw
    if spec.name == "races":
        df = df.withColumn("race_timestamp", race_timestamp("date", "time"))
    if spec.name == "drivers":
        df = df.withColumn("name", full_name(F.col("name.forename"), F.col("name.surname")))
    df = df.drop(*spec.drop)
    return rename_snake(df, spec.renames)


def lineage_last(df: DataFrame) -> DataFrame:
    """Put the lineage columns after the data columns, the stored column order."""
    body = [c for c in df.columns if c not in LINEAGE]
    return df.select(*body, *LINEAGE)


def processed_dimension(spark: SparkSession, root: str, dataset: str, file_date: str = DEFAULT_FILE_DATE,
                        data_source: str = DEFAULT_DATA_SOURCE, clock: datetime | None = None,
                        raw: DataFrame | None = None) -> DataFrame:
    """A dimension snapshot as the processed table holds it after loading delivery ``file_date``."""
    spec = DATASETS[dataset]
    raw = read_raw(spark, root, dataset) if raw is None else raw
    return lineage_last(add_lineage(shape(spec, raw), data_source, file_date, clock))


def _one_result_each(spec: DatasetSpec, raw: DataFrame) -> DataFrame:
    """Per delivery the result with the lowest id of every race and driver (a missing driver is one value), and one row for each merge key.

    Among rows that tie, the greatest in the order of the raw columns stays, missing values counting as lowest.
    """
    columns = [F.col(c) for c in spec.schema.fieldNames()]
    # Every later step groups by keys that include the race, so clustering on it once serves them all; a race holds
    # only its entry list times the deliveries that resend it.
    # The keys are taken from the groups, not from the rows in them, so that Spark knows that they still lie together.
    first = raw.repartition("raceId").groupBy("file_date", "raceId", "driverId").agg(F.max(F.struct(-F.col("resultId"), *columns)).alias("row")) \
        .select("file_date", "raceId", "driverId", *[F.col(f"row.{c}").alias(c) for c in spec.schema.fieldNames() if c not in ("raceId", "driverId")])
    return first.groupBy("file_date", "raceId", "resultId").agg(F.max(F.struct(*columns)).alias("row")) \
        .select(*[F.col(c if c in ("raceId", "resultId") else f"row.{c}").alias(c) for c in spec.schema.fieldNames()], "file_date")


def split_repeated_laps(laps: DataFrame, within: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Laps of a driver in a race that occur once (in each value of ``within``), and all rows of those that occur more often.

    One bit per lap tells for every run of 64 laps which ones were seen, and which an odd number of times. These bits combine before
    the shuffle, so the laps themselves are not moved. Where a lap occurs three times or more, its whole run counts as repeated.
    """
    run, bit = F.floor(F.col("lap") / 64).alias("run"), F.expr("shiftleft(1L, pmod(lap, 64))")
    runs = laps.groupBy(*within, "race_id", "driver_id", run).agg(F.count(F.lit(1)).alias("rows"), F.bit_or(bit).alias("seen"), F.bit_xor(bit).alias("odd"))
    twice = F.col("seen").bitwiseAND(F.bitwise_not("odd"))
    repeated = F.when(F.col("rows") == F.bit_count("seen") + F.bit_count(twice), twice).otherwise(F.col("seen"))
    listed = runs.filter(F.col("rows") > F.bit_count("seen")).withColumn("repeated", repeated) \
        .withColumn("at", F.explode(F.sequence(F.lit(0), F.lit(63)))).filter("shiftright(repeated, at) & 1 = 1")
    lap = (F.col("run") * 64 + F.col("at")).cast(laps.schema["lap"].dataType).alias("lap")
    return split_by_keys(laps, listed.select(*within, "race_id", "driver_id", lap), [*within, "race_id", "driver_id", "lap"])


def split_repeated(spec: DatasetSpec, raw: DataFrame, within: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Raw rows that no other row can replace (in the same value of ``within``), and all others.

    The first part is stored as it is; only the second needs cleaning and merging. Both are read from the files without a shuffle.
    """
    if spec.name == "lap_times":
        names = {"raceId": "race_id", "driverId": "driver_id"}
        once, again = split_repeated_laps(raw.withColumnsRenamed(names), within)
        back = {new: old for old, new in names.items()}
        return once.withColumnsRenamed(back), again.withColumnsRenamed(back)
    merged = {"results": ["resultId", "raceId"], "pit_stops": ["raceId", "driverId", "stop"], "qualifying": ["qualifyId", "raceId"]}[spec.name]
    once, again = raw, []
    for keys in [["file_date", "raceId", "driverId"]] * (spec.name == "results") + [[*within, *merged]]:
        once, more = split_by_keys(once, raw.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1"), keys)
        again.append(more)
    return once, reduce(DataFrame.unionByName, again)


def delivery_rows(spec: DatasetSpec, raw: DataFrame) -> DataFrame:
    """Processed rows that each delivery writes: per ``file_date``, one row per merge key.

    Results keep the lowest result id per race and driver; the other facts collapse identical
    repeats and fail on differing rows for one key.
    """
    if spec.name == "results":
        return shape(spec, _one_result_each(spec, raw))
    # Every merge key holds the race and most hold the driver. Clustering on these alone serves this per-delivery
    # aggregation, the newest-delivery one that follows and every later step per driver in a race, all with one
    # shuffle. A group is what one driver did in one race, however large the archive.
    cluster = [k for k in spec.keys if k in ("race_id", "driver_id")]
    return fail_on_conflicts(shape(spec, raw).repartition(*cluster), ["file_date"], spec.keys, f"{spec.name} delivery")


def delivery_writes(spark: SparkSession, root: str, dataset: str, up_to: str | None = None, raw: DataFrame | None = None,
                    every_column: bool = False, file_dates: list[str] | None = None) -> DataFrame:
    """The rows that each delivery writes into a fact table, up to ``up_to`` or of ``file_dates``, stamped with their ``file_date``.

    ``every_column`` keeps the raw columns that the processed table leaves out.
    """
    spec = replace(DATASETS[dataset], drop=()) if every_column else DATASETS[dataset]
    raw = read_raw(spark, root, dataset, up_to=up_to, file_dates=file_dates) if raw is None else raw
    return delivery_rows(spec, raw)


def processed_fact(spark: SparkSession, root: str, dataset: str, up_to: str | None = None,
                   data_source: str = DEFAULT_DATA_SOURCE, clock: datetime | None = None,
                   raw: DataFrame | None = None) -> DataFrame:
    """A fact table after applying every delivery up to ``up_to`` in date order."""
    spec = DATASETS[dataset]
    rows = delivery_writes(spark, root, dataset, up_to, raw)
    final = latest_per_key(rows, spec.keys, ["file_date"])
    return lineage_last(add_lineage(final, data_source, None, clock))


def processed(spark: SparkSession, root: str, dataset: str, up_to: str | None = None,
              clock: datetime | None = None, data_source: str = DEFAULT_DATA_SOURCE) -> DataFrame:
    """Any processed table, dimension or fact, as of delivery ``up_to`` (all deliveries when None).

    When ``root`` is a warehouse that stores the table (and no ``up_to`` is asked), the stored
    table is read; otherwise it is derived from the raw deliveries under ``root``.
    """
    if up_to is None:
        stored = stored_layer_table(spark, root, "processed", dataset)
        if stored is not None:
            return stored.select(*processed_schema(spark, dataset).fieldNames())
    if DATASETS[dataset].fact:
        return processed_fact(spark, root, dataset, up_to, data_source, clock)
    return processed_dimension(spark, root, dataset, up_to or DEFAULT_FILE_DATE, data_source, clock)


def processed_schema(spark: SparkSession, dataset: str):
    """The processed table's schema, derived from the shaping plan without reading data."""
    spec = DATASETS[dataset]
    raw_schema = spec.schema
    if spec.fact:
        from pyspark.sql import types as T
        raw_schema = T.StructType(raw_schema.fields + [T.StructField("file_date", T.StringType())])
    empty = spark.createDataFrame([], raw_schema)
    if spec.fact:
        return lineage_last(add_lineage(shape(spec, empty), "", None, None)).schema
    return lineage_last(add_lineage(shape(spec, empty), "", "", None)).schema
