"""Load checks and audits: batch and partition counts, orphans, corrections, late arrivals and
pre-load validation of a delivery."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlane.functions.columns import DEFAULT_DATA_SOURCE, add_lineage, key_text
from pitlane.operators.changes import sent
from pitlane.plans.processed import LINEAGE, delivery_rows, delivery_writes, lineage_last, processed, shape, split_repeated
from pitlane.sources.archive import read_raw
from pitlane.sources.schemas import DATASETS, FACTS


def audit_batch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the processed results table per delivery that last wrote them."""
    return processed(spark, root, "results").groupBy("file_date").agg(F.count(F.lit(1)).alias("rows")) \
        .orderBy("file_date")


def audit_partition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per race partition of the processed results table, highest race id first."""
    return processed(spark, root, "results").groupBy("race_id").agg(F.count(F.lit(1)).alias("rows")) \
        .orderBy(F.col("race_id").desc())


def orphan_results(spark: SparkSession, root: str) -> DataFrame:
    """Processed results whose race, driver or constructor (or the race's circuit) is unknown."""
    res = processed(spark, root, "results").select("result_id", "race_id", "driver_id", "constructor_id")
    races = processed(spark, root, "races").select("race_id", "circuit_id", F.lit(True).alias("__race"))
    circuits = processed(spark, root, "circuits").select("circuit_id", F.lit(True).alias("__circuit"))
    drivers = processed(spark, root, "drivers").select("driver_id", F.lit(True).alias("__driver"))
    teams = processed(spark, root, "constructors").select("constructor_id", F.lit(True).alias("__team"))
    j = (res.join(races.join(circuits, "circuit_id", "left"), "race_id", "left")
         .join(drivers, "driver_id", "left").join(teams, "constructor_id", "left"))
    flags = j.select(
        "result_id", "race_id",
        F.col("__race").isNull().alias("unknown_race"),
        F.col("__driver").isNull().alias("unknown_driver"),
        F.col("__team").isNull().alias("unknown_constructor"),
        (F.col("__race").isNotNull() & F.col("__circuit").isNull()).alias("race_without_circuit"))
    return flags.filter(F.col("unknown_race") | F.col("unknown_driver") | F.col("unknown_constructor")
                        | F.col("race_without_circuit"))


def results_corrections_log(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery that rewrote a stored result with different values: old and new values.

    Each delivery is compared with the row the previous delivery stored for the key; when one
    delivery carries two rows for a key, the one the merge stores is the one compared.
    """
    rows = delivery_writes(spark, root, "results", every_column=True)
    value_cols = [c for c in rows.columns if c not in ("file_date",) + LINEAGE]
    w = Window.partitionBy("result_id", "race_id").orderBy("file_date")
    prev = rows.select("result_id", "race_id", "file_date", "points", "position", "grid",
                       F.struct(*value_cols).alias("__v")) \
        .withColumns({"prev_file_date": F.lag("file_date").over(w), "__pv": F.lag("__v").over(w),
                      "prev_points": F.lag("points").over(w), "prev_position": F.lag("position").over(w),
                      "prev_grid": F.lag("grid").over(w)})
    changed = prev.filter(F.col("prev_file_date").isNotNull() & ~F.col("__v").eqNullSafe(F.col("__pv")))
    return changed.select("result_id", "race_id", "file_date", "prev_file_date", "prev_points", "points",
                          "prev_position", "position", "prev_grid", "grid")


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per fact dataset and delivery, rows of races whose facts first arrived in an earlier delivery.

    Rows are first counted per (race, delivery) with map-side combining; everything after works
    on that small table, so the marathon race's many lap rows never meet in one task.
    """
    out = None
    for name in FACTS:
        per = read_raw(spark, root, name).groupBy("raceId", "file_date").agg(F.count(F.lit(1)).alias("n"))
        first = F.min("file_date").over(Window.partitionBy("raceId"))
        late = per.withColumn("first_date", first).filter(F.col("file_date") > F.col("first_date")) \
            .groupBy("file_date").agg(F.sum("n").cast("bigint").alias("late_rows"),
                                      F.count_distinct("raceId").alias("late_races")) \
            .select(F.lit(name).alias("dataset"), "file_date", "late_rows", "late_races")
        out = late if out is None else out.unionByName(late)
    return out


# Key columns that must be present per fact dataset (raw names), and each dataset's merge key.
NULL_KEY_COLUMNS = {
    "results": ["resultId", "raceId", "driverId"],
    "lap_times": ["raceId", "driverId", "lap"],
    "pit_stops": ["raceId", "driverId", "stop"],
    "qualifying": ["qualifyId", "raceId", "driverId"],
}
MERGE_KEY_COLUMNS = {
    "results": ["resultId", "raceId"],
    "lap_times": ["raceId", "driverId", "lap"],
    "pit_stops": ["raceId", "driverId", "stop"],
    "qualifying": ["qualifyId", "raceId"],
}
REFERENCES = {"raceId": ("races", "unknown_race"), "driverId": ("drivers", "unknown_driver"),
              "constructorId": ("constructors", "unknown_constructor")}


def checked_rows(spark: SparkSession, root: str, file_date: str | None, dataset: str) -> tuple[DataFrame, DataFrame]:
    """The fact rows of delivery ``file_date`` with ``rules``, the rules that each of them fails; with None every delivery is checked on its own.

    Only rows that share their merge key can repeat or contradict each other. The first part are those that share it with no
    other row; they are checked where they lie. The second part is grouped: repeats number each copy of an identical row,
    and conflicts compare the smallest and largest row of each merge key. References are looked up in the dimension ids.
    """
    once, again = split_repeated(DATASETS[dataset], read_raw(spark, root, dataset, file_date=file_date), ("file_date",))
    cols, keys = once.columns, MERGE_KEY_COLUMNS[dataset]
    checks = [(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in NULL_KEY_COLUMNS[dataset]]), "null_key")]
    references = []
    for col, (dim, rule) in REFERENCES.items():
        if col in cols:
            references.append((col, sent(read_raw(spark, root, dim).select(F.col(col).alias(f"__known_{col}")).distinct())))
            checks.append((F.col(col).isNotNull() & F.col(f"__known_{col}").isNull(), rule))

    def with_rules(rows: DataFrame, more: list) -> DataFrame:
        for col, known in references:
            rows = rows.join(known, rows[col] == known[f"__known_{col}"], "left")
        failed = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for cond, name in checks + more]))
        return rows.select(*cols, failed.alias("rules"))

    by_key, row = Window.partitionBy("file_date", *keys), F.struct(*[c for c in cols if c not in keys])
    again = again.withColumns({"__copy": F.row_number().over(Window.partitionBy(*cols).orderBy(F.lit(1))),
                               "__lo": F.min(row).over(by_key), "__hi": F.max(row).over(by_key)})
    return with_rules(once, []), with_rules(again, [(F.col("__copy") > 1, "repeated_row"), (~F.col("__lo").eqNullSafe(F.col("__hi")), "conflicting_key")])


def failures(checked: tuple[DataFrame, DataFrame]) -> DataFrame:
    """One row per (checked row, failed rule): the raw row's columns plus ``rule``."""
    both = checked[0].unionByName(checked[1])
    return both.select("*", F.explode("rules").alias("rule")).drop("rules")


def validate_delivery(spark: SparkSession, root: str, file_date: str = "2021-03-21") -> DataFrame:
    """Quarantine report for one delivery: (file_date, dataset, merge-key text, failed rule)."""
    out = None
    for name in FACTS:
        f = failures(checked_rows(spark, root, file_date, name)).select(
            F.lit(file_date).alias("file_date"), F.lit(name).alias("dataset"),
            key_text(MERGE_KEY_COLUMNS[name]).alias("row_key"), "rule")
        out = f if out is None else out.unionByName(f)
    return out


def passing(checked: DataFrame) -> DataFrame:
    """The checked rows that fail no rule; of identical rows the first one passes."""
    return checked.filter(F.size("rules") == 0).drop("rules")


def quarantine_and_load(spark: SparkSession, root: str, wh, file_date: str, data_source: str | None = None,
                        clock=None) -> DataFrame:
    """Validate one delivery's facts, store the failing rows with their rule in a quarantine table,
    load only the passing rows, and return counts per (dataset, rule).

    The quarantine table is partitioned by delivery date; a row keeps its full raw content as JSON
    text next to the dataset, the merge-key text and the failed rule.
    """
    from pitlane.plans.pipeline import merge_fact_batch

    checked = {name: checked_rows(spark, root, file_date, name) for name in FACTS}
    store_failures(wh, checked)
    for name, (once, again) in checked.items():
        spec = DATASETS[name]
        single, cleaned = [lineage_last(add_lineage(rows, data_source or DEFAULT_DATA_SOURCE, None, clock))
                           for rows in (shape(spec, passing(once)), delivery_rows(spec, passing(again)))]
        merge_fact_batch(spark, wh, name, cleaned, single=single)
    return quarantined(wh).filter(F.col("file_date") == file_date).groupBy("dataset", "rule").agg(F.count(F.lit(1)).alias("rows"))


def quarantined(wh) -> DataFrame:
    """The stored quarantine table."""
    return wh.read("processed", "_quarantine", T.StructType.fromDDL("dataset string, row_key string, rule string, row string, file_date string"))


def screen_delivery(spark: SparkSession, root: str, file_date: str = "2021-03-21", wh=None) -> DataFrame:
    """Quarantine the failing rows of one delivery, load the others and list what was quarantined, once per failed rule."""
    from pitlane.plans.pipeline import new_warehouse

    wh = wh or new_warehouse(spark, "screened-delivery")
    quarantine_and_load(spark, root, wh, file_date)
    return quarantined(wh).filter(F.col("file_date") == file_date).select("file_date", "dataset", "row_key", "rule")


def reconcile_layers(spark: SparkSession, root: str) -> DataFrame:
    """Per season the rows and points of processed results, the results mart and both standings, to find what the layers lost.

    ``unexplained_rows`` are those that neither an unknown reference nor the mart accounts for: positive where
    the mart lost rows, negative where it kept outdated ones.
    """
    from pitlane.plans.marts import constructor_standings, driver_standings, race_results

    orphans = orphan_results(spark, root).select("result_id", "race_id", F.lit(True).alias("orphan"))
    races = processed(spark, root, "races").select("race_id", "race_year")
    points = F.coalesce(F.col("points").cast("double"), F.lit(0.0))
    known = processed(spark, root, "results").select("result_id", "race_id", points.alias("points")).join(races, "race_id") \
        .join(orphans, ["result_id", "race_id"], "left").withColumn("orphan", F.coalesce("orphan", F.lit(False)))
    out = known.groupBy("race_year").agg(F.count(F.lit(1)).alias("processed_rows"), F.count_if("orphan").alias("orphan_rows"),
                                         F.sum(F.when(F.col("orphan"), 0.0).otherwise(F.col("points"))).alias("processed_points"))
    total = F.sum(F.coalesce("total_points", F.lit(0.0)))
    for part in (race_results(spark, root).groupBy("race_year").agg(F.count(F.lit(1)).alias("mart_rows"), F.sum(points).alias("mart_points")),
                 driver_standings(spark, root).groupBy("race_year").agg(total.alias("driver_points")),
                 constructor_standings(spark, root).groupBy("race_year").agg(total.alias("team_points"))):
        part = part.withColumnRenamed("race_year", "year")
        out = out.join(part, F.col("race_year").eqNullSafe(F.col("year")), "left").drop("year")
    out = out.na.fill(0, ["mart_rows", "mart_points", "driver_points", "team_points"])
    return out.select("race_year", "processed_rows", "orphan_rows", "mart_rows", (F.col("processed_rows") - F.col("orphan_rows") - F.col("mart_rows")).alias("unexplained_rows"),
                      "processed_points", "mart_points", "driver_points", "team_points")


RULES = ("null_key", "unknown_race", "unknown_driver", "unknown_constructor", "repeated_row", "conflicting_key")


def quarantine(spark: SparkSession, root: str, wh, file_date: str | None = None) -> None:
    """Store the failing rows of one delivery, or of every one, in the quarantine table, in place of those stored before."""
    store_failures(wh, {name: checked_rows(spark, root, file_date, name) for name in FACTS})


def store_failures(wh, checked: dict[str, tuple[DataFrame, DataFrame]]) -> None:
    """Store the failing rows of checked datasets in the quarantine table, in place of those stored before."""
    parts = []
    for name, rows in checked.items():
        failed = failures(rows)
        row = F.to_json(F.struct(*[c for c in failed.columns if c not in ("rule", "file_date")]))
        parts.append(failed.select(F.lit(name).alias("dataset"), key_text(MERGE_KEY_COLUMNS[name]).alias("row_key"), "rule", row.alias("row"), "file_date"))
    wh.overwrite_partitions(reduce(DataFrame.unionByName, parts), "processed", "_quarantine", "file_date", staged=False)


def quarantine_counts(spark: SparkSession, root: str, wh) -> DataFrame:
    """Quarantined rows of each fact table per delivery and rule, from the stored table, also where there are none."""
    from pitlane.sources.archive import delivery_dates

    names = {"results": "results_rows", "pit_stops": "pit_stop_rows", "lap_times": "lap_rows", "qualifying": "qualifying_rows"}
    counts = quarantined(wh).groupBy("file_date", "rule").agg(*[F.count_if(F.col("dataset") == d).alias(c) for d, c in names.items()])
    every = delivery_dates(spark, root).withColumn("rule", F.explode(F.array(*map(F.lit, RULES))))
    return every.join(counts, ["file_date", "rule"], "left").na.fill(0)


def quarantine_counts_per_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Validate every delivery into a stored quarantine table and count its rows."""
    from pitlane.plans.pipeline import new_warehouse

    wh = new_warehouse(spark, "quarantine")
    quarantine(spark, root, wh)
    return quarantine_counts(spark, root, wh)
