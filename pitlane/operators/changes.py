"""Keyed table changes expressed as DataFrame operators.

Merges are joins and unions, so Spark plans them like any query: the target side can be pruned
to the partitions the source touches, and the result is written with a partition overwrite.
Key conditions are plain equality, so a NULL key never matches and is inserted again.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.functions.columns import clock_literal, key_text
from pitlane.session import new_work_dir


class DuplicateKeyError(ValueError):
    """A change batch holds the same non-NULL key more than once."""


def _all_not_null(keys) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def assert_unique_keys(df: DataFrame, keys, what: str = "source") -> None:
    """Raise before any write when a non-NULL key occurs twice. Runs one bounded aggregate job."""
    dup = (df.filter(_all_not_null(keys)).groupBy(*keys).count().filter(F.col("count") > 1)
           .select(key_text(list(keys)).alias("k")).limit(3).collect())
    if dup:
        raise DuplicateKeyError(f"{what} repeats key(s) {', '.join(r.k for r in dup)} on {list(keys)}")


def align_to(df: DataFrame, schema) -> DataFrame:
    """Select and cast ``df`` to a target schema by column name (explicit store casts)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def upsert_rows(target: DataFrame, source: DataFrame, keys, check: bool = True) -> DataFrame:
    """Replace matched target rows wholly by source rows, insert new keys, keep the rest."""
    keys = list(keys)
    if check:
        assert_unique_keys(source, keys)
    source = align_to(source, target.schema)
    kept = target.join(source.select(*keys).filter(_all_not_null(keys)), keys, "left_anti")
    return kept.unionByName(source)


def insert_missing(target: DataFrame, source: DataFrame, keys) -> DataFrame:
    """Insert only source rows whose key is absent from the target; existing rows are untouched."""
    keys = list(keys)
    source = align_to(source, target.schema)
    new = source.join(target.select(*keys).filter(_all_not_null(keys)), keys, "left_anti")
    return target.unionByName(new)


def upsert_columns(target: DataFrame, source: DataFrame, keys, update_cols, clock: datetime | None = None,
                   created_col: str = "created_date", updated_col: str = "updated_date",
                   check: bool = True) -> DataFrame:
    """Column merge: a match sets ``update_cols`` from the source (a NULL source value overwrites)
    and stamps ``updated_col`` even when nothing changed; a new key is inserted with
    ``created_col`` stamped and ``updated_col`` NULL; other target columns keep their values."""
    keys, update_cols = list(keys), list(update_cols)
    if check:
        assert_unique_keys(source, keys)
    now = clock_literal(clock)
    tgt_types = {f.name: f.dataType for f in target.schema.fields}
    src = source.filter(_all_not_null(keys)).select(
        *keys, *[F.col(c).alias(f"__src_{c}") for c in update_cols], F.lit(True).alias("__matched"))
    joined = target.join(src, keys, "left")
    hit = F.coalesce(F.col("__matched"), F.lit(False))
    updated = joined.withColumns(
        {c: F.when(hit, F.col(f"__src_{c}").cast(tgt_types[c])).otherwise(F.col(c)) for c in update_cols}
        | {updated_col: F.when(hit, now.cast(tgt_types[updated_col])).otherwise(F.col(updated_col))}
    ).select(*target.columns)
    inserted = (source.join(target.select(*keys).filter(_all_not_null(keys)), keys, "left_anti")
                .withColumns({created_col: now, updated_col: F.lit(None)}))
    return updated.unionByName(align_to(inserted, target.schema))


def update_where(df: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns where ``condition`` is true; expressions see the old row; NULL means no change."""
    hit = "__update_hit"
    out = df.withColumn(hit, F.coalesce(condition, F.lit(False)))
    types = {f.name: f.dataType for f in df.schema.fields}
    out = out.withColumns({c: F.when(F.col(hit), e.cast(types[c])).otherwise(F.col(c)) for c, e in assignments.items()})
    return out.drop(hit)


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` is true; rows where it is NULL survive."""
    return df.filter(~F.coalesce(condition, F.lit(False)))


def first_per_key(df: DataFrame, keys, order_cols) -> DataFrame:
    """One row per key: the row with the smallest ``order_cols``; among rows tied on those, the
    one with the fewest NULL fields (then the smallest values), so the pick is deterministic.

    Expressed as ``min(struct(...))`` so the aggregate combines map-side before the shuffle; a key
    holding a third of all rows costs one partial row per task, not one giant group. NULL key
    values group together.
    """
    keys, order_cols = list(keys), list(order_cols)
    rest = [c for c in df.columns if c not in keys and c not in order_cols]
    nulls = sum((F.col(c).isNull().cast("int") for c in df.columns), F.lit(0)).alias("__nulls")
    packed = F.struct(*[F.col(c) for c in order_cols], nulls, *[F.col(c) for c in rest]).alias("__row")
    return df.groupBy(*keys).agg(F.min(packed).alias("__row")).select(*keys, "__row.*").select(*df.columns)


def latest_per_key(df: DataFrame, keys, order_cols) -> DataFrame:
    """One row per key: the row with the largest ``order_cols`` — the last delivery wins.

    Rows with a NULL key never match anything, so each is kept as its own row: it groups on a
    row-unique tag instead, which keeps the whole merge in one aggregation over one scan.
    """
    keys, order_cols = list(keys), list(order_cols)
    rest = [c for c in df.columns if c not in keys and c not in order_cols]
    packed = F.struct(*[F.col(c) for c in order_cols + rest])
    tag = F.when(~_all_not_null(keys), F.monotonically_increasing_id())
    return (df.withColumn("__solo", tag).groupBy(*keys, "__solo").agg(F.max(packed).alias("__row"))
            .select(*keys, "__row.*").select(*df.columns))


def fail_on_conflicts(df: DataFrame, group_cols, keys, what: str) -> DataFrame:
    """Collapse identical repeated rows per ``group_cols`` + ``keys`` and fail the job, inside the
    plan, when one group holds differing rows. Nothing downstream (a write) can commit then."""
    group_cols, keys = list(group_cols), list(keys)
    by = group_cols + keys
    rest = [c for c in df.columns if c not in by]
    packed = F.struct(*[F.col(c) for c in rest])
    agg = df.groupBy(*by).agg(F.min(packed).alias("__lo"), F.max(packed).alias("__hi"))
    conflict = ~F.col("__lo").eqNullSafe(F.col("__hi"))
    message = F.concat(F.lit(f"{what}: differing rows for key "), key_text(by))
    checked = agg.filter(F.when(conflict, F.raise_error(message)).otherwise(F.lit(True)))
    return checked.select(*by, "__lo.*").select(*df.columns)


def partition_values(rows: DataFrame, column: str) -> list:
    """The distinct values of a partition column in ``rows``: as many as the table has partitions there, not rows."""
    return [r[0] for r in rows.select(column).distinct().collect()]


def in_partitions(df: DataFrame, column: str, values: list) -> DataFrame:
    """Rows of ``df`` in the given partitions. The values stand in the filter, so other partitions are not read;
    a missing value is a partition of its own."""
    known = [v for v in values if v is not None]
    return df.filter(F.col(column).isin(known) | (F.col(column).isNull() if len(known) < len(values) else F.lit(False)))


#: A list of this many keys is sent to every executor, as one number each; a longer one is joined as Spark sees fit.
SENT_KEYS = 20_000_000


def sent(keys: DataFrame) -> DataFrame:
    """``keys``, sent to every executor in a join unless they are too many."""
    return F.broadcast(keys) if keys.count() <= SENT_KEYS else keys


def split_by_keys(rows: DataFrame, listed: DataFrame, keys) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose key is not in ``listed``, and all others: those that may be, and those with a missing key.

    Keys are compared by their hash, so that ``rows`` need no shuffle. The first part holds no listed key; the second may
    hold a few rows too many, which a merge by key leaves as they are.
    """
    keys, spark = list(keys), rows.sparkSession
    path = new_work_dir(spark, "listed-keys")
    listed.select(F.xxhash64(*keys).alias("__key"), F.lit(True).alias("__listed")).distinct().write.parquet(path)
    hashes = spark.read.schema("__key long, __listed boolean").parquet(path)
    marked = rows.withColumn("__key", F.xxhash64(*keys)).join(sent(hashes), "__key", "left")
    found = F.col("__listed").isNotNull() | ~_all_not_null(keys)
    return marked.filter(~found).select(*rows.columns), marked.filter(found).select(*rows.columns)
