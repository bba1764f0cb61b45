"""Type-2 row history on an ordinary table.

Each row carries the half-open validity interval in which a key held those values:
``[from_version, to_version)`` and ``[valid_from, valid_to)``, NULL meaning still current. A new
state is recorded with one full outer join of the current rows against it; unchanged keys add
nothing, so the history grows with the changes, not with the table. Reads as of a version or a
time are filters, and pruning old rows is a filter too.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlane.operators.changes import assert_unique_keys, insert_missing

HISTORY_COLUMNS = ["from_version", "to_version", "valid_from", "valid_to"]


class HistoryRangeError(ValueError):
    """An as-of read asked for a state older than the history retains."""


def _stamp(version: int | None, ts: datetime | None) -> tuple[Column, Column]:
    v = F.lit(version).cast("int") if version is not None else F.lit(None).cast("int")
    t = F.lit(ts).cast("timestamp") if ts is not None else F.lit(None).cast("timestamp")
    return v, t


def empty_history(state_schema: T.StructType, spark) -> DataFrame:
    fields = state_schema.fields + [T.StructField("from_version", T.IntegerType()),
                                    T.StructField("to_version", T.IntegerType()),
                                    T.StructField("valid_from", T.TimestampType()),
                                    T.StructField("valid_to", T.TimestampType())]
    return spark.createDataFrame([], T.StructType(fields))


def history_seed(df: DataFrame, keys, ts: datetime, version: int = 0) -> DataFrame:
    """Adopt a table as version ``version`` of a new history. Exact repeats collapse; two
    differing rows for one key are an error."""
    rows = df.distinct()
    assert_unique_keys(rows, keys, "seed table")
    v, t = _stamp(version, ts)
    nv, nt = _stamp(None, None)
    return rows.select("*", v.alias("from_version"), nv.alias("to_version"), t.alias("valid_from"),
                       nt.alias("valid_to"))


def history_record(history: DataFrame, new_state: DataFrame, keys, version: int, ts: datetime,
                   check: bool = True) -> DataFrame:
    """Record ``new_state`` as ``version`` at ``ts``: close rows whose key changed (null-safe) or
    disappeared, open rows for changed or new keys, keep everything else.

    ``check`` verifies first that the new state has unique keys (skip it when the state was
    built from a keyed merge, which guarantees that)."""
    keys = list(keys)
    values = [c for c in history.columns if c not in keys and c not in HISTORY_COLUMNS]
    if check:
        assert_unique_keys(new_state, keys, "new state")
    v, t = _stamp(version, ts)
    closed_before = history.filter(F.col("to_version").isNotNull())
    current = history.filter(F.col("to_version").isNull())
    incoming = new_state.select(*keys, *[F.col(c).alias(f"__new_{c}") for c in values], F.lit(True).alias("__in_new"))
    j = current.withColumn("__in_cur", F.lit(True)).join(incoming, keys, "full")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__new_{c}")) for c in values], F.lit(True))
    in_cur = F.coalesce(F.col("__in_cur"), F.lit(False))
    in_new = F.coalesce(F.col("__in_new"), F.lit(False))
    cur_rows = j.filter(in_cur).select(
        *keys, *values, "from_version",
        F.when(in_new & same, F.col("to_version")).otherwise(v).alias("to_version"),
        "valid_from",
        F.when(in_new & same, F.col("valid_to")).otherwise(t).alias("valid_to"))
    opened = j.filter(in_new & ~(in_cur & same)).select(
        *keys, *[F.col(f"__new_{c}").alias(c) for c in values],
        v.alias("from_version"), F.lit(None).cast("int").alias("to_version"),
        t.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"))
    cols = history.columns
    return closed_before.select(*cols).unionByName(cur_rows.select(*cols)).unionByName(opened.select(*cols))


def _check_retained(history: DataFrame, unit: str, value) -> None:
    """Fail when ``history`` was pruned past ``value``, a version or an ISO time."""
    floor = history.schema["valid_from"].metadata.get(f"retained_{unit}")
    if floor is not None and value < floor:
        raise HistoryRangeError(f"{unit} {value} is older than the retained history (from {floor})")


def as_of_version(history: DataFrame, version: int) -> DataFrame:
    """The state recorded at ``version``; a HistoryRangeError when pruning removed rows of it."""
    _check_retained(history, "version", version)
    cond = (F.col("from_version") <= version) & (F.col("to_version").isNull() | (F.lit(version) < F.col("to_version")))
    return history.filter(cond).drop(*HISTORY_COLUMNS)


def as_of_time(history: DataFrame, ts: datetime) -> DataFrame:
    """The state of the latest version committed at or before ``ts`` (empty before the first); a
    HistoryRangeError for times before the last pruning's cutoff."""
    _check_retained(history, "time", ts.isoformat(timespec="microseconds"))
    t = F.lit(ts).cast("timestamp")
    cond = (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
    return history.filter(cond).drop(*HISTORY_COLUMNS)


def history_summary(history: DataFrame, keys, versions: DataFrame) -> DataFrame:
    """Inserted, updated and deleted key counts per version.

    ``versions`` lists (version, committed_at). A key opened at v and closed at v counts as an
    update when it both closes and reopens at v, an insert when it only opens, a delete when
    it only closes. Zero counts are 0.
    """
    keys = list(keys)
    opens = history.select(*keys, F.col("from_version").alias("version"), F.lit(1).alias("o"), F.lit(0).alias("c"))
    closes = history.filter(F.col("to_version").isNotNull()) \
        .select(*keys, F.col("to_version").alias("version"), F.lit(0).alias("o"), F.lit(1).alias("c"))
    per_key = opens.unionByName(closes).groupBy("version", *keys).agg(F.max("o").alias("o"), F.max("c").alias("c"))
    counts = per_key.groupBy("version").agg(
        F.count_if((F.col("o") == 1) & (F.col("c") == 0)).alias("inserted"),
        F.count_if((F.col("o") == 1) & (F.col("c") == 1)).alias("updated"),
        F.count_if((F.col("o") == 0) & (F.col("c") == 1)).alias("deleted"))
    return versions.join(counts, "version", "left").select(
        F.col("version").cast("int"), F.col("committed_at").cast("timestamp"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("inserted", "updated", "deleted")]) \
        .orderBy("version")


def restore_rows(history: DataFrame, current_version: int, from_version: int, keys) -> DataFrame:
    """The ``current_version`` state plus rows of ``from_version`` whose key has since gone."""
    return insert_missing(as_of_version(history, current_version), as_of_version(history, from_version), keys)


def prune(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Drop rows closed at or before ``cutoff``; the current rows (valid_to NULL) all stay.

    What is still complete is noted in the metadata of ``valid_from``, which Parquet keeps, so
    later reads of an older state fail instead of returning part of it.
    """
    t = F.lit(cutoff).cast("timestamp")
    noted = dict(history.schema["valid_from"].metadata)
    time = cutoff.isoformat(timespec="microseconds")
    noted["retained_time"] = max(time, noted.get("retained_time", time))
    # A version is complete once every dropped row was closed by it or before.
    closed = history.filter(F.col("valid_to") <= t).agg(F.max("to_version")).first()[0]
    if closed is not None:
        noted["retained_version"] = max(closed, noted.get("retained_version", closed))
    return history.filter(F.col("valid_to").isNull() | (F.col("valid_to") > t)).withMetadata("valid_from", noted)
