"""Column expressions shared by the jobs. All are built-in Spark expressions, so they stay
inside whole-stage code generation; none is a Python UDF."""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lineage stamp used when a caller names no source system.
DEFAULT_DATA_SOURCE = "Ergast API"

_CAMEL = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")


def snake_case(name: str) -> str:
    """``positionText`` → ``position_text``; already snake names are unchanged."""
    return _CAMEL.sub("_", name).lower()


def rename_snake(df: DataFrame, overrides: dict[str, str] | None = None) -> DataFrame:
    """Rename every column to snake_case, with explicit overrides taking precedence."""
    overrides = overrides or {}
    mapping = {c: overrides.get(c, snake_case(c)) for c in df.columns}
    mapping = {k: v for k, v in mapping.items() if k != v}
    return df.withColumnsRenamed(mapping) if mapping else df


def clock_literal(clock: datetime | None) -> Column:
    """The run clock as a constant column; ``current_timestamp`` is already constant per query."""
    return F.current_timestamp() if clock is None else F.lit(clock).cast("timestamp")


def add_lineage(df: DataFrame, data_source: str, file_date: str | Column | None, clock: datetime | None) -> DataFrame:
    """Stamp ``data_source``, ``file_date`` (kept from the rows when None) and ``ingestion_date``."""
    cols = {"data_source": F.lit(data_source)}
    if file_date is not None:
        cols["file_date"] = file_date if isinstance(file_date, Column) else F.lit(file_date)
    cols["ingestion_date"] = clock_literal(clock)
    return df.withColumns(cols)


def race_timestamp(date_col: str = "date", time_col: str = "time") -> Column:
    """UTC start of a race from its date and ``HH:mm:ss`` time; NULL for missing or malformed text.

    The zone is part of the parsed text, so the result does not depend on the session time zone,
    and ``try_to_timestamp`` never fails the job on dirty input.
    """
    text = F.concat(F.date_format(F.col(date_col), "yyyy-MM-dd"), F.lit(" "), F.col(time_col), F.lit(" UTC"))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss VV"))


def full_name(forename: Column, surname: Column) -> Column:
    """Forename, one space, surname exactly as stored; NULL when either part is NULL."""
    return F.concat(forename, F.lit(" "), surname)


def position_score(position: Column, base: int = 11) -> Column:
    """Points-independent finishing score: ``base - position`` (10 for a win with base 11)."""
    return (F.lit(base) - position).cast("int")


def truncate_to_int(col: Column) -> Column:
    """FLOAT → INT toward zero, as a stored INT column receives it (7.5 → 7)."""
    return col.cast("int")


def split_token(text: Column, index: int, sep: str = " ") -> Column:
    """The zero-based ``index``-th piece of ``text`` split on ``sep``; NULL when absent."""
    return F.get(F.split(text, re.escape(sep)), index)


def day_first_date(col: Column) -> Column:
    return F.date_format(col, "dd-MM-yyyy")


def key_text(cols: list[str]) -> Column:
    """Merge-key values joined by '|', with NULL written as 'NULL'."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in cols])


def partition_column_last(df: DataFrame, column: str) -> DataFrame:
    """Move the partition column to the end, the column order a positional insert expects."""
    return df.select(*[c for c in df.columns if c != column], column)
