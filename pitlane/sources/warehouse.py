"""Stored processed and presentation tables as Parquet folders under one warehouse root.

Writes that would read and overwrite the same folder go through a staging folder first (a
static overwrite of a folder the plan is reading would delete its own input). Partition-scoped
updates use dynamic partition overwrite, which replaces only the partitions present in the
written rows. Rows are written to their partitions in the order they come: sorting them first, as
Spark does by default, spills more and more to disk as the tasks of a growing table fill up.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LAYERS = ("processed", "presentation")
#: Partitions that a task writes side by side. One that meets more of them sorts the rest of its rows.
OPEN_PARTITIONS = 500


@contextmanager
def _unsorted(spark: SparkSession) -> Iterator[None]:
    """Write partitioned tables without sorting their rows."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, OPEN_PARTITIONS)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._found: set[tuple[str, str]] = set()

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def _staging(self, table: str) -> str:
        return f"{self.root}/_staging/{table}-{uuid.uuid4().hex[:12]}"

    def stage(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` once to a fresh staging folder and read it back, cutting its lineage."""
        path = self._staging(label)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def exists(self, layer: str, table: str) -> bool:
        """Whether the table is stored. Looking lists all its folders, so a table once found, which no job removes, is not looked for again."""
        if (layer, table) in self._found:
            return True
        try:
            self.spark.read.parquet(self.path(layer, table)).schema
            self._found.add((layer, table))
            return True
        except AnalysisException:
            return False

    def read(self, layer: str, table: str, schema: T.StructType | None = None) -> DataFrame:
        """A stored table; with ``schema``, partition columns keep their declared types and order."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(self.path(layer, table))
        return df.select(*schema.fieldNames()) if schema is not None else df

    def overwrite(self, df: DataFrame, layer: str, table: str, partition: str | None = None,
                  staged: bool = False, as_they_lie: bool = False) -> None:
        """Replace the whole table. ``staged`` first writes to a staging folder, for plans that
        read the table they replace; ``as_they_lie`` writes rows that ``together`` arranged."""
        if staged:
            df = self.stage(df, table)
        if partition and not as_they_lie:
            df = _by_partition(df, partition)
        writer = df.write.mode("overwrite")
        if partition:
            writer = writer.partitionBy(partition)
        with _unsorted(self.spark):
            writer.parquet(self.path(layer, table))

    def overwrite_partitions(self, df: DataFrame, layer: str, table: str, partition: str,
                             staged: bool = True) -> None:
        """Replace only the partitions present in ``df``; create the table when missing."""
        if staged:
            df = self.stage(df, table)
            df = df if lies_together(df, partition) else _by_partition(df, partition)
        else:
            df = _by_partition(df, partition)
        with _unsorted(self.spark):
            (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(partition).parquet(self.path(layer, table)))

    def replace_partitions(self, df: DataFrame, layer: str, table: str, partition: str, values: list) -> None:
        """Make ``df`` the whole content of the partitions ``values``, which may leave some of them empty."""
        df = self.stage(df, table)
        self.overwrite_partitions(df, layer, table, partition, staged=False)
        filled = {r[0] for r in df.select(partition).distinct().collect()}
        for value in values:
            if value not in filled:
                folder = "__HIVE_DEFAULT_PARTITION__" if value is None else value
                df.limit(0).drop(partition).write.mode("overwrite").parquet(f"{self.path(layer, table)}/{partition}={folder}")

    def append(self, df: DataFrame, layer: str, table: str, partition: str | None = None) -> None:
        writer = df.write.mode("append")
        if partition:
            writer = writer.partitionBy(partition)
        writer.parquet(self.path(layer, table))


#: Files that a partition value may get on average before its rows are brought together.
FILES_PER_VALUE = 4


def lies_together(rows: DataFrame, partition: str) -> bool:
    """Whether the tasks that read ``rows`` from files hold few partition values each, so that writing them as they lie makes few files."""
    files = rows.select(F.spark_partition_id().alias("task"), partition).distinct()
    n = files.agg(F.count(F.lit(1)).alias("files"), F.count_distinct(F.struct(partition)).alias("values")).first()
    return n["files"] <= FILES_PER_VALUE * n["values"]


def together(df: DataFrame, partition: str, source: DataFrame | None = None) -> DataFrame:
    """``df`` with the rows of a partition value brought together, unless they lie so already in ``source``, the files it comes from."""
    return df if source is not None and lies_together(source, partition) else _by_partition(df, partition)


def _by_partition(df: DataFrame, partition: str) -> DataFrame:
    """Rows of a partition value brought together, so that it gets few files; adaptive execution splits a
    value with more rows than one task should write."""
    return df.hint("rebalance", F.col(partition))


def stored_layer_table(spark: SparkSession, root: str, layer: str, table: str) -> DataFrame | None:
    """The stored table ``<root>/<layer>/<table>`` when ``root`` is a warehouse holding it, else None.

    Queries pointed at a warehouse read the layers it already holds instead of deriving them
    again from raw deliveries.
    """
    path = f"{root.rstrip('/')}/{layer}/{table}"
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None
