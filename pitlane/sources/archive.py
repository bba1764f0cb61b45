"""Read raw deliveries from a Parquet archive: one table per dataset, facts stamped with file_date.

The archive holds every delivery; a fact row's ``file_date`` names the dated delivery folder it
arrived in. Dimensions are full snapshots. Filters on ``file_date`` reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlane.sources.schemas import DATASETS


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Any table of the archive folder as stored."""
    return spark.read.parquet(table_path(root, table))


def read_raw(spark: SparkSession, root: str, dataset: str, file_date: str | None = None,
             up_to: str | None = None, file_dates: list[str] | None = None) -> DataFrame:
    """One raw dataset with its declared schema (plus ``file_date`` for facts).

    For a fact, ``file_date`` keeps one delivery, ``file_dates`` several, and ``up_to`` every delivery up to that date.
    """
    spec = DATASETS[dataset]
    schema = spec.schema
    if spec.fact:
        schema = T.StructType(schema.fields + [T.StructField("file_date", T.StringType(), True)])
    df = spark.read.schema(schema).parquet(table_path(root, spec.raw_table))
    if spec.fact:
        if file_date is not None:
            df = df.filter(F.col("file_date") == file_date)
        if file_dates is not None:
            df = df.filter(F.col("file_date").isin(file_dates))
        if up_to is not None:
            df = df.filter(F.col("file_date") <= up_to)
    return df


def delivery_dates(spark: SparkSession, root: str, datasets=("results", "pit_stops", "lap_times", "qualifying"),
                   up_to: str | None = None) -> DataFrame:
    """Distinct delivery dates over the given fact datasets, as a one-column DataFrame."""
    frames = [read_raw(spark, root, d, up_to=up_to).select("file_date") for d in datasets]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()
