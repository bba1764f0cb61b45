"""Reading the corpus tables and keeping intermediate results in the shared work folder."""

from __future__ import annotations

import hashlib
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import is_remote

from pitlane.session import work_root

#: The characters that separate words, as a character class body: space, tab, line and page breaks.
WORD_BREAKS = r"\x20\x09-\x0D"
#: The intermediate tables of each thread, oldest first.
_made = threading.local()


def read_corpus(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _scratch(spark: SparkSession) -> str:
    """The database for intermediate tables; its folder lies under ``spark.checkpoint.dir``."""
    root = work_root(spark)
    name = f"corpus_{hashlib.sha256(root.encode()).hexdigest()[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{root}/{name}'")
    return name


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh table under ``spark.checkpoint.dir`` and read it back.

    The rows are computed once however often they are used, generated ids stay fixed, and a lost
    executor takes nothing with it. Executors delete the shuffle files behind a plan once the
    driver's JVM has collected it, which a driver with free memory puts off; asking for it here
    keeps the disk of a long job to what one step needs.
    """
    spark = df.sparkSession
    table = f"{_scratch(spark)}.{label.replace('-', '_')}_{uuid.uuid4().hex[:12]}"
    df.write.format("parquet").saveAsTable(table)
    _made.tables = [*getattr(_made, "tables", []), table]
    if not is_remote():
        spark.sparkContext._jvm.System.gc()
    return spark.table(table)


def settle(label: str, build: Callable[[], DataFrame | tuple[DataFrame, ...]]) -> DataFrame | tuple[DataFrame, ...]:
    """Keep the table or tables that ``build`` returns and drop every other one that it kept on the way."""
    before = getattr(_made, "tables", [])
    made = build()
    on_the_way = _made.tables[len(before):] if hasattr(_made, "tables") else []
    kept = tuple(keep(df, label) for df in (made if isinstance(made, tuple) else (made,)))
    for table in on_the_way:
        kept[0].sparkSession.sql(f"DROP TABLE {table}")
    _made.tables = [*before, *_made.tables[len(before) + len(on_the_way):]]
    return kept if isinstance(made, tuple) else kept[0]


def words_of(text: Column) -> Column:
    """The words of a text as an array; a NULL or blank text has none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{WORD_BREAKS}]+"))


def without_breaks(text: Column) -> Column:
    """The text with every word-separating character deleted; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"[{WORD_BREAKS}]+", "")
