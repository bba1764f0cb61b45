"""Ranking, standings and dominance operators.

Ranks are computed without funnelling a whole group into one task: rows are range-partitioned
on (group, order), so one group may span many tasks while equal sort keys share a task. Each
task ranks its slice locally; a small per-(task, group) count table supplies the offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlane.session import ensure_checkpoint_dir


def _num_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def rank_within(df: DataFrame, by: list[str], order: list[Column], name: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """SQL ``RANK()`` over ``PARTITION BY by ORDER BY order``: ties share a rank, the next skips.

    Rows are range-partitioned on (by, order): equal sort keys land in one task, and one group
    may span many tasks. Each task ranks its slice; the count of a group's rows in earlier tasks
    is the offset. The per-(task, group) count table is small, and it is the only side that
    moves for the final join. With ``by`` empty this is a global rank that still uses every task.
    """
    n = num_partitions or _num_partitions(df)
    pid, grp = "__rank_pid", "__rank_group"
    group_key = F.to_json(F.struct(*[F.col(c) for c in by])) if by else F.lit("")
    # The range bounds come from a sample whose outcome depends on row order, so the partitioned
    # rows are checkpointed once: the local ranks and the counts behind the offsets must both see
    # the same split, also when a task is retried.
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in by], *order) \
        .withColumns({pid: F.spark_partition_id(), grp: group_key}).checkpoint()
    local = ranged.withColumn("__local_rank", F.rank().over(Window.partitionBy(pid, grp).orderBy(*order)))
    counts = local.groupBy(pid, grp).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(grp).orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(pid, grp, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    joined = local.join(offsets, [pid, grp])
    return joined.select(*df.columns, (F.col("__offset") + F.col("__local_rank")).cast("int").alias(name))


def top_k_with_ties(df: DataFrame, order_col: str, k: int, descending: bool = True) -> DataFrame:
    """Rows whose ``RANK()`` by ``order_col`` is at most ``k`` (more than k rows when tied).

    A row has rank ≤ k exactly when its value is at least the k-th best value, which a
    distributed top-k (per-task top k, then merge) finds without a global sort.
    """
    ordered = F.col(order_col).desc() if descending else F.col(order_col).asc()
    kth = df.select(order_col).filter(F.col(order_col).isNotNull()).orderBy(ordered).limit(k)
    if descending:
        threshold = kth.agg(F.min(order_col)).scalar()
        return df.filter(F.col(order_col) >= threshold)
    threshold = kth.agg(F.max(order_col)).scalar()
    return df.filter(F.col(order_col) <= threshold)


def standings(df: DataFrame, group_cols: list[str], year_col: str = "race_year",
              points_col: str = "points", position_col: str = "position") -> DataFrame:
    """Season table: summed points (double, NULL when all NULL), wins, and rank by points then wins."""
    agg = df.groupBy(year_col, *group_cols).agg(
        F.sum(F.col(points_col).cast("double")).alias("total_points"),
        F.count_if(F.col(position_col) == 1).alias("wins"),
    )
    return rank_within(agg, [year_col], [F.col("total_points").desc_nulls_last(), F.col("wins").desc_nulls_last()])


def dominance(df: DataFrame, group_cols: list[str], min_races: int, score_col: str = "calculated_points",
              sort: bool = True) -> DataFrame:
    """Count, total and mean of a finishing score per group, kept at ``min_races`` rows or more."""
    out = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum(score_col).cast("bigint").alias("total_points"),
        F.avg(score_col).cast("double").alias("avg_points"),
    ).filter(F.col("total_races") >= min_races)
    return out.orderBy(F.col("avg_points").desc()) if sort else out
