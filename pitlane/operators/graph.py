"""Graph algorithms as iterative DataFrame jobs: connected components over group membership and
a stationary random-walk ranking over finishing order.

Neither materialises pairs within a group: membership edges link each member to its group, and
the ranking pushes score mass through a per-race suffix sum over finishing positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.operators.changes import SENT_KEYS
from pitlane.session import ensure_checkpoint_dir


def components_by_membership(members: DataFrame, group_cols: list[str], node_col: str) -> DataFrame:
    """Connected components of nodes linked by sharing a group.

    ``members`` holds (group..., node) rows. Labels start as the node id; each round a group takes
    the smallest label among its members and each node the smallest label among its groups,
    until nothing changes. The result labels every node with the smallest node id of its
    component: (node, component).
    """
    ensure_checkpoint_dir(members.sparkSession)
    m = members.select(*group_cols, node_col).distinct().checkpoint()
    labels = m.select(node_col).distinct().withColumn("component", F.col(node_col)).checkpoint()
    while True:
        group_label = m.join(labels, node_col).groupBy(*group_cols).agg(F.min("component").alias("g"))
        proposed = m.join(group_label, group_cols).groupBy(node_col).agg(F.min("g").alias("p"))
        new = labels.join(proposed, node_col, "left").select(
            node_col, F.least("component", F.coalesce("p", "component")).alias("component")).checkpoint()
        changed = new.join(labels.withColumnRenamed("component", "old"), node_col) \
            .filter(F.col("component") != F.col("old")).limit(1).count()
        labels = new
        if not changed:
            return labels


#: Rows of the finishing order that one task works on in every round.
ROWS_PER_TASK = 100_000


def _checkpoint_in_place(df: DataFrame) -> DataFrame:
    """A checkpoint that Spark knows the partitioning of, so that later steps by the same column need no shuffle.

    An adaptive plan may still change its partitioning while it runs and therefore promises none.
    """
    conf, name = df.sparkSession.conf, "spark.sql.adaptive.enabled"
    before = conf.get(name)
    try:
        conf.set(name, "false")
        return df.checkpoint()
    finally:
        conf.set(name, before)


def finishing_order_rank(rows: DataFrame, race_col: str, node_col: str, position_col: str,
                         damping: float = 0.85, tol: float = 1e-12) -> DataFrame:
    """Stationary vector of the random walk that follows "finished behind" edges.

    From driver b the walk moves to a driver a with probability proportional to w(b, a), the
    number of races where a finished ahead of b, with probability ``damping``; otherwise (and
    always from a driver nobody beat) it jumps uniformly. Per race, the mass b sends to every
    driver ahead of it is score(b) / W(b) with W(b) = total drivers ahead of b over all races, so
    a driver receives the suffix sum of that quantity over the drivers behind it.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    cls = rows.groupBy(race_col, node_col).agg(F.min(position_col).alias("pos")).checkpoint()
    # Races lie in the order of their ids and stay where they are in every round. Drivers start in races of a few
    # years, so the sums that a task sends on are few.
    tasks = min(1 + cls.count() // ROWS_PER_TASK, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ahead = F.rank().over(Window.partitionBy(race_col).orderBy("pos")) - 1
    cls = _checkpoint_in_place(cls.repartitionByRange(tasks, race_col).withColumn("ahead", ahead))
    scores = cls.groupBy(node_col).agg(F.sum("ahead").cast("double").alias("w")).checkpoint()
    n = scores.count()
    scores = scores.withColumn("score", F.lit(1.0 / n))
    dangling = scores.filter("w = 0").count() / n
    behind = Window.partitionBy(race_col).orderBy("pos").rangeBetween(1, Window.unboundedFollowing)
    while True:
        send = scores.select(node_col, F.when(F.col("w") > 0, F.col("score") / F.col("w")).otherwise(0.0).alias("x"))
        received = cls.join(F.broadcast(send) if n <= SENT_KEYS else send, node_col) \
            .withColumn("recv", F.coalesce(F.sum("x").over(behind), F.lit(0.0))).groupBy(node_col).agg(F.sum("recv").alias("recv"))
        base = (1.0 - damping) / n + damping * dangling / n
        new = scores.withColumnRenamed("score", "old").join(received, node_col, "left").select(
            node_col, "w", "old", (F.lit(base) + F.lit(damping) * F.coalesce("recv", F.lit(0.0))).alias("score")).checkpoint()
        # One pass gives both the change since the last round and the next round's dangling mass.
        delta, dangling = new.agg(F.sum(F.abs(F.col("score") - F.col("old"))),
                                  F.coalesce(F.sum(F.when(F.col("w") == 0, F.col("score"))), F.lit(0.0))).first()
        scores = new.drop("old")
        # Every round shrinks the change by the damping, so this ends for any damping below 1.
        if delta < tol:
            return scores.select(node_col, "score")
