"""pitlane: batch and streaming analytics for motor-racing results archives on Apache Spark.

Raw deliveries (dated CSV/JSON drops, or the same rows as Parquet tables) are loaded into a
processed layer with lineage columns and keyed upserts, then into presentation marts (race
results, season standings, dominance scores) and analyses. Every job is a composition of
DataFrame operations, so Catalyst plans it and it scales with the cluster.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
