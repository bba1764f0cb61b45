"""Driver ratings and groupings: head-to-head ranking, teammate components, distinct-driver
estimates, lap-time quantiles and a top-ten finish model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.operators.graph import components_by_membership, finishing_order_rank
from pitlane.operators.ranking import rank_within
from pitlane.plans.processed import processed


def _results_with_year(spark: SparkSession, root: str) -> DataFrame:
    races = processed(spark, root, "races").select("race_id", "race_year")
    return processed(spark, root, "results").join(races, "race_id")


def head_to_head_rank(spark: SparkSession, root: str, damping: float = 0.85) -> DataFrame:
    """Random-walk importance of drivers over "finished ahead of" edges, with its rank."""
    rows = processed(spark, root, "results").filter(F.col("position").isNotNull() & F.col("driver_id").isNotNull())
    scores = finishing_order_rank(rows, "race_id", "driver_id", "position", damping)
    return rank_within(scores, [], [F.col("score").desc()], "score_rank")


def teammate_components(spark: SparkSession, root: str) -> DataFrame:
    """Drivers grouped into components linked by sharing a team in a race; smallest id labels it."""
    res = processed(spark, root, "results").filter(F.col("driver_id").isNotNull())
    members = res.filter(F.col("constructor_id").isNotNull()).select("race_id", "constructor_id", "driver_id")
    labels = components_by_membership(members, ["race_id", "constructor_id"], "driver_id")
    everyone = res.select("driver_id").distinct()
    labelled = everyone.join(labels, "driver_id", "left") \
        .select("driver_id", F.coalesce("component", "driver_id").alias("component"))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("driver_id", "component", "size")


def approx_drivers_per_season(spark: SparkSession, root: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct drivers per season from mergeable HLL sketches, beside exact starts.

    The sketch keeps exact coupon lists while a season's distinct count is small (so small counts
    come out exact) and has about 0.8% relative standard error at ``lg_config_k`` 14 beyond that.
    Sketches merge, so per-delivery sketches could be combined without rescanning.
    """
    agg = _results_with_year(spark, root).groupBy("race_year").agg(
        F.hll_sketch_agg("driver_id", lg_config_k).alias("sketch"), F.count(F.lit(1)).alias("starts"))
    return agg.select("race_year", F.hll_sketch_estimate("sketch").cast("bigint").alias("drivers_est"), "starts")


def lap_time_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile lap time per circuit (rank error ≤ n/accuracy)."""
    laps = processed(spark, root, "lap_times").filter(F.col("milliseconds").isNotNull())
    races = processed(spark, root, "races").select("race_id", "circuit_id")
    q = F.percentile_approx("milliseconds", [0.1, 0.5, 0.9], accuracy)
    return laps.join(races, "race_id").groupBy("circuit_id").agg(F.count(F.lit(1)).alias("laps"), q.alias("q")) \
        .select("circuit_id", "laps", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


def _prior_rate(df: DataFrame, key: str, name: str) -> DataFrame:
    """Per (key, season): top-ten rate and entries over all earlier seasons only."""
    per = df.groupBy(key, "race_year").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("k"))
    before = Window.partitionBy(key).orderBy("race_year").rowsBetween(Window.unboundedPreceding, -1)
    return per.select(key, "race_year",
                      F.coalesce(F.sum("n").over(before), F.lit(0)).alias(f"{name}_prior_n"),
                      (F.sum("k").over(before) / F.sum("n").over(before)).alias(f"{name}_prior_rate"))


def top_ten_finish_model(spark: SparkSession, root: str, last_training_season: int = 2019,
                         first_scored: int = 2020, last_scored: int = 2024) -> DataFrame:
    """Logistic regression of a top-ten finish on pre-race facts; scores held-out recent seasons.

    Features: grid slot, qualifying position, season, constructor id (one-hot) and the driver's and
    team's top-ten rates from earlier seasons. Results of the scored rows are never features.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    res = _results_with_year(spark, root).withColumn(
        "label", F.coalesce(F.col("position").between(1, 10), F.lit(False)).cast("double"))
    q = processed(spark, root, "qualifying").groupBy("race_id", "driver_id").agg(
        F.min_by("position", "qualify_id").alias("quali"))
    rows = res.join(q, ["race_id", "driver_id"], "left") \
        .join(_prior_rate(res, "driver_id", "driver"), ["driver_id", "race_year"], "left") \
        .join(_prior_rate(res, "constructor_id", "team"), ["constructor_id", "race_year"], "left")
    feats = rows.select(
        "result_id", "race_id", "race_year", "label",
        F.coalesce(F.col("constructor_id").cast("string"), F.lit("none")).alias("team"),
        F.coalesce(F.when(F.col("grid") > 0, F.col("grid")), F.lit(40)).cast("double").alias("grid_f"),
        F.coalesce(F.col("grid") == 0, F.lit(True)).cast("double").alias("pit_start"),
        F.coalesce("quali", F.lit(40)).cast("double").alias("quali_f"),
        F.col("quali").isNull().cast("double").alias("no_quali"),
        F.col("race_year").cast("double").alias("season"),
        F.coalesce("driver_prior_rate", F.lit(0.0)).alias("driver_rate"),
        F.log1p(F.coalesce("driver_prior_n", F.lit(0))).alias("driver_exp"),
        F.coalesce("team_prior_rate", F.lit(0.0)).alias("team_rate"),
        F.log1p(F.coalesce("team_prior_n", F.lit(0))).alias("team_exp"))
    train = feats.filter(F.col("race_year") <= last_training_season)
    score = feats.filter(F.col("race_year").between(first_scored, last_scored))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="team", outputCol="team_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["team_idx"], outputCols=["team_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["grid_f", "pit_start", "quali_f", "no_quali", "season", "driver_rate", "driver_exp",
                                   "team_rate", "team_exp", "team_vec"], outputCol="features"),
        # Every step of the fit adds up one sum per team; a deep tree adds them on the executors and leaves few for the driver.
        LogisticRegression(maxIter=100, regParam=0.01, elasticNetParam=0.0, aggregationDepth=8),
    ])
    model = pipeline.fit(train)
    return model.transform(score).select("result_id", "race_id",
                                         vector_to_array("probability")[1].alias("p_top_ten"))
