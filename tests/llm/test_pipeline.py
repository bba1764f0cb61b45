"""The corpus pipeline on odd documents."""

from pyspark.sql import functions as F

import corpus_pipeline
from pitlane.llm.membership import split_by_membership
from pitlane.llm.quality_rules import judge, measure
from pitlane.llm.tables import keep
from tests.llm.rows import no_documents, odd_documents


def test_stages_keep_columns_and_take_effect(spark):
    docs = odd_documents(spark)
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = keep(stage(spark, docs, ""), "stage")
        counts.append(docs.count())
        assert name == "token ids" or docs.columns == columns
    # The texts without enough words go first, then a copy and a near copy.
    assert counts[1] < counts[0] and counts[2] == counts[1] - 1 and counts[3] == counts[2] - 1
    assert docs.filter("n_tokens = 0").isEmpty()


def test_quality_rules_run_without_python_on_the_executors(spark, capsys):
    docs = odd_documents(spark)
    kept = corpus_pipeline.drop_low_quality(spark, docs, "")
    kept.explain()
    assert "EvalPython" not in capsys.readouterr().out
    measured = {(r.doc_id, r.text) for r in judge(measure(docs)).filter("kept").collect()}
    assert measured and {(r.doc_id, r.text) for r in kept.collect()} == measured


def test_membership_loses_no_row(spark):
    docs = spark.range(2000).withColumn("id", F.when(F.col("id") != 7, F.col("id")))
    rows = docs.filter("id % 3 = 0 or id is null")
    maybe, others = split_by_membership(docs, rows, ["id"])
    assert maybe.count() + others.count() == 2000
    assert rows.exceptAll(maybe).isEmpty() and others.filter("id % 3 = 0 or id is null").isEmpty()
    assert maybe.count() < 700


def test_no_documents(spark):
    docs = no_documents(spark)
    for _, stage in corpus_pipeline.STAGES:
        docs = keep(stage(spark, docs, ""), "stage")
    assert docs.isEmpty()
