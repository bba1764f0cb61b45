"""Jobs and queries: the processed layer, presentation marts, analyses and load checks.

Query functions take ``(spark, root, ...)`` where ``root`` is the folder holding the raw archive
tables (``raw_results.parquet`` and so on); they return lazy DataFrames.
"""
