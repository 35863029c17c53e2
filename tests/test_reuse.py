"""Materializing a shared intermediate: same rows, lineage cut from the source files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from starsight.operators import materialized


def test_materialized_keeps_rows_and_stops_reading_the_source(spark, scratch_dir):
    path = os.path.join(scratch_dir, "lines")
    rows = [(1, "a", 10), (1, "a", 10), (2, None, 5), (None, "b", None), (3, "c", -4)]
    spark.createDataFrame(rows, "k bigint, name string, amount int").write.parquet(path)
    totals = spark.read.parquet(path).groupBy("k", "name").agg(F.sum("amount").alias("amount"))

    stored = materialized(totals)

    assert sorted(stored.collect(), key=repr) == sorted(totals.collect(), key=repr)
    plan = stored.groupBy().agg(F.sum("amount"))._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan
    assert sorted(stored.where(F.col("amount") > 0).collect(), key=repr) == sorted(
        [r for r in totals.collect() if r.amount is not None and r.amount > 0], key=repr
    )
