"""Streaming jobs: final results equal the batch definitions, across stops and restarts.

Input files are delivered in several parts, in shuffled order, with a run after
each part, so late lines and restarts from checkpoints are both exercised.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starsight.plans import exploration
from starsight.sources import landing, read_star, read_table
from starsight.streaming import jobs as streams
from starsight.streaming.state import stream_root
from tests.compare import assert_same, duck

MONTHLY_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_date, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       count(*) AS lines FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
"""
DAILY_SQL = """
SELECT order_date, product_key, count(*) AS lines, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2
"""
CUSTOMERS_SQL = """
SELECT customer_key, count(*) AS lines, count(DISTINCT order_number) AS total_orders,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY 1
"""


def _split(spark, source, folder, name, parts):
    """Write ``source`` into ``parts`` shuffled files under ``folder``; return their paths in delivery order."""
    shuffled = source.withColumn("_part", F.pmod(F.xxhash64(*source.columns), F.lit(parts)))
    paths = []
    for i in range(parts):
        staged = tempfile.mkdtemp(prefix="starsight-part-")
        shuffled.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(staged)
        [f] = [x for x in os.listdir(staged) if x.endswith(".parquet")]
        paths.append((os.path.join(staged, f), os.path.join(folder, f"{name}_{i:03d}.parquet")))
    return paths


def _deliver(path_pair):
    src, dst = path_pair
    with open(src, "rb") as a, open(dst, "wb") as b:
        b.write(a.read())


@pytest.fixture(scope="module")
def delivered(spark, sf001):
    folder = tempfile.mkdtemp(prefix="starsight-stream-")
    parts = _split(spark, read_table(spark, sf001, "fact_sales"), folder, "fact_sales", 3)
    return folder, parts


def _run_in_parts(spark, delivered, job, run):
    folder, parts = delivered
    root = stream_root(spark, job, folder + "/" + job)
    out = None
    for part in parts:
        if not os.path.exists(part[1]):
            _deliver(part)
        out = run(streams.read_fact_stream(spark, folder, max_files=1), root)
    again = run(streams.read_fact_stream(spark, folder), root)
    return out, again


def test_monthly_sales_stream(spark, sf001, delivered):
    out, again = _run_in_parts(spark, delivered, "monthly", lambda s, r: streams.monthly_sales_stream(spark, s, r))
    assert_same(out, duck(sf001), MONTHLY_SQL)
    assert_same(again, duck(sf001), MONTHLY_SQL)


def test_daily_product_sales_stream(spark, sf001, delivered):
    out, _ = _run_in_parts(spark, delivered, "daily", lambda s, r: streams.daily_product_sales_stream(spark, s, r))
    assert_same(out, duck(sf001), DAILY_SQL)
    slices = [f for f in out.inputFiles() if "/order_date=2023-05-05/" in f]
    assert slices and all("/order_date=" in f for f in out.inputFiles())


def test_customer_totals_stream(spark, sf001, delivered):
    out, again = _run_in_parts(spark, delivered, "customers", lambda s, r: streams.customer_totals_stream(spark, s, r))
    assert_same(out, duck(sf001), CUSTOMERS_SQL)
    assert_same(again, duck(sf001), CUSTOMERS_SQL)


def test_kpi_summary_stream(spark, sf001, delivered):
    star = read_star(spark, sf001)
    out, _ = _run_in_parts(
        spark, delivered, "kpi", lambda s, r: streams.kpi_summary_stream(spark, s, star.customers, star.products, r)
    )
    assert_same(out, duck(sf001), exploration.KPI_SUMMARY_SQL)


def test_load_sales_stream(spark, sf001):
    folder = tempfile.mkdtemp(prefix="starsight-landing-")
    parts = _split(spark, read_table(spark, sf001, "landing_lines"), folder, "landing_lines", 3)
    root = stream_root(spark, "load_sales", folder)
    for part in parts:
        _deliver(part)
        out = streams.load_sales_stream(spark, streams.read_landing_stream(spark, folder, max_files=1), root)
    out = streams.load_sales_stream(spark, streams.read_landing_stream(spark, folder), root)
    assert_same(out, duck(sf001), landing.LOAD_SALES_SQL)


def test_streams_read_tables_stored_as_folders(spark, sf001):
    folder = tempfile.mkdtemp(prefix="starsight-folders-")
    for name in ("fact_sales", "landing_lines"):
        read_table(spark, sf001, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    star = read_star(spark, sf001)
    facts, root = streams.read_fact_stream(spark, folder), stream_root(spark, "folders", folder)
    assert_same(streams.monthly_sales_stream(spark, facts, root), duck(sf001), MONTHLY_SQL)
    assert_same(streams.kpi_summary_stream(spark, facts, star.customers, star.products, root), duck(sf001), exploration.KPI_SUMMARY_SQL)
    assert_same(streams.load_sales_stream(spark, streams.read_landing_stream(spark, folder), root), duck(sf001), landing.LOAD_SALES_SQL)


def test_loading_before_any_file_arrives(spark):
    folder = tempfile.mkdtemp(prefix="starsight-empty-")
    out = streams.load_sales_stream(spark, streams.read_landing_stream(spark, folder), stream_root(spark, "empty", folder))
    assert out.count() == 0
