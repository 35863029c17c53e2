"""Grouping by keys that are nearly as many as the lines takes more tasks, not larger ones, when lines are added."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsight.operators import spread
from starsight.plans import  quality, records, trends
from starsight.sources import Star
from starsight.sources.schemas import TABLE_SCHEMAS


def _star(spark, lines: int) -> Star:
    """``lines`` order lines, each of its own order; every third customer is unknown."""
    day = dt.date(2024, 5, 1)
    tables = {
        "fact_sales": [(f"SO{i}", i % 4, i % 3, day, day, day, 10, 1, 10) for i in range(lines)],
        "dim_customers": [(k, k, f"C{k}", "A", "B", "Norway", None, None, day, day) for k in range(2)],
        "dim_products": [(k, k, f"P{k}", f"p{k}", "X", "x", "y", "No", 5, "L", day) for k in range(4)],
    }
    return Star(*[spark.createDataFrame(rows, TABLE_SCHEMAS[name]) for name, rows in tables.items()])


def _reports(star: Star) -> DataFrame:
    """A stored report of every customer, older than the orders."""
    return star.customers.select("customer_key", F.lit(dt.date(2023, 12, 31)).alias("snapshot_date"), F.lit("New").alias("customer_status"))


def test_orders_of_a_country_count_once(spark, monkeypatch):
    monkeypatch.setattr(spread, "LINES_PER_TASK", 10)
    star = _star(spark, 300)
    rows = trends.country_monthly_sales(star.__class__(star.sales.unionByName(star.sales), star.customers, star.products)).collect()
    assert [(r["country"], r["total_sales"], r["total_orders"]) for r in rows] == [(None, 2000, 100), ("Norway", 4000, 200)]


def test_tasks_get_larger_before_there_are_too_many(spark, monkeypatch):
    monkeypatch.setattr(spread, "LINES_PER_TASK", 1)
    monkeypatch.setattr(spread, "MOST_LINES", 2)
    assert [spread.tasks_for(spark.range(lines)) for lines in (150, 300, 600)] == [150, 200, 300]


def test_lines_are_not_sorted_to_find_their_details(spark, monkeypatch):
    monkeypatch.setattr(spread, "SMALL_TABLE", 1)
    wide = records.wide_sales_table(_star(spark, 30))
    plan = wide._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ShuffledHashJoin") == 2 and "SortMergeJoin" not in plan
    assert wide.groupBy("customer_number").count().orderBy("customer_number").collect() == [(None, 10), ("C0", 10), ("C1", 10)]
