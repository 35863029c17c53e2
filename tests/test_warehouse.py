"""Loads, merges, views, history slices and the analysis suite, run against a scratch catalog."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from starsight import jobs
from starsight.plans import exploration
from starsight.sinks import suite
from starsight.sources import Star, landing, read_star, read_table
from tests.compare import assert_same, duck

AS_OF = dt.date(2025, 1, 1)


def _db() -> str:
    return "t_" + uuid.uuid4().hex[:10]


def _multiset(df):
    return sorted((tuple((v is None, v if v is not None else 0) for v in r) for r in df.collect()))


def test_landing_parsing_matches_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        lines = read_table(spark, folder, "landing_lines")
        con = duck(folder)
        assert_same(landing.load_customers(lines), con, landing.LOAD_CUSTOMERS_SQL)
        assert_same(landing.load_products(lines), con, landing.LOAD_PRODUCTS_SQL)
        assert_same(landing.load_sales(lines), con, landing.LOAD_SALES_SQL)
        assert_same(landing.rejected_lines(lines), con, landing.REJECTED_LINES_SQL)


def test_parsing_rules_on_built_lines(spark):
    # Made-up delivery lines exercising each acceptance rule.
    header = "order_number,product_key,customer_key,order_date,shipping_date,due_date,sales_amount,quantity,price"
    rows = [
        ("pos/sales_1.csv", 1, header),
        ("pos/sales_1.csv", 2, "SO1, 7 ,11000,2024-01-31,2024-02-01,2024-02-12,10,1,10\r"),
        ("pos/sales_1.csv", 3, "\r"),
        ("pos/sales_1.csv", 4, "SO2,N/A,11000,2024-01-31,,,10,1,10"),
        ("pos/sales_1.csv", 5, "SO3,7,11000,2024-02-30,,,10,1,10"),
        ("pos/sales_1.csv", 6, "SO4,7,11000,31.12.2024,,,10,1,10"),
        ("pos/sales_1.csv", 7, "SO5,7,11000,,,,10,256,10"),
        ("pos/sales_1.csv", 8, "SO6,7,11000,,,,9999999999,1,10"),
        ("pos/sales_1.csv", 9, "SO7,7,11000,,,,10,1,10,"),
        ("pos/sales_1.csv", 10, '"SO8",7,,,,,,0,'),
        ("other/x.csv", 2, "whatever"),
    ]
    lines = spark.createDataFrame(
        [(f, n, t, dt.datetime(2025, 1, 1)) for f, n, t in rows],
        "file_name string, line_no bigint, line string, received_at timestamp",
    )
    loaded = landing.load_sales(lines).orderBy("order_number").collect()
    assert [r.order_number for r in loaded] == ['"SO8"', "SO1"]
    assert loaded[1].product_key == 7 and loaded[1].price == 10
    assert loaded[0].customer_key is None and loaded[0].quantity == 0
    rejected = sorted(r.line_no for r in landing.rejected_lines(lines).collect())
    assert rejected == [4, 5, 6, 7, 8, 9]


def test_suite_redoes_only_what_failed_and_then_everything(spark, sf0001, monkeypatch):
    db, calls = _db(), []
    star = read_star(spark, sf0001)
    broken = [True]

    def failing(s):
        calls.append("failing")
        if broken[0]:
            raise RuntimeError("planned")
        return exploration.kpi_measures(s)

    def working(s):
        calls.append("working")
        return s.sales.select("order_number")

    monkeypatch.setattr(suite, "suite_analyses", lambda as_of: {"failing": failing, "working": working})
    with pytest.raises(RuntimeError, match="planned"):
        suite.run_analysis_suite(star, AS_OF, db)
    broken[0] = False
    lines = star.sales.count()
    assert dict(suite.run_analysis_suite(star, AS_OF, db).collect()) == {"failing": 7, "working": lines}
    assert sorted(calls) == ["failing", "failing", "working"]
    few = Star(star.sales.limit(5), star.customers, star.products)
    assert dict(suite.run_analysis_suite(few, AS_OF, db).collect()) == {"failing": 7, "working": 5}


def test_jobs_run_end_to_end(spark, sf0001):
    assert jobs.load_warehouse(spark, sf0001, database=_db()).count() == 3
    assert jobs.publish_report_views(spark, sf0001, database=_db(), as_of=AS_OF).count() == 2


def test_integrity_checks_are_recorded_and_enforced(spark, sf0001):
    from starsight.sinks.quality import IntegrityCheckFailed, record_integrity_checks

    db = _db()
    star = read_star(spark, sf0001)
    stored = record_integrity_checks(star, db, fail_on=[])
    assert stored.count() == 10
    failing = [r.check_name for r in stored.where("NOT passed").collect()]
    if failing:
        with pytest.raises(IntegrityCheckFailed):
            record_integrity_checks(star, db, fail_on=[failing[0]])
        # the failed run's results were still stored
        assert spark.table(f"{db}.integrity_check_history").count() == 20
