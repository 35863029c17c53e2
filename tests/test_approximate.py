"""Approximate measures stay inside their error bounds against exact DuckDB counts."""

from __future__ import annotations

import pytest

from starsight.plans import approximate
from starsight.sources import read_star
from tests.compare import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_distinct_customers_monthly(spark, folder):
    got = {r.month: r for r in approximate.approx_distinct_customers_monthly(read_star(spark, folder)).collect()}
    exact = duck(folder).execute(
        "SELECT CAST(date_trunc('month', order_date) AS DATE), count(*), count(DISTINCT customer_key), "
        "count(DISTINCT order_number) FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for month, lines, customers, orders in exact:
        row = got[month]
        assert row.lines == lines
        assert abs(row.approx_customers - customers) <= 0.05 * customers
        assert abs(row.approx_orders - orders) <= 0.05 * orders


def test_kpi_summary(spark, folder):
    row = approximate.approx_kpi_summary(read_star(spark, folder)).first()
    lines, sales, qty, orders, customers, products = duck(folder).execute(
        "SELECT count(*), sum(sales_amount), sum(quantity), count(DISTINCT order_number), "
        "count(DISTINCT customer_key), count(DISTINCT product_key) FROM fact_sales"
    ).fetchone()
    assert (row.lines, row.total_sale, row.items_sold) == (lines, sales, qty)
    for est, true in ((row.approx_orders, orders), (row.approx_customers, customers), (row.approx_products, products)):
        assert abs(est - true) <= 0.02 * true


def test_order_value_quantiles(spark, folder):
    rows = approximate.approx_order_value_quantiles(read_star(spark, folder)).collect()
    values = [
        v
        for (v,) in duck(folder).execute(
            "SELECT coalesce(sum(sales_amount), 0) FROM fact_sales WHERE order_number IS NOT NULL "
            "GROUP BY order_number ORDER BY 1"
        ).fetchall()
    ]
    n = len(values)
    assert sorted(r.q for r in rows) == approximate.QUANTILES
    for r in rows:
        assert r.orders == n
        ranks = [i + 1 for i, v in enumerate(values) if v == r.order_value]
        assert ranks and any(abs(k - r.q * n) <= 0.01 * n for k in ranks)


def test_top_products(spark, folder):
    share = 0.001
    got = {r.product_key: r.approx_lines for r in approximate.approx_top_products(read_star(spark, folder), share).collect()}
    counts = dict(
        duck(folder).execute("SELECT product_key, count(*) FROM fact_sales WHERE product_key IS NOT NULL GROUP BY 1").fetchall()
    )
    total = sum(counts.values())
    for p, f in counts.items():
        if f > share * total:
            assert p in got
        if f < share * total / 2:
            assert p not in got
    for p, est in got.items():
        assert abs(est - counts[p]) <= 0.0005 * total
