"""Segmentation: cost bands, customer status, report summaries and RFM scores."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsight.functions import cost_range, customer_status, month_diff
from starsight.operators import materialized, quintile_score, totals_by_dimension, values_below, whole
from starsight.plans.reports import report_customers, report_products
from starsight.sources import Star


def product_cost_ranges(star: Star) -> DataFrame:
    """Products per unit-cost band, counting rows with a name; unknown cost is 'Above 1000'.

    Sorted by the band label as text.
    """
    return (
        star.products.groupBy(cost_range("cost").alias("cost_range"))
        .agg(F.count("product_name").alias("no_of_products"))
        .orderBy("cost_range")
    )


PRODUCT_COST_RANGES_SQL = """
SELECT CASE WHEN cost < 100 THEN 'Below 100' WHEN cost BETWEEN 100 AND 499 THEN '100 - 499'
            WHEN cost BETWEEN 500 AND 1000 THEN '500 - 1000' ELSE 'Above 1000' END AS cost_range,
       count(product_name) AS no_of_products
FROM dim_products GROUP BY 1 ORDER BY 1
"""


def customer_segments(star: Star, min_months: int = 12, vip_spend: int = 5000) -> DataFrame:
    """Customers per status ('VIP', 'Regular', 'New') over all their lines, undated included.

    Spending and first/last order dates are aggregated per customer key before the
    join, so a hot key is reduced map-side. The group of unknown customers gets a
    status but is not counted.
    """
    per_customer = totals_by_dimension(
        star.sales,
        star.customers,
        "customer_key",
        ["customer_key", "first_name", "last_name"],
        [("spending", "sum", "sales_amount"), ("first_order", "min", "order_date"), ("last_order", "max", "order_date")],
    )
    status = customer_status(month_diff("first_order", "last_order"), "spending", min_months, vip_spend)
    return (
        per_customer.groupBy(status.alias("customer_status"))
        .agg(F.count("customer_key").alias("customer_count"))
        .orderBy(F.desc("customer_count"))
    )


CUSTOMER_SEGMENTS_SQL = """
WITH g AS (
  SELECT c.customer_key, c.first_name, c.last_name, sum(f.sales_amount) AS spending,
         date_diff('month', min(f.order_date), max(f.order_date)) AS lifespan
  FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
  GROUP BY 1, 2, 3
)
SELECT CASE WHEN lifespan >= 12 AND spending > 5000 THEN 'VIP'
            WHEN lifespan >= 12 AND spending <= 5000 THEN 'Regular' ELSE 'New' END AS customer_status,
       count(customer_key) AS customer_count
FROM g GROUP BY 1 ORDER BY 2 DESC
"""


def customer_segment_summary(
    star: Star, as_of: dt.date, min_months: int = 12, vip_spend: int = 5000
) -> DataFrame:
    """Customers and sales per (customer_status, age_status) of the customer report."""
    report = report_customers(star, as_of, min_months, vip_spend)
    return (
        report.groupBy("customer_status", "age_status")
        .agg(F.count("customer_key").alias("customers"), F.sum("total_sales").alias("total_sales"))
        .orderBy("customer_status", "age_status")
    )


def product_segment_summary(
    star: Star, as_of: dt.date, bands: Sequence[int | None] = (2430, 459771, 917113)
) -> DataFrame:
    """Products, sales and share of all report sales per revenue segment, largest first."""
    report = report_products(star, as_of, bands)
    summary = report.groupBy("product_segment").agg(
        F.count("product_key").alias("products"), F.sum("total_sales").alias("total_sales")
    )
    overall = F.sum("total_sales").over(whole())
    return summary.withColumn(
        "sales_share", F.when(overall != 0, F.col("total_sales").cast("double") / overall)
    ).orderBy(F.desc("total_sales"))


def rfm_scores(star: Star, as_of: dt.date) -> DataFrame:
    """Recency, frequency and monetary scores from 1 to 5 for every reported customer.

    Each score is ``1 + floor(5 * b / n)``: ``n`` is the number of report rows with
    a customer key and ``b`` the rows that are strictly better placed (a later
    purchase counts as better for recency: rows with greater recency are below;
    fewer orders and lower sales are below for frequency and spending). NULL
    metrics score 1; ties score alike. The counts come from ``values_below``, which
    never gathers all customers into one task.

    The report (one row per customer) is materialized first: the row count and the
    three rankings each read it, and would otherwise each recompute it from the fact.
    """
    report = materialized(report_customers(star, as_of).where(F.col("customer_key").isNotNull()))
    rows = report.select(
        "customer_key",
        "customer_number",
        "customer_name",
        "age",
        "recency",
        "total_orders",
        "total_sales",
        (-F.col("recency")).alias("_neg_recency"),
    )
    n = report.agg(F.count(F.lit(1))).scalar()
    scored = (
        rows.join(values_below(rows, "_neg_recency", "_r_below"), "_neg_recency", "left")
        .join(values_below(rows, "total_orders", "_f_below"), "total_orders", "left")
        .join(values_below(rows, "total_sales", "_m_below"), "total_sales", "left")
    )
    r = quintile_score(F.col("_r_below"), n)
    f = quintile_score(F.col("_f_below"), n)
    m = quintile_score(F.col("_m_below"), n)
    return scored.select(
        "customer_key",
        "customer_number",
        "customer_name",
        "age",
        "recency",
        "total_orders",
        "total_sales",
        r.alias("r_score"),
        f.alias("f_score"),
        m.alias("m_score"),
        F.concat(r.cast("string"), f.cast("string"), m.cast("string")).alias("rfm"),
    )
