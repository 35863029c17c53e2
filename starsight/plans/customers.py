"""Customer behaviour over time: cohort retention and purchase intervals.

Both work from the fact's own customer keys (orphans included) and first reduce
the lines to distinct (customer, month) or (customer, day) rows -- at most one
row per customer per calendar period, so even a house account that owns a large
share of all lines contributes a calendar-bounded number of rows to any window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsight.functions import month_diff, month_start
from starsight.sources import Star


def _keyed_dated(star: Star) -> DataFrame:
    return star.sales.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())


def customer_cohort_retention(star: Star) -> DataFrame:
    """Customers grouped by the month of their first order, and how many buy in each later month.

    ``months_since`` counts calendar months from the cohort month; ``retention``
    is the active share of the cohort.
    """
    active = _keyed_dated(star).select("customer_key", month_start("order_date").alias("month")).distinct()
    with_cohort = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_key")))
    counts = with_cohort.groupBy("cohort_month", month_diff("cohort_month", "month").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return (
        counts.withColumn("cohort_size", size)
        .withColumn("retention", F.col("active_customers").cast("double") / F.col("cohort_size"))
        .orderBy("cohort_month", "months_since")
    )


CUSTOMER_COHORT_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
), c AS (SELECT *, min(month) OVER (PARTITION BY customer_key) AS cohort_month FROM a),
g AS (
  SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
         count(*) AS active_customers
  FROM c GROUP BY 1, 2
)
SELECT cohort_month, months_since, active_customers,
       max(CASE WHEN months_since = 0 THEN active_customers END) OVER (PARTITION BY cohort_month) AS cohort_size,
       CAST(active_customers AS DOUBLE) / max(CASE WHEN months_since = 0 THEN active_customers END)
           OVER (PARTITION BY cohort_month) AS retention
FROM g ORDER BY 1, 2
"""


def customer_purchase_intervals(star: Star) -> DataFrame:
    """Per customer key: distinct order days, first and last, and the mean and largest gap in days."""
    days = _keyed_dated(star).select("customer_key", "order_date").distinct()
    gap = F.datediff("order_date", F.lag("order_date").over(Window.partitionBy("customer_key").orderBy("order_date")))
    per_customer = days.withColumn("gap", gap).groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("order_days"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.max("gap").alias("max_gap_days"),
    )
    span = F.datediff("last_order_date", "first_order_date")
    return per_customer.select(
        "customer_key",
        "order_days",
        "first_order_date",
        "last_order_date",
        F.when(F.col("order_days") > 1, span.cast("double") / (F.col("order_days") - 1)).alias("mean_gap_days"),
        "max_gap_days",
    )


CUSTOMER_PURCHASE_INTERVALS_SQL = """
WITH d AS (
  SELECT DISTINCT customer_key, order_date FROM fact_sales
  WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
), g AS (
  SELECT *, CAST(order_date - lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) AS INTEGER) AS gap FROM d
)
SELECT customer_key, count(*) AS order_days, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CASE WHEN count(*) > 1 THEN CAST(max(order_date) - min(order_date) AS DOUBLE) / (count(*) - 1) END AS mean_gap_days,
       max(gap) AS max_gap_days
FROM g GROUP BY customer_key
"""
