"""Trends over time, running totals, year-over-year comparisons and shares.

All period analyses read dated order lines only. They aggregate to calendar
periods first (map-side partial aggregation, so a busy day or a hot customer
costs nothing extra); windows then run over those periods, whose number is set by
the calendar rather than by the size of the fact table. Comparisons per product
or category window over (year, group) rows partitioned by the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsight.functions import (
    int_avg,
    int_div,
    month_name,
    month_start,
    percent_label,
    sign_status,
    weekday_name,
    year_start,
    year_text,
)
from starsight.operators import running, tasks_for, totals_by_dimension, whole, with_dimension
from starsight.sources import Star


def _dated(star: Star) -> DataFrame:
    return star.sales.where(F.col("order_date").isNotNull())


def _sales_by(star: Star, period: Column, name: str, measure: str) -> DataFrame:
    return _dated(star).groupBy(period.alias(name)).agg(F.sum("sales_amount").alias(measure))


def sales_by_year(star: Star) -> DataFrame:
    """Sales per calendar year (year as four-digit text), oldest first."""
    return _sales_by(star, year_text("order_date"), "year", "sales_performance").orderBy("year")


def sales_by_month_name(star: Star) -> DataFrame:
    """Sales per month of the year pooled over all years (seasonality), highest first."""
    return _sales_by(star, month_name("order_date"), "month", "sales_performance").orderBy(
        F.desc("sales_performance")
    )


def sales_by_weekday(star: Star) -> DataFrame:
    """Sales per weekday pooled over all weeks, highest first."""
    return _sales_by(star, weekday_name("order_date"), "day", "sales_performance").orderBy(
        F.desc("sales_performance")
    )


def monthly_sales(star: Star) -> DataFrame:
    """Sales per calendar month (first day of the month); months without lines are absent."""
    return _sales_by(star, month_start("order_date"), "order_date", "total_sales").orderBy("order_date")


def running_sales_monthly(star: Star) -> DataFrame:
    """Monthly sales with a running total from the first month on."""
    monthly = _sales_by(star, month_start("order_date"), "order_date", "total_sales")
    return monthly.withColumn("running_total", F.sum("total_sales").over(running("order_date"))).orderBy(
        "order_date"
    )


def running_sales_yearly(star: Star) -> DataFrame:
    """Yearly sales (dated 1 January) with a running total that accumulates across years."""
    yearly = _sales_by(star, year_start("order_date"), "order_date", "total_sales")
    return yearly.withColumn("running_total", F.sum("total_sales").over(running("order_date"))).orderBy(
        "order_date"
    )


def running_average_price(star: Star) -> DataFrame:
    """Monthly sales and truncated mean line price, with running figures.

    ``running_average`` is a running *sum* of the monthly average prices, kept as
    the report defines it; ``moving_average_price`` is the truncated running mean
    of those monthly averages.
    """
    monthly = _dated(star).groupBy(month_start("order_date").alias("order_date")).agg(
        F.sum("sales_amount").alias("total_sales"),
        int_avg("price").alias("average_price"),
    )
    w = running("order_date")
    return monthly.select(
        "order_date",
        "total_sales",
        "average_price",
        F.sum("total_sales").over(w).alias("running_total"),
        F.sum("average_price").over(w).alias("running_average"),
        int_div(F.sum("average_price").over(w), F.count("average_price").over(w)).alias("moving_average_price"),
    ).orderBy("order_date")


def _yearly_comparison(star: Star, group: str) -> DataFrame:
    """Yearly sales per product attribute ``group`` against its mean year and previous selling year."""
    yearly = totals_by_dimension(
        _dated(star),
        star.products,
        "product_key",
        [group],
        [("current_sale", "sum", "sales_amount")],
        fact_by=[F.year("order_date").alias("order_year")],
    )
    all_years = whole(group)
    previous = Window.partitionBy(group).orderBy("order_year")
    compared = yearly.select(
        "order_year",
        group,
        "current_sale",
        int_div(F.sum("current_sale").over(all_years), F.count("current_sale").over(all_years)).alias("avg_sale"),
        F.lag("current_sale", 1, 0).over(previous).alias("previous_year_sales"),
    )
    return compared.select(
        "order_year",
        group,
        "current_sale",
        "avg_sale",
        (F.col("current_sale") - F.col("avg_sale")).alias("avg_diff"),
        sign_status(F.col("current_sale") - F.col("avg_sale"), "Above Average", "Below Average", "Average").alias(
            "avg_status"
        ),
        F.col("previous_year_sales").cast("bigint").alias("previous_year_sales"),
        (F.col("current_sale") - F.col("previous_year_sales")).alias("previous_year_sales_diff"),
        sign_status(
            F.col("current_sale") - F.col("previous_year_sales"),
            "Sale Increase",
            "Sale Decrease",
            "No increase or decrease",
        ).alias("previous_year_sales_status"),
    ).orderBy(F.asc_nulls_first(group), "order_year")


def product_yearly_performance(star: Star) -> DataFrame:
    """Each product name's yearly sales against its own mean year and its previous selling year.

    The previous year is the nearest earlier year with sales (0 before the first),
    so a first year with sales is a 'Sale Increase'.
    """
    return _yearly_comparison(star, "product_name")


def category_yearly_growth(star: Star) -> DataFrame:
    """As ``product_yearly_performance``, per category."""
    return _yearly_comparison(star, "category")


def category_contribution(star: Star) -> DataFrame:
    """Each category's sales and its share of all sales as text ('81.1%'), largest first.

    No date filter. The share is NULL when overall sales are 0 or NULL.
    """
    by_category = totals_by_dimension(
        star.sales, star.products, "product_key", ["category"], [("category_sales", "sum", "sales_amount")]
    )
    return _with_share(by_category, "overall_sales", []).orderBy(F.desc("category_sales"))


def category_yearly_contribution(star: Star) -> DataFrame:
    """Each category's share of the sales of every year, to follow the mix over time."""
    by_year = totals_by_dimension(
        _dated(star),
        star.products,
        "product_key",
        ["category"],
        [("category_sales", "sum", "sales_amount")],
        fact_by=[F.year("order_date").alias("order_year")],
    )
    shared = _with_share(by_year, "year_sales", ["order_year"])
    return shared.select(
        "order_year", "category", "category_sales", "year_sales", "category_contribution"
    ).orderBy("order_year", F.desc("category_sales"))


def _with_share(df: DataFrame, total_name: str, partition: list[str]) -> DataFrame:
    total = F.sum("category_sales").over(whole(*partition))
    share = F.when(F.col(total_name) != 0, F.col("category_sales").cast("double") / F.col(total_name) * 100)
    return df.withColumn(total_name, total).withColumn("category_contribution", percent_label(share))


def country_monthly_sales(star: Star) -> DataFrame:
    """Monthly sales, units and distinct orders per customer country.

    The fact is reduced to (customer_key, month, order_number) rows with their sums
    before the join, and to (month, country, order_number) rows after it, which keeps the distinct
    order count exact when several keys share a country. Both are dealt to tasks of bounded size.
    """
    tasks = tasks_for(star.sales)
    sums = [F.sum("sales_amount").alias("sales_amount"), F.sum("quantity").alias("quantity")]
    lines = _dated(star).select("customer_key", month_start("order_date").alias("month"), "order_number", "sales_amount", "quantity")
    per_order = lines.repartition(tasks, "customer_key", "month", "order_number").groupBy("customer_key", "month", "order_number").agg(*sums)
    joined = with_dimension(per_order, star.customers, "customer_key", ["country"])
    once = joined.repartition(tasks, "month", "country", "order_number").groupBy("month", "country", "order_number").agg(*sums)
    return (
        once.groupBy("month", "country")
        .agg(
            F.sum("sales_amount").alias("total_sales"),
            F.sum("quantity").alias("total_quantity"),
            F.count("order_number").alias("total_orders"),
        )
        .orderBy("month", F.asc_nulls_first("country"))
    )


SALES_BY_YEAR_SQL = """
SELECT strftime(order_date, '%Y') AS year, CAST(sum(sales_amount) AS BIGINT) AS sales_performance
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""
SALES_BY_MONTH_NAME_SQL = """
SELECT strftime(order_date, '%B') AS month, CAST(sum(sales_amount) AS BIGINT) AS sales_performance
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 2 DESC
"""
SALES_BY_WEEKDAY_SQL = """
SELECT strftime(order_date, '%A') AS day, CAST(sum(sales_amount) AS BIGINT) AS sales_performance
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 2 DESC
"""
MONTHLY_SALES_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_date, CAST(sum(sales_amount) AS BIGINT) AS total_sales
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""
RUNNING_SALES_MONTHLY_SQL = """
SELECT order_date, total_sales,
       CAST(sum(total_sales) OVER (ORDER BY order_date ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_total
FROM (""" + MONTHLY_SALES_SQL.replace("ORDER BY 1", "") + """) ORDER BY order_date
"""
RUNNING_SALES_YEARLY_SQL = """
SELECT order_date, total_sales,
       CAST(sum(total_sales) OVER (ORDER BY order_date ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_total
FROM (SELECT CAST(date_trunc('year', order_date) AS DATE) AS order_date,
             CAST(sum(sales_amount) AS BIGINT) AS total_sales
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1) ORDER BY order_date
"""
RUNNING_AVERAGE_PRICE_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_date,
         CAST(sum(sales_amount) AS BIGINT) AS total_sales,
         CAST(sum(price) AS BIGINT) // count(price) AS average_price
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
)
SELECT order_date, total_sales, average_price,
  CAST(sum(total_sales) OVER w AS BIGINT) AS running_total,
  CAST(sum(average_price) OVER w AS BIGINT) AS running_average,
  CAST(sum(average_price) OVER w AS BIGINT) // count(average_price) OVER w AS moving_average_price
FROM m WINDOW w AS (ORDER BY order_date ROWS UNBOUNDED PRECEDING)
ORDER BY order_date
"""

_YEARLY_COMPARISON_SQL = """
WITH y AS (
  SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.{g} AS {g},
         CAST(sum(f.sales_amount) AS BIGINT) AS current_sale
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2
), c AS (
  SELECT order_year, {g}, current_sale,
    CAST(sum(current_sale) OVER (PARTITION BY {g}) AS BIGINT) // count(current_sale) OVER (PARTITION BY {g}) AS avg_sale,
    CAST(lag(current_sale, 1, 0) OVER (PARTITION BY {g} ORDER BY order_year) AS BIGINT) AS previous_year_sales
  FROM y
)
SELECT order_year, {g}, current_sale, avg_sale, current_sale - avg_sale AS avg_diff,
  CASE WHEN current_sale - avg_sale > 0 THEN 'Above Average'
       WHEN current_sale - avg_sale < 0 THEN 'Below Average' ELSE 'Average' END AS avg_status,
  previous_year_sales, current_sale - previous_year_sales AS previous_year_sales_diff,
  CASE WHEN current_sale - previous_year_sales > 0 THEN 'Sale Increase'
       WHEN current_sale - previous_year_sales < 0 THEN 'Sale Decrease'
       ELSE 'No increase or decrease' END AS previous_year_sales_status
FROM c ORDER BY {g} NULLS FIRST, order_year
"""
PRODUCT_YEARLY_PERFORMANCE_SQL = _YEARLY_COMPARISON_SQL.replace("{g}", "product_name")
CATEGORY_YEARLY_GROWTH_SQL = _YEARLY_COMPARISON_SQL.replace("{g}", "category")

_SHARE_TEXT_SQL = """CASE WHEN {total} <> 0 AND category_sales IS NOT NULL THEN
    regexp_replace(CAST(CAST(round(CAST(category_sales AS DOUBLE) / {total} * 100, 1) AS DECIMAL(38,1)) AS VARCHAR), '\\.0$', '') || '%'
  END"""

CATEGORY_CONTRIBUTION_SQL = """
WITH c AS (
  SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS category_sales
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1
), t AS (SELECT *, CAST(sum(category_sales) OVER () AS BIGINT) AS overall_sales FROM c)
SELECT category, category_sales, overall_sales, """ + _SHARE_TEXT_SQL.format(total="overall_sales") + """ AS category_contribution
FROM t ORDER BY category_sales DESC
"""

CATEGORY_YEARLY_CONTRIBUTION_SQL = """
WITH c AS (
  SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.category,
         CAST(sum(f.sales_amount) AS BIGINT) AS category_sales
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2
), t AS (SELECT *, CAST(sum(category_sales) OVER (PARTITION BY order_year) AS BIGINT) AS year_sales FROM c)
SELECT order_year, category, category_sales, year_sales, """ + _SHARE_TEXT_SQL.format(total="year_sales") + """ AS category_contribution
FROM t ORDER BY order_year, category_sales DESC
"""

COUNTRY_MONTHLY_SALES_SQL = """
SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS month, c.country,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT f.order_number) AS total_orders
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
WHERE f.order_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST
"""
