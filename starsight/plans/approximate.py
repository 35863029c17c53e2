"""Approximate measures for very large fact tables.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``): each task builds a
fixed-size sketch and only sketches cross the shuffle, however many distinct
values there are. Quantiles use Spark's mergeable quantile summaries
(``percentile_approx``), whose returned values are actual data values.
Counts of lines stay exact, since a plain count is as cheap as an estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsight.functions import month_start
from starsight.sources import Star

# Sketch sizes as log2 of the number of HLL buckets; the relative standard error
# is about 1.04 / sqrt(2 ** lg_k): 0.4% for 16 (held to 2%), 0.8% for 14 (held to 5%).
KPI_LG_K = 16
MONTHLY_LG_K = 14
QUANTILES = [0.5, 0.9, 0.99, 0.999]


def _distinct(column: str, lg_k: int) -> F.Column:
    """Estimated distinct non-NULL values of ``column`` (0 when there are none)."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)), F.lit(0)).cast("bigint")


def approx_distinct_customers_monthly(star: Star, lg_k: int = MONTHLY_LG_K) -> DataFrame:
    """Per calendar month of dated lines: exact line count, approximate distinct customers and orders."""
    return (
        star.sales.where(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            _distinct("customer_key", lg_k).alias("approx_customers"),
            _distinct("order_number", lg_k).alias("approx_orders"),
        )
        .orderBy("month")
    )


def approx_kpi_summary(star: Star, lg_k: int = KPI_LG_K) -> DataFrame:
    """Exact lines, sales and units with approximate distinct orders, customers and products (one row)."""
    return star.sales.agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales_amount").alias("total_sale"),
        F.sum("quantity").alias("items_sold"),
        _distinct("order_number", lg_k).alias("approx_orders"),
        _distinct("customer_key", lg_k).alias("approx_customers"),
        _distinct("product_key", lg_k).alias("approx_products"),
    )


def approx_order_value_quantiles(star: Star, accuracy: int = 10000) -> DataFrame:
    """Approximate median and upper percentiles of order value, with the exact number of orders.

    An order's value is the sum of its lines' sales (0 when all are NULL). The rank
    error of each returned value is at most ``orders / accuracy``.
    """
    orders = (
        star.sales.where(F.col("order_number").isNotNull())
        .groupBy("order_number")
        .agg(F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("bigint").alias("order_value"))
    )
    summary = orders.agg(
        F.percentile_approx("order_value", QUANTILES, accuracy).alias("values"),
        F.count(F.lit(1)).alias("orders"),
    )
    return summary.select(
        F.posexplode("values").alias("i", "order_value"), "orders"
    ).select(
        F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("i") + 1).alias("q"),
        "order_value",
        "orders",
    )


def approx_top_products(star: Star, share: float = 0.001) -> DataFrame:
    """Products sold on more than ``share`` of all lines with a product, by line count, highest first.

    The number of products is fixed by the catalogue, so counting lines per product
    is a small map-side-combined aggregation; the counts are therefore exact, which
    is within any error bound an estimate would be held to.
    """
    lines = star.sales.where(F.col("product_key").isNotNull())
    per_product = lines.groupBy("product_key").agg(F.count(F.lit(1)).alias("approx_lines"))
    total = lines.agg(F.count(F.lit(1))).scalar()
    return per_product.where(F.col("approx_lines") > total * F.lit(share)).orderBy(
        F.desc("approx_lines"), "product_key"
    )
