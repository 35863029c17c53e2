"""Top and bottom lists by revenue or order count.

Revenue is the sum of ``sales_amount`` over all lines, undated ones included.
Lists are built from the fact only, so products and customers that never sold
never appear, not even in the "bottom" lists. Ties are broken by the group
columns ascending with NULL first, so each list is repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsight.operators import tasks_for, top_n, top_n_per_group, top_n_ranked, totals_by_dimension, with_dimension
from starsight.sources import Star

_REVENUE = [("revenue", "sum", "sales_amount")]


def _product_revenue(star: Star, by: list[str]) -> DataFrame:
    return totals_by_dimension(star.sales, star.products, "product_key", by, _REVENUE)


def _customer_revenue(star: Star) -> DataFrame:
    return totals_by_dimension(
        star.sales, star.customers, "customer_key", ["customer_id", "first_name", "last_name"], _REVENUE
    )


def _highest(*keys: str) -> list:
    return [F.desc_nulls_last("revenue")] + [F.asc_nulls_first(k) for k in keys]


def _lowest(*keys: str) -> list:
    return [F.asc_nulls_first("revenue")] + [F.asc_nulls_first(k) for k in keys]


def top_products(star: Star, n: int = 5) -> DataFrame:
    """The ``n`` product names with the highest revenue; versions sharing a name pool."""
    return top_n(_product_revenue(star, ["product_name"]), _highest("product_name"), n)


def top_products_ranked(star: Star, n: int = 5) -> DataFrame:
    """``top_products`` with its 1-based position ``rank``."""
    return top_n_ranked(_product_revenue(star, ["product_name"]), _highest("product_name"), n, "rank")


def bottom_products(star: Star, n: int = 5) -> DataFrame:
    """The ``n`` product names with the lowest revenue among those that sold."""
    return top_n(_product_revenue(star, ["product_name"]), _lowest("product_name"), n)


def top_subcategories(star: Star, n: int = 5) -> DataFrame:
    """The ``n`` subcategories with the highest revenue."""
    return top_n(_product_revenue(star, ["subcategory"]), _highest("subcategory"), n)


def bottom_subcategories(star: Star, n: int = 5) -> DataFrame:
    """The ``n`` subcategories with the lowest revenue among those that sold."""
    return top_n(_product_revenue(star, ["subcategory"]), _lowest("subcategory"), n)


def top_customers(star: Star, n: int = 10) -> DataFrame:
    """The ``n`` customers (customer_id and names of the customer row) with the highest revenue."""
    return top_n(_customer_revenue(star), _highest("customer_id", "first_name", "last_name"), n)


def top_customers_ranked(star: Star, n: int = 10) -> DataFrame:
    """``top_customers`` with its 1-based position ``customer_rank``."""
    return top_n_ranked(
        _customer_revenue(star), _highest("customer_id", "first_name", "last_name"), n, "customer_rank"
    )


def customers_fewest_orders(star: Star, n: int = 3) -> DataFrame:
    """The ``n`` buying customers with the fewest distinct orders.

    A group (customer_id, first_name, last_name) may span several customer keys
    (all unmatched lines form one group), so orders are counted from distinct
    (customer_key, order_number) pairs, which the fact is reduced to before the join.
    Pairs are dealt to tasks of bounded size.
    """
    tasks = tasks_for(star.sales)
    pairs = star.sales.select("customer_key", "order_number").repartition(tasks, "customer_key", "order_number").distinct()
    group = ["customer_id", "first_name", "last_name"]
    joined = with_dimension(pairs, star.customers, "customer_key", group).select(*group, "order_number")
    once = joined.repartition(tasks, *group, "order_number").distinct()
    counted = once.groupBy(*group).agg(F.count("order_number").alias("no_of_orders"))
    order = [F.asc("no_of_orders")] + [F.asc_nulls_first(k) for k in ("customer_id", "first_name", "last_name")]
    return top_n(counted, order, n)


def top_products_per_category(star: Star, n: int = 3) -> DataFrame:
    """Within each category, the ``n`` product names with the highest revenue and their position."""
    revenue = _product_revenue(star, ["category", "product_name"])
    ranked = top_n_per_group(revenue, ["category"], _highest("product_name"), n, "product_rank")
    return ranked.select("category", "product_rank", "product_name", "revenue").orderBy(
        F.asc_nulls_first("category"), "product_rank"
    )


_PRODUCT_REVENUE_SQL = """
SELECT p.{by} AS {by}, CAST(sum(f.sales_amount) AS BIGINT) AS revenue
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY p.{by}
"""

TOP_PRODUCTS_SQL = (
    _PRODUCT_REVENUE_SQL.format(by="product_name") + "ORDER BY revenue DESC NULLS LAST, product_name NULLS FIRST LIMIT 5"
)
TOP_PRODUCTS_RANKED_SQL = (
    "SELECT product_name, revenue, CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, "
    "product_name NULLS FIRST) AS INTEGER) AS rank FROM (" + TOP_PRODUCTS_SQL + ")"
)
BOTTOM_PRODUCTS_SQL = (
    _PRODUCT_REVENUE_SQL.format(by="product_name") + "ORDER BY revenue ASC NULLS FIRST, product_name NULLS FIRST LIMIT 5"
)
TOP_SUBCATEGORIES_SQL = (
    _PRODUCT_REVENUE_SQL.format(by="subcategory") + "ORDER BY revenue DESC NULLS LAST, subcategory NULLS FIRST LIMIT 5"
)
BOTTOM_SUBCATEGORIES_SQL = (
    _PRODUCT_REVENUE_SQL.format(by="subcategory") + "ORDER BY revenue ASC NULLS FIRST, subcategory NULLS FIRST LIMIT 5"
)

_CUSTOMER_REVENUE_SQL = """
SELECT c.customer_id, c.first_name, c.last_name, CAST(sum(f.sales_amount) AS BIGINT) AS revenue
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.customer_id, c.first_name, c.last_name
ORDER BY revenue DESC NULLS LAST, customer_id NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST
LIMIT 10
"""
TOP_CUSTOMERS_SQL = _CUSTOMER_REVENUE_SQL
TOP_CUSTOMERS_RANKED_SQL = (
    "SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, customer_id NULLS FIRST, "
    "first_name NULLS FIRST, last_name NULLS FIRST) AS INTEGER) AS customer_rank FROM ("
    + _CUSTOMER_REVENUE_SQL
    + ")"
)

CUSTOMERS_FEWEST_ORDERS_SQL = """
SELECT c.customer_id, c.first_name, c.last_name, count(DISTINCT f.order_number) AS no_of_orders
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.customer_id, c.first_name, c.last_name
ORDER BY no_of_orders, customer_id NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST
LIMIT 3
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH r AS (
  SELECT p.category, p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS revenue
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  GROUP BY p.category, p.product_name
), ranked AS (
  SELECT category, CAST(row_number() OVER (PARTITION BY category
           ORDER BY revenue DESC NULLS LAST, product_name NULLS FIRST) AS INTEGER) AS product_rank,
         product_name, revenue
  FROM r
)
SELECT * FROM ranked WHERE product_rank <= 3 ORDER BY category NULLS FIRST, product_rank
"""
