"""Row-level results: order lines with all their details, and customers without personal details once inactive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsight.functions import full_name, month_diff, year_start
from starsight.operators import looked_up
from starsight.sources import CUSTOMERS, PRODUCTS, SALES, Star

PERSONAL = ["customer_number", "first_name", "last_name"]


def _one_row_per_key(dim: DataFrame, columns: list[str]) -> DataFrame:
    """``dim`` with the greatest row of each key, compared column by column; the key, its first column, is called ``_key``."""
    key = columns[0]
    return dim.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.max(F.struct(*columns)).alias("_row")).select("_key", "_row.*")


def wide_sales_table(star: Star) -> DataFrame:
    """Every order line once, with the details of its customer and its product.

    Of a key with several dimension rows the greatest counts, column by column. Lines whose key is NULL or unknown
    stay, with NULL details and a blank name. Lines are not sorted, whatever the size of the other tables.
    """
    customers = _one_row_per_key(star.customers, CUSTOMERS.schema.names).select(
        F.col("_key").alias("_customer"), "customer_number", full_name("first_name", "last_name").alias("customer_name"), "country", "gender", "birthdate"
    )
    products = _one_row_per_key(star.products, PRODUCTS.schema.names).select(F.col("_key").alias("_product"), "product_name", "category", "subcategory", "cost")
    customers, products = looked_up(customers, star.customers.count()), looked_up(products, star.products.count())
    joined = star.sales.join(customers, F.col("customer_key") == F.col("_customer"), "left").join(products, F.col("product_key") == F.col("_product"), "left")
    details = ["customer_number", F.coalesce("customer_name", F.lit(" ")).alias("customer_name"), "country", "gender", "birthdate"]
    return joined.select(*SALES.schema.names, *details, "product_name", "category", "subcategory", "cost")


def inactive_customers(star: Star, keep_months: int = 24, as_of: dt.date | None = None) -> DataFrame:
    """Keys of customers who last ordered, or were last created, over ``keep_months`` calendar months before ``as_of``.

    ``as_of`` defaults to the latest order date. Customers without any date are not inactive.
    """
    today = star.sales.agg(F.max("order_date")).scalar() if as_of is None else F.lit(as_of)
    ordered = star.sales.groupBy("customer_key").agg(F.max("order_date").alias("active"))
    active = ordered.unionByName(star.customers.select("customer_key", F.col("create_date").alias("active")))
    last = active.where("customer_key is not null").groupBy("customer_key").agg(F.max("active").alias("active"))
    return last.where(month_diff("active", today) > keep_months).select("customer_key")


def without_personal_details(customers: DataFrame, inactive: DataFrame) -> DataFrame:
    """``customers`` in which rows of ``inactive`` keys lose number and names, and keep only the year of birth."""
    marked = customers.join(inactive.withColumn("_inactive", F.lit(True)), "customer_key", "left")
    erased = {c: F.when(F.col("_inactive").isNull(), F.col(c)).alias(c) for c in PERSONAL}
    erased["birthdate"] = F.when(F.col("_inactive"), year_start("birthdate")).otherwise(F.col("birthdate")).alias("birthdate")
    return marked.select(*[erased.get(c, F.col(c)) for c in customers.columns])


WIDE_SALES_TABLE_SQL = """
WITH c AS (
  SELECT * FROM dim_customers QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY customer_id DESC NULLS LAST,
    customer_number DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, country DESC NULLS LAST,
    marital_status DESC NULLS LAST, gender DESC NULLS LAST, birthdate DESC NULLS LAST, create_date DESC NULLS LAST) = 1
), p AS (
  SELECT * FROM dim_products QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY product_id DESC NULLS LAST,
    product_number DESC NULLS LAST, product_name DESC NULLS LAST, category_id DESC NULLS LAST, category DESC NULLS LAST,
    subcategory DESC NULLS LAST, maintenance DESC NULLS LAST, cost DESC NULLS LAST, product_line DESC NULLS LAST, start_date DESC NULLS LAST) = 1
)
SELECT f.*, customer_number, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS customer_name, country, gender, birthdate,
       product_name, category, subcategory, cost
FROM fact_sales f LEFT JOIN c ON f.customer_key = c.customer_key LEFT JOIN p ON f.product_key = p.product_key
"""

ERASE_INACTIVE_CUSTOMERS_SQL = """
WITH a AS (SELECT customer_key, order_date AS day FROM fact_sales UNION ALL SELECT customer_key, create_date FROM dim_customers),
today AS (SELECT coalesce(CAST(getvariable('as_of') AS DATE), max(order_date)) AS today FROM fact_sales),
old AS (
  SELECT customer_key FROM a, today WHERE customer_key IS NOT NULL GROUP BY customer_key, today
  HAVING 12 * (year(today) - year(max(day))) + month(today) - month(max(day)) > 24
)
SELECT c.customer_key, customer_id, CASE WHEN old.customer_key IS NULL THEN customer_number END AS customer_number,
       CASE WHEN old.customer_key IS NULL THEN first_name END AS first_name, CASE WHEN old.customer_key IS NULL THEN last_name END AS last_name,
       country, marital_status, gender,
       CASE WHEN old.customer_key IS NULL THEN birthdate ELSE CAST(date_trunc('year', birthdate) AS DATE) END AS birthdate, create_date
FROM dim_customers c LEFT JOIN old ON c.customer_key = old.customer_key
"""
