"""Data-quality checks on the star schema, run before reports are trusted.

Fact-side checks are evaluated in a single pass over the fact table. Orphan
checks first reduce the fact to one row per distinct key with its line count
(map-side partial aggregation, so a hot key costs one row per task), then
anti-join those keys against the dimension's distinct keys. Lines are dealt to tasks
by key and order first, so that no task meets more keys when there are more customers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsight.operators import tasks_for
from starsight.sources import Star

CHECK_NAMES = [
    "null_customer_key",
    "null_product_key",
    "orphan_customer_key",
    "orphan_product_key",
    "undated_line",
    "ship_before_order",
    "amount_mismatch",
    "negative_amount",
    "duplicate_customer_key",
    "duplicate_product_key",
]


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _orphan_keys(facts: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Per non-NULL fact key absent from the dimension: lines, sales and order-date range."""
    per_key = (
        facts.where(F.col(key).isNotNull())
        .repartition(tasks_for(facts), key, "order_number")
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("sales_amount").alias("total_sales"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    dim_keys = dim.select(key).where(F.col(key).isNotNull()).distinct()
    return per_key.join(dim_keys, key, "left_anti")


def _duplicate_rows(dim: DataFrame, key: str) -> Column:
    repeated = dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return repeated.agg(F.coalesce(F.sum("n"), F.lit(0))).scalar()


def check_star_integrity(star: Star) -> DataFrame:
    """One row per check: ``check_name``, ``failing_rows`` (every failing row counts) and ``passed``."""
    s = star.sales
    amount = F.col("sales_amount").cast("bigint")
    expected = F.col("price").cast("bigint") * F.col("quantity").cast("bigint")
    orphan_customers = _orphan_keys(s, star.customers, "customer_key").agg(F.coalesce(F.sum("lines"), F.lit(0))).scalar()
    orphan_products = _orphan_keys(s, star.products, "product_key").agg(F.coalesce(F.sum("lines"), F.lit(0))).scalar()
    counts = s.agg(
        _count_if(F.col("customer_key").isNull()).alias("null_customer_key"),
        _count_if(F.col("product_key").isNull()).alias("null_product_key"),
        _count_if(F.col("order_date").isNull()).alias("undated_line"),
        _count_if(F.col("shipping_date") < F.col("order_date")).alias("ship_before_order"),
        _count_if(amount != expected).alias("amount_mismatch"),
        _count_if(F.col("sales_amount") < 0).alias("negative_amount"),
    ).select(
        "*",
        orphan_customers.alias("orphan_customer_key"),
        orphan_products.alias("orphan_product_key"),
        _duplicate_rows(star.customers, "customer_key").alias("duplicate_customer_key"),
        _duplicate_rows(star.products, "product_key").alias("duplicate_product_key"),
    )
    typed = counts.select(*[F.col(c).cast("bigint").alias(c) for c in CHECK_NAMES])
    return typed.unpivot([], CHECK_NAMES, "check_name", "failing_rows").withColumn(
        "passed", F.col("failing_rows") == 0
    )


def unmatched_keys(star: Star) -> DataFrame:
    """Fact keys that no dimension row matches, with the lines and sales they carry."""
    columns = ["dimension", "key", "lines", "total_sales", "first_order_date", "last_order_date"]
    customers = _orphan_keys(star.sales, star.customers, "customer_key").select(
        F.lit("customer").alias("dimension"), F.col("customer_key").alias("key"), *columns[2:]
    )
    products = _orphan_keys(star.sales, star.products, "product_key").select(
        F.lit("product").alias("dimension"), F.col("product_key").alias("key"), *columns[2:]
    )
    return customers.unionByName(products).orderBy("dimension", F.desc("lines"), "key")


CHECK_STAR_INTEGRITY_SQL = """
WITH f AS (
  SELECT count(*) FILTER (WHERE customer_key IS NULL) AS null_customer_key,
         count(*) FILTER (WHERE product_key IS NULL) AS null_product_key,
         count(*) FILTER (WHERE customer_key IS NOT NULL AND customer_key NOT IN
             (SELECT customer_key FROM dim_customers WHERE customer_key IS NOT NULL)) AS orphan_customer_key,
         count(*) FILTER (WHERE product_key IS NOT NULL AND product_key NOT IN
             (SELECT product_key FROM dim_products WHERE product_key IS NOT NULL)) AS orphan_product_key,
         count(*) FILTER (WHERE order_date IS NULL) AS undated_line,
         count(*) FILTER (WHERE shipping_date < order_date) AS ship_before_order,
         count(*) FILTER (WHERE CAST(sales_amount AS BIGINT) <> CAST(price AS BIGINT) * quantity) AS amount_mismatch,
         count(*) FILTER (WHERE sales_amount < 0) AS negative_amount
  FROM fact_sales
), d AS (
  SELECT (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM dim_customers WHERE customer_key IS NOT NULL
            GROUP BY customer_key HAVING count(*) > 1)) AS duplicate_customer_key,
         (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM dim_products WHERE product_key IS NOT NULL
            GROUP BY product_key HAVING count(*) > 1)) AS duplicate_product_key
), u AS (
  UNPIVOT (SELECT * FROM f, d) ON COLUMNS(*) INTO NAME check_name VALUE failing_rows
)
SELECT check_name, CAST(failing_rows AS BIGINT) AS failing_rows, failing_rows = 0 AS passed FROM u
"""

UNMATCHED_KEYS_SQL = """
SELECT 'customer' AS dimension, customer_key AS key, count(*) AS lines,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date
FROM fact_sales WHERE customer_key IS NOT NULL
  AND customer_key NOT IN (SELECT customer_key FROM dim_customers WHERE customer_key IS NOT NULL)
GROUP BY customer_key
UNION ALL
SELECT 'product', product_key, count(*), CAST(sum(sales_amount) AS BIGINT), min(order_date), max(order_date)
FROM fact_sales WHERE product_key IS NOT NULL
  AND product_key NOT IN (SELECT product_key FROM dim_products WHERE product_key IS NOT NULL)
GROUP BY product_key
ORDER BY dimension, lines DESC, key
"""
