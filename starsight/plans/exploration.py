"""Exploration, headline KPIs and measures by dimension.

All of them read the star schema as it is: repeated dimension rows count each
time, NULL is a group of its own and text compares exactly (see the ``_ci``
variants for case- and trailing-space-insensitive grouping).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsight.functions import fold_key, int_avg, year_diff
from starsight.operators import tasks_for, totals_by_dimension
from starsight.sources import Star


def distinct_countries(star: Star) -> DataFrame:
    """Distinct customer countries, NULL included; 'Spain' and 'spain' are two rows."""
    return star.customers.select("country").distinct()


DISTINCT_COUNTRIES_SQL = "SELECT DISTINCT country FROM dim_customers"


def product_hierarchy(star: Star) -> DataFrame:
    """Distinct (category, subcategory, product_name) combinations of the catalogue."""
    return star.products.select("category", "subcategory", "product_name").distinct()


PRODUCT_HIERARCHY_SQL = "SELECT DISTINCT category, subcategory, product_name FROM dim_products"


def order_date_range(star: Star) -> DataFrame:
    """First and last order date and the calendar years between them (one row)."""
    return star.sales.agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    ).withColumn("years_of_sale", year_diff("first_order_date", "last_order_date"))


ORDER_DATE_RANGE_SQL = """
SELECT min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CAST(year(max(order_date)) - year(min(order_date)) AS INTEGER) AS years_of_sale
FROM fact_sales
"""


def customer_age_range(star: Star, as_of: dt.date) -> DataFrame:
    """Oldest and youngest stored birthdates and their ages (calendar years crossed) on ``as_of``.

    Placeholder and future birthdates are taken as stored, so an age can be negative.
    """
    return star.customers.agg(
        F.min("birthdate").alias("oldest_birthdate"),
        F.max("birthdate").alias("youngest_birthdate"),
    ).select(
        "oldest_birthdate",
        year_diff("oldest_birthdate", as_of).alias("oldest_age"),
        "youngest_birthdate",
        year_diff("youngest_birthdate", as_of).alias("youngest_age"),
    )


CUSTOMER_AGE_RANGE_SQL = """
SELECT min(birthdate) AS oldest_birthdate,
       CAST(year(coalesce(getvariable('as_of'), current_date)) - year(min(birthdate)) AS INTEGER) AS oldest_age,
       max(birthdate) AS youngest_birthdate,
       CAST(year(coalesce(getvariable('as_of'), current_date)) - year(max(birthdate)) AS INTEGER) AS youngest_age
FROM dim_customers
"""

# Headline measures: output column and its label in the name/value list.
KPI_LABELS = [
    ("total_sale", "Total Sales"),
    ("items_sold", "Items Sold"),
    ("average_price", "Average Price"),
    ("total_orders", "Total Orders"),
    ("total_product_number", "Total Number of Products"),
    ("total_customer_number", "Total Number of Customers"),
    ("customers_that_placed_order", "Total Number of Customers that placed orders"),
]


def kpi_summary(star: Star) -> DataFrame:
    """The seven headline measures as one row.

    Sales, units and mean line price (truncated) come from one pass over the fact,
    distinct orders from another; product and customer counts from the dimensions; buying customers
    are dimension rows whose key occurs in the fact (a semi-join against the fact's
    distinct keys, so each key crosses the shuffle once per task at most). Order and
    dimension figures enter as scalar subqueries.
    """
    s, c, p = star.sales, star.customers, star.products
    products = p.agg(F.count("product_key")).scalar()
    customers = c.agg(F.count("customer_key")).scalar()
    buyer_keys = s.select("customer_key").where(F.col("customer_key").isNotNull()).distinct()
    buyers = c.join(buyer_keys, "customer_key", "left_semi").agg(F.count(F.lit(1))).scalar()
    # Order numbers compress best in the order of the lines, so they are dealt out before repeats go.
    orders = s.select("order_number").repartition(tasks_for(s), "order_number").distinct().agg(F.count("order_number")).scalar()
    return s.agg(
        F.sum("sales_amount").alias("total_sale"),
        F.sum("quantity").alias("items_sold"),
        int_avg("price").alias("average_price"),
    ).select(
        "*",
        orders.alias("total_orders"),
        products.alias("total_product_number"),
        customers.alias("total_customer_number"),
        buyers.alias("customers_that_placed_order"),
    )


KPI_SUMMARY_SQL = """
SELECT CAST(sum(sales_amount) AS BIGINT) AS total_sale,
       CAST(sum(quantity) AS BIGINT) AS items_sold,
       CAST(sum(price) AS BIGINT) // count(price) AS average_price,
       count(DISTINCT order_number) AS total_orders,
       (SELECT count(product_key) FROM dim_products) AS total_product_number,
       (SELECT count(customer_key) FROM dim_customers) AS total_customer_number,
       (SELECT count(*) FROM dim_customers
         WHERE customer_key IN (SELECT customer_key FROM fact_sales)) AS customers_that_placed_order
FROM fact_sales
"""


def kpi_measures(star: Star) -> DataFrame:
    """The headline measures as seven (measure_name, measure_value) rows."""
    labelled = kpi_summary(star).select(*[F.col(c).cast("bigint").alias(label) for c, label in KPI_LABELS])
    return labelled.unpivot([], [label for _, label in KPI_LABELS], "measure_name", "measure_value")


KPI_MEASURES_SQL = (
    "WITH k AS (" + KPI_SUMMARY_SQL + ")\n"
    + "\nUNION ALL\n".join(f"SELECT '{label}' AS measure_name, {c} AS measure_value FROM k" for c, label in KPI_LABELS)
)


def kpi_by_year(star: Star) -> DataFrame:
    """Headline measures per calendar year of dated order lines; fact keys as they are."""
    return (
        star.sales.where(F.col("order_date").isNotNull())
        .groupBy(F.year("order_date").alias("order_year"))
        .agg(
            F.sum("sales_amount").alias("total_sale"),
            F.sum("quantity").alias("items_sold"),
            int_avg("price").alias("average_price"),
            F.count_distinct("order_number").alias("total_orders"),
            F.count_distinct("customer_key").alias("buying_customers"),
            F.count_distinct("product_key").alias("products_sold"),
        )
        .orderBy("order_year")
    )


KPI_BY_YEAR_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(sum(sales_amount) AS BIGINT) AS total_sale,
       CAST(sum(quantity) AS BIGINT) AS items_sold,
       CAST(sum(price) AS BIGINT) // count(price) AS average_price,
       count(DISTINCT order_number) AS total_orders,
       count(DISTINCT customer_key) AS buying_customers,
       count(DISTINCT product_key) AS products_sold
FROM fact_sales WHERE order_date IS NOT NULL
GROUP BY 1 ORDER BY 1
"""


def customers_by_country(star: Star) -> DataFrame:
    """Customers (rows with a key) per country, largest first."""
    return (
        star.customers.groupBy("country")
        .agg(F.count("customer_key").alias("total_customers"))
        .orderBy(F.desc("total_customers"))
    )


CUSTOMERS_BY_COUNTRY_SQL = """
SELECT country, count(customer_key) AS total_customers FROM dim_customers
GROUP BY country ORDER BY total_customers DESC
"""


def customers_by_country_ci(star: Star) -> DataFrame:
    """Customers per country, comparing names without regard to case or trailing spaces.

    ``country_key`` is the folded name ('Spain ', 'SPAIN' and 'spain' give 'spain').
    """
    return (
        star.customers.groupBy(fold_key("country").alias("country_key"))
        .agg(F.count("customer_key").alias("total_customers"))
        .orderBy(F.desc("total_customers"))
    )


CUSTOMERS_BY_COUNTRY_CI_SQL = """
SELECT lower(rtrim(country, ' ')) AS country_key, count(customer_key) AS total_customers
FROM dim_customers GROUP BY 1 ORDER BY total_customers DESC
"""


def customers_by_gender(star: Star) -> DataFrame:
    """Customers (rows with a key) per recorded gender, largest first."""
    return (
        star.customers.groupBy("gender")
        .agg(F.count("customer_key").alias("total_customers"))
        .orderBy(F.desc("total_customers"))
    )


CUSTOMERS_BY_GENDER_SQL = """
SELECT gender, count(customer_key) AS total_customers FROM dim_customers
GROUP BY gender ORDER BY total_customers DESC
"""


def products_by_category(star: Star) -> DataFrame:
    """Products per category, counting rows with a name (every version counts)."""
    return (
        star.products.groupBy("category")
        .agg(F.count("product_name").alias("total_products"))
        .orderBy(F.desc("total_products"))
    )


PRODUCTS_BY_CATEGORY_SQL = """
SELECT category, count(product_name) AS total_products FROM dim_products
GROUP BY category ORDER BY total_products DESC
"""


def avg_cost_by_category(star: Star) -> DataFrame:
    """Truncated mean unit cost per category over every product row with a cost."""
    return (
        star.products.groupBy("category")
        .agg(int_avg("cost").alias("avg_cost"))
        .orderBy(F.desc("avg_cost"))
    )


AVG_COST_BY_CATEGORY_SQL = """
SELECT category, CAST(sum(cost) AS BIGINT) // count(cost) AS avg_cost FROM dim_products
GROUP BY category ORDER BY avg_cost DESC
"""


def revenue_by_category(star: Star) -> DataFrame:
    """Sales revenue per product category, highest first; unmatched lines form the NULL category."""
    return totals_by_dimension(
        star.sales, star.products, "product_key", ["category"], [("total_revenue", "sum", "sales_amount")]
    ).orderBy(F.desc("total_revenue"))


REVENUE_BY_CATEGORY_SQL = """
SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY p.category ORDER BY total_revenue DESC
"""


def revenue_by_category_ci(star: Star) -> DataFrame:
    """Revenue per category, comparing names without regard to case or trailing spaces."""
    products = star.products.withColumn("category_key", fold_key("category"))
    return totals_by_dimension(
        star.sales, products, "product_key", ["category_key"], [("total_revenue", "sum", "sales_amount")]
    ).orderBy(F.desc("total_revenue"))


REVENUE_BY_CATEGORY_CI_SQL = """
SELECT lower(rtrim(p.category, ' ')) AS category_key, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY 1 ORDER BY total_revenue DESC
"""


def revenue_by_customer(star: Star) -> DataFrame:
    """Sales revenue per (customer_key, first_name, last_name) of the customer row, highest first."""
    return totals_by_dimension(
        star.sales,
        star.customers,
        "customer_key",
        ["customer_key", "first_name", "last_name"],
        [("total_revenue", "sum", "sales_amount")],
    ).orderBy(F.desc("total_revenue"))


REVENUE_BY_CUSTOMER_SQL = """
SELECT c.customer_key, c.first_name, c.last_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.customer_key, c.first_name, c.last_name ORDER BY total_revenue DESC
"""


def items_sold_by_country(star: Star) -> DataFrame:
    """Units sold per customer country, highest first."""
    return totals_by_dimension(
        star.sales, star.customers, "customer_key", ["country"], [("sold_items", "sum", "quantity")]
    ).orderBy(F.desc("sold_items"))


ITEMS_SOLD_BY_COUNTRY_SQL = """
SELECT c.country, CAST(sum(f.quantity) AS BIGINT) AS sold_items
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.country ORDER BY sold_items DESC
"""
