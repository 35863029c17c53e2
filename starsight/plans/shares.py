"""Where sales and profit come from: subtotals at every level, shares within a whole, margins, and what drives changes."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsight.functions import int_div
from starsight.operators import looked_up, sums_before, tasks_for, totals_by_dimension, whole, with_dimension
from starsight.sources import Star


def _with_copies(dim: DataFrame, key: str, column: str, copies: str) -> DataFrame:
    """One row per key and value of ``column``, with the number of rows that hold them."""
    return dim.where(F.col(key).isNotNull()).groupBy(key, column).agg(F.count("*").alias(copies))


def sales_cube(star: Star) -> DataFrame:
    """Sales, units and orders by year, customer country and product category, with every subtotal and the grand total.

    ``all_years``, ``all_countries`` and ``all_categories`` mark columns that a row totals up; a NULL without the
    mark is a group of its own. A line counts once per pair of customer and product rows it matches in sums,
    and an order once per row of the result.

    The lines are read once and dealt to tasks of bounded size. Each order notes which of its parts is the first it has
    in a group of any level. After that, counting distinct orders is adding ones, which needs no further pass.
    """
    tasks = tasks_for(star.sales)
    lines = star.sales.select("order_number", F.year("order_date").alias("order_year"), "customer_key", "product_key", "sales_amount", "quantity")
    categories = looked_up(_with_copies(star.products, "product_key", "category", "_products"), star.products.count())
    countries = looked_up(_with_copies(star.customers, "customer_key", "country", "_customers"), star.customers.count())
    times = lambda value, copies: F.sum(F.col(value).cast("bigint") * F.coalesce(copies, F.lit(1))).alias(value)
    bought = (
        lines.join(categories, "product_key", "left")
        .repartition(tasks, "order_number", "order_year", "customer_key", "category")
        .groupBy("order_number", "order_year", "customer_key", "category")
        .agg(times("sales_amount", "_products"), times("quantity", "_products"))
    )
    parts = (
        bought.join(countries, "customer_key", "left")
        .repartition(tasks, "order_number", "order_year", "country", "category")
        .groupBy("order_number", "order_year", "country", "category")
        .agg(times("sales_amount", "_customers"), times("quantity", "_customers"))
    )
    columns = {"order_year": "all_years", "country": "all_countries", "category": "all_categories"}
    orders = parts.repartition(tasks, "order_number").groupBy("order_number").agg(F.collect_list(F.struct(*columns, "sales_amount", "quantity")).alias("parts"))

    def level(totalled: tuple[bool, ...]) -> Column:
        """Every part of an order as it counts at one level: its group there, and whether it is the order's first in it."""
        kept = [c for c, all_of_it in zip(columns, totalled) if not all_of_it]
        group = lambda part: F.struct(F.lit(0).alias("_"), *[part[c].alias(c) for c in kept])

        def row(part: Column, place: Column) -> Column:
            first = F.array_position(F.transform("parts", group), group(part)) == place + 1
            values = [(part[c] if c in kept else F.lit(None).cast("int" if c == "order_year" else "string")).alias(c) for c in columns]
            marks = [F.lit(t).alias(name) for t, name in zip(totalled, columns.values())]
            return F.struct(*values, *marks, part["sales_amount"].alias("sales"), part["quantity"].alias("items"), (first & F.col("order_number").isNotNull()).cast("bigint").alias("orders"))

        return F.transform("parts", row)

    rows = orders.select(F.inline(F.concat(*map(level, product([False, True], repeat=3)))))
    return rows.groupBy(*columns, *columns.values()).agg(F.sum("sales").alias("total_sales"), F.sum("items").alias("items_sold"), F.sum("orders").alias("total_orders"))


def customer_revenue_concentration(star: Star, a_share: float = 0.8, b_share: float = 0.95) -> DataFrame:
    """Each customer's place by sales, the share of sales that it and all better ones hold, and a class.

    Customers are those of the sales, known or not; those without positive sales are left out. Class 'A' are
    the customers before whom less than ``a_share`` of all sales lie, 'B' those before whom less than
    ``b_share`` do, 'C' the rest. Customers with equal sales share everything.
    """
    totals = star.sales.where("customer_key is not null").groupBy("customer_key").agg(F.sum("sales_amount").alias("total_sales")).where("total_sales > 0")
    levels = totals.groupBy("total_sales").agg(F.count("*").alias("customers")).withColumn("sales", F.col("total_sales") * F.col("customers"))
    placed = sums_before(levels, F.desc("total_sales"), ["customers", "sales"])
    everything = placed.agg(F.sum("sales")).scalar()
    before = F.col("before_sales") / everything
    classed = placed.select(
        "total_sales",
        (F.col("before_customers") + 1).alias("sales_rank"),
        (F.col("before_sales") + F.col("sales")).alias("cumulative_sales"),
        ((F.col("before_sales") + F.col("sales")) / everything).alias("cumulative_share"),
        F.when(before < a_share, "A").when(before < b_share, "B").otherwise("C").alias("revenue_class"),
    )
    return totals.join(classed, "total_sales").select("customer_key", "total_sales", "sales_rank", "cumulative_sales", "cumulative_share", "revenue_class")


def product_profit(star: Star) -> DataFrame:
    """Sales, unit costs, gross profit and margin in percent of every product name sold.

    Only lines with an amount, a quantity and a known unit cost count; ``uncosted_lines`` says how many
    others there are. A line that matches several rows of a product counts with each one's cost.
    """
    costable = F.col("sales_amount").isNotNull() & F.col("quantity").isNotNull()
    per_key = star.sales.groupBy("product_key").agg(
        F.sum(F.when(costable, F.col("sales_amount"))).alias("sales"),
        F.sum(F.when(costable, F.col("quantity"))).alias("units"),
        F.count_if(costable).alias("costable"),
        F.count("*").alias("lines"),
    )
    joined = with_dimension(per_key, star.products, "product_key", ["product_name", "cost"])
    costed = F.col("cost").isNotNull()
    totals = joined.groupBy("product_name").agg(
        F.sum(F.when(costed, F.col("sales"))).alias("total_sales"),
        F.sum(F.col("units") * F.col("cost")).alias("total_cost"),
        F.sum(F.col("lines") - F.when(costed, F.col("costable")).otherwise(0)).alias("uncosted_lines"),
    )
    profit = F.col("total_sales") - F.col("total_cost")
    return totals.select("product_name", "total_sales", "total_cost", profit.alias("gross_profit"), (F.try_divide(profit, "total_sales") * 100).alias("margin"), "uncosted_lines")


def product_yearly_share(star: Star) -> DataFrame:
    """Each product name's share of its category's sales in every year, in percent, and how it changed.

    The change is against the product's nearest earlier year with sales, 0 before its first.
    """
    yearly = totals_by_dimension(
        star.sales.where("order_date is not null"),
        star.products,
        "product_key",
        ["category", "product_name"],
        [("product_sales", "sum", "sales_amount")],
        fact_by=[F.year("order_date").alias("order_year")],
    )
    shared = yearly.withColumn("category_sales", F.sum("product_sales").over(whole("order_year", "category")))
    shared = shared.withColumn("share", F.try_divide("product_sales", "category_sales") * 100)
    earlier = F.lag("share", 1, 0.0).over(Window.partitionBy("category", "product_name").orderBy("order_year"))
    return shared.withColumn("previous_share", earlier).select(
        "order_year", "category", "product_name", "product_sales", "category_sales", "share", "previous_share", (F.col("share") - F.col("previous_share")).alias("share_change")
    )


def sales_change_drivers(star: Star) -> DataFrame:
    """How much of each category's change in sales since the year before came from units sold, and how much from prices.

    Each year with sales is compared with the nearest earlier one. A product's change in units is valued at its
    average price in the earlier year (truncated); the rest of its change is due to prices. Products sold
    in only one of the years are all volume. Products are known by category and name.
    """
    dated = star.sales.where("order_date is not null")
    yearly = totals_by_dimension(
        dated,
        star.products,
        "product_key",
        ["category", "product_name"],
        [("sales", "sum", "sales_amount"), ("units", "sum", "quantity")],
        fact_by=[F.year("order_date").alias("order_year")],
    )
    # At most one entry per calendar year.
    years = dated.agg(F.sort_array(F.collect_set(F.year("order_date")))).scalar()
    following = F.get(F.filter("years", lambda year: year > F.col("order_year")), F.lit(0))
    measures = ["sales", "units", "sales_before", "units_before"]

    def counted(year: Column, *values: Column) -> Column:
        # Wide enough for the product of two totals.
        return F.struct(year.alias("order_year"), *[F.coalesce(v, F.lit(0)).cast("decimal(19,0)").alias(m) for v, m in zip(values, measures)])

    sales, units, none = F.col("sales"), F.col("units"), F.lit(0)
    entries = F.array(counted(F.col("order_year"), sales, units, none, none), counted(following, none, none, sales, units))
    both = (
        yearly.withColumn("years", years)
        .select("category", "product_name", F.get("years", F.lit(0)).alias("first_year"), F.inline(entries))
        .where(F.col("order_year") > F.col("first_year"))
        .groupBy("order_year", "category", "product_name")
        .agg(*[F.sum(m).cast("decimal(19,0)").alias(m) for m in measures])
    )
    change = (sales - F.col("sales_before")).cast("bigint")
    at_old_price = int_div((units - F.col("units_before")).cast("decimal(19,0)") * F.col("sales_before"), "units_before")
    split = both.withColumn("volume", F.when((units == 0) | (F.col("units_before") == 0), change).otherwise(at_old_price)).withColumn("change", change)
    return split.groupBy("order_year", "category").agg(
        F.sum("sales").cast("bigint").alias("current_sales"),
        F.sum("sales_before").cast("bigint").alias("previous_sales"),
        F.sum("volume").alias("volume_effect"),
        F.sum(F.col("change") - F.col("volume")).alias("price_effect"),
    )


SALES_CUBE_SQL = """
SELECT year(order_date) AS order_year, c.country, p.category,
       grouping(year(order_date)) = 1 AS all_years, grouping(c.country) = 1 AS all_countries, grouping(p.category) = 1 AS all_categories,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS items_sold, count(DISTINCT order_number) AS total_orders
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY CUBE (year(order_date), c.country, p.category)
"""

CUSTOMER_REVENUE_CONCENTRATION_SQL = """
WITH t AS (
  SELECT customer_key, CAST(sum(sales_amount) AS BIGINT) AS total_sales FROM fact_sales
  WHERE customer_key IS NOT NULL GROUP BY ALL HAVING sum(sales_amount) > 0
), r AS (
  SELECT *, rank() OVER (ORDER BY total_sales DESC) AS sales_rank, sum(total_sales) OVER () AS everything,
         CAST(sum(total_sales) OVER (ORDER BY total_sales DESC RANGE UNBOUNDED PRECEDING) AS BIGINT) AS cumulative_sales,
         count(*) OVER (PARTITION BY total_sales) * total_sales AS own
  FROM t
)
SELECT customer_key, total_sales, sales_rank, cumulative_sales, cumulative_sales / everything AS cumulative_share,
       CASE WHEN (cumulative_sales - own) / everything < 0.8 THEN 'A' WHEN (cumulative_sales - own) / everything < 0.95 THEN 'B' ELSE 'C' END AS revenue_class
FROM r
"""

PRODUCT_PROFIT_SQL = """
WITH l AS (
  SELECT product_name, sales_amount, quantity, cost, sales_amount IS NOT NULL AND quantity IS NOT NULL AND cost IS NOT NULL AS costed
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
), t AS (
  SELECT product_name, CAST(sum(sales_amount) FILTER (costed) AS BIGINT) AS total_sales,
         CAST(sum(CAST(cost AS BIGINT) * quantity) FILTER (costed) AS BIGINT) AS total_cost, count(*) FILTER (NOT costed) AS uncosted_lines
  FROM l GROUP BY product_name
)
SELECT product_name, total_sales, total_cost, total_sales - total_cost AS gross_profit,
       CASE WHEN total_sales <> 0 THEN (total_sales - total_cost) / total_sales * 100 END AS margin, uncosted_lines
FROM t
"""

PRODUCT_YEARLY_SHARE_SQL = """
WITH y AS (
  SELECT year(order_date) AS order_year, category, product_name, CAST(sum(sales_amount) AS BIGINT) AS product_sales
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key WHERE order_date IS NOT NULL GROUP BY ALL
), s AS (
  SELECT *, CAST(sum(product_sales) OVER (PARTITION BY order_year, category) AS BIGINT) AS category_sales FROM y
), r AS (
  SELECT *, CASE WHEN category_sales <> 0 THEN product_sales / category_sales * 100 END AS share FROM s
), p AS (
  SELECT *, lag(share, 1, 0) OVER (PARTITION BY category, product_name ORDER BY order_year) AS previous_share FROM r
)
SELECT *, share - previous_share AS share_change FROM p
"""

SALES_CHANGE_DRIVERS_SQL = """
WITH l AS (
  SELECT year(order_date) AS y, category, product_name, sales_amount, quantity
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key WHERE order_date IS NOT NULL
), years AS (SELECT y, lag(y) OVER (ORDER BY y) AS before FROM (SELECT DISTINCT y FROM l)),
t AS (
  SELECT years.y AS order_year, category, product_name,
         coalesce(sum(sales_amount) FILTER (l.y = years.y), 0) AS s, coalesce(sum(quantity) FILTER (l.y = years.y), 0) AS q,
         coalesce(sum(sales_amount) FILTER (l.y = before), 0) AS s0, coalesce(sum(quantity) FILTER (l.y = before), 0) AS q0
  FROM years JOIN l ON l.y IN (years.y, before) WHERE before IS NOT NULL GROUP BY ALL
), v AS (SELECT *, CASE WHEN q = 0 OR q0 = 0 THEN s - s0 ELSE (q - q0) * s0 // q0 END AS volume FROM t)
SELECT order_year, category, CAST(sum(s) AS BIGINT) AS current_sales, CAST(sum(s0) AS BIGINT) AS previous_sales,
       CAST(sum(volume) AS BIGINT) AS volume_effect, CAST(sum(s - s0 - volume) AS BIGINT) AS price_effect
FROM v GROUP BY ALL
"""
