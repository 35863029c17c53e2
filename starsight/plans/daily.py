"""Measures for every day that count what lasts over many days: active customers and open orders.

A line is never repeated for each day that it touches. It only says on which day it begins to count and on which it no
longer does; running totals over the calendar do the rest, so the work doesn't depend on how long things last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsight.operators import running
from starsight.sources import Star

# Days are numbered from 1970; this is later than any.
_NEVER = 2**31 - 1


def _daily_totals(changes: DataFrame, first_day: Column, last_day: Column, measures: Sequence[str]) -> DataFrame:
    """Running totals of ``changes`` (``at``, a day's number, and ``measures``) on every day between two."""
    sparse = changes.groupBy("at").agg(*[F.sum(m).alias(m) for m in measures])
    days = changes.sparkSession.range(1).select(F.explode(F.sequence(first_day, last_day)).alias("at"))
    # One row per calendar day from here on.
    daily = days.join(sparse, "at", "left")
    return daily.select(F.date_from_unix_date("at").alias("day"), *[F.coalesce(F.sum(m).over(running("at")), F.lit(0)).alias(m) for m in measures])


def active_customers_daily(star: Star, spans: Sequence[int] = (30, 90, 365)) -> DataFrame:
    """How many different customers bought within the last ``spans`` days, for each day between the first and last order.

    The day itself belongs to its span. Exact: a customer counts from a day of purchase until the span ends or the next
    purchase takes over, whichever comes first. Lines without a date or customer don't count.
    """
    bought = star.sales.where("order_date is not null and customer_key is not null").select("customer_key", F.unix_date("order_date").alias("at"))
    visits = bought.distinct().withColumn("next", F.coalesce(F.lead("at").over(Window.partitionBy("customer_key").orderBy("at")), F.lit(_NEVER)))
    names = [f"active_{span}" for span in spans]

    def change(at: Column, by: int, counted: Sequence[str]) -> Column:
        return F.struct(at.alias("at"), *[F.lit(by if name in counted else 0).cast("bigint").alias(name) for name in names])

    ends = [change(F.least("next", F.col("at") + span), -1, [name]) for span, name in zip(spans, names)]
    changes = visits.select(F.inline(F.array(change(F.col("at"), 1, names), *ends)))
    return _daily_totals(changes, bought.agg(F.min("at")).scalar(), bought.agg(F.max("at")).scalar(), names)


def open_orders_daily(star: Star) -> DataFrame:
    """Orders, lines and sales that were not yet shipped at the end of each day, and how many lines were overdue.

    A line is open from its order date until the day before it ships; without a shipping date it stays open. An order is open
    as long as any of its lines is. A line is overdue from the day after its due date.
    """
    lines = star.sales.where("order_date is not null").select(
        "order_number",
        F.unix_date("order_date").alias("start"),
        F.coalesce(F.unix_date("shipping_date"), F.lit(_NEVER)).alias("end"),
        F.greatest(F.unix_date("order_date"), F.unix_date("due_date") + 1).alias("late"),
        F.col("due_date").isNotNull().alias("due"),
        F.coalesce(F.col("sales_amount").cast("bigint"), F.lit(0)).alias("sales"),
    )
    waiting = lines.where(F.col("start") < F.col("end"))
    measures = ["open_orders", "open_lines", "open_sales", "overdue_lines"]

    def change(at: str, **by: Column) -> Column:
        return F.struct(F.col(at).alias("at"), *[by.get(m, F.lit(0)).cast("bigint").alias(m) for m in measures])

    overdue = (F.col("due") & (F.col("late") < F.col("end"))).cast("int")
    by_line = waiting.select(
        F.inline(
            F.array(
                change("start", open_lines=F.lit(1), open_sales=F.col("sales")),
                change("late", overdue_lines=overdue),
                change("end", open_lines=F.lit(-1), open_sales=-F.col("sales"), overdue_lines=-overdue),
            )
        )
    )
    # Of an order's lines, each counts only for the days that no earlier one covers.
    spans = waiting.where("order_number is not null").groupBy("order_number", "start").agg(F.max("end").alias("end"))
    earlier = Window.partitionBy("order_number").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    uncovered = spans.withColumn("start", F.greatest("start", F.max("end").over(earlier))).where(F.col("start") < F.col("end"))
    by_order = uncovered.select(F.inline(F.array(change("start", open_orders=F.lit(1)), change("end", open_orders=F.lit(-1)))))
    first_day, last_day = (lines.agg(of("start")).scalar() for of in (F.min, F.max))
    return _daily_totals(by_line.unionByName(by_order), first_day, last_day, measures)


ACTIVE_CUSTOMERS_DAILY_SQL = """
WITH v AS (SELECT DISTINCT customer_key, order_date FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS day FROM v)
SELECT day, count(DISTINCT customer_key) FILTER (order_date > day - 30) AS active_30,
       count(DISTINCT customer_key) FILTER (order_date > day - 90) AS active_90, count(DISTINCT customer_key) AS active_365
FROM d LEFT JOIN v ON order_date <= day AND order_date > day - 365 GROUP BY day
"""

OPEN_ORDERS_DAILY_SQL = """
WITH l AS (SELECT * FROM fact_sales WHERE order_date IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS day FROM l)
SELECT day, count(DISTINCT order_number) AS open_orders, count(order_date) AS open_lines,
       CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS open_sales, count(*) FILTER (due_date < day) AS overdue_lines
FROM d LEFT JOIN l ON order_date <= day AND (shipping_date > day OR shipping_date IS NULL) GROUP BY day
"""
