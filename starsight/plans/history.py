"""Customers over time: versions of their records, changes between stored reports, sales by earlier status, and reports for past years."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsight.functions import full_name, month_diff, month_start, year_diff
from starsight.operators import looked_up, tasks_for
from starsight.plans.reports import finished_customer_report
from starsight.sources import CUSTOMERS, Star, accepted_rows

_DELIVERY = ["file_name", "line_no"]


def customer_versions(customers: DataFrame, lines: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Every state of each customer's record that was delivered, with the time it was valid.

    A customer's first state is its row in ``customers`` (of several the greatest, column by column), valid
    since ever (NULL). Each accepted line opens the next when its file arrives; of lines
    that arrive together, the last counts (by file name, then line). ``known`` is an earlier result: its
    states take the place of ``customers``, and ``lines`` add to them.

    Returns the customer's columns with ``valid_from``, ``valid_to`` and ``is_current``, the state's ``file_name`` and
    ``line_no``, and ``changed``. A delivery that repeats the state before it is not a version of its own:
    ``changed`` is false, ``valid_to`` NULL and ``is_current`` false. It is kept so that an older file
    that arrives late finds its place.
    """
    key, *others = CUSTOMERS.schema.names
    state = F.struct(*others).alias("state")
    delivered = accepted_rows(CUSTOMERS, lines, with_origin=True).select(key, state, F.col("received_at").alias("valid_from"), *_DELIVERY)
    if known is None:
        none = [F.lit(None).cast(t).alias(c) for c, t in (("valid_from", "timestamp"), ("file_name", "string"), ("line_no", "bigint"))]
        first = customers.select(key, state, *none)
    else:
        first = known.select(key, state, "valid_from", *_DELIVERY)
    states = (
        first.unionByName(delivered)
        .where(F.col(key).isNotNull())
        .groupBy(key, "valid_from")
        .agg(F.max(F.struct(*_DELIVERY, "state")).alias("last"))
        .select(key, "valid_from", "last.*")
    )
    in_time = Window.partitionBy(key).orderBy(F.asc_nulls_first("valid_from"))
    repeats = F.coalesce(F.lag("state").over(in_time).eqNullSafe(F.col("state")), F.lit(False))
    marked = states.withColumn("changed", ~repeats)
    # The next version's start, looking back from the latest; deliveries that repeat a state don't end it.
    later = Window.partitionBy(key).orderBy(F.desc_nulls_last("valid_from")).rowsBetween(Window.unboundedPreceding, -1)
    ends = F.min(F.when(F.col("changed"), F.col("valid_from"))).over(later)
    return marked.withColumn("valid_to", F.when(F.col("changed"), ends)).select(
        key, *(F.col(f"state.{c}").alias(c) for c in others), "valid_from", "valid_to", (F.col("changed") & F.col("valid_to").isNull()).alias("is_current"), *_DELIVERY, "changed"
    )


def customer_status_changes(history: DataFrame, from_date: dt.date | None = None, to_date: dt.date | None = None) -> DataFrame:
    """Customers whose spending status or age band differs between two dates of the stored customer reports.

    The dates default to the two latest in ``history``. Of a customer with several rows on a date the least
    status and the least band count. Customers missing on either date are no change.
    """
    if from_date is None or to_date is None:
        latest = [r[0] for r in history.select("snapshot_date").distinct().orderBy(F.desc("snapshot_date")).limit(2).collect()]
        from_date, to_date = from_date or (latest[1] if len(latest) > 1 else None), to_date or (latest[0] if latest else None)
    old, new = (F.col("snapshot_date") == F.lit(d).cast("date") for d in (from_date, to_date))
    statuses = ["customer_status", "age_status"]
    values = [F.min(F.when(at, F.col(c))).alias(f"{when}_{c}") for c in statuses for when, at in (("old", old), ("new", new))]
    both = history.where(F.col("customer_key").isNotNull() & (old | new)).groupBy("customer_key").agg(*values, F.bool_or(old).alias("_old"), F.bool_or(new).alias("_new"))
    changed = ~F.col("old_customer_status").eqNullSafe(F.col("new_customer_status")) | ~F.col("old_age_status").eqNullSafe(F.col("new_age_status"))
    columns = ["old_customer_status", "new_customer_status", "old_age_status", "new_age_status"]
    return both.where(F.col("_old") & F.col("_new") & changed).select("customer_key", *columns)


def sales_by_status_at_order(star: Star, history: DataFrame) -> DataFrame:
    """Monthly sales, orders and customers by the spending status that customers had before they ordered.

    The status is that of the latest stored report dated before the order that has the customer; NULL if there is none. Of
    several rows on a date the least status counts.

    Orders, and the orders and customers to be counted, are dealt to tasks of bounded size.
    """
    tasks = tasks_for(star.sales)
    known = history.where("customer_key is not null").groupBy("customer_key", "snapshot_date").agg(F.min("customer_status").alias("status"))
    before = F.lag(F.struct("status")).over(Window.partitionBy("customer_key").orderBy("snapshot_date"))
    # One row per customer, with the dates on which the status changed: a line then finds its own without a range join.
    changes = known.withColumn("before", before).where(~F.col("before").eqNullSafe(F.struct("status")))
    statuses = changes.groupBy("customer_key").agg(F.sort_array(F.collect_list(F.struct("snapshot_date", "status"))).alias("statuses"))
    orders = (
        star.sales.where("order_date is not null")
        .repartition(tasks, "customer_key", "order_date", "order_number")
        .groupBy("customer_key", "order_date", "order_number")
        .agg(F.sum("sales_amount").alias("sales"))
        .join(looked_up(statuses, history.count()), "customer_key", "left")
    )
    earlier = F.filter("statuses", lambda s: s["snapshot_date"] < F.col("order_date"))
    status = F.try_element_at(earlier, F.lit(-1))["status"]
    # Every order gives its number, with its sales, and its customer: each different one counts once in its group.
    entries = [(kind, F.col(value).cast("string"), sales) for kind, value, sales in (("order", "order_number", F.col("sales")), ("customer", "customer_key", F.lit(None).cast("bigint")))]
    counted = F.inline(F.array(*[F.struct(F.lit(kind).alias("kind"), value.alias("value"), sales.alias("sales")) for kind, value, sales in entries]))
    group = ["order_month", "customer_status"]
    once = (
        orders.select(month_start("order_date").alias("order_month"), status.alias("customer_status"), counted)
        .repartition(tasks, *group, "kind", "value")
        .groupBy(*group, "kind", "value")
        .agg(F.sum("sales").alias("sales"))
    )
    number = lambda kind: F.count(F.when(F.col("kind") == kind, F.col("value")))
    return once.groupBy(*group).agg(F.sum("sales").alias("total_sales"), number("order").alias("total_orders"), number("customer").alias("total_customers"))


def customer_reports_by_year(star: Star, min_months: int = 12, vip_spend: int = 5000) -> DataFrame:
    """The customer report as it would have read on 31 December of every year with sales, and of those between.

    A year's slice knows only lines dated up to then. Whatever adds to a total is booked in the year
    in which it first counts (an order and a product in the year of their first line), and running totals over
    a customer's years give every slice.
    """
    sales = star.sales.where(F.col("order_date").isNotNull())
    year = F.year("order_date")
    known = star.customers.select(F.col("customer_key").alias("buyer")).where("buyer is not null").distinct()
    known, same_key, unknown = looked_up(known, star.customers.count()), F.col("customer_key") == F.col("buyer"), F.col("buyer").isNull()
    tasks = tasks_for(sales)

    def new_values(column: str, name: str) -> DataFrame:
        """``name``: how many values of ``column`` each buyer has for the first time in a year."""
        lines = sales.select("customer_key", F.col(column).alias("value"), "order_date").where("value is not null")
        pairs = lines.repartition(tasks, "customer_key", "value").groupBy("customer_key", "value").agg(F.min("order_date").alias("first"))
        # All lines without a known customer form one group, in which a value counts once. Those of a known
        # customer are all different, so they are just counted, and few rows are shuffled again.
        group = [F.when(~unknown, F.year("first")).alias("_year"), F.when(unknown, F.col("value")).alias("_value")]
        once = pairs.join(known, same_key, "left").groupBy("buyer", *group).agg(F.min("first").alias("first"), F.count(F.lit(1)).alias("_values"))
        return once.groupBy("buyer", F.year("first").alias("year")).agg(F.sum(F.when(unknown, 1).otherwise(F.col("_values"))).alias(name))

    dates = [F.min("first").alias("first"), F.max("last").alias("last")]
    booked = sales.select("customer_key", year.alias("year"), F.col("order_date").alias("first"), F.col("order_date").alias("last"), F.col("sales_amount").alias("sales"), F.col("quantity").alias("units"))
    booked = booked.groupBy("customer_key", "year").agg(*dates, F.sum("sales").alias("sales"), F.sum("units").alias("units")).join(known, same_key, "left").drop("customer_key")
    for column, name in (("order_number", "orders"), ("product_key", "products")):
        booked = booked.unionByName(new_values(column, name), allowMissingColumns=True)
    yearly = booked.groupBy("buyer", "year").agg(*dates, *(F.sum(c).alias(c) for c in ("sales", "units", "orders", "products"))).fillna(0, ["orders", "products"])
    in_time = Window.partitionBy("buyer").orderBy("year")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {"total_orders": "orders", "total_sales": "sales", "total_quantity": "units", "total_products": "products"}
    running = yearly.select(
        "buyer",
        F.min("first").over(so_far).alias("first_order_date"),
        F.max("last").over(so_far).alias("last_order_date"),
        *(F.sum(column).over(so_far).alias(name) for name, column in sums.items()),
        # A year without purchases reads like the one before it.
        F.sequence("year", F.coalesce(F.lead("year").over(in_time) - 1, sales.agg(F.max(year)).scalar())).alias("years"),
    )
    slices = running.withColumn("year", F.explode("years")).withColumn("snapshot_date", F.make_date("year", F.lit(12), F.lit(31)))
    people = star.customers.select("customer_key", "customer_number", "first_name", "last_name", "birthdate").where("customer_key is not null")
    grouped = (
        slices.join(people, F.col("buyer") == F.col("customer_key"), "left")
        .groupBy("snapshot_date", "customer_key", "customer_number", full_name("first_name", "last_name").alias("customer_name"), year_diff("birthdate", F.col("snapshot_date")).alias("age"))
        .agg(
            F.min("first_order_date").alias("first_order_date"),
            *(F.max(c).alias(c) for c in ("last_order_date", "total_orders", "total_products")),
            *(F.sum(c).alias(c) for c in ("total_sales", "total_quantity")),
        )
        .withColumn("lifespan", month_diff("first_order_date", "last_order_date"))
    )
    return finished_customer_report(grouped, F.col("snapshot_date"), min_months, vip_spend, ["snapshot_date"])


CUSTOMER_STATUS_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT snapshot_date FROM customer_report_history ORDER BY 1 DESC LIMIT 2),
s AS (
  SELECT customer_key, snapshot_date = (SELECT max(snapshot_date) FROM d) AS latest, min(customer_status) AS customer_status, min(age_status) AS age_status
  FROM customer_report_history JOIN d USING (snapshot_date) WHERE customer_key IS NOT NULL GROUP BY ALL
)
SELECT o.customer_key, o.customer_status AS old_customer_status, n.customer_status AS new_customer_status,
       o.age_status AS old_age_status, n.age_status AS new_age_status
FROM s o JOIN s n ON o.customer_key = n.customer_key AND NOT o.latest AND n.latest
WHERE o.customer_status <> n.customer_status OR o.age_status <> n.age_status
"""

SALES_BY_STATUS_AT_ORDER_SQL = """
WITH h AS (SELECT customer_key, snapshot_date, min(customer_status) AS customer_status FROM customer_report_history GROUP BY ALL)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, h.customer_status, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       count(DISTINCT order_number) AS total_orders, count(DISTINCT f.customer_key) AS total_customers
FROM fact_sales f ASOF LEFT JOIN h ON f.customer_key = h.customer_key AND f.order_date > h.snapshot_date
WHERE order_date IS NOT NULL GROUP BY ALL
"""
