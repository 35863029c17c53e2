"""Streaming jobs over arriving order lines and delivered file lines.

Each ``start_*`` function wires a streaming DataFrame to its sink and returns
the running query; each ``*_stream`` function runs its queries until every
available input is processed (``availableNow``) and returns the result table.
Run again later, they pick up only files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starsight.functions import int_div, month_start
from starsight.sources import SALES, accepted_rows
from starsight.sources.landing import rejected_rows
from starsight.sources.schemas import LANDING_SCHEMA, SALES_SCHEMA
from starsight.streaming.state import append_changes, latest_rows, path_exists, replace_table, run_available, stream_root


def _read_arriving(spark: SparkSession, schema: StructType, folder: str, pattern: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # The pattern is part of the path: a filter on file names would miss the part files of a table stored as a folder.
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def read_fact_stream(spark: SparkSession, folder: str, pattern: str = "fact_sales*.parquet", max_files: int | None = None) -> DataFrame:
    """Order lines arriving in ``folder`` as Parquet files, or folders of them, whose names match ``pattern``."""
    return _read_arriving(spark, SALES_SCHEMA, folder, pattern, max_files)


def read_landing_stream(spark: SparkSession, folder: str, pattern: str = "landing_lines*.parquet", max_files: int | None = None) -> DataFrame:
    """Delivered file lines arriving in ``folder`` as Parquet files, or folders of them, whose names match ``pattern``."""
    return _read_arriving(spark, LANDING_SCHEMA, folder, pattern, max_files)


def _upserting(agg: DataFrame, root: str, name: str, slice_by: str | None = None) -> StreamingQuery:
    table = f"{root}/tables/{name}"
    return (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", f"{root}/checkpoints/{name}")
        .foreachBatch(lambda batch, number: append_changes(batch, number, table, slice_by))
        .trigger(availableNow=True)
        .start()
    )


def _replacing(agg: DataFrame, root: str, name: str) -> StreamingQuery:
    table = f"{root}/tables/{name}"
    return (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{root}/checkpoints/{name}")
        .foreachBatch(lambda batch, _id: replace_table(batch, table))
        .trigger(availableNow=True)
        .start()
    )


def _appending(rows: DataFrame, root: str, name: str) -> StreamingQuery:
    """Exactly-once append to a Parquet folder (the file sink logs committed batches)."""
    return (
        rows.writeStream.format("parquet")
        .option("path", f"{root}/tables/{name}")
        .option("checkpointLocation", f"{root}/checkpoints/{name}")
        .trigger(availableNow=True)
        .start()
    )


def _table(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    path = f"{root}/tables/{name}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    # With its schema given, a table that has received no file yet reads as empty.
    return spark.read.schema(schema).parquet(path)


def _latest(spark: SparkSession, root: str, name: str, keys: list[str], schema: str) -> DataFrame:
    path = f"{root}/tables/{name}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return latest_rows(spark, path, keys, schema)


def monthly_sales_stream(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Monthly sales and line counts of dated lines, kept current as lines arrive."""
    monthly = (
        lines.where(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("order_date"))
        .agg(F.sum("sales_amount").alias("total_sales"), F.count(F.lit(1)).alias("lines"))
    )
    run_available(_upserting(monthly, root, "monthly_sales"))
    return _latest(spark, root, "monthly_sales", ["order_date"], "order_date date, total_sales bigint, lines bigint")


def daily_product_sales_stream(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Daily lines, sales and units per product, stored in slices by day; a late line amends its own day."""
    daily = (
        lines.where(F.col("order_date").isNotNull())
        .groupBy("order_date", "product_key")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("sales_amount").alias("total_sales"),
            F.sum("quantity").alias("total_quantity"),
        )
    )
    run_available(_upserting(daily, root, "daily_product_sales", slice_by="order_date"))
    return _latest(
        spark, root, "daily_product_sales", ["order_date", "product_key"],
        "order_date date, product_key bigint, lines bigint, total_sales bigint, total_quantity bigint",
    )


def customer_totals_stream(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Per fact customer key: lines, distinct orders, sales, units and first/last order date.

    Two queries share the input: one aggregates the additive measures per key;
    the other keeps each (customer, order) pair once and counts pairs per key.
    Both store the keys that each batch changed.
    """
    keyed = lines.where(F.col("customer_key").isNotNull())
    totals = keyed.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales_amount").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    orders = (
        keyed.where(F.col("order_number").isNotNull())
        .select("customer_key", "order_number")
        .dropDuplicates()
        .groupBy("customer_key")
        .agg(F.count(F.lit(1)).alias("total_orders"))
    )
    run_available(_upserting(totals, root, "customer_totals"))
    run_available(_upserting(orders, root, "customer_orders"))
    t = _latest(
        spark, root, "customer_totals", ["customer_key"],
        "customer_key bigint, lines bigint, total_sales bigint, total_quantity bigint, "
        "first_order_date date, last_order_date date",
    )
    o = _latest(spark, root, "customer_orders", ["customer_key"], "customer_key bigint, total_orders bigint")
    return t.join(o.select("customer_key", "total_orders"), "customer_key", "left").select(
        "customer_key",
        "lines",
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        "total_sales",
        "total_quantity",
        "first_order_date",
        "last_order_date",
    )


def kpi_summary_stream(
    spark: SparkSession, lines: DataFrame, customers: DataFrame, products: DataFrame, root: str
) -> DataFrame:
    """The seven headline measures over streamed lines against fixed dimension tables.

    Sums and the price mean's parts are a complete-mode global aggregate; the
    distinct order numbers and buying customer keys are each deduplicated in
    state and appended exactly once to their own folders, and counted on read.
    """
    totals = lines.agg(
        F.sum("sales_amount").alias("total_sale"),
        F.sum("quantity").alias("items_sold"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("price_count"),
    )
    orders = lines.select("order_number").where(F.col("order_number").isNotNull()).dropDuplicates()
    buyers = lines.select("customer_key").where(F.col("customer_key").isNotNull()).dropDuplicates()
    run_available(_replacing(totals, root, "kpi_totals"))
    run_available(_appending(orders, root, "kpi_orders"))
    run_available(_appending(buyers, root, "kpi_buyers"))
    t = _table(spark, root, "kpi_totals", "total_sale bigint, items_sold bigint, price_sum bigint, price_count bigint")
    order_count = _table(spark, root, "kpi_orders", "order_number string").agg(F.count(F.lit(1))).scalar()
    buyer_keys = _table(spark, root, "kpi_buyers", "customer_key bigint")
    buyers_n = customers.join(buyer_keys, "customer_key", "left_semi").agg(F.count(F.lit(1))).scalar()
    return t.select(
        "total_sale",
        "items_sold",
        int_div("price_sum", "price_count").alias("average_price"),
        order_count.alias("total_orders"),
        products.agg(F.count("product_key")).scalar().alias("total_product_number"),
        customers.agg(F.count("customer_key")).scalar().alias("total_customer_number"),
        buyers_n.alias("customers_that_placed_order"),
    )


def load_sales_stream(spark: SparkSession, delivered: DataFrame, root: str) -> DataFrame:
    """Parse delivered sales lines as they arrive; append accepted rows and quarantine rejects.

    Parsing is a per-line projection, so the file sink's exactly-once append is
    all it takes to survive restarts without losing or doubling a line.
    """
    run_available(_appending(accepted_rows(SALES, delivered), root, "fact_sales"))
    run_available(_appending(rejected_rows(SALES, delivered), root, "rejected_sales_lines"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SALES_SCHEMA.fields)
    return _table(spark, root, "fact_sales", schema).select(*SALES_SCHEMA.names)
