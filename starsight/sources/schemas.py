"""Declared schemas of the warehouse tables, in load order.

Loading is positional, so the column order here is the order of fields in the
delivered files. No column is NOT NULL and no key is enforced.
"""

from pyspark.sql import types as T

CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("customer_key", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_number", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("marital_status", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("birthdate", T.DateType()),
        T.StructField("create_date", T.DateType()),
    ]
)

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("product_key", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_number", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("maintenance", T.StringType()),
        T.StructField("cost", T.IntegerType()),
        T.StructField("product_line", T.StringType()),
        T.StructField("start_date", T.DateType()),
    ]
)

# quantity is an unsigned byte (0 to 255); ShortType holds it, ByteType would not.
SALES_SCHEMA = T.StructType(
    [
        T.StructField("order_number", T.StringType()),
        T.StructField("product_key", T.LongType()),
        T.StructField("customer_key", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("shipping_date", T.DateType()),
        T.StructField("due_date", T.DateType()),
        T.StructField("sales_amount", T.IntegerType()),
        T.StructField("quantity", T.ShortType()),
        T.StructField("price", T.IntegerType()),
    ]
)

# Raw delivered file lines, one row per line of a comma-separated file.
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# The customer report as stored on past dates, one slice per date.
CUSTOMER_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("customer_key", T.LongType()),
        T.StructField("customer_number", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("last_order_date", T.DateType()),
        T.StructField("total_orders", T.LongType()),
        T.StructField("total_sales", T.LongType()),
        T.StructField("total_quantity", T.LongType()),
        T.StructField("total_products", T.LongType()),
        T.StructField("lifespan", T.IntegerType()),
        T.StructField("customer_status", T.StringType()),
        T.StructField("age_status", T.StringType()),
        T.StructField("recency", T.IntegerType()),
        T.StructField("avg_order_value", T.LongType()),
        T.StructField("avg_monthly_spending", T.LongType()),
    ]
)

TABLE_SCHEMAS = {
    "dim_customers": CUSTOMER_SCHEMA,
    "dim_products": PRODUCT_SCHEMA,
    "fact_sales": SALES_SCHEMA,
    "landing_lines": LANDING_SCHEMA,
    "customer_report_history": CUSTOMER_HISTORY_SCHEMA,
}
