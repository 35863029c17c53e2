"""Profiles of the warehouse tables: size per table and statistics per column.

Each column is profiled by its own aggregation over a scan of that column alone
(Parquet reads only that column), and the distinct count is a two-phase
aggregation keyed by the value, so no step multiplies the table's rows and no
value set is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starsight.sources import Star

_TYPE_NAMES = {
    T.LongType: "bigint",
    T.IntegerType: "int",
    T.ShortType: "smallint",
    T.ByteType: "tinyint",
    T.StringType: "string",
    T.DateType: "date",
    T.DoubleType: "double",
    T.TimestampType: "timestamp",
}


def _tables(star: Star) -> list[tuple[str, DataFrame]]:
    return [("dim_customers", star.customers), ("dim_products", star.products), ("fact_sales", star.sales)]


def _type_name(dtype: T.DataType) -> str:
    return _TYPE_NAMES.get(type(dtype), dtype.simpleString())


def profile_tables(star: Star) -> DataFrame:
    """One row per table: ``table_name``, ``column_count`` and ``row_count``."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(len(df.columns)).alias("column_count"), "row_count"
        )
        for name, df in _tables(star)
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _as_text(c: F.Column, dtype: T.DataType) -> F.Column:
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def profile_columns(star: Star, table: str | None = None) -> DataFrame:
    """One row per column: type, NULL count, distinct non-NULL values, minimum and maximum as text.

    Minimum and maximum follow the column's own ordering (numbers numerically,
    dates by time, text by code point) before being written as text.
    """
    parts = []
    for name, df in _tables(star):
        if table is not None and name != table:
            continue
        for position, field in enumerate(df.schema.fields, start=1):
            c = F.col(field.name)
            part = df.select(field.name).agg(
                F.count_if(c.isNull()).alias("null_count"),
                F.count_distinct(c).alias("distinct_count"),
                F.min(c).alias("_min"),
                F.max(c).alias("_max"),
            )
            parts.append(
                part.select(
                    F.lit(name).alias("table_name"),
                    F.lit(field.name).alias("column_name"),
                    F.lit(position).alias("ordinal_position"),
                    F.lit(_type_name(field.dataType)).alias("data_type"),
                    F.col("null_count").cast("bigint").alias("null_count"),
                    "distinct_count",
                    _as_text(F.col("_min"), field.dataType).alias("min_value"),
                    _as_text(F.col("_max"), field.dataType).alias("max_value"),
                )
            )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


PROFILE_TABLES_SQL = """
SELECT 'dim_customers' AS table_name, 10 AS column_count, count(*) AS row_count FROM dim_customers
UNION ALL SELECT 'dim_products', 11, count(*) FROM dim_products
UNION ALL SELECT 'fact_sales', 9, count(*) FROM fact_sales
"""

# Column layout of the three tables, as (table, column, type) in schema order.
_PROFILED_COLUMNS = [
    ("dim_customers", "customer_key", "bigint"),
    ("dim_customers", "customer_id", "bigint"),
    ("dim_customers", "customer_number", "string"),
    ("dim_customers", "first_name", "string"),
    ("dim_customers", "last_name", "string"),
    ("dim_customers", "country", "string"),
    ("dim_customers", "marital_status", "string"),
    ("dim_customers", "gender", "string"),
    ("dim_customers", "birthdate", "date"),
    ("dim_customers", "create_date", "date"),
    ("dim_products", "product_key", "bigint"),
    ("dim_products", "product_id", "bigint"),
    ("dim_products", "product_number", "string"),
    ("dim_products", "product_name", "string"),
    ("dim_products", "category_id", "string"),
    ("dim_products", "category", "string"),
    ("dim_products", "subcategory", "string"),
    ("dim_products", "maintenance", "string"),
    ("dim_products", "cost", "int"),
    ("dim_products", "product_line", "string"),
    ("dim_products", "start_date", "date"),
    ("fact_sales", "order_number", "string"),
    ("fact_sales", "product_key", "bigint"),
    ("fact_sales", "customer_key", "bigint"),
    ("fact_sales", "order_date", "date"),
    ("fact_sales", "shipping_date", "date"),
    ("fact_sales", "due_date", "date"),
    ("fact_sales", "sales_amount", "int"),
    ("fact_sales", "quantity", "smallint"),
    ("fact_sales", "price", "int"),
]


def _profile_column_sql(position: int, table: str, column: str, dtype: str) -> str:
    text = "strftime({x}, '%Y-%m-%d')" if dtype == "date" else "CAST({x} AS VARCHAR)"
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS ordinal_position, "
        f"'{dtype}' AS data_type, count(*) - count({column}) AS null_count, "
        f"count(DISTINCT {column}) AS distinct_count, {text.format(x=f'min({column})')} AS min_value, "
        f"{text.format(x=f'max({column})')} AS max_value FROM {table}"
    )


def _profile_columns_sql() -> str:
    positions: dict[str, int] = {}
    parts = []
    for table, column, dtype in _PROFILED_COLUMNS:
        positions[table] = positions.get(table, 0) + 1
        parts.append(_profile_column_sql(positions[table], table, column, dtype))
    return "\nUNION ALL\n".join(parts)


PROFILE_COLUMNS_SQL = _profile_columns_sql()
