"""The star schema as three DataFrames."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starsight.sources.schemas import TABLE_SCHEMAS


@dataclass(frozen=True)
class Star:
    """The fact table of order lines and its two dimensions."""

    sales: DataFrame
    customers: DataFrame
    products: DataFrame


def table_path(warehouse_dir: str, name: str) -> str:
    """Location of a Parquet table ``name`` under ``warehouse_dir``."""
    return f"{warehouse_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, warehouse_dir: str, name: str) -> DataFrame:
    """Read one warehouse table from Parquet with its declared schema (no inference)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(warehouse_dir, name))


def read_star(spark: SparkSession, warehouse_dir: str) -> Star:
    """Read the three star-schema tables stored as Parquet under ``warehouse_dir``."""
    return Star(
        sales=read_table(spark, warehouse_dir, "fact_sales"),
        customers=read_table(spark, warehouse_dir, "dim_customers"),
        products=read_table(spark, warehouse_dir, "dim_products"),
    )


def star_from_tables(spark: SparkSession, database: str | None = None) -> Star:
    """The star schema from catalog tables, as written by the warehouse load."""
    prefix = f"{database}." if database else ""
    return Star(
        sales=spark.table(f"{prefix}fact_sales"),
        customers=spark.table(f"{prefix}dim_customers"),
        products=spark.table(f"{prefix}dim_products"),
    )
