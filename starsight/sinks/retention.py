"""Removing the personal details of inactive customers from a warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsight.operators.reuse import materialized
from starsight.plans.records import inactive_customers, without_personal_details
from starsight.sinks.tables import ensure_database, new_version_dir, refresh_table
from starsight.sources import CUSTOMERS, Star

HISTORY_TABLE = "customer_report_history"


def open_customer_records(customers: DataFrame, history: DataFrame, database: str) -> None:
    """Make ``customers`` and ``history`` the first contents of ``database``'s tables, unless it already has them."""
    spark = customers.sparkSession
    ensure_database(spark, database)
    if not spark.catalog.tableExists(f"{database}.{CUSTOMERS.table}"):
        refresh_table(customers, database, CUSTOMERS.table)
    if not spark.catalog.tableExists(f"{database}.{HISTORY_TABLE}"):
        slices = history.select(*[c for c in history.columns if c != "snapshot_date"], "snapshot_date")
        folder = new_version_dir(spark, database, HISTORY_TABLE)
        slices.write.partitionBy("snapshot_date").option("path", folder).format("parquet").saveAsTable(f"{database}.{HISTORY_TABLE}")


def erase_inactive_customers(sales: DataFrame, database: str, keep_months: int = 24, as_of: dt.date | None = None) -> DataFrame:
    """Erase personal details of customers inactive for over ``keep_months`` from ``database``; return its customer table.

    Number and name also go from the stored customer reports, of which only slices that still hold some are
    rewritten. ``sales`` says who is active and stays as it is. Running it again for the same date
    changes nothing. The reports are cleared first, so a run that stopped in between is made good by the next.

    Both tables get new files before the catalog is switched to them. The folders of earlier versions keep the details
    until the warehouse's retention policy clears them.
    """
    spark = sales.sparkSession
    customers, reports = spark.table(f"{database}.{CUSTOMERS.table}"), spark.table(f"{database}.{HISTORY_TABLE}")
    inactive = materialized(inactive_customers(Star(sales, customers, customers), keep_months, as_of))
    named = F.col("customer_number").isNotNull() | F.col("customer_name").isNotNull()
    dates = [row[0] for row in reports.where(named).join(inactive, "customer_key", "left_semi").select("snapshot_date").distinct().collect()]
    if dates:
        marked = reports.where(F.col("snapshot_date").isin(dates)).join(inactive.withColumn("_inactive", F.lit(True)), "customer_key", "left")
        cleared = [F.when(F.col("_inactive").isNull(), F.col(c)).alias(c) if c in ("customer_number", "customer_name") else F.col(c) for c in reports.columns]
        folder = new_version_dir(spark, database, HISTORY_TABLE)
        marked.select(*cleared).write.partitionBy("snapshot_date").parquet(folder)
        for date in dates:
            slice_of = f"`{database}`.`{HISTORY_TABLE}` PARTITION (snapshot_date = DATE'{date}')"
            spark.sql(f"ALTER TABLE {slice_of} SET LOCATION '{folder}/snapshot_date={date}'")
        spark.catalog.refreshTable(f"{database}.{HISTORY_TABLE}")
    refresh_table(without_personal_details(customers, inactive), database, CUSTOMERS.table)
    return spark.table(f"{database}.{CUSTOMERS.table}")
