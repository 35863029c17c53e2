"""Taking in delivered files: into emptied tables, on top of a warehouse, or as a history of versions."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starsight.operators.reuse import materialized
from starsight.plans.history import customer_versions
from starsight.plans.reports import report_customers
from starsight.sinks.tables import ensure_database, open_table, overwrite_slice, refresh_table
from starsight.sinks.warehouse import QUARANTINE_TABLE, merge_deliveries
from starsight.sources import CUSTOMERS, KINDS, PRODUCTS, SALES, Star, accepted_rows
from starsight.sources.files import read_delivered_lines
from starsight.sources.landing import counts_by_file, rejected_lines

LOAD_LOG = "loaded_sales_files"
VERSION_TABLE = "customer_versions"


def load_delivered_files(spark: SparkSession, folder: str, database: str) -> DataFrame:
    """Replace the tables of ``database`` with what the files below ``folder`` hold, and say what each file brought.

    Accepted lines become the rows of the customer, product and sales tables. Rejected ones go to the
    quarantine table with their file's name and their line number. Files of no known kind are ignored.

    Returns ``(file_name, table_name, loaded_rows, rejected_lines)``, one row per file.
    """
    ensure_database(spark, database)
    lines = read_delivered_lines(spark, folder)
    for kind in KINDS:
        refresh_table(accepted_rows(kind, lines), database, kind.table)
    refresh_table(rejected_lines(lines), database, QUARANTINE_TABLE)
    return counts_by_file(lines)


def open_warehouse(star: Star, database: str) -> None:
    """Make ``star`` the first contents of ``database``'s tables, unless it already has them.

    Sales are kept in slices, one per load, so that later loads add a slice and rewrite nothing.
    """
    spark = star.sales.sparkSession
    ensure_database(spark, database)
    for kind, rows in ((CUSTOMERS, star.customers), (PRODUCTS, star.products)):
        if not spark.catalog.tableExists(f"{database}.{kind.table}"):
            refresh_table(rows, database, kind.table)
    if not _loads(spark, database):
        overwrite_slice(star.sales, database, SALES.table, "load_id", "initial")


def _loads(spark: SparkSession, database: str) -> list[str]:
    """The loads whose sales are in place: one per run that brought new files."""
    open_table(spark, database, SALES.table, StructType([*SALES.schema, StructField("load_id", StringType())]), "load_id")
    slices = spark.sql(f"SHOW PARTITIONS `{database}`.`{SALES.table}`").collect()
    return [row.partition.split("=", 1)[1] for row in slices]


def file_contents(lines: DataFrame) -> DataFrame:
    """``(file_name, content)``: two files have equal ``content`` if they hold the same lines in the same order."""
    hashes = [F.bit_xor(F.xxhash64("line_no", "line")), F.bit_xor(F.xxhash64("line", "line_no"))]
    return lines.groupBy("file_name").agg(F.concat_ws("-", F.count("*"), *hashes).alias("content"))


def append_new_sales(spark: SparkSession, lines: DataFrame, database: str) -> str | None:
    """Append the sales of files whose content no earlier load brought; return the load's id, None if there are none.

    A file is known by its content, whatever its name, so one delivered again adds nothing. The files of a
    load are logged before their sales appear as one new slice. If a run stops in between, its slice is
    missing, the log's entry counts for nothing, and the next run loads the files again.
    """
    delivered = file_contents(lines.where(F.col("file_name").startswith(SALES.prefix)))
    new = delivered.groupBy("content").agg(F.min("file_name").alias("file_name"))
    open_table(spark, database, LOAD_LOG, new.withColumn("load_id", F.lit("")).schema)
    log = spark.table(f"{database}.{LOAD_LOG}")
    new = materialized(new.join(log.where(F.col("load_id").isin(_loads(spark, database))), "content", "left_anti"))
    if new.isEmpty():
        return None
    load_id = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}_{uuid.uuid4().hex[:8]}"
    new.withColumn("load_id", F.lit(load_id)).write.mode("append").format("parquet").saveAsTable(f"{database}.{LOAD_LOG}")
    rows = accepted_rows(SALES, lines.join(new.select("file_name"), "file_name", "left_semi"))
    overwrite_slice(rows, database, SALES.table, "load_id", load_id)
    return load_id


def update_warehouse(spark: SparkSession, lines: DataFrame, database: str, as_of: dt.date) -> DataFrame:
    """Take ``lines`` into the tables of ``database`` and return the customer report for ``as_of`` over them.

    Customers and products are updated by key, new sales are appended, and rejected lines are put
    aside: those of the files in ``lines`` anew, those of earlier files as they are. Running it again
    with the same lines changes nothing. See :func:`open_warehouse` for how the tables begin.
    """
    for kind in (CUSTOMERS, PRODUCTS):
        refresh_table(merge_deliveries(kind, spark.table(f"{database}.{kind.table}"), lines), database, kind.table)
    append_new_sales(spark, lines, database)
    rejected = rejected_lines(lines)
    if spark.catalog.tableExists(f"{database}.{QUARANTINE_TABLE}"):
        earlier = spark.table(f"{database}.{QUARANTINE_TABLE}")
        rejected = rejected.unionByName(earlier.join(lines.select("file_name").distinct(), "file_name", "left_anti"))
    refresh_table(rejected, database, QUARANTINE_TABLE)
    tables = [spark.table(f"{database}.{kind.table}").select(*kind.schema.names) for kind in (SALES, CUSTOMERS, PRODUCTS)]
    return report_customers(Star(*tables), as_of)


def keep_customer_versions(spark: SparkSession, customers: DataFrame, lines: DataFrame, database: str) -> DataFrame:
    """Bring the table of customer versions in ``database`` up to date with ``lines`` and return it.

    The table begins with ``customers``. A run with lines that it has seen before adds no version.
    """
    ensure_database(spark, database)
    known = spark.table(f"{database}.{VERSION_TABLE}") if spark.catalog.tableExists(f"{database}.{VERSION_TABLE}") else None
    refresh_table(customer_versions(customers, lines, known), database, VERSION_TABLE)
    columns = [*CUSTOMERS.schema.names, "valid_from", "valid_to", "is_current"]
    return spark.table(f"{database}.{VERSION_TABLE}").where("changed").select(*columns)
