"""Table writes that never leave a table half-replaced.

``refresh_table`` writes the new rows to a fresh versioned folder beside the
table's previous versions and only then points the catalog table at it
(``ALTER TABLE ... SET LOCATION``). If the write fails, the table still reads its
previous version; running the same load twice leaves the same rows, never
doubled ones. Earlier versions are left in place for the retention policy of
the warehouse to clear; this module only ever writes new folders.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def ensure_database(spark: SparkSession, database: str) -> str:
    """Create ``database`` if missing; return its location."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    return spark.catalog.getDatabase(database).locationUri.rstrip("/")


def new_version_dir(spark: SparkSession, database: str, table: str) -> str:
    """A folder no earlier write used, under the database's location."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{ensure_database(spark, database)}/{table}/_v{stamp}_{uuid.uuid4().hex[:8]}"


def refresh_table(df: DataFrame, database: str, table: str) -> str:
    """Replace the rows of ``database.table`` with ``df``; return the new version's folder."""
    spark = df.sparkSession
    path = new_version_dir(spark, database, table)
    df.write.mode("errorifexists").parquet(path)
    name = f"`{database}`.`{table}`"
    if spark.catalog.tableExists(table, database):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(f"{database}.{table}", path=path, source="parquet")
    return path


def register_parquet(spark: SparkSession, database: str, table: str, path: str) -> None:
    """Expose existing Parquet data at ``path`` as catalog table ``database.table`` (no copy)."""
    ensure_database(spark, database)
    name = f"`{database}`.`{table}`"
    if spark.catalog.tableExists(table, database):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")


def open_table(spark: SparkSession, database: str, table: str, schema: StructType, slice_column: str | None = None) -> None:
    """Create ``database.table`` unless it exists, partitioned by ``slice_column`` if given.

    A catalog kept in memory forgets its tables when the session ends, while their
    files stay. Such a folder becomes the table again, with all rows it holds.
    """
    ensure_database(spark, database)
    name = f"`{database}`.`{table}`"
    if spark.catalog.tableExists(f"{database}.{table}"):
        return
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
    slices = f"PARTITIONED BY (`{slice_column}`)" if slice_column else ""
    create = f"CREATE TABLE {name} ({columns}) USING parquet {slices}"
    try:
        spark.sql(create)
    except PySparkException as error:
        if error.getCondition() != "LOCATION_ALREADY_EXISTS":
            raise
        spark.sql(f"{create} LOCATION '{ensure_database(spark, database)}/{table}'")
        if slice_column:
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def overwrite_slice(df: DataFrame, database: str, table: str, slice_column: str, value: dt.date | str) -> None:
    """Make ``df`` the slice ``value`` of a table partitioned by ``slice_column``, a date or text.

    Only that slice is named in the statement, so all others stay as they are
    whatever the session's overwrite mode. The table is created on first use.
    """
    spark = df.sparkSession
    rows = df.drop(slice_column)
    open_table(spark, database, table, rows.limit(0).withColumn(slice_column, F.lit(value)).schema, slice_column)
    literal = f"DATE'{value.isoformat()}'" if isinstance(value, dt.date) else f"'{value}'"
    spark.sql(
        f"INSERT OVERWRITE TABLE `{database}`.`{table}` PARTITION (`{slice_column}` = {literal}) SELECT * FROM {{rows}}",
        rows=rows,
    )
