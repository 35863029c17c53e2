"""Recording integrity checks and stopping a run when chosen checks fail."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsight.plans.quality import CHECK_NAMES, check_star_integrity
from starsight.sinks.tables import open_table
from starsight.sources import Star

HISTORY_TABLE = "integrity_check_history"


class IntegrityCheckFailed(RuntimeError):
    """Raised when a check the caller requires to pass has failing rows."""


def record_integrity_checks(
    star: Star, database: str, fail_on: Sequence[str] = (), table: str = HISTORY_TABLE
) -> DataFrame:
    """Run the star checks, append them with the run time to a history table, then enforce ``fail_on``.

    The results are stored before any check is enforced, so a failed run still
    leaves its evidence. Returns the stored rows of this run.
    """
    unknown = set(fail_on) - set(CHECK_NAMES)
    if unknown:
        raise ValueError(f"unknown checks: {sorted(unknown)}")
    spark = star.sales.sparkSession
    run_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    results = check_star_integrity(star).select(F.lit(run_at).cast("timestamp").alias("run_at"), "*")
    open_table(spark, database, table, results.schema)
    results.write.mode("append").format("parquet").saveAsTable(f"{database}.{table}")
    stored = spark.table(f"{database}.{table}").where(F.col("run_at") == F.lit(run_at).cast("timestamp"))
    failing = [
        (r.check_name, r.failing_rows)
        for r in stored.where(F.col("check_name").isin(list(fail_on)) & ~F.col("passed")).collect()
    ]
    if failing:
        raise IntegrityCheckFailed(f"checks failed: {sorted(failing)}")
    return stored
