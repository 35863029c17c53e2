"""Where streaming queries keep checkpoints and results, and how results are written."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Raises when the session names none: checkpoints must live on storage every
    executor and a restarted driver can reach.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise ValueError("set spark.checkpoint.dir to a shared folder for streaming checkpoints")
    return configured.rstrip("/")


def stream_root(spark: SparkSession, job: str, source: str) -> str:
    """Folder of one job reading one source: holds ``checkpoints/`` and ``tables/``."""
    digest = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/starsight-streams/{job}/{digest}"


def run_available(query: StreamingQuery) -> None:
    """Wait until a query started with ``availableNow`` has processed everything, and surface errors."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def append_changes(batch: DataFrame, number: int, path: str, slice_by: str | None = None) -> None:
    """Store the rows that micro-batch ``number`` changed, beside those of earlier batches.

    With ``slice_by`` the table is sliced by that column first, so that a reader of few slices opens
    only their files. A batch that runs again after a stop replaces its own rows only, so nothing that
    an earlier batch stored is ever rewritten or lost.
    """
    if slice_by is None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={number}")
        return
    numbered = batch.withColumn("batch", F.lit(number).cast("bigint")).repartition(slice_by)
    numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(slice_by, "batch").parquet(path)


def latest_rows(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """The current row of every key: the one that the latest batch stored. ``schema`` lists all columns."""
    changes = spark.read.schema(f"{schema}, batch bigint").parquet(path)
    values = [c for c in changes.columns if c not in (*keys, "batch")]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("row"))
    return latest.select(*keys, "row.*")


def replace_table(batch: DataFrame, path: str) -> None:
    """Write a complete-mode micro-batch as the whole table."""
    batch.write.mode("overwrite").parquet(path)
