"""Intermediate tables on storage that every executor can read."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``).

    A session on a single machine that names none gets a temporary folder; on a
    cluster that is an error, because executors would not see each other's files.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="starsight-shared-")
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for one run's files under the shared folder; no two calls return the same."""
    return f"{shared_folder(spark)}/starsight-{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written to the shared folder as Parquet and read back.

    Later stages read the files, so losing an executor costs no recomputation of
    what came before. The files stay, as Spark's own checkpoints do, for the
    cluster's retention of that folder.
    """
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name``, a Parquet file or folder of Parquet files, from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
