"""Reading a folder of delivered text files as numbered lines."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsight.operators.reuse import materialized


def _below(folder: str, path: str) -> Column:
    """The part of the column ``path`` that follows ``folder``, with escaped characters as they are in the file's name."""
    relative = F.regexp_replace(path, "^.*?" + re.escape(folder.rstrip("/")) + "/", "")
    # Paths come percent-encoded; a plus sign stands for itself there.
    return F.url_decode(F.replace(relative, F.lit("+"), F.lit("%2B")))


def read_delivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of every file below ``folder``: ``(file_name, line_no, line, received_at)``.

    Only a newline ends a line, so carriage returns stay. ``file_name`` is the path below the
    folder, ``line_no`` counts from 1, and ``received_at`` is when the file was last changed. An
    empty file has no lines.

    Large files are read as several blocks by different tasks. Lines are first numbered within
    their block, and each block then starts where those before it end; that takes one count
    per block, and no file has to pass through one task.
    """
    text = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
    # The order in which a task reads is known only while it reads, so it is written down once.
    read = materialized(
        text.select(
            _below(folder, "_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_place"),
            F.col("value").alias("line"),
            F.col("_metadata.file_modification_time").alias("received_at"),
        )
    )
    blocks = read.groupBy("file_name", "_block").agg(F.min("_place").alias("_first"), F.count("*").alias("_lines"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("file_name", "_block", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first")).alias("_offset"))
    numbered = read.join(starts, ["file_name", "_block"])
    return numbered.select("file_name", (F.col("_place") + F.col("_offset") + 1).alias("line_no"), "line", "received_at")
