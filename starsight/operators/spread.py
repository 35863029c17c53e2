"""Grouping by keys that are nearly as many as the lines.

A task that groups rows keeps every key it meets in memory. After a shuffle, Spark joins small
partitions up to a size in compressed bytes, and order numbers compress so well that such a task can get
millions of keys. Rows that are dealt to a given number of tasks stay apart.

The same holds for a join that sorts both sides. One that hashes the smaller side lets the lines pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Lines whose keys one task groups, about; and at most, where that keeps the tasks few (see tasks_for).
LINES_PER_TASK, MOST_LINES = 500_000, 3_000_000
# Rows up to which Spark may choose how to join a table to the lines; it sends one this small to every task.
SMALL_TABLE = 50_000


def tasks_for(lines: DataFrame) -> int:
    """Number of tasks to deal ``lines`` to before they are grouped by keys that seldom repeat. Counts the lines.

    Up to ``spark.shuffle.sort.bypassMergeThreshold`` tasks, each row is written to its task's file at once. For
    more, a task that reads a file gathers and sorts its rows in memory, so tasks get larger first, up to ``MOST_LINES``.
    """
    context, number = lines.sparkSession.sparkContext, lines.count()
    unsorted = int(context.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    tasks = min(-(-number // LINES_PER_TASK), max(unsorted, -(-number // MOST_LINES)))
    return max(context.defaultParallelism, tasks)


def looked_up(rows: DataFrame, size: int) -> DataFrame:
    """``rows``, one of two sides of a join, hashed there if their number ``size`` is too large to send them to every task."""
    return rows.hint("shuffle_hash") if size > SMALL_TABLE else rows
