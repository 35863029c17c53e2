"""Window frames used by the trend analyses.

Unpartitioned windows run in a single task, so they are only ever applied after
the data has been aggregated to calendar periods or categories, whose number does
not grow with the fact table.
"""

from __future__ import annotations

from pyspark.sql import Window, WindowSpec


def running(order_col: str) -> WindowSpec:
    """From the first row through the current one, ordered by ``order_col``."""
    return Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole(*partition_cols: str) -> WindowSpec:
    """Every row of the partition (all rows when no column is given)."""
    return Window.partitionBy(*partition_cols)
