"""Relational building blocks the analyses are made of."""

from starsight.operators.dimension import FACT_KEY, aggregate_by_dimension_row, totals_by_dimension, with_dimension
from starsight.operators.reuse import materialized
from starsight.operators.spread import looked_up, tasks_for
from starsight.operators.windows import running, whole

__all__ = [
    "FACT_KEY",
    "aggregate_by_dimension_row",
    "looked_up",
    "materialized",
    "running",
    "tasks_for",
    "totals_by_dimension",
    "whole",
    "with_dimension",
]
