"""Column expressions shared by the analyses.

They reproduce the arithmetic and calendar rules the reports are defined with
(calendar boundaries crossed, truncating integer division, labels) as plain
built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from starsight.functions.arithmetic import int_avg, int_div
from starsight.functions.dates import (
    month_diff,
    month_name,
    month_start,
    weekday_name,
    year_diff,
    year_start,
    year_text,
)
from starsight.functions.labels import (
    age_status,
    cost_range,
    customer_status,
    product_segment,
    sign_status,
)
from starsight.functions.text import fold_key, full_name, percent_label

__all__ = [
    "age_status",
    "cost_range",
    "customer_status",
    "fold_key",
    "full_name",
    "int_avg",
    "int_div",
    "month_diff",
    "month_name",
    "month_start",
    "percent_label",
    "product_segment",
    "sign_status",
    "weekday_name",
    "year_diff",
    "year_start",
    "year_text",
]
