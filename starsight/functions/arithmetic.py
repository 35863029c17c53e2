"""Integer arithmetic with truncation toward zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(numerator: Column | str, denominator: Column | str) -> Column:
    """Integer division truncated toward zero (-7 / 2 is -3); NULL when dividing by 0.

    Spark's ``div`` already truncates toward zero; the guard keeps ANSI mode from
    raising on a zero denominator.
    """
    n, d = _col(numerator), _col(denominator)
    return F.when(d != 0, F.call_function("div", n, d))


def int_avg(values: Column | str) -> Column:
    """Aggregate: mean of the non-NULL values truncated toward zero, as bigint.

    NULL when the group has no non-NULL value.
    """
    v = _col(values)
    return int_div(F.sum(v), F.count(v))
