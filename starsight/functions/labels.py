"""Segment labels. Ranges include both ends; the first rule that holds wins and a
NULL input falls through to the last label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cost_range(cost: Column | str) -> Column:
    """Unit-cost band: 'Below 100', '100 - 499', '500 - 1000', else 'Above 1000' (NULL too)."""
    c = _col(cost)
    return (
        F.when(c < 100, "Below 100")
        .when(c.between(100, 499), "100 - 499")
        .when(c.between(500, 1000), "500 - 1000")
        .otherwise("Above 1000")
    )


def customer_status(lifespan: Column | str, spending: Column | str, min_months: int = 12, vip_spend: int = 5000) -> Column:
    """'VIP' for a long history and high spend, 'Regular' for a long history, else 'New' (NULLs too)."""
    life, spend = _col(lifespan), _col(spending)
    return (
        F.when((life >= min_months) & (spend > vip_spend), "VIP")
        .when((life >= min_months) & (spend <= vip_spend), "Regular")
        .otherwise("New")
    )


def age_status(age: Column | str) -> Column:
    """Age band: 'Below 20', '20-29', '30-39', '40-50', else 'Above 50' (NULL too)."""
    a = _col(age)
    return (
        F.when(a < 20, "Below 20")
        .when(a.between(20, 29), "20-29")
        .when(a.between(30, 39), "30-39")
        .when(a.between(40, 50), "40-50")
        .otherwise("Above 50")
    )


def product_segment(total_sales: Column | str, bands: Sequence[int | None] = (2430, 459771, 917113)) -> Column:
    """Revenue segment from ``bands = (low minimum, low maximum, mid maximum)``.

    Sales from the low minimum to the low maximum are 'Low Performers', above that up
    to the mid maximum 'Mid-Range', and everything else 'High Revenue' -- including
    sales below the low minimum and NULL. A low minimum of None opens the low band
    downward.
    """
    low_min, low_max, mid_max = bands
    s = _col(total_sales)
    low = s <= low_max if low_min is None else s.between(low_min, low_max)
    return F.when(low, "Low Performers").when((s > low_max) & (s <= mid_max), "Mid-Range").otherwise("High Revenue")


def sign_status(value: Column | str, positive: str, negative: str, zero: str) -> Column:
    """Label by sign; NULL gets the ``zero`` label."""
    v = _col(value)
    return F.when(v > 0, positive).when(v < 0, negative).otherwise(zero)
