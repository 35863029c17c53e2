"""Forecasting the units that every product will sell in the coming months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsight.functions import month_diff, month_start
from starsight.sources import Star

# Months after which a sale counts half in a product's share of all units.
HALF_LIFE = 12


def product_demand_forecast(star: Star, horizon: int = 3) -> DataFrame:
    """``(product_name, forecast_month, forecast_units)`` for every product name sold and each of the next ``horizon`` months.

    One product's months are too few and too noisy to show a season. So the season and the growth come from all
    products together: a month's total is that of the year before times the growth of the last
    twelve months. Each product then gets its share of that total, measured since its first
    sale with recent months counting more. A share is one weighted sum, so any number of products is
    fitted in a single aggregation.

    The last month counts only if sales reach its last day. Lines without a date or a known product name are left out.
    """
    names = star.products.select("product_key", "product_name").where("product_key is not null and product_name is not null").distinct()
    dated = star.sales.where("order_date is not null")
    per_key = dated.groupBy("product_key", month_start("order_date").alias("month")).agg(F.sum("quantity").alias("units"))
    latest = dated.agg(F.max("order_date").alias("day")).select(month_start(F.date_add("day", 1)).alias("next")).scalar()
    monthly = per_key.join(names, "product_key").where(F.col("month") < latest).groupBy("product_name", "month").agg(F.sum("units").alias("units"))

    # One row per calendar month from here on.
    age = month_diff("month", latest)
    all_products = monthly.groupBy("month").agg(F.sum("units").alias("total")).withColumn("age", age).withColumn("weight", F.pow(F.lit(0.5), F.col("age") / HALF_LIFE))
    since = Window.orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = all_products.withColumn("weighted_since", F.sum(F.col("weight") * F.col("total")).over(since))
    year = lambda first: F.sum(F.when(F.col("age").between(first, first + 11), F.col("total")))
    growth = totals.agg(F.when(F.max("age") >= 24, F.try_divide(year(1), year(13))).alias("growth")).select(F.coalesce("growth", F.lit(1.0))).scalar()
    mean = totals.agg((year(1) / F.least(F.max("age"), F.lit(12))).alias("mean")).scalar()
    same_month = totals.select(F.add_months("month", 12).alias("forecast_month"), (F.col("total") * growth).alias("expected"))

    weights = totals.select("month", "weight")
    sold = monthly.join(weights, "month").groupBy("product_name").agg(F.min("month").alias("month"), F.sum(F.col("weight") * F.col("units")).alias("weighted"))
    shares = sold.join(totals.select("month", "weighted_since"), "month").select("product_name", F.coalesce(F.try_divide("weighted", "weighted_since"), F.lit(0.0)).alias("share"))
    ahead = shares.withColumn("next", latest).withColumn("months", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))))
    every_month = ahead.withColumn("forecast_month", F.add_months("next", F.col("months")))
    expected = F.coalesce("expected", mean)
    return every_month.join(same_month, "forecast_month", "left").select("product_name", "forecast_month", (F.col("share") * expected).alias("forecast_units"))
