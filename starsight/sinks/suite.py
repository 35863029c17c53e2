"""Run every report analysis for one as-of date and store each result as a table.

Each analysis is written with ``refresh_table`` (replacing earlier results) and
then recorded in a progress table keyed by run id. A rerun with the same run id
skips analyses already recorded, so after a failure only the unfinished ones are
redone. Analyses run as concurrent Spark jobs from a small thread pool; progress
records are written from the calling thread only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, as_completed

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsight.plans import exploration, rankings, reports, segments, trends
from starsight.sinks.tables import ensure_database, open_table, refresh_table
from starsight.sources import Star

PROGRESS_TABLE = "analysis_suite_progress"
PROGRESS_COLUMNS = "run_id string, analysis_name string, row_count bigint, finished_at timestamp"


def suite_analyses(as_of: dt.date) -> dict[str, Callable[[Star], DataFrame]]:
    """The analyses of the suite, by name, with ``as_of`` bound and other parameters at their defaults."""
    return {
        "distinct_countries": exploration.distinct_countries,
        "product_hierarchy": exploration.product_hierarchy,
        "order_date_range": exploration.order_date_range,
        "customer_age_range": lambda s: exploration.customer_age_range(s, as_of),
        "kpi_summary": exploration.kpi_summary,
        "kpi_measures": exploration.kpi_measures,
        "customers_by_country": exploration.customers_by_country,
        "customers_by_gender": exploration.customers_by_gender,
        "products_by_category": exploration.products_by_category,
        "avg_cost_by_category": exploration.avg_cost_by_category,
        "revenue_by_category": exploration.revenue_by_category,
        "revenue_by_customer": exploration.revenue_by_customer,
        "items_sold_by_country": exploration.items_sold_by_country,
        "top_products": rankings.top_products,
        "top_products_ranked": rankings.top_products_ranked,
        "bottom_products": rankings.bottom_products,
        "top_subcategories": rankings.top_subcategories,
        "bottom_subcategories": rankings.bottom_subcategories,
        "top_customers": rankings.top_customers,
        "top_customers_ranked": rankings.top_customers_ranked,
        "customers_fewest_orders": rankings.customers_fewest_orders,
        "sales_by_year": trends.sales_by_year,
        "sales_by_month_name": trends.sales_by_month_name,
        "sales_by_weekday": trends.sales_by_weekday,
        "monthly_sales": trends.monthly_sales,
        "running_sales_monthly": trends.running_sales_monthly,
        "running_sales_yearly": trends.running_sales_yearly,
        "running_average_price": trends.running_average_price,
        "product_yearly_performance": trends.product_yearly_performance,
        "category_contribution": trends.category_contribution,
        "product_cost_ranges": segments.product_cost_ranges,
        "customer_segments": segments.customer_segments,
        "report_customers": lambda s: reports.report_customers(s, as_of),
        "report_products": lambda s: reports.report_products(s, as_of),
    }


def _finished(spark: SparkSession, database: str, run_id: str) -> dict[str, int]:
    """Analyses stored since the last complete run with ``run_id``, and their row counts."""
    open_table(spark, database, PROGRESS_TABLE, StructType.fromDDL(PROGRESS_COLUMNS))
    progress = spark.table(f"{database}.{PROGRESS_TABLE}").where(F.col("run_id") == run_id)
    # A record without a name closes a complete run.
    closed = progress.where("analysis_name IS NULL").agg(F.max("finished_at").alias("closed"))
    open_run = progress.join(F.broadcast(closed), (F.col("finished_at") > F.col("closed")) | F.col("closed").isNull())
    return {r.analysis_name: r.row_count for r in open_run.collect() if spark.catalog.tableExists(f"{database}.{r.analysis_name}")}


def run_analysis_suite(
    star: Star, as_of: dt.date, database: str, run_id: str | None = None, parallelism: int = 4
) -> DataFrame:
    """Write every suite analysis to ``database.<analysis name>``; return (analysis_name, row_count).

    ``run_id`` (default: the as-of date) identifies the run for restarts; runs over different
    inputs need different ones. After a failure, a call with the same id redoes only what is
    missing; after a complete run it computes everything anew. An analysis that fails
    doesn't stop the others; its error is raised once they are stored.
    """
    spark = star.sales.sparkSession
    ensure_database(spark, database)
    run_id = run_id or as_of.isoformat()
    counts = _finished(spark, database, run_id)
    todo = {name: f for name, f in suite_analyses(as_of).items() if name not in counts}

    def run(name: str, analysis: Callable[[Star], DataFrame]) -> int:
        refresh_table(analysis(star), database, name)
        return spark.table(f"{database}.{name}").count()

    def record(name: str | None, rows: int | None) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        row = spark.createDataFrame([(run_id, name, rows, now)], PROGRESS_COLUMNS)
        row.write.mode("append").format("parquet").saveAsTable(f"{database}.{PROGRESS_TABLE}")

    errors = []
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {pool.submit(run, name, f): name for name, f in todo.items()}
        for future in as_completed(futures):
            if future.exception() is not None:
                errors.append(future.exception())
                continue
            counts[futures[future]] = future.result()
            record(futures[future], future.result())
    if errors:
        raise errors[0]
    record(None, None)
    return spark.createDataFrame(sorted(counts.items()), "analysis_name string, row_count bigint")
