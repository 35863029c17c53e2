"""Job entry points: one function per analysis, taking ``(spark, warehouse_dir)``.

``warehouse_dir`` holds the tables as Parquet (``fact_sales.parquet``,
``dim_customers.parquet``, ``dim_products.parquet``, ``landing_lines.parquet``).
Parameters take their documented defaults; analyses that depend on a reporting
date use ``as_of`` (default: today's date in UTC). Each returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession

from starsight.plans import approximate, baskets, customers, daily, demand, exploration, history, modeling, profiling, quality, rankings, records, reports, segments, shares, trends
from starsight.sinks import deliveries, retention, suite, warehouse
from starsight.sinks.quality import record_integrity_checks
from starsight.sinks.tables import refresh_table
from starsight.sources import landing, read_star, read_table
from starsight.streaming import jobs as streams
from starsight.streaming import state


def today() -> dt.date:
    """The current date in UTC, the default reporting date."""
    return dt.datetime.now(dt.timezone.utc).date()


def distinct_countries(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return exploration.distinct_countries(read_star(spark, warehouse_dir))


def product_hierarchy(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return exploration.product_hierarchy(read_star(spark, warehouse_dir))


def order_date_range(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return exploration.order_date_range(read_star(spark, warehouse_dir))


def customer_age_range(spark: SparkSession, warehouse_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return exploration.customer_age_range(read_star(spark, warehouse_dir), as_of or today())


def kpi_summary(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return exploration.kpi_summary(read_star(spark, warehouse_dir))


def kpi_measures(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return exploration.kpi_measures(read_star(spark, warehouse_dir))


def kpi_by_year(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return exploration.kpi_by_year(read_star(spark, warehouse_dir))


def customers_by_country(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return exploration.customers_by_country(read_star(spark, warehouse_dir))


def customers_by_country_ci(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return exploration.customers_by_country_ci(read_star(spark, warehouse_dir))


def customers_by_gender(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return exploration.customers_by_gender(read_star(spark, warehouse_dir))


def products_by_category(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return exploration.products_by_category(read_star(spark, warehouse_dir))


def avg_cost_by_category(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return exploration.avg_cost_by_category(read_star(spark, warehouse_dir))


def revenue_by_category(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return exploration.revenue_by_category(read_star(spark, warehouse_dir))


def revenue_by_category_ci(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return exploration.revenue_by_category_ci(read_star(spark, warehouse_dir))


def revenue_by_customer(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return exploration.revenue_by_customer(read_star(spark, warehouse_dir))


def items_sold_by_country(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return exploration.items_sold_by_country(read_star(spark, warehouse_dir))


def top_products(spark: SparkSession, warehouse_dir: str, n: int = 5) -> DataFrame:
    return rankings.top_products(read_star(spark, warehouse_dir), n)


def top_products_ranked(spark: SparkSession, warehouse_dir: str, n: int = 5) -> DataFrame:
    return rankings.top_products_ranked(read_star(spark, warehouse_dir), n)


def bottom_products(spark: SparkSession, warehouse_dir: str, n: int = 5) -> DataFrame:
    return rankings.bottom_products(read_star(spark, warehouse_dir), n)


def top_subcategories(spark: SparkSession, warehouse_dir: str, n: int = 5) -> DataFrame:
    return rankings.top_subcategories(read_star(spark, warehouse_dir), n)


def bottom_subcategories(spark: SparkSession, warehouse_dir: str, n: int = 5) -> DataFrame:
    return rankings.bottom_subcategories(read_star(spark, warehouse_dir), n)


def top_customers(spark: SparkSession, warehouse_dir: str, n: int = 10) -> DataFrame:
    return rankings.top_customers(read_star(spark, warehouse_dir), n)


def top_customers_ranked(spark: SparkSession, warehouse_dir: str, n: int = 10) -> DataFrame:
    return rankings.top_customers_ranked(read_star(spark, warehouse_dir), n)


def customers_fewest_orders(spark: SparkSession, warehouse_dir: str, n: int = 3) -> DataFrame:
    return rankings.customers_fewest_orders(read_star(spark, warehouse_dir), n)


def top_products_per_category(spark: SparkSession, warehouse_dir: str, n: int = 3) -> DataFrame:
    return rankings.top_products_per_category(read_star(spark, warehouse_dir), n)


def sales_by_year(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return trends.sales_by_year(read_star(spark, warehouse_dir))


def sales_by_month_name(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return trends.sales_by_month_name(read_star(spark, warehouse_dir))


def sales_by_weekday(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return trends.sales_by_weekday(read_star(spark, warehouse_dir))


def monthly_sales(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return trends.monthly_sales(read_star(spark, warehouse_dir))


def running_sales_monthly(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return trends.running_sales_monthly(read_star(spark, warehouse_dir))


def running_sales_yearly(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return trends.running_sales_yearly(read_star(spark, warehouse_dir))


def running_average_price(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return trends.running_average_price(read_star(spark, warehouse_dir))


def product_yearly_performance(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return trends.product_yearly_performance(read_star(spark, warehouse_dir))


def category_yearly_growth(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return trends.category_yearly_growth(read_star(spark, warehouse_dir))


def category_contribution(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return trends.category_contribution(read_star(spark, warehouse_dir))


def category_yearly_contribution(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return trends.category_yearly_contribution(read_star(spark, warehouse_dir))


def country_monthly_sales(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return trends.country_monthly_sales(read_star(spark, warehouse_dir))


def product_cost_ranges(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return segments.product_cost_ranges(read_star(spark, warehouse_dir))


def customer_segments(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return segments.customer_segments(read_star(spark, warehouse_dir))


def customer_segment_summary(spark: SparkSession, warehouse_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return segments.customer_segment_summary(read_star(spark, warehouse_dir), as_of or today())


def product_segment_summary(spark: SparkSession, warehouse_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return segments.product_segment_summary(read_star(spark, warehouse_dir), as_of or today())


def rfm_scores(spark: SparkSession, warehouse_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return segments.rfm_scores(read_star(spark, warehouse_dir), as_of or today())


def report_customers(spark: SparkSession, warehouse_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return reports.report_customers(read_star(spark, warehouse_dir), as_of or today())


def report_products(spark: SparkSession, warehouse_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return reports.report_products(read_star(spark, warehouse_dir), as_of or today())


def check_star_integrity(
    spark: SparkSession, warehouse_dir: str, database: str = "sales_checks", fail_on: Sequence[str] = ()
) -> DataFrame:
    """Stores the results with the run's time; raises if a check named in ``fail_on`` does not pass."""
    stored = record_integrity_checks(read_star(spark, warehouse_dir), database, fail_on)
    return stored.select("check_name", "failing_rows", "passed")


def unmatched_keys(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return quality.unmatched_keys(read_star(spark, warehouse_dir))


def profile_tables(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return profiling.profile_tables(read_star(spark, warehouse_dir))


def profile_columns(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return profiling.profile_columns(read_star(spark, warehouse_dir))


# Loads from delivered files ------------------------------------------------

LOAD_DATABASE = "sales_loaded"
REPORT_DATABASE = "sales_reports"
MERGE_DATABASE = "sales_merged"
SUITE_DATABASE = "sales_analyses"
UPDATE_DATABASE = "sales_updated"
RETENTION_DATABASE = "sales_retained"


def _lines(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return read_table(spark, warehouse_dir, "landing_lines")


def load_customers(spark: SparkSession, warehouse_dir: str, database: str = LOAD_DATABASE) -> DataFrame:
    return warehouse.load_table(spark, landing.CUSTOMERS, _lines(spark, warehouse_dir), database)


def load_products(spark: SparkSession, warehouse_dir: str, database: str = LOAD_DATABASE) -> DataFrame:
    return warehouse.load_table(spark, landing.PRODUCTS, _lines(spark, warehouse_dir), database)


def load_sales(spark: SparkSession, warehouse_dir: str, database: str = LOAD_DATABASE) -> DataFrame:
    return warehouse.load_table(spark, landing.SALES, _lines(spark, warehouse_dir), database)


def rejected_lines(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return landing.rejected_lines(_lines(spark, warehouse_dir))


def load_warehouse(spark: SparkSession, warehouse_dir: str, database: str = LOAD_DATABASE) -> DataFrame:
    return warehouse.load_warehouse(spark, _lines(spark, warehouse_dir), database)


def database_of(name: str, warehouse_dir: str) -> str:
    """A database of its own for each warehouse folder, for jobs that build on what earlier runs left."""
    return f"{name}_{crc32(warehouse_dir.rstrip('/').encode()):08x}"


def merge_customer_deliveries(spark: SparkSession, warehouse_dir: str, database: str | None = None) -> DataFrame:
    """The first run starts from the folder's customers, later ones from the table that the run before left."""
    database = database or database_of(MERGE_DATABASE, warehouse_dir)
    if not spark.catalog.tableExists(f"{database}.dim_customers"):
        warehouse.register_star(spark, warehouse_dir, database)
    return warehouse.apply_customer_deliveries(spark, _lines(spark, warehouse_dir), database)


def daily_warehouse_update(spark: SparkSession, warehouse_dir: str, as_of: dt.date | None = None, database: str | None = None) -> DataFrame:
    """The first run starts from the folder's tables, later ones from what the run before left."""
    database = database or database_of(UPDATE_DATABASE, warehouse_dir)
    deliveries.open_warehouse(read_star(spark, warehouse_dir), database)
    return deliveries.update_warehouse(spark, _lines(spark, warehouse_dir), database, as_of or today())


def customer_version_history(spark: SparkSession, warehouse_dir: str, database: str | None = None) -> DataFrame:
    customers = read_table(spark, warehouse_dir, "dim_customers")
    return deliveries.keep_customer_versions(spark, customers, _lines(spark, warehouse_dir), database or database_of(UPDATE_DATABASE, warehouse_dir))


def wide_sales_table(spark: SparkSession, warehouse_dir: str, database: str = REPORT_DATABASE) -> DataFrame:
    """Replaces the table ``wide_sales`` and returns it."""
    refresh_table(records.wide_sales_table(read_star(spark, warehouse_dir)), database, "wide_sales")
    return spark.table(f"{database}.wide_sales")


def erase_inactive_customers(
    spark: SparkSession, warehouse_dir: str, keep_months: int = 24, as_of: dt.date | None = None, database: str | None = None
) -> DataFrame:
    """The first run starts from the folder's tables, later ones from what the run before left; ``as_of`` defaults to the latest order."""
    database = database or database_of(RETENTION_DATABASE, warehouse_dir)
    star = read_star(spark, warehouse_dir)
    retention.open_customer_records(star.customers, read_table(spark, warehouse_dir, "customer_report_history"), database)
    return retention.erase_inactive_customers(star.sales, database, keep_months, as_of)


# Published views, history slices and the suite --------------------------------


def publish_report_views(
    spark: SparkSession, warehouse_dir: str, database: str = REPORT_DATABASE, as_of: dt.date | None = None
) -> DataFrame:
    warehouse.register_star(spark, warehouse_dir, database)
    return warehouse.publish_report_views(spark, database, as_of)


def snapshot_customer_report(
    spark: SparkSession, warehouse_dir: str, as_of: dt.date | None = None, database: str = REPORT_DATABASE
) -> DataFrame:
    return warehouse.snapshot_customer_report(read_star(spark, warehouse_dir), as_of or today(), database)


def snapshot_product_report(
    spark: SparkSession, warehouse_dir: str, as_of: dt.date | None = None, database: str = REPORT_DATABASE
) -> DataFrame:
    return warehouse.snapshot_product_report(read_star(spark, warehouse_dir), as_of or today(), database)


def backfill_customer_history(
    spark: SparkSession, warehouse_dir: str, database: str = REPORT_DATABASE, min_months: int = 12, vip_spend: int = 5000
) -> DataFrame:
    return warehouse.backfill_customer_history(read_star(spark, warehouse_dir), database, min_months, vip_spend)


def customer_status_changes(
    spark: SparkSession, warehouse_dir: str, from_date: dt.date | None = None, to_date: dt.date | None = None
) -> DataFrame:
    return history.customer_status_changes(read_table(spark, warehouse_dir, "customer_report_history"), from_date, to_date)


def run_analysis_suite(
    spark: SparkSession, warehouse_dir: str, as_of: dt.date | None = None, database: str = SUITE_DATABASE
) -> DataFrame:
    as_of = as_of or today()
    return suite.run_analysis_suite(read_star(spark, warehouse_dir), as_of, database, run_id=f"{as_of} {warehouse_dir}")


# Subtotals, shares and profit ---------------------------------------------------


def sales_cube(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return shares.sales_cube(read_star(spark, warehouse_dir))


def customer_revenue_concentration(spark: SparkSession, warehouse_dir: str, a_share: float = 0.8, b_share: float = 0.95) -> DataFrame:
    return shares.customer_revenue_concentration(read_star(spark, warehouse_dir), a_share, b_share)


def product_profit(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return shares.product_profit(read_star(spark, warehouse_dir))


def product_yearly_share(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return shares.product_yearly_share(read_star(spark, warehouse_dir))


def sales_change_drivers(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return shares.sales_change_drivers(read_star(spark, warehouse_dir))


def sales_by_status_at_order(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return history.sales_by_status_at_order(read_star(spark, warehouse_dir), read_table(spark, warehouse_dir, "customer_report_history"))


def active_customers_daily(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return daily.active_customers_daily(read_star(spark, warehouse_dir))


def open_orders_daily(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return daily.open_orders_daily(read_star(spark, warehouse_dir))


# Customer behaviour and approximate measures -----------------------------------


def customer_cohort_retention(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return customers.customer_cohort_retention(read_star(spark, warehouse_dir))


def customer_purchase_intervals(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return customers.customer_purchase_intervals(read_star(spark, warehouse_dir))


def approx_distinct_customers_monthly(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return approximate.approx_distinct_customers_monthly(read_star(spark, warehouse_dir))


def approx_kpi_summary(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return approximate.approx_kpi_summary(read_star(spark, warehouse_dir))


def approx_order_value_quantiles(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return approximate.approx_order_value_quantiles(read_star(spark, warehouse_dir))


def approx_top_products(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return approximate.approx_top_products(read_star(spark, warehouse_dir))


# Market baskets -------------------------------------------------------------------


def product_pairs_bought_together(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return baskets.product_pairs_bought_together(read_star(spark, warehouse_dir))


def frequent_product_sets(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return baskets.frequent_product_sets(read_star(spark, warehouse_dir))


def association_rules(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return baskets.association_rules(read_star(spark, warehouse_dir))


def similar_customers(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return baskets.similar_customers(read_star(spark, warehouse_dir))


# Streaming ------------------------------------------------------------------------


def monthly_sales_stream(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    root = state.stream_root(spark, "monthly_sales_stream", warehouse_dir)
    return streams.monthly_sales_stream(spark, streams.read_fact_stream(spark, warehouse_dir), root)


def daily_product_sales_stream(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    root = state.stream_root(spark, "daily_product_sales_stream", warehouse_dir)
    return streams.daily_product_sales_stream(spark, streams.read_fact_stream(spark, warehouse_dir), root)


def customer_totals_stream(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    root = state.stream_root(spark, "customer_totals_stream", warehouse_dir)
    return streams.customer_totals_stream(spark, streams.read_fact_stream(spark, warehouse_dir), root)


def kpi_summary_stream(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    root = state.stream_root(spark, "kpi_summary_stream", warehouse_dir)
    star = read_star(spark, warehouse_dir)
    lines = streams.read_fact_stream(spark, warehouse_dir)
    return streams.kpi_summary_stream(spark, lines, star.customers, star.products, root)


def load_sales_stream(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    root = state.stream_root(spark, "load_sales_stream", warehouse_dir)
    return streams.load_sales_stream(spark, streams.read_landing_stream(spark, warehouse_dir), root)


# Predictive analyses ------------------------------------------------------------


def customer_clusters(spark: SparkSession, warehouse_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return modeling.customer_clusters(read_star(spark, warehouse_dir), as_of or today())


def monthly_sales_forecast(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return modeling.monthly_sales_forecast(read_star(spark, warehouse_dir))


def product_demand_forecast(spark: SparkSession, warehouse_dir: str, horizon: int = 3) -> DataFrame:
    return demand.product_demand_forecast(read_star(spark, warehouse_dir), horizon)


def product_recommendations(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return modeling.product_recommendations(read_star(spark, warehouse_dir))


def churn_risk(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return modeling.churn_risk(read_star(spark, warehouse_dir))


def customer_lifetime_value(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return modeling.customer_lifetime_value(read_star(spark, warehouse_dir))


def sales_anomaly_days(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return modeling.sales_anomaly_days(read_star(spark, warehouse_dir))
