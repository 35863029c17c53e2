"""Reading delivered files, updating a warehouse with them, versions of customers, and reports for past years."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starsight import jobs
from starsight.plans import demand, history
from starsight.sinks import deliveries
from starsight.sources import Star, landing, read_star, read_table
from starsight.sources.files import read_delivered_lines

AS_OF = dt.date(2025, 1, 1)
LINES = "file_name string, line_no bigint, line string, received_at timestamp"
HEADER = "order_number,product_key,customer_key,order_date,shipping_date,due_date,sales_amount,quantity,price"


def _db() -> str:
    return "t_" + uuid.uuid4().hex[:10]


def _rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def _write(folder: str, name: str, content: bytes) -> None:
    os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
    with open(f"{folder}/{name}", "wb") as file:
        file.write(content)


def _delivery(spark, files: dict[str, list[str]]):
    """Made-up files, each received a day after the one before."""
    rows = [(name, n, line, dt.datetime(2025, 1, day)) for day, (name, lines) in enumerate(files.items(), 1) for n, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, LINES)


def test_lines_keep_their_numbers_across_blocks(spark, scratch_dir):
    _write(scratch_dir, "crm/a b+c%20é.csv", b"h\r\nx\r\n\r\n\ny")
    _write(scratch_dir, "crm/empty.csv", b"")
    _write(scratch_dir, "pos/large.csv", b"".join(b"%d\n" % i for i in range(1, 50_001)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", 40_000)
        lines = read_delivered_lines(spark, scratch_dir)
        small = lines.where("file_name not like 'pos%'").select("file_name", "line_no", "line")
        assert _rows(small) == Counter(("crm/a b+c%20é.csv", n, t) for n, t in enumerate(["h\r", "x\r", "\r", "", "y"], 1))
        large = lines.where("file_name = 'pos/large.csv'")
        assert large.count() == 50_000 and large.where("line_no <> int(line)").count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_loading_files_reports_each_and_keeps_rejects(spark, scratch_dir):
    good, db = "SO1,7,11000,2024-01-31,,,10,1,10", _db()
    # Deliberately bad lines: a second carriage return, and a key that is no number.
    bad = [good + "\r\r", "SO2,N/A,11000,,,,10,1,10"]
    _write(scratch_dir, "pos/sales_1.csv", "\n".join([HEADER, good + "\r", *bad, "\r", good, ""]).encode())
    _write(scratch_dir, "crm/customers_1.csv", b"customer_key\n")
    _write(scratch_dir, "notes/x.csv", b"a\nb\n")
    for _ in range(2):
        out = deliveries.load_delivered_files(spark, scratch_dir, db)
        assert _rows(out) == Counter([("pos/sales_1.csv", "fact_sales", 2, 2), ("crm/customers_1.csv", "dim_customers", 0, 0)])
        assert spark.table(f"{db}.fact_sales").count() == 2 and spark.table(f"{db}.dim_customers").count() == 0
        rejected = spark.table(f"{db}.rejected_lines").select("file_name", "line_no", "line")
        assert _rows(rejected) == Counter(("pos/sales_1.csv", n, t) for n, t in enumerate(bad, 3))


def test_two_carriage_returns_are_rejected_for_every_kind_of_value(spark):
    # Made-up lines whose last field is a number, a date or text.
    files = {"pos/sales_1.csv": [HEADER, "S,1,1,,,,1,1,1\r\r"], "crm/customers_1.csv": ["h", "1,1,n,a,b,c,d,e,,2024-01-01\r\r"], "erp/products_1.csv": ["h", "1,1,n,a,b,c,d,e,1,x,2024-01-01\r"]}
    lines = _delivery(spark, files)
    assert {r.file_name for r in landing.rejected_lines(lines).collect()} == {"pos/sales_1.csv", "crm/customers_1.csv"}
    assert landing.load_products(lines).count() == 1


def test_daily_update_knows_files_by_their_content(spark, sf0001):
    db, star = _db(), read_star(spark, sf0001)
    deliveries.open_warehouse(star, db)
    sales = f"{db}.fact_sales"
    lines = ["SO_A,1,11000,2024-12-30,,,10,1,10", "SO_A,1,11000,2024-12-30,,,10,1,10", "SO_B,x,,,,,,,"]
    first = {"pos/sales_1.csv": [HEADER, *lines], "pos/sales_1_resend.csv": [HEADER, *lines], "pos/sales_2.csv": [HEADER, *reversed(lines)]}
    report = _rows(deliveries.update_warehouse(spark, _delivery(spark, first), db, AS_OF))
    before = star.sales.count()
    assert spark.table(sales).count() == before + 4
    # The same files under other names, and one more.
    later = {f"pos/sales_late_{i}.csv": content for i, content in enumerate(first.values())}
    assert _rows(deliveries.update_warehouse(spark, _delivery(spark, later), db, AS_OF)) == report
    assert spark.table(sales).count() == before + 4
    deliveries.update_warehouse(spark, _delivery(spark, later | {"pos/sales_3.csv": [HEADER, lines[0]]}), db, AS_OF)
    assert spark.table(sales).count() == before + 5
    assert spark.table(f"{db}.rejected_lines").count() == 6


def test_daily_update_takes_up_a_load_that_stopped(spark, sf0001, monkeypatch):
    db, lines = _db(), _delivery(spark, {"pos/sales_1.csv": [HEADER, "SO_A,1,11000,2024-12-30,,,10,1,10"]})
    deliveries.open_warehouse(read_star(spark, sf0001), db)
    before = spark.table(f"{db}.fact_sales").count()

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(deliveries, "overwrite_slice", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            deliveries.append_new_sales(spark, lines, db)
    assert deliveries.append_new_sales(spark, lines, db)
    assert deliveries.append_new_sales(spark, lines, db) is None
    assert spark.table(f"{db}.fact_sales").count() == before + 1


def _customer(key: int, country: str) -> str:
    return f"{key},1,n,Ann,B,{country},d,e,,2024-01-01"


def test_versions_of_a_customer(spark):
    columns = landing.CUSTOMERS.schema
    day = lambda d: dt.datetime(2025, 1, d)
    base = spark.createDataFrame([(1, 1, "n", "Ann", "B", c, "d", "e", None, dt.date(2024, 1, 1)) for c in ("Chad", "Peru", None)] + [(None,) * 10], columns)
    files = {
        "crm/customers_1.csv": ["h", _customer(1, "Peru"), _customer(2, "Togo")],
        "crm/customers_2.csv": ["h", _customer(1, "Oman"), _customer(1, "Iran"), _customer(2, "Togo")],
        "crm/customers_3.csv": ["h", _customer(1, "Peru")],
    }
    lines = _delivery(spark, files)
    expected = {
        (1, "Peru", None, day(2), False), (1, "Iran", day(2), day(3), False), (1, "Peru", day(3), None, True), (2, "Togo", day(1), None, True),
    }
    db = _db()
    # In any order, and again, the files lead to the same versions.
    late = lines.where("file_name like '%_2.csv'")
    for delivered in (lines.join(late, "file_name", "left_anti").select(*lines.columns), late, lines):
        out = deliveries.keep_customer_versions(spark, base, delivered, db)
    got = [(r.customer_key, r.country, r.valid_from, r.valid_to, r.is_current) for r in out.collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_version_history_has_one_current_row_per_customer(spark, odd):
    db = _db()
    out = jobs.customer_version_history(spark, odd, db)
    first = _rows(out)
    keys = out.groupBy("customer_key").agg(F.count_if("is_current").alias("current"))
    assert keys.where("current <> 1").count() == 0 and keys.count() < out.count()
    assert _rows(jobs.customer_version_history(spark, odd, db)) == first


def test_years_without_sales_repeat_the_one_before(spark, sf0001):
    star = read_star(spark, sf0001)
    gap = Star(star.sales.where("year(order_date) in (2019, 2022)"), star.customers, star.products)
    out = history.customer_reports_by_year(gap)
    counts = {r.snapshot_date.year: r["count"] for r in out.groupBy("snapshot_date").count().collect()}
    assert counts[2019] == counts[2020] == counts[2021] < counts[2022]
    assert history.customer_reports_by_year(Star(star.sales.limit(0), star.customers, star.products)).count() == 0


def test_swapped_dates_swap_old_and_new(spark, sf001):
    a, b = dt.date(2023, 6, 30), dt.date(2025, 1, 31)
    forward = jobs.customer_status_changes(spark, sf001, a, b)
    back = jobs.customer_status_changes(spark, sf001, b, a)
    assert forward.count() > 0
    assert _rows(forward) == _rows(back.select("customer_key", "new_customer_status", "old_customer_status", "new_age_status", "old_age_status"))
    stored = read_table(spark, sf001, "customer_report_history")
    assert history.customer_status_changes(stored.where(F.col("snapshot_date") == a)).count() == 0


@pytest.mark.parametrize("end", [dt.date(2024, 9, 30), dt.date(2024, 6, 30)])
def test_demand_forecast_beats_the_same_month_last_year(spark, sf001, end):
    star = read_star(spark, sf001)
    known = Star(star.sales.where(F.col("order_date") <= end), star.customers, star.products)
    forecast = demand.product_demand_forecast(known).toPandas()
    names = star.products.select("product_key", "product_name").distinct()
    sold = star.sales.join(names, "product_key").groupBy("product_name", F.trunc("order_date", "month").alias("forecast_month")).agg(F.sum("quantity").alias("units")).toPandas()
    units = {(r.product_name, r.forecast_month): r.units for r in sold.itertuples()}
    assert len(forecast) == 3 * forecast.product_name.nunique() and set(forecast.forecast_month) == {dt.date(end.year, end.month + i, 1) for i in (1, 2, 3)}
    error = lambda guess: sum(abs(guess(r) - units.get((r.product_name, r.forecast_month), 0)) for r in forecast.itertuples())
    last_year = lambda r: units.get((r.product_name, r.forecast_month.replace(year=r.forecast_month.year - 1)), 0)
    assert error(lambda r: r.forecast_units) < 0.95 * error(last_year)
