"""Personal details of inactive customers, and measures per day, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter

from starsight.plans import daily, records, shares
from starsight.sinks import retention
from starsight.sources import CUSTOMER_SCHEMA, PRODUCT_SCHEMA, SALES_SCHEMA, Star
from starsight.sources.schemas import CUSTOMER_HISTORY_SCHEMA


def _day(text: str | None) -> dt.date | None:
    return text and dt.date.fromisoformat(text)


def _frame(spark, schema, rows: list[dict]):
    dates = {f.name for f in schema if f.dataType.typeName() == "date"}
    values = [tuple(_day(row.get(c)) if c in dates else row.get(c) for c in schema.names) for row in rows]
    return spark.createDataFrame(values, schema)


def _star(spark, sales=(), customers=(), products=()) -> Star:
    return Star(_frame(spark, SALES_SCHEMA, sales), _frame(spark, CUSTOMER_SCHEMA, customers), _frame(spark, PRODUCT_SCHEMA, products))


def _rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_details_of_inactive_customers_go_from_the_table_and_from_stored_reports(spark):
    person = {"customer_number": "AW1", "first_name": "Made", "last_name": "Up", "birthdate": "1980-05-06", "country": "Chile"}
    customers = [
        {"customer_key": 1, **person, "create_date": "2020-01-01"},
        {"customer_key": 1, **person, "birthdate": None},
        {"customer_key": 2, **person, "create_date": "2022-12-31"},
        {"customer_key": 3, **person},
        {"customer_key": None, **person, "create_date": "2001-01-01"},
    ]
    # 24 months before December 2024 is December 2022: the first customer's last order is a month older.
    sales = [{"customer_key": 1, "order_date": "2022-11-30"}, {"customer_key": 9, "order_date": "2024-12-01"}, {"customer_key": 1}]
    star = _star(spark, sales, customers)
    report = {"customer_number": "AW1", "customer_name": "Made Up", "age": 44, "customer_status": "New", "age_status": "40-50", "total_sales": 7}
    slices = [("2023-01-31", 1), ("2023-01-31", 2), ("2023-02-28", 2), ("2023-03-31", None)]
    history = _frame(spark, CUSTOMER_HISTORY_SCHEMA, [{"snapshot_date": d, "customer_key": k, **report} for d, k in slices])
    db = "t_" + uuid.uuid4().hex[:10]
    retention.open_customer_records(star.customers, history, db)
    for _ in range(2):
        kept = retention.erase_inactive_customers(star.sales, db).collect()
        assert len(kept) == 5 and {r.country for r in kept} == {"Chile"}
        erased = [r for r in kept if r.customer_key == 1]
        assert {(r.customer_number, r.first_name, r.last_name) for r in erased} == {(None, None, None)}
        assert {r.birthdate for r in erased} == {dt.date(1980, 1, 1), None}
        assert all(r.first_name == "Made" and r.birthdate == dt.date(1980, 5, 6) for r in kept if r.customer_key != 1)
        stored = spark.table(f"{db}.customer_report_history")
        expected = [(_day(d), k, None if k == 1 else "AW1", None if k == 1 else "Made Up", 7) for d, k in slices]
        assert _rows(stored.select("snapshot_date", "customer_key", "customer_number", "customer_name", "total_sales")) == Counter(expected)


def test_nobody_is_inactive_without_orders(spark):
    star = _star(spark, [], [{"customer_key": 1, "create_date": "1990-01-01"}])
    assert records.inactive_customers(star).count() == 0
    assert records.inactive_customers(star, as_of=dt.date(2024, 1, 1)).count() == 1


def test_an_order_shipped_in_parts_is_open_until_its_last_line(spark):
    line = {"order_number": "A", "order_date": "2024-01-01", "due_date": "2024-01-02", "sales_amount": 5}
    sales = [
        {**line, "shipping_date": "2024-01-02"},
        {**line, "shipping_date": "2024-01-04", "sales_amount": None},
        {**line, "order_date": "2024-01-06", "shipping_date": "2024-01-07", "due_date": None},
        {**line, "order_number": "B", "shipping_date": "2023-12-31"},
        {**line, "order_number": None, "order_date": "2024-01-07", "shipping_date": None, "due_date": "2023-01-01"},
    ]
    out = {r[0].day: tuple(r[1:]) for r in daily.open_orders_daily(_star(spark, sales)).collect()}
    assert out == {1: (1, 2, 5, 0), 2: (1, 1, 0, 0), 3: (1, 1, 0, 1), 4: (0, 0, 0, 0), 5: (0, 0, 0, 0), 6: (1, 1, 5, 0), 7: (0, 1, 5, 1)}
    assert daily.open_orders_daily(_star(spark)).count() == 0


def test_a_customer_is_active_for_the_whole_span_and_counts_once(spark):
    sales = [{"customer_key": k, "order_date": d} for k, d in [(1, "2024-01-01"), (1, "2024-01-01"), (1, "2024-01-03"), (2, "2024-01-02"), (3, None), (None, "2023-01-01"), (4, "2024-01-08")]]
    out = [tuple(r[1:]) for r in daily.active_customers_daily(_star(spark, sales), spans=(1, 3)).orderBy("day").collect()]
    assert out == [(1, 1), (1, 2), (1, 2), (0, 2), (0, 1), (0, 0), (0, 0), (1, 1)]
    assert daily.active_customers_daily(_star(spark)).count() == 0


def test_changes_in_sales_split_into_volume_and_price(spark):
    lines = [(1, "2020-01-01", 100, 10), (1, "2022-01-01", 90, 7), (2, "2022-05-01", 40, 1), (3, "2020-01-01", 30, None), (1, "2023-01-01", None, None)]
    sales = [{"product_key": k, "order_date": d, "sales_amount": s, "quantity": q} for k, d, s, q in lines]
    products = [{"product_key": k, "product_name": f"P{k}", "category": "C"} for k in (1, 2)]
    out = shares.sales_change_drivers(_star(spark, sales, products=products))
    # 3 units fewer at 10 each, and 20 more for the rest; the second product is new.
    assert _rows(out) == Counter([(2022, "C", 130, 100, -30 + 40, 20), (2022, None, 0, 30, -30, 0), (2023, "C", 0, 130, -130, 0)])
