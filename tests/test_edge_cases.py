"""Golden results on a small hand-built star full of edge cases.

The rows are made up for the test: a customer crossing twelve month boundaries in
under twelve months, NULL names, ages and costs, products sharing a name, a
zero-quantity line, an undated line and two different orphan keys.
"""

from __future__ import annotations

import datetime as dt

import pytest

from starsight.plans import exploration, rankings, segments, trends
from starsight.sources import CUSTOMER_SCHEMA, PRODUCT_SCHEMA, SALES_SCHEMA, Star

AS_OF = dt.date(2014, 1, 1)
D = dt.date

CUSTOMERS = [
    (1, 101, "C1", "Ana", "Ruiz", "Spain", "Married", "Female", D(1964, 12, 31), D(2011, 1, 1)),
    (2, 102, "C2", "Ben", None, "Spain", "Single", "Male", D(1963, 1, 1), D(2011, 1, 1)),
    (3, 103, "C3", "Cy", "Lo", "Kenya", "Single", "n/a", None, D(2011, 1, 1)),
    (4, 104, "C4", "Di", "Wu", "Kenya", "Married", "Female", D(1995, 6, 15), D(2011, 1, 1)),
    (5, 105, "C5", "Eli", "Ng", None, "Single", "Male", D(1984, 3, 1), D(2011, 1, 1)),
]
PRODUCTS = [
    (10, 210, "P10", "Roadster", "BI_RO", "Bikes", "Road", "Yes", 1000, "Road", D(2011, 1, 1)),
    (11, 211, "P11", "Roadster", "BI_RO", "Bikes", "Road", "Yes", 1001, "Road", D(2011, 1, 1)),
    (12, 212, "P12", "Helmet", "GE_SA", "Gear", "Safety", "No", 99, "Other", D(2011, 1, 1)),
    (13, 213, "P13", "Pump", "GE_TO", "Gear", "Tools", "No", None, "Other", D(2011, 1, 1)),
    (14, 214, "P14", "Jersey", "CL_TO", "Clothing", "Tops", "No", 100, "Other", D(2011, 1, 1)),
    (15, 215, "P15", None, "CL_TO", "Clothing", "Tops", "No", 499, "Other", D(2011, 1, 1)),
]
SALES = [
    ("SO1", 10, 1, D(2012, 1, 31), D(2012, 2, 7), D(2012, 2, 12), 2430, 1, 2430),
    ("SO1", 12, 1, D(2012, 1, 31), D(2012, 2, 7), D(2012, 2, 12), 71, 2, 35),
    ("SO2", 11, 1, D(2013, 1, 1), D(2013, 1, 8), D(2013, 1, 13), 2500, 1, 2500),
    ("SO3", 11, 2, D(2011, 6, 15), D(2011, 6, 22), D(2011, 6, 27), 4900, 1, 4900),
    ("SO4", 12, 2, D(2013, 6, 15), D(2013, 6, 22), D(2013, 6, 27), 100, 0, 100),
    ("SO5", 13, 3, D(2011, 12, 31), D(2012, 1, 7), D(2012, 1, 12), 45000, 200, 225),
    ("SO6", 11, 4, D(2013, 1, 1), D(2013, 1, 8), D(2013, 1, 13), 452372, 1, 452372),
    ("SO7", 13, 4, D(2013, 12, 31), D(2014, 1, 7), D(2014, 1, 12), 225, 1, 225),
    ("SO8", 12, 2, None, None, None, 50, 1, 50),
    ("SO9", 99, 98, D(2012, 5, 5), D(2012, 5, 12), D(2012, 5, 17), 30000, 1, 30000),
    ("SO10", 97, 96, D(2012, 7, 5), D(2012, 7, 12), D(2012, 7, 17), 32000, 1, 32000),
]


@pytest.fixture(scope="module")
def star(spark):
    return Star(
        sales=spark.createDataFrame(SALES, SALES_SCHEMA),
        customers=spark.createDataFrame(CUSTOMERS, CUSTOMER_SCHEMA),
        products=spark.createDataFrame(PRODUCTS, PRODUCT_SCHEMA),
    )


def _rows(df, ndigits=4):
    return sorted(
        (tuple(round(v, ndigits) if isinstance(v, float) else v for v in r) for r in df.collect()),
        key=lambda r: tuple((v is None, str(v)) for v in r),
    )


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def test_product_yearly_performance(star):
    want = [
        (2012, None, 62000, 62000, 0, "Average", 0, 62000, "Sale Increase"),
        (2012, "Helmet", 71, 85, -14, "Below Average", 0, 71, "Sale Increase"),
        (2013, "Helmet", 100, 85, 15, "Above Average", 71, 29, "Sale Increase"),
        (2011, "Pump", 45000, 22612, 22388, "Above Average", 0, 45000, "Sale Increase"),
        (2013, "Pump", 225, 22612, -22387, "Below Average", 45000, -44775, "Sale Decrease"),
        (2011, "Roadster", 4900, 154067, -149167, "Below Average", 0, 4900, "Sale Increase"),
        (2012, "Roadster", 2430, 154067, -151637, "Below Average", 4900, -2470, "Sale Decrease"),
        (2013, "Roadster", 454872, 154067, 300805, "Above Average", 2430, 452442, "Sale Increase"),
    ]
    assert [tuple(r) for r in trends.product_yearly_performance(star).collect()] == want


def test_running_average_price(star):
    want = [
        (D(2011, 6, 1), 4900, 4900, 4900, 4900, 4900),
        (D(2011, 12, 1), 45000, 225, 49900, 5125, 2562),
        (D(2012, 1, 1), 2501, 1232, 52401, 6357, 2119),
        (D(2012, 5, 1), 30000, 30000, 82401, 36357, 9089),
        (D(2012, 7, 1), 32000, 32000, 114401, 68357, 13671),
        (D(2013, 1, 1), 454872, 227436, 569273, 295793, 49298),
        (D(2013, 6, 1), 100, 100, 569373, 295893, 42270),
        (D(2013, 12, 1), 225, 225, 569598, 296118, 37014),
    ]
    assert [tuple(r) for r in trends.running_average_price(star).collect()] == want


def test_category_contribution(star):
    want = [("Bikes", 462202, 569648, "81.1%"), (None, 62000, 569648, "10.9%"), ("Gear", 45446, 569648, "8%")]
    assert [tuple(r) for r in trends.category_contribution(star).collect()] == want


def test_small_results(star):
    assert tuple(exploration.kpi_summary(star).first()) == (569648, 210, 47712, 10, 6, 5, 4)
    assert tuple(exploration.order_date_range(star).first()) == (D(2011, 6, 15), D(2013, 12, 31), 2)
    assert tuple(exploration.customer_age_range(star, AS_OF).first()) == (D(1963, 1, 1), 51, D(1995, 6, 15), 19)
    assert _rows(exploration.products_by_category(star)) == _sorted([("Bikes", 2), ("Gear", 2), ("Clothing", 1)])
    assert _rows(exploration.avg_cost_by_category(star)) == _sorted([("Bikes", 1000), ("Clothing", 299), ("Gear", 99)])
    assert [tuple(r) for r in rankings.top_products(star).collect()] == [
        ("Roadster", 462202), (None, 62000), ("Pump", 45225), ("Helmet", 221)
    ]
    assert [tuple(r) for r in rankings.customers_fewest_orders(star).collect()] == [
        (103, "Cy", "Lo", 1), (None, None, None, 2), (101, "Ana", "Ruiz", 2)
    ]
    assert [tuple(r) for r in segments.product_cost_ranges(star).collect()] == [
        ("100 - 499", 1), ("500 - 1000", 1), ("Above 1000", 2), ("Below 100", 1)
    ]
    assert _rows(segments.customer_segments(star)) == _sorted([("New", 2), ("VIP", 2)])


def test_kpi_measures_labels(star):
    rows = {r.measure_name: r.measure_value for r in exploration.kpi_measures(star).collect()}
    assert rows == {
        "Total Sales": 569648, "Items Sold": 210, "Average Price": 47712, "Total Orders": 10,
        "Total Number of Products": 6, "Total Number of Customers": 5,
        "Total Number of Customers that placed orders": 4,
    }


def test_rfm_scores_bounds_and_ties(star):
    rows = segments.rfm_scores(star, AS_OF).collect()
    assert len(rows) == 4
    for r in rows:
        assert all(1 <= s <= 5 for s in (r.r_score, r.f_score, r.m_score))
        assert r.rfm == f"{r.r_score}{r.f_score}{r.m_score}"
    by_key = {r.customer_key: r for r in rows}
    # customers 1, 2 and 4 all placed two orders: equal frequency scores
    assert by_key[1].f_score == by_key[2].f_score == by_key[4].f_score
