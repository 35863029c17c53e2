"""Reading the warehouse tables and parsing the files delivered to it."""

from starsight.sources.schemas import (
    CUSTOMER_SCHEMA,
    LANDING_SCHEMA,
    PRODUCT_SCHEMA,
    SALES_SCHEMA,
)
from starsight.sources.landing import (
    CUSTOMERS,
    KINDS,
    PRODUCTS,
    SALES,
    accepted_rows,
    counts_by_file,
    load_customers,
    load_products,
    load_sales,
    rejected_lines,
)
from starsight.sources.star import Star, read_star, read_table

__all__ = [
    "CUSTOMERS",
    "KINDS",
    "PRODUCTS",
    "SALES",
    "accepted_rows",
    "counts_by_file",
    "load_customers",
    "load_products",
    "load_sales",
    "rejected_lines",
    "CUSTOMER_SCHEMA",
    "LANDING_SCHEMA",
    "PRODUCT_SCHEMA",
    "SALES_SCHEMA",
    "Star",
    "read_star",
    "read_table",
]
