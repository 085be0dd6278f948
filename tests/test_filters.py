"""The user's filters on dashboard queries, against filtering the joined rows by hand."""

import datetime as dt
import inspect

import pytest
from martlake.__main__ import read_filters
from martlake.plans import dashboards as B

DASHBOARDS = [n for n in dir(B) if n.split("_")[0] in ("overview", "sales", "customer") and n not in (
    "overview_calendar", "overview_lines", "sales_calendar", "sales_page_lines", "customer_page_lines")]


def joined_lines(star):
    """Sales lines with all attributes that these tests filter on."""
    categories = star.lookups["product_categories"]
    customers = star["dim_customer"].select("customer_sk", "customer_id", "city", "customer_segment", "gender", "loyalty_tier", "income_segment")
    return (
        star["fact_sales"]
        .join(star["dim_date"].select("date_sk", "full_date", "year", "month"), "date_sk", "left")
        .join(customers, "customer_sk", "left")
        .join(star["dim_product"].select("product_sk", "supplier", "brand"), "product_sk", "left")
        .join(categories, "product_sk", "left")
        .join(star["dim_payment"], "payment_sk", "left")
    )


def test_filters_from_the_command_line():
    given = ["city=Delhi", "city=", "year=2023..2025", "full_date=..2024-01-01"]
    assert read_filters(given) == {"city": ["Delhi", None], "year": ("2023", "2025"), "full_date": (None, "2024-01-01")}
