"""The user's own filters on a dashboard page, passed along the relationships of the model.

A filter names a field of a dimension.  It reaches a fact through the fact's key for
that dimension, if the model has an active relationship there: a product filter reaches
the sales but not the returns, whose link to products is inactive.  Filters on products'
categories and on the persons behind customer accounts pass through the product and the
customer dimension.  Filters on the calendar select days, so that measures which look
back a year or to January still find the days before.
"""

from __future__ import annotations

import dataclasses
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.plans.lines import product_categories
from martlake.plans.star import Star

# Keys of each fact along which filters reach it.  The calendar reaches all of them by date_sk.
REACH = {
    "fact_sales": {"customer_sk", "product_sk", "seller_sk", "geography_sk", "payment_sk"},
    "fact_returns": {"customer_sk"},
    "fact_reviews": {"customer_sk"},
    "fact_payments": {"customer_sk"},
    "fact_shipping": {"customer_sk", "seller_sk"},
    "fact_inventory": {"warehouse_sk"},
    "fact_marketing": {"campaign_sk"},
}
# Tables whose fields can be filtered on, with their key in the facts.  Of equally named fields, a plain name means the first.
TABLES = {
    "dim_date": "date_sk",
    "dim_customer": "customer_sk",
    "dim_product": "product_sk",
    "categories": "product_sk",
    "persons": "customer_sk",
    "dim_geography": "geography_sk",
    "dim_payment": "payment_sk",
    "dim_seller": "seller_sk",
    "dim_warehouse": "warehouse_sk",
    "dim_campaign": "campaign_sk",
}
SHORT_NAMES = {
    "category": "categories.category_name_english",
    "state": "dim_geography.state",  # the seller's
    "person": "persons.customer_unique_id",
}

# Allowed values (None stands for rows without a value), or a range (low, high) without its end; either may be None.
Choice = list | tuple


def model_table(star: Star, table: str) -> DataFrame:
    if table == "categories":
        return product_categories(star)
    if table == "persons":
        accounts = star["dim_customer"].select("customer_sk", "customer_id")
        return accounts.join(star.raw["customers"].select("customer_id", "customer_unique_id"), "customer_id", "left")
    return star[table]


def find_field(star: Star, name: str) -> tuple[str, str]:
    """Table and column of a field, given as ``column`` or ``table.column``."""
    table, dot, column = SHORT_NAMES.get(name, name).rpartition(".")
    for candidate in [table] if dot else TABLES:
        if candidate in TABLES and column in model_table(star, candidate).columns:
            return candidate, column
    raise ValueError(f"the model has no field {name!r}")


def chosen(column: str, kind: T.DataType, choice: Choice) -> Column:
    """Whether a value is chosen; never null."""
    value = F.col(column)
    if isinstance(choice, tuple):
        low, high = choice
        fits = F.lit(True) if low is None else value >= F.lit(low).cast(kind)
        fits = fits if high is None else fits & (value < F.lit(high).cast(kind))
        return F.coalesce(fits, F.lit(False)) & value.isNotNull()
    return reduce(Column.__or__, (value.eqNullSafe(F.lit(v).cast(kind)) for v in choice), F.lit(False))


def keep_chosen(rows: DataFrame, dimension: DataFrame, key: str, column: str, choice: Choice) -> DataFrame:
    """The rows whose dimension row is chosen; rows without one have no value."""
    fits = chosen(column, dimension.schema[column].dataType, choice)
    if isinstance(choice, list) and None in choice:
        return rows.join(dimension.where(~fits).select(key), key, "left_anti")
    return rows.join(dimension.where(fits).select(key), key, "left_semi")


def filtered(star: Star, filters: dict[str, Choice] | None) -> Star:
    """``star`` as a page sees it under the user's filters: facts that keep what is chosen, and the chosen days.

    A row passes if it is chosen by every filter.
    """
    tables, partitioned, days = dict(star.tables), dict(star.partitioned), star.days
    for name, choice in (filters or {}).items():
        table, column = find_field(star, name)
        if table == "dim_date":
            fits = chosen(column, star[table].schema[column].dataType, choice)
            days = fits if days is None else days & fits
            continue
        key, dimension = TABLES[table], model_table(star, table)
        for fact, keys in REACH.items():
            if key in keys and fact in tables:
                tables[fact] = keep_chosen(tables[fact], dimension, key, column, choice)
                if fact in partitioned:
                    partitioned[fact] = keep_chosen(partitioned[fact], dimension, key, column, choice)
    return dataclasses.replace(star, tables=tables, partitioned=partitioned, days=days)
