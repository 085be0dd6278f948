"""Sales lines as the reports see them: dated, and with the attributes they filter on.

Only the calendar (a generated table of a few thousand days) is broadcast
explicitly; every other dimension is joined by key and left to adaptive
execution, which broadcasts it when its run-time size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.plans.dimensions import product_category_bridge
from martlake.plans.star import Star


def calendar(star: Star) -> DataFrame:
    """The date dimension: bounded by construction, so safe to broadcast."""
    return F.broadcast(star["dim_date"])


def dated_lines(star: Star, fact: str = "fact_sales") -> DataFrame:
    """Fact rows whose date_sk is a calendar day, with full_date, year and month.

    When the fact is stored by month, the join also matches the month key, so
    a filter on the calendar (a page's year or date range) prunes whole month
    partitions of the fact through dynamic partition pruning.
    """
    cal = calendar(star).select("date_sk", "full_date", "year", "month")
    stored = star.partitioned.get(fact)
    if stored is None:
        return star[fact].join(cal, "date_sk", "inner")
    cal_months = cal.withColumn("month_key", (F.col("year") * 100 + F.col("month")).cast("int"))
    return stored.join(cal_months, ["date_sk", "month_key"], "inner").drop("month_key")


def product_categories(star: Star) -> DataFrame:
    """product_sk → raw category name and English category name (null when unknown).

    Written with the star when it is built; derived on the fly otherwise.
    """
    if "product_categories" in star.lookups:
        return star.lookups["product_categories"]
    bridge = product_category_bridge(star.products, star.raw["category_translation"])
    return star["dim_product"].select("product_sk", "product_id").join(bridge, "product_id", "left").select(
        "product_sk", "category_name", "category_name_english"
    )


def with_customer(lines: DataFrame, star: Star, cols: list[str]) -> DataFrame:
    """Attach dim_customer attributes to lines; unknown customers get nulls."""
    cust = star["dim_customer"].select("customer_sk", *cols)
    return lines.join(cust, "customer_sk", "left")


def with_category(lines: DataFrame, star: Star) -> DataFrame:
    """Attach the raw and English category of each line's product."""
    return lines.join(product_categories(star), "product_sk", "left")
