"""Demand of the coming weeks per product category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.plans.lines import dated_lines, with_category
from martlake.plans.star import Star

WINDOW_DAYS = 28
SHARE_WINDOWS = 6


def window_forecast(windows: Column, first: int) -> tuple[Column, Column]:
    """Units of the window ``first``, and of the ``SHARE_WINDOWS`` windows that begin with it, counted back in time."""
    recent = F.when(windows == first, F.col("units"))
    longer = F.when((windows >= first) & (windows < first + SHARE_WINDOWS), F.col("units"))
    return F.coalesce(F.sum(recent), F.lit(0)), F.coalesce(F.sum(longer), F.lit(0))


def demand_forecast(star: Star, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Units that each category will sell in the next 28 days, with a test on the last 28.

    The shop's units of the latest 28 days are shared out by the categories'
    sales of the latest 24 weeks: one window alone says much about the shop
    but, by chance, little about a small category.  The test forecast is made
    in the same way from the lines before the last 28 days.
    """
    lines = with_category(dated_lines(star).select("full_date", "product_sk", "quantity"), star)
    days = lines.groupBy(F.col("category_name_english").alias("category"), "full_date").agg(F.sum("quantity").alias("units"))
    last = days.agg(F.max("full_date")).first()[0]
    window = F.floor(F.datediff(F.lit(last), "full_date") / window_days)
    recent, longer = window_forecast(window, 0)
    recent_before, longer_before = window_forecast(window, 1)
    categories = days.groupBy("category").agg(
        recent.alias("actual_units"), longer.alias("longer"), recent_before.alias("before"), longer_before.alias("longer_before")
    )
    shop = Window.partitionBy()  # one row per category

    def shared_out(units: str, by: str) -> Column:
        total = F.sum(by).over(shop)
        return F.when(total > 0, F.sum(units).over(shop) * (F.col(by) / total)).otherwise(0.0)

    return categories.select(
        "category",
        F.col("actual_units").cast("long"),
        shared_out("before", "longer_before").alias("test_units"),
        shared_out("actual_units", "longer").alias("forecast_units"),
    )
