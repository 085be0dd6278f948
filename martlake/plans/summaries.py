"""Warehouse views and the thirteen reporting summary tables.

Revenue is the sum of ``net_sales`` and orders are distinct ``order_id``.
Where a summary groups by dimension attributes, the fact is first aggregated
by the dimension's key (a partial, map-side aggregation), and only those
per-key rows are joined and re-grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.functions import columns as C
from martlake.plans.lines import calendar, dated_lines
from martlake.plans.star import Star

D38_2 = T.DecimalType(38, 2)


def _money(c: str) -> F.Column:
    return F.sum(c).cast(D38_2)


# ---- views -----------------------------------------------------------------


def executive_daily(star: Star) -> DataFrame:
    """Per calendar day with sales: gross and net revenue, profit, orders and units."""
    return dated_lines(star).groupBy("full_date").agg(
        _money("gross_sales").alias("daily_gross_revenue"),
        _money("net_sales").alias("daily_net_revenue"),
        _money("profit").alias("daily_profit"),
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("quantity").cast("long").alias("units_sold"),
    )


def _customer_totals(star: Star) -> DataFrame:
    return (
        star["fact_sales"]
        .where(F.col("customer_sk").isNotNull())
        .groupBy("customer_sk")
        .agg(F.count_distinct("order_id").alias("total_purchases"), _money("net_sales").alias("value"))
    )


def customer_profile_value(star: Star) -> DataFrame:
    """Each buying customer's profile labels, stored value estimate, purchases and realised value."""
    cust = star["dim_customer"].select(
        "customer_sk", "customer_id", "age_group", "loyalty_tier", "customer_segment", "estimated_clv"
    )
    return _customer_totals(star).join(cust, "customer_sk", "inner").select(
        "customer_id",
        "age_group",
        "loyalty_tier",
        "customer_segment",
        F.col("estimated_clv").alias("predicted_clv"),
        "total_purchases",
        F.col("value").alias("actual_ltv"),
    )


def _product_totals(star: Star) -> DataFrame:
    return star["fact_sales"].where(F.col("product_sk").isNotNull()).groupBy("product_sk").agg(
        F.sum("quantity").alias("_units"),
        F.sum("net_sales").alias("_net"),
        F.sum("profit").alias("_profit"),
        F.sum("margin").alias("_margin_sum"),
        F.count("margin").alias("_margin_n"),
    )


def product_performance(star: Star) -> DataFrame:
    """Units, revenue, profit and mean line margin per (sku, brand, collection)."""
    prod = star["dim_product"].select("product_sk", "sku", "brand", "collection")
    j = _product_totals(star).join(prod, "product_sk", "inner")
    return j.groupBy("sku", "brand", "collection").agg(
        F.sum("_units").cast("long").alias("total_units_sold"),
        F.sum("_net").cast(D38_2).alias("total_revenue"),
        F.sum("_profit").cast(D38_2).alias("total_profit"),
        (F.sum("_margin_sum") / F.sum("_margin_n")).cast("double").alias("avg_margin"),
    )


def latest_snapshot(inventory: DataFrame) -> DataFrame:
    """Rows on the single latest snapshot date of the whole table (not per product)."""
    latest = inventory.agg(F.max("date_sk").alias("date_sk"))
    return inventory.join(F.broadcast(latest), "date_sk", "inner")


def inventory_risk(star: Star) -> DataFrame:
    """Latest-snapshot stock rows with warehouse, SKU, value and a low-stock flag below 50."""
    rows = latest_snapshot(star["fact_inventory"])
    wh = star["dim_warehouse"].select("warehouse_sk", "warehouse_name")
    prod = star["dim_product"].select("product_sk", "sku")
    return rows.join(wh, "warehouse_sk", "inner").join(prod, "product_sk", "inner").select(
        "inventory_id",
        "warehouse_name",
        "sku",
        "closing_stock",
        "inventory_value",
        C.stock_status("closing_stock", 50, False, "Low Stock").alias("stock_status"),
    )


# ---- summary tables ----------------------------------------------------------


def sales_daily(star: Star) -> DataFrame:
    return dated_lines(star).groupBy("date_sk", "full_date").agg(
        F.count_distinct("order_id").alias("total_orders"),
        _money("net_sales").alias("total_revenue"),
        _money("profit").alias("total_profit"),
    )


def sales_monthly(star: Star) -> DataFrame:
    return dated_lines(star).groupBy("year", "month").agg(
        F.count_distinct("order_id").alias("total_orders"),
        _money("net_sales").alias("total_revenue"),
        _money("profit").alias("total_profit"),
    )


def sales_yearly(star: Star) -> DataFrame:
    return dated_lines(star).groupBy("year").agg(
        F.count_distinct("order_id").alias("total_orders"),
        _money("net_sales").alias("total_revenue"),
    )


def top_products(star: Star) -> DataFrame:
    """Units and revenue for every sold product (no sort or limit), with SKU and collection."""
    prod = star["dim_product"].select("product_sk", "sku", "collection")
    return _product_totals(star).join(prod, "product_sk", "inner").select(
        "product_sk",
        "sku",
        "collection",
        F.col("_units").cast("long").alias("units_sold"),
        F.col("_net").cast(D38_2).alias("total_revenue"),
    )


def customer_ltv(star: Star) -> DataFrame:
    cust = star["dim_customer"].select("customer_sk", "loyalty_tier")
    return _customer_totals(star).join(cust, "customer_sk", "inner").select(
        "customer_sk", "loyalty_tier", "total_purchases", F.col("value").alias("lifetime_value")
    )


def _customer_days(star: Star) -> DataFrame:
    """Distinct (customer, day) activity with year and month."""
    return (
        dated_lines(star)
        .where(F.col("customer_sk").isNotNull())
        .select("customer_sk", "date_sk", "year", "month")
        .distinct()
    )


def customer_retention(star: Star) -> DataFrame:
    """Per month: customers buying on their very first day (new) and on a later day (returning).

    The first day comes from a grouped minimum per customer, not a window, so a
    customer with very many lines is reduced map-side.
    """
    days = _customer_days(star)
    first = days.groupBy("customer_sk").agg(F.min("date_sk").alias("first_sk"))
    flagged = days.join(first, "customer_sk").select(
        "customer_sk", "year", "month", (F.col("date_sk") == F.col("first_sk")).alias("is_first")
    ).distinct()
    return flagged.groupBy("year", "month").agg(
        F.count_distinct(F.when(F.col("is_first"), F.col("customer_sk"))).alias("new_customers"),
        F.count_distinct(F.when(~F.col("is_first"), F.col("customer_sk"))).alias("returning_customers"),
    )


def region_sales(star: Star) -> DataFrame:
    """Orders and revenue per state of the selling seller's location."""
    geo = star["dim_geography"].select("geography_sk", "state")
    per_geo = star["fact_sales"].where(F.col("geography_sk").isNotNull())
    return per_geo.join(geo, "geography_sk", "inner").groupBy("state").agg(
        F.count_distinct("order_id").alias("total_orders"),
        _money("net_sales").alias("total_revenue"),
    )


def inventory_health(star: Star) -> DataFrame:
    rows = latest_snapshot(star["fact_inventory"])
    return rows.select(
        "inventory_id",
        "warehouse_sk",
        "product_sk",
        "closing_stock",
        C.stock_status("closing_stock", 10, False, "Low Stock").alias("stock_status"),
    )


def shipping_performance(star: Star) -> DataFrame:
    """Mean delivery days (exact, rounded half-up to 2 places) and late deliveries per carrier."""
    return star["fact_shipping"].groupBy("carrier").agg(
        F.round(
            F.try_divide(F.sum("actual_days").cast(T.DecimalType(20, 0)), F.count("actual_days")), 2
        ).cast(T.DecimalType(12, 2)).alias("avg_delivery_days"),
        F.count_if(F.col("late_delivery")).alias("late_deliveries"),
    )


def marketing_roi(star: Star) -> DataFrame:
    """Spend, revenue and return on ad spend per campaign (spend is the campaign total)."""
    g = star["fact_marketing"].groupBy("campaign_sk").agg(
        _money("spend").alias("spend"), _money("revenue").alias("revenue")
    )
    return g.select(
        "campaign_sk",
        "spend",
        "revenue",
        F.when(F.col("spend") > 0, F.round(F.try_divide(F.col("revenue").cast(T.DecimalType(20, 2)), F.col("spend").cast(T.DecimalType(20, 2))), 2))
        .otherwise(F.lit(0))
        .cast(T.DecimalType(12, 2))
        .alias("roas"),
    )


def category_sales(star: Star) -> DataFrame:
    """Revenue per product collection (the product attribute, not the category dimension)."""
    prod = star["dim_product"].select("product_sk", "collection")
    return _product_totals(star).join(prod, "product_sk", "inner").groupBy("collection").agg(
        F.sum("_net").cast(D38_2).alias("total_revenue")
    )


def return_analysis(star: Star) -> DataFrame:
    return star["fact_returns"].groupBy("product_sk").agg(
        F.count(F.lit(1)).alias("total_returns"), _money("refund_amount").alias("refund_amount")
    )


def _customer_months(star: Star) -> DataFrame:
    """Distinct (customer, year, month) activity."""
    return (
        dated_lines(star)
        .where(F.col("customer_sk").isNotNull())
        .select("customer_sk", "year", "month")
        .distinct()
    )


def _month_index(y: str, m: str) -> F.Column:
    return F.col(y) * 12 + F.col(m)


def cohort_analysis(star: Star) -> DataFrame:
    """Cohort = month of the customer's first line; retained customers per months since."""
    months = _customer_months(star)
    first = months.groupBy("customer_sk").agg(F.min(_month_index("year", "month")).alias("_cohort"))
    j = months.join(first, "customer_sk")
    return (
        j.select(
            (F.floor((F.col("_cohort") - 1) / 12)).cast("int").alias("cohort_year"),
            (((F.col("_cohort") - 1) % 12) + 1).cast("int").alias("cohort_month"),
            (_month_index("year", "month") - F.col("_cohort")).cast("int").alias("months_since"),
            "customer_sk",
        )
        .groupBy("cohort_year", "cohort_month", "months_since")
        .agg(F.count_distinct("customer_sk").alias("retained_customers"))
    )


def cohort_analysis_every_month(star: Star) -> DataFrame:
    """Every active month of a customer acts as a cohort, so offsets can be negative.

    A customer's active months are bounded by the calendar (at most one per
    calendar month), so customers are first collapsed by their activity
    pattern; the month pairs are expanded once per distinct pattern and
    weighted by how many customers share it.
    """
    months = _customer_months(star).select("customer_sk", _month_index("year", "month").alias("m"))
    patterns = (
        months.groupBy("customer_sk")
        .agg(F.array_sort(F.collect_list("m")).alias("pattern"))
        .groupBy("pattern")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    pairs = patterns.select(
        F.explode("pattern").alias("c"), F.col("pattern"), "customers"
    ).select("c", F.explode("pattern").alias("a"), "customers")
    return pairs.groupBy(
        F.floor((F.col("c") - 1) / 12).cast("int").alias("cohort_year"),
        (((F.col("c") - 1) % 12) + 1).cast("int").alias("cohort_month"),
        (F.col("a") - F.col("c")).cast("int").alias("months_since"),
    ).agg(F.sum("customers").cast("long").alias("retained_customers"))


SUMMARIES = {
    "sales_daily": sales_daily,
    "sales_monthly": sales_monthly,
    "sales_yearly": sales_yearly,
    "top_products": top_products,
    "customer_ltv": customer_ltv,
    "customer_retention": customer_retention,
    "region_sales": region_sales,
    "inventory_health": inventory_health,
    "shipping_performance": shipping_performance,
    "marketing_roi": marketing_roi,
    "category_sales": category_sales,
    "return_analysis": return_analysis,
    "cohort_analysis": cohort_analysis,
}

# The fact that a summary reads, where it isn't the sales.
SUMMARY_FACTS = {
    "inventory_health": "fact_inventory",
    "shipping_performance": "fact_shipping",
    "marketing_roi": "fact_marketing",
    "return_analysis": "fact_returns",
}
