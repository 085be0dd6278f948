"""The semantic model's measures, as DataFrames.

Non-additive measures (distinct counts, ratios) are recomputed at every grain,
never summed from finer rows.  Scalar results from different tables are
combined by stacking one-row frames and folding them, not by a cross join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.functions import columns as C
from martlake.operators.timeintel import prior_year_dates
from martlake.plans.lines import calendar, dated_lines
from martlake.plans.star import Star

D38_2 = T.DecimalType(38, 2)


def combine_rows(frames: list[DataFrame], columns: list[str]) -> DataFrame:
    """Fold several one-row frames with disjoint columns into one row."""
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.agg(*[F.max(c).alias(c) for c in columns])


def repeat_persons(lines: DataFrame, star: Star) -> DataFrame:
    """Persons (customer_unique_id; lines without one form one null person) with >1 distinct order."""
    mapping = star["dim_customer"].select("customer_sk", "customer_id").join(
        star.raw["customers"].select("customer_id", "customer_unique_id"), "customer_id", "left"
    )
    per_person = (
        lines.select("customer_sk", "order_id")
        .join(mapping, "customer_sk", "left")
        .groupBy("customer_unique_id")
        .agg(F.count_distinct("order_id").alias("_orders"))
    )
    return per_person.agg(F.count_if(F.col("_orders") > 1).alias("repeat_customers"))


def headline_measures(star: Star) -> DataFrame:
    """Whole-store measures over every sales line, of every status and date."""
    sales = star["fact_sales"]
    base = sales.agg(
        F.sum("gross_sales").cast(D38_2).alias("gross_revenue"),
        F.sum("net_sales").cast(D38_2).alias("net_revenue"),
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("quantity").cast("long").alias("total_units"),
        F.sum("profit").cast(D38_2).alias("gross_profit"),
        C.distinct_with_null("customer_sk").alias("customers"),
    )
    returns = star["fact_returns"].agg(F.count(F.lit(1)).alias("return_rows"))
    repeat = repeat_persons(sales, star)
    row = combine_rows(
        [base, returns, repeat],
        ["gross_revenue", "net_revenue", "total_orders", "total_units", "gross_profit", "customers",
         "return_rows", "repeat_customers"],
    )
    orders = F.col("total_orders")
    return row.select(
        "gross_revenue",
        "net_revenue",
        "total_orders",
        "total_units",
        "gross_profit",
        C.safe_divide(F.col("net_revenue"), orders, F.lit(0)).cast("double").alias("average_order_value"),
        C.safe_divide(F.col("gross_profit"), F.col("net_revenue"), F.lit(0)).cast("double").alias("profit_margin"),
        C.safe_divide(F.col("net_revenue"), F.col("total_units")).cast("double").alias("average_selling_price"),
        "customers",
        C.safe_divide(F.col("return_rows"), orders).cast("double").alias("return_rate"),
        F.coalesce("repeat_customers", F.lit(0)).cast("long").alias("repeat_customers"),
        C.safe_divide(orders, F.col("customers"), F.lit(0)).cast("double").alias("purchase_frequency"),
    )


def _calendar_months(star: Star) -> DataFrame:
    return calendar(star).select("year", "month").distinct()


def _monthly_revenue(star: Star) -> DataFrame:
    return dated_lines(star).groupBy("year", "month").agg(F.sum("net_sales").cast(D38_2).alias("rev"))


def ytd_mtd_revenue(star: Star) -> DataFrame:
    """Month-to-date and year-to-date net revenue for every calendar month, read at its last day.

    Monthly totals (at most one row per calendar month) are joined to the
    calendar's months, then summed cumulatively within each year.
    """
    months = _calendar_months(star).join(_monthly_revenue(star), ["year", "month"], "left")
    earlier = months.select(
        F.col("year").alias("_y"), F.col("month").alias("_m"), F.col("rev").alias("_rev")
    )
    j = months.join(earlier, (F.col("_y") == F.col("year")) & (F.col("_m") <= F.col("month")), "inner")
    out = j.groupBy("year", "month").agg(
        F.first("rev", ignorenulls=True).alias("mtd_revenue"),
        F.sum("_rev").cast(D38_2).alias("ytd_revenue"),
    )
    return out.where(F.col("ytd_revenue").isNotNull()).select(
        "year", "month", F.col("mtd_revenue").cast(D38_2).alias("mtd_revenue"), "ytd_revenue"
    )


def revenue_vs_prior_year(star: Star) -> DataFrame:
    """Net revenue per calendar month beside the same month a year earlier, and the change."""
    rev = _monthly_revenue(star)
    ly = rev.select(
        (F.col("year") + 1).alias("year"), "month", F.col("rev").alias("revenue_ly")
    )
    j = rev.join(ly, ["year", "month"], "full_outer").join(_calendar_months(star), ["year", "month"], "inner")
    cur = F.coalesce(F.col("rev"), F.lit(0))
    return j.where(F.col("rev").isNotNull() | F.col("revenue_ly").isNotNull()).select(
        "year",
        "month",
        F.col("rev").alias("net_revenue"),
        "revenue_ly",
        C.safe_divide(cur - F.col("revenue_ly"), F.col("revenue_ly")).cast("double").alias("revenue_yoy"),
    )


def approx_monthly_buyers(star: Star, rsd: float = 0.01) -> DataFrame:
    """Line counts and approximate distinct buyers per month (HyperLogLog++ sketches).

    The sketch is merged across partitions, so memory per month is fixed however
    many lines or buyers the month has.
    """
    lines = dated_lines(star).where(F.col("customer_sk").isNotNull())
    return lines.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("customer_sk", rsd).cast("double").alias("buyers"),
    )


def prior_year_revenue(star: Star, selected: DataFrame, groups: list[str]) -> DataFrame:
    """Net revenue on the prior-year dates of each group's selected dates.

    Lines are reduced to daily totals first; only the (group, prior date) map
    and the daily totals meet in the join.
    """
    cal = calendar(star)
    prior = prior_year_dates(selected, cal, groups)
    daily = dated_lines(star).groupBy(F.col("full_date").alias("prior_date")).agg(F.sum("net_sales").alias("_d"))
    return prior.join(daily, "prior_date", "inner").groupBy(*groups).agg(
        F.sum("_d").cast(D38_2).alias("revenue_ly")
    )
