"""Reports for the supply chain, merchandising and marketing that reach beyond the star's own facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.plans.lines import dated_lines
from martlake.plans.star import Star

D38_2 = T.DecimalType(38, 2)


def fill_rate(star: Star, shipments: DataFrame) -> DataFrame:
    """Per month: ordered and shipped lines, orders shipped whole, and orders that left in several shipments.

    A line left with its earliest shipment.  Shipments are reduced to one row
    per line and lines to one row per order, before the months are added up.
    """
    left = (
        shipments.where("shipped_at is not null")
        .groupBy("order_id", "order_item_id")
        .agg(F.min(F.struct("shipped_at", "shipment_id"))["shipment_id"].alias("shipment_id"))
    )
    orders = (
        dated_lines(star)
        .select("order_id", "order_item_id", "year", "month")
        .join(left, ["order_id", "order_item_id"], "left")
        .groupBy("year", "month", "order_id")
        .agg(
            F.count("*").alias("lines"),
            F.count("shipment_id").alias("shipped"),
            (F.min("shipment_id") != F.max("shipment_id")).alias("split"),
        )
    )
    months = orders.groupBy("year", "month").agg(
        F.sum("lines").alias("ordered_lines"),
        F.sum("shipped").alias("shipped_lines"),
        F.count("*").alias("orders"),
        F.count_if(F.col("lines") == F.col("shipped")).alias("complete_orders"),
        F.count_if("split").alias("split_orders"),
    )
    return months.select(
        "year",
        "month",
        "ordered_lines",
        "shipped_lines",
        (F.col("shipped_lines") / F.col("ordered_lines")).alias("line_fill_rate"),
        "orders",
        "complete_orders",
        (F.col("complete_orders") / F.col("orders")).alias("order_fill_rate"),
        "split_orders",
    )


def return_reasons(star: Star, details: DataFrame) -> DataFrame:
    """Returned lines, refunds and mean days to return per supplier and reason, whatever the reason's case and outer blanks."""
    told = details.distinct().select(
        "order_id", "order_item_id", F.lower(F.trim("reason")).alias("told_reason"), F.col("days_to_return").alias("days")
    )
    return (
        star["fact_returns"]
        .select("order_id", "order_item_id", "product_sk", "refund_amount")
        .join(told, ["order_id", "order_item_id"], "left")
        .join(star["dim_product"].select("product_sk", "supplier"), "product_sk", "left")
        .groupBy("supplier", F.col("told_reason").alias("reason"))
        .agg(
            F.count("*").alias("returned_lines"),
            F.sum("refund_amount").cast(D38_2).alias("refund_amount"),
            F.avg("days").alias("mean_days_to_return"),
        )
    )


def basket_pairs(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Products that share orders: how many, and how much more often than if products met by chance (lift)."""
    baskets = items.join(orders.select("order_id"), "order_id", "left_semi").select("order_id", "product_id").distinct()
    number = baskets.agg(F.count_distinct("order_id")).first()[0]
    per_product = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    a, b = (per_product.select(F.col("product_id").alias(f"product_{x}"), F.col("orders").alias(f"orders_{x}")) for x in "ab")
    other = baskets.select("order_id", F.col("product_id").alias("product_b"))
    return (
        baskets.withColumnRenamed("product_id", "product_a")
        .join(other, "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("orders_together"))
        .join(a, "product_a")
        .join(b, "product_b")
        .select(
            "product_a",
            "product_b",
            "orders_together",
            "orders_a",
            "orders_b",
            (F.col("orders_together").cast("double") * number / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        )
    )


def campaign_uplift(star: Star) -> DataFrame:
    """Each campaign's claimed revenue beside the shop's own while it ran and in the equally long time before.

    Sales are summed up to each day once, so a campaign's revenue is the
    difference of two days however long it ran.
    """
    day = F.to_date(F.col("date_sk").cast("string"), "yyyyMMdd")
    daily = star["fact_sales"].where("date_sk > 0").groupBy(day.alias("day")).agg(F.sum("net_sales").alias("net_sales"))
    # One row per day: bounded by the shop's age.
    up_to = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    days = star.spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day")) if first else daily.select("day")
    sums = days.join(daily, "day", "left").select("day", F.sum(F.coalesce("net_sales", F.lit(0))).over(up_to).cast(D38_2).alias("total"))
    ran = star.raw["marketing_campaigns"].distinct().where("end_date > start_date")
    ran = ran.withColumn("days", F.datediff("end_date", "start_date"))
    # Sales before a day; none before the first one, and all after the last.
    for name, at in (("end", F.col("end_date")), ("start", F.col("start_date")), ("before", F.date_sub("start_date", F.col("days")))):
        known = sums.select(F.col("day").alias(f"{name}_day"), F.col("total").alias(name))
        ran = ran.join(F.broadcast(known), F.least(F.date_sub(at, 1), F.lit(last)) == F.col(f"{name}_day"), "left").withColumn(
            name, F.coalesce(name, F.lit(0))
        )
    revenue, before = (F.col(a) - F.col(b) for a, b in (("end", "start"), ("start", "before")))
    inside = (F.date_sub("start_date", F.col("days")) >= F.lit(first)) & (F.date_sub("end_date", 1) <= F.lit(last))
    return ran.select(
        "campaign_id",
        "days",
        F.col("revenue_generated").cast("decimal(15,2)").alias("claimed_revenue"),
        revenue.cast(D38_2).alias("revenue"),
        before.cast(D38_2).alias("revenue_before"),
        F.when(before != 0, revenue.cast("double") / before.cast("double")).alias("revenue_ratio"),
        F.coalesce(inside, F.lit(False)).alias("covered"),
    )
