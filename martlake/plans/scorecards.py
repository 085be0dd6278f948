"""Marketplace scorecards: sellers, payments, review scores and stock.

Like the summaries, each aggregates the fact (or the feed, where the star leaves
rows out that count here) by its keys first and joins only the per-key rows to
what it labels them with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.functions import columns as C
from martlake.plans.erp import stock_rollforward
from martlake.plans.facts import seller_keys
from martlake.plans.lines import calendar, product_categories
from martlake.plans.star import Star

D38_2 = T.DecimalType(38, 2)


def seller_performance(star: Star) -> DataFrame:
    """Per seller: lines, orders, net revenue, late deliveries and their share of the seller's lines.

    Sellers without lines are left out; the seller's state comes from the
    geography of its zip (null when the zip is unknown).
    """
    sales = star["fact_sales"].where(F.col("seller_sk").isNotNull()).groupBy("seller_sk").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("net_sales").cast(D38_2).alias("net_revenue"),
    )
    late = star["fact_shipping"].where(F.col("seller_sk").isNotNull()).groupBy("seller_sk").agg(
        F.count_if(F.col("late_delivery")).alias("late_deliveries")
    )
    geo = star["dim_geography"].select("geography_sk", "state")
    sellers = seller_keys(star.tables, star.raw["sellers"]).join(geo, "geography_sk", "left")
    j = sales.join(late, "seller_sk", "left").join(sellers.select("seller_sk", "seller_id", "state"), "seller_sk", "inner")
    return j.select(
        "seller_sk",
        "seller_id",
        "state",
        F.col("lines").cast("long"),
        F.col("total_orders").cast("long"),
        "net_revenue",
        F.coalesce("late_deliveries", F.lit(0)).cast("long").alias("late_deliveries"),
        (F.coalesce("late_deliveries", F.lit(0)) / F.col("lines")).cast("double").alias("late_share"),
    )


def payment_mix(star: Star) -> DataFrame:
    """Per calendar month and payment method: payments, orders, value and mean instalments."""
    cal = calendar(star).select("date_sk", "year", "month")
    pays = star["fact_payments"].join(cal, "date_sk", "inner")
    return pays.groupBy("year", "month", "payment_method").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("payment_value").cast(D38_2).alias("payment_value"),
        F.avg("installments").cast("double").alias("avg_installments"),
    )


def review_scores_by_category(star: Star) -> DataFrame:
    """Per English category (null for unknown products): reviews, mean score and share of scores of 2 or less."""
    per_product = star["fact_reviews"].groupBy("product_sk").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("review_score").alias("_sum"),
        F.count_if(F.col("review_score") <= 2).alias("_low"),
    )
    j = per_product.join(product_categories(star), "product_sk", "left")
    g = j.groupBy(F.col("category_name_english").alias("category")).agg(
        F.sum("_n").alias("reviews"), F.sum("_sum").alias("_sum"), F.sum("_low").alias("_low")
    )
    return g.select(
        "category",
        F.col("reviews").cast("long"),
        (F.col("_sum") / F.col("reviews")).cast("double").alias("avg_score"),
        (F.col("_low") / F.col("reviews")).cast("double").alias("low_score_share"),
    )


def category_margin_trend(star: Star) -> DataFrame:
    """Per calendar month and English category: net revenue, gross profit and margin (profit / revenue).

    Lines are first summed per (month, product) and only those rows meet the
    category bridge.
    """
    cal = calendar(star).select("date_sk", "year", "month")
    per_product = (
        star["fact_sales"]
        .join(cal, "date_sk", "inner")
        .groupBy("year", "month", "product_sk")
        .agg(F.sum("net_sales").alias("_net"), F.sum("profit").alias("_profit"))
    )
    j = per_product.join(product_categories(star), "product_sk", "left")
    g = j.groupBy("year", "month", F.col("category_name_english").alias("category")).agg(
        F.sum("_net").cast(D38_2).alias("net_revenue"), F.sum("_profit").cast(D38_2).alias("gross_profit")
    )
    return g.select(
        "year",
        "month",
        "category",
        "net_revenue",
        "gross_profit",
        C.safe_divide(F.col("gross_profit"), F.col("net_revenue")).cast("double").alias("margin"),
    )


def delivery_promise_accuracy(star: Star) -> DataFrame:
    """Per calendar month, carrier and method: delivered lines and the share delivered by the estimate."""
    cal = calendar(star).select("date_sk", "year", "month")
    ship = star["fact_shipping"].join(cal, "date_sk", "inner")
    delivered = F.col("actual_days").isNotNull() & F.col("estimated_days").isNotNull()
    g = ship.groupBy("year", "month", "carrier", "shipping_method").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(delivered).alias("delivered_lines"),
        F.count_if(delivered & (F.col("actual_days") <= F.col("estimated_days"))).alias("on_time_lines"),
    )
    return g.select(
        "year",
        "month",
        "carrier",
        "shipping_method",
        "lines",
        "delivered_lines",
        "on_time_lines",
        F.when(F.col("delivered_lines") > 0, F.col("on_time_lines") / F.col("delivered_lines"))
        .cast("double")
        .alias("on_time_share"),
    )


def payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order found in any of the feeds: what its lines cost, what was paid, and the difference.

    Each feed is reduced to one row per order first; those rows are stacked and
    grouped once more, so orders missing from a feed need no outer joins.
    """

    def money(amount: Column) -> Column:
        return C.convert_currency(F.sum(amount)).cast(D38_2)

    lines = items.distinct().groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"), money(F.col("price") + F.col("freight_value")).alias("charged")
    )
    paid = payments.distinct().groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_count"), money(F.col("payment_value")).alias("paid")
    )
    stacked = (
        orders.select("order_id", "order_status")
        .unionByName(lines, allowMissingColumns=True)
        .unionByName(paid, allowMissingColumns=True)
    )
    per_order = stacked.groupBy("order_id").agg(
        F.max("order_status").alias("order_status"),
        *[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in ("line_count", "payment_count")],
        *[F.coalesce(F.max(c), F.lit(0)).cast(D38_2).alias(c) for c in ("charged", "paid")],
    )
    return per_order.withColumn("difference", (F.col("paid") - F.col("charged")).cast(D38_2))


def seller_review_scores(reviews: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Mean review score per seller over the reviewed orders that hold the seller's lines.

    A review counts once per seller of its order; ``shared_reviews`` are those
    whose order also has another seller's lines.
    """
    per_order = (
        reviews.distinct()
        .join(orders.select("order_id"), "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("_reviews"), F.sum("review_score").alias("_score"))
    )
    sellers = items.groupBy("order_id", "seller_id").agg(F.lit(1).alias("_one"))
    shared = items.groupBy("order_id").agg((F.min("seller_id") != F.max("seller_id")).alias("_shared"))
    tied = per_order.join(shared, "order_id").join(sellers, "order_id")
    return tied.groupBy("seller_id").agg(
        F.sum("_reviews").alias("reviews"),
        C.safe_divide(F.sum("_score"), F.sum("_reviews")).alias("mean_score"),
        F.sum(F.when(F.col("_shared"), F.col("_reviews")).otherwise(0)).alias("shared_reviews"),
    )


def inventory_kpis(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Stock-out rate and inventory turnover per warehouse and snapshot date.

    Turnover is the cost of goods sold over the mean of opening and closing
    stock value, both summed over the rows whose closing stock and cost are known.
    """
    snapshots = inventory.distinct().select("inventory_id", "warehouse_id", "snapshot_date", "product_id")
    rows = stock_rollforward(inventory).join(snapshots, "inventory_id").join(
        products.select("product_id", "cost_price"), "product_id", "left"
    )
    closing = F.col("closing_stock")
    valued = closing.isNotNull() & F.col("cost_price").isNotNull()
    sold = F.sum(F.when(valued, F.col("sold_stock") * F.col("cost_price")))
    held = F.sum(F.when(valued, (F.col("opening_stock") + closing) * F.col("cost_price")))
    return rows.groupBy("warehouse_id", "snapshot_date").agg(
        F.count(F.lit(1)).alias("stock_rows"),
        C.safe_divide(F.count_if(closing == 0), F.count(closing)).alias("stock_out_rate"),
        C.safe_divide(sold * 2, held).alias("inventory_turnover"),
    )
