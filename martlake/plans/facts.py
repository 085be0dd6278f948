"""Fact builders.

The sales lines are built once as a wide frame (order status, shipping columns
and dates included); the sales, shipping and returns facts are projections of
it.  Orders are dated and given their customer's key once, for all facts.  Order
lines, orders and payments are all joined on ``order_id`` under one hash
partitioning, in which repeated rows are dropped too, so all that costs one shuffle
per input.  Dimension lookups are plain equi-joins: adaptive execution broadcasts the sides that turn
out small at run time and splits skewed partitions (a hot seller or product) of
the sort-merge joins otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.functions import columns as C
from martlake.operators.keys import row_ids
from martlake.plans.erp import campaign_measures, order_main_payment, rollforward_columns, stock_value, unique_rows

D10_2 = T.DecimalType(10, 2)
D15_2 = T.DecimalType(15, 2)

SHIFTED_TIMES = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]


def shifted_orders(orders: DataFrame) -> DataFrame:
    """Orders with every time moved into the reporting calendar."""
    return orders.select(
        "order_id",
        "customer_id",
        "order_status",
        *[C.shift_years(c).alias(c) for c in SHIFTED_TIMES],
        "carrier",
        "shipping_method",
    )


def dated_orders(orders: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Shifted orders, or rows that carry one, with date key, days and customer key in place of times and customer."""
    kept = [c for c in orders.columns if c not in SHIFTED_TIMES]
    dated = orders.select(
        *kept,
        C.date_key("order_purchase_timestamp").alias("date_sk"),
        C.elapsed_days("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"),
        C.elapsed_days("order_purchase_timestamp", "order_estimated_delivery_date").alias("estimated_days"),
    )
    cust = dims["dim_customer"].select("customer_id", "customer_sk")
    return dated.join(cust, "customer_id", "left").drop("customer_id")


def seller_keys(dims: dict[str, DataFrame], sellers: DataFrame) -> DataFrame:
    """seller_id → seller_sk and the geography key of the seller's zip."""
    geo = dims["dim_geography"].select(F.col("zip_code").alias("seller_zip_code_prefix"), "geography_sk")
    return (
        dims["dim_seller"]
        .join(sellers.select("seller_id", "seller_zip_code_prefix"), "seller_id", "left")
        .join(geo, "seller_zip_code_prefix", "left")
        .select("seller_id", "seller_sk", "geography_sk")
    )


def order_payment_keys(payments: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """order_id → payment_sk of the order's main payment type."""
    main_pay = order_main_payment(payments).select("order_id", "payment_type")
    pay_keys = dims["dim_payment"].select("payment_type", "payment_sk")
    return main_pay.join(pay_keys, "payment_type", "left").select("order_id", "payment_sk")


def enrich_lines(
    joined: DataFrame, order_keys: DataFrame, sell: DataFrame, dims: dict[str, DataFrame]
) -> DataFrame:
    """Key lookups and line economics for order lines already joined to their dated orders.

    Shared by the batch build and the streaming ingest, so both produce the
    same rows.  ``order_keys`` maps order_id to the main payment's key,
    ``sell`` is what ``seller_keys`` gives.
    """
    prod = dims["dim_product"].select("product_id", "product_sk", "cost_price")
    j = (
        joined.join(order_keys, "order_id", "left")
        .join(prod, "product_id", "left")
        .join(sell, "seller_id", "left")
    )
    quantity = F.lit(1).cast("int")
    unit_price = C.convert_currency("price", dtype=D10_2)
    discount = F.lit(0).cast(D10_2)
    gross = (F.col("unit_price") * F.col("quantity")).cast(D15_2)
    net = (F.col("gross_sales") - F.col("discount")).cast(D15_2)
    profit = (F.col("net_sales") - F.col("cost_price") * F.col("quantity")).cast(D15_2)
    margin = (
        F.when((F.col("net_sales") == 0) | F.col("profit").isNull(), F.lit(0))
        .otherwise(F.round(F.try_divide(F.col("profit"), F.col("net_sales")), 4))
        .cast(T.DecimalType(10, 4))
    )
    step1 = j.select(
        "order_id",
        "order_item_id",
        "order_status",
        "date_sk",
        "customer_sk",
        "seller_sk",
        "product_sk",
        "payment_sk",
        "geography_sk",
        quantity.alias("quantity"),
        unit_price.alias("unit_price"),
        discount.alias("discount"),
        C.convert_currency("freight_value", dtype=D10_2).alias("freight_cost"),
        F.col("cost_price").cast(D10_2).alias("cost_price"),
        "delivery_days",
        (F.col("order_status") == "delivered").alias("is_delivered"),
        "estimated_days",
        "carrier",
        "shipping_method",
    )
    return step1.withColumn("gross_sales", gross).withColumn("net_sales", net).withColumn(
        "profit", profit
    ).withColumn("margin", margin)


def sales_wide(raw: dict[str, DataFrame], orders: DataFrame, sell: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Every line of every existing (dated) order with money, dates and keys (all statuses).

    ``sell`` holds the ``seller_keys`` as a written table: its size is known before the
    join, so few sellers are broadcast and the lines aren't shuffled for them.
    """
    joined = unique_rows(raw["order_items"]).join(orders, "order_id", "inner")
    keys = order_payment_keys(raw["order_payments"], dims)
    return row_ids(enrich_lines(joined, keys, sell, dims), "sales_sk")


SALES_COLUMNS = [
    "sales_sk", "order_id", "order_item_id", "date_sk", "customer_sk", "seller_sk", "product_sk",
    "payment_sk", "geography_sk", "quantity", "unit_price", "discount", "freight_cost", "cost_price",
    "gross_sales", "net_sales", "profit", "margin", "delivery_days", "is_delivered",
]


def fact_sales(wide: DataFrame) -> DataFrame:
    return wide.select(*SALES_COLUMNS)


def fact_shipping(wide: DataFrame) -> DataFrame:
    """One row per sales line: carrier, method, freight, estimated and actual days, late flag."""
    return row_ids(
        wide.select(
            "order_id",
            "order_item_id",
            "date_sk",
            "seller_sk",
            "customer_sk",
            "carrier",
            "shipping_method",
            F.col("freight_cost").alias("shipping_cost"),
            "estimated_days",
            F.col("delivery_days").alias("actual_days"),
            C.late_flag("delivery_days", "estimated_days").alias("late_delivery"),
        ),
        "shipping_sk",
    )


def fact_returns(wide: DataFrame) -> DataFrame:
    """Lines of orders whose status is exactly 'canceled', refunded at their net sales."""
    return row_ids(
        wide.where(F.col("order_status") == "canceled").select(
            "order_id",
            "order_item_id",
            "date_sk",
            "customer_sk",
            "product_sk",
            F.lit(None).cast("string").alias("reason"),
            F.col("net_sales").alias("return_value"),
            F.col("net_sales").alias("refund_amount"),
            F.lit(None).cast("int").alias("days_to_return"),
        ),
        "return_sk",
    )


def first_line_products(wide: DataFrame) -> DataFrame:
    """The product on each order's line with the lowest order_item_id."""
    return wide.groupBy("order_id").agg(F.min_by("product_sk", "order_item_id").alias("product_sk"))


def fact_reviews(raw: dict[str, DataFrame], orders: DataFrame, wide: DataFrame) -> DataFrame:
    """One row per (review, existing order), dated by the order's shifted purchase."""
    dated = orders.select("order_id", "date_sk", "customer_sk")
    j = unique_rows(raw["order_reviews"]).join(dated, "order_id", "inner").join(first_line_products(wide), "order_id", "left")
    score = F.col("review_score").cast(T.DecimalType(5, 2))
    return row_ids(
        j.select(
            "review_id",
            "order_id",
            "date_sk",
            "customer_sk",
            "product_sk",
            score.alias("review_score"),
            (score * F.lit(0.2).cast(T.DecimalType(2, 1))).cast(T.DecimalType(5, 2)).alias("sentiment_score"),
            F.coalesce(F.char_length("review_comment_message"), F.lit(0)).cast("int").alias("review_length"),
        ),
        "review_sk",
    )


def fact_payments(raw: dict[str, DataFrame], orders: DataFrame) -> DataFrame:
    """One row per payment of an existing order, converted to the reporting currency."""
    j = unique_rows(raw["order_payments"]).join(orders.select("order_id", "date_sk", "customer_sk"), "order_id", "inner")
    return row_ids(
        j.select(
            "order_id",
            "payment_sequential",
            "date_sk",
            "customer_sk",
            F.col("payment_type").alias("payment_method"),
            F.col("payment_installments").alias("installments"),
            C.convert_currency("payment_value", dtype=D15_2).alias("payment_value"),
        ),
        "payment_sk",
    )


def fact_inventory(raw: dict[str, DataFrame], dims: dict[str, DataFrame]) -> DataFrame:
    """One row per snapshot row: keys, a balanced ledger and stock value at product cost."""
    inv = raw["inventory_snapshots"].distinct()
    wh = dims["dim_warehouse"].select("warehouse_id", "warehouse_sk")
    prod = dims["dim_product"].select("product_id", "product_sk")
    cost = raw["products"].select("product_id", "cost_price")
    j = inv.join(wh, "warehouse_id", "left").join(prod, "product_id", "left").join(cost, "product_id", "left")
    opening, received = rollforward_columns(
        F.col("closing_stock"), F.col("sold_stock"), F.col("damaged_stock"), F.col("received_stock")
    )
    return row_ids(
        j.select(
            "inventory_id",
            C.date_key("snapshot_date").alias("date_sk"),
            "warehouse_sk",
            "product_sk",
            opening.alias("opening_stock"),
            received.alias("received_stock"),
            "sold_stock",
            "damaged_stock",
            "closing_stock",
            stock_value(F.col("closing_stock"), F.col("cost_price")).alias("inventory_value"),
        ),
        "inventory_sk",
    )


def fact_marketing(raw: dict[str, DataFrame], dims: dict[str, DataFrame]) -> DataFrame:
    """One row per campaign dated at its start, with total spend and derived rates."""
    m = campaign_measures(raw["marketing_campaigns"])
    camp = dims["dim_campaign"].select("campaign_id", "campaign_sk")
    j = m.join(camp, "campaign_id", "left")
    return row_ids(
        j.select(
            "campaign_sk",
            C.date_key("start_date").alias("date_sk"),
            F.col("total_spend").cast(D15_2).alias("spend"),
            "impressions",
            "clicks",
            F.bround("_ctr", 2).cast(T.DecimalType(10, 4)).alias("ctr"),
            "conversions",
            F.col("revenue_generated").cast(D15_2).alias("revenue"),
            F.bround("_roas", 2).cast(T.DecimalType(10, 4)).alias("roas"),
            F.bround("_cpa", 2).cast(D10_2).alias("cpa"),
        ),
        "marketing_sk",
    )
