"""ERP derivations: prices, stock ledgers, customer bands and campaign KPIs.

Each is a computation over the feeds; what an ERP would draw or type in by hand
is an input column or a parameter here.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.functions import columns as C


def unique_rows(rows: DataFrame) -> DataFrame:
    """Exact repeated rows counted once, dealt by order so that joins on ``order_id`` need no further shuffle."""
    return rows.repartition("order_id").distinct()


def order_main_payment(payments: DataFrame) -> DataFrame:
    """Each order's main payment: the largest, ties to the lowest sequence number.

    Payments are dealt by order once; repeated rows are dropped and orders grouped where they lie.
    """
    p = unique_rows(payments)
    best = F.max_by(
        F.struct("payment_type", "payment_sequential", "payment_value"),
        F.struct(F.col("payment_value"), -F.col("payment_sequential")),
    )
    return p.groupBy("order_id").agg(best.alias("m"), F.count(F.lit(1)).alias("payment_count")).select(
        "order_id",
        F.col("m.payment_type").alias("payment_type"),
        F.col("m.payment_sequential").alias("payment_sequential"),
        F.col("m.payment_value").alias("payment_value"),
        "payment_count",
    )


def exact_median(values: DataFrame, key: str, value: str) -> DataFrame:
    """Exact interpolated median of ``value`` per ``key``, plus the number of values.

    Values are first counted per (key, value), so a hot key holds one row per
    distinct value rather than one per line; the middle value(s) are then found
    from running counts.
    """
    counted = values.groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(key).orderBy(value)
    ranked = counted.select(
        key,
        value,
        (F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_c")).alias("_before"),
        F.col("_c"),
        F.sum("_c").over(Window.partitionBy(key)).alias("_n"),
    )
    lo = F.floor((F.col("_n") - 1) / 2)  # 0-based position of the lower middle
    hi = F.floor(F.col("_n") / 2)  # 0-based position of the upper middle

    def covers(pos: Column) -> Column:
        return (F.col("_before") <= pos) & (pos < F.col("_before") + F.col("_c"))

    picked = ranked.groupBy(key).agg(
        F.max(F.when(covers(lo), F.col(value))).alias("_lo"),
        F.max(F.when(covers(hi), F.col(value))).alias("_hi"),
        F.first("_n").alias("n"),
    )
    dtype = values.schema[value].dataType
    scale = dtype.scale + 1 if isinstance(dtype, T.DecimalType) else 6
    mid = ((F.col("_lo") + F.col("_hi")) / F.lit(2)).cast(T.DecimalType(16, scale))
    return picked.select(key, mid.alias("median"), "n")


def product_pricing(
    products: DataFrame,
    items: DataFrame,
    markup: Decimal = Decimal("1.35"),
    cost_ratio: Decimal = Decimal("0.45"),
    fallback: Decimal = Decimal("2200.00"),
) -> DataFrame:
    """List price (mrp) and cost from each product's exact median sold price.

    Unsold products take the fallback price.  Rounding is half-even in exact
    decimal arithmetic.
    """
    lines = items.distinct().select("product_id", "price")
    med = exact_median(lines, "product_id", "price")
    m = F.coalesce(F.col("median"), F.lit(fallback).cast(T.DecimalType(16, 3)))
    out = products.select("product_id").join(med, "product_id", "left")
    return out.select(
        "product_id",
        m.cast(T.DecimalType(16, 3)).alias("median_price"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("sold_lines"),
        F.bround(m * F.lit(markup), 0).cast(T.DecimalType(10, 2)).alias("mrp"),
        F.bround(m * F.lit(cost_ratio), 2).cast(T.DecimalType(10, 2)).alias("cost_price"),
    )


def approx_median_price(items: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median price per product from a mergeable quantile sketch.

    The sketch has bounded size per group, so a very popular product costs no
    more memory than a rare one.  The rank error is at most n / accuracy.
    """
    lines = items.distinct()
    return lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price", 0.5, accuracy).cast(T.DecimalType(15, 2)).alias("approx_median"),
    )


def units_sold(products: DataFrame, items: DataFrame) -> DataFrame:
    """Order lines per catalog product (any status, any order), 0 when never sold."""
    counts = (
        items.distinct()
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return products.select("product_id").join(counts, "product_id", "left").select(
        "product_id", F.coalesce("n", F.lit(0)).cast("long").alias("units_sold")
    )


def rollforward_columns(
    closing: Column, sold: Column, damaged: Column, received: Column
) -> tuple[Column, Column]:
    """Opening stock and restated receipts that make the ledger balance; null without a closing stock."""
    before = closing + sold + damaged - received
    opening = F.when(before.isNotNull(), F.greatest(F.lit(0), before))
    restated = closing + sold + damaged - opening
    return opening.cast("int"), restated.cast("int")


def stock_rollforward(inventory: DataFrame) -> DataFrame:
    """A balanced ledger per snapshot row: opening + received - sold - damaged = closing."""
    inv = inventory.distinct()
    opening, received = rollforward_columns(
        F.col("closing_stock"), F.col("sold_stock"), F.col("damaged_stock"), F.col("received_stock")
    )
    return inv.select(
        "inventory_id",
        opening.alias("opening_stock"),
        received.alias("received_stock"),
        "sold_stock",
        "damaged_stock",
        "closing_stock",
    )


def stock_value(closing: Column, cost: Column) -> Column:
    return F.bround(closing * cost, 2).cast(T.DecimalType(15, 2))


def inventory_valuation(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Stock value at product cost and a reorder flag at or below the reorder level."""
    inv = inventory.distinct()
    cost = products.select("product_id", "cost_price")
    j = inv.join(cost, "product_id", "left")
    return j.select(
        "inventory_id",
        "product_id",
        "closing_stock",
        "reorder_level",
        "cost_price",
        stock_value(F.col("closing_stock"), F.col("cost_price")).alias("inventory_value"),
        C.stock_status("closing_stock", F.col("reorder_level"), True, "Reorder").alias("stock_status"),
    )


def customer_age_bands(customers: DataFrame) -> DataFrame:
    age = C.clamp_age("age")
    return customers.select("customer_id", age.alias("age"), C.age_group(age).alias("age_group"))


def customer_first_order(customers: DataFrame, orders: DataFrame, lead_days: int = 0) -> DataFrame:
    """First shifted purchase per customer, signup date = its date minus ``lead_days``."""
    per = orders.groupBy("customer_id").agg(
        F.min(C.shift_years("order_purchase_timestamp")).alias("first_purchase"),
        F.count(F.lit(1)).alias("order_count"),
    )
    return customers.select("customer_id").join(per, "customer_id", "left").select(
        "customer_id",
        "first_purchase",
        F.date_sub(F.to_date("first_purchase"), lead_days).alias("signup_date"),
        F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"),
    )


def _pct(n: Column, d: Column) -> Column:
    """100 x n / d in exact decimals, 0 when d is 0."""
    ratio = F.try_divide(n.cast(T.DecimalType(20, 0)) * F.lit(100), d.cast(T.DecimalType(20, 0)))
    return F.when(d == 0, F.lit(0)).otherwise(ratio)


def campaign_measures(campaigns: DataFrame) -> DataFrame:
    """Length, total spend and the derived rates of each campaign (one row per id)."""
    c = campaigns.distinct()
    days = F.datediff("end_date", "start_date")
    total = (F.col("daily_spend") * days).cast(T.DecimalType(18, 2))
    return c.select(
        "*",
        days.alias("days"),
        total.alias("total_spend"),
    ).select(
        "*",
        _pct(F.col("clicks"), F.col("impressions")).alias("_ctr"),
        _pct(F.col("conversions"), F.col("clicks")).alias("_cvr"),
        F.when(F.col("total_spend") > 0, F.try_divide(F.col("revenue_generated"), F.col("total_spend")))
        .otherwise(F.lit(0))
        .alias("_roas"),
        F.when(F.col("conversions") > 0, F.try_divide(F.col("total_spend"), F.col("conversions").cast(T.DecimalType(20, 0))))
        .otherwise(F.col("total_spend"))
        .alias("_cpa"),
    )


def campaign_kpis(campaigns: DataFrame) -> DataFrame:
    m = campaign_measures(campaigns)
    return m.select(
        "campaign_id",
        F.col("days").cast("int").alias("days"),
        "total_spend",
        F.bround("_ctr", 2).cast(T.DecimalType(10, 2)).alias("ctr"),
        F.bround("_cvr", 2).cast(T.DecimalType(10, 2)).alias("conversion_rate"),
        F.bround("_roas", 2).cast(T.DecimalType(12, 2)).alias("roas"),
        F.bround("_cpa", 2).cast(T.DecimalType(18, 2)).alias("cpa"),
    )
