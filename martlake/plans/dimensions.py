"""Dimension builders.

Each takes raw feeds (typed DataFrames) and returns the dimension with dense
surrogate keys in the stated order.  Keys are fixed when the dimension is
written; facts look them up from the written table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions import columns as C
from martlake.operators.keys import dense_keys, keep_first
from martlake.sources.raw import ORDER_FILE, ORDER_ROW
from martlake.sources.schemas import STAR_TABLES

CALENDAR_START = dt.date(2022, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per calendar day, with the ``yyyymmdd`` key and calendar parts.

    ``day_of_week`` counts Monday as 0; Saturday and Sunday are the weekend.
    """
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return (
        spark.range(0, days, numPartitions=1)
        .select(d.alias("full_date"))
        .select(
            C.date_key("full_date").alias("date_sk"),
            "full_date",
            F.year("full_date").alias("year"),
            F.month("full_date").alias("month"),
            F.dayofmonth("full_date").alias("day"),
            F.quarter("full_date").alias("quarter"),
            F.weekday("full_date").alias("day_of_week"),
            (F.weekday("full_date") >= 5).alias("is_weekend"),
        )
    )


def dim_geography(geolocation: DataFrame) -> DataFrame:
    """One row per zip prefix with the city and state of its first stored row.

    ``geolocation`` must carry the stored position (``keep_order`` on read).
    """
    first = keep_first(
        geolocation,
        ["geolocation_zip_code_prefix"],
        [ORDER_FILE, ORDER_ROW],
        ["geolocation_city", "geolocation_state"],
    ).select(
        F.col("geolocation_zip_code_prefix").alias("zip_code"),
        F.col("geolocation_city").alias("city"),
        F.col("geolocation_state").alias("state"),
    )
    return dense_keys(first, "geography_sk", ["zip_code"])


def dim_category(spark: SparkSession, translation: DataFrame) -> DataFrame:
    """Category names with their English names; one 'general' row when the feed is empty."""
    cats = translation.select(
        F.col("product_category_name").alias("category_name"),
        F.col("product_category_name_english").alias("category_name_english"),
    )
    if cats.isEmpty():
        return spark.createDataFrame([(1, "general", "General")], STAR_TABLES["dim_category"].schema)
    return dense_keys(cats, "category_sk", ["category_name", "category_name_english"])


PRODUCT_ATTRS = [
    "sku", "brand", "collection", "material", "color", "size", "supplier",
    "cost_price", "mrp", "launch_date", "product_status",
]


def dim_product(products: DataFrame) -> DataFrame:
    """One row per catalog product with its ERP master attributes."""
    return dense_keys(products.select("product_id", *PRODUCT_ATTRS), "product_sk", ["product_id"])


def first_purchases(orders: DataFrame) -> DataFrame:
    """Each customer's earliest shifted purchase time and order count."""
    return orders.groupBy("customer_id").agg(
        F.min(C.shift_years("order_purchase_timestamp")).alias("first_purchase"),
        F.count(F.lit(1)).alias("order_count"),
    )


def dim_customer(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per customer account: profile columns, age band and signup date."""
    firsts = first_purchases(orders).select(
        "customer_id", F.to_date("first_purchase").alias("signup_date")
    )
    age = C.clamp_age("age")
    base = customers.join(firsts, "customer_id", "left").select(
        "customer_id",
        "gender",
        age.alias("age"),
        C.age_group(age).alias("age_group"),
        "income_segment",
        "city",
        "state",
        "country",
        "loyalty_tier",
        "signup_date",
        "preferred_channel",
        "customer_segment",
        "estimated_clv",
    )
    return dense_keys(base, "customer_sk", ["customer_id"])


def dim_seller(sellers: DataFrame) -> DataFrame:
    return dense_keys(sellers.select("seller_id"), "seller_sk", ["seller_id"])


def dim_warehouse(inventory: DataFrame) -> DataFrame:
    """Warehouses seen in the inventory feed; attributes without a master feed stay null."""
    spec = STAR_TABLES["dim_warehouse"]
    base = inventory.groupBy("warehouse_id").agg(F.min("warehouse_name").alias("warehouse_name"))
    nulls = [
        F.lit(None).cast(c.dtype).alias(c.name)
        for c in spec.columns
        if c.name not in ("warehouse_sk", "warehouse_id", "warehouse_name")
    ]
    return dense_keys(base.select("warehouse_id", "warehouse_name", *nulls), "warehouse_sk", ["warehouse_id"])


def dim_campaign(campaigns: DataFrame) -> DataFrame:
    """One row per campaign id (rows sharing an id are copies)."""
    base = campaigns.distinct().select(
        "campaign_id", "campaign_name", "channel", "campaign_type", "start_date", "end_date"
    )
    return dense_keys(base, "campaign_sk", ["campaign_id"])


def dim_payment(payments: DataFrame) -> DataFrame:
    base = payments.where(F.col("payment_type").isNotNull()).select("payment_type").distinct()
    return dense_keys(base, "payment_sk", ["payment_type"])


def dim_shipping(orders: DataFrame) -> DataFrame:
    """Distinct reported (carrier, method) pairs, exact text; nulls sort first."""
    base = (
        orders.where(F.col("carrier").isNotNull() | F.col("shipping_method").isNotNull())
        .select("carrier", "shipping_method")
        .distinct()
    )
    return dense_keys(
        base, "shipping_sk", [F.col("carrier").asc_nulls_first(), F.col("shipping_method").asc_nulls_first()]
    )


def customer_mapping(customers: DataFrame) -> DataFrame:
    """Account to person: ``customer_id`` → ``customer_unique_id`` as stored."""
    return customers.select("customer_id", "customer_unique_id")


def product_category_bridge(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Each product's raw category name and its English translation (null when untranslated)."""
    tr = translation.select(
        F.col("product_category_name").alias("category_name"),
        F.col("product_category_name_english").alias("category_name_english"),
    )
    return products.select("product_id", F.col("product_category_name").alias("category_name")).join(
        tr, "category_name", "left"
    ).select("product_id", "category_name", "category_name_english")


def date_hierarchy(spark: SparkSession, columns: dict[str, DataFrame]) -> DataFrame:
    """Whole-year calendars spanning each date column, for year → quarter → month → day drill-down.

    ``columns`` maps a source label to a one-column DataFrame of dates.  Only
    the column's bounds reach the calendar, so the input size does not matter.
    """
    spans = None
    for label, frame in columns.items():
        c = frame.columns[0]
        b = frame.agg(F.min(c).alias("lo"), F.max(c).alias("hi")).select(
            F.lit(label).alias("source"),
            F.make_date(F.year("lo"), F.lit(1), F.lit(1)).alias("lo"),
            F.make_date(F.year("hi"), F.lit(12), F.lit(31)).alias("hi"),
        )
        spans = b if spans is None else spans.unionByName(b)
    days = spans.where(F.col("lo").isNotNull()).select(
        "source", F.explode(F.sequence("lo", "hi")).alias("full_date")
    )
    return days.select(
        "source",
        "full_date",
        F.year("full_date").alias("year"),
        C.quarter_label("full_date").alias("quarter_label"),
        F.month("full_date").alias("month_number"),
        C.month_name("full_date").alias("month_name"),
        F.dayofmonth("full_date").alias("day"),
        C.month_label("full_date").alias("month_year"),
    )
