"""Declared schemas of the raw feeds and of the star schema.

Raw feeds are read with these schemas, never inferred, so that zip prefixes
stay text, money stays decimal and timestamps stay zone-less.  The star
declarations mirror the warehouse DDL: the Spark type of every column plus the
SQL type it is loaded as, which the type checks and the warehouse load use.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

STR = T.StringType()
INT = T.IntegerType()
LONG = T.LongType()
DBL = T.DoubleType()
DATE = T.DateType()
TS = T.TimestampNTZType()
BOOL = T.BooleanType()
MONEY = T.DecimalType(15, 2)
PRICE = T.DecimalType(10, 2)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class Feed:
    """A raw feed: its file base name, schema, declared key, whether it is optional and whether its text has line breaks."""

    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    optional: bool = False
    line_breaks: bool = False


RAW_FEEDS: dict[str, Feed] = {
    f.name: f
    for f in [
        Feed(
            "shop_orders",
            _struct(
                ("order_id", STR), ("customer_id", STR), ("order_status", STR),
                ("order_purchase_timestamp", TS), ("order_approved_at", TS),
                ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
                ("order_estimated_delivery_date", TS), ("carrier", STR), ("shipping_method", STR),
            ),
            ("order_id",),
        ),
        Feed(
            "order_items",
            _struct(
                ("order_id", STR), ("order_item_id", INT), ("product_id", STR), ("seller_id", STR),
                ("shipping_limit_date", TS), ("price", MONEY), ("freight_value", MONEY),
            ),
            ("order_id", "order_item_id"),
        ),
        Feed(
            "order_payments",
            _struct(
                ("order_id", STR), ("payment_sequential", INT), ("payment_type", STR),
                ("payment_installments", INT), ("payment_value", MONEY),
            ),
            ("order_id", "payment_sequential"),
        ),
        Feed(
            "order_reviews",
            _struct(
                ("review_id", STR), ("order_id", STR), ("review_score", INT),
                ("review_comment_title", STR), ("review_comment_message", STR),
                ("review_creation_date", TS), ("review_answer_timestamp", TS),
            ),
            ("review_id", "order_id"),
            line_breaks=True,
        ),
        Feed(
            "customers",
            _struct(
                ("customer_id", STR), ("customer_unique_id", STR), ("customer_zip_code_prefix", STR),
                ("customer_city", STR), ("customer_state", STR), ("gender", STR), ("age", INT),
                ("income_segment", STR), ("city", STR), ("state", STR), ("country", STR),
                ("loyalty_tier", STR), ("preferred_channel", STR), ("customer_segment", STR),
                ("estimated_clv", MONEY),
            ),
            ("customer_id",),
        ),
        Feed(
            "products",
            _struct(
                ("product_id", STR), ("product_category_name", STR), ("product_name_lenght", INT),
                ("product_description_lenght", INT), ("product_photos_qty", INT),
                ("product_weight_g", INT), ("product_length_cm", INT), ("product_height_cm", INT),
                ("product_width_cm", INT), ("sku", STR), ("brand", STR), ("collection", STR),
                ("material", STR), ("color", STR), ("size", STR), ("supplier", STR),
                ("cost_price", PRICE), ("mrp", PRICE), ("launch_date", DATE), ("product_status", STR),
            ),
            ("product_id",),
        ),
        Feed(
            "product_changes",
            _struct(
                ("change_seq", LONG), ("product_id", STR), ("sku", STR), ("brand", STR),
                ("collection", STR), ("cost_price", PRICE), ("mrp", PRICE),
                ("product_status", STR), ("changed_at", TS),
            ),
            ("change_seq",),
            optional=True,
        ),
        Feed(
            "sellers",
            _struct(
                ("seller_id", STR), ("seller_zip_code_prefix", STR), ("seller_city", STR),
                ("seller_state", STR),
            ),
            ("seller_id",),
        ),
        Feed(
            "geolocation",
            _struct(
                ("geolocation_zip_code_prefix", STR), ("geolocation_lat", DBL),
                ("geolocation_lng", DBL), ("geolocation_city", STR), ("geolocation_state", STR),
            ),
        ),
        Feed(
            "category_translation",
            _struct(("product_category_name", STR), ("product_category_name_english", STR)),
            ("product_category_name",),
        ),
        Feed(
            "inventory_snapshots",
            _struct(
                ("inventory_id", STR), ("product_id", STR), ("warehouse_id", STR),
                ("warehouse_name", STR), ("snapshot_date", DATE), ("received_stock", INT),
                ("sold_stock", INT), ("damaged_stock", INT), ("closing_stock", INT),
                ("reorder_level", INT),
            ),
            ("inventory_id",),
            optional=True,
        ),
        Feed(
            "marketing_campaigns",
            _struct(
                ("campaign_id", STR), ("campaign_name", STR), ("channel", STR),
                ("campaign_type", STR), ("start_date", DATE), ("end_date", DATE),
                ("daily_spend", MONEY), ("impressions", LONG), ("clicks", LONG),
                ("conversions", LONG), ("revenue_generated", MONEY),
            ),
            ("campaign_id",),
            optional=True,
        ),
    ]
}


# Feeds that the star does without; single reports read them.
REPORT_FEEDS: dict[str, Feed] = {
    f.name: f
    for f in [
        Feed(
            "shipments",
            _struct(
                ("shipment_id", STR), ("order_id", STR), ("order_item_id", INT), ("carrier", STR),
                ("shipping_method", STR), ("shipped_at", TS),
            ),
            ("shipment_id", "order_id", "order_item_id"),
        ),
        Feed(
            "return_details",
            _struct(("order_id", STR), ("order_item_id", INT), ("reason", STR), ("days_to_return", INT)),
            ("order_id", "order_item_id"),
        ),
        Feed(
            "warehouses",
            _struct(
                ("warehouse_id", STR), ("warehouse_name", STR), ("city", STR), ("state", STR), ("country", STR), ("capacity", INT),
                ("manager", STR), ("warehouse_type", STR), ("latitude", DBL), ("longitude", DBL),
            ),
            ("warehouse_id",),
        ),
    ]
}


@dataclass(frozen=True)
class StarColumn:
    """One warehouse column: its Spark type and its declared SQL type."""

    name: str
    dtype: T.DataType
    sql: str
    not_null: bool = False


@dataclass(frozen=True)
class StarTable:
    name: str
    columns: tuple[StarColumn, ...]
    is_fact: bool = False
    extra: tuple[StarColumn, ...] = field(default=())

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]


def _c(name: str, sql: str, not_null: bool = False) -> StarColumn:
    """Map a declared SQL type to the Spark type the table is built with."""
    s = sql.upper()
    if s.startswith("VARCHAR"):
        dt: T.DataType = STR
    elif s.startswith("DECIMAL"):
        p, sc = s[s.index("(") + 1 : s.index(")")].split(",")
        dt = T.DecimalType(int(p), int(sc))
    elif s == "DATE":
        dt = DATE
    elif s == "BOOLEAN":
        dt = BOOL
    elif s == "INT":
        dt = INT
    elif s == "BIGINT":
        dt = LONG
    else:
        raise ValueError(sql)
    return StarColumn(name, dt, s, not_null)


# The warehouse declaration of the seventeen star tables.  Surrogate keys are
# built as BIGINT, date keys and calendar parts as INT.  The first column of
# every table, the natural ids and dim_date.full_date are NOT NULL.
STAR_TABLES: dict[str, StarTable] = {
    t.name: t
    for t in [
        StarTable("dim_date", (
            _c("date_sk", "INT", True), _c("full_date", "DATE", True), _c("year", "INT"),
            _c("month", "INT"), _c("day", "INT"), _c("quarter", "INT"), _c("day_of_week", "INT"),
            _c("is_weekend", "BOOLEAN"),
        )),
        StarTable("dim_geography", (
            _c("geography_sk", "BIGINT", True), _c("zip_code", "VARCHAR(50)"),
            _c("city", "VARCHAR(100)"), _c("state", "VARCHAR(50)"),
        )),
        StarTable("dim_category", (
            _c("category_sk", "BIGINT", True), _c("category_name", "VARCHAR(100)"),
            _c("category_name_english", "VARCHAR(100)"),
        )),
        StarTable("dim_product", (
            _c("product_sk", "BIGINT", True), _c("product_id", "VARCHAR(50)", True),
            _c("sku", "VARCHAR(50)"), _c("brand", "VARCHAR(50)"), _c("collection", "VARCHAR(100)"),
            _c("material", "VARCHAR(50)"), _c("color", "VARCHAR(50)"), _c("size", "VARCHAR(50)"),
            _c("supplier", "VARCHAR(100)"), _c("cost_price", "DECIMAL(10,2)"),
            _c("mrp", "DECIMAL(10,2)"), _c("launch_date", "DATE"),
            _c("product_status", "VARCHAR(50)"),
        )),
        StarTable("dim_customer", (
            _c("customer_sk", "BIGINT", True), _c("customer_id", "VARCHAR(50)", True),
            _c("gender", "VARCHAR(20)"), _c("age", "INT"), _c("age_group", "VARCHAR(20)"),
            _c("income_segment", "VARCHAR(50)"), _c("city", "VARCHAR(100)"),
            _c("state", "VARCHAR(50)"), _c("country", "VARCHAR(50)"),
            _c("loyalty_tier", "VARCHAR(50)"), _c("signup_date", "DATE"),
            _c("preferred_channel", "VARCHAR(50)"), _c("customer_segment", "VARCHAR(50)"),
            _c("estimated_clv", "DECIMAL(15,2)"),
        )),
        StarTable("dim_seller", (
            _c("seller_sk", "BIGINT", True), _c("seller_id", "VARCHAR(50)", True),
        )),
        StarTable("dim_warehouse", (
            _c("warehouse_sk", "BIGINT", True), _c("warehouse_id", "VARCHAR(50)", True),
            _c("warehouse_name", "VARCHAR(100)"), _c("city", "VARCHAR(100)"),
            _c("state", "VARCHAR(50)"), _c("country", "VARCHAR(50)"), _c("capacity", "INT"),
            _c("manager", "VARCHAR(100)"), _c("warehouse_type", "VARCHAR(50)"),
            _c("latitude", "DECIMAL(10,8)"), _c("longitude", "DECIMAL(11,8)"),
        )),
        StarTable("dim_campaign", (
            _c("campaign_sk", "BIGINT", True), _c("campaign_id", "VARCHAR(50)", True),
            _c("campaign_name", "VARCHAR(255)"), _c("channel", "VARCHAR(50)"),
            _c("campaign_type", "VARCHAR(50)"), _c("start_date", "DATE"), _c("end_date", "DATE"),
        )),
        StarTable("dim_payment", (
            _c("payment_sk", "BIGINT", True), _c("payment_type", "VARCHAR(50)"),
        )),
        StarTable("dim_shipping", (
            _c("shipping_sk", "BIGINT", True), _c("carrier", "VARCHAR(100)"),
            _c("shipping_method", "VARCHAR(50)"),
        )),
        StarTable("fact_sales", (
            _c("sales_sk", "BIGINT", True), _c("order_id", "VARCHAR(50)"), _c("order_item_id", "INT"),
            _c("date_sk", "INT"), _c("customer_sk", "BIGINT"), _c("seller_sk", "BIGINT"),
            _c("product_sk", "BIGINT"), _c("payment_sk", "BIGINT"), _c("geography_sk", "BIGINT"),
            _c("quantity", "INT"), _c("unit_price", "DECIMAL(10,2)"), _c("discount", "DECIMAL(10,2)"),
            _c("freight_cost", "DECIMAL(10,2)"), _c("cost_price", "DECIMAL(10,2)"),
            _c("gross_sales", "DECIMAL(15,2)"), _c("net_sales", "DECIMAL(15,2)"),
            _c("profit", "DECIMAL(15,2)"), _c("margin", "DECIMAL(10,4)"),
            _c("delivery_days", "INT"), _c("is_delivered", "BOOLEAN"),
        ), is_fact=True),
        StarTable("fact_inventory", (
            _c("inventory_sk", "BIGINT", True), _c("inventory_id", "VARCHAR(50)"), _c("date_sk", "INT"),
            _c("warehouse_sk", "BIGINT"), _c("product_sk", "BIGINT"), _c("opening_stock", "INT"),
            _c("received_stock", "INT"), _c("sold_stock", "INT"), _c("damaged_stock", "INT"),
            _c("closing_stock", "INT"), _c("inventory_value", "DECIMAL(15,2)"),
        ), is_fact=True),
        StarTable("fact_marketing", (
            _c("marketing_sk", "BIGINT", True), _c("campaign_sk", "BIGINT"), _c("date_sk", "INT"),
            _c("spend", "DECIMAL(15,2)"), _c("impressions", "BIGINT"), _c("clicks", "BIGINT"),
            _c("ctr", "DECIMAL(10,4)"), _c("conversions", "BIGINT"), _c("revenue", "DECIMAL(15,2)"),
            _c("roas", "DECIMAL(10,4)"), _c("cpa", "DECIMAL(10,2)"),
        ), is_fact=True),
        StarTable("fact_returns", (
            _c("return_sk", "BIGINT", True), _c("order_id", "VARCHAR(50)"), _c("order_item_id", "INT"),
            _c("date_sk", "INT"), _c("customer_sk", "BIGINT"), _c("product_sk", "BIGINT"),
            _c("reason", "VARCHAR(255)"), _c("return_value", "DECIMAL(15,2)"),
            _c("refund_amount", "DECIMAL(15,2)"), _c("days_to_return", "INT"),
        ), is_fact=True),
        StarTable("fact_reviews", (
            _c("review_sk", "BIGINT", True), _c("review_id", "VARCHAR(50)"), _c("order_id", "VARCHAR(50)"),
            _c("date_sk", "INT"), _c("customer_sk", "BIGINT"), _c("product_sk", "BIGINT"),
            _c("review_score", "DECIMAL(5,2)"), _c("sentiment_score", "DECIMAL(5,2)"),
            _c("review_length", "INT"),
        ), is_fact=True),
        StarTable("fact_payments", (
            _c("payment_sk", "BIGINT", True), _c("order_id", "VARCHAR(50)"),
            _c("payment_sequential", "INT"), _c("date_sk", "INT"), _c("customer_sk", "BIGINT"),
            _c("payment_method", "VARCHAR(50)"), _c("installments", "INT"),
            _c("payment_value", "DECIMAL(15,2)"),
        ), is_fact=True),
        StarTable("fact_shipping", (
            _c("shipping_sk", "BIGINT", True), _c("order_id", "VARCHAR(50)"), _c("order_item_id", "INT"),
            _c("date_sk", "INT"), _c("seller_sk", "BIGINT"), _c("customer_sk", "BIGINT"),
            _c("carrier", "VARCHAR(100)"), _c("shipping_method", "VARCHAR(50)"),
            _c("shipping_cost", "DECIMAL(10,2)"), _c("estimated_days", "INT"),
            _c("actual_days", "INT"), _c("late_delivery", "BOOLEAN"),
        ), is_fact=True),
    ]
}

DIMENSIONS = [n for n, t in STAR_TABLES.items() if not t.is_fact]
FACTS = [n for n, t in STAR_TABLES.items() if t.is_fact]
