"""Data quality checks over the raw feeds and the star.

Every check is one aggregation pass per table (``count_if`` per column or per
rule), with the per-table results stacked by ``unionByName``.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.sources.schemas import RAW_FEEDS, STAR_TABLES


def _stack(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _missing(df: DataFrame, col: str, nan_is_missing: bool) -> Column:
    c = F.col(col)
    cond = c.isNull()
    if nan_is_missing and isinstance(df.schema[col].dataType, (T.DoubleType, T.FloatType)):
        cond = cond | F.isnan(c)
    return F.count_if(cond)


def null_profile(tables: dict[str, DataFrame], nan_is_missing: bool = False) -> DataFrame:
    """Rows, columns and per-column missing count and percent of every table.

    Empty text is not missing.  The percent is unrounded and 0 for an empty table.
    """
    frames = []
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[_missing(df, c, nan_is_missing).alias(f"_m{i}") for i, c in enumerate(cols)],
        )
        long = agg.select(
            F.lit(name).alias("table_name"),
            F.col("_rows").alias("row_count"),
            F.lit(len(cols)).alias("column_count"),
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("missing_count")) for i, c in enumerate(cols)])
            ).alias("m"),
        )
        frames.append(
            long.select(
                "table_name",
                F.col("m.column_name").alias("column_name"),
                F.col("row_count").cast("long").alias("row_count"),
                F.col("column_count").cast("int").alias("column_count"),
                F.col("m.missing_count").cast("long").alias("missing_count"),
                F.when(F.col("row_count") == 0, F.lit(0.0))
                .otherwise(F.col("m.missing_count") * 100.0 / F.col("row_count"))
                .cast("double")
                .alias("missing_percent"),
            )
        )
    return _stack(frames)


def row_measures(columns: list[str]) -> list[Column]:
    """A table's rows and each column's missing values, to observe while the table is written."""
    return [F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(f"missing_{c}") for c in columns]]


def measured_profile(spark: SparkSession, measured: dict[str, dict[str, int]]) -> DataFrame:
    """The profile of :func:`null_profile` from :func:`row_measures`, without reading any table."""
    rows = []
    for name, values in measured.items():
        missing = {k.removeprefix("missing_"): n for k, n in values.items() if k != "rows"}
        count = values["rows"]
        rows += [(name, c, count, len(missing), n, n * 100.0 / count if count else 0.0) for c, n in missing.items()]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, row_count long, column_count int, missing_count long, missing_percent double"
    )


def profile_document(profile: DataFrame) -> DataFrame:
    """The profile as one JSON-ready row: table → rows, columns and per-column missing figures."""
    per_table = profile.groupBy("table_name").agg(
        F.first("row_count").alias("rows"),
        F.first("column_count").alias("columns"),
        F.map_from_entries(F.collect_list(F.struct("column_name", "missing_count"))).alias("missing_values"),
        F.map_from_entries(F.collect_list(F.struct("column_name", "missing_percent"))).alias("missing_percentage"),
    )
    return per_table.agg(
        F.map_from_entries(
            F.collect_list(
                F.struct(
                    "table_name",
                    F.struct("rows", "columns", "missing_values", "missing_percentage"),
                )
            )
        ).alias("tables")
    )


def key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Null, duplicate and conflicting declared keys of the raw feeds (geolocation has none).

    Each table is grouped by its key once.  A key's rows are all identical just
    when the smallest and the largest of them are.
    """
    frames = []
    for name, feed in RAW_FEEDS.items():
        if not feed.key or name not in tables:
            continue
        df = tables[name]
        key = list(feed.key)
        row = F.struct(*[c for c in df.columns if c not in key])
        differs = F.lit(False) if len(df.columns) == len(key) else ~F.min(row).eqNullSafe(F.max(row))
        per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"), differs.alias("_differs"))
        null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
        dup = ~null_key & (F.col("_rows") > 1)
        frames.append(
            per_key.agg(
                F.sum(F.when(null_key, F.col("_rows")).otherwise(0)).alias("null_key_rows"),
                F.count_if(dup).alias("duplicate_keys"),
                F.sum(F.when(dup, F.col("_rows") - 1).otherwise(0)).alias("extra_rows"),
                F.count_if(dup & F.col("_differs")).alias("conflicting_keys"),
            ).select(
                F.lit(name).alias("table_name"),
                F.lit(",".join(key)).alias("key_columns"),
                *[
                    F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                    for c in ("null_key_rows", "duplicate_keys", "extra_rows", "conflicting_keys")
                ],
            )
        )
    return _stack(frames)


# The 22 fact-to-dimension references of the star: each key points to the
# dimension with the same key column (date_sk to dim_date).
FOREIGN_KEYS = [
    ("fact_sales", "date_sk"), ("fact_sales", "customer_sk"), ("fact_sales", "seller_sk"),
    ("fact_sales", "product_sk"), ("fact_sales", "payment_sk"), ("fact_sales", "geography_sk"),
    ("fact_inventory", "date_sk"), ("fact_inventory", "warehouse_sk"), ("fact_inventory", "product_sk"),
    ("fact_marketing", "date_sk"), ("fact_marketing", "campaign_sk"),
    ("fact_returns", "date_sk"), ("fact_returns", "customer_sk"), ("fact_returns", "product_sk"),
    ("fact_reviews", "date_sk"), ("fact_reviews", "customer_sk"), ("fact_reviews", "product_sk"),
    ("fact_payments", "date_sk"), ("fact_payments", "customer_sk"),
    ("fact_shipping", "date_sk"), ("fact_shipping", "seller_sk"), ("fact_shipping", "customer_sk"),
]

KEY_DIMENSION = {
    "date_sk": "dim_date", "customer_sk": "dim_customer", "seller_sk": "dim_seller",
    "product_sk": "dim_product", "payment_sk": "dim_payment", "geography_sk": "dim_geography",
    "warehouse_sk": "dim_warehouse", "campaign_sk": "dim_campaign",
}


def foreign_key_violations(star: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose non-null key matches no dimension row, for each of the 22 references.

    Each fact is scanned once: its key columns are left-joined to the distinct
    keys of their dimensions (each tagged with a marker) and one aggregation
    counts, per key, the non-null values that found no marker.
    """
    frames = []
    for fact in dict.fromkeys(f for f, _ in FOREIGN_KEYS):
        keys = [k for f, k in FOREIGN_KEYS if f == fact]
        rows = star[fact].select(*keys)
        for key in keys:
            known = star[KEY_DIMENSION[key]].select(key).distinct().withColumn(f"_in_{key}", F.lit(True))
            rows = rows.join(known, key, "left")
        counts = rows.agg(
            *[F.count_if(F.col(k).isNotNull() & F.col(f"_in_{k}").isNull()).alias(k) for k in keys]
        )
        frames.append(
            counts.select(
                F.explode(F.array(*[F.struct(F.lit(k).alias("key_column"), F.col(k).alias("violations")) for k in keys])).alias("v")
            ).select(
                F.lit(fact).alias("fact_table"),
                F.col("v.key_column").alias("key_column"),
                F.col("v.violations").cast("long").alias("violations"),
            )
        )
    return _stack(frames)


def _sql_rule(sql: str) -> tuple[str, int, int] | None:
    m = re.match(r"(VARCHAR|DECIMAL)\((\d+)(?:,(\d+))?\)", sql)
    if not m:
        return None
    return m.group(1), int(m.group(2)), int(m.group(3) or 0)


def type_violations(star: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking the declared NOT NULL, VARCHAR length and DECIMAL range of each star column."""
    frames = []
    for name, spec in STAR_TABLES.items():
        if name not in star:
            continue
        df = star[name]
        checks: list[tuple[str, str, Column]] = []
        for col in spec.columns:
            c = F.col(col.name)
            if col.not_null:
                checks.append((col.name, "not_null", c.isNull()))
            rule = _sql_rule(col.sql)
            if rule and rule[0] == "VARCHAR":
                checks.append((col.name, "length", F.char_length(c) > rule[1]))
            elif rule and rule[0] == "DECIMAL":
                _, p, s = rule
                # Both sides share one decimal type: mixed scales would round the value first.
                wide = T.DecimalType(38, 10)
                limit = F.lit(10 ** (p - s)).cast(wide)
                checks.append((col.name, "range", F.abs(c.cast(wide)) >= limit))
        if not checks:
            continue
        agg = df.agg(*[F.count_if(cond).alias(f"_v{i}") for i, (_, _, cond) in enumerate(checks)])
        long = agg.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(cname).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"_v{i}").alias("violations")
                        )
                        for i, (cname, rule, _) in enumerate(checks)
                    ]
                )
            ).alias("v")
        )
        frames.append(
            long.select(
                F.lit(name).alias("table_name"),
                F.col("v.column_name").alias("column_name"),
                F.col("v.rule").alias("rule"),
                F.col("v.violations").cast("long").alias("violations"),
            ).where(F.col("violations") > 0)
        )
    return _stack(frames)


def warehouse_validation(star: dict[str, DataFrame]) -> DataFrame:
    """Row count of each star table, three control totals and sales rows with null keys."""
    value_t = T.DecimalType(38, 2)
    frames = [
        star[name].agg(F.count(F.lit(1)).alias("value")).select(
            F.lit("row_count").alias("check"), F.lit(name).alias("item"), F.col("value").cast(value_t)
        )
        for name in STAR_TABLES
    ]
    sales = star["fact_sales"]
    frames.append(
        sales.agg(F.coalesce(F.sum("net_sales"), F.lit(0)).alias("value")).select(
            F.lit("control_total").alias("check"), F.lit("net_sales").alias("item"), F.col("value").cast(value_t)
        )
    )
    frames.append(
        star["fact_marketing"].agg(F.coalesce(F.sum("spend"), F.lit(0)).alias("value")).select(
            F.lit("control_total").alias("check"), F.lit("marketing_spend").alias("item"), F.col("value").cast(value_t)
        )
    )
    frames.append(
        sales.agg(F.count_distinct("customer_sk").alias("value")).select(
            F.lit("control_total").alias("check"), F.lit("customers").alias("item"), F.col("value").cast(value_t)
        )
    )
    nulls = sales.agg(*[F.count_if(F.col(k).isNull()).alias(k) for k in ("customer_sk", "product_sk", "date_sk")])
    frames.append(
        nulls.select(
            F.explode(
                F.array(*[F.struct(F.lit(k).alias("item"), F.col(k).alias("value")) for k in ("customer_sk", "product_sk", "date_sk")])
            ).alias("n")
        ).select(F.lit("null_key").alias("check"), F.col("n.item").alias("item"), F.col("n.value").cast(value_t).alias("value"))
    )
    return _stack(frames)


def raw_ingest_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, columns and distinct rows of each raw feed as read."""
    return _stack(
        [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.col("row_count").cast("long"),
                F.lit(len(df.columns)).cast("int").alias("column_count"),
            ).join(
                df.distinct().agg(F.count(F.lit(1)).alias("distinct_row_count")).withColumn("table_name", F.lit(name)),
                "table_name",
            )
            for name, df in tables.items()
        ]
    ).select("table_name", "row_count", "column_count", F.col("distinct_row_count").cast("long"))
