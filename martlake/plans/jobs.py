"""Batch jobs with side effects: the ETL run, loads, refreshes, upserts and layouts.

Each job writes through :mod:`martlake.sources.sinks` (all-or-nothing table
versions) or overwrites its own output folder, and returns a small report
DataFrame describing what it wrote.
"""

from __future__ import annotations

import datetime as dt
import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake import session
from martlake.functions import columns as C
from martlake.operators.keys import dense_keys
from martlake.plans import quality
from martlake.plans.dimensions import PRODUCT_ATTRS
from martlake.plans.star import Star, build_star, conform
from martlake.plans.summaries import SUMMARIES
from martlake.sources import sinks
from martlake.sources.parts import Manifest, PartStore
from martlake.sources.raw import RAW_FEEDS, read_feed
from martlake.sources.schemas import DIMENSIONS, FACTS, STAR_TABLES

log = logging.getLogger(__name__)

CHUNK_ROWS = 10_000


def _counts(spark: SparkSession, counts: list[tuple[str, int]], first: str, second: str = "row_count") -> DataFrame:
    schema = T.StructType([T.StructField(first, T.StringType()), T.StructField(second, T.LongType())])
    return spark.createDataFrame(counts, schema)


def run_stamp() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M%S")


# ---- ingest and ETL ----------------------------------------------------------


def raw_ingest(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Read all twelve feeds with their declared schemas and report rows, columns and distinct rows."""
    tables = {name: read_feed(spark, source_dir, name, fmt) for name in RAW_FEEDS}
    return quality.raw_ingest_report(tables)


def data_quality_report(star: dict[str, DataFrame], folder: str) -> DataFrame:
    """Profile the star tables and write the profile as a JSON document named with the run time."""
    return _write_profile(quality.null_profile({name: star[name] for name in STAR_TABLES}).cache(), folder)


def _write_profile(profile: DataFrame, folder: str) -> DataFrame:
    """Write a profile of the star.

    A failure to write the document is logged and does not fail the caller,
    so a load is never blocked by its report.
    """
    try:
        stamp = run_stamp()
        sinks.write_json_document(
            quality.profile_document(profile).select(F.lit(stamp).alias("generated_at"), "tables"),
            folder,
            f"dwh_quality_report_{stamp}",
        )
    except Exception:  # the report must never block the load
        log.exception("quality report could not be written")
    return profile


def raw_null_profile(spark: SparkSession, source_dir: str, folder: str, fmt: str = "parquet") -> DataFrame:
    """Profile every raw feed as received (NaN counts as missing) and write a timestamped JSON report."""
    tables = {name: _read_unconverted(spark, source_dir, name, fmt) for name in RAW_FEEDS}
    profile = quality.null_profile(tables, nan_is_missing=True).cache()
    stamp = run_stamp()
    sinks.write_json_document(
        quality.profile_document(profile).select(F.lit(stamp).alias("generated_at"), "tables"),
        folder,
        f"data_quality_report_{stamp}",
    )
    return profile


def _read_unconverted(spark: SparkSession, source_dir: str, name: str, fmt: str) -> DataFrame:
    """A feed with its declared types but NaN left as NaN (for profiling as received)."""
    path = session.join(source_dir, f"{name}.{fmt}")
    if fmt == "parquet" and session.exists(spark, path):
        schema = RAW_FEEDS[name].schema
        raw = spark.read.parquet(path)
        present = set(raw.columns)
        return raw.select(
            *[
                (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
                for f in schema.fields
            ]
        )
    return read_feed(spark, source_dir, name, fmt)


def star_schema_build(spark: SparkSession, source_dir: str, target: str, fmt: str = "parquet") -> DataFrame:
    """The nightly ETL: feeds → ten dimensions (written first) → seven facts, plus report and CSV export.

    Each run writes a new version folder under ``target`` and marks it
    complete at the end; readers (reports in later applications) take the
    newest complete version, so a rerun replaces the star as a whole and a
    failed run is never read.  The same input gives the same tables.  Their rows
    and missing values are counted while they are written.
    """
    version = session.join(target, f"{sinks.VERSION_PREFIX}{time.time_ns():020d}")
    star = build_star(spark, source_dir, session.join(version, "tables"), fmt)
    _write_profile(quality.measured_profile(spark, star.measured), session.join(version, "reports"))
    for name in STAR_TABLES:
        sinks.export_csv(star[name], session.join(version, "csv", name))
    return _counts(spark, [(name, star.measured[name]["rows"]) for name in STAR_TABLES], "table_name")


# ---- loads and refreshes -------------------------------------------------------


def _load_ranges(df: DataFrame, key: str, rows: int) -> list:
    """Upper limits that cut the key into ranges of about ``rows`` rows; the last range has none."""
    parts = -(-df.count() // rows)
    if parts < 2:
        return []
    limits = df.agg(F.percentile_approx(key, [i / parts for i in range(1, parts)], 10 * parts)).first()[0]
    return sorted(set(limits))


def _load_table(df: DataFrame, name: str, table_dir: str, source_id: str, chunk_rows: int, range_rows: int) -> str:
    """Load one table range by range and return the folder of its complete version.

    Month-wise tables are cut by month, so each range reads its own folders only.
    """
    spark = df.sparkSession
    key = "month_key" if "month_key" in df.columns else STAR_TABLES[name].names[0]
    load = sinks.open_load(spark, table_dir, source_id, lambda: _load_ranges(df, key, range_rows))
    limits = [None, *load.limits, None]
    for i, (above, upto) in enumerate(zip(limits, limits[1:])):
        if not load.has(i):
            inside = F.lit(True)
            if above is not None:
                inside = F.col(key) > above
            if upto is not None:
                inside = inside & (F.col(key) <= upto)
            load.write(i, conform(df.where(inside), name), chunk_rows)
    return load.finish()


# About 300 GB of sales lines: enough work for a large cluster, and little to repeat after a stop.
RANGE_ROWS = 2_000_000_000


def warehouse_load(
    star: dict[str, DataFrame], target: str, source_id: str, chunk_rows: int = CHUNK_ROWS, range_rows: int = RANGE_ROWS
) -> DataFrame:
    """Load the star into the warehouse folder, dimensions before facts.

    Each table is conformed to its declared columns and types and written as a
    new version, which becomes visible only when complete: one range of keys of
    about ``range_rows`` rows after the other, in Parquet row groups of at most
    ``chunk_rows`` rows.  A restart after a stop goes on with the first range that
    is missing, also within a table.  Loading the same source again leaves the
    target unchanged.  Errors propagate.
    """
    spark = next(iter(star.values())).sparkSession
    counts = []
    for name in DIMENSIONS + FACTS:
        try:
            current = _load_table(star[name], name, session.join(target, name), source_id, chunk_rows, range_rows)
        except Exception as exc:
            raise RuntimeError(f"loading {name} failed") from exc
        counts.append((name, spark.read.parquet(current).count()))
    return _counts(spark, counts, "table_name")


class RefreshError(RuntimeError):
    """One or more summaries failed to rebuild; the others were replaced."""


def reporting_refresh(star: Star, target: str) -> DataFrame:
    """Replace all thirteen summary tables; each becomes visible only when wholly written."""
    spark = star.spark
    counts, failed = [], []
    for name, build in SUMMARIES.items():
        table_dir = session.join(target, name)
        try:
            path = sinks.publish(build(star), table_dir)
            counts.append((name, spark.read.parquet(path).count()))
        except Exception as exc:
            log.exception("summary %s failed", name)
            failed.append(f"{name}: {exc}")
    if failed:
        raise RefreshError("; ".join(failed))
    return _counts(spark, counts, "summary_name")


CHANGED = ["sku", "brand", "collection", "cost_price", "mrp", "product_status"]


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per product, the change with the highest sequence number (copies counted once)."""
    best = F.max_by(F.struct(*CHANGED), F.col("change_seq"))
    return changes.distinct().groupBy("product_id").agg(best.alias("c")).select("product_id", "c.*")


def apply_product_changes(dim: DataFrame, changes: DataFrame, keys_after: DataFrame | None = None) -> DataFrame:
    """Type-1 upsert of the product dimension (set-based).

    Known products take the change's six values (nulls included); unknown
    products are inserted with the other attributes null and keys continuing
    densely in product_id order, from the highest ``product_sk`` of
    ``keys_after`` or, without it, of ``dim``.
    """
    latest = latest_changes(changes)
    lc = latest.select("product_id", F.lit(True).alias("_changed"), *[F.col(c).alias(f"_n_{c}") for c in CHANGED])
    j = dim.join(lc, "product_id", "left")
    updated = j.select(
        "product_sk",
        "product_id",
        *[
            (F.when(F.col("_changed"), F.col(f"_n_{c}")).otherwise(F.col(c)) if c in CHANGED else F.col(c)).alias(c)
            for c in PRODUCT_ATTRS
        ],
    )
    new = latest.join(dim.select("product_id"), "product_id", "left_anti")
    top = (dim if keys_after is None else keys_after).agg(F.coalesce(F.max("product_sk"), F.lit(0)).alias("_top"))
    new_rows = new.select(
        "product_id",
        *[(F.col(c) if c in CHANGED else F.lit(None).cast(STAR_TABLES["dim_product"].schema[c].dataType)).alias(c) for c in PRODUCT_ATTRS],
    )
    # ``top`` is one row: a broadcast equi-join on a constant key attaches it.
    numbered = (
        dense_keys(new_rows, "_rank", ["product_id"])
        .withColumn("_k", F.lit(1))
        .join(F.broadcast(top.withColumn("_k", F.lit(1))), "_k", "inner")
    )
    inserted = numbered.select((F.col("_top") + F.col("_rank")).alias("product_sk"), "product_id", *PRODUCT_ATTRS)
    return conform(updated.unionByName(inserted), "dim_product")


PRODUCT_BUCKETS = 32
PRODUCT_TABLE = "products"


def product_store(spark: SparkSession, target: str) -> PartStore:
    return PartStore(spark, target, "bucket")


def product_upsert(dim_product: DataFrame, changes: DataFrame, target: str, source_id: str, buckets: int = PRODUCT_BUCKETS) -> DataFrame:
    """Apply the change feed to the product table kept under ``target`` and return the whole table.

    The table lies in hash buckets of the product id, as many as it began with.
    Only buckets with a change that isn't in effect yet are written anew, so the
    same feed again writes nothing.  Readers see all of a feed or nothing of it.
    The table starts from ``dim_product``, and starts anew when ``source_id``
    tells that the dimension, and with it the keys, was built from other data.
    """
    store = product_store(dim_product.sparkSession, target)
    held = store.manifest()
    if held.feeds != [source_id]:
        held = Manifest([source_id], buckets=buckets)
    bucket = F.pmod(F.xxhash64("product_id"), F.lit(held.buckets)).cast("int")
    changes = changes.withColumn("bucket", bucket)
    whole = store.table(PRODUCT_TABLE, held)
    if whole is None:
        start, touched = dim_product, set()
    else:
        now = whole.select("bucket", "product_id", F.struct(*CHANGED).alias("now"))
        wanted = latest_changes(changes.drop("bucket")).select(bucket.alias("bucket"), "product_id", F.struct(*CHANGED).alias("wanted"))
        # At most one row per bucket comes back.
        open_changes = wanted.join(now, ["bucket", "product_id"], "left").where(F.col("now").isNull() | ~F.col("now").eqNullSafe(F.col("wanted")))
        touched = {str(r[0]) for r in open_changes.select("bucket").distinct().collect()}
        if not touched:
            return whole.select(*STAR_TABLES["dim_product"].names)
        start = store.table(PRODUCT_TABLE, held, touched)
        changes = changes.where(F.col("bucket").isin([int(b) for b in touched]))
        start = start if start is not None else whole.limit(0)
    rows = apply_product_changes(start, changes.drop("bucket"), whole).withColumn("bucket", bucket)
    store.replace(held, PRODUCT_TABLE, rows, touched)
    written = store.table(PRODUCT_TABLE)
    return (rows.limit(0) if written is None else written).select(*STAR_TABLES["dim_product"].names)


def product_versions(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each product's master data: its catalog row, then one per change.

    Rows are numbered in one global order by product and change, so a product
    with very many changes is spread over tasks; a version's successor is then
    the row with the next number.
    """
    catalog = products.select("product_id", *CHANGED)
    changed = changes.distinct().select("product_id", *CHANGED, "change_seq", F.col("changed_at").alias("valid_from"))
    rows = catalog.unionByName(changed, allowMissingColumns=True)
    numbered = dense_keys(rows, "_n", ["product_id", F.col("change_seq").asc_nulls_first()])
    first = numbered.groupBy("product_id").agg(F.min("_n").alias("_first"), F.max("_n").alias("_last"))
    following = numbered.select((F.col("_n") - 1).alias("_n"), F.col("valid_from").alias("_next"))
    last = F.col("_n") == F.col("_last")
    return numbered.join(following, "_n", "left").join(first, "product_id").select(
        "product_id",
        (F.col("_n") - F.col("_first") + 1).cast("int").alias("version"),
        *CHANGED,
        "valid_from",
        F.when(~last, F.col("_next")).alias("valid_to"),
        last.alias("is_current"),
    )


def product_history(products: DataFrame, changes: DataFrame, target: str) -> DataFrame:
    """Publish the product versions; they follow from the feeds alone, so a repeated feed adds none."""
    return products.sparkSession.read.parquet(sinks.publish(product_versions(products, changes), target))


# ---- cleaning and layout ---------------------------------------------------------


def clean_and_reconcile(
    spark: SparkSession, source_dir: str, target: str, fill_category: str = "unknown", fmt: str = "parquet"
) -> DataFrame:
    """Drop exact repeated rows of every feed, fill missing product categories, and reconcile counts.

    Each feed's distinct rows are computed once and written; the counts are
    then read from what was written, so no feed is de-duplicated twice.  The
    report is written beside the cleaned tables.
    """
    rows = []
    for name in RAW_FEEDS:
        raw = read_feed(spark, source_dir, name, fmt)
        raw_rows = raw.count()
        if name == "products":
            # Keep the unfilled distinct rows once, to count the cells the fill changes.
            stage = session.join(target, "_distinct_products")
            raw.distinct().write.mode("overwrite").parquet(stage)
            distinct = spark.read.parquet(stage)
            filled = distinct.where(F.col("product_category_name").isNull()).count()
            cleaned = distinct.withColumn(
                "product_category_name", F.coalesce(F.col("product_category_name"), F.lit(fill_category))
            )
        else:
            filled = 0
            cleaned = raw.distinct()
        path = sinks.publish(cleaned, session.join(target, name))
        cleaned_rows = spark.read.parquet(path).count()
        rows.append((name, raw_rows, cleaned_rows, raw_rows - cleaned_rows, filled))
        log.info("cleaned %s into %s", name, path)
    schema = T.StructType(
        [T.StructField("table_name", T.StringType())]
        + [T.StructField(c, T.LongType()) for c in ("raw_rows", "cleaned_rows", "removed_rows", "filled_values")]
    )
    report = spark.createDataFrame(rows, schema)
    return spark.read.parquet(sinks.publish(report, session.join(target, "reconciliation")))


# Sort order of each fact inside its month partitions.
FACT_SORT = {
    "fact_sales": ["date_sk", "product_sk", "customer_sk"],
    "fact_inventory": ["date_sk", "warehouse_sk", "product_sk"],
    "fact_marketing": ["date_sk", "campaign_sk"],
    "fact_returns": ["date_sk", "product_sk", "customer_sk"],
    "fact_reviews": ["date_sk", "product_sk", "customer_sk"],
    "fact_payments": ["date_sk", "customer_sk"],
    "fact_shipping": ["date_sk", "customer_sk"],
}


# Keys that rows are looked up by inside a month.
LOOKUP_KEYS = ("customer_sk", "product_sk")


def _checksum(df: DataFrame) -> DataFrame:
    """Order-independent fingerprint of a table's rows: count and sum of row hashes."""
    h = F.xxhash64(*[F.col(c) for c in sorted(df.columns)])
    return df.agg(F.count(F.lit(1)).alias("n"), F.sum(h.cast(T.DecimalType(38, 0))).alias("h"))


def import_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Read every column of every row of the tables, as an import does, and report their rows."""
    return _counts(next(iter(tables.values())).sparkSession, [(n, _checksum(t).first()["n"]) for n, t in tables.items()], "table_name")


def fact_layout(star: dict[str, DataFrame], target: str, partitions: int | None = None) -> DataFrame:
    """Write each fact partitioned by month, range-sorted inside, verify the read-back, report partitions.

    Range partitioning on (month, sort columns) spreads even the busiest month
    over several tasks, and each task writes its key range in order.  Bloom
    filters on the customer and product keys let a lookup skip the row groups
    that don't hold the key, wherever the sort order leaves it scattered.
    """
    spark = next(iter(star.values())).sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    reports = []
    for name in FACTS:
        df = star[name].withColumn("month_key", C.month_key())
        order = ["month_key", *FACT_SORT[name]]
        laid = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
        path = session.join(target, name)
        writer = laid.write.mode("overwrite").partitionBy("month_key")
        for key in set(LOOKUP_KEYS).intersection(df.columns):
            writer = writer.option(f"parquet.bloom.filter.enabled#{key}", True).option(f"parquet.enable.dictionary#{key}", False)
        writer.parquet(path)
        back = spark.read.parquet(path)
        want, got = _checksum(df).collect()[0], _checksum(back.select(*df.columns)).collect()[0]
        if (want["n"], want["h"]) != (got["n"], got["h"]):
            raise RuntimeError(f"read-back of {name} differs from its input")
        reports.append(
            back.groupBy("month_key").agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), F.col("month_key").cast("int"), "row_count"
            )
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
