"""Jobs with side effects: upsert, warehouse load, summary refresh, layout, cleaning and reports."""

import datetime as dt
import glob
import json
import os
import tempfile
from decimal import Decimal

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martlake import catalog
from martlake.plans import jobs as J
from martlake.sources import sinks
from martlake.sources.schemas import RAW_FEEDS, STAR_TABLES


def _scratch():
    return tempfile.mkdtemp(prefix="jobs-")


# ---- product upsert ------------------------------------------------------------------


def _dim(spark, rows):
    return spark.createDataFrame(rows, STAR_TABLES["dim_product"].schema)


def _changes(spark, rows):
    return spark.createDataFrame(rows, RAW_FEEDS["product_changes"].schema)


def test_product_upsert_semantics_and_idempotence(spark):
    d = dt.date(2024, 1, 1)
    ts = dt.datetime(2024, 2, 1)
    dim = _dim(
        spark,
        [
            (1, "p1", "S1", "B1", "C1", "m", "c", "s", "sup", Decimal("10.00"), Decimal("20.00"), d, "Active"),
            (2, "p2", "S2", "B2", "C2", "m", "c", "s", "sup", Decimal("11.00"), Decimal("21.00"), d, "Active"),
            (3, "p3", "S3", "B3", "C3", "m", "c", "s", "sup", Decimal("12.00"), Decimal("22.00"), d, "Active"),
        ],
    )
    changes = _changes(
        spark,
        [
            # p1 changes twice: the later sequence number wins, and sets brand to null.
            (1, "p1", "S1a", "B1a", "C1a", Decimal("9.00"), Decimal("19.00"), "Discontinued", ts),
            (5, "p1", "S1b", None, "C1b", Decimal("8.00"), Decimal("18.00"), "Active", ts),
            (5, "p1", "S1b", None, "C1b", Decimal("8.00"), Decimal("18.00"), "Active", ts),  # delivered twice
            (2, "p9", "S9", "B9", "C9", Decimal("5.00"), Decimal("9.00"), "Active", ts),  # new product
            (3, "p0", "S0", "B0", "C0", Decimal("6.00"), Decimal("7.00"), "Active", ts),  # new product, sorts first
        ],
    )
    out = {r["product_id"]: r for r in J.apply_product_changes(dim, changes).collect()}
    assert len(out) == 5
    p1 = out["p1"]
    assert (p1["product_sk"], p1["sku"], p1["brand"], p1["collection"], p1["product_status"]) == (1, "S1b", None, "C1b", "Active")
    assert p1["material"] == "m" and p1["launch_date"] == d
    assert out["p2"]["sku"] == "S2" and out["p3"]["product_sk"] == 3
    # New keys continue densely from the maximum, in product_id order.
    assert out["p0"]["product_sk"] == 4 and out["p9"]["product_sk"] == 5
    assert out["p9"]["material"] is None and out["p9"]["cost_price"] == Decimal("5.00")

    target = os.path.join(_scratch(), "dim_product")
    by_id = lambda df: sorted(df.collect(), key=lambda r: r["product_id"])
    first = by_id(J.product_upsert(dim, changes, target, "base", buckets=4))
    assert first == by_id(J.apply_product_changes(dim, changes))
    held = J.product_store(spark, target).manifest()
    assert by_id(J.product_upsert(dim, changes, target, "base")) == first
    assert J.product_store(spark, target).manifest() == held  # the same feed again writes nothing


def test_product_upsert_writes_only_buckets_with_changes(spark):
    ts = dt.datetime(2024, 2, 1)
    dim = _dim(spark, [(i, f"p{i}", f"S{i}", None, "C", "m", "c", "s", "sup", None, None, None, "Active") for i in range(1, 101)])
    target = os.path.join(_scratch(), "products")
    none = _changes(spark, [])
    J.product_upsert(dim, none, target, "base", buckets=16)
    store = J.product_store(spark, target)
    before = store.manifest().parts[J.PRODUCT_TABLE]
    feed = _changes(
        spark,
        [
            (1, "p7", "new", None, "C", None, None, "Active", ts),
            (2, "p8", "S8", None, "C", None, None, "Active", ts),  # already so
            (3, "q1", "Q", None, "C", None, None, "Active", ts),
        ],
    )
    rows = {r["product_id"]: r for r in J.product_upsert(dim, feed, target, "base").collect()}
    assert len(rows) == 101 and rows["p7"]["sku"] == "new" and rows["q1"]["product_sk"] == 101
    after = store.manifest().parts[J.PRODUCT_TABLE]
    assert 1 <= sum(after[b] != before.get(b) for b in after) <= 2
    # SQL sees the current parts alone.
    assert spark.sql(store.select_statement(J.PRODUCT_TABLE)).count() == 101
    # A dimension built from other data starts the table anew.
    assert J.product_upsert(dim.where("product_sk <= 10"), none, target, "other").count() == 10


# ---- warehouse load ---------------------------------------------------------------------


def _row_groups(folder):
    files = [pq.ParquetFile(f).metadata for f in glob.glob(os.path.join(folder, "**", "*.parquet"), recursive=True)]
    return [m.row_group(i).num_rows for m in files for i in range(m.num_row_groups)]


def test_loads_of_one_source_at_once_leave_each_others_files(spark):
    target, rows = os.path.join(_scratch(), "table"), spark.range(10)
    first, second = (sinks.open_load(spark, target, "src", lambda: []) for _ in range(2))
    seen = []
    second.has = lambda i: bool(seen) or bool(seen.append(i))  # it looked before the first load was done
    first.write(0, rows, 100)
    table = spark.read.parquet(first.finish())
    if not second.has(0):
        second.write(0, rows, 100)
    assert second.finish() == first.path and table.count() == 10 == sinks.read_current(spark, target).count()


# ---- reporting refresh ------------------------------------------------------------------------


# ---- layout -------------------------------------------------------------------------------------


# ---- cleaning, ingest and profiles ------------------------------------------------------------


def _duck(folder):
    con = duckdb.connect()
    for name in RAW_FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def test_clean_and_reconcile_counts(spark, odd):
    target = os.path.join(_scratch(), "clean")
    rows = {r["table_name"]: r for r in J.clean_and_reconcile(spark, odd, target).collect()}
    con = _duck(odd)
    for name in RAW_FEEDS:
        raw = con.execute(f"SELECT count(*) FROM {name}").fetchone()[0]
        distinct = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT * FROM {name})").fetchone()[0]
        r = rows[name]
        assert (r["raw_rows"], r["cleaned_rows"], r["removed_rows"]) == (raw, distinct, raw - distinct)
    filled = con.execute(
        "SELECT count(*) FROM (SELECT DISTINCT * FROM products) WHERE product_category_name IS NULL"
    ).fetchone()[0]
    assert rows["products"]["filled_values"] == filled
    cleaned = sinks.read_current(spark, os.path.join(target, "products"))
    assert cleaned.where(F.col("product_category_name").isNull()).count() == 0
    assert cleaned.where(F.col("product_category_name") == "unknown").count() == filled


def test_raw_ingest_matches_files(spark, odd):
    rows = {r["table_name"]: r for r in J.raw_ingest(spark, odd).collect()}
    con = _duck(odd)
    for name, feed in RAW_FEEDS.items():
        assert rows[name]["row_count"] == con.execute(f"SELECT count(*) FROM {name}").fetchone()[0]
        assert rows[name]["column_count"] == len(feed.schema.fields)
        assert rows[name]["distinct_row_count"] == con.execute(f"SELECT count(*) FROM (SELECT DISTINCT * FROM {name})").fetchone()[0]


def test_raw_ingest_tolerates_missing_optional_feed(spark, odd):
    import shutil

    folder = _scratch()
    for name in RAW_FEEDS:
        if name != "marketing_campaigns":
            shutil.copy(os.path.join(odd, f"{name}.parquet"), folder)
    rows = {r["table_name"]: r for r in J.raw_ingest(spark, folder).collect()}
    assert rows["marketing_campaigns"]["row_count"] == 0
    assert rows["marketing_campaigns"]["column_count"] == len(RAW_FEEDS["marketing_campaigns"].schema.fields)
    os.remove(os.path.join(folder, "customers.parquet"))
    with pytest.raises(FileNotFoundError):
        J.raw_ingest(spark, folder).collect()


def test_raw_null_profile_counts_nulls_and_nan(spark, odd):
    folder = os.path.join(_scratch(), "profiles")
    prof = {(r["table_name"], r["column_name"]): r for r in J.raw_null_profile(spark, odd, folder).collect()}
    con = _duck(odd)
    for name, feed in RAW_FEEDS.items():
        n = con.execute(f"SELECT count(*) FROM {name}").fetchone()[0]
        for f in feed.schema.fields:
            cond = f"{f.name} IS NULL" + (f" OR isnan({f.name})" if f.dataType.typeName() == "double" else "")
            missing = con.execute(f"SELECT count(*) FROM {name} WHERE {cond}").fetchone()[0]
            r = prof[(name, f.name)]
            assert (r["row_count"], r["missing_count"]) == (n, missing)
            assert r["missing_percent"] == pytest.approx(100.0 * missing / n if n else 0.0)
    written = [d for d in os.listdir(folder) if d.startswith("data_quality_report_") and d.endswith(".json")]
    assert len(written) == 1


def test_tables_are_found_by_name_alone(spark, odd):
    counts = {r.table_name: r.row_count for r in catalog.semantic_model_refresh(spark, odd).collect()}
    assert len(counts) == 18
    assert counts["fact_sales"] == catalog.fact_sales(spark, odd).count()
    assert catalog.warehouse_table(spark, "customer_mapping").count() == counts["customer_mapping"]
    with pytest.raises(LookupError):
        catalog.warehouse_table(spark, "no_such_table")
    in_sql = "SELECT sum(net_sales), count(DISTINCT customer_unique_id) FROM martlake.fact_sales JOIN martlake.dim_customer USING (customer_sk)"
    in_sql += " JOIN martlake.customer_mapping USING (customer_id)"
    assert spark.sql(in_sql).first()[0] > 0


def test_sql_follows_a_new_version(spark):
    for value in (1, 2):
        sinks.publish(spark.createDataFrame([(value,)], "a int"), catalog._table_dir(spark, "warehouse", "made_for_test"))
        catalog.register_warehouse(spark, ["made_for_test"])
        assert spark.sql("SELECT a FROM martlake.made_for_test").first()[0] == value


def test_product_history_keeps_every_version_once(spark):
    day = dt.datetime(2024, 2, 1)
    later = dt.datetime(2024, 3, 1)
    products = spark.createDataFrame(
        [("p1", "S1", "B1", "C1", Decimal("10.00"), Decimal("20.00"), "Active")],
        "product_id string, sku string, brand string, collection string, cost_price decimal(10,2), mrp decimal(10,2), "
        "product_status string",
    )
    first = (3, "p1", "S1", None, "C1", Decimal("9.00"), Decimal("20.00"), "Active", day)
    changes = _changes(
        spark, [first, first, (7, "p1", "S1", "B1", "C1", None, None, "Active", later), (5, "p2", "S2", None, None, None, None, "New", day)]
    )
    target = _scratch()
    for _ in range(2):  # the same feed again adds nothing
        rows = J.product_history(products, changes, target).orderBy("product_id", "version").collect()
        assert [(r["product_id"], r["version"], r["brand"], r["valid_from"], r["valid_to"], r["is_current"]) for r in rows] == [
            ("p1", 1, "B1", None, day, False),
            ("p1", 2, None, day, later, False),
            ("p1", 3, "B1", later, None, True),
            ("p2", 1, None, day, None, True),
        ]


def test_reconciliation_report_is_written(spark, odd):
    target = _scratch()
    report = J.clean_and_reconcile(spark, odd, target)
    written = sinks.read_current(spark, os.path.join(target, "reconciliation"))
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, report.collect()))
    assert written.count() == len(RAW_FEEDS)
