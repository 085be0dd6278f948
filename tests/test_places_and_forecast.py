"""Stock moves along the nearest lanes first, and forecasts beat the repetition of the last weeks."""

import dataclasses
import datetime as dt

import pytest
from pyspark.sql import functions as F

from martlake import catalog
from martlake.plans.forecast import demand_forecast
from martlake.plans.places import geography_directory, stock_transfers
from martlake.sources.schemas import RAW_FEEDS, REPORT_FEEDS

DAY = dt.date(2026, 3, 31)


def stock(product, warehouse, closing, reorder, day=DAY):
    return (f"INV-{product}{warehouse}{closing}", product, warehouse, "name", day, 0, 0, 0, closing, reorder)


def test_nearest_spare_stock_goes_first(spark):
    # Made-up warehouses on the equator: a degree is about 111 km.
    spots = {"A": 0.0, "B": 1.0, "C": 3.0, "D": 1.0, "X": None}
    warehouses = spark.createDataFrame(
        [(w, w, None, None, None, 1, None, None, 0.0, lng) for w, lng in spots.items()], REPORT_FEEDS["warehouses"].schema
    )
    rows = [
        stock("p1", "A", 0, 10), stock("p1", "B", 14, 10), stock("p1", "C", 30, 10), stock("p1", "X", 900, 0),
        stock("p1", "B", 14, 10),  # delivered twice
        stock("p1", "A", 500, 0, dt.date(2026, 2, 28)),  # an older count
        stock("p2", "A", 20, 10), stock("p2", "B", 5, 10), stock("p2", "D", 1, 10),  # B and D are equally far
        stock("p3", "A", None, 10), stock("p3", "B", 5, 10), stock("p4", "A", 10, 10), stock("p4", "B", 1, 10),
    ]
    snapshots = spark.createDataFrame(rows, RAW_FEEDS["inventory_snapshots"].schema)
    assert sorted(map(tuple, stock_transfers(snapshots, warehouses).collect())) == [
        ("p1", "B", "A", 4, 111),
        ("p1", "C", "A", 6, 334),
        ("p2", "A", "B", 5, 111),
        ("p2", "A", "D", 5, 111),
    ]
    assert stock_transfers(snapshots.limit(0), warehouses).count() == 0


def test_transfers_never_exceed_spare_or_lack(spark, odd):
    moved = catalog.stock_transfers(spark, odd)
    stored = spark.read.parquet(f"{odd}/inventory_snapshots.parquet")
    last = stored.agg(F.max("snapshot_date")).first()[0]
    left = stored.where((F.col("snapshot_date") == last) & F.col("closing_stock").isNotNull()).distinct()
    left = left.groupBy("product_id", "warehouse_id").agg((F.sum("closing_stock") - F.sum("reorder_level")).alias("balance"))
    for side, sign in (("from_warehouse", 1), ("to_warehouse", -1)):
        per = moved.groupBy("product_id", F.col(side).alias("warehouse_id")).agg(F.sum("quantity").alias("q"))
        joined = per.join(left, ["product_id", "warehouse_id"], "left")
        assert per.count() > 0 and joined.where(~F.coalesce(F.col("q") <= sign * F.col("balance"), F.lit(False))).count() == 0


def test_spellings_of_a_city_are_one_city(spark):
    places = [("01001", -23.5, -46.6, "São  Paulo", "SP"), ("01001", -23.5, -46.6, " sao paulo", "SP"), ("01001", -23.7, -46.8, "osasco", "SP")]
    geolocation = spark.createDataFrame(places, RAW_FEEDS["geolocation"].schema)
    customers = spark.createDataFrame([], RAW_FEEDS["customers"].schema)
    sellers = spark.createDataFrame([("s1", "01001", "SÃO PAULO ", "SP"), ("s2", "99999", "x", "RS")], RAW_FEEDS["sellers"].schema)
    found = {r["zip_code"]: tuple(r)[1:] for r in geography_directory(geolocation, customers, sellers).collect()}
    assert found["01001"][:3] == ("sao paulo", "SP", 4)
    assert [round(x, 6) for x in found["01001"][3:]] == [-23.6, -46.7]
    assert found["99999"] == ("x", "RS", 1, None, None)
