"""Places and what moves between them: zip prefixes, shipping lanes and stock transfers."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.functions import columns as C
from martlake.plans.star import Star


@F.pandas_udf(T.StringType())
def clean_city(names: pd.Series) -> pd.Series:
    """A city's name in lower case, without accents, outer blanks and repeated blanks."""

    def clean(name: str | None) -> str | None:
        if name is None:
            return None
        letters = (c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.category(c).startswith("M"))
        return " ".join("".join(letters).split())

    return names.map(clean)


def geography_directory(geolocation: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """One clean city, state and position per zip prefix, from the three feeds that name cities.

    The most frequent pair of city and state counts; ties go to the first in
    binary order.  Each distinct spelling is cleaned once, however many rows have it.
    """
    named = [
        feed.withColumnsRenamed({f"{of}_zip_code_prefix": "zip_code", f"{of}_city": "spelling", f"{of}_state": "in_state"})
        for feed, of in ((geolocation, "geolocation"), (customers, "customer"), (sellers, "seller"))
    ]
    stored = reduce(DataFrame.unionByName, [n.select("zip_code", "spelling").distinct() for n in named])
    clean = stored.select("spelling").distinct().withColumn("clean", clean_city("spelling"))
    spellings = stored.groupBy("zip_code").agg(F.count_distinct("spelling").alias("spellings"))

    # Rows that differ only in the city's spelling are copies.
    rows = [n.join(clean, "spelling").drop("spelling").distinct() for n in named]
    pairs = reduce(DataFrame.unionByName, [r.groupBy("zip_code", "clean", "in_state").agg(F.count("*").alias("n")) for r in rows])
    votes = pairs.groupBy("zip_code", F.col("clean").alias("city"), F.col("in_state").alias("state")).agg(F.sum("n").alias("n"))
    chosen = votes.groupBy("zip_code").agg(F.min(F.struct(-F.col("n"), "city", "state")).alias("best"))
    position = rows[0].groupBy("zip_code").agg(
        F.median("geolocation_lat").alias("latitude"), F.median("geolocation_lng").alias("longitude")
    )
    return (
        chosen.join(spellings, "zip_code")
        .join(position, "zip_code", "left")
        .select("zip_code", "best.city", "best.state", "spellings", "latitude", "longitude")
    )


def shipping_lanes(star: Star, directory: DataFrame) -> DataFrame:
    """Distance, freight, delivery time and lateness per pair of seller and customer state.

    Lines are added up per pair of zip prefixes first, so distances are worked
    out once per pair and few rows meet the directory.
    """

    def places(dim: str, feed: str, side: str) -> DataFrame:
        known = star[dim].select(f"{side}_sk", f"{side}_id").join(star.raw[feed], f"{side}_id")
        return known.select(f"{side}_sk", f"{side}_state", F.col(f"{side}_zip_code_prefix").alias(f"{side}_zip"))

    def positions(side: str) -> DataFrame:
        return directory.select(
            F.col("zip_code").alias(f"{side}_zip"), F.col("latitude").alias(f"{side}_lat"), F.col("longitude").alias(f"{side}_lng")
        )

    timed = F.col("estimated_days").isNotNull() & F.col("actual_days").isNotNull()
    zips = (
        star["fact_shipping"]
        .join(places("dim_seller", "sellers", "seller"), "seller_sk", "left")
        .join(places("dim_customer", "customers", "customer"), "customer_sk", "left")
        .groupBy("seller_state", "customer_state", "seller_zip", "customer_zip")
        .agg(
            F.count("*").alias("lines"),
            F.sum("shipping_cost").alias("freight"),
            F.count("shipping_cost").alias("with_freight"),
            F.sum("actual_days").alias("days"),
            F.count("actual_days").alias("with_days"),
            F.count_if("late_delivery").alias("late"),
            F.count_if(timed).alias("timed"),
        )
    )
    km = C.distance_km("seller_lat", "seller_lng", "customer_lat", "customer_lng")
    placed = zips.join(positions("seller"), "seller_zip", "left").join(positions("customer"), "customer_zip", "left").withColumn("km", km)
    return (
        placed.withColumn("with_km", F.when(F.col("km").isNotNull(), F.col("lines")))
        .groupBy("seller_state", "customer_state")
        .agg(
            F.sum("lines").alias("lines"),
            C.safe_divide(F.sum(F.col("km") * F.col("with_km")), F.sum("with_km")).alias("mean_distance_km"),
            C.safe_divide(F.sum("freight"), F.sum("with_freight")).alias("mean_freight"),
            C.safe_divide(F.sum("days"), F.sum("with_days")).alias("mean_delivery_days"),
            C.safe_divide(F.sum("late"), F.sum("timed")).alias("late_share"),
        )
    )


MOVES = T.ArrayType(
    T.StructType()
    .add("from_warehouse", T.StringType())
    .add("to_warehouse", T.StringType())
    .add("quantity", T.LongType())
    .add("distance_km", T.IntegerType())
)


@F.pandas_udf(MOVES)
def nearest_first(lanes: pd.Series) -> pd.Series:
    """Move what one warehouse can still spare and the other still lacks, lane by lane in the given order."""

    def moves(product_lanes) -> list[dict]:
        spare, lack, found = {}, {}, []
        for lane in product_lanes:
            a, b = lane["from_warehouse"], lane["to_warehouse"]
            quantity = min(spare.setdefault(a, lane["spare"]), lack.setdefault(b, lane["lack"]))
            if quantity > 0:
                spare[a] -= quantity
                lack[b] -= quantity
                found.append({"from_warehouse": a, "to_warehouse": b, "quantity": quantity, "distance_km": lane["distance_km"]})
        return found

    return lanes.map(moves)


def stock_transfers(snapshots: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Which warehouse sends how many units of a product to which other, the nearest pairs first.

    A product has at most as many rows as there are warehouses, so its lanes
    are few however many products there are.
    """
    places = warehouses.where("latitude is not null and longitude is not null").select("warehouse_id", "latitude", "longitude")
    latest = snapshots.agg(F.max("snapshot_date").alias("snapshot_date"))
    balance = (
        snapshots.join(F.broadcast(latest), "snapshot_date")  # one row
        .where("closing_stock is not null")
        .distinct()
        .groupBy("product_id", "warehouse_id")
        .agg((F.sum("closing_stock") - F.sum("reorder_level")).alias("balance"))
        .join(places, "warehouse_id")
    )
    givers = balance.where("balance > 0").select(
        "product_id", F.col("warehouse_id").alias("from_warehouse"), F.col("balance").alias("spare"),
        F.col("latitude").alias("from_lat"), F.col("longitude").alias("from_lng"),
    )
    takers = balance.where("balance < 0").select(
        "product_id", F.col("warehouse_id").alias("to_warehouse"), (-F.col("balance")).alias("lack"), "latitude", "longitude"
    )
    km = C.distance_km("from_lat", "from_lng", "latitude", "longitude")
    lanes = givers.join(takers, "product_id").withColumn("distance_km", km)
    ordered = F.sort_array(F.collect_list(F.struct("distance_km", "from_warehouse", "to_warehouse", "spare", "lack")))
    return lanes.groupBy("product_id").agg(ordered.alias("lanes")).select("product_id", F.inline(nearest_first("lanes")))
