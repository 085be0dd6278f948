"""Order facts that grow feed by feed, of which each feed rewrites only the months it touches.

Every table lies in month folders (see :mod:`martlake.sources.parts`).  A new feed writes new
versions of the months that hold its orders, and readers see all of the feed or nothing of it.

Two small tables are kept with the facts in the same way: sums per day, and bitmaps of
each day's buyers.  Reports over any months or years merge those instead of reading the
lines; bitmaps merge without counting anybody twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake import session
from martlake.functions import columns as C
from martlake.operators.keys import rows_with_keys
from martlake.plans import facts as FT
from martlake.plans.star import conform, write_table
from martlake.sources.parts import Manifest, PartStore
from martlake.sources.schemas import STAR_TABLES

D38_2 = T.DecimalType(38, 2)
ORDER_FEEDS = ("shop_orders", "order_items", "order_payments", "order_reviews")
ORDER_FACTS = ("fact_sales", "fact_returns", "fact_reviews", "fact_payments", "fact_shipping")


def sales_days(sales: DataFrame) -> DataFrame:
    """Orders, revenue and profit per day.  An order has one date, so its days' orders can be added up."""
    return sales.groupBy("month_key", "date_sk").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("net_sales").cast(D38_2).alias("revenue"),
        F.sum("profit").cast(D38_2).alias("profit"),
    )


def buyer_days(sales: DataFrame) -> DataFrame:
    """The customers of each day as bitmaps over their dense keys, each for a range of 32,768 keys."""
    known = sales.where("customer_sk is not null")
    return known.groupBy("month_key", "date_sk", F.bitmap_bucket_number("customer_sk").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("customer_sk")).alias("buyers")
    )


def months(rows: DataFrame) -> set[str]:
    """The months that rows lie in: few, as the calendar bounds them."""
    return {str(r[0]) for r in rows.select("month_key").distinct().collect()}


DERIVED = {"sales_days": sales_days, "buyer_days": buyer_days}


class OrderStore(PartStore):
    """Order facts under ``root``, a folder of their own."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, "month_key")

    def add_feed(self, feed_id: str, feed: dict[str, DataFrame], dims: dict[str, DataFrame]) -> Manifest:
        """Add the orders of a feed with all their lines, payments and reviews; those sent before are replaced.

        ``feed`` has the tables of ``ORDER_FEEDS`` and ``sellers``; ``dims`` must
        keep the keys that the stored facts use.  A feed already held changes nothing.
        """
        before = self.manifest()
        if feed_id in before.feeds:
            return before
        stamp = self.new_stamp()
        after = Manifest([*before.feeds, feed_id], dict(before.parts))
        arrivals = session.join(self.root, "arrived", stamp)
        dated = write_table(FT.dated_orders(FT.shifted_orders(feed["shop_orders"]), dims), session.join(arrivals, "orders"))
        sell = write_table(FT.seller_keys(dims, feed["sellers"]), session.join(arrivals, "sellers"))
        lines = write_table(FT.sales_wide(feed, dated, sell, dims), session.join(arrivals, "lines"))
        facts = {
            "fact_sales": FT.fact_sales(lines),
            "fact_returns": FT.fact_returns(lines),
            "fact_reviews": FT.fact_reviews(feed, dated, lines),
            "fact_payments": FT.fact_payments(feed, dated),
            "fact_shipping": FT.fact_shipping(lines),
        }
        orders = dated.select("order_id")
        for name, fact in facts.items():
            key = STAR_TABLES[name].names[0]
            arrived = conform(fact, name).withColumn("month_key", C.month_key())
            held = self.table(name, before)
            if held is None:
                self._write(after, name, arrived, set(), stamp)
                touched = set(after.parts[name])
            else:
                # Written first, as both its months and its rows are read.
                arrived = write_table(arrived, session.join(arrivals, name))
                resent = months(rows_with_keys(held, orders, "order_id"))
                touched = months(arrived) | resent
                last = held.agg(F.coalesce(F.max(key), F.lit(-1))).first()[0]
                arrived = arrived.withColumn(key, F.col(key) + last + 1)
                whole, partly = self.table(name, before, touched - resent), self.table(name, before, resent)
                if whole is not None:
                    arrived = arrived.unionByName(whole)
                if partly is not None:
                    arrived = arrived.unionByName(partly.join(orders, "order_id", "left_anti"))
                self._write(after, name, arrived, touched, stamp)
            if name == "fact_sales":
                sales = self.table(name, after, touched)
                for derived, summed in DERIVED.items():
                    rows = summed(sales if sales is not None else arrived.limit(0))
                    self._write(after, derived, rows, touched, stamp)
        session.delete_own(self.spark, arrivals)
        self._publish(after, stamp)
        return after


def sales_summary(store: OrderStore, calendar: DataFrame, by: list[str]) -> DataFrame:
    """Orders, revenue and profit per day, month or year (any columns of the calendar), from the stored days."""
    days = store.table("sales_days").drop("month_key").join(F.broadcast(calendar), "date_sk")
    return days.groupBy(*by).agg(
        F.sum("orders").alias("total_orders"),
        F.sum("revenue").cast(D38_2).alias("total_revenue"),
        F.sum("profit").cast(D38_2).alias("total_profit"),
    )


def distinct_buyers(store: OrderStore, calendar: DataFrame, by: list[str]) -> DataFrame:
    """Exact number of customers per day, month, year or any other columns of the calendar, from the stored bitmaps."""
    days = store.table("buyer_days").drop("month_key").join(F.broadcast(calendar), "date_sk")
    merged = days.groupBy(*by, "bucket").agg(F.bitmap_count(F.bitmap_or_agg("buyers")).alias("customers"))
    return merged.groupBy(*by).agg(F.sum("customers").alias("customers"))
