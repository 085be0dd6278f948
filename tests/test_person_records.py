"""Records of persons hold every order once and are found without reading the others."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from martlake.plans.persons import write_person_records
from martlake.plans.scorecards import payment_reconciliation
from martlake.sources.raw import read_raw
from martlake.sources.sinks import current_version

from .compare import same_rows


def test_records_hold_each_order_once(spark, odd, tmp_path):
    raw = read_raw(spark, odd)
    records = write_person_records(raw, str(tmp_path / "records"))
    assert records.count() == raw["customers"].select("customer_unique_id").distinct().count()
    same_rows(records.select("customer_unique_id", F.explode("accounts")), raw["customers"].select("customer_unique_id", "customer_id"))
    money = payment_reconciliation(*(raw[n] for n in ("shop_orders", "order_items", "order_payments")))
    lowest = raw["order_reviews"].groupBy("order_id").agg(F.min("review_score").alias("lowest"))
    orders = raw["shop_orders"].join(raw["customers"], "customer_id").join(money, "order_id").join(lowest, "order_id", "left")
    same_rows(
        records.select("customer_unique_id", F.inline("orders")),
        orders.select("customer_unique_id", "order_id", raw["shop_orders"]["order_status"], "order_purchase_timestamp", "line_count", "charged", "paid", "lowest"),
    )
    for row in records.where("size(orders) > 1").limit(50).collect():
        assert row.accounts == sorted(row.accounts)
        times = [(o.purchased_at is None, str(o.purchased_at), o.order_id) for o in row.orders]
        assert times == sorted(times)


def test_one_person_lies_in_one_file(spark, odd, tmp_path):
    target = str(tmp_path / "records")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        person = write_person_records(read_raw(spark, odd), target).first()["customer_unique_id"]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    version = current_version(spark, target)
    files = [f.path for f in pq.ParquetDataset(version.removeprefix("file:")).fragments]
    ranges = [pq.read_metadata(f).row_group(0).column(0).statistics for f in files]
    assert len(files) > 4 and sum(r.min <= person <= r.max for r in ranges) == 1
