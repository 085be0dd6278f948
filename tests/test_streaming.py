"""Streaming ingest: lines before their orders, re-delivered rows, a restart, and an order that never arrives."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martlake import catalog, session
from martlake.sources.schemas import RAW_FEEDS

from .compare import same_rows


def _write_chunks(table, folder, prefix, bounds):
    os.makedirs(folder, exist_ok=True)
    for i, (lo, hi) in enumerate(bounds):
        pq.write_table(table.slice(lo, hi - lo), os.path.join(folder, f"{prefix}-{i:03d}.parquet"))


def test_new_files_are_all_that_a_later_run_reads(spark, odd, tmp_path):
    """Between two runs of the jobs new files arrive; the star is built anew, and only the new lines are processed."""
    for name in RAW_FEEDS:
        spark.read.parquet(f"{odd}/{name}.parquet").repartition(2).write.parquet(str(tmp_path / f"{name}.parquet"))
    folder = str(tmp_path)
    first = catalog.order_stream_ingest(spark, folder).count()
    assert first == catalog.fact_sales(spark, folder).count() > 0
    assert catalog.streaming_daily_revenue(spark, folder).count() > 0
    lines = os.path.join(catalog._stream_dir(spark, folder, "order_lines"), "order_lines")
    held = {n for n in session.list_file_names(spark, lines) if n.endswith(".parquet")}
    order = spark.read.parquet(f"{folder}/shop_orders.parquet").where("order_status = 'delivered'").limit(1)
    item = spark.read.parquet(f"{folder}/order_items.parquet").limit(1)
    order.withColumn("order_id", F.lit("new order")).write.mode("append").parquet(f"{folder}/shop_orders.parquet")
    item.withColumn("order_id", F.lit("new order")).write.mode("append").parquet(f"{folder}/order_items.parquet")
    same_rows(catalog.order_stream_ingest(spark, folder), catalog.fact_sales(spark, folder).drop("sales_sk"))
    added = [n for n in session.list_file_names(spark, lines) if n.endswith(".parquet") and n not in held]
    assert spark.read.parquet(*[f"{lines}/{n}" for n in added]).count() == 1
    same_rows(catalog.streaming_daily_revenue(spark, folder), catalog.sales_daily(spark, folder))
