"""Streaming ingest of orders and order lines, and daily totals kept current.

``ingest_sales_stream`` reads the order and order-line feeds as file streams,
drops re-delivered rows (streaming de-duplication), holds each line until its
order arrives (stream-stream inner join, state kept in the state store), and
appends the lines with their order to a Parquet sink.  The file sink and the
checkpoint make the output exactly-once: a restart resumes from saved progress
and never writes a line twice.  Lines keep the ids of the feeds; ``sales_lines``
looks up the star's keys on reading, so progress outlasts any rebuild of the star.

``maintain_daily_revenue`` consumes that sink as a stream.  Each micro-batch is
reduced to sums per day and order, which are written to a folder of the batch's
own.  Nothing that an earlier batch wrote is touched, and a batch that is run
again replaces its own folder, so a restart neither loses nor double-counts a
line, and a line dated far in the past simply adds to its own day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from martlake import session
from martlake.plans import facts as FT
from martlake.sources import sinks
from martlake.sources.schemas import RAW_FEEDS

STREAM_COLUMNS = [c for c in FT.SALES_COLUMNS if c != "sales_sk"]
STATE_VERSION = 1  # raise it when saved progress no longer fits the queries here, which then start anew
BATCH_BYTES = 16 * 2**30  # of each feed
MIN_PARTITIONS = 16  # also where few cores are there at the start
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class StreamSource:
    """A folder where files of one feed land, optionally narrowed by a file-name glob.

    Each batch touches all of the state, however few rows it has.  Without
    ``files_per_batch``, batches are therefore as large as ``BATCH_BYTES`` allows.
    """

    folder: str
    glob: str | None = None
    files_per_batch: int | None = 1


def read_stream(spark: SparkSession, feed: str, source: StreamSource) -> DataFrame:
    reader = spark.readStream.schema(RAW_FEEDS[feed].schema)
    if source.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", source.files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if source.glob:
        reader = reader.option("pathGlobFilter", source.glob)
    return reader.parquet(source.folder)


def _use_rocksdb(spark: SparkSession) -> None:
    """Keep unbounded join and de-duplication state in RocksDB unless the session chose a store."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)
    # A commit then saves what changed and not whole files of the store.
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def _run(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process all that is available, in two partitions per core or fewer if the session asks for fewer.

    Every batch opens and saves several stores per partition, and a stream's shuffles
    aren't coalesced, so many partitions make each batch slow however few rows it has.
    Saved progress keeps the number that it began with.
    """
    key = "spark.sql.shuffle.partitions"
    chosen = spark.conf.get(key)
    spark.conf.set(key, min(int(chosen), max(MIN_PARTITIONS, 2 * spark.sparkContext.defaultParallelism)))
    try:
        query = writer.trigger(availableNow=True).start()  # takes a copy of the session's settings
    finally:
        spark.conf.set(key, chosen)
    query.awaitTermination()


def ingest_sales_stream(spark: SparkSession, orders: StreamSource, items: StreamSource, target: str) -> str:
    """Run the ingest until all available input is processed; return the folder of the order lines.

    Progress is saved under ``target``; calling again resumes from it.
    """
    _use_rocksdb(spark)
    o = FT.shifted_orders(read_stream(spark, "shop_orders", orders)).dropDuplicates(["order_id"])
    i = read_stream(spark, "order_items", items).dropDuplicates(["order_id", "order_item_id"])
    sink = session.join(target, "order_lines")
    lines = i.join(o, "order_id", "inner").writeStream.format("parquet").option("path", sink).outputMode("append")
    _run(spark, lines.option("checkpointLocation", session.join(target, "_checkpoint")))
    return sink


def sales_lines(lines: DataFrame, static_raw: dict[str, DataFrame], dims: dict[str, DataFrame]) -> DataFrame:
    """Ingested lines as rows of the sales fact, with the keys of ``dims``."""
    order_keys = FT.order_payment_keys(static_raw["order_payments"], dims)
    sell = FT.seller_keys(dims, static_raw["sellers"])
    return FT.enrich_lines(FT.dated_orders(lines, dims), order_keys, sell, dims).select(*STREAM_COLUMNS)


def maintain_daily_revenue(
    spark: SparkSession, sink: str, target: str, static_raw: dict[str, DataFrame], dims: dict[str, DataFrame], merge_after: int = 100
) -> str:
    """Add what is new in the order lines to the sums per day and order; return their folder.

    After ``merge_after`` batches their sums are merged into one table, so that
    readers never open very many small files.
    """
    parts = session.join(target, "parts")

    def add(batch: DataFrame, batch_id: int) -> None:
        sums = sales_lines(batch, static_raw, dims).groupBy("date_sk", "order_id").agg(
            F.sum("net_sales").alias("net_sales"), F.sum("profit").alias("profit")
        )
        sums.write.mode("overwrite").parquet(session.join(parts, f"batch={batch_id}"))

    lines = spark.readStream.schema(spark.read.parquet(sink).schema).parquet(sink).writeStream.foreachBatch(add)
    _run(spark, lines.option("checkpointLocation", session.join(target, "_checkpoint")))
    written = [int(name.partition("=")[2]) for name in session.list_dirs(spark, parts)]
    if len([n for n in written if n > _merged_up_to(spark, target)]) >= merge_after:
        merged = _order_days(spark, target).withColumn("up_to", F.lit(max(written)))
        sinks.publish(merged, session.join(target, "merged"))
    return target


def _merged_up_to(spark: SparkSession, target: str) -> int:
    merged = sinks.read_current(spark, session.join(target, "merged"))
    last = merged.agg(F.max("up_to")).first()[0] if merged is not None else None
    return -1 if last is None else last


def _order_days(spark: SparkSession, target: str) -> DataFrame:
    """Sums per day and order over the merged table and all later batches."""
    columns = ["date_sk", "order_id", "net_sales", "profit"]
    rows = spark.read.parquet(session.join(target, "parts")).where(F.col("batch") > _merged_up_to(spark, target)).select(*columns)
    merged = sinks.read_current(spark, session.join(target, "merged"))
    if merged is not None:
        rows = rows.unionByName(merged.select(*columns))
    return rows.groupBy("date_sk", "order_id").agg(F.sum("net_sales").alias("net_sales"), F.sum("profit").alias("profit"))


def daily_revenue_table(spark: SparkSession, target: str, calendar: DataFrame) -> DataFrame:
    """The maintained sums per calendar day, shaped like the daily sales summary."""
    days = _order_days(spark, target).groupBy("date_sk").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("net_sales").cast(T.DecimalType(38, 2)).alias("total_revenue"),
        F.sum("profit").cast(T.DecimalType(38, 2)).alias("total_profit"),
    )
    cal = F.broadcast(calendar.select("date_sk", "full_date"))
    return days.join(cal, "date_sk", "inner").select("date_sk", "full_date", "total_orders", "total_revenue", "total_profit")
