"""Helpers that the text operators share: input tables, scratch tables, small batches."""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.session import checkpoint_dir, delete_own, join


LONG_WORD = 64  # characters of the longest words that lookups of words remember


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join(source_dir, f"{name}.parquet"))


def stored(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet in the shared checkpoint folder, and read back.

    This cuts the lineage without computing ``df`` twice, and the files outlive
    any executor.  They are removed when the application ends.
    """
    path = join(checkpoint_dir(spark), f"scratch-{uuid.uuid4().hex}")
    df.write.parquet(path)
    atexit.register(_forget, spark, path)
    return spark.read.schema(df.schema).parquet(path)


def _forget(spark: SparkSession, path: str) -> None:
    if spark.sparkContext._jsc is not None:
        delete_own(spark, path)


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def slices(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut to few rows, so that long texts never pile up in a Python worker."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``kept`` names, with all their columns.

    ``kept`` has ``kept_id`` and ``kept_hash``, the ``doc_id`` and the
    ``xxhash64`` of the text of each row that stays, once per row.  Ids may be
    null or repeated.  Rows equal in both are interchangeable, so one of them
    stays for each time that they are named.
    """
    # The text column is read whole anyway, so hashing it again costs less than moving a row number with it.
    own_id, own_hash = free_name(docs, "kept_id"), free_name(docs, "kept_hash")
    kept = kept.select(F.col("kept_id").alias(own_id), F.col("kept_hash").alias(own_hash))
    same = F.col("doc_id").eqNullSafe(F.col(own_id)) & (F.xxhash64(text_or_empty("text")) == F.col(own_hash))
    twins = (
        docs.groupBy(F.col("doc_id").alias(own_id), F.xxhash64(text_or_empty("text")).alias(own_hash))
        .agg(F.count("*").alias("count"))
        .where("count > 1")
        .drop("count")
    )
    twins = stored(docs.sparkSession, twins)
    if twins.isEmpty():
        return docs.join(kept, same, "left_semi")
    single = docs.join(twins, same, "left_anti").join(kept, same, "left_semi")
    several = docs.join(twins, same, "left_semi").join(kept, same, "left_semi")
    return single.unionByName(several.dropDuplicates(["doc_id", "text"]))
