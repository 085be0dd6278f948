"""Find documents with equal texts by comparing recipes of content-defined chunks.

A text, less its white space, is cut into chunks at places that its own words
decide, so that copied passages give the same chunks wherever they stand.  Each
chunk is known by a short identifier; identifiers are verified by checking that
all chunks of one identifier share one SHA-256 digest.  Texts are equal when
their ordered identifier lists are.  After the first scan only identifiers
move, never the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.common import keep_rows, read_table, stored, text_or_empty

WHITE_SPACE = " \t\n\x0b\f\r"
# A chunk ends at the first sentence end after 1024 characters, and after 4096 characters at the latest.
CHUNK = r"(?s).{1024,4095}?[.!?。]|.{1,4096}"


def normalised(text: Column) -> Column:
    return F.translate(text, WHITE_SPACE, "")


def recipes(docs: DataFrame, id_bits: int = 64) -> DataFrame:
    """One row per document: a row number, sizes, digests of the text, and its chunks' identifiers and digests in order."""
    texts = docs.select("doc_id", text_or_empty("text").alias("text")).withColumn("plain", normalised(F.col("text")))
    chunks = F.regexp_extract_all("plain", F.lit(CHUNK), F.lit(0))
    return texts.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.length("text").alias("chars"),
        F.xxhash64("text").alias("text_hash"),
        F.sha2("plain", 256).alias("text_sha256"),
        F.transform(
            chunks,
            lambda c: F.struct(
                F.shiftrightunsigned(F.xxhash64(c), 64 - id_bits).alias("id"), F.unhex(F.sha2(c, 256)).alias("digest")
            ),
        ).alias("recipe"),
    )


def equal_texts(docs: DataFrame, id_bits: int = 64) -> DataFrame:
    """Each row of ``docs`` with the row that stays of all rows with an equal text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Null
    counts as empty, and empty texts equal each other.  The longest original
    text stays, then the smallest id (null last), then any one of identical
    rows.  An empty table gives no rows.
    """
    rows = stored(docs.sparkSession, recipes(docs, id_bits))
    clashes = (
        rows.select(F.explode("recipe").alias("chunk"))
        .groupBy("chunk.id")
        .agg(F.min("chunk.digest").alias("least"), F.max("chunk.digest").alias("most"))
        .where("least != most")
    )
    # Where different chunks share an identifier, their digests take its place.
    rows = rows.withColumn("recipe", F.col("recipe.id" if clashes.isEmpty() else "recipe.digest"))
    order = F.struct(-F.col("chars"), F.col("doc_id").isNull(), F.col("doc_id").alias("doc_id"), F.col("row").alias("row"))
    groups = (
        rows.groupBy(F.col("recipe").alias("shared"))
        .agg(F.min(order).alias("keep"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
    alone = F.col("group_size").isNull()
    return rows.join(groups, F.col("recipe") == F.col("shared"), "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (alone | (F.col("row") == F.col("keep.row"))).alias("kept"),
        "text_sha256",
        "text_hash",
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, and all its columns."""
    kept = equal_texts(docs).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash"))
    return keep_rows(docs, kept)


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its group of equal texts and whether it is the one that stays."""
    return equal_texts(read_table(spark, source_dir, "documents")).drop("text_hash")
