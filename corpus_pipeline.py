"""From raw documents to packed training sequences, in four stages.

Each stage takes (spark, docs, source_dir) and returns a DataFrame; it is
written as Parquet and read again before the next stage sees it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlake.llm.common import read_table, stored
from martlake.llm.exactdup import without_copies
from martlake.llm.neardup import without_near_copies
from martlake.llm.packing import packed_documents
from martlake.llm.quality import train, with_score


def good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    model = train(docs, read_table(spark, source_dir, "labels"))
    return with_score(docs, model, least=0.5).drop("score")


def exact_copies_removed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_copies(docs)


def near_copies_removed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_copies(docs)


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packed_documents(spark, docs)


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", exact_copies_removed),
    ("MinHash near-dedup", near_copies_removed),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages, one after another, from the documents in ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(spark, stage(spark, docs, source_dir))
    return STAGES[-1][1](spark, docs, source_dir)
