"""Rank documents for query texts with posting lists in blocks of similar documents.

Only the queries' own terms are looked up.  Documents are searched in shards.
Within a shard each term's posting list is clustered by the documents' similarity,
and each cluster keeps the largest value that any of its documents has for each
term.  The sum of these over a query's terms bounds the score of every document in
the cluster, so a cluster is skipped only if none of its documents can get among the
best found so far.  Scores are integers and exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.llm.common import read_table, slices, stored, text_or_empty

SHARD_DOCS = 2048
SHARD_CELLS = 1 << 23  # documents times terms of a shard
CLUSTER_DOCS = 32  # documents aimed at in each cluster of a posting list
PASS_TERMS = 100_000  # distinct terms that are looked up in one pass over the documents

# Letters A-Z become small, digits and all bytes outside ASCII stay, anything else parts terms.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def document_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, the number of all terms, and which terms of the vocabulary occur how often, for documents with terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, sizes, found, counts = [], [], [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                held = terms(text.as_py())
                if held:
                    known = [(vocabulary[t], n) for t, n in Counter(held).items() if t in vocabulary]
                    ids.append(doc_id.as_py())
                    sizes.append(len(held))
                    found.append([k[0] for k in known])
                    counts.append([k[1] for k in known])
            columns = [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64())]
            columns += [pa.array(x, pa.list_(pa.int64())) for x in (found, counts)]
            yield pa.record_batch(columns, names=["doc_id", "size", "terms", "counts"])

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty("text").alias("text"))
    return rows.mapInArrow(count, "doc_id long, size long, terms array<long>, counts array<long>")


def clusters(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the rows that puts similar ones together, and where each cluster begins in it."""
    number = len(values) // CLUSTER_DOCS
    if number < 2:
        return np.arange(len(values)), np.zeros(1, np.int64)
    units = values / np.maximum(np.linalg.norm(values, axis=1, keepdims=True), 1)
    nearest = np.argmax(units @ units[:: len(units) // number].T, axis=1)
    order = np.argsort(nearest, kind="stable")
    return order, np.flatnonzero(np.diff(nearest[order], prepend=-1))


class BestDocuments:
    """The best documents of each query so far, over one shard after another."""

    def __init__(self, queries: list[list[int]], count: int) -> None:
        self.queries = [np.array(q, np.int64) for q in queries]
        self.count = count
        self.best: list[dict[tuple[int, int], int]] = [{} for _ in queries]  # (document, row) -> score
        self.bar = np.ones(len(queries))  # what a document must score at least
        self.row = 0

    def offer(self, query: int, ids: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.bar[query]
        best = self.best[query]
        best.update(zip(zip(ids[good].tolist(), rows[good].tolist(), strict=True), scores[good].tolist(), strict=True))
        if len(best) >= self.count:
            kept = sorted(best.items(), key=lambda x: (-x[1], x[0]))[: self.count]
            self.best[query] = dict(kept)
            self.bar[query] = kept[-1][1]

    def search(self, ids: np.ndarray, values: np.ndarray) -> None:
        """Search a shard; ``values`` has what each term adds to each document's score, one column per term."""
        rows = np.arange(self.row, self.row + len(ids))
        self.row += len(ids)
        most = values.max(0)
        asked = np.zeros((len(self.queries), values.shape[1]))
        for i, query in enumerate(self.queries):
            asked[i, query] = 1
        # What documents can score that hold none of the terms dealt with so far.
        rest = asked @ most
        for term in np.argsort(-most, kind="stable"):
            if not most[term]:
                break
            active = np.flatnonzero((asked[:, term] > 0) & (rest >= self.bar))
            if len(active):
                columns = np.flatnonzero(asked[active].any(0))
                wanted = asked[np.ix_(active, columns)].T
                listed = np.flatnonzero(values[:, term])
                postings = values[np.ix_(listed, columns)]
                order, begins = clusters(postings)
                bounds = np.maximum.reduceat(postings[order], begins) @ wanted
                sizes = np.diff(np.r_[begins, len(order)])
                for i, query in enumerate(active):
                    at = order[np.repeat(bounds[:, i] >= self.bar[query], sizes)]
                    if len(at):
                        self.offer(query, ids[listed[at]], rows[listed[at]], postings[at] @ wanted[:, i])
            rest -= asked[:, term] * most[term]


def best_documents(docs: DataFrame, queries: list[list[bytes]], count: int) -> DataFrame:
    """The best documents for each of some queries, given as distinct terms: ``query`` (its number), ``doc_id``, ``score``."""
    vocabulary = {t: i for i, t in enumerate(dict.fromkeys(t for q in queries for t in q))}
    held = stored(docs.sparkSession, document_terms(docs, vocabulary))
    total = held.agg(F.count("*").alias("documents"), F.coalesce(F.sum("size"), F.lit(1)).alias("terms")).first()
    found = dict(held.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator())
    number, everything = total["documents"], total["terms"]
    weight = np.array(
        [math.floor(1000 * math.log((2 * number + 2) / (2 * found.get(i, 0) + 1))) for i in range(len(vocabulary))], np.int64
    )
    numbered = [[vocabulary[t] for t in q] for q in queries]
    shard = max(1, min(SHARD_DOCS, SHARD_CELLS // max(1, len(vocabulary))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(numbered, count)
        for batch in slices(batches, shard):
            sizes = batch["size"].to_numpy()
            row = np.repeat(np.arange(batch.num_rows), np.diff(batch["terms"].offsets.to_numpy()))
            term, often = batch["terms"].flatten().to_numpy(), batch["counts"].flatten().to_numpy()
            length = 10 + 90 * sizes * number // everything
            values = np.zeros((batch.num_rows, len(vocabulary)))
            values[row, term] = weight[term] * (1_000_000_000 * often // (1000 * often + 8 * length[row]))
            best.search(batch["doc_id"].to_numpy(), values)
        rows = [(q, doc, row, score) for q, held in enumerate(best.best) for (doc, row), score in held.items()]
        yield pa.record_batch(list(np.array(rows, np.int64).reshape(-1, 4).T), names=["query", "doc_id", "row", "score"])

    return held.mapInArrow(search, "query long, doc_id long, row long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` documents of highest score above 0 for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` needs ``doc_id`` (an integer) and ``text``, ``items`` needs ``item_id``
    and ``text``; other columns are ignored.  A document's score sums, over the
    item's distinct terms, a term's rarity times its saturated and length-adjusted
    frequency.  Equal scores go by ascending ``doc_id``.  Null texts have no terms,
    and items without known terms get no rows.  Documents without an id take no part,
    repeated documents are ranked one by one, and equal items count once.

    Items are looked up in passes of about ``PASS_TERMS`` distinct terms, so any number of them can be ranked.
    """
    spark = docs.sparkSession
    passes: list[DataFrame] = []
    batch: list[tuple] = []
    schema = items.select("item_id").schema.add("query", "long")

    def finish() -> None:
        numbers = spark.createDataFrame([(item, i) for i, (item, _) in enumerate(batch)], schema)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id", "row")
        best = best_documents(docs, [t for _, t in batch], count).withColumn("rank", F.row_number().over(order))
        passes.append(best.where(F.col("rank") <= count).join(F.broadcast(numbers), "query").select("item_id", "rank", "doc_id", "score"))
        batch.clear()

    seen = 0
    for item in items.select("item_id", text_or_empty("text").alias("text")).distinct().toLocalIterator():
        batch.append((item["item_id"], list(dict.fromkeys(terms(item["text"])))))
        seen += len(batch[-1][1])
        if seen >= PASS_TERMS:
            finish()
            seen = 0
    if batch or not passes:
        finish()
    best = passes[0]
    for more in passes[1:]:
        best = best.unionByName(more)
    return best


def ranked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return rank_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
