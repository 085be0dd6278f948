"""Find nearest vectors by learned partitions.

A sample of the vectors is joined to a graph of nearest neighbours, which is cut
into equally large parts with few neighbours apart.  A small classifier learns
to tell a vector's part.  It places every row in a part, and sends each query
to its most probable parts, whose rows are all compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.llm.common import read_table, slices, stored

SAMPLE = 4096  # vectors that the partitions are learned from
PART_ROWS = 1000  # rows aimed at in each part
MOST_PARTS = 64
SHARD_ROWS = 20_000  # rows compared in one task at once, and queries that they are compared with
RECALL = 0.94  # share of the sample's true neighbours that the chosen number of parts must hold


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def neighbour_graph(units: np.ndarray, k: int = 10) -> np.ndarray:
    """The ``k`` nearest other rows of each row."""
    near = np.empty((len(units), min(k, len(units) - 1)), np.int64)
    for at in range(0, len(units), 512):
        scores = units[at : at + 512] @ units.T
        scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -2
        near[at : at + 512] = np.argpartition(-scores, near.shape[1] - 1)[:, : near.shape[1]]
    return near


def balanced_parts(units: np.ndarray, near: np.ndarray, levels: int) -> np.ndarray:
    """Halve the graph ``levels`` times; rows change sides in pairs, while that joins more neighbours."""
    part = np.zeros(len(units), np.int64)
    source, target = np.repeat(np.arange(len(near)), near.shape[1]), near.ravel()
    for _ in range(levels):
        side = np.zeros(len(units), bool)
        for own in (np.flatnonzero(part == p) for p in range(part.max() + 1)):
            spread = units[own] - units[own].mean(0)
            along = spread @ np.linalg.svd(spread, full_matrices=False)[2][0]
            side[own[np.argsort(along)[len(own) // 2 :]]] = True
        inside = part[source] == part[target]
        a, b = source[inside], target[inside]
        for _ in range(30):
            apart = np.where(side[a] != side[b], 1, -1)
            gain = np.bincount(a, apart, len(units)) + np.bincount(b, apart, len(units))
            moved = False
            for p in range(part.max() + 1):
                left, right = (np.flatnonzero((part == p) & (side == s)) for s in (False, True))
                left, right = left[np.argsort(-gain[left])], right[np.argsort(-gain[right])]
                pairs = min(len(left), len(right))
                # Half of the pairs at most, as neighbours that both change sides gain nothing.
                better = int(np.sum(gain[left[:pairs]] + gain[right[:pairs]] > 0)) // 2
                side[left[:better]], side[right[:better]] = True, False
                moved |= better > 0
            if not moved:
                break
        part = 2 * part + side
    return part


@dataclass
class Router:
    """The classifier, and how many parts a query visits."""

    weights: np.ndarray
    bias: np.ndarray
    visits: int = 1

    def ranked(self, units: np.ndarray) -> np.ndarray:
        """All parts for each vector, the most probable first."""
        return np.argsort(-(units @ self.weights + self.bias), axis=1, kind="stable")


def learn_router(units: np.ndarray, levels: int) -> Router:
    """Learn parts from a sample, and the number of visits that finds ``RECALL`` of the sample's neighbours."""
    parts = 2**levels
    router = Router(np.zeros((units.shape[1], parts)), np.zeros(parts))
    if levels == 0 or len(units) < 4 * parts:
        return Router(np.zeros((units.shape[1], 1)), np.zeros(1))
    near = neighbour_graph(units)
    part = balanced_parts(units, near, levels)
    # A row should be told to be where its neighbours are, not only where it is itself.
    wanted = np.zeros((len(units), parts))
    np.add.at(wanted, (np.repeat(np.arange(len(near)), near.shape[1]), part[near].ravel()), 1 / near.shape[1])
    wanted = (wanted + np.eye(parts)[part]) / 2
    first, second = np.zeros_like(router.weights), np.zeros_like(router.weights)
    for step in range(1, 301):
        scores = units @ router.weights + router.bias
        chances = np.exp(scores - scores.max(1, keepdims=True))
        error = (chances / chances.sum(1, keepdims=True) - wanted) / len(units)
        gradient = units.T @ error
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        router.weights -= 0.3 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
        router.bias -= 5 * error.sum(0)
    ranked = router.ranked(units)
    visit = np.argsort(ranked, axis=1)  # at which visit each part is reached
    reached = visit[np.arange(len(units))[:, None], ranked[:, 0][near]]
    shares = np.cumsum(np.bincount(reached.ravel(), minlength=parts)) / reached.size
    router.visits = int(np.searchsorted(shares, RECALL)) + 1
    return router


def usable(vector: Column) -> Column:
    """Neither null, empty nor zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """The ``k`` rows of largest cosine for each row that ``queries`` picks: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.
    Rows without an id, unusable vectors, and vectors of another length than
    most take no part.  A query is compared with every row but its own in the
    parts that it visits; ties go to the smaller id.  Repeated rows are queries and
    candidates of their own.  Queries without any candidate, and empty tables, give no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.monotonically_increasing_id().alias("row"), "vec_id", F.col("embedding").cast("array<double>").alias("embedding")
    ).where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("embedding") == sizes["size"])
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()
    learned = unit_rows(np.array(sample["embedding"].to_pylist()))
    levels = int(np.clip(np.ceil(np.log2(sizes["count"] / PART_ROWS)), 0, np.log2(MOST_PARTS)))
    router = learn_router(learned, levels)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2048):
            units = unit_rows(batch["embedding"].flatten().to_numpy().reshape(batch.num_rows, -1))
            parts = pa.array(router.ranked(units)[:, : router.visits].tolist(), pa.list_(pa.int32()))
            yield pa.record_batch([*batch.columns, parts], names=[*batch.schema.names, "parts"])

    placed = stored(
        spark,
        rows.withColumn("asks", F.coalesce(queries, F.lit(False))).mapInArrow(
            place, "row long, vec_id long, embedding array<double>, asks boolean, parts array<int>"
        ),
    )
    # Large parts are dealt over several shards, each of which answers all queries of its part.
    shards = (
        placed.groupBy(F.col("parts")[0].alias("part"))
        .count()
        .select("part", F.ceil(F.col("count") / SHARD_ROWS).cast("int").alias("shards"))
    )
    located = placed.select("row", "vec_id", "embedding", F.col("parts")[0].alias("part")).join(F.broadcast(shards), "part")
    located = located.withColumn("shard", F.pmod(F.xxhash64("row"), "shards").cast("int"))
    # So are the queries, so that no task holds more of them the larger the table is.
    turns = max(1, -(-placed.where("asks").count() // SHARD_ROWS))
    located = located.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1))))
    asked = (
        placed.where("asks")
        .select(
            F.col("row").alias("query_row"),
            F.col("vec_id").alias("query_id"),
            F.col("embedding").alias("query"),
            F.pmod(F.xxhash64("row"), F.lit(turns)).cast("int").alias("in_turn"),
            F.explode("parts").alias("visit"),
        )
        .join(F.broadcast(shards), F.col("visit") == F.col("part"))
        .select("query_row", "query_id", "query", "in_turn", "visit", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("to_shard"))
    )

    def compare(own: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(own) and len(asking):
            ids, rows = own["vec_id"].to_numpy(), own["row"].to_numpy()
            units = unit_rows(np.stack(own["embedding"].to_numpy()))
            for at in range(0, len(asking), 256):
                block = asking.iloc[at : at + 256]
                query_rows = block["query_row"].to_numpy()
                query_units = unit_rows(np.stack(block["query"].to_numpy()))
                scores = query_units @ units.T
                scores[query_rows[:, None] == rows] = -2
                least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(block), -2.0)
                for i, query in enumerate(zip(query_rows, block["query_id"], strict=True)):
                    # Rounding must not decide ties, so close candidates are scored again one like the other.
                    close = np.flatnonzero((scores[i] >= least[i] - 1e-9) & (scores[i] > -1.5))
                    exact = (units[close] * query_units[i]).sum(1)
                    best = np.lexsort((ids[close], -exact))[:k]
                    found += [(*query, ids[close[j]], exact[j]) for j in best]
        return pd.DataFrame(found, columns=["query_row", "query_id", "vec_id", "score"])

    candidates = (
        located.groupBy("part", "shard", "turn")
        .cogroup(asked.groupBy("visit", "to_shard", "in_turn"))
        .applyInPandas(compare, "query_row long, query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return (
        candidates.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return nearest(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)
