"""Find near-duplicate documents by weighted MinHash signatures of their word shingles.

A document is a multiset of five-word shingles.  For each shingle, Poisson
processes over its weight produce points in time, each in one register of the
signature; the first point of every register makes the signature.  The weight
axis is halved again and again, so a shingle that occurs n times needs only
log n processes, and processes without an early point cost one step.  Two
signatures agree in a register with the probability of the documents' weighted
Jaccard similarity.  Documents that agree in a whole band of registers are
compared shingle by shingle, and those alike are linked into groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.common import keep_rows, read_table, slices, stored, text_or_empty
from martlake.llm.graph import components

SHINGLE = 5
SIMILAR = 0.8
BANDS, ROWS = 32, 6  # a pair of similarity 0.8 shares a band with probability 0.9999
REGISTERS = BANDS * ROWS
SMALL = 8  # in buckets of up to so many documents, all are compared with each other
HUB_ROUNDS = 2  # in larger ones, with one of them in each round; what is then apart is compared in blocks
BLOCK_SHINGLES = 2_000_000  # in a block
# Four standard deviations below the agreement of signatures at a similarity of 0.8.
LEAST_AGREEMENT = SIMILAR - 4 * (SIMILAR * (1 - SIMILAR) / REGISTERS) ** 0.5
_STEP, _PRIME = np.uint64(0x9E3779B97F4A7C15), np.uint64(0x100000001B3)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "replace"))
        return value


_hashes = _WordHashes()


def shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a whole text, as sorted hashes, and how often each occurs.

    A text of fewer than five words is one shingle; a text without words has none.
    """
    if len(_hashes) > 400_000:
        _hashes.clear()
    words = np.fromiter(map(_hashes.__getitem__, text.lower().split()), np.uint64)
    if not len(words):
        return words, np.zeros(0, np.int64)
    if len(words) < SHINGLE:
        words = np.pad(words, (0, SHINGLE - len(words)))
    count = len(words) - SHINGLE + 1
    found = np.zeros(count, np.uint64)
    for k in range(SHINGLE):
        found = found * _PRIME + words[k : k + count]
    return np.unique(_mix(found), return_counts=True)


def signatures(bags: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The signature of each bag of shingles, one row of registers each.  Bags must not be empty."""
    result = np.zeros((len(bags), REGISTERS), np.uint32)
    totals = np.array([weights.sum() for _, weights in bags], np.float64)
    until = REGISTERS * (np.log(REGISTERS) + 4) / totals  # by then nearly all registers have a point
    todo = np.arange(len(bags))
    while len(todo):
        owner = np.repeat(todo, [len(bags[i][0]) for i in todo])
        shingle = np.concatenate([bags[i][0] for i in todo])
        weight = np.concatenate([bags[i][1] for i in todo])
        places, times, values = [], [], []
        low, length = 0, 1
        while len(owner):  # the part of the weight axis from low to low + length
            doc, most, seed = owner, weight, _mix(shingle + np.uint64((low + 1) * int(_STEP) % 2**64))
            time, drawn_so_far = np.zeros(len(doc)), 0
            while len(doc):
                # Several points of each process at once, once few processes go on.
                steps = np.arange(1, 1 + min(256, max(1, 20_000 // len(doc))))
                drawn = _mix(seed[:, None] + (steps + drawn_so_far).astype(np.uint64) * _STEP)
                waits = np.log((drawn >> np.uint64(11)) * 2.0**-53 + 2.0**-54)
                time = time[:, None] - (np.cumsum(waits, 1) if len(steps) > 1 else waits) / length
                early = time < until[doc][:, None]
                point, process = drawn[early], np.nonzero(early)[0]
                more = _mix(point + _STEP)
                register = ((more >> np.uint64(40)) * np.uint64(REGISTERS)) >> np.uint64(24)
                at, when = doc[process] * REGISTERS + register.astype(np.int64), time[early]
                value = (point ^ more).astype(np.uint32)
                if length > 1:  # points above the shingle's weight don't count
                    inside = low + ((more & np.uint64(0xFFFFFF)) * 2.0**-24) * length < most[process]
                    at, when, value = at[inside], when[inside], value[inside]
                places.append(at)
                times.append(when)
                values.append(value)
                goes_on = early[:, -1]
                doc, most, seed, time = doc[goes_on], most[goes_on], seed[goes_on], time[goes_on, -1]
                drawn_so_far += len(steps)
            low, length = low + length, max(low + length, 1)
            above = weight > low
            owner, shingle, weight = owner[above], shingle[above], weight[above]
        place, value = np.concatenate(places), np.concatenate(values)
        latest_first = np.argsort(-np.concatenate(times))
        result.reshape(-1)[place[latest_first]] = value[latest_first]
        filled = np.zeros(result.size, bool)
        filled[place] = True
        todo = todo[~filled.reshape(result.shape)[todo].all(1)]
        until[todo] *= 2
    return result


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    parts = signature.reshape(-1, BANDS, ROWS).astype(np.uint64)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(parts), 1))
    for k in range(ROWS):
        keys = _mix(keys * _PRIME + parts[:, :, k] + _STEP)
    return keys.astype(np.int64)


def overlap(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two bags; 1 if both are empty."""
    if len(a[0]) > len(b[0]):
        a, b = b, a
    at = np.searchsorted(b[0], a[0]).clip(0, max(len(b[0]) - 1, 0))
    both = np.minimum(a[1], b[1][at])[b[0][at] == a[0]].sum() if len(a[0]) else 0
    either = a[1].sum() + b[1].sum() - both
    return float(both / either) if either else 1.0


def _signed(docs: DataFrame) -> DataFrame:
    """Each row's number, id, text hash, digest of its words, number of shingles, band keys, and signature in short."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch["text"].to_pylist()
            digests = [xxhash.xxh3_128_digest(" ".join(t.lower().split()).encode("utf-8", "replace")) for t in texts]
            bags = [shingles(t) for t in texts]
            some = [i for i, bag in enumerate(bags) if len(bag[0])]
            keys: list[np.ndarray | None] = [None] * len(bags)
            signed: list[bytes | None] = [None] * len(bags)
            if some:
                signature = signatures([bags[i] for i in some])
                for i, own, registers in zip(some, band_keys(signature), signature.astype(np.uint8), strict=True):
                    keys[i], signed[i] = own, registers.tobytes()
            yield pa.record_batch(
                [
                    batch["row"],
                    batch["doc_id"],
                    batch["text_hash"],
                    pa.array(digests, pa.binary()),
                    pa.array([int(w.sum()) for _, w in bags], pa.int64()),
                    pa.array(keys, pa.list_(pa.int64())),
                    pa.array(signed, pa.binary()),
                ],
                names=["row", "doc_id", "text_hash", "digest", "total", "keys", "signature"],
            )

    texts = docs.select("doc_id", text_or_empty("text").alias("text")).select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )
    return texts.mapInArrow(
        sign, "row long, doc_id long, text_hash long, digest binary, total long, keys array<long>, signature binary"
    )


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the ``pairs`` (``a``, ``b``) whose ``texts`` are similar, compared shingle by shingle."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bags: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        held = 0
        for batch in slices(batches):
            if held > 3_000_000:  # shingles in memory
                bags.clear()
                held = 0
            for side in ("a", "b"):
                for node, text in zip(batch[side].to_pylist(), batch[f"text_{side}"], strict=True):
                    if node not in bags:
                        bags[node] = shingles(text.as_py())
                        held += len(bags[node][0])
            alike = [
                overlap(bags[a], bags[b]) >= SIMILAR
                for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True)
            ]
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    first = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(first, "a").join(second, "b").mapInArrow(compare, "a long, b long")


def _close_in_size(left: str, right: str) -> Column:
    return F.least(left, right) >= SIMILAR * F.greatest(left, right)


def near_copies(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` with its group of near copies.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Two
    documents are linked when the weighted Jaccard similarity of their five-word
    shingles is at least 0.8, and a group is all that links connect.  Rows with
    the same words are one group from the start, so copies are never paired;
    null, empty and blank texts are copies of each other.  ``class_id`` is the
    smallest ``doc_id`` of the group, whose row is ``kept``, and null only if
    all its ids are.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = stored(spark, _signed(docs))
    # Of rows with the same words, one stands for all.
    nodes = stored(
        spark, rows.groupBy("digest").agg(F.min("row").alias("node")).select(F.col("digest").alias("words"), "node")
    )
    keys = rows.join(nodes, F.col("row") == F.col("node"), "left_semi").select(
        F.col("row").alias("node"), "total", F.explode("keys").alias("bucket")
    )
    shared = keys.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = stored(spark, keys.join(shared, "bucket"))

    few = members.where(F.col("members") <= SMALL)
    other = few.select("bucket", F.col("node").alias("b"), F.col("total").alias("total_b"))
    pairs = few.join(other, "bucket").where((F.col("node") < F.col("b")) & _close_in_size("total", "total_b"))
    pairs = pairs.select(F.col("node").alias("a"), "b")
    many = members.where(F.col("members") > SMALL)

    # The rows are found again by id and text, as row numbers may differ between scans.
    wanted = rows.join(members.select(F.col("node").alias("row")).distinct(), "row").select(
        F.col("row").alias("node"), F.col("doc_id").alias("own_id"), "text_hash"
    )
    text = text_or_empty("text")
    texts = docs.select("doc_id", text.alias("text")).join(
        wanted, F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.xxhash64("text") == F.col("text_hash"))
    )
    texts = stored(spark, texts.select("node", "text").dropDuplicates(["node"]))

    links = stored(spark, _linked(pairs.unionByName(_to_hubs(many, 0)).distinct(), texts))
    groups = stored(spark, components(links))
    for round_ in range(1, HUB_ROUNDS + 1):
        apart = stored(spark, _still_apart(many, groups))
        if apart.isEmpty():
            break
        last = round_ == HUB_ROUNDS
        found = _linked_in_blocks(apart, rows, texts) if last else _linked(_to_hubs(apart, round_), texts)
        links = stored(spark, links.unionByName(found))
        groups = stored(spark, components(links))

    grouped = (
        rows.join(nodes, F.col("digest") == F.col("words"))
        .drop("keys", "words", "digest", "signature")
        .join(groups, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("doc_id"), F.col("row").alias("row"))
    least = grouped.groupBy("component").agg(F.min(order).alias("first"), F.count("*").alias("class_size"))
    return grouped.join(least, "component").select(
        "doc_id",
        F.col("first.doc_id").alias("class_id"),
        "class_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_hash",
    )


def _to_hubs(members: DataFrame, round_: int) -> DataFrame:
    """Pairs of each member of a bucket with one of them, another one each round."""
    chance = F.struct(F.lit(0) if not round_ else F.xxhash64("node", "bucket", F.lit(round_)), "node", "total")
    hubs = members.groupBy("bucket").agg(F.min(chance).alias("hub"))
    pairs = members.join(hubs, "bucket").where(
        (F.col("node") != F.col("hub.node")) & _close_in_size("total", "hub.total")
    )
    return pairs.select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b")).distinct()


def _still_apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of buckets that hold more than one group, with their group."""
    placed = members.drop("component").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = (
        placed.groupBy("bucket")
        .agg(F.min("component").alias("least"), F.max("component").alias("most"))
        .where("least != most")
    )
    return placed.join(apart.select("bucket"), "bucket")


def _linked_in_blocks(members: DataFrame, rows: DataFrame, texts: DataFrame) -> DataFrame:
    """All links between members of one bucket that are in different groups.

    A bucket is dealt into shards of bounded size, and each pair of shards is a
    block.  In a block, signatures are compared all at once, and texts where
    the signatures agree nearly as much as those of linked documents do.
    """
    shards = members.groupBy(F.col("bucket").alias("of")).agg(
        F.ceil(F.sum("total") / BLOCK_SHINGLES).cast("int").alias("shards")
    )
    signed = rows.select(F.col("row").alias("node"), "keys", "signature")
    dealt = (
        members.join(shards, F.col("bucket") == F.col("of"))
        .withColumn("shard", F.pmod(F.xxhash64("node"), "shards").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
        .select("bucket", "node", "component", "total", "shard", F.least("shard", "other").alias("i"), F.greatest("shard", "other").alias("j"))
        .join(signed, "node")
        .join(texts, "node")
    )

    def compare(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        bucket, i, j = key
        bags = dict[int, tuple[np.ndarray, np.ndarray]]()
        text = dict(zip(block["node"], block["text"], strict=True))
        registers = np.frombuffer(b"".join(block["signature"]), np.uint8).reshape(len(block), REGISTERS)
        keys = np.stack(block["keys"].to_numpy())
        node, component, total, shard = (block[c].to_numpy() for c in ("node", "component", "total", "shard"))
        right = np.flatnonzero(shard == j)
        found = []
        for left in np.flatnonzero(shard == i):
            ratio = total[left] / total[right]
            other = right[(component[right] != component[left]) & (ratio >= SIMILAR) & (ratio <= 1 / SIMILAR)]
            if i == j:
                other = other[node[other] > node[left]]
            agree = np.count_nonzero(registers[other] == registers[left], axis=1)
            other = other[agree >= LEAST_AGREEMENT * REGISTERS]
            # A pair that meets in several buckets is compared in the first.
            other = other[keys[left][np.argmax(keys[other] == keys[left], axis=1)] == bucket] if len(other) else other
            for k in (left, *other):
                if node[k] not in bags and len(other):
                    bags[node[k]] = shingles(text[node[k]])
            found += [(node[left], node[k]) for k in other if overlap(bags[node[left]], bags[node[k]]) >= SIMILAR]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return dealt.groupBy("bucket", "i", "j").applyInPandas(compare, "a long, b long")


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near copies, and all its columns."""
    kept = near_copies(docs).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash"))
    return keep_rows(docs, kept)


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its group of near copies and whether it is the one that stays."""
    return near_copies(read_table(spark, source_dir, "documents")).drop("text_hash")
