"""Pack tokenized documents into as few training sequences of fixed length as possible.

Documents are tokenized whole and closed with an end token; only those longer
than a sequence are cut.  The pieces are dealt evenly over packing groups.  A
group is packed longest piece first: each piece joins the open sequence that
leaves the smallest sum, over all gaps, of the squared number of open sequences
with that gap, and a new sequence opens only when the piece fits nowhere.
Keeping those counts even keeps a gap in stock for whatever comes next, so a
group ends within a sequence or two of the least possible number.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.common import read_table, slices, stored, text_or_empty
from martlake.llm.wordids import word_ids

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
END_ID = 1


def token_pieces(
    docs: DataFrame, capacity: int = 4096, tokenizer: str | None = None, end_id: int = END_ID, keep_ids: bool = False
) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens: where it starts, its length and checksum.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    text counts as empty and yields the end token alone.  Repeated rows and
    null ids are pieces like any other.  With ``keep_ids`` the token ids come
    along in ``ids``, as little-endian unsigned 32-bit integers.
    """
    end = end_id.to_bytes(4, "little")
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = word_ids(tokenizer)
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True):
                ids = lookup.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), part))
            columns = list(zip(*rows, strict=True))[: len(names)]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=False)], names=names)

    chosen = docs.select(F.col("doc_id").cast("long"), text_or_empty("text").alias("text"))
    return chosen.mapInArrow(cut, PIECES + ", ids binary" * keep_ids)


def fill_sequences(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and the offset in it of each piece, by the sum-of-squares rule."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    count = np.zeros(capacity + 1, np.int64)  # open sequences by gap
    members: list[list[int]] = [[] for _ in range(capacity + 1)]
    opened = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        # Using gap g lowers count[g] by one and raises count[g - size] by one, which
        # changes the sum of squares by 2 * (count[g - size] - count[g]) + 2.
        before, after = count[size:], count[: capacity + 1 - size]
        change = np.where(before > 0, 2 * (after - before) + 2, np.iinfo(np.int64).max)
        if before[0]:
            change[0] = 1 - 2 * before[0]  # a full sequence leaves the count
        gap = size + int(change.argmin())
        if count[gap]:
            sequence[i] = members[gap].pop()
            count[gap] -= 1
        else:
            gap, sequence[i] = capacity, opened
            opened += 1
        offset[i] = capacity - gap
        if gap > size:
            members[gap - size].append(int(sequence[i]))
            count[gap - size] += 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = 4096, group_rows: int = 50_000) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each, sequences being gapless from 0.

    ``pieces`` needs a ``length`` between 1 and ``capacity``.  Groups hold about
    ``group_rows`` pieces each, whatever the keys, so no task grows with the
    input.  Pass a stored table: it is counted first.  An empty table gives no rows.
    """
    groups = max(1, -(-pieces.count() // group_rows))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = list(frames)
        if own:
            group = pd.concat(own, ignore_index=True)
            sequence, offset = fill_sequences(group["length"].to_numpy(np.int64), capacity)
            yield group.assign(sequence_id=(TaskContext.get().partitionId() << 32) + sequence, offset=offset)

    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields]
    return pieces.repartition(groups).mapInPandas(place, ", ".join([*columns, "sequence_id long", "offset long"]))


def packed_documents(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs`` into sequences of 4096 tokens, one row per piece."""
    return pack(stored(spark, token_pieces(docs, tokenizer=tokenizer)))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return packed_documents(spark, read_table(spark, source_dir, "documents"))
