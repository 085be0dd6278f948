"""Surrogate keys and "first row wins" selection.

``dense_keys`` numbers rows 1..N in a total order without funnelling the data
through one task: a global sort range-partitions the rows, a reliable
checkpoint freezes the sampled range bounds and the row order, per-partition
counts (one row per partition) give each partition its offset, and every row's
key is its offset plus its position inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake import session

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits
_FILTER_BITS = 1 << 27  # a filter of 16 MB, which few wrong rows pass up to some ten million keys


def dense_keys(df: DataFrame, name: str, order_by: list[Column | str]) -> DataFrame:
    """Add ``name`` = 1..N in the order of ``order_by`` (which must be a total order).

    Ties get distinct but arbitrary numbers, so callers order by a unique key.
    """
    spark = df.sparkSession
    session.checkpoint_dir(spark)
    # Not persisted first: a cached sort keeps all shuffle partitions, however small, and takes memory from other tasks.
    ordered = df.orderBy(*order_by).checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    with_pos = ordered.select(
        "*",
        F.shiftright(mid, _POS_BITS).alias("_part"),
        mid.bitwiseAND(F.lit((1 << _POS_BITS) - 1)).alias("_pos"),
    )
    # One row per partition: a size bounded by the partition count, safe to broadcast.
    counts = with_pos.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    keyed = with_pos.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_pos") + 1).cast("long")
    )
    return keyed.select(name, *df.columns)


def row_ids(df: DataFrame, name: str) -> DataFrame:
    """Add a unique (not dense, not ordered) row id, for facts whose key values are open."""
    return df.select(F.monotonically_increasing_id().alias(name), *df.columns)


def keep_first(df: DataFrame, keys: list[str], order_by: list[str], value_cols: list[str]) -> DataFrame:
    """One row per key: the values of the row that comes first in ``order_by``.

    Runs as an aggregation (partial on the map side), so a hot key does not
    gather all its rows in one task the way a window would.
    """
    best = F.min_by(F.struct(*[F.col(c) for c in value_cols]), F.struct(*[F.col(c) for c in order_by]))
    return df.groupBy(*keys).agg(best.alias("_first")).select(
        *keys, *[F.col(f"_first.{c}").alias(c) for c in value_cols]
    )


def rows_with_keys(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """The rows whose ``name`` is among ``keys``, for keys that only a small part of the rows have.

    A bitmap of the keys' hashes is broadcast first.  Its size is bounded however many keys there
    are, and only the rows that pass it are shuffled for the exact join.  ``name`` has the same
    type in both, as equal numbers of different types hash differently.
    """
    spot = F.pmod(F.xxhash64(name), F.lit(_FILTER_BITS))
    bucket, position = F.bitmap_bucket_number(spot), F.bitmap_bit_position(spot)
    filled = keys.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(position).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    passes = (bucket == F.col("_bucket")) & (F.getbit(byte, (position % 8).cast("int")) == 1)
    return rows.join(F.broadcast(filled), passes, "left_semi").join(keys, name, "left_semi")
