"""Report-shaping operators: slicer filters, top-N members, member filters and total rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def slice_values(df: DataFrame, attr: str, values: list) -> DataFrame:
    """Keep rows whose attribute is one of ``values`` (exact, case-sensitive; null never matches)."""
    return df.where(F.col(attr).isin(values))


def slice_range(
    df: DataFrame, attr: str, lo: dt.date | int | None = None, hi: dt.date | int | None = None, hi_inclusive: bool = False
) -> DataFrame:
    """Keep rows with ``lo <= attr`` and ``attr < hi`` (or ``<= hi`` when inclusive); a missing bound is open."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(attr) >= F.lit(lo))
    if hi is not None:
        cond = cond & ((F.col(attr) <= F.lit(hi)) if hi_inclusive else (F.col(attr) < F.lit(hi)))
    return df.where(cond)


def top_members(totals: DataFrame, key: str, measure: str, n: int) -> DataFrame:
    """Members whose rank by ``measure`` (descending, ties sharing a rank) is at most ``n``.

    ``totals`` holds one row per member (already aggregated), so the ranking
    window sees only the members, never the lines; the members come from a
    bounded lookup (categories), which keeps this single window small.
    """
    w = Window.orderBy(F.col(measure).desc_nulls_last())
    return totals.select(key, measure, F.rank().over(w).alias("_rank")).where(F.col("_rank") <= n).drop("_rank")


def keep_members(df: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Semi join on ``key`` where a null key is a member like any other value."""
    return df.join(members, df[key].eqNullSafe(members[key]), "left_semi")


def with_total(df: DataFrame, keys: list[str], measures: list[Column]) -> DataFrame:
    """Rows per key combination plus one total row recomputed over all rows, flagged ``is_total``.

    Grouping sets compute both levels in one aggregation; distinct counts in
    the total are recomputed, not summed.  Without any row, only the total row is left.
    """
    g = df.groupingSets([keys, []], *keys).agg(*measures, F.grouping_id().alias("_gid"))
    rest = [c for c in g.columns if c not in keys and c != "_gid"]
    rows = g.select(*keys, (F.col("_gid") != 0).alias("is_total"), *rest)
    # Grouping sets give no total over no rows, an aggregation without keys does.
    total = df.where(F.lit(False)).agg(*measures)
    nothing = [F.lit(None).cast(g.schema[k].dataType).alias(k) for k in keys]
    total = total.select(*nothing, F.lit(True).alias("is_total"), *rest)
    return rows.unionByName(total.join(rows.where("is_total").select("is_total"), "is_total", "left_anti"))


def sort_by(df: DataFrame, desc: list[str] = (), asc: list[str] = ()) -> DataFrame:
    """The visual's order: measures descending (nulls last), then labels ascending as a tie-break."""
    return df.orderBy(*[F.col(c).desc_nulls_last() for c in desc], *[F.col(c).asc_nulls_first() for c in asc])
