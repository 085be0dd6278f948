"""Column expressions used across the warehouse.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Marketplace money arrives in the source currency; reports use the reporting
# currency at this fixed rate.
EXCHANGE_RATE = 20
# Order times are moved this many calendar years into the reporting calendar.
YEAR_SHIFT = 8
MICROS_PER_DAY = 86_400_000_000


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def convert_currency(c: Column | str, rate: int = EXCHANGE_RATE, dtype: T.DataType | None = None) -> Column:
    """Source-currency money to the reporting currency (exact decimal product)."""
    out = col_(c) * F.lit(rate)
    return out.cast(dtype) if dtype is not None else out


def shift_years(c: Column | str, years: int = YEAR_SHIFT) -> Column:
    """Move a timestamp or date by whole calendar years, keeping the time of day.

    29 February lands on 28 February when the target year is not a leap year.
    """
    return col_(c) + F.make_ym_interval(F.lit(years), F.lit(0))


def date_key(c: Column | str) -> Column:
    """``yyyymmdd`` integer key of a date or timestamp; -1 when it is null."""
    d = col_(c)
    return F.coalesce(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int"), F.lit(-1)
    )


def month_key(date_sk: Column | str = "date_sk") -> Column:
    """``yyyymm`` of a ``yyyymmdd`` key; the undated key -1 stays -1."""
    k = col_(date_sk)
    return F.when(k == -1, F.lit(-1)).otherwise(F.floor(k / 100)).cast("int")


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down; null if either is null."""
    micros = F.timestamp_diff("MICROSECOND", col_(start), col_(end))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def late_flag(actual: Column | str, estimated: Column | str) -> Column:
    """True when ``actual`` exceeds ``estimated``; false, never null, when either is missing."""
    return F.coalesce(col_(actual) > col_(estimated), F.lit(False))


def stock_status(closing: Column | str, threshold: Column | int, inclusive: bool, low_label: str) -> Column:
    """'Out of Stock' at zero, ``low_label`` under (or at) the threshold, else 'Healthy'.

    A null stock falls through to 'Healthy'.
    """
    c = col_(closing)
    t = threshold if isinstance(threshold, Column) else F.lit(threshold)
    low = (c <= t) if inclusive else (c < t)
    return F.when(c == 0, "Out of Stock").when(low, low_label).otherwise("Healthy")


# Age bands used across the customer reports: right-closed bins of the clamped
# age.  The last band is labelled '55+' but starts at 56.
AGE_MIN, AGE_MAX = 18, 75
AGE_BANDS = [(18, 25, "18-25"), (26, 35, "26-35"), (36, 45, "36-45"), (46, 55, "46-55"), (56, 75, "55+")]


def clamp_age(age: Column | str) -> Column:
    """Age clamped to 18..75; null stays null (``greatest``/``least`` alone would skip it)."""
    a = col_(age)
    return F.when(a.isNotNull(), F.least(F.greatest(a, F.lit(AGE_MIN)), F.lit(AGE_MAX))).cast("int")


def age_group(clamped_age: Column | str) -> Column:
    a = col_(clamped_age)
    expr = None
    for lo, hi, label in AGE_BANDS:
        cond = (a >= lo) & (a <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(F.lit(None).cast("string"))


def safe_divide(n: Column, d: Column, alt: Column | None = None) -> Column:
    """``n / d`` in double precision; ``alt`` (default null) when ``d`` is null or zero.

    Dividing wide decimals would keep only six decimal places.
    """
    alt = F.lit(None) if alt is None else alt
    return F.when(d.isNull() | (d == 0), alt).otherwise(F.try_divide(n.cast("double"), d.cast("double")))


EARTH_RADIUS_KM = 6371


def distance_km(lat_a: Column | str, lng_a: Column | str, lat_b: Column | str, lng_b: Column | str) -> Column:
    """Great-circle distance of two positions in degrees, in whole kilometres; null if a position is unknown."""
    a, b = F.radians(col_(lat_a)), F.radians(col_(lat_b))
    north, east = F.sin((b - a) / 2), F.sin((F.radians(col_(lng_b)) - F.radians(col_(lng_a))) / 2)
    chord = north * north + F.cos(a) * F.cos(b) * east * east
    return F.round(2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))).cast("int")


def distinct_with_null(c: Column | str) -> Column:
    """Distinct count that counts a null value as one more value, as the model's measures do."""
    x = col_(c)
    return F.count_distinct(x) + F.max(F.when(x.isNull(), 1).otherwise(0))


def month_label(d: Column | str) -> Column:
    """'Mar 2024'."""
    return F.date_format(col_(d), "MMM yyyy")


def month_name(d: Column | str) -> Column:
    """'March'."""
    return F.date_format(col_(d), "MMMM")


def quarter_label(d: Column | str) -> Column:
    """'Qtr 1' .. 'Qtr 4'."""
    return F.concat(F.lit("Qtr "), F.quarter(col_(d)).cast("string"))
