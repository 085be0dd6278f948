"""Time intelligence over a day-grain calendar.

Measures such as "last year" and "year to date" are computed by joining small
date maps (built from the calendar, at most one row per day and group) to daily
totals, so the fact itself is aggregated once per day and never windowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def prior_year_dates(selected: DataFrame, calendar: DataFrame, groups: list[str]) -> DataFrame:
    """Map each group's selected dates to the same dates a year earlier.

    ``selected`` has ``full_date`` and the group columns.  Each date moves back
    one calendar year (29 February becomes 28 February); when a group selects
    both 27 and 28 February of a year, 29 February of the year before is added
    if it exists.  Dates outside ``calendar`` fall away.  Returns distinct
    (groups..., prior_date).
    """
    moved = selected.select(*groups, F.add_months("full_date", -12).alias("prior_date"))
    feb = selected.where((F.month("full_date") == 2) & F.dayofmonth("full_date").isin(27, 28))
    both = feb.groupBy(*groups, F.year("full_date").alias("_y")).agg(
        F.count_distinct(F.dayofmonth("full_date")).alias("_d")
    )
    # The day after 28 February of the year before is 29 February only in leap years.
    leap = (
        both.where(F.col("_d") == 2)
        .select(*groups, F.date_add(F.make_date(F.col("_y") - 1, F.lit(2), F.lit(28)), 1).alias("prior_date"))
        .where(F.month("prior_date") == 2)
    )
    days = calendar.select(F.col("full_date").alias("prior_date"))
    return moved.unionByName(leap).join(days, "prior_date", "inner").distinct()


