"""The semantic model's measures at any grain: ``measures_by(star, measures, by, filters)``.

The vocabulary is fixed: a set of named attributes (calendar, customer profile,
product and category, seller location) and a set of named measures over the
sales lines.  Each call filters the lines, left-joins only the dimensions its
attributes need (lines without a match fall into the null group, as the
model's relationships do), groups once and aggregates; non-additive measures
are recomputed at the requested grain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.functions import columns as C
from martlake.operators.timeintel import prior_year_dates
from martlake.plans.facts import seller_keys
from martlake.plans.lines import calendar, product_categories
from martlake.plans.measures import combine_rows
from martlake.plans.star import Star

D38_2 = T.DecimalType(38, 2)

# attribute name -> (source, column in that source)
ATTRIBUTES = {
    "full_date": ("date", "full_date"),
    "year": ("date", "year"),
    "quarter": ("date", "quarter"),
    "month": ("date", "month"),
    "city": ("customer", "city"),
    "customer_segment": ("customer", "customer_segment"),
    "loyalty_tier": ("customer", "loyalty_tier"),
    "age_group": ("customer", "age_group"),
    "gender": ("customer", "gender"),
    "income_segment": ("customer", "income_segment"),
    "preferred_channel": ("customer", "preferred_channel"),
    "sku": ("product", "sku"),
    "brand": ("product", "brand"),
    "collection": ("product", "collection"),
    "supplier": ("product", "supplier"),
    "category": ("category", "category_name_english"),
    "raw_category": ("category", "category_name"),
    "seller_state": ("seller", "state"),
    "person": ("person", "customer_unique_id"),
}

BASE_MEASURES = {
    "gross_revenue": lambda: F.sum("gross_sales").cast(D38_2),
    "net_revenue": lambda: F.sum("net_sales").cast(D38_2),
    "total_orders": lambda: F.count_distinct("order_id"),
    "total_units": lambda: F.sum("quantity").cast("long"),
    "gross_profit": lambda: F.sum("profit").cast(D38_2),
    "customers": lambda: C.distinct_with_null("customer_sk"),
}

# Ratios of base measures, recomputed from the group's own totals.
DERIVED_MEASURES = {
    "average_order_value": (("net_revenue", "total_orders"), lambda n, o: C.safe_divide(n, o, F.lit(0))),
    "profit_margin": (("gross_profit", "net_revenue"), lambda p, n: C.safe_divide(p, n, F.lit(0))),
    "average_selling_price": (("net_revenue", "total_units"), lambda n, u: C.safe_divide(n, u)),
    "purchase_frequency": (("total_orders", "customers"), lambda o, c: C.safe_divide(o, c, F.lit(0))),
}

MEASURES = [
    *BASE_MEASURES, *DERIVED_MEASURES, "repeat_customers", "return_rate",
    "ytd_revenue", "mtd_revenue", "revenue_ly", "revenue_yoy",
]

# The returns fact is filtered only through the calendar and the customer (its
# product relationship is inactive), so product, category and seller
# attributes reach only the orders in the denominator of the return rate.
RETURN_SOURCES = ("date", "customer", "person")


def _attribute_frame(star: Star, source: str) -> tuple[str, DataFrame]:
    """(join key on the lines, frame of that key and the source's attributes)."""
    if source == "date":
        return "date_sk", calendar(star).select("date_sk", "full_date", "year", "quarter", "month")
    if source == "customer":
        cols = sorted({c for s, c in ATTRIBUTES.values() if s == "customer"})
        return "customer_sk", star["dim_customer"].select("customer_sk", *cols)
    if source == "product":
        return "product_sk", star["dim_product"].select("product_sk", "sku", "brand", "collection", "supplier")
    if source == "category":
        return "product_sk", product_categories(star)
    if source == "seller":
        keys = seller_keys(star.tables, star.raw["sellers"]).join(
            star["dim_geography"].select("geography_sk", "state"), "geography_sk", "left"
        )
        return "seller_sk", keys.select("seller_sk", "state")
    if source == "person":
        persons = star["dim_customer"].select("customer_sk", "customer_id").join(
            star.raw["customers"].select("customer_id", "customer_unique_id"), "customer_id", "left"
        )
        return "customer_sk", persons.select("customer_sk", "customer_unique_id")
    raise ValueError(source)


def _with_attributes(star: Star, rows: DataFrame, sources: set[str]) -> DataFrame:
    """Left-join the named attribute sources to fact rows (misses fall into the null group)."""
    for source in sorted(sources):
        key, frame = _attribute_frame(star, source)
        attrs = [a for a in ATTRIBUTES if ATTRIBUTES[a][0] == source]
        rows = rows.join(frame.select(key, *[F.col(ATTRIBUTES[a][1]).alias(a) for a in attrs]), key, "left")
    return rows


def _filter(attr: str, spec) -> Column:
    c = F.col(attr)
    if isinstance(spec, tuple):
        lo, hi = spec
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (c >= F.lit(lo))
        if hi is not None:
            cond = cond & (c < F.lit(hi))
        return cond
    return c.isin(list(spec))


DATE_ATTRIBUTES = ("full_date", "year", "quarter", "month")
TIME_MEASURES = ("ytd_revenue", "mtd_revenue", "revenue_ly", "revenue_yoy")


def _merge(left: DataFrame, right: DataFrame, by: list[str], how: str) -> DataFrame:
    """Join two per-group results on the grouping attributes, null-safely (the null group is a group)."""
    if not by:
        return combine_rows([left, right], [*left.columns, *[c for c in right.columns if c not in left.columns]])
    r = right.select(*[F.col(b).alias(f"_r_{b}") for b in by], *[c for c in right.columns if c not in by])
    j = left.join(r, [F.col(b).eqNullSafe(F.col(f"_r_{b}")) for b in by], how)
    keys = [F.coalesce(F.col(b), F.col(f"_r_{b}")).alias(b) for b in by]
    return j.select(*keys, *[c for c in j.columns if c not in by and not c.startswith("_r_")])


def _time_measures(
    star: Star, wanted: list[str], by: list[str], filters: dict, lines: DataFrame
) -> list[DataFrame]:
    """Year-to-date, month-to-date and last-year revenue for each group.

    The date filters and date attributes of the group select calendar days; a
    small map from each group to its contributing days (the same days a year
    earlier, or 1 January / the 1st of the month through the last selected
    day) is joined to daily totals of the lines that pass the other filters.
    The fact is therefore summed once per day and group, never windowed.
    """
    date_by = [b for b in by if b in DATE_ATTRIBUTES]
    other_by = [b for b in by if b not in DATE_ATTRIBUTES]
    cal = calendar(star).select("date_sk", *DATE_ATTRIBUTES)
    selected = cal
    for attr, spec in filters.items():
        if attr in DATE_ATTRIBUTES:
            selected = selected.where(_filter(attr, spec))
    other = lines
    for attr, spec in filters.items():
        if attr not in DATE_ATTRIBUTES:
            other = other.where(_filter(attr, spec))
    daily = (
        other.join(cal.select("date_sk", F.col("full_date").alias("_day")), "date_sk", "inner")
        .groupBy(*other_by, "_day")
        .agg(F.sum("net_sales").alias("_net"))
    )
    days = cal.select(F.col("full_date").alias("_day"))
    maps = {}
    if "revenue_ly" in wanted or "revenue_yoy" in wanted:
        prior = prior_year_dates(selected.select("full_date", *date_by), cal, date_by)
        maps["revenue_ly"] = prior.withColumnRenamed("prior_date", "_day")
    last = selected.groupBy(*date_by).agg(F.max("full_date").alias("_last"))
    if "ytd_revenue" in wanted:
        maps["ytd_revenue"] = last.join(
            days, (F.year("_day") == F.year("_last")) & (F.col("_day") <= F.col("_last")), "inner"
        ).drop("_last")
    if "mtd_revenue" in wanted:
        maps["mtd_revenue"] = last.join(
            days,
            (F.year("_day") == F.year("_last")) & (F.month("_day") == F.month("_last")) & (F.col("_day") <= F.col("_last")),
            "inner",
        ).drop("_last")
    results = []
    for name, day_map in maps.items():
        results.append(
            day_map.join(daily, "_day", "inner")
            .groupBy(*date_by, *other_by)
            .agg(F.sum("_net").cast(D38_2).alias(name))
            .select(*by, name)
        )
    return results


def _return_rows(star: Star, by: list[str], filters: dict) -> tuple[DataFrame, list[str]]:
    """Return rows per group of the attributes that filter the returns fact."""
    reach = {ATTRIBUTES[a][0] for a in [*by, *filters] if ATTRIBUTES[a][0] in RETURN_SOURCES}
    rows = _with_attributes(star, star["fact_returns"], reach)
    for attr, spec in filters.items():
        if ATTRIBUTES[attr][0] in RETURN_SOURCES:
            rows = rows.where(_filter(attr, spec))
    keys = [b for b in by if ATTRIBUTES[b][0] in RETURN_SOURCES]
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_returns")), keys


def measures_by(
    star: Star, measures: list[str], by: list[str] = (), filters: dict | None = None
) -> DataFrame:
    """Named measures per combination of the ``by`` attributes, over lines passing ``filters``.

    ``filters`` maps an attribute to a list of allowed values or to a
    ``(low, high)`` half-open range (either bound may be None).  Groups appear
    when they have lines or a non-null time measure; with no ``by`` the result
    is one row.  ``ytd_revenue`` and ``mtd_revenue`` run to the last selected
    calendar day (with no date filter that is the calendar's last day), and
    ``revenue_ly`` covers the selected days a year earlier.
    """
    filters = dict(filters or {})
    unknown = [a for a in [*by, *filters] if a not in ATTRIBUTES] + [m for m in measures if m not in MEASURES]
    if unknown:
        raise ValueError(f"unknown attributes or measures: {unknown}")
    lines = star["fact_sales"]
    time_wanted = [m for m in measures if m in TIME_MEASURES]
    if time_wanted:
        # Time measures replace the date filter with their own days, so they
        # start from lines carrying only the non-date attributes.
        plain = _with_attributes(star, lines, {ATTRIBUTES[a][0] for a in [*by, *filters] if a not in DATE_ATTRIBUTES})
        timed = _time_measures(star, time_wanted, list(by), filters, plain)
    sources = {ATTRIBUTES[a][0] for a in [*by, *filters]}
    if "repeat_customers" in measures:
        sources.add("person")
    lines = _with_attributes(star, lines, sources)
    for attr, spec in filters.items():
        lines = lines.where(_filter(attr, spec))

    needed = set(m for m in measures if m in BASE_MEASURES)
    for m in measures:
        if m in DERIVED_MEASURES:
            needed.update(DERIVED_MEASURES[m][0])
    if "revenue_yoy" in measures:
        needed.add("net_revenue")
    if "return_rate" in measures:
        needed.add("total_orders")
    aggs = [BASE_MEASURES[m]().alias(m) for m in BASE_MEASURES if m in needed]
    if aggs:
        out = lines.groupBy(*by).agg(*aggs)
    else:
        out = lines.select(*by).distinct()
    if "repeat_customers" in measures:
        per_person = lines.groupBy(*by, "person").agg(F.count_distinct("order_id").alias("_orders"))
        repeat = per_person.groupBy(*by).agg(F.count_if(F.col("_orders") > 1).alias("repeat_customers"))
        out = _merge(out, repeat, list(by), "left")
    if time_wanted:
        for t in timed:
            out = _merge(out, t, list(by), "full_outer")
    if "return_rate" in measures:
        returns, keys = _return_rows(star, list(by), filters)
        if keys:
            out = _merge(out, returns, keys, "left")
        else:
            # Returns are not split by any requested attribute: every group shares the total.
            total = returns.agg(F.sum("_returns").alias("_returns"), F.lit(1).alias("_k"))
            out = out.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k", "left").drop("_k")
    derived = {
        m: DERIVED_MEASURES[m][1](*[F.col(x) for x in DERIVED_MEASURES[m][0]]).cast("double")
        for m in measures
        if m in DERIVED_MEASURES
    }
    if "return_rate" in measures:
        derived["return_rate"] = C.safe_divide(F.coalesce(F.col("_returns"), F.lit(0)), F.col("total_orders")).cast("double")
    if "revenue_yoy" in measures:
        ly = F.col("revenue_ly")
        derived["revenue_yoy"] = C.safe_divide(F.coalesce(F.col("net_revenue"), F.lit(0)) - ly, ly).cast("double")
    cols = [F.col(b) for b in by] + [derived[m].alias(m) if m in derived else F.col(m) for m in measures]
    return out.select(*cols)
