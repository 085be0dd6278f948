"""Dashboard queries: the table behind each visual, under its page's saved filter.

Three pages, each with a saved filter:

* overview: lines dated in the calendar with year <= 2025;
* sales: lines dated 2022-12-20 <= full_date < 2027-03-07;
* customer: lines whose customer's profile city is exactly 'Delhi' (no date filter).

``month`` is the month number, so years are pooled.  "Category" is the English
category name reached through the product → category bridge; lines whose
product or translation is unknown form one null category that competes like
any other.  Top-N filters keep ties.

Every query also takes a star under the user's own filters, as
:func:`martlake.plans.filters.filtered` gives it; these add to the saved filter.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.functions import columns as C
from martlake.operators.reporting import keep_members, slice_range, slice_values, sort_by, top_members, with_total
from martlake.plans.lines import calendar, dated_lines, product_categories, with_category, with_customer
from martlake.plans.measures import prior_year_revenue
from martlake.plans.star import Star

D38_2 = T.DecimalType(38, 2)

OVERVIEW_MAX_YEAR = 2025
SALES_RANGE = (dt.date(2022, 12, 20), dt.date(2027, 3, 7))  # start inclusive, end exclusive
CUSTOMER_CITY = "Delhi"


def _money(c: str | Column) -> Column:
    return F.sum(c).cast(D38_2)


def _orders() -> Column:
    return F.count_distinct("order_id")


# ---- page filters -------------------------------------------------------------


def on_chosen_days(star: Star, rows: DataFrame) -> DataFrame:
    """``rows`` (with the calendar's columns) on the days that the user's filters choose."""
    if star.days is None:
        return rows
    chosen = calendar(star).where(star.days).select("full_date")
    return rows.join(chosen, "full_date", "left_semi")


def overview_calendar(star: Star) -> DataFrame:
    return on_chosen_days(star, calendar(star).where(F.col("year") <= OVERVIEW_MAX_YEAR))


def overview_lines(star: Star) -> DataFrame:
    return on_chosen_days(star, slice_range(dated_lines(star), "year", hi=OVERVIEW_MAX_YEAR, hi_inclusive=True))


def sales_calendar(star: Star) -> DataFrame:
    lo, hi = SALES_RANGE
    return on_chosen_days(star, calendar(star).where((F.col("full_date") >= F.lit(lo)) & (F.col("full_date") < F.lit(hi))))


def sales_page_lines(star: Star) -> DataFrame:
    lo, hi = SALES_RANGE
    return on_chosen_days(star, slice_range(dated_lines(star), "full_date", lo, hi))


def customer_page_lines(star: Star, cols: list[str]) -> DataFrame:
    """Lines of customers whose profile city is the saved city (all dates, undated too, unless days are chosen)."""
    cust = slice_values(star["dim_customer"], "city", [CUSTOMER_CITY]).select(
        "customer_sk", *[c for c in cols if c != "customer_sk"]
    )
    lines = star["fact_sales"] if star.days is None else on_chosen_days(star, dated_lines(star))
    return lines.join(cust, "customer_sk", "inner")


def _revenue_to_date(star: Star) -> tuple[DataFrame, Column]:
    """The overview's lines, and net sales from January to the last chosen day for those lines that count there.

    Where the user chooses days, lines from January on take part too, with ``on_page`` false.
    """
    if star.days is None:
        return overview_lines(star).withColumn("on_page", F.lit(True)), F.when(F.col("year") == OVERVIEW_MAX_YEAR, F.col("net_sales"))
    last = overview_calendar(star).agg(F.max("full_date")).first()[0] or dt.date(1, 1, 1)
    to_date = F.col("full_date").between(dt.date(last.year, 1, 1), last)
    page = overview_calendar(star).select("full_date", F.lit(True).alias("on_page"))
    lines = dated_lines(star).join(page, "full_date", "left").withColumn("on_page", F.coalesce("on_page", F.lit(False)))
    return lines.where(F.col("on_page") | to_date), F.when(to_date, F.col("net_sales"))


def _on_page(column: str) -> Column:
    return F.when(F.col("on_page"), F.col(column))


# ---- overview page ------------------------------------------------------------------


def overview_kpis(star: Star) -> DataFrame:
    """Net revenue, orders, profit, units and year-to-date revenue at the last selected date."""
    lines, to_date = _revenue_to_date(star)
    return lines.agg(
        _money(_on_page("net_sales")).alias("net_revenue"),
        F.count_distinct(_on_page("order_id")).alias("total_orders"),
        _money(_on_page("profit")).alias("gross_profit"),
        _money(to_date).alias("ytd_revenue"),
        F.sum(_on_page("quantity")).cast("long").alias("total_units"),
    )


def overview_revenue_yoy(star: Star) -> DataFrame:
    """Gross revenue per month number with the year-over-year change of net revenue."""
    cur = overview_lines(star).groupBy("month").agg(
        _money("gross_sales").alias("gross_revenue"), F.sum("net_sales").alias("_cur")
    )
    selected = overview_calendar(star).select("full_date", "month")
    ly = prior_year_revenue(star, selected, ["month"])
    j = cur.join(ly, "month", "full_outer")
    c = F.coalesce(F.col("_cur"), F.lit(0))
    yoy = C.safe_divide(c - F.col("revenue_ly"), F.col("revenue_ly")).cast("double")
    out = j.select("month", "gross_revenue", yoy.alias("revenue_yoy"))
    return sort_by(
        out.where(F.col("gross_revenue").isNotNull() | F.col("revenue_yoy").isNotNull()),
        desc=["gross_revenue"],
        asc=["month"],
    )


def overview_profit_customers(star: Star) -> DataFrame:
    return sort_by(
        overview_lines(star).groupBy("month").agg(
        _money("profit").alias("gross_profit"), C.distinct_with_null("customer_sk").alias("customers")
    ),
        desc=["gross_profit"],
        asc=["month"],
    )


def _per_product(lines: DataFrame, star: Star, measure: str) -> DataFrame:
    """Sum ``measure`` per product first, then attach the product's raw and English category.

    The fact is reduced to one row per product before it meets the category
    bridge, so the join never shuffles the lines themselves.
    """
    per_product = lines.groupBy("product_sk").agg(F.sum(measure).alias("_v"))
    return per_product.join(product_categories(star), "product_sk", "left")


def overview_top_categories(star: Star, n: int = 5) -> DataFrame:
    per_product = _per_product(overview_lines(star), star, "gross_sales")
    totals = per_product.groupBy(F.col("category_name_english").alias("category")).agg(
        F.sum("_v").alias("gross_revenue")
    )
    top = top_members(totals, "category", "gross_revenue", n)
    return sort_by(
        top.select("category", F.col("gross_revenue").cast(D38_2).alias("gross_revenue")),
        desc=["gross_revenue"],
        asc=["category"],
    )


def overview_category_units(star: Star, n: int = 10) -> DataFrame:
    """Units per English category, for lines whose raw category name ranks in the top ``n`` by units."""
    per_product = _per_product(overview_lines(star), star, "quantity")
    per_raw = per_product.groupBy("category_name").agg(F.sum("_v").alias("_units"))
    top = top_members(per_raw, "category_name", "_units", n).select("category_name")
    kept = keep_members(per_product, top, "category_name")
    return kept.groupBy(F.col("category_name_english").alias("category")).agg(
        F.sum("_v").cast("long").alias("total_units")
    )


def overview_city_revenue(star: Star) -> DataFrame:
    per_customer = overview_lines(star).groupBy("customer_sk").agg(F.sum("net_sales").alias("net_sales"))
    lines = with_customer(per_customer, star, ["city"])
    return lines.groupBy("city").agg(_money("net_sales").alias("net_revenue"))


def overview_category_table(star: Star) -> DataFrame:
    """Per English category, plus a recomputed total row: revenue, profit, orders, units, YTD."""
    lines, to_date = _revenue_to_date(star)
    lines = with_category(lines, star).withColumnRenamed("category_name_english", "category")
    measures = [
        _money(_on_page("net_sales")).alias("net_revenue"),
        _money(_on_page("profit")).alias("gross_profit"),
        F.count_distinct(_on_page("order_id")).alias("total_orders"),
        F.sum(_on_page("quantity")).cast("long").alias("total_units"),
        _money(to_date).alias("ytd_revenue"),
    ]
    return sort_by(with_total(lines, ["category"], measures), desc=[], asc=["is_total", "category"])


# ---- sales page -------------------------------------------------------------------------


def sales_kpis(star: Star) -> DataFrame:
    lines = sales_page_lines(star)
    base = lines.agg(
        _money("gross_sales").alias("gross_revenue"),
        _orders().alias("total_orders"),
        F.sum("quantity").cast("long").alias("total_units"),
        F.lit(1).alias("_k"),
    )
    selected = sales_calendar(star).select("full_date", F.lit(1).alias("_k"))
    ly = prior_year_revenue(star, selected, ["_k"])
    return base.join(ly, "_k", "left").select("gross_revenue", "revenue_ly", "total_orders", "total_units")


def sales_orders_customers(star: Star) -> DataFrame:
    return sort_by(
        sales_page_lines(star).groupBy("month").agg(
        _orders().alias("total_orders"), C.distinct_with_null("customer_sk").alias("customers")
    ),
        desc=["total_orders"],
        asc=["month"],
    )


def sales_vs_last_year(star: Star) -> DataFrame:
    cur = sales_page_lines(star).groupBy("month").agg(_money("net_sales").alias("net_revenue"))
    selected = sales_calendar(star).select("full_date", "month")
    ly = prior_year_revenue(star, selected, ["month"])
    j = cur.join(ly, "month", "full_outer")
    return sort_by(
        j.where(F.col("net_revenue").isNotNull() | F.col("revenue_ly").isNotNull()).select(
        "month", "net_revenue", "revenue_ly"
    ),
        desc=["net_revenue"],
        asc=["month"],
    )


def sales_category_income(star: Star, n: int = 10) -> DataFrame:
    # Reduce the lines to (product, customer) sums before attaching categories and income segments.
    pairs = sales_page_lines(star).groupBy("product_sk", "customer_sk").agg(
        F.sum("gross_sales").alias("gross_sales"), F.sum("quantity").alias("quantity")
    )
    lines = with_customer(with_category(pairs, star), star, ["income_segment"])
    lines = lines.withColumnRenamed("category_name_english", "category")
    totals = lines.groupBy("category").agg(F.sum("gross_sales").alias("_gross"))
    top = top_members(totals, "category", "_gross", n).select("category")
    kept = keep_members(lines, top, "category")
    return sort_by(
        kept.groupBy("category", "income_segment").agg(F.sum("quantity").cast("long").alias("total_units")),
        desc=["total_units"],
        asc=["category", "income_segment"],
    )


def sales_segment_loyalty(star: Star) -> DataFrame:
    lines = with_customer(sales_page_lines(star), star, ["customer_segment", "loyalty_tier"])
    return with_total(
        lines,
        ["customer_segment", "loyalty_tier"],
        [
            F.sum("quantity").cast("long").alias("total_units"),
            _orders().alias("total_orders"),
            _money("net_sales").alias("net_revenue"),
            _money("profit").alias("gross_profit"),
        ],
    )


# ---- customer page ---------------------------------------------------------------------


def customer_kpis(star: Star) -> DataFrame:
    lines = customer_page_lines(star, [])
    g = lines.agg(
        F.count_distinct("customer_sk").alias("customers"),
        F.sum("net_sales").alias("_net"),
        F.sum("profit").cast(D38_2).alias("gross_profit"),
        _orders().alias("total_orders"),
    )
    return g.select(
        "customers",
        F.when(F.col("total_orders") > 0, F.col("_net") / F.col("total_orders"))
        .otherwise(0)
        .cast("double")
        .alias("average_order_value"),
        "gross_profit",
        "total_orders",
    )


def customer_age_loyalty(star: Star) -> DataFrame:
    lines = customer_page_lines(star, ["age_group", "loyalty_tier"])
    return sort_by(
        lines.groupBy("age_group", "loyalty_tier").agg(F.count_distinct("customer_sk").alias("customers")),
        desc=["customers"],
        asc=["age_group", "loyalty_tier"],
    )


def customer_channel_income(star: Star) -> DataFrame:
    lines = customer_page_lines(star, ["preferred_channel", "income_segment"])
    return sort_by(
        lines.groupBy("preferred_channel", "income_segment").agg(_orders().alias("total_orders")),
        desc=["total_orders"],
        asc=["preferred_channel", "income_segment"],
    )


def customer_segment_revenue(star: Star) -> DataFrame:
    lines = customer_page_lines(star, ["customer_segment"])
    return sort_by(
        lines.groupBy("customer_segment").agg(_money("net_sales").alias("net_revenue")),
        desc=["net_revenue"],
        asc=["customer_segment"],
    )


def customer_segment_counts(star: Star) -> DataFrame:
    lines = customer_page_lines(star, ["customer_segment"])
    return sort_by(
        lines.groupBy("customer_segment").agg(F.count_distinct("customer_sk").alias("customers")),
        desc=["customers"],
        asc=["customer_segment"],
    )


def customer_segment_gender(star: Star) -> DataFrame:
    lines = customer_page_lines(star, ["customer_segment", "gender"])
    return with_total(
        lines,
        ["customer_segment", "gender"],
        [
            F.count_distinct("customer_sk").alias("customers"),
            _money("net_sales").alias("net_revenue"),
            _money("profit").alias("gross_profit"),
        ],
    )


# ---- slicers -------------------------------------------------------------------------------

# The list slicers of the pages, in the order in which ``selected`` names them.
SLICERS = ["city", "segment", "supplier", "category"]


def _sliced(page: str, orders: DataFrame, slicers: list[str]) -> DataFrame:
    """One page's headline figures for every choice of every subset of its slicers."""
    subsets = [list(c) for n in range(len(slicers) + 1) for c in combinations(slicers, n)]
    figures = orders.groupingSets(subsets, *slicers).agg(
        _money("net_sales").alias("net_revenue"),
        _money("profit").alias("gross_profit"),
        _orders().alias("total_orders"),
        F.sum("quantity").cast("long").alias("total_units"),
        C.distinct_with_null("customer_sk").cast("long").alias("customers"),
        # grouping() tells a slicer that isn't selected from the choice of lines without a value.
        F.concat_ws(",", *[F.when(F.grouping(s) == 0, F.lit(s)) for s in slicers]).alias("selected"),
    )
    return figures.select(
        F.lit(page).alias("page"),
        "selected",
        *[F.col(s) if s in slicers else F.lit(None).cast("string").alias(s) for s in SLICERS],
        "net_revenue",
        "gross_profit",
        "total_orders",
        "total_units",
        "customers",
    )


def dashboard_slices(star: Star) -> DataFrame:
    """Headline figures of each page for every choice its list slicers allow, alone and combined.

    Lines are summed per order and product, or per order, before the slicers'
    attributes are joined and the subsets multiply the rows.
    """

    def summed(lines: DataFrame, *keys: str) -> DataFrame:
        return lines.groupBy("order_id", "customer_sk", *keys).agg(
            *[F.sum(c).alias(c) for c in ("net_sales", "profit", "quantity")]
        )

    def by_customer(lines: DataFrame) -> DataFrame:
        return with_customer(summed(lines), star, ["city", "customer_segment"]).withColumnRenamed(
            "customer_segment", "segment"
        )

    suppliers = star["dim_product"].select("product_sk", "supplier")
    products = with_category(summed(sales_page_lines(star), "product_sk"), star).join(suppliers, "product_sk", "left")
    return (
        _sliced("overview", by_customer(overview_lines(star)), ["city"])
        .unionByName(_sliced("sales", products.withColumnRenamed("category_name_english", "category"), ["supplier", "category"]))
        .unionByName(_sliced("customer", by_customer(star["fact_sales"]), ["city", "segment"]))
    )



# The visuals of each page by their fields; those with equal fields show the same groups.
VISUALS = {
    "overview": [["month"], ["category"], ["city"]],
    "sales": [["month"], ["category", "income_segment"], ["customer_segment", "loyalty_tier"]],
    "customer": [
        ["age_group", "loyalty_tier"], ["preferred_channel", "income_segment"], ["customer_segment"], ["customer_segment", "gender"],
    ],
}


def _shared_figures(page: str, lines: DataFrame) -> DataFrame:
    """Figures over the lines that two groups of different visuals share, once with either of them as the clicked one."""
    visuals = VISUALS[page]
    fields = list(dict.fromkeys(f for v in visuals for f in v))
    pairs = {tuple(f for f in fields if f in a + b): (a, b) for a, b in combinations(visuals, 2)}
    figures = lines.groupingSets([list(p) for p in pairs], *fields).agg(
        _money("net_sales").alias("net_revenue"),
        _money("profit").alias("gross_profit"),
        _orders().alias("total_orders"),
        F.sum("quantity").cast("long").alias("total_units"),
        C.distinct_with_null("customer_sk").cast("long").alias("customers"),
        F.concat_ws(",", *[F.when(F.grouping(f) == 0, F.lit(f)) for f in fields]).alias("pair"),
    )

    def side(role: str, visual: list[str]) -> list[Column]:
        second = F.col(visual[1]).cast("string") if len(visual) > 1 else F.lit(None).cast("string")
        return [F.lit(",".join(visual)).alias(role), F.col(visual[0]).cast("string").alias(f"{role}_1"), second.alias(f"{role}_2")]

    both_ways = F.coalesce(
        *[
            F.when(F.col("pair") == ",".join(p), F.array(*[F.struct(*side("clicked", x), *side("shown", y)) for x, y in ((a, b), (b, a))]))
            for p, (a, b) in pairs.items()
        ]
    )
    return figures.withColumn("click", F.explode(both_ways)).select(
        F.lit(page).alias("page"), "click.*", "net_revenue", "gross_profit", "total_orders", "total_units", "customers"
    )


def dashboard_cross_filter(star: Star) -> DataFrame:
    """What every other visual of a page shows after a click on one group of one visual, for all clicks.

    Lines are summed per order, customer and product before attributes are joined and the pairs of visuals multiply them.
    """
    sums = [F.sum(c).alias(c) for c in ("net_sales", "profit", "quantity")]

    def placed(lines: DataFrame, *keys: str) -> DataFrame:
        held = lines.groupBy("order_id", "customer_sk", *keys).agg(*sums)
        return with_category(held, star).withColumnRenamed("category_name_english", "category") if "product_sk" in keys else held

    profile = sorted({f for visuals in VISUALS.values() for v in visuals for f in v} - {"month", "category"})
    overview = with_customer(placed(overview_lines(star), "month", "product_sk"), star, ["city"])
    sales = with_customer(placed(sales_page_lines(star), "month", "product_sk"), star, [c for c in profile if c != "city"])
    customer = customer_page_lines(star, [c for c in profile if c != "city"])
    return (
        _shared_figures("overview", overview)
        .unionByName(_shared_figures("sales", sales))
        .unionByName(_shared_figures("customer", customer))
    )


def slicer_domains(star: Star) -> DataFrame:
    """The values each list slicer offers (null included) and the bounds of each range slicer."""

    def listed(name: str, df: DataFrame, col: str) -> DataFrame:
        return df.select(
            F.lit(name).alias("slicer"), F.lit(None).cast("string").alias("bound"), F.col(col).cast("string").alias("value")
        ).distinct()

    cal = star["dim_date"]
    bounds = cal.agg(
        F.min("year").cast("string").alias("ymin"),
        F.max("year").cast("string").alias("ymax"),
        F.date_format(F.min("full_date"), "yyyy-MM-dd").alias("dmin"),
        F.date_format(F.max("full_date"), "yyyy-MM-dd").alias("dmax"),
    )
    ranges = bounds.select(
        F.explode(
            F.array(
                F.struct(F.lit("year").alias("slicer"), F.lit("min").alias("bound"), F.col("ymin").alias("value")),
                F.struct(F.lit("year").alias("slicer"), F.lit("max").alias("bound"), F.col("ymax").alias("value")),
                F.struct(F.lit("date").alias("slicer"), F.lit("min").alias("bound"), F.col("dmin").alias("value")),
                F.struct(F.lit("date").alias("slicer"), F.lit("max").alias("bound"), F.col("dmax").alias("value")),
            )
        ).alias("s")
    ).select("s.*")
    parts = [
        listed("customer_city", star["dim_customer"], "city"),
        listed("customer_segment", star["dim_customer"], "customer_segment"),
        listed("supplier", star["dim_product"], "supplier"),
        listed("category", star["dim_category"], "category_name_english"),
        ranges,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
