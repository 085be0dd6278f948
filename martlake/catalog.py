"""Runnable reports and jobs, each a function of (spark, source_dir).

``source_dir`` is the folder holding the raw feeds (one Parquet file per feed).
Report functions read the star built from those feeds (built once per Spark
application and reused while the feeds are unchanged) and return a
DataFrame.  Job functions also write their tables under the output root (see
:mod:`martlake.session`) and return a report of what they wrote.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martlake import session
from martlake.plans import attributes as A
from martlake.plans import dashboards as B
from martlake.plans import dimensions as D
from martlake.plans import erp as E
from martlake.plans import forecast as FC
from martlake.plans import jobs as J
from martlake.plans import measures as M
from martlake.plans import operations as O
from martlake.plans import persons as P
from martlake.plans import places as PL
from martlake.plans import quality as Q
from martlake.plans import scorecards as SC
from martlake.plans import summaries as R
from martlake.plans.filters import Choice, filtered
from martlake.plans.star import ORDER_DIMENSIONS, etl_root, load_star, source_fingerprint
from martlake.sources import sinks
from martlake.sources.raw import feed_path, read_feed, read_raw
from martlake.sources.schemas import DIMENSIONS, STAR_TABLES
from martlake.streaming import orders as S

DATABASE = "martlake"
Filters = dict[str, Choice] | None  # field of the model -> the user's choice


def _star(spark: SparkSession, source_dir: str, *tables: str):
    """The star with at least the named tables and what they need, or with all tables."""
    return load_star(spark, source_dir, tables=tables or STAR_TABLES)


def _page(spark: SparkSession, source_dir: str, filters: Filters):
    """The star as a dashboard page sees it; filters can name fields of any dimension."""
    return filtered(_star(spark, source_dir, *DIMENSIONS, "fact_sales"), filters)


def _feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_feed(spark, source_dir, name)


def _job_dir(spark: SparkSession, source_dir: str, job: str) -> str:
    """A stable output folder per job, input and code version, so reruns replace rather than add."""
    build = f"{source_fingerprint(spark, source_dir)}-{session.code_version()}"
    return session.join(session.output_root(spark), job, build)


def _table_dir(spark: SparkSession, *names: str) -> str:
    """The lasting place of published tables, whatever feeds they were made from."""
    return session.join(session.output_root(spark), *names)


def _source_id(spark: SparkSession, source_dir: str) -> str:
    return f"{source_dir}:{source_fingerprint(spark, source_dir)}:{session.code_version()}"


def _summary(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Replace one summary table and return it."""
    path = sinks.publish(R.SUMMARIES[name](_star(spark, source_dir, R.SUMMARY_FACTS.get(name, "fact_sales"))), _table_dir(spark, "reporting", name))
    return spark.read.parquet(path)


def warehouse_table(spark: SparkSession, name: str) -> DataFrame:
    """The current version of a published warehouse table, found by its name alone."""
    return spark.sql(_select_statement(spark, name))


def _select_statement(spark: SparkSession, name: str) -> str:
    folder = _table_dir(spark, "warehouse", name)
    if name == J.PRODUCT_TABLE:
        statement = J.product_store(spark, folder).select_statement(name)
    else:
        table, path = sinks.read_current(spark, folder), sinks.current_version(spark, folder)
        statement = path and f"SELECT {', '.join(table.columns)} FROM parquet.`{path}`"
    if not statement:
        raise LookupError(f"no warehouse table {name!r} is published")
    return statement


def register_warehouse(spark: SparkSession, names: list[str]) -> None:
    """Let SQL find the current version of each warehouse table as ``martlake.<name>``; call it again after a rebuild."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")
    for name in names:
        spark.sql(f"CREATE OR REPLACE VIEW {DATABASE}.{name} AS {_select_statement(spark, name)}")


# ---- ingest, ETL and loads ---------------------------------------------------------


def raw_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, columns and distinct rows of each raw feed read with its declared schema."""
    return J.raw_ingest(spark, source_dir)


def star_schema_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the full ETL into its own folder and report the rows of each star table."""
    return J.star_schema_build(spark, source_dir, etl_root(spark, source_dir))


def warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the seventeen star tables into the warehouse folder (restartable, idempotent)."""
    star = _star(spark, source_dir)
    return J.warehouse_load(star.tables | star.partitioned, _table_dir(spark, "warehouse"), _source_id(spark, source_dir))


def semantic_model_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the warehouse up to date, then import every table of the dashboards' model by its name, and count it.

    The tables can then be queried in SQL as ``martlake.<name>``.
    """
    warehouse_load(spark, source_dir)
    customer_mapping(spark, source_dir)
    names = [*STAR_TABLES, "customer_mapping"]
    register_warehouse(spark, names)
    return J.import_tables({name: spark.table(f"{DATABASE}.{name}") for name in names})


def reporting_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the thirteen reporting summary tables and report their row counts."""
    star = _star(spark, source_dir)
    return J.reporting_refresh(star, _table_dir(spark, "reporting"))


def product_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the product change feed to the product dimension, kept as the warehouse table ``products``, and return it."""
    dim, changes = _star(spark, source_dir, "dim_product")["dim_product"], _feed(spark, source_dir, "product_changes")
    base = f"{source_dir}:{session.file_fingerprint(spark, feed_path(source_dir, 'products', 'parquet'))}:{session.code_version()}"
    return J.product_upsert(dim, changes, _table_dir(spark, "warehouse", J.PRODUCT_TABLE), base)


def product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each product's master data, published as a table of its own."""
    products, changes = (_feed(spark, source_dir, name) for name in ("products", "product_changes"))
    return J.product_history(products, changes, _table_dir(spark, "warehouse", "product_history"))


def data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null profile of the seventeen star tables, also written as a timestamped JSON report."""
    star = _star(spark, source_dir)
    return J.data_quality_report(star.tables, _job_dir(spark, source_dir, "quality_reports"))


def raw_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null profile of the twelve raw feeds as received, also written as a timestamped JSON report."""
    return J.raw_null_profile(spark, source_dir, _job_dir(spark, source_dir, "raw_profiles"))


def clean_and_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write de-duplicated feeds (product categories filled) and reconcile the row counts."""
    return J.clean_and_reconcile(spark, source_dir, _job_dir(spark, source_dir, "cleaned"))


def fact_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the facts partitioned by month and sorted for access; report rows per partition."""
    star = _star(spark, source_dir)
    return J.fact_layout(star.tables, _job_dir(spark, source_dir, "fact_layout"))


def warehouse_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts, control totals and null-key counts of the star."""
    return Q.warehouse_validation(_star(spark, source_dir).tables)


def _stream_source(spark: SparkSession, source_dir: str, feed: str) -> S.StreamSource:
    """A feed as a stream: all part files of its folder, or its single file."""
    name = f"{feed}.parquet"
    if session.is_dir(spark, session.join(source_dir, name)):
        return S.StreamSource(session.join(source_dir, name), files_per_batch=None)
    return S.StreamSource(source_dir, name, files_per_batch=None)


def _stream_dir(spark: SparkSession, source_dir: str, job: str) -> str:
    """The lasting place of a streaming job's progress and output for one source folder.

    New files in a feed's folder are new input.  A feed that is a single file is
    one delivery; when another file takes its place, the job starts anew.
    """
    feeds = [session.join(source_dir, f"{feed}.parquet") for feed in ("shop_orders", "order_items")]
    single = [session.file_fingerprint(spark, feed) for feed in feeds if not session.is_dir(spark, feed)]
    name = hashlib.sha1("|".join([source_dir.rstrip("/"), *single]).encode()).hexdigest()[:16]
    return _table_dir(spark, "streams", name, f"{job}-{S.STATE_VERSION}")


def _stream_lines(spark: SparkSession, source_dir: str) -> str:
    return S.ingest_sales_stream(
        spark,
        _stream_source(spark, source_dir, "shop_orders"),
        _stream_source(spark, source_dir, "order_items"),
        _stream_dir(spark, source_dir, "order_lines"),
    )


def order_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest orders and lines as streams into the sales fact (exactly once, resumable)."""
    lines = spark.read.parquet(_stream_lines(spark, source_dir))
    star = _star(spark, source_dir, *ORDER_DIMENSIONS)
    return S.sales_lines(lines, star.raw, star.tables)


def streaming_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily orders, revenue and profit kept current from the sales-line stream."""
    star = _star(spark, source_dir, *ORDER_DIMENSIONS)
    lines, target = _stream_lines(spark, source_dir), _stream_dir(spark, source_dir, "daily_revenue")
    S.maintain_daily_revenue(spark, lines, target, star.raw, star.tables)
    return S.daily_revenue_table(spark, target, star["dim_date"])


# ---- dimensions -------------------------------------------------------------------


def dim_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per zip prefix with the city and state of its first stored geolocation row."""
    return _star(spark, source_dir, "dim_geography")["dim_geography"]


def dim_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category names with their English names."""
    return _star(spark, source_dir, "dim_category")["dim_category"]


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per catalog product with its ERP master attributes."""
    return _star(spark, source_dir, "dim_product")["dim_product"]


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per customer account with profile, age band and signup date."""
    return _star(spark, source_dir, "dim_customer")["dim_customer"]


def dim_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surrogate key and seller id for every seller."""
    return _star(spark, source_dir, "dim_seller")["dim_seller"]


def dim_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouses seen in the inventory feed."""
    return _star(spark, source_dir, "dim_warehouse")["dim_warehouse"]


def dim_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per marketing campaign with its attributes and dates."""
    return _star(spark, source_dir, "dim_campaign")["dim_campaign"]


def dim_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per distinct payment type."""
    return _star(spark, source_dir, "dim_payment")["dim_payment"]


def dim_shipping(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per distinct reported (carrier, shipping method) pair."""
    return _star(spark, source_dir, "dim_shipping")["dim_shipping"]


def date_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-year calendars spanning campaign start/end, product launch and customer signup dates."""
    star = _star(spark, source_dir, "dim_customer")
    camp = star.raw["marketing_campaigns"]
    return D.date_hierarchy(
        spark,
        {
            "campaign_start": camp.select("start_date"),
            "campaign_end": camp.select("end_date"),
            "product_launch": star.raw["products"].select("launch_date"),
            "customer_signup": star["dim_customer"].select("signup_date"),
        },
    )


def customer_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer account mapped to the person behind it, written as its own table."""
    mapping = D.customer_mapping(_feed(spark, source_dir, "customers"))
    path = sinks.publish(mapping, _table_dir(spark, "warehouse", "customer_mapping"))
    return spark.read.parquet(path)


def product_category_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product's raw and English category name."""
    return D.product_category_bridge(_feed(spark, source_dir, "products"), _feed(spark, source_dir, "category_translation"))


# ---- facts ---------------------------------------------------------------------


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines with converted money, economics, shifted dates, delivery days and keys."""
    return _star(spark, source_dir, "fact_sales")["fact_sales"]


def fact_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inventory snapshot rows with keys, a balanced ledger and stock value."""
    return _star(spark, source_dir, "fact_inventory")["fact_inventory"]


def fact_marketing(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per campaign, dated at its start, with total spend and derived rates."""
    return _star(spark, source_dir, "fact_marketing")["fact_marketing"]


def fact_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines of cancelled orders, refunded at their net sales."""
    return _star(spark, source_dir, "fact_returns")["fact_returns"]


def fact_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews of existing orders with score, sentiment and message length."""
    return _star(spark, source_dir, "fact_reviews")["fact_reviews"]


def fact_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments of existing orders in the reporting currency."""
    return _star(spark, source_dir, "fact_payments")["fact_payments"]


def fact_shipping(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per sales line with carrier, method, costs, days and late flag."""
    return _star(spark, source_dir, "fact_shipping")["fact_shipping"]


# ---- ERP derivations ---------------------------------------------------------------


def order_main_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's largest payment (ties to the lowest sequence) and its payment count."""
    return E.order_main_payment(_feed(spark, source_dir, "order_payments"))


def product_pricing(spark: SparkSession, source_dir: str) -> DataFrame:
    """List price and cost from each product's exact median sold price."""
    return E.product_pricing(_feed(spark, source_dir, "products"), _feed(spark, source_dir, "order_items"))


def approx_median_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median selling price per product from a bounded quantile sketch."""
    return E.approx_median_price(_feed(spark, source_dir, "order_items"))


def units_sold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines per catalog product, zero when never sold."""
    return E.units_sold(_feed(spark, source_dir, "products"), _feed(spark, source_dir, "order_items"))


def stock_rollforward(spark: SparkSession, source_dir: str) -> DataFrame:
    """A balanced stock ledger for each inventory snapshot row."""
    return E.stock_rollforward(_feed(spark, source_dir, "inventory_snapshots"))


def inventory_valuation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock value at product cost and a reorder flag per snapshot row."""
    return E.inventory_valuation(_feed(spark, source_dir, "inventory_snapshots"), _feed(spark, source_dir, "products"))


def customer_age_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clamped age and age band per customer."""
    return E.customer_age_bands(_feed(spark, source_dir, "customers"))


def customer_first_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """First shifted purchase, signup date and order count per customer."""
    return E.customer_first_order(_feed(spark, source_dir, "customers"), _feed(spark, source_dir, "shop_orders"))


def campaign_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Length, total spend, CTR, conversion rate, ROAS and CPA per campaign."""
    return E.campaign_kpis(_feed(spark, source_dir, "marketing_campaigns"))


# ---- views and summaries -------------------------------------------------------------


def executive_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily gross and net revenue, profit, orders and units."""
    return R.executive_daily(_star(spark, source_dir, "fact_sales"))


def customer_profile_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buying customers' profile labels, stored value estimate, purchases and realised value."""
    return R.customer_profile_value(_star(spark, source_dir, "fact_sales"))


def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, revenue, profit and mean line margin per SKU, brand and collection."""
    return R.product_performance(_star(spark, source_dir, "fact_sales"))


def inventory_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest-snapshot stock rows with a low-stock flag below 50 units."""
    return R.inventory_risk(_star(spark, source_dir, "fact_inventory"))


def sales_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, revenue and profit per calendar day."""
    return _summary(spark, source_dir, "sales_daily")


def sales_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, revenue and profit per calendar month."""
    return _summary(spark, source_dir, "sales_monthly")


def sales_yearly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue per calendar year."""
    return _summary(spark, source_dir, "sales_yearly")


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and revenue for every sold product."""
    return _summary(spark, source_dir, "top_products")


def customer_ltv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases and lifetime revenue per customer with loyalty tier."""
    return _summary(spark, source_dir, "customer_ltv")


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly new versus returning customers."""
    return _summary(spark, source_dir, "customer_retention")


def region_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue per seller state."""
    return _summary(spark, source_dir, "region_sales")


def inventory_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest-snapshot stock rows with a low-stock flag below 10 units."""
    return _summary(spark, source_dir, "inventory_health")


def shipping_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average delivery days and late deliveries per carrier."""
    return _summary(spark, source_dir, "shipping_performance")


def marketing_roi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend, revenue and return on ad spend per campaign."""
    return _summary(spark, source_dir, "marketing_roi")


def category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per product collection."""
    return _summary(spark, source_dir, "category_sales")


def return_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returned lines and refunds per product."""
    return _summary(spark, source_dir, "return_analysis")


def cohort_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retained customers by first-purchase cohort and months since."""
    return _summary(spark, source_dir, "cohort_analysis")


def cohort_analysis_every_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retained customers where every active month acts as a cohort."""
    return R.cohort_analysis_every_month(_star(spark, source_dir, "fact_sales"))


# ---- measures ------------------------------------------------------------------------------


def headline_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-store measures in one row."""
    return M.headline_measures(_star(spark, source_dir, "fact_sales", "fact_returns"))


def ytd_mtd_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-to-date and month-to-date revenue per calendar month."""
    return M.ytd_mtd_revenue(_star(spark, source_dir, "fact_sales"))


def revenue_vs_prior_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue beside the same month a year earlier."""
    return M.revenue_vs_prior_year(_star(spark, source_dir, "fact_sales"))


def approx_monthly_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and approximate distinct buyers per month."""
    return M.approx_monthly_buyers(_star(spark, source_dir, "fact_sales"))


# ---- dashboards ----------------------------------------------------------------------------


def overview_kpis(spark: SparkSession, source_dir: str, filters: Filters = None) -> DataFrame:
    """Overview headline cards."""
    return B.overview_kpis(_page(spark, source_dir, filters))


def overview_revenue_yoy(spark: SparkSession, source_dir: str, filters: Filters = None) -> DataFrame:
    """Gross revenue and year-over-year change per month number."""
    return B.overview_revenue_yoy(_page(spark, source_dir, filters))


def overview_profit_customers(spark: SparkSession, source_dir: str, filters: Filters = None) -> DataFrame:
    """Profit and customers per month number."""
    return B.overview_profit_customers(_page(spark, source_dir, filters))


def overview_top_categories(spark: SparkSession, source_dir: str, filters: Filters = None) -> DataFrame:
    """Top five English categories by gross revenue (ties kept)."""
    return B.overview_top_categories(_page(spark, source_dir, filters))


def overview_category_units(spark: SparkSession, source_dir: str, filters: Filters = None) -> DataFrame:
    """Units per English category for the ten best-selling raw category names."""
    return B.overview_category_units(_page(spark, source_dir, filters))


def overview_city_revenue(spark: SparkSession, source_dir: str, filters: Filters = None) -> DataFrame:
    """Net revenue per customer profile city."""
    return B.overview_city_revenue(_page(spark, source_dir, filters))


def overview_category_table(spark: SparkSession, source_dir: str, filters: Filters = None) -> DataFrame:
    """Per-category revenue table with a recomputed total row."""
    return B.overview_category_table(_page(spark, source_dir, filters))


def sales_kpis(spark: SparkSession, source_dir: str, filters: Filters = None) -> DataFrame:
    """Sales page headline cards with prior-year revenue."""
    return B.sales_kpis(_page(spark, source_dir, filters))


def sales_orders_customers(spark: SparkSession, source_dir: str, filters: Filters = None) -> DataFrame:
    """Orders and customers per month number on the sales page."""
    return B.sales_orders_customers(_page(spark, source_dir, filters))


def sales_vs_last_year(spark: SparkSession, source_dir: str, filters: Filters = None) -> DataFrame:
    """Net revenue per month number against the same dates a year earlier."""
    return B.sales_vs_last_year(_page(spark, source_dir, filters))


def sales_category_income(spark: SparkSession, source_dir: str, filters: Filters = None) -> DataFrame:
    """Units per category and income segment for the top ten categories."""
    return B.sales_category_income(_page(spark, source_dir, filters))


def sales_segment_loyalty(spark: SparkSession, source_dir: str, filters: Filters = None) -> DataFrame:
    """Units, orders, revenue and profit per segment and loyalty tier, with a total row."""
    return B.sales_segment_loyalty(_page(spark, source_dir, filters))


def customer_kpis(spark: SparkSession, source_dir: str, filters: Filters = None) -> DataFrame:
    """Customer page headline cards for the saved city."""
    return B.customer_kpis(_page(spark, source_dir, filters))


def customer_age_loyalty(spark: SparkSession, source_dir: str, filters: Filters = None) -> DataFrame:
    """Customers per age band and loyalty tier in the saved city."""
    return B.customer_age_loyalty(_page(spark, source_dir, filters))


def customer_channel_income(spark: SparkSession, source_dir: str, filters: Filters = None) -> DataFrame:
    """Orders per preferred channel and income segment in the saved city."""
    return B.customer_channel_income(_page(spark, source_dir, filters))


def customer_segment_revenue(spark: SparkSession, source_dir: str, filters: Filters = None) -> DataFrame:
    """Net revenue per customer segment in the saved city."""
    return B.customer_segment_revenue(_page(spark, source_dir, filters))


def customer_segment_counts(spark: SparkSession, source_dir: str, filters: Filters = None) -> DataFrame:
    """Customers per customer segment in the saved city."""
    return B.customer_segment_counts(_page(spark, source_dir, filters))


def customer_segment_gender(spark: SparkSession, source_dir: str, filters: Filters = None) -> DataFrame:
    """Customers, revenue and profit per segment and gender in the saved city, with a total row."""
    return B.customer_segment_gender(_page(spark, source_dir, filters))


def slicer_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """The choices of each dashboard slicer."""
    return B.slicer_domains(_star(spark, source_dir, *DIMENSIONS))


def dashboard_slices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures of each page for every choice of its list slicers, alone and combined."""
    return B.dashboard_slices(_star(spark, source_dir, "fact_sales"))


def dashboard_cross_filter(spark: SparkSession, source_dir: str, filters: Filters = None) -> DataFrame:
    """What the other visuals of a page show after a click on a group of one, for every click."""
    return B.dashboard_cross_filter(_page(spark, source_dir, filters))


def measures_by_attribute(spark: SparkSession, source_dir: str, attributes: Sequence[str] = A.ATTRIBUTES) -> DataFrame:
    """All sixteen measures per month and value of each of the named attributes."""
    return A.measures_by_attribute(_star(spark, source_dir, *DIMENSIONS, "fact_sales", "fact_returns"), list(attributes))


# ---- persons ---------------------------------------------------------------------------


def person_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """New and returning persons per month."""
    return P.person_retention(_star(spark, source_dir, "fact_sales"))


def person_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons of each first-purchase month who buy again so many months later."""
    return P.person_cohorts(_star(spark, source_dir, "fact_sales"))


def customer_repeat_rate_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each first-purchase month's persons who order again within 90 days."""
    return P.repeat_rate_by_cohort(_star(spark, source_dir, "fact_sales"))


def acquisition_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Marketing spend per month for each person who bought for the first time."""
    return P.acquisition_cost(_star(spark, source_dir, "fact_sales"))


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and revenue scores of every person."""
    return P.customer_rfm(_star(spark, source_dir, "fact_sales"))


def active_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact number of persons who bought on each day and in the 7, 30 and 365 days up to it."""
    return P.active_buyers(_star(spark, source_dir, "fact_sales"))


def person_record(spark: SparkSession, source_dir: str) -> DataFrame:
    """One record per person with all accounts and orders, written so that one person is found quickly."""
    return P.write_person_records(read_raw(spark, source_dir), _table_dir(spark, "service", "person_record"))


# ---- operations ---------------------------------------------------------------------------


def fill_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of what was ordered was shipped, per month."""
    return O.fill_rate(_star(spark, source_dir, "fact_sales"), _feed(spark, source_dir, "shipments"))


def return_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returned lines, refunds and days to return per supplier and reason."""
    return O.return_reasons(_star(spark, source_dir, "fact_returns"), _feed(spark, source_dir, "return_details"))


def basket_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products bought together, and how much more often than by chance."""
    return O.basket_pairs(_feed(spark, source_dir, "shop_orders"), _feed(spark, source_dir, "order_items"))


def campaign_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shop's revenue while each campaign ran and before it, beside what the campaign claims."""
    return O.campaign_uplift(_star(spark, source_dir, "fact_sales"))


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units that each category will sell in the next 28 days, with a test on the last 28."""
    return FC.demand_forecast(_star(spark, source_dir, "fact_sales"))


# ---- places -------------------------------------------------------------------------------


def geography_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    """One clean city, state and position per zip prefix, written as a table of its own."""
    feeds = (_feed(spark, source_dir, name) for name in ("geolocation", "customers", "sellers"))
    return spark.read.parquet(sinks.publish(PL.geography_directory(*feeds), _table_dir(spark, "warehouse", "geography_directory")))


def shipping_lanes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distance, freight, delivery time and lateness per pair of seller and customer state."""
    return PL.shipping_lanes(_star(spark, source_dir, "fact_shipping"), geography_directory(spark, source_dir))


def stock_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which warehouse sends how many units of a product to which other."""
    return PL.stock_transfers(*(_feed(spark, source_dir, name) for name in ("inventory_snapshots", "warehouses")))


# ---- checks ----------------------------------------------------------------------------


def foreign_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose non-null key has no dimension row, per foreign-key reference."""
    return Q.foreign_key_violations(_star(spark, source_dir).tables)


def key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null, duplicate and conflicting declared keys of the raw feeds."""
    return Q.key_violations(read_raw(spark, source_dir))


def type_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Star rows breaking declared NOT NULL, text length or decimal range rules."""
    return Q.type_violations(_star(spark, source_dir).tables)



# ---- scorecards ------------------------------------------------------------------------------


def seller_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, orders, revenue and late deliveries per seller."""
    return SC.seller_performance(_star(spark, source_dir, "fact_sales", "fact_shipping"))


def payment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments, orders, value and instalments per month and payment method."""
    return SC.payment_mix(_star(spark, source_dir, "fact_payments"))


def review_scores_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews, mean score and low-score share per English category."""
    return SC.review_scores_by_category(_star(spark, source_dir, "fact_reviews"))


def category_margin_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue, profit and margin per month and English category."""
    return SC.category_margin_trend(_star(spark, source_dir, "fact_sales"))


def delivery_promise_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered lines and the share delivered by the estimate per month, carrier and method."""
    return SC.delivery_promise_accuracy(_star(spark, source_dir, "fact_shipping"))


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each order's lines cost against what was paid for it."""
    return SC.payment_reconciliation(
        *(_feed(spark, source_dir, name) for name in ("shop_orders", "order_items", "order_payments"))
    )


def seller_review_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean review score per seller, reached through the reviewed orders' lines."""
    return SC.seller_review_scores(
        *(_feed(spark, source_dir, name) for name in ("order_reviews", "shop_orders", "order_items"))
    )


def inventory_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock-out rate and inventory turnover per warehouse and snapshot date."""
    return SC.inventory_kpis(_feed(spark, source_dir, "inventory_snapshots"), _feed(spark, source_dir, "products"))
