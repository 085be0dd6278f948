"""Plan properties: no Python in any report plan, and scans read only the columns they need."""

import pytest

from martlake import catalog
from martlake.plans.summaries import sales_yearly

REPORTS = [
    "executive_daily", "customer_profile_value", "product_performance", "inventory_risk", "sales_daily",
    "sales_monthly", "sales_yearly", "top_products", "customer_ltv", "customer_retention", "region_sales",
    "inventory_health", "shipping_performance", "marketing_roi", "category_sales", "return_analysis",
    "cohort_analysis", "cohort_analysis_every_month", "headline_measures", "ytd_mtd_revenue",
    "revenue_vs_prior_year", "overview_kpis", "overview_revenue_yoy", "overview_profit_customers",
    "overview_top_categories", "overview_category_units", "overview_city_revenue", "overview_category_table",
    "sales_kpis", "sales_orders_customers", "sales_vs_last_year", "sales_category_income",
    "sales_segment_loyalty", "customer_kpis", "customer_age_loyalty", "customer_channel_income",
    "customer_segment_revenue", "customer_segment_counts", "customer_segment_gender", "slicer_domains",
    "approx_monthly_buyers", "approx_median_price", "product_pricing", "units_sold", "order_main_payment",
    "foreign_key_violations", "key_violations", "type_violations", "warehouse_validation",
]


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_in_plan(spark, sf001, name):
    df = getattr(catalog, name)(spark, sf001)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "PythonUDF" not in plan and "pythonUDF" not in plan


def test_page_filter_prunes_fact_months(spark, sf001):
    df = catalog.overview_kpis(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "fact_sales" in line and "PartitionFilters" in line]
    assert scans and all("dynamicpruningexpression(month_key" in line for line in scans), plan
