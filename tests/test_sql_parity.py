"""Every query that has reference SQL must return the same rows as DuckDB running that SQL.

The queries run on the smallest generated tables and on the odd tables, which carry nulls,
repeated rows and repeated keys.
"""

import os

import pytest

from orderlens.plans import jobs, mended, runs, sql, upsert
from tests.compare import diff


def analysis_after_cleaning(spark, data_dir):
    runs.cleaning_run(spark, data_dir)
    return runs.analysis_run(spark, data_dir)


CASES = [
    ("clean_customers", runs.clean_customers_table, sql.CLEAN_CUSTOMERS_SQL),
    ("clean_orders", runs.clean_orders_table, sql.CLEAN_ORDERS_SQL),
    ("normalize_customer_text", jobs.normalize_customer_text, sql.NORMALIZE_CUSTOMER_TEXT_SQL),
    ("parse_signup_dates", jobs.parse_signup_dates, sql.PARSE_SIGNUP_DATES_SQL),
    ("parse_order_dates", jobs.parse_order_dates, sql.PARSE_ORDER_DATES_SQL),
    ("parse_amounts", jobs.parse_amounts, sql.PARSE_AMOUNTS_SQL),
    ("normalize_statuses", jobs.normalize_statuses, sql.NORMALIZE_STATUSES_SQL),
    ("latest_customer_versions", jobs.latest_customer_versions, sql.LATEST_CUSTOMER_VERSIONS_SQL),
    ("drop_keyless_orders", jobs.drop_keyless_orders, sql.DROP_KEYLESS_ORDERS_SQL),
    ("unparsed_signup_dates", jobs.unparsed_signup_dates, sql.UNPARSED_SIGNUP_DATES_SQL),
    ("product_median_amounts", jobs.product_median_amounts, sql.PRODUCT_MEDIAN_AMOUNTS_SQL),
    ("raw_null_profile", jobs.raw_null_profile, sql.RAW_NULL_PROFILE_SQL),
    ("cleaning_report", jobs.cleaning_report, sql.CLEANING_REPORT_SQL),
    ("merge_report", jobs.merge_report, sql.MERGE_REPORT_SQL),
    ("orders_with_customers", jobs.orders_with_customers, sql.ORDERS_WITH_CUSTOMERS_SQL),
    ("orders_with_products", jobs.orders_with_products, sql.ORDERS_WITH_PRODUCTS_SQL),
    ("enrich_orders", jobs.enrich_orders, sql.ENRICH_ORDERS_SQL),
    ("completed_orders", jobs.completed_orders, sql.COMPLETED_ORDERS_SQL),
    ("latest_order_date", jobs.latest_order_date, sql.LATEST_ORDER_DATE_SQL),
    ("recent_completed_orders", jobs.recent_completed_orders, sql.RECENT_COMPLETED_ORDERS_SQL),
    ("active_customers", jobs.active_customers, sql.ACTIVE_CUSTOMERS_SQL),
    ("churn_flags", jobs.churn_flags, sql.CHURN_FLAGS_SQL),
    ("unmatched_orders", jobs.unmatched_orders, sql.UNMATCHED_ORDERS_SQL),
    ("monthly_revenue", jobs.monthly_revenue, sql.MONTHLY_REVENUE_SQL),
    ("customer_spend", jobs.customer_spend, sql.CUSTOMER_SPEND_SQL),
    ("top_customers", jobs.top_customers, sql.TOP_CUSTOMERS_SQL),
    ("category_performance", jobs.category_performance, sql.CATEGORY_PERFORMANCE_SQL),
    ("product_revenue", jobs.product_revenue, sql.PRODUCT_REVENUE_SQL),
    ("customers_per_region", jobs.customers_per_region, sql.CUSTOMERS_PER_REGION_SQL),
    ("region_totals", jobs.region_totals, sql.REGION_TOTALS_SQL),
    ("regional_analysis", jobs.regional_analysis, sql.REGIONAL_ANALYSIS_SQL),
    ("monthly_category_revenue", jobs.monthly_category_revenue, sql.MONTHLY_CATEGORY_REVENUE_SQL),
    ("monthly_region_revenue", jobs.monthly_region_revenue, sql.MONTHLY_REGION_REVENUE_SQL),
    ("churn_by_region", jobs.churn_by_region, sql.CHURN_BY_REGION_SQL),
    ("revenue_reconciliation", jobs.revenue_reconciliation, sql.REVENUE_RECONCILIATION_SQL),
    ("conform_revenue_records", jobs.conform_revenue_records, sql.CONFORM_REVENUE_RECORDS_SQL),
    ("conform_customer_records", jobs.conform_customer_records, sql.CONFORM_CUSTOMER_RECORDS_SQL),
    ("conform_category_records", jobs.conform_category_records, sql.CONFORM_CATEGORY_RECORDS_SQL),
    ("conform_region_records", jobs.conform_region_records, sql.CONFORM_REGION_RECORDS_SQL),
    ("parse_loose_numbers", jobs.parse_loose_numbers, sql.PARSE_LOOSE_NUMBERS_SQL),
    ("parse_months", jobs.parse_months, sql.PARSE_MONTHS_SQL),
    ("filter_month_range", jobs.filter_month_range, sql.FILTER_MONTH_RANGE_SQL),
    ("search_customer_name", jobs.search_customer_name, sql.SEARCH_CUSTOMER_NAME_SQL),
    ("sort_customer_records", jobs.sort_customer_records, sql.SORT_CUSTOMER_RECORDS_SQL),
    ("cleaning_run", runs.cleaning_run, sql.CLEANING_RUN_SQL),
    ("analysis_run", analysis_after_cleaning, sql.ANALYSIS_RUN_SQL),
    ("full_refresh", runs.full_refresh, sql.FULL_REFRESH_SQL),
    ("customer_history", jobs.customer_history, sql.CUSTOMER_HISTORY_SQL),
    ("revenue_by_region_at_order", jobs.revenue_by_region_at_order, sql.REVENUE_BY_REGION_AT_ORDER_SQL),
    ("bought_together", jobs.bought_together, sql.BOUGHT_TOGETHER_SQL),
    ("revenue_by_arrival", jobs.revenue_by_arrival, sql.REVENUE_BY_ARRIVAL_SQL),
    ("overcounted_revenue", jobs.overcounted_revenue, sql.OVERCOUNTED_REVENUE_SQL),
    ("cohort_retention", jobs.cohort_retention, sql.COHORT_RETENTION_SQL),
    ("mend_product_names", jobs.mend_product_names, sql.MEND_PRODUCT_NAMES_SQL),
    ("status_changes", jobs.status_changes, sql.STATUS_CHANGES_SQL),
    ("mend_amounts", jobs.mend_amounts, sql.MEND_AMOUNTS_SQL),
    ("mended_reports", mended.mended_reports, sql.MENDED_REPORTS_SQL),
    ("merge_duplicate_customers", jobs.merge_duplicate_customers, sql.MERGE_DUPLICATE_CUSTOMERS_SQL),
    ("customer_scores", jobs.customer_scores, sql.CUSTOMER_SCORES_SQL),
    ("dashboard_feed_check", jobs.dashboard_feed_check, sql.DASHBOARD_FEED_CHECK_SQL),
    ("upsert_customers", upsert.upsert_customers, sql.UPSERT_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,reference_sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, data_root, folder, name, job, reference_sql):
    data_dir = os.path.join(data_root, folder)
    assert diff(job(spark, data_dir), data_dir, reference_sql) == ""
