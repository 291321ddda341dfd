"""One function per report or check, each taking ``(spark, data_dir)``.

``data_dir`` holds the raw tables as ``{name}.parquet`` (customer_records, order_records,
products, upload_lines, api_records). Each job reads them with their declared schemas and
returns a lazy DataFrame; nothing runs until the caller acts on it, but for the ranking behind the
top customers, whose few ids narrow the scan of the customer table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import (
    approx, baskets, cleaning, forecasts, history, joins, mending, people, quality, reports, revenue_checks, views,
)
from orderlens.sources.tables import load_table


# ---------------------------------------------------------------------------------------------
# Shared building blocks
# ---------------------------------------------------------------------------------------------

def customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "customer_records")


def order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "order_records")


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "products")


def api_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "api_records")


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per customer from raw customer versions."""
    return cleaning.clean_customers(customer_records(spark, data_dir))


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned order rows with parsed dates and amounts and median-filled missing amounts."""
    return cleaning.clean_orders(order_records(spark, data_dir))


def orders_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.attach_customers(clean_orders(spark, data_dir), clean_customers(spark, data_dir))


def orders_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.attach_products(clean_orders(spark, data_dir), products(spark, data_dir))


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.enrich_orders(clean_orders(spark, data_dir), clean_customers(spark, data_dir),
                               products(spark, data_dir))


def completed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.completed_orders(enrich_orders(spark, data_dir))


def completed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed orders with product details and no customer columns: what the reports read."""
    return joins.completed_order_lines(clean_orders(spark, data_dir), products(spark, data_dir))


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed orders with amounts left unfilled and no product details: enough to tell who bought when."""
    return joins.completed_orders(cleaning.parse_order_fields(order_records(spark, data_dir)))


# ---------------------------------------------------------------------------------------------
# Cleaning steps on every raw row
# ---------------------------------------------------------------------------------------------

def normalize_customer_text(spark: SparkSession, data_dir: str) -> DataFrame:
    df = cleaning.normalize_customer_text(customer_records(spark, data_dir))
    return df.select("customer_id", "loaded_at", "name", "email", "region", "is_valid_email")


def parse_signup_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    from orderlens.functions.dates import parse_iso_day
    return customer_records(spark, data_dir).select(
        "customer_id", "loaded_at", F.col("signup_date").alias("signup_text"),
        parse_iso_day("signup_date").alias("signup_day"),
    )


def parse_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    from orderlens.functions.dates import parse_order_day, year_month
    day = parse_order_day("order_date")
    return order_records(spark, data_dir).select(
        "order_id", "ingested_at", F.col("order_date").alias("order_date_text"),
        day.alias("order_day"), year_month(day).alias("order_year_month"),
    )


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    from orderlens.functions.numbers import parse_strict_number
    return order_records(spark, data_dir).select(
        "order_id", "ingested_at", F.col("amount").alias("amount_text"),
        parse_strict_number("amount").alias("amount_value"),
    )


def normalize_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    from orderlens.functions.status import normalize_status
    counts = order_records(spark, data_dir).groupBy(F.col("status").alias("status_text")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    return counts.select("status_text", normalize_status("status_text").alias("status"), "row_count")


def latest_customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.latest_customer_versions(customer_records(spark, data_dir))


def drop_keyless_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_keyless_rows(order_records(spark, data_dir))


def unparsed_signup_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.unparsed_signup_dates(customer_records(spark, data_dir))


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed revenue, order count and share of median-filled amounts per product."""
    orders = cleaning.clean_orders(order_records(spark, data_dir), keep_fill_flag=True)
    return reports.product_revenue(joins.completed_order_lines(orders, products(spark, data_dir)))


def product_median_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.product_median_amounts(order_records(spark, data_dir))


def raw_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.raw_null_profile("customer_records", customer_records(spark, data_dir)).unionByName(
        quality.raw_null_profile("order_records", order_records(spark, data_dir))
    )


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned table and column: rows before and after cleaning and the nulls left, computed
    without writing the cleaned tables (the cleaning run reports the same from its written copy)."""
    raw_customers, raw_orders = customer_records(spark, data_dir), order_records(spark, data_dir)
    return quality.cleaning_report([
        ("customers", raw_customers, cleaning.clean_customers(raw_customers)),
        ("orders", raw_orders, cleaning.clean_orders(raw_orders)),
    ])


def merge_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: cleaned orders with no customer name after the customer join, and enriched rows
    with no matching product, computed without writing the reports."""
    return joins.merge_report(clean_orders(spark, data_dir), clean_customers(spark, data_dir),
                              products(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------------------------

def latest_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_order_date(purchases(spark, data_dir))


def recent_completed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recent_completed_orders(completed_orders(spark, data_dir),
                                           cutoff=reports.churn_cutoff(purchases(spark, data_dir)))


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.active_customers(purchases(spark, data_dir))


def churn_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.churn_flags(clean_customers(spark, data_dir), purchases(spark, data_dir))


def unmatched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.unmatched_orders(orders_with_customers(spark, data_dir), products(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_revenue(completed_lines(spark, data_dir))


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_spend(completed_lines(spark, data_dir), clean_customers(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_customers(completed_lines(spark, data_dir), clean_customers(spark, data_dir),
                                 cutoff=reports.churn_cutoff(purchases(spark, data_dir)))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_performance(completed_lines(spark, data_dir))


def customers_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customers_per_region(clean_customers(spark, data_dir))


def region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.region_totals(completed_lines(spark, data_dir), clean_customers(spark, data_dir))


def regional_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.regional_analysis(clean_customers(spark, data_dir), completed_lines(spark, data_dir))


def monthly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_category_revenue(completed_lines(spark, data_dir))


def monthly_region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_region_revenue(completed_lines(spark, data_dir), clean_customers(spark, data_dir))


def churn_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.churn_by_region(clean_customers(spark, data_dir), purchases(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_reconciliation(completed_lines(spark, data_dir), clean_customers(spark, data_dir))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.customer_history(customer_records(spark, data_dir))


def revenue_by_region_at_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.revenue_by_region_at_order(completed_lines(spark, data_dir), customer_history(spark, data_dir),
                                              clean_customers(spark, data_dir))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.bought_together(purchases(spark, data_dir), products(spark, data_dir))


def churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.churn_risk(joins.attach_products(purchases(spark, data_dir), products(spark, data_dir)))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.revenue_forecast(monthly_category_revenue(spark, data_dir))


def revenue_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_checks.revenue_by_arrival(completed_lines(spark, data_dir))


def overcounted_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_checks.overcounted_revenue(clean_orders(spark, data_dir), products(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_checks.cohort_retention(completed_lines(spark, data_dir))


def mend_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_checks.mend_product_names(clean_orders(spark, data_dir), products(spark, data_dir))


def status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_checks.status_changes(clean_orders(spark, data_dir))


def mend_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return mending.mend_amounts(cleaning.clean_orders_with_texts(order_records(spark, data_dir)))


def merge_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return people.merge_duplicate_customers(customer_records(spark, data_dir))


def customer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return people.customer_scores(completed_lines(spark, data_dir))


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    bought = purchases(spark, data_dir)
    return baskets.recommend_products(bought, products(spark, data_dir), reports.churn_cutoff(bought))


def customer_table(spark: SparkSession, data_dir: str, query: str = "", key: str = "total_spend",
                   direction: str = "desc") -> DataFrame:
    """Top customers with completed order counts and churn, searchable by name and sortable."""
    top = reports.top_spenders(completed_lines(spark, data_dir), clean_customers(spark, data_dir),
                               cutoff=reports.churn_cutoff(purchases(spark, data_dir)))
    rows = top.select(
        "customer_id",
        F.coalesce("name", F.lit("")).alias("name"),
        F.coalesce("region", F.lit("")).alias("region"),
        "total_spend",
        F.col("order_count").cast("long").alias("order_count"),
        "churned",
    )
    rows = views.search_name(rows, query)
    numbered = views.global_positions(rows, views.sort_key(rows, key, direction, tie="customer_id"))
    return numbered.withColumn("position", F.col("position").cast("int"))


# ---------------------------------------------------------------------------------------------
# Approximate versions for very large tables
# ---------------------------------------------------------------------------------------------

def approx_customers_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_customers_per_region(clean_customers(spark, data_dir))


def approx_monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_monthly_active_customers(completed_lines(spark, data_dir))


def approx_product_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_product_medians(order_records(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Dashboard feed
# ---------------------------------------------------------------------------------------------

def conform_revenue_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.conform_revenue_records(api_records(spark, data_dir))


def conform_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.conform_customer_records(api_records(spark, data_dir))


def conform_category_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.conform_category_records(api_records(spark, data_dir))


def conform_region_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.conform_region_records(api_records(spark, data_dir))


def dashboard_feed_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.dashboard_feed_check(api_records(spark, data_dir), monthly_revenue(spark, data_dir),
                                      category_performance(spark, data_dir), regional_analysis(spark, data_dir))


def parse_loose_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.parse_loose_numbers(api_records(spark, data_dir))


def parse_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.parse_months(api_records(spark, data_dir))


def filter_month_range(spark: SparkSession, data_dir: str, start: str = "2023-01", end: str = "2024-06") -> DataFrame:
    return views.filter_month_range(conform_revenue_records(spark, data_dir), start, end)


def search_customer_name(spark: SparkSession, data_dir: str, query: str = " Ka ") -> DataFrame:
    return views.search_name(conform_customer_records(spark, data_dir), query)


def sort_customer_records(spark: SparkSession, data_dir: str, key: str = "total_spend",
                          direction: str = "desc") -> DataFrame:
    return views.number_rows(conform_customer_records(spark, data_dir), key, direction)


def sort_customer_records_by_name(spark: SparkSession, data_dir: str, key: str = "name",
                                  direction: str = "asc") -> DataFrame:
    return views.number_rows(conform_customer_records(spark, data_dir), key, direction, collation="UNICODE")
