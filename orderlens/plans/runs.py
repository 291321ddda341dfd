"""End-to-end runs: cleaning, analysis and a full refresh, writing versioned outputs.

The explicit APIs take DataFrames and an output root; the ``(spark, data_dir)`` wrappers read
the raw tables from ``data_dir`` and write under the shared folder named by
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.operators import cleaning, joins, quality, reports
from orderlens.plans.warehouse import OutputEmpty, Warehouse, default_root, new_run_id, read_table_folder
from orderlens.sources.tables import load_table

logger = logging.getLogger("orderlens")

CLEANED_OUTPUTS = ("customers_clean", "orders_clean")
REPORT_OUTPUTS = ("monthly_revenue", "top_customers", "category_performance", "regional_analysis")
REPORT_SCHEMAS = {
    "monthly_revenue": schemas.MONTHLY_REVENUE,
    "top_customers": schemas.TOP_CUSTOMERS,
    "category_performance": schemas.CATEGORY_PERFORMANCE,
    "regional_analysis": schemas.REGIONAL_ANALYSIS,
}


def warn_unparsed_signups(customer_records: DataFrame) -> int:
    """Log a warning when any signup date is missing or unparsable; returns the count."""
    unparsed = cleaning.unparsed_signup_dates(customer_records).first()["unparsed"]
    if unparsed:
        logger.warning("%d signup_date values could not be parsed and were set to null", unparsed)
    return unparsed


# ---------------------------------------------------------------------------------------------
# Cleaning
# ---------------------------------------------------------------------------------------------

def write_cleaned(wh: Warehouse, run_id: str, customer_records: DataFrame, order_records: DataFrame) -> dict:
    """Clean both raw tables and write them into ``run_id``'s folders (not yet committed)."""
    warn_unparsed_signups(customer_records)
    return {
        "customers_clean": wh.write(cleaning.clean_customers(customer_records), "customers_clean", run_id),
        "orders_clean": wh.write(cleaning.clean_orders(order_records), "orders_clean", run_id),
    }


def cleaning_report_for(spark: SparkSession, paths: dict, customer_records: DataFrame,
                        order_records: DataFrame) -> DataFrame:
    return quality.cleaning_report(
        [
            ("customers", customer_records, read_table_folder(spark, paths["customers_clean"], schemas.CUSTOMERS_CLEAN)),
            ("orders", order_records, read_table_folder(spark, paths["orders_clean"], schemas.ORDERS_CLEAN)),
        ]
    )


def run_cleaning(spark: SparkSession, customer_records: DataFrame, order_records: DataFrame, root: str) -> DataFrame:
    """Clean customers, then orders; commit both cleaned tables together; return the cleaning report."""
    wh = Warehouse(spark, root)
    run_id = new_run_id()
    paths = write_cleaned(wh, run_id, customer_records, order_records)
    wh.commit(run_id, paths)
    return cleaning_report_for(spark, paths, customer_records, order_records)


# ---------------------------------------------------------------------------------------------
# Analysis
# ---------------------------------------------------------------------------------------------

def build_reports(customers_clean: DataFrame, orders_clean: DataFrame, products: DataFrame):
    """The merge report and the four sales reports from cleaned inputs.

    The reports read completed order lines (orders with products, a size-checked broadcast);
    those by customer or region join only per-customer aggregates to the customer table, so no
    report shuffles the order lines for a customer join.
    """
    lines = joins.completed_order_lines(orders_clean, products)
    merge = joins.merge_report(orders_clean, customers_clean, products)
    report_frames = {
        "monthly_revenue": reports.monthly_revenue(lines),
        "top_customers": reports.top_customers(lines, customers_clean),
        "category_performance": reports.category_performance(lines),
        "regional_analysis": reports.regional_analysis(customers_clean, lines),
    }
    return merge, report_frames


def write_reports(wh: Warehouse, run_id: str, customers_clean: DataFrame, orders_clean: DataFrame,
                  products: DataFrame):
    merge, frames = build_reports(customers_clean, orders_clean, products)
    paths = {name: wh.write(df.coalesce(1), name, run_id) for name, df in frames.items()}
    return merge, paths


def run_analysis(spark: SparkSession, products: DataFrame, root: str) -> DataFrame:
    """Read the current cleaned tables, write the four reports together, return the merge report.

    Fails, naming the table, when a cleaned table is missing (``OutputMissing``) or has no rows
    (``OutputEmpty``).
    """
    wh = Warehouse(spark, root)
    customers_clean = wh.read("customers_clean", schemas.CUSTOMERS_CLEAN)
    orders_clean = wh.read("orders_clean", schemas.ORDERS_CLEAN)
    for name, table in zip(CLEANED_OUTPUTS, (customers_clean, orders_clean)):
        if table.isEmpty():
            raise OutputEmpty(f"Table is empty: {wh.root}/{name}")
    run_id = new_run_id()
    merge, paths = write_reports(wh, run_id, customers_clean, orders_clean, products)
    merge_rows = merge.collect()
    wh.commit(run_id, paths)
    return spark.createDataFrame(merge_rows, "no_customer bigint, no_product bigint")


def run_full_refresh(spark: SparkSession, customer_records: DataFrame, order_records: DataFrame,
                     products: DataFrame, root: str) -> DataFrame:
    """Clean and analyse from the raw tables; commit all six outputs in one manifest entry.

    Returns one row per output with its row count. A stop at any point leaves the previous
    outputs current; a rerun recomputes everything and gives identical outputs.
    """
    wh = Warehouse(spark, root)
    run_id = new_run_id()
    cleaned = write_cleaned(wh, run_id, customer_records, order_records)
    customers_clean = read_table_folder(spark, cleaned["customers_clean"], schemas.CUSTOMERS_CLEAN)
    orders_clean = read_table_folder(spark, cleaned["orders_clean"], schemas.ORDERS_CLEAN)
    _, report_paths = write_reports(wh, run_id, customers_clean, orders_clean, products)
    paths = {**cleaned, **report_paths}
    counts = {name: read_table_folder(spark, path).count() for name, path in paths.items()}
    wh.commit(run_id, paths, counts)
    return spark.createDataFrame(list(counts.items()), "output_name string, row_count bigint")


# ---------------------------------------------------------------------------------------------
# (spark, data_dir) entry points
# ---------------------------------------------------------------------------------------------

def cleaning_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw tables of ``data_dir`` into the shared warehouse; return the cleaning report."""
    return run_cleaning(spark, load_table(spark, data_dir, "customer_records"),
                        load_table(spark, data_dir, "order_records"), default_root(spark, data_dir))


def analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis on the tables that :func:`cleaning_run` last wrote for ``data_dir``."""
    return run_analysis(spark, load_table(spark, data_dir, "products"), default_root(spark, data_dir))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_full_refresh(
        spark,
        load_table(spark, data_dir, "customer_records"),
        load_table(spark, data_dir, "order_records"),
        load_table(spark, data_dir, "products"),
        default_root(spark, data_dir),
    )


def clean_customers_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean customers, replace the customers_clean table, and return it as written."""
    records = load_table(spark, data_dir, "customer_records")
    warn_unparsed_signups(records)
    wh = Warehouse(spark, default_root(spark, data_dir))
    run_id = new_run_id()
    path = wh.write(cleaning.clean_customers(records), "customers_clean", run_id)
    wh.commit(run_id, {"customers_clean": path})
    return read_table_folder(spark, path, schemas.CUSTOMERS_CLEAN)


def clean_orders_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders, replace the orders_clean table, and return it as written."""
    records = load_table(spark, data_dir, "order_records")
    wh = Warehouse(spark, default_root(spark, data_dir))
    run_id = new_run_id()
    path = wh.write(cleaning.clean_orders(records), "orders_clean", run_id)
    wh.commit(run_id, {"orders_clean": path})
    return read_table_folder(spark, path, schemas.ORDERS_CLEAN)
