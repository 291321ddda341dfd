"""File-facing jobs: upload scanning with quarantine, upload checks, CSV and JSON report exports.

Each takes ``(spark, data_dir)``; anything written goes to new folders under the shared folder
named by ``spark.checkpoint.dir`` (see :func:`orderlens.plans.warehouse.default_root`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.operators import cleaning
from orderlens.plans import jobs, runs
from orderlens.plans.warehouse import Warehouse, default_root, new_run_id, read_table_folder
from orderlens.sources import csv_io, json_export, uploads
from orderlens.sources.tables import load_table

REPORT_JOBS = {
    "monthly_revenue": jobs.monthly_revenue,
    "top_customers": jobs.top_customers,
    "category_performance": jobs.category_performance,
    "regional_analysis": jobs.regional_analysis,
}


def scan_and_quarantine(spark: SparkSession, lines: DataFrame, kind: str, root: str) -> DataFrame:
    """Typed rows of ``kind``'s upload files; rejected lines are written to the quarantine table.

    The quarantine write is committed in the warehouse manifest as ``quarantine_{kind}``.
    """
    accepted, rejected = uploads.scan_uploads(lines, kind)
    wh = Warehouse(spark, root)
    run_id = new_run_id()
    path = wh.write(rejected, f"quarantine_{kind}", run_id)
    wh.commit(run_id, {f"quarantine_{kind}": path})
    return accepted


def scan_order_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_and_quarantine(spark, load_table(spark, data_dir, "upload_lines"), "orders",
                               default_root(spark, data_dir))


def scan_customer_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_and_quarantine(spark, load_table(spark, data_dir, "upload_lines"), "customers",
                               default_root(spark, data_dir))


def scan_product_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_and_quarantine(spark, load_table(spark, data_dir, "upload_lines"), "products",
                               default_root(spark, data_dir))


def clean_uploaded_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned orders built from the accepted lines of the uploaded order files.

    The same cleaning as the order table (keyless rows dropped, dates and amounts parsed, missing
    amounts filled with the product median over the uploaded rows, statuses normalised); rejected
    lines are left out, as the upload scan quarantines them.
    """
    accepted, _ = uploads.scan_uploads(load_table(spark, data_dir, "upload_lines"), "orders")
    return cleaning.clean_orders(uploads.as_order_records(accepted))


def upload_file_check(spark: SparkSession, data_dir: str, files: list[str] | None = None) -> DataFrame:
    return uploads.check_upload_files(load_table(spark, data_dir, "upload_lines"), files)


def infer_upload_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.infer_upload_schemas(load_table(spark, data_dir, "upload_lines"))


def write_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write top_customers as a headed CSV report (replacing the previous one) and read it back."""
    path = f"{default_root(spark, data_dir)}/exports/top_customers_csv"
    csv_io.write_csv(jobs.top_customers(spark, data_dir), path)
    return csv_io.read_csv(spark, path, schemas.TOP_CUSTOMERS)


def export_reports_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each report as a JSON-lines folder of string-valued records; return them all.

    The four reports share the cleaned tables: cleaned customers and orders are written once
    beside the export, so the cleaning runs once and each report reads only its columns.
    """
    run_id = new_run_id()
    exports = Warehouse(spark, f"{default_root(spark, data_dir)}/exports")
    base = exports.path("json", run_id)
    cleaned = runs.write_cleaned(exports, run_id, load_table(spark, data_dir, "customer_records"),
                                 load_table(spark, data_dir, "order_records"))
    customers_clean = read_table_folder(spark, cleaned["customers_clean"], schemas.CUSTOMERS_CLEAN)
    orders_clean = read_table_folder(spark, cleaned["orders_clean"], schemas.ORDERS_CLEAN)
    _, frames = runs.build_reports(customers_clean, orders_clean, load_table(spark, data_dir, "products"))
    parts = []
    for name in REPORT_JOBS:
        path = f"{base}/{name}"
        json_export.write_json_records(frames[name], path)
        parts.append(spark.read.text(path).select(F.lit(name).alias("report"), F.col("value").alias("row_json")))
    return reduce(DataFrame.unionByName, parts)
