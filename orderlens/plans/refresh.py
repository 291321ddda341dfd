"""Take uploaded CSV files into the raw tables once, then rebuild every cleaned table and report.

The warehouse keeps what every run took in: the rows of each kind of file, the rejected lines, and the
names of the files. One manifest file commits them together. So a run that stops before that leaves
nothing behind that counts, one that stops after it goes on with the reports, and no file is ever taken
twice, even if its lines are handed in again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.plans import runs
from orderlens.plans.warehouse import Warehouse, default_root, new_run_id
from orderlens.sources import uploads
from orderlens.sources.tables import load_table

FILES = "taken_files"
FILES_SCHEMA = "file_name string"
REJECTED = "rejected_lines"


def take_in(wh: Warehouse, lines: DataFrame) -> int:
    """Store the rows of all files that were not taken in yet; returns the number of those files.

    A file counts as taken by its name, also if it had a header only or nothing but rejected lines.
    """
    new = lines.join(wh.read_all(FILES, _schema(wh.spark, FILES_SCHEMA)), "file_name", "left_anti")
    run_id = new_run_id()
    written = {FILES: wh.write(new.select("file_name").distinct(), FILES, run_id)}
    files = wh.spark.read.schema(FILES_SCHEMA).parquet(written[FILES]).count()
    if files:
        rejected = []
        for kind in uploads.EXPECTED_COLUMNS:
            accepted, refused = uploads.scan_uploads(new, kind)
            written[f"uploaded_{kind}"] = wh.write(accepted, f"uploaded_{kind}", run_id)
            rejected.append(refused)
        written[REJECTED] = wh.write(rejected[0].unionByName(rejected[1]).unionByName(rejected[2]), REJECTED, run_id)
        wh.commit(run_id, written)
    return files


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def uploaded(wh: Warehouse, kind: str) -> DataFrame:
    """All rows of one kind of file taken in so far."""
    accepted, _ = uploads.scan_uploads(wh.spark.createDataFrame([], schemas.UPLOAD_LINES), kind)
    return wh.read_all(f"uploaded_{kind}", accepted.schema)


def run_refresh(spark: SparkSession, customer_records: DataFrame, order_records: DataFrame, products: DataFrame,
                lines: DataFrame, root: str) -> DataFrame:
    """Take in new files, rebuild all outputs from the extended tables, and return the regional analysis."""
    wh = Warehouse(spark, root)
    take_in(wh, lines)
    runs.run_full_refresh(
        spark,
        customer_records.unionByName(uploads.as_customer_records(uploaded(wh, "customers"))),
        order_records.unionByName(uploads.as_order_records(uploaded(wh, "orders"))),
        uploads.replace_products(products, uploaded(wh, "products")),
        root,
    )
    return wh.read("regional_analysis", schemas.REGIONAL_ANALYSIS)


def refresh_from_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the tables of ``data_dir`` by its uploaded files and rebuild the reports."""
    tables = (load_table(spark, data_dir, name) for name in ("customer_records", "order_records", "products", "upload_lines"))
    return run_refresh(spark, *tables, default_root(spark, data_dir, "refresh"))
