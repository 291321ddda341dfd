"""Keep the cleaned customer table current by merging daily arrival batches.

Batches are the UTC days of ``loaded_at``. Merging is associative: the kept row per id is the
minimum under one total order (newest signup, then the tie columns), so merging a batch into
the table gives the same rows as cleaning everything seen so far. A step may merge several
consecutive days at once with the same result, which keeps the number of jobs small when a
backlog is replayed.

State lives in a :class:`~orderlens.plans.warehouse.Warehouse`: each step writes a new version
of ``customers_current`` and commits it together with the days it covers. A restart merges the
last committed day again, because more rows may have arrived on it, and goes on from there; merging
a row twice changes nothing. Rows without an arrival time belong to no day and join every step.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.functions.dates import utc_day
from orderlens.operators import cleaning
from orderlens.plans.warehouse import Warehouse, default_root, new_run_id, read_table_folder
from orderlens.sources.tables import load_table

TABLE = "customers_current"


def merge_customer_batch(current: DataFrame | None, batch_records: DataFrame) -> DataFrame:
    """The customer table after merging raw ``batch_records`` into cleaned ``current``."""
    batch = cleaning.normalize_customer_text(batch_records).withColumn(
        "signup_date", cleaning.parse_iso_day("signup_date")
    ).select(*cleaning.CUSTOMER_CLEAN_COLUMNS)
    rows = batch if current is None else current.select(*cleaning.CUSTOMER_CLEAN_COLUMNS).unionByName(batch)
    ordering = cleaning.newest_first("signup_date", ["name", "email", "region", "source", "loaded_at"])
    return cleaning.keep_first_per_key(rows, "customer_id", ordering).select(*cleaning.CUSTOMER_CLEAN_COLUMNS)


def merged_through(wh: Warehouse) -> datetime.date | None:
    """The last batch day already merged, from the committed state (None before the first merge)."""
    entry = wh.current().get(TABLE)
    if entry is None:
        return None
    return datetime.datetime.strptime(entry[0].split("_through_")[1], "%Y-%m-%d").date()


def run_upsert(spark: SparkSession, records: DataFrame, root: str, days_per_step: int = 366,
               max_steps: int | None = None) -> DataFrame:
    """Merge all not-yet-merged daily batches of ``records``; return the current customer table.

    ``max_steps`` bounds the work of one call (a later call resumes where it stopped).
    """
    wh = Warehouse(spark, root)
    day = utc_day("loaded_at")
    span = records.agg(F.min(day).alias("first"), F.max(day).alias("last"), F.count("*").alias("rows")).first()
    done = merged_through(wh)
    if span["rows"]:
        first = span["first"] or datetime.date(1970, 1, 1)
        start, last = done or first, max(span["last"] or first, done or first)
        steps = 0
        while start <= last and (max_steps is None or steps < max_steps):
            new_from = start if done is None else done + datetime.timedelta(days=1)
            end = min(new_from + datetime.timedelta(days=days_per_step - 1), last)
            batch = records.where(day.between(F.lit(start), F.lit(end)) | F.col("loaded_at").isNull())
            current = wh.read(TABLE, schemas.CUSTOMERS_CLEAN) if done is not None else None
            merged = merge_customer_batch(current, batch)
            run_id = f"{new_run_id()}_from_{start.isoformat()}_through_{end.isoformat()}"
            path = wh.write(merged, TABLE, run_id)
            wh.commit(run_id, {TABLE: path})
            done, start, steps = end, end + datetime.timedelta(days=1), steps + 1
    if done is None:
        return spark.createDataFrame([], schemas.CUSTOMERS_CLEAN)
    return wh.read(TABLE, schemas.CUSTOMERS_CLEAN)


def merged_batches(spark: SparkSession, root: str) -> DataFrame:
    """The merge steps committed so far: run id and the first and last day each covered."""
    return Warehouse(spark, root).manifest().where(F.col("output_name") == TABLE).select(
        "run_id", F.to_date(F.regexp_extract("run_id", "_from_([0-9-]+)_", 1)).alias("from_day"),
        F.to_date(F.element_at(F.split("run_id", "_through_"), 2)).alias("through_day"), "path"
    )


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the daily batches of ``data_dir``'s customer_records into the current customer table."""
    records = load_table(spark, data_dir, "customer_records")
    return run_upsert(spark, records, default_root(spark, data_dir, "upsert"))


__all__ = ["merge_customer_batch", "merged_batches", "merged_through", "read_table_folder", "run_upsert",
           "upsert_customers"]
