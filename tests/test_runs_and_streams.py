"""Runs that need written tables, plans that keep order rows in place, and the state of the order stream."""

import os

import pytest

from orderlens import schemas
from orderlens.operators import cleaning
from orderlens.plans import runs
from orderlens.plans.warehouse import OutputEmpty, OutputMissing
from orderlens.sources import csv_io


def order_rows(spark, rows):
    """Made-up completed orders of one month: (order_id, product, amount text)."""
    return spark.createDataFrame(
        [(i, 1, product, amount, "2024-01-05", "done", None, "a.csv") for i, product, amount in rows],
        schemas.ORDER_RECORDS,
    )


def test_analysis_names_a_missing_or_empty_cleaned_table(spark, scratch):
    products = spark.createDataFrame([], schemas.PRODUCTS)
    with pytest.raises(OutputMissing, match="customers_clean"):
        runs.run_analysis(spark, products, scratch)
    runs.run_cleaning(spark, spark.createDataFrame([], schemas.CUSTOMER_RECORDS), order_rows(spark, []), scratch)
    with pytest.raises(OutputEmpty, match="customers_clean"):
        runs.run_analysis(spark, products, scratch)


def test_orders_with_an_amount_are_not_shuffled(spark, data_root):
    records = spark.read.schema(schemas.ORDER_RECORDS).parquet(os.path.join(data_root, "odd", "order_records.parquet"))
    plan = cleaning.clean_orders(records)._jdf.queryExecution().sparkPlan().toString()
    known = plan.split("Union")[1].split("Join")[0]
    assert "Exchange" not in known and "FileScan" in known


def test_inferred_types_hold_every_value(spark, scratch):
    path = os.path.join(scratch, "ids.csv")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("id,day\n12345678901234567890,2024-02-31\n7,2024-02-01\n")
    rows = csv_io.scan_csv(spark, path).collect()
    assert sorted(map(tuple, rows)) == [("12345678901234567890", "2024-02-31"), ("7", "2024-02-01")]
