"""Loading raw tables: pruning and filters reach the scan."""

import os

from pyspark.sql import functions as F

from orderlens.sources.tables import load_table


def test_filters_and_pruning_reach_the_scan(spark, data_root):
    loaded = load_table(spark, os.path.join(data_root, "sf0.001"), "order_records")
    query = loaded.where(F.col("status") == "done").select("order_id", "amount")
    plan = query._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,done)]" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "source_file" not in read_schema and "order_date" not in read_schema
