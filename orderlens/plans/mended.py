"""The sales reports once more from mended orders, beside the reported ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.operators import cleaning, joins, mending, reports
from orderlens.plans.runs import write_reports
from orderlens.plans.warehouse import Warehouse, default_root, new_run_id, read_table_folder, written_once
from orderlens.sources.tables import load_table


def run_mended_reports(spark: SparkSession, customer_records: DataFrame, order_records: DataFrame,
                       products: DataFrame, root: str) -> DataFrame:
    """Write the four reports from mended orders under ``root``; return revenue per category before and after.

    ``root`` should differ from that of the reported versions, which then stay as they are. A category
    that only one side has gets 0 on the other.
    """
    wh = Warehouse(spark, root)
    run_id = new_run_id()
    orders = written_once(cleaning.clean_orders_with_texts(order_records), "orders-with-texts")
    customers = written_once(cleaning.clean_customers(customer_records), "customers-clean")
    mended = written_once(mending.mend_orders(orders, products), "mended-orders")
    _, paths = write_reports(wh, run_id, customers, mended, joins.one_listing_per_name(products))
    wh.commit(run_id, paths)

    before = reports.category_performance(joins.completed_order_lines(orders, products))
    after = read_table_folder(spark, paths["category_performance"], schemas.CATEGORY_PERFORMANCE)
    both = before.select("category", F.col("total_revenue").alias("reported_revenue")).unionByName(
        after.select("category", F.col("total_revenue").alias("mended_revenue")), allowMissingColumns=True
    )
    return both.groupBy("category").agg(
        *(F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("reported_revenue", "mended_revenue"))
    )


def mended_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_mended_reports(spark, *(load_table(spark, data_dir, name) for name in ("customer_records", "order_records", "products")),
                              default_root(spark, data_dir, "mended"))
