"""Customer history: which details held from when to when, and revenue by the region of that time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import parse_iso_day, utc_day
from orderlens.functions.numbers import money_partial, money_total
from orderlens.operators.cleaning import newest_first, normalize_customer_text
from orderlens.operators.joins import attach_customer_fields

DETAILS = ("name", "email", "region")


def customer_history(records: DataFrame) -> DataFrame:
    """One row per period in which a customer's name, e-mail and region stayed the same.

    Versions follow each other by ``loaded_at``. Of versions loaded at one moment, the one that the
    cleaned customer table would keep counts. A period ends when the next one begins; the last one
    is open. One shuffle by customer serves all windows.
    """
    rows = normalize_customer_text(records.where(F.col("customer_id").isNotNull())).withColumn(
        "signup_date", parse_iso_day("signup_date")
    )
    moment = Window.partitionBy("customer_id", "loaded_at").orderBy(*newest_first("signup_date", [*DETAILS, "source"]))
    versions = rows.repartition("customer_id").withColumn("_rank", F.row_number().over(moment)).where("_rank = 1")
    in_order = Window.partitionBy("customer_id").orderBy("loaded_at")
    before = F.lag(F.struct(*DETAILS)).over(in_order)
    changes = versions.withColumn("_before", before).where(~F.struct(*DETAILS).eqNullSafe(F.col("_before")))
    following = F.lead("loaded_at").over(in_order)
    return changes.select("customer_id", *DETAILS, F.col("loaded_at").alias("valid_from"), following.alias("valid_to")).withColumn(
        "is_current", F.col("valid_to").isNull()
    )


def revenue_by_region_at_order(lines: DataFrame, history: DataFrame, customers_clean: DataFrame) -> DataFrame:
    """Completed orders and revenue per region when the order was placed and region credited today.

    Order lines are combined per customer and day first, so a large account brings at most one row a
    day. These rows and the starts of the customer's periods are put in order, and every day takes the
    region of the last start up to it, or of the first one if all come later. No order is compared
    with every period.
    """
    days = lines.groupBy("customer_id", F.col("order_date").alias("day")).agg(
        F.count("order_id").alias("_orders"), money_partial("amount").alias("_revenue")
    )
    starts = history.select("customer_id", utc_day("valid_from").alias("day"), "valid_from", F.col("region").alias("_region"))
    both = days.withColumn("_is_order", F.lit(True)).unionByName(starts.withColumn("_is_order", F.lit(False)), allowMissingColumns=True)
    in_order = Window.partitionBy("customer_id").orderBy("day", "_is_order", "valid_from")
    all_rows = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    region = F.coalesce(F.last("_region", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)),
                        F.first("_region", ignorenulls=True).over(all_rows))
    placed = both.withColumn("region_at_order", F.when(F.col("day").isNotNull(), region)).where("_is_order")
    placed = placed.select("customer_id", "region_at_order", "_orders", "_revenue")
    return attach_customer_fields(placed, customers_clean, ("region",)).groupBy("region_at_order", "region").agg(
        F.sum("_orders").alias("num_orders"), money_total("_revenue").alias("total_revenue")
    )
