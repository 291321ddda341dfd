"""What lies behind reported revenue: repeats, late arrivals, unlisted product names and returning customers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import utc_day, year_month
from orderlens.functions.numbers import money_partial, money_sum, money_total
from orderlens.functions.text import strip_space
from orderlens.operators.joins import completed_orders

RESENT_TIES = ("customer_id", "product", "amount", "order_date", "status", "source_file")


def flag_current(orders: DataFrame, ties=RESENT_TIES) -> DataFrame:
    """Add ``is_current``: of the rows of one order id, the one that arrived last; rows without an id all are.

    Ties go to the row with the smallest other values. Rows without an id are spread by their
    content, since nothing has to be chosen among them.
    """
    spread = F.when(F.col("order_id").isNull(), F.xxhash64(*RESENT_TIES, "ingested_at"))
    latest = Window.partitionBy("order_id", spread).orderBy(
        F.col("ingested_at").desc_nulls_last(), *(F.col(c).asc_nulls_last() for c in ties)
    )
    return orders.withColumn("_rank", F.row_number().over(latest)).withColumn(
        "is_current", F.col("order_id").isNull() | (F.col("_rank") == 1)
    ).drop("_rank")


def overcounted_revenue(orders_clean: DataFrame, products: DataFrame) -> DataFrame:
    """Completed revenue per month as reported, with every order row counted once, and of current rows only.

    A product listed several times repeats its orders in the reports. The first listing of every name is
    marked, so one pass over the joined lines gives all three sums.
    """
    listing = F.row_number().over(Window.partitionBy("product_name").orderBy("product_id"))
    listed = products.select("product_name", listing.alias("listing"))
    completed = completed_orders(flag_current(orders_clean)).where(F.col("order_year_month").isNotNull())
    lines = completed.join(listed, completed["product"].eqNullSafe(listed["product_name"]), "left")
    once = F.when(F.coalesce("listing", F.lit(1)) == 1, F.col("amount"))
    return lines.groupBy("order_year_month").agg(
        money_sum("amount").alias("reported_revenue"),
        money_sum(once).alias("order_revenue"),
        money_sum(F.when(F.col("is_current"), once)).alias("net_revenue"),
    )


def status_changes(orders_clean: DataFrame) -> DataFrame:
    """How orders changed status when they were sent again: how often, after how many days, for what amount.

    The versions of an order follow each other by arrival; of rows that arrived at one moment, the one
    with the smallest values counts. Only versions that begin a new status are looked at, so the time
    runs from the first version with the old status. One shuffle by order serves all windows.
    """
    rows = orders_clean.where(F.col("order_id").isNotNull()).repartition("order_id")
    moment = Window.partitionBy("order_id", "ingested_at").orderBy(*(F.col(c).asc_nulls_last() for c in RESENT_TIES))
    versions = rows.withColumn("_rank", F.row_number().over(moment)).where("_rank = 1")
    in_order = Window.partitionBy("order_id").orderBy("ingested_at")
    state = F.struct("status")
    starts = versions.withColumn("_before", F.lag(state).over(in_order)).where(~state.eqNullSafe(F.col("_before")))
    since = F.lag("ingested_at").over(in_order)
    days = (F.unix_micros("ingested_at") - F.unix_micros("_since")) / 86_400_000_000
    return starts.withColumn("_since", since).where(F.col("_before").isNotNull()).groupBy(
        F.col("_before.status").alias("from_status"), F.col("status").alias("to_status")
    ).agg(F.count("*").alias("num_changes"), F.avg(days).alias("avg_days"), money_sum("amount").alias("total_amount"))


def revenue_by_arrival(lines: DataFrame) -> DataFrame:
    """Completed revenue per order month and month of arrival (UTC), with the running total known by then."""
    arrived = lines.where(F.col("order_year_month").isNotNull()).groupBy(
        "order_year_month", year_month(utc_day("ingested_at")).alias("arrival_month")
    ).agg(F.count("order_id").alias("num_orders"), money_partial("amount").alias("_added"))
    by_arrival = Window.partitionBy("order_year_month").orderBy(F.col("arrival_month").asc_nulls_last())
    so_far = by_arrival.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def total(exact: Column, huge: Column) -> Column:
        return F.coalesce(exact, F.lit(0)).cast("double") + F.coalesce(huge, F.lit(0.0))

    exact, huge = F.col("_added.exact"), F.col("_added.huge")
    return arrived.select(
        "order_year_month", "arrival_month", "num_orders", total(exact, huge).alias("added_revenue"),
        total(F.sum(exact).over(so_far), F.sum(huge).over(so_far)).alias("known_revenue"),
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Customers by the month of their first completed order, followed through the months after it.

    Lines are combined per customer and month first, so a large account is a few rows.
    """
    number = lambda c: F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int")
    months = lines.where(F.col("customer_id").isNotNull() & F.col("order_year_month").isNotNull()).groupBy(
        "customer_id", "order_year_month"
    ).agg(money_partial("amount").alias("_revenue"))
    followed = months.withColumn("cohort_month", F.min("order_year_month").over(Window.partitionBy("customer_id")))
    rows = followed.groupBy("cohort_month", (number("order_year_month") - number("cohort_month")).alias("months_since")).agg(
        F.count("*").alias("active_customers"), money_total("_revenue").alias("total_revenue")
    )
    # All customers of a cohort are active in its first month.
    size = F.first("active_customers").over(Window.partitionBy("cohort_month").orderBy("months_since"))
    return rows.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "total_revenue",
    )


def bare_name(c) -> Column:
    """A product name in lower case without outer white space, to find names typed differently."""
    return F.lower(strip_space(c))


def name_suggestions(products: DataFrame) -> DataFrame:
    """``bare`` names and the ``suggestion``, the smallest listed name that reads like that."""
    named = products.where(F.col("product_name").isNotNull())
    return named.groupBy(bare_name("product_name").alias("bare")).agg(F.min("product_name").alias("suggestion"))


def mend_product_names(orders_clean: DataFrame, products: DataFrame) -> DataFrame:
    """Product texts of orders that name no listed product, the product meant, and the revenue at stake.

    Orders are combined per product text before they meet the product list.
    """
    completed = F.when(F.col("status") == "completed", F.col("amount"))
    texts = orders_clean.where(F.col("product").isNotNull()).groupBy("product").agg(
        F.count("*").alias("num_orders"), money_sum(completed).alias("lost_revenue")
    )
    unlisted = texts.join(products.select(F.col("product_name").alias("product")), "product", "left_anti")
    return unlisted.withColumn("bare", bare_name("product")).join(name_suggestions(products), "bare", "left").select(
        "product", "suggestion", "num_orders", "lost_revenue"
    )
