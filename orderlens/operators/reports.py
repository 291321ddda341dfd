"""The sales reports over completed orders, and the churn logic behind the top-customer report.

Reports read completed order *lines*: cleaned orders with product details
(:func:`orderlens.operators.joins.completed_order_lines`). Reports by customer or region
aggregate the lines per customer id first and join only those per-customer rows to the cleaned
customers, so the order lines are never shuffled for a customer join. Passing the fully
enriched table instead gives the same results.

Every revenue figure is an exact decimal sum (``money_sum``, with ``money_partial`` for
per-customer partials), so totals agree across reports and do not change with partitioning.
All aggregates are hash aggregates with a map-side partial step, so hot keys (a popular
product, anonymous buyers, large accounts) are combined before the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import year_month
from orderlens.functions.numbers import money_partial, money_sum, money_total, round_half_even
from orderlens.operators.joins import attach_customer_fields

CHURN_DAYS = 90


def ensure_year_month(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Derive ``order_year_month`` from the date only when the column is absent."""
    if "order_year_month" in df.columns:
        return df
    return df.withColumn("order_year_month", year_month(date_col))


def monthly_revenue(completed: DataFrame) -> DataFrame:
    """Revenue per non-null month, in month order."""
    return (
        ensure_year_month(completed)
        .where(F.col("order_year_month").isNotNull())
        .groupBy("order_year_month")
        .agg(money_sum("amount").alias("total_revenue"))
        .orderBy(F.col("order_year_month").asc())
    )


def customer_spend(lines: DataFrame, customers_clean: DataFrame) -> DataFrame:
    """Spend per (customer_id, name, region); null keys group together.

    A customer id names at most one cleaned customer, so the spend is summed per id and the
    name and region are attached to the per-customer rows afterwards.
    """
    spend = lines.groupBy("customer_id").agg(money_sum("amount").alias("total_spend"))
    return attach_customer_fields(spend, customers_clean).select("customer_id", "name", "region", "total_spend")


def latest_order_date(completed: DataFrame) -> DataFrame:
    """One row: the greatest non-null order_date (null when none). The clock is never read."""
    return completed.agg(F.max("order_date").alias("latest_date"))


def churn_cutoff(completed: DataFrame, days: int = CHURN_DAYS):
    """Scalar column: latest completed order date minus ``days`` (null when no order is dated)."""
    return F.date_sub(latest_order_date(completed).scalar(), days)


def recent_completed_orders(completed: DataFrame, days: int = CHURN_DAYS, cutoff=None) -> DataFrame:
    """Completed orders on or after the cutoff (day ``days`` before the latest is kept).

    The cutoff defaults to the one of ``completed`` itself.
    """
    return completed.where(F.col("order_date") >= (churn_cutoff(completed, days) if cutoff is None else cutoff))


def active_customers(completed: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Distinct non-null customer ids with a completed order on or after the cutoff."""
    return (
        recent_completed_orders(completed, days)
        .where(F.col("customer_id").isNotNull())
        .select("customer_id")
        .distinct()
    )


def last_purchase(completed: DataFrame, days: int = CHURN_DAYS, cutoff=None) -> DataFrame:
    """Per non-null customer id: whether the customer is active (latest order on or after the cutoff).

    Equivalent to membership in :func:`active_customers`, computed with one aggregate. The
    cutoff defaults to the one of ``completed`` itself.
    """
    if cutoff is None:
        cutoff = churn_cutoff(completed, days)
    return (
        completed.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("order_date").alias("_last"))
        .select("customer_id", F.coalesce(F.col("_last") >= cutoff, F.lit(False)).alias("_active"))
    )


def flag_churn(customers: DataFrame, completed: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Add ``churned``: true unless the customer_id has a completed order on or after the cutoff."""
    active = last_purchase(completed, days).withColumnRenamed("customer_id", "_a_customer_id")
    joined = customers.join(active, customers["customer_id"] == active["_a_customer_id"], "left")
    return joined.withColumn("churned", ~F.coalesce(F.col("_active"), F.lit(False))).drop("_a_customer_id", "_active")


def churn_flags(customers_clean: DataFrame, completed: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Every cleaned customer with a non-null id, flagged churned or not."""
    known = customers_clean.where(F.col("customer_id").isNotNull()).select("customer_id")
    return flag_churn(known, completed, days).select("customer_id", "churned")


def top_spenders(lines: DataFrame, customers_clean: DataFrame, k: int = 10, days: int = CHURN_DAYS,
                 cutoff=None) -> DataFrame:
    """The ``k`` biggest spenders with their completed order count and churn flag.

    One aggregate per known customer id gives spend, order count and last order day together;
    ``orderBy().limit()`` is planned as a top-k (``TakeOrderedAndProject``), each partition
    keeping only its own k best rows. The ranking runs at once, so that the ids of the k winners
    can be pushed down to the scan of the customer table for name and region. The churn cutoff
    defaults to the one of all completed lines.
    """
    if cutoff is None:
        cutoff = churn_cutoff(lines, days)
    per_customer = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            money_sum("amount").alias("total_spend"),
            F.count("order_id").alias("order_count"),
            F.max("order_date").alias("_last"),
        )
    )
    top = per_customer.orderBy(F.col("total_spend").desc(), F.col("customer_id").asc()).limit(k)
    winners = top.collect()
    known = customers_clean.where(F.col("customer_id").isin([w["customer_id"] for w in winners]))
    named = lines.sparkSession.createDataFrame(winners, top.schema).join(
        known.select("customer_id", "name", "region"), "customer_id", "left"
    )
    return named.select(
        "customer_id", "name", "region", "total_spend", "order_count",
        (~F.coalesce(F.col("_last") >= cutoff, F.lit(False))).alias("churned"),
    )


def top_customers(lines: DataFrame, customers_clean: DataFrame, k: int = 10, days: int = CHURN_DAYS,
                  cutoff=None) -> DataFrame:
    """The ``k`` biggest spenders (ties to the smaller id), flagged churned, by spend descending.

    The anonymous (null id) group is left out of the ranking.
    """
    return top_spenders(lines, customers_clean, k, days, cutoff).select(
        "customer_id", "name", "region", "total_spend", "churned"
    ).orderBy(F.col("total_spend").desc(), F.col("customer_id").asc())


def category_performance(completed: DataFrame) -> DataFrame:
    """Per category (null included): revenue, mean order value, count of non-null order ids."""
    return (
        completed.groupBy("category")
        .agg(
            money_sum("amount").alias("total_revenue"),
            F.avg("amount").alias("avg_order_value"),
            F.count("order_id").alias("number_of_orders"),
        )
        .orderBy(F.col("total_revenue").desc(), F.col("category").asc_nulls_last())
    )


def product_revenue(completed: DataFrame) -> DataFrame:
    """Per (product, category) of completed lines: revenue, order count, and how much of it rests
    on amounts filled from the product median.

    Lines need the ``amount_imputed`` flag (``clean_orders(..., keep_fill_flag=True)``). Summing
    revenue over a category's rows gives that category's ``category_performance`` revenue.
    """
    return (
        completed.groupBy("product", "category")
        .agg(
            money_sum("amount").alias("total_revenue"),
            F.count("order_id").alias("number_of_orders"),
            F.count(F.lit(1)).alias("line_count"),
            F.count_if(F.col("amount_imputed")).alias("imputed_lines"),
        )
        .withColumn("imputed_share", F.col("imputed_lines") / F.col("line_count"))
        .orderBy(
            F.col("total_revenue").desc(), F.col("product").asc_nulls_last(), F.col("category").asc_nulls_last()
        )
    )


def customers_per_region(customers_clean: DataFrame) -> DataFrame:
    """Exact distinct non-null customer ids per region over all cleaned customers."""
    return customers_clean.groupBy("region").agg(F.count_distinct("customer_id").alias("num_customers"))


def region_totals(lines: DataFrame, customers_clean: DataFrame) -> DataFrame:
    """Per region (null = no matching customer): non-null order ids and revenue.

    Lines are combined per customer id (exact decimal partials) before the customer join.
    """
    per_customer = lines.groupBy("customer_id").agg(
        F.count("order_id").alias("_orders"),
        money_partial("amount").alias("_revenue"),
    )
    return attach_customer_fields(per_customer, customers_clean, ("region",)).groupBy("region").agg(
        F.sum("_orders").alias("num_orders"),
        money_total("_revenue").alias("total_revenue"),
    )


def regional_analysis(customers_clean: DataFrame, lines: DataFrame) -> DataFrame:
    """Customers, orders, revenue and rounded revenue per customer for every customer region."""
    counts = customers_per_region(customers_clean)
    totals = region_totals(lines, customers_clean).withColumnRenamed("region", "_t_region")
    joined = counts.join(totals, counts["region"] == totals["_t_region"], "left")
    return joined.select(
        "region",
        "num_customers",
        F.coalesce(F.col("num_orders"), F.lit(0)).cast("long").alias("num_orders"),
        F.coalesce(F.col("total_revenue"), F.lit(0.0)).alias("total_revenue"),
        round_half_even(F.try_divide(F.coalesce(F.col("total_revenue"), F.lit(0.0)), F.col("num_customers")))
        .alias("avg_revenue_per_customer"),
    ).orderBy(F.col("region").asc())


def monthly_category_revenue(completed: DataFrame) -> DataFrame:
    """Revenue and order count per (month, category) over dated completed orders."""
    return (
        completed.where(F.col("order_year_month").isNotNull())
        .groupBy("order_year_month", "category")
        .agg(money_sum("amount").alias("total_revenue"), F.count("order_id").alias("number_of_orders"))
    )


def monthly_region_revenue(lines: DataFrame, customers_clean: DataFrame) -> DataFrame:
    """Revenue, orders and distinct buying customers per (month, region) over dated completed orders.

    Lines are combined per (month, customer id) before the customer join; each such row is one
    buying customer of that month.
    """
    per_customer = (
        lines.where(F.col("order_year_month").isNotNull())
        .groupBy("order_year_month", "customer_id")
        .agg(F.count("order_id").alias("_orders"), money_partial("amount").alias("_revenue"))
    )
    return attach_customer_fields(per_customer, customers_clean, ("region",)).groupBy(
        "order_year_month", "region"
    ).agg(
        money_total("_revenue").alias("total_revenue"),
        F.sum("_orders").alias("num_orders"),
        F.count("customer_id").alias("num_customers"),
    )


def churn_by_region(customers_clean: DataFrame, completed: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Per region of known customers: customers, churned customers and the churn rate."""
    known = customers_clean.where(F.col("customer_id").isNotNull()).select("customer_id", "region")
    flagged = flag_churn(known, completed, days)
    return flagged.groupBy("region").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if("churned").alias("churned"),
    ).withColumn("churn_rate", F.col("churned") / F.col("customers"))


def revenue_reconciliation(lines: DataFrame, customers_clean: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """One row comparing completed revenue with the monthly, category and regional totals.

    The lines are read once: they are combined per month, category and customer, and the totals of
    every report are rolled up from that. Undated revenue is the row without a month, unmatched
    revenue the row without a region.
    """
    keys = ("order_year_month", "category", "region")
    combined = lines.groupBy("order_year_month", "category", "customer_id").agg(money_partial("amount").alias("_revenue"))
    totals = (
        attach_customer_fields(combined, customers_clean, ("region",))
        .groupingSets([(), *((key,) for key in keys)], *keys)
        .agg(money_total("_revenue").alias("_total"), *(F.grouping(key).alias(f"_no_{key}") for key in keys))
    )

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("_total"))), F.lit(0.0))

    month, category, region = (F.col(f"_no_{key}") == 0 for key in keys)
    out = totals.agg(
        total(~month & ~category & ~region).alias("completed_revenue"),
        total(month & F.col("order_year_month").isNotNull()).alias("monthly_total"),
        total(month & F.col("order_year_month").isNull()).alias("undated_revenue"),
        total(category).alias("category_total"),
        total(region & F.col("region").isNotNull()).alias("regional_total"),
        total(region & F.col("region").isNull()).alias("unmatched_customer_revenue"),
    )

    def close(a, b):
        return F.abs(a - b) <= F.lit(tolerance) * F.greatest(F.abs(a), F.abs(b), F.lit(1e-300))

    return out.withColumn(
        "balanced",
        close(F.col("completed_revenue"), F.col("monthly_total") + F.col("undated_revenue"))
        & close(F.col("completed_revenue"), F.col("category_total"))
        & close(F.col("completed_revenue"), F.col("regional_total") + F.col("unmatched_customer_revenue")),
    )
