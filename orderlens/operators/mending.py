"""Mending of orders that cleaning keeps but misreads: amounts and product names typed differently, and repeats."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numbers import money_sum, parse_typed_amount
from orderlens.operators.revenue_checks import RESENT_TIES, bare_name, flag_current, name_suggestions

# Whether cleaning could not read the amount text of an order from ``clean_orders_with_texts``.
REJECTED = "amount_text IS NOT NULL AND (amount_imputed OR amount IS NULL)"


def mend_amounts(orders: DataFrame) -> DataFrame:
    """Completed orders per month whose amount text was rejected, and what the medians put in its place.

    ``mended`` texts are amounts typed with a dollar sign or commas, ``unreadable`` ones are anything
    else. ``filled_revenue`` is what the reports count for the mended ones and ``mended_revenue`` what
    was typed. ``orders`` come from ``clean_orders_with_texts``.
    """
    typed = F.col("_typed")
    rejected = orders.where((F.col("status") == "completed") & F.expr(REJECTED)).withColumn("_typed", parse_typed_amount("amount_text"))
    return rejected.groupBy("order_year_month").agg(
        F.count("_typed").alias("mended"),
        F.count_if(typed.isNull()).alias("unreadable"),
        money_sum(F.when(typed.isNotNull(), F.col("amount"))).alias("filled_revenue"),
        money_sum("_typed").alias("mended_revenue"),
    )


def mend_orders(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders without repeats, with the product meant and the amount typed where cleaning rejected them.

    Of an order sent several times the row that arrived last stays, chosen before anything is mended.
    An unlisted product name takes the listed name that reads like it, if there is one. ``orders`` come
    from ``clean_orders_with_texts``.
    """
    current = flag_current(orders, (*RESENT_TIES, "amount_text")).where("is_current").drop("is_current")
    listed = products.select(F.col("product_name").alias("product")).where("product IS NOT NULL").distinct().withColumn("_listed", F.lit(True))
    named = current.join(listed, "product", "left").withColumn("_bare", F.when(F.col("_listed").isNull(), bare_name("product")))
    named = named.join(name_suggestions(products).withColumnRenamed("bare", "_bare"), "_bare", "left")
    typed = F.when(F.expr(REJECTED), parse_typed_amount("amount_text"))
    return named.withColumns(
        {"product": F.coalesce("suggestion", "product"), "amount": F.coalesce(typed, F.col("amount"))}
    ).select(*orders.columns)
