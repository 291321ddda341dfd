"""Customers as people: which customer numbers belong together, and how good a buyer each is."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numbers import money_sum
from orderlens.functions.text import strip_space
from orderlens.operators.cleaning import normalize_customer_text
from orderlens.operators.components import connected_components
from orderlens.operators.views import global_positions
from orderlens.plans.warehouse import written_once


def merge_duplicate_customers(records: DataFrame) -> DataFrame:
    """``customer_id, person_id, num_ids``: customer ids that share a valid e-mail, directly or through others.

    All versions of a customer count, and case and outer white space of an address don't matter. Every id
    is tied to the smallest one with the same address, so an address shared by very many ids gives one
    link each. A person goes by their smallest customer id.
    """
    rows = normalize_customer_text(records.where(F.col("customer_id").isNotNull()))
    address = F.when(F.col("is_valid_email"), F.lower(strip_space("email")))
    known = written_once(rows.select("customer_id", address.alias("address")).distinct(), "customer-addresses")
    first = known.where("address IS NOT NULL").groupBy("address").agg(F.min("customer_id").alias("b"))
    links = known.join(first, "address").select(F.col("customer_id").alias("a"), "b")
    roots = written_once(connected_components(links), "customer-links").withColumnRenamed("node", "customer_id")
    people = known.select("customer_id").distinct().join(roots, "customer_id", "left").select(
        "customer_id", F.coalesce("root", "customer_id").alias("person_id")
    )
    sizes = people.groupBy("person_id").agg(F.count("*").alias("num_ids"))
    return people.join(sizes, "person_id").select("customer_id", "person_id", "num_ids")


def fifths(rows: DataFrame, value: Column, count: int) -> Column:
    """Score 1 to 5 of ``value`` (not null): 1 plus the whole part of 5 times the share of rows with a smaller value.

    The score passes k when the value exceeds the one in place k/5 of the order, so four values
    settle every score and equal values score alike.
    """
    places = [-(-k * count // 5) for k in range(1, 5)]
    placed = global_positions(rows.select(value.alias("value")), [(F.col("value"), True)])
    cuts = {row["position"]: row["value"] for row in placed.where(F.col("position").isin(places)).collect()}
    return sum(((value > F.lit(cuts[p])).cast("int") for p in places if p in cuts), F.lit(1))


def customer_scores(lines: DataFrame) -> DataFrame:
    """Every buyer's latest order, number of orders and spend, each scored from 1 to 5 among all buyers.

    Buyers without any dated order count as the least recent. Spend is compared to four decimals.
    """
    buyers = written_once(lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"), F.count("order_id").alias("num_orders"), money_sum("amount").alias("total_spend")
    ), "buyers")
    count = buyers.count()
    day = F.coalesce(F.unix_date("last_order_date"), F.lit(-(2**31)))
    return buyers.withColumns({
        "recency_score": fifths(buyers, day, count),
        "frequency_score": fifths(buyers, F.col("num_orders"), count),
        "spend_score": fifths(buyers, F.round("total_spend", 4), count),
    })
