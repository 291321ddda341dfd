"""Approximate distinct counts and medians with bounded-memory sketches.

The sketches are aggregation buffers of fixed size that merge map-side, so a hot group costs
no more memory than a cold one. Small groups stay exact: the distinct-count sketch keeps an
exact list of hashes until it fills, and the quantile sketch keeps every value of a small group.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.cleaning import parse_order_fields

# log2 of the HyperLogLog register count: 2^14 registers give about 0.8% standard error.
HLL_LG_K = 14
# Quantile sketch accuracy: rank error at most count / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct(col: str, lg_k: int = HLL_LG_K):
    """Estimated distinct non-null values of ``col`` as a double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("double")


def approx_customers_per_region(customers_clean: DataFrame) -> DataFrame:
    """Estimated distinct non-null customer ids per region."""
    return customers_clean.groupBy("region").agg(approx_distinct("customer_id").alias("approx_customers"))


def approx_monthly_active_customers(completed: DataFrame) -> DataFrame:
    """Estimated distinct buying customers per non-null month."""
    return (
        completed.where(F.col("order_year_month").isNotNull())
        .groupBy("order_year_month")
        .agg(approx_distinct("customer_id").alias("approx_active"))
    )


def approx_product_medians(order_records: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per non-null product: an approximate median of the parsed amounts and the exact count."""
    parsed = parse_order_fields(order_records).where(F.col("product").isNotNull())
    return parsed.groupBy("product").agg(
        F.percentile_approx("amount", 0.5, accuracy).alias("approx_median"),
        F.count("amount").alias("amount_count"),
    )
