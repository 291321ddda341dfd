"""Exact per-group median that stays distributed when one group holds a large share of the rows.

``F.median`` keeps every distinct value of a group in one aggregation buffer on one task, so a
product holding a third of all orders would have to fit in one executor's memory. Here the work
is split instead:

1. values are pre-aggregated to ``(group, value, weight)`` with a map-side combine;
2. a bounded quantile sketch per group (``percentile_approx``) cuts each group's distinct values
   into ``buckets`` value ranges of similar size;
3. bucket weights are summed (a small table: groups x buckets) and turned into cumulative rank
   offsets with a window over that small table;
4. only the one or two buckets that hold the middle ranks are ranked exactly, with a window
   partitioned by ``(group, bucket)``, so no task ever sees more than about 1/buckets of a group.

The result is exact: the sketch only decides how the work is split, never the answer.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_weights(df: DataFrame, group: str, value: str) -> DataFrame:
    """``(group, value, weight)``: how many rows carry each non-null value in each group."""
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(group, value)
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def median_from_weights(weights: DataFrame, group: str, value: str, weight: str = "weight",
                        buckets: int = 64, accuracy: int = 10000) -> DataFrame:
    """Exact median per group from distinct-value weights.

    Returns ``(group, median, value_count)`` with one row per group that has a value. The median
    is the middle value, or the mean of the two middle values when ``value_count`` is even.
    """
    g, v, w = F.col(group), F.col(value), F.col(weight)
    probs = [i / buckets for i in range(1, buckets)]
    # With a single bucket there is nothing to cut; every value goes to bucket 0.
    if probs:
        cut_points = F.percentile_approx(v, probs, accuracy)
    else:
        cut_points = F.array().cast(f"array<{weights.schema[value].dataType.simpleString()}>")
    cuts = weights.groupBy(group).agg(F.sum(w).alias("_n"), cut_points.alias("_cuts"))
    bucketed = weights.join(cuts, group).withColumn(
        "_bucket", F.coalesce(F.size(F.filter("_cuts", lambda cut: cut < F.col(value))), F.lit(0))
    )
    # Small table: one row per (group, bucket).
    bucket_sizes = bucketed.groupBy(group, "_bucket").agg(F.sum(w).alias("_bucket_weight"), F.first("_n").alias("_n"))
    offsets = bucket_sizes.withColumn(
        "_before",
        F.coalesce(
            F.sum("_bucket_weight").over(
                Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    lo_rank = F.floor((F.col("_n") + 1) / 2)
    hi_rank = F.ceil((F.col("_n") + 1) / 2)
    end = F.col("_before") + F.col("_bucket_weight")

    def holds(rank):
        return (F.col("_before") < rank) & (rank <= end)

    # Both branches of ``bucketed`` read the same columns (the group size ``_n`` included), so
    # they plan identical aggregates below them and the full-data value-weight shuffle and the
    # sketch run once and are reused, instead of once per branch.
    targets = offsets.where(holds(lo_rank) | holds(hi_rank)).select(group, "_bucket", "_before")
    ranked = (
        bucketed.select(group, "_bucket", value, weight, "_n")
        .join(targets, [group, "_bucket"])
        .withColumn(
            "_upto",
            F.col("_before") + F.sum(w).over(
                Window.partitionBy(group, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
    )
    first = F.col("_upto") - w

    def at(rank):
        return F.max(F.when((first < rank) & (rank <= F.col("_upto")), v))

    return ranked.groupBy(group).agg(
        ((at(lo_rank) + at(hi_rank)) / 2).alias("median"),
        F.first("_n").alias("value_count"),
    )


def exact_group_median(df: DataFrame, group: str, value: str, buckets: int = 64) -> DataFrame:
    """Exact median of ``value`` per non-null ``group``.

    Returns ``(group, median, value_count)``; groups with no non-null value are absent.
    """
    keyed = df.where(F.col(group).isNotNull())
    return median_from_weights(value_weights(keyed, group, value), group, value, buckets=buckets)
