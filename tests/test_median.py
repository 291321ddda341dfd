"""The distributed exact median against a brute-force median, with a hot group."""

import random
import statistics

from pyspark.sql import functions as F

from orderlens.operators.median import exact_group_median


def test_exact_median_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    # One group holds most of the rows; others are small, even-sized, single or all-null.
    rows += [("hot", float(rng.randint(0, 500))) for _ in range(3001)]
    rows += [("even", v) for v in (1.0, 2.0, 3.0, 10.0)]
    rows += [("single", 4.5)]
    rows += [("ties", 2.0)] * 5 + [("ties", 3.0)] * 4
    rows += [("nulls", None), ("nulls", None)]
    rows += [(None, 9.0), ("neg", -1.5), ("neg", -0.5), ("neg", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r["g"]: (r["median"], r["value_count"]) for r in exact_group_median(df, "g", "v", buckets=8).collect()}
    expected = {}
    for g in {g for g, _ in rows if g is not None}:
        vals = [v for gg, v in rows if gg == g and v is not None]
        if vals:
            expected[g] = (statistics.median(vals), len(vals))
    assert got == expected


def test_exact_median_with_one_bucket(spark):
    df = spark.createDataFrame([("a", float(v)) for v in range(10)], "g string, v double")
    row = exact_group_median(df, "g", "v", buckets=1).where(F.col("g") == "a").first()
    assert row["median"] == 4.5 and row["value_count"] == 10
