"""Recommended products: as many later purchases as the best sellers find, and the taste of similar customers."""

import datetime
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderlens.operators import baskets
from orderlens.operators.baskets import recommend_products
from orderlens.plans import jobs

DAY = datetime.date(2025, 6, 1)


def best_sellers(owned, k=10):
    """The ``k`` most bought products that each customer lacks."""
    ranking = [name for name, _ in sorted(Counter(n for names in owned.values() for n in names).items(), key=lambda c: (-c[1], c[0]))]
    return {c: [n for n in ranking if n not in names][:k] for c, names in owned.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_as_many_hits_as_the_best_sellers(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    orders = jobs.purchases(spark, data_dir).where("customer_id IS NOT NULL AND product IS NOT NULL AND order_date IS NOT NULL")
    cutoff = jobs.latest_order_date(spark, data_dir).first()[0] - datetime.timedelta(days=90)
    listed = {r[0] for r in jobs.products(spark, data_dir).select("product_name").collect()}
    earlier, later = defaultdict(set), defaultdict(set)
    for customer, product, day in orders.select("customer_id", "product", "order_date").distinct().collect():
        if product in listed:
            (earlier if day < cutoff else later)[customer].add(product)
    rows = jobs.recommend_products(spark, data_dir).collect()
    given = defaultdict(dict)
    for r in rows:
        given[r["customer_id"]][r["position"]] = r["product_name"]
    expected = best_sellers(earlier)
    assert len(rows) == sum(map(len, expected.values())) == sum(map(len, given.values()))
    for customer, names in given.items():
        assert sorted(names) == list(range(1, len(expected[customer]) + 1))
        assert len(set(names.values())) == len(names) and not earlier[customer] & set(names.values())
    hits = sum(len(later[c] & set(names.values())) for c, names in given.items())
    plain = sum(len(later[c] & set(names)) for c, names in expected.items())
    assert hits >= 0.9 * plain


@pytest.mark.parametrize("sizes,width", [((150, 150), 20), ((100, 2000), 20), ((100, 400), 60)])
def test_customers_get_the_products_of_their_own_group(spark, sizes, width):
    """Made-up customers of two groups, each buying five products at random from a set of its own."""
    draw = random.Random(5)
    rows = [(g * 10_000 + i, f"{'ab'[g]}{n}", DAY) for g in (0, 1) for i in range(sizes[g]) for n in draw.sample(range(width), 5)]
    products = spark.createDataFrame([(g * 1000 + n, f"{'ab'[g]}{n}") for g in (0, 1) for n in range(width)], "product_id long, product_name string")
    orders = spark.createDataFrame(rows, "customer_id long, product string, order_date date")
    found = recommend_products(orders, products, F.lit(DAY + datetime.timedelta(days=1)))
    shares = found.groupBy((F.col("customer_id") >= 10_000).alias("second")).agg(
        F.avg((F.substring("product_name", 1, 1) == F.when(F.col("customer_id") >= 10_000, "b").otherwise("a")).cast("int")).alias("own"))
    own = {r["second"]: r["own"] for r in shares.collect()}
    assert min(own.values()) >= 0.9


def test_only_earlier_orders_count_and_lists_run_short(spark):
    later = DAY + datetime.timedelta(days=1)
    rows = [(1, "x", DAY), (1, "x", DAY), (2, "y", DAY), (3, "z", later), (None, "x", DAY), (4, None, DAY), (5, "x", None), (6, "not listed", DAY)]
    orders = spark.createDataFrame(rows, "customer_id long, product string, order_date date")
    products = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z"), (4, "x"), (5, None)], "product_id long, product_name string")
    found = {tuple(r) for r in recommend_products(orders, products, F.lit(later)).collect()}
    assert found == {(1, 1, "y"), (2, 1, "x")}
    assert recommend_products(orders.limit(0), products, F.lit(later)).collect() == []


def shuffled_bytes(spark):
    """What the shuffles of the session have written so far."""
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return sum(os.path.getsize(os.path.join(at, f)) for d in folders for at, _, files in os.walk(d) for f in files if f.startswith("shuffle"))


def test_scores_take_no_disk(spark):
    """Every made-up customer has ten products with 200 companions each: two million scores for 100,000 purchases."""
    rows = spark.range(100_000).selectExpr("id div 10 customer_id", "concat('p', pmod(hash(id), 300)) product", f"date'{DAY}' order_date")
    products = spark.range(300).selectExpr("id product_id", "concat('p', id) product_name")
    before = shuffled_bytes(spark)
    assert recommend_products(rows, products, F.lit(DAY + datetime.timedelta(days=1))).count() == 100_000
    assert shuffled_bytes(spark) - before < 10_000_000


@pytest.mark.parametrize("at_once", [1, 40, 1_000_000])
def test_scores_are_the_same_however_many_are_held_at_once(monkeypatch, at_once):
    monkeypatch.setattr(baskets, "SCORES_AT_ONCE", at_once)
    size, prior, customers = np.array([9, 7, 7, 4, 1]), 5.0, 12
    common = {(0, 1): 6, (1, 0): 6, (0, 3): 4, (3, 0): 4, (2, 4): 1}
    near = pa.table([[a for a, _ in common], [b for _, b in common], list(common.values())], names=["place", "other", "common_buyers"])
    owned = [[0], [1, 2], [0, 1, 2, 3], [0, 1, 2, 3, 4], [4]]
    score = lambda mine, p: sum((common.get((o, p), 0) + prior * size[p] / customers) / (size[o] + prior) for o in mine)
    expected = [(c, i, p) for c, mine in enumerate(owned)
                for i, p in enumerate(sorted(set(range(5)) - set(mine), key=lambda p: (-round(score(mine, p), 9), p))[:2], 1)]
    model = baskets.Companions.of(size, near, customers, prior)
    found = model.best(np.repeat(np.arange(5), [len(o) for o in owned]), np.concatenate(owned), 5, 2)
    assert list(zip(*(column.tolist() for column in found))) == expected
