"""Positions over many partitions, restarts of the customer upsert, odd upload lines and huge amounts."""

import datetime

from pyspark.sql import functions as F

from orderlens.functions.numbers import money_partial, money_sum, money_total
from orderlens.operators import views
from orderlens.plans import upsert
from orderlens.plans.warehouse import default_root
from orderlens.sources import uploads

CUSTOMER = "customer_id long, name string, email string, region string, signup_date string, source string, loaded_at timestamp"


def test_positions_of_a_million_rows_follow_the_order(spark):
    rows = spark.range(1_000_000, numPartitions=8).select(
        F.col("id").alias("record_id"), (F.xxhash64("id") % 1000).alias("spend"), F.sha2(F.col("id").cast("string"), 256).alias("name")
    )
    numbered = views.number_rows(rows, "spend").select("position", "spend", "record_id", "name")
    numbered = numbered.withColumn("key", -F.col("spend") * 1_000_000 + F.col("record_id")).cache()
    seen = numbered.agg(F.count("*").alias("n"), F.count_distinct("position").alias("distinct"), F.min("position").alias("a"), F.max("position").alias("b"))
    assert tuple(seen.first()) == (1_000_000, 1_000_000, 1, 1_000_000)
    following = numbered.select((F.col("position") - 1).alias("position"), F.col("key").alias("next"))
    assert numbered.join(following, "position").where("next <= key").count() == 0


def customer(i: int, day: int, hour: int = 12):
    at = datetime.datetime(2024, 3, day, hour, tzinfo=datetime.timezone.utc) if day else None
    return i, f"name {i}", f"{i}@example.org", "North", f"2024-01-{i:02d}", "web", at


def test_upsert_merges_rows_that_arrive_later_on_the_same_day_or_without_a_time(spark, scratch):
    def ids(rows, **options):
        records = spark.createDataFrame(rows, CUSTOMER)
        return sorted(r.customer_id for r in upsert.run_upsert(spark, records, scratch, **options).collect())

    rows = [customer(1, 1, 1), customer(2, 0)]
    assert ids(rows) == [1, 2]
    rows += [customer(3, 1, 23), customer(4, 2), customer(5, 4)]
    assert ids(rows, days_per_step=1, max_steps=1) == [1, 2, 3, 4]  # stopped before the last day
    assert ids(rows, days_per_step=1) == [1, 2, 3, 4, 5]
    assert ids(rows) == [1, 2, 3, 4, 5]


def test_upsert_days_are_utc_in_any_session_zone(spark, scratch):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        upsert.run_upsert(spark, spark.createDataFrame([customer(1, 1, 23)], CUSTOMER), scratch)
        assert upsert.merged_batches(spark, scratch).first().through_day == datetime.date(2024, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_upsert_of_rows_that_all_lack_an_arrival_time(spark, scratch):
    assert upsert.run_upsert(spark, spark.createDataFrame([customer(1, 0)], CUSTOMER), scratch).count() == 1


def test_folders_that_differ_in_punctuation_have_their_own_outputs(spark):
    assert default_root(spark, "/data/x-1") != default_root(spark, "/data/x_1")
    assert default_root(spark, "/data/x-1/") == default_root(spark, "/data/x-1")


def test_upload_lines_of_any_length_and_without_a_header(spark):
    long = "y" * 100_000 + '""' * 50_000
    rows = [
        ("products_a.csv", 1, "product_id,product_name,category,unit_price,note\r"),
        ("products_a.csv", 2, f'12.0,"{long}",Toys,1.5,n\r'),
        ("products_a.csv", 3, "13,plain,Toys,2,n\r\r"),
        ("products_b.csv", 1, "product_id,product_name,category,unit_price"),
        ("products_c.csv", 2, "14,lost,Toys,3"),
    ]
    accepted, rejected = uploads.scan_uploads(spark.createDataFrame(rows, "file_name string, line_no int, line string"), "products")
    got = {r.product_id: r.product_name for r in accepted.collect()}
    assert got == {12: long.replace('""', '"'), 13: "plain"}
    assert [(r.file_name, r.line_no) for r in rejected.collect()] == [("products_c.csv", 2)]
    assert spark.createDataFrame([("a\r\r",)], "line string").select(uploads.strip_carriage_return("line")).first()[0] == "a\r"


def test_huge_amounts_are_summed_beside_exact_ones(spark):
    df = spark.createDataFrame([("a", 0.1), ("a", 0.2), ("b", 1e30), ("b", None), ("c", None)], "k string, v double")
    assert {r.k: r.s for r in df.groupBy("k").agg(money_sum("v").alias("s")).collect()} == {"a": 0.3, "b": 1e30, "c": 0.0}
    parts = df.groupBy("k").agg(money_partial("v").alias("p"))
    assert parts.agg(money_total("p")).first()[0] == 1e30
    assert parts.where("k != 'b'").agg(money_total("p")).first()[0] == 0.3
