"""Queries with no exact SQL statement, checked against brute-force versions or round trips."""

import json
import os

import pytest
from pyspark.sql import functions as F

from orderlens.operators import views
from orderlens.plans import files, jobs


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_approx_customers_per_region_close_to_exact(spark, small):
    exact = {r["region"]: r[1] for r in jobs.customers_per_region(spark, small).collect()}
    approx = {r["region"]: r["approx_customers"] for r in jobs.approx_customers_per_region(spark, small).collect()}
    assert set(approx) == set(exact)
    for region, n in exact.items():
        assert abs(approx[region] - n) <= max(1.0, 0.03 * n)


def test_approx_monthly_active_close_to_exact(spark, small):
    completed = jobs.completed_orders(spark, small)
    exact = {
        r[0]: r[1]
        for r in completed.where(F.col("order_year_month").isNotNull())
        .groupBy("order_year_month").agg(F.countDistinct("customer_id")).collect()
    }
    approx = {r[0]: r[1] for r in jobs.approx_monthly_active_customers(spark, small).collect()}
    assert set(approx) == set(exact)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= max(1.0, 0.03 * n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_product_median_rank_bound(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    from orderlens.operators.cleaning import parse_order_fields

    parsed = parse_order_fields(jobs.order_records(spark, data_dir)).where(F.col("product").isNotNull())
    amounts = {}
    for r in parsed.select("product", "amount").collect():
        amounts.setdefault(r[0], []).append(r[1])
    got = {r["product"]: (r["approx_median"], r["amount_count"]) for r in jobs.approx_product_medians(spark, data_dir).collect()}
    assert set(got) == set(amounts)
    for product, values in amounts.items():
        known = sorted(v for v in values if v is not None)
        median, count = got[product]
        assert count == len(known)
        if not known:
            assert median is None
            continue
        middle = (count + 1) / 2
        slack = max(1.0, 0.01 * count)
        ranks = [i + 1 for i, v in enumerate(known) if v == median]
        assert ranks and any(abs(rank - middle) <= slack for rank in ranks)


def test_name_sort_uses_unicode_collation(spark):
    # Made-up names covering case, accents and the empty string.
    rows = [(1, "b"), (2, "A"), (3, "a"), (4, ""), (5, "á"), (6, "B"), (7, "a")]
    df = spark.createDataFrame(rows, "record_id bigint, name string")
    got = [r["record_id"] for r in views.number_rows(df, "name", "asc", collation="UNICODE").orderBy("position").collect()]
    assert got == [4, 3, 7, 2, 5, 1, 6]
    numbered = views.number_rows(df, "name", "desc", collation="UNICODE").orderBy("position").collect()
    assert [r["position"] for r in numbered] == list(range(1, 8))
    assert [r["record_id"] for r in numbered] == [6, 1, 5, 2, 3, 7, 4]


def test_sort_by_name_numbers_every_record(spark, odd):
    numbered = jobs.sort_customer_records_by_name(spark, odd)
    conformed = jobs.conform_customer_records(spark, odd)
    assert numbered.count() == conformed.count()
    positions = [r[0] for r in numbered.select("position").orderBy("position").collect()]
    assert positions == list(range(1, len(positions) + 1))


def test_customer_table_against_brute_force(spark, odd):
    completed = jobs.completed_orders(spark, odd).toPandas()
    top = jobs.top_customers(spark, odd).toPandas()
    got = jobs.customer_table(spark, odd).orderBy("position").toPandas()
    assert len(got) == len(top)
    assert list(got["position"]) == list(range(1, len(got) + 1))
    for _, row in got.iterrows():
        mine = completed[(completed["customer_id"] == row["customer_id"]) & completed["order_id"].notna()]
        assert row["order_count"] == len(mine)
    spends = list(got["total_spend"])
    assert spends == sorted(spends, reverse=True)


def test_customer_table_search_after_cut(spark, odd):
    full = jobs.customer_table(spark, odd)
    names = [r["name"] for r in full.collect() if r["name"]]
    if not names:
        pytest.skip("no named top customers")
    piece = names[0][:2]
    found = jobs.customer_table(spark, odd, query=f"  {piece.upper()} ")
    expected = {r["customer_id"] for r in full.collect() if piece.lower() in r["name"].lower()}
    assert {r["customer_id"] for r in found.collect()} == expected


def test_report_csv_round_trip(spark, odd):
    back = files.write_report_csv(spark, odd)
    again = files.write_report_csv(spark, odd)
    original = jobs.top_customers(spark, odd)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in original.schema]
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, original.collect()), key=repr)
    assert again.count() == original.count()


def test_json_export_has_string_records_per_report(spark, odd):
    exported = files.export_reports_json(spark, odd).collect()
    for name, job in files.REPORT_JOBS.items():
        records = [json.loads(r["row_json"]) for r in exported if r["report"] == name]
        assert len(records) == job(spark, odd).count()
        assert all(isinstance(v, str) for rec in records for v in rec.values())


@pytest.mark.parametrize("kind,scan", [("orders", files.scan_order_uploads),
                                       ("customers", files.scan_customer_uploads),
                                       ("products", files.scan_product_uploads)])
def test_scans_agree_with_file_check(spark, odd, kind, scan):
    check = files.upload_file_check(spark, odd).where(F.col("kind") == kind)
    accepted = check.agg(F.sum("accepted")).first()[0] or 0
    assert scan(spark, odd).count() == accepted


def test_file_check_counts_add_up(spark, odd):
    for r in files.upload_file_check(spark, odd).collect():
        assert r["accepted"] + r["rejected"] == r["data_lines"]


def test_file_check_names_missing_file(spark, odd):
    with pytest.raises(Exception, match="no_such_file.csv"):
        files.upload_file_check(spark, odd, files=["no_such_file.csv"]).collect()


def test_schema_inference_lists_every_header_column(spark, odd):
    inferred = files.infer_upload_schemas(spark, odd)
    rows = inferred.collect()
    assert rows
    assert all(r["inferred_type"] for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_product_revenue_adds_up_to_category_performance(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    by_product = jobs.product_revenue(spark, data_dir)
    per_category = {
        r["category"]: (r["revenue"], r["orders"])
        for r in by_product.groupBy("category")
        .agg(F.sum("total_revenue").alias("revenue"), F.sum("number_of_orders").alias("orders"))
        .collect()
    }
    categories = {r["category"]: r for r in jobs.category_performance(spark, data_dir).collect()}
    assert set(per_category) == set(categories)
    for category, (revenue, orders) in per_category.items():
        assert revenue == pytest.approx(categories[category]["total_revenue"], rel=1e-9, abs=1e-6)
        assert orders == categories[category]["number_of_orders"]
    imputed = by_product.agg(F.sum("imputed_lines")).first()[0]
    filled = jobs.product_median_amounts(spark, data_dir).where(F.col("median_amount").isNotNull())
    assert imputed <= filled.agg(F.sum("missing_count")).first()[0]


def test_uploaded_orders_cleaned_like_the_order_table(spark):
    from orderlens.operators import cleaning
    from orderlens.sources import uploads
    from orderlens.schemas import UPLOAD_LINES

    # Made-up upload file: a missing amount, a missing-value token, three date layouts, a keyless
    # line, a non-numeric id (read as null, so that line is keyless too), a line with too few
    # fields and a status spelling to normalise.
    text = [
        "order_id,customer_id,product,amount,order_date,status",
        "1,10,Lamp,10.00,2024-01-05,completed",
        "2,11,Lamp,,05/02/2024,done",
        "3,12,Lamp,30.00,03-15-2024,Completed",
        ",,Lamp,99.00,2024-01-01,completed",
        "4,13,Desk,N/A,2024-02-30,pending",
        "abc,,Lamp,5.00,2024-01-01,completed",
        "5,15,Lamp",
    ]
    lines = spark.createDataFrame(
        [("orders_00000001.csv", i + 1, t) for i, t in enumerate(text)], UPLOAD_LINES
    )
    accepted, rejected = uploads.scan_uploads(lines, "orders")
    rows = {r["order_id"]: r for r in cleaning.clean_orders(uploads.as_order_records(accepted)).collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert rejected.count() == 1
    assert rows[2]["amount"] == pytest.approx(20.0)
    assert rows[4]["amount"] is None and rows[4]["order_date"] is None
    assert [rows[i]["status"] for i in (1, 2, 3, 4)] == ["completed", "completed", "completed", "pending"]
    assert str(rows[2]["order_date"]) == "2024-02-05" and str(rows[3]["order_date"]) == "2024-03-15"
    assert {r["source_file"] for r in rows.values()} == {"orders_00000001.csv"}
    assert all(r["ingested_at"] is None for r in rows.values())
