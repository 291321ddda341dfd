"""Uploaded files are taken in once and count in every report; all upload lines are made up."""

import pytest

from orderlens import schemas
from orderlens.plans import refresh, runs
from orderlens.plans.warehouse import Warehouse, new_run_id
from tests.compare import normalize, spark_rows

CUSTOMERS = [(1, "Ana", "a@x.org", "North", "2024-01-01", "web", None), (2, "Bo", "b@x.org", "South", "2024-01-01", "web", None)]
ORDERS = [(10, 1, "Lamp", "5", "2025-01-01", "done", None, "f"), (11, 2, "Desk", None, "2025-01-02", "done", None, "f")]
PRODUCTS = [(1, "Lamp", "Home", 5.0), (2, "Desk", "Office", 9.0)]
FILES = {
    "customers_1.csv": ["customer_id,name,email,region,signup_date", "3,Cy,c@x.org,West,2024-05-05", "1,Ana,a@x.org,East,2025-01-01", "4,too,few"],
    "orders_1.csv": ["order_id,customer_id,product,amount,order_date,status\r", "20,3,Desk,7,2025-02-01,done\r", "21,1,Mug,2,2025-02-02,done\r", ""],
    "products_1.csv": ["product_id,product_name,category,unit_price", "2,Desk,Home,9", "3,Mug,Home,2", ",No id,Home,1"],
    "products_2.csv": ["product_id,product_name,category,unit_price", "3,Mug,Kitchen,2"],
    "orders_2.csv": ["order_id,customer_id,product,amount,order_date,status"],
}


@pytest.fixture
def tables(spark):
    return [
        spark.createDataFrame(rows, schema)
        for rows, schema in ((CUSTOMERS, schemas.CUSTOMER_RECORDS), (ORDERS, schemas.ORDER_RECORDS), (PRODUCTS, schemas.PRODUCTS))
    ]


def lines(spark, *names):
    rows = [(name, i, line) for name in names for i, line in enumerate(FILES[name], start=1)]
    return spark.createDataFrame(rows, schemas.UPLOAD_LINES)


def regions(result):
    return {row["region"]: (row["num_customers"], row["num_orders"], row["total_revenue"]) for row in result.collect()}


def test_uploads_extend_all_tables(spark, tables, scratch):
    found = regions(refresh.run_refresh(spark, *tables, lines(spark, *FILES), scratch))
    # The uploaded desk order gives the missing amount of the stored one its median, and Ana has moved east.
    assert found == {"East": (1, 2, 7.0), "South": (1, 1, 7.0), "West": (1, 1, 7.0)}
    wh = Warehouse(spark, scratch)
    categories = {r["category"]: r["total_revenue"] for r in wh.read("category_performance").collect()}
    assert categories == {"Home": 19.0, "Kitchen": 2.0}
    assert [tuple(r) for r in wh.read("rejected_lines").collect()] == [("customers_1.csv", 4, "4,too,few")]
    assert {"monthly_revenue", "top_customers", "regional_analysis"} <= set(wh.current())


def test_no_file_is_taken_twice(spark, tables, scratch):
    first = regions(refresh.run_refresh(spark, *tables, lines(spark, "orders_1.csv", "orders_2.csv"), scratch))
    assert regions(refresh.run_refresh(spark, *tables, lines(spark, "orders_1.csv", "orders_2.csv"), scratch)) == first
    later = regions(refresh.run_refresh(spark, *tables, lines(spark, *FILES), scratch))
    assert later == {"East": (1, 2, 7.0), "South": (1, 1, 7.0), "West": (1, 1, 7.0)}
    assert Warehouse(spark, scratch).read_all("taken_files", "file_name string").count() == len(FILES)


@pytest.mark.parametrize("stop_at", ["uploaded_products", "orders_clean", "top_customers"])
def test_a_stopped_run_is_made_up_for(spark, tables, scratch, monkeypatch, stop_at):
    """The first run stops while it writes: before the files are committed, or before the reports are."""
    write = Warehouse.write

    def stopping(self, df, name, run_id):
        if name == stop_at:
            raise RuntimeError("stopped")
        return write(self, df, name, run_id)

    with monkeypatch.context() as patched:
        patched.setattr(Warehouse, "write", stopping)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.run_refresh(spark, *tables, lines(spark, *FILES), scratch)
    assert "regional_analysis" not in Warehouse(spark, scratch).current()
    found = regions(refresh.run_refresh(spark, *tables, lines(spark, *FILES), scratch))
    assert found == {"East": (1, 2, 7.0), "South": (1, 1, 7.0), "West": (1, 1, 7.0)}


def test_without_uploads_the_reports_stay_the_same(spark, tables, scratch):
    refreshed = refresh.run_refresh(spark, *tables, lines(spark), f"{scratch}/a")
    runs.run_full_refresh(spark, *tables, f"{scratch}/b")
    assert normalize(spark_rows(refreshed)) == normalize(spark_rows(Warehouse(spark, f"{scratch}/b").read("regional_analysis")))


@pytest.mark.parametrize("stop_at", ["orders_clean", "regional_analysis"])
def test_a_stopped_full_refresh_leaves_the_old_outputs(spark, tables, scratch, monkeypatch, stop_at):
    runs.run_full_refresh(spark, *tables, scratch)
    before = Warehouse(spark, scratch).current()
    write = Warehouse.write

    def stopping(self, df, name, run_id):
        if name == stop_at:
            raise RuntimeError("stopped")
        return write(self, df, name, run_id)

    with monkeypatch.context() as patched:
        patched.setattr(Warehouse, "write", stopping)
        with pytest.raises(RuntimeError, match="stopped"):
            runs.run_full_refresh(spark, *tables, scratch)
    assert Warehouse(spark, scratch).current() == before
    again = runs.run_full_refresh(spark, *tables, scratch)
    assert sorted(map(tuple, again.collect())) == sorted((name, entry[2]) for name, entry in before.items())
    assert new_run_id() > max(entry[0] for entry in Warehouse(spark, scratch).current().values())
