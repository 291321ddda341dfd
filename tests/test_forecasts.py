"""Churn risks and revenue forecasts: quality on the generated tables, and no look into the future."""

import datetime
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.operators import forecasts
from orderlens.plans import jobs


def pair_share(stayed, left):
    """The share of pairs in which the customer who left has the higher value; equal values count half."""
    stayed = np.sort(stayed)
    return (np.searchsorted(stayed, left, "left") + np.searchsorted(stayed, left, "right")).sum() / 2 / len(stayed) / len(left)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_risks_rank_customers_as_well_as_their_order_counts(spark, data_root, folder):
    rows = jobs.churn_risk(spark, os.path.join(data_root, folder)).toPandas()
    assert not rows["risk"].isna().any() and rows["risk"].between(0, 1).all() and rows["customer_id"].is_unique
    stayed, left = rows[~rows["churned"]], rows[rows["churned"]]
    assert min(len(stayed), len(left)) >= 100
    assert pair_share(stayed["risk"], left["risk"]) >= pair_share(-stayed["orders_before"], -left["orders_before"]) - 0.03


def order_days(spark, later):
    """Made-up orders of 300 customers; ``later`` decides who buys in the latest 90 days."""
    day = datetime.date(2025, 12, 31)
    rows = [(i, day - datetime.timedelta(days=95 + i % 7 * 30 + n * 11)) for i in range(300) for n in range(i % 5 + 1)]
    rows += [(i, day - datetime.timedelta(days=i % 90)) for i in range(300) if later(i)] + [(999, day), (None, day), (5, None)]
    return spark.createDataFrame(rows, "customer_id long, order_date date")


def test_what_follows_the_cutoff_changes_no_risk(spark):
    found = [
        {r["customer_id"]: r["risk"] for r in forecasts.churn_risk(order_days(spark, later)).collect()}
        for later in (lambda i: i % 2, lambda i: i % 3 == 0)
    ]
    assert set(found[0]) == set(range(300)) and found[0] == pytest.approx(found[1], abs=1e-9)


def test_few_or_no_orders(spark):
    orders = order_days(spark, lambda i: False)
    assert forecasts.churn_risk(orders.where("customer_id is null or order_date is null")).collect() == []
    one = forecasts.churn_risk(orders.where("customer_id in (4, 999)")).collect()
    assert [(r["customer_id"], r["orders_before"], r["churned"]) for r in one] == [(4, 5, True)] and 0 <= one[0]["risk"] <= 1


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecasts_come_close_to_the_mean_of_the_year_before(spark, data_root, folder):
    monthly = jobs.monthly_category_revenue(spark, os.path.join(data_root, folder)).toPandas()
    rows = forecasts.revenue_forecast(spark.createDataFrame(monthly.fillna({"category": "none"}))).toPandas()
    monthly = monthly.fillna({"category": "none"})
    tested = rows[rows["actual"].notna()]
    assert len(rows) == 2 * len(tested) == 6 * monthly["category"].nunique() and not rows["forecast"].isna().any()
    first = tested["order_year_month"].min()
    year = sorted(m for m in monthly["order_year_month"].unique() if m < first)[-12:]
    means = monthly[monthly["order_year_month"].isin(year)].groupby("category")["total_revenue"].sum() / 12
    plain = (tested["category"].map(means).fillna(0) - tested["actual"]).abs().sum()
    assert (tested["forecast"] - tested["actual"]).abs().sum() <= 1.2 * plain


def test_forecast_grid_has_no_gaps_and_tests_see_only_the_past(spark):
    months = [f"{2023 + i // 12}-{i % 12 + 1:02d}" for i in range(30)]
    rows = [(m, "a", 10.0) for m in months] + [(m, None, 5.0) for m in months[:20:2]]
    schema = "order_year_month string, category string, total_revenue double"
    plain = forecasts.revenue_forecast(spark.createDataFrame(rows, schema))
    changed = forecasts.revenue_forecast(spark.createDataFrame([(m, c, v * 9 if m in months[-3:] else v) for m, c, v in rows], schema))
    read = lambda df: {(r["category"], r["order_year_month"]): (r["forecast"], r["actual"]) for r in df.collect()}
    first, second = read(plain), read(changed)
    assert sorted({m for _, m in first}) == ["2025-04", "2025-05", "2025-06", "2025-07", "2025-08", "2025-09"]
    assert first["a", "2025-05"] == (10.0, 10.0) and first["a", "2025-08"] == (10.0, None) and first[None, "2025-05"][1] == 0.0
    tested = [key for key in first if key[1] in months[-3:]]
    assert len(tested) == 6 and all(first[key][0] == second[key][0] for key in tested)
    assert forecasts.revenue_forecast(plain.select("order_year_month", "category", F.lit(1.0).alias("total_revenue")).limit(0)).count() == 0
