"""Forecasts from past orders: revenue per category, and which customers may stop buying."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.reports import CHURN_DAYS
from orderlens.plans.warehouse import written_once

AHEAD = 3  # months to forecast
SPANS = (3, 6, 12)  # months that a mean may cover


# ---------------------------------------------------------------------------------------------
# Revenue per category
# ---------------------------------------------------------------------------------------------

def month_grid(monthly: DataFrame) -> DataFrame:
    """``category, month, revenue`` for every category and month from the first to the last; gaps are 0.

    ``monthly`` has one row per category and month with revenue. ``month`` counts months since year 0.
    """
    month = F.substring("order_year_month", 1, 4).cast("int") * 12 + F.substring("order_year_month", 6, 2).cast("int") - 1
    known = monthly.select("category", month.alias("month"), F.col("total_revenue").alias("revenue"))
    span = known.agg(F.min("month").alias("first"), F.max("month").alias("last")).first()
    if span["first"] is None:
        return known
    months = F.explode(F.sequence(F.lit(span["first"]), F.lit(span["last"]))).alias("month")
    empty = known.select("category").distinct().select("category", months, F.lit(0.0).alias("revenue"))
    return known.unionByName(empty).groupBy("category", "month").agg(F.sum("revenue").alias("revenue"))


def forecast_after(grid: DataFrame, base: int) -> DataFrame:
    """``category, forecast``: expected revenue a month in the ``AHEAD`` months after ``base``, from months up to it.

    Two means are combined half and half: that of the latest year, which is steady, and that of the
    latest 3, 6 or 12 months, whichever came closest over the year before. A shorter span has to beat
    the longest by a tenth.
    """
    past = Window.partitionBy("category").orderBy("month")
    known = grid.where(F.col("month") <= base)
    means = known.select("*", *(F.avg("revenue").over(past.rowsBetween(1 - n, 0)).alias(f"mean{n}") for n in SPANS))
    errors = {
        f"error{n}": sum(F.abs(F.lead("revenue", h).over(past) - F.col(f"mean{n}")) for h in range(1, AHEAD + 1)) for n in SPANS
    }
    recent = F.col("month") > base - 12 - AHEAD
    summed = means.withColumns(errors).groupBy("category").agg(
        *(F.sum(F.when(recent, F.col(f"error{n}"))).alias(f"error{n}") for n in SPANS),
        *(F.max(F.when(F.col("month") == base, F.col(f"mean{n}"))).alias(f"mean{n}") for n in SPANS),
    )
    weight = lambda n: F.coalesce(F.col(f"error{n}"), F.lit(0.0)) * (1.0 if n == max(SPANS) else 1.1)
    best = F.array_min(F.array(*(F.struct(weight(n).alias("error"), F.lit(-n).alias("span"), F.col(f"mean{n}").alias("mean")) for n in SPANS)))
    return summed.select("category", F.coalesce((best["mean"] + F.col(f"mean{max(SPANS)}")) / 2, F.lit(0.0)).alias("forecast"))


def revenue_forecast(monthly: DataFrame) -> DataFrame:
    """Forecast and actual revenue per category for the latest three months and the three after them.

    The latest three are forecast from the months before them, as a test of the method. ``monthly`` is
    the revenue per month and category, a small table.
    """
    grid = written_once(month_grid(written_once(monthly, "monthly-revenue")), "month-grid")
    last = grid.agg(F.max("month")).first()[0] or 0
    parts = []
    for base in (last - AHEAD, last):
        months = F.explode(F.sequence(F.lit(base + 1), F.lit(base + AHEAD))).alias("month")
        categories = grid.select("category").distinct().select(F.col("category").alias("_category"), months)
        met = F.col("category").eqNullSafe(F.col("_category"))
        parts.append(categories.join(forecast_after(grid, base), met, "left").select(
            F.col("_category").alias("category"), "month", F.coalesce("forecast", F.lit(0.0)).alias("forecast")))
    actual = grid.select(F.col("category").alias("_category"), F.col("month").alias("_month"), F.col("revenue").alias("actual"))
    rows = parts[0].unionByName(parts[1])
    rows = rows.join(actual, F.col("category").eqNullSafe(F.col("_category")) & (F.col("month") == F.col("_month")), "left")
    label = F.format_string("%04d-%02d", F.expr("cast(month div 12 as int)"), F.col("month") % 12 + 1)
    return rows.select("category", label.alias("order_year_month"), "forecast", "actual")


# ---------------------------------------------------------------------------------------------
# Customers who may stop buying
# ---------------------------------------------------------------------------------------------

def buying_habits(days: DataFrame, cutoff: Column) -> DataFrame:
    """What each customer's orders before ``cutoff`` tell, and ``churned``: no order in the ``CHURN_DAYS`` from it on.

    ``days`` has ``customer_id, day, orders``. Customers without an earlier order are left out.
    """
    age = F.datediff(cutoff, F.col("day"))
    before = lambda least, most: F.coalesce(F.sum(F.when(age.between(least, most), F.col("orders"))), F.lit(0))
    return days.groupBy("customer_id").agg(
        before(1, 10**6).alias("orders_before"),
        F.log1p(before(1, 10**6)).alias("all_orders"),
        F.log1p(before(1, 90)).alias("quarter_orders"),
        F.log1p(before(1, 365)).alias("year_orders"),
        F.log1p(F.min(F.when(age > 0, age))).alias("days_since_last"),
        F.log1p(F.max(F.when(age > 0, age))).alias("days_since_first"),
        (before(-CHURN_DAYS, 0) == 0).alias("churned"),
    ).where("orders_before > 0")


HABITS = ["all_orders", "quarter_orders", "year_orders", "days_since_last", "days_since_first"]


def churn_risk(lines: DataFrame) -> DataFrame:
    """Every earlier buyer's risk of not buying in the latest 90 days, and whether that came true.

    The model learns from the 90 days before those: habits up to their start, and who bought in them.
    So nothing from the latest 90 days enters a risk. If all customers did the same then, the risk falls
    with the number of orders. Lines are combined per customer and day first.
    """
    days = lines.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).groupBy(
        "customer_id", F.col("order_date").alias("day")
    ).agg(F.count("*").alias("orders"))
    days = written_once(days, "buying-days")
    latest = days.agg(F.max("day")).first()[0]
    cutoff = F.date_sub(F.lit(latest).cast("date"), CHURN_DAYS)
    assemble = VectorAssembler(inputCols=HABITS, outputCol="features")
    earlier = days.where(F.col("day") < cutoff)
    learned = buying_habits(earlier, F.date_sub(cutoff, CHURN_DAYS)).withColumn("label", F.col("churned").cast("double"))
    scored = buying_habits(days, cutoff)
    if learned.agg(F.count_distinct("label")).first()[0] == 2:
        model = LogisticRegression(regParam=0.001, maxIter=50).fit(assemble.transform(learned))
        scored = model.transform(assemble.transform(scored)).withColumn("risk", vector_to_array("probability")[1])
    else:
        scored = scored.withColumn("risk", 1 / (1 + F.col("orders_before")))
    return scored.select("customer_id", "orders_before", "risk", "churned")
