"""Dashboard views over report records: field conforming, month filter, name search and sorting.

The dashboard receives report rows as strings from several producers that name fields
differently. These operators give every record canonical, typed fields and then filter, search
and number them, all as column expressions over the whole table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import month_label_day, year_month
from orderlens.functions.numbers import parse_loose_number
from orderlens.plans.warehouse import new_run_id, shared_root

# Field aliases in priority order, per report: the first non-null alias wins, and an empty
# string counts as a value.
REVENUE_FIELDS = {
    "month": ("order_year_month", "month", "date", "period"),
    "revenue": ("total_revenue", "revenue", "total", "value"),
}
CUSTOMER_FIELDS = {
    "name": ("customer_name", "customer", "name"),
    "region": ("region", "customer_region", "area"),
    "total_spend": ("total_spend", "spend", "total"),
    "order_count": ("order_count", "orders"),
    "churn": ("churn_status", "churned", "churn"),
}
CATEGORY_FIELDS = {
    "category": ("category", "name"),
    "revenue": ("total_revenue", "revenue", "total", "value"),
}
REGION_FIELDS = {
    "region": ("region", "name"),
    "revenue": ("total_revenue", "revenue", "total"),
    "orders": ("num_orders", "orders", "order_count"),
}

NUMERIC_FIELDS = ("total_revenue", "revenue", "total", "value", "total_spend", "spend",
                  "order_count", "orders", "num_orders")
MONTH_FIELDS = ("order_year_month", "month", "date", "period")


def first_present(df: DataFrame, aliases) -> Column:
    """First non-null of the aliases present in ``df`` (null when none is)."""
    present = [F.col(a) for a in aliases if a in df.columns]
    if not present:
        return F.lit(None).cast("string")
    return F.coalesce(*present) if len(present) > 1 else present[0]


def conform_columns(df: DataFrame, fields: dict, text_fields=(), number_fields=(), keep=("record_id",)) -> DataFrame:
    """Project ``keep`` plus one column per canonical field.

    Text fields default to ''; number fields are read with the lenient dashboard rule, so a
    missing or unreadable value is 0.
    """
    cols = [F.col(k) for k in keep]
    for name, aliases in fields.items():
        value = first_present(df, aliases)
        if name in number_fields:
            value = parse_loose_number(value)
        elif name in text_fields:
            value = F.coalesce(value, F.lit(""))
        cols.append(value.alias(name))
    return df.select(*cols)


def _report(records: DataFrame, report: str) -> DataFrame:
    return records.where(F.col("report") == F.lit(report))


def conform_revenue_records(records: DataFrame, keep=("record_id",)) -> DataFrame:
    return conform_columns(_report(records, "revenue"), REVENUE_FIELDS,
                           text_fields=("month",), number_fields=("revenue",), keep=keep)


def conform_customer_records(records: DataFrame) -> DataFrame:
    return conform_columns(_report(records, "top-customers"), CUSTOMER_FIELDS,
                           text_fields=("name", "region", "churn"), number_fields=("total_spend", "order_count"))


def conform_category_records(records: DataFrame, keep=("record_id",)) -> DataFrame:
    return conform_columns(_report(records, "categories"), CATEGORY_FIELDS,
                           text_fields=("category",), number_fields=("revenue",), keep=keep)


def conform_region_records(records: DataFrame, keep=("record_id",)) -> DataFrame:
    return conform_columns(_report(records, "regions"), REGION_FIELDS,
                           text_fields=("region",), number_fields=("revenue", "orders"), keep=keep)


def dashboard_feed_check(records: DataFrame, monthly: DataFrame, categories: DataFrame, regions: DataFrame) -> DataFrame:
    """What every dashboard producer last served per month, category and region, beside the reports' figures.

    A producer is held against every label of each report that it has served at all. Months are compared
    as ``yyyy-MM``; a category that is null or empty counts as ''. Of several records for one label the
    latest fetched counts. ``agrees`` allows for less than a cent of difference.
    """
    keep = ("report", "producer", "fetched_at", "record_id")
    revenue = conform_revenue_records(records, keep).withColumn("month", year_month(month_label_day("month"))).where("month IS NOT NULL")
    served = None
    figures = None
    for rows, label, report, name, column in (
        (revenue, "month", monthly, "revenue", "order_year_month"),
        (conform_category_records(records, keep), "category", categories, "categories", "category"),
        (conform_region_records(records, keep), "region", regions, "regions", "region"),
    ):
        rows = rows.select(*keep, F.col(label).alias("label"), "revenue")
        held = report.groupBy(F.lit(name).alias("report"), F.coalesce(column, F.lit("")).alias("label")).agg(
            F.sum("total_revenue").alias("report_revenue")
        )
        served = rows if served is None else served.unionByName(rows)
        figures = held if figures is None else figures.unionByName(held)
    latest = served.groupBy("report", "producer", "label").agg(F.max(F.struct("fetched_at", "record_id", "revenue")).alias("_last"))
    expected = records.select("report", "producer").distinct().join(figures, "report")
    both = latest.select("report", "producer", "label", F.col("_last.revenue").alias("served_revenue")).unionByName(
        expected, allowMissingColumns=True
    )
    checked = both.groupBy("report", "producer", "label").agg(
        F.max("served_revenue").alias("served_revenue"), F.max("report_revenue").alias("report_revenue")
    )
    close = F.abs(F.col("served_revenue") - F.col("report_revenue")) < 0.01
    return checked.withColumn("agrees", F.coalesce(close, F.lit(False)))


def _field_rows(records: DataFrame, fields) -> DataFrame:
    """One row per record and non-null field among ``fields``: (record_id, field, text)."""
    present = [f for f in fields if f in records.columns]
    stacked = records.select(
        "record_id",
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in present])).alias("_f"),
    )
    return stacked.select("record_id", "_f.field", "_f.text").where(F.col("text").isNotNull())


def parse_loose_numbers(records: DataFrame) -> DataFrame:
    """Every non-null numeric text field with its lenient numeric reading."""
    return _field_rows(records, NUMERIC_FIELDS).withColumn("number", parse_loose_number("text"))


def parse_months(records: DataFrame) -> DataFrame:
    """Every non-null month label field read as a day (first of the month for ``yyyy-MM``)."""
    return _field_rows(records, MONTH_FIELDS).withColumn("month_day", month_label_day("text"))


def filter_month_range(conformed: DataFrame, start: str | None = "2023-01", end: str | None = "2024-06",
                       col: str = "month") -> DataFrame:
    """Keep rows whose month, read as a day, lies within the inclusive bounds.

    An empty or unreadable bound is ignored; with at least one bound in force, rows whose month
    is unreadable are dropped; with none, all rows stay.
    """
    day = month_label_day(col)
    cond = None
    for bound, op in ((start, "ge"), (end, "le")):
        if bound is None:
            continue
        b = month_label_day(F.lit(bound))
        test = F.when(b.isNull(), F.lit(True)).otherwise(day >= b if op == "ge" else day <= b)
        cond = test if cond is None else cond & test
    if cond is None:
        return conformed
    return conformed.where(F.coalesce(cond, F.lit(False)))


def search_name(df: DataFrame, query: str = "", col: str = "name") -> DataFrame:
    """Rows whose lower-cased name contains the trimmed, lower-cased query as a literal substring."""
    q = (query or "").strip().lower()
    if not q:
        return df
    return df.where(F.lower(F.coalesce(F.col(col), F.lit(""))).contains(F.lit(q)))


def global_positions(df: DataFrame, keys: list[tuple[Column, bool]], partitions: int | None = None) -> DataFrame:
    """Add ``position`` 1, 2, ... following ``keys`` (``(expression, ascending)`` pairs, nulls
    last, forming a total order) without a single-task window.

    Rows are range-partitioned on the keys and sorted within each partition; an id increasing
    within each partition gives the local rank, and a small table of per-partition counts (one
    row per partition) gives each partition's offset. The rows are spread over all partitions;
    only the partition counts pass through a one-partition window.

    Range boundaries come from a sample, so rows and counts must share one partitioning: the
    partitioned rows are written to the shared folder when this is called, and both read them.
    """
    n = partitions or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    names = [f"_k{i}" for i in range(len(keys))]
    order = [F.col(nm).asc_nulls_last() if asc else F.col(nm).desc_nulls_last()
             for nm, (_, asc) in zip(names, keys)]
    sorted_rows = (
        df.select(*df.columns, *[expr.alias(nm) for nm, (expr, _) in zip(names, keys)])
        .repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id())
        .select("_part", "_local", *df.columns)
    )
    path = f"{shared_root(df.sparkSession)}/orderlens/positions/{new_run_id()}"
    sorted_rows.write.parquet(path)
    sorted_rows = df.sparkSession.read.schema(sorted_rows.schema).parquet(path)
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_local").alias("_first"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_offset", "_first")
    return sorted_rows.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + (F.col("_local") - F.col("_first")) + 1).alias("position"), *df.columns
    )


def sort_key(df: DataFrame, key: str | None, direction: str = "desc", tie: str = "record_id",
             collation: str | None = None) -> list[tuple[Column, bool]]:
    """Keys for the dashboard table sort: ``key`` in the direction, then ``tie`` ascending.

    An unknown key orders by ``tie`` alone. With ``collation`` (for example 'UNICODE'), text keys
    compare in that collation's order.
    """
    keys = []
    if key is not None and key in df.columns:
        k = F.col(key)
        if collation:
            k = F.collate(k, collation)
        keys.append((k, not direction.lower().startswith("desc")))
    keys.append((F.col(tie), True))
    return keys


def number_rows(df: DataFrame, key: str | None, direction: str = "desc", tie: str = "record_id",
                collation: str | None = None) -> DataFrame:
    """Add ``position`` by the dashboard sort (:func:`sort_key`), computed with :func:`global_positions`."""
    return global_positions(df, sort_key(df, key, direction, tie, collation))
