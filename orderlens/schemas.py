"""Declared schemas of the raw inputs and the cleaned and report outputs.

Every field is nullable: raw data arrives dirty and the reports keep null groups.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PRODUCTS = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("unit_price", DoubleType()),
)

CUSTOMER_RECORDS = _schema(
    ("customer_id", LongType()),
    ("name", StringType()),
    ("email", StringType()),
    ("region", StringType()),
    ("signup_date", StringType()),
    ("source", StringType()),
    ("loaded_at", TimestampType()),
)

ORDER_RECORDS = _schema(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("product", StringType()),
    ("amount", StringType()),
    ("order_date", StringType()),
    ("status", StringType()),
    ("ingested_at", TimestampType()),
    ("source_file", StringType()),
)

UPLOAD_LINES = _schema(
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("line", StringType()),
)

API_RECORDS = StructType(
    [
        StructField("record_id", LongType(), True),
        StructField("report", StringType(), True),
        StructField("producer", StringType(), True),
        StructField("fetched_at", TimestampType(), True),
    ]
    + [
        StructField(name, StringType(), True)
        for name in (
            "customer_id",
            "order_year_month", "month", "date", "period",
            "total_revenue", "revenue", "total", "value",
            "name", "customer_name", "customer",
            "region", "customer_region", "area",
            "total_spend", "spend",
            "order_count", "orders", "num_orders",
            "churned", "churn_status", "churn",
            "category",
        )
    ]
)

CUSTOMERS_CLEAN = _schema(
    ("customer_id", LongType()),
    ("name", StringType()),
    ("email", StringType()),
    ("region", StringType()),
    ("signup_date", DateType()),
    ("source", StringType()),
    ("loaded_at", TimestampType()),
    ("is_valid_email", BooleanType()),
)

ORDERS_CLEAN = _schema(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("product", StringType()),
    ("amount", DoubleType()),
    ("order_date", DateType()),
    ("status", StringType()),
    ("ingested_at", TimestampType()),
    ("source_file", StringType()),
    ("order_year_month", StringType()),
)

MONTHLY_REVENUE = _schema(("order_year_month", StringType()), ("total_revenue", DoubleType()))

TOP_CUSTOMERS = _schema(
    ("customer_id", LongType()),
    ("name", StringType()),
    ("region", StringType()),
    ("total_spend", DoubleType()),
    ("churned", BooleanType()),
)

CATEGORY_PERFORMANCE = _schema(
    ("category", StringType()),
    ("total_revenue", DoubleType()),
    ("avg_order_value", DoubleType()),
    ("number_of_orders", LongType()),
)

REGIONAL_ANALYSIS = _schema(
    ("region", StringType()),
    ("num_customers", LongType()),
    ("num_orders", LongType()),
    ("total_revenue", DoubleType()),
    ("avg_revenue_per_customer", DoubleType()),
)

# Raw input tables by name, as read by ``orderlens.sources.tables.load_table``.
RAW_TABLES = {
    "products": PRODUCTS,
    "customer_records": CUSTOMER_RECORDS,
    "order_records": ORDER_RECORDS,
    "upload_lines": UPLOAD_LINES,
    "api_records": API_RECORDS,
}
