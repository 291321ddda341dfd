"""Cleaning of raw customer versions and raw order rows.

Both cleaners are pure DataFrame transformations; the jobs in ``orderlens.plans`` read the raw
tables and write the results. Shuffles happen only where the semantics need them: once for the
newest-version-per-customer ranking and once for the per-product median.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import parse_iso_day, parse_order_day, year_month
from orderlens.functions.numbers import parse_strict_number
from orderlens.functions.status import normalize_status
from orderlens.functions.text import fill_blank, is_valid_email, strip_space, tokens_to_null
from orderlens.operators.median import median_from_weights, value_weights

CUSTOMER_CLEAN_COLUMNS = (
    "customer_id", "name", "email", "region", "signup_date", "source", "loaded_at", "is_valid_email",
)
ORDER_CLEAN_COLUMNS = (
    "order_id", "customer_id", "product", "amount", "order_date", "status",
    "ingested_at", "source_file", "order_year_month",
)


# ---------------------------------------------------------------------------------------------
# Customers
# ---------------------------------------------------------------------------------------------

def normalize_customer_text(records: DataFrame) -> DataFrame:
    """Tokens to null in every text column, then trim name and region, default the region,
    lower-case e-mail and flag valid e-mails. One output row per input row."""
    df = tokens_to_null(records)
    return df.withColumns(
        {
            "name": strip_space("name"),
            "region": fill_blank(strip_space("region")),
            "email": F.lower("email"),
        }
    ).withColumn("is_valid_email", is_valid_email("email"))


def keep_first_per_key(df: DataFrame, key: str, ordering: list[Column]) -> DataFrame:
    """Keep the first row per ``key`` (nulls form one group) under ``ordering``.

    ``row_number() == 1`` is planned with a partial ``WindowGroupLimit`` before the shuffle, so
    a hot key sends at most one row per input partition across the network.
    """
    w = Window.partitionBy(key).orderBy(*ordering)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def newest_first(date_col: str, tie_columns) -> list[Column]:
    """Latest date first (null dates last), then ties ascending in code-point order, nulls last."""
    return [F.col(date_col).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_columns]


def clean_customers(records: DataFrame) -> DataFrame:
    """One current row per customer_id from raw customer versions.

    Text is normalised as in :func:`normalize_customer_text`; ``signup_date`` is parsed with the
    single ISO day layout. The newest signup wins; ties go to the smallest
    (name, email, region, source, loaded_at).
    """
    df = normalize_customer_text(records).withColumn("signup_date", parse_iso_day("signup_date"))
    kept = keep_first_per_key(
        df, "customer_id", newest_first("signup_date", ["name", "email", "region", "source", "loaded_at"])
    )
    return kept.select(*CUSTOMER_CLEAN_COLUMNS)


def latest_customer_versions(records: DataFrame) -> DataFrame:
    """The newest raw version per customer_id by parsed signup day, values exactly as stored."""
    df = records.withColumn("_day", parse_iso_day("signup_date"))
    ordering = [F.col("_day").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in ("name", "email", "region", "signup_date", "source", "loaded_at")
    ]
    return keep_first_per_key(df, "customer_id", ordering).drop("_day")


def unparsed_signup_dates(records: DataFrame) -> DataFrame:
    """One row: rows whose signup date is missing or unparsable, and all rows (before dedup)."""
    # Missing-value tokens never match the day layout, so they count as unparsed too.
    day = parse_iso_day("signup_date")
    return records.agg(
        F.count_if(day.isNull()).alias("unparsed"),
        F.count(F.lit(1)).alias("total_rows"),
    )


# ---------------------------------------------------------------------------------------------
# Orders
# ---------------------------------------------------------------------------------------------

def drop_keyless_rows(df: DataFrame, keys=("order_id", "customer_id")) -> DataFrame:
    """Drop rows whose keys are all null; a row with any key is kept."""
    return df.dropna(how="all", subset=list(keys))


def parse_order_fields(records: DataFrame) -> DataFrame:
    """Tokens to null, drop rows with neither id, parse the date and the amount (no imputation).

    The status is normalised and the year-month key derived too, so the only step left for a
    cleaned order is filling missing amounts.
    """
    df = drop_keyless_rows(tokens_to_null(records))
    return df.withColumns(
        {
            "order_date": parse_order_day("order_date"),
            "amount": parse_strict_number("amount"),
            "status": normalize_status("status"),
        }
    ).withColumn("order_year_month", year_month("order_date"))


def product_medians(parsed: DataFrame, buckets: int = 64) -> DataFrame:
    """Exact median of the parsed amounts per non-null product text: ``(product, median, value_count)``."""
    keyed = parsed.where(F.col("product").isNotNull())
    return median_from_weights(value_weights(keyed, "product", "amount"), "product", "amount", buckets=buckets)


def fill_amounts(parsed: DataFrame, medians: DataFrame, keep_fill_flag: bool = False, keep=()) -> DataFrame:
    """Fill null amounts with the product's median (``medians``: product, median).

    Only rows without an amount meet the medians; the others pass by without a shuffle. With
    ``keep_fill_flag`` the rows also carry ``amount_imputed``, true where the amount was missing
    and a median filled it. ``keep`` names other columns of ``parsed`` to pass on.
    """
    columns = [*ORDER_CLEAN_COLUMNS, *keep, *(["amount_imputed"] if keep_fill_flag else [])]
    known = parsed.where(F.col("amount").isNotNull()).withColumn("amount_imputed", F.lit(False))
    m = medians.select(F.col("product").alias("_m_product"), F.col("median").alias("_median"))
    missing = parsed.where(F.col("amount").isNull()).join(m, F.col("product") == F.col("_m_product"), "left")
    filled = missing.withColumns({"amount": F.col("_median"), "amount_imputed": F.col("_median").isNotNull()})
    return known.select(*columns).unionByName(filled.select(*columns))


def clean_orders(records: DataFrame, buckets: int = 64, keep_fill_flag: bool = False, keep=()) -> DataFrame:
    """Cleaned order rows: parsed dates and amounts, keyless rows dropped, missing amounts filled
    with the exact per-product median over all kept rows (any status), statuses normalised.
    ``keep`` names further columns of ``records`` to pass on."""
    parsed = parse_order_fields(records)
    return fill_amounts(parsed, product_medians(parsed, buckets), keep_fill_flag, keep)


def clean_orders_with_texts(records: DataFrame) -> DataFrame:
    """Cleaned orders with ``amount_text``, the amount as it was typed (null if missing), and ``amount_imputed``."""
    return clean_orders(records.withColumn("amount_text", F.col("amount")), keep_fill_flag=True, keep=("amount_text",))


def product_median_amounts(records: DataFrame, buckets: int = 64) -> DataFrame:
    """Per product: the exact median used for filling, known-amount and missing-amount counts."""
    parsed = parse_order_fields(records).where(F.col("product").isNotNull())
    counts = parsed.groupBy("product").agg(
        F.count("amount").alias("amount_count"),
        F.count_if(F.col("amount").isNull()).alias("missing_count"),
    )
    medians = product_medians(parsed, buckets).select("product", F.col("median").alias("median_amount"))
    return counts.join(medians, "product", "left").select("product", "median_amount", "amount_count", "missing_count")
