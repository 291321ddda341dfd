"""Joins behind the reports: orders to customers and orders to products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.cleaning import CUSTOMER_CLEAN_COLUMNS, ORDER_CLEAN_COLUMNS, keep_first_per_key

PRODUCT_COLUMNS = ("product_id", "product_name", "category", "unit_price")


def attach_customer_fields(rows: DataFrame, customers: DataFrame, fields=("name", "region")) -> DataFrame:
    """Left-join rows keyed by customer_id (null matching null) to the cleaned customers' ``fields``.

    ``customers`` has one row per id, so every row appears exactly once. Ids meet in a plain
    equi-join, which keeps the partitioning by id that cleaning left behind; the one customer
    without an id is looked up apart and given to the rows without an id.
    """
    c = customers.select(F.col("customer_id").alias("_c_customer_id"), F.struct(*fields).alias("_customer"))
    without_id = customers.where(F.col("customer_id").isNull()).select(F.struct(*fields).alias("_customer")).scalar()
    joined = rows.join(c, rows["customer_id"] == c["_c_customer_id"], "left").withColumn(
        "_customer", F.when(F.col("customer_id").isNull(), without_id).otherwise(F.col("_customer"))
    )
    return joined.select(*rows.columns, *[F.col("_customer")[f].alias(f) for f in fields])


def attach_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Cleaned orders with all details of their customer, each order exactly once.

    The cleaned customer table grows with the data, so no broadcast is forced. Adaptive execution
    splits the partition of a large account on the order side and repeats the customer rows. Orders
    without an id all take the one customer without an id and stay out of the shuffle.
    """
    details = [c for c in CUSTOMER_CLEAN_COLUMNS if c != "customer_id"]
    no_id = F.col("customer_id").isNull()
    customer = customers.where(no_id).select(F.struct(*details)).scalar()
    anonymous = orders.where(no_id).withColumn("_customer", customer)
    anonymous = anonymous.select(*orders.columns, *[F.col("_customer")[c].alias(c) for c in details])
    joined = orders.where(~no_id).join(customers.where(~no_id), "customer_id", "left").select(*anonymous.columns)
    joined = joined.unionByName(anonymous)
    return joined.select(*ORDER_CLEAN_COLUMNS, *details, *[x for x in orders.columns if x not in ORDER_CLEAN_COLUMNS])


def attach_products(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Left-join orders to products where product equals product_name exactly, null matching null.

    An order whose name is listed k times appears k times; one matching none appears once with
    null product columns. Spark broadcasts the product list while its size in bytes allows it.
    """
    p = products.select(*PRODUCT_COLUMNS)
    joined = orders.join(p, orders["product"].eqNullSafe(p["product_name"]), "left")
    return joined.select(*orders.columns, *PRODUCT_COLUMNS)


def one_listing_per_name(products: DataFrame) -> DataFrame:
    """The listing with the smallest product id of every product name, so that no order meets two."""
    return keep_first_per_key(products, "product_name", [F.col(c).asc_nulls_last() for c in ("product_id", "category", "unit_price")])


def enrich_orders(orders_clean: DataFrame, customers_clean: DataFrame, products: DataFrame) -> DataFrame:
    """The wide fact table: cleaned orders, then customer details, then product details."""
    return attach_products(attach_customers(orders_clean, customers_clean), products)


def completed_orders(enriched: DataFrame, status: str = "completed") -> DataFrame:
    """Rows whose status is exactly ``status``; padded or other statuses are left out."""
    return enriched.where(F.col("status") == F.lit(status))


def completed_order_lines(orders_clean: DataFrame, products: DataFrame, status: str = "completed") -> DataFrame:
    """Completed orders with product details but no customer columns.

    The customer join keeps every order exactly once (the cleaned customer table has one row
    per id), so a report that reads no customer column gives the same result from these lines
    without that join. Reports by customer or region aggregate the lines per customer first and
    join only those per-customer rows (:func:`attach_customer_fields`), so the order lines are
    never shuffled for the customer join; hot keys are combined map-side instead.
    """
    return completed_orders(attach_products(orders_clean, products), status)


def unmatched_orders(orders_with_customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders (any status) that match no customer (null name) or no product, with both flags.

    The product test is a semi-join against the distinct product names, so repeated names do
    not multiply rows.
    """
    names = products.select(F.col("product_name").alias("_p_name")).distinct().withColumn("_listed", F.lit(True))
    flagged = orders_with_customers.join(
        names, orders_with_customers["product"].eqNullSafe(names["_p_name"]), "left"
    ).select(
        "order_id", "customer_id", "product", "status",
        F.col("name").isNull().alias("no_customer"),
        F.col("_listed").isNull().alias("no_product"),
    )
    return flagged.where(F.col("no_customer") | F.col("no_product"))


def merge_report(orders_clean: DataFrame, customers_clean: DataFrame, products: DataFrame) -> DataFrame:
    """One row: orders with no customer name after the customer join, and enriched rows with no product.

    Orders are counted per customer id first and only those counts meet the customer table,
    so the order lines are not shuffled for the customer join. Each order that matches no
    product gives exactly one enriched row, so the product count needs no customer columns.
    """
    per_customer = orders_clean.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_orders"))
    no_customer = attach_customer_fields(per_customer, customers_clean, ("name",)).agg(
        F.coalesce(F.sum(F.when(F.col("name").isNull(), F.col("_orders"))), F.lit(0)).cast("long").alias("no_customer")
    )
    no_product = attach_products(orders_clean, products).agg(F.count_if(F.col("product_id").isNull()).alias("no_product"))
    return no_customer.select("no_customer", no_product.select("no_product").scalar().alias("no_product"))
