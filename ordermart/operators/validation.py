"""Data-quality checks on the raw exports and the built dimensions.

Each check names rows that the star schema or the views treat specially --
lines without an order, orders without a customer, customers without a map
point, untranslated categories, repeated keys and rows, unreadable times --
so a data team can see what the joins silently drop or multiply.

Anti-joins and counts only; duplicate detection is two-phase (group by the
whole row, then by key), which combines repeated rows map-side so one hot
repeated row is never shuffled as many rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.numbers import MONEY, money
from ordermart.functions.text import title_case
from ordermart.functions.time import month_label, parse_wallclock
from ordermart.operators.star import typed_orders
from ordermart.operators.views import delivered
from ordermart.sources.raw import RAW_TABLES, TIME_COLUMNS


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def orphan_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines whose order id is absent from the order export (repeats kept)."""
    return items.join(orders.select("order_id").distinct(), "order_id", "left_anti").select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"
    )


def unmatched_order_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders whose customer id is absent from the customer export."""
    known = customers.select("customer_id").distinct()
    return (
        delivered(typed_orders(orders))
        .join(known, "customer_id", "left_anti")
        .select("order_id", "customer_id", month_label("order_purchase_timestamp").alias("order_month"))
    )


def unmatched_customer_zips(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Customer rows whose zip prefix has no geolocation point (repeats kept)."""
    # one row per zip: a zip holding many points must not land whole on the
    # build side of the anti join
    zips = (
        geolocation.select(F.col("geolocation_zip_code_prefix").alias("customer_zip_code_prefix"))
        .where(F.col("customer_zip_code_prefix").isNotNull())
        .distinct()
    )
    return customers.join(zips, "customer_zip_code_prefix", "left_anti").select(
        "customer_id", "customer_zip_code_prefix", "customer_state"
    )


def untranslated_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Category names without an English translation, their product count and fallback label."""
    translated = translation.where(F.col("product_category_name_english").isNotNull()).select(
        "product_category_name"
    )
    return (
        products.where(F.col("product_category_name").isNotNull())
        .join(translated, "product_category_name", "left_anti")
        .groupBy("product_category_name")
        .agg(F.count(F.lit(1)).alias("products"))
        .select(
            "product_category_name",
            "products",
            title_case(F.translate("product_category_name", "_", " ")).alias("category"),
        )
        .orderBy("product_category_name")
    )


def repeated_keys(table: DataFrame, table_name: str, key: str) -> DataFrame:
    """Keys of ``table`` found on more than one row, with total and distinct row counts.

    Rows are compared on all columns with NULL equal to NULL.
    """
    per_row = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_row.groupBy(key)
        .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            F.col(key).cast("string").alias("key_value"),
            F.col("rows").cast("bigint").alias("rows"),
            F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        )
    )


def duplicate_dimension_keys(dim_customers: DataFrame, dim_sellers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Dimension keys occurring on several rows, which multiply joined fact rows."""
    return _union_all(
        [
            repeated_keys(dim_customers, "dim_customers", "customer_id"),
            repeated_keys(dim_sellers, "dim_sellers", "seller_id"),
            repeated_keys(dim_products, "dim_products", "product_id"),
        ]
    ).orderBy("table_name", "key_value")


def unreadable_times(table: DataFrame, table_name: str, columns: tuple[str, ...]) -> DataFrame:
    """Per time column of one export: present texts and how many do not parse.

    One pass over the table computes every column's counts; the single result
    row is then unpivoted to one row per column.
    """
    aggs = []
    for c in columns:
        aggs.append(F.count(c).alias(f"{c}__present"))
        aggs.append(F.count_if(F.col(c).isNotNull() & parse_wallclock(c).isNull()).alias(f"{c}__bad"))
    wide = table.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__present").alias("present"),
                F.col(f"{c}__bad").alias("unparseable"),
            )
            for c in columns
        ]
    )
    return wide.select(F.explode(rows).alias("r")).select(
        F.lit(table_name).alias("table_name"),
        "r.column_name",
        F.col("r.present").cast("bigint").alias("present"),
        F.col("r.unparseable").cast("bigint").alias("unparseable"),
    )


def bad_timestamp_report(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per parsed time column: present values and those that could not be read."""
    return _union_all(
        [
            unreadable_times(orders, "raw_orders", TIME_COLUMNS["raw_orders"]),
            unreadable_times(reviews, "raw_order_reviews", TIME_COLUMNS["raw_order_reviews"]),
        ]
    )


def repeated_rows(table: DataFrame, table_name: str) -> DataFrame:
    """Record count, distinct records and extra copies of one table (all columns compared)."""
    per_row = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"),
    )


def duplicate_raw_rows(raw) -> DataFrame:
    """Exact repeated records in each of the nine raw exports."""
    return _union_all([repeated_rows(raw[name], name) for name in RAW_TABLES])


def payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments do not add up to the price and freight of their lines.

    A line sent twice (same order and line number) counts once, every payment counts.
    Missing amounts, lines and payments count as 0, so an order with neither balances.
    """
    line = items.groupBy("order_id", "order_item_id").agg(*[F.max(money(c)).alias(c) for c in ("price", "freight_value")])
    zero = F.lit(0).cast(MONEY)
    amount = lambda c: F.coalesce(F.sum(c), zero)
    due = line.groupBy("order_id").agg((amount("price") + amount("freight_value")).alias("due"))
    paid = payments.groupBy("order_id").agg(amount(money("payment_value")).alias("paid"))
    both = orders.select("order_id", "order_status").join(due, "order_id", "left").join(paid, "order_id", "left")
    both = both.withColumns({c: F.coalesce(c, zero) for c in ("due", "paid")}).withColumn("difference", F.col("paid") - F.col("due"))
    return both.where("difference <> 0").select("order_id", "order_status", *[F.col(c).cast("double").alias(c) for c in ("due", "paid", "difference")])
