"""Warehouse jobs: full refresh, table load and view registration.

The full refresh is the whole job end to end: read the nine raw exports, build
the six star-schema tables (each straight from raw exports), store them,
register the eight views over the stored copies and report the row counts
read back from storage.  Every run rebuilds every table from raw input, so a
rerun after a failure repairs a half-finished load.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.views import view_builders
from ordermart.plans.warehouse import TABLE_COLUMNS, TABLE_NAMES, Warehouse, slice_by_half_year, slice_by_states
from ordermart.sources.warehouse import Layout, load_warehouse, register_views, stored_tables

# Storage layout for very large warehouses: the order fact and the customer
# dimension bucketed alike on customer_id, so the per-customer aggregation
# and the join to customers read co-located buckets without a shuffle; both
# facts partitioned by purchase month, so half-year slices read six months'
# folders.  Bucket counts should give buckets of a few hundred MB.
LAYOUT_AT_SCALE: dict[str, Layout] = {
    "fact_orders": Layout(partition_by=("order_month",), bucket_by=("customer_id",), buckets=4096),
    "dim_customers": Layout(bucket_by=("customer_id",), buckets=4096),
    "order_items_detail": Layout(partition_by=("order_month",)),
}


def warehouse_load(
    spark: SparkSession,
    raw: Mapping[str, DataFrame],
    root: str,
    database: str,
    layouts: Mapping[str, Layout] | None = None,
) -> DataFrame:
    """Build and store the six tables; return (table_name, rows) read back from storage."""
    wh = Warehouse.from_raw(raw)
    builders = {name: (lambda name=name: wh.table(name)) for name in TABLE_NAMES}
    return load_warehouse(spark, builders, root, database, layouts=layouts)


def stored_warehouse(spark: SparkSession, database: str) -> Warehouse:
    """The warehouse as currently stored in ``database``."""
    return Warehouse.from_frames(stored_tables(spark, database, TABLE_COLUMNS))


def view_registration(spark: SparkSession, database: str) -> DataFrame:
    """Create or replace the eight views over the stored tables; return their row counts.

    The eight plans are independent, so they are analysed concurrently.
    """
    wh = stored_warehouse(spark, database)
    tables = (wh.fact_orders, wh.order_items_detail, wh.dim_customers, wh.dim_products, wh.dim_sellers, wh.dim_geography)
    builders = view_builders(*tables)
    with ThreadPoolExecutor(max_workers=len(builders)) as pool:
        built = dict(zip(builders, pool.map(lambda build: build(), builders.values())))
    return register_views(spark, built)


def etl_full_refresh(
    spark: SparkSession,
    raw: Mapping[str, DataFrame],
    root: str,
    database: str,
    layouts: Mapping[str, Layout] | None = None,
) -> DataFrame:
    """Read, build, store, register views; return stored counts plus a ``total`` row.

    ``layouts`` (for example :data:`LAYOUT_AT_SCALE`) partitions and buckets
    the stored tables; by default they are plain Parquet folders.
    """
    counts = warehouse_load(spark, raw, root, database, layouts)
    view_registration(spark, database)
    # one pass over the stored counts yields every table's row and the total
    report = counts.rollup("table_name").agg(F.sum("rows").cast("bigint").alias("rows")).select(
        F.coalesce(F.col("table_name"), F.lit("total")).alias("table_name"), "rows"
    )
    return report.orderBy(F.col("table_name") == F.lit("total"), "table_name")


def stored_view(
    spark: SparkSession,
    database: str,
    name: str,
    states: list[str] | None = None,
    year: int | None = None,
    half: int | None = None,
) -> DataFrame:
    """One of the eight views over the stored warehouse, optionally on a slice.

    Reading stored tables lets a month-partitioned fact skip the folders
    outside a half-year and a customer-bucketed fact join customers without
    a shuffle, so dashboards recompute slices without rebuilding anything.
    """
    wh = stored_warehouse(spark, database)
    if states:
        wh = slice_by_states(wh, states)
    if year is not None and half is not None:
        wh = slice_by_half_year(wh, year, half)
    builders = view_builders(
        wh.fact_orders, wh.order_items_detail, wh.dim_customers, wh.dim_products, wh.dim_sellers, wh.dim_geography
    )
    if name not in builders:
        raise ValueError(f"unknown view {name!r}; expected one of {', '.join(builders)}")
    return builders[name]()
