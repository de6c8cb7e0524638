"""Run reports: row counts, dimension cardinalities and delivery summary.

A full refresh reports these figures; here each is a DataFrame of a few rows
built from one aggregate per table, combined with ``unionByName`` -- never a
driver-side loop over collected results.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.numbers import rounded_pct
from ordermart.sources.raw import RAW_TABLES


def row_count(df: DataFrame, **labels: str) -> DataFrame:
    """One row: the given label columns and ``rows``, the record count of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        *[F.lit(v).alias(k) for k, v in labels.items()], "rows"
    )


def raw_ingest(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Record count of each of the nine raw exports (repeats and junk rows count)."""
    return reduce(DataFrame.unionByName, [row_count(raw[n], table_name=n) for n in RAW_TABLES])


def table_row_counts(raw: Mapping[str, DataFrame], built: Mapping[str, DataFrame]) -> DataFrame:
    """Counts of every raw and built table, plus the warehouse total of the built ones."""
    raw_rows = [row_count(raw[n], stage="raw", table_name=n) for n in RAW_TABLES]
    built_rows = reduce(
        DataFrame.unionByName, [row_count(df, stage="built", table_name=n) for n, df in built.items()]
    )
    total = built_rows.agg(F.sum("rows").cast("bigint").alias("rows")).select(
        F.lit("total").alias("stage"), F.lit("warehouse").alias("table_name"), "rows"
    )
    return reduce(DataFrame.unionByName, [*raw_rows, built_rows, total])


def dimension_cardinality(dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Distinct non-NULL categories and distinct non-NULL customer states, one row."""
    cats = dim_products.agg(F.count_distinct("category").alias("n")).select(F.lit("categories").alias("what"), "n")
    states = dim_customers.agg(F.count_distinct("customer_state").alias("n")).select(
        F.lit("customer_states").alias("what"), "n"
    )
    return cats.unionByName(states).agg(
        F.max(F.when(F.col("what") == "categories", F.col("n"))).cast("bigint").alias("categories"),
        F.max(F.when(F.col("what") == "customer_states", F.col("n"))).cast("bigint").alias("customer_states"),
    )


def geo_dedup_summary(geolocation: DataFrame) -> DataFrame:
    """Geolocation observations, and zip prefixes left after collapsing to one row per zip.

    The zip count is the number of distinct non-NULL prefixes, which is by
    definition the row count of the geography dimension; counting it
    directly avoids computing the medians.
    """
    return geolocation.agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("geolocation_zip_code_prefix").alias("zips"),
    )


def delivery_summary(fact_orders: DataFrame) -> DataFrame:
    """Mean delivery days and late share over all orders with a delivery span, any status."""
    timed = fact_orders.where(F.col("delivery_days").isNotNull())
    n = F.count(F.lit(1))
    return timed.agg(
        n.alias("orders"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        rounded_pct(F.count_if(F.col("delivered_late")), n).alias("late_pct"),
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: ``filled`` (rows with a value) and ``distinct_values``.

    Each table is read once.  Equal values of a column are combined before the
    shuffle, and no task gets more than a share of a column's different values.
    Text is compared exactly.
    """

    def profile(name: str, df: DataFrame) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns])
        values = df.select(F.explode(cells).alias("cell")).groupBy("cell.column_name", "cell.value").agg(F.count(F.lit(1)).alias("_rows"))
        return values.groupBy("column_name").agg(
            F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("_rows"))), F.lit(0)).alias("filled"),
            F.count("value").alias("distinct_values"),
        ).select(F.lit(name).alias("table_name"), "column_name", "filled", "distinct_values")

    return reduce(DataFrame.unionByName, [profile(name, df) for name, df in tables.items()])
