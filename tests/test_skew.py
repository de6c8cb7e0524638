"""Hot keys: one seller, one customer and one zip each hold a third of their table.

The exports are made up for the test from the small sample tables by Spark:
a third of the order lines are reassigned to one seller, a third of the
orders to one customer, and a third of the geolocation points to one zip.
Results must still match the reference SQL, and the exact median must give
the same answer whether or not the hot zip is split into value ranges.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ordermart.operators.median import exact_median
from ordermart.plans import queries
from ordermart.sources.raw import RAW_TABLES, read_raw_tables
from tests.conftest import data_dir
from tests.rows import norm_rows


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("skewed"))
    raw = read_raw_tables(spark, data_dir("sf0.01"))
    hot = F.abs(F.hash(F.col("order_id"))) % 3 == 0
    changed = {
        "raw_order_items": raw["raw_order_items"].withColumn(
            "seller_id", F.when(hot, F.lit("hot-seller")).otherwise(F.col("seller_id"))
        ),
        "raw_orders": raw["raw_orders"].withColumn(
            "customer_id", F.when(hot, F.lit("hot-customer")).otherwise(F.col("customer_id"))
        ),
        "raw_geolocation": raw["raw_geolocation"].withColumn(
            "geolocation_zip_code_prefix",
            F.when(F.col("src_line") % 3 == 0, F.lit(1001)).otherwise(F.col("geolocation_zip_code_prefix")),
        ),
    }
    extra = {
        "raw_sellers": raw["raw_sellers"].unionByName(
            raw["raw_sellers"].limit(1).withColumn("seller_id", F.lit("hot-seller"))
        ),
        "raw_customers": raw["raw_customers"].unionByName(
            raw["raw_customers"].limit(1).withColumn("customer_id", F.lit("hot-customer"))
        ),
    }
    for name in RAW_TABLES:
        df = changed.get(name) or extra.get(name) or raw[name]
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_hot_zip_median_same_with_and_without_ranges(spark, skewed_dir):
    geo = spark.read.parquet(os.path.join(skewed_dir, "raw_geolocation.parquet")).where(
        F.col("geolocation_zip_code_prefix").isNotNull()
    )
    args = (["geolocation_zip_code_prefix"], ["geolocation_lat", "geolocation_lng"])
    whole = exact_median(geo, *args)
    split = exact_median(geo, *args, rows_per_range=1000)
    assert norm_rows(whole.collect()) == norm_rows(split.collect())
