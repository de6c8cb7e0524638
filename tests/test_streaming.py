"""Streams over the order export: several batches, late rows, restart from a checkpoint.

Export files are split by a hash of the order id, so every file mixes old and
new purchase dates and later files carry rows for dates already counted.
"""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from ordermart.operators import views
from ordermart.plans.warehouse import Warehouse
from ordermart.sources.raw import read_raw_tables
from ordermart.streaming.orders import (
    latest_counts,
    read_order_stream,
    run_daily_orders,
    run_order_funnel,
    start_counting,
    status_counts,
)
from tests.conftest import data_dir
from tests.rows import norm_rows


def split_orders(spark, staging: str, parts: int):
    """Write the order export as ``parts`` single Parquet files named like new export drops."""
    raw = read_raw_tables(spark, data_dir("sf0.01"))
    orders = raw["raw_orders"].withColumn("_part", F.abs(F.hash("order_id")) % parts)
    files = []
    for i in range(parts):
        out = os.path.join(staging, f"part{i}")
        orders.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(out)
        (leaf,) = glob.glob(os.path.join(out, "part-*.parquet"))
        files.append((leaf, f"raw_orders-part{i}.parquet"))
    return raw, files


def deliver(files, exports: str) -> None:
    """Drop export files into the folder the stream watches."""
    os.makedirs(exports, exist_ok=True)
    for leaf, name in files:
        os.rename(leaf, os.path.join(exports, name))


def test_funnel_stream_survives_restart(spark, scratch_dir):
    exports = os.path.join(scratch_dir, "exports")
    raw, files = split_orders(spark, os.path.join(scratch_dir, "staging"), 4)
    ckpt, sink = os.path.join(scratch_dir, "ckpt"), os.path.join(scratch_dir, "sink")
    deliver(files[:2], exports)
    first = run_order_funnel(spark, exports, ckpt, sink, max_files_per_trigger=1).collect()
    assert sum(r.orders for r in first) < raw["raw_orders"].count()
    deliver(files[2:], exports)
    final = run_order_funnel(spark, exports, ckpt, sink, max_files_per_trigger=1)
    expected = views.order_funnel(Warehouse.from_raw(raw).fact_orders)
    assert norm_rows(final.collect()) == norm_rows(expected.collect())
    again = run_order_funnel(spark, exports, ckpt, sink)
    assert norm_rows(again.collect()) == norm_rows(expected.collect())


def test_daily_stream_counts_late_rows(spark, scratch_dir):
    exports = os.path.join(scratch_dir, "exports")
    raw, files = split_orders(spark, os.path.join(scratch_dir, "staging"), 3)
    deliver(files, exports)
    ckpt, sink = os.path.join(scratch_dir, "ckpt"), os.path.join(scratch_dir, "sink")
    got = run_daily_orders(spark, exports, ckpt, sink, max_files_per_trigger=1)
    facts = Warehouse.from_raw(raw).fact_orders.where(F.col("order_date").isNotNull())
    expected = facts.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("order_status") == "delivered").alias("delivered_orders")
    )
    assert norm_rows(got.collect()) == norm_rows(expected.collect())


def test_stream_reads_exports_made_of_part_files(spark, scratch_dir):
    exports = os.path.join(scratch_dir, "exports")
    orders = read_raw_tables(spark, data_dir("sf0.001"))["raw_orders"]
    old, new = (orders.where(F.abs(F.hash("order_id")) % 3 != 0), orders.where(F.abs(F.hash("order_id")) % 3 == 0))
    ckpt, sink = os.path.join(scratch_dir, "ckpt"), os.path.join(scratch_dir, "sink")
    old.repartition(3).write.parquet(os.path.join(exports, "raw_orders.parquet"))
    assert sum(r.orders for r in run_order_funnel(spark, exports, ckpt, sink).collect()) == old.count()
    new.repartition(2).write.parquet(os.path.join(exports, "raw_orders-later.parquet"))
    assert sum(r.orders for r in run_order_funnel(spark, exports, ckpt, sink).collect()) == orders.count()


def test_stream_over_empty_folder_is_empty(spark, scratch_dir):
    exports = os.path.join(scratch_dir, "exports")
    os.makedirs(exports)
    ckpt, sink = os.path.join(scratch_dir, "ckpt"), os.path.join(scratch_dir, "sink")
    got = run_order_funnel(spark, exports, ckpt, sink)
    assert got.collect() == []
    assert got.columns == ["order_status", "orders", "pct"]


def test_running_stream_picks_up_new_files(spark, scratch_dir):
    exports = os.path.join(scratch_dir, "exports")
    raw, files = split_orders(spark, os.path.join(scratch_dir, "staging"), 2)
    ckpt, sink = os.path.join(scratch_dir, "ckpt"), os.path.join(scratch_dir, "sink")
    deliver(files[:1], exports)
    query = start_counting(
        status_counts(read_order_stream(spark, exports)), ckpt, sink, available_now=False, processing_time="1 second"
    )
    try:
        query.processAllAvailable()
        partial = sum(r.orders for r in latest_counts(spark, sink, ["order_status"], ["orders"]).collect())
        deliver(files[1:], exports)
        query.processAllAvailable()
        final = latest_counts(spark, sink, ["order_status"], ["orders"])
        assert partial < raw["raw_orders"].count() == sum(r.orders for r in final.collect())
    finally:
        query.stop()
