"""Physical plans: no Python evaluation, no nested-loop or cartesian joins, pushed-down scans."""

from __future__ import annotations

import pytest

from ordermart.plans import queries
from tests.conftest import data_dir, query_names

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
NOT_PLANNED = {
    "etl_full_refresh",
    "warehouse_load",
    "replace_table",
    "view_registration",
    "dashboard_extract",
    "incremental_view_refresh",
    "stream_order_funnel",
    "stream_daily_orders",
}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [n for n in query_names() if n not in NOT_PLANNED])
def test_no_python_or_pairwise_operators(spark, name):
    plan = plan_text(getattr(queries, name)(spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_delivered_filter_reaches_order_scan(spark):
    plan = plan_text(queries.v_monthly_revenue(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,delivered)]" in plan


def test_state_filter_reaches_customer_scan_and_columns_are_pruned(spark):
    plan = plan_text(queries.sliced_revenue_by_state(spark, data_dir("sf0.001")))
    assert "In(customer_state, [SA])" in plan or "EqualTo(customer_state,SA)" in plan
    scans = [line for line in plan.splitlines() if "raw_customers.parquet" in line or "ReadSchema" in line]
    assert scans
    assert "customer_unique_id" not in plan


def test_order_fact_shuffles_every_export_once_at_scale(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(queries.fact_orders(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning(order_id") == 4


@pytest.mark.parametrize(
    ("name", "exports"),
    [
        ("v_payment_methods", {"orders", "order_payments"}),
        ("state_revenue_share", {"orders", "order_items", "customers"}),
        ("review_vs_delivery", {"orders", "order_reviews", "customers"}),
        ("v_monthly_revenue", {"orders", "order_items", "order_reviews"}),
    ],
)
def test_unused_exports_are_not_read(spark, name, exports):
    files = getattr(queries, name)(spark, data_dir("sf0.001")).inputFiles()
    assert {f.rpartition("/")[2] for f in files} == {f"raw_{e}.parquet" for e in exports}
