"""Full refresh: stored tables, views queryable in SQL, reruns give the same result."""

from __future__ import annotations

from ordermart.operators import reports, views
from ordermart.plans import jobs
from ordermart.plans.lasting_views import create_lasting_views
from ordermart.plans.warehouse import TABLE_NAMES, Warehouse, slice_by_half_year
from ordermart.session import warehouse_root
from ordermart.sources.raw import read_raw_tables
from ordermart.sources.warehouse import Layout
from tests.conftest import data_dir
from tests.rows import norm_rows


def test_full_refresh_twice_is_stable(spark):
    raw = read_raw_tables(spark, data_dir("sf0.001"))
    root = warehouse_root(spark, "refresh_test")
    first = {r.table_name: r.rows for r in jobs.etl_full_refresh(spark, raw, root, "refresh_test").collect()}
    built = {n: df.count() for n, df in Warehouse.from_raw(raw).tables().items()}
    assert {k: v for k, v in first.items() if k != "total"} == built
    assert first["total"] == sum(built.values())
    monthly = norm_rows(spark.sql("SELECT * FROM v_monthly_revenue").collect())
    second = {r.table_name: r.rows for r in jobs.etl_full_refresh(spark, raw, root, "refresh_test").collect()}
    assert second == first
    assert norm_rows(spark.sql("SELECT * FROM v_monthly_revenue").collect()) == monthly
    stored = spark.table("refresh_test.fact_orders")
    assert stored.columns == list(Warehouse.from_raw(raw).fact_orders.columns)
    assert set(TABLE_NAMES) <= {t.name for t in spark.catalog.listTables("refresh_test")}


def test_views_over_stored_tables_match_views_over_plans(spark):
    raw = read_raw_tables(spark, data_dir("sf0.001"))
    root = warehouse_root(spark, "views_test")
    jobs.warehouse_load(spark, raw, root, "views_test").collect()
    counts = {r.view_name: r.rows for r in jobs.view_registration(spark, "views_test").collect()}
    assert len(counts) == 8
    built = Warehouse.from_raw(raw)
    over_plans = views.all_views(
        built.fact_orders,
        built.order_items_detail,
        built.dim_customers,
        built.dim_products,
        built.dim_sellers,
        built.dim_geography,
    )
    for name, n in counts.items():
        assert spark.sql(f"SELECT count(*) AS n FROM {name}").first().n == n
        assert norm_rows(spark.table(name).collect()) == norm_rows(over_plans[name].collect())


def test_partitioned_and_bucketed_layout_gives_same_views_with_fewer_shuffles(spark):
    raw = read_raw_tables(spark, data_dir("sf0.01"))
    layouts = {
        "fact_orders": Layout(partition_by=("order_month",), bucket_by=("customer_id",), buckets=4),
        "dim_customers": Layout(bucket_by=("customer_id",), buckets=4),
        "order_items_detail": Layout(partition_by=("order_month",)),
    }
    jobs.warehouse_load(spark, raw, warehouse_root(spark, "layout_test"), "layout_test", layouts).collect()
    jobs.warehouse_load(spark, raw, warehouse_root(spark, "flat_test"), "flat_test").collect()
    laid_out = jobs.stored_warehouse(spark, "layout_test")
    flat = jobs.stored_warehouse(spark, "flat_test")
    assert laid_out.fact_orders.columns == flat.fact_orders.columns
    built = Warehouse.from_raw(raw)
    for name in TABLE_NAMES:
        assert norm_rows(laid_out.table(name).collect()) == norm_rows(built.table(name).collect()), name
    months = laid_out.fact_orders.select("order_month").distinct().count()
    assert len(spark.table("layout_test.fact_orders").inputFiles()) <= 4 * months
    for view in (views.revenue_by_state, views.monthly_revenue):
        args = ("fact_orders", "dim_customers") if view is views.revenue_by_state else ("fact_orders",)
        expected = norm_rows(view(*[built.table(a) for a in args]).collect())
        assert norm_rows(view(*[laid_out.table(a) for a in args]).collect()) == expected
    sliced = slice_by_half_year(laid_out, 2020, 2)
    assert "PartitionFilters: [isnotnull(order_month" in plan_text(sliced.fact_orders)

    def shuffles(wh):
        return plan_text(views.revenue_by_state(wh.fact_orders, wh.dim_customers)).count("Exchange hashpartitioning")

    assert shuffles(laid_out) < shuffles(flat)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lasting_views_serve_a_second_session(spark):
    raw = read_raw_tables(spark, data_dir("sf0.01"))
    jobs.warehouse_load(spark, raw, warehouse_root(spark, "lasting_test"), "lasting_test").collect()
    assert {r.view_name for r in create_lasting_views(spark, "lasting_test").collect()} == set(views.VIEW_NAMES)
    wh, other = jobs.stored_warehouse(spark, "lasting_test"), spark.newSession()
    built = views.all_views(wh.fact_orders, wh.order_items_detail, wh.dim_customers, wh.dim_products, wh.dim_sellers, wh.dim_geography)
    for name, df in built.items():
        found = other.sql(f"SELECT * FROM lasting_test.{name}")
        assert found.columns == df.columns
        assert norm_rows(found.collect()) == norm_rows(df.collect()), name


def test_column_profile_counts_values(spark):
    rows = [(1, "a", 1.5, None), (2, "A", 1.5, None), (2, None, None, None)]
    df = spark.createDataFrame(rows, "k int, t string, m double, empty string")
    found = {tuple(r) for r in reports.column_profile({"x": df, "y": df.select("k")}).collect()}
    assert found == {("x", "k", 3, 2), ("x", "t", 2, 2), ("x", "m", 2, 1), ("x", "empty", 0, 0), ("y", "k", 3, 2)}
