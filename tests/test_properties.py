"""Properties: title case against Python, slices commute, counts add up, partitioning does not matter."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordermart.functions.text import title_case
from ordermart.operators import views
from ordermart.plans.warehouse import Warehouse, slice_by_half_year, slice_by_states
from ordermart.sources.raw import RAW_TABLES, read_raw_tables
from tests.conftest import data_dir
from tests.rows import norm_rows

# City-like text: Latin letters with and without accents, digits, blanks and
# the punctuation found in place names.
CITY_TEXT = st.text(alphabet="abcxyzABCXYZ áéíóúãõçÁÉÍÓÚÃÕÇâêô-'/.0123456789", max_size=30)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(CITY_TEXT, min_size=1, max_size=20))
def test_title_case_agrees_with_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.t for r in df.select(title_case("s").alias("t")).collect()]
    assert got == [t.title() for t in texts]


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse.from_raw(read_raw_tables(spark, data_dir("odd")))


def test_state_and_half_year_slices_commute(wh):
    a = slice_by_half_year(slice_by_states(wh, ["SA", "SP"]), 2020, 2)
    b = slice_by_states(slice_by_half_year(wh, 2020, 2), ["SA", "SP"])
    for table in ("fact_orders", "order_items_detail"):
        assert norm_rows(a.table(table).collect()) == norm_rows(b.table(table).collect())


def test_funnel_counts_add_up_to_all_orders(wh):
    funnel = views.order_funnel(wh.fact_orders).collect()
    assert sum(r.orders for r in funnel) == wh.fact_orders.count()
    assert abs(sum(r.pct for r in funnel) - 100) < 0.1 * len(funnel)


def test_results_do_not_depend_on_partitioning(spark):
    raw = read_raw_tables(spark, data_dir("odd"))
    shuffled = {
        name: raw[name].repartition(5, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=4)) for name in RAW_TABLES
    }
    base, other = Warehouse.from_raw(raw), Warehouse.from_raw(shuffled)
    # money and counts are exact whatever the partitioning, to the last digit
    exact = ["order_month", "orders", "revenue", "freight", "total_value", "avg_order_value", "avg_delivery_days"]
    assert (
        views.monthly_revenue(base.fact_orders).select(*exact).collect()
        == views.monthly_revenue(other.fact_orders).select(*exact).collect()
    )
    for view in (views.payment_methods, views.delivery_performance):
        assert view(base.fact_orders).collect() == view(other.fact_orders).collect()

    def geography(w):
        return sorted(tuple(r) for r in w.dim_geography.collect())

    assert geography(base) == geography(other)


def test_facts_keep_one_row_per_source_row(spark, wh):
    raw = read_raw_tables(spark, data_dir("odd"))
    assert wh.fact_orders.count() == raw["raw_orders"].count()
    assert wh.order_items_detail.count() == raw["raw_order_items"].count()


def test_views_sort_nulls_last(wh):
    months = [r.order_month for r in views.monthly_revenue(wh.fact_orders).collect()]
    present = [m for m in months if m is not None]
    assert months == sorted(present) + [None] * (len(months) - len(present))
    paid = [r.total_paid for r in views.payment_methods(wh.fact_orders).collect()]
    known = [p for p in paid if p is not None]
    assert paid == sorted(known, reverse=True) + [None] * (len(paid) - len(known))
    counts = [r.orders for r in views.order_funnel(wh.fact_orders).collect()]
    assert counts == sorted(counts, reverse=True)
