"""The hand-made fixture against results worked out by hand from the rules."""

from __future__ import annotations

import datetime

import pytest

from ordermart.operators import insights, reports, views
from ordermart.plans.warehouse import Warehouse, slice_by_states
from tests.fixture_tables import fixture_raw


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse.from_raw(fixture_raw(spark))


def by_key(df, key="order_id"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_fact_orders_rows(wh):
    f = by_key(wh.fact_orders)
    assert set(f) == {"o1", "o2", "o3", "o4", "o5", "o6"}
    o1 = f["o1"]
    assert (o1["total_items"], o1["revenue"], o1["freight"], o1["total_value"]) == (3, 150.0, 15.0, 165.0)
    assert (o1["payment_value"], o1["payment_installments"], o1["payment_type"]) == (165.0, 3, "voucher")
    assert o1["review_score"] == 4.5
    assert (o1["delivery_days"], o1["estimated_days"], o1["delivery_delta"], o1["delivered_late"]) == (1, 9, -8, False)
    assert (o1["order_month"], o1["order_dow"], o1["order_hour"]) == ("2017-11", "Friday", 23)
    assert o1["order_date"] == datetime.date(2017, 11, 24)
    o2 = f["o2"]
    assert (o2["delivery_days"], o2["estimated_days"], o2["delivery_delta"], o2["delivered_late"]) == (6, 5, 1, True)
    assert o2["payment_type"] == "boleto" and o2["review_score"] == 1.0
    o3 = f["o3"]
    assert (o3["revenue"], o3["freight"], o3["total_value"]) == (0.0, 8.0, 8.0)
    assert (o3["delivery_days"], o3["estimated_days"], o3["delivered_late"]) == (4, 4, False)
    assert o3["review_score"] is None and o3["order_dow"] == "Saturday"
    o4 = f["o4"]
    assert o4["total_items"] is None and o4["revenue"] is None and o4["payment_value"] is None
    assert o4["payment_type"] is None and o4["review_score"] == 3.0
    assert o4["order_delivered_customer_date"] is None
    assert (o4["delivery_days"], o4["estimated_days"], o4["delivery_delta"], o4["delivered_late"]) == (
        None,
        8,
        None,
        False,
    )
    o5 = f["o5"]
    assert (o5["delivery_days"], o5["estimated_days"], o5["delivery_delta"]) == (-1, 2, -3)
    assert (o5["order_dow"], o5["order_hour"]) == ("Tuesday", 1)
    o6 = f["o6"]
    assert o6["order_purchase_timestamp"] is None
    assert all(o6[c] is None for c in ("order_date", "order_month", "order_dow", "order_hour", "estimated_days"))
    assert o6["delivered_late"] is False


def test_dimensions(wh):
    products = {r.product_id: r.category for r in wh.dim_products.collect()}
    assert products == {"p1": "Bed Bath Table", "p2": "Pc Gamer", "p3": "Unknown"}
    customers = {r.customer_id: (r.customer_zip_code_prefix, r.customer_city) for r in wh.dim_customers.collect()}
    assert customers == {
        "c1": (1037, "São Paulo"),
        "c2": (13450, "Santa Barbara D'Oeste"),
        "c3": (20000, "Rio De Janeiro"),
    }
    sellers = {r.seller_id: r.seller_city for r in wh.dim_sellers.collect()}
    assert sellers == {"s1": "Mogi-Guacu", "s2": "Rio De Janeiro"}
    geo = sorted(tuple(r) for r in wh.dim_geography.collect())
    assert geo == [
        (1037, -23.5, -46.5, "São Paulo", "SP"),
        (13450, -23.5, -46.5, "Santa Barbara D'Oeste", "SP"),
    ]


def test_order_items_detail(wh):
    rows = wh.order_items_detail.collect()
    assert sorted((r.item_value is None, r.item_value) for r in rows) == sorted(
        (v is None, v) for v in [110.0, 55.0, 220.0, None, 44.0, 77.0]
    )
    orphan = [r for r in rows if r.order_id == "o9"][0]
    assert orphan.customer_id is None and orphan.order_status is None and orphan.order_month is None


def test_views_in_output_order(wh):
    f, c = wh.fact_orders, wh.dim_customers
    v1 = [tuple(r) for r in views.monthly_revenue(f).collect()]
    assert v1[0][:7] == ("2017-11", 3, 350.0, 43.0, 393.0, 131.0, 2.75)
    assert v1[0][7] == pytest.approx(11 / 3)
    assert v1[1] == ("2017-12", 1, None, None, None, None, 3.0, None)
    assert v1[2] == ("2018-01", 1, 40.0, 4.0, 44.0, 44.0, None, -1.0)
    v2 = [tuple(r) for r in views.revenue_by_state(f, c).collect()]
    assert v2[0][:3] == ("SP", 3, 385.0) and v2[0][3] == pytest.approx(8.5 / 3) and v2[0][4] == 3.5
    assert v2[1] == ("RJ", 1, 8.0, None, 4.0)
    v3 = [tuple(r) for r in views.top_categories(wh.order_items_detail, wh.dim_products).collect()]
    assert v3 == [("Bed Bath Table", 2, 300.0, 150.0), ("Pc Gamer", 1, 50.0, 50.0), ("Unknown", 1, None, None)]
    v4 = [tuple(r) for r in views.seller_performance(wh.order_items_detail, wh.dim_sellers).collect()]
    assert v4 == [("s2", "Rio De Janeiro", "RJ", 1, 200.0, 200.0), ("s1", "Mogi-Guacu", "SP", 2, 150.0, 75.0)]
    v5 = [tuple(r) for r in views.delivery_performance(f).collect()]
    assert v5[0][0:2] == ("2017-11", 3) and v5[0][2] == pytest.approx(11 / 3)
    assert v5[0][3] == 6.0 and v5[0][4] == pytest.approx(-7 / 3) and v5[0][5:] == (1, 33.3)
    assert v5[1] == ("2018-01", 1, -1.0, 2.0, -3.0, 0, 0.0)
    v6 = [tuple(r) for r in views.payment_methods(f).collect()]
    assert v6 == [("boleto", 1, 220.0, 1.0), ("voucher", 1, 165.0, 3.0), ("credit_card", 2, 52.0, 3.0), (None, 1, None, None)]
    v7 = [tuple(r) for r in views.order_funnel(f).collect()]
    assert v7 == [("delivered", 5, 83.3), ("canceled", 1, 16.7)]
    v8 = [tuple(r) for r in views.customer_geo(f, c, wh.dim_geography).collect()]
    assert v8 == [("SP", -23.5, -46.5, 3, 385.0)]


def test_run_metrics(wh):
    card = reports.dimension_cardinality(wh.dim_products, wh.dim_customers).first()
    assert (card.categories, card.customer_states) == (3, 2)
    summary = reports.delivery_summary(wh.fact_orders).first()
    assert (summary.orders, summary.avg_delivery_days, summary.late_pct) == (4, 2.5, 25.0)
    total = sum(df.count() for df in wh.tables().values())
    assert total == 3 + 3 + 2 + 2 + 6 + 6


def test_slice_adds_up_to_state_view(wh):
    whole = {r.state: r.orders for r in views.revenue_by_state(wh.fact_orders, wh.dim_customers).collect()}
    for state in whole:
        part = slice_by_states(wh, [state])
        sliced = {r.state: r.orders for r in views.revenue_by_state(part.fact_orders, part.dim_customers).collect()}
        assert sliced[state] == whole[state]


def test_dashboard_extract_subtotals(wh):
    rows = insights.dashboard_extract(wh.fact_orders, wh.dim_customers).collect()
    grand = [r for r in rows if r.all_states and r.all_halves]
    assert len(grand) == 1 and grand[0].orders == 4 and grand[0].revenue == 393.0
    per_state = {r.state: r.orders for r in rows if r.all_halves and not r.all_states}
    assert per_state == {"SP": 3, "RJ": 1}


def test_state_month_heatmap_wide_form(wh):
    long = insights.state_month_revenue(wh.fact_orders, wh.dim_customers)
    wide = insights.state_month_revenue_wide(long)
    rows = {r.state: r.asDict() for r in wide.collect()}
    assert set(wide.columns) == {"state", "2017-11", "2017-12"}
    assert rows["SP"]["2017-11"] == 385.0 and rows["SP"]["2017-12"] is None
    assert rows["RJ"]["2017-11"] == 8.0
    fixed = insights.state_month_revenue_wide(long, ["2017-11", "2018-01"])
    assert fixed.columns == ["state", "2017-11", "2018-01"]
