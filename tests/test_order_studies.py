"""Studies of persons, routes, phases and payments against results worked out by hand.  All rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ordermart.operators.fulfilment import distance_delivery_profile, fulfilment_bottlenecks, great_circle_km
from ordermart.operators.insights import delivery_estimate_trend
from ordermart.operators.persons import customer_cohort_retention
from ordermart.operators.validation import payment_reconciliation
from ordermart.sources.raw import RAW_SCHEMAS


def frame(spark, name, rows):
    """Rows of a raw export given as dicts; columns left out are NULL."""
    schema = RAW_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(c) for c, _ in schema) for r in rows], ", ".join(f"{c} {t}" for c, t in schema))


def order(order_id, bought, approved=None, carried=None, arrived=None, promised=None, status="delivered", customer="c1"):
    times = dict(zip([c for c, _ in RAW_SCHEMAS["raw_orders"][3:]], (bought, approved, carried, arrived, promised), strict=True))
    return {"order_id": order_id, "customer_id": customer, "order_status": status, **{k: v if v is None or v == "junk" else f"2020-{v}" for k, v in times.items()}}


def test_cohorts_span_gaps_and_the_end_of_a_year(spark):
    facts = [("a1", "2020-11", 10.0), ("a2", "2020-12", 5.5), ("a1", "2021-02", None), ("b", "2020-11", 1.0), ("b", "2020-11", 2.0), ("two", "2021-01", 4.0), ("nobody", "2020-11", 9.0), ("b", None, 9.0)]
    orders = spark.createDataFrame([(c, m, v, "delivered") for c, m, v in facts] + [("b", "2020-12", 9.0, "shipped")], "customer_id string, order_month string, total_value double, order_status string")
    # Person A has two customer ids, one of them listed twice; the id "two" belongs to B and to C.
    persons = [("a1", "A"), ("a1", "A"), ("a2", "A"), ("b", "B"), ("two", "B"), ("two", "C")]
    found = customer_cohort_retention(orders, spark.createDataFrame(persons, "customer_id string, customer_unique_id string"))
    assert sorted(map(tuple, found.collect())) == [
        ("2020-11", 0, 2, 2, 100.0, 13.0),
        ("2020-11", 1, 2, 1, 50.0, 5.5),
        ("2020-11", 2, 2, 1, 50.0, 4.0),
        ("2020-11", 3, 2, 1, 50.0, None),
        ("2021-01", 0, 1, 1, 100.0, 4.0),
    ]


def test_distances_are_those_of_a_sphere(spark):
    points = [(0.0, 0.0, 0.0, 90.0, 6371 * 3.141592653589793 / 2), (0.0, 0.0, 1.0, 0.0, 6371 * 3.141592653589793 / 180), (-23.5, -46.6, -23.5, -46.6, 0.0), (90.0, 10.0, -90.0, 50.0, 6371 * 3.141592653589793)]
    df = spark.createDataFrame(points, "a double, b double, c double, d double, km double")
    columns = [F.col(c) for c in "abcd"]
    for there, back, km in df.select(great_circle_km(*columns), great_circle_km(*columns[2:], *columns[:2]), "km").collect():
        assert there == back == pytest.approx(km, abs=1e-6)


def test_lines_fall_into_bands_of_distance(spark):
    orders = frame(spark, "raw_orders", [order("o1", "01-01", arrived="01-05", promised="01-03"), order("o2", "01-01", customer="c2"), order("o3", "01-01", status="shipped"), order("o4", "01-01", arrived="01-02", promised="01-03", customer="lost")])
    lines = [("o1", "s1", 10.0), ("o1", "s1", None), ("o2", "s1", 5.0), ("o2", "s2", 7.0), ("o3", "s1", 9.0), ("o4", "s1", 9.0), ("o1", "unknown", 9.0)]
    items = frame(spark, "raw_order_items", [{"order_id": o, "seller_id": s, "freight_value": f} for o, s, f in lines])
    customers = spark.createDataFrame([("c1", 1), ("c2", 2), ("c2", 2)], "customer_id string, customer_zip_code_prefix int")
    sellers = spark.createDataFrame([("s1", 1), ("s2", 9)], "seller_id string, seller_zip_code_prefix int")
    places = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 1.0)], "zip_code_prefix int, lat double, lng double")  # one degree: 111.2 km
    found = distance_delivery_profile(orders, items, customers, sellers, places)
    # o2's customer is listed twice, so its line counts twice; zip 9 has no place.
    assert sorted(map(tuple, found.collect())) == [(0, 2, 10.0, 4.0, 100.0), (100, 2, 5.0, None, None)]


def test_phases_keep_negative_times_and_skip_missing_ones(spark):
    orders = [
        order("o1", "01-01 00:00:00", "01-01 12:00:00", "01-03 12:00:00", "01-04 12:00:00", "01-10"),
        order("o2", "01-01 00:00:00", "01-02 12:00:00", "01-02 00:00:00", "01-03 00:00:00", "01-10"),
        order("o3", "01-01 00:00:00", "junk", "01-05 00:00:00", "01-20 00:00:00", "01-10"),
        order("o4", "01-01 00:00:00", "01-01 00:00:00", None, None, "01-10"),
    ]
    limits = [("o1", "2020-01-02"), ("o1", "2020-01-03 12:00:00"), ("o1", "2020-01-02"), ("o2", "2020-01-01 23:59:59"), ("o3", "junk")]
    items = frame(spark, "raw_order_items", [{"order_id": o, "shipping_limit_date": t} for o, t in limits])
    found = fulfilment_bottlenecks(frame(spark, "raw_orders", orders), items)
    assert sorted(map(tuple, found.collect())) == [("2020-01", False, 2, 1.0, 0.75, 1.0, 1), ("2020-01", True, 1, None, None, 15.0, 0)]


def test_only_unbalanced_orders_are_listed(spark):
    orders = frame(spark, "raw_orders", [order(f"o{i}", "01-01", status="Delivered ") for i in range(1, 6)])
    lines = [("o1", 1, 10.1, 0.2), ("o1", 1, 10.1, 0.2), ("o1", 2, None, 1.0), ("o2", 1, 5.0, 1.0), ("o3", 1, 3.0, None), ("gone", 1, 7.0, 7.0)]
    items = frame(spark, "raw_order_items", [{"order_id": o, "order_item_id": k, "price": p, "freight_value": f} for o, k, p, f in lines])
    payments = frame(spark, "raw_order_payments", [{"order_id": o, "payment_value": v} for o, v in (("o1", 11.2), ("o1", 0.1), ("o2", 5.99), ("o4", 2.0), ("o4", None))])
    found = payment_reconciliation(orders, items, payments)
    assert sorted(map(tuple, found.collect())) == [("o2", "Delivered ", 6.0, 5.99, -0.01), ("o3", "Delivered ", 3.0, 0.0, -3.0), ("o4", "Delivered ", 0.0, 2.0, 2.0)]


def test_a_month_without_a_ratio_is_no_base(spark):
    months = [("2020-01", 9.0, 0.0), ("2020-02", 12.0, 4.0), ("2020-03", None, 4.0), ("2020-04", 10.0, 4.0)]
    found = delivery_estimate_trend(spark.createDataFrame(months, "order_month string, avg_estimated_days double, avg_delivery_days double"))
    assert sorted(map(tuple, found.collect())) == [("2020-01", None, None), ("2020-02", 3.0, 0.0), ("2020-03", None, None), ("2020-04", 2.5, -0.5)]
