"""Versions, backlog, track records, scores and promises against results worked out by hand.  All rows are made up."""

from __future__ import annotations

import datetime

import pytest

from ordermart.operators.fulfilment import promise_by_route
from ordermart.operators.history import daily_order_backlog, order_change_history, seller_track_record
from ordermart.operators.persons import customer_value_segments, cut_points
from ordermart.sources.raw import RAW_SCHEMAS
from tests.test_order_studies import frame, order


def test_a_repeated_record_makes_no_version_and_a_return_does(spark):
    first, moved = order("o1", "01-01", promised="01-09"), order("o1", "01-01", promised="01-12")
    feed = [(1, {**first}), (2, moved), (4, {**moved}), (5, {**first, "order_status": "canceled"}), (7, first), (3, order("o2", "02-01"))]
    columns = [c for c, _ in RAW_SCHEMAS["raw_orders"]]
    updates = spark.createDataFrame([(*[r.get(c) for c in columns], line) for line, r in feed], ", ".join(f"{c} string" for c in columns) + ", src_line bigint")
    found = order_change_history(frame(spark, "raw_orders", [first, order("o3", "junk")]), updates).select("order_id", "version", "valid_from", "valid_to", "changed")
    promise, status = "order_estimated_delivery_date", "order_status"
    assert sorted(map(tuple, found.collect())) == [
        ("o1", 1, None, 2, []),
        ("o1", 2, 2, 5, [promise]),
        ("o1", 3, 5, 7, [status, promise]),
        ("o1", 4, 7, None, [status]),
        ("o2", 1, 3, None, []),
        ("o3", 1, None, None, []),
    ]


def test_orders_wait_at_one_stage_at_the_end_of_each_day(spark):
    orders = [
        order("o1", "01-01 10:00:00", "01-02 00:00:00", "01-03 09:00:00", "01-05 00:00:00", "01-04"),
        order("o2", "01-01 10:00:00", "01-01 11:00:00", "01-01 12:00:00", "01-01 13:00:00"),  # gone the same day
        order("o3", "01-03 10:00:00", arrived="01-02 10:00:00"),  # delivered before its purchase
        order("o4", "01-05 10:00:00", carried="01-01 10:00:00", status="shipped"),  # handed over before its purchase
        order("o5", "01-01", status="canceled"),
        order("o6", "01-09", status="delivered"),  # no delivery time
        order("o7", "junk", status="shipped"),
    ]
    found = [(r.day.day, *r[1:]) for r in daily_order_backlog(frame(spark, "raw_orders", orders)).collect()]
    assert sorted(found) == [(1, 1, 0, 0, 0), (2, 0, 1, 0, 0), (3, 0, 0, 1, 0), (4, 0, 0, 1, 1), (5, 0, 0, 1, 0)]
    assert daily_order_backlog(frame(spark, "raw_orders", [])).count() == 0


def test_a_sellers_past_ends_at_the_purchase(spark):
    orders = [
        order("o1", "01-01", arrived="01-05 12:00:00", promised="01-03"),
        order("o2", "01-02", arrived="01-05 10:00:00", promised="01-09"),
        order("o3", "01-05 12:00:00", status="shipped"),  # o1 arrives at this very second
        order("o4", "01-05 12:00:01", arrived="01-01", promised="01-09"),  # arrives before its own purchase
        order("o5", "junk", arrived="01-01"),
    ]
    lines = [("o1", "s"), ("o2", "s"), ("o3", "s"), ("o3", "s"), ("o3", "t"), ("o4", "s"), ("o5", "s"), ("gone", "s")]
    items = frame(spark, "raw_order_items", [{"order_id": o, "seller_id": s} for o, s in lines])
    # o3's own review counts for o4 alone, o5's for all: it needs no purchase time.
    reviews = [("o3", 1, "2020-01-02"), ("o5", 4, "2020-01-03"), ("o5", 4, "2020-01-03"), ("o1", None, "2020-01-01"), ("o2", 5, "junk"), ("gone", 1, "2020-01-01")]
    frames = frame(spark, "raw_order_reviews", [{"order_id": o, "review_score": s, "review_creation_date": f"{t} 00:00:00" if t != "junk" else t} for o, s, t in reviews])
    found = seller_track_record(frame(spark, "raw_orders", orders), items, frames)
    assert sorted(map(tuple, found.collect())) == [
        ("o1", "s", 0, None, None),
        ("o2", "s", 1, 0.0, None),
        ("o3", "s", 2, 0.0, 4.0),
        ("o3", "t", 0, None, None),
        ("o4", "s", 2, 50.0, 3.0),
    ]


def test_scores_are_fifths_of_persons_with_less(spark):
    facts = [(f"c{i}", datetime.date(2020, 1, 1 + i // 2), float(i * i), "delivered") for i in range(10)] + [("c9", datetime.date(2019, 1, 1), None, "delivered"), ("c0", None, 9e9, "delivered"), ("c0", datetime.date(2021, 1, 1), 1.0, "shipped")]
    orders = spark.createDataFrame(facts, "customer_id string, order_date date, total_value double, order_status string")
    people = spark.createDataFrame([(f"c{i}", f"p{i}") for i in range(10)] * 2, "customer_id string, customer_unique_id string")
    found = {r.customer_unique_id: r for r in customer_value_segments(orders, people).collect()}
    assert [found[f"p{i}"].value_score for i in range(10)] == [found[f"p{i}"].recency_score for i in range(10)] == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]
    assert [found[f"p{i}"].frequency_score for i in range(10)] == [1] * 9 + [5]
    assert tuple(found["p9"])[1:4] == (datetime.date(2020, 1, 5), 2, 81.0)
    assert customer_value_segments(orders.limit(0), people).count() == 0


@pytest.mark.parametrize("values", [[7] * 9, [1, 2, 3], [-5, 10**12, 10**12 + 1, 3, 3, 3, 0], [*range(0, 90_000, 7)]])
def test_cut_points_are_exact(spark, values):
    df, n = spark.createDataFrame([(v,) for v in values], "x bigint"), len(values)
    assert sorted(cut_points(df, ["x"])["x"]) == [sorted(values)[-(-k * n // 5) - 1] for k in range(1, 5)]


def test_a_route_promises_what_nine_in_ten_orders_keep(spark):
    orders = [order(f"o{d}", "01-01", arrived=f"01-{d + 1:02}", promised="01-05") for d in range(1, 21)] + [order("x", "01-01", arrived="01-03", promised="01-05", customer="c2")]
    lines = [(f"o{d}", s) for d in range(1, 21) for s in ("s1", "s2")] + [("x", "s3"), ("o1", "lost")]
    items = frame(spark, "raw_order_items", [{"order_id": o, "seller_id": s} for o, s in lines])
    customers = frame(spark, "raw_customers", [{"customer_id": c, "customer_state": s} for c, s in (("c1", "AA"), ("c1", "AA"), ("c2", "BB"))])
    sellers = frame(spark, "raw_sellers", [{"seller_id": i, "seller_state": s} for i, s in (("s1", "XX"), ("s2", "XX"), ("s3", "YY"))])
    raw = frame(spark, "raw_orders", orders)
    assert sorted(map(tuple, promise_by_route(raw, items, customers, sellers).collect())) == [("XX", "AA", 20, 4.0, 80.0, 18), ("YY", "BB", 1, 4.0, 0.0, 2)]
    assert promise_by_route(raw, items, customers, sellers, 50).where("seller_state = 'XX'").first().proposed_days == 10
