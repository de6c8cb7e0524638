"""Lateness scores: they rank held-out orders, and later facts do not change them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermart.operators.risk import late_delivery_risk
from ordermart.sources.raw import read_raw_tables
from tests.conftest import data_dir

TABLES = ("raw_orders", "raw_order_items", "raw_customers", "raw_sellers")


@pytest.fixture(scope="module")
def raw(spark):
    raw = read_raw_tables(spark, data_dir("sf0.1"))
    return [raw[t] for t in TABLES]


@pytest.fixture(scope="module")
def scores(raw):
    return {r.order_id: r for r in late_delivery_risk(*raw).collect()}


def test_late_orders_score_above_punctual_ones(raw, scores):
    delivered = raw[0].where("order_status = 'delivered' AND try_to_timestamp(order_delivered_customer_date) IS NOT NULL AND try_to_timestamp(order_estimated_delivery_date) IS NOT NULL")
    known = [scores[r.order_id] for r in delivered.select("order_id").collect() if r.order_id in scores]
    late, punctual = (np.array([r.late_probability for r in known if r.delivered_late == x]) for x in (True, False))
    assert min(len(late), len(punctual)) > 500
    above = np.searchsorted(np.sort(punctual), late, "left") + np.searchsorted(np.sort(punctual), late, "right")
    assert above.sum() / 2 / len(late) / len(punctual) >= 0.64
    assert all(0 <= r.late_probability <= 1 for r in scores.values())


def test_what_happens_after_the_purchase_changes_no_score(raw, scores):
    orders, items, customers, sellers = raw
    scored = F.col("order_purchase_timestamp") >= "2021"
    later = {"order_status": "canceled", "order_approved_at": None, "order_delivered_carrier_date": "junk", "order_delivered_customer_date": "2022-12-31 00:00:00"}
    changed = orders.withColumns({c: F.when(scored, F.lit(v)).otherwise(F.col(c)) for c, v in later.items()})
    # Repeated rows neither repeat an order nor change its score.
    found = late_delivery_risk(changed, items.union(items.limit(500)), customers.union(customers.limit(500)), sellers.union(sellers)).collect()
    assert len(found) == len(scores)
    assert all(r.late_probability == pytest.approx(scores[r.order_id].late_probability, abs=1e-6) for r in found)


def test_orders_without_customer_lines_or_past(spark, raw):
    orders, items, customers, sellers = raw
    some = orders.where("order_purchase_timestamp LIKE '2021-05%'").limit(5)
    alone = late_delivery_risk(orders.where("order_purchase_timestamp < '2021'").union(some), items.limit(0), customers.limit(0), sellers).collect()
    assert len(alone) == 5 and all(0 < r.late_probability < 1 for r in alone)
    assert {r.late_probability for r in late_delivery_risk(some, items, customers, sellers).collect()} == {0.5}
