"""A later order export merged into the stored fact, on the hand-made exports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ordermart.operators import star
from ordermart.plans.increments import MONTHLY, apply_order_export
from ordermart.session import warehouse_root
from ordermart.sources.warehouse import ensure_database, replace_table
from tests.fixture_tables import fixture_raw
from tests.rows import norm_rows

FACTS = ("raw_orders", "raw_order_items", "raw_order_payments", "raw_order_reviews")


@pytest.fixture(scope="module")
def raw(spark):
    return fixture_raw(spark)


def store(spark, database, orders, raw, layout=MONTHLY):
    root = warehouse_root(spark, database)
    ensure_database(spark, database, root)
    replace_table(spark, star.fact_orders(orders, *[raw[n] for n in FACTS[1:]]), "fact_orders", root, database, layout=layout)
    return root


def by_month(df):
    return {r.order_month: tuple(r)[1:] for r in df.collect()}


def test_later_export_inserts_replaces_and_keeps(spark, raw):
    orders = raw["raw_orders"]
    # Earlier, o2 was on its way, o3 was dated a month later, and o5 and o6 were not known; o7 is in no later export.
    gone = orders.where("order_id = 'o1'").withColumn("order_id", F.lit("o7"))
    early = orders.where("order_id IN ('o1', 'o2', 'o3', 'o4')").withColumns(
        {
            "order_status": F.when(F.col("order_id") == "o2", "shipped").otherwise(F.col("order_status")),
            "order_purchase_timestamp": F.when(F.col("order_id") == "o3", "2018-03-01 00:00:00").otherwise(F.col("order_purchase_timestamp")),
        }
    )
    root = store(spark, "merge_test", early.union(gone), raw)
    files = lambda month: {f for f in spark.table("merge_test.fact_orders").where(F.col("order_month") == month).inputFiles()}
    december = files("2017-12")
    changes = by_month(apply_order_export(spark, raw, root, "merge_test"))
    # inserted, updated, unchanged, delivered, revenue
    assert changes == {"2017-11": (0, 2, 2, 4, 350.0), "2017-12": (0, 0, 1, 1, None), "2018-01": (1, 0, 0, 1, 40.0), None: (1, 0, 0, 0, None)}
    assert files("2017-12") == december
    whole = star.fact_orders(orders.union(gone), *[raw[n] for n in FACTS[1:]])
    table = lambda: norm_rows(spark.table("merge_test.fact_orders").select(*whole.columns).collect())
    assert table() == norm_rows(whole.collect())

    again = by_month(apply_order_export(spark, raw, root, "merge_test"))
    assert {m: (i, u, n) for m, (i, u, n, *_) in again.items()} == {"2017-11": (0, 0, 4), "2017-12": (0, 0, 1), "2018-01": (0, 0, 1), None: (0, 0, 1)}
    assert table() == norm_rows(whole.collect())


def test_a_table_without_months_is_refused(spark, raw):
    root = store(spark, "flat_merge_test", raw["raw_orders"].limit(1), raw, layout=None)
    with pytest.raises(ValueError, match="not partitioned by order_month"):
        apply_order_export(spark, raw, root, "flat_merge_test")
