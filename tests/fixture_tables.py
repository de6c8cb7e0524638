"""A small hand-made set of raw exports with hand-computed expected results.

All rows are made up for the tests.  Each order exercises one rule:

* o1 -- 26 hours from purchase to delivery is 1 day; three lines with a gap
  in line numbers; the first payment has no type, so the second one's
  (voucher) counts.
* o2 -- delivered on the promised day after the promised midnight: late.
* o3 -- delivered after the promised midnight but a whole day count equal to
  the promise: not late; its only price is NULL (revenue 0, not NULL).
* o4 -- unreadable delivery date, no lines and no payment.
* o5 -- delivered two hours *before* purchase (-1 day); unknown customer.
* o6 -- canceled with an unreadable purchase time: no calendar fields.

The line o9 has no order; zip 1037 takes its city and state from different
rows; one geolocation row has no zip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.sources.raw import RAW_SCHEMAS


def _df(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    ddl = ", ".join(f"`{c}` {t}" for c, t in RAW_SCHEMAS[name])
    return spark.createDataFrame(rows, ddl)


def fixture_raw(spark: SparkSession) -> dict[str, DataFrame]:
    orders = [
        ("o1", "c1", "delivered", "2017-11-24 23:00:00", None, None, "2017-11-26 01:00:00", "2017-12-04 00:00:00"),
        ("o2", "c2", "delivered", "2017-11-24 10:00:00", None, None, "2017-11-30 15:00:00", "2017-11-30 00:00:00"),
        ("o3", "c3", "delivered", "2017-11-25 10:00:00", None, None, "2017-11-30 09:00:00", "2017-11-30 00:00:00"),
        ("o4", "c1", "delivered", "2017-12-01 08:00:00", None, None, "junk", "2017-12-10 00:00:00"),
        ("o5", "c9", "delivered", "2018-01-02 01:00:00", None, None, "2018-01-01 23:00:00", "2018-01-05 00:00:00"),
        ("o6", "c2", "canceled", "junk", None, None, None, "2018-01-05 00:00:00"),
    ]
    items = [
        ("o1", 1, "p1", "s1", "2017-11-30 00:00:00", 100.0, 10.0),
        ("o1", 3, "p2", "s1", "2017-11-30 00:00:00", 50.0, 5.0),
        ("o2", 1, "p1", "s2", "2017-11-30 00:00:00", 200.0, 20.0),
        ("o3", 1, "p3", "s1", "2017-11-30 00:00:00", None, 8.0),
        ("o5", 1, "p9", "s9", "2018-01-03 00:00:00", 40.0, 4.0),
        ("o9", 1, "p1", "s1", "2018-01-03 00:00:00", 70.0, 7.0),
    ]
    payments = [
        ("o1", 1, None, 1, 15.0, 1),
        ("o1", 2, "voucher", 1, 50.0, 2),
        ("o1", 3, "credit_card", 3, 100.0, 3),
        ("o2", 1, "boleto", 1, 220.0, 4),
        ("o3", 1, "credit_card", 2, 8.0, 5),
        ("o5", 1, "credit_card", 4, 44.0, 6),
    ]
    reviews = [
        ("r1", "o1", 5, None, None, "2017-11-27 00:00:00", "2017-11-28 10:00:00"),
        ("r2", "o1", 4, None, None, "2017-11-27 00:00:00", "2017-11-28 10:00:00"),
        ("r3", "o2", 1, None, None, "2017-12-01 00:00:00", None),
        ("r4", "o4", 3, None, None, "2017-12-12 00:00:00", "NA"),
    ]
    customers = [
        ("c1", "u1", 1037, "são paulo", "SP"),
        ("c2", "u2", 13450, "santa barbara d'oeste", "SP"),
        ("c3", "u3", 20000, "RIO DE JANEIRO", "RJ"),
    ]
    sellers = [("s1", 13840, "mogi-guacu", "SP"), ("s2", 20000, "rio de janeiro", "RJ")]
    products = [
        ("p1", "cama_mesa_banho", 100.0, 10.0, 10.0, 10.0),
        ("p2", "pc_gamer", 200.0, 20.0, 20.0, 20.0),
        ("p3", None, None, None, None, None),
    ]
    translation = [("cama_mesa_banho", "bed_bath_table")]
    geolocation = [
        (1037, -23.0, -46.0, None, "SP", 1),
        (1037, -24.0, -47.0, "são paulo", "RJ", 2),
        (13450, -23.5, -46.5, "santa barbara d'oeste", "SP", 3),
        (13450, -23.5, -46.5, "mogi-guacu", "SP", 4),
        (13450, 40.0, 10.0, "x", "RJ", 5),
        (None, 0.0, 0.0, "x", "SP", 6),
    ]
    return {
        "raw_orders": _df(spark, "raw_orders", orders),
        "raw_order_items": _df(spark, "raw_order_items", items),
        "raw_order_payments": _df(spark, "raw_order_payments", payments),
        "raw_order_reviews": _df(spark, "raw_order_reviews", reviews),
        "raw_customers": _df(spark, "raw_customers", customers),
        "raw_products": _df(spark, "raw_products", products),
        "raw_sellers": _df(spark, "raw_sellers", sellers),
        "raw_geolocation": _df(spark, "raw_geolocation", geolocation),
        "raw_category_translation": _df(spark, "raw_category_translation", translation),
    }
