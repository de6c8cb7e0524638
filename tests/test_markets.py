"""Cities under several spellings against results worked out by hand.  All rows are made up."""

from __future__ import annotations

from ordermart.functions.text import without_accents
from ordermart.operators.markets import city_market_profile
from tests.test_order_studies import frame


def test_accents_go_however_they_are_encoded(spark):
    df = spark.createDataFrame([("S\u00e3o",), ("Sa\u0303o",), ("\u1ec7\u00e7\u00df\u00f8 \uac00",), ("",), (None,)], "x string")
    assert [r[0] for r in df.select(without_accents("x")).collect()] == ["Sao", "Sao", "ec\u00df\u00f8 \uac00", "", None]


def test_spellings_of_a_city_are_one_market(spark):
    customers = [("c1", "s\u00e3o  paulo ", "SP"), ("c1", "SAO PAULO", "SP"), ("c2", "sao paulo", "SP"), ("c3", "sao paulo", "RJ"), ("c4", None, "SP"), ("c5", " / sp", "SP"), ("c1", "itu", "SP")]
    sellers = [("s1", "Sao Paulo / SP", "SP"), ("s1", "Sao Paulo / SP", "SP"), ("s2", "itu", "SP")]
    raw = [frame(spark, f"raw_{t}s", [{f"{t}_id": i, f"{t}_city": c, f"{t}_state": s} for i, c, s in rows]) for t, rows in (("customer", customers), ("seller", sellers))]
    places = frame(spark, "raw_geolocation", [{"geolocation_city": c, "geolocation_state": "SP"} for c in ["s\u00e3o paulo"] * 4 + ["embu-gua\u00e7u"]])
    facts = spark.createDataFrame([("c1", 10.1, "delivered"), ("c1", None, "delivered"), ("c2", 0.2, "delivered"), ("c2", 5.0, "shipped"), ("c3", None, "delivered")], "customer_id string, total_value double, order_status string")
    assert sorted(map(tuple, city_market_profile(facts, *raw, places).collect())) == [
        ("RJ", "Sao Paulo", 1, 1, 0, 1, None),
        ("SP", "Embu-Gua\u00e7u", 1, 0, 0, 0, None),
        ("SP", "Itu", 1, 1, 1, 2, 10.1),
        ("SP", "S\u00e3o Paulo", 5, 2, 1, 3, 10.3),
    ]
