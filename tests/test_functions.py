"""Column expressions: title case, wall-clock parsing, day spans, calendar fields."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from ordermart.functions.numbers import money_mean, money_sum, rounded_pct
from ordermart.functions.text import category_label, title_case
from ordermart.functions.time import day_span, half_label, month_label, parse_wallclock, weekday_name

TITLE_CASES = [
    "santa barbara d'oeste",
    "mogi-guacu",
    "SÃO PAULO",
    "são paulo ",
    "4o centenario",
    "vila x / sa",
    "poçu-açu",
    "ÁGUAS  claras",
    "",
    "rio_de_janeiro",
    "o'neil-smith jr.",
    "x1y2z",
    "SAO JOSE DOS CAMPOS",
    "rio  de   janeiro",
    " leading blank",
]


def test_title_case_matches_python(spark):
    df = spark.createDataFrame([(s,) for s in TITLE_CASES] + [(None,)], "s string")
    got = {r.s: r.t for r in df.select("s", title_case("s").alias("t")).collect()}
    for s in TITLE_CASES:
        assert got[s] == s.title(), s
    assert got[None] is None


def test_category_label_fallbacks(spark):
    df = spark.createDataFrame(
        [("bed_bath_table", "cama_mesa_banho"), (None, "pc_gamer"), (None, None)], "e string, o string"
    )
    assert [r.c for r in df.select(category_label("e", "o").alias("c")).collect()] == [
        "Bed Bath Table",
        "Pc Gamer",
        "Unknown",
    ]


PARSE_CASES = [
    ("2018-01-02 03:04:05", datetime.datetime(2018, 1, 2, 3, 4, 5)),
    ("  2018-01-02 03:04:05 ", datetime.datetime(2018, 1, 2, 3, 4, 5)),
    ("2018-01-02", datetime.datetime(2018, 1, 2)),
    ("2020-02-29 10:00:00", datetime.datetime(2020, 2, 29, 10)),
    ("2020-02-30 10:00:00", None),
    ("2021-13-01 08:00:00", None),
    ("0000-00-00 00:00:00", None),
    ("2020-01-01 24:00:00", None),
    ("2020-01-01 23:59:60", None),
    ("31/12/2020 10:00", None),
    ("2018", None),
    ("junk", None),
    ("NA", None),
    ("", None),
    ("  ", None),
    (None, None),
]


def test_parse_wallclock(spark):
    df = spark.createDataFrame([(s,) for s, _ in PARSE_CASES], "s string")
    got = [r.t for r in df.select(parse_wallclock("s").alias("t")).collect()]
    assert got == [e for _, e in PARSE_CASES]
    assert df.select(parse_wallclock("s")).schema.fields[0].dataType.typeName() == "timestamp_ntz"


@pytest.mark.parametrize(
    "start,end,days",
    [
        ("2017-11-24 23:00:00", "2017-11-26 01:00:00", 1),
        ("2018-01-02 01:00:00", "2018-01-01 23:00:00", -1),
        ("2017-11-24 10:00:00", "2017-11-30 00:00:00", 5),
        ("2017-11-24 00:00:00", "2017-11-24 00:00:00", 0),
        ("2017-11-24 00:00:01", "2017-11-24 00:00:00", -1),
    ],
)
def test_day_span_floors(spark, start, end, days):
    df = spark.createDataFrame([(start, end)], "a string, b string")
    got = df.select(day_span(parse_wallclock("a"), parse_wallclock("b")).alias("d")).first().d
    assert got == days


def test_calendar_fields_ignore_session_zone(spark):
    df = spark.createDataFrame([("2017-11-24 23:30:00",), (None,)], "s string").select(
        parse_wallclock("s").alias("t")
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        rows = df.select(month_label("t").alias("m"), weekday_name("t").alias("d"), F.hour("t").alias("h")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(rows[0]) == ("2017-11", "Friday", 23)
    assert tuple(rows[1]) == (None, None, None)


def test_half_label(spark):
    df = spark.createDataFrame([("2020-06",), ("2020-07",), (None,)], "m string")
    assert [r.h for r in df.select(half_label("m").alias("h")).collect()] == ["2020-H1", "2020-H2", None]


def test_money_is_exact_and_percent_rounds_half_up(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (None,)], "v double")
    row = df.agg(money_sum("v").alias("s"), money_mean("v").alias("m")).first()
    assert row.s == 0.3 and row.m == pytest.approx(0.15)
    pct = spark.createDataFrame([(1, 8), (1, 2000), (1, 3)], "a long, b long").select(
        rounded_pct(F.col("a"), F.col("b")).alias("p")
    )
    assert [r.p for r in pct.collect()] == [12.5, 0.1, 33.3]
