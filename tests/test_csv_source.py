"""Raw export readers: CSV quirks, binding by name, errors."""

from __future__ import annotations

import os

import pytest

from ordermart.sources.raw import RAW_TABLES, RawTableError, read_raw_table, read_raw_tables
from tests.conftest import data_dir


def write(folder: str, name: str, text: str, bom: bool = False) -> None:
    with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8-sig" if bom else "utf-8", newline="") as fh:
        fh.write(text)


def test_csv_reviews_with_quotes_newlines_and_junk(spark, scratch_dir):
    # made-up review export: comments with commas, doubled quotes and CR LF breaks
    write(
        scratch_dir,
        "raw_order_reviews",
        'review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date,'
        "review_answer_timestamp,extra\r\n"
        'r1,o1,5,"ok, good","line one\r\nline ""two""",2018-01-02 00:00:00,2018-02-30 00:00:00,x\r\n'
        "r2,o2,NA,,ends with backslash \\,2018-01-03,NaN,y\r\n",
        bom=True,
    )
    df = read_raw_table(spark, scratch_dir, "raw_order_reviews", fmt="csv", line_sep="\r\n")
    rows = {r.review_id: r for r in df.collect()}
    assert df.columns == [c for c in df.columns if c != "extra"]
    assert set(rows) == {"r1", "r2"}
    assert rows["r1"].review_comment_title == "ok, good"
    assert rows["r1"].review_comment_message == 'line one\r\nline "two"'
    assert rows["r2"].review_score is None and rows["r2"].review_comment_title is None
    assert rows["r2"].review_comment_message == "ends with backslash \\"
    assert rows["r2"].review_answer_timestamp is None
    detected = read_raw_table(spark, scratch_dir, "raw_order_reviews", fmt="csv")
    assert {r.review_id: r.review_comment_message for r in detected.collect()}["r1"] == 'line one\nline "two"'


def test_csv_binds_by_name_and_parses_zip(spark, scratch_dir):
    write(
        scratch_dir,
        "raw_customers",
        "customer_state,customer_city,customer_zip_code_prefix,customer_unique_id,customer_id\n"
        "SP,são paulo,01037,u1,c1\n",
    )
    row = read_raw_table(spark, scratch_dir, "raw_customers", fmt="csv").first()
    assert (row.customer_id, row.customer_unique_id, row.customer_zip_code_prefix, row.customer_city) == (
        "c1",
        "u1",
        1037,
        "são paulo",
    )


def test_csv_generates_file_order_when_absent(spark, scratch_dir):
    lines = "".join(f"{1000 + i % 3},-23.{i},-46.{i},city {i},SP\n" for i in range(50))
    write(
        scratch_dir,
        "raw_geolocation",
        "geolocation_zip_code_prefix,geolocation_lat,geolocation_lng,geolocation_city,geolocation_state\n" + lines,
    )
    df = read_raw_table(spark, scratch_dir, "raw_geolocation", fmt="csv")
    order = [r.geolocation_city for r in df.orderBy("src_line").collect()]
    assert order == [f"city {i}" for i in range(50)]


def test_missing_column_and_unknown_table_fail(spark, scratch_dir):
    write(scratch_dir, "raw_sellers", "seller_id,seller_city\ns1,x\n")
    with pytest.raises(RawTableError, match="seller_zip_code_prefix"):
        read_raw_table(spark, scratch_dir, "raw_sellers", fmt="csv")
    with pytest.raises(RawTableError, match="unknown raw table"):
        read_raw_table(spark, scratch_dir, "raw_nothing")
    with pytest.raises(Exception):
        read_raw_table(spark, scratch_dir, "raw_orders").count()


def test_parquet_exports_bind_declared_types(spark):
    raw = read_raw_tables(spark, data_dir("sf0.001"))
    assert list(raw) == list(RAW_TABLES)
    assert dict(raw["raw_order_payments"].dtypes)["src_line"] == "bigint"
    assert dict(raw["raw_order_items"].dtypes)["order_item_id"] == "int"


def test_a_column_that_goes_missing_is_an_error(spark, scratch_dir):
    path = os.path.join(scratch_dir, "raw_sellers.parquet")
    full = spark.createDataFrame(
        [("s1", 1000, "x", "SP")],
        "seller_id string, seller_zip_code_prefix int, seller_city string, seller_state string",
    )
    full.write.parquet(path)
    assert read_raw_table(spark, scratch_dir, "raw_sellers").count() == 1
    full.drop("seller_city").write.mode("overwrite").parquet(path)
    with pytest.raises(RawTableError, match="seller_city"):
        read_raw_table(spark, scratch_dir, "raw_sellers")


def test_single_line_csv_can_be_split(spark, scratch_dir):
    rows = "".join(f"c{i},u{i},{1000 + i},city {i},SP\n" for i in range(200))
    write(
        scratch_dir,
        "raw_customers",
        "customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n" + rows,
    )
    df = read_raw_table(spark, scratch_dir, "raw_customers", fmt="csv", multi_line=False)
    assert df.count() == 200
    header = "geolocation_zip_code_prefix,geolocation_lat,geolocation_lng,geolocation_city,geolocation_state\n"
    write(scratch_dir, "raw_geolocation", header + "1000,1.0,2.0,x,SP\n")
    with pytest.raises(RawTableError, match="src_line"):
        read_raw_table(spark, scratch_dir, "raw_geolocation", fmt="csv", multi_line=False)


HEADER = "geolocation_zip_code_prefix,geolocation_lat,geolocation_lng,geolocation_city,geolocation_state\n"


def test_parts_keep_their_order_whatever_their_size(spark, scratch_dir):
    # Spark reads larger files first; here the larger part comes last.
    parts = {"delivery/b first": range(3), "delivery/a second": range(3, 3000)}
    os.mkdir(os.path.join(scratch_dir, "delivery"))
    for part, numbers in parts.items():
        write(scratch_dir, part, HEADER + "".join(f"1000,1.0,2.0,city {i},SP\n" for i in numbers))
    files = [f"{part}.csv" for part in parts]
    rows = read_raw_table(spark, scratch_dir, "raw_geolocation", fmt="csv", files=files).orderBy("src_line").collect()
    assert [r.geolocation_city for r in rows] == [f"city {i}" for i in range(3000)]
    assert len({r.src_line for r in rows}) == 3000
    # A folder's parts follow their names.
    folder = read_raw_table(spark, scratch_dir, "raw_geolocation", fmt="csv", files="delivery").orderBy("src_line")
    assert folder.first().geolocation_city == "city 3"


def test_exports_under_their_own_names(spark, scratch_dir):
    write(scratch_dir, "clients 2021", "customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\nc1,u1,1,NA,SP\n")
    raw = read_raw_tables(spark, scratch_dir, fmt="csv", files={"raw_customers": "clients 2021.csv"})
    assert [tuple(r) for r in raw["raw_customers"].collect()] == [("c1", "u1", 1, None, "SP")]
    with pytest.raises(RawTableError, match="raw_sellers has no file"):
        raw["raw_sellers"]
    with pytest.raises(RawTableError, match="unknown raw table"):
        read_raw_tables(spark, scratch_dir, fmt="csv", files={"customers": "clients 2021.csv"})


def test_parts_with_different_headers_are_an_error(spark, scratch_dir):
    write(scratch_dir, "one", "seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,1,x,SP\n")
    write(scratch_dir, "two", "seller_id,seller_zip_code_prefix,seller_state,seller_city\ns2,1,SP,x\n")
    with pytest.raises(Exception, match="header"):
        read_raw_table(spark, scratch_dir, "raw_sellers", fmt="csv", files=["one.csv", "two.csv"]).collect()
