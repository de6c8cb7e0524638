"""Star-schema builders: typed exports, four dimensions, rollups and two facts.

Every builder is a pure function from raw DataFrames (as bound by
:mod:`ordermart.sources.raw`) to a DataFrame.  Nothing is collected; the
plans are lazy until a caller writes or shows them.

Scale notes:

* The child exports (lines, payments, reviews) are aggregated to one row per
  order *before* they are attached to the orders, which is required for
  correctness (joining first would multiply lines by payments by reviews) and
  makes the joins one-to-one.  Each export is shuffled once, and every
  aggregate (sum, max, ``min_by``) combines map-side, so a hot order id never
  reaches one task whole.  A query that uses no column of a rollup drops its
  join and its scan.
* The geography dimension uses :func:`ordermart.operators.median.exact_median`,
  which never gathers a whole zip prefix on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.numbers import money, money_total
from ordermart.functions.text import category_label, title_case
from ordermart.functions.time import day_span, first_by, month_label, parse_wallclock, weekday_name
from ordermart.operators.median import exact_median
from ordermart.sources.raw import TIME_COLUMNS

ORDER_TIMES = TIME_COLUMNS["raw_orders"]
REVIEW_TIMES = TIME_COLUMNS["raw_order_reviews"]


# ---------------------------------------------------------------- typed exports


def typed_orders(orders: DataFrame) -> DataFrame:
    """The order export with its five time texts parsed to ``TIMESTAMP_NTZ``.

    One row per input row; ids and status are copied unchanged (case and
    blanks included) and unreadable times become NULL.
    """
    return orders.select(
        "order_id",
        "customer_id",
        "order_status",
        *[parse_wallclock(c).alias(c) for c in ORDER_TIMES],
    )


def typed_reviews(reviews: DataFrame) -> DataFrame:
    """The review export with creation and answer times parsed to ``TIMESTAMP_NTZ``.

    One row per input row (rows sent twice stay twice); text is copied byte
    for byte.
    """
    return reviews.select(
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        *[parse_wallclock(c).alias(c) for c in REVIEW_TIMES],
    )


# ------------------------------------------------------------------ dimensions


def dim_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """One row per product with a readable English category label.

    The label is the English translation, else the original name, else
    ``unknown``, with underscores turned into spaces and title-cased.  The
    translation list is tiny and fixed in size; Spark broadcasts it on its
    measured size (and falls back to a shuffle join if it ever grew).
    """
    t = translation.select(
        F.col("product_category_name").alias("_tname"), "product_category_name_english"
    )
    joined = products.join(t, products["product_category_name"] == t["_tname"], "left")
    return joined.select(
        "product_id",
        category_label("product_category_name_english", "product_category_name").alias("category"),
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


def dim_customers(customers: DataFrame) -> DataFrame:
    """The customer export with title-cased cities; no deduplication."""
    return customers.select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        title_case("customer_city").alias("customer_city"),
        "customer_state",
    )


def dim_sellers(sellers: DataFrame) -> DataFrame:
    """The seller export with title-cased cities; no deduplication."""
    return sellers.select(
        "seller_id",
        "seller_zip_code_prefix",
        title_case("seller_city").alias("seller_city"),
        "seller_state",
    )


def dim_geography(geolocation: DataFrame, order_col: str = "src_line") -> DataFrame:
    """One row per zip prefix: exact median coordinates, first city and state.

    Rows with a NULL zip are ignored.  ``lat``/``lng`` are exact medians over
    all of the zip's rows (repeated points count each time).  ``city`` is the
    title-cased first non-NULL city and ``state`` the first non-NULL state in
    file order (``order_col``); they may come from different rows.
    """
    geo = geolocation.where(F.col("geolocation_zip_code_prefix").isNotNull()).select(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        F.col("geolocation_lat").alias("lat"),
        F.col("geolocation_lng").alias("lng"),
        F.col("geolocation_city").alias("city"),
        F.col("geolocation_state").alias("state"),
        F.col(order_col).alias("_order"),
    )
    firsts = geo.groupBy("zip_code_prefix").agg(
        first_by("city", "_order").alias("city"),
        first_by("state", "_order").alias("state"),
    )
    # the whole export's row count bounds every zip's rows and needs no scan
    medians = exact_median(geo, ["zip_code_prefix"], ["lat", "lng"], row_bound=geolocation.count())
    return firsts.join(medians, "zip_code_prefix", "left").select(
        "zip_code_prefix", "lat", "lng", title_case("city").alias("city"), "state"
    )


def geography_keys(geolocation: DataFrame) -> DataFrame:
    """The zip prefixes of the geography dimension (one row per non-NULL zip)."""
    return (
        geolocation.where(F.col("geolocation_zip_code_prefix").isNotNull())
        .select(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"))
        .distinct()
    )


# --------------------------------------------------------------------- rollups


def order_item_rollup(items: DataFrame) -> DataFrame:
    """Per order id of the line export: highest line number and money sums.

    ``total_items`` is the highest ``order_item_id`` (lines 1 and 3 give 3).
    ``revenue``/``freight`` sum price and freight exactly, NULL counting 0, and
    ``total_value`` is their sum.  Lines sent twice count twice.
    """
    agg = (
        items.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.max("order_item_id").alias("total_items"),
            F.coalesce(money_total("price"), F.lit(0).cast("decimal(28,2)")).alias("_revenue"),
            F.coalesce(money_total("freight_value"), F.lit(0).cast("decimal(28,2)")).alias("_freight"),
        )
    )
    return agg.select(
        "order_id",
        F.col("total_items").cast("int").alias("total_items"),
        F.col("_revenue").cast("double").alias("revenue"),
        F.col("_freight").cast("double").alias("freight"),
        (F.col("_revenue") + F.col("_freight")).cast("double").alias("total_value"),
    )


def order_payment_rollup(payments: DataFrame, order_col: str = "src_line") -> DataFrame:
    """Per order id of the payment export: total paid, most installments, first type.

    ``payment_type`` is the type of the first payment in file order
    (``order_col``) whose type is present -- not the largest payment nor the
    lowest sequence number.
    """
    agg = (
        payments.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.coalesce(money_total("payment_value"), F.lit(0).cast("decimal(28,2)")).alias("_paid"),
            F.max("payment_installments").alias("payment_installments"),
            first_by("payment_type", order_col).alias("payment_type"),
        )
    )
    return agg.select(
        "order_id",
        F.col("_paid").cast("double").alias("payment_value"),
        F.col("payment_installments").cast("int").alias("payment_installments"),
        "payment_type",
    )


def order_review_rollup(reviews: DataFrame) -> DataFrame:
    """Per order id of the review export: mean of the present review scores."""
    return (
        reviews.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.avg("review_score").alias("review_score"))
    )


# ------------------------------------------------------- per-order measurements


def delivery_columns(purchase: Column, delivered: Column, estimated: Column) -> dict[str, Column]:
    """Delivery measures of one order as named column expressions.

    Day spans are floored whole days since purchase.  ``delivered_late``
    compares the two whole-day counts, so arriving after the promised time on
    the promised day is not late, and a missing span is not late.
    """
    delivery_days = day_span(purchase, delivered)
    estimated_days = day_span(purchase, estimated)
    delta = delivery_days - estimated_days
    return {
        "delivery_days": delivery_days,
        "estimated_days": estimated_days,
        "delivery_delta": delta,
        "delivered_late": F.coalesce(delta > 0, F.lit(False)),
    }


def calendar_columns(purchase: Column) -> dict[str, Column]:
    """Calendar fields of the purchase's wall-clock time as named expressions."""
    return {
        "order_date": F.to_date(purchase),
        "order_month": month_label(purchase),
        "order_dow": weekday_name(purchase),
        "order_hour": F.hour(purchase),
    }


def delivery_metrics(orders: DataFrame) -> DataFrame:
    """Per order: delivery and promised day spans, their difference, late flag."""
    o = typed_orders(orders)
    cols = delivery_columns(
        F.col("order_purchase_timestamp"),
        F.col("order_delivered_customer_date"),
        F.col("order_estimated_delivery_date"),
    )
    return o.select("order_id", *[c.alias(n) for n, c in cols.items()])


def time_dimensions(orders: DataFrame) -> DataFrame:
    """Per order: date, ``yyyy-MM`` month, weekday name and hour of the purchase."""
    o = typed_orders(orders)
    cols = calendar_columns(F.col("order_purchase_timestamp"))
    return o.select("order_id", *[c.alias(n) for n, c in cols.items()])


# ----------------------------------------------------------------------- facts

FACT_ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    *ORDER_TIMES,
    "total_items",
    "revenue",
    "freight",
    "total_value",
    "payment_value",
    "payment_installments",
    "payment_type",
    "review_score",
    "delivery_days",
    "estimated_days",
    "delivery_delta",
    "delivered_late",
    "order_date",
    "order_month",
    "order_dow",
    "order_hour",
)


def fact_orders(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every order, of any status, with its three rollups and derived measures.

    Rollups cover every child row, including rows whose order does not exist;
    an order without lines, payments or reviews gets NULL for those columns
    (a rollup's own zero is kept distinct from "no child rows").  Each export
    is aggregated and joined on its own, so a query that uses no column of an
    export does not read it.
    """
    f = typed_orders(orders)
    for rollup in (order_item_rollup(items), order_payment_rollup(payments), order_review_rollup(reviews)):
        f = f.join(rollup, "order_id", "left")
    purchase = F.col("order_purchase_timestamp")
    derived = {
        **delivery_columns(purchase, F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")),
        **calendar_columns(purchase),
    }
    return f.withColumns(derived).select(*FACT_ORDER_COLUMNS)


ITEM_DETAIL_COLUMNS = (
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "shipping_limit_date",
    "price",
    "freight_value",
    "customer_id",
    "order_purchase_timestamp",
    "order_status",
    "order_month",
    "item_value",
)


def order_items_detail(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Every order line with its order's customer, purchase time, status and month.

    Lines whose order is missing stay, with NULL order columns; lines sent
    twice stay twice.  ``item_value`` is price + freight, exact to the cent,
    and NULL if either is NULL.
    """
    o = typed_orders(orders).select(
        F.col("order_id").alias("_oid"), "customer_id", "order_purchase_timestamp", "order_status"
    )
    joined = items.join(o, items["order_id"] == o["_oid"], "left")
    return joined.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
        "customer_id",
        "order_purchase_timestamp",
        "order_status",
        month_label("order_purchase_timestamp").alias("order_month"),
        (money("price") + money("freight_value")).cast("double").alias("item_value"),
    )
