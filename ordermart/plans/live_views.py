"""The eight analytical views kept current as orders change.

For every row of every view the stored state holds what can be added and taken away:
counts and exact sums.  When an order's record changes, what the old record
contributed is taken out and what the new one contributes is put in, so an update
costs as much as the orders it touches and not a full refresh.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions.numbers import ratio, rounded_pct
from ordermart.operators import star
from ordermart.operators.views import delivered, seller_rows
from ordermart.plans.warehouse import Warehouse
from ordermart.session import ensure_checkpoint_dir
from ordermart.sources.warehouse import ensure_database, replace_table

STATE = "view_state"

#: Measures that views sum or average, with types whose sums are exact in any order.
MEASURES = {
    **dict.fromkeys(("revenue", "freight", "total_value", "price", "payment_value"), "decimal(28,2)"),
    **dict.fromkeys(("payment_installments", "delivery_days", "estimated_days", "delivery_delta", "delivered_late"), "bigint"),
    "review_score": "decimal(38,18)",
}
_KEYS = ("view_name", "group_key", "lat", "lng")
_SUMS = ("orders", *MEASURES, *(f"{m}_n" for m in MEASURES))


def _signed(rows: DataFrame, measures: Sequence[str], *keys: str) -> DataFrame:
    """Contributions of rows per key: ``sign`` (1 or -1) times their number, values and filled values."""
    sums = [F.sum("sign").cast("bigint").alias("orders")]
    for m in measures:
        value = F.col(m).cast(MEASURES[m])
        sums += [F.coalesce(F.sum(F.when(F.col("sign") > 0, value).otherwise(-value)), F.lit(0)).cast(MEASURES[m]).alias(m), F.sum(F.when(value.isNotNull(), F.col("sign")).otherwise(0)).cast("bigint").alias(f"{m}_n")]
    return rows.groupBy(*keys).agg(*sums)


def _added(parts: DataFrame, *keys: str) -> DataFrame:
    return parts.groupBy(*keys).agg(*[F.sum(c).cast(parts.schema[c].dataType).alias(c) for c in _SUMS if c in parts.columns])


def contributions(facts: DataFrame, lines: DataFrame, wh: Warehouse) -> DataFrame:
    """What signed order and line facts add to each row of each view.

    Facts are combined per customer, product or seller before they meet a dimension.
    """
    bought, sold = delivered(facts), delivered(lines)
    places = wh.dim_customers.select("customer_id", "customer_state", F.col("customer_zip_code_prefix").alias("zip_code_prefix"))
    customers = _signed(bought, ("total_value", "review_score", "delivery_days"), "customer_id").join(places, "customer_id")
    points = _added(customers, "customer_state", "zip_code_prefix").join(wh.dim_geography.select("zip_code_prefix", "lat", "lng"), "zip_code_prefix")
    products = _signed(sold, ("price",), "product_id").join(wh.dim_products.select("product_id", "category"), "product_id")
    # An order counts once for a seller, however many lines it has.
    sellers = _signed(sold, ("price",), "seller_id", "order_id", "sign").withColumn("orders", F.col("sign").cast("bigint"))
    money, days = ("revenue", "freight", "total_value"), ("delivery_days", "estimated_days", "delivery_delta", "delivered_late")
    parts = {
        "v_monthly_revenue": (_signed(bought, (*money, "review_score", "delivery_days"), "order_month"), "order_month"),
        "v_revenue_by_state": (_added(customers, "customer_state"), "customer_state"),
        "v_top_categories": (_added(products, "category"), "category"),
        "v_seller_performance": (_added(sellers, "seller_id"), "seller_id"),
        "v_delivery_performance": (_signed(bought.where("delivery_days IS NOT NULL"), days, "order_month"), "order_month"),
        "v_payment_methods": (_signed(bought, ("payment_value", "payment_installments"), "payment_type"), "payment_type"),
        "v_order_funnel": (_signed(facts, (), "order_status"), "order_status"),
        "v_customer_geo": (_added(points, "customer_state", "lat", "lng"), "customer_state"),
    }
    place = lambda df, c: (F.col(c) if c in df.columns else F.lit(None)).cast("double").alias(c)
    total = lambda df, c: (F.col(c) if c in df.columns else F.lit(0)).cast(MEASURES.get(c, "bigint")).alias(c)
    return reduce(
        DataFrame.unionByName,
        [df.select(F.lit(name).alias("view_name"), F.col(key).alias("group_key"), place(df, "lat"), place(df, "lng"), *[total(df, c) for c in _SUMS]) for name, (df, key) in parts.items()],
    )


def _kept(rows: DataFrame) -> DataFrame:
    """Rows written to the checkpoint folder, as every view reads them."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def _facts_of(records: DataFrame, sign: int, raw: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Signed order and line facts of some order records; other orders' lines, payments and reviews are left out early."""
    ids = records.select("order_id")
    items, payments, reviews = (raw[f"raw_order_{c}"].join(ids, "order_id", "left_semi") for c in ("items", "payments", "reviews"))
    return tuple(df.withColumn("sign", F.lit(sign)) for df in (star.fact_orders(records, items, payments, reviews), star.order_items_detail(items, records)))


def _store(spark: SparkSession, state: DataFrame, applied: Column, root: str, database: str) -> None:
    replace_table(spark, state.where("orders > 0").select(*_KEYS, *_SUMS, applied.cast("bigint").alias("applied")), STATE, root, database)


def with_kept_dimensions(raw: Mapping[str, DataFrame]) -> Warehouse:
    """The warehouse with its dimensions worked out once for all updates, as these change orders only."""
    wh = Warehouse.from_raw(raw)
    return wh.with_tables(**{name: _kept(wh.table(name)) for name in ("dim_products", "dim_customers", "dim_sellers", "dim_geography")})


def store_views(spark: SparkSession, wh: Warehouse, root: str, database: str) -> DataFrame:
    """Store the state of all eight views over a warehouse; returns it."""
    ensure_database(spark, database, root)
    signed = lambda df: _kept(df.withColumn("sign", F.lit(1)))
    _store(spark, contributions(signed(wh.fact_orders), signed(wh.order_items_detail), wh), F.lit(None), root, database)
    return spark.table(f"`{database}`.{STATE}")


def latest_records(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """One record per order: its last in the feed (by ``src_line``), else that of the export."""
    record = F.struct(*[F.col(c) for c in orders.columns])
    every = orders.select(record.alias("r"), F.lit(None).cast("bigint").alias("src_line")).union(updates.select(record.alias("r"), "src_line"))
    last = every.groupBy("r.order_id").agg(F.max_by("r", F.coalesce("src_line", F.lit(-1))).alias("r"))
    return last.select("r.*")


def apply_updates(
    spark: SparkSession, raw: Mapping[str, DataFrame], wh: Warehouse, updates: DataFrame, upto: int, root: str, database: str
) -> None:
    """Bring the stored views from where they are to line ``upto`` of the update feed.

    The state and the line it has reached are replaced in one step, so a batch that is
    applied again, or again after a stop, changes nothing.  ``updates`` is the whole
    feed: what an order contributed before is worked out from its earlier records.
    Only the dimensions of ``wh`` are used.
    """
    state = spark.table(f"`{database}`.{STATE}")
    done = state.agg(F.max("applied")).first()[0]
    done = -1 if done is None else done
    batch = updates.where((F.col("src_line") > done) & (F.col("src_line") <= upto))
    after = _kept(latest_records(raw["raw_orders"].limit(0), batch))
    touched = lambda df: df.join(after.select("order_id"), "order_id", "left_semi").select(df.columns)
    before = _kept(latest_records(touched(raw["raw_orders"]), touched(updates.where(F.col("src_line") <= done))))
    facts, lines = (_kept(old.union(new)) for old, new in zip(_facts_of(before, -1, raw), _facts_of(after, 1, raw), strict=True))
    changes = contributions(facts, lines, wh)
    merged = _added(state.select(*_KEYS, *_SUMS).union(changes.select(*_KEYS, *_SUMS)), *_KEYS)
    _store(spark, merged, F.lit(max(done, upto)), root, database)


def live_views(state: DataFrame, dim_sellers: DataFrame) -> dict[str, DataFrame]:
    """The eight views, with their usual columns, from the stored state."""
    total = lambda m: F.when(F.col(f"{m}_n") > 0, F.col(m)).cast("double")
    mean = lambda m: ratio(F.col(m), F.col(f"{m}_n"))
    rows = lambda name, key: state.where(F.col("view_name") == name).withColumnRenamed("group_key", key)
    sums = lambda *names: [total(m).alias(m) for m in names]
    means = lambda *names: [mean(m).alias(f"avg_{m}") for m in names]
    funnel = rows("v_order_funnel", "order_status")
    sellers = rows("v_seller_performance", "seller_id").join(seller_rows(dim_sellers), "seller_id")
    return {
        "v_monthly_revenue": rows("v_monthly_revenue", "order_month").select("order_month", "orders", *sums("revenue", "freight", "total_value"), mean("total_value").alias("avg_order_value"), *means("review_score", "delivery_days")),
        "v_revenue_by_state": rows("v_revenue_by_state", "state").select("state", "orders", *sums("total_value"), *means("review_score", "delivery_days")),
        "v_top_categories": rows("v_top_categories", "category").select("category", F.col("orders").alias("items_sold"), total("price").alias("revenue"), mean("price").alias("avg_price")),
        "v_seller_performance": sellers.select("seller_id", "seller_city", "seller_state", "orders", (total("price") * F.col("_copies")).alias("revenue"), mean("price").alias("avg_item_price")),
        "v_delivery_performance": rows("v_delivery_performance", "order_month").select(
            "order_month", F.col("orders").alias("delivered_orders"), *means("delivery_days", "estimated_days"), mean("delivery_delta").alias("avg_delta"),
            F.col("delivered_late").alias("late_orders"), rounded_pct(F.col("delivered_late"), F.col("orders")).alias("late_pct"),
        ),
        "v_payment_methods": rows("v_payment_methods", "payment_type").select("payment_type", "orders", total("payment_value").alias("total_paid"), mean("payment_installments").alias("avg_installments")),
        "v_order_funnel": funnel.select("order_status", "orders", rounded_pct(F.col("orders"), F.sum("orders").over(Window.partitionBy())).alias("pct")),
        "v_customer_geo": rows("v_customer_geo", "state").select("state", "lat", "lng", "orders", *sums("total_value")),
    }


def view_changes(before: DataFrame, state: DataFrame, dim_sellers: DataFrame) -> DataFrame:
    """Every row of the stored views in one table, with its number of orders before and now.

    ``value`` is the view's money total, where it has one.
    """
    found = []
    for name, view in live_views(state, dim_sellers).items():
        pick = lambda *names, view=view: next((F.col(c) for c in names if c in view.columns), F.lit(None))
        found.append(view.select(
            F.lit(name).alias("view_name"), pick("order_month", "state", "category", "seller_id", "payment_type", "order_status").alias("group_key"),
            pick("lat").cast("double").alias("lat"), pick("lng").cast("double").alias("lng"), pick("orders", "items_sold", "delivered_orders").alias("orders"),
            pick("total_value", "revenue", "total_paid").cast("double").alias("value"), pick("avg_delivery_days").cast("double").alias("avg_delivery_days"),
        ))
    old = before.select(*[F.col(c).alias(f"_{c}") for c in _KEYS], F.col("orders").alias("orders_before"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in _KEYS])
    return reduce(DataFrame.unionByName, found).join(old, same, "left").select(*_KEYS, "orders", F.coalesce("orders_before", F.lit(0)).alias("orders_before"), "value", "avg_delivery_days")
