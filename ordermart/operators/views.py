"""The eight analytical views over the warehouse.

All but the order funnel keep only delivered orders (status exactly
``delivered``; case and blanks matter).  Sums and means skip NULLs, a sum over
only NULLs is NULL, and counts count rows.  Money is summed exactly.

Scale notes: before a fact meets a dimension it is pre-aggregated to one row
per join key (customer, product, seller and order pair, state and zip), so a
hot customer, product or seller is combined map-side instead of landing whole
in one join task, and the join carries a handful of columns.  Multiplicities
are kept: a dimension key present on two rows still counts its facts twice,
as a join would.  Ordering follows each view's definition with NULLs last and
the group keys as tie-breakers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.numbers import money_mean, money_sum, money_total, ratio, rounded_pct

DELIVERED = "delivered"


def delivered(facts: DataFrame) -> DataFrame:
    """Rows whose ``order_status`` is exactly ``delivered``."""
    return facts.where(F.col("order_status") == F.lit(DELIVERED))


def customer_order_stats(fact_orders: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Delivered orders pre-aggregated per customer id (and ``extra_keys``).

    Carries additive pieces only -- counts, exact money sums and sums/counts
    of the measures -- so any per-state figure can be rebuilt exactly after
    the join to customers.
    """
    return (
        delivered(fact_orders)
        .groupBy("customer_id", *extra_keys)
        .agg(
            F.count(F.lit(1)).alias("_orders"),
            money_total("total_value").alias("_value"),
            money_total("freight").alias("_freight"),
            F.sum("review_score").alias("_review_sum"),
            F.count("review_score").alias("_review_n"),
            F.sum("delivery_days").alias("_days_sum"),
            F.count("delivery_days").alias("_days_n"),
            F.count_if(F.col("delivered_late") & F.col("delivery_days").isNotNull()).alias("_late"),
        )
    )


def with_customer_state(stats: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Pair per-customer stats with every customer row of the same id (inner join)."""
    return stats.join(dim_customers.select("customer_id", "customer_state"), "customer_id")


def monthly_revenue(fact_orders: DataFrame) -> DataFrame:
    """Delivered orders per purchase month: counts, money sums and means."""
    return (
        delivered(fact_orders)
        .groupBy("order_month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            money_sum("revenue").alias("revenue"),
            money_sum("freight").alias("freight"),
            money_sum("total_value").alias("total_value"),
            money_mean("total_value").alias("avg_order_value"),
            F.avg("review_score").alias("avg_review_score"),
            F.avg("delivery_days").alias("avg_delivery_days"),
        )
        .orderBy(F.col("order_month").asc_nulls_last())
    )


def state_totals(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Delivered orders per customer state: count, total value, mean review and delivery, in no order."""
    pairs = with_customer_state(customer_order_stats(fact_orders), dim_customers)
    return pairs.groupBy(F.col("customer_state").alias("state")).agg(
        F.sum("_orders").alias("orders"),
        F.sum("_value").cast("double").alias("total_value"),
        ratio(F.sum("_review_sum"), F.sum("_review_n")).alias("avg_review_score"),
        ratio(F.sum("_days_sum"), F.sum("_days_n")).alias("avg_delivery_days"),
    )


def revenue_by_state(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """The totals of every customer state, highest value first."""
    return state_totals(fact_orders, dim_customers).orderBy(
        F.col("total_value").desc_nulls_last(), F.col("state").asc_nulls_last()
    )


def top_categories(order_items_detail: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Delivered lines per product category: lines, revenue and mean price; no limit."""
    per_product = (
        delivered(order_items_detail)
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            money_total("price").alias("_revenue"),
            F.count("price").alias("_priced"),
        )
    )
    return (
        per_product.join(dim_products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(
            F.sum("_lines").alias("items_sold"),
            F.sum("_revenue").cast("double").alias("revenue"),
            ratio(F.sum("_revenue"), F.sum("_priced")).alias("avg_price"),
        )
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("category").asc_nulls_last())
    )


def seller_line_stats(order_items_detail: DataFrame) -> DataFrame:
    """Delivered lines per seller: distinct orders, exact price sum and priced lines.

    The distinct count is two-phase: lines are first combined per (seller,
    order), which spreads a hot seller over many tasks, and the pairs are
    then counted per seller.
    """
    per_pair = (
        delivered(order_items_detail)
        .groupBy("seller_id", "order_id")
        .agg(money_total("price").alias("_revenue"), F.count("price").alias("_priced"))
    )
    return per_pair.groupBy("seller_id").agg(
        F.count("order_id").alias("_orders"),
        F.sum("_revenue").alias("_revenue"),
        F.sum("_priced").alias("_priced"),
    )


def seller_rows(dim_sellers: DataFrame) -> DataFrame:
    """Distinct seller rows with how many times each occurs in the dimension."""
    return dim_sellers.groupBy("seller_id", "seller_city", "seller_state").agg(F.count(F.lit(1)).alias("_copies"))


def seller_performance(order_items_detail: DataFrame, dim_sellers: DataFrame) -> DataFrame:
    """Delivered lines per seller row: distinct orders, revenue and mean line price.

    A seller row present twice doubles its revenue (every line pairs with
    both copies) but not its distinct orders or mean price.
    """
    stats = seller_line_stats(order_items_detail)
    return (
        stats.join(seller_rows(dim_sellers), "seller_id")
        .select(
            "seller_id",
            "seller_city",
            "seller_state",
            F.col("_orders").alias("orders"),
            (F.col("_revenue") * F.col("_copies")).cast("double").alias("revenue"),
            ratio(F.col("_revenue"), F.col("_priced")).alias("avg_item_price"),
        )
        .orderBy(
            F.col("revenue").desc_nulls_last(),
            F.col("seller_id").asc_nulls_last(),
            F.col("seller_city").asc_nulls_last(),
            F.col("seller_state").asc_nulls_last(),
        )
    )


def delivery_performance(fact_orders: DataFrame) -> DataFrame:
    """Delivered orders with a delivery date per month: day means and late share."""
    late = F.count_if(F.col("delivered_late"))
    n = F.count(F.lit(1))
    return (
        delivered(fact_orders)
        .where(F.col("delivery_days").isNotNull())
        .groupBy("order_month")
        .agg(
            n.alias("delivered_orders"),
            F.avg("delivery_days").alias("avg_delivery_days"),
            F.avg("estimated_days").alias("avg_estimated_days"),
            F.avg("delivery_delta").alias("avg_delta"),
            late.alias("late_orders"),
            rounded_pct(late, n).alias("late_pct"),
        )
        .orderBy(F.col("order_month").asc_nulls_last())
    )


def payment_methods(fact_orders: DataFrame) -> DataFrame:
    """Delivered orders per (first) payment type: count, total paid, mean installments."""
    return (
        delivered(fact_orders)
        .groupBy("payment_type")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            money_sum("payment_value").alias("total_paid"),
            F.avg("payment_installments").alias("avg_installments"),
        )
        .orderBy(F.col("total_paid").desc_nulls_last(), F.col("payment_type").asc_nulls_last())
    )


def order_funnel(fact_orders: DataFrame) -> DataFrame:
    """All orders per exact status text: count and share of all orders.

    The grand total is a window over the already aggregated rows (one per
    status), never over the facts themselves.
    """
    counts = fact_orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))
    total = F.sum("orders").over(Window.partitionBy())
    return counts.select("order_status", "orders", rounded_pct(F.col("orders"), total).alias("pct")).orderBy(
        F.col("orders").desc(), F.col("order_status").asc_nulls_last()
    )


def customer_geo(fact_orders: DataFrame, dim_customers: DataFrame, dim_geography: DataFrame) -> DataFrame:
    """Delivered orders and value per customer state and zip point (lat, lng).

    Orders are combined per customer, then per (state, zip), before the zip
    lookup; zips sharing a state and coordinates merge and unknown zips drop.
    """
    per_customer = delivered(fact_orders).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_orders"), money_total("total_value").alias("_value")
    )
    per_zip = (
        per_customer.join(
            dim_customers.select("customer_id", "customer_state", "customer_zip_code_prefix"), "customer_id"
        )
        .groupBy("customer_state", "customer_zip_code_prefix")
        .agg(F.sum("_orders").alias("_orders"), F.sum("_value").alias("_value"))
    )
    geo = dim_geography.select(F.col("zip_code_prefix").alias("customer_zip_code_prefix"), "lat", "lng")
    return (
        per_zip.join(geo, "customer_zip_code_prefix")
        .groupBy(F.col("customer_state").alias("state"), "lat", "lng")
        .agg(F.sum("_orders").alias("orders"), F.sum("_value").cast("double").alias("total_value"))
    )


VIEW_NAMES = (
    "v_monthly_revenue",
    "v_revenue_by_state",
    "v_top_categories",
    "v_seller_performance",
    "v_delivery_performance",
    "v_payment_methods",
    "v_order_funnel",
    "v_customer_geo",
)


def view_builders(
    fact_orders: DataFrame,
    order_items_detail: DataFrame,
    dim_customers: DataFrame,
    dim_products: DataFrame,
    dim_sellers: DataFrame,
    dim_geography: DataFrame,
) -> dict[str, Callable[[], DataFrame]]:
    """A function building each of the eight views over the given tables, by view name."""
    return {
        "v_monthly_revenue": lambda: monthly_revenue(fact_orders),
        "v_revenue_by_state": lambda: revenue_by_state(fact_orders, dim_customers),
        "v_top_categories": lambda: top_categories(order_items_detail, dim_products),
        "v_seller_performance": lambda: seller_performance(order_items_detail, dim_sellers),
        "v_delivery_performance": lambda: delivery_performance(fact_orders),
        "v_payment_methods": lambda: payment_methods(fact_orders),
        "v_order_funnel": lambda: order_funnel(fact_orders),
        "v_customer_geo": lambda: customer_geo(fact_orders, dim_customers, dim_geography),
    }


def all_views(
    fact_orders: DataFrame,
    order_items_detail: DataFrame,
    dim_customers: DataFrame,
    dim_products: DataFrame,
    dim_sellers: DataFrame,
    dim_geography: DataFrame,
) -> dict[str, DataFrame]:
    """The eight views by name over the given tables."""
    builders = view_builders(fact_orders, order_items_detail, dim_customers, dim_products, dim_sellers, dim_geography)
    return {name: build() for name, build in builders.items()}
