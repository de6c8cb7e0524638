"""Dashboard analytics and further questions over the warehouse.

These answer the questions the order dashboard shows: revenue share and
delivery speed per state, heatmaps by state and month or weekday and hour,
service-level breaches, the peak month, payment behaviour, quarter-on-quarter
growth, how much buffer the delivery estimates carry, how reviews follow
delivery speed, and category and seller breakdowns.  Each takes warehouse
tables and returns a DataFrame; :func:`dashboard_extract` also has a JSON
writer for the dashboard.

As in :mod:`ordermart.operators.views`, facts are pre-aggregated to one row
per join key before meeting a dimension, and windows only run over already
aggregated rows (one per state, month or payment type).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.numbers import money_mean, money_total, pct_of, ratio, rounded_pct
from ordermart.functions.time import half_label, month_label, weekday_rank
from ordermart.operators.views import customer_order_stats, delivered, with_customer_state

# ------------------------------------------------------------- state analytics


def state_revenue_share(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Per customer state: revenue, share of all revenue, mean delivery days vs national."""
    per_state = (
        with_customer_state(customer_order_stats(fact_orders), dim_customers)
        .groupBy(F.col("customer_state").alias("state"))
        .agg(
            F.sum("_orders").alias("orders"),
            F.sum("_value").alias("_revenue"),
            F.sum("_days_sum").alias("_days_sum"),
            F.sum("_days_n").alias("_days_n"),
        )
    )
    everywhere = Window.partitionBy()
    return per_state.select(
        "state",
        "orders",
        F.col("_revenue").cast("double").alias("revenue"),
        pct_of(F.col("_revenue"), F.sum("_revenue").over(everywhere)).alias("revenue_share_pct"),
        ratio(F.col("_days_sum"), F.col("_days_n")).alias("avg_delivery_days"),
        ratio(F.sum("_days_sum").over(everywhere), F.sum("_days_n").over(everywhere)).alias(
            "national_avg_delivery_days"
        ),
    ).orderBy(F.col("revenue").desc_nulls_last(), "state")


def state_month_revenue(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Revenue heatmap: delivered orders and revenue per (customer state, month)."""
    stats = customer_order_stats(fact_orders, ("order_month",))
    return (
        with_customer_state(stats, dim_customers)
        .groupBy(F.col("customer_state").alias("state"), "order_month")
        .agg(F.sum("_orders").alias("orders"), F.sum("_value").cast("double").alias("revenue"))
        .orderBy("state", F.col("order_month").asc_nulls_last())
    )


def state_month_revenue_wide(state_month_revenue: DataFrame, months: list[str] | None = None) -> DataFrame:
    """The revenue heatmap in wide form: one row per state, one revenue column per month.

    ``months`` fixes the columns; left out, Spark finds the distinct months
    first (a small job over the already aggregated rows; months are bounded
    by the calendar).  Cells without orders are NULL.
    """
    grouped = state_month_revenue.where(F.col("order_month").isNotNull()).groupBy("state")
    pivoted = grouped.pivot("order_month", sorted(months) if months is not None else None)
    return pivoted.agg(F.first("revenue")).orderBy("state")


def state_month_late_rate(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Late heatmap: delivered orders with a delivery date and late share per (state, month)."""
    stats = customer_order_stats(fact_orders, ("order_month",))
    n = F.sum("_days_n")
    late = F.sum("_late")
    return (
        with_customer_state(stats, dim_customers)
        .groupBy(F.col("customer_state").alias("state"), "order_month")
        .agg(n.alias("delivered_orders"), late.alias("late_orders"), rounded_pct(late, n).alias("late_pct"))
        .where(F.col("delivered_orders") > 0)
        .orderBy("state", F.col("order_month").asc_nulls_last())
    )


def late_rate_by_state(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """States ranked by late share among delivered orders with a delivery date."""
    n = F.sum("_days_n")
    late = F.sum("_late")
    return (
        with_customer_state(customer_order_stats(fact_orders), dim_customers)
        .groupBy(F.col("customer_state").alias("state"))
        .agg(n.alias("delivered_orders"), late.alias("late_orders"), rounded_pct(late, n).alias("late_pct"))
        .where(F.col("delivered_orders") > 0)
        .orderBy(F.col("late_pct").desc_nulls_last(), F.col("state").asc_nulls_last())
    )


def state_quarter_growth(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Revenue per state and calendar quarter, with growth over the preceding quarter.

    The previous quarter is looked up with a range frame of exactly one
    quarter back, so a gap (a quarter without orders) gives NULL growth
    rather than comparing with an older quarter.
    """
    purchase = F.col("order_purchase_timestamp")
    dated = fact_orders.where(purchase.isNotNull()).withColumns(
        {"year": F.year(purchase), "quarter": F.quarter(purchase)}
    )
    stats = customer_order_stats(dated, ("year", "quarter"))
    per_quarter = (
        with_customer_state(stats, dim_customers)
        .groupBy(F.col("customer_state").alias("state"), "year", "quarter")
        .agg(F.sum("_value").cast("double").alias("revenue"))
        .withColumn("_q", F.col("year") * 4 + F.col("quarter") - 1)
    )
    previous_quarter = Window.partitionBy("state").orderBy("_q").rangeBetween(-1, -1)
    prev = F.max("revenue").over(previous_quarter)
    growth = F.when(prev != 0, F.lit(100.0) * (F.col("revenue") / prev - F.lit(1.0)))
    return per_quarter.select(
        "state",
        F.col("year").cast("int").alias("year"),
        F.col("quarter").cast("int").alias("quarter"),
        "revenue",
        growth.alias("growth_pct"),
    ).orderBy("state", "year", "quarter")


def review_delivery_correlation(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Pearson correlation of delivery days and review score, per state and overall.

    The overall row has a NULL state (a rollup's grand total).  The
    coefficient is covariance over the product of standard deviations, and
    NULL for fewer than two pairs or a constant variable.
    """
    pairs = (
        delivered(fact_orders)
        .where(F.col("delivery_days").isNotNull() & F.col("review_score").isNotNull())
        .select("customer_id", F.col("delivery_days").cast("double").alias("x"), F.col("review_score").alias("y"))
        .join(dim_customers.select("customer_id", F.col("customer_state").alias("state")), "customer_id")
    )
    stats = pairs.rollup("state").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.covar_pop("x", "y").alias("_cov"),
        F.var_pop("x").alias("_vx"),
        F.var_pop("y").alias("_vy"),
    )
    defined = (F.col("pairs") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    r = F.col("_cov") / F.sqrt(F.col("_vx") * F.col("_vy"))
    return stats.select("state", "pairs", F.when(defined, r).alias("correlation")).orderBy(
        F.col("state").asc_nulls_last()
    )


def review_vs_delivery(state_totals: DataFrame, fast_days: float = 10) -> DataFrame:
    """Fast vs slow delivery bands of states and the review scores of each band."""
    banded = state_totals.where(F.col("avg_delivery_days").isNotNull()).withColumn(
        "band", F.when(F.col("avg_delivery_days") < F.lit(fast_days), F.lit("fast")).otherwise(F.lit("slow"))
    )
    return (
        banded.groupBy("band")
        .agg(
            F.count(F.lit(1)).alias("states"),
            F.min("avg_review_score").alias("min_review_score"),
            F.avg("avg_review_score").alias("avg_review_score"),
            F.max("avg_review_score").alias("max_review_score"),
        )
        .orderBy("band")
    )


# ---------------------------------------------------------- time and activity


def weekday_hour_activity(fact_orders: DataFrame) -> DataFrame:
    """Orders of any status per purchase weekday and hour, Monday first."""
    return (
        fact_orders.where(F.col("order_dow").isNotNull() & F.col("order_hour").isNotNull())
        .groupBy("order_dow", "order_hour")
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy(weekday_rank("order_dow"), "order_hour")
    )


def sla_breaches(delivery_performance: DataFrame, threshold_pct: float = 10) -> DataFrame:
    """Monthly delivery performance flagged where the (rounded) late share exceeds the threshold."""
    return delivery_performance.select(
        "order_month",
        "delivered_orders",
        "late_orders",
        "late_pct",
        (F.col("late_pct") > F.lit(float(threshold_pct))).alias("breached"),
    )


def peak_revenue_month(monthly_revenue: DataFrame, delivery_performance: DataFrame) -> DataFrame:
    """The month with the highest delivered revenue (earliest on a tie) and its late share."""
    best = (
        monthly_revenue.where(F.col("order_month").isNotNull() & F.col("revenue").isNotNull())
        .select("order_month", "revenue")
        .orderBy(F.col("revenue").desc(), F.col("order_month").asc())
        .limit(1)
    )
    late = delivery_performance.select("order_month", "late_pct")
    return best.join(late, "order_month", "left").select("order_month", "revenue", "late_pct")


def estimate_buffer(delivery_performance: DataFrame) -> DataFrame:
    """Monthly ratio of mean promised to mean actual delivery days."""
    return delivery_performance.select(
        "order_month",
        "avg_estimated_days",
        "avg_delivery_days",
        ratio(F.col("avg_estimated_days"), F.col("avg_delivery_days")).alias("buffer_ratio"),
    )


def delivery_estimate_trend(delivery_performance: DataFrame) -> DataFrame:
    """The buffer ratio per month and its difference from that of the first month that has one.

    Months without a ratio keep their row and are no base.  The window sees one row per month.
    """
    trend = estimate_buffer(delivery_performance).select("order_month", "buffer_ratio")
    first = F.min_by("buffer_ratio", F.when(F.col("buffer_ratio").isNotNull(), F.col("order_month"))).over(Window.partitionBy())
    return trend.withColumn("change_since_first", F.col("buffer_ratio") - first)


def monthly_status_mix(typed_orders: DataFrame) -> DataFrame:
    """Count and share of each exact status among each purchase month's orders."""
    counts = (
        typed_orders.withColumn("order_month", month_label("order_purchase_timestamp"))
        .groupBy("order_month", "order_status")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    month_total = F.sum("orders").over(Window.partitionBy("order_month"))
    return counts.select(
        "order_month", "order_status", "orders", rounded_pct(F.col("orders"), month_total).alias("pct")
    ).orderBy(F.col("order_month").asc_nulls_last(), F.col("orders").desc(), "order_status")


def review_by_delivery_days(fact_orders: DataFrame) -> DataFrame:
    """Delivered orders per whole delivery-day count, with their mean review score."""
    return (
        delivered(fact_orders)
        .where(F.col("delivery_days").isNotNull())
        .groupBy("delivery_days")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count("review_score").alias("reviewed_orders"),
            F.avg("review_score").alias("avg_review_score"),
        )
        .orderBy("delivery_days")
    )


# -------------------------------------------------------------------- payments


def payment_order_value(fact_orders: DataFrame, baseline: str = "boleto") -> DataFrame:
    """Mean paid and installments per payment type, and the difference from a baseline type."""
    per_type = (
        delivered(fact_orders)
        .groupBy("payment_type")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            money_mean("payment_value").alias("avg_paid"),
            F.avg("payment_installments").alias("avg_installments"),
        )
    )
    base = F.max(F.when(F.col("payment_type") == F.lit(baseline), F.col("avg_paid"))).over(Window.partitionBy())
    vs = F.when(base != 0, F.lit(100.0) * (F.col("avg_paid") / base - F.lit(1.0)))
    return per_type.select("payment_type", "orders", "avg_paid", "avg_installments", vs.alias("pct_vs_baseline")).orderBy(
        F.col("avg_paid").desc_nulls_last(), F.col("payment_type").asc_nulls_last()
    )


# ------------------------------------------------------------------- dashboard


def dashboard_extract(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Additive sums and counts by state and half-year, with all subtotals (a cube).

    ``all_states``/``all_halves`` mark subtotal rows, whose state/half is
    NULL there.  Only additive measures are exported so the dashboard can sum
    any selection and divide afterwards.
    """
    halves = fact_orders.withColumn("half", half_label("order_month"))
    stats = customer_order_stats(halves, ("half",))
    pairs = with_customer_state(stats, dim_customers).withColumnRenamed("customer_state", "state")
    return (
        pairs.cube("state", "half")
        .agg(
            (F.grouping("state") == 1).alias("all_states"),
            (F.grouping("half") == 1).alias("all_halves"),
            F.sum("_orders").alias("orders"),
            F.sum("_value").cast("double").alias("revenue"),
            F.sum("_days_sum").cast("bigint").alias("delivery_days_sum"),
            F.sum("_days_n").cast("bigint").alias("delivery_days_count"),
            F.sum("_late").cast("bigint").alias("late_orders"),
        )
        .select(
            "state",
            "half",
            "all_states",
            "all_halves",
            F.col("orders").cast("bigint").alias("orders"),
            "revenue",
            "delivery_days_sum",
            "delivery_days_count",
            "late_orders",
        )
        .orderBy("all_states", "all_halves", F.col("state").asc_nulls_last(), F.col("half").asc_nulls_last())
    )


# ---------------------------------------------------------- categories, sellers


def category_month_revenue(order_items_detail: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Delivered lines and revenue per (product category, purchase month)."""
    per_product = (
        delivered(order_items_detail)
        .groupBy("product_id", "order_month")
        .agg(F.count(F.lit(1)).alias("_lines"), money_total("price").alias("_revenue"))
    )
    return (
        per_product.join(dim_products.select("product_id", "category"), "product_id")
        .groupBy("category", "order_month")
        .agg(F.sum("_lines").alias("items_sold"), F.sum("_revenue").cast("double").alias("revenue"))
        .orderBy("category", F.col("order_month").asc_nulls_last())
    )


def category_state_revenue(
    order_items_detail: DataFrame, dim_products: DataFrame, dim_customers: DataFrame
) -> DataFrame:
    """Delivered lines and revenue per (product category, customer state)."""
    per_pair = (
        delivered(order_items_detail)
        .groupBy("product_id", "customer_id")
        .agg(F.count(F.lit(1)).alias("_lines"), money_total("price").alias("_revenue"))
    )
    per_customer_category = (
        per_pair.join(dim_products.select("product_id", "category"), "product_id")
        .groupBy("customer_id", "category")
        .agg(F.sum("_lines").alias("_lines"), F.sum("_revenue").alias("_revenue"))
    )
    return (
        per_customer_category.join(dim_customers.select("customer_id", "customer_state"), "customer_id")
        .groupBy("category", F.col("customer_state").alias("state"))
        .agg(F.sum("_lines").alias("items_sold"), F.sum("_revenue").cast("double").alias("revenue"))
        .orderBy("category", "state")
    )


def category_review_score(
    order_items_detail: DataFrame, dim_products: DataFrame, fact_orders: DataFrame
) -> DataFrame:
    """Line-weighted mean review score of delivered lines per product category."""
    per_pair = (
        delivered(order_items_detail).groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("_lines"))
    )
    scored = per_pair.join(fact_orders.select("order_id", "review_score"), "order_id", "left")
    per_product = scored.groupBy("product_id").agg(
        F.sum("_lines").alias("_lines"),
        F.sum(F.when(F.col("review_score").isNotNull(), F.col("_lines"))).alias("_reviewed"),
        F.sum(F.col("review_score") * F.col("_lines")).alias("_score_sum"),
    )
    return (
        per_product.join(dim_products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(
            F.sum("_lines").alias("items"),
            F.coalesce(F.sum("_reviewed"), F.lit(0)).cast("bigint").alias("reviewed_items"),
            ratio(F.sum("_score_sum"), F.sum("_reviewed")).alias("avg_review_score"),
        )
        .orderBy("category")
    )


def seller_state_revenue(order_items_detail: DataFrame, dim_sellers: DataFrame) -> DataFrame:
    """Per seller state: sellers with delivered lines, distinct orders and revenue."""
    per_pair = (
        delivered(order_items_detail)
        .groupBy("seller_id", "order_id")
        .agg(money_total("price").alias("_revenue"))
    )
    states = dim_sellers.groupBy("seller_id", "seller_state").agg(F.count(F.lit(1)).alias("_copies"))
    pairs = per_pair.join(states, "seller_id")
    return (
        pairs.groupBy("seller_state")
        .agg(
            F.count_distinct("seller_id").alias("sellers"),
            F.count_distinct("order_id").alias("orders"),
            F.sum(F.col("_revenue") * F.col("_copies")).cast("double").alias("revenue"),
        )
        .orderBy(F.col("revenue").desc_nulls_last(), "seller_state")
    )


def seller_late_rate(order_items_detail: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Per seller: distinct delivered orders with a delivery date, late ones and late share."""
    pairs = delivered(order_items_detail).select("seller_id", "order_id").distinct()
    timed = fact_orders.where(F.col("delivery_days").isNotNull()).select("order_id", "delivered_late")
    n = F.count(F.lit(1))
    late = F.count_if(F.col("delivered_late"))
    return (
        pairs.join(timed, "order_id")
        .groupBy("seller_id")
        .agg(n.alias("orders"), late.alias("late_orders"), rounded_pct(late, n).alias("late_pct"))
        .orderBy(F.col("late_pct").desc_nulls_last(), "seller_id")
    )



# ------------------------------------------------------------------ logistics


def freight_share_by_state(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Per customer state: delivered orders, freight, order value and freight's share of it.

    Shows where shipping eats most of what customers pay.  The share is
    unrounded and NULL when the state's order value is NULL or zero.
    """
    per_state = (
        with_customer_state(customer_order_stats(fact_orders), dim_customers)
        .groupBy(F.col("customer_state").alias("state"))
        .agg(
            F.sum("_orders").alias("orders"),
            F.sum("_freight").alias("_freight"),
            F.sum("_value").alias("_value"),
        )
    )
    return per_state.select(
        "state",
        "orders",
        F.col("_freight").cast("double").alias("freight"),
        F.col("_value").cast("double").alias("total_value"),
        pct_of(F.col("_freight"), F.col("_value")).alias("freight_share_pct"),
    ).orderBy(F.col("freight_share_pct").desc_nulls_last(), "state")


def seller_customer_state_flow(
    order_items_detail: DataFrame, fact_orders: DataFrame, dim_sellers: DataFrame, dim_customers: DataFrame
) -> DataFrame:
    """Delivered lines, revenue and mean delivery days per (seller state, customer state).

    Each delivered line pairs with every row of its seller and of its
    customer; the mean delivery days is line weighted over lines whose order
    has a delivery span.  Lines are combined per (seller, customer) before
    either dimension is joined.
    """
    per_order = (
        delivered(order_items_detail)
        .groupBy("seller_id", "customer_id", "order_id")
        .agg(F.count(F.lit(1)).alias("_lines"), money_total("price").alias("_revenue"))
    )
    timed = per_order.join(fact_orders.select("order_id", "delivery_days"), "order_id", "left")
    per_pair = timed.groupBy("seller_id", "customer_id").agg(
        F.sum("_lines").alias("_lines"),
        F.sum("_revenue").alias("_revenue"),
        F.sum(F.col("delivery_days") * F.col("_lines")).alias("_days_sum"),
        F.sum(F.when(F.col("delivery_days").isNotNull(), F.col("_lines"))).alias("_days_n"),
    )
    sellers = dim_sellers.groupBy("seller_id", "seller_state").agg(F.count(F.lit(1)).alias("_s"))
    customers = dim_customers.groupBy("customer_id", "customer_state").agg(F.count(F.lit(1)).alias("_c"))
    pairs = per_pair.join(sellers, "seller_id").join(customers, "customer_id")
    copies = F.col("_s") * F.col("_c")
    return (
        pairs.groupBy("seller_state", "customer_state")
        .agg(
            F.sum(F.col("_lines") * copies).alias("lines"),
            F.sum(F.col("_revenue") * copies).cast("double").alias("revenue"),
            ratio(F.sum(F.col("_days_sum") * copies), F.sum(F.col("_days_n") * copies)).alias("avg_delivery_days"),
        )
        .orderBy("seller_state", "customer_state")
    )
