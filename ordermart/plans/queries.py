"""Named queries: one entry function per query, taking ``(spark, source_dir)``.

Every public function of this module whose first parameters are
``(spark, source_dir)`` is a query, and its name is the query's name.

``source_dir`` is a folder holding the nine raw exports as
``<name>.parquet``.  Each function reads only the exports it needs (lazily),
builds what it needs of the star schema from them and returns a DataFrame
without collecting it.  Parameters of the parameterised queries are keyword
arguments with the documented defaults.

Queries that write (the warehouse jobs, the dashboard export, the streams)
put their output under the session's ``spark.sql.warehouse.dir`` or
``spark.checkpoint.dir``; see :mod:`ordermart.session`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators import fulfilment, history, insights, markets, persons, reports, risk, star, validation, views
from ordermart.plans import jobs, live_views
from ordermart.plans import warehouse as slices
from ordermart.plans.warehouse import Warehouse, slice_warehouse
from ordermart.session import checkpoint_base, warehouse_root
from ordermart.sources.raw import ORDER_UPDATES, read_raw_table, read_raw_tables
from ordermart.sources.warehouse import ensure_database, export_json, new_load_id
from ordermart.sources.warehouse import replace_table as replace_stored_table
from ordermart.streaming import orders as streams

DEFAULT_STATES: tuple[str, ...] = ("SA",)
DEFAULT_YEAR = 2020
DEFAULT_HALF = 2
WAREHOUSE_DATABASE = "ordermart"


def _raw(spark: SparkSession, source_dir: str):
    return read_raw_tables(spark, source_dir)


def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse.from_raw(_raw(spark, source_dir))


def _sliced(
    spark: SparkSession, source_dir: str, states: Sequence[str], year: int, half: int
) -> Warehouse:
    return slice_warehouse(_wh(spark, source_dir), states, year, half)


# ------------------------------------------------------------ ingest and typing


def raw_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Record count of each raw export, read with its declared schema."""
    return reports.raw_ingest(_raw(spark, source_dir))


def typed_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order export with its five time columns parsed (junk to NULL)."""
    return star.typed_orders(read_raw_table(spark, source_dir, "raw_orders"))


def typed_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """The review export with its two time columns parsed (junk to NULL)."""
    return star.typed_reviews(read_raw_table(spark, source_dir, "raw_order_reviews"))


# ------------------------------------------------------------------ star schema


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension with readable English categories."""
    return _wh(spark, source_dir).dim_products


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension with title-cased cities."""
    return _wh(spark, source_dir).dim_customers


def dim_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller dimension with title-cased cities."""
    return _wh(spark, source_dir).dim_sellers


def dim_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per zip prefix with exact median coordinates and first city and state."""
    return _wh(spark, source_dir).dim_geography


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order fact with rollups, delivery measures and calendar fields."""
    return _wh(spark, source_dir).fact_orders


def order_items_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line fact with order columns and line value."""
    return _wh(spark, source_dir).order_items_detail


def order_item_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: highest line number and exact price and freight sums."""
    return star.order_item_rollup(read_raw_table(spark, source_dir, "raw_order_items"))


def order_payment_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: total paid, most installments and first payment type."""
    return star.order_payment_rollup(read_raw_table(spark, source_dir, "raw_order_payments"))


def order_review_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: mean review score."""
    return star.order_review_rollup(read_raw_table(spark, source_dir, "raw_order_reviews"))


def delivery_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: delivery and promised day spans, difference and late flag."""
    return star.delivery_metrics(read_raw_table(spark, source_dir, "raw_orders"))


def time_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: purchase date, month, weekday and hour."""
    return star.time_dimensions(read_raw_table(spark, source_dir, "raw_orders"))


# ------------------------------------------------------------------------ views


def v_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue of delivered orders."""
    return views.monthly_revenue(_wh(spark, source_dir).fact_orders)


def v_revenue_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders by customer state."""
    wh = _wh(spark, source_dir)
    return views.revenue_by_state(wh.fact_orders, wh.dim_customers)


def v_top_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product categories by delivered line revenue."""
    wh = _wh(spark, source_dir)
    return views.top_categories(wh.order_items_detail, wh.dim_products)


def v_seller_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers by delivered line revenue."""
    wh = _wh(spark, source_dir)
    return views.seller_performance(wh.order_items_detail, wh.dim_sellers)


def v_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly delivery performance of delivered orders with a delivery date."""
    return views.delivery_performance(_wh(spark, source_dir).fact_orders)


def v_payment_methods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders by payment type."""
    return views.payment_methods(_wh(spark, source_dir).fact_orders)


def v_order_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """All orders by status with their share."""
    return views.order_funnel(_wh(spark, source_dir).fact_orders)


def v_customer_geo(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders and value per customer state and zip point."""
    wh = _wh(spark, source_dir)
    return views.customer_geo(wh.fact_orders, wh.dim_customers, wh.dim_geography)


# ------------------------------------------------------------- warehouse jobs


def warehouse_load(spark: SparkSession, source_dir: str, database: str = WAREHOUSE_DATABASE) -> DataFrame:
    """Build and store the six tables; counts read back from storage."""
    return jobs.warehouse_load(spark, _raw(spark, source_dir), warehouse_root(spark, database), database)


def replace_table(
    spark: SparkSession, source_dir: str, table: str = "fact_orders", database: str = WAREHOUSE_DATABASE
) -> DataFrame:
    """Store one warehouse table built from ``source_dir``, replacing its previous version."""
    ensure_database(spark, database, warehouse_root(spark, database))
    return replace_stored_table(spark, _wh(spark, source_dir).table(table), table, warehouse_root(spark, database), database)


def view_registration(spark: SparkSession, source_dir: str, database: str = WAREHOUSE_DATABASE) -> DataFrame:
    """Store the warehouse built from ``source_dir``, then register the eight views over it."""
    jobs.warehouse_load(spark, _raw(spark, source_dir), warehouse_root(spark, database), database)
    return jobs.view_registration(spark, database)


def etl_full_refresh(spark: SparkSession, source_dir: str, database: str = WAREHOUSE_DATABASE) -> DataFrame:
    """Read, build, store and register views; stored counts plus a total."""
    return jobs.etl_full_refresh(spark, _raw(spark, source_dir), warehouse_root(spark, database), database)


def incremental_view_refresh(spark: SparkSession, source_dir: str, batches: int = 3, database: str = "ordermart_live") -> DataFrame:
    """Store the eight views, bring them up to date from the order update feed, and compare them with before."""
    raw, updates = _raw(spark, source_dir), read_raw_table(spark, source_dir, ORDER_UPDATES)
    root = warehouse_root(spark, database)
    wh = live_views.with_kept_dimensions(raw)
    before = live_views.store_views(spark, wh, root, database)
    first, last = updates.agg(F.min("src_line"), F.max("src_line")).first()
    for k in range(1, batches + 1 if last is not None else 1):
        live_views.apply_updates(spark, raw, wh, updates, first + (last - first) * k // batches, root, database)
    return live_views.view_changes(before, spark.table(f"{database}.{live_views.STATE}"), wh.dim_sellers)


# ------------------------------------------------------------------ run reports


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of every raw and built table plus the warehouse total.

    The geography dimension has one row per distinct non-NULL zip prefix, so
    its count is taken from the zips alone without computing the medians.
    """
    raw = _raw(spark, source_dir)
    built = Warehouse.from_raw(raw).with_tables(dim_geography=star.geography_keys(raw["raw_geolocation"]))
    return reports.table_row_counts(raw, built.tables())


def dimension_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct categories and customer states."""
    wh = _wh(spark, source_dir)
    return reports.dimension_cardinality(wh.dim_products, wh.dim_customers)


def geo_dedup_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Geolocation observations and zip prefixes after collapsing."""
    return reports.geo_dedup_summary(read_raw_table(spark, source_dir, "raw_geolocation"))


def delivery_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean delivery days and late share over orders with a delivery span."""
    return reports.delivery_summary(_wh(spark, source_dir).fact_orders)


# ------------------------------------------------------------------ validation


def orphan_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines whose order is missing."""
    raw = _raw(spark, source_dir)
    return validation.orphan_order_items(raw["raw_order_items"], raw["raw_orders"])


def unmatched_order_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders whose customer is missing."""
    raw = _raw(spark, source_dir)
    return validation.unmatched_order_customers(raw["raw_orders"], raw["raw_customers"])


def unmatched_customer_zips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rows whose zip has no geolocation point."""
    raw = _raw(spark, source_dir)
    return validation.unmatched_customer_zips(raw["raw_customers"], raw["raw_geolocation"])


def untranslated_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category names without an English translation."""
    raw = _raw(spark, source_dir)
    return validation.untranslated_categories(raw["raw_products"], raw["raw_category_translation"])


def duplicate_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension keys on more than one row."""
    wh = _wh(spark, source_dir)
    return validation.duplicate_dimension_keys(wh.dim_customers, wh.dim_sellers, wh.dim_products)


def bad_timestamp_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unreadable values per time column."""
    raw = _raw(spark, source_dir)
    return validation.bad_timestamp_report(raw["raw_orders"], raw["raw_order_reviews"])


def duplicate_raw_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeated records per raw export."""
    return validation.duplicate_raw_rows(_raw(spark, source_dir))


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose payments do not add up to what their lines cost."""
    raw = _raw(spark, source_dir)
    return validation.payment_reconciliation(raw["raw_orders"], raw["raw_order_items"], raw["raw_order_payments"])


# ----------------------------------------------------------------- approximate


# ------------------------------------------------------------------- analytics


def state_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue share and delivery speed per customer state."""
    wh = _wh(spark, source_dir)
    return insights.state_revenue_share(wh.fact_orders, wh.dim_customers)


def state_month_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per customer state and month."""
    wh = _wh(spark, source_dir)
    return insights.state_month_revenue(wh.fact_orders, wh.dim_customers)


def state_month_revenue_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue heatmap in wide form: one row per state, one column per purchase month."""
    wh = _wh(spark, source_dir)
    return insights.state_month_revenue_wide(insights.state_month_revenue(wh.fact_orders, wh.dim_customers))


def state_month_late_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late share per customer state and month."""
    wh = _wh(spark, source_dir)
    return insights.state_month_late_rate(wh.fact_orders, wh.dim_customers)


def weekday_hour_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per purchase weekday and hour."""
    return insights.weekday_hour_activity(_wh(spark, source_dir).fact_orders)


def sla_breaches(spark: SparkSession, source_dir: str, threshold_pct: float = 10) -> DataFrame:
    """Months whose late share exceeds the threshold."""
    return insights.sla_breaches(views.delivery_performance(_wh(spark, source_dir).fact_orders), threshold_pct)


def peak_revenue_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The month with the highest delivered revenue and its late share."""
    facts = _wh(spark, source_dir).fact_orders
    return insights.peak_revenue_month(views.monthly_revenue(facts), views.delivery_performance(facts))


def dashboard_extract(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """State by half-year sums with subtotals, exported as JSON; returns the exported rows.

    ``output_dir`` is a new folder for the JSON files; by default a fresh
    folder under the warehouse.
    """
    wh = _wh(spark, source_dir)
    extract = insights.dashboard_extract(wh.fact_orders, wh.dim_customers)
    target = output_dir or f"{warehouse_root(spark)}/exports/dashboard_extract/{new_load_id()}"
    export_json(extract, target)
    return spark.read.schema(extract.schema).json(target).select(*extract.columns)


def late_rate_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer states ranked by late share."""
    wh = _wh(spark, source_dir)
    return insights.late_rate_by_state(wh.fact_orders, wh.dim_customers)


def payment_order_value(spark: SparkSession, source_dir: str, baseline: str = "boleto") -> DataFrame:
    """Mean paid per order by payment type against a baseline type."""
    return insights.payment_order_value(_wh(spark, source_dir).fact_orders, baseline)


def state_quarter_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarter-on-quarter revenue growth per customer state."""
    wh = _wh(spark, source_dir)
    return insights.state_quarter_growth(wh.fact_orders, wh.dim_customers)


def estimate_buffer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly ratio of promised to actual delivery days."""
    return insights.estimate_buffer(views.delivery_performance(_wh(spark, source_dir).fact_orders))


def review_vs_delivery(spark: SparkSession, source_dir: str, fast_days: float = 10) -> DataFrame:
    """Review scores of fast- and slow-delivery states."""
    wh = _wh(spark, source_dir)
    return insights.review_vs_delivery(views.state_totals(wh.fact_orders, wh.dim_customers), fast_days)


def monthly_status_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status mix per purchase month."""
    return insights.monthly_status_mix(star.typed_orders(read_raw_table(spark, source_dir, "raw_orders")))


def review_by_delivery_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review score per whole delivery-day count."""
    return insights.review_by_delivery_days(_wh(spark, source_dir).fact_orders)


def review_delivery_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of delivery days and review score per state and overall."""
    wh = _wh(spark, source_dir)
    return insights.review_delivery_correlation(wh.fact_orders, wh.dim_customers)


def category_month_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered lines and revenue per category and month."""
    wh = _wh(spark, source_dir)
    return insights.category_month_revenue(wh.order_items_detail, wh.dim_products)


def category_state_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered lines and revenue per category and customer state."""
    wh = _wh(spark, source_dir)
    return insights.category_state_revenue(wh.order_items_detail, wh.dim_products, wh.dim_customers)


def category_review_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line-weighted mean review score per category."""
    wh = _wh(spark, source_dir)
    return insights.category_review_score(wh.order_items_detail, wh.dim_products, wh.fact_orders)


def seller_state_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers, orders and revenue per seller state."""
    wh = _wh(spark, source_dir)
    return insights.seller_state_revenue(wh.order_items_detail, wh.dim_sellers)


def seller_late_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late share of delivered orders per seller."""
    wh = _wh(spark, source_dir)
    return insights.seller_late_rate(wh.order_items_detail, wh.fact_orders)


def freight_share_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight's share of delivered order value per customer state."""
    wh = _wh(spark, source_dir)
    return insights.freight_share_by_state(wh.fact_orders, wh.dim_customers)


def seller_customer_state_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered lines, revenue and delivery days per seller state and customer state."""
    wh = _wh(spark, source_dir)
    return insights.seller_customer_state_flow(wh.order_items_detail, wh.fact_orders, wh.dim_sellers, wh.dim_customers)


def delivery_estimate_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly ratio of promised to actual delivery days and its change since the first month."""
    return insights.delivery_estimate_trend(views.delivery_performance(_wh(spark, source_dir).fact_orders))


# ----------------------------------------------------- persons, routes and risk


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeat buying per first-purchase month and months since."""
    wh = _wh(spark, source_dir)
    return persons.customer_cohort_retention(wh.fact_orders, wh.dim_customers)


def distance_delivery_profile(spark: SparkSession, source_dir: str, band_km: int = 100) -> DataFrame:
    """Freight, delivery time and lateness by distance between seller and customer."""
    raw, wh = _raw(spark, source_dir), _wh(spark, source_dir)
    return fulfilment.distance_delivery_profile(
        raw["raw_orders"], raw["raw_order_items"], wh.dim_customers, wh.dim_sellers, wh.dim_geography, band_km
    )


def fulfilment_bottlenecks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median days of each fulfilment phase per month, late orders beside punctual ones."""
    raw = _raw(spark, source_dir)
    return fulfilment.fulfilment_bottlenecks(raw["raw_orders"], raw["raw_order_items"])


def customer_value_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every person scored by how recently, how often and for how much they bought."""
    wh = _wh(spark, source_dir)
    return persons.customer_value_segments(wh.fact_orders, wh.dim_customers)


def city_market_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, sellers, delivered orders and value per city, however its name is spelled."""
    raw = _raw(spark, source_dir)
    return markets.city_market_profile(_wh(spark, source_dir).fact_orders, raw["raw_customers"], raw["raw_sellers"], raw["raw_geolocation"])


def promise_by_route(spark: SparkSession, source_dir: str, late_pct: float = 10) -> DataFrame:
    """Proposed delivery promise per seller state and customer state."""
    raw = _raw(spark, source_dir)
    return fulfilment.promise_by_route(raw["raw_orders"], raw["raw_order_items"], raw["raw_customers"], raw["raw_sellers"], late_pct)


def order_change_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each order record, from the export and the update feed."""
    return history.order_change_history(_raw(spark, source_dir)["raw_orders"], read_raw_table(spark, source_dir, ORDER_UPDATES))


def daily_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders open at the end of each day, by stage."""
    return history.daily_order_backlog(_raw(spark, source_dir)["raw_orders"])


def seller_track_record(spark: SparkSession, source_dir: str) -> DataFrame:
    """A seller's deliveries, lateness and review score before each of its orders."""
    raw = _raw(spark, source_dir)
    return history.seller_track_record(raw["raw_orders"], raw["raw_order_items"], raw["raw_order_reviews"])


def late_delivery_risk(spark: SparkSession, source_dir: str, start: str = "2021-01-01 00:00:00") -> DataFrame:
    """Probability that each order purchased from ``start`` on misses its promised date."""
    raw = _raw(spark, source_dir)
    return risk.late_delivery_risk(raw["raw_orders"], raw["raw_order_items"], raw["raw_customers"], raw["raw_sellers"], start)


# ----------------------------------------------------------------------- slices


def filter_by_state(spark: SparkSession, source_dir: str, states: Sequence[str] = DEFAULT_STATES) -> DataFrame:
    """Order rows of customers in ``states``, tagged with the state."""
    return slices.filter_by_state(_wh(spark, source_dir), states)


def filter_by_half_year(
    spark: SparkSession, source_dir: str, year: int = DEFAULT_YEAR, half: int = DEFAULT_HALF
) -> DataFrame:
    """Order rows purchased in one half-year."""
    return slices.filter_by_half_year(_wh(spark, source_dir), year, half)


def sliced_monthly_revenue(
    spark: SparkSession,
    source_dir: str,
    states: Sequence[str] = DEFAULT_STATES,
    year: int = DEFAULT_YEAR,
    half: int = DEFAULT_HALF,
) -> DataFrame:
    """Monthly revenue on a state and half-year slice."""
    return views.monthly_revenue(_sliced(spark, source_dir, states, year, half).fact_orders)


def sliced_revenue_by_state(
    spark: SparkSession,
    source_dir: str,
    states: Sequence[str] = DEFAULT_STATES,
    year: int = DEFAULT_YEAR,
    half: int = DEFAULT_HALF,
) -> DataFrame:
    """Revenue by state on a slice."""
    wh = _sliced(spark, source_dir, states, year, half)
    return views.revenue_by_state(wh.fact_orders, wh.dim_customers)


def sliced_top_categories(
    spark: SparkSession,
    source_dir: str,
    states: Sequence[str] = DEFAULT_STATES,
    year: int = DEFAULT_YEAR,
    half: int = DEFAULT_HALF,
) -> DataFrame:
    """Category revenue on a slice."""
    wh = _sliced(spark, source_dir, states, year, half)
    return views.top_categories(wh.order_items_detail, wh.dim_products)


def sliced_seller_performance(
    spark: SparkSession,
    source_dir: str,
    states: Sequence[str] = DEFAULT_STATES,
    year: int = DEFAULT_YEAR,
    half: int = DEFAULT_HALF,
) -> DataFrame:
    """Seller performance on a slice."""
    wh = _sliced(spark, source_dir, states, year, half)
    return views.seller_performance(wh.order_items_detail, wh.dim_sellers)


def sliced_delivery_performance(
    spark: SparkSession,
    source_dir: str,
    states: Sequence[str] = DEFAULT_STATES,
    year: int = DEFAULT_YEAR,
    half: int = DEFAULT_HALF,
) -> DataFrame:
    """Monthly delivery performance on a slice."""
    return views.delivery_performance(_sliced(spark, source_dir, states, year, half).fact_orders)


def sliced_payment_methods(
    spark: SparkSession,
    source_dir: str,
    states: Sequence[str] = DEFAULT_STATES,
    year: int = DEFAULT_YEAR,
    half: int = DEFAULT_HALF,
) -> DataFrame:
    """Payment type breakdown on a slice."""
    return views.payment_methods(_sliced(spark, source_dir, states, year, half).fact_orders)


def sliced_order_funnel(
    spark: SparkSession,
    source_dir: str,
    states: Sequence[str] = DEFAULT_STATES,
    year: int = DEFAULT_YEAR,
    half: int = DEFAULT_HALF,
) -> DataFrame:
    """Status distribution on a slice (shares of the slice's orders)."""
    return views.order_funnel(_sliced(spark, source_dir, states, year, half).fact_orders)


def sliced_customer_geo(
    spark: SparkSession,
    source_dir: str,
    states: Sequence[str] = DEFAULT_STATES,
    year: int = DEFAULT_YEAR,
    half: int = DEFAULT_HALF,
) -> DataFrame:
    """Map points on a slice."""
    wh = _sliced(spark, source_dir, states, year, half)
    return views.customer_geo(wh.fact_orders, wh.dim_customers, wh.dim_geography)


def sliced_weekday_hour_activity(
    spark: SparkSession,
    source_dir: str,
    states: Sequence[str] = DEFAULT_STATES,
    year: int = DEFAULT_YEAR,
    half: int = DEFAULT_HALF,
) -> DataFrame:
    """Weekday-by-hour activity on a slice."""
    return insights.weekday_hour_activity(_sliced(spark, source_dir, states, year, half).fact_orders)


# -------------------------------------------------------------------- streaming


def stream_order_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order funnel kept up to date by a checkpointed stream over the order export."""
    checkpoint, sink = streams.stream_location(checkpoint_base(spark), "order_funnel", source_dir)
    return streams.run_order_funnel(spark, source_dir, checkpoint, sink)


def stream_daily_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily order counts kept up to date by a checkpointed stream over the order export."""
    checkpoint, sink = streams.stream_location(checkpoint_base(spark), "daily_orders", source_dir)
    return streams.run_daily_orders(spark, source_dir, checkpoint, sink)
