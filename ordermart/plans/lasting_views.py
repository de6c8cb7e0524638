"""The eight analytical views as SQL text, kept in the catalog for every session.

A view made from a DataFrame ends with its session.  These definitions are stored
beside the warehouse tables, so BI tools that connect later query them by name, and
they always read the tables' latest load.  Results equal those of
:mod:`ordermart.operators.views`, and facts are combined per join key first here too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _total(column: str) -> str:
    return f"SUM(CAST({column} AS DECIMAL(18, 2)))"


def _money(column: str) -> str:
    return f"CAST({_total(column)} AS DOUBLE)"


def _share(part: str, whole: str) -> str:
    return f"ROUND(100D * {part} / {whole}, 1)"


#: Definition of each view; ``{db}`` stands for the warehouse database.
VIEW_SQL: dict[str, str] = {
    "v_monthly_revenue": f"""
        SELECT order_month, COUNT(*) AS orders, {_money("revenue")} AS revenue, {_money("freight")} AS freight,
            {_money("total_value")} AS total_value, try_divide({_money("total_value")}, COUNT(total_value)) AS avg_order_value,
            AVG(review_score) AS avg_review_score, AVG(delivery_days) AS avg_delivery_days
        FROM {{db}}.fact_orders WHERE order_status = 'delivered'
        GROUP BY order_month ORDER BY order_month NULLS LAST""",
    "v_revenue_by_state": f"""
        WITH buyers AS (
            SELECT customer_id, COUNT(*) AS n, {_total("total_value")} AS value, SUM(review_score) AS score, COUNT(review_score) AS scored,
                SUM(delivery_days) AS days, COUNT(delivery_days) AS dated
            FROM {{db}}.fact_orders WHERE order_status = 'delivered' GROUP BY customer_id)
        SELECT customer_state AS state, SUM(n) AS orders, CAST(SUM(value) AS DOUBLE) AS total_value,
            try_divide(SUM(score), SUM(scored)) AS avg_review_score, try_divide(CAST(SUM(days) AS DOUBLE), SUM(dated)) AS avg_delivery_days
        FROM buyers JOIN {{db}}.dim_customers USING (customer_id)
        GROUP BY customer_state ORDER BY total_value DESC NULLS LAST, state NULLS LAST""",
    "v_top_categories": f"""
        WITH sold AS (
            SELECT product_id, COUNT(*) AS n, {_total("price")} AS value, COUNT(price) AS priced
            FROM {{db}}.order_items_detail WHERE order_status = 'delivered' GROUP BY product_id)
        SELECT category, SUM(n) AS items_sold, CAST(SUM(value) AS DOUBLE) AS revenue, try_divide(CAST(SUM(value) AS DOUBLE), SUM(priced)) AS avg_price
        FROM sold JOIN {{db}}.dim_products USING (product_id)
        GROUP BY category ORDER BY revenue DESC NULLS LAST, category NULLS LAST""",
    "v_seller_performance": f"""
        WITH pairs AS (
            SELECT seller_id, order_id, {_total("price")} AS value, COUNT(price) AS priced
            FROM {{db}}.order_items_detail WHERE order_status = 'delivered' GROUP BY seller_id, order_id),
        sellers AS (SELECT seller_id, COUNT(order_id) AS n, SUM(value) AS value, SUM(priced) AS priced FROM pairs GROUP BY seller_id),
        places AS (SELECT seller_id, seller_city, seller_state, COUNT(*) AS copies FROM {{db}}.dim_sellers GROUP BY ALL)
        SELECT seller_id, seller_city, seller_state, n AS orders, CAST(value * copies AS DOUBLE) AS revenue, try_divide(CAST(value AS DOUBLE), priced) AS avg_item_price
        FROM sellers JOIN places USING (seller_id)
        ORDER BY revenue DESC NULLS LAST, seller_id, seller_city NULLS LAST, seller_state NULLS LAST""",
    "v_delivery_performance": f"""
        SELECT order_month, COUNT(*) AS delivered_orders, AVG(delivery_days) AS avg_delivery_days, AVG(estimated_days) AS avg_estimated_days,
            AVG(delivery_delta) AS avg_delta, COUNT_IF(delivered_late) AS late_orders, {_share("COUNT_IF(delivered_late)", "COUNT(*)")} AS late_pct
        FROM {{db}}.fact_orders WHERE order_status = 'delivered' AND delivery_days IS NOT NULL
        GROUP BY order_month ORDER BY order_month NULLS LAST""",
    "v_payment_methods": f"""
        SELECT payment_type, COUNT(*) AS orders, {_money("payment_value")} AS total_paid, AVG(payment_installments) AS avg_installments
        FROM {{db}}.fact_orders WHERE order_status = 'delivered'
        GROUP BY payment_type ORDER BY total_paid DESC NULLS LAST, payment_type NULLS LAST""",
    "v_order_funnel": f"""
        WITH mix AS (SELECT order_status, COUNT(*) AS orders FROM {{db}}.fact_orders GROUP BY order_status)
        SELECT order_status, orders, {_share("orders", "SUM(orders) OVER ()")} AS pct
        FROM mix ORDER BY orders DESC, order_status NULLS LAST""",
    "v_customer_geo": f"""
        WITH buyers AS (
            SELECT customer_id, COUNT(*) AS n, {_total("total_value")} AS value
            FROM {{db}}.fact_orders WHERE order_status = 'delivered' GROUP BY customer_id),
        zips AS (
            SELECT customer_state, customer_zip_code_prefix AS zip_code_prefix, SUM(n) AS n, SUM(value) AS value
            FROM buyers JOIN {{db}}.dim_customers USING (customer_id) GROUP BY ALL)
        SELECT customer_state AS state, lat, lng, SUM(n) AS orders, CAST(SUM(value) AS DOUBLE) AS total_value
        FROM zips JOIN {{db}}.dim_geography USING (zip_code_prefix) GROUP BY customer_state, lat, lng""",
}


def create_lasting_views(spark: SparkSession, database: str) -> DataFrame:
    """Create or replace the eight views in ``database``; return each view's row count.

    With a metastore shared by several applications they outlast this one.
    """
    for name, text in VIEW_SQL.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.{name} AS {text.format(db=f'`{database}`')}")
    counts = [spark.table(f"`{database}`.{name}").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("view_name"), "rows") for name in VIEW_SQL]
    return reduce(DataFrame.unionByName, counts)
