"""Views kept current from order updates equal views built anew over the latest records."""

from __future__ import annotations

from ordermart.operators import views
from ordermart.plans import live_views
from ordermart.plans.warehouse import Warehouse
from ordermart.session import warehouse_root
from ordermart.sources.raw import ORDER_UPDATES, read_raw_table, read_raw_tables
from tests.conftest import data_dir
from tests.rows import norm_rows


def test_updated_views_equal_a_full_refresh(spark):
    folder = "odd"
    raw, updates = read_raw_tables(spark, data_dir(folder)), read_raw_table(spark, data_dir(folder), ORDER_UPDATES)
    latest = Warehouse.from_raw({**raw, "raw_orders": live_views.latest_records(raw["raw_orders"], updates)})
    want = views.all_views(latest.fact_orders, latest.order_items_detail, latest.dim_customers, latest.dim_products, latest.dim_sellers, latest.dim_geography)
    want = {name: (df.columns, norm_rows(df.collect())) for name, df in want.items()}
    lines = sorted(r.src_line for r in updates.select("src_line").collect())
    root = warehouse_root(spark, "live_test")
    wh = live_views.with_kept_dimensions(raw)
    live_views.store_views(spark, wh, root, "live_test")
    # The second batch is sent twice, and an older one once more at the end.
    for upto in (lines[len(lines) // 3], lines[len(lines) // 2], lines[len(lines) // 2], lines[-1], lines[0]):
        live_views.apply_updates(spark, raw, wh, updates, upto, root, "live_test")
    found = live_views.live_views(spark.table("live_test.view_state"), latest.dim_sellers)
    assert {name: (df.columns, norm_rows(df.collect())) for name, df in found.items()} == want
