"""Where orders lose time and how far they travel.

Lines are combined per pair of seller and customer, then per pair of zip prefixes,
before they meet a dimension or a location, so neither a hot seller nor a hot zip
brings all its lines to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.numbers import money_total, ratio, rounded_pct
from ordermart.functions.time import month_label, parse_wallclock
from ordermart.operators.median import exact_median
from ordermart.operators.star import delivery_columns, typed_orders
from ordermart.operators.views import delivered

EARTH_KM = 6371


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Distance of two points in degrees on a sphere, by the haversine formula; the same both ways."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), F.lit(2))
    chord = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lng1, lng2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _delivery(orders: DataFrame) -> DataFrame:
    """Delivered orders with parsed times and delivery measures."""
    typed = delivered(typed_orders(orders))
    return typed.withColumns(delivery_columns(F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")))


def distance_delivery_profile(
    orders: DataFrame, items: DataFrame, dim_customers: DataFrame, dim_sellers: DataFrame, dim_geography: DataFrame, band_km: int = 100
) -> DataFrame:
    """Delivered lines by distance between seller and customer, in bands of ``band_km``.

    Each line is paired with every row of its customer and its seller; without a
    located pair it drops out.  Per band: ``lines``, mean freight, mean delivery days
    and the share of late ones among those with delivery days.
    """
    sums = ("lines", "freight", "priced", "days", "dated", "late")
    combined = lambda df, *keys: df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
    lines = items.select("order_id", "seller_id", "freight_value").join(_delivery(orders).select("order_id", "customer_id", "delivery_days", "delivered_late"), "order_id")
    pairs = lines.groupBy("seller_id", "customer_id").agg(
        F.count(F.lit(1)).alias("lines"), money_total("freight_value").alias("freight"), F.count("freight_value").alias("priced"),
        F.sum("delivery_days").alias("days"), F.count("delivery_days").alias("dated"), F.count_if("delivered_late").alias("late"),
    )
    to_zip = combined(pairs.join(dim_customers.select("customer_id", F.col("customer_zip_code_prefix").alias("to_zip")), "customer_id"), "seller_id", "to_zip")
    zips = combined(to_zip.join(dim_sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("from_zip")), "seller_id"), "from_zip", "to_zip")
    place = lambda end: dim_geography.select(F.col("zip_code_prefix").alias(f"{end}_zip"), F.col("lat").alias(f"{end}_lat"), F.col("lng").alias(f"{end}_lng"))
    km = great_circle_km(*[F.col(f"{end}_{c}") for end in ("from", "to") for c in ("lat", "lng")])
    located = zips.join(place("from"), "from_zip").join(place("to"), "to_zip").withColumn("from_km", (F.floor(km / band_km) * band_km).cast("int"))
    return combined(located.where("from_km IS NOT NULL"), "from_km").select(
        "from_km", "lines", ratio(F.col("freight"), F.col("priced")).alias("avg_freight"), ratio(F.col("days"), F.col("dated")).alias("avg_delivery_days"), rounded_pct(F.col("late"), F.col("dated")).alias("late_pct")
    )


def fulfilment_bottlenecks(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Median days of approval, handling and transit per purchase month, late orders beside punctual ones.

    Also counts ``late_handovers``: orders given to the carrier after the latest
    shipping limit of their lines.  An order without one end of a phase is left out of
    that phase alone.  Medians are exact and never gather a month in one task.
    """
    limits = items.groupBy("order_id").agg(F.max(parse_wallclock("shipping_limit_date")).alias("_limit"))
    times = ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")
    phases = dict(zip(("approval_days", "handling_days", "transit_days"), zip(times[:-1], times[1:]), strict=True))
    days = {name: F.timestamp_diff("SECOND", F.col(a), F.col(b)) / 86400 for name, (a, b) in phases.items()}
    keys = ["order_month", "delivered_late"]
    known = _delivery(orders).where("delivery_days IS NOT NULL").withColumns({"order_month": month_label("order_purchase_timestamp"), **days})
    counts = known.join(limits, "order_id", "left").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("order_delivered_carrier_date") > F.col("_limit")).alias("late_handovers")
    )
    medians = exact_median(known, keys, list(phases), row_bound=orders.count())
    return counts.join(medians, keys, "left").select(*keys, "orders", *phases, "late_handovers")


def promise_by_route(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame, late_pct: float = 10) -> DataFrame:
    """The shortest delivery promise per route that at most ``late_pct`` percent of its orders would miss, beside today's.

    A route leads from a seller's state to a customer's.  An order counts once for each
    of its routes.  Orders are counted per route and whole day of delivery, so the
    exact limit is read from one row per day.
    """
    dated = _delivery(orders).where("delivery_days IS NOT NULL AND estimated_days IS NOT NULL")
    origins = items.select("order_id", "seller_id").distinct().join(sellers.select("seller_id", "seller_state").distinct(), "seller_id").select("order_id", "seller_state").distinct()
    targets = dated.join(customers.select("customer_id", "customer_state").distinct(), "customer_id")
    route = ["seller_state", "customer_state"]
    days = origins.join(targets, "order_id").groupBy(*route, "delivery_days").agg(F.count(F.lit(1)).alias("n"), F.sum("estimated_days").alias("promised"), F.count_if("delivered_late").alias("late"))
    slower = F.coalesce(F.sum("n").over(Window.partitionBy(*route).orderBy(F.desc("delivery_days")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("n").over(Window.partitionBy(*route))
    return days.withColumns({"_kept": 100 * slower <= late_pct * total}).groupBy(*route).agg(
        F.sum("n").alias("orders"),
        ratio(F.sum("promised"), F.sum("n")).alias("avg_promised_days"),
        rounded_pct(F.sum("late"), F.sum("n")).alias("current_late_pct"),
        F.min(F.when(F.col("_kept"), F.col("delivery_days"))).alias("proposed_days"),
    )
