"""Orders and sellers as they stood at earlier times.

An order's records are few, so its versions are one window.  What grows with the
data, the orders of a day or of a large seller, is summed per day first; only the
events of one seller and day are ever put in order together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.numbers import ratio, rounded_pct
from ordermart.functions.time import parse_wallclock
from ordermart.operators.star import ORDER_TIMES, delivery_columns, typed_orders

RECORD = ("customer_id", "order_status", *ORDER_TIMES)


def order_change_history(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of each order record, what changed in it, and how long it held.

    ``updates`` are later records in the order of ``src_line``.  A record like the one
    before it makes no version; a return to an earlier state does.  ``valid_from`` and
    ``valid_to`` are positions in the updates: NULL where the version comes from
    ``orders``, and where it still holds.
    """
    line = F.col("src_line").cast("bigint")
    records = typed_orders(orders).withColumn("valid_from", F.lit(None).cast("bigint")).unionByName(
        updates.select("order_id", "customer_id", "order_status", *[parse_wallclock(c).alias(c) for c in ORDER_TIMES], line.alias("valid_from"))
    )
    in_order = Window.partitionBy("order_id").orderBy(F.col("valid_from").asc_nulls_first())
    before = F.lag(F.struct(*RECORD)).over(in_order)
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_before")[c]), F.lit(c)) for c in RECORD]))
    versions = records.withColumn("_before", before).withColumn("changed", F.when(F.col("_before").isNull(), F.array().cast("array<string>")).otherwise(changed))
    return versions.where(F.col("_before").isNull() | (F.size("changed") > 0)).select(
        "order_id", F.row_number().over(in_order).alias("version"), *RECORD, "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"), "changed"
    )


def daily_order_backlog(orders: DataFrame) -> DataFrame:
    """How many orders were open at the end of each day, by the stage they waited at, and how many were overdue.

    One row per date from the first purchase to the last.  Each order adds one to a
    stage on the date it enters and takes it away on the date it leaves; a running sum
    over the dates gives the counts, so an order open for a year costs no more than
    one open for a day.  Canceled and unavailable orders are left out, as are those
    without a purchase time and delivered ones without a delivery time.
    """
    closed = F.col("order_status").isin("canceled", "unavailable") | ((F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNull())
    kept = typed_orders(orders).where(F.col("order_purchase_timestamp").isNotNull() & ~F.coalesce(closed, F.lit(False)))
    bought, approved, carried, arrived, promised = [F.to_date(c) for c in ORDER_TIMES]
    # least and greatest skip NULL; a time that never came must not start a stage.
    since = lambda start: F.when(start.isNotNull(), F.greatest(bought, start))
    stages = {
        "to_approve": (bought, F.least(approved, carried, arrived)),
        "to_hand_over": (since(approved), F.least(carried, arrived)),
        "in_transit": (since(carried), arrived),
        "overdue": (since(promised), arrived),
    }

    def steps(stage: str, start: Column, end: Column) -> list[Column]:
        waits = start.isNotNull() & (end.isNull() | (end > start))
        step = lambda day, by: F.when(waits & day.isNotNull(), F.struct(day.alias("day"), *[F.lit(by if s == stage else 0).alias(s) for s in stages]))
        return [step(start, 1), step(end, -1)]

    moves = F.array_compact(F.array(*[s for stage, (start, end) in stages.items() for s in steps(stage, start, end)]))
    daily = kept.select(F.explode(moves).alias("m")).select("m.*").groupBy("day").agg(*[F.sum(s).alias(s) for s in stages])
    dates = kept.agg(F.min(bought).alias("a"), F.max(bought).alias("b")).where("a IS NOT NULL").select(F.explode(F.sequence("a", "b")).alias("day"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per date
    return dates.join(daily, "day", "left").select("day", *[F.coalesce(F.sum(s).over(running), F.lit(0)).cast("bigint").alias(s) for s in stages])


def seller_track_record(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """What was known of a seller when each order was placed: deliveries, lateness and review score until then.

    One row per order with a purchase time and seller on its lines.  Only what happened
    before the purchase time counts, and the order itself never does.  A seller's
    events are summed per day, and put in order only within a day.
    """
    bought, arrived = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    seconds = lambda t: F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), t)
    typed = typed_orders(orders).withColumns(delivery_columns(bought, arrived, F.col("order_estimated_delivery_date")))
    arrival = F.when((F.col("order_status") == "delivered") & F.col("delivery_days").isNotNull(), seconds(arrived))
    placed = typed.select("order_id", seconds(bought).alias("bought"), arrival.alias("arrived"), F.col("delivered_late").cast("int").alias("late"))
    rated = reviews.where("review_score IS NOT NULL").select("order_id", seconds(parse_wallclock("review_creation_date")).alias("at"), F.col("review_score").alias("score"))
    rated = rated.where("at IS NOT NULL").groupBy("order_id", "at").agg(F.sum("score").alias("score"), F.count(F.lit(1)).alias("reviews"))

    sums = ("past", "late", "score", "reviews")
    event = lambda at, **values: [at.alias("at"), *[F.coalesce(values.get(s, F.lit(0)), F.lit(0)).cast("bigint").alias(s) for s in sums]]
    reviewed = rated.join(placed.select("order_id", "bought"), "order_id")
    happened = placed.where("arrived IS NOT NULL").select("order_id", "bought", *event(F.col("arrived"), past=F.lit(1), late=F.col("late"))).unionByName(
        reviewed.select("order_id", "bought", *event(F.col("at"), score=F.col("score"), reviews=F.col("reviews")))
    )
    # What an order itself would add to its own past is taken off where it is placed.
    own = happened.where("at < bought").groupBy("order_id").agg(*[(-F.sum(s)).alias(s) for s in sums])
    asked = placed.where("bought IS NOT NULL").select("order_id", "bought").join(own, "order_id", "left").select("order_id", *event(F.col("bought"), **{s: F.col(s) for s in sums}), F.lit(True).alias("asked"))
    sellers = items.select("order_id", "seller_id").where("seller_id IS NOT NULL").distinct()
    events = asked.unionByName(happened.drop("bought").withColumn("asked", F.lit(False))).join(sellers, "order_id").withColumn("day", F.floor(F.col("at") / 86400))

    counted = lambda s: F.when(F.col("asked"), 0).otherwise(F.col(s))
    earlier_days = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("seller_id", "day").agg(*[F.sum(counted(s)).alias(s) for s in sums])
    days = days.select("seller_id", "day", *[F.coalesce(F.sum(s).over(earlier_days), F.lit(0)).alias(f"{s}_before") for s in sums])
    earlier_that_day = Window.partitionBy("seller_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    within = events.select("*", *[F.coalesce(F.sum(counted(s)).over(earlier_that_day), F.lit(0)).alias(f"{s}_that_day") for s in sums]).where("asked")
    known = {s: reduce(Column.__add__, [F.col(f"{s}_before"), F.col(f"{s}_that_day"), F.col(s)]) for s in sums}
    return within.join(days, ["seller_id", "day"]).select(
        "order_id", "seller_id", known["past"].alias("past_orders"), rounded_pct(known["late"], known["past"]).alias("past_late_pct"), ratio(known["score"], known["reviews"]).alias("past_review_score")
    )
