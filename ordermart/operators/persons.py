"""Customers as persons: one person may have a customer id per order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.numbers import money_total, rounded_pct
from ordermart.operators.views import delivered
from ordermart.session import ensure_checkpoint_dir

SCORES = 5
#: Value ranges in which the cut points of the scores are looked for.
RANGES = 10_000


def person_ids(dim_customers: DataFrame) -> DataFrame:
    """Every different pair of customer id and person; repeated customer rows count once."""
    return dim_customers.select("customer_id", "customer_unique_id").distinct()


def customer_cohort_retention(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """How many persons of each first-purchase month order again later, and what they spend.

    One row per cohort and months since its first purchase with orders.  Delivered
    orders count; an order whose customer id names two persons counts for both.
    Orders are combined per customer and month, then per person and month, so the
    windows see at most one row per person and month.
    """
    value = F.sum("_value").alias("_value")
    monthly = delivered(fact_orders).where("order_month IS NOT NULL").groupBy("customer_id", "order_month").agg(money_total("total_value").alias("_value"))
    persons = monthly.join(person_ids(dim_customers), "customer_id").groupBy("customer_unique_id", "order_month").agg(value)
    persons = persons.withColumn("cohort_month", F.min("order_month").over(Window.partitionBy("customer_unique_id")))
    months = lambda c: 12 * F.substring(c, 1, 4).cast("int") + F.substring(c, 6, 2).cast("int")
    cells = persons.groupBy("cohort_month", (months("order_month") - months("cohort_month")).alias("months_since")).agg(F.count(F.lit(1)).alias("active"), value)
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active", rounded_pct(F.col("active"), F.col("cohort_size")).alias("retention_pct"), F.col("_value").cast("double").alias("total_value")
    )


def cut_points(people: DataFrame, measures: list[str], parts: int = SCORES) -> dict[str, list[int]]:
    """For each whole-number measure, the exact values that at least 1/parts, 2/parts and so on of the rows do not exceed.

    Different values are counted once each, in at most ``RANGES`` ranges of equal
    width, so no task sorts more values than a range is wide.  Only the cut points and
    the ends of the measures reach the driver.  No rows, no cut points.
    """
    ends = people.agg(F.count(F.lit(1)).alias("rows"), *[f(m).alias(f"{end}_{m}") for m in measures for end, f in (("min", F.min), ("max", F.max))]).first()
    if not ends["rows"]:
        return {m: [] for m in measures}
    lowest = {m: ends[f"min_{m}"] for m in measures}
    width = {m: (ends[f"max_{m}"] - lowest[m]) // RANGES + 1 for m in measures}
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.floor((F.col(m) - lowest[m]) / width[m]).alias("range"), F.col(m).cast("bigint").alias("value")) for m in measures])
    counted = people.select(F.explode(values).alias("v")).groupBy("v.measure", "v.range", "v.value").agg(F.count(F.lit(1)).alias("n"))
    ranges = counted.groupBy("measure", "range").agg(F.sum("n").alias("below"))
    ranges = ranges.withColumn("below", F.coalesce(F.sum("below").over(Window.partitionBy("measure").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    upto = F.col("below") + F.sum("n").over(Window.partitionBy("measure", "range").orderBy("value"))
    places = F.array(*[F.lit(-(-k * ends["rows"] // parts)) for k in range(1, parts)])
    found = counted.join(ranges, ["measure", "range"]).withColumn("upto", upto)
    found = found.select("measure", "value", F.explode(F.filter(places, lambda p: (p > F.col("upto") - F.col("n")) & (p <= F.col("upto")))).alias("place"))
    cuts = {m: [] for m in measures}
    for row in found.collect():  # parts - 1 rows per measure
        cuts[row.measure].append(row.value)
    return cuts


def customer_value_segments(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Every person scored from 1 to 5 by how recently, how often and for how much they bought.

    Delivered orders with a purchase time count.  A score is 1 plus the fifths of all
    persons with a smaller value, so equal values have equal scores.  The persons are
    checkpointed, as the scores need their cut points first.
    """
    ensure_checkpoint_dir(fact_orders.sparkSession)
    totals = lambda last, count, value: [F.max(last).alias("last_order_date"), count.alias("orders"), value.alias("cents")]
    cents = F.coalesce((money_total("total_value") * 100).cast("bigint"), F.lit(0))
    bought = delivered(fact_orders).where("order_date IS NOT NULL").groupBy("customer_id").agg(*totals("order_date", F.count(F.lit(1)), cents))
    people = bought.join(person_ids(dim_customers), "customer_id").groupBy("customer_unique_id").agg(*totals("last_order_date", F.sum("orders"), F.sum("cents")))
    people = people.withColumn("day", F.unix_date("last_order_date")).checkpoint()
    scores = {"recency_score": "day", "frequency_score": "orders", "value_score": "cents"}
    cuts = cut_points(people, list(scores.values()))
    score = lambda m: sum([(F.col(m) > cut).cast("int") for cut in cuts[m]], F.lit(1))
    return people.select("customer_unique_id", "last_order_date", "orders", (F.col("cents").cast("decimal(20,0)") / 100).cast("double").alias("total_value"), *[score(m).alias(name) for name, m in scores.items()])
