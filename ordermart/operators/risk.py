"""Which new orders are likely to miss their promised date, learnt from past deliveries.

Scores rest only on what is known at purchase: the time, the promised date, the
customer and the sellers.  An order is at risk when its promise is short for its
route, so the route's usual delivery time is learnt first and a logistic regression
then weighs the promise against it.
"""

from __future__ import annotations

from math import pi

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.star import delivery_columns, typed_orders
from ordermart.operators.views import DELIVERED

#: Past orders that the mean of a wider group counts for in the mean of a narrower one.
PRIOR_ORDERS = 20
_INPUTS = ("headroom", "promised", "usual", "inland", "winter", "spring")


def order_routes(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row per order and different route: ``customer_state``, ``seller_state``, NULL where unknown.

    Repeated lines, customers and sellers give no further rows.
    """
    places = customers.select("customer_id", "customer_state").distinct()
    origins = items.select("order_id", "seller_id").distinct().join(sellers.select("seller_id", "seller_state").distinct(), "seller_id")
    origins = origins.select("order_id", "seller_state").distinct()
    return orders.select("order_id", "customer_id").join(places, "customer_id", "left").join(origins, "order_id", "left").drop("customer_id")


def usual_days(past: DataFrame, routes: DataFrame) -> DataFrame:
    """Usual delivery days per order: of its slowest route among those of ``past`` orders.

    ``past`` has ``order_id`` and ``delivery_days``.  The mean of a route leans on that
    of the customer's state, and this on the mean of all orders within a state or
    between states, the more so the fewer orders it has.  A route that is new takes
    the wider mean.  The means are few: one per pair of states.
    """
    inland = F.coalesce(F.col("customer_state") == F.col("seller_state"), F.lit(False))
    label = lambda c: F.coalesce(c, F.lit("")).alias(c)
    routes = routes.select("order_id", inland.alias("inland"), label("customer_state"), label("seller_state"))
    levels = [["inland"], ["inland", "customer_state"], ["inland", "customer_state", "seller_state"]]
    sums = past.join(routes, "order_id").groupBy(*levels[-1]).agg(F.sum("delivery_days").alias("days"), F.count("delivery_days").alias("n"))
    usual = routes.withColumn("usual", F.lit(None).cast("double"))
    for keys in levels:
        known = sums.groupBy(*keys).agg(F.sum("days").alias("days"), F.sum("n").alias("n"))
        prior = F.when(F.col("usual").isNull(), 0).otherwise(PRIOR_ORDERS)
        mean = (F.col("days") + prior * F.coalesce("usual", F.lit(0.0))) / (F.col("n") + prior)
        usual = usual.join(known, keys, "left").withColumn("usual", F.coalesce(mean, "usual")).drop("days", "n")
    return usual.groupBy("order_id").agg(F.max("usual").alias("usual"), F.max(F.col("inland").cast("double")).alias("inland"))


def late_delivery_risk(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame, start: str = "2021-01-01 00:00:00") -> DataFrame:
    """Probability that each order purchased from ``start`` on comes late.

    Learns from orders that were purchased and delivered before ``start``.  Returns
    ``order_id``, ``late_probability`` (0.5 for all if there is nothing to learn from)
    and ``delivered_late`` as it turned out.  A missing customer, seller or promise
    counts as an average one.
    """
    typed, at = typed_orders(orders), F.lit(start).cast("timestamp_ntz")
    purchase = F.col("order_purchase_timestamp")
    measures = delivery_columns(purchase, F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date"))
    timed = typed.where(purchase.isNotNull()).withColumns(measures)
    delivered = (F.col("order_status") == DELIVERED) & (purchase < at) & (F.col("order_delivered_customer_date") < at)
    past = timed.where(delivered & F.col("delivery_delta").isNotNull())

    season = 2 * pi * F.dayofyear(purchase) / 365.25
    log_days = lambda c: F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0)))
    usual = usual_days(past.select("order_id", "delivery_days"), order_routes(timed, items, customers, sellers))
    known = timed.join(usual, "order_id").select(
        "order_id", "delivered_late", (purchase >= at).alias("new"), (delivered & F.col("delivery_delta").isNotNull()).alias("learn"),
        log_days("estimated_days").alias("promised"), log_days("usual").alias("usual"), "inland", F.cos(season).alias("winter"), F.sin(season).alias("spring"),
    ).withColumn("headroom", F.col("promised") - F.col("usual"))
    new = known.where("new")
    if past.isEmpty():
        return new.select("order_id", F.lit(0.5).alias("late_probability"), "delivered_late")
    steps = [
        Imputer(inputCols=list(_INPUTS), outputCols=[f"{c}_filled" for c in _INPUTS]),
        VectorAssembler(inputCols=[f"{c}_filled" for c in _INPUTS], outputCol="inputs"),
        LogisticRegression(featuresCol="inputs", labelCol="late", regParam=0.001, maxIter=50),
    ]
    model = Pipeline(stages=steps).fit(known.where("learn").withColumn("late", F.col("delivered_late").cast("double")))
    return model.transform(new).select("order_id", vector_to_array("probability")[1].alias("late_probability"), "delivered_late")
