"""Changes of later exports merged into the stored order fact.

A full refresh rebuilds every row.  Here a later order export is compared with the
stored fact, and only the months that hold an inserted or changed order are written
again, each to a new folder that the table's partition is then pointed at.  The other
months' files stay as they are, and no file is deleted.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.numbers import money_sum
from ordermart.functions.time import month_label
from ordermart.operators import star
from ordermart.operators.views import DELIVERED
from ordermart.session import ensure_checkpoint_dir
from ordermart.sources.warehouse import Layout, replace_partitions

#: The fact is stored with one partition per purchase month.
MONTHLY = Layout(partition_by=("order_month",))


def order_changes(stored: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders of an export that the stored fact lacks or holds with other values.

    One row per such order: ``order_id``, ``change`` (``inserted`` or ``updated``),
    ``order_month`` now and ``stored_month`` before.  All columns of the typed export
    are compared; NULL equals NULL.
    """
    new = star.typed_orders(orders)
    record = F.struct(*[c for c in new.columns if c != "order_id"])
    before = stored.select("order_id", record.alias("_before"), F.col("order_month").alias("stored_month"))
    both = new.select("order_id", record.alias("_record"), month_label("order_purchase_timestamp").alias("order_month")).join(before, "order_id", "left")
    change = F.when(F.col("_before").isNull(), "inserted").when(~F.col("_before").eqNullSafe(F.col("_record")), "updated")
    return both.select("order_id", change.alias("change"), "order_month", "stored_month").where("change IS NOT NULL")


def _in_months(months: list[str | None]) -> Column:
    known = F.col("order_month").isin([m for m in months if m is not None])
    return known | F.col("order_month").isNull() if None in months else known


def apply_order_export(
    spark: SparkSession, raw: Mapping[str, DataFrame], root: str, database: str, table: str = "fact_orders"
) -> DataFrame:
    """Merge a later order export into the stored order fact; return the changes per month.

    ``raw`` holds the later orders with all their lines, payments and reviews.  Orders
    that the table lacks are inserted, those with any other value are replaced, and all
    others keep their rows, also those that the export leaves out.  Lines, payments and
    reviews are only looked at for inserted and replaced orders.  Applying an export
    again changes nothing, and a run that was stopped half-way is repaired by the next.

    The table must be stored with the layout :data:`MONTHLY`.  Returns, per month of the
    table as it is now: ``inserted``, ``updated`` and ``unchanged`` orders,
    ``delivered_orders`` and ``revenue``.
    """
    stored = spark.table(f"`{database}`.`{table}`").select(*star.FACT_ORDER_COLUMNS)
    ensure_checkpoint_dir(spark)
    # Kept on storage: it is read again after the table that it was compared with has changed.
    changes = order_changes(stored, raw["raw_orders"]).checkpoint()
    months = changes.select("order_month").union(changes.where("change = 'updated'").select("stored_month")).distinct()
    months = [r[0] for r in months.collect()]  # one row per month
    if months:
        ids = changes.select("order_id")
        children = [raw[name].join(ids, "order_id", "left_semi") for name in ("raw_orders", "raw_order_items", "raw_order_payments", "raw_order_reviews")]
        kept = stored.where(_in_months(months)).join(ids, "order_id", "left_anti")
        replace_partitions(spark, kept.unionByName(star.fact_orders(*children)), table, root, database, "order_month", months)
    return changes_by_month(spark.table(f"`{database}`.`{table}`"), changes)


def changes_by_month(facts: DataFrame, changes: DataFrame) -> DataFrame:
    """Per month of ``facts``: orders by what ``changes`` did to them, delivered orders and revenue."""
    zero = F.lit(0).cast("bigint")
    now = facts.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("order_status") == DELIVERED).alias("delivered_orders"), money_sum("revenue").alias("revenue")
    )
    done = changes.groupBy(F.col("order_month").alias("_month")).agg(*[F.count_if(F.col("change") == c).alias(c) for c in ("inserted", "updated")])
    joined = now.join(done, F.col("order_month").eqNullSafe(F.col("_month")), "left").withColumns({c: F.coalesce(c, zero) for c in ("inserted", "updated")})
    return joined.select("order_month", "inserted", "updated", (F.col("orders") - F.col("inserted") - F.col("updated")).alias("unchanged"), "delivered_orders", "revenue")
