"""Warehouse sink: store built tables, swap them into the catalog, register views.

Each load writes every table as Parquet into a new folder
``<root>/<table>/load-<id>`` and then points the catalog table
``<database>.<table>`` at it.  Readers therefore never see a half-written
table, and nothing from an earlier load survives in a replaced one.  The
entry is missing for a moment while it is replaced (for a bucketed table, while
it is written), and the tables of a load are replaced one by one.  Earlier load folders are left on
storage (this module never deletes a path); retention is the operator's
choice.

Views are session temporary views over the stored tables, so any SQL client
of the session can select from them by name.  Register them again after each
load.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_load_id() -> str:
    """A unique, time-ordered id for one warehouse load."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def ensure_database(spark: SparkSession, database: str, root: str) -> None:
    """Create the warehouse database (located at ``root``) if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}'")


@dataclass(frozen=True)
class Layout:
    """How one warehouse table is laid out in storage.

    ``partition_by`` writes one folder per value (readers filtering on those
    columns skip the other folders); ``buckets`` hashes rows on
    ``bucket_by`` into that many files per partition, so joins and
    aggregations on those columns between tables with the same bucket count
    need no shuffle.
    """

    partition_by: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    buckets: int = 0


def replace_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    root: str,
    database: str,
    load_id: str | None = None,
    layout: Layout | None = None,
) -> DataFrame:
    """Store ``df`` as table ``database.name``, replacing any earlier version.

    The rows go to a new folder; the catalog entry is then pointed at it
    (dropping an external table's entry leaves its files alone).  Returns a
    one-row DataFrame (``table_name``, ``rows``) counting the rows read back
    from the stored table.
    """
    load_id = load_id or new_load_id()
    layout = layout or Layout()
    path = f"{root.rstrip('/')}/{name}/load-{load_id}"
    qualified = f"`{database}`.`{name}`"
    bucketed = bool(layout.buckets and layout.bucket_by)
    if bucketed:
        # One task per bucket, so a partition gets one file per bucket and not one per task.
        df = df.repartition(layout.buckets, *layout.bucket_by)
    writer = df.write.format("parquet").option("path", path)
    if layout.partition_by:
        writer = writer.partitionBy(*layout.partition_by)
    if bucketed:
        writer = writer.bucketBy(layout.buckets, *layout.bucket_by).sortBy(*layout.bucket_by)
        writer.mode("overwrite").saveAsTable(f"{database}.{name}")
    else:
        writer.mode("errorifexists").save()
        _point_table_at(spark, database, name, path)
        if layout.partition_by:
            # A new catalog entry knows none of its partitions yet.
            spark.catalog.recoverPartitions(f"{database}.{name}")
    return spark.table(qualified).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), "rows"
    )


def replace_partitions(
    spark: SparkSession, df: DataFrame, name: str, root: str, database: str, column: str, values: Iterable[str | None]
) -> None:
    """Replace the partitions ``values`` of a stored table by the rows of ``df``.

    ``df`` may read the table itself: its rows go to a new folder, and only then is
    each partition pointed at its part of it.  A partition without rows is taken out
    of the catalog.  Other partitions and all earlier files stay.  Large partitions
    are written by several tasks, small ones by one.
    """
    qualified = f"`{database}`.`{name}`"
    if column not in [c.name for c in spark.catalog.listColumns(qualified) if c.isPartition]:
        raise ValueError(f"{database}.{name} is not partitioned by {column}")
    path = f"{root.rstrip('/')}/{name}/load-{new_load_id()}"
    df.hint("rebalance", column).write.partitionBy(column).parquet(path)
    filled = {r[0] for r in spark.read.schema(df.schema).parquet(path).select(column).distinct().collect()}
    for value in values:
        literal = "null" if value is None else "'" + value.replace("'", "\\'") + "'"
        partition = f"PARTITION ({column} = {literal})"
        if value not in filled:
            spark.sql(f"ALTER TABLE {qualified} DROP IF EXISTS {partition}")
            continue
        folder = f"{path}/{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
        spark.sql(f"ALTER TABLE {qualified} ADD IF NOT EXISTS {partition} LOCATION '{folder}'")
        spark.sql(f"ALTER TABLE {qualified} {partition} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(qualified)


def _point_table_at(spark: SparkSession, database: str, name: str, path: str, attempts: int = 3) -> None:
    """Point the catalog entry ``database.name`` at ``path`` (an external table).

    Dropping an external table's entry leaves its files alone.  If another
    load recreates the entry between the drop and the create, the swap is
    tried again, so the last writer wins.
    """
    qualified = f"`{database}`.`{name}`"
    for attempt in range(attempts):
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        try:
            spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet")
            return
        except AnalysisException:
            if attempt == attempts - 1 or not spark.catalog.tableExists(f"{database}.{name}"):
                raise


def load_warehouse(
    spark: SparkSession,
    tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
    root: str,
    database: str,
    parallel: int | None = None,
    layouts: Mapping[str, Layout] | None = None,
) -> DataFrame:
    """Store every table (one load id for all) and return the counts read back.

    Tables may be given as DataFrames or as functions building them.  The
    tables are independent, so they are built and written as concurrent
    Spark jobs (``parallel`` at a time, all by default), letting the
    scheduler fill the cluster with the stages of several tables at once.
    ``layouts`` optionally partitions or buckets tables by name.
    """
    ensure_database(spark, database, root)
    load_id = new_load_id()
    layouts = layouts or {}

    def store(item: tuple[str, DataFrame | Callable[[], DataFrame]]) -> DataFrame:
        name, table = item
        df = table() if callable(table) else table
        return replace_table(spark, df, name, root, database, load_id, layouts.get(name))

    with ThreadPoolExecutor(max_workers=parallel or max(1, len(tables))) as pool:
        counts = list(pool.map(store, tables.items()))
    return reduce(DataFrame.unionByName, counts)


def stored_tables(
    spark: SparkSession, database: str, columns: Mapping[str, tuple[str, ...]]
) -> dict[str, DataFrame]:
    """The stored tables of the warehouse database, by name, in their column order.

    Partition columns come last in a partitioned table's files; selecting the
    table's columns restores its order.
    """
    return {name: spark.table(f"`{database}`.`{name}`").select(*cols) for name, cols in columns.items()}


def register_views(spark: SparkSession, views: Mapping[str, DataFrame]) -> DataFrame:
    """Create or replace one temporary view per entry; return each view's row count."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    counts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("view_name"), "rows")
        for name in views
    ]
    return reduce(DataFrame.unionByName, counts)


def export_json(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON lines into a new folder ``path`` (it must not exist)."""
    df.write.mode("errorifexists").json(path)
