"""Exact, interpolated medians per group that stay distributed under skew.

Spark's ``median`` (``percentile``) gathers every distinct value of a group
into one hash map on one task, and a single group may hold a large share of
all rows (one zip prefix can hold a tenth of the geolocation export or more).
This operator computes the same exact median while bounding the rows any one
task has to rank:

1. Repeated values are counted map-side: one row per (group, value, count).
2. The input's row count fixes a number of value ranges so that a range holds
   at most about ``rows_per_range`` rows.  With one range (inputs up to that
   size) every group is ranked directly by a running count over its distinct
   values in value order.
3. Otherwise, groups larger than ``rows_per_range`` get cut points from a
   bounded-memory quantile sketch (``percentile_approx``) that split their
   values into ranges of roughly equal size; all other groups stay one range.
   Only those large groups have cut points, and there are at most
   ``rows / rows_per_range`` of them, so the cut-point table has a proven size
   bound and is broadcast.  It is also checkpointed: a sketch's result
   depends on the order partial sketches are merged in, and recomputed tasks
   must split at the same points.
4. Per-range row counts (a few rows per group) give each range's rank
   interval through a small window, and only the ranges holding the one or
   two middle ranks are ranked, in windows of one range each.

The result is exact whatever the sketch's error: the sketch only decides how
values are split into ranges.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.session import ensure_checkpoint_dir

_MEASURE = "_measure"
_V = "_v"

# Largest number of ranges a group's values are split into.
MAX_RANGES = 1024


def _within(rank: str, start: str, end: str) -> Column:
    return (F.col(rank) >= F.col(start)) & (F.col(rank) < F.col(end))


def _middle_ranks(total: Column) -> dict[str, Column]:
    """0-based ranks of the lower and upper middle value among ``total`` values."""
    return {"_lo": F.floor((total - 1) / 2), "_hi": F.floor(total / 2)}


def _medians_by_key(ranked: DataFrame, keys: list[str], value_cols: Sequence[str]) -> DataFrame:
    """Median per key and measure from rows carrying their rank interval [_cstart, _cend)."""
    aggs = []
    for c in value_cols:
        is_c = F.col(_MEASURE) == F.lit(c)
        lo = F.max(F.when(is_c & _within("_lo", "_cstart", "_cend"), F.col(_V)))
        hi = F.max(F.when(is_c & _within("_hi", "_cstart", "_cend"), F.col(_V)))
        aggs.append(((lo + hi) / 2).alias(c))
    return ranked.groupBy(*keys).agg(*aggs)


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    rows_per_range: int = 2_000_000,
    accuracy: int = 10000,
    durable_cuts: bool = True,
    row_bound: int | None = None,
) -> DataFrame:
    """One row per distinct ``keys`` with a value: the exact median of each column.

    NULL values are skipped; a measure whose values are all NULL in a group
    gets a NULL median, and a group with no value at all is absent (callers
    left-join it to their own group list).  With an even number of values the
    median is the mean of the two middle values; repeated values count each
    time.  Output columns are ``keys`` followed by ``value_cols`` (doubles).

    ``rows_per_range`` bounds the rows one task ranks in one window;
    ``durable_cuts`` checkpoints the cut points of large groups (it needs the
    session's checkpoint folder).  ``row_bound`` is an upper bound on the
    rows of any group, such as the row count of an unfiltered source table
    (answered from file metadata); without it the input is counted.
    """
    keys = list(keys)
    gk = keys + [_MEASURE]
    long = df.select(
        *keys,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias(_MEASURE), F.col(c).cast("double").alias(_V)) for c in value_cols])
        ).alias("_m"),
    ).select(*keys, F.col(f"_m.{_MEASURE}").alias(_MEASURE), F.col(f"_m.{_V}").alias(_V))
    present = long.where(F.col(_V).isNotNull())

    # 1. distinct values with their multiplicity, combined map-side
    distinct_values = present.groupBy(*gk, _V).agg(F.count(F.lit(1)).alias("_n"))

    # 2. how many ranges a group may need: no group is larger than the input
    bound = row_bound if row_bound is not None else df.count()
    ranges = min(MAX_RANGES, max(1, math.ceil(bound / rows_per_range)))
    if ranges == 1:
        in_order = Window.partitionBy(*gk).orderBy(_V).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranked = (
            distinct_values.withColumn("_cend", F.sum("_n").over(in_order))
            .withColumn("_total", F.sum("_n").over(Window.partitionBy(*gk)))
            .withColumn("_cstart", F.col("_cend") - F.col("_n"))
            .withColumns(_middle_ranks(F.col("_total")))
        )
        return _medians_by_key(ranked, keys, value_cols)

    # 3. cut points for the groups too large for one range
    fractions = [i / ranges for i in range(1, ranges)]
    cuts = (
        present.groupBy(*gk)
        .agg(F.count(F.lit(1)).alias("_size"), F.percentile_approx(_V, fractions, accuracy).alias("_cuts"))
        .where(F.col("_size") > rows_per_range)
        .select(*gk, "_cuts")
    )
    if durable_cuts:
        ensure_checkpoint_dir(df.sparkSession)
        cuts = cuts.checkpoint(eager=True)
    ranged = distinct_values.join(F.broadcast(cuts), gk, "left").select(
        *gk,
        _V,
        "_n",
        F.coalesce(F.size(F.filter("_cuts", lambda c: c < F.col(_V))), F.lit(0)).alias("_b"),
    )

    # 4. rank interval of every range, and the ranges holding the middle ranks
    per_range = ranged.groupBy(*gk, "_b").agg(F.sum("_n").alias("_bn"))
    range_order = Window.partitionBy(*gk).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_range = (
        per_range.withColumn("_end", F.sum("_bn").over(range_order))
        .withColumn("_total", F.sum("_bn").over(Window.partitionBy(*gk)))
        .withColumn("_start", F.col("_end") - F.col("_bn"))
        .withColumns(_middle_ranks(F.col("_total")))
    )
    targets = per_range.where(_within("_lo", "_start", "_end") | _within("_hi", "_start", "_end")).select(
        *gk, "_b", "_start", "_lo", "_hi"
    )
    candidates = ranged.join(targets, gk + ["_b"])
    within = Window.partitionBy(*gk, "_b").orderBy(_V).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = candidates.withColumn("_cend", F.col("_start") + F.sum("_n").over(within)).withColumn(
        "_cstart", F.col("_cend") - F.col("_n")
    )
    return _medians_by_key(ranked, keys, value_cols)
