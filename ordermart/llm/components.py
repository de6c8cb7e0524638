"""Connected components of a graph given as links, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.store import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has two columns of node ids, in either direction, repeats and self-links
    allowed; a link with a NULL end links nothing.  Returns ``node`` and ``root``
    (node > root): smallest nodes and unlinked nodes have no row.

    Alternates two steps until nothing changes: each node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones.  Chains
    shorten to stars in about log(length) rounds.  Minima are combined before
    each shuffle, so a hub with very many links is no bottleneck.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = stored(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where((a != b) & a.isNotNull() & b.isNotNull()).distinct(), "links"
    )
    before = _state(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("root"), F.col("node"))).toDF("node", "next")
        low = both.groupBy("node").agg(F.least(F.min("next"), F.col("node")).alias("low"))
        larger = both.where("next > node").join(low, "node").select(F.col("next").alias("node"), F.col("low").alias("root")).distinct()
        low = larger.groupBy("node").agg(F.min("root").alias("low"))
        joined = larger.join(low, "node")
        smaller = joined.where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = stored(smaller.union(low.select("node", F.col("low").alias("root"))).distinct(), "links")
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges


def _state(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
    return row[0], row[1]
