"""Near-duplicate vectors by cosine similarity within spherical k-means cells.

A vector lives in the cell of its nearest centre.  Neighbouring cells of one
label are packed into blocks of bounded size, and a large cell fills several.
Two blocks are compared, in a group of their own, unless all their cells lie so
far apart that no vectors in them can be linked.  So no link is lost, no task
holds more than two blocks, and a vector is sent once per block it may have
partners in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.components import connected_components
from ordermart.llm.store import stored

#: Vectors the centres are fitted on, vectors meant for a cell, most cells.
FIT_ROWS, CELL_ROWS, MOST_CELLS = 20_000, 2_000, 1_024
#: Numbers in the vectors of a block (about), and vectors compared at a time with a block.
BLOCK_VALUES, STEP_ROWS = 1 << 21, 64


def spherical_kmeans(x: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Unit centres of unit vectors; fewer than ``k`` if vectors repeat."""
    centres = np.unique(x[np.random.default_rng(5).permutation(len(x))[:k]], axis=0)
    for _ in range(rounds):
        cell = np.argmax(x @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, x)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
    return np.unique(centres, axis=0)


def home_cells(x: np.ndarray, centres: np.ndarray, step: int = 1024) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each unit vector, and the angle to its centre."""
    cells, near = np.zeros(len(x), np.int32), np.zeros(len(x))
    for low in range(0, len(x), step):
        cosines = x[low : low + step] @ centres.T
        cells[low : low + step] = cosines.argmax(axis=1)
        near[low : low + step] = cosines.max(axis=1)
    return cells, np.arccos(np.clip(near / np.linalg.norm(centres, axis=1)[cells], -1, 1))


def in_reach(a: np.ndarray, b: np.ndarray, radii: np.ndarray, threshold: float) -> np.ndarray:
    """Whether cells with centres ``a`` and ``b`` may hold linked vectors; ``radii`` are the sums of both widest angles."""
    cosines = (a * b).sum(axis=1) / (np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1))
    return np.arccos(np.clip(cosines, -1, 1)) <= radii + np.arccos(threshold) + 1e-6


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(len(column), -1)


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose vector ``v`` is finite and not zero, at length one."""
    for batch in batches:
        sizes = np.diff(batch.column("v").offsets.to_numpy())
        for n in np.unique(sizes):
            part = batch.take(pa.array(np.flatnonzero(sizes == n)))
            x = _matrix(part.column("v"))
            largest = np.abs(x).max(axis=1)
            good = np.flatnonzero(np.isfinite(largest) & (largest > 0))
            # Scaling by the largest component first keeps the length from over- or underflowing.
            x = x[good] / largest[good, None]
            x /= np.sqrt((x * x).sum(axis=1))[:, None]
            v = pa.ListArray.from_arrays(pa.array(np.arange(0, x.size + 1, n, dtype=np.int32)), pa.array(x.ravel()))
            part = part.take(pa.array(good))
            yield pa.RecordBatch.from_arrays([part.column("id"), v, part.column("label")], ["id", "v", "label"])


def _join_labels(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest label of each connected group, given links (i, j)."""
    while len(i):
        a, b = labels[i], labels[j]
        open_ = a != b
        if not open_.any():
            break
        i, j, a, b = i[open_], j[open_], a[open_], b[open_]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _compare(threshold: float):
    """Of one pair of blocks, or a block and itself: links counted per row, and enough links to connect what is linked."""

    def run(table: pa.Table) -> pa.Table:
        x, ids, copies = _matrix(table.column("v")), table.column("id").to_numpy(), table.column("copies").to_numpy()
        first = table.column("first").to_numpy(zero_copy_only=False)
        alone = table.column("a")[0] == table.column("b")[0]
        rows, columns = np.flatnonzero(first), np.flatnonzero(first if alone else ~first)
        # Single precision rules most pairs out; what may be linked is judged in double precision.
        short, least = x.astype(np.float32), threshold - 2e-7 * (x.shape[1] + 8)
        others = short[columns].T
        every, at = np.unique(ids, return_inverse=True)
        labels, counts = np.arange(len(every)), np.zeros(len(ids), np.int64)
        for low in range(0, len(rows), STEP_ROWS):
            part = rows[low : low + STEP_ROWS]
            near = columns[(short[part] @ others >= least).any(axis=0)]
            i, j = np.nonzero(x[part] @ x[near].T >= threshold)
            i, j = part[i], near[j]
            apart = ids[i] != ids[j]
            i, j = i[apart], j[apart]
            if len(i):
                np.add.at(counts, i, copies[j])
                if not alone:
                    np.add.at(counts, j, copies[i])
                labels = _join_labels(labels, at[i], at[j])
        far = np.flatnonzero(labels != np.arange(len(every)))
        keep = counts > 0
        nodes = np.concatenate([ids[keep], every[far]])
        roots = np.concatenate([ids[keep], every[labels[far]]])
        return pa.table({"id": nodes, "other": roots, "links": np.concatenate([counts[keep], np.zeros(len(far), np.int64)])})

    return run


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", threshold: float = 0.93) -> DataFrame:
    """Links between vectors of equal label whose cosine is at least ``threshold`` (between 0 and 1).

    Vectors that are NULL, empty, zero, or hold NULL or non-finite components
    link with nothing, nor do those with a NULL label or id, or of other length.
    Returns one row per input row: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable by links, itself
    included) and ``kept`` (whether that is the row's own id).  Identical
    repeated rows count once.  Ids are integers.
    """
    spark = vectors.sparkSession
    whole = vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").cast("array<double>").alias("v"), F.col(f"`{label_col}`").cast("string").alias("label")).distinct()
    usable = whole.where("id is not null and label is not null and size(v) > 0").mapInArrow(_unit_vectors, "id long, v array<double>, label string")
    usable = stored(usable.withColumn("mark", F.xxhash64("v")).withColumn("mark2", F.xxhash64(F.lit(1), "v")), "units")
    same = ["label", "mark", "mark2"]
    heads = stored(usable.groupBy(*same).agg(F.min("id").alias("head"), F.min_by("v", "id").alias("v"), F.count("*").alias("copies")), "vectors")

    total = heads.groupBy(F.size("v").alias("n")).count().collect()  # one row per length of vector
    centres = {}
    for n, count in ((r.n, r["count"]) for r in total):
        share = min(1.0, FIT_ROWS / count)
        rows = heads.where(F.size("v") == n).where(F.pmod(F.xxhash64("head"), F.lit(1_000_000)) < int(share * 1_000_000) + 1).select("v").limit(2 * FIT_ROWS).toArrow()
        centres[n] = spherical_kmeans(_matrix(rows.column("v")), min(MOST_CELLS, -(-count // CELL_ROWS))) if len(rows) else np.eye(1, n)
    shared = spark.sparkContext.broadcast(centres)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column("v").offsets.to_numpy())
            for n in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == n)))
                cells, angles = home_cells(_matrix(part.column("v")), shared.value[int(n)])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(np.full(len(cells), n, np.int32)), pa.array(cells), pa.array(angles)], [*part.schema.names, "n", "cell", "angle"])

    def reachable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, c, d, radii = (batch.column(x).to_numpy() for x in ("n", "c", "d", "radii"))
            keep = np.zeros(len(n), bool)
            for size in np.unique(n):
                at, of = np.flatnonzero(n == size), shared.value[int(size)]
                for low in range(0, len(at), 1024):
                    some = at[low : low + 1024]
                    keep[some] = in_reach(of[c[some]], of[d[some]], radii[some], threshold)
            yield batch.filter(pa.array(keep)).select(["label", "n", "a", "b"])

    group = ["label", "n"]
    placed = stored(heads.select("label", F.col("head").alias("id"), "v", "copies").mapInArrow(place, "label string, id long, v array<double>, copies long, n int, cell int, angle double"), "cells")
    # A label's vectors are numbered cell by cell; each block takes the next stretch of numbers.
    cells = placed.groupBy(*group, "cell").agg(F.count("*").alias("size"), F.max("angle").alias("radius"))
    cells = cells.withColumn("start", F.sum("size").over(Window.partitionBy(*group).orderBy("cell")) - F.col("size"))
    block_of = lambda number: F.floor(number / F.greatest(F.lit(256), F.floor(F.lit(BLOCK_VALUES) / F.col("n")))).cast("int")
    cells = stored(cells.withColumn("blocks", F.sequence(block_of(F.col("start")), block_of(F.col("start") + F.col("size") - 1))), "sizes")
    one = cells.select(*group, F.col("cell").alias("c"), F.col("radius").alias("r"), F.explode("blocks").alias("a"))
    two = cells.select(*group, F.col("cell").alias("d"), F.col("radius").alias("s"), F.explode("blocks").alias("b"))
    pairs = one.join(two, group).where("a < b").select(*group, "a", "b", "c", "d", (F.col("r") + F.col("s")).alias("radii"))
    pairs = pairs.mapInArrow(reachable, "label string, n int, a int, b int").distinct()
    pairs = stored(pairs.union(one.select(*group, "a", F.col("a").alias("b")).distinct()), "reach")
    ends = pairs.select(*group, "a", "b", F.col("a").alias("block"), F.lit(True).alias("first")).union(pairs.where("a < b").select(*group, "a", "b", F.col("b").alias("block"), F.lit(False).alias("first")))
    ends = ends.groupBy(*group, "block").agg(F.collect_list(F.struct("a", "b", "first")).alias("pairs"))
    numbered = placed.join(cells.select(*group, "cell", "start", "size"), [*group, "cell"]).withColumn("block", block_of(F.col("start") + F.pmod(F.xxhash64("id"), F.col("size"))))
    sent = numbered.join(ends, [*group, "block"]).select(*group, "id", "v", "copies", F.inline("pairs"))
    found = stored(sent.groupBy(*group, "a", "b").applyInArrow(_compare(threshold), "id long, other long, links long"), "pairs")

    counts = found.where("links > 0").groupBy("id").agg(F.sum("links").alias("links"))
    members = usable.select("id", *same).join(heads.select(*same, "head", "copies"), same).select("id", "head", "copies")
    roots = connected_components(found.where("id != other").select("id", "other").union(members.where("id != head").select("id", "head")))
    linked = members.join(counts.toDF("head", "links"), "head", "left").groupBy("id").agg(F.max(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = whole.select("id").join(linked, "id", "left").join(roots.toDF("id", "root"), "id", "left")
    component = F.coalesce("root", "id")
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
