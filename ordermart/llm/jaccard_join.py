"""Exact Jaccard join of documents on their word shingles.

The overlap of all documents is the product of the sparse document-by-shingle
matrix with its transpose.  It is computed in blocks of shingles: every task
holds the column block of one hash bucket as flat arrays and finds how many
documents each shingle has.  Columns with one document add nothing to any
product and end there.  What is left is bounded by size: a document whose
shared shingles are fewer than the least overlap its size demands can have no
partner, and of the others only the rarest shingles are looked up, as many as
any partner must meet at least once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.components import connected_components
from ordermart.llm.memory import releasing
from ordermart.llm.store import stored
from ordermart.llm.tokens import Words, distinct_per_text, mix, shingles, text_blocks

#: A shingle's key is its document count (up to this) above 48 bits of its hash:
#: in the order of keys rare shingles come first.
_MOST = (1 << 15) - 1
_HASH_BITS = np.uint64((1 << 48) - 1)
_BUCKETS_PER_PARTITION = 4


def _six_bytes(hashes: np.ndarray) -> bytes:
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _from_six_bytes(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def _column_blocks(buckets: int):
    """Per batch of documents: its part of each shingle bucket, and the list of its documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, values, counts = batch.column(0).to_numpy(zero_copy_only=False), [], []
            for _, _, data, offsets in text_blocks(batch.column(1)):
                found, bounds = distinct_per_text(*shingles(Words(data, offsets)))
                values.append(found)
                counts.append(np.diff(bounds))
            if not values:
                continue
            values, counts = np.concatenate(values), np.concatenate(counts)
            owner = np.repeat(np.arange(len(ids), dtype=np.int32), counts)
            bucket = ((values >> np.uint64(48)) * np.uint64(buckets) >> np.uint64(16)).astype(np.int32)
            order = np.argsort(bucket.astype(np.uint16) if buckets <= 1 << 16 else bucket, kind="stable")
            values, owner, bucket = values[order] & _HASH_BITS, owner[order], bucket[order]
            cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)) if len(bucket) else np.zeros(1, int)
            rows = [(int(values[0]) % buckets if len(values) else 0, ids.astype("<i8").tobytes(), counts.astype("<i4").tobytes(), b"")]
            for low, high in zip(cuts[:-1], cuts[1:], strict=True):
                part = owner[low:high]
                first = np.flatnonzero(np.diff(part, prepend=-1))
                lengths = np.diff(first, append=len(part))
                rows.append((int(bucket[low]), ids[part[first]].astype("<i8").tobytes(), lengths.astype("<i4").tobytes(), _six_bytes(values[low:high])))
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.int32(), pa.binary(), pa.binary(), pa.binary()), strict=True)], ["bucket", "ids", "counts", "hashes"])

    return run


def _shared_columns(parts: int):
    """Of one bucket: each document's shingles that another document has too, as keys.

    They are packed by destination, one row for all documents of a part, so the rows do
    not grow with documents times buckets.  Document sizes go the same way.
    """

    def run(table: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int64))]  # id, size (0: a key follows), key
        ids, hashes = [], []
        for who, counts, data in zip(*(table.column(c).to_pylist() for c in ("ids", "counts", "hashes")), strict=True):
            who, counts = np.frombuffer(who, "<i8"), np.frombuffer(counts, "<i4")
            if data:
                ids.append(np.repeat(who, counts))
                hashes.append(_from_six_bytes(data))
            else:
                found.append((who, counts, np.full(len(who), -1)))
        if ids:
            ids, hashes = np.concatenate(ids), np.concatenate(hashes)
            order = np.argsort(hashes)
            ids, hashes = ids[order], hashes[order]
            first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
            runs = np.diff(first, append=len(hashes))
            runs = np.repeat(runs, runs)
            keep = runs > 1
            keys = (np.minimum(runs[keep], _MOST).astype(np.int64) << 48) | hashes[keep].astype(np.int64)
            found.append((ids[keep], np.zeros(len(keys), np.int32), keys))
        ids, sizes, keys = (np.concatenate(x) for x in zip(*found, strict=True))
        part = (mix(ids.astype(np.uint64)) % np.uint64(parts)).astype(np.int32)
        order = np.lexsort((ids, part))
        cuts = np.flatnonzero(np.diff(part[order], prepend=-1, append=-1))
        pieces = [order[low:high] for low, high in zip(cuts[:-1], cuts[1:], strict=True)]
        pack = lambda values, kind: pa.array([values[p].astype(kind).tobytes() for p in pieces], pa.binary())
        return pa.table({"part": pa.array([part[p[0]] for p in pieces], pa.int32()), "ids": pack(ids, "<i8"), "sizes": pack(sizes, "<i4"), "keys": pack(keys, "<i8")})

    return run


def _whole_sets(table: pa.Table) -> pa.Table:
    """Of one part: every document's size and its shared keys in order."""
    ids, sizes, keys = (np.concatenate([np.frombuffer(x, kind) for x in table[c].to_pylist()]) for c, kind in (("ids", "<i8"), ("sizes", "<i4"), ("keys", "<i8")))
    order = np.lexsort((-sizes, keys, ids))  # the (largest) size of a document comes before its keys
    ids, sizes, keys = ids[order], sizes[order], keys[order]
    new = np.concatenate([[True], (ids[1:] != ids[:-1]) | (keys[1:] != keys[:-1])])  # rows sent twice count once
    ids, sizes, keys = ids[new], sizes[new], keys[new]
    head = keys < 0
    offsets = np.append(np.cumsum(~head)[head], (~head).sum()).astype(np.int32)
    return pa.table({"id": ids[head], "size": sizes[head], "keys": pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[~head]))})


def _overlapping(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are at least ``percent`` % alike."""
    left, right = (sets.select(F.col("id").alias(x), F.col("size").alias(f"size_{x}"), F.col("keys").alias(f"keys_{x}")) for x in "ab")
    both = F.size(F.array_intersect("keys_a", "keys_b"))
    return pairs.join(left, "a").join(right, "b").where(100 * both >= percent * (F.col("size_a") + F.col("size_b") - both)).select("a", "b")


def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """Groups of documents linked by a shingle-set similarity of at least ``percent`` %.

    A document's set holds its distinct runs of five words (``A-Z`` lower-cased,
    words end at ASCII white space); with fewer words the whole sequence is its
    only member.  NULL texts and texts without words have empty sets and link
    with nothing.

    Returns one row per id: the id, ``n_shingles`` (set size) and
    ``component_id`` (smallest id reachable by links, the id itself included).
    Rows repeated with the same id and text count once; rows with a NULL id
    are left out.  Ids are integers.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = _BUCKETS_PER_PARTITION * partitions
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text")).where("id is not null")
    blocks = texts.mapInArrow(releasing(_column_blocks(buckets)), "bucket int, ids binary, counts binary, hashes binary")
    shared = blocks.groupBy("bucket").applyInArrow(_shared_columns(partitions), "part int, ids binary, sizes binary, keys binary")
    least = F.ceil(F.col("size") * percent / 100)
    whole = shared.groupBy("part").applyInArrow(_whole_sets, "id long, size int, keys array<long>")
    found = stored(whole.select("id", "size", F.when((F.size("keys") >= least) & (F.col("size") > 0), F.col("keys")).alias("keys")), "shingles")

    likely = found.where("keys is not null")
    # Equal keys are equal sets only where no shingle is the document's own.
    marks = [F.xxhash64("keys").alias("m1"), F.when(F.size("keys") == F.col("size"), F.xxhash64(F.lit(1), "keys")).otherwise(F.xxhash64(F.lit(2), "id")).alias("m2"), "size"]
    marked = likely.select("id", *marks)
    heads = marked.groupBy("m1", "m2", "size").agg(F.min("id").alias("head"), F.count("*").alias("copies"))
    copies = marked.join(heads.where("copies > 1"), ["m1", "m2", "size"]).where("id != head").select("id", "head")
    common = F.aggregate("keys", F.lit(0).cast("long"), lambda a, k: a + F.shiftright(k, 48)) / F.col("size")
    sets = stored(likely.join(heads.select(F.col("head").alias("id")), "id", "left_semi").withColumn("common", common), "sets")

    # Of n shingles in the order of keys, a partner meets one of the first n - least + 1.
    # "place" counts from the end: a first common key leaves no more than that to share.
    prefix = F.slice("keys", 1, (F.size("keys") - least + 1).cast("int"))
    postings = sets.select("id", "size", "common", F.size("keys").alias("shared"), F.posexplode(prefix).alias("at", "key")).withColumn("place", F.col("shared") - F.col("at")).drop("at", "shared")
    # Each document first meets the one that has most in common with the others: near copies of a text join around it.
    first = postings.groupBy("key").agg(F.max_by("id", F.struct("common", "id")).alias("head"), F.count("*").alias("n")).where("n > 1")
    pairs = postings.join(first, "key").where("id != head").select(F.least("id", "head").alias("a"), F.greatest("id", "head").alias("b")).distinct()
    links = stored(_overlapping(pairs, sets, percent), "alike")
    roots = connected_components(links)

    # What does not join there may still join another one.
    placed = postings.join(first.select("key"), "key", "left_semi").join(roots.toDF("id", "root"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    mixed = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("key")
    open_ = stored(placed.join(mixed, "key", "left_semi"), "open")
    x, y = (open_.select("key", *(F.col(c).alias(f"{c}_{i}") for c in ("size", "root", "place")), F.col("id").alias(i)) for i in "ab")
    fits = (100 + percent) * F.least("place_a", "place_b") >= percent * (F.col("size_a") + F.col("size_b"))
    more = _overlapping(x.join(y, "key").where((F.col("a") < F.col("b")) & (F.col("root_a") != F.col("root_b")) & fits).select("a", "b").distinct(), sets, percent)
    groups = connected_components(copies.toDF("a", "b").union(roots.toDF("a", "b")).union(more))
    return found.select("id", F.col("size").cast("long").alias("n_shingles")).join(groups.toDF("id", "root"), "id", "left").select(F.col("id").alias(id_col), "n_shingles", F.coalesce("root", "id").alias("component_id"))
