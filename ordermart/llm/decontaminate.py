"""Benchmark passages hidden in documents, found by SimHash over item-sized windows.

A window has as many shingles as a benchmark item.  Only windows that hold
enough benchmark shingles to be similar to any item are fingerprinted; that
count is exact, so nothing similar is passed over.  Fingerprints are compared
block by block: two of them within the radius must agree in some block up to a
few bits.  What comes near is decided by the weighted Jaccard similarity of the
shingles, each weighing as often as it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.memory import releasing
from ordermart.llm.tokens import LETTER_BYTES, SHINGLE_WORDS, Words, mix, shingles, text_blocks

#: Shingles at similarity 0.75 differ in 22 of 128 bits on average; 39 is four deviations more.
BLOCKS, BLOCK_BITS, RADIUS = 8, 16, 39
_FILTER_BITS = np.uint64(20)
#: Benchmark items that one pass over the documents looks for.
ITEMS_AT_ONCE = 20_000

_ONES = np.array([bin(x).count("1") for x in range(1 << BLOCK_BITS)], np.uint8)


def _signs(hashes: np.ndarray) -> np.ndarray:
    """128 pseudo-random signs per shingle."""
    two = np.stack([hashes, mix(hashes ^ np.uint64(0x5851F42D4C957F2D))], 1).astype("<u8")
    return np.unpackbits(two.view(np.uint8).reshape(len(hashes), 16), axis=1).astype(np.int32) * 2 - 1


def _fingerprints(sums: np.ndarray) -> np.ndarray:
    """Signs of the sums, as ``BLOCKS`` numbers a row."""
    return np.packbits(sums > 0, axis=1).view("<u2")


@dataclass
class Items:
    """Benchmark items ready to be looked for."""

    ids: np.ndarray
    shingles: list[np.ndarray]  # sorted, with repeats
    by_size: dict[int, tuple[np.ndarray, np.ndarray]]  # size: item numbers, fingerprints
    known: np.ndarray
    maybe: np.ndarray


def prepare(ids: list[int], texts: list[str]) -> Items:
    kept, found, prints = [], [], []
    for _, _, data, offsets in text_blocks(pa.array(texts, pa.string()), 1):
        h, _ = shingles(Words(data, offsets, LETTER_BYTES))
        found.append(np.sort(h))
        prints.append(_fingerprints(_signs(h).sum(0, keepdims=True))[0] if len(h) else None)
    kept = [k for k, h in enumerate(found) if len(h)]
    sizes = np.array([len(found[k]) for k in kept], int)
    by_size = {int(n): (np.array(kept)[sizes == n], np.array([prints[kept[j]] for j in np.flatnonzero(sizes == n)])) for n in np.unique(sizes)}
    known = np.unique(np.concatenate([found[k] for k in kept])) if kept else np.zeros(0, np.uint64)
    maybe = np.zeros(1 << int(_FILTER_BITS), bool)
    maybe[known >> (np.uint64(64) - _FILTER_BITS)] = True
    return Items(np.array(ids), found, by_size, known, maybe)


def weighted_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Of two bags of shingles."""
    values, n = np.unique(a, return_counts=True)
    others, m = np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(values, others, assume_unique=True, return_indices=True)
    both = np.minimum(n[i], m[j]).sum()
    return both / (len(a) + len(b) - both)


def _near(windows: np.ndarray, items: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (window, item) whose fingerprints differ in at most ``RADIUS`` bits."""
    step = max(1, (1 << 22) // max(1, len(items)))
    for low in range(0, len(windows), step):
        part = windows[low : low + step]
        close = np.zeros((len(part), len(items)), bool)
        for k in range(BLOCKS):
            values, at = np.unique(part[:, k], return_inverse=True)
            close |= (_ONES[values[:, None] ^ items[None, :, k]] <= RADIUS // BLOCKS)[at]
        i, j = np.nonzero(close)
        apart = _ONES[part[i] ^ items[j]].sum(1, dtype=np.int32)
        yield i[apart <= RADIUS] + low, j[apart <= RADIUS]


def search(h: np.ndarray, items: Items, threshold: float, hit: np.ndarray) -> dict[int, tuple[float, int, int]]:
    """Best window of one text per similar item: item number -> similarity, first shingle, shingles."""
    best: dict[int, tuple[float, int, int]] = {}
    hits = np.concatenate([[0], np.cumsum(hit)])
    sums = None
    for size, (numbers, prints) in items.by_size.items():
        width = min(size, len(h))
        least = threshold / (1 + threshold) * (size + width) - 1e-9
        starts = np.flatnonzero(hits[width:] - hits[:-width] >= least)
        if width < threshold * size - 1e-9 or not len(starts):
            continue
        if sums is None:
            sums = np.concatenate([np.zeros((1, 128), np.int32), np.cumsum(_signs(h), 0, dtype=np.int32)])
        for windows, near in _near(_fingerprints(sums[starts + width] - sums[starts]), prints):
            for w, j in zip(starts[windows].tolist(), numbers[near].tolist(), strict=True):
                if best.get(j, (0,))[0] < 1 and (alike := weighted_jaccard(h[w : w + width], items.shingles[j])) >= max(threshold, best.get(j, (0,))[0] + 1e-12):
                    best[j] = (alike, w, width)
    return best


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", threshold: float = 0.75) -> DataFrame:
    """Documents that hold a passage like a benchmark item.

    Shingles are runs of five words of letters and digits, ``A-Z`` lower-cased.
    Returns one row per document and item: the document's id, the item's id,
    ``similarity`` (at least ``threshold``), ``first_word`` and ``n_words`` of
    the best window (the first of equals).  A text shorter than an item is one
    window.  An item of fewer than five words matches only a text that consists
    of just these words.  NULL or empty texts and items match nothing; repeated
    rows count once.  Ids are integers; rows with a NULL id are left out.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(f"`{item_col}`").cast("long").alias("id"), F.col(f"`{item_text_col}`").cast("string").alias("text")).where("id is not null and text is not null").distinct()
    passes = max(1, -(-items.count() // ITEMS_AT_ONCE))
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text")).where("id is not null")
    schema = f"`{id_col}` long, `{item_col}` long, similarity double, first_word int, n_words int"
    found = None
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == k).orderBy("id", "text").collect()
        shared = spark.sparkContext.broadcast(prepare([r.id for r in rows], [r.text for r in rows]))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            smallest = min(index.by_size, default=0) * threshold * 2 / (1 + threshold) * threshold - 1e-9
            for batch in batches:
                ids, out = batch.column(0), []
                for first, _, data, offsets in text_blocks(batch.column(1)):
                    words = Words(data, offsets, LETTER_BYTES)
                    h, bounds = shingles(words)
                    hit = index.maybe[h >> (np.uint64(64) - _FILTER_BITS)]
                    at = np.flatnonzero(hit)
                    if len(at):
                        place = np.minimum(np.searchsorted(index.known, h[at]), len(index.known) - 1)
                        hit[at] = index.known[place] == h[at]
                    total = np.concatenate([[0], np.cumsum(hit)])
                    many = total[bounds[1:]] - total[bounds[:-1]]
                    for i in np.flatnonzero((many > 0) & (many >= smallest)).tolist():
                        a, b = bounds[i], bounds[i + 1]
                        for j, (alike, start, width) in search(h[a:b], index, threshold, hit[a:b]).items():
                            out.append((ids[first + i].as_py(), int(index.ids[j]), float(alike), start, min(width + SHINGLE_WORDS - 1, int(words.counts[i]))))
                if out:
                    kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32())
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out, strict=True), kinds, strict=True)], [id_col, item_col, "similarity", "first_word", "n_words"])

        part = texts.mapInArrow(releasing(run), schema)
        found = part if found is None else found.union(part)
    return found.distinct()
