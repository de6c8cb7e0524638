"""Stretches of text that repeat themselves: the same words over and over.

A run is a maximal stretch of words with a smallest period, such as ``a b a b a b``.
Runs are searched at doubling scales.  At each scale the text is cut into blocks,
and every block looks for itself at the distances of that scale: the sum of
squared differences between the block and the words at each distance is one
convolution, computed exactly with a number-theoretic transform.  A sum of zero
seeds a period, and the seed is extended word by word as far as the period holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Fewest words of a run; a run also holds its period at least twice.
LEAST_WORDS = 12

#: A prime of the form 15 * 2**27 + 1, and a generator of its multiplicative group:
#: it has roots of unity for every length that a text can need.
PRIME, GENERATOR = 15 * 2**27 + 1, 31
_P = np.uint64(PRIME)
_BATCH = 1 << 17


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    whole = a * b
    return whole - whole // _P * _P


def _total(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    whole = a + b
    return np.minimum(whole, whole - _P)  # below the prime the difference wraps to a huge number


@lru_cache(maxsize=64)
def _roots(half: int, inverse: bool) -> np.ndarray:
    """Powers 0 to ``half`` - 1 of a root of unity of order ``2 * half``."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < half:
        powers = np.concatenate([powers, _product(powers, np.uint64(pow(root, len(powers), PRIME)))])
    return powers


def _transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of every row, its result in bit-reversed order."""
    half = rows.shape[1] // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([_total(low, high), _product(_total(low, _P - high), _roots(half, False))], axis=2)
        half //= 2
    return rows.reshape(len(rows), -1)


def _transform_back(rows: np.ndarray) -> np.ndarray:
    """The inverse of :func:`_transform`."""
    size, half = rows.shape[1], 1
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        low, high = pairs[:, :, 0], _product(pairs[:, :, 1], _roots(half, True))
        rows = np.stack([_total(low, high), _total(low, _P - high)], axis=2)
        half *= 2
    return _product(rows.reshape(len(rows), size), np.uint64(pow(size, -1, PRIME)))


def block_repeats(codes: np.ndarray, blocks: np.ndarray, size: int, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks of ``size`` words occur again ``first`` to ``last`` words later: (block starts, distances).

    Sums are exact modulo the prime, so every occurrence is found; the rare sum
    that is a multiple of the prime is left to the caller's comparison.
    """
    span = last - first + size
    length = 1 << (span + size - 2).bit_length()
    found_at, found_by = [], []
    for part in np.array_split(blocks, -(-len(blocks) * length // _BATCH) or 1):
        block = codes[part[:, None] + np.arange(size)]
        after = codes.take(part[:, None] + first + np.arange(span), mode="clip")
        padded = np.zeros((2, len(part), length), np.uint64)
        padded[0, :, :size], padded[1, :, :span] = block[:, ::-1], after
        cross = _transform_back(_product(_transform(padded[0]), _transform(padded[1])))[:, size - 1 : span]
        squares = np.zeros((len(part), span + 1), np.uint64)
        np.cumsum(_product(after, after), axis=1, out=squares[:, 1:])
        squares = squares[:, size:] - squares[:, :-size] + _product(block, block).sum(1, dtype=np.uint64)[:, None]
        at, by = np.nonzero((squares + 2 * (_P - cross)) % _P == 0)
        found_at.append(part[at])
        found_by.append(by + first)
    at, by = np.concatenate(found_at), np.concatenate(found_by)
    inside = at + by + size <= len(codes)
    return at[inside], by[inside]


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements two views of equal length share, comparing ever longer pieces."""
    at, step = 0, 64
    while at < len(a):
        differ = a[at : at + step] != b[at : at + step]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, step * 2
    return len(a)


@lru_cache(maxsize=4096)
def _prime_factors(n: int) -> tuple[int, ...]:
    factors, k = [], 2
    while k * k <= n:
        if n % k == 0:
            factors.append(k)
            while n % k == 0:
                n //= k
        k += 1
    return (*factors, n) if n > 1 else tuple(factors)


def find_runs(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of a sequence as (start, length, smallest period), ordered by start and period."""
    n, runs = len(codes), []
    if n < LEAST_WORDS:
        return runs
    order = np.argsort(codes, kind="stable")
    again = np.full(n, n)
    again[order[:-1]] = np.where(codes[order[1:]] == codes[order[:-1]], np.diff(order), n)
    codes = codes.astype(np.uint64)
    size, reach = 1, again
    while True:
        # A run with a period from 2 * size - 1 to 4 * size - 2 holds a whole aligned block that recurs in it.
        size *= 2
        reach = np.maximum(reach[: len(reach) // 2 * 2 : 2], reach[1::2])
        first, last = 1 if size == 2 else 2 * size - 1, 4 * size - 2
        if 2 * first > n:
            return sorted(runs, key=lambda r: (r[0], r[2]))
        # Only a block whose every word comes again within reach can recur there.
        blocks = np.flatnonzero(reach <= last) * size
        known = sorted((s, s + length) for s, length, period in runs if period <= size)
        if known and len(blocks):
            # Two periods in so long a stretch have a common one, so inside a known run is nothing new.
            begins, ends = np.array(known).T
            place = np.searchsorted(begins, blocks, side="right")
            covered = np.concatenate([[0], np.maximum.accumulate(ends)])[place]
            blocks = blocks[covered < np.minimum(n, blocks + last + size)]
        if not len(blocks):
            continue
        at, by = block_repeats(codes, blocks, size, first, last)
        order = np.lexsort((at, by))
        at, by = at[order], by[order]
        k = 0
        while k < len(at):
            start, period = int(at[k]), int(by[k])
            forth = _agreement(codes[start : n - period], codes[start + period :])
            if forth < size:
                k += 1
                continue
            back = _agreement(codes[:start][::-1], codes[period : start + period][::-1])
            end, start = start + forth, start - back
            length = end - start + period
            if length >= max(LEAST_WORDS, 2 * period) and not any(
                np.array_equal(codes[start : start + period], codes[start + period // f : start + period // f + period]) for f in _prime_factors(period)
            ):
                runs.append((start, length, period))
            # Later seeds of this distance up to the end belong to the same stretch.
            k = int(np.searchsorted(by, period, side="right")) if end >= n - period else k + int(np.searchsorted(at[k : np.searchsorted(by, period, side="right")], end))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that only repeat: of every run its first period stays."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def periodic_runs(docs: DataFrame, text_col: str = "text", runs_col: str = "runs", collapsed_col: str = "collapsed") -> DataFrame:
    """Add the periodic runs of every whole text, and the text with each run cut to its first period.

    Words end at ASCII white space and are compared exactly.  A run has ``start``
    (word number from 0), ``length`` and ``period`` in words.  ``collapsed_col``
    holds the words that stay, joined by single spaces.  A NULL text counts as
    empty: it has no runs and an empty collapsed text.  All other columns stay;
    the two new ones replace columns of the same names.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts, done = [], [], 0
            for row, text in enumerate(batch.column(batch.num_columns - 1), 1):
                words = (text.as_py() or b"").split()
                numbers: dict[bytes, int] = {}
                runs = find_runs(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words)))
                found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                texts.append(b" ".join(collapse(words, runs)).decode())
                if row == batch.num_rows or row - done == 1000:
                    rest = batch.slice(done, row - done).columns[:-1]
                    yield pa.RecordBatch.from_arrays([*rest, pa.array(found, _RUNS), pa.array(texts, pa.string())], [*batch.schema.names[:-1], runs_col, collapsed_col])
                    found, texts, done = [], [], row

    rest = [F.col(f"`{c}`") for c in docs.columns if c not in (runs_col, collapsed_col)]
    source = docs.select(*rest, F.col(f"`{text_col}`").cast("string").cast("binary").alias(collapsed_col))
    none = F.array().cast("array<struct<start:bigint,length:bigint,period:bigint>>")
    return source.mapInArrow(run, docs.select(*rest, none.alias(runs_col), F.lit("").alias(collapsed_col)).schema)


def longest_run(runs: str) -> Column:
    """The run with most words; of equally long ones the first, then the one with the smallest period."""
    ranked = F.transform(runs, lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run")))
    return F.array_max(ranked)["run"]
