"""Toxicity scores from FTRL-proximal logistic regression over hashed word patterns.

A text's features are its distinct words, word pairs and pairs with one word
between, hashed into a fixed number of weights.  FTRL-proximal gives each
weight its own learning rate and, by its L1 term, keeps only those that matter:
the model is a short list that every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.tokens import LETTER_BYTES, Words, distinct_per_text, mix, text_blocks

WEIGHT_BITS = 22
#: Labelled rows that one task fits on.
SHARD_ROWS = 12_000


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weight numbers of each text's words, pairs and skip pairs (with repeats), and their texts' bounds."""
    words = Words(data, offsets, LETTER_BYTES)
    h, owner = words.hashes, words.owners()
    numbers, owners = [h], [owner]
    for gap, factor in ((1, 0xA24BAED4963EE407), (2, 0x9FB21C651E98DF25)):
        same = owner[gap:] == owner[:-gap]
        numbers.append(mix(h[:-gap][same] * np.uint64(factor) + h[gap:][same]))
        owners.append(owner[gap:][same])
    numbers, owners = np.concatenate(numbers) >> np.uint64(64 - WEIGHT_BITS), np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return numbers[order].astype(np.int64), np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=len(offsets) - 1))])


def fit_ftrl(rows: list[np.ndarray], y: np.ndarray, alpha: float, beta: float, l1: float, l2: float, epochs: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Numbers and values of the weights that are not zero, and the intercept."""
    z, n = np.zeros(1 << WEIGHT_BITS), np.zeros(1 << WEIGHT_BITS)
    bias, seen = 0.0, 1.0

    def weights(at: np.ndarray) -> np.ndarray:
        active = np.abs(z[at]) > l1
        return np.where(active, (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            at = rows[k]
            w = weights(at)
            g = 1 / (1 + np.exp(-np.clip(bias + w.sum(), -30, 30))) - y[k]
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
            seen += g * g
            bias -= alpha / np.sqrt(seen) * g
    at = np.flatnonzero(np.abs(z) > l1)
    return at, weights(at), bias


def train(sample: DataFrame, alpha: float = 2.0, beta: float = 1.0, l1: float = 4.0, l2: float = 0.1, epochs: int = 4) -> tuple[np.ndarray, float]:
    """Fit on ``sample`` (``id``, ``text``, ``y``) in parallel shards and average their weights.

    An empty sample gives a model that scores every text one half.
    """

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for _, _, data, offsets in text_blocks(pa.array(frame["text"], pa.large_string())):
            numbers, bounds = distinct_per_text(*features(data, offsets))
            rows += [numbers[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        at, values, bias = fit_ftrl(rows, frame["y"].to_numpy(), alpha, beta, l1, l2, epochs)
        return pd.DataFrame({"at": np.append(at, -1), "value": np.append(values, bias)})

    shards = sample.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(-(-sample.count() // SHARD_ROWS) or 1)))
    parts = shards.groupBy("shard").applyInPandas(fit, "at long, value double")
    # At most 2 ** WEIGHT_BITS rows come back, and by the L1 term far fewer.
    rows = parts.groupBy("at").agg(F.sum("value").alias("sum"), F.count("*").alias("n")).toPandas()
    weights = np.zeros(1 << WEIGHT_BITS, np.float32)
    if not len(rows):
        return weights, 0.0
    bias = rows[rows["at"] == -1].iloc[0]
    rest = rows[rows["at"] >= 0]
    weights[rest["at"].to_numpy()] = rest["sum"] / bias["n"]
    return weights, float(bias["sum"] / bias["n"])


def score_texts(column: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    out = np.full(len(column), bias)
    for first, end, data, offsets in text_blocks(column):
        numbers, bounds = features(data, offsets)
        hit = weights[numbers] != 0
        owner = np.repeat(np.arange(end - first), np.diff(bounds))[hit]
        both = np.unique(owner << WEIGHT_BITS | numbers[hit])
        out[first:end] += np.bincount(both >> WEIGHT_BITS, weights[both & ((1 << WEIGHT_BITS) - 1)], end - first)
    return 1 / (1 + np.exp(-np.clip(out, -500, 500)))


def score(docs: DataFrame, model: tuple[np.ndarray, float], text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add ``score_col``: the probability that the whole text is toxic.  A NULL text counts as empty and scores the base rate."""
    weights, bias = model
    at = np.flatnonzero(weights)
    shared = docs.sparkSession.sparkContext.broadcast((at, weights[at], bias))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, values, bias = shared.value
        weights = np.zeros(1 << WEIGHT_BITS, np.float32)
        weights[at] = values
        for batch in batches:
            found = score_texts(batch.column(batch.num_columns - 1), weights, bias)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found)], [*batch.schema.names[:-1], score_col])

    rest = [F.col(f"`{c}`") for c in docs.columns if c != score_col]
    source = docs.select(*rest, F.col(f"`{text_col}`").cast("string").alias(score_col))
    return source.mapInArrow(run, docs.select(*rest, F.lit(0.0).alias(score_col)).schema)
