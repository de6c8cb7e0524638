"""Quality scores from random-indexing vectors and a small neural network.

Every text is read as two streams of symbols: its words, and the *forms* of
its words (which kinds of characters they mix, and whether a word repeats the
one before).  Random indexing gives each symbol the sum of fixed random vectors
of its neighbours.  A text's pooled vectors go through a two-layer network
whose output a temperature calibrates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.memory import releasing
from ordermart.llm.tokens import Words, mix, text_blocks

SYMBOL_BITS = 14
SYMBOLS = 1 << SYMBOL_BITS
SIZE = 32
HIDDEN = 24


def _form_values() -> np.ndarray:
    """A random number per kind of byte: capital, other letter, digit, or the punctuation mark itself."""
    kinds = np.arange(256)
    kinds[ord("A") : ord("Z") + 1] = ord("A")
    kinds[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = ord("a")
    kinds[ord("0") : ord("9") + 1] = ord("0")
    return np.random.default_rng(11).integers(1, 1 << 62, 256, dtype=np.uint64)[kinds]


_FORMS = _form_values()
#: Fixed random directions of the symbols, sparse: about a quarter of the entries are not zero.
_DIRECTIONS = np.random.default_rng(13).choice(np.array([-1, 0, 0, 0, 0, 0, 0, 1], np.float32), (SYMBOLS, SIZE))


def symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word symbols and form symbols of a block in text order, and the texts' bounds."""
    words = Words(data, offsets)
    kind = _FORMS.take(data)
    change = np.ones(len(data), bool)
    change[1:] = kind[1:] != kind[:-1]
    change[words.starts] = True
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(np.where(change, kind, np.uint64(0)))])
    form = total[words.ends] - total[words.starts]
    again = np.zeros(len(form), bool)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    form = mix(form + again.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    shift = np.uint64(64 - SYMBOL_BITS)
    return (words.hashes >> shift).astype(np.int32), (form >> shift).astype(np.int32), words.bounds


def context_sums(column: pa.Array) -> np.ndarray:
    """Per symbol (words, then forms) the sum of its neighbours' directions in these texts."""
    sums = np.zeros((2 * SYMBOLS, SIZE), np.float64)
    for _, _, data, offsets in text_blocks(column):
        word, form, bounds = symbols(data, offsets)
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        for at, stream in ((0, word), (SYMBOLS, form)):
            for gap in (1, 2):
                same = owner[gap:] == owner[:-gap]
                for left, right in ((stream[:-gap][same], form[gap:][same]), (stream[gap:][same], form[:-gap][same])):
                    # How often each pair of symbols meets, then one product per distinct pair.
                    pairs, times = np.unique(left.astype(np.int64) << SYMBOL_BITS | right, return_counts=True)
                    left, right = pairs >> SYMBOL_BITS, pairs & (SYMBOLS - 1)
                    first = np.flatnonzero(np.diff(left, prepend=-1))
                    if len(first):
                        sums[at + left[first]] += np.add.reduceat(_DIRECTIONS[right] * times[:, None], first)
    return sums


def unit_vectors(sums: np.ndarray) -> np.ndarray:
    return (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector, mean and spread of form vectors, and log length of every text."""
    out = np.zeros((len(column), 3 * SIZE + 1), np.float32)
    for first, end, data, offsets in text_blocks(column):
        word, form, bounds = symbols(data, offsets)
        filled = np.flatnonzero(np.diff(bounds))
        if not len(filled):
            continue
        counts = np.diff(bounds)[filled, None]
        begins = bounds[:-1][filled]
        rows = first + filled
        out[rows, :SIZE] = np.add.reduceat(vectors[word], begins) / counts
        found = vectors[SYMBOLS + form]
        mean = np.add.reduceat(found, begins) / counts
        out[rows, SIZE : 2 * SIZE] = mean
        out[rows, 2 * SIZE : 3 * SIZE] = np.sqrt(np.maximum(np.add.reduceat(found * found, begins) / counts - mean * mean, 0))
        out[rows, -1] = np.log1p(counts[:, 0]) / 10
    return out


def fit_network(x: np.ndarray, y: np.ndarray, epochs: int = 60, rate: float = 0.01, decay: float = 1e-4) -> dict[str, np.ndarray]:
    """Two layers trained by Adam; every eighth row is kept out to choose the temperature."""
    rng = np.random.default_rng(17)
    mean, spread = x.mean(0), x.std(0) + 1e-3
    x = (x - mean) / spread
    aside = np.arange(len(x)) % 8 == 7 if len(x) >= 64 else np.zeros(len(x), bool)
    held_x, held_y, x, y = x[aside], y[aside], x[~aside], y[~aside]
    w = {"a": rng.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], HIDDEN)), "b": np.zeros(HIDDEN), "c": rng.normal(0, 1 / np.sqrt(HIDDEN), HIDDEN), "d": np.zeros(1)}
    m, v, step = ({k: np.zeros_like(p) for k, p in w.items()} for _ in range(2)), None, 0
    m, v = m
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in np.array_split(order, -(-len(x) // 128)):
            h = np.tanh(x[at] @ w["a"] + w["b"])
            g = (1 / (1 + np.exp(-np.clip(h @ w["c"] + w["d"], -30, 30))) - y[at]) / len(at)
            back = np.outer(g, w["c"]) * (1 - h * h)
            grads = {"a": x[at].T @ back + decay * w["a"], "b": back.sum(0), "c": h.T @ g + decay * w["c"], "d": g.sum(keepdims=True)}
            step += 1
            for k, grad in grads.items():
                m[k] = 0.9 * m[k] + 0.1 * grad
                v[k] = 0.999 * v[k] + 0.001 * grad * grad
                w[k] = w[k] - rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)
    model = {**w, "mean": mean, "spread": spread, "temperature": np.ones(1)}
    if len(held_x):
        logits = np.tanh(held_x @ w["a"] + w["b"]) @ w["c"] + w["d"]
        scales = np.geomspace(0.25, 8, 60)
        losses = [np.mean(np.logaddexp(0, -np.where(held_y == 1, logits, -logits) / t)) for t in scales]
        model["temperature"] = scales[[int(np.argmin(losses))]]
    return model


def network_scores(x: np.ndarray, model: dict[str, np.ndarray]) -> np.ndarray:
    logits = np.tanh((x - model["mean"]) / model["spread"] @ model["a"] + model["b"]) @ model["c"] + model["d"]
    return 1 / (1 + np.exp(-np.clip(logits / model["temperature"], -500, 500)))


def train(sample: DataFrame, texts: DataFrame | None = None) -> tuple[np.ndarray, dict[str, np.ndarray] | None]:
    """Symbol vectors from column ``text`` of ``texts``, and a network from ``sample`` (``id``, ``text``, ``y``; of bounded size).

    The vectors need no labels and are summed over all ``texts`` in parallel
    (default: the sample's).  Without rows there is
    no network, and every text scores one half.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2 * SYMBOLS, SIZE))
        for batch in batches:
            sums += context_sums(batch.column(0))
        used = np.flatnonzero(np.abs(sums).sum(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(sums[used]), pa.list_(pa.float64()))], ["symbol", "sums"])

    texts = sample if texts is None else texts
    parts = texts.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).mapInArrow(releasing(gather), "symbol long, sums array<double>")
    columns = [F.sum(F.col("sums")[k]).alias(f"s{k}") for k in range(SIZE)]
    table = parts.groupBy("symbol").agg(*columns).toPandas()  # at most 2 * SYMBOLS rows
    sums = np.zeros((2 * SYMBOLS, SIZE))
    sums[table["symbol"].to_numpy(np.int64)] = table.drop(columns="symbol").to_numpy()
    vectors = unit_vectors(sums)
    shared = sample.sparkSession.sparkContext.broadcast(vectors)

    def pool(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"id": frame["id"], "y": frame["y"], "x": list(pooled(pa.array(frame["text"], pa.large_string()), shared.value))})

    # The sample is bounded, and so are its pooled vectors (97 numbers a row).
    rows = sample.mapInPandas(releasing(pool), "id long, y int, x array<float>").toPandas().sort_values("id")
    if not len(rows):
        return vectors, None
    return vectors, fit_network(np.array(rows["x"].tolist(), np.float64), rows["y"].to_numpy(np.float64))


def score(docs: DataFrame, model: tuple[np.ndarray, dict[str, np.ndarray] | None], text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add ``score_col``: the probability that the whole text is of good quality.  A NULL text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, network = shared.value
        for batch in batches:
            x = pooled(batch.column(batch.num_columns - 1), vectors)
            found = network_scores(x, network) if network else np.full(len(x), 0.5)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.float64())], [*batch.schema.names[:-1], score_col])

    rest = [F.col(f"`{c}`") for c in docs.columns if c != score_col]
    source = docs.select(*rest, F.col(f"`{text_col}`").cast("string").alias(score_col))
    return source.mapInArrow(releasing(run), docs.select(*rest, F.lit(0.0).alias(score_col)).schema)
