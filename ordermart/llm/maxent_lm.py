"""Language-model scores of texts from a hashed maximum-entropy model.

Words are the leaves of a binary tree, frequent ones near its root.  The chance
of a word is that of the turns on the way to it, each a logistic model over
hashed features of the true words around: the word before, the two before, and
two skip features.  The most frequent words have a Huffman tree, which starts
as their counts.  All others share one of its leaves, under which the bits of a
word's hash are the turns; few words share a way, and within it a word's chance
follows its count.  Every training text is counted and fitted.

Tasks fit all weights on their own share of the texts and send them to be
combined.  The weights grow as the fourth root of the training tokens and a
task's share grows with the weights, so what is sent grows like the tokens.  Up
to 2^34 tokens one pass fits the model.  Larger models would fill a task's
memory: as each turn has a model of its own, turns are then dealt into parts
that are fitted and applied one after the other.  Counts of the most frequent
words are broadcast, those of the rest are joined, so the vocabulary may grow
without bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.store import stored
from ordermart.llm.tokens import Words, mix, text_blocks

#: Words whose counts every task holds (12 bytes each); the others are joined.
HEAD_WORDS = 1 << 19
#: Logarithms of the weights of a model at least, and of those held at a time.
LEAST_BITS, PART_BITS = 22, 24
#: Training tokens that one task fits for each weight it sends (about), and tasks at least.
TOKENS_PER_WEIGHT, LEAST_SHARDS = 1.25, 4
#: Weights that travel as one row.
CHUNK = 1 << 14
END = np.uint64(0x9E3779B97F4A7C15)


def token_stream(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a block's tokens, each text's words and then its end, and the texts' bounds."""
    words = Words(data, offsets)
    bounds = words.bounds + np.arange(len(words.bounds))
    stream = np.full(bounds[-1], END)
    inner = np.ones(len(stream), bool)
    inner[bounds[1:] - 1] = False
    stream[inner] = words.hashes
    return stream, bounds


class HeadWords:
    """Finds words among the most frequent by direct look-up in a few sparse tables."""

    def __init__(self, hashes: np.ndarray):
        self.hashes, self.tables = hashes, []
        left = np.arange(len(hashes), dtype=np.int32)
        bits = max(4, int(len(hashes)).bit_length() + 2)
        while len(left):
            shift = np.uint64(len(self.tables) * 7 % (64 - bits))
            table = np.full(1 << bits, -1, np.int32)
            slots = (hashes[left] >> shift) & np.uint64((1 << bits) - 1)
            table[slots] = left
            self.tables.append((shift, np.uint64((1 << bits) - 1), table))
            left = left[table[slots] != left]

    def find(self, words: np.ndarray) -> np.ndarray:
        """Each word's place by frequency, or -1."""
        out = np.full(len(words), -1, np.int32)
        at = np.arange(len(words))
        for shift, mask, table in self.tables:
            found = table[(words[at] >> shift) & mask]
            right = (found >= 0) & (self.hashes[found] == words[at])
            out[at[right]] = found[right]
            at = at[~right & (found >= 0)]
        return out


def context_keys(stream: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """32-bit hashes of each token's features (4 x tokens), made of the words themselves."""
    since = np.arange(len(stream)) - np.repeat(bounds[:-1], np.diff(bounds))
    before = []
    for gap in (1, 2, 3):
        p = np.zeros(len(stream), np.uint64)
        p[gap:] = np.where(since[gap:] >= gap, stream[:-gap], np.uint64(0))
        before.append(p)
    one, two, three = before
    keys = [one + np.uint64(1), mix(one + np.uint64(2)) + two, two + np.uint64(3), three + np.uint64(4)]
    return np.stack([(mix(k) >> np.uint64(32)).astype(np.uint32) for k in keys])


def huffman(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tree of leaves with these weights: twice the parent plus the side of every node, and the log-odds of side 1 of every inner node.

    Leaves come first, the root is last and has -1.
    """
    n = len(weights)
    order = np.argsort(weights, kind="stable")
    leaves, names = [*weights[order].tolist(), float("inf"), float("inf")], order.tolist()
    inner, up, odds = [], np.full(2 * n - 1, -1, np.int32), np.zeros(n - 1, np.float32)
    i = j = 0
    pairs = []
    for _ in range(n - 1):
        two = []
        for _ in range(2):
            if j >= len(inner) or leaves[i] <= inner[j]:
                two.append((names[i], leaves[i]))
                i += 1
            else:
                two.append((n + j, inner[j]))
                j += 1
        inner.append(two[0][1] + two[1][1])
        pairs.append((two[0][0], two[1][0], two[0][1], two[1][1]))
    if pairs:
        left, right, lighter, heavier = map(np.array, zip(*pairs, strict=True))
        parents = np.arange(n, 2 * n - 1)
        up[left], up[right] = 2 * parents, 2 * parents + 1
        odds = np.log(heavier / lighter).astype(np.float32)
    return up, odds


class MaxEnt:
    """The turns of one part; starts as the distribution of ``counts`` (most frequent first) and ``rest``.

    ``depth`` is the number of hash bits that lead to a word outside ``counts``,
    ``bits`` the logarithm of the number of ``weights``.
    """

    def __init__(self, counts: np.ndarray, rest: float, depth: int, bits: int, parts: int = 1):
        self.up, self.odds = huffman(np.append(counts, rest).astype(float))
        self.others, self.depth, self.part, self.parts = len(counts), depth, 0, parts
        self.size, self.shift, self.weights = 1 << bits, np.uint32(32 - bits), None
        self.keys = self._tree_keys()

    def with_part(self, part: int, weights: np.ndarray | None = None) -> MaxEnt:
        other = copy(self)
        other.part, other.weights = part, weights
        return other

    def _own(self, *turns: np.ndarray) -> tuple[np.ndarray, ...]:
        if self.parts == 1:
            return turns
        own = (turns[1] ^ (turns[1] >> np.uint32(15))) % np.uint32(self.parts) == self.part
        return tuple(x[own] for x in turns)

    def _near(self, tops: np.ndarray, inside: np.ndarray) -> np.ndarray:
        """Keys of turns whose weights lie side by side: all below one top, told apart by ``inside`` (under 16)."""
        low = np.uint32(15) << self.shift
        return ((mix(tops) >> np.uint64(32)).astype(np.uint32) & ~low) | (inside.astype(np.uint32) << self.shift)

    def _tree_keys(self) -> np.ndarray:
        """The key of every inner node; four levels of the tree make up one neighbourhood."""
        own = self.up[self.others + 1 :]
        depth, up = np.zeros(len(own), np.int32), own
        while (up >= 0).any():
            depth += up >= 0
            up = np.where(up >= 0, self.up[up >> 1], -1)
        below = depth % 4
        top, inside = np.arange(len(own)), 1 << below
        for level in range(3):
            climbs = below > level
            inside += np.where(climbs, (own[top] & 1) << level, 0)
            top = np.where(climbs, (own[top] >> 1) - self.others - 1, top)
        return self._near(top.astype(np.uint64) + np.uint64(1), inside)

    def _tree_turns(self, places: np.ndarray) -> tuple[np.ndarray, ...]:
        """Token, key, side and starting log-odds of all turns in the Huffman tree."""
        at, up, found = np.arange(len(places)), self.up[np.where(places < 0, self.others, places)], []
        while True:
            inside = np.flatnonzero(up >= 0)
            if len(inside) < len(up):
                at, up = at.take(inside), up.take(inside)
            if not len(at):
                break
            found.append((at, up))
            up = self.up.take(up >> 1)
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.uint32), np.zeros(0, bool), np.zeros(0, np.float32)
        at, up = (np.concatenate(x) for x in zip(*found, strict=True))
        inner = (up >> 1) - self.others - 1
        return self._own(at, self.keys.take(inner), (up & 1).astype(bool), self.odds.take(inner))

    def _bit_turns(self, places: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, ...]:
        """The same of the turns by hash bits, which lead to words outside the tree."""
        far = np.flatnonzero(places < 0)
        level = np.arange(self.depth, dtype=np.uint64)[:, None]
        way = words[far] >> (np.uint64(63) - level)
        below = level % np.uint64(4)
        inside = (np.uint64(1) << below) + ((way >> np.uint64(1)) & ((np.uint64(1) << below) - np.uint64(1)))
        key = self._near((way >> (below + np.uint64(1))) + ((level - below + np.uint64(1)) << np.uint64(56)), inside)
        return self._own(np.tile(far, self.depth), key.ravel(), (way & np.uint64(1)).astype(bool).ravel(), np.zeros(key.size, np.float32))

    def log_chances(self, places: np.ndarray, stream: np.ndarray, bounds: np.ndarray, step: int = 4096) -> tuple[np.ndarray, np.ndarray]:
        """Natural log-probability of every token's turns: those in the tree, and those by hash bits."""
        keys, out = context_keys(stream, bounds), np.zeros((2, len(places)))
        for low in range(0, len(places), step):
            part = slice(low, low + step)
            for sums, (at, key, side, z) in zip(out, (self._tree_turns(places[part]), self._bit_turns(places[part], stream[part])), strict=True):
                for k in keys:
                    z += self.weights.take((k[part].take(at) ^ key) >> self.shift)
                sums[part] = np.bincount(at, _log_chance(z, side), len(places[part]))
        return out[0], out[1]

    def fit(self, state: np.ndarray, places: np.ndarray, stream: np.ndarray, bounds: np.ndarray, rate: float = 0.15, step: int = 2048) -> None:
        """One pass of Adagrad over the tokens, in steps of random order.

        ``state`` has the weights as real and their sums of squares as imaginary parts, so each is found once.
        """
        keys = context_keys(stream, bounds)
        order, seen = np.random.default_rng(3).permutation(len(places)), np.zeros(1 << 16, np.float32)
        for low in range(0, len(order), step):
            chosen = order[low : low + step]
            turns = self._tree_turns(places[chosen]), self._bit_turns(places[chosen], stream[chosen])
            at, key, side, z = (np.concatenate(x) for x in zip(*turns, strict=True))
            rows = [((k[chosen].take(at) ^ key) >> self.shift).astype(np.int64) for k in keys]
            before = [state.take(r) for r in rows]
            for x in before:
                z += x.real
            g = 1 / (1 + np.exp(-z)) - side
            change = np.empty(len(g), np.complex64)
            change.imag = g * g
            for k, r, x in zip(keys, rows, before, strict=True):
                # Tokens of one step that share a feature move its weights together by ``rate`` at most.
                slots = k[chosen] >> np.uint32(16)
                np.add.at(seen, slots, np.float32(1))
                alike = seen.take(slots).take(at) * g
                seen[slots] = 0
                change.real = -rate * g / np.sqrt(x.imag + alike * alike)
                np.add.at(state, r, change)


def _log_chance(z: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Logarithm of the logistic chance of ``side`` at log-odds ``z``."""
    z = np.where(side, z, -z)
    return np.minimum(z, 0) - np.log1p(np.exp(-np.abs(z)))


def count_tokens(texts: DataFrame) -> DataFrame:
    """``word`` (hash) and ``n`` of every token in column ``text``; each task adds up its own first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            streams = [np.unique(token_stream(data, offsets)[0], return_counts=True) for _, _, data, offsets in text_blocks(batch.column(0))]
            if streams:
                words, n = (np.concatenate(x) for x in zip(*streams, strict=True))
                words, at = np.unique(words, return_inverse=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(np.bincount(at, n).astype(np.int64))], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def model_size(tokens: int) -> tuple[int, int]:
    """Logarithm of the number of weights in a part, and the number of parts, for so many training tokens."""
    bits = LEAST_BITS + max(0, tokens.bit_length() - 1 - LEAST_BITS) // 4
    return min(bits, PART_BITS), 1 << max(0, bits - PART_BITS)


def shard_count(tokens: int) -> int:
    """Tasks that share the fitting of so many training tokens."""
    bits, parts = model_size(tokens)
    return max(LEAST_SHARDS, ceil(tokens / (TOKENS_PER_WEIGHT * (parts << bits))))


def _combined(table: pa.Table) -> pa.Table:
    """The shards' weights combined as normal distributions that share one prior.

    What many shards know well is averaged; what each has seen a little of adds up.
    """
    weights, sure = (np.stack([np.frombuffer(x, np.float16) for x in table.column(c).to_pylist()]).astype(np.float32) for c in ("weights", "sure"))
    sure *= sure
    mean = (weights * (1 + sure)).sum(0) / (1 + sure.sum(0))
    return pa.table({"row": table.column("row")[:1], "weights": pa.array([mean.astype(np.float16).tobytes()], pa.binary())})


def _fit_weights(texts: DataFrame, head: np.ndarray, model: MaxEnt, tokens: int) -> np.ndarray:
    """Weights of ``model`` after one pass over all ``texts``, in parallel shards whose weights are combined."""
    shared = texts.sparkSession.sparkContext.broadcast((head, model))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, model = shared.value
        words, state = HeadWords(hashes), np.full(model.size, 1j, np.complex64)
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column(0)):
                stream, bounds = token_stream(data, offsets)
                model.fit(state, words.find(stream), stream, bounds)
        for low in range(0, model.size, 64 * CHUNK):
            part = state[low : low + 64 * CHUNK].reshape(-1, CHUNK)
            used = np.flatnonzero((part.imag > 1).any(1))
            both = [pa.array([x.tobytes() for x in values[used].astype(np.float16)], pa.binary()) for values in (part.real, np.sqrt(part.imag - 1))]
            yield pa.RecordBatch.from_arrays([pa.array(used + low // CHUNK), *both], ["row", "weights", "sure"])

    shards = texts.select("text").coalesce(shard_count(tokens)).mapInArrow(fit, "row long, weights binary, sure binary")
    rows = shards.groupBy("row").applyInArrow(_combined, "row long, weights binary").toArrow()  # one part of the model
    weights = np.zeros((model.size // CHUNK, CHUNK), np.float16)
    for row, values in zip(rows.column("row").to_pylist(), rows.column("weights"), strict=True):
        weights[row] = np.frombuffer(values.as_buffer(), np.float16)
    shared.destroy()
    return weights.ravel()


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10-probabilities of whole texts, learning from the rows where ``training`` holds.

    Tokens are words between ASCII white space, ``A-Z`` lower-cased, and one end
    per text; a NULL text is empty.  Returns one row per id: ``n_tokens``,
    ``n_known`` (tokens met in training), ``train_tokens``, ``base_score`` (the
    add-one unigram model) and ``score`` (this model; like the other it spreads
    one over all training tokens and one unknown).  Rows with a NULL id teach
    but are not returned.  Ids are integers and should not repeat: rows that
    share one are added up.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("teaches"))
    counts = stored(count_tokens(texts.where("teaches")), "words")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(HEAD_WORDS).toArrow()
    head, head_counts = top.column("word").to_numpy().view(np.uint64), top.column("n").to_numpy()
    others, other_words = total.n - int(head_counts.sum()), total.v - len(head)
    depth = max(1, other_words.bit_length() - 3)  # some eight words share a way, so hardly any way is empty
    bits, parts = model_size(total.n)
    model = MaxEnt(head_counts, others + 1.0, depth, bits, parts)
    every, rest = np.log10(total.n + total.v + 1), np.log10(others + other_words + 1)

    def scores(part: int) -> DataFrame:
        weights = _fit_weights(texts.where("teaches"), head, model.with_part(part), total.n)
        shared = spark.sparkContext.broadcast((head, head_counts, model.with_part(part, weights)))

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hashes, counts, model = shared.value
            model = model.with_part(part, model.weights.astype(np.float32))
            words, logs = HeadWords(hashes), np.log10(np.append(counts, 0) + 1.0)  # place -1 is the last
            for batch in batches:
                for first, end, data, offsets in text_blocks(batch.column(1)):
                    stream, bounds = token_stream(data, offsets)
                    places = words.find(stream)
                    begins, sizes, far = bounds[:-1], np.diff(bounds), places < 0
                    tree, by_bits = (x / np.log(10) for x in model.log_chances(places, stream, bounds))
                    lists = np.concatenate([[0], np.cumsum(np.add.reduceat(far, begins, dtype=np.int64))]).astype(np.int32)
                    rare = pa.StructArray.from_arrays([pa.array(stream[far].view(np.int64)), pa.array(by_bits[far])], ["word", "way"])
                    sums = [sizes, sizes - np.diff(lists), np.add.reduceat(logs[places], begins) - sizes * every, -rest * np.diff(lists)]
                    if part:  # what does not depend on weights counts once
                        sums = [np.zeros_like(x) for x in sums]
                    sums[3] = sums[3] + np.add.reduceat(tree, begins)
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), *map(pa.array, sums), pa.ListArray.from_arrays(pa.array(lists), rare)], ["id", "n_tokens", "n_known", "base_score", "score", "rare"])

        found = texts.where("id is not null").select("id", "text").mapInArrow(score, "id long, n_tokens long, n_known long, base_score double, score double, rare array<struct<word:long,way:double>>")
        return stored(found, "scores").withColumn("first", F.lit(part == 0))

    scored = scores(0)
    for part in range(1, parts):
        scored = scored.unionByName(scores(part))
    both = scored.drop("rare", "first")
    if other_words:
        # The words outside the tree, each with its share of the words on the same way.
        least, last = int(head_counts[-1]), int(head[-1:].view(np.int64)[0])
        way = Window.partitionBy(F.shiftrightunsigned("word", 64 - depth))
        shares = counts.where((F.col("n") < least) | ((F.col("n") == least) & (F.col("word") > last))).select("word", "n", F.log10((F.col("n") + 1) / F.sum(F.col("n") + 1).over(way)).alias("share"))
        # A rare word makes up a tiny share of all tokens, so no key of this join is hot.
        rare = scored.select("id", "first", F.inline("rare")).join(shares, "word")
        once = lambda c: F.sum(F.when(F.col("first"), c).otherwise(0))
        rare = rare.groupBy("id").agg(once(F.lit(1)).alias("n_known"), once(F.log10(F.col("n") + 1)).alias("base_score"), (F.sum("way") + once(F.col("share") + float(np.log10(others + other_words)))).alias("score"))
        both = both.unionByName(rare.withColumn("n_tokens", F.lit(0).cast("long")))
    summed = both.groupBy("id").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")))
    return summed.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(total.n).cast("long").alias("train_tokens"), "base_score", "score")
