"""Byte-pair encoding and decoding of whole texts in batched array rounds.

Reads a tokenizer file (JSON) whose model is BPE with word ends over
byte-level symbols.  A task splits its texts into words, and the words it has
not met before go through the merges together: their symbols lie in one flat
array, each round finds every word's lowest-ranked pair by binary search over
the sorted pair keys and merges it.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.memory import releasing

_NONE = np.int64(1 << 40)
#: A task forgets the words it has met when it knows this many.
KNOWN_WORDS = 400_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    rest = iter(range(256, 512))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


class WordBpe:
    """A tokenizer read from the text of its JSON file."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model = spec["model"]
        kinds = [x["type"] for x in spec["normalizer"]["normalizers"]]
        split, byte_level = spec["pre_tokenizer"]["pretokenizers"]
        if model["type"] != "BPE" or kinds != ["NFC", "Replace", "Lowercase"] or byte_level["type"] != "ByteLevel" or not model["end_of_word_suffix"] or any(x["normalized"] for x in spec["added_tokens"]):
            raise ValueError("only lower-casing BPE with word ends over byte-level symbols is supported")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.tokens = np.full(max([*vocab.values(), *self.special.values()]) + 1, "", dtype=object)
        for token, i in {**vocab, **self.special}.items():
            self.tokens[i] = token
        self.inner = np.array([vocab.get(s, -1) for s in byte_symbols()], np.int64)
        self.final = np.array([vocab.get(s + end, -1) for s in byte_symbols()], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left, right = (np.array([vocab[m[k]] for m in merges], np.int64) for k in (0, 1))
        self.product = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.size = np.int64(len(self.tokens))
        keys = left * self.size + right
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        # A merge whose product takes part in an earlier-ranked merge must be done one at a time.
        earliest = np.full(len(self.tokens), _NONE)
        for part in (left, right):
            np.minimum.at(earliest, part, np.arange(len(merges)))
        self.singly = earliest[self.product] < np.arange(len(merges))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.order[at], _NONE)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of every word, one after another, and the number of each word's ids."""
        lengths = np.array([len(w) for w in words], np.int64)
        data = np.frombuffer(b"".join(words), np.uint8)
        owner = np.repeat(np.arange(len(words)), lengths)
        symbols = self.inner[data]
        ends = np.cumsum(lengths)[lengths > 0] - 1
        symbols[ends] = self.final[data[ends]]
        known = symbols >= 0
        symbols, owner = symbols[known], owner[known]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        inside = np.append(owner[1:] == owner[:-1], False) if len(owner) else np.zeros(0, bool)
        ranks = np.where(inside, self._ranks(symbols, np.append(symbols[1:], 0)), _NONE) if len(owner) else np.zeros(0, np.int64)
        while len(symbols):
            first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            sizes = np.diff(first, append=len(owner))
            low = np.minimum.reduceat(ranks, first)
            open_ = np.repeat(low < _NONE, sizes)
            if not open_.all():
                done.append((owner[~open_], symbols[~open_]))
                low, sizes = low[low < _NONE], sizes[low < _NONE]
                symbols, owner, ranks = symbols[open_], owner[open_], ranks[open_]
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == np.repeat(low, sizes))
            # In a run such as a a a the pairs overlap: every second one counts.
            count = np.arange(len(at))
            begins = np.concatenate([[True], np.diff(at) != 1])
            take = (count - np.maximum.accumulate(np.where(begins, count, 0))) % 2 == 0
            take &= ~self.singly[ranks[at]] | np.concatenate([[True], owner[at[1:]] != owner[at[:-1]]])
            at = at[take]
            symbols[at] = self.product[ranks[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))
            symbols, owner, ranks = symbols[keep], owner[keep], ranks[keep]
            for near in (at, at[at > 0] - 1):
                after = np.minimum(near + 1, len(symbols) - 1)
                ranks[near] = np.where((owner[near] == owner[after]) & (after > near), self._ranks(symbols[near], symbols[after]), _NONE)
        if not done:
            return np.zeros(0, np.int64), np.zeros(len(words), np.int64)
        owner, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        return symbols[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))

    def split(self, text: str) -> list[str]:
        """The words of a text; a special token is a word of its own."""
        parts = self.special_split.split(text) if self.special_split and any(s in text for s in self.special) else [text]
        out: list[str] = []
        for k, part in enumerate(parts):
            if k % 2:
                out.append("\0" + part)
            elif part:
                out += self.words.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of ``ids``, special ones included, with a blank between."""
        return " ".join(self.tokens[ids].tolist())


class _Known(dict):
    """Numbers words in the order they are first met."""

    def __missing__(self, word: str) -> int:
        self[word] = n = len(self)
        return n


class Encoder:
    """Encodes texts, remembering the ids of the words met so far (up to a bound)."""

    def __init__(self, bpe: WordBpe):
        self.bpe = bpe
        self._forget()

    def _forget(self) -> None:
        self.known, self.ids, self.starts = _Known(), np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        met = len(self.known)
        number = self.known.__getitem__
        coded = [np.array(list(map(number, self.bpe.split(t))), np.int64) for t in texts]
        if len(self.known) > met:
            new = list(self.known)[met:]
            # A special token is marked by a leading NUL, which no ordinary match puts before "<|".
            ids, counts = self.bpe.encode_words([b"" if w[1:] in self.bpe.special and w[0] == "\0" else w.encode() for w in new])
            special = [(k, self.bpe.special[w[1:]]) for k, w in enumerate(new) if w[0] == "\0" and w[1:] in self.bpe.special]
            if special:
                at = np.array([k for k, _ in special])
                ids = np.insert(ids, np.cumsum(counts)[at], [i for _, i in special])
                counts[at] = 1
            self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])
        out = []
        for words in coded:
            first, count = self.starts[words], self.starts[words + 1] - self.starts[words]
            before = np.cumsum(count) - count
            out.append(self.ids[np.repeat(first - before, count) + np.arange(count.sum())])
        return out


@lru_cache(maxsize=2)
def _tokenizer(text: str) -> WordBpe:
    return WordBpe(text)


def _pieces(column: pa.Array, most: int = 1 << 22) -> Iterator[list[str]]:
    """The texts of a column in lists of bounded size; a longer text is alone."""
    part, size = [], 0
    for value in column:
        text = value.as_py() or ""
        if part and size + len(text) > most:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def encode(docs: DataFrame, tokenizer_json: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Add ``ids_col``: the token ids of the whole text as little-endian unsigned 32-bit integers.

    ``tokenizer_json`` is the content of the tokenizer file.  Special tokens are
    added nowhere; where a text spells one out, it is that token.  A NULL text
    counts as empty.  All other columns stay; ``ids_col`` replaces one of the
    same name.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(_tokenizer(shared.value))
        for batch in batches:
            ids = [x.tobytes() for part in _pieces(batch.column(batch.num_columns - 1)) for x in encoder.encode(part)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(ids, pa.binary())], [*batch.schema.names[:-1], ids_col])

    rest = [F.col(f"`{c}`") for c in docs.columns if c != ids_col]
    source = docs.select(*rest, F.col(f"`{text_col}`").cast("string").alias(ids_col))
    return source.mapInArrow(releasing(run), docs.select(*rest, F.lit(b"").alias(ids_col)).schema)


def decode(coded: DataFrame, tokenizer_json: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """Replace ``ids_col`` by ``text_col``: its tokens' text, special tokens included.  NULL ids give an empty text."""
    shared = coded.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(shared.value)
        for batch in batches:
            texts = [bpe.decode(np.frombuffer(x.as_py() or b"", "<u4")) for x in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*batch.schema.names[:-1], text_col])

    rest = [F.col(f"`{c}`") for c in coded.columns if c not in (ids_col, text_col)]
    source = coded.select(*rest, F.col(f"`{ids_col}`").alias(text_col))
    return source.mapInArrow(releasing(run), coded.select(*rest, F.lit("").alias(text_col)).schema)
