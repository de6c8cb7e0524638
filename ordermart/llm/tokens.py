"""Words and word shingles of many texts at once, as flat numpy arrays.

A block of texts is one byte array plus offsets, the way Arrow stores a string
column.  Words, their 64-bit hashes and their shingles are found with a few
array passes over the block, so a task spends nanoseconds per byte and no
Python call per word.  ASCII white space never occurs inside a UTF-8 multibyte
character, so splitting bytes equals splitting characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
SHINGLE_WORDS = 5

_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)


def _byte_values(upper_as_lower: bool = True) -> np.ndarray:
    values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    if upper_as_lower:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


BYTE_VALUES = _byte_values()

#: Bytes that belong to a word: everything but space and the controls 0x09-0x0D.
WORD_BYTES = np.ones(256, dtype=bool)
WORD_BYTES[[0x20, *range(0x09, 0x0E)]] = False

#: Letters, digits and all bytes of non-ASCII characters: words without punctuation.
LETTER_BYTES = np.zeros(256, dtype=bool)
LETTER_BYTES[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


@lru_cache(maxsize=2)
def _powers_up_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = (np.full(size, x, dtype=np.uint64) for x in (_STEP, _STEP_INVERSE))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers_up_to(1 << max(18, int(n).bit_length()))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks of about ``max_bytes``; NULL counts as an empty text.

    Yields (first row, end row, bytes, offsets); a longer text is a block alone.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1)
        end = min(end, len(column))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


class Words:
    """The words of a block: hashes in text order, and where each text's words begin.

    ``bounds[i]:bounds[i + 1]`` are the words of text ``i``; ``starts`` and
    ``ends`` are byte positions in the block.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = WORD_BYTES, values: np.ndarray = BYTE_VALUES):
        self.data, self.offsets = data, offsets
        n = len(data)
        inside = np.zeros(n + 2, dtype=bool)
        np.take(word_bytes, data, out=inside[1:-1], mode="clip")
        change = inside[1:] != inside[:-1]
        # A text's first byte begins a word even if the text before ended inside one.
        seams = offsets[1:-1]
        seams = seams[(seams > 0) & (seams < n)]
        seams = np.unique(seams[inside[seams] & inside[seams + 1]])
        edges = np.flatnonzero(change)
        if len(seams):
            edges = np.sort(np.concatenate([edges, seams, seams]))
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.bounds = np.searchsorted(self.starts, offsets)
        up, down = _powers(n + 1)
        total = np.zeros(n + 1, dtype=np.uint64)
        codes = values.take(data)
        codes *= up[:n]
        np.cumsum(codes, out=total[1:])
        self.hashes = mix((total[self.ends] - total[self.starts]) * down[self.starts])

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """The text index of every word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def shingles(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the bounds of each text's runs.

    A text with fewer words has its whole word sequence as one run; a text
    without words has none.
    """
    h, counts = words.hashes, words.counts
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(per_text)])
    first = np.repeat(words.bounds[:-1] - bounds[:-1], per_text) + np.arange(bounds[-1])
    width = np.repeat(np.minimum(counts, size), per_text)
    out = width.astype(np.uint64)
    padded = np.concatenate([h, np.zeros(size, np.uint64)])
    short = bool((width < size).any())
    for k in range(size):
        step = padded[first + k]
        if short:
            step = np.where(k < width, step, np.uint64(0))
        out = out * np.uint64(_STEP) + step
    return mix(out), bounds


def distinct_per_text(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of each text, and their bounds."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((values, owner)) if len(bounds) > 2 else np.argsort(values)
    values, owner = values[order], owner[order]
    keep = np.ones(len(values), dtype=bool)
    keep[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[keep], np.concatenate([[0], np.cumsum(np.bincount(owner[keep], minlength=len(bounds) - 1))])
