"""Passages that an earlier document already has, found to the byte and cut out.

Every string of :data:`LENGTH` bytes is looked up in all documents.  A string's seed is
the least hash of the eight-byte pieces in it, so equal strings have equal seeds and
meet in one task; neighbours mostly share a seed and travel as one segment of text.
There the segments' suffixes are sorted in two stages: those smaller than their
successors directly, the others by scanning the buckets of first bytes in order.
Strings that are equal stand side by side then, and their common prefixes show it.

Each block of texts settles its own repeats first.  So a passage in very many
documents is sent once per block, and no task gets all its copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.store import stored
from ordermart.llm.tokens import mix, text_blocks

#: Bytes of a string that counts as repeated.
LENGTH = 50
_PIECE = 8
BLOCK_BYTES = 4 << 20
_SORT_BYTES = 1 << 20
_BUCKETS_PER_PARTITION = 4
# The low bits of a seed hold the place of its piece, so a text is taken in stretches of at most this size.
_PLACE = np.uint64((1 << 24) - 1)


def _at(data: np.ndarray, kind: str = "<u8") -> np.ndarray:
    """A view of the value that begins at every byte."""
    kind = np.dtype(kind)
    return np.ndarray((max(0, len(data) - kind.itemsize + 1),), kind, buffer=data, strides=(1,))


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """The places of a byte array, ordered by the ``depth`` bytes that begin there (beyond the end: zeros)."""
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    # A suffix is smaller than its successor if its next different byte is larger; the last one is not.
    rises = np.zeros(n, bool)
    differ = np.flatnonzero(text[1:] != text[:-1])
    runs = np.diff(differ, prepend=-1)
    rises[: len(runs) and differ[-1] + 1] = np.repeat(text[differ + 1] > text[differ], runs)
    small = np.flatnonzero(rises)
    padded = np.concatenate([text, np.zeros(depth, np.uint8)])
    small = small[np.argsort(_at(padded, f"S{depth}")[small], kind="stable")]
    small = np.split(small, np.searchsorted(text[small], np.arange(1, 256)))

    # Every other suffix comes right after its successor is met, at the next free place of its bucket.
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1]))
    out = []
    for byte in range(256):
        wave = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        large = []
        while len(wave):
            large.append(wave)
            wave = wave[wave > 0] - 1
            wave = wave[text[wave] == byte]
        bucket = np.concatenate([*large, small[byte]])
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        first = text[before]
        before, first = before[first > byte], first[first > byte]
        order = np.argsort(first, kind="stable")
        cuts = np.flatnonzero(np.diff(first[order])) + 1
        for part in np.split(before[order], cuts) if len(before) else ():
            waiting[text[part[0]]].append(part)
    return np.concatenate(out)


class Segments:
    """Stretches of text whose strings share a seed.

    ``data`` holds the texts one after the other.  Segment ``i`` has ``counts[i]``
    strings, the first at ``starts[i]`` in ``data`` and at ``places[i]`` in its
    document ``ids[i]`` (``marks[i]`` tells apart texts with one id); its seed's piece
    begins ``seeds[i] % 128`` bytes on, and 128 is added if later strings have a later piece.
    """

    FIELDS = {"ids": np.int64, "marks": np.int64, "places": np.int32, "counts": np.int32, "seeds": np.uint8}

    def __init__(self, data: np.ndarray, starts: np.ndarray, **fields: np.ndarray):
        self.data, self.starts = data, starts
        for name, kind in self.FIELDS.items():
            setattr(self, name, np.asarray(fields[name], kind))

    def pick(self, which: np.ndarray) -> Segments:
        return Segments(self.data, self.starts[which], **{name: getattr(self, name)[which] for name in self.FIELDS})

    def keys(self) -> np.ndarray:
        return _hash(_at(self.data)[self.starts + self.seeds % 128])

    def packed(self) -> Segments:
        """The same segments with no other text."""
        lengths = self.counts.astype(np.int64) + LENGTH - 1
        starts = np.cumsum(lengths) - lengths
        data = self.data[np.repeat(self.starts - starts, lengths) + np.arange(lengths.sum())]
        return Segments(data, starts, **{name: getattr(self, name) for name in self.FIELDS})

    def to_bytes(self) -> list[bytes]:
        packed = self.packed()
        parts = [*(getattr(packed, name).tobytes() for name in self.FIELDS), packed.data.tobytes()]
        return [len(x).to_bytes(8, "little") + pa.compress(x, "zstd", asbytes=True) for x in parts]

    @classmethod
    def from_bytes(cls, rows: list[list[bytes]]) -> Segments:
        """All segments of several packed ones."""
        read = lambda k, kind: np.concatenate([np.frombuffer(pa.decompress(r[k][8:], int.from_bytes(r[k][:8], "little"), "zstd", asbytes=True), kind) for r in rows])
        fields = {name: read(k, kind) for k, (name, kind) in enumerate(cls.FIELDS.items())}
        lengths = fields["counts"].astype(np.int64) + LENGTH - 1
        return cls(read(len(cls.FIELDS), np.uint8), np.cumsum(lengths) - lengths, **fields)


def _hash(pieces: np.ndarray) -> np.ndarray:
    return mix(pieces + np.uint64(0x9E3779B97F4A7C15)) & ~_PLACE


def cut_segments(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, marks: np.ndarray, place: int = 0) -> Segments:
    """The segments of all strings in a block of texts; ``place`` is where its first text begins in its document."""
    n = len(data)
    long = np.flatnonzero(np.diff(offsets) >= LENGTH)
    if not len(long):
        return Segments(data, np.zeros(0, np.int64), **{name: [] for name in Segments.FIELDS})
    least = _hash(_at(data)) | np.arange(n - _PIECE + 1, dtype=np.uint64)
    width, whole = 1, LENGTH - _PIECE + 1
    while width < whole:
        step = min(width, whole - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    change = np.zeros(n + 1, np.int8)
    change[offsets[long]] += 1
    change[offsets[long + 1] - LENGTH + 1] -= 1
    at = np.flatnonzero(np.cumsum(change[: len(least)], dtype=np.int8))
    seeds = least[at]
    new = np.concatenate([[True], (np.diff(at) > 1) | (seeds[1:] & ~_PLACE != seeds[:-1] & ~_PLACE)])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    starts, seed = at[first], (seeds[first] & _PLACE).astype(np.int64)
    owner = np.searchsorted(offsets, starts, side="right") - 1
    places = starts - offsets[owner] + np.where(owner == 0, place, 0)
    return Segments(data, starts, ids=ids[owner], marks=marks[owner], places=places, counts=last - first + 1, seeds=seed - starts + 128 * (seeds[first] != seeds[last]))


def _perhaps_repeated(segments: Segments, keys: np.ndarray) -> np.ndarray:
    """Which segments share their seed and the bytes on one side of it with another document.

    Of any string that holds the seed, as many bytes lie on one side of it.
    """
    seed, ends = segments.starts + segments.seeds % 128, segments.starts + segments.counts + LENGTH - 1
    side, found = (LENGTH - _PIECE) // 2, segments.seeds >= 128
    for low, high in ((-side, _PIECE), (0, _PIECE + side)):
        whole = np.flatnonzero((seed + low >= segments.starts) & (seed + high <= ends))
        at, hashes = seed[whole] + low, keys[whole]
        for k in (*range(0, high - low - 8, 8), high - low - 8):
            hashes = mix(hashes ^ _at(segments.data)[at + k])
        order = np.argsort(hashes)
        begins = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
        if len(begins):
            ids = segments.ids[whole[order]]
            several = np.minimum.reduceat(ids, begins) < np.maximum.reduceat(ids, begins)
            found[whole[order[np.repeat(several, np.diff(begins, append=len(order)))]]] = True
    return found


def repeated_strings(segments: Segments) -> np.ndarray:
    """For every string of all segments in turn: whether it also begins in a document with a smaller id."""
    out = np.zeros(segments.counts.sum(dtype=np.int64), bool)
    if not len(out):
        return out
    keys, base = segments.keys(), np.cumsum(segments.counts, dtype=np.int64) - segments.counts
    which = np.flatnonzero(_perhaps_repeated(segments, keys))
    if not len(which):
        return out
    which = which[np.argsort(keys[which], kind="stable")]
    size = np.cumsum(segments.counts[which] + np.int64(LENGTH - 1))
    # Segments with one seed stay together; apart from that, few bytes are sorted at a time.
    new = np.flatnonzero(np.diff(keys[which], prepend=~keys[which[:1]]))
    cuts = new[np.flatnonzero(np.diff(size[new] // _SORT_BYTES, prepend=-1))]
    for low, high in zip(cuts, np.append(cuts[1:], len(which)), strict=True):
        part = segments.pick(which[low:high]).packed()
        owner = np.repeat(np.arange(high - low), part.counts)
        step = np.arange(len(owner)) - np.repeat(np.cumsum(part.counts) - part.counts, part.counts)
        string = np.full(len(part.data), -1)
        string[part.starts[owner] + step] = np.arange(len(owner))
        order = suffix_order(part.data, LENGTH)
        order = order[string[order] >= 0]
        new = np.zeros(len(order), bool)
        new[0] = True
        for k in (*range(0, LENGTH - 8, 8), LENGTH - 8):
            piece = _at(part.data)[order + k]
            new[1:] |= piece[1:] != piece[:-1]
        ids, begins = part.ids[owner[string[order]]], np.flatnonzero(new)
        again = ids > np.repeat(np.minimum.reduceat(ids, begins), np.diff(begins, append=len(ids)))
        string = string[order[again]]
        out[base[which[low + owner[string]]] + step[string]] = True
    return out


def _stretches(flags: np.ndarray, segments: Segments) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of flagged strings within a segment: (segment, first string, number)."""
    owner = np.repeat(np.arange(len(segments.counts)), segments.counts)
    at = np.flatnonzero(flags)
    new = np.flatnonzero((np.diff(at, prepend=-2) > 1) | (np.diff(owner[at], prepend=-1) > 0))
    base = np.cumsum(segments.counts, dtype=np.int64) - segments.counts
    return owner[at[new]], at[new] - base[owner[at[new]]], np.diff(new, append=len(at))


def _spans(flags: np.ndarray, segments: Segments) -> np.ndarray:
    """Covered bytes as rows of id, mark, start and end."""
    owner, first, number = _stretches(flags, segments)
    start = segments.places[owner].astype(np.int64) + first
    return np.stack([segments.ids[owner], segments.marks[owner], start, start + number + LENGTH - 1], axis=1)


_PARTS = [*Segments.FIELDS, "data"]
_BLOCK_SCHEMA = "bucket int, spans binary, " + ", ".join(f"{name} binary" for name in _PARTS)


def _block_rows(segments: Segments, buckets: int, number: int) -> Iterator[tuple]:
    """What a block sends: its own repeats, and the segments of all other strings by the bucket of their seed."""
    flags = repeated_strings(segments)
    yield (number % buckets, _spans(flags, segments).astype("<i8").tobytes(), *[None] * len(_PARTS))
    owner, first, count = _stretches(~flags, segments)
    rest = segments.pick(owner)
    keys, starts = rest.keys(), rest.starts + first
    seed = rest.seeds % 128 - first
    for k in np.flatnonzero(rest.seeds >= 128):  # the first string that is left may begin after the seed's first piece
        seed[k] = 128 + np.argmax(_hash(_at(rest.data[starts[k] : starts[k] + LENGTH])) == keys[k])
    rest = Segments(rest.data, starts, ids=rest.ids, marks=rest.marks, places=rest.places + first, counts=count, seeds=seed)
    bucket = (mix(keys) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else ():
        yield (int(bucket[part[0]]), None, *rest.pick(part).to_bytes())


def _blocks(buckets: int, block_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            ids, marks = (batch.column(k).to_numpy() for k in (0, 1))
            for first, end, data, offsets in text_blocks(batch.column(2), block_bytes):
                # A longer text is taken in stretches that overlap by one string less a byte.
                for low in range(0, max(1, len(data) - LENGTH + 1), 2 * block_bytes) if end - first == 1 else (0,):
                    high = len(data) if end - first > 1 else low + 2 * block_bytes + LENGTH - 1
                    segments = cut_segments(np.ascontiguousarray(data[low:high]), np.clip(offsets, low, high) - low if end - first == 1 else offsets, ids[first:end], marks[first:end], low)
                    number += 1
                    rows = list(_block_rows(segments, buckets, number + int(ids[first]) % buckets))
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary() if k else pa.int32()) for k, x in enumerate(zip(*rows, strict=True))], ["bucket", "spans", *_PARTS])

    return run


def _bucket_spans(groups: int):
    """Of one bucket: the covered bytes of its repeated strings, by group of documents."""

    def run(table: pa.Table) -> pa.Table:
        found = [np.frombuffer(x, "<i8").reshape(-1, 4) for x in table["spans"].to_pylist() if x]
        rows = [r for r in zip(*(table[name].to_pylist() for name in _PARTS), strict=True) if r[0] is not None]
        if rows:
            segments = Segments.from_bytes(rows)
            found.append(_spans(repeated_strings(segments), segments))
        found = np.concatenate(found) if found else np.zeros((0, 4), np.int64)
        group = (mix(found[:, 0].astype(np.uint64)) % np.uint64(groups)).astype(np.int32)
        order = np.argsort(group, kind="stable")
        parts = np.split(order, np.flatnonzero(np.diff(group[order])) + 1) if len(order) else []
        return pa.table({"part": pa.array([group[p[0]] for p in parts], pa.int32()), "spans": pa.array([found[p].astype("<i8").tobytes() for p in parts], pa.binary())})

    return run


def _merge_spans(table: pa.Table) -> pa.Table:
    """Of one group of documents: each one's covered bytes as disjoint spans in order."""
    spans = np.concatenate([np.frombuffer(x, "<i8").reshape(-1, 4) for x in table["spans"].to_pylist()])
    spans = spans[np.lexsort((spans[:, 2], spans[:, 1], spans[:, 0]))]
    text = np.cumsum((np.diff(spans[:, 0], prepend=spans[0, 0]) != 0) | (np.diff(spans[:, 1], prepend=spans[0, 1]) != 0))
    # Texts are set far apart on one line, where a running maximum tells how far the spans so far reach.
    apart = text << 32
    reach = np.maximum.accumulate(spans[:, 3] + apart)
    new = np.flatnonzero(np.concatenate([[True], spans[1:, 2] + apart[1:] > reach[:-1]]))
    ends = reach[np.append(new[1:], len(spans)) - 1] - apart[new]
    bounds = np.append(np.flatnonzero(np.diff(text[new], prepend=-1)), len(new)).astype(np.int32)
    pairs = pa.StructArray.from_arrays([pa.array(spans[new, 2]), pa.array(ends)], ["start", "end"])
    head = new[bounds[:-1]]
    return pa.table({"id": spans[head, 0], "mark": spans[head, 1], "spans": pa.ListArray.from_arrays(pa.array(bounds), pairs)})


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", spans_col: str = "repeats", kept_col: str = "kept", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add the parts of every text that documents with smaller ids have, and the bytes that are left.

    A byte is covered if it lies in a string of :data:`LENGTH` bytes (UTF-8) that also
    begins in a document with a smaller id.  ``spans_col`` lists the covered bytes as
    disjoint ``start`` and ``end`` (exclusive), ``kept_col`` joins the others; a
    character may be cut.  Texts are compared as they are, not as they are left.
    ``block_bytes`` (at most 8 MB) of texts are searched at once before they are spread.

    A NULL text counts as empty.  Ids are integers; rows with one id do not match each
    other, and a row without an id stays whole.  All other columns stay; the two new
    ones replace columns of the same names.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.xxhash64(text).alias("mark"), text.alias("text")).where("id is not null")
    blocks = texts.mapInArrow(_blocks(_BUCKETS_PER_PARTITION * partitions, block_bytes), _BLOCK_SCHEMA)
    found = blocks.groupBy("bucket").applyInArrow(_bucket_spans(partitions), "part int, spans binary")
    # Written, so that Spark knows the size and moves no texts where few are covered.
    spans = stored(found.groupBy("part").applyInArrow(_merge_spans, "id long, mark long, spans array<struct<start:long,end:long>>"), "repeats")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for text, spans in zip(batch.column(batch.num_columns - 1), batch.column(batch.num_columns - 2), strict=True):
                text, edges = text.as_py(), [0, *(x for s in spans.as_py() for x in (s["start"], s["end"])), None]
                kept.append(b"".join(text[low:high] for low, high in zip(edges[::2], edges[1::2], strict=True)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(kept, pa.binary())], batch.schema.names)

    names = [c for c in docs.columns if c not in (spans_col, kept_col)]
    row = F.struct(F.lit(0), *(F.col(f"`{c}`") for c in names)).alias("row")
    joined = docs.select(row, F.col(f"`{id_col}`").cast("long").alias("id"), F.xxhash64(text).alias("mark"), text.cast("binary").alias("kept")).join(spans, ["id", "mark"], "left")
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    rows = joined.select("row", F.coalesce("spans", none).alias("spans"), "kept")
    return rows.mapInArrow(cut, rows.schema).select(*(F.col("row").getField(c).alias(c) for c in names), F.col("spans").alias(spans_col), F.col("kept").alias(kept_col))
