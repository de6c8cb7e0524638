"""Repeated passages against a plain look-up of every string, on small rows with odd cases."""

import random

import numpy as np
import pytest

from ordermart.llm.repeated_text import LENGTH, cut_repeats, suffix_order


def plain(docs):
    """Covered bytes of every (id, text)."""
    first = {}
    for i, text in docs:
        data = (text or "").encode()
        for k in range(len(data) - LENGTH + 1):
            key = data[k : k + LENGTH]
            first[key] = min(i, first.get(key, i))
    covered = []
    for i, text in docs:
        data = (text or "").encode()
        flags = bytearray(len(data))
        for k in range(len(data) - LENGTH + 1):
            if first[data[k : k + LENGTH]] < i:
                flags[k : k + LENGTH] = b"\1" * LENGTH
        covered.append(flags)
    return covered


def check(spark, docs, block_bytes):
    frame = spark.createDataFrame([(i, t, "x", 0) for i, t in docs], "doc_id long, text string, kept string, spans int")
    found = cut_repeats(frame, block_bytes=block_bytes)
    assert found.columns == ["doc_id", "text", "spans", "repeats", "kept"]
    got = sorted((r.doc_id, r.text or "", bytes(r.kept), [tuple(s) for s in r.repeats]) for r in found.collect())
    want = []
    for (i, text), flags in zip(docs, plain(docs)):
        edges = np.flatnonzero(np.diff(np.array([0, *flags, 0]))).tolist()
        want.append((i, text or "", bytes(b for b, f in zip((text or "").encode(), flags) if not f), list(zip(edges[::2], edges[1::2]))))
    assert got == sorted(want)


@pytest.mark.parametrize("letters", ["ab", "abcdefgh \n", "é中😀a\x00"])
def test_suffixes_are_in_order(letters):
    rng = random.Random(letters)
    for size in (0, 1, 2, 30, 3000):
        text = "".join(rng.choice(letters) for _ in range(size)).encode()
        text = text[: size // 3] * 2 + text + b"a" * (size // 10)
        order = suffix_order(np.frombuffer(text, np.uint8), LENGTH).tolist()
        assert sorted(order) == list(range(len(text)))
        full = [text[k : k + LENGTH] for k in order if k + LENGTH <= len(text)]
        assert full == sorted(full)


@pytest.mark.parametrize("block", [300, 1 << 22])
def test_cut_bytes_equal_a_plain_search(spark, block):
    rng = random.Random(3)
    words = ["alpha", "beta", "gamma", "é", "中文", "delta\n", "of", "the", "\x00"] + [f"w{i}" for i in range(40)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [prose(rng.randint(5, 60)) for _ in range(12)]
    docs = [(i, prose(rng.randint(0, 30)) + rng.choice(shared)[rng.randint(0, 20) :] + prose(rng.randint(0, 30)) + rng.choice(shared)) for i in range(80)]
    docs += [(100, None), (101, ""), (102, "x" * 49), (103, "x" * 50), (104, "x" * 3000), (105, "y" + "x" * 49), (106, "ab" * 700), (107, "ba" * 40)]
    docs += [(108, docs[3][1]), (109, docs[3][1]), (109, docs[3][1]), (110, docs[5][1]), (110, docs[6][1]), (-4, shared[0]), (111, shared[1] + " " + "lorem ipsum " * 300)]
    rng.shuffle(docs)
    check(spark, docs, block)


def test_a_row_without_an_id_stays_whole_and_no_rows_give_none(spark):
    text = "one passage that is long enough to count as repeated, twice over"
    docs = spark.createDataFrame([(None, text), (2, text), (1, text)], "doc_id long, text string")
    assert {(r.doc_id, bytes(r.kept)) for r in cut_repeats(docs).collect()} == {(None, text.encode()), (1, text.encode()), (2, b"")}
    assert cut_repeats(docs.limit(0)).count() == 0
