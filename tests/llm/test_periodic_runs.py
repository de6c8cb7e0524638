"""Periodic runs against a search over all periods."""

import random

import numpy as np
import pytest

from ordermart.llm.periodic_runs import block_repeats, find_runs, periodic_runs


def all_runs(words):
    n, found = len(words), []
    for p in range(1, n // 2 + 1):
        i = 0
        while i + p < n:
            start = i
            while i + p < n and words[i] == words[i + p]:
                i += 1
            if i + p - start >= max(12, 2 * p) and not any(q < p and s <= start and s + length >= i + p and p % q == 0 for s, length, q in found):
                found.append((start, i + p - start, p))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def sequences(rng):
    fibonacci = [[0], [0, 1]]
    while len(fibonacci[-1]) < 200:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    yield from ([], [1], [7] * 11, [7] * 12, [7] * 200, fibonacci[-1])
    for _ in range(150):
        yield [rng.randint(0, 1) for _ in range(rng.randint(0, 200))]
        pieces = [[rng.randint(0, 3) for _ in range(rng.randint(1, 30))] * rng.randint(1, 5) for _ in range(5)]
        yield sum(pieces, [])


def test_runs_equal_a_search_over_all_periods():
    for words in sequences(random.Random(2)):
        assert find_runs(np.array(words, np.int64)) == all_runs(words)


@pytest.mark.parametrize("size", [2, 4, 32])
def test_convolution_finds_exactly_the_blocks_that_recur(size):
    codes = np.random.default_rng(size).integers(0, 2, 600).astype(np.uint64)
    codes[300:500] = codes[100:300]
    blocks, first, last = np.arange(0, 600 - size, size), 2 * size - 1, 4 * size - 2
    at, by = block_repeats(codes, blocks, size, first, last)
    want = [(b, d) for b in blocks for d in range(first, last + 1) if b + d + size <= 600 and np.array_equal(codes[b : b + size], codes[b + d : b + d + size])]
    assert sorted(zip(at.tolist(), by.tolist())) == want


def test_texts_keep_the_first_period_of_every_run(spark):
    texts = {1: "so " + "la la la li " * 5 + "end", 2: None, 3: "", 4: " \t\n", 5: "a b " * 12, 6: "Ha ha " * 30_000, 7: "no run here", 8: "x " * 11}
    docs = spark.createDataFrame([(i, t, "kept", 0) for i, t in [*texts.items(), (1, texts[1]), (None, "y " * 12)]], "doc_id long, text string, runs string, extra int")
    found = periodic_runs(docs)
    assert found.columns == ["doc_id", "text", "extra", "runs", "collapsed"]
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed, r.text) for r in found.collect()}
    assert found.count() == 10
    assert got == {
        1: ([(1, 20, 4)], "so la la la li end", texts[1]),
        2: ([], "", None),
        3: ([], "", ""),
        4: ([], "", " \t\n"),
        5: ([(0, 12, 1)], "a b", texts[5]),
        6: ([(0, 60_000, 2)], "Ha ha", texts[6]),
        7: ([], "no run here", texts[7]),
        8: ([], " ".join("x" * 11), texts[8]),
        None: ([(0, 12, 1)], "y", "y " * 12),
    }
    assert periodic_runs(docs.limit(0)).count() == 0
