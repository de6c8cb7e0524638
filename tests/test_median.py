"""The distributed exact median against a brute-force median.

``rows_per_range`` is varied so that no group, only the hot group, or most
groups are split into value ranges.
"""

from __future__ import annotations

import random
import statistics

import pytest

from ordermart.operators.median import exact_median


def brute(rows):
    groups: dict = {}
    for k, a, b in rows:
        groups.setdefault(k, ([], []))
        if a is not None:
            groups[k][0].append(a)
        if b is not None:
            groups[k][1].append(b)
    return {
        k: (statistics.median(xs) if xs else None, statistics.median(ys) if ys else None)
        for k, (xs, ys) in groups.items()
    }


@pytest.mark.parametrize("rows_per_range", [10_000_000, 500, 5])
def test_exact_median_matches_brute_force(spark, rows_per_range):
    rnd = random.Random(7)
    rows = []
    # one hot key holding most rows, with many repeated values
    for _ in range(3000):
        rows.append((1, float(rnd.randint(0, 200)), rnd.choice([None, 1.5, 2.5, 3.0])))
    for k in range(2, 60):
        for _ in range(rnd.randint(1, 12)):
            rows.append((k, rnd.uniform(-50, 50), float(rnd.randint(-3, 3))))
    rows.append((99, None, None))  # a key with no value at all
    rows.append((98, 5.0, None))  # one value, other measure all NULL
    df = spark.createDataFrame(rows, "k int, a double, b double").repartition(7)
    medians = exact_median(df, ["k"], ["a", "b"], rows_per_range=rows_per_range)
    got = {r.k: (r.a, r.b) for r in medians.collect()}
    expected = brute(rows)
    expected.pop(99)
    assert set(got) == set(expected)
    for k, (ea, eb) in expected.items():
        ga, gb = got[k]
        assert (ga is None) == (ea is None) and (ga is None or ga == pytest.approx(ea)), k
        assert (gb is None) == (eb is None) and (gb is None or gb == pytest.approx(eb)), k


def test_exact_median_even_count_interpolates(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 3.0), (1, 10.0)], "k int, v double")
    assert exact_median(df, ["k"], ["v"]).first().v == 2.5
