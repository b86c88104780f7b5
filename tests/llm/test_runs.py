"""Periodic runs against brute force, on small sequences made up for these tests."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm import recompression, runs


def brute(words, least_length=6):
    n, best = len(words), {}
    for q in range(1, n // 4 + 1):
        start = 0
        for i in range(q, n + 1):
            if i == n or words[i] != words[i - q]:
                if i - start >= max(least_length, 4 * q):
                    best.setdefault((start, i), q)
                start = i - q + 1
    return sorted((s, e - s, q) for (s, e), q in best.items())


def with_repeats(dice):
    """A random sequence with some stretches said over and over."""
    out = []
    for _ in range(dice.randint(0, 6)):
        part = dice.choices(range(dice.choice((1, 2, 3, 9))), k=dice.randint(1, 9))
        out += (part * dice.choice((1, 1, 3, 4, 5, 9)))[: dice.randint(1, 60)]
    return out


def test_runs_equal_brute_force():
    dice = random.Random(2)
    for _ in range(300):
        texts = [with_repeats(dice) for _ in range(dice.randint(1, 8))]
        found = runs.find_runs([np.array(t, dtype=np.int32) for t in texts])
        assert [list(map(tuple, f.tolist())) for f in found] == [brute(t) for t in texts]


@settings(deadline=None, max_examples=200)
@given(st.lists(st.integers(0, 2), min_size=2, max_size=80), st.randoms())
def test_common_extensions_equal_brute_force(words, dice):
    codes = np.array([9, *words, 10])
    levels = recompression.compress(codes)
    pairs = [dice.sample(range(1, len(codes)), 2) for _ in range(20)]
    a, b = np.array(pairs).T

    def common(x, y, way):
        n = 0
        while 0 <= min(x, y) and max(x, y) < len(codes) and codes[x] == codes[y]:
            x, y, n = x + way, y + way, n + 1
        return n

    assert recompression.common_extension(levels, a, b).tolist() == [common(x, y, 1) for x, y in pairs]
    back = [level.mirrored() for level in levels]
    last = len(codes) - 1
    assert recompression.common_extension(back, last - a, last - b).tolist() == [common(x, y, -1) for x, y in pairs]


def test_collapsed_texts(spark):
    texts = ["say it " * 9 + "once", "a a a a a a", "a a a a a", "x  y\tz\n", "", None, "é " * 200_000 + "end"]
    docs = spark.createDataFrame([(str(i), t, [1]) for i, t in enumerate(texts)], "doc_id string, text string, runs array<int>")
    found = {r.doc_id: ([tuple(x) for x in r.runs], r.kept) for r in runs.collapse_runs(docs).collect()}
    assert found == {
        "0": ([(0, 18, 2)], "say it once"), "1": ([(0, 6, 1)], "a"), "2": ([], "a a a a a"), "3": ([], "x y z"), "4": ([], ""),
        "5": ([], ""), "6": ([(0, 200_000, 1)], "é end"),
    }
    assert runs.collapse_runs(docs.limit(0)).collect() == []
