"""Segment-keyed Hamming joins against an all-pairs model."""

import random

import pytest

from picoseq.operators.matching import hamming_pairs
from tests.brute import mismatches


def _strings(seed, n, length, alphabet="ACGT", vary=0):
    rnd = random.Random(seed)
    base = ["".join(rnd.choice(alphabet) for _ in range(length)) for _ in range(n // 3)]
    out = set(base)
    while len(out) < n:
        s = list(rnd.choice(base))
        for _ in range(rnd.randint(1, 3)):
            s[rnd.randrange(len(s))] = rnd.choice(alphabet + "N")
        if vary:
            cut = rnd.randint(-vary, vary)
            s = s[: len(s) + cut] if cut < 0 else s + list("A" * cut)
        out.add("".join(s))
    return sorted(out)


@pytest.mark.parametrize("d,n_mismatch", [(1, True), (2, False), (2, True)])
def test_pairs_equal_all_pairs_model(spark, d, n_mismatch):
    strings = _strings(7 + d, 60, 12)
    left = spark.createDataFrame([(s,) for s in strings], "a string")
    right = spark.createDataFrame([(s,) for s in strings], "b string")
    got = sorted(
        (r.a, r.b, r.distance) for r in hamming_pairs(left, right, "a", "b", d, n_mismatch=n_mismatch).collect()
    )

    def dist(x, y):
        if n_mismatch:
            return mismatches(x, y)
        return sum(1 for p, q in zip(x, y) if p != q) + abs(len(x) - len(y))

    want = sorted((a, b, dist(a, b)) for a in strings for b in strings if dist(a, b) <= d)
    assert got == want


def test_unequal_lengths_shorter_on_the_left(spark):
    strings = _strings(3, 40, 8, vary=2)
    df = spark.createDataFrame([(s,) for s in strings], "a string")
    other = df.withColumnRenamed("a", "b")
    got = sorted(
        (r.a, r.b) for r in hamming_pairs(df, other, "a", "b", 2, n_mismatch=False, unequal_lengths=True).collect()
    )

    def dist(x, y):
        return sum(1 for p, q in zip(x, y) if p != q) + abs(len(x) - len(y))

    want = sorted((a, b) for a in strings for b in strings if len(a) <= len(b) and dist(a, b) <= 2)
    assert got == want
