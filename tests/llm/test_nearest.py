"""Top inner products against scores of all pairs."""

import math
import random

import pytest

from picoseq.llm import nearest


def plain_top(rows, every, k):
    exact = {(i, tuple(math.floor(1024 * x) for x in v)) for i, v in rows if i is not None and usable(v)}
    out = []
    for query, q in exact:
        if query % every == 0:
            scores = [(-sum(a * b for a, b in zip(q, v)), i) for i, v in exact if i != query and len(v) == len(q)]
            out += [(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def usable(v):
    return v is not None and all(x is not None and math.isfinite(x) for x in v)


@pytest.mark.parametrize("blocks", [(2048, 1024), (40, 3)])
def test_matches_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(nearest, "BLOCK_VECTORS", blocks[0])
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", blocks[1])
    rng = random.Random(7)
    common = [0.5, -0.25, 0.0, 1.0]
    rows = [(i, [float(rng.randint(-64, 64)) / 64 for _ in range(4)]) for i in range(300)]
    rows += [(i, common) for i in range(300, 500)]
    rows += [(501, None), (500, [None, 1.0, 1.0, 1.0]), (510, [math.nan] * 4), (520, [math.inf] * 4), (None, common)]
    rows += [(530, [0.0] * 4), (540, [1.0, 2.0]), (541, [3.0, 4.0]), (550, []), (551, [])] + rows[:5] + rows[300:303]
    rng.shuffle(rows)
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, block int")
    out = nearest.top_products(frame, every=10)
    assert sorted(map(tuple, out.collect())) == plain_top(rows, 10, 10)


def test_no_vectors(spark):
    assert nearest.top_products(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
