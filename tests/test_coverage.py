"""Coverage stretches against a base-by-base count."""

import random
from collections import Counter

from picoseq.operators import coverage


def test_stretches_match_a_count_per_base(spark, monkeypatch):
    monkeypatch.setattr(coverage, "TILE", 16)
    rng = random.Random(4)
    spans = [(s, a, a + rng.randint(0, 40), rng.randint(1, 3)) for s in "xy" for a in rng.choices(range(1, 300), k=25)]
    # Adjoining spans of equal depth are one stretch.
    spans += [("z", 1, 10, 2), ("z", 11, 50, 2)]
    depth = Counter()
    for track, start, end, n in spans:
        for base in range(start, end + 1):
            depth[track, base] += n
    df = spark.createDataFrame(spans, "track string, start long, end long, n long")
    out = sorted(tuple(r) for r in coverage.depth_stretches(df, ["track"]).collect())
    assert {(t, b): d for t, start, end, d in out for b in range(start, end + 1)} == dict(depth)
    assert sum(end - start + 1 for _, start, end, _ in out) == len(depth)
    assert all(a[0] != b[0] or a[2] + 1 < b[1] or a[3] != b[3] for a, b in zip(out, out[1:]))
    assert ("z", 1, 50, 2) in out
    assert coverage.depth_stretches(df.limit(0), ["track"]).count() == 0
