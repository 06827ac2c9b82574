"""SimHash groups against plain Python fingerprints, all-pairs distances and union-find."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from picoseq.llm.simhash import first_of_each_group, group_forest, near_duplicates, text_fingerprint


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius=3):
    """Smallest index reachable over near pairs."""
    group = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= radius and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def scattered(rng, centres, members, flips):
    out = set()
    for _ in range(centres):
        centre = rng.getrandbits(64)
        for _ in range(members):
            out.add(centre ^ sum(1 << k for k in rng.sample(range(64), rng.randint(0, flips))))
    return list(out)


@pytest.mark.parametrize("radius", [0, 1, 3, 4])
def test_forest_connects_exactly_the_near_prints_of_a_group(radius):
    rng = random.Random(radius)
    groups = [scattered(rng, *shape) for shape in [(1, 2, 2), (40, 1, 0), (3, 60, 3), (1, 1, 0), (2, 200, 4), (150, 2, 3)]]
    prints = np.array([x for g in groups for x in g], np.uint64)
    forest = group_forest(prints, np.array([len(g) for g in groups]), radius)
    start = 0
    for g in groups:
        assert (forest[start : start + len(g)] - start).tolist() == plain_groups(g, radius)
        start += len(g)


def test_fingerprint_matches_plain_count():
    for text in ["", " \t\n", "One", "two words", "A b\x0bc d É é", "x " * 70_000, "the cat sat on the mat " * 3]:
        assert text_fingerprint(text.encode()) % (1 << 64) == plain_fingerprint(text)


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = ["w%d" % i for i in range(300)]
    rows = [(100, None), (101, ""), (102, "  "), (103, "lone"), (103, "lone"), (None, "no id")]
    for i in range(30):
        words = rng.choices(vocabulary, k=300)
        for copy in range(rng.randint(1, 4)):
            rows.append((len(rows) * 7 % 1009, " ".join(words)))
            words = list(words)
            words[rng.randrange(300)] = "changed"
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, print string, bits int")
    out = near_duplicates(docs).collect()
    prints = [plain_fingerprint(t) for _, t in rows]
    reach = plain_groups(prints)
    least = {}
    for (doc_id, _), g in zip(rows, reach):
        if doc_id is not None:
            least[g] = min(least.get(g, doc_id), doc_id)
    expected = [(i, p, least.get(g)) for (i, _), p, g in zip(rows, prints, reach)]
    key = lambda row: tuple(-1 if x is None else x for x in row)
    assert sorted(((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in out), key=key) == sorted(expected, key=key)


def test_one_document_of_each_group_stays(spark):
    text = " ".join("w%d" % (i * i % 97) for i in range(200))
    rows = [(5, text), (3, text + " end"), (3, text + " end"), (9, "other"), (None, None), (7, "")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, print int")
    kept = first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text or "" for r in kept.collect())) == ["", "other", text + " end"]


def test_split_groups_and_chains_keep_every_link(spark):
    from picoseq.llm.components import connected_components
    from picoseq.llm.simhash import near_links

    rng = random.Random(9)
    chain, prints = rng.getrandbits(63), []
    for step in range(40):
        prints.append(chain)
        chain ^= 7 << (step % 20 * 3)
    prints = sorted({*prints, *(x >> 1 for x in scattered(rng, 2, 50, 3))})
    frame = spark.createDataFrame([(x,) for x in prints], "print long")
    roots = {r.node: r.root for r in connected_components(near_links(frame, block_rows=8)).collect()}
    groups = plain_groups(prints)
    for i, a in enumerate(prints):
        for j, b in enumerate(prints):
            assert (groups[i] == groups[j]) == (roots.get(a, a) == roots.get(b, b))


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
