"""Contamination against a search of every window at every place."""

import random
import re

from picoseq.llm import contamination as C


def plain_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_report(text, items):
    words, hit, found = plain_words(text), set(), set()
    for item_id, item in items:
        own = plain_words(item)
        size = min(13, len(own))
        grams = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for at in range(len(words) - size + 1):
            if tuple(words[at : at + size]) in grams:
                hit |= set(range(at, at + size))
                found.add(item_id)
    return len(words), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(words)


def made_up(rng):
    vocabulary = ["Uno", "dos", "ÉÉ", "éé", "x1", "to", "the", "of", "漢字", "q", "r", "s"]
    line = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, k=n))
    items = [(i, line(rng.choice([0, 3, 12, 13, 14, 30]))) for i in range(25)] + [(90, None), (91, ""), (3, "to the of q")]
    items += [items[5], (92, items[5][1]), (93, "never seen words here")]
    docs = [(0, None), (1, ""), (2, " .,"), (2, line(5)), (None, items[5][1])]
    for i in range(3, 120):
        text = line(rng.randint(1, 60))
        if rng.random() < 0.6:
            text += " " + (rng.choice(items)[1] or "").upper() + ". " + line(rng.randint(0, 300))
        docs.append((i, text))
    return docs + docs[-4:], items


def test_report_matches_plain_search(spark, monkeypatch):
    rng = random.Random(4)
    docs, items = made_up(rng)
    frame = spark.createDataFrame([(*d, "k", 1) for d in docs], "doc_id long, text string, key string, at int")
    bench = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, word int")
    expected = sorted((str(d), *plain_report(t, items)) for d, t in docs)
    for windows in (C.BROADCAST_WINDOWS, 7):
        monkeypatch.setattr(C, "BROADCAST_WINDOWS", windows)
        out = C.contamination(frame, bench).collect()
        assert sorted((str(r.doc_id), r.n_words, r.n_hit, sorted(r["items"]), r.contaminated) for r in out) == expected
    kept = C.without_contaminated(frame, bench)
    assert kept.columns == frame.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == [e[0] for e in expected if not e[-1]]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in C.contamination(docs, none).collect()] == [(1, 2, 0, [], False)]
    assert C.contamination(docs.limit(0), none).collect() == []
