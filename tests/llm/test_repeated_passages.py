"""Repeated passages against a plain search over all runs, and planted ones."""

import random

from picoseq.llm.repeated_passages import dropped_sentences, remove_repeated, runs, sentences


def prose(rng, words):
    out = []
    while words > 0:
        n = min(words, rng.choice([1, 4, 9, 15, 45]))
        out.append(" ".join("".join(rng.choices("abcdefghijk", k=rng.randint(2, 7))) for _ in range(n)) + rng.choice([". ", "! ", ".\n"]))
        words -= n
    return "".join(out)


def plain_removal(rows):
    """Runs in order of (id, text) and place; every later one loses its sentences."""
    seen, gone = {}, {}
    for i, t in sorted({(i, t) for i, t in rows if t}):
        for run, spot in zip(*runs(t)):
            if run in seen:
                gone.setdefault((i, t), set()).update(dropped_sentences([spot]))
            seen.setdefault(run, (i, t))
    return gone


def test_matches_plain_removal(spark):
    rng = random.Random(12)
    shared = [prose(rng, rng.randint(51, 120)) for _ in range(8)]
    rows = [(i, prose(rng, 60) + rng.choice(shared) + prose(rng, 30) + rng.choice(["", shared[0]])) for i in range(60)]
    rows += [(100, None), (101, ""), (102, " \n "), (103, "v. 1.2.3 a@b.c"), rows[3], (104, rows[3][1]), (105, "same words here now. " * 40)]
    clean = [(i, prose(rng, 200)) for i in range(200, 240)]
    rows += clean
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, run int")
    gone, out = plain_removal(rows), remove_repeated(docs).collect()
    assert len(out) == len(rows)
    text_of = {i: t for i, t in rows}
    for r in out:
        original = text_of[r.doc_id]
        dropped = gone.get((r.doc_id, original), set())
        assert r.n_removed == len(dropped)
        if dropped:
            original = "".join(original[s:e] for i, (s, e, _) in enumerate(sentences(original)) if i not in dropped)
        assert r.text == original
    texts = [r.text or "" for r in {r.doc_id: r for r in out}.values()]
    for passage in shared:
        middle = " ".join(passage.split()[15:-15])
        assert sum(middle in " ".join(t.split()) for t in texts) <= 1
    kept = {r.doc_id: r.text for r in out}
    assert all(kept[i] == t for i, t in clean)


def test_sentences_make_up_the_text():
    rng = random.Random(2)
    for _ in range(200):
        text = "".join(rng.choices(["a", "Bc", " ", ".", "\n", "! ", "é", " w x y z"], k=rng.randint(0, 120)))
        own = sentences(text)
        if own:
            assert text[: own[0][0]].strip() == "" and own[-1][1] == len(text)
            assert all(a[1] == b[0] for a, b in zip(own, own[1:]))
        assert [w for s in own for w in s[2]] == text.lower().split()


def test_no_documents(spark):
    assert remove_repeated(spark.createDataFrame([], "doc_id long, text string")).collect() == []
