"""Greedy longest match against a search that builds the pieces."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from picoseq.llm import token_counts as T

PATH = os.path.join(os.environ["TOKENIZER_DIR"], T.VOCABULARY_FILE)


def plain_pieces(word, pieces):
    text, count = word.encode() + b" ", 0
    while text:
        size = next((n for n in range(len(text), 0, -1) if text[:n] in pieces), 0)
        if not size:
            return None
        text, count = text[size:], count + 1
    return count


@pytest.mark.parametrize("seed", range(30))
def test_small_vocabularies(seed):
    rng = random.Random(seed)
    pieces = {"".join(rng.choices("abc ", [4, 3, 2, 1], k=rng.randint(1, 6))).rstrip() for _ in range(rng.randint(2, 25))}
    pieces = {p.replace(" ", "a").encode() + b" " * (rng.random() < 0.4) for p in pieces if p} | {b" "} - ({b" "} if seed % 3 else set())
    automaton = T.LongestMatch(list(pieces))
    for _ in range(400):
        word = "".join(rng.choices("abcd", [5, 4, 3, seed % 2], k=rng.randint(1, 14)))
        assert automaton[word] == plain_pieces(word, pieces), (word, pieces)


def test_texts(spark):
    rng = random.Random(1)
    texts = [None, "", " \n", "It's 2024: naïve_words & 漢字🙂!", "x" * 30_000, "a " * 30_000]
    texts += [" ".join("".join(rng.choices("etaoinshrdé", k=rng.randint(1, 15))) for _ in range(40)) for _ in range(50)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    pieces = set()
    for node in [T.word_pieces(PATH)]:
        reached = [(T.ROOT, b"")]
        children = {}
        for key, child in node.next.items():
            children.setdefault(key >> 8, []).append((key & 255, child))
        while reached:
            at, text = reached.pop()
            if at and node.fail[at] == T.ROOT and node.popped[at] == 1:
                pieces.add(text)
            reached += [(child, text + bytes([byte])) for byte, child in children.get(at, [])]
    for row in docs.select("doc_id", T.token_counts(F.col("text"), PATH).alias("c")).collect():
        words = re.findall(T.WORDS, (texts[row.doc_id] or "").lower())
        assert row.c.n_words == len(words)
        if row.doc_id != 4:
            counts = [plain_pieces(w, pieces) for w in words]
            assert (row.c.n_tokens, row.c.n_unknown) == (sum(counts), 0)
    assert docs.limit(0).select(T.token_counts(F.col("text"), PATH)).collect() == []
