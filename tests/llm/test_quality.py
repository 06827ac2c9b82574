"""Held-out accuracy of the quality classifier on made-up texts, and odd tables."""

import random
import zlib

from pyspark.sql import functions as F

from picoseq.llm import quality


def made_up(n):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(300)]
    docs, labels = [], []
    for i in range(n):
        own = rng.choices(words, k=rng.randint(20, 120))
        good = rng.random() < 0.7
        if not good:
            own = rng.choice([[w.upper() + "!!" for w in own], [w + "&&&" for w in own], [own[0]] * 50])
        docs.append((i, " ".join(own), "row"))
        labels.append((i, int(good)))
    return docs, labels


def test_held_out_accuracy_and_odd_rows(spark):
    docs, labels = made_up(700)
    odd = [(1000, None, "x"), (1001, "", "x"), (None, "no id", "x"), docs[0], (1002, "long " * 100_000, "x")]
    frame = spark.createDataFrame(docs + odd, "doc_id long, text string, slot string")
    marks = spark.createDataFrame(labels + [(None, 1), (5, None), (6, 1), (6, 0), (1000, 7)], "doc_id long, quality int")
    score = quality.quality_score(F.col("text"), *quality.learn(frame, marks))
    out = frame.select("doc_id", score.alias("score")).collect()
    assert len(out) == len(docs) + len(odd) and all(0 <= r.score <= 1 for r in out)
    truth = dict(labels)
    held = [r for r in out if r.doc_id in truth and zlib.crc32(str(r.doc_id).encode()) % 4 == 2]
    assert sum((r.score >= quality.GOOD) == truth[r.doc_id] for r in held) > 0.95 * len(held)


def test_without_labels_or_documents(spark):
    frame = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert frame.select(quality.quality_score(F.col("text"), *quality.learn(frame, none))).first()[0] == 0.5
    empty = frame.limit(0)
    assert empty.select(quality.quality_score(F.col("text"), *quality.learn(empty, none))).collect() == []
