"""The whole corpus pipeline on made-up documents, each with a known fate."""

import os
import random
import uuid

from tokenizers import Tokenizer

import corpus_pipeline
from picoseq.llm.tables import read
from picoseq.session import ensure_checkpoint_dir


def test_every_decision_takes_effect(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(3000)]
    text = lambda n=150: " ".join(rng.choices(words, k=n))
    rows = [(i, text()) for i in range(300)]
    bad = [(i, " ".join(w.upper() + "!!" for w in text().split())) for i in range(300, 400)]
    item = text(30)
    copies = [(500, rows[7][1] + " x"), (7, rows[7][1])]
    contaminated = [(600, text(20) + " " + item + " " + text(20))]
    private = [(700, text() + " mail someone@mail.example now")]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    docs = [(i, t, None, "made up", len(t)) for i, t in rows + bad + copies + contaminated + private]
    folder = f"{ensure_checkpoint_dir(spark)}/{uuid.uuid4().hex}"
    spark.createDataFrame(docs, columns).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 300), 0) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == {*range(300), 700}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    masked = private[0][1].replace("someone@mail.example", "<email>")
    assert {r.doc_tokens for r in packed if r.doc_id == 700} == {len(tokenizer.encode(masked).ids) + 1}

    docs, unlabelled = read(spark, folder, "documents"), f"{folder}/unlabelled"
    read(spark, folder, "labels").limit(0).write.parquet(f"{unlabelled}/labels.parquet")
    assert corpus_pipeline.keep_good(spark, docs, unlabelled).count() == docs.count()

    empty = read(spark, folder, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, empty, folder)
        assert kept.columns == empty.columns and kept.count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, empty, folder).count() == 0
