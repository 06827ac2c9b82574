"""Packed pieces against the library's own tokenizer and a round trip of the token run."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from picoseq.llm.packing import pack

FOLDER = os.environ["TOKENIZER_DIR"]


def test_pieces_cover_every_token_once(spark):
    texts = [None, "", "Hello  world's\n\n end ", "ß É 漢字 🙂 \u0085 x", "a<|endoftext|>b", "word " * 3000, " " * 5000, "x" * 5000]
    texts += ["it's %d  times" % i * (i % 50) for i in range(200)]
    rows = [(i, t, 5, "p") for i, t in enumerate(texts)] + [(3, texts[3], 5, "p")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, before int, part string").repartition(5)
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    ids = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for t in texts]
    pieces = pack(docs, FOLDER).collect()
    for p in pieces:
        own = ids[p.doc_id]
        assert p.doc_tokens == len(own)
        assert p.ids_crc32 == zlib.crc32(own[p.start : p.start + p.length].tobytes())
    total = sum(map(len, ids)) + len(ids[3])
    places = sorted((p.sequence_id, p.offset, p.length) for p in pieces)
    at = 0
    for sequence, offset, length in places:
        assert (sequence, offset) == divmod(at, 1024) and 0 < length <= 1024 - offset
        at += length
    assert at == total
    for i, own in enumerate(ids):
        covered = sorted((p.start, p.length) for p in pieces if p.doc_id == i)
        assert sum(n for _, n in covered) == len(own) * (2 if i == 3 else 1)


def test_no_documents(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), FOLDER).collect() == []
