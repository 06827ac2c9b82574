"""Packing of documents into fixed-length token sequences: concatenate and cut.

All documents are thought of as one long run of token ids, each document
followed by a separator. The run is cut every ``length`` tokens, so only the
very last sequence can need padding. The place of a document in the run comes
from two prefix sums: one over the documents of a partition, kept while it is
tokenised, and one over the token totals of the partitions. A document that
crosses a cut gives one record for each window it touches.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from picoseq.llm.tables import read
from picoseq.session import cut_lineage

SEQUENCE_LENGTH = 1024
SEPARATOR = 0
RANKS_FILE = "byte_bpe_50k.tiktoken"
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def encoder(tokenizer_dir: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary as a fast encoder, once for each worker."""
    with open(os.path.join(tokenizer_dir, RANKS_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS
    )


def tokenised(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Token ids of every document, with the number of ids before it in its partition.

    Ids are kept as unsigned 16-bit numbers, which this vocabulary fits.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, part, before = encoder(tokenizer_dir), TaskContext.get().partitionId(), 0
        for batch in batches:
            # Small slices: a batch of very long texts must not hold all its ids at once.
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                ids = [
                    np.array([*encoding.encode(text or "", allowed_special="all"), SEPARATOR], "<u2")
                    for text in rows.column(1).to_pylist()
                ]
                ends = [before, *accumulate(map(len, ids), initial=before)][1:]
                before = ends[-1]
                yield pa.record_batch(
                    [
                        rows.column(0),
                        pa.array([part] * len(ids), pa.int32()),
                        pa.array(ends[:-1], pa.int64()),
                        pa.array([x.tobytes() for x in ids], pa.binary()),
                    ],
                    ["doc_id", "part", "before", "ids"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, part int, before long, ids binary"
    )


def pack(docs: DataFrame, tokenizer_dir: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Cut the concatenated documents into sequences of ``length`` tokens.

    Returns one row for each piece of a document that lies in one sequence:
    ``doc_id``, ``start`` (ids of the document before the piece), ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit numbers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (of the piece in its sequence).

    A null or empty text is a document of the separator alone. Repeated rows
    are packed as often as they occur, and a table without rows gives none.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    # Written once to the shared checkpoint folder: the cuts need the totals of
    # all partitions, and tokenising is far dearer than reading the ids again.
    ids = cut_lineage(tokenised(docs, tokenizer_dir))
    totals = dict(
        ids.groupBy("part").agg(F.max(F.col("before") + F.length("ids") / 2).cast("long")).collect()
    )
    parts = sorted(totals)
    offsets = dict(zip(parts, accumulate((totals[p] for p in parts), initial=0)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, part, before, raw in zip(*(c.to_pylist() for c in batch.columns)):
                tokens = np.frombuffer(raw, "<u2").astype("<u4")
                first, total = offsets[part] + before, len(tokens)
                cuts = [0, *range(length - first % length, total, length), total]
                for start, end in zip(cuts, cuts[1:]):
                    sequence, offset = divmod(first + start, length)
                    crc = zlib.crc32(tokens[start:end])
                    rows.append((doc_id, start, end - start, crc, total, sequence, offset))
            if rows:
                yield pa.record_batch(
                    [pa.array(values, pa.int64()) for values in zip(*rows)],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
                )

    return ids.mapInArrow(
        cut,
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
        "sequence_id long, offset long",
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document of the corpus into sequences of 1024 tokens."""
    return pack(read(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])
