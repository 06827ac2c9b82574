"""Passages that repeat across documents, found by sliding runs of sentences.

Every run of a few consecutive sentences is hashed, and equal hashes meet by a
join over the whole corpus. The first place of a run keeps it; at every other
place its sentences are removed.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest, xxh64_intdigest

from picoseq.llm.tables import read
from picoseq.session import cut_lineage

# A run has at least this many sentences and words.
RUN_SENTENCES = 3
RUN_WORDS = 12
# Longer sentences are cut after words picked by their hash, one in CUT_EVERY, so
# that copies of a passage without full stops are cut alike.
LONG_SENTENCE = 20
CUT_EVERY = 6

# A run has at most RUN_WORDS sentences, as each has a word.
SPOT_BITS = 4
PLACE_BITS = 36

SENTENCE = re.compile(r"[^\n.!?]*(?:\n|[.!?]+(?=\s|$)|[.!?]+|$)")
SPACED_WORD = re.compile(r"\s*\S+")


def lowered(text: str) -> str:
    """The text in lower case, sign by sign where whole strings would change their length."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def sentences(text: str) -> list[tuple[int, int, list[str]]]:
    """Start, end and lower-cased words of each sentence; together they make up the text."""
    found: list[tuple[int, int, list[str]]] = []
    start, low = 0, lowered(text)
    for match in SENTENCE.finditer(text):
        end = match.end()
        # A full stop inside a word, as in a number or an address, ends nothing.
        if end < len(text) and text[end - 1] != "\n" and not text[end].isspace():
            continue
        words = low[start:end].split()
        if len(words) > LONG_SENTENCE:
            at = start
            for word in SPACED_WORD.findall(low, start, end):
                at += len(word)
                if xxh64_intdigest(word.lstrip()) % CUT_EVERY == 0:
                    found.append((start, at, low[start:at].split()))
                    start = at
            words = low[start:end].split()
        if words:
            found.append((start, end, words))
        elif found:
            found[-1] = (found[-1][0], end, found[-1][2])
        else:
            continue
        start = end
    return found


def runs(text: str) -> tuple[list[int], list[int]]:
    """Hashes of the shortest full run from each sentence on, and their spots.

    A spot is the number of the run's first sentence times 16 plus its length.
    """
    own = sentences(text)
    marks = [xxh64_digest(" ".join(words)) for _, _, words in own]
    sizes = [len(words) for _, _, words in own]
    hashes, spots = [], []
    last = words = 0
    for first, size in enumerate(sizes):
        while last < len(own) and (last - first < RUN_SENTENCES or words < RUN_WORDS):
            words += sizes[last]
            last += 1
        if last - first < RUN_SENTENCES or words < RUN_WORDS:
            break
        hashes.append(xxh64_intdigest(b"".join(marks[first:last])))
        spots.append(first << SPOT_BITS | last - first)
        words -= size
    return hashes, spots


def run_hashes(text: Column) -> Column:
    @F.arrow_udf("array<struct<run: long, spot: long>>")
    def hashed(texts: pa.Array) -> pa.Array:
        found = [runs(text.as_py() or "") for text in texts]
        ends = np.cumsum([0, *(len(hashes) for hashes, _ in found)])
        values = np.fromiter((h for hashes, _ in found for h in hashes), np.uint64, ends[-1]).view(np.int64)
        spots = np.fromiter((s for _, own in found for s in own), np.int64, ends[-1])
        pairs = pa.StructArray.from_arrays([pa.array(values), pa.array(spots)], ["run", "spot"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)

    return hashed(text)


def dropped_sentences(spots: list[int]) -> set[int]:
    return {i for s in spots for i in range(s >> SPOT_BITS, (s >> SPOT_BITS) + s % (1 << SPOT_BITS))}


def without_sentences(text: Column, spots: Column) -> Column:
    """Struct of the text without the sentences at the given spots, and how many those were."""

    @F.arrow_udf("struct<text: string, n_removed: long>")
    def cut(texts: pa.Array, gone: pa.Array) -> pa.Array:
        kept, counts = [], []
        for text, own_spots in zip(texts, gone):
            text, own_spots = text.as_py(), own_spots.as_py()
            dropped = dropped_sentences(own_spots or [])
            if dropped:
                # Text before the first sentence is white space only.
                text = "".join(text[s:e] for i, (s, e, _) in enumerate(sentences(text)) if i not in dropped)
            kept.append(text)
            counts.append(len(dropped))
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(counts, pa.int64())], ["text", "n_removed"])

    return cut(text, spots)


def remove_repeated(docs: DataFrame) -> DataFrame:
    """Remove passages that an earlier place of the corpus has.

    Returns a row for each row of ``docs``: ``doc_id``, ``text`` without the
    sentences of repeated runs, and ``n_removed``, their number. Places are
    ordered by ``doc_id`` (nulls first) and position, and a passage repeated
    inside one document is removed there too. Of documents with equal texts the
    first keeps it. Repeated rows with the same id are one document and treated
    alike. Null and empty texts stay as they are. Other columns are ignored.
    """
    # Part of the text's hash above the bits of the spot tells texts with the same id apart.
    part = F.xxhash64("text").bitwiseAND(-1 << PLACE_BITS)
    keyed = docs.select("doc_id", "text", part.alias("part"))
    places = keyed.select("doc_id", "part", F.inline(run_hashes(F.col("text")))).select(
        "run", "doc_id", F.col("part").bitwiseOR(F.col("spot")).alias("place")
    )
    # Most runs occur once. They go no further than this count and one join.
    repeated = places.groupBy("run").agg(F.count("*").alias("n")).filter("n > 1").select("run")
    found = cut_lineage(places.join(repeated, "run", "left_semi"))
    first = found.groupBy("run").agg(F.min(F.struct("doc_id", "place")).alias("first"))
    later = found.join(first, "run").filter(F.struct("doc_id", "place") != F.col("first"))
    low = (1 << PLACE_BITS) - 1
    spots = later.groupBy(
        F.struct("doc_id", F.col("place").bitwiseAND(~low).alias("part")).alias("key")
    ).agg(F.collect_set(F.col("place").bitwiseAND(low)).alias("spots"))
    whole = keyed.select("doc_id", "text", F.struct("doc_id", "part").alias("key"))
    cut = without_sentences(F.col("text"), F.col("spots")).alias("cut")
    return whole.join(spots, "key", "left").select("doc_id", cut).select("doc_id", "cut.text", "cut.n_removed")


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus without the passages it repeats."""
    return remove_repeated(read(spark, folder, "documents"))
