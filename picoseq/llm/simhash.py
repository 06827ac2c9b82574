"""Near-duplicate documents by SimHash, compared on vertical bit planes.

Each document gets a 64-bit fingerprint in which similar texts differ by few
bits. Two fingerprints within ``radius`` bits agree on at least three of
``radius + 3`` bit blocks, so candidates meet on the bits of three blocks. In a
group of candidates the fingerprints are stored as bit planes: plane ``k`` holds
bit ``k`` of 64 fingerprints in one machine word. Comparing a fingerprint with a
plane and adding the result to bitwise counters by carry-save addition updates
64 distances at once, and words whose 64 distances have all passed the radius
are given up.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from picoseq.llm.components import connected_components
from picoseq.llm.tables import read, row_key
from picoseq.session import cut_lineage

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
# Fingerprints of a candidate group that are compared in one task; larger
# groups are split and every pair of their parts is compared.
BLOCK_ROWS = 8192

FULL = np.uint64(0xFFFFFFFFFFFFFFFF)
ONE = np.uint64(1)
LINKS = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))


def text_fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of one text as a signed 64-bit number; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(min(shingle, len(words)))))
    hashes = np.fromiter((xxh64_intdigest(b" ".join(g), HASH_SEED) for g in grams), np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at : at + 65536].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """Column of SimHash fingerprints; a null text counts as empty."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array((text_fingerprint(x.as_py() or b"", shingle) for x in texts), pa.int64())

    return hashed(text.cast("binary"))


def near_lanes(
    planes: np.ndarray, prints: np.ndarray, rows: np.ndarray, words: np.ndarray, radius: int
) -> np.ndarray:
    """For each (row, word): a bit for every lane within ``radius`` bits of the row's fingerprint."""
    width = radius.bit_length()
    near, alive = np.zeros(len(rows), np.uint64), np.arange(len(rows))
    # The counters start so far up that they overflow at radius + 1.
    start = (1 << width) - 1 - radius
    counters = [np.full(len(rows), FULL if start >> i & 1 else 0, np.uint64) for i in range(width)]
    far = np.zeros(len(rows), np.uint64)
    for k in range(64):
        bits = np.uint64(0) - ((prints[rows] >> np.uint64(k)) & ONE)
        carry = planes[k, words] ^ bits
        for i in range(width):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        far |= carry
        if k % 8 == 7:
            keep = far != FULL
            if not keep.all():
                rows, words, alive, far = rows[keep], words[keep], alive[keep], far[keep]
                counters = [c[keep] for c in counters]
            if not len(rows):
                break
    near[alive] = ~far
    return near


def roots_of(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while True:
        above = parent[nodes]
        if (above == nodes).all():
            return nodes
        nodes = above


def connect(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of ``a`` and ``b`` in a union-find forest, all pairs at once."""
    while len(a):
        a, b = roots_of(parent, a), roots_of(parent, b)
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))


def set_lanes(masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the set bits: index of the mask, number of the lane."""
    some = np.flatnonzero(masks)
    bits = np.unpackbits(masks[some].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    at, lane = np.nonzero(bits)
    return some[at], lane


def group_forest(prints: np.ndarray, sizes: np.ndarray, radius: int) -> np.ndarray:
    """Parent of each fingerprint in a spanning forest of the links inside its group.

    ``prints`` holds the groups one after another. Every group starts a new
    word of the planes, so a row is compared with lanes of its own group only.
    """
    n, words_of = len(prints), (sizes + 63) // 64
    first_row, first_word = np.cumsum(sizes) - sizes, np.cumsum(words_of) - words_of
    group = np.repeat(np.arange(len(sizes)), sizes)
    lane = np.arange(n) - first_row[group] + 64 * first_word[group]
    planes = np.zeros((64, 64 * int(words_of.sum())), bool)
    for k in range(64):
        planes[k, lane] = (prints >> np.uint64(k)) & ONE
    planes = np.packbits(planes, axis=1, bitorder="little").view("<u8").astype(np.uint64)
    row_of = np.full(64 * int(words_of.sum()), -1)
    row_of[lane] = np.arange(n)
    parent = np.arange(n)

    # Groups of one word: all their rows at once.
    small = np.flatnonzero(words_of[group] == 1)
    for at in range(0, len(small), 65536):
        rows = small[at : at + 65536]
        words = first_word[group[rows]]
        pair, bit = set_lanes(near_lanes(planes, prints, rows, words, radius))
        a, b = rows[pair], row_of[64 * words[pair] + bit]
        connect(parent, a[b > a], b[b > a])

    # Larger groups: 64 rows at a time against the rows not compared yet. Two
    # rows of the group's largest component need no comparison, so a dense
    # group takes few.
    for g in np.flatnonzero(words_of > 1):
        rows, own = np.arange(first_row[g], first_row[g] + sizes[g]), first_word[g]
        for at in range(0, len(rows), 64):
            root = roots_of(parent, rows)
            in_main = root == rows[0] + np.bincount(root - rows[0]).argmax()
            for main in (True, False):
                heads = rows[at : at + 64][in_main[at : at + 64] == main]
                wanted = np.zeros(64 * words_of[g], bool)
                wanted[at : len(rows)] = ~in_main[at:] if main else True
                open_lanes = np.packbits(wanted, bitorder="little").view("<u8").astype(np.uint64)
                word = np.flatnonzero(open_lanes)
                q, w = np.repeat(heads, len(word)), np.tile(word, len(heads))
                pair, bit = set_lanes(near_lanes(planes, prints, q, own + w, radius) & open_lanes[w])
                connect(parent, q[pair], rows[0] + 64 * w[pair] + bit)
    return roots_of(parent, np.arange(n))


def links_within(groups: Column, radius: int) -> Column:
    """Links that connect the near fingerprints of each group (an array of longs)."""

    @F.arrow_udf("array<struct<a: long, b: long>>")
    def linked(lists: pa.Array) -> pa.Array:
        sizes = np.asarray(lists.value_lengths())
        prints = np.asarray(lists.flatten())
        root = group_forest(prints.view(np.uint64), sizes, radius)
        moved = root != np.arange(len(root))
        ends = np.concatenate([[0], np.cumsum(moved)])[np.concatenate([[0], np.cumsum(sizes)])]
        pairs = pa.StructArray.from_arrays([prints[moved], prints[root[moved]]], ["a", "b"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs).cast(LINKS)

    return linked(groups)


def near_links(prints: DataFrame, radius: int = RADIUS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect distinct fingerprints differing by at most ``radius`` bits.

    Not every near pair is returned, but any two of them are connected.
    """
    blocks = radius + 3
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in three) for three in combinations(range(blocks), 3)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*(F.struct(F.lit(i).alias("mask"), F.col("print").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)))
    keyed = prints.select("print", F.explode(keys).alias("key")).select("print", "key.mask", "key.bits")
    shared = keyed.groupBy("mask", "bits").agg(F.count("*").alias("n")).filter("n > 1")
    parts = F.ceil(F.col("n") / block_rows).cast("int")
    met = (
        keyed.join(shared, ["mask", "bits"])
        .select("mask", "bits", "print", parts.alias("parts"), F.pmod(F.xxhash64("print"), parts).cast("int").alias("part"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .groupBy("mask", "bits", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .agg(F.collect_list("print").alias("prints"))
    )
    return met.select(F.explode(links_within(F.col("prints"), radius)).alias("link")).select("link.a", "link.b")


def linked_prints(marked: DataFrame, radius: int) -> DataFrame:
    """``print`` and ``root``, the fingerprint that names its group, for every fingerprint of a table."""
    # One row per fingerprint: exact copies are never compared.
    prints = cut_lineage(marked.select("print").distinct())
    roots = connected_components(near_links(prints, radius)).withColumnRenamed("node", "print")
    return cut_lineage(prints.join(roots, "print", "left").select("print", F.coalesce("root", "print").alias("root")))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Group documents whose fingerprints are chained by at most ``radius`` differing bits.

    Returns one row for each row of ``docs``: ``doc_id``, ``fingerprint`` (long)
    and ``component_id``, the smallest ``doc_id`` of its group. A document that
    is alone is its own group. Null and blank texts have fingerprint 0 and are
    linked like any other; a null ``doc_id`` never names a group that has
    another id. Repeated rows are returned as often as they occur. Columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    marked = cut_lineage(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("print")))
    roots = linked_prints(marked, radius)
    first = marked.groupBy("print").agg(F.min("doc_id").alias("first_id")).join(roots, "print")
    names = first.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = roots.join(names, "root").select("print", "component_id")
    return marked.join(named, "print").select("doc_id", F.col("print").alias("fingerprint"), "component_id")


def first_of_each_group(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One document of each group of near duplicates, with all columns: the one with the smallest id.

    Repeated rows are a group like any other, and one of them stays.
    """
    marked = cut_lineage(docs.select(row_key().alias("key"), fingerprint(F.col("text"), shingle).alias("print")))
    least = marked.groupBy("print").agg(F.min("key").alias("key")).join(linked_prints(marked, radius), "print")
    kept = least.groupBy("root").agg(F.min("key").alias("key")).select("key")
    whole = docs.select(F.struct("*").alias("doc"), row_key().alias("key"))
    return whole.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group every document of the corpus with its near copies."""
    groups = near_duplicates(read(spark, folder, "documents"))
    hexadecimal = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", hexadecimal.alias("fingerprint"), "component_id")
