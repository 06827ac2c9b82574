"""Benchmark passages inside documents, by a prefix-filtered set join.

An item is known by its windows of 13 consecutive words; a shorter item is one
window. A document holds a window only if it holds every word of it, so the
rarest word is enough to find candidates: words are ordered by how often the
corpus has them, and each window is joined on its first word in that order. The
word's place in the window gives the only place where the window can lie in the
document. It must fit between the document's ends, and then the words are
compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from picoseq.llm.tables import ascii_lower, read, row_key
from picoseq.session import BROADCAST_MAX_ROWS, broadcast_if, cut_lineage

WINDOW_WORDS = 13
# A document is contaminated from this share of words inside windows (1 in 20).
CONTAMINATED_ONE_IN = 20
# Windows that are broadcast at once. Larger benchmarks are joined in as many
# passes as they need, so a broadcast never grows with the benchmark.
BROADCAST_WINDOWS = 200_000

WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words in order: runs of a-z, 0-9 and characters outside ASCII, A-Z lower-cased."""
    return F.filter(F.split(ascii_lower(text), WORD_BREAK), lambda word: word != "")


def item_windows(items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of all items: ``gram`` (its words) and the ``items`` that have it."""
    words = items.select("item_id", words_of(F.col("text")).alias("words")).filter("size(words) > 0")
    length = F.least(F.size("words"), F.lit(size))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    grams = words.select("item_id", F.explode(F.transform(starts, lambda at: F.slice("words", at, length))).alias("gram"))
    return grams.groupBy("gram").agg(F.collect_set("item_id").alias("items"))


def keyed_by_rarest(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the word of each window that documents have least often, and its place (from 0)."""
    wanted = cut_lineage(windows.select(F.explode("gram").alias("word")).distinct())
    wanted = broadcast_if(wanted, wanted.count() <= BROADCAST_MAX_ROWS)
    seen = docs.select(F.explode(words_of(F.col("text"))).alias("word"))
    counts = seen.join(wanted, "word", "left_semi").groupBy("word").count()
    places = windows.select("gram", "items", F.posexplode("gram").alias("place", "word"))
    ranked = places.join(counts, "word").groupBy("gram", "items")
    # A word that no document has is missing in counts: its windows cannot occur.
    rarest = ranked.agg(
        F.min(F.struct("count", "word", "place")).alias("least"), F.count("*").alias("found")
    )
    return rarest.filter(F.col("found") == F.size("gram")).select("gram", "items", "least.word", "least.place")


def occurrences(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Every place where a document has a window: ``key``, ``at`` (from 0), ``n`` (words), ``items``."""
    # The words stay beside the exploded row until the join and the comparison
    # are through; all of it runs in one stage, so they are never copied.
    worded = docs.select(row_key().alias("key"), words_of(F.col("text")).alias("words"))
    placed = worded.select("key", "words", F.posexplode("words").alias("pos", "word"))
    met = placed.join(F.broadcast(windows), "word").withColumn("at", F.col("pos") - F.col("place"))
    fits = (F.col("at") >= 0) & (F.col("at") + F.size("gram") <= F.size("words"))
    same = F.slice("words", F.greatest(F.col("at"), F.lit(0)) + 1, F.size("gram")) == F.col("gram")
    return met.filter(fits & same).select("key", "at", F.size("gram").alias("n"), "items")


def contaminated_words(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that have a window of an item: ``key``, ``n_hit`` (words inside windows), ``items``."""
    windows = cut_lineage(keyed_by_rarest(cut_lineage(item_windows(items)), docs))
    passes = max(1, -(-windows.count() // BROADCAST_WINDOWS))
    part = F.pmod(F.xxhash64("gram"), F.lit(passes))
    found = occurrences(docs, windows.filter(part == 0))
    for i in range(1, passes):
        found = found.union(occurrences(docs, windows.filter(part == i)))
    hit = F.flatten(F.transform("places", lambda p: F.sequence(p["at"], p["at"] + p["n"] - 1)))
    return (
        found.groupBy("key")
        .agg(F.collect_set(F.struct("at", "n")).alias("places"), F.collect_set("items").alias("items"))
        .select(
            "key",
            F.size(F.array_distinct(hit)).cast("long").alias("n_hit"),
            F.array_distinct(F.flatten("items")).alias("items"),
        )
    )


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Say for every document how much of it lies inside benchmark items.

    Returns a row for each row of ``docs``: ``doc_id``, ``n_words``, ``n_hit``
    (words inside a window of an item), ``items`` (their ids) and
    ``contaminated`` (at least 1 word in 20 is hit). Null and blank texts have
    no words and are clean, as is every document if there are no items. Repeated
    rows get the same answer. An item that is repeated counts once; one without
    an id is found but not named. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    counted = docs.select(
        "doc_id", row_key().alias("key"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).alias("n_words")
    )
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return counted.join(contaminated_words(docs, items), "key", "left").select(
        "doc_id",
        F.col("n_words").cast("long"),
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<bigint>")).alias("items"),
        ((n_hit > 0) & (CONTAMINATED_ONE_IN * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    whole = docs.select(F.struct("*").alias("doc"), row_key().alias("key"))
    hits = contaminated_words(docs.select("doc_id", "text"), items).select("key", "n_hit")
    clean = F.col("n_hit").isNull() | (CONTAMINATED_ONE_IN * F.col("n_hit") < F.regexp_count("doc.text", F.lit(WORD)))
    return whole.join(hits, "key", "left").filter(clean).select("doc.*")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Measure benchmark passages in every document of the corpus."""
    found = contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    names = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        "contaminated",
    )
