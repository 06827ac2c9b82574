"""A hash tree over a dataset: one root for all rows, and for each row the proof that it belongs.

The rows of each part are leaves in a fixed order. Every ``FAN`` consecutive
nodes become the digest of their concatenation until one is left, the part's
root; the parts' roots are joined in the same way. Digests are SHA-256 in hex.

Aligned blocks of ``BLOCK`` leaves are worked on apart. A block keeps each of its
levels as one string, in which nodes lie at fixed places: parents are digests of
fixed-width substrings, and the siblings of a node are the substrings to its left
and right. The roots of the blocks are the leaves of the next, smaller table, so
neither a task nor the driver ever holds more than a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from picoseq.llm.tables import read
from picoseq.operators.ordering import with_row_id
from picoseq.session import cut_lineage

# Nodes that make one parent, and levels that a block spans.
FAN = 8
LEVELS = 3
BLOCK = FAN**LEVELS
# Characters of a digest.
WIDTH = 64
DOCUMENT_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def row_digest(*values: str | Column) -> Column:
    """Digest of a row's values; each is written with its length, so that no two rows look alike."""

    def written(value: str | Column) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, values)), 256)


def parents(level: Column) -> Column:
    """The next level's string: a digest for each run of ``FAN`` nodes, the last of which may be shorter."""
    run = FAN * WIDTH
    last = F.floor((F.length(level) - 1) / run).cast("int")
    return F.array_join(
        F.transform(F.sequence(F.lit(0), last), lambda i: F.sha2(F.substring(level, i * run + 1, F.lit(run)), 256)), ""
    )


def in_blocks(nodes: DataFrame) -> DataFrame:
    """Group nodes into blocks: ``part``, ``block``, ``total``, ``rows``, ``levels`` and ``top``.

    ``nodes`` has ``part``, ``at`` (place in the part, from 0), ``total`` (nodes of
    the part), ``node`` and ``row``. ``levels`` are those with siblings, as binary,
    in which substrings are found without a scan; ``top`` is the block's last node.
    """
    grouped = nodes.groupBy("part", F.floor(F.col("at") / BLOCK).alias("block"), "total").agg(
        F.array_sort(F.collect_list(F.struct("at", "node", "row"))).alias("rows")
    )
    grown = grouped.withColumn("level0", F.array_join("rows.node", ""))
    for i in range(LEVELS):
        grown = grown.withColumn(f"level{i + 1}", F.when(F.col("total") > FAN**i, parents(F.col(f"level{i}"))))
    kept = [F.when(F.col("total") > FAN**i, F.col(f"level{i}")).cast("binary") for i in range(LEVELS)]
    return grown.select(
        "part",
        "block",
        "total",
        F.transform("rows", lambda r: F.struct(r["node"].alias("node"), r["row"].alias("row"))).alias("rows"),
        F.array_compact(F.array(*kept)).alias("levels"),
        F.coalesce(*(f"level{i}" for i in range(LEVELS, -1, -1))).alias("top"),
    )


def climb(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of every round, from the leaves up to where each part is one block."""
    rounds = [cut_lineage(in_blocks(nodes))]
    most = rounds[0].agg(F.max("total")).first()[0] or 0
    while most > BLOCK:
        most = -(-most // BLOCK)
        above = rounds[-1].select(
            "part",
            F.col("block").alias("at"),
            F.ceil(F.col("total") / BLOCK).alias("total"),
            F.col("top").alias("node"),
            F.col("block").alias("row"),
        )
        rounds.append(cut_lineage(in_blocks(above)))
    return rounds


def siblings(level: Column, at: Column) -> Column:
    """What stands left and right of the node at place ``at`` in its run."""
    here = at % FAN
    return F.struct(
        F.substring(level, (at - here) * WIDTH + 1, here * WIDTH).alias("left"),
        F.substring(level, (at + 1) * WIDTH + 1, (FAN - 1 - here) * WIDTH).alias("right"),
    )


def descend(rounds: list[DataFrame], above: DataFrame, carried: list[str]) -> DataFrame:
    """Every leaf's ``node``, ``row`` and ``path``, with the columns ``carried`` over from ``above``.

    ``above`` has, for each part, ``part``, ``block`` 0 and the path from the part's
    root upwards. Each join meets a block with the one row that stands for it.
    """

    def own_path(level: Column, depth: Column) -> Column:
        return siblings(level, F.call_function("shiftright", F.col("i"), depth * (FAN.bit_length() - 1)))

    for blocks in reversed(rounds):
        leaves = blocks.join(above, ["part", "block"]).select(
            "part", "block", "levels", "path", *carried, F.posexplode("rows").alias("i", "leaf")
        )
        above = leaves.select(
            "part",
            (F.col("block") * BLOCK + F.col("i")).alias("block"),
            F.concat(F.transform("levels", own_path), "path").alias("path"),
            *carried,
            "leaf.node",
            "leaf.row",
        )
    return above


def with_proofs(rows: DataFrame, part: str, order: str, leaf: str) -> DataFrame:
    """Join the digests ``leaf`` of all rows to one root and give each row its proof.

    Rows of one ``part`` are ordered by ``order`` (rows alike in it by their digest),
    parts by name; nulls come first and form a part of their own. Returns ``row``
    (the columns as they came), ``node`` (its leaf), ``subroot`` (of its part),
    ``root`` and ``path``: the siblings left and right of the row's node on every
    level, from the leaf to the root. Repeated rows are leaves of their own. A
    table without rows gives none.
    """
    # A name that is never null, ordered as the part itself.
    name = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit(""))
    leaves = cut_lineage(
        rows.select(
            name.alias("part"),
            F.col(order).alias("order"),
            F.col(leaf).alias("node"),
            # Spreads rows that are alike over several tasks.
            F.monotonically_increasing_id().alias("number"),
            F.struct("*").alias("row"),
        )
    )
    rounds = climb(placed(leaves, ["order", "node", "number"]))
    tops = rounds[-1].select(F.lit("").alias("part"), F.col("part").alias("row"), F.col("top").alias("node"))
    upper = climb(placed(tops, ["row"]))
    root = upper[-1].select(
        "part", "block", F.col("top").alias("root"), F.array().cast("array<struct<left: binary, right: binary>>").alias("path")
    )
    parts = descend(upper, root, ["root"]).select(
        F.col("row").alias("part"), F.lit(0).cast("long").alias("block"), F.col("node").alias("subroot"), "root", "path"
    )
    return descend(rounds, cut_lineage(parts), ["subroot", "root"]).select("row", "node", "subroot", "root", "path")


def placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add each node's place ``at`` in its part, and the part's ``total``."""
    numbered = with_row_id(nodes, order, ["part"], "at", "total")
    return numbered.select("part", (F.col("at") - 1).alias("at"), "total", "node", "row")


def proof(path: Column) -> Column:
    """All siblings of a path, from the leaf to the root and from left to right."""
    return F.aggregate(path, F.lit("").cast("binary"), lambda done, s: F.concat(done, s["left"], s["right"]))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings; another than the true one if either was changed."""
    return F.aggregate(
        path, leaf, lambda node, s: F.sha2(F.concat(s["left"], node.cast("binary"), s["right"]), 256)
    )


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The documents' manifest by language: ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``path``."""
    docs = read(spark, folder, "documents")
    leaves = docs.select("doc_id", "lang", row_digest(*DOCUMENT_COLUMNS).alias("leaf"))
    return with_proofs(leaves, "lang", "doc_id", "leaf").select("row.doc_id", F.col("node").alias("leaf"), "subroot", "root", "path")
