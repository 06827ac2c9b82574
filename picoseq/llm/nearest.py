"""Exact top-k inner products by the threshold algorithm over sorted lists.

Vectors are dealt into blocks of bounded size, and so are the queries; every
block of queries meets every block of vectors in one task. In a block each
dimension has a list of the vectors sorted by their component. A query walks all
lists from their best end for it, scores the vectors it meets, and stops as soon
as the components where it stands could not give a vector not met yet a score as
high as the k-th best so far. The best of the blocks are merged per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from picoseq.llm.tables import read
from picoseq.session import cut_lineage

TOP = 10
SCALE = 1024
# Queries are the vectors whose id this number divides.
QUERY_EVERY = 100
BLOCK_VECTORS = 2048
BLOCK_QUERIES = 1024
FIRST_DEPTH = 16


def best_of_block(
    matrix: np.ndarray, ids: np.ndarray, lists: np.ndarray, query: np.ndarray, own: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best vectors of a block for one query, ties to smaller ids.

    ``lists`` has a column for each dimension: the rows of ``matrix`` from the
    smallest to the largest component. The vector with id ``own`` is left out.
    """
    used = np.flatnonzero(query)
    falling = query[used] > 0
    met = np.zeros(len(ids), bool)
    rows, scores, depth = np.empty(0, np.int64), np.empty(0, np.int64), FIRST_DEPTH
    while True:
        depth = min(depth, len(ids)) if len(used) else len(ids)
        places = np.where(falling, len(ids) - depth, depth - 1)
        ahead = np.concatenate([lists[-depth:, used[falling]].ravel(), lists[:depth, used[~falling]].ravel()])
        fresh = np.zeros(len(ids), bool)
        fresh[ahead if depth < len(ids) else slice(None)] = True
        fresh &= ~met
        met |= fresh
        new = np.flatnonzero(fresh & (ids != own))
        rows, scores = np.concatenate([rows, new]), np.concatenate([scores, matrix[new] @ query])
        best = np.lexsort((ids[rows], -scores))[:k]
        rows, scores = rows[best], scores[best]
        if depth == len(ids):
            return ids[rows], scores
        bound = matrix[lists[places, used], used] @ query[used]
        # An unmet vector may reach the bound, and win a tie by its id.
        if len(rows) == k and bound < scores[-1]:
            return ids[rows], scores
        depth *= 4


def search_blocks(k: int):
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        def as_matrix(table: pa.Table) -> np.ndarray:
            values = table.column("vector").combine_chunks()
            return np.asarray(values.flatten()).reshape(table.num_rows, -1)

        ids, matrix = np.asarray(vectors.column("id")), as_matrix(vectors) if vectors.num_rows else None
        out: list[tuple[np.ndarray, ...]] = []
        if matrix is not None and queries.num_rows:
            lists = np.argsort(matrix, axis=0, kind="stable")
            for own, query in zip(np.asarray(queries.column("id")), as_matrix(queries)):
                found, scores = best_of_block(matrix, ids, lists, query, own, k)
                out.append((np.full(len(found), own), found, scores))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return search


def scaled(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down to integers."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def usable(vector: Column) -> Column:
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def top_products(vectors: DataFrame, every: int = QUERY_EVERY, k: int = TOP, scale: int = SCALE) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; rows whose id ``every``
    divides are the queries, and a query is not its own candidate. Returns
    ``query_id``, ``rank`` (from 1; ties go to the smaller ``vec_id``),
    ``vec_id`` and ``score``, an exact integer that must fit 64 bits.

    Rows with a null id, a null vector, or a null or non-finite component take
    no part. Repeated rows count once. Only vectors of the same length are
    compared. A query with fewer than ``k`` candidates gets all of them. Other
    columns are ignored.
    """
    exact = vectors.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("id"), scaled(F.col("embedding"), scale).alias("vector")
    )
    exact = cut_lineage(exact.distinct().withColumn("length", F.size("vector")))
    asked = exact.filter(F.col("id") % every == 0)
    blocks = max(1, -(-exact.count() // BLOCK_VECTORS))
    query_blocks = max(1, -(-asked.count() // BLOCK_QUERIES))

    def dealt(rows: DataFrame, own: str, n: int, other: str, copies: int) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
        every_other = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        return rows.select("id", "vector", "length", block.alias(own)).withColumn(other, every_other)

    keys = ["length", "query_block", "block"]
    queries = dealt(asked, "query_block", query_blocks, "block", blocks)
    candidates = dealt(exact, "block", blocks, "query_block", query_blocks)
    best = (
        queries.groupBy(*keys)
        .cogroup(candidates.groupBy(*keys))
        .applyInArrow(search_blocks(k), "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten best partners of every hundredth vector of the corpus."""
    return top_products(read(spark, folder, "embeddings"))
