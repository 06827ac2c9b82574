"""Text quality from random-indexing word vectors and a small neural network.

Every word has a sparse random index vector that follows from its hash. Its
word vector is the sum of the index vectors of the words next to it, over all
documents of the corpus. A word is known by its spelling and by its shape
(letters, digits and signs without their number), so that unseen spellings have
a meaning too; both are hashed into a table of fixed size. A document is the
mean of its words' vectors, and a two-layer network turns that into a
probability, made honest by a temperature fitted on rows the network has not
seen.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from picoseq.llm.tables import read

SLOTS = 1 << 14
DIMENSIONS = 32
NONZERO = 2
# Most labelled documents that the network is fitted on. Word vectors and scores
# always cover all documents.
FIT_ROWS = 20_000
HIDDEN = 24
EPOCHS = 400
LEARNING_RATE = 0.02
DECAY = 1e-4
GOOD = 0.7
SEED = 11


# Letters become A or a (bytes outside ASCII count as small letters), digits 9.
SHAPES = bytes(
    65 if 65 <= c <= 90 else 97 if 97 <= c <= 122 or c > 127 else 57 if 48 <= c <= 57 else c for c in range(256)
)


class ShapeSlots(dict):
    """Slot of a word's shape, in which a run of one sign counts once."""

    def __missing__(self, signs: bytes) -> int:
        slot = zlib.crc32(b" " + re.sub(rb"(.)\1+", rb"\1", signs)) % SLOTS
        if len(signs) < 64:
            self[signs] = slot
        return slot


SAME_AS_BEFORE = zlib.crc32(b" =") % SLOTS


def document_slots(text: bytes | None, shapes: ShapeSlots) -> np.ndarray:
    """Slots of spelling and shape for each word; a repeated word has a shape of its own."""
    words = (text or b"").split()
    found = np.empty((len(words), 2), np.int64)
    found[:, 0] = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % SLOTS
    signs = (text or b"").translate(SHAPES).split()
    found[:, 1] = np.fromiter(map(shapes.__getitem__, signs), np.int64, len(words))
    found[np.flatnonzero(found[1:, 0] == found[:-1, 0]) + 1, 1] = SAME_AS_BEFORE
    return found


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the few non-zero components of every slot's index vector."""
    rng = np.random.default_rng(SEED)
    return rng.integers(0, DIMENSIONS, (SLOTS, NONZERO)), rng.choice([-1.0, 1.0], (SLOTS, NONZERO))


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Vectors of all slots, of length one, learned from every document.

    Each task sums over its documents first, so what is shuffled and collected
    depends on the size of the table of vectors, not on the texts.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = index_vectors()
        shapes, total = ShapeSlots(), np.zeros(SLOTS * DIMENSIONS)
        for batch in batches:
            for text in batch.column(0):
                words = document_slots(text.as_py(), shapes)
                for at in range(0, len(words) - 1, 65536):
                    left, right = words[at : at + 65536], words[at + 1 : at + 65537]
                    left = left[: len(right)]
                    for own, near in ((left, right), (right, left)):
                        target = own[:, :, None, None] * DIMENSIONS + places[near][:, None]
                        weight = np.broadcast_to(signs[near][:, None], target.shape)
                        np.add.at(total, target.ravel(), weight.ravel())
        total = total.reshape(SLOTS, DIMENSIONS)
        used = np.flatnonzero(total.any(axis=1))
        values = pa.FixedSizeListArray.from_arrays(total[used].ravel(), DIMENSIONS).cast(pa.list_(pa.float64()))
        yield pa.record_batch([pa.array(used, pa.int32()), values], ["slot", "vector"])

    parts = docs.select(F.col("text").cast("binary")).mapInArrow(gather, "slot int, vector array<double>")
    sums = parts.groupBy("slot").agg(F.array(*(F.sum(F.col("vector")[i]) for i in range(DIMENSIONS))).alias("vector"))
    vectors = np.zeros((SLOTS, DIMENSIONS))
    table = sums.toArrow()
    if table.num_rows:
        vectors[np.asarray(table["slot"])] = np.asarray(table["vector"].combine_chunks().flatten()).reshape(-1, DIMENSIONS)
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.where(length > 0, length, 1)).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray, shapes: ShapeSlots) -> np.ndarray:
    """Mean spelling and shape vector of each document; zero without words."""
    out = np.zeros((len(texts), 2 * DIMENSIONS), np.float32)
    for i, text in enumerate(texts):
        words = document_slots(text.as_py(), shapes)
        for at in range(0, len(words), 65536):
            out[i] += vectors[words[at : at + 65536]].sum(0).ravel() / len(words)
    return out


class Network(NamedTuple):
    """Standardisation, two layers and the temperature of their output."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        layer = np.tanh((features - self.mean) / self.scale @ self.hidden + self.hidden_bias)
        return layer @ self.out + self.out_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features) / self.temperature)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit(features: np.ndarray, labels: np.ndarray) -> Network:
    """Train on four fifths of the rows by Adam and fit the temperature on the last fifth."""
    rng = np.random.default_rng(SEED)
    order = rng.permutation(len(labels))
    held, used = np.split(order, [len(order) // 5])
    x, y = features[used].astype(float), labels[used].astype(float)
    mean, scale = x.mean(0), x.std(0) + 1e-3
    weights = [
        rng.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], HIDDEN)),
        np.zeros(HIDDEN),
        rng.normal(0, 1 / np.sqrt(HIDDEN), HIDDEN),
        np.zeros(1),
    ]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    z = (x - mean) / scale
    for step in range(1, EPOCHS + 1):
        layer = np.tanh(z @ weights[0] + weights[1])
        error = (sigmoid(layer @ weights[2] + weights[3]) - y) / len(y)
        back = np.outer(error, weights[2]) * (1 - layer**2)
        gradients = [z.T @ back + DECAY * weights[0], back.sum(0), layer.T @ error + DECAY * weights[2], error.sum(keepdims=True)]
        for w, g, m, v in zip(weights, gradients, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= LEARNING_RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    network = Network(mean, scale, *weights)
    if len(held):
        logits, truth = network.logits(features[held]), labels[held]

        def loss(temperature: float) -> float:
            p = np.clip(sigmoid(logits / temperature), 1e-9, 1 - 1e-9)
            return -np.where(truth == 1, np.log(p), np.log(1 - p)).mean()

        network = network._replace(temperature=min(np.geomspace(0.5, 10, 60), key=loss))
    return network


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents whose labels are kept for evaluation; those without an id never are."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, Network | None]:
    """Word vectors of the corpus and the network; None without any usable label."""
    vectors = word_vectors(docs)
    usable = labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
    known = usable.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("most"))
    known = known.filter("quality = most").orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes = ShapeSlots()
        for batch in batches:
            rows = pooled(batch.column(2), vectors, shapes)
            values = pa.FixedSizeListArray.from_arrays(rows.ravel(), rows.shape[1]).cast(pa.list_(pa.float32()))
            yield pa.record_batch([batch.column(0), batch.column(1), values], ["doc_id", "quality", "features"])

    labelled = docs.select("doc_id", "text").join(F.broadcast(known.select("doc_id", "quality")), "doc_id")
    rows = (
        labelled.select(F.col("doc_id").cast("long"), F.col("quality").cast("int"), F.col("text").cast("binary"))
        .mapInArrow(features, "doc_id long, quality int, features array<float>")
        .toArrow()
        .sort_by([("doc_id", "ascending")])
    )
    if not rows.num_rows:
        return vectors, None
    matrix = np.asarray(rows["features"].combine_chunks().flatten()).reshape(rows.num_rows, -1)
    return vectors, fit(matrix, np.asarray(rows["quality"]))


def quality_score(text: Column, vectors: np.ndarray, network: Network | None) -> Column:
    """Probability of good quality; 0.5 where nothing could be learned."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shapes = ShapeSlots()
        for texts in batches:
            if network is None:
                yield pa.array(np.full(len(texts), 0.5))
            else:
                yield pa.array(network.probabilities(pooled(texts, vectors, shapes)))

    return score(text.cast("binary"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of the corpus, learning from the labels that are not held out."""
    docs = read(spark, folder, "documents")
    score = quality_score(F.col("text"), *learn(docs, read(spark, folder, "labels")))
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
