"""Secrets in documents: sure ones by their form, weak ones where their parts stand together.

Labelled values, cloud access keys and long hex strings count wherever they stand. A
name, a random-looking value or an address says little by itself. Together they are a
credential, so they are reported only where complementary parts lie within reach of
one another: secrets beside the names they belong to, and addresses beside a secret.

Workers find the parts, Spark links them: every part has a scope around it, and parts of
one document are joined where their scopes overlap.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from picoseq.llm.tables import read
from picoseq.operators.intervals import overlap_join
from picoseq.session import cut_lineage

VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kind, a string without which nothing can match (if there is one), pattern, and the least
# length of the last group. Base kinds come first; of them, all stay.
BASE = [
    ("assign", None, re.compile(rf"(?ai:password|passwd|secret|token|api_?key){VALUE}"), 6),
    ("access", "AKIA", re.compile("(AKIA[A-Z0-9]+)"), 20),
    ("hex", None, re.compile("(?<![0-9a-f])([0-9a-f]{24,})"), 24),
]
# Weak kinds in order of precedence: what one has taken, the next cannot use.
WEAK = [
    ("endpoint", "://", re.compile(r"""(?<![A-Za-z0-9+.-])([A-Za-z][A-Za-z0-9+.-]*+://[^\s"'<>]+)"""), 8),
    (
        "identifier",
        None,
        re.compile(rf"(?ai:(?<![a-z])(?:user(?:_?name|_?id)?|login|account(?:_?id)?|client_?id|(?:access_?)?key_?id)){VALUE}"),
        3,
    ),
    ("value", None, re.compile("(?<![A-Za-z0-9+/_=-])([A-Za-z0-9+/_=-]{20,})"), 20),
]
KINDS = [kind for kind, *_ in [*BASE, *WEAK]]
# A value looks random if it mixes capitals, small letters and digits.
MIXED = [re.compile(x) for x in ("[A-Z]", "[a-z]", "[0-9]")]
# What the kinds are in a credential.
SECRETS = ["assign", "hex", "value"]
NAMES = ["access", "identifier"]
# Characters between two parts that still belong together.
REACH = 200

Span = tuple[int, int, int]
SPANS = "array<struct<start: long, kind: int, end: long>>"


def matches(text: str, kind: tuple) -> Iterator[tuple[int, int]]:
    name, sign, pattern, least = kind
    if sign is None or sign in text:
        for m in pattern.finditer(text):
            if len(m[1]) >= least and (name != "value" or all(x.search(m[1]) for x in MIXED)):
                yield m.span()


def without(text: str, spans: list[tuple[int, int]]) -> str:
    """The text with line feeds in place of the given stretches, which are in order."""
    pieces, at = [], 0
    for start, end in spans:
        pieces += [text[at:start], "\n" * (end - max(at, start))]
        at = max(at, end)
    return "".join([*pieces, text[at:]])


def parts_of(text: str) -> tuple[list[Span], list[Span]]:
    """Base spans, and the weak parts outside them: start, number of the kind, end."""
    base = sorted((start, KINDS.index(kind[0]), end) for kind in BASE for start, end in matches(text, kind))
    rest = without(text, [(start, end) for start, _, end in base]) if base else text
    weak = []
    for kind in WEAK:
        if own := list(matches(rest, kind)):
            weak += [(start, KINDS.index(kind[0]), end) for start, end in own]
            rest = without(rest, own)
    return base, weak


def with_parts(docs: DataFrame) -> DataFrame:
    """``row`` (a number for each row), ``doc_id``, ``base`` and ``weak``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            found = [parts_of(text.as_py() or "") for text in batch.column(1)]
            rows = pa.array(range(row, row + len(found)), pa.int64())
            row += len(found)
            base, weak = (
                pa.array([[dict(zip(("start", "kind", "end"), s)) for s in spans] for spans in column], spans_type)
                for column in (zip(*found) if found else ((), ()))
            )
            yield pa.record_batch([rows, batch.column(0), base, weak], ["row", "doc_id", "base", "weak"])

    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        find, f"row long, doc_id long, base {SPANS}, weak {SPANS}"
    )


def is_kind(names: list[str]) -> Column:
    return F.col("kind").isin([KINDS.index(name) for name in names])


def beside(parts: DataFrame, others: DataFrame) -> DataFrame:
    """The ``parts`` within reach of any of ``others`` in their row, each once."""

    def scopes(spans: DataFrame, prefix: str, reach: int) -> DataFrame:
        return spans.select(
            F.col("row").alias(f"{prefix}chrom"),
            (F.col("start") - reach).alias(f"{prefix}start"),
            (F.col("end") + reach - 1).alias(f"{prefix}end"),
            F.lit(None).cast("string").alias(f"{prefix}strand"),
            F.struct("start", "kind", "end").alias(f"{prefix}span"),
        )

    near = overlap_join(scopes(parts, "a_", REACH), scopes(others, "b_", 0), "any", width=8 * REACH)
    return near.select(F.col("a_chrom").alias("row"), "a_span.*").distinct()


def linked_parts(found: DataFrame) -> DataFrame:
    """The weak parts that stand beside what completes them: ``row``, ``start``, ``kind`` and ``end``."""
    # Texts without weak parts have nothing to link.
    parts = found.filter(F.size("weak") > 0).select("row", F.explode(F.concat("base", "weak")).alias("span"))
    parts = cut_lineage(parts.select("row", "span.*"))
    secrets, names = parts.filter(is_kind(SECRETS)), parts.filter(is_kind(NAMES))
    values = cut_lineage(beside(secrets.filter(is_kind(["value"])), names))
    identifiers = beside(names.filter(is_kind(["identifier"])), secrets)
    sure = secrets.filter(~is_kind(["value"])).unionByName(values)
    return values.unionByName(identifiers).unionByName(beside(parts.filter(is_kind(["endpoint"])), sure))


def secret_spans(docs: DataFrame) -> DataFrame:
    """Find the secrets of every document.

    Returns a row for each row of ``docs``: ``doc_id``, ``base`` (spans that count by
    their form) and ``spans`` (those and the linked parts), arrays of (start, kind, end)
    in code points, sorted by start; ``kind`` is a place in ``KINDS``. Null and empty texts
    have no spans; repeated rows are answered as often as they occur. Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    found = cut_lineage(with_parts(docs))
    linked = linked_parts(found).groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("linked"))
    spans = F.array_sort(F.concat("base", F.coalesce("linked", F.array().cast(SPANS))))
    return found.drop("weak").join(linked, "row", "left").select("doc_id", "base", spans.alias("spans"))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of all spans, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Count and place the secrets of every document of the corpus."""

    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return secret_spans(read(spark, folder, "documents")).select(
        "doc_id",
        *map(count, range(len(BASE))),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
