"""Personal data in documents: fixed patterns, and more spans by weak supervision.

E-mail addresses, IP addresses, card numbers and international phone numbers
follow from patterns and checks alone. Further candidates (national phone
numbers, account numbers, credentials) are uncertain. Three labelers
vote on each of them: one by the form of the value, one by lists of cue words
before it, one by the characters around it. Expectation-maximisation estimates
how reliable each labeler is from the votes of the whole corpus, and the
resulting probabilities train a naive Bayes classifier on features of the span,
which decides.

Everything that touches documents is a DataFrame expression. Training sees
counts of vote and feature combinations, whose number is bounded by their
design, never single spans.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from picoseq.llm.tables import read
from picoseq.session import cut_lineage


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def is_address(value: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return value.rlike(rf"^{part}(?:\.{part}){{3}}$")


def is_card(value: Column) -> Column:
    return F.length(digits(value)).between(12, 19) & F.call_function("luhn_check", digits(value))


def is_phone(value: Column) -> Column:
    return F.length(digits(value)).between(9, 15)


class Kind(NamedTuple):
    """Only texts that match ``sign`` are searched for ``pattern``; ``valid`` keeps some matches."""

    name: str
    sign: str
    pattern: str
    valid: Callable[[Column], Column] | None = None


# The patterns start where a run of their first characters starts or where the
# last match ended, and possessive quantifiers never give characters back. They
# find the leftmost matches in time linear in the text, however long its runs.
BASE_KINDS = [
    Kind(
        "email",
        "@",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Kind("ip", r"[0-9]\.[0-9]", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", is_address),
    Kind("card", r"[0-9][\x20-]?[0-9]", r"[0-9](?:[\x20-]?[0-9])++", is_card),
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", is_phone),
]
CANDIDATE_KINDS = [
    Kind(
        "phone",
        r"[0-9]{3}[\x20.-][0-9]{4}",
        r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])",
    ),
    Kind("account", "[0-9]{13}", r"(?<![0-9.-])[0-9]{13,19}(?![0-9.-])"),
    # Values after = or :, in either kind of quotes or in none. Without quotes a value
    # ends in a letter or digit, and one of digits only is no credential.
    Kind(
        "secret",
        r"[=:]\x20?[\"'A-Za-z0-9_]",
        r"""(?<=[=:]\x20?")[^"\s]{16,}+(?=")|(?<=[=:]\x20?')[^'\s]{16,}+(?=')"""
        r"|(?<=[=:]\x20?)(?![0-9.-]++(?![A-Za-z0-9_=+/~]))[A-Za-z0-9_](?:[.~+/-]*+[A-Za-z0-9_=]){15,}+",
    ),
]
KIND_ORDER = ["email", "ip", "card", "phone", "account", "secret"]
# Forms that speak for a candidate of each kind.
FORMS = {
    "phone": r"^\(?[2-9][0-9]{2}",
    "account": "^(?:4|5[1-5]|2[2-7]|3[47]|6)",
    "secret": "^(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9+/=_.~-]+$",
}
# Words shortly before a candidate that speak for each kind, and words that speak against all.
CUES = {
    "phone": "phone|tel|call|mobile|fax|contact",
    "account": "card|visa|account|iban|bank|payment",
    "secret": "token|passw|secret|key|credential|auth",
}
COUNTER_CUES = "version|isbn|issn|doi|page|figure|checksum|example"
CUE_REACH = 30
FEATURES = ["form", "cue", "edges", "size", "before"]
EM_ROUNDS = 50
# Array items that are walked at once. Appending to an array copies it, so long arrays are
# built from pieces of this size.
PIECE = 64


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is made once; as a column it would be made or copied for every array item."""
    return F.transform(F.array(value), use)[0]


def walked(items: Column, start: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """Walk along an array: ``step`` turns the state so far and an item into the next state and a result.

    Returns the array of the results, which are of the SQL type ``kind``.
    """
    nothing = F.array().cast(f"array<{kind}>").alias("out")

    def one(done: Column, item: Column) -> Column:
        state, result = step(done["state"], item)
        return F.struct(state.alias("state"), F.concat(done["out"], F.array(result)).alias("out"))

    def along(own: Column) -> Column:
        def piece(done: Column, i: Column) -> Column:
            before = F.struct(F.element_at(done, -1)["state"].alias("state"), nothing)
            return F.concat(done, F.array(F.aggregate(F.slice(own, i * PIECE + 1, F.lit(PIECE)), before, one)))

        last = F.floor(F.greatest(F.size(own) - 1, F.lit(0)) / PIECE).cast("int")
        pieces = F.aggregate(F.sequence(F.lit(0), last), F.array(F.struct(start.alias("state"), nothing)), piece)
        return F.flatten(F.transform(pieces, lambda p: p["out"]))

    return bound(items, along)


def wide(text: Column) -> Column:
    """The text with four bytes for each code point, of which any part is found without a scan."""
    return F.encode(text, "UTF-32")


def part_of(wide_text: Column, start: Column, length: Column) -> Column:
    return F.decode(F.substring(wide_text, 4 * start + 1, 4 * length), "UTF-32")


def spans_of(text: Column, kind: Kind) -> Column:
    """Valid matches of a kind: array of (start, end, value) in code points, end exclusive."""
    pairs = F.zip_with(
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
        F.split(text, kind.pattern, -1),
        lambda value, gap: F.struct(value.alias("value"), F.length(gap).alias("gap")),
    )

    def placed_at(at: Column, pair: Column) -> tuple[Column, Column]:
        start = at + pair["gap"]
        end = start + F.length(pair["value"])
        return end, F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))

    # The text between matches gives their places; behind the last gap is no match.
    span = "struct<start: int, end: int, value: string>"
    nothing = F.array().cast(f"array<{span}>")
    spans = walked(F.filter(pairs, lambda pair: pair["value"].isNotNull()), F.lit(0), placed_at, span)
    if kind.valid:
        spans = F.filter(spans, lambda span: kind.valid(span["value"]))
    return F.when(text.rlike(kind.sign), spans).otherwise(nothing)


def placed(span: Column, name: str) -> list[Column]:
    """Fields by which spans of all kinds are sorted."""
    order = F.lit(KIND_ORDER.index(name)).alias("order")
    return [span["start"].alias("start"), order, span["end"].alias("end"), F.lit(name).alias("kind")]


def base_spans(text: Column) -> Column:
    def named(name: str) -> Callable[[Column], Column]:
        return lambda span: F.struct(*placed(span, name))

    found = [F.transform(spans_of(text, kind), named(kind.name)) for kind in BASE_KINDS]
    return F.array_sort(F.concat(*found))


def candidate_spans(text: Column, wide_text: Column, base: Column) -> Column:
    """Uncertain spans outside the base spans, with the labelers' votes and other features."""

    def described(name: str) -> Callable[[Column], Column]:
        def describe(span: Column) -> Column:
            reach = F.least(span["start"], F.lit(CUE_REACH))
            before = F.lower(part_of(wide_text, span["start"] - reach, reach))
            after = part_of(wide_text, span["end"], F.lit(1))
            apart = ~before.rlike(r"[\p{L}\p{N}]$") & ~after.rlike(r"^[\p{L}\p{N}]")
            return F.struct(
                *placed(span, name),
                F.when(span["value"].rlike(FORMS[name]), "for").otherwise("against").alias("form"),
                F.when(before.rlike(COUNTER_CUES), "against")
                .when(before.rlike(CUES[name]), "for")
                .otherwise("none")
                .alias("cue"),
                F.when(apart, "for").otherwise("against").alias("edges"),
                F.least(F.floor(F.length(span["value"]) / 8), F.lit(8)).cast("string").alias("size"),
                F.when(before.rlike(r"\s$"), "space")
                .when(before.rlike("[\"'(]$"), "quote")
                .otherwise("other")
                .alias("before"),
            )

        return describe

    found = F.concat(*(F.transform(spans_of(text, kind), described(kind.name)) for kind in CANDIDATE_KINDS))
    return F.filter(
        found,
        lambda c: ~F.exists(base, lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])),
    )


def with_found(docs: DataFrame) -> DataFrame:
    """``doc`` (the row as it came), ``base``, ``candidates`` and ``wide`` (the text); a null text counts as empty."""
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    based = docs.select(F.struct("*").alias("doc")).withColumns({"base": base_spans(text), "wide": wide(text)})
    return based.withColumn(
        "candidates", bound(F.struct("wide", "base"), lambda x: candidate_spans(text, x["wide"], x["base"]))
    )


def label_probabilities(counts: dict[tuple[str, ...], int]) -> dict[tuple[str, ...], float]:
    """Probability that each combination of votes means personal data, by expectation-maximisation.

    ``counts`` has how often each combination of the three labelers' votes occurs.
    """
    share = {
        votes: (1 + votes.count("for")) / (2 + votes.count("for") + votes.count("against")) for votes in counts
    }
    for _ in range(EM_ROUNDS):
        true = sum(n * share[votes] for votes, n in counts.items())
        total = sum(counts.values())
        given: dict[tuple, float] = defaultdict(float)
        for votes, n in counts.items():
            for labeler, vote in enumerate(votes):
                given[labeler, vote, True] += n * share[votes]
                given[labeler, vote, False] += n * (1 - share[votes])
        for votes in counts:
            odds = math.log((true + 1) / (total - true + 1))
            for labeler, vote in enumerate(votes):
                odds += math.log((given[labeler, vote, True] + 1) / (true + 3))
                odds -= math.log((given[labeler, vote, False] + 1) / (total - true + 3))
            share[votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return share


def classifier(counts: list[Row]) -> dict[str, float]:
    """Log-odds of every feature value of each kind, from counts of feature combinations."""
    weights = {}
    for name in {row["kind"] for row in counts}:
        own = [row for row in counts if row["kind"] == name]
        votes: dict[tuple[str, ...], int] = defaultdict(int)
        for row in own:
            votes[row["form"], row["cue"], row["edges"]] += row["count"]
        share = label_probabilities(votes)
        true = sum(row["count"] * share[row["form"], row["cue"], row["edges"]] for row in own)
        false = sum(row["count"] for row in own) - true
        weights[name] = math.log((true + 1) / (false + 1))
        for feature in FEATURES:
            seen: dict[str, list[float]] = defaultdict(lambda: [1.0, 1.0])
            for row in own:
                p = share[row["form"], row["cue"], row["edges"]]
                seen[row[feature]][0] += row["count"] * p
                seen[row[feature]][1] += row["count"] * (1 - p)
            for value, (yes, no) in seen.items():
                odds = yes / (true + len(seen)) / (no / (false + len(seen)))
                weights[f"{name} {feature} {value}"] = math.log(odds)
    return weights


def learn(found: DataFrame) -> dict[str, float]:
    """Train the span classifier on all candidates of ``found``.

    The driver gets one row for each combination of features, a few thousand at
    most whatever the number of documents.
    """
    # A plain explode would first search the texts for those without candidates, span by span.
    candidates = found.select(F.explode_outer("candidates").alias("c")).filter("c is not null").select("c.*")
    return classifier(candidates.groupBy("kind", *FEATURES).count().collect())


def all_spans(weights: dict[str, float]) -> Column:
    """Base spans and the candidates that the classifier takes for personal data, in order."""
    if not weights:
        return F.col("base")
    table = F.create_map(*(F.lit(x) for item in weights.items() for x in item))

    def score(c: Column) -> Column:
        total = table[c["kind"]]
        for feature in FEATURES:
            total += table[F.concat_ws(" ", c["kind"], F.lit(feature), c[feature])]
        return total

    taken = F.filter("candidates", lambda c: score(c) > 0)
    narrow = F.transform(taken, lambda c: F.struct(*(c[x].alias(x) for x in ("start", "order", "end", "kind"))))
    return F.array_sort(F.concat("base", narrow))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of all spans, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_spans(docs: DataFrame) -> DataFrame:
    """Find the personal data of every document.

    Returns a row for each row of ``docs``: ``doc_id``, ``base`` (spans that
    follow from patterns alone) and ``spans`` (those and the ones found by weak
    supervision), arrays of (start, order, end, kind) sorted by start. Null and
    empty texts have no spans; repeated rows are answered as often as they
    occur. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    found = with_found(docs.select("doc_id", "text"))
    found = cut_lineage(found.select("doc.doc_id", "base", "candidates"))
    return found.select("doc_id", "base", all_spans(learn(found)).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace every span of personal data in ``text`` by its kind in angle brackets.

    All columns are kept. Where spans overlap, the first one's mask stands for
    their common stretch. A null text stays null.
    """
    found = with_found(docs)
    text = F.col("doc.text")

    def pieces(whole: Column) -> Column:
        def mask(at: Column, span: Column) -> tuple[Column, Column]:
            plain = part_of(whole, at, span["start"] - at)
            masked = F.when(span["start"] >= at, F.concat(plain, F.lit("<"), span["kind"], F.lit(">")))
            return F.greatest(at, span["end"]), F.coalesce(masked, F.lit(""))

        return walked(F.col("spans"), F.lit(0), mask, "string")

    end = F.array_max("spans.end")
    rest = part_of(F.col("wide"), end, F.length(text) - end)
    masked = F.when(F.size("spans") == 0, text).when(
        text.isNotNull(), F.concat(F.array_join(bound(F.col("wide"), pieces), ""), rest)
    )
    result = found.withColumn("spans", all_spans(learn(found)))
    kept = [masked.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns]
    return result.select(*kept)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Count and place the personal data of every document of the corpus."""
    found = personal_spans(read(spark, folder, "documents"))

    def count(name: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")

    return found.select(
        "doc_id",
        *(count(kind.name) for kind in BASE_KINDS),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
