"""Repair of conversations: the cheapest edits that give turns a legal order.

A legal conversation has no turns, or user and assistant speak by turns, the
assistant last, perhaps after one system turn. A turn can be kept, given to the other
speaker or deleted, and empty turns can be inserted; every edit has a price. Blank and
repeated turns are always deleted.

The edits follow from Knuth's lightest derivation. An item says that the first turns
of a conversation are dealt with and who spoke last. Edits derive heavier items from
it, where weights are compared by cost, then by the edits written in order. Items
leave the agenda lightest first and are then final; the search ends with the item for
a whole legal conversation.

Turns come to a task in order, as a stream. Long conversations are searched a chunk at
a time: the final items at the end of one start the next.
"""

from __future__ import annotations

import heapq
import os
from collections import Counter
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from picoseq.llm.tables import read
from picoseq.session import cut_lineage

# Who may speak next, by the initials of the roles; "" is the start.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
LEGAL_ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
REROLE_COST = INSERT_COST = 2
DELETE_COST = 3
# Price of leaving a turn that breaks off.
TRUNCATED_COST = 1
# Turns searched at once.
CHUNK = 1024
FAULTS = ["blank", "duplicate", "truncated"]

Frontier = dict[str, tuple[int, str]]


def lightest(turns: list[tuple[str, str | None]], start: Frontier, last: bool) -> Frontier:
    """Cost and edits of the lightest ways through ``turns``, by who spoke last.

    ``turns`` has the role's initial and the fault of each; ``start`` has what led up to
    them. If they are the last ones, only the lightest legal end is returned.
    """
    agenda = [(cost, edits, 0, spoke) for spoke, (cost, edits) in start.items()]
    heapq.heapify(agenda)
    final: set[tuple[int, str]] = set()
    ends: Frontier = {}
    while agenda:
        cost, edits, at, spoke = heapq.heappop(agenda)
        if (at, spoke) in final:
            continue
        final.add((at, spoke))
        # After each of them exactly one of user and assistant may follow.
        other = NEXT[spoke][-1]
        heapq.heappush(agenda, (cost + INSERT_COST, edits + "I", at, other))
        if at == len(turns):
            if last and spoke in LEGAL_ENDS:
                return {spoke: (cost, edits)}
            ends[spoke] = cost, edits
            continue
        initial, fault = turns[at]
        heapq.heappush(agenda, (cost + DELETE_COST, edits + "D", at + 1, spoke))
        if fault in ("blank", "duplicate"):
            continue
        left = cost + TRUNCATED_COST * (fault == "truncated")
        heapq.heappush(agenda, (left + REROLE_COST, edits + "R", at + 1, other))
        if initial and initial in NEXT[spoke]:
            heapq.heappush(agenda, (left, edits + "K", at + 1, initial))
    return ends


def repair(turns: Iterator[tuple[int | None, str, str | None]]) -> dict[str, int | str]:
    """Faults and cheapest edits of one conversation, from each turn's number, role initial and fault."""
    found: Counter[str] = Counter()
    first = number = before = None
    frontier, settled = {"": (0, "")}, []
    last = False
    while not last:
        chunk = list(islice(turns, CHUNK))
        last = len(chunk) < CHUNK
        for turn, initial, fault in chunk:
            found[fault] += 1
            found["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            if turn is not None:
                first = turn if first is None else first
                found["numbers"] += turn != number
                number = turn
        frontier = lightest([(initial, fault) for _, initial, fault in chunk], frontier, last)
        # Edits on which all ways agree need not be compared again.
        shared = os.path.commonprefix([edits for _, edits in frontier.values()])
        settled.append(shared)
        frontier = {spoke: (cost, edits[len(shared) :]) for spoke, (cost, edits) in frontier.items()}
    ((cost, _),) = frontier.values()
    gaps = 0 if first is None else number - first + 1 - found["numbers"]
    return {"gaps": gaps, **{x: found[x] for x in [*FAULTS, "illegal"]}, "cost": cost, "audit": "".join(settled)}


def cleaned(turns: DataFrame) -> DataFrame:
    return turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def in_order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]


def streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def find_repairs(turns: DataFrame) -> DataFrame:
    """Find the faults of every conversation and the cheapest edits that repair it.

    ``turns`` has ``conv_id``, ``turn`` (its number), ``role`` and ``text``; other
    columns are ignored. Returns, for each ``conv_id``:

    - ``gaps``: numbers missing between the first and the last turn;
    - ``blank``, ``duplicate``, ``truncated``: turns by their first fault: nothing but
      white space, role and text as in an earlier turn, no mark at the end;
    - ``illegal``: neighbours that may not follow one another;
    - ``cost`` and ``audit``: the edits' total price, and a letter for each in order:
      K (keep), R (change the role), D (delete) and I (insert an empty turn). Of equally
      cheap ones, those first in the alphabet are taken.

    Turns without a number come first, those with the same number are ordered by role
    and text. A null role or text is empty; a turn without a role cannot be kept as it
    is. Turns with a null ``conv_id`` are one conversation. A table without rows gives
    none. The turns of a conversation pass through one task, but are not held there.
    """
    text = F.col("text")
    # The rows that both windows need lie together after one shuffle.
    alike = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    fault = (
        F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.row_number().over(alike) > 1, "duplicate")
        .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*+\z"), "truncated")
    )
    judged = cleaned(turns).repartition("conv_id").withColumn("fault", fault)
    ordered = judged.sortWithinPartitions("conv_id", *in_order())

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(streamed(batches), itemgetter(0))
        repaired = ({"conv_id": conv_id} | repair(turn[1:] for turn in own) for conv_id, own in conversations)
        while rows := list(islice(repaired, 1000)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    numbers = ["conv_id", "gaps", *FAULTS, "illegal", "cost"]
    schema = pa.schema([*((x, pa.int64()) for x in numbers), ("audit", pa.string())])
    return ordered.select("conv_id", "turn", F.substring("role", 1, 1), "fault").mapInArrow(
        find, ", ".join(f"{x} long" for x in numbers) + ", audit string"
    )


def edited(turns: Iterator[tuple[str, str]], audit: str) -> Iterator[tuple[int, str, str, str]]:
    """Number, edit, role and text of each turn that is left after the edits."""
    step, spoke = 0, ""
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES[NEXT[spoke][-1]]
        yield step, edit, role, text
        step, spoke = step + 1, role[0]


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """Carry out the edits that :func:`find_repairs` found for the same turns.

    Returns the turns of the repaired conversations: ``conv_id``, ``step`` (from 0),
    ``edit`` (K, R or I), ``role`` and ``text``. Conversations of which nothing is left
    have none.
    """
    # Each conversation's edits come just before its turns.
    audits = repairs.select("conv_id", F.lit(False).alias("is_turn"), "audit")
    both = audits.unionByName(cleaned(turns).withColumn("is_turn", F.lit(True)), allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", *in_order())

    def carry_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def all_turns() -> Iterator[tuple]:
            for conv_id, rows in groupby(streamed(batches), itemgetter(0)):
                audit = next(rows)[1]
                for turn in edited((row[2:] for row in rows), audit):
                    yield conv_id, *turn

        repaired = all_turns()
        while rows := list(islice(repaired, 1000)):
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    schema = pa.schema([("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(
        carry_out, "conv_id long, step long, edit string, role string, text string"
    )


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """The turns of all conversations of the corpus after repair."""
    turns = read(spark, folder, "conversations")
    return repaired_turns(turns, cut_lineage(find_repairs(turns)))
