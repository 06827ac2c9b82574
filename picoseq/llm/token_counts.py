"""Token counts by greedy longest match, in time linear in the text.

A word is cut from the left into the longest pieces that a vocabulary has. An
automaton gives the number of pieces without building them. It is a trie of the
vocabulary in which every node also has a failure link: when the next byte does
not fit, the node's text is cut into its longest leading pieces, whose number
was computed beforehand, and reading goes on in the node of what is left.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from picoseq.llm.tables import read

VOCABULARY_FILE = "word_bpe_49k.json"
WORD_END = "</w>"
# Letter runs, single digits and runs of signs; contractions stand alone.
WORDS = r"(?i)'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+"
CACHED_WORDS = 300_000
ROOT, NOWHERE = 0, -1


def byte_signs() -> dict[str, int]:
    """The printable sign that byte-level vocabularies use for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class LongestMatch(dict):
    """Number of pieces of each word, remembered for words already seen; None if it cannot be cut.

    ``pieces`` are byte strings; a piece that ends a word ends in a space.
    """

    def __init__(self, pieces: list[bytes]) -> None:
        self.next: dict[int, int] = {}
        self.fail, self.popped = [NOWHERE], [0]
        level = [(ROOT, ROOT, 0, piece) for piece in sorted(set(pieces) - {b""})]
        ends = set(pieces)
        # Nodes are made level by level, as a failure link leads to a shorter text.
        while level:
            deeper = []
            for _, node, at, piece in level:
                key = node << 8 | piece[at]
                child = self.next.get(key)
                if child is None:
                    child = self.next[key] = len(self.fail)
                    if piece[: at + 1] in ends:
                        self.fail.append(ROOT)
                        self.popped.append(1)
                    else:
                        after, popped = self.step(self.fail[node], self.popped[node], piece[at])
                        self.fail.append(after)
                        self.popped.append(popped)
                if at + 1 < len(piece):
                    deeper.append((node, child, at + 1, piece))
            level = deeper

    def step(self, node: int, popped: int, byte: int) -> tuple[int, int]:
        """Follow failure links from ``node`` until the byte fits."""
        while node != NOWHERE:
            child = self.next.get(node << 8 | byte)
            if child is not None:
                return child, popped
            popped += self.popped[node]
            node = self.fail[node]
        return NOWHERE, popped

    def __missing__(self, word: str) -> int | None:
        node, count = ROOT, 0
        for byte in word.encode() + b" ":
            node, count = self.step(node, count, byte)
            if node == NOWHERE:
                break
        while node not in (ROOT, NOWHERE):
            count += self.popped[node]
            node = self.fail[node]
        found = None if node == NOWHERE else count
        if len(self) < CACHED_WORDS:
            self[word] = found
        return found


@lru_cache(maxsize=1)
def word_pieces(path: str) -> LongestMatch:
    """The automaton of a vocabulary file, once for each worker."""
    with open(path, encoding="utf-8") as file:
        tokens = json.load(file)["model"]["vocab"]
    signs = byte_signs()
    pieces = []
    for token in tokens:
        body = token.removesuffix(WORD_END)
        if all(c in signs for c in body):
            pieces.append(bytes(signs[c] for c in body) + b" " * token.endswith(WORD_END))
    return LongestMatch(pieces)


def text_tokens(text: str | None, pieces: LongestMatch) -> tuple[int, int, int]:
    """Words, tokens and words that the vocabulary cannot cut; each of those is one token."""
    counts = [pieces[word] for word in re.findall(WORDS, (text or "").lower())]
    unknown = counts.count(None)
    return len(counts), sum(filter(None, counts)) + unknown, unknown


def token_counts(text: Column, vocabulary: str) -> Column:
    """Column of structs ``n_words``, ``n_tokens``, ``n_unknown`` for each text.

    Null and blank texts have no words. ``vocabulary`` is the path of a
    byte-level vocabulary file, the same on every machine.
    """

    @F.arrow_udf("struct<n_words: long, n_tokens: long, n_unknown: long>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = word_pieces(vocabulary)
        for texts in batches:
            rows = [text_tokens(text.as_py(), pieces) for text in texts]
            columns = [pa.array([row[i] for row in rows], pa.int64()) for i in range(3)]
            yield pa.StructArray.from_arrays(columns, ["n_words", "n_tokens", "n_unknown"])

    return count(text)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words and word pieces of every document of the corpus."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    counted = read(spark, folder, "documents").select("doc_id", token_counts(F.col("text"), path).alias("counts"))
    return counted.select("doc_id", "counts.*")
