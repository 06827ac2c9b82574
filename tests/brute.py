"""Brute-force models used to check the Spark jobs on small inputs."""

from __future__ import annotations

import re

import pandas as pd

COMP = str.maketrans("ACGTN", "TGCAN")


def revcomp(s: str) -> str:
    return s.translate(COMP)[::-1]


def insert_of(r3: str) -> str:
    cdna = r3[4:]
    hit = cdna.find("A" * 8)
    if hit >= 0:
        return cdna[:hit]
    tail = len(cdna) - len(cdna.rstrip("A"))
    if 3 <= tail <= 7:
        return cdna[: len(cdna) - tail]
    return cdna


def genome_from_lines(lines: pd.DataFrame) -> dict[str, str]:
    seqs: dict[str, list[str]] = {}
    name = None
    for text in lines.sort_values("line_no")["text"]:
        if text.startswith(">"):
            name = text[1:].split()[0]
            seqs[name] = []
        elif text and name is not None:
            seqs[name].append(text.upper())
    return {k: "".join(v) for k, v in seqs.items()}


def mismatches(a: str, b: str) -> int:
    return sum(1 for x, y in zip(a, b) if x != y or x == "N" or y == "N") + abs(len(a) - len(b))


def placements(insert: str, genome: dict[str, str]) -> list[tuple]:
    """Every (chrom, start, strand, nm) with nm <= 1 under the acceptance rules, best score only."""
    n = len(insert)
    found = {}
    for strand, q in (("+", insert), ("-", revcomp(insert))):
        pats = {q} | {q[:i] + "." + q[i + 1 :] for i in range(n)}
        for chrom, seq in genome.items():
            for pat in pats:
                for m in re.finditer("(?=" + re.escape(pat).replace("\\.", ".") + ")", seq):
                    s = m.start()
                    nm = mismatches(seq[s : s + n], q)
                    if nm <= 1 and 20 * nm <= n and n - nm >= 16:
                        found[(chrom, s + 1, strand)] = nm
    if not found:
        return []
    best = min(n - 2 * nm for nm in found.values())
    return [(c, s, st, nm) for (c, s, st), nm in found.items() if n - 2 * nm == best]
