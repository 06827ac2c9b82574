"""The hash tree against a plain one built in memory. All rows are made up."""

import hashlib
import random

from pyspark.sql import functions as F

from picoseq.llm.manifest import folded, proof, row_digest, with_proofs


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def written(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(nodes):
    """The root, and the siblings of each node from its level upwards."""
    proofs, under = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    proofs[leaf] += "".join(nodes[j] for j in run if j != i)
        nodes = [digest("".join(nodes[i] for i in run)) for run in runs]
        under = [[leaf for i in run for leaf in under[i]] for run in runs]
    return nodes[0], proofs


def plain_manifest(rows):
    parts = {}
    for row in rows:
        parts.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, digest("".join(map(written, row)))))
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = [plain_tree([leaf for *_, leaf in sorted(parts[name])]) for name in names]
    root, above = plain_tree([top for top, _ in trees])
    found = []
    for name, (top, proofs), rest in zip(names, trees, above):
        for (known, key, leaf), own in zip(sorted(parts[name]), proofs):
            found.append((key if known else None, leaf, top, root, digest(own + rest)))
    return sorted(found, key=str)


def spark_manifest(spark, rows):
    table = spark.createDataFrame(rows, "id long, part string, text string")
    table = table.withColumns({"leaf": row_digest("id", "part", "text"), "node": F.lit(1), "path": F.lit("extra")})
    out = with_proofs(table.repartition(3), "part", "id", "leaf")
    out = out.withColumn("folded", folded(F.col("node"), F.col("path"))).withColumn("other", folded(F.lit("0" * 64), F.col("path")))
    found = out.select("row.id", "node", "subroot", "root", F.sha2(proof(F.col("path")), 256), "folded", "other").collect()
    assert all(r.folded == r.root != r.other for r in found if len(rows) > 1)
    return sorted((tuple(r[:5]) for r in found), key=str)


def test_parts_of_many_sizes(spark):
    rng = random.Random(1)
    sizes = {"en": 4700, "de": 513, "fr": 64, "é": 65, "Z": 9, "": 8, None: 3, "one": 1}
    rows = [(i, part, rng.choice([None, "", "Text é 🙂", "x" * 3000])) for part, n in sizes.items() for i in range(n)]
    rows += [(None, "en", "no id"), (7, "en", "same id"), rows[0], rows[0]]
    rng.shuffle(rows)
    assert spark_manifest(spark, rows) == plain_manifest(rows)


def test_one_row_and_none(spark):
    rows = [(5, None, "alone")]
    assert spark_manifest(spark, rows) == plain_manifest(rows)
    assert spark_manifest(spark, []) == []
