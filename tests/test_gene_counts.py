"""Gene counts of whole jobs against a plain Python model of the counting rules."""

from collections import defaultdict

import pytest

from picoseq.plans import alignment, annotation, counts, genes
from picoseq.plans.sql_snippets import COUNTED_CTES
from tests.compare import duckdb_frame


def components(umis):
    """Groups of UMIs chained by single substitutions."""
    left, found = set(umis), 0
    while left:
        found, todo = found + 1, [left.pop()]
        while todo:
            u = todo.pop()
            near = {v for v in left if sum(a != b for a, b in zip(u, v)) == 1}
            left -= near
            todo += near
    return found


@pytest.fixture(scope="module")
def model(spark, data_root):
    """Single-gene molecules per cell and gene, and molecules per cell and gene set."""
    folder = f"{data_root}/sf0.01"
    loci = annotation.gene_loci(spark, folder).collect()
    hit = defaultdict(set)
    for p in alignment.align_reads(spark, folder).collect():
        hit[p.insert] |= {
            g.gene_id for g in loci
            if g.chrom == p.chrom and g.start <= p.end and p.start <= g.end and g.strand in (p.strand, ".", "*", None)
        }
    reads = duckdb_frame(f"WITH {COUNTED_CTES} SELECT DISTINCT run_id, sample_id, cb, insert, umi FROM counted", folder)
    single, several = defaultdict(set), defaultdict(list)
    for r in reads.itertuples(index=False):
        own = hit[r.insert]
        if len(own) == 1:
            single[(*r[:3], *own)].add(r.umi)
        elif own:
            several[(*r[:3], r.umi)].append(own)
    counted = {(*key[:3], umi) for key, umis in single.items() for umi in umis}
    shared = defaultdict(set)
    for key, sets in several.items():
        common = frozenset(set.intersection(*sets))
        if key not in counted and common:
            shared[(*key[:3], common)].add(key[3])
    return {k: components(v) for k, v in single.items()}, {k: components(v) for k, v in shared.items()}


def share(shared, weights):
    out = defaultdict(float)
    for (*cell, group), n in shared.items():
        total = sum(weights.get((*cell, g), 0) for g in group)
        for g in group:
            out[(*cell, g)] += n * (weights.get((*cell, g), 0) / total if total else 1 / len(group))
    return out


def added(a, b):
    return {k: a.get(k, 0) + b.get(k, 0) for k in {*a, *b}}


def result(df, value="umis"):
    return {(r.run_id, r.sample_id, r.cb, r.gene_id): r[value] for r in df.collect()}


def test_count_matrix(spark, data_root, model):
    assert result(genes.cell_gene_count_matrix(spark, f"{data_root}/sf0.01")) == model[0]


@pytest.mark.parametrize("method", ["Uniform", "PropUnique", "Rescue", "EM"])
def test_shared_molecules(spark, data_root, model, method):
    single, shared = model
    assert single and shared
    uniform = added(single, share(shared, {}))
    expected = {"Uniform": uniform, "PropUnique": added(single, share(shared, single)), "Rescue": added(single, share(shared, uniform))}
    got = result(genes.shared_counts(spark, f"{data_root}/sf0.01", method))
    if method == "EM":
        assert sum(got.values()) == pytest.approx(sum(uniform.values()))
        again = added(single, share(shared, got))
        assert max(abs(again[k] - got[k]) for k in got) < 0.01
    else:
        assert got == pytest.approx(expected[method])


def test_isomirs_add_up_to_the_mature_counts(spark, data_root):
    folder = f"{data_root}/sf0.001"
    per_end, mature = defaultdict(int), {}
    for r in genes.isomir_counts(spark, folder).collect():
        assert r.offset5 >= -3 and r.offset3 <= 3
        per_end[r.run_id, r.sample_id, r.cb, r.mirna_id] += r.reads
    for r in genes.mature_mirna_counts(spark, folder).collect():
        mature[r.run_id, r.sample_id, r.cb, r.mirna_id] = r.reads
    assert per_end == mature and mature


def test_saturation_ends_at_the_molecules_of_the_summary(spark, data_root):
    folder = f"{data_root}/sf0.001"
    whole = {(r.run_id, r.sample_id): (r.reads, r.molecules) for r in counts.saturation_curve(spark, folder).collect() if r.percent == 100}
    assert whole == {
        (r.run_id, r.sample_id): (r.counted_reads, r.molecules) for r in counts.run_summary(spark, folder).collect() if r.counted_reads
    }
