"""Sample sheets and demultiplexing: assign each cluster to a sample by its index read.

The sample table of a run is tiny next to its clusters, so every index is
expanded into all strings within the allowed substitutions (33 per 8-base index
for one) and the clusters are equi-joined on ``(run_id, i1)``. The expansion is size-checked
before it is broadcast; the cluster side is never exploded or shuffled for
the assignment itself.
"""

from __future__ import annotations

from math import comb

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from picoseq.functions.dna import clean_dna, hamming
from picoseq.operators.matching import hamming_pairs
from picoseq.session import BROADCAST_MAX_ROWS, broadcast_if, persisted_count

UNDETERMINED = "Undetermined"
REQUIRED = ("project_id", "sample_id", "index_seq")
INDEX_MISMATCHES = 1
# Two indexes this close cannot be told apart with the allowed mismatches.
COLLISION_DISTANCE = 2 * INDEX_MISMATCHES
INDEX_BASES = "ACGTN"
INDEX_LENGTH = 8

# Fixed part of the demultiplexer's sample sheet: column 0 of lines 1-19 and
# columns 1-7 of line 19 (the [Data] header).
SHEET_HEADER_C0 = [
    "[Header]", "IEMFileVersion", "Investigator Name", "Experiment Name", "Date",
    "Workflow", "Application", "Assay", "Description", "Chemistry", "",
    "[Reads]", "", "", "", "[Settings]", "", "[Data]", "Sample_ID",
]
SHEET_DATA_HEADER = [
    "Sample_Name", "Sample_Plate", "Sample_Well", "I7_Index_ID", "index",
    "Sample_Project", "Description",
]
SHEET_COLUMNS = [f"c{i}" for i in range(10)]


def validate_samples(samples: DataFrame) -> DataFrame:
    """Per run: rows and the count of null required cells; valid when none is null."""
    out = samples.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("project_id").isNull()).alias("null_project"),
        F.count_if(F.col("sample_id").isNull()).alias("null_sample"),
        F.count_if(F.col("index_seq").isNull()).alias("null_index"),
    )
    return out.withColumn(
        "valid",
        (F.col("null_project") == 0) & (F.col("null_sample") == 0) & (F.col("null_index") == 0),
    )


def assert_valid(report: DataFrame) -> None:
    """Strict mode: raise when any run's sample table has a null required cell."""
    bad = report.filter(~F.col("valid")).select("run_id").limit(20).collect()
    if bad:
        raise ValueError("sample tables with null required cells: " + ", ".join(r.run_id for r in bad))


def sheet_entries(samples: DataFrame) -> DataFrame:
    """Distinct (run, project, sample, index) with the index trimmed and upper-cased."""
    return (
        samples.select(
            "run_id", "project_id", "sample_id", clean_dna("index_seq").alias("index")
        )
        .filter(F.col("index").isNotNull())
        .dropDuplicates(["run_id", "sample_id", "index", "project_id"])
    )


def index_collisions(samples: DataFrame, max_distance: int = COLLISION_DISTANCE) -> DataFrame:
    """Pairs of distinct samples of a run whose indexes are within ``max_distance``.

    Indexes of unequal length compare over the shorter, the excess counting
    as mismatches. A sample listed twice is never paired with itself.
    """
    entries = samples.select(
        "run_id", "sample_id", clean_dna("index_seq").alias("index")
    ).filter(F.col("index").isNotNull() & F.col("sample_id").isNotNull()).distinct()
    a = entries.select("run_id", F.col("sample_id").alias("sa"), F.col("index").alias("ia"))
    b = entries.select("run_id", F.col("sample_id").alias("sb"), F.col("index").alias("ib"))
    pairs = hamming_pairs(
        a, b, "ia", "ib", d=max_distance, on=["run_id"], k=max(6, max_distance + 2), n_mismatch=False, unequal_lengths=True
    ).filter(F.col("sa") != F.col("sb"))
    return pairs.groupBy(
        "run_id",
        F.least("sa", "sb").alias("sample_a"),
        F.greatest("sa", "sb").alias("sample_b"),
    ).agg(F.min("distance").cast("int").alias("distance"))


def accepted_runs(samples: DataFrame, mismatches: int = INDEX_MISMATCHES) -> DataFrame:
    """Runs whose sheet has no null required cell and no indexes that collide with so many mismatches."""
    valid = validate_samples(samples).filter("valid").select("run_id")
    collided = index_collisions(samples, 2 * mismatches).select("run_id").distinct()
    return valid.join(collided, "run_id", "left_anti")


def substituted(text: Column) -> Column:
    """The string itself and every string one substitution away from it."""
    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.length(text)),
            lambda p: F.transform(
                F.array(*map(F.lit, INDEX_BASES)),
                lambda c: F.concat(text.substr(F.lit(1), p - 1), c, text.substr(p + 1, F.length(text))),
            ),
        )
    )


def index_variants(entries: DataFrame, mismatches: int) -> DataFrame:
    """Every index read (``key``) within ``mismatches`` of each sample index, with its distance ``dist``.

    Substitutions run over A, C, G, T and N; the distance treats N as always
    mismatching, so a sample index holding N is never an exact match.
    """
    strings = F.array("index")
    for _ in range(mismatches):
        strings = F.array_distinct(F.concat(strings, F.flatten(F.transform(strings, substituted))))
    return (
        entries.withColumn("key", F.explode(strings))
        .withColumn("dist", hamming("key", "index", n_mismatch=True))
        .filter(F.col("dist") <= mismatches)
    )


def variants_per_index(mismatches: int) -> int:
    """The most strings that :func:`index_variants` makes of one index."""
    return sum(comb(INDEX_LENGTH, n) * len(INDEX_BASES) ** n for n in range(mismatches + 1))


def index_neighbours(entries: DataFrame, mismatches: int = INDEX_MISMATCHES) -> DataFrame:
    """Every index read within ``mismatches`` of a sample index, with the closest sample and its distance."""
    w = Window.partitionBy("run_id", "key").orderBy("dist", "sample_id", "project_id")
    return (
        index_variants(entries, mismatches)
        .withColumn("_r", F.row_number().over(w))
        .filter("_r = 1")
        .select("run_id", "key", "project_id", "sample_id", F.col("dist").cast("int").alias("dist"))
    )


def mismatch_choice(clusters: DataFrame, samples: DataFrame, limits: tuple[int, ...] = (0, 1, 2)) -> DataFrame:
    """Per run and number of allowed index mismatches: what demultiplexing would give.

    ``clusters`` has run_id, read_id and i1_seq. A cluster within the limit of one sample's
    index is ``assigned``, of several ``ambiguous``, of none ``undetermined``. A run is
    ``accepted`` at a limit if no two of its samples have indexes up to twice the limit
    apart (``colliding_pairs``). Runs with a null required cell in their sheet are left out.
    Clusters are counted by index read first, so only distinct index reads meet the sheet.
    """
    valid = validate_samples(samples).filter("valid").select("run_id")
    reads = distinct_clusters(clusters, ["run_id", "i1_seq"])
    counts = reads.groupBy("run_id", F.col("i1_seq").alias("key")).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.join(valid, "run_id", "left_semi")
    entries = sheet_entries(samples).join(valid, "run_id", "left_semi")
    closest = index_variants(entries, max(limits)).groupBy("run_id", "key", "sample_id").agg(F.min("dist").alias("dist"))
    near = closest.groupBy("run_id", "key").agg(F.collect_list("dist").alias("near"))
    limit = F.explode(F.array(*map(F.lit, limits))).alias("limit")
    tried = counts.join(near, ["run_id", "key"], "left").select("run_id", "n", "near", limit)
    within = F.size(F.filter("near", lambda d: d <= F.col("limit")))
    tried = tried.withColumn("found", F.when(F.col("near").isNull(), 0).otherwise(within))

    def clusters_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    per_limit = tried.groupBy("run_id", "limit").agg(
        F.sum("n").alias("clusters"),
        clusters_where(F.col("found") == 1).alias("assigned"),
        clusters_where(F.col("found") > 1).alias("ambiguous"),
        clusters_where(F.col("found") == 0).alias("undetermined"),
    )
    pairs = index_collisions(samples, 2 * max(limits)).select("run_id", "distance", limit)
    pairs = pairs.filter(F.col("distance") <= 2 * F.col("limit")).groupBy("run_id", "limit").agg(
        F.count(F.lit(1)).alias("pairs")
    )
    colliding = F.coalesce("pairs", F.lit(0)).cast("long")
    return per_limit.join(pairs, ["run_id", "limit"], "left").select(
        *per_limit.columns, colliding.alias("colliding_pairs"), (colliding == 0).alias("accepted")
    )


def distinct_clusters(clusters: DataFrame, columns: list[str]) -> DataFrame:
    """One row per read_id; repeated rows of a read are exact copies.

    Comparing whole rows lets Spark aggregate by hash, where keeping the first
    row of each read_id would sort. Callers derive short columns from the reads
    first, so that only those are shuffled.
    """
    return clusters.select(*dict.fromkeys(["read_id"] + columns)).distinct()


def index_lookup(samples: DataFrame, mismatches: int = INDEX_MISMATCHES) -> tuple[DataFrame, DataFrame]:
    """Accepted runs and the index-neighbour lookup of their samples.

    The lookup has (_run, _key, _project, _sample, _dist). Both are derived
    from the sheet entries of accepted runs, which are persisted and counted
    once; they carry a broadcast hint only when that count keeps the lookup
    small.
    """
    sheet, n = persisted_count(
        sheet_entries(samples).join(accepted_runs(samples, mismatches), "run_id", "left_semi")
    )
    small = n * variants_per_index(mismatches) <= BROADCAST_MAX_ROWS
    runs = broadcast_if(sheet.select("run_id").distinct(), small)
    neighbours = index_neighbours(sheet, mismatches)
    lookup = broadcast_if(
        neighbours.select(
            F.col("run_id").alias("_run"),
            F.col("key").alias("_key"),
            F.col("project_id").alias("_project"),
            F.col("sample_id").alias("_sample"),
            F.col("dist").alias("_dist"),
        ),
        small,
    )
    return runs, lookup


def assign_samples(
    clusters: DataFrame, samples: DataFrame, mismatches: int = INDEX_MISMATCHES
) -> DataFrame:
    """Assign distinct clusters of accepted runs to samples by the index read.

    ``clusters`` must already hold one row per read_id and an ``i1_seq``
    column. Adds project_id, sample_id and index_mismatches; unassigned
    clusters (and a null index read) go to 'Undetermined' with a null
    distance. Clusters of rejected runs are dropped.
    """
    runs, lookup = index_lookup(samples, mismatches)
    kept = clusters.join(runs, "run_id", "left_semi")
    hit = kept.join(
        lookup, (F.col("run_id") == F.col("_run")) & (F.col("i1_seq") == F.col("_key")), "left"
    )
    return hit.withColumns(
        {
            "project_id": F.coalesce(F.col("_project"), F.lit(UNDETERMINED)),
            "sample_id": F.coalesce(F.col("_sample"), F.lit(UNDETERMINED)),
            "index_mismatches": F.col("_dist"),
        }
    ).drop("_run", "_key", "_project", "_sample", "_dist")


def demultiplex(
    clusters: DataFrame, samples: DataFrame, extra: list[str] | None = None, mismatches: int = INDEX_MISMATCHES
) -> DataFrame:
    """Raw cluster table -> one assigned row per distinct read of an accepted run."""
    extra = list(extra or [])
    base = distinct_clusters(
        clusters.withColumn("i1_seq", F.col("i1.seq")), ["run_id", "lane", "i1_seq"] + extra
    )
    return assign_samples(base, samples, mismatches)


def demux_stats(assigned: DataFrame) -> DataFrame:
    """Per run and sample: clusters, exact and one-mismatch matches, share of the run."""
    per = assigned.groupBy("run_id", "sample_id").agg(
        F.count(F.lit(1)).alias("clusters"),
        F.count_if(F.col("index_mismatches") == 0).alias("exact"),
        F.count_if(F.col("index_mismatches") == 1).alias("one_mismatch"),
    )
    w = Window.partitionBy("run_id")
    return per.withColumn("share", F.col("clusters") / F.sum("clusters").over(w))


def top_unknown_indexes(assigned: DataFrame, top: int = 10) -> DataFrame:
    """The most frequent index reads among undetermined clusters of each run."""
    counts = (
        assigned.filter((F.col("sample_id") == UNDETERMINED) & F.col("i1_seq").isNotNull())
        .groupBy("run_id", F.col("i1_seq").alias("index_seq"))
        .agg(F.count(F.lit(1)).alias("clusters"))
    )
    w = Window.partitionBy("run_id").orderBy(F.desc("clusters"), F.asc("index_seq"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= top)
        .select("run_id", "rank", "index_seq", "clusters")
    )


def duplicate_report(clusters: DataFrame) -> DataFrame:
    """Per run and lane: table rows, distinct read_ids and repeats."""
    per_read = clusters.groupBy("run_id", "lane", "read_id").agg(F.count(F.lit(1)).alias("n"))
    return per_read.groupBy("run_id", "lane").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_reads")
    ).withColumn("repeats", F.col("rows") - F.col("distinct_reads"))


def sample_sheet(samples: DataFrame) -> DataFrame:
    """The ten-column sample sheet of every run without a null required cell.

    Lines 1-19 are the fixed header; then one line per sample row in row_no
    order, copied as given. Empty cells are empty strings, never null.
    """
    valid = validate_samples(samples).filter("valid").select("run_id")
    header_rows = []
    for i, c0 in enumerate(SHEET_HEADER_C0, start=1):
        cells = [c0] + [""] * 9
        if i == 19:
            cells[1:8] = SHEET_DATA_HEADER
        header_rows.append(
            F.struct(F.lit(i).alias("line_no"), *[F.lit(v).alias(c) for v, c in zip(cells, SHEET_COLUMNS)])
        )
    head = valid.select("run_id", F.inline(F.array(*header_rows)))
    body_src = samples.join(valid, "run_id", "left_semi")
    w = Window.partitionBy("run_id").orderBy("row_no")
    body = body_src.select(
        "run_id",
        (F.row_number().over(w) + 19).cast("int").alias("line_no"),
        *[
            (
                F.col("sample_id") if c == "c0"
                else F.col("index_seq") if c == "c5"
                else F.col("project_id") if c == "c6"
                else F.lit("")
            ).alias(c)
            for c in SHEET_COLUMNS
        ],
    )
    return head.select("run_id", F.col("line_no").cast("int"), *SHEET_COLUMNS).unionByName(body)
