"""SQL fragments shared by the reference queries that test the jobs in DuckDB.

The reference queries are written the naive way (plain joins, per-position
comparisons) so that they do not share the Spark plans they check.
"""


def dist_sql(a: str, b: str, n_mismatch: bool = True) -> str:
    """Hamming distance of two SQL string expressions, excess length counted."""
    pa, pb = f"substr({a}, i::INT, 1)", f"substr({b}, i::INT, 1)"
    cond = f"{pa} IS DISTINCT FROM {pb}"
    if n_mismatch:
        cond += f" OR {pa} = 'N' OR {pb} = 'N'"
    return (
        f"len(list_filter(range(1, greatest(length({a}), length({b})) + 1), "
        f"lambda i: {cond}))"
    )


def clean_sql(x: str) -> str:
    """Trim white space and upper-case, as for indexes and barcodes."""
    return f"upper(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'))"


def insert_len_sql(seq: str) -> str:
    """Trimmed insert length of a cDNA read."""
    cdna = f"substr({seq}, 5)"
    tail = f"(length({cdna}) - length(rtrim({cdna}, 'A')))"
    return (
        f"(CASE WHEN strpos({cdna}, 'AAAAAAAA') > 0 THEN strpos({cdna}, 'AAAAAAAA') - 1 "
        f"WHEN {tail} BETWEEN 3 AND 7 THEN length({cdna}) - {tail} "
        f"ELSE length({cdna}) END)"
    )


def insert_sql(seq: str) -> str:
    return f"substr(substr({seq}, 5), 1, {insert_len_sql(seq)})"


# Accepted runs and the sample assignment of every distinct cluster, as the
# demultiplexer defines them.
DEMUX_CTES = f"""
ent AS (
    SELECT DISTINCT run_id, project_id, sample_id, {clean_sql('index_seq')} AS idx
    FROM run_samples WHERE index_seq IS NOT NULL
),
valid AS (
    SELECT run_id FROM run_samples GROUP BY run_id
    HAVING count(*) FILTER (WHERE project_id IS NULL OR sample_id IS NULL OR index_seq IS NULL) = 0
),
coll AS (
    SELECT DISTINCT a.run_id FROM ent a JOIN ent b
      ON a.run_id = b.run_id AND a.sample_id < b.sample_id
    WHERE {dist_sql('a.idx', 'b.idx', False)} <= 2
),
acc AS (SELECT run_id FROM valid WHERE run_id NOT IN (SELECT run_id FROM coll)),
cl AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY read_id ORDER BY lane) AS rn_
        FROM seq_clusters WHERE run_id IN (SELECT run_id FROM acc)
    ) WHERE rn_ = 1
),
hits AS (
    SELECT cl.read_id, arg_min(e.sample_id, {dist_sql('cl.i1.seq', 'e.idx')}) AS sid,
           arg_min(e.project_id, {dist_sql('cl.i1.seq', 'e.idx')}) AS pid,
           min({dist_sql('cl.i1.seq', 'e.idx')}) AS d
    FROM cl JOIN ent e ON cl.run_id = e.run_id
    WHERE cl.i1.seq IS NOT NULL AND {dist_sql('cl.i1.seq', 'e.idx')} <= 1
    GROUP BY cl.read_id
),
dm AS (
    SELECT cl.*, coalesce(h.pid, 'Undetermined') AS project_id,
           coalesce(h.sid, 'Undetermined') AS sample_id, h.d::INT AS index_mismatches
    FROM cl LEFT JOIN hits h ON cl.read_id = h.read_id
)"""

# Counted reads: assigned, usable barcode read, whitelisted or singly
# corrected cell barcode, insert of at least 15 bases. Whitelist entries hold
# only A, C, G, T, so the built-in Hamming distance already treats N as a
# mismatch there.
COUNTED_CTES = DEMUX_CTES + f""",
wl AS (
    SELECT DISTINCT {clean_sql('cb')} AS cb FROM cell_whitelist
    WHERE regexp_full_match({clean_sql('cb')}, '[ACGT]{{16}}')
),
rd AS (
    SELECT run_id, read_id, sample_id, r1.seq || r2.seq AS bc,
           {insert_sql('r3.seq')} AS ins
    FROM dm
),
rd2 AS (
    SELECT *, substr(bc, 1, 16) AS raw_cb, substr(bc, 17, 8) AS umi FROM rd
    WHERE length(bc) = 24
),
ok AS (
    SELECT * FROM rd2
    WHERE strpos(umi, 'N') = 0 AND umi NOT IN ('AAAAAAAA', 'CCCCCCCC', 'GGGGGGGG', 'TTTTTTTT')
),
rawset AS (SELECT DISTINCT raw_cb FROM rd2),
cmap AS (
    SELECT r.raw_cb,
           CASE WHEN r.raw_cb IN (SELECT cb FROM wl) THEN r.raw_cb
                WHEN count(w.cb) = 1 THEN min(w.cb) END AS cb,
           CASE WHEN r.raw_cb IN (SELECT cb FROM wl) THEN 'exact'
                WHEN count(w.cb) = 1 THEN 'corrected'
                WHEN count(w.cb) > 1 THEN 'ambiguous' ELSE 'no_match' END AS status
    FROM rawset r LEFT JOIN wl w ON hamming(r.raw_cb, w.cb) = 1
    GROUP BY r.raw_cb
),
counted AS (
    SELECT ok.run_id, ok.read_id, ok.sample_id, m.cb, ok.umi, ok.ins AS insert
    FROM ok JOIN cmap m ON ok.raw_cb = m.raw_cb
    WHERE ok.sample_id <> 'Undetermined' AND m.status IN ('exact', 'corrected')
      AND length(ok.ins) >= 15
)"""

# Annotation lines as parsed rows: the nine fields, comments and empty lines
# dropped, a trailing carriage return removed.
def ann_fields_sql(catalogs: list[str]) -> str:
    names = ", ".join(f"'{c}'" for c in catalogs)
    return f"""
ann AS (
    SELECT catalog, line_no, regexp_replace(text, '\\r$', '') AS t FROM annotation_lines
    WHERE catalog IN ({names})
),
ann2 AS (
    SELECT catalog, line_no, string_split(t, chr(9)) AS f FROM ann
    WHERE t <> '' AND NOT starts_with(t, '#')
),
rowsf AS (
    SELECT catalog, line_no, f[1] AS chrom, f[2] AS source, f[3] AS type,
           TRY_CAST(f[4] AS BIGINT) AS start, TRY_CAST(f[5] AS BIGINT) AS "end",
           TRY_CAST(nullif(f[6], '.') AS DOUBLE) AS score, f[7] AS strand,
           TRY_CAST(nullif(f[8], '.') AS INT) AS phase, f[9] AS attr
    FROM ann2
)"""


def gff3_attr_sql(attr: str, key: str) -> str:
    """First value of a GFF3 attribute (the first comma item of its first occurrence)."""
    return (
        f"list_filter(list_transform(string_split({attr}, ';'), lambda p: "
        f"CASE WHEN strpos(p, '=') > 0 AND split_part(p, '=', 1) = '{key}' "
        f"THEN string_split(substr(p, strpos(p, '=') + 1), ',')[1] END), lambda x: x IS NOT NULL)[1]"
    )


_GTF_PAIR_SQL = '([^\\s;"]+)\\s+("[^"]*"|[^;]*)'


def gtf_attrs_sql(attr: str) -> str:
    """GTF attributes as a list of {key, value} structs with quotes removed."""
    k = f"regexp_extract_all({attr}, '{_GTF_PAIR_SQL}', 1)"
    v = f"regexp_extract_all({attr}, '{_GTF_PAIR_SQL}', 2)"
    return (
        f"list_transform(range(1, len({k}) + 1), lambda i: {{'key': {k}[i], 'value': "
        f"CASE WHEN starts_with(trim({v}[i]), '\"') AND ends_with(trim({v}[i]), '\"') "
        f"AND length(trim({v}[i])) >= 2 THEN substr(trim({v}[i]), 2, length(trim({v}[i])) - 2) "
        f"ELSE trim({v}[i]) END}})"
    )


def gtf_attr_sql(attrs: str, key: str, last: bool = False) -> str:
    idx = -1 if last else 1
    return f"list_filter({attrs}, lambda a: a.key = '{key}')[{idx}].value"
