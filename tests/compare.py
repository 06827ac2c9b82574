"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "seq_clusters", "run_samples", "fastq_lines", "output_files",
    "cell_whitelist", "genome_fasta", "annotation_lines",
]


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if hasattr(v, "tolist") and not isinstance(v, str):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def rows_of(records, columns) -> list[tuple]:
    return sorted(
        (tuple(_norm(r[c]) for c in columns) for r in records),
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, rows_of([r.asDict() for r in df.collect()], cols)


def duck_rows(sql: str, folder: str, columns: list[str]) -> list[tuple]:
    pdf = duckdb_frame(sql, folder)
    assert list(pdf.columns) == columns, (list(pdf.columns), columns)
    recs = pdf.astype(object).where(pdf.notna(), None).to_dict("records")
    return rows_of(recs, columns)


def assert_same(df, sql: str, folder: str) -> int:
    cols, got = spark_rows(df)
    want = duck_rows(sql, folder, cols)
    if got != want:
        gs, ws = set(got), set(want)
        extra = sorted(gs - ws, key=str)[:5]
        missing = sorted(ws - gs, key=str)[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; extra {extra}; missing {missing}"
        )
    return len(got)
