"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

import math

import duckdb

RAW_TABLES = ["raw_circuits", "raw_constructors", "raw_drivers", "raw_races", "raw_results", "raw_pit_stops",
              "raw_lap_times", "raw_qualifying"]


def duck(root: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=_key)


def rows_of_duck(con, sql, cols):
    rel = con.execute(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    return sorted((tuple(_norm(v) for v in r) for r in rel), key=_key)


def assert_same(df, con, sql, cols=None):
    cols = cols or [c for c in df.columns if c not in ("ingestion_date", "created_date", "updated_date", "data_source")]
    got, want = rows_of_spark(df, cols), rows_of_duck(con, sql, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: {g} != {w}"
