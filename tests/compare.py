"""Result comparison between a Spark DataFrame and a DuckDB query over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["labelled_reviews", "head_scores", "review_messages", "sentiment_analysis",
          "model_versions", "vocabulary", "model_weights", "promotion_log", "retrain_decisions", "documents"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, round(v, 9))
    if isinstance(v, (list, tuple)):
        return (2, tuple(_norm(x) for x in v))
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, (bytes, bytearray)):
        return (3, bytes(v))
    return (4, str(v) if not isinstance(v, (int, bool)) else int(v))


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same(df, con, sql, ordered: bool = False):
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    if not ordered:
        got, want = sorted(got), sorted(want)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: spark {g} != sql {w}"
