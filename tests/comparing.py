"""Helpers shared by the tests."""

from __future__ import annotations

import os

import duckdb

from rankforge.sources.schemas import SCHEMAS


def data_dir(scale: str) -> str:
    """Folder of one test data set (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``)."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


def duck_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalised(rows) -> list[tuple]:
    def norm(v):
        return round(v, 9) if isinstance(v, float) else v

    out = [tuple(norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same_rows(df, con, sql: str) -> None:
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    assert df.columns == cols
    assert normalised(df.collect()) == normalised(res.fetchall())
