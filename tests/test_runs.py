"""Run folders: failing without publishing, and the load report on dirty rows."""

from __future__ import annotations

import os
import tempfile

import pytest

from rankforge.plans import queries as Q, refresh
from rankforge.plans.runs import RunStore
from rankforge.sources import quality
from rankforge.sources.schemas import SCHEMAS, SOURCE_TABLES
from rankforge.sources.tables import load_table

from comparing import data_dir

T = Q.DEFAULT_AS_OF


def copy_tables(spark, source: str, **replace) -> str:
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in SOURCE_TABLES:
        df = replace.get(name)
        if df is None:
            df = load_table(spark, source, name)
        df.write.parquet(os.path.join(target, f"{name}.parquet"))
    return target


def test_missing_counter_fails_without_publishing(spark, fresh_state):
    source = data_dir("sf0.001")
    counters = load_table(spark, source, "table_counters").filter(
        "NOT (table_schema = 'game' AND table_name = 'scores_ap')"
    )
    root = copy_tables(spark, source, table_counters=counters)
    state = os.path.join(fresh_state, "run")
    with pytest.raises(Exception, match="counter"):
        refresh.run_refresh(spark, root, T, state_dir=state)
    store = RunStore(spark, state, T)
    assert not store.is_complete()
    assert not store.has("cache")
    assert not store.has("homepage_cache")


def test_null_counter_fails_too(spark, fresh_state):
    source = data_dir("sf0.001")
    rows = [("game", "scores", 500000100), ("game", "scores_relax", None), ("game", "scores_ap", 6148914691236517300)]
    counters = spark.createDataFrame(rows, SCHEMAS["table_counters"])
    root = copy_tables(spark, source, table_counters=counters)
    with pytest.raises(Exception, match="counter"):
        Q.update_submitted_score_counts(spark, root).collect()


def test_load_report_quarantines_and_counts_repeats(spark, fresh_state):
    source = data_dir("sf0.001")
    # made-up rows: a missing key, exact repeats, and a repeat that differs in one column
    scores = spark.createDataFrame([
        (1, 5, "aa", 0, 3, 1.5, 10, 0, 99.0),
        (1, 5, "aa", 0, 3, 1.5, 10, 0, 99.0),
        (1, 5, "aa", 0, 3, 1.5, 10, 0, 99.0),
        (2, 5, None, 0, 3, 1.5, 10, 0, 99.0),
        (2, 5, None, 0, 3, 1.5, 10, 0, 99.0),
        (3, 6, "bb", 0, 3, None, 10, 0, 99.0),
        (3, 6, "bb", 0, 3, 2.0, 10, 0, 99.0),
    ], SCHEMAS["scores"])
    root = copy_tables(spark, source, scores=scores)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    report = {r.table_name: r for r in quality.load_tables(spark, root, out).collect()}
    r = report["scores"]
    assert (r.rows_read, r.rows_quarantined, r.rows_repeated, r.rows_kept) == (7, 2, 2, 3)
    assert spark.read.parquet(os.path.join(out, "quarantine", "scores.parquet")).count() == 2
    assert spark.read.parquet(os.path.join(out, "kept", "scores.parquet")).count() == 3
    users = report["users"]
    assert users.rows_read == users.rows_kept == load_table(spark, source, "users").count()


def test_wrong_column_type_fails_the_read(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([("x", 1)], "id string, badge int").write.parquet(os.path.join(root, "users.parquet"))
    with pytest.raises(Exception):
        load_table(spark, root, "users").collect()
