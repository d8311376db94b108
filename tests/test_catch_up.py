"""Missed runs caught up in one pass against the runs done one by one, and tables that keep unchanged files."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from comparing import data_dir
from rankforge import config as C
from rankforge.plans import catch_up, queries as Q, refresh
from rankforge.plans.file_tables import FileTable
from rankforge.plans.runs import RunStore
from rankforge.sources.schemas import SCHEMAS, SOURCE_TABLES

START = Q.DEFAULT_AS_OF - 7 * C.DAY
STEP = C.RUN_INTERVAL


def users_over_time(spark, runs: int):
    """Accounts made up for the test: all change during the span, many on a run's own second."""
    rng = random.Random(11)
    times = [START + k * STEP + shift for k in range(-1, runs + 1) for shift in (-1, 0, 1)]
    rows = []
    for i in range(1, 400):
        registered = rng.choice([0, 0, START - C.DAY + rng.randrange(3 * STEP), *times])
        rows.append((1000 + i, f"p{i}", rng.choice(["US", "us", "XX", None, "", "DE"]), rng.choice([1, 2, 3, 7, 8388615]), 3,
                     rng.choice([None, 0, *[t for t in times if (t - START) % STEP]]), rng.randrange(2),
                     rng.choice([0, 1, -1, *times]), 0, registered, 0))
    return spark.createDataFrame(rows, SCHEMAS["users"])


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_equals_runs_done_one_by_one(spark, fresh_state, tmp_path):
    runs, rng = 4, random.Random(3)
    users = users_over_time(spark, runs)
    stats = [(1000 + i, m, rng.choice([0, 5, 9]), rng.choice([None, START, START + STEP * rng.randrange(-1, 5) - C.ACTIVITY_WINDOW]), 9)
             for i in range(1, 420) for m in (0, 4, 7) if rng.random() < 0.6]
    boards = [(b, "std", c, 1000 + i, 77) for i in range(1, 430) for b in ("leaderboard", "relaxboard")
              for c in (None, "us", "xx", "", "fr") if rng.random() < 0.3]
    made = {"users": users, "user_stats": spark.createDataFrame(stats, SCHEMAS["user_stats"]),
            "board_entries": spark.createDataFrame(boards, SCHEMAS["board_entries"])}

    def source(name, accounts):
        folder = tmp_path / name
        folder.mkdir()
        for table in SOURCE_TABLES:
            if table not in made:
                os.symlink(f"{data_dir('sf0.001')}/{table}.parquet", folder / f"{table}.parquet")
        for table, df in (made | {"users": accounts}).items():
            df.write.parquet(str(folder / f"{table}.parquet"))
        return str(folder)

    state, expected = fresh_state + "/one-by-one", []
    events, audit = [], []
    for k in range(runs):
        at = START + k * STEP
        refresh.run_refresh(spark, source(f"run{k}", users.where(F.col("register_datetime") <= at)), at, state_dir=state)
        store = RunStore(spark, state, at)
        after = store.load("users").where(F.col("privileges").bitwiseAND(1) == 1)
        donors = store.load("users_after_supporters").where("privileges & 4 = 4").count()
        seen = users.where((F.col("register_datetime") <= at) & (F.col("privileges").bitwiseAND(4) == 4)).count()
        expected.append((at, store.load("restricted").count(), seen - donors, after.count(),
                         after.where(F.col("register_datetime") > at - C.DAY).count(), store.load("boards").count()))
        events += rows_of(store.load("events"))
        audit += rows_of(store.load("audit_rows"))
    # Perks stay expired, so each run's own are those not counted before.
    expected = [(*r[:2], r[2] - (expected[i - 1][2] if i else 0), *r[3:]) for i, r in enumerate(expected)]

    root, end = source("all", users), START + runs * STEP - 1
    report = catch_up.catch_up(spark, root, START, end, state_dir=fresh_state + "/at-once")
    assert rows_of(report) == expected
    one, all_ = RunStore(spark, state, START + (runs - 1) * STEP), RunStore(spark, fresh_state + "/at-once", START + (runs - 1) * STEP)
    for name in ("boards", "country_list", "user_badges", "cache"):
        columns = one.load(name).columns
        assert rows_of(all_.load(name).select(columns)) == rows_of(one.load(name)), name
    existing = all_.load("users").where(F.col("register_datetime") <= all_.as_of)
    assert rows_of(existing) == rows_of(one.load("users"))
    assert rows_of(all_.load("events")) == sorted(events, key=str)
    assert rows_of(all_.load("audit_rows")) == sorted(audit, key=str)
    # The next refresh continues from here and restricts nobody again.
    again = all_.load("applied_freezes").select("user_id", "deadline")
    refresh.run_refresh(spark, root, all_.as_of + STEP, state_dir=all_.state_dir)
    later = RunStore(spark, all_.state_dir, all_.as_of + STEP).load("applied_freezes").where(F.col("restricted_at") > all_.as_of)
    assert later.join(again, ["user_id", "deadline"]).count() == 0
    assert rows_of(catch_up.catch_up(spark, root, START, end, state_dir=all_.state_dir)) == expected


def test_badge_right_at_a_supporter_time_that_ends_with_the_last_run(spark):
    grid = catch_up.RunGrid(START, START + STEP)
    rows = [(i, "p", "US", 7, 3, grid.last, 0, 0, 0, registered, 0) for i, registered in enumerate((0, grid.last))]
    after = catch_up.accounts_after(catch_up.account_runs(spark.createDataFrame(rows, SCHEMAS["users"]), grid), grid)
    assert {r.id: r.can_custom_badge for r in after.collect()} == {0: 1, 1: 0}


def test_deletion_keeps_untouched_files(spark, tmp_path):
    source = str(tmp_path / "a table.parquet")
    spark.range(100).selectExpr("id", "id DIV 25 AS part").repartitionByRange(4, "id").write.parquet(source)
    spark.createDataFrame([(7, 0), (7, 0), (None, 9)], "id bigint, part bigint").coalesce(1).write.mode("append").parquet(source)
    table = FileTable(spark, source, str(tmp_path / "later"))
    before = set(table.files())
    assert table.delete(F.col("id") < 5) == (5, 98)
    kept = set(table.files())
    assert len(before & kept) == len(before) - 1 and len(kept) == len(before)
    assert sorted((r.id for r in table.read().collect()), key=str) == sorted([*range(5, 100), 7, 7, None], key=str)
    assert table.delete(F.col("id") < 5) == (0, 98)
    assert set(table.files()) == kept


def test_purge_stores_the_rest_and_repeats_nothing(spark, fresh_state):
    report = rows_of(Q.purge_incomplete_scores(spark, data_dir("sf0.001")))
    assert report == rows_of(Q.purge_incomplete_scores(spark, data_dir("sf0.001")))
    assert [r[0] for r in report] == sorted(C.SCORE_TABLES)


def test_a_failed_replacement_leaves_the_earlier_version(spark, fresh_state):
    store = RunStore(spark, fresh_state, 5)
    store.save("t", spark.range(3))
    with pytest.raises(Exception):
        store.save("t", spark.range(3).selectExpr("raise_error('stop') AS id"))
    assert store.load("t").count() == 3
    assert store.save("t", store.load("t").where("id > 0")).count() == 2
