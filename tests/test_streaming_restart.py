"""Streams stopped and restarted as more files arrive end in the batch result, exactly once."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from rankforge import config as C
from rankforge.operators import expected_sql as E
from rankforge.plans import queries as Q
from rankforge.sources.schemas import SCHEMAS, SOURCE_TABLES
from rankforge.sources.tables import load_table
from rankforge.streaming import jobs as S

from comparing import assert_same_rows, data_dir, duck_over

T = Q.DEFAULT_AS_OF
PLAYS = {"scores", "scores_relax", "scores_ap"}


def split_copy(spark, source: str, target: str, streamed: set[str], parts: int = 4) -> dict[str, list[str]]:
    """Copy every table as a folder of ``parts`` files and hold back half the files of the
    streamed tables. Tables a job reads as static tables stay whole."""
    held_back = {}
    for name in SOURCE_TABLES:
        out = os.path.join(target, f"{name}.parquet")
        load_table(spark, source, name).repartition(parts).write.parquet(out)
        if name in streamed:
            files = sorted(f for f in os.listdir(out) if f.endswith(".parquet"))
            aside = os.path.join(target, "_later", name)
            os.makedirs(aside)
            for f in files[parts // 2:]:
                shutil.move(os.path.join(out, f), os.path.join(aside, f))
            held_back[name] = [os.path.join(aside, f) for f in files[parts // 2:]]
    return held_back


def release(target: str, held_back: dict[str, list[str]]) -> None:
    for name, files in held_back.items():
        for f in files:
            shutil.move(f, os.path.join(target, f"{name}.parquet", os.path.basename(f)))


CASES = {
    "stream_dedup_plays": (S.stream_dedup_plays, E.ALL_PLAYS_SQL, PLAYS),
    "stream_trending_beatmaps": (S.stream_trending_beatmaps, E.TRENDING_BEATMAPS_SQL, PLAYS),
    "stream_high_pp_feed": (S.stream_high_pp_feed, E.HIGH_PP_PLAYS_SQL, PLAYS),
    "stream_freeze_restrictions": (S.stream_freeze_restrictions, E.FREEZE_EXPIRED_TIMERS_SQL, {"users"}),
    "stream_first_place_feed": (S.stream_first_place_feed, E.RECENT_FIRST_PLACES_SQL, PLAYS | {"scores_first"}),
    "stream_leaderboard_updates": (S.stream_leaderboard_updates, E.RECALC_RANKS_SQL, {"user_stats"}),
    "stream_country_activity": (S.stream_country_activity, E.UPDATE_COUNTRY_LIST_SQL, {"user_stats"}),
    "stream_new_registrations": (S.stream_new_registrations, E.STREAM_NEW_REGISTRATIONS_SQL, {"users"}),
    "stream_play_counts": (S.stream_play_counts, E.STREAM_PLAY_COUNTS_SQL, PLAYS),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_restarted_stream_equals_batch(spark, fresh_state, name):
    source = data_dir("sf0.001")
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    fn, sql, streamed = CASES[name]
    held_back = split_copy(spark, source, target, streamed)
    fn(spark, target).collect()          # first start: half of the files
    release(target, held_back)
    result = fn(spark, target)           # restart: continues from its checkpoint
    assert_same_rows(result, duck_over(source), E.expected_sql(sql, T, C.DEFAULT_ACTOR))
    again = fn(spark, target)            # a restart with nothing new changes nothing
    assert_same_rows(again, duck_over(source), E.expected_sql(sql, T, C.DEFAULT_ACTOR))


def test_latest_statistics_row_of_a_player_counts(spark, fresh_state, tmp_path, monkeypatch):
    """Rows that arrive later replace a player's earlier ones; few changes leave the stored boards alone."""
    users = [(i, f"p{i}", "US", 3, 3, 0, 0, 0, 0, 0, 0) for i in range(40)]
    for name, rows in {"users": users, "board_entries": [("leaderboard", "std", None, 99, 5)]}.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))

    def boards(*stats) -> dict:
        path = str(tmp_path / "user_stats.parquet")
        spark.createDataFrame(list(stats), SCHEMAS["user_stats"]).coalesce(1).write.mode("append").parquet(path)
        found = S.stream_leaderboard_updates(spark, str(tmp_path)).collect()
        assert len({r[:4] for r in found}) == len(found)
        return {(r.country, r.user_id): r.pp for r in found}

    first = boards(*((i, 0, 100 + i, T, 0) for i in range(40)), (1, 0, 7, T - 5, 0))
    assert first == {(c, i): 100 + i for i in range(40) for c in (None, "us")} | {(None, 99): 5}
    later = boards((1, 0, 50, T, 0), (2, 0, 60, T - C.ACTIVITY_WINDOW, 0))
    assert later == {k: 50 if k[1] == 1 else pp for k, pp in first.items() if k[1] != 2}
    monkeypatch.setattr(S, "MERGE_BATCHES", 1)  # now they are merged
    assert boards((2, 0, 61, T, 0)) == later | {(None, 2): 61, ("us", 2): 61}


def test_first_place_stream_keeps_only_plays_that_may_enter_the_feed(spark, fresh_state, tmp_path):
    """Some first places come before their play, some after it; the plays are made up for the test."""
    def add(name: str, rows: list) -> None:
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(str(tmp_path / f"{name}.parquet"))

    def arrive(plays: range, firsts: range) -> None:
        for rx, name, *_ in C.VARIANTS:
            add(name, [(1000 * m + i, 1, "a", mode, 3, 1.5, i, 0, 99.0) for m, r, mode, *_ in C.MODES if r == rx for i in plays])
        add("scores_first", [(1000 * m + i, 1, "a", r, mode) for m, r, mode, *_ in C.MODES for i in firsts])
        expected = {tuple(r) for r in Q.recent_first_places(spark, str(tmp_path)).collect()}
        found = S.stream_first_place_feed(spark, str(tmp_path)).collect()
        assert len(found) == len(expected) and {tuple(r) for r in found} == expected

    add("users", [(1, "p", "US", 3, 3, 0, 0, 0, 0, 0, 0)])
    add("beatmaps", [(1, 1, "a", "x", 2)])
    arrive(range(300), range(295))
    state = [folder for folder, *_ in os.walk(fresh_state)]
    assert not [folder for folder in state if os.path.basename(folder) == "state"]  # no play waits in a state store
    newest, = (folder for folder in state if folder.endswith("newest_plays/v=0"))
    assert spark.read.parquet(newest).count() == len(C.MODES) * (S.FIRST_PLACE_RESERVE + 5)
    arrive(range(0), range(295, 300))
    arrive(range(0), range(300, 303))
    arrive(range(300, 305), range(0))
