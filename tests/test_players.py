"""Player reports and recalculations on rows made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from rankforge import config as C
from rankforge.operators import approx, feeds, players
from rankforge.plans.runs import RunStore, dataset_folder
from rankforge.sources.schemas import SCHEMAS

T = 1_700_000_000


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def user(id, privileges=3, registered=0):
    return (id, f"player{id}", "US", privileges, 3, 0, 0, 0, 0, registered, 0)


def score(id, userid=1, md5="m1", play_mode=0, completed=3, pp=100.0, time=T):
    return (id, userid, md5, play_mode, completed, pp, time, 0, 99.0)


def scores(spark, rows):
    return [table(spark, "scores", rows), table(spark, "scores_relax", []), table(spark, "scores_ap", [])]


def test_history_matches_a_plain_model_with_missed_runs(spark):
    rng = random.Random(7)
    runs = [T + i * C.WEEK for i in (0, 1, 3, 4, 9)]
    rows = [(u, rng.choice((0, 1)), rng.randrange(4), t - rng.choice((0, C.ACTIVITY_WINDOW)), t)
            for t in runs for u in range(30) if rng.random() < 0.7]
    rows += rows[:20]  # repeated rows
    users = table(spark, "users", [user(u, privileges=2 if u % 9 == 0 else 3) for u in range(29)])
    expected, last = set(), {}
    for t in runs:
        for mode, name in ((0, "std"), (1, "taiko")):
            board = sorted({(r[2], str(r[0]), r[0]) for r in rows if r[4] == t and r[1] == mode and r[2] > 0
                            and r[3] > t - C.ACTIVITY_WINDOW and r[0] < 29 and r[0] % 9}, reverse=True)
            for position, (pp, _, player) in enumerate(board, 1):
                expected.add((name, player, t, pp, position, last.get((mode, player))))
                last[mode, player] = position
    found = players.player_history(table(spark, "user_stats_history", rows), users).drop("board")
    assert {tuple(r) for r in found.collect()} == expected


def test_retention_counts_weeks_from_each_registration(spark):
    monday = 1_699_833_600  # a Monday, 00:00 UTC
    users = table(spark, "users", [user(1, registered=monday), user(2, registered=monday + C.WEEK - 1), user(3, registered=monday - 1)])
    times = {1: [monday, monday + C.WEEK - 1, monday + C.WEEK, monday - 5], 2: [monday + C.WEEK - 2, monday + 2 * C.WEEK - 2],
             9: [monday]}
    rows = [score(i, u, time=t) for i, (u, t) in enumerate((u, t) for u, ts in times.items() for t in ts)]
    found = {tuple(r) for r in players.player_retention(scores(spark, rows), users).collect()}
    assert found == {(monday, 0, 2, 2), (monday, 1, 1, 2)}


def test_most_played_level_ties_go_by_bytes(spark):
    levels = ["b", "Z", "é", "a"]
    rows = [score(i, md5=m, completed=0) for i, m in enumerate(levels * 2)] + [score(99, md5="zz", pp=5.0), score(98, md5="zz", pp=5.0)]
    rows = rows + rows[:1]
    found = players.player_profiles(
        scores(spark, rows), table(spark, "users", [user(1), user(2, privileges=2)]),
        table(spark, "user_stats", [(1, 0, 5, 0, 0), (1, 1, 5, 0, 0), (2, 0, 5, 0, 0), (1, 7, 5, 0, 0)]),
        table(spark, "scores_first", [(99, 1, "zz", 0, 0), (98, 1, "zz", 0, 0)]), table(spark, "beatmaps", [(1, 1, "zz", "x", 2)]),
    ).collect()
    assert {tuple(r) for r in found} == {
        (1, 0, "player1", 10, T, 98, 5.0, "Z", 1), (1, 1, "player1", 0, None, None, None, None, 0),
    }


@pytest.mark.parametrize("candidates", [200, 12])
def test_sketched_trending_levels_equal_exact_ones(spark, candidates):
    """With few candidates others could come near the tenth place, so all are counted."""
    rows = [score(i, md5=f"m{i % 40 * (i % 7 > 2)}", time=T - i) for i in range(4000)]
    maps = table(spark, "beatmaps", [(i, i, f"m{i}", "x", 2 if i else 0) for i in range(40)])
    found = approx.approx_trending_beatmaps(scores(spark, rows + rows[:900]), maps, T, candidates=candidates)
    exact = feeds.trending_beatmaps(scores(spark, rows), maps, T)
    assert {tuple(r) for r in found.collect()} == {tuple(r) for r in exact.collect()}
    assert found.count() == 10
