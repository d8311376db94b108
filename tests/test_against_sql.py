"""Every report with a fixed answer, checked against its plain SQL statement."""

from __future__ import annotations

import pytest

from rankforge import config as C
from rankforge.operators import expected_sql as E
from rankforge.plans import queries as Q
from rankforge.streaming import jobs as S

from comparing import assert_same_rows, data_dir, duck_over

T = Q.DEFAULT_AS_OF

STREAM_CASES = {
    "stream_dedup_plays": (S.stream_dedup_plays, E.ALL_PLAYS_SQL),
    "stream_play_counts": (S.stream_play_counts, E.STREAM_PLAY_COUNTS_SQL),
    "stream_trending_beatmaps": (S.stream_trending_beatmaps, E.TRENDING_BEATMAPS_SQL),
    "stream_high_pp_feed": (S.stream_high_pp_feed, E.HIGH_PP_PLAYS_SQL),
    "stream_first_place_feed": (S.stream_first_place_feed, E.RECENT_FIRST_PLACES_SQL),
    "stream_leaderboard_updates": (S.stream_leaderboard_updates, E.RECALC_RANKS_SQL),
    "stream_freeze_restrictions": (S.stream_freeze_restrictions, E.FREEZE_EXPIRED_TIMERS_SQL),
    "stream_country_activity": (S.stream_country_activity, E.UPDATE_COUNTRY_LIST_SQL),
    "stream_new_registrations": (S.stream_new_registrations, E.STREAM_NEW_REGISTRATIONS_SQL),
}


@pytest.mark.parametrize("name", sorted(STREAM_CASES))
def test_stream_matches_batch_sql(spark, fresh_state, name):
    root = data_dir("sf0.01")
    fn, sql = STREAM_CASES[name]
    assert_same_rows(fn(spark, root), duck_over(root), E.expected_sql(sql, T, C.DEFAULT_ACTOR))


def test_freeze_timer_replay_matches_sql(spark):
    root = data_dir("sf0.01")
    t0 = T - 3 * C.DAY + 600
    sql = E.expected_sql(E.FREEZE_TIMER_REPLAY_SQL, T, t0=t0)
    assert_same_rows(Q.freeze_timer_replay(spark, root, T, t0), duck_over(root), sql)
