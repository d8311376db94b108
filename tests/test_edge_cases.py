"""Hand-built rows with hand-computed answers, including odd rows (NULLs, ties, boundaries)."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import Row

from rankforge import config as C
from rankforge.operators import accounts, feeds, leaderboards as lb, publish, stats
from rankforge.operators.plays import all_plays
from rankforge.sources.schemas import SCHEMAS

T = 1_700_000_000
W = C.ACTIVITY_WINDOW


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def user(id, country="US", privileges=3, whitelist=3, donor_expire=0, can_custom_badge=0,
         frozen=0, ban_datetime=0, register_datetime=0, username=None):
    return (id, username or f"player{id}", country, privileges, whitelist, donor_expire,
            can_custom_badge, frozen, ban_datetime, register_datetime, 0)


def stat(user_id, mode=0, pp=100, latest=T, playtime=0):
    return (user_id, mode, pp, latest, playtime)


def score(id, userid=1, md5="m1", play_mode=0, completed=3, pp=100.0, time=T, mods=0, accuracy=99.0):
    return (id, userid, md5, play_mode, completed, pp, time, mods, accuracy)


def beatmap(id, md5, ranked=2, name=None):
    return (id, id, md5, name or f"Song {id}", ranked)


def test_eligibility_window_boundaries(spark):
    users = table(spark, "users", [user(1), user(2), user(3), user(4)])
    stats_ = table(spark, "user_stats", [
        stat(1, latest=T - W + 1),  # inside the window
        stat(2, latest=T - W),      # on the edge: out
        stat(3, latest=T + 1),      # in the future: in
        stat(4, latest=None),       # unknown: never eligible
    ])
    got = {r.user_id: r.eligible for r in lb.rank_eligibility(users, stats_, T).collect()}
    assert got == {1: True, 2: False, 3: True, 4: False}


def test_zero_pp_and_unlisted_mode_are_not_candidates(spark):
    users = table(spark, "users", [user(1)])
    stats_ = table(spark, "user_stats", [stat(1, mode=0, pp=0), stat(1, mode=7), stat(1, mode=9)])
    assert lb.rank_eligibility(users, stats_, T).count() == 0


def test_country_boards_by_code(spark):
    users = table(spark, "users", [user(1, "XX"), user(2, "xx"), user(3, "US"), user(4, ""),
                                   user(5, None), user(6, "USA")])
    stats_ = table(spark, "user_stats", [stat(i) for i in range(1, 7)])
    elig = lb.rank_eligibility(users, stats_, T)
    got = sorted((r.country, r.user_id) for r in lb.country_leaderboards(elig).collect())
    assert got == [("", 4), ("us", 3), ("usa", 6)]
    assert lb.global_leaderboards(elig).count() == 6


def test_changes_remove_ineligible_from_unknown_country(spark):
    users = table(spark, "users", [user(1, "XX", privileges=2), user(2, "XX")])
    stats_ = table(spark, "user_stats", [stat(1), stat(2)])
    got = sorted((r.user_id, r.country or "", r.op) for r in
                 lb.leaderboard_changes(lb.rank_eligibility(users, stats_, T)).collect())
    assert got == [(1, "", "delete"), (1, "xx", "delete"), (2, "", "upsert")]


def test_merge_keeps_stale_entries(spark):
    users = table(spark, "users", [user(1, "US"), user(2, "DE")])
    stats_ = table(spark, "user_stats", [stat(1, pp=0), stat(2, pp=50)])
    prev = table(spark, "board_entries", [
        ("leaderboard", "std", None, 1, 10),   # pp fell to 0: stays
        ("leaderboard", "std", "us", 1, 10),
        ("leaderboard", "std", "fr", 2, 40),   # former country: stays
        ("leaderboard", "std", None, 2, 40),   # updated
    ])
    merged = lb.recalc_ranks(users, stats_, prev, T)
    got = sorted((r.country or "", r.user_id, r.pp) for r in merged.collect())
    assert got == [("", 1, 10), ("", 2, 50), ("de", 2, 50), ("fr", 2, 40), ("us", 1, 10)]
    stale = lb.stale_board_entries(users, stats_, prev, T)
    reasons = sorted((r.country or "", r.user_id, r.reason) for r in stale.collect())
    assert reasons == [("", 1, "no_candidate"), ("fr", 2, "other_country"), ("us", 1, "no_candidate")]


def test_ranks_break_ties_by_id_text(spark):
    boards = table(spark, "board_entries", [
        ("leaderboard", "std", None, 99, 500),
        ("leaderboard", "std", None, 100, 500),
        ("leaderboard", "std", None, 7, 900),
        ("leaderboard", "std", "us", 100, 500),
    ])
    got = {(r.country, r.user_id): r.rank for r in lb.leaderboard_ranks(boards).collect()}
    assert got == {(None, 7): 1, (None, 99): 2, (None, 100): 3, ("us", 100): 1}


def test_country_list_counts_mode_rows(spark):
    users = table(spark, "users", [user(1, "us"), user(2, ""), user(3, "USA"), user(4, "XX"),
                                   user(5, "DE", privileges=2), user(6, None)])
    stats_ = table(spark, "user_stats", [stat(1, 0), stat(1, 1), stat(1, 9)] +
                   [stat(i) for i in range(2, 7)])
    got = {r.country: r.user_count for r in stats.country_activity(users, stats_, T).collect()}
    assert got == {"US": 3}
    distinct = {r.country: r.players for r in stats.country_distinct_players(users, stats_, T).collect()}
    assert distinct == {"US": 1}
    once = {r.country: r.user_count for r in
            stats.country_activity(users, stats_, T, distinct_users=True).collect()}
    assert once == {"US": 1}


@pytest.mark.parametrize("privileges,expected", [(7, 3), (8388615, 3), (8388611, 8388611)])
def test_supporter_expiry_bits(spark, privileges, expected):
    users = table(spark, "users", [user(1, privileges=privileges, donor_expire=T - 1)])
    assert accounts.expire_supporters(users, T).first().privileges == expected


def test_supporter_expiry_at_exact_time_changes_nothing(spark):
    users = table(spark, "users", [user(1, privileges=7, donor_expire=T, can_custom_badge=1),
                                   user(2, privileges=7, donor_expire=None, can_custom_badge=0)])
    badges = table(spark, "user_badges", [(1, 36), (2, 59)])
    out = {r.id: (r.privileges, r.can_custom_badge) for r in accounts.expire_supporters(users, T).collect()}
    assert out == {1: (7, 1), 2: (7, 0)}
    assert accounts.purge_supporter_badges(badges, users, T).count() == 2
    assert accounts.supporter_changes(users, badges, T).count() == 0


def test_badge_purge_ignores_donor_bit_and_keeps_orphans(spark):
    users = table(spark, "users", [user(1, privileges=3, donor_expire=T - 5),
                                   user(2, privileges=3, donor_expire=T + 1)])
    badges = table(spark, "user_badges", [(1, 1), (1, 36), (1, 59), (1, 59), (3, 36), (2, 36), (2, 36)])
    kept = sorted(tuple(r) for r in accounts.purge_supporter_badges(badges, users, T).collect())
    assert kept == [(1, 1), (2, 36), (2, 36), (3, 36)]
    changes = {r.id: r.badges_removed for r in accounts.supporter_changes(users, badges, T).collect()}
    assert changes[1] == 3
    custom = {r.id: r.can_custom_badge for r in accounts.expire_supporters(users, T).collect()}
    assert custom == {1: 0, 2: 1}


@pytest.mark.parametrize("frozen,due", [(0, False), (1, False), (2, True), (T, True), (T + 1, False), (-1, True)])
def test_freeze_deadlines(spark, frozen, due):
    users = table(spark, "users", [user(1, privileges=3, frozen=frozen)])
    row = accounts.restrict_expired_freezes(users, T).first()
    if due:
        assert (row.privileges, row.frozen, row.ban_datetime) == (2, 0, T)
    else:
        assert (row.privileges, row.frozen, row.ban_datetime) == (3, frozen, 0)


def test_restricted_account_still_logged_and_announced(spark):
    # made-up account name with edge spaces and non-ASCII letters
    users = table(spark, "users", [user(5, privileges=2, frozen=T, username=" Zoë  x ")])
    logs = table(spark, "admin_logs", [(41, 1, "note", 0, None)])
    audit = accounts.freeze_audit_log(users, logs, T, "bot").first()
    assert (audit.id, audit.userid, audit.text, audit.datetime, audit.through) == (42, 5, C.FREEZE_MESSAGE, T, "bot")
    events = sorted((r.kind, r.payload) for r in accounts.ban_events(users, T).collect())
    assert events == [("ban", "5"), ("notice", " Zoë  x  " + C.FREEZE_MESSAGE)]
    assert accounts.restrict_expired_freezes(users, T).first().privileges == 2


def test_audit_ids_follow_user_order_and_empty_log(spark):
    users = table(spark, "users", [user(30, frozen=2), user(10, frozen=2), user(20, frozen=0)])
    logs = table(spark, "admin_logs", [])
    got = sorted((r.id, r.userid) for r in accounts.freeze_audit_log(users, logs, T).collect())
    assert got == [(1, 10), (2, 30)]


def test_eviction_and_fallout(spark):
    users = table(spark, "users", [user(1, "US", frozen=2), user(2, "XX", frozen=2), user(3, "US")])
    boards = table(spark, "board_entries", [
        ("leaderboard", "std", None, 1, 1), ("leaderboard", "std", "us", 1, 1),
        ("leaderboard", "std", "de", 1, 1), ("leaderboard", "std", None, 2, 1),
        ("leaderboard", "std", "xx", 2, 1), ("leaderboard", "std", "us", 3, 1),
    ])
    kept = sorted((r.user_id, r.country or "") for r in accounts.evict_restricted(boards, users, T).collect())
    assert kept == [(1, "de"), (2, "xx"), (3, "us")]
    fallout = {r.user_id: (r.global_removed, r.country_removed, r.left_behind)
               for r in accounts.restriction_fallout(users, boards, T).collect()}
    assert fallout == {1: (1, 1, 1), 2: (1, 0, 1)}


def test_counter_offsets_and_missing_counter(spark):
    counters = table(spark, "table_counters", [
        ("game", "scores", 500000010), ("game", "scores_relax", 10),
        ("game", "scores_ap", 6148914691236517214), ("other", "scores", 1),
    ])
    got = {r.score_table: (r.submitted, r.value) for r in stats.submitted_score_counts(counters).collect()}
    assert got == {"scores": (10, "10"), "scores_relax": (10, "10"), "scores_ap": (10, "10")}
    broken = table(spark, "table_counters", [("game", "scores", 500000010), ("game", "scores_relax", None)])
    with pytest.raises(Exception, match="counter"):
        stats.submitted_score_counts(broken).collect()


def test_top_play_ties_rounding_and_default(spark):
    users = table(spark, "users", [user(1, whitelist=1), user(2, whitelist=1)])
    maps = table(spark, "beatmaps", [beatmap(1, "m1", 2), beatmap(2, "m3", 3)])
    scores = table(spark, "scores", [
        score(500000005, userid=2, pp=100.4), score(500000007, userid=1, pp=100.4),
        score(500000008, userid=1, pp=100.2), score(500000009, userid=1, pp=900.0, md5="m3"),
    ])
    empty = table(spark, "scores", [])
    top = {r.score_table: (r.pp, r.user_id, r.username) for r in
           feeds.top_plays([scores, empty, empty], users, maps).collect()}
    assert top == {"scores": (100, 2, "player2"), "scores_relax": (0, 0, ""), "scores_ap": (0, 0, "")}


def test_high_pp_boundaries(spark):
    users = table(spark, "users", [user(1)])
    maps = table(spark, "beatmaps", [beatmap(1, "m1", 2)])
    scores = table(spark, "scores", [
        score(1, pp=699.6, time=T - 10), score(2, pp=700.0, time=T - 10),
        score(3, pp=800.0, time=T - C.DAY), score(4, pp=800.0, time=T - C.DAY + 1),
        score(5, pp=800.0, time=T + 5), score(5, pp=800.0, time=T + 5),
    ])
    empty = table(spark, "scores", [])
    got = [(r.position, r.id) for r in
           feeds.high_pp_plays([scores, empty, empty], users, maps, T).orderBy("position").collect()]
    assert got == [(1, 5), (2, 2), (3, 4)]


def test_first_places_need_verified_holder_and_matching_variant(spark):
    users = table(spark, "users", [user(1, privileges=3), user(2, privileges=1)])
    maps = table(spark, "beatmaps", [beatmap(1, "m1", 0)])
    scores = table(spark, "scores", [score(50, userid=1, time=T - 100), score(51, userid=2)])
    relax = table(spark, "scores_relax", [score(50, userid=1, time=T - 5, pp=2.5)])
    empty = table(spark, "scores", [])
    firsts = table(spark, "scores_first", [(50, 1, "m1", 0, 0), (51, 2, "m1", 0, 0), (50, 1, "m1", 1, 0)])
    rows = {(r.combined_mode, r.scoreid): (r.score_time, r.pp) for r in
            feeds.recent_first_places(firsts, [scores, relax, empty], users, maps).collect()}
    assert rows == {(0, 50): (T - 100, 100), (4, 50): (T - 5, 2)}


def test_trending_counts_each_play_once_including_restricted(spark):
    maps = table(spark, "beatmaps", [beatmap(1, "m1", 2), beatmap(2, "m2", 3), beatmap(3, "m1", 3),
                                     beatmap(4, "m4", 5)])
    scores = table(spark, "scores", [
        score(1, md5="m1", completed=0), score(1, md5="m1", completed=0), score(2, md5="m2"),
        score(3, md5="M2"), score(4, md5="m4"), score(5, md5="m2", time=T - C.WEEK),
    ])
    relax = table(spark, "scores_relax", [score(1, md5="m2")])
    empty = table(spark, "scores", [])
    got = [(r.position, r.beatmap_id, r.play_count) for r in
           feeds.trending_beatmaps([scores, relax, empty], maps, T).orderBy("position").collect()]
    assert got == [(1, 2, 2), (2, 1, 1), (3, 3, 1)]


def test_playtime_years_boundaries(spark):
    users = table(spark, "users", [user(1), user(2, privileges=2)])
    stats_ = table(spark, "user_stats", [stat(1, 0, playtime=C.YEAR * 2 - 1), stat(1, 9, playtime=None),
                                         stat(2, 0, playtime=C.YEAR * 5), stat(3, 0, playtime=C.YEAR)])
    assert stats.total_playtime_years(stats_, users).first().years == 1
    assert stats.total_playtime_years(stats_.limit(0), users).first().years == 0


def test_plays_keep_everything_once(spark):
    scores = table(spark, "scores", [score(1), score(1), score(2, userid=999, time=0)])
    relax = table(spark, "scores_relax", [score(1, play_mode=3)])
    ap = table(spark, "scores_ap", [score(6148914691236517205, play_mode=1)])
    got = sorted((r.rx, r.id) for r in all_plays(scores, relax, ap).collect())
    assert got == [(0, 1), (0, 2), (1, 1), (2, 6148914691236517205)]


def test_payloads_iso_times_and_empty_feeds(spark):
    users = table(spark, "users", [user(1, country=None)])
    maps = table(spark, "beatmaps", [beatmap(1, "m1", 2)])
    scores = table(spark, "scores", [score(7, pp=900.5, time=1706659200)])
    empty = table(spark, "scores", [])
    high = feeds.high_pp_plays([scores, empty, empty], users, maps, 1706659200)
    none_first = feeds.recent_first_places(table(spark, "scores_first", []), [scores, empty, empty], users, maps)
    trending = feeds.trending_beatmaps([scores, empty, empty], maps, 1706659200)
    payloads = {(r.feed, r.combined_mode): r.payload for r in
                publish.feed_payloads(none_first, high, trending).collect()}
    assert len(payloads) == 17
    assert payloads[("first_places", 0)] == "[]"
    item = json.loads(payloads[("high_pp", 0)])[0]
    assert item["time"] == "2024-01-31T00:00:00+00:00"
    assert item["pp"] == 900 and item["country"] is None
    assert list(item) == ["id", "userid", "pp", "time", "username", "country", "song_name",
                          "beatmap_id", "beatmapset_id", "mods", "accuracy"]
    totals = spark.createDataFrame([Row(registered_users=1, ranked_beatmaps=1, total_playtime_years=0,
                                        new_registrations_24h=0)])
    counts = spark.createDataFrame([("scores", 1), ("scores_relax", 2), ("scores_ap", 3)], "score_table string, submitted bigint")
    top = spark.createDataFrame([("scores", 0, 0, ""), ("scores_relax", 0, 0, ""), ("scores_ap", 0, 0, "")],
                                "score_table string, pp bigint, user_id bigint, username string")
    cache = dict(publish.cache_snapshot(counts, top, publish.feed_payloads(none_first, high, trending),
                                        totals).collect())
    assert len(cache) == 35
    assert cache["site:recent_first_places"] == "[]"
    assert cache["site:high_pp_plays_24h"] == payloads[("high_pp", 0)]
    assert cache["boards:submitted_scores_relax"] == "2"


def test_level_top_plays_one_entry_per_player_on_a_hot_level(spark):
    from rankforge.operators import levels

    users = table(spark, "users", [user(i) for i in range(1, 41)] + [user(99, privileges=2)])
    maps = table(spark, "beatmaps", [beatmap(1, "hot", 2), beatmap(2, "cold", 0)])
    rows = []
    for i in range(1, 41):  # 40 players, three counted plays each on the hot level
        for k in range(3):
            rows.append(score(1000 * i + k, userid=i, md5="hot", pp=float(i * 10 + k)))
    rows += [score(5, userid=99, md5="hot", pp=10_000.0),       # restricted player: left out
             score(6, userid=1, md5="hot", pp=9_000.0, completed=2),  # not counted
             score(7, userid=1, md5="cold", pp=9_000.0),         # unlisted level
             score(1000 * 40 + 2, userid=40, md5="hot", pp=402.0)]  # repeated row
    scores = table(spark, "scores", rows)
    empty = table(spark, "scores", [])
    got = levels.level_top_plays([scores, empty, empty], users, maps, n=5).orderBy("rank").collect()
    assert [(r.rank, r.userid, r.score_id, r.pp) for r in got] == [
        (1, 40, 40002, 402.0), (2, 39, 39002, 392.0), (3, 38, 38002, 382.0),
        (4, 37, 37002, 372.0), (5, 36, 36002, 362.0)]


def test_first_place_counts_count_levels_once(spark):
    from rankforge.operators import levels

    users = table(spark, "users", [user(1), user(2), user(3, privileges=2)])
    maps = table(spark, "beatmaps", [beatmap(1, "a", 2), beatmap(2, "b", 3), beatmap(3, "c", 0)])
    firsts = table(spark, "scores_first", [
        (10, 1, "a", 0, 0), (11, 1, "a", 0, 0),  # the same level twice
        (12, 1, "b", 0, 0), (13, 1, "c", 0, 0),  # unlisted level
        (14, 2, "a", 1, 0), (15, 2, "b", 0, 0), (16, 3, "a", 0, 0),
        (17, 2, "a", 1, 3),  # unlisted mode (relax mania)
    ])
    got = sorted(tuple(r) for r in levels.first_place_counts(firsts, users, maps).collect())
    assert got == [(0, 1, 1, "player1", 2), (0, 2, 2, "player2", 1), (4, 1, 2, "player2", 1)]
