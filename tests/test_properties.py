"""Properties: idempotence, brute-force replays, restart equivalence, estimate bounds, ranking."""

from __future__ import annotations

import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from rankforge import config as C
from rankforge.functions.ranking import dense_position
from rankforge.operators import accounts, leaderboards as lb
from rankforge.plans import queries as Q, refresh, replay
from rankforge.sources.tables import Tables

from comparing import data_dir, duck_over, normalised

T = Q.DEFAULT_AS_OF


def rows(df):
    return normalised(df.collect())


def test_refresh_is_idempotent_and_starts_from_clean_rebuild(spark):
    t = Tables(spark, data_dir("sf0.01"))
    once = lb.recalc_ranks(t.users, t.user_stats, t.board_entries, T)
    twice = lb.recalc_ranks(t.users, t.user_stats, once, T)
    assert rows(once) == rows(twice)
    empty = t.board_entries.limit(0)
    elig = lb.rank_eligibility(t.users, t.user_stats, T)
    clean = lb.global_leaderboards(elig).unionByName(lb.country_leaderboards(elig))
    assert rows(lb.recalc_ranks(t.users, t.user_stats, empty, T)) == rows(clean)


def test_account_updates_are_idempotent(spark):
    t = Tables(spark, data_dir("odd"))
    users1 = accounts.expire_supporters(t.users, T)
    assert rows(users1) == rows(accounts.expire_supporters(users1, T))
    users2 = accounts.restrict_expired_freezes(t.users, T)
    assert rows(users2) == rows(accounts.restrict_expired_freezes(users2, T))
    assert accounts.due_users(users2, T).count() == 0
    badges = accounts.purge_supporter_badges(t.user_badges, t.users, T)
    assert rows(badges) == rows(accounts.purge_supporter_badges(badges, t.users, T))


def test_board_replay_equals_run_by_run(spark):
    """Closed-form replay against applying each half-hourly refresh in turn."""
    t = Tables(spark, data_dir("sf0.001"))
    t0 = T - 4 * C.RUN_INTERVAL - 77
    state = t.board_entries
    t_run = t0
    while t_run <= T:
        state = lb.recalc_ranks(t.users, t.user_stats, state, t_run)
        t_run += C.RUN_INTERVAL
    closed = replay.board_history_replay(t.users, t.user_stats, t.board_entries, t0, T)
    assert rows(closed) == rows(state)


def test_freeze_replay_equals_run_by_run(spark):
    t = Tables(spark, data_dir("sf0.01"))
    t0 = T - 6 * C.RUN_INTERVAL + 300
    users = t.users
    restricted = []
    t_run = t0
    while t_run <= T:
        due = accounts.due_users(users, t_run).select("id")
        restricted += [(r.id, t_run) for r in due.collect()]
        users = accounts.restrict_expired_freezes(users, t_run)
        t_run += C.RUN_INTERVAL
    final = {r.id: r.privileges for r in users.collect()}
    expected = sorted((uid, at, final[uid]) for uid, at in restricted)
    got = sorted(tuple(r) for r in replay.freeze_timer_replay(t.users, t0, T).collect())
    assert got == expected


def test_dense_position_equals_window_numbering(spark):
    rng = random.Random(7)
    data = [(rng.choice(["a", "b", None]), rng.randint(0, 20), i) for i in range(3000)]
    # one hot group holding most rows
    data += [("hot", rng.randint(0, 5), 10_000 + i) for i in range(6000)]
    df = spark.createDataFrame(data, "g string, v int, id long").repartition(13)
    got = dense_position(df, ["g"], [F.col("v").desc(), F.col("id").asc()], "pos")
    w = Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("id").asc())
    want = df.withColumn("pos", F.row_number().over(w).cast("bigint"))
    assert rows(got.select("g", "v", "id", "pos")) == rows(want.select("g", "v", "id", "pos"))


def test_rerun_at_same_time_appends_nothing(spark, fresh_state):
    root = data_dir("sf0.001")
    first = rows(refresh.run_refresh(spark, root, T))
    store = refresh.RunStore(spark, refresh.dataset_folder(spark, root, "refresh"), T)
    audit = store.load("audit_rows").count()
    events = store.load("events").count()
    assert rows(refresh.run_refresh(spark, root, T)) == first
    assert store.load("audit_rows").count() == audit
    assert store.load("events").count() == events == 2 * audit


def test_restart_equals_uninterrupted_run(spark, fresh_state):
    root = data_dir("sf0.001")
    clean = refresh.run_refresh(spark, root, T, state_dir=fresh_state + "/clean")
    for stop in (1, 3, 5, 6):
        resumed = refresh.resume_refresh(spark, root, T, stop, state_dir=f"{fresh_state}/stop{stop}")
        assert rows(resumed) == rows(clean)
        a = refresh.RunStore(spark, fresh_state + "/clean", T)
        b = refresh.RunStore(spark, f"{fresh_state}/stop{stop}", T)
        for table in ("boards", "users", "user_badges", "country_list", "audit_rows", "events"):
            assert rows(a.load(table)) == rows(b.load(table)), table


def test_second_run_continues_from_first(spark, fresh_state):
    root = data_dir("sf0.001")
    refresh.run_refresh(spark, root, T - C.RUN_INTERVAL)
    refresh.run_refresh(spark, root, T)
    folder = refresh.dataset_folder(spark, root, "refresh")
    first = refresh.RunStore(spark, folder, T - C.RUN_INTERVAL)
    second = refresh.RunStore(spark, folder, T)
    due_first = {r.userid for r in first.load("audit_rows").collect()}
    due_second = {r.userid for r in second.load("audit_rows").collect()}
    assert not (due_first & due_second)
    if due_first and due_second:
        assert min(r.id for r in second.load("audit_rows").collect()) > max(
            r.id for r in first.load("audit_rows").collect())


def test_restricted_user_counted_in_country_list_but_not_in_feeds(spark, fresh_state):
    root = data_dir("sf0.01")
    cache = dict(refresh.run_refresh(spark, root, T).collect())
    store = refresh.RunStore(spark, refresh.dataset_folder(spark, root, "refresh"), T)
    restricted = {r.user_id for r in store.load("restricted").collect()}
    assert restricted
    final_global = {r.user_id for r in store.load("boards").filter("country IS NULL").collect()}
    assert not (restricted & final_global)
    import json
    for key, value in cache.items():
        if ":high_pp:" in key or ":first_places:" in key:
            assert not ({item["userid"] for item in json.loads(value)} & restricted)
    assert len(cache) == 35


def test_estimates_within_their_bounds(spark):
    root = data_dir("sf0.01")
    con = duck_over(root)
    exact = dict(con.execute(f"""
        SELECT upper(u.country), count(DISTINCT u.id) FROM users u JOIN user_stats s ON s.user_id = u.id
        WHERE strlen(u.country) = 2 AND upper(u.country) <> 'XX' AND (u.privileges & 1) <> 0
          AND s.latest_pp_awarded > {T} - 5184000 GROUP BY 1""").fetchall())
    approx = {r.country: r.players for r in Q.approx_active_players_per_country(spark, root).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[c] - exact[c]) <= 0.02 * exact[c] for c in exact)

    per_map = dict(con.execute(f"""
        WITH p AS (SELECT userid, beatmap_md5, time FROM scores UNION ALL SELECT userid, beatmap_md5, time
                   FROM scores_relax UNION ALL SELECT userid, beatmap_md5, time FROM scores_ap)
        SELECT b.beatmap_id, count(DISTINCT p.userid) FROM p JOIN beatmaps b ON b.beatmap_md5 = p.beatmap_md5
        WHERE p.time > {T} - 604800 AND b.ranked IN (2, 3) GROUP BY 1""").fetchall())
    est = {r.beatmap_id: r.players for r in Q.approx_distinct_players_per_map(spark, root).collect()}
    assert set(est) == set(per_map)
    assert all(abs(est[k] - per_map[k]) <= 0.02 * per_map[k] for k in per_map)

    trending = {r.beatmap_id: r.play_count for r in Q.trending_beatmaps(spark, root).collect()}
    approx_tr = {r.beatmap_id: r.play_count for r in Q.approx_trending_beatmaps(spark, root).collect()}
    assert set(approx_tr) == set(trending)
    assert all(abs(approx_tr[k] - trending[k]) <= 0.01 * trending[k] for k in trending)

    t = Tables(spark, root)
    entries = lb.global_leaderboards(lb.rank_eligibility(t.users, t.user_stats, T))
    by_board: dict = {}
    for r in entries.collect():
        by_board.setdefault((r.board, r.mode_name), []).append(r.pp)
    for r in Q.approx_board_pp_quantiles(spark, root).collect():
        values = sorted(by_board[(r.board, r.mode_name)])
        assert r.entries == len(values)
        target = math.ceil(r.q * len(values))
        slack = max(1, 0.01 * len(values))
        positions = [i + 1 for i, v in enumerate(values) if v == r.pp]
        assert any(abs(p - target) <= slack for p in positions)


def test_resume_inside_the_freeze_job(spark, fresh_state):
    """A run that stopped after committing only some outputs of the freeze job resumes
    to the state of an uninterrupted run, with audit ids and events written once."""
    from rankforge.plans.runs import RunStore

    root = data_dir("sf0.001")
    clean = refresh.run_refresh(spark, root, T, state_dir=fresh_state + "/clean")
    partial = fresh_state + "/partial"
    try:
        refresh.run_refresh(spark, root, T, state_dir=partial, max_steps=4)
    except refresh.RunStopped:
        pass
    store = RunStore(spark, partial, T)
    t0 = refresh.state_tables(Tables(spark, root), store)
    users1 = store.load("users_after_supporters")
    store.save("audit_rows", accounts.freeze_audit_log(users1, t0.admin_logs, T, C.DEFAULT_ACTOR))
    store.save("events", accounts.ban_events(users1, T))
    assert not store.is_complete()
    resumed = refresh.run_refresh(spark, root, T, state_dir=partial)
    assert rows(resumed) == rows(clean)
    done = RunStore(spark, fresh_state + "/clean", T)
    for table in ("boards", "users", "audit_rows", "events", "audit_high_water", "restricted"):
        assert rows(store.load(table)) == rows(done.load(table)), table
