"""The incremental leaderboard refresh against a plain-Python model of its rules."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rankforge import config as C
from rankforge.operators import leaderboards as lb
from rankforge.sources.schemas import SCHEMAS

T = 1_700_000_000
MODES = {m[0]: (m[3], m[4]) for m in C.MODES}
COUNTRIES = ["US", "us", "DE", "XX", "xx", "", "USA", None]

users_st = st.dictionaries(
    st.integers(1, 12),
    st.tuples(st.sampled_from(COUNTRIES), st.sampled_from([0, 1, 2, 3, 7])),
    max_size=10,
)
stats_st = st.dictionaries(
    st.tuples(st.integers(1, 14), st.sampled_from([0, 1, 3, 4, 7, 8, 9])),
    st.tuples(st.integers(0, 3), st.sampled_from([T, T - C.ACTIVITY_WINDOW, None])),
    max_size=25,
)
prev_st = st.dictionaries(
    st.tuples(st.sampled_from(sorted({v for v in MODES.values()})),
              st.sampled_from([None, "us", "de", "xx", "", "fr"]), st.integers(1, 14)),
    st.integers(1, 5),
    max_size=20,
)


def model(users, stats, prev):
    state = {(b, m, c, u): pp for ((b, m), c, u), pp in prev.items()}
    for (uid, mode), (pp, latest) in stats.items():
        if mode not in MODES or pp <= 0 or uid not in users:
            continue
        board, name = MODES[mode]
        country, privileges = users[uid]
        home = "xx" if country is None else country.lower()
        eligible = bool(privileges & 1) and latest is not None and latest > T - C.ACTIVITY_WINDOW
        if eligible:
            state[(board, name, None, uid)] = pp
            if home != "xx":
                state[(board, name, home, uid)] = pp
        else:
            state.pop((board, name, None, uid), None)
            state.pop((board, name, home, uid), None)
    return state


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(users=users_st, stats=stats_st, prev=prev_st)
def test_refresh_matches_model(spark, users, stats, prev):
    user_rows = [(uid, f"p{uid}", c, p, 3, 0, 0, 0, 0, 0, 0) for uid, (c, p) in users.items()]
    stat_rows = [(uid, mode, pp, latest, 0) for (uid, mode), (pp, latest) in stats.items()]
    prev_rows = [(b, m, c, u, pp) for ((b, m), c, u), pp in prev.items()]
    got_df = lb.recalc_ranks(
        spark.createDataFrame(user_rows, SCHEMAS["users"]),
        spark.createDataFrame(stat_rows, SCHEMAS["user_stats"]),
        spark.createDataFrame(prev_rows, SCHEMAS["board_entries"]),
        T,
    )
    got = {(r.board, r.mode_name, r.country, r.user_id): r.pp for r in got_df.collect()}
    assert got == model(users, stats, prev)
