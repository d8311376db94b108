"""Reports about levels and daily activity against plain Python, on rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from rankforge import config as C
from rankforge.operators import levels, players

from test_players import scores, score, table, user

MIDNIGHT = 1_700_006_400  # 00:00 UTC


@pytest.fixture(scope="module")
def plays():
    """Few levels and players, many equal times and pp, and every third play repeated."""
    rng = random.Random(3)
    rows = [
        score(i, rng.randrange(6), rng.choice("abcZé"), rng.randrange(2), rng.randrange(4), float(rng.randrange(40)),
              MIDNIGHT + rng.choice((-1, 0, 1, 5, C.DAY, 6 * C.DAY, 7 * C.DAY, 30 * C.DAY, 80 * C.DAY)))
        for i in range(400)
    ]
    return rows


def stored(spark, rows):
    return scores(spark, rows + rows[::3])


def maps(spark):
    return table(spark, "beatmaps", [(i, i, md5, "x", 2) for i, md5 in enumerate("abZéa")] + [(9, 9, "c", "x", 0)])


def test_first_places_change_hands_in_order(spark, plays):
    users = table(spark, "users", [user(u, privileges=2 if u == 5 else 3) for u in range(1, 6)])
    taken = defaultdict(list)
    for id, userid, md5, mode, completed, pp, time, *_ in sorted(plays, key=lambda r: (r[6], r[0])):
        turns = taken[mode, md5]
        if completed >= 2 and 1 <= userid < 5 and (not turns or pp > turns[-1][2]):
            turns.append((id, userid, pp, time))
    expected = {
        (0, mode, md5, *turn, before and before[1], after and after[3])
        for (mode, md5), turns in taken.items() for before, turn, after in zip([None, *turns], turns, [*turns[1:], None])
    }
    found = [tuple(r) for r in levels.first_place_history(stored(spark, plays), users, maps(spark)).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_players_are_followed_over_days_and_repeated_plays(spark, plays):
    by_player = defaultdict(list)
    for row in sorted(plays, key=lambda r: (r[6], r[0])):
        if row[2] != "c":
            by_player[row[1]].append(row[2])
    moves = Counter((a, b, u) for u, path in by_player.items() for a, b in zip(path, path[1:]) if a != b)
    ways = defaultdict(list)
    for a, b in {m[:2] for m in moves}:
        made = [n for (x, y, _), n in moves.items() if (x, y) == (a, b)]
        ways[a].append((-len(made), -sum(made), b.encode()))
    expected = {(a, i, b.decode(), -p, -m) for a, found in ways.items() for i, (p, m, b) in enumerate(sorted(found)[:2], 1)}
    assert {tuple(r) for r in levels.next_levels(stored(spark, plays), maps(spark), n=2).collect()} == expected


def test_players_count_for_whole_days_after_their_last_play(spark, plays):
    active = {(mode, r[6] // C.DAY, r[1]) for r in plays for mode in (r[3], None)}
    number = Counter((mode, r[6] // C.DAY) for r in plays for mode in (r[3], None))
    expected = {
        (day * C.DAY, mode, n, *(len({u for m, d, u in active if m == mode and day - span < d <= day}) for span in (1, 7, 30)))
        for (mode, day), n in number.items()
    }
    assert {tuple(r) for r in players.active_players_daily(stored(spark, plays)).collect()} == expected


def test_reports_on_empty_tables(spark):
    empty = scores(spark, [])
    assert not levels.first_place_history(empty, table(spark, "users", []), maps(spark)).count()
    assert not levels.next_levels(empty, maps(spark)).count()
    assert not players.active_players_daily(empty).count()
