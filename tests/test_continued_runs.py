"""Jobs that run again on changed tables see the changes and repeat nothing."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from comparing import data_dir
from rankforge import config as C
from rankforge.plans import queries as Q, refresh
from rankforge.sources.schemas import SOURCE_TABLES

T = Q.DEFAULT_AS_OF


def test_new_accounts_count_and_deadlines_apply_once(spark, fresh_state, tmp_path):
    for name in SOURCE_TABLES:
        if name != "users":
            os.symlink(f"{data_dir('sf0.001')}/{name}.parquet", tmp_path / f"{name}.parquet")
    users = pq.read_table(f"{data_dir('sf0.001')}/users.parquet")
    path = str(tmp_path / "users.parquet")
    pq.write_table(users, path)
    root, folder = str(tmp_path), fresh_state + "/runs-here"

    before = dict(refresh.run_refresh(spark, root, T - C.RUN_INTERVAL, state_dir=folder).collect())
    first = {(r.user_id, r.old_privileges) for r in Q.freeze_expired_timers(spark, root, T - C.RUN_INTERVAL).collect()}
    # made up for the test: accounts registered between the two runs
    added = users.slice(0, 1).to_pylist() * 5
    for i, row in enumerate(added):
        row |= {"id": 10**9 + i, "username": f"new {i}", "privileges": 3, "frozen": 0}
    pq.write_table(pa.concat_tables([users, pa.Table.from_pylist(added, users.schema)]), path)

    after = dict(refresh.run_refresh(spark, root, T, state_dir=folder).collect())
    restricted = refresh.RunStore(spark, folder, T).load("restricted")
    public = restricted.filter("old_privileges & 1 = 1").count()
    key = f"{C.DEFAULT_SITE_PREFIX}:registered_users"
    assert int(after[key]) == int(before[key]) + 5 - public

    assert first
    second = {r.user_id for r in Q.freeze_expired_timers(spark, root, T).collect()}
    assert not second & {user_id for user_id, _ in first}
