"""Replaying the half-hourly jobs over a span of run times.

Runs happen at ``t0, t0 + 1800, ...`` up to the last time not after
``until``. Neither job needs one pass per run:

* Leaderboards. Every run treats the same candidates (statistics and
  accounts do not change between runs) and touches the same board keys for
  each: the global key always, the country key when the candidate is
  eligible in a known country or ineligible. Eligibility only changes from
  true to false as time passes, so the last run decides every touched key,
  and keys no candidate touches keep their stored value. The final state is
  therefore exactly one refresh at the last run time.
* Freeze timers. A user is restricted in the first run whose time is at or
  after the deadline and is never due again, so the restriction time is the
  deadline rounded up to the run grid (``t0`` for past deadlines).

Both are computed in one distributed pass, whatever the number of runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankforge import config as C
from rankforge.functions import columns as X
from rankforge.operators import leaderboards as lb


def last_run_time(t0: int, until: int, interval: int = C.RUN_INTERVAL) -> int:
    """Time of the last run of the grid ``t0 + k * interval`` not after ``until``."""
    if until < t0:
        raise ValueError("the span must start no later than it ends")
    return t0 + (until - t0) // interval * interval


def board_history_replay(users: DataFrame, user_stats: DataFrame, board_entries: DataFrame,
                         t0: int, until: int, interval: int = C.RUN_INTERVAL) -> DataFrame:
    """Board state after every half-hourly refresh from ``t0`` to ``until``."""
    return lb.recalc_ranks(users, user_stats, board_entries, last_run_time(t0, until, interval))


def freeze_timer_replay(users: DataFrame, t0: int, until: int,
                        interval: int = C.RUN_INTERVAL) -> DataFrame:
    """When each account was restricted by the half-hourly freeze job."""
    last = last_run_time(t0, until, interval)
    deadline = F.col("frozen")
    pending = ~deadline.isin(C.FROZEN_NONE, C.FROZEN_NO_TIMER)
    # first grid time at or after the deadline; t0 when already passed
    steps = F.expr(f"(frozen - {t0} + {interval - 1}) div {interval}")
    at = F.when(deadline <= F.lit(t0), F.lit(t0).cast("bigint")).otherwise(
        F.lit(t0).cast("bigint") + steps * F.lit(interval).cast("bigint")
    )
    return (
        users.filter(pending & deadline.isNotNull())
        .select(F.col("id").alias("user_id"), at.alias("restricted_at"), "privileges")
        .filter(F.col("restricted_at") <= F.lit(last))
        .select(
            "user_id",
            "restricted_at",
            X.clear_bits("privileges", C.PRIV_PUBLIC).alias("privileges"),
        )
    )
