"""The periodic refresh: seven jobs run in a fixed order at one as-of time.

Order and the account state each job sees:

1. ``recalc_ranks``: boards refreshed with the accounts as read.
2. ``update_country_list``: country counts with the accounts as read.
3. ``fix_supporter_badges``: supporter expiry gives the next account state.
4. ``update_submitted_score_counts``: counters; a missing one fails the run.
5. ``freeze_expired_timers``: restrictions on that state, with audit rows,
   events and evictions from the refreshed boards.
6. ``update_top_plays`` and 7. ``update_homepage_cache``: on the final
   account state, so restricted players drop out of them.

Each job can run alone against a :class:`~rankforge.plans.runs.RunStore`,
and :func:`run_refresh` chains all seven in one run folder. Every output is
committed as its own table, and intermediate account states are read back
from storage, which cuts the lineage between jobs. Steps that do not depend
on each other (jobs 1-4; the outputs of job 5; jobs 6 and 7) are submitted
as concurrent Spark jobs, so many small stages share the cluster instead of
running one after another.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass
from functools import reduce
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge import config as C
from rankforge.operators import accounts, feeds, leaderboards as lb, publish, stats
from rankforge.plans.runs import RunStore, dataset_folder
from rankforge.sources.tables import Tables


T = TypeVar("T")

# Independent steps of a run are submitted as concurrent jobs, at most this many at once.
MAX_CONCURRENT_JOBS = 4


@dataclass
class RefreshOptions:
    actor: str = C.DEFAULT_ACTOR
    board_prefix: str = C.DEFAULT_BOARD_PREFIX
    site_prefix: str = C.DEFAULT_SITE_PREFIX
    live_schema: str = C.DEFAULT_LIVE_SCHEMA


class RunStopped(Exception):
    """Raised when a run stops after a requested number of steps."""


def in_parallel(*thunks: Callable[[], T]) -> list[T]:
    """Run independent steps as concurrent Spark jobs; return their results in order.

    Each step commits its own tables. Every step is waited for before the
    first error is raised, so a failure never leaves a write half-submitted.
    """
    if len(thunks) <= 1:
        return [t() for t in thunks]
    with ThreadPoolExecutor(max_workers=min(len(thunks), MAX_CONCURRENT_JOBS)) as pool:
        futures = [pool.submit(t) for t in thunks]
        wait(futures)
    return [f.result() for f in futures]


def _scores(t: Tables) -> list[DataFrame]:
    return [t.scores, t.scores_relax, t.scores_ap]


# The seven jobs. Each reads its inputs from ``t`` and commits its outputs in
# ``store``; it returns its main output, read back from storage.


def recalc_ranks_job(t: Tables, as_of: int, store: RunStore) -> DataFrame:
    """Refresh all boards from the previous board state; stores ``boards_refreshed``."""
    return store.save_once(
        "boards_refreshed", lambda: lb.recalc_ranks(t.users, t.user_stats, t.board_entries, as_of)
    )


def update_country_list_job(t: Tables, as_of: int, store: RunStore) -> DataFrame:
    """Replace the country list as a whole; stores ``country_list``."""
    return store.save_once("country_list", lambda: stats.country_activity(t.users, t.user_stats, as_of))


def fix_supporter_badges_job(t: Tables, as_of: int, store: RunStore) -> DataFrame:
    """Expire supporter perks; stores ``users_after_supporters`` and ``user_badges``."""
    _, users = in_parallel(
        lambda: store.save_once(
            "user_badges", lambda: accounts.purge_supporter_badges(t.user_badges, t.users, as_of)
        ),
        lambda: store.save_once("users_after_supporters", lambda: accounts.expire_supporters(t.users, as_of)),
    )
    return users


def update_submitted_score_counts_job(t: Tables, store: RunStore, opts: RefreshOptions) -> DataFrame:
    """Counters per variant; fails before anything is published if one is missing."""
    return store.save_once(
        "submitted_counts", lambda: stats.submitted_score_counts(t.table_counters, opts.live_schema)
    )


def freeze_expired_timers_job(t: Tables, boards: DataFrame, as_of: int, store: RunStore,
                              opts: RefreshOptions) -> DataFrame:
    """Apply due freeze timers: restrict, audit, announce and evict.

    All outputs derive from the same input account state, so they agree on
    who was restricted, and a rerun at the same time reads them back
    instead of appending again.
    """
    last = store.latest_complete_run()
    applied = freezes_still_shown(last, Tables(t.spark, t.root).users) if last else None

    def audit_rows() -> DataFrame:
        audit = store.save_once(
            "audit_rows", lambda: accounts.freeze_audit_log(t.users, t.admin_logs, as_of, opts.actor)
        )
        # highest audit id so far, so the next run needs no scan of earlier runs
        return store.save_once("audit_high_water", lambda: audit_high_water(t.admin_logs, audit))

    restricted, *_ = in_parallel(
        lambda: store.save_once("restricted", lambda: accounts.restrictions(t.users, as_of)),
        audit_rows,
        lambda: store.save_once("events", lambda: accounts.ban_events(t.users, as_of)),
        lambda: store.save_once("boards", lambda: accounts.evict_restricted(boards, t.users, as_of)),
        lambda: store.save_once("users", lambda: accounts.restrict_expired_freezes(t.users, as_of)),
        lambda: store.save_once("applied_freezes", lambda: accounts.applied_freezes(t.users, applied, as_of)),
    )
    return restricted


def freezes_still_shown(last: RunStore, source_users: DataFrame) -> DataFrame:
    """Deadlines that earlier runs applied and the source still shows; the others need no memory."""
    shown = source_users.select(F.col("id").alias("user_id"), F.col("frozen").alias("deadline"))
    return last.load("applied_freezes").join(shown, ["user_id", "deadline"], "left_semi")


def audit_high_water(prior_log: DataFrame, appended: DataFrame) -> DataFrame:
    """One row: the highest audit id in the prior log and the rows just appended (0 if none)."""
    ids = prior_log.select("id").unionByName(appended.select("id"))
    return ids.agg(F.coalesce(F.max("id"), F.lit(0).cast("bigint")).alias("id"))


def update_top_plays_job(t: Tables, store: RunStore) -> DataFrame:
    """Record play per variant; stores ``top_plays``."""
    return store.save_once("top_plays", lambda: feeds.top_plays(_scores(t), t.users, t.beatmaps))


def homepage_payloads(t: Tables, as_of: int) -> DataFrame:
    """The 17 feed payloads of the homepage at ``as_of``."""
    scores = _scores(t)
    return publish.feed_payloads(
        feeds.recent_first_places(t.scores_first, scores, t.users, t.beatmaps),
        feeds.high_pp_plays(scores, t.users, t.beatmaps, as_of),
        feeds.trending_beatmaps(scores, t.beatmaps, as_of),
    )


def update_homepage_cache_job(t: Tables, as_of: int, store: RunStore, opts: RefreshOptions) -> DataFrame:
    """Homepage caches: stores ``feed_payloads``, ``site_totals`` and ``homepage_cache``."""
    payloads, totals = in_parallel(
        lambda: store.save_once("feed_payloads", lambda: homepage_payloads(t, as_of)),
        lambda: store.save_once(
            "site_totals", lambda: stats.site_totals(t.users, t.beatmaps, t.user_stats, as_of)
        ),
    )
    return store.save_once(
        "homepage_cache", lambda: publish.homepage_entries(payloads, totals, opts.site_prefix)
    )


# The full refresh.


def state_tables(t: Tables, store: RunStore) -> Tables:
    """Source tables with the state left by the latest complete earlier run.

    Accounts and badges are always the current ones, so new accounts and staff
    changes count at once. Only what the source cannot know is carried forward:
    the boards, the freeze deadlines already applied and the highest audit id.
    Supporter expiry needs no memory, as applying it again changes nothing.
    """
    last = store.latest_complete_run()
    if last is None:
        return t
    return t.override(
        users=accounts.with_applied_freezes(t.users, last.load("applied_freezes")),
        board_entries=last.load("boards"),
        admin_logs=t.admin_logs.select("id").unionByName(last.load("audit_high_water").select("id")),
    )


def run_refresh(
    spark: SparkSession,
    source_dir: str,
    as_of: int,
    opts: RefreshOptions | None = None,
    state_dir: str | None = None,
    max_steps: int | None = None,
) -> DataFrame:
    """Run all seven jobs at ``as_of`` and publish the run's 35 cache entries.

    Outputs go to a run folder that becomes visible (``_COMPLETE``) only at
    the end. A complete run is final: running the same time again returns
    its cache and appends nothing. An incomplete run is resumed. With
    ``max_steps`` the run stops after that many jobs, leaving a partial run
    to resume later (:class:`RunStopped` is raised).
    """
    opts = opts or RefreshOptions()
    state_dir = state_dir or dataset_folder(spark, source_dir, "refresh")
    store = RunStore(spark, state_dir, as_of)
    if store.is_complete():
        return store.load("cache")

    t0 = state_tables(Tables(spark, source_dir), store)
    limit = 7 if max_steps is None else max_steps

    def stop_if_done(jobs_done: int) -> None:
        if limit <= jobs_done:
            raise RunStopped(f"stopped after {limit} jobs")

    # Jobs 1-4 read only the run's input state: they run side by side.
    first = [
        lambda: recalc_ranks_job(t0, as_of, store),
        lambda: update_country_list_job(t0, as_of, store),
        lambda: fix_supporter_badges_job(t0, as_of, store),
        lambda: update_submitted_score_counts_job(t0, store, opts),
    ][:limit]
    boards1, _, users1, counts = (in_parallel(*first) + [None] * 4)[:4]
    stop_if_done(4)
    freeze_expired_timers_job(t0.override(users=users1), boards1, as_of, store, opts)
    stop_if_done(5)
    # Jobs 6 and 7 both read the final account state.
    t2 = t0.override(users=store.load("users"))
    last = [
        lambda: update_top_plays_job(t2, store),
        lambda: update_homepage_cache_job(t2, as_of, store, opts),
    ][: limit - 5]
    top, homepage = (in_parallel(*last) + [None] * 2)[:2]
    stop_if_done(6)
    cache = publish_cache_job(counts, top, homepage, store, opts)
    store.mark_complete()
    return cache


def publish_cache_job(counts: DataFrame, top: DataFrame, homepage: DataFrame, store: RunStore,
                      opts: RefreshOptions) -> DataFrame:
    """All 35 entries of a run; stores ``cache``."""
    return store.save_once(
        "cache",
        lambda: publish.counter_entries(counts, opts.board_prefix)
        .unionByName(publish.top_play_entries(top, opts.site_prefix))
        .unionByName(homepage),
    )


def resume_refresh(spark: SparkSession, source_dir: str, as_of: int, stop_after: int,
                   opts: RefreshOptions | None = None, state_dir: str | None = None) -> DataFrame:
    """Start a run, stop it after ``stop_after`` jobs, then run it again to the end.

    The second start reads the stopped run's committed outputs and redoes
    the rest, ending in the state an uninterrupted run gives.
    """
    state_dir = state_dir or dataset_folder(spark, source_dir, "restart")
    try:
        run_refresh(spark, source_dir, as_of, opts, state_dir, max_steps=stop_after)
    except RunStopped:
        pass
    return run_refresh(spark, source_dir, as_of, opts, state_dir)


def snapshot_manifest(spark: SparkSession, source_dir: str, as_of: int,
                      opts: RefreshOptions | None = None, state_dir: str | None = None) -> DataFrame:
    """Persist a complete run and list what it stored: table, kind, rows, path."""
    state_dir = state_dir or dataset_folder(spark, source_dir, "refresh")
    run_refresh(spark, source_dir, as_of, opts, state_dir)
    store = RunStore(spark, state_dir, as_of)
    kinds = {
        "users": ("users", "replaced state"),
        "user_badges": ("user_badges", "replaced state"),
        "board_entries": ("boards", "replaced state"),
        "country_list": ("country_list", "replaced state"),
        "cache": ("cache", "published cache"),
        "admin_logs": ("audit_rows", "appended rows"),
        "outbox": ("events", "appended rows"),
    }
    parts = [
        store.load(output).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"),
            F.lit(kind).alias("kind"),
            "rows",
            F.lit(store.version(output)).alias("path"),
        )
        for name, (output, kind) in kinds.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)
