"""Catching up half-hourly runs that were missed, in one pass instead of one run each.

Source tables do not change between the missed runs; only time passes. Each
account therefore has a few runs in which something happens to it: the first
one it exists in, the one that applies its freeze timer, the one that ends its
supporter perks. The same holds for a board entry, which appears and
disappears at most once each. These runs follow from the stored times by
arithmetic. Counts after every run are running sums of what changed in each,
and the final state is that after the last run. The cost does not depend on the number of runs.

A run sees accounts registered up to its time. The order within it is that of
:mod:`rankforge.plans.refresh`: boards are refreshed before timers are applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankforge import config as C
from rankforge.functions import columns as X
from rankforge.operators import accounts, leaderboards as lb, stats
from rankforge.plans import refresh
from rankforge.plans.replay import last_run_time
from rankforge.plans.runs import RunStore, dataset_folder
from rankforge.sources.tables import Tables


class RunGrid:
    """Run times ``start, start + interval, ...`` up to ``end``, numbered from 0."""

    def __init__(self, start: int, end: int, interval: int = C.RUN_INTERVAL):
        self.start, self.interval = start, interval
        self.last = last_run_time(start, end, interval)
        self.count = (self.last - start) // interval + 1

    def first_from(self, at: Column) -> Column:
        """Number of the first run at or after ``at``; may lie beyond the last run. NULL without a time."""
        late = F.when(at > self.start, at - self.start).when(at.isNotNull(), F.lit(0).cast("bigint"))
        return F.ceil(late / F.lit(self.interval)).cast("bigint")

    def time(self, run: Column) -> Column:
        return F.lit(self.start).cast("bigint") + run * self.interval


def account_runs(users: DataFrame, grid: RunGrid) -> DataFrame:
    """``users`` with the runs that change each account.

    ``appears``: first run it exists in; ``restricted``: run that applies its
    freeze timer; ``expires``: run that ends its supporter perks. NULL if that
    does not happen within the grid; ``appears`` may lie beyond it.
    """
    appears = grid.first_from(F.col("register_datetime"))

    def within(condition: Column, at: Column) -> Column:
        run = F.greatest(appears, grid.first_from(at))
        return F.when(condition & at.isNotNull() & (run < grid.count), run)

    frozen = ~F.col("frozen").isin(C.FROZEN_NONE, C.FROZEN_NO_TIMER)
    return users.withColumns({
        "appears": appears,
        "restricted": within(frozen, F.col("frozen")),
        "expires": within(X.has_any_bit("privileges", C.PRIV_DONOR), F.col("donor_expire") + 1),
    })


def accounts_after(spans: DataFrame, grid: RunGrid) -> DataFrame:
    """The account table after the last run; accounts that did not exist yet stay as they are."""
    last = F.lit(grid.last).cast("bigint")
    exists, restricted = F.col("appears") < grid.count, F.col("restricted").isNotNull()
    perks = F.when(F.col("expires").isNotNull(), X.clear_bits("privileges", C.PRIV_SUPPORTER)).otherwise(F.col("privileges"))
    # A time that ends exactly at the last run still counted as running in the run before.
    seen_before = F.col("appears") < grid.count - 1
    badge = (
        F.when(F.col("donor_expire") < last, 0)
        .when((F.col("donor_expire") > last) | ((F.col("donor_expire") == last) & seen_before), 1)
        .otherwise(F.col("can_custom_badge")).cast("int")
    )
    changed = spans.withColumns({
        "can_custom_badge": F.when(exists, badge).otherwise(F.col("can_custom_badge")),
        "privileges": F.when(restricted, X.clear_bits(perks, C.PRIV_PUBLIC)).otherwise(perks),
        "frozen": F.when(restricted, F.lit(0).cast("bigint")).otherwise(F.col("frozen")),
        "ban_datetime": F.when(restricted, grid.time(F.col("restricted"))).otherwise(F.col("ban_datetime")),
    })
    return changed.drop("restricted", "expires")


def board_runs(boards: DataFrame, spans: DataFrame, user_stats: DataFrame, grid: RunGrid) -> DataFrame:
    """Every board entry there is at some time: its key, pp before and after, and when it is there.

    ``old_pp`` is set for entries present before the first run, which stay up to
    run ``until`` (NULL: to the end). From run ``since`` to before ``gone``
    the entry is there with ``pp``.
    """
    modes = F.broadcast(C.modes_df(spans.sparkSession).select("combined_mode", "board", "mode_name"))
    never = F.lit(grid.count).cast("bigint")
    restricted = F.coalesce("restricted", never)
    inactive = F.coalesce(grid.first_from(F.col("latest_pp_awarded") + C.ACTIVITY_WINDOW), F.lit(0).cast("bigint"))
    public = X.is_public("privileges")
    home = X.board_country("country")
    players = spans.select("id", home.alias("home"), public.alias("public"), "appears", restricted.alias("restricted"))
    candidates = (
        user_stats.filter("pp > 0").join(modes, F.col("mode") == F.col("combined_mode"))
        .join(players, F.col("user_id") == F.col("id")).where(F.col("appears") < never)
        .select("board", "mode_name", "user_id", "pp", "home", "appears", "restricted",
                F.when(F.col("public"), inactive).otherwise(F.lit(0).cast("bigint")).alias("inactive"))
    )
    unknown = F.coalesce(F.col("country") == C.UNKNOWN_COUNTRY, F.lit(False))
    new = candidates.withColumn("country", F.explode(F.array(F.lit(None).cast("string"), F.col("home")))).select(
        *lb.BOARD_KEY, "pp",
        # Boards of unknown countries only ever lose entries, once their player may not be ranked.
        F.when(~unknown, F.col("appears"))
        .otherwise(F.greatest("appears", F.least(F.col("inactive"), F.col("restricted") + 1))).alias("touched"),
        F.when(~unknown, F.least("inactive", "restricted")).alias("gone"),
    ).alias("n")
    # Applied timers also remove entries of players who are no candidates any more.
    evicted = players.where(F.col("restricted") < never).select("id", "home", "restricted")
    old = boards.join(
        evicted, (F.col("user_id") == F.col("id"))
        & (F.col("country").isNull() | ((F.col("country") == F.col("home")) & (F.col("home") != C.UNKNOWN_COUNTRY))), "left",
    ).select(*lb.BOARD_KEY, F.col("pp").alias("old_pp"), "restricted").alias("o")
    same = [F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")) if c == "country" else F.col(f"o.{c}") == F.col(f"n.{c}")
            for c in lb.BOARD_KEY]
    is_new = F.col("n.user_id").isNotNull()
    return old.join(new, same, "full_outer").select(
        *(F.when(is_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c) for c in lb.BOARD_KEY),
        "old_pp", F.coalesce("touched", "restricted").alias("until"),
        "pp", F.when(F.col("gone") > F.col("touched"), F.col("touched")).alias("since"), "gone",
    )


def boards_after(entries: DataFrame, grid: RunGrid) -> DataFrame:
    """The boards after the last run."""
    refreshed = F.col("since").isNotNull() & (F.col("gone") >= grid.count)
    kept = F.col("old_pp").isNotNull() & (F.coalesce("until", F.lit(grid.count)) >= grid.count)
    return entries.where(refreshed | kept).select(
        *lb.BOARD_KEY, F.when(refreshed, F.col("pp")).otherwise(F.col("old_pp")).alias("pp")
    )


def run_report(spans: DataFrame, entries: DataFrame, grid: RunGrid) -> DataFrame:
    """What each run did, and the counts after it."""
    names = ["restricted", "perks_expired", "registered_users", "new_registrations_24h", "board_rows"]

    def step(run: Column, **changes: Column) -> Column:
        zero = F.lit(0).cast("bigint")
        return F.struct(run.cast("bigint").alias("run"), *(changes.get(n, zero).cast("bigint").alias(n) for n in names))

    one, public = F.lit(1), X.is_public("privileges").cast("bigint")
    hidden = F.coalesce(F.col("restricted"), F.lit(grid.count))
    # Restricted or a day old, whichever comes first.
    settled = F.least(hidden, grid.first_from(F.col("register_datetime") + C.DAY))
    account_steps = spans.select(F.inline(F.array(
        step(F.col("appears"), registered_users=public, new_registrations_24h=public),
        step(F.col("restricted"), restricted=one),
        step(hidden, registered_users=-public),
        step(settled, new_registrations_24h=-public),
        step(F.col("expires"), perks_expired=one),
    )))
    held, refreshed = F.col("old_pp").isNotNull().cast("int"), F.col("since").isNotNull().cast("int")
    board_steps = entries.select(F.inline(F.array(
        step(F.lit(0), board_rows=held), step(F.col("until"), board_rows=-held),
        step(F.col("since"), board_rows=refreshed), step(F.when(F.col("since").isNotNull(), F.col("gone")), board_rows=-refreshed),
    )))
    changes = account_steps.unionByName(board_steps).where(F.col("run") < grid.count).groupBy("run").agg(
        *(F.sum(n).alias(n) for n in names)
    )
    runs = spans.sparkSession.range(grid.count).withColumnRenamed("id", "run").join(changes, "run", "left")
    so_far = Window.orderBy("run")  # one row per run
    zero = F.lit(0).cast("bigint")
    return runs.select(
        grid.time(F.col("run")).alias("run_at"),
        *(F.coalesce(n, zero).alias(n) for n in names[:2]),
        *(F.coalesce(F.sum(n).over(so_far), zero).alias(n) for n in names[2:]),
    )


def catch_up(spark: SparkSession, source_dir: str, start: int, end: int, opts: refresh.RefreshOptions | None = None,
             state_dir: str | None = None) -> DataFrame:
    """Do the work of every half-hourly run from ``start`` to ``end``; returns a row per run.

    Continues from the latest complete run before ``start`` in ``state_dir`` and
    leaves there what a refresh at the last run time leaves, as one run that
    becomes visible when complete. Each restriction is logged and announced once,
    with the time of its run. Only the last run's cache entries are published. A
    complete span is final: catching up again returns its report.
    """
    opts = opts or refresh.RefreshOptions()
    grid = RunGrid(start, end)
    state_dir = state_dir or dataset_folder(spark, source_dir, f"catch_up/{start}")
    store = RunStore(spark, state_dir, grid.last)
    if store.is_complete():
        return store.load("runs")
    before = RunStore(spark, state_dir, start)
    t = refresh.state_tables(Tables(spark, source_dir), before)
    counts = refresh.update_submitted_score_counts_job(t, store, opts)

    spans = store.save_once("account_runs", lambda: account_runs(t.users, grid))
    entries = store.save_once("board_runs", lambda: board_runs(t.board_entries, spans, t.user_stats, grid))
    restricted = spans.where(F.col("restricted").isNotNull()).withColumn("restricted_at", grid.time(F.col("restricted")))
    existing = F.col("appears") < grid.count
    # The last run counts countries before it applies its own timers.
    earlier = F.coalesce(F.col("restricted") < grid.count - 1, F.lit(False))
    counted = spans.where(existing).withColumn(
        "privileges", F.when(earlier, X.clear_bits("privileges", C.PRIV_PUBLIC)).otherwise(F.col("privileges"))
    )

    def audit_rows() -> DataFrame:
        audit = store.save_once("audit_rows", lambda: accounts.restriction_log(restricted, t.admin_logs, opts.actor))
        return store.save_once("audit_high_water", lambda: refresh.audit_high_water(t.admin_logs, audit))

    def applied_freezes() -> DataFrame:
        now = restricted.select(F.col("id").alias("user_id"), F.col("frozen").alias("deadline"), "restricted_at")
        last = before.latest_complete_run()
        return now if last is None else now.unionByName(
            refresh.freezes_still_shown(last, Tables(spark, source_dir).users).select(now.columns)
        )

    users, *_ = refresh.in_parallel(
        lambda: store.save_once("users_and_runs", lambda: accounts_after(spans, grid)),
        lambda: store.save_once("boards", lambda: boards_after(entries, grid)),
        audit_rows,
        lambda: store.save_once("events", lambda: accounts.restriction_events(restricted)),
        lambda: store.save_once("applied_freezes", applied_freezes),
        lambda: store.save_once("country_list", lambda: stats.country_activity(counted, t.user_stats, grid.last)),
        lambda: store.save_once(
            "user_badges", lambda: accounts.purge_supporter_badges(t.user_badges, spans.where(existing), grid.last)),
    )
    visible = t.override(users=users.where(existing).drop("appears"))
    top, homepage, *_ = refresh.in_parallel(
        lambda: refresh.update_top_plays_job(visible, store),
        lambda: refresh.update_homepage_cache_job(visible, grid.last, store, opts),
        lambda: store.save_once("users", lambda: users.drop("appears")),
        lambda: store.save_once("runs", lambda: run_report(spans, entries, grid)),
    )
    refresh.publish_cache_job(counts, top, homepage, store, opts)
    store.mark_complete()
    return store.load("runs")
