"""Ready-made reports over a folder of source tables.

Each function takes a session and the folder holding the tables
(``users.parquet``, ``scores.parquet``, ...) and returns a lazy DataFrame.
Time-dependent reports take the as-of time ``as_of`` in Unix seconds.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge import config as C
from rankforge.operators import (
    accounts, approx, feeds, leaderboards as lb, levels, players, plays as pl, publish, references, stats,
)
from rankforge.plans import catch_up, refresh, replay
from rankforge.plans.file_tables import FileTable
from rankforge.plans.runs import RunStore, dataset_folder
from rankforge.sources import quality
from rankforge.sources.schemas import SCHEMAS
from rankforge.sources.tables import Tables, table_path

# As-of time used when none is given: 2026-12-01T00:00:00Z.
DEFAULT_AS_OF = 1796083200


def _scores(t: Tables) -> list[DataFrame]:
    return [t.scores, t.scores_relax, t.scores_ap]


# Leaderboards


def rank_eligibility(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Leaderboard candidates at ``as_of`` and whether each may be ranked."""
    t = Tables(spark, root)
    return lb.rank_eligibility(t.users, t.user_stats, as_of)


def global_leaderboards(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Clean rebuild of the eight global boards: every eligible candidate."""
    t = Tables(spark, root)
    return lb.global_leaderboards(lb.rank_eligibility(t.users, t.user_stats, as_of))


def country_leaderboards(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Clean rebuild of the per-country boards; unknown countries get none."""
    t = Tables(spark, root)
    return lb.country_leaderboards(lb.rank_eligibility(t.users, t.user_stats, as_of))


def leaderboard_changes(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Upserts and removals of one refresh, per board scope and player."""
    t = Tables(spark, root)
    return lb.leaderboard_changes(lb.rank_eligibility(t.users, t.user_stats, as_of))


def recalc_ranks_result(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Board state after a refresh at ``as_of`` from the stored boards (not stored)."""
    t = Tables(spark, root)
    return lb.recalc_ranks(t.users, t.user_stats, t.board_entries, as_of)


def leaderboard_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Number every board's entries by position, best pp first."""
    t = Tables(spark, root)
    return lb.leaderboard_ranks(t.board_entries)


def board_top_n(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF, n: int = C.FEED_LENGTH) -> DataFrame:
    """The top ``n`` active public players of each of the eight global boards."""
    t = Tables(spark, root)
    return lb.board_top_n(t.users, t.user_stats, as_of, n)


def country_top_n(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF, n: int = C.FEED_LENGTH) -> DataFrame:
    """The top ``n`` active public players of every per-country board."""
    t = Tables(spark, root)
    return lb.country_top_n(t.users, t.user_stats, as_of, n)


def user_rank_lookup(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Each ranked player's global and country position on every board."""
    t = Tables(spark, root)
    return lb.user_rank_lookup(t.users, t.user_stats, as_of)


def stale_board_entries(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Entries a refresh keeps although a clean rebuild would not contain them."""
    t = Tables(spark, root)
    return lb.stale_board_entries(t.users, t.user_stats, t.board_entries, as_of)


def board_state_diff(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Entry-by-entry difference between the stored boards and their state after a refresh at ``as_of``."""
    t = Tables(spark, root)
    changes = lb.leaderboard_changes(lb.rank_eligibility(t.users, t.user_stats, as_of))
    return lb.board_state_diff(t.board_entries, changes)


def board_change_summary(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Number of upserts and removals per board, mode, scope and operation."""
    t = Tables(spark, root)
    return lb.board_change_summary(lb.leaderboard_changes(lb.rank_eligibility(t.users, t.user_stats, as_of)))


# Country list


def update_country_list_result(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Country list: active public (user, mode) pairs per upper-cased country."""
    t = Tables(spark, root)
    return stats.country_activity(t.users, t.user_stats, as_of)


def country_distinct_players(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Active public players per country, each player once however many modes."""
    t = Tables(spark, root)
    return stats.country_distinct_players(t.users, t.user_stats, as_of)


# Account maintenance


def purge_supporter_badges(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Badge rows that stay after removing expired users' supporter badges; stores ``user_badges``."""
    t = Tables(spark, root)
    return _job_store(spark, root, "purge_supporter_badges", as_of).save_once(
        "user_badges", lambda: accounts.purge_supporter_badges(t.user_badges, t.users, as_of)
    )


def fix_supporter_badges_result(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Users with supporter perks expired and custom-badge rights resynced."""
    t = Tables(spark, root)
    return accounts.expire_supporters(t.users, as_of).select("id", "privileges", "can_custom_badge")


def supporter_changes(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Accounts whose perks, custom-badge right or supporter badges change."""
    t = Tables(spark, root)
    return accounts.supporter_changes(t.users, t.user_badges, as_of)


def restrict_expired_freezes(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Users with due freeze timers applied: public bit cleared, timer reset; stores ``users``."""
    t = Tables(spark, root)
    return _job_store(spark, root, "restrict_expired_freezes", as_of).save_once(
        "users", lambda: accounts.restrict_expired_freezes(t.users, as_of)
    ).select("id", "privileges", "frozen", "ban_datetime")


def freeze_audit_log(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF,
                     actor: str = C.DEFAULT_ACTOR) -> DataFrame:
    """Audit rows for the accounts restricted at ``as_of``; stores them as ``audit_rows``, once."""
    t = Tables(spark, root)
    return _job_store(spark, root, "freeze_audit_log", as_of).save_once(
        "audit_rows", lambda: accounts.freeze_audit_log(t.users, t.admin_logs, as_of, actor)
    )


def ban_events(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Two events per restricted account, a ban and a staff notice; stores them as ``events``, once."""
    t = Tables(spark, root)
    return _job_store(spark, root, "ban_events", as_of).save_once("events", lambda: accounts.ban_events(t.users, as_of))


def evict_restricted(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Board entries left after removing the accounts restricted at ``as_of``; stores ``boards``."""
    t = Tables(spark, root)
    return _job_store(spark, root, "evict_restricted", as_of).save_once(
        "boards", lambda: accounts.evict_restricted(t.board_entries, t.users, as_of)
    )


def restriction_fallout(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per restricted account: entries removed, and entries left behind."""
    t = Tables(spark, root)
    return accounts.restriction_fallout(t.users, t.board_entries, as_of)


# Plays, feeds and totals


def all_plays(spark: SparkSession, root: str) -> DataFrame:
    """Every play of the three variants once, every column as stored."""
    t = Tables(spark, root)
    return pl.all_plays(t.scores, t.scores_relax, t.scores_ap)


def submitted_score_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Per score table: highest stored id + 1 - the table's first id, and stored ids."""
    t = Tables(spark, root)
    return stats.submitted_score_bounds(_scores(t))


def update_submitted_score_counts_result(spark: SparkSession, root: str,
                                         schema: str = C.DEFAULT_LIVE_SCHEMA) -> DataFrame:
    """Scores ever submitted per variant, from the catalogue's next-id counters."""
    t = Tables(spark, root)
    return stats.submitted_score_counts(t.table_counters, schema)


def update_top_plays_result(spark: SparkSession, root: str) -> DataFrame:
    """Per variant, the highest-pp counted std play on a ranked level."""
    t = Tables(spark, root)
    return feeds.top_plays(_scores(t), t.users, t.beatmaps)


def recent_first_places(spark: SparkSession, root: str) -> DataFrame:
    """Per listed mode, the ``k`` newest first places of verified public players."""
    t = Tables(spark, root)
    return feeds.recent_first_places(t.scores_first, _scores(t), t.users, t.beatmaps)


def high_pp_plays(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per listed mode, the ``k`` newest counted plays of the last day above its pp threshold."""
    t = Tables(spark, root)
    return feeds.high_pp_plays(_scores(t), t.users, t.beatmaps, as_of)


def trending_beatmaps(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """The ``k`` listed levels played most in the week before ``as_of``."""
    t = Tables(spark, root)
    return feeds.trending_beatmaps(_scores(t), t.beatmaps, as_of)


def registered_users(spark: SparkSession, root: str) -> DataFrame:
    """Number of public accounts."""
    return stats.registered_users(Tables(spark, root).users)


def ranked_beatmaps(spark: SparkSession, root: str) -> DataFrame:
    """Number of ranked or approved levels (rows, not distinct hashes)."""
    return stats.ranked_beatmaps(Tables(spark, root).beatmaps)


def total_playtime_years(spark: SparkSession, root: str) -> DataFrame:
    """Play time of public accounts over all modes, in whole 365-day years."""
    t = Tables(spark, root)
    return stats.total_playtime_years(t.user_stats, t.users)


def new_registrations(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Public accounts registered in the day before ``as_of`` (no upper bound)."""
    return stats.new_registrations(Tables(spark, root).users, as_of)


def site_totals(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """The four homepage totals in one row."""
    t = Tables(spark, root)
    return stats.site_totals(t.users, t.beatmaps, t.user_stats, as_of)


# Stored jobs and whole runs. Each keeps its outputs in the session's state
# folder (see rankforge.plans.storage), one folder per source folder.


def _job_store(spark: SparkSession, root: str, job: str, as_of: int) -> RunStore:
    return RunStore(spark, dataset_folder(spark, root, f"jobs/{job}"), as_of)


def recalc_ranks(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Refresh all boards from the previous board state; stores ``boards_refreshed``.

    The previous state is that of this job's latest run before ``as_of``, or
    the source's boards on the first run.
    """
    store = _job_store(spark, root, "recalc_ranks", as_of)
    t, last = Tables(spark, root), store.latest_complete_run()
    boards = refresh.recalc_ranks_job(
        t.override(board_entries=last.load("boards_refreshed")) if last else t, as_of, store
    )
    store.mark_complete()
    return boards


def update_country_list(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Replace the country list as a whole; stores ``country_list``."""
    store = _job_store(spark, root, "update_country_list", as_of)
    return refresh.update_country_list_job(Tables(spark, root), as_of, store)


def fix_supporter_badges(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Expire supporter perks and purge supporter badges; stores both; returns new rights per user."""
    store = _job_store(spark, root, "fix_supporter_badges", as_of)
    users = refresh.fix_supporter_badges_job(Tables(spark, root), as_of, store)
    return users.select("id", "privileges", "can_custom_badge")


def update_submitted_score_counts(spark: SparkSession, root: str,
                                  schema: str = C.DEFAULT_LIVE_SCHEMA,
                                  board_prefix: str = C.DEFAULT_BOARD_PREFIX) -> DataFrame:
    """Current counters per variant; publishes three entries as ``cache``.

    Fails before anything is published if a counter is missing.
    """
    store = _job_store(spark, root, "update_submitted_score_counts", 0)
    counts = store.save("submitted_counts", stats.submitted_score_counts(Tables(spark, root).table_counters, schema))
    store.save("cache", publish.counter_entries(counts, board_prefix))
    return counts


def freeze_expired_timers(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF,
                          actor: str = C.DEFAULT_ACTOR) -> DataFrame:
    """Apply due freeze timers: restrict, audit, announce and evict.

    Continues from this job's latest run before ``as_of``, so no deadline is
    applied twice and audit ids never repeat.
    """
    store = _job_store(spark, root, "freeze_expired_timers", as_of)
    if store.is_complete():
        return store.load("restricted")
    t = refresh.state_tables(Tables(spark, root), store)
    restricted = refresh.freeze_expired_timers_job(
        t, t.board_entries, as_of, store, refresh.RefreshOptions(actor=actor)
    )
    store.mark_complete()
    return restricted


def update_top_plays(spark: SparkSession, root: str, site_prefix: str = C.DEFAULT_SITE_PREFIX) -> DataFrame:
    """Current record play per variant; publishes nine entries as ``cache``."""
    store, t = _job_store(spark, root, "update_top_plays", 0), Tables(spark, root)
    top = store.save("top_plays", feeds.top_plays(_scores(t), t.users, t.beatmaps))
    store.save("cache", publish.top_play_entries(top, site_prefix))
    return top


def update_homepage_cache(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF,
                          site_prefix: str = C.DEFAULT_SITE_PREFIX) -> DataFrame:
    """Homepage caches: stores ``feed_payloads``, ``site_totals`` and ``homepage_cache``."""
    store = _job_store(spark, root, "update_homepage_cache", as_of)
    return refresh.update_homepage_cache_job(
        Tables(spark, root), as_of, store, refresh.RefreshOptions(site_prefix=site_prefix)
    )


def feed_payloads(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """The 17 feed payloads of the homepage at ``as_of``."""
    return refresh.homepage_payloads(Tables(spark, root), as_of)


def cache_snapshot(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF,
                   board_prefix: str = C.DEFAULT_BOARD_PREFIX,
                   site_prefix: str = C.DEFAULT_SITE_PREFIX) -> DataFrame:
    """The 35 cache entries computed on the tables as given (no run state)."""
    t = Tables(spark, root)
    return publish.cache_snapshot(
        stats.submitted_score_counts(t.table_counters),
        feeds.top_plays(_scores(t), t.users, t.beatmaps),
        refresh.homepage_payloads(t, as_of),
        stats.site_totals(t.users, t.beatmaps, t.user_stats, as_of),
        board_prefix,
        site_prefix,
    )


def cron_run(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Run all seven jobs at ``as_of`` and publish the run's 35 cache entries."""
    return refresh.run_refresh(spark, root, as_of)


def restart_run(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF, stop_after: int = 4) -> DataFrame:
    """Start a run, stop it after ``stop_after`` jobs, then run it again to the end."""
    return refresh.resume_refresh(spark, root, as_of, stop_after)


def write_snapshot(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Persist a complete run and list what it stored: table, kind, rows, path."""
    return refresh.snapshot_manifest(spark, root, as_of)


# Replays over a span of half-hourly runs (default: the day before as_of).


def board_history_replay(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF,
                         t0: int | None = None) -> DataFrame:
    """Board state after every half-hourly refresh from ``t0`` (default: a day earlier) to ``as_of``."""
    t = Tables(spark, root)
    start = as_of - C.DAY if t0 is None else t0
    return replay.board_history_replay(t.users, t.user_stats, t.board_entries, start, as_of)


def freeze_timer_replay(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF,
                        t0: int | None = None) -> DataFrame:
    """When each account was restricted by the half-hourly freeze job from ``t0`` to ``as_of``."""
    start = as_of - C.DAY if t0 is None else t0
    return replay.freeze_timer_replay(Tables(spark, root).users, start, as_of)


# Estimates


def approx_trending_beatmaps(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """The ten most played listed levels of the week, found by a frequency sketch."""
    t = Tables(spark, root)
    return approx.approx_trending_beatmaps(_scores(t), t.beatmaps, as_of).select(
        "beatmap_id", "position", "beatmapset_id", "song_name", "play_count"
    )


def approx_board_pp_quantiles(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Median, 90th and 99th percentile pp of each global board."""
    t = Tables(spark, root)
    return approx.approx_board_pp_quantiles(t.users, t.user_stats, as_of)


def approx_distinct_players_per_map(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Distinct players per listed level over the week before ``as_of``."""
    t = Tables(spark, root)
    return approx.approx_distinct_players_per_map(_scores(t), t.beatmaps, as_of)


def approx_active_players_per_country(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Distinct active public players per country as an estimate; the exact count is as cheap."""
    return country_distinct_players(spark, root, as_of).withColumn("players", F.col("players").cast("double"))


# Loading


def load_tables(spark: SparkSession, root: str) -> DataFrame:
    """Typed read of every table with its quality report; kept rows are stored."""
    return quality.load_tables(spark, root, dataset_folder(spark, root, "loaded"))


# Level rankings


def level_top_plays(spark: SparkSession, root: str) -> DataFrame:
    """Each listed level's best counted plays per variant and mode, one per public player."""
    t = Tables(spark, root)
    return levels.level_top_plays(_scores(t), t.users, t.beatmaps)


def first_place_counts(spark: SparkSession, root: str) -> DataFrame:
    """Public players ranked per mode by the number of listed levels they hold first place on."""
    t = Tables(spark, root)
    return levels.first_place_counts(t.scores_first, t.users, t.beatmaps)


# Players


def player_history(spark: SparkSession, root: str, start: int | None = None, end: int | None = None) -> DataFrame:
    """Each player's place on the global boards in every past run, with their place before."""
    t = Tables(spark, root)
    return players.player_history(t.user_stats_history, t.users, start, end)


def player_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The play summary of every public player, per listed mode."""
    t = Tables(spark, root)
    return players.player_profiles(_scores(t), t.users, t.user_stats, t.scores_first, t.beatmaps)


def player_retention(spark: SparkSession, root: str) -> DataFrame:
    """Players of each weekly registration cohort who play in each week after registering."""
    t = Tables(spark, root)
    return players.player_retention(_scores(t), t.users)


def active_players_daily(spark: SparkSession, root: str) -> DataFrame:
    """Distinct players per day and mode, on that day and in the 7 and 30 days up to it."""
    return players.active_players_daily(_scores(Tables(spark, root)))


def first_place_history(spark: SparkSession, root: str) -> DataFrame:
    """Who took each level's first place, from whom, and when they lost it."""
    t = Tables(spark, root)
    return levels.first_place_history(_scores(t), t.users, t.beatmaps)


def next_levels(spark: SparkSession, root: str) -> DataFrame:
    """Per listed level, the ten levels that most players went on to play."""
    t = Tables(spark, root)
    return levels.next_levels(_scores(t), t.beatmaps)


# Recalculation, catching up and clean-up


def catch_up_runs(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF, t0: int | None = None) -> DataFrame:
    """Catch up all half-hourly runs from ``t0`` (default: a day earlier) to ``as_of``; a row per run."""
    return catch_up.catch_up(spark, root, as_of - C.DAY if t0 is None else t0, as_of)


def purge_incomplete_scores(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Delete plays over a day old that are no counted scores; stores the three score tables.

    Only files that hold such plays are written again.
    """
    store = _job_store(spark, root, "purge_incomplete_scores", as_of)
    old = (F.col("completed") < C.COMPLETED_COUNTED) & (F.col("time") < as_of - C.DAY)

    def report() -> DataFrame:
        tables = [FileTable(spark, table_path(root, name), store.path(name)) for name in C.SCORE_TABLES]
        counts = refresh.in_parallel(*(partial(table.delete, old) for table in tables))
        rows = [(name, *count) for name, count in zip(C.SCORE_TABLES, counts)]
        return spark.createDataFrame(rows, "score_table string, deleted bigint, kept bigint")

    return store.save_once("purged", report)


def dangling_references(spark: SparkSession, root: str) -> DataFrame:
    """Per column that names an account, level or score: the rows whose value no longer exists."""
    t = Tables(spark, root)
    return references.dangling_references({name: getattr(t, name) for name in SCHEMAS})


def country_top_players(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """The best player of every country on each board, with their global rank."""
    t = Tables(spark, root)
    return lb.country_top_players(t.users, t.user_stats, as_of)


def stale_entry_cleanup(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Refresh the boards and remove their stale entries; how many per board. Stores ``boards``."""
    t, store = Tables(spark, root), _job_store(spark, root, "stale_entry_cleanup", as_of)
    marked = store.save_once("marked", lambda: lb.mark_stale_entries(t.users, t.user_stats, t.board_entries, as_of))
    store.save_once("boards", lambda: marked.where("NOT stale").drop("stale"))
    return marked.groupBy("board", "mode_name", "country").agg(
        F.count_if("stale").alias("removed"), F.count_if(~F.col("stale")).alias("kept")
    )


def stats_history_periods(spark: SparkSession, root: str) -> DataFrame:
    """The history of player statistics as periods of unchanged values; stores ``periods``."""
    store = _job_store(spark, root, "stats_history_periods", 0)
    return store.save("periods", players.stats_periods(Tables(spark, root).user_stats_history))
