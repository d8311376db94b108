"""Global and per-country leaderboards.

A leaderboard is identified by (board, mode_name, country); a NULL country
is the global board of that board and mode. Candidates are per-mode
statistics rows of a listed mode with positive pp whose account exists. A
refresh upserts eligible candidates and removes ineligible ones, keeping
every other stored entry, so stale entries survive until something removes
them. The clean rebuilds (:func:`global_leaderboards`,
:func:`country_leaderboards`) show what a refresh from nothing would give.

Every function is a plain DataFrame transformation; the modes dimension is
joined as a broadcast table (eight rows), so all boards and modes are
computed by one plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankforge import config as C
from rankforge.functions import columns as X
from rankforge.functions.ranking import dense_position

BOARD_KEY = ["board", "mode_name", "country", "user_id"]
BOARD_COLUMNS = ["board", "mode_name", "country", "user_id", "pp"]


def board_order() -> list[Column]:
    """Leaderboard order: pp descending, then user id as text descending."""
    return [F.col("pp").desc(), X.user_id_text_desc("user_id")]


def candidates(users: DataFrame, user_stats: DataFrame, as_of: int) -> DataFrame:
    """Every leaderboard candidate with its eligibility and account details.

    Columns: board, mode_name, country (board scope, lower-cased, ``xx`` if
    unknown), user_id, pp, eligible, username, user_country (as stored).
    """
    spark = users.sparkSession
    modes = F.broadcast(C.modes_df(spark).select("combined_mode", "board", "mode_name"))
    stats = user_stats.filter(F.col("pp") > 0).join(
        modes, F.col("mode") == F.col("combined_mode"), "inner"
    )
    accounts = users.select(
        F.col("id"),
        F.col("username"),
        F.col("country").alias("user_country"),
        F.col("privileges"),
    )
    joined = stats.join(accounts, stats["user_id"] == accounts["id"], "inner")
    eligible = F.coalesce(X.is_public("privileges"), F.lit(False)) & X.is_active(
        "latest_pp_awarded", as_of
    )
    return joined.select(
        "board",
        "mode_name",
        X.board_country("user_country").alias("country"),
        "user_id",
        "pp",
        eligible.alias("eligible"),
        "username",
        "user_country",
    )


def rank_eligibility(users: DataFrame, user_stats: DataFrame, as_of: int) -> DataFrame:
    """Leaderboard candidates at ``as_of`` and whether each may be ranked."""
    return candidates(users, user_stats, as_of).select(
        "board", "mode_name", "country", "user_id", "pp", "eligible"
    )


def global_leaderboards(eligibility: DataFrame) -> DataFrame:
    """Clean rebuild of the eight global boards: every eligible candidate."""
    return eligibility.filter("eligible").select(
        "board",
        "mode_name",
        F.lit(None).cast("string").alias("country"),
        "user_id",
        "pp",
    )


def country_leaderboards(eligibility: DataFrame) -> DataFrame:
    """Clean rebuild of the per-country boards; unknown countries get none."""
    return eligibility.filter(
        F.col("eligible") & (F.col("country") != C.UNKNOWN_COUNTRY)
    ).select(*BOARD_COLUMNS)


def leaderboard_changes(eligibility: DataFrame) -> DataFrame:
    """Upserts and removals of one refresh, per board scope and player.

    Eligible candidates are upserted globally and, unless the country is
    unknown, in their country. Ineligible candidates are removed globally
    and from their country, the unknown one included. One pass produces
    both scopes by exploding a two-element array.
    """
    scope = F.explode(F.array(F.lit(None).cast("string"), F.col("country")))
    exploded = eligibility.select(
        "board", "mode_name", "user_id", "pp", "eligible", F.col("country").alias("_home"), scope.alias("country")
    )
    kept = exploded.filter(
        F.col("country").isNull()
        | ~F.col("eligible")
        | (F.col("_home") != C.UNKNOWN_COUNTRY)
    )
    return kept.select(
        *BOARD_COLUMNS,
        F.when(F.col("eligible"), F.lit("upsert")).otherwise(F.lit("delete")).alias("op"),
    )


def _key_match(left: DataFrame, right: DataFrame) -> Column:
    """Board key equality where a NULL (global) country matches NULL."""
    return (
        (left["board"] == right["board"])
        & (left["mode_name"] == right["mode_name"])
        & left["country"].eqNullSafe(right["country"])
        & (left["user_id"] == right["user_id"])
    )


def merge_leaderboards(previous: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply one refresh's changes to the previous board state.

    One null-safe full outer join of the previous entries with the changes:
    an entry without a change stays as it was, an upsert sets (or adds) the
    entry with its new pp, and a removal drops it. The changes are computed
    once and both sides are shuffled once, on the board key.
    """
    old = previous.select(*BOARD_KEY, F.col("pp").alias("_old_pp")).alias("o")
    new = changes.select(*BOARD_KEY, F.col("pp").alias("_new_pp"), "op").alias("c")
    joined = old.join(new, _key_match(old, new), "full_outer")
    changed = F.col("c.op").isNotNull()

    def key(c: str) -> Column:
        return F.when(changed, F.col(f"c.{c}")).otherwise(F.col(f"o.{c}")).alias(c)

    return joined.filter(~changed | (F.col("c.op") == "upsert")).select(
        key("board"),
        key("mode_name"),
        key("country"),
        key("user_id"),
        F.when(changed, F.col("_new_pp")).otherwise(F.col("_old_pp")).alias("pp"),
    )


def recalc_ranks(users: DataFrame, user_stats: DataFrame, previous: DataFrame, as_of: int) -> DataFrame:
    """New board state after a refresh at ``as_of`` starting from ``previous``."""
    changes = leaderboard_changes(rank_eligibility(users, user_stats, as_of))
    return merge_leaderboards(previous, changes)


def leaderboard_ranks(boards: DataFrame) -> DataFrame:
    """Number every board's entries by position, best pp first.

    Uses a range-partitioned distributed numbering rather than a window per
    board, because a global board can be a large share of all entries.
    """
    return dense_position(
        boards.select(*BOARD_COLUMNS),
        ["board", "mode_name", "country"],
        board_order(),
        "rank",
    )


def _top_n(df: DataFrame, group_cols: list[str], n: int) -> DataFrame:
    """Top ``n`` per group; Spark applies the limit per task before shuffling."""
    w = Window.partitionBy(*group_cols).orderBy(*board_order())
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def board_top_n(users: DataFrame, user_stats: DataFrame, as_of: int, n: int = C.FEED_LENGTH) -> DataFrame:
    """The top ``n`` active public players of each of the eight global boards."""
    eligible = candidates(users, user_stats, as_of).filter("eligible")
    top = _top_n(eligible, ["board", "mode_name"], n)
    return top.select(
        "board",
        "mode_name",
        F.col("rank").cast("int").alias("rank"),
        "user_id",
        "username",
        F.col("user_country").alias("country"),
        "pp",
    )


def country_top_n(users: DataFrame, user_stats: DataFrame, as_of: int, n: int = C.FEED_LENGTH) -> DataFrame:
    """The top ``n`` active public players of every per-country board."""
    eligible = candidates(users, user_stats, as_of).filter(
        F.col("eligible") & (F.col("country") != C.UNKNOWN_COUNTRY)
    )
    top = _top_n(eligible, ["board", "mode_name", "country"], n)
    return top.select(
        "board",
        "mode_name",
        "country",
        F.col("rank").cast("int").alias("rank"),
        "user_id",
        "username",
        "pp",
    )


def country_top_players(users: DataFrame, user_stats: DataFrame, as_of: int) -> DataFrame:
    """The best player of every country on each board, with their rank among players of all countries."""
    eligible = candidates(users, user_stats, as_of).filter("eligible").select(
        "board", "mode_name", "country", "user_id", "pp", "username"
    )
    ranked = dense_position(eligible, ["board", "mode_name"], board_order(), "global_rank")
    best = Window.partitionBy("country", "board", "mode_name").orderBy("global_rank")
    known = ranked.filter(F.col("country") != C.UNKNOWN_COUNTRY)
    return known.withColumn("place", F.row_number().over(best)).filter("place = 1").select(
        "country", "board", "mode_name", "user_id", "username", "pp", "global_rank"
    )


def mark_stale_entries(users: DataFrame, user_stats: DataFrame, previous: DataFrame, as_of: int) -> DataFrame:
    """The refreshed boards at ``as_of``, with ``stale`` for entries that a clean rebuild would not contain."""
    eligibility = rank_eligibility(users, user_stats, as_of)
    refreshed = merge_leaderboards(previous, leaderboard_changes(eligibility)).alias("r")
    clean = global_leaderboards(eligibility).unionByName(country_leaderboards(eligibility)).select(*BOARD_KEY).alias("k")
    return refreshed.join(clean, _key_match(refreshed, clean), "left").select(
        *(F.col(f"r.{c}") for c in BOARD_COLUMNS), F.col("k.user_id").isNull().alias("stale")
    )


def user_rank_lookup(users: DataFrame, user_stats: DataFrame, as_of: int) -> DataFrame:
    """Each ranked player's global and country position on every board."""
    eligible = rank_eligibility(users, user_stats, as_of).filter("eligible").drop("eligible")
    ranked = dense_position(eligible, ["board", "mode_name"], board_order(), "global_rank")
    known = ranked.filter(F.col("country") != C.UNKNOWN_COUNTRY)
    unknown = ranked.filter(F.col("country") == C.UNKNOWN_COUNTRY).withColumn(
        "country_rank", F.lit(None).cast("bigint")
    )
    in_country = dense_position(known, ["board", "mode_name", "country"], board_order(), "country_rank")
    return in_country.unionByName(unknown).select(
        "board", "mode_name", "user_id", "country", "pp", "global_rank", "country_rank"
    )


def stale_board_entries(users: DataFrame, user_stats: DataFrame, previous: DataFrame, as_of: int) -> DataFrame:
    """Entries a refresh keeps although a clean rebuild would not contain them.

    Every key of the clean rebuild receives an upsert, so the stale entries
    are exactly the stored entries that no change touches. Every candidate
    produces a global-scope change, so a player is still a candidate of a
    board and mode exactly when such a change exists. Both facts come from
    one join of the stored entries with the changes on (board, mode, user),
    followed by an aggregation on the same partitioning.

    reason is ``no_candidate`` when the player is no candidate of that board
    and mode any more (pp fell to 0, account gone, mode unlisted), else
    ``other_country`` (an entry left on a former country's board).
    """
    changes = leaderboard_changes(rank_eligibility(users, user_stats, as_of)).select(
        "board", "mode_name", "user_id", F.col("country").alias("_ch_country"), F.lit(True).alias("_hit")
    )
    joined = previous.select(*BOARD_COLUMNS).join(changes, ["board", "mode_name", "user_id"], "left")
    same_key = F.coalesce(F.col("_hit") & F.col("_ch_country").eqNullSafe(F.col("country")), F.lit(False))
    candidate = F.coalesce(F.col("_hit") & F.col("_ch_country").isNull(), F.lit(False))
    per_entry = joined.groupBy(*BOARD_COLUMNS).agg(
        F.max(same_key).alias("_touched"), F.max(candidate).alias("_candidate")
    )
    return per_entry.filter(~F.col("_touched")).select(
        *BOARD_COLUMNS,
        F.when(F.col("_candidate"), F.lit("other_country")).otherwise(F.lit("no_candidate")).alias("reason"),
    )


def board_state_diff(previous: DataFrame, changes: DataFrame) -> DataFrame:
    """Entry-by-entry difference between the stored boards and their state after ``changes``.

    Derived from one null-safe full outer join of the stored entries with
    the changes: a removal of a stored entry is ``removed``, an upsert of a
    missing entry ``added``, an upsert with another pp ``changed``; untouched
    entries, equal upserts and removals of missing entries do not appear.
    """
    old = previous.select(*BOARD_KEY, F.col("pp").alias("old_pp")).alias("o")
    new = changes.select(*BOARD_KEY, F.col("pp").alias("_new_pp"), "op").alias("c")
    joined = old.join(new, _key_match(old, new), "full_outer")
    present_old = F.col("o.user_id").isNotNull()
    upsert = F.col("c.op") == "upsert"
    delete = F.col("c.op") == "delete"
    status = (
        F.when(present_old & delete, F.lit("removed"))
        .when(~present_old & upsert, F.lit("added"))
        .when(present_old & upsert & (F.col("old_pp") != F.col("_new_pp")), F.lit("changed"))
    )

    def key(c: str) -> Column:
        return F.when(present_old, F.col(f"o.{c}")).otherwise(F.col(f"c.{c}")).alias(c)

    return joined.select(
        key("board"),
        key("mode_name"),
        key("country"),
        key("user_id"),
        status.alias("status"),
        "old_pp",
        F.when(upsert, F.col("_new_pp")).alias("new_pp"),
    ).filter(F.col("status").isNotNull())


def board_change_summary(changes: DataFrame) -> DataFrame:
    """Number of upserts and removals per board, mode, scope and operation."""
    scope = F.when(F.col("country").isNull(), F.lit("global")).otherwise(F.lit("country"))
    return changes.groupBy("board", "mode_name", scope.alias("scope"), "op").agg(
        F.count(F.lit(1)).alias("changes")
    )
