"""Reports about single players: positions over time, profile pages and retention.

A few players hold a large share of all plays, so plays are reduced per player
by aggregations that start inside every task, and only then joined with accounts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rankforge import config as C
from rankforge.functions import columns as X
from rankforge.functions.ranking import dense_position
from rankforge.operators.feeds import listed_maps
from rankforge.operators.leaderboards import board_order
from rankforge.operators.plays import plays, tag_variants

#: The Unix epoch was a Thursday; weeks start on the Monday before.
_FIRST_MONDAY = -3 * C.DAY


def _public_ids(users: DataFrame) -> DataFrame:
    return users.filter(X.is_public("privileges")).select(F.col("id").alias("_uid"))


def player_history(history: DataFrame, users: DataFrame, start: int | None = None,
                   end: int | None = None) -> DataFrame:
    """Each player's place on the global boards in every past run, with their place before.

    ``history`` holds copies of the player statistics; all rows of one
    ``taken_at`` are a run. ``start`` and ``end`` bound the runs, both inclusive.
    All runs and boards are ranked in one distributed sort. ``previous_position``
    is the player's place in their latest earlier run on that board, however many
    runs lie between, and NULL in their first.
    """
    taken = F.col("taken_at")
    within = F.lit(True)
    if start is not None:
        within &= taken >= start
    if end is not None:
        within &= taken <= end
    modes = F.broadcast(C.modes_df(users.sparkSession).select("combined_mode", "board", "mode_name"))
    active = F.coalesce(F.col("latest_pp_awarded") > taken - C.ACTIVITY_WINDOW, F.lit(False))
    entries = (
        history.filter(within & (F.col("pp") > 0) & active)
        .join(modes, F.col("mode") == F.col("combined_mode"))
        .join(_public_ids(users), F.col("user_id") == F.col("_uid"), "left_semi")
        .select("board", "mode_name", "user_id", "taken_at", "pp").distinct()
    )
    ranked = dense_position(entries, ["taken_at", "board", "mode_name"], board_order(), "position")
    # A player has at most one entry per run here.
    runs = Window.partitionBy("board", "mode_name", "user_id").orderBy("taken_at")
    return ranked.withColumn("previous_position", F.lag("position").over(runs))


def stats_periods(history: DataFrame) -> DataFrame:
    """The history of statistics as periods of unchanged values, from which every run's rows can be told.

    A period covers successive runs in which a player and mode have the same pp
    and time of the last pp award (NULL equals NULL). A run without a row for them ends it.
    """
    rows = history.select("user_id", "mode", "pp", "latest_pp_awarded", "taken_at").distinct()
    # One row per run.
    runs = history.select(F.col("taken_at").alias("run_at")).distinct().withColumn("run", F.row_number().over(Window.orderBy("run_at")))
    values = ["user_id", "mode", "pp", "latest_pp_awarded"]
    # Within a period both numbers grow by one per run, so their difference stays.
    period = F.col("run") - F.row_number().over(Window.partitionBy(*values).orderBy("run"))
    return rows.join(runs, F.col("taken_at") == F.col("run_at")).withColumn("period", period).groupBy(*values, "period").agg(
        F.min("taken_at").alias("valid_from"), F.max("taken_at").alias("valid_to"), F.count(F.lit(1)).alias("runs")
    ).drop("period")


def player_profiles(score_tables: Sequence[DataFrame], users: DataFrame, user_stats: DataFrame,
                    scores_first: DataFrame, beatmaps: DataFrame) -> DataFrame:
    """The play summary of every public player, per listed mode.

    Plays are counted per player and level first; the summary of a player, the
    most played level included, is a second aggregation over those rows. A
    player without plays has 0 of them and NULL in the columns that name one.
    """
    mode = C.modes_df(users.sparkSession).select(
        "combined_mode", F.col("rx").alias("_rx"), F.col("play_mode").alias("_play_mode")
    )
    rows = plays(score_tables, ["id", "userid", "beatmap_md5", "play_mode", "completed", "pp", "time"])
    counted = F.col("completed") == C.COMPLETED_COUNTED
    # The lowest id wins among equal pp.
    best = F.max(F.when(counted, F.struct("pp", (-F.col("id")).alias("id"))))
    per_level = rows.groupBy("rx", "play_mode", "userid", "beatmap_md5").agg(
        F.count(F.lit(1)).alias("n"), F.max("time").alias("last"), best.alias("best")
    )
    listed = listed_maps(beatmaps).select(F.col("beatmap_md5").alias("_md5")).distinct()
    per_player = per_level.join(listed, F.col("beatmap_md5") == F.col("_md5"), "left").groupBy(
        "rx", "play_mode", "userid"
    ).agg(
        F.sum("n").alias("plays"), F.max("last").alias("last_played"),
        F.max(F.when(F.col("_md5").isNotNull(), F.col("best"))).alias("best"),
        F.min(F.struct((-F.col("n")).alias("n"), "beatmap_md5")).alias("most"),
    )
    held = scores_first.groupBy(
        F.col("rx").alias("_frx"), F.col("mode").alias("_fmode"), F.col("userid").alias("_fuser")
    ).agg(F.countDistinct("beatmap_md5").alias("first_places"))
    accounts = users.filter(X.is_public("privileges")).select(F.col("id").alias("_uid"), "username")
    return (
        user_stats.select("user_id", "mode").join(F.broadcast(mode), F.col("mode") == F.col("combined_mode"))
        .join(accounts, F.col("user_id") == F.col("_uid"))
        .join(per_player, (F.col("user_id") == F.col("userid")) & (F.col("_rx") == F.col("rx"))
              & (F.col("_play_mode") == F.col("play_mode")), "left")
        .join(held, (F.col("user_id") == F.col("_fuser")) & (F.col("_rx") == F.col("_frx"))
              & (F.col("_play_mode") == F.col("_fmode")), "left")
        .select(
            "user_id", "mode", "username", F.coalesce("plays", F.lit(0).cast("bigint")).alias("plays"), "last_played",
            (-F.col("best.id")).alias("best_scoreid"), F.col("best.pp").alias("best_pp"),
            F.col("most.beatmap_md5").alias("most_played_md5"),
            F.coalesce("first_places", F.lit(0).cast("bigint")).alias("first_places"),
        )
    )


def _weeks(seconds: Column) -> Column:
    return F.floor(seconds / F.lit(C.WEEK)).cast("bigint")


def player_retention(score_tables: Sequence[DataFrame], users: DataFrame) -> DataFrame:
    """Players of each weekly registration cohort who play in each week after registering.

    Each player's weeks start at their registration. Plays are first reduced to
    the earliest and latest per player and calendar span of a week: only one of a
    player's week boundaries falls into such a span, so these two show every week played in.
    """
    spans = tag_variants(score_tables, ["userid", "time"]).groupBy("userid", _weeks(F.col("time")).alias("span")).agg(
        F.min("time").alias("earliest"), F.max("time").alias("latest")
    )
    registered = F.col("register_datetime")
    accounts = users.select(
        F.col("id"), registered, (_weeks(registered - _FIRST_MONDAY) * C.WEEK + _FIRST_MONDAY).alias("cohort")
    )
    played = spans.join(accounts, F.col("userid") == F.col("id")).select(
        "cohort", "userid", registered, F.explode(F.array("earliest", "latest")).alias("time")
    ).filter(F.col("time") >= registered)
    weeks = played.select("cohort", "userid", _weeks(F.col("time") - registered).alias("week")).distinct()
    sizes = accounts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    players = weeks.groupBy("cohort", "week").agg(F.count(F.lit(1)).alias("players"))
    return players.join(sizes, "cohort").select("cohort", "week", "players", "cohort_size")


def active_players_daily(score_tables: Sequence[DataFrame]) -> DataFrame:
    """Distinct players per day and mode: on that day, and in the 7 and 30 days that end with it.

    ``mode`` is NULL for all modes together. A day a player is active on makes
    them count for 7 (or 30) days, or until their next active day, which takes
    over. So each such day adds one player where it starts and takes one off
    where it ends, and running sums over the days give the figures: nobody is
    counted once for every day they count in.

    Plays are counted in one sorted pass over each player's day, which also passes
    over repeated plays. Tables of all plays in memory would take several times as much.
    """
    played = tag_variants(score_tables, ["id", "userid", "play_mode", "time"]).select(
        "userid", (F.floor(F.col("time") / C.DAY) * C.DAY).alias("day"),
        (F.col("play_mode") + 4 * F.col("rx")).alias("mode"), "rx", "id", "time",
    )
    # Both windows read the same order, so the rows are sorted once.
    in_day = Window.partitionBy("userid", "day").orderBy("mode", "rx", "id", "time")
    in_mode = Window.partitionBy("userid", "day", "mode").orderBy("rx", "id", "time")

    def total(w: WindowSpec) -> Column:
        """The number of different plays, on the last row only."""
        return F.when(F.lead(F.lit(1)).over(w).isNull(), F.dense_rank().over(w).cast("bigint"))

    counted = played.withColumn("in_day", total(in_day)).withColumn("in_mode", total(in_mode)).filter("in_mode IS NOT NULL")
    days = counted.select("userid", "day", F.inline(F.array(
        F.struct("mode", F.col("in_mode").alias("plays")),
        F.struct(F.lit(None).cast("int").alias("mode"), F.col("in_day").alias("plays")),
    ))).filter("plays IS NOT NULL")
    following = F.lead("day").over(Window.partitionBy("mode", "userid").orderBy("day"))

    def change(day: Column, plays_: Column | int, *players: int) -> Column:
        figures = zip(("plays", "players_1d", "players_7d", "players_30d"), (plays_, *players))
        return F.struct(day.alias("day"), *((F.lit(v) if isinstance(v, int) else v).cast("bigint").alias(k) for k, v in figures))

    changes = days.withColumn("following", following).select("mode", F.inline(F.array(
        change(F.col("day"), F.col("plays"), 1, 1, 1),
        change(F.least(F.col("day") + 7 * C.DAY, "following"), 0, 0, -1, 0),
        change(F.least(F.col("day") + 30 * C.DAY, "following"), 0, 0, 0, -1),
    )))
    # One row per mode and day from here on.
    daily = changes.groupBy("mode", "day").agg(*(F.sum(c).alias(c) for c in ("plays", "players_1d", "players_7d", "players_30d")))
    so_far = Window.partitionBy("mode").orderBy("day")
    return daily.select(
        "day", "mode", "plays", "players_1d", F.sum("players_7d").over(so_far).alias("players_7d"),
        F.sum("players_30d").over(so_far).alias("players_30d"),
    ).filter("plays > 0")
