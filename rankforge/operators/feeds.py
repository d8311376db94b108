"""Homepage feeds: record plays, first places, high-pp plays and trending levels.

Every feed is a top-k per group. Spark plans ``row_number() <= k`` over a
window as a group limit applied inside each task before the shuffle, so a
feed of ten rows per mode moves at most ten rows per mode and task however
many plays qualify, and a hot mode cannot overload one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankforge import config as C
from rankforge.functions import columns as X
from rankforge.operators.plays import plays, tag_variants

FIRST_PLACE_COLUMNS = [
    "combined_mode", "position", "scoreid", "userid", "username", "country", "song_name",
    "beatmap_id", "beatmapset_id", "pp", "score_time", "mods", "accuracy",
]
#: What the feed of first places needs of a play.
FIRST_PLACE_PLAY = ["id", "pp", "time", "mods", "accuracy"]
HIGH_PP_COLUMNS = [
    "combined_mode", "position", "id", "userid", "pp", "time", "username", "country",
    "song_name", "beatmap_id", "beatmapset_id", "mods", "accuracy",
]
TRENDING_COLUMNS = ["position", "beatmap_id", "beatmapset_id", "song_name", "play_count"]
TOP_PLAY_COLUMNS = ["score_table", "pp", "user_id", "username"]


def listed_maps(beatmaps: DataFrame, statuses: Sequence[int] = C.LISTED_STATUSES) -> DataFrame:
    return beatmaps.filter(F.col("ranked").isin(*statuses)).select(
        "beatmap_md5", "beatmap_id", "beatmapset_id", "song_name"
    )


def newest_first_places(scores_first: DataFrame, play_rows: DataFrame, users: DataFrame, beatmaps: DataFrame,
                        k: int = C.FEED_LENGTH) -> DataFrame:
    """Per listed mode, the ``k`` newest first places of verified public players, without names.

    ``play_rows`` are plays tagged with ``rx``. They are joined on (rx, id) without a
    prior de-duplication: the join input from the first-place side is small, and the
    few duplicated join results from repeated play rows are removed afterwards, which
    is far cheaper than de-duplicating every play.
    """
    spark = users.sparkSession
    modes = F.broadcast(C.modes_df(spark).select("combined_mode", F.col("rx").alias("_mrx"), "play_mode"))
    firsts = scores_first.join(modes, (F.col("rx") == F.col("_mrx")) & (F.col("mode") == F.col("play_mode"))).select(
        "scoreid", "userid", "beatmap_md5", "rx", "combined_mode"
    )
    levels = beatmaps.select(F.col("beatmap_md5").alias("_md5"), "beatmap_id")
    rows = (
        firsts.join(_holders(users).select("_uid"), F.col("userid") == F.col("_uid"), "left_semi")
        .join(levels, F.col("beatmap_md5") == F.col("_md5"))
        .join(
            play_rows.select(F.col("rx").alias("_prx"), *FIRST_PLACE_PLAY),
            (F.col("rx") == F.col("_prx")) & (F.col("scoreid") == F.col("id")),
        )
        .select(
            "combined_mode", "scoreid", "userid", "beatmap_id", "beatmap_md5", X.round_half_even("pp").alias("pp"),
            F.col("time").alias("score_time"), "mods", "accuracy",
        ).distinct()  # a repeated play row gives an identical joined row
    )
    w = Window.partitionBy("combined_mode").orderBy(
        F.col("score_time").desc(), F.col("scoreid").desc(), F.col("beatmap_id").asc()
    )
    return rows.withColumn("position", F.row_number().over(w).cast("int")).filter(F.col("position") <= k)


def _holders(users: DataFrame) -> DataFrame:
    return users.filter(X.has_all_bits("privileges", C.PRIV_PUBLIC | C.PRIV_NORMAL)).select(
        F.col("id").alias("_uid"), "username", "country"
    )


def name_first_places(newest: DataFrame, users: DataFrame, beatmaps: DataFrame) -> DataFrame:
    """The feed of the few rows of :func:`newest_first_places`: names, which may be very long, are looked up for them only."""
    named = beatmaps.select(F.col("beatmap_id").alias("_bid"), F.col("beatmap_md5").alias("_md5"), "beatmapset_id", "song_name")
    # k rows per mode, so they are always small enough to send to the tables of names.
    feed = _holders(users).join(F.broadcast(newest), F.col("userid") == F.col("_uid"))
    return named.join(
        F.broadcast(feed), (F.col("beatmap_id") == F.col("_bid")) & (F.col("beatmap_md5") == F.col("_md5"))
    ).select(*FIRST_PLACE_COLUMNS)


def recent_first_places(
    scores_first: DataFrame,
    score_tables: Sequence[DataFrame],
    users: DataFrame,
    beatmaps: DataFrame,
    k: int = C.FEED_LENGTH,
) -> DataFrame:
    """Per listed mode, the ``k`` newest first places of verified public players."""
    newest = newest_first_places(scores_first, tag_variants(score_tables, FIRST_PLACE_PLAY), users, beatmaps, k)
    return name_first_places(newest, users, beatmaps)


def high_pp_plays(
    score_tables: Sequence[DataFrame],
    users: DataFrame,
    beatmaps: DataFrame,
    as_of: int,
    k: int = C.FEED_LENGTH,
) -> DataFrame:
    """Per listed mode, the ``k`` newest counted plays of the last day above its pp threshold.

    The time, completion and lowest-threshold filters are applied to each
    score table before anything else, so only a day's high-pp plays reach
    the de-duplication and the joins.
    """
    spark = users.sparkSession
    min_threshold = min(m[5] for m in C.MODES)
    recent = plays(
        score_tables,
        ["userid", "beatmap_md5", "play_mode", "pp", "time", "mods", "accuracy"],
        where=lambda df: (df["completed"] == C.COMPLETED_COUNTED)
        & X.since(df["time"], as_of, C.DAY)
        & (df["pp"] >= min_threshold),
    )
    modes = F.broadcast(C.modes_df(spark).select(
        F.col("combined_mode"), F.col("rx").alias("_mrx"), F.col("play_mode").alias("_mpm"), "pp_threshold"
    ))
    qualified = recent.join(
        modes, (recent["rx"] == modes["_mrx"]) & (recent["play_mode"] == modes["_mpm"]), "inner"
    ).filter(F.col("pp") >= F.col("pp_threshold"))
    players = users.filter(X.is_public("privileges")).select(F.col("id").alias("_uid"), "username", "country")
    maps = listed_maps(beatmaps).withColumnRenamed("beatmap_md5", "_md5")
    rows = qualified.join(players, F.col("userid") == F.col("_uid"), "inner").join(
        maps, F.col("beatmap_md5") == F.col("_md5"), "inner"
    )
    w = Window.partitionBy("combined_mode").orderBy(
        F.col("time").desc(), F.col("id").desc(), F.col("beatmap_id").asc()
    )
    return (
        rows.withColumn("position", F.row_number().over(w).cast("int"))
        .filter(F.col("position") <= k)
        .withColumn("pp", X.round_half_even("pp"))
        .select(*HIGH_PP_COLUMNS)
    )


def weekly_play_counts(score_tables: Sequence[DataFrame], beatmaps: DataFrame, as_of: int) -> DataFrame:
    """Plays of the week before ``as_of`` per listed level: beatmap_id, set, name, play_count.

    Plays are de-duplicated and counted per hash first (partial aggregation
    in each task), and only then joined to the level catalogue, so a level
    drawing a large share of all plays costs one row per task, not one per
    play.
    """
    week = plays(score_tables, ["beatmap_md5"], where=lambda df: X.since(df["time"], as_of, C.WEEK))
    per_hash = week.groupBy("beatmap_md5").agg(F.count(F.lit(1)).alias("play_count"))
    maps = listed_maps(beatmaps)
    return per_hash.join(maps, "beatmap_md5", "inner").select(
        "beatmap_id", "beatmapset_id", "song_name", "play_count"
    )


def trending_beatmaps(score_tables: Sequence[DataFrame], beatmaps: DataFrame, as_of: int,
                      k: int = C.FEED_LENGTH) -> DataFrame:
    """The ``k`` listed levels played most in the week before ``as_of``."""
    counts = weekly_play_counts(score_tables, beatmaps, as_of)
    w = Window.orderBy(F.col("play_count").desc(), F.col("beatmap_id").asc())
    return (
        counts.withColumn("position", F.row_number().over(w).cast("int"))
        .filter(F.col("position") <= k)
        .select(*TRENDING_COLUMNS)
    )


def top_plays(score_tables: Sequence[DataFrame], users: DataFrame, beatmaps: DataFrame) -> DataFrame:
    """Per variant, the highest-pp counted std play on a ranked level.

    The player must be public and whitelisted for the variant. Ties go to
    the lowest score id. Only the first row per variant is wanted, so every
    task keeps one candidate per variant before the shuffle. A variant without
    any qualifying play gives pp 0, user 0 and an empty name.
    """
    variants = F.broadcast(C.variants_df(users.sparkSession))
    # No de-duplication: a repeated play row cannot change a best-play pick.
    counted = tag_variants(
        score_tables,
        ["id", "userid", "beatmap_md5", "pp"],
        where=lambda df: (df["play_mode"] == 0) & (df["completed"] == C.COMPLETED_COUNTED),
    )
    ranked_maps = beatmaps.filter(F.col("ranked") == C.RANKED).select("beatmap_md5")
    accounts = users.filter(X.is_public("privileges")).select(F.col("id").alias("userid"), "username", "whitelist")
    allowed = (
        counted.join(ranked_maps, "beatmap_md5", "left_semi").join(accounts, "userid")
        .join(variants.select("rx", "whitelist_bit"), "rx")
        .filter(F.col("whitelist").bitwiseAND(F.col("whitelist_bit")) != 0)
    )
    best_first = Window.partitionBy("rx").orderBy(F.col("pp").desc(), F.col("id").asc())
    best = allowed.withColumn("place", F.row_number().over(best_first)).filter("place <= 1").select(
        "rx", "pp", "userid", "username"
    )
    return variants.join(best, "rx", "left").select(
        "score_table",
        F.coalesce(X.round_half_even("pp"), F.lit(0).cast("bigint")).alias("pp"),
        F.coalesce(F.col("userid"), F.lit(0).cast("bigint")).alias("user_id"),
        F.coalesce(F.col("username"), F.lit("")).alias("username"),
    )
