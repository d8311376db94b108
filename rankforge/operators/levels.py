"""Reports about levels: best plays, holders of first places, and where players go next.

One level can draw a large share of all plays, so no report ranks raw
plays per level directly. Each player's best play on a level is found by
an aggregation first (partial in every task, and indifferent to repeated
rows), and the per-level top N is then taken with a group limit that Spark
applies inside each task before the shuffle: the hottest level sends at
most N rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankforge import config as C
from rankforge.functions import columns as X
from rankforge.functions.ranking import dense_position
from rankforge.operators.feeds import listed_maps
from rankforge.operators.plays import tag_variants

LEVEL_TOP_COLUMNS = [
    "rx", "play_mode", "beatmap_id", "rank", "score_id", "userid", "username", "pp",
    "accuracy", "mods", "time",
]
LEVEL_TOP_N = 50
NEXT_LEVELS = 10
#: Parts in which the plays of one level are searched for record plays.
_PARTS = 64


def level_top_plays(score_tables: Sequence[DataFrame], users: DataFrame, beatmaps: DataFrame,
                    n: int = LEVEL_TOP_N) -> DataFrame:
    """Per variant, play mode and listed level: the ``n`` best counted plays, one per player.

    A player's entry is the play with the highest pp among their counted
    plays on that level and mode (ties: lowest score id); restricted
    players are left out before ranking. Entries rank by pp descending,
    then score id ascending.
    """
    counted = tag_variants(
        score_tables,
        ["id", "userid", "beatmap_md5", "play_mode", "pp", "accuracy", "mods", "time"],
        where=lambda df: df["completed"] == C.COMPLETED_COUNTED,
    )
    # best play per player first (partial aggregation in every task), so the
    # join on the level hash below sees one row per player, not per play
    best_any = counted.groupBy("rx", "play_mode", "beatmap_md5", "userid").agg(
        F.min_by(
            F.struct("id", "pp", "accuracy", "mods", "time"),
            F.struct((-F.col("pp")).alias("neg_pp"), F.col("id").alias("id")),
        ).alias("b")
    )
    listed = beatmaps.filter(F.col("ranked").isin(*C.LISTED_STATUSES)).select(
        F.col("beatmap_md5").alias("_md5")
    ).distinct()
    best = best_any.join(listed, F.col("beatmap_md5") == F.col("_md5"), "left_semi")
    public = users.filter(X.is_public("privileges")).select(F.col("id").alias("_uid"), "username")
    entries = best.join(public, F.col("userid") == F.col("_uid"), "inner").select(
        "rx", "play_mode", "beatmap_md5", "userid", "username",
        F.col("b.id").alias("score_id"), F.col("b.pp").alias("pp"), F.col("b.accuracy").alias("accuracy"),
        F.col("b.mods").alias("mods"), F.col("b.time").alias("time"),
    )
    w = Window.partitionBy("rx", "play_mode", "beatmap_md5").orderBy(F.col("pp").desc(), F.col("score_id").asc())
    top = entries.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)
    maps = beatmaps.filter(F.col("ranked").isin(*C.LISTED_STATUSES)).select(
        F.col("beatmap_md5").alias("_md5"), "beatmap_id"
    )
    return top.join(maps, F.col("beatmap_md5") == F.col("_md5"), "inner").select(*LEVEL_TOP_COLUMNS)


def first_place_counts(scores_first: DataFrame, users: DataFrame, beatmaps: DataFrame) -> DataFrame:
    """Per listed mode, public players ranked by the number of listed levels they hold first place on.

    A level counts once per holder and mode however many first-place rows
    name it. Ranked by count descending, then user id ascending; the
    numbering is distributed, so a mode with many holders is not ranked
    in one task.
    """
    spark = users.sparkSession
    modes = F.broadcast(C.modes_df(spark).select("combined_mode", F.col("rx").alias("_mrx"), "play_mode"))
    listed = beatmaps.filter(F.col("ranked").isin(*C.LISTED_STATUSES)).select(
        F.col("beatmap_md5").alias("_md5")
    ).distinct()
    held = (
        scores_first.join(modes, (F.col("rx") == F.col("_mrx")) & (F.col("mode") == F.col("play_mode")), "inner")
        .join(listed, F.col("beatmap_md5") == F.col("_md5"), "left_semi")
        .select("combined_mode", "userid", "beatmap_md5")
        .distinct()
    )
    counts = held.groupBy("combined_mode", "userid").agg(F.count(F.lit(1)).alias("first_places"))
    public = users.filter(X.is_public("privileges")).select(F.col("id").alias("_uid"), "username")
    named = counts.join(public, F.col("userid") == F.col("_uid"), "inner").select(
        "combined_mode", "userid", "username", "first_places"
    )
    ranked = dense_position(
        named, ["combined_mode"], [F.col("first_places").desc(), F.col("userid").asc()], "rank"
    )
    return ranked.select("combined_mode", "rank", "userid", "username", "first_places")


def first_place_history(score_tables: Sequence[DataFrame], users: DataFrame, beatmaps: DataFrame) -> DataFrame:
    """Who took each level's first place, from whom, and when they lost it.

    Counted and superseded plays of public players compete, in order of time and
    id. A play takes the first place with more pp than all before it.

    A play that does so among all plays of a level also does among any part of
    them. So each level is first reduced in ``_PARTS`` parts, which splits the
    work on a hot level, and only what is left of them is put in order together.
    A repeated play has no more pp than its copy, so it drops out by itself.
    """
    competing = tag_variants(
        score_tables, ["id", "userid", "beatmap_md5", "play_mode", "pp", "time"],
        where=lambda df: df["completed"].isin(C.COMPLETED_SUPERSEDED, C.COMPLETED_COUNTED),
    )
    public = users.filter(X.is_public("privileges")).select(F.col("id").alias("userid"))
    competing = competing.join(beatmaps.select("beatmap_md5"), "beatmap_md5", "left_semi").join(
        public, "userid", "left_semi"
    )
    level = ["rx", "play_mode", "beatmap_md5"]

    def records(rows: DataFrame, *parts: Column) -> DataFrame:
        earlier = Window.partitionBy(*level, *parts).orderBy("time", "id").rowsBetween(Window.unboundedPreceding, -1)
        best = F.max("pp").over(earlier)
        return rows.withColumn("best", best).filter(F.col("best").isNull() | (F.col("pp") > F.col("best"))).drop("best")

    taken = records(records(competing, F.pmod(F.xxhash64("id"), F.lit(_PARTS))))
    turns = Window.partitionBy(*level).orderBy("time", "id")
    return taken.select(
        "rx", F.col("play_mode").alias("mode"), "beatmap_md5", F.col("id").alias("scoreid"), "userid", "pp",
        F.col("time").alias("taken_at"), F.lag("userid").over(turns).alias("previous_userid"),
        F.lead("time").over(turns).alias("lost_at"),
    )


def next_levels(score_tables: Sequence[DataFrame], beatmaps: DataFrame, n: int = NEXT_LEVELS) -> DataFrame:
    """Per listed level, the ``n`` other levels that most players went on to play directly afterwards.

    Each player's plays on listed levels are followed over all modes. That is
    done within each day first, so that the plays of a very busy player are
    spread over tasks; then the last play of each day is linked to the first of
    the player's next one. A repeated play leads to its copy on the same level,
    which is no move.
    """
    played = tag_variants(score_tables, ["id", "userid", "beatmap_md5", "time"]).join(
        listed_maps(beatmaps).select("beatmap_md5"), "beatmap_md5", "left_semi"
    )
    order = ["time", "rx", "id"]
    day = Window.partitionBy("userid", F.floor(F.col("time") / C.DAY)).orderBy(*order)
    within = played.select(
        "userid", "beatmap_md5", *order, F.lead("beatmap_md5").over(day).alias("next_md5"),
        F.lag("beatmap_md5").over(day).isNull().alias("first"),
    )
    # Of two copies that are a whole day's plays, the one that ends the day comes second.
    ends_day = F.col("next_md5").isNull()
    days = Window.partitionBy("userid").orderBy(*order, "ends_day")
    between = within.filter(ends_day | F.col("first")).withColumn("ends_day", ends_day).withColumn(
        "next_md5", F.lead("beatmap_md5").over(days)
    ).filter("ends_day")
    move = ["beatmap_md5", "next_md5"]
    moves = within.select("userid", *move).unionByName(between.select("userid", *move)).filter("beatmap_md5 <> next_md5")
    counts = moves.groupBy(*move, "userid").agg(F.count(F.lit(1)).alias("moves")).groupBy(*move).agg(
        F.count(F.lit(1)).alias("players"), F.sum("moves").alias("moves")
    )
    best = Window.partitionBy("beatmap_md5").orderBy(F.col("players").desc(), F.col("moves").desc(), "next_md5")
    return counts.withColumn("position", F.row_number().over(best)).filter(F.col("position") <= n).select(
        "beatmap_md5", "position", "next_md5", "players", "moves"
    )
