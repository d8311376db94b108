"""Estimates for very large play volumes.

* :func:`approx_board_pp_quantiles` uses ``percentile_approx``: one
  mergeable quantile summary per board, built partially in every task, so
  no board's entries are ever gathered or sorted in one place.
* :func:`approx_distinct_players_per_map` counts distinct (level, player)
  pairs in two aggregation stages. A HyperLogLog sketch per level would
  hold a fixed-size buffer for every level in every task; with a large
  level catalogue that costs more memory than the two-stage distinct count,
  which is exact and therefore within any error bound.
* :func:`approx_trending_beatmaps` finds the most played hashes with a
  frequency sketch, which every task fills for itself and which needs no
  shuffle of plays. Only plays of these few hashes are de-duplicated and
  counted, so repeated rows never distort the counts. The sketch bounds how often
  any other hash can occur; where that is too close to the tenth place, all
  hashes are counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankforge import config as C
from rankforge.functions import columns as X
from rankforge.operators import leaderboards as lb
from rankforge.operators.feeds import TRENDING_COLUMNS, listed_maps, trending_beatmaps
from rankforge.operators.plays import tag_variants
from rankforge.plans.storage import reliable_checkpoint

QUANTILES = (0.5, 0.9, 0.99)


def approx_board_pp_quantiles(users: DataFrame, user_stats: DataFrame, as_of: int,
                              quantiles: Sequence[float] = QUANTILES,
                              accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile pp of each global board.

    The rank error of ``percentile_approx`` is at most ``entries / accuracy``.
    """
    entries = lb.global_leaderboards(lb.rank_eligibility(users, user_stats, as_of))
    per_board = entries.groupBy("board", "mode_name").agg(
        F.count(F.lit(1)).alias("entries"),
        F.percentile_approx("pp", list(quantiles), accuracy).alias("_values"),
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return per_board.select(
        "board",
        "mode_name",
        F.inline(F.arrays_zip(qs.alias("q"), F.col("_values").alias("pp"))),
        "entries",
    ).select("board", "mode_name", F.col("q").cast("double"), "entries", F.col("pp").cast("bigint"))


def approx_distinct_players_per_map(score_tables: Sequence[DataFrame], beatmaps: DataFrame,
                                    as_of: int) -> DataFrame:
    """Distinct players per listed level over the week before ``as_of``."""
    week = tag_variants(
        score_tables, ["userid", "beatmap_md5"], where=lambda df: X.since(df["time"], as_of, C.WEEK)
    )
    pairs = week.select("beatmap_md5", "userid").distinct()
    per_hash = pairs.groupBy("beatmap_md5").agg(F.count(F.lit(1)).alias("_players"))
    maps = listed_maps(beatmaps).select("beatmap_md5", "beatmap_id")
    return per_hash.join(maps, "beatmap_md5", "inner").select(
        "beatmap_id", F.col("_players").cast("double").alias("players")
    )


def approx_trending_beatmaps(score_tables: Sequence[DataFrame], beatmaps: DataFrame, as_of: int,
                             k: int = C.FEED_LENGTH, candidates: int = 200, tracked: int = 100_000) -> DataFrame:
    """The ``k`` listed levels played most in the week before ``as_of``.

    ``tracked`` hashes are followed by each task's sketch, and the ``candidates``
    most frequent ones are counted.
    """
    week = tag_variants(score_tables, ["beatmap_md5"], where=lambda df: X.since(df["time"], as_of, C.WEEK))
    # An estimate is never below the true count, so hashes left out have at most the lowest one.
    found = week.agg(
        F.expr(f"approx_top_k(beatmap_md5, {candidates}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n")
    ).first()
    hashes = [row["item"] for row in found.top or []]
    lowest = found.top[-1]["count"] if len(hashes) == candidates else 0
    others = max(lowest, 8 * found.n // tracked)
    frequent = [df.where(F.col("beatmap_md5").isin(hashes)) for df in score_tables]
    trending = reliable_checkpoint(trending_beatmaps(frequent, beatmaps, as_of, k))
    last = trending.where(F.col("position") == k).first()
    if last is None or last.play_count < others:
        trending = trending_beatmaps(score_tables, beatmaps, as_of, k)
    return trending.select(*TRENDING_COLUMNS[:-1], F.col("play_count").cast("double"))
