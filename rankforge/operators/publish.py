"""Publishing: feed payloads as JSON and the flat key-value cache of a run.

Feeds are at most ten rows per mode, so each payload is built by
``collect_list`` of a bounded group, ordered by position with
``sort_array`` and serialised with ``to_json``. Every mode gets a payload,
``[]`` when its feed is empty, by a left join from the modes dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankforge import config as C
from rankforge.functions import columns as X
from rankforge.operators.feeds import FIRST_PLACE_COLUMNS, HIGH_PP_COLUMNS, TRENDING_COLUMNS

JSON_OPTIONS = {"ignoreNullFields": "false"}


def _payload_column(position_col: str, fields: list) -> F.Column:
    """JSON array of the group's rows in position order."""
    ordered = F.sort_array(
        F.collect_list(F.struct(F.col(position_col).alias("_pos"), F.struct(*fields).alias("row")))
    )
    return F.to_json(F.transform(ordered, lambda e: e["row"]), JSON_OPTIONS)


def _mode_payloads(feed: DataFrame, name: str, fields: list) -> DataFrame:
    spark = feed.sparkSession
    per_mode = feed.groupBy("combined_mode").agg(_payload_column("position", fields).alias("payload"))
    modes = F.broadcast(C.modes_df(spark).select("combined_mode"))
    return modes.join(per_mode, "combined_mode", "left").select(
        F.lit(name).alias("feed"),
        F.col("combined_mode").cast("int").alias("combined_mode"),
        F.coalesce(F.col("payload"), F.lit("[]")).alias("payload"),
    )


def feed_payloads(first_places: DataFrame, high_pp: DataFrame, trending: DataFrame) -> DataFrame:
    """17 JSON payloads: first places and high-pp plays per listed mode, and trending.

    Times become ISO-8601 UTC text; NULL values are kept as JSON null.
    """
    fp_fields = [
        X.iso_utc(c).alias(c) if c == "score_time" else F.col(c)
        for c in FIRST_PLACE_COLUMNS
        if c not in ("combined_mode", "position")
    ]
    hp_fields = [
        X.iso_utc(c).alias(c) if c == "time" else F.col(c)
        for c in HIGH_PP_COLUMNS
        if c not in ("combined_mode", "position")
    ]
    tr_fields = [F.col(c) for c in TRENDING_COLUMNS if c != "position"]
    # a global aggregate yields one row even for an empty feed (payload "[]")
    trending_payload = trending.agg(_payload_column("position", tr_fields).alias("payload")).select(
        F.lit("trending").alias("feed"),
        F.lit(None).cast("int").alias("combined_mode"),
        F.coalesce(F.col("payload"), F.lit("[]")).alias("payload"),
    )
    return (
        _mode_payloads(first_places, "first_places", fp_fields)
        .unionByName(_mode_payloads(high_pp, "high_pp", hp_fields))
        .unionByName(trending_payload)
    )


def homepage_entries(payloads: DataFrame, totals: DataFrame, site_prefix: str = C.DEFAULT_SITE_PREFIX) -> DataFrame:
    """The 23 homepage cache entries: feeds, default-mode aliases and totals."""
    p = site_prefix
    key = F.when(F.col("feed") == "trending", F.lit(f"{p}:trending_beatmaps")).otherwise(
        F.concat_ws(":", F.lit(p), F.col("feed"), F.col("combined_mode").cast("string"))
    )
    alias = F.when(F.col("combined_mode") == 0, F.when(
        F.col("feed") == "first_places", F.lit(f"{p}:recent_first_places")
    ).otherwise(F.lit(f"{p}:high_pp_plays_24h")))
    # Key and alias come from one row, so no feed is computed twice.
    feeds = payloads.select(
        F.explode(F.array_compact(F.array(key, alias))).alias("key"), F.col("payload").alias("value")
    )
    total_cols = ["registered_users", "ranked_beatmaps", "total_playtime_years", "new_registrations_24h"]
    totals_kv = totals.select(
        F.inline(
            F.array(*[
                F.struct(F.lit(f"{p}:{c}").alias("key"), F.col(c).cast("string").alias("value"))
                for c in total_cols
            ])
        )
    )
    return feeds.unionByName(totals_kv)


def counter_entries(counts: DataFrame, board_prefix: str = C.DEFAULT_BOARD_PREFIX) -> DataFrame:
    """Three entries: scores submitted per variant."""
    suffix = F.regexp_replace(F.col("score_table"), "^scores", "")
    return counts.select(
        F.concat(F.lit(f"{board_prefix}:submitted_scores"), suffix).alias("key"),
        F.col("submitted").cast("string").alias("value"),
    )


def top_play_entries(top: DataFrame, site_prefix: str = C.DEFAULT_SITE_PREFIX) -> DataFrame:
    """Nine entries: pp, player id and name of each variant's top play."""
    base = F.concat(F.lit(f"{site_prefix}:top:"), F.col("score_table"))
    return top.select(
        F.inline(
            F.array(
                F.struct(F.concat(base, F.lit(":pp")).alias("key"), F.col("pp").cast("string").alias("value")),
                F.struct(F.concat(base, F.lit(":id")).alias("key"), F.col("user_id").cast("string").alias("value")),
                F.struct(F.concat(base, F.lit(":name")).alias("key"), F.col("username").alias("value")),
            )
        )
    )


def cache_snapshot(counts: DataFrame, top: DataFrame, payloads: DataFrame, totals: DataFrame,
                   board_prefix: str = C.DEFAULT_BOARD_PREFIX,
                   site_prefix: str = C.DEFAULT_SITE_PREFIX) -> DataFrame:
    """All 35 cache entries of a run as (key, value) text."""
    return (
        counter_entries(counts, board_prefix)
        .unionByName(top_play_entries(top, site_prefix))
        .unionByName(homepage_entries(payloads, totals, site_prefix))
    )
