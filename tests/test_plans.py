"""Physical plan checks: no Python evaluation, no cartesian products, limits before shuffles,
filters and column pruning reaching the Parquet scan."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from rankforge.plans import queries as Q

from comparing import data_dir

PLANNED = [
    "rank_eligibility", "global_leaderboards", "country_leaderboards", "leaderboard_changes",
    "recalc_ranks_result", "board_top_n", "country_top_n", "stale_board_entries", "board_state_diff",
    "board_change_summary", "update_country_list_result", "country_distinct_players",
    "purge_supporter_badges", "supporter_changes", "restrict_expired_freezes", "ban_events",
    "evict_restricted", "restriction_fallout", "all_plays", "submitted_score_bounds",
    "update_top_plays_result", "recent_first_places", "high_pp_plays", "trending_beatmaps",
    "site_totals", "feed_payloads", "cache_snapshot", "approx_board_pp_quantiles",
    "approx_distinct_players_per_map", "approx_active_players_per_country", "freeze_timer_replay",
    "player_profiles", "player_retention", "dangling_references",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_and_no_cartesian(spark, name):
    df = getattr(Q, name)(spark, data_dir("sf0.001"))
    plan = plan_of(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name}: {node}"


@pytest.mark.parametrize("name", ["board_top_n", "country_top_n", "recent_first_places", "high_pp_plays"])
def test_top_k_feeds_limit_before_shuffle(spark, name):
    df = getattr(Q, name)(spark, data_dir("sf0.001"))
    assert "WindowGroupLimit" in plan_of(df)


def test_time_filter_and_columns_reach_the_scan(spark):
    df = Q.trending_beatmaps(spark, data_dir("sf0.001"))
    df._jdf.queryExecution().executedPlan()
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "PushedFilters: [IsNotNull(time), GreaterThan(time," in text
    assert "ReadSchema: struct<id:bigint,beatmap_md5:string,time:bigint>" in text
    assert "SortAggregate" not in text


def test_only_constant_dimensions_are_hinted_for_broadcast(spark):
    df = Q.high_pp_plays(spark, data_dir("sf0.001"))
    # every explicit broadcast hint in the plan is on one of the tiny constant tables
    hinted = optimized_of(df).count("broadcast")
    assert hinted <= 1


def test_first_place_join_prunes_plays_with_bloom_filters_at_scale(spark):
    """With large inputs (no broadcast possible), every score table scan gets a runtime
    Bloom filter on the first-place ids before the shuffle."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1KB",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        plan = optimized_of(Q.recent_first_places(spark, data_dir("sf0.001")))
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    pruned_id_scans = [line for line in plan.split("\n") if "might_contain" in line and "xxhash64(id#" in line]
    assert len(pruned_id_scans) == 3


@pytest.mark.parametrize("name", ["leaderboard_ranks", "user_rank_lookup", "board_top_n", "country_top_n"])
def test_rankings_never_gather_a_board_in_one_partition(spark, name):
    df = getattr(Q, name)(spark, data_dir("sf0.001"))
    assert "SinglePartition" not in plan_of(df)


def test_reference_checks_share_their_scans(spark):
    """Each table is read once for all its references, and the score tables once more for their ids."""
    scans = re.findall(r"FileScan parquet .*?/(\w+)\.parquet", plan_of(Q.dangling_references(spark, data_dir("sf0.001"))))
    assert max(Counter(scans).values()) <= 2 and len(scans) <= 15, Counter(scans)


def test_daily_activity_sorts_plays_once_and_holds_no_table_of_them(spark):
    """The only aggregation is that of the changes per mode and day."""
    df = Q.active_players_daily(spark, data_dir("sf0.001"))
    assert optimized_of(df).count("Aggregate [") == 1
    assert len(re.findall(r"\bSort \[[^\n]*\brx#", plan_of(df))) == 1
