"""Site statistics: country list, submission counters and homepage totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankforge import config as C
from rankforge.functions import columns as X
from rankforge.operators.plays import plays


def _active_public(users: DataFrame, user_stats: DataFrame, as_of: int) -> DataFrame:
    """(user, statistics row) pairs of public players active in the window,
    with their listable upper-cased country."""
    accounts = users.select(
        F.col("id"), X.list_country("country").alias("list_country"), "privileges"
    ).filter(F.col("list_country").isNotNull() & X.is_public("privileges"))
    active = user_stats.filter(X.is_active("latest_pp_awarded", as_of)).select("user_id")
    return accounts.join(active, accounts["id"] == active["user_id"], "inner")


def country_activity(users: DataFrame, user_stats: DataFrame, as_of: int,
                     distinct_users: bool = False) -> DataFrame:
    """Country list: active public (user, mode) pairs per upper-cased country.

    A player active in three modes counts three times; any mode counts.
    With ``distinct_users`` each player counts once instead.
    """
    if distinct_users:
        return country_distinct_players(users, user_stats, as_of).withColumnRenamed("players", "user_count")
    pairs = _active_public(users, user_stats, as_of)
    return pairs.groupBy(F.col("list_country").alias("country")).agg(
        F.count(F.lit(1)).alias("user_count")
    )


def _active_players(users: DataFrame, user_stats: DataFrame, as_of: int) -> DataFrame:
    accounts = users.select(
        F.col("id"), X.list_country("country").alias("country"), "privileges"
    ).filter(F.col("country").isNotNull() & X.is_public("privileges"))
    active = user_stats.filter(X.is_active("latest_pp_awarded", as_of)).select(
        F.col("user_id").alias("_uid")
    )
    return accounts.join(active, accounts["id"] == active["_uid"], "left_semi")


def country_distinct_players(users: DataFrame, user_stats: DataFrame, as_of: int) -> DataFrame:
    """Active public players per country, each player once however many modes."""
    return _active_players(users, user_stats, as_of).groupBy("country").agg(
        F.count(F.lit(1)).alias("players")
    )


def submitted_score_bounds(score_tables: Sequence[DataFrame]) -> DataFrame:
    """Per score table: highest stored id + 1 - the table's first id, and stored ids.

    This is a lower bound of the counter-based total, since deleted scores
    leave no id. Computed in exact 64-bit arithmetic.
    """
    spark = score_tables[0].sparkSession
    ids = plays(score_tables, [])
    per_rx = ids.groupBy("rx").agg(
        F.max("id").alias("_max"), F.count(F.lit(1)).alias("stored")
    )
    variants = F.broadcast(C.variants_df(spark))
    return variants.join(per_rx, "rx", "left").select(
        "score_table",
        F.coalesce(F.col("_max") + F.lit(1).cast("bigint") - F.col("id_offset"), F.lit(0).cast("bigint")).alias(
            "submitted"
        ),
        F.coalesce(F.col("stored"), F.lit(0).cast("bigint")).alias("stored"),
    )


def submitted_score_counts(table_counters: DataFrame, schema: str = C.DEFAULT_LIVE_SCHEMA) -> DataFrame:
    """Scores ever submitted per variant, from the catalogue's next-id counters.

    Fails (``raise_error``) when a score table has no counter in ``schema``
    or its counter is NULL, so nothing derived from it can be published.
    """
    spark = table_counters.sparkSession
    counters = (
        table_counters.filter(
            (F.col("table_schema") == schema) & F.col("table_name").isin(*C.SCORE_TABLES)
        )
        .groupBy(F.col("table_name").alias("score_table"))
        .agg(F.max("auto_increment").alias("_next"))
    )
    variants = F.broadcast(C.variants_df(spark))
    missing = F.raise_error(F.concat(F.lit("no submitted-score counter for "), F.col("score_table")))
    submitted = F.when(F.col("_next").isNull(), missing.cast("bigint")).otherwise(
        F.col("_next") - F.col("id_offset")
    )
    return (
        variants.join(counters, "score_table", "left")
        .select("score_table", submitted.alias("submitted"))
        .withColumn("value", F.col("submitted").cast("string"))
    )


def site_totals(users: DataFrame, beatmaps: DataFrame, user_stats: DataFrame, as_of: int) -> DataFrame:
    """The four homepage totals in one row.

    Each total is one aggregate; they are combined as scalar subqueries of a
    one-row frame, so no join of one-row results is needed.
    """
    spark = users.sparkSession
    public = X.is_public("privileges")
    # both account totals from one scan of the account table
    account_totals = users.select(
        F.struct(
            F.count_if(public).cast("bigint").alias("registered"),
            F.count_if(public & X.since("register_datetime", as_of, C.DAY)).cast("bigint").alias("new"),
        )
    ).scalar()
    ranked = beatmaps.select(F.count_if(F.col("ranked").isin(*C.LISTED_STATUSES)).cast("bigint")).scalar()
    years = total_playtime_years(user_stats, users).select("years").scalar()
    return spark.range(1).select(
        account_totals.getField("registered").alias("registered_users"),
        ranked.alias("ranked_beatmaps"),
        years.alias("total_playtime_years"),
        account_totals.getField("new").alias("new_registrations_24h"),
    )


def registered_users(users: DataFrame) -> DataFrame:
    """Number of public accounts."""
    return users.agg(F.count_if(X.is_public("privileges")).cast("bigint").alias("cnt"))


def ranked_beatmaps(beatmaps: DataFrame) -> DataFrame:
    """Number of ranked or approved levels (rows, not distinct hashes)."""
    return beatmaps.agg(F.count_if(F.col("ranked").isin(*C.LISTED_STATUSES)).cast("bigint").alias("cnt"))


def new_registrations(users: DataFrame, as_of: int) -> DataFrame:
    """Public accounts registered in the day before ``as_of`` (no upper bound)."""
    return users.agg(
        F.count_if(X.is_public("privileges") & X.since("register_datetime", as_of, C.DAY))
        .cast("bigint")
        .alias("cnt")
    )


def total_playtime_years(user_stats: DataFrame, users: DataFrame) -> DataFrame:
    """Play time of public accounts over all modes, in whole 365-day years."""
    public = users.filter(X.is_public("privileges")).select(F.col("id").alias("_uid"))
    played = user_stats.join(public, user_stats["user_id"] == public["_uid"], "left_semi")
    total = played.agg(F.coalesce(F.sum("playtime"), F.lit(0).cast("bigint")).alias("_total"))
    # integer division keeps exact 64-bit arithmetic (no trip through double)
    return total.select(F.expr(f"_total div {C.YEAR}").cast("bigint").alias("years"))
