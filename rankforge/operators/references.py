"""Rows that point at accounts, levels or scores that no longer exist."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankforge import config as C

#: Columns that name an account, and those that name a level by its hash.
ACCOUNT_COLUMNS = [
    ("user_stats", "user_id"), ("user_stats_history", "user_id"), ("board_entries", "user_id"), ("scores", "userid"),
    ("scores_relax", "userid"), ("scores_ap", "userid"), ("scores_first", "userid"), ("admin_logs", "userid"),
    ("user_badges", "user"),
]
LEVEL_COLUMNS = [(table, "beatmap_md5") for table in (*C.SCORE_TABLES, "scores_first")]
SCORE_COLUMN = ("scores_first", "scoreid")


def _counted_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """How often each value stands in each pointing column: account, level, table_name, column_name, n."""
    columns: dict[str, list] = {}
    for kind, pointing in (("account", ACCOUNT_COLUMNS), ("level", LEVEL_COLUMNS)):
        for table, column in pointing:
            account = F.col(column) if kind == "account" else F.lit(None).cast("bigint")
            level = F.col(column) if kind == "level" else F.lit(None).cast("string")
            columns.setdefault(table, []).append(F.struct(
                F.lit(kind).alias("kind"), account.alias("account"), level.alias("level"),
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            ))
    # One scan per table, whatever the number of its columns.
    parts = [tables[table].select(F.inline(F.array(*found))) for table, found in columns.items()]
    every = reduce(DataFrame.unionByName, parts)
    return every.groupBy(*every.columns).agg(F.count(F.lit(1)).alias("n"))


def dangling_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per pointing column: its rows, those whose value has no match, and the distinct values among them.

    ``tables`` maps names to DataFrames. All columns that name accounts or
    levels are counted per value in one aggregation, which starts in every task,
    and looked up together. First places are looked up by score id in the
    table of their variant; an unknown variant has no match. NULL has no match
    either. Every column gives a row, also for an empty table.
    """
    values = _counted_values(tables)
    no_level, no_account = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    existing = tables["users"].select(F.lit("account"), "id", no_level).union(
        tables["beatmaps"].select(F.lit("level"), no_account, "beatmap_md5")
    ).distinct().toDF("_kind", "_account", "_level").where("_account IS NOT NULL OR _level IS NOT NULL")
    by_value = values.join(existing, (F.col("kind") == F.col("_kind")) & F.col("account").eqNullSafe(F.col("_account"))
                           & F.col("level").eqNullSafe(F.col("_level")), "left").withColumn("found", F.col("_kind").isNotNull())

    firsts = tables["scores_first"].groupBy("rx", "scoreid").agg(F.count(F.lit(1)).alias("n"))
    ids = reduce(DataFrame.unionByName, [
        tables[table].select(F.lit(rx).cast("int").alias("_rx"), F.col("id").alias("_id")) for rx, table, _, _ in C.VARIANTS
    ])
    # The few score ids wanted filter the large tables before their shuffle.
    matched = firsts.join(ids, (F.col("rx") == F.col("_rx")) & (F.col("scoreid") == F.col("_id")), "left").groupBy(
        "rx", "scoreid", "n"
    ).agg(F.max(F.col("_id").isNotNull()).alias("found"))
    by_score = matched.select(
        F.lit(SCORE_COLUMN[0]).alias("table_name"), F.lit(SCORE_COLUMN[1]).alias("column_name"), "n", "found"
    )
    looked_up = reduce(DataFrame.unionByName, [
        part.select("table_name", "column_name", "n", F.coalesce("found", F.lit(False)).alias("found"))
        for part in (by_value, by_score)
    ])
    counts = looked_up.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(~F.col("found"), F.col("n"))).alias("dangling"),
        F.count_if(~F.col("found")).alias("values"),
    )
    names = ", ".join(f"('{t}', '{c}')" for t, c in [*ACCOUNT_COLUMNS, *LEVEL_COLUMNS, SCORE_COLUMN])
    every = values.sparkSession.sql(f"SELECT * FROM VALUES {names} AS t(table_name, column_name)")
    zero = F.lit(0).cast("bigint")
    return every.join(counts, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", F.coalesce("rows", zero).alias("row_count"),
        F.coalesce("dangling", zero).alias("dangling_rows"), F.coalesce("values", zero).alias("dangling_values"),
    )
