"""Game constants shared by every job.

The modes and variants are small, fixed dimension tables. Jobs join them as
broadcast DataFrames instead of looping over them in Python, so one Spark
plan covers every board, mode and variant at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Privilege bits of users.privileges.
PRIV_PUBLIC = 1
PRIV_NORMAL = 2
PRIV_DONOR = 4
PRIV_PREMIUM = 8388608
PRIV_SUPPORTER = PRIV_DONOR | PRIV_PREMIUM

# Supporter badge ids, removed when the supporter time runs out.
SUPPORTER_BADGES = (36, 59)

# users.frozen values that are not a deadline: 0 = not frozen, 1 = frozen
# without a timer.
FROZEN_NONE = 0
FROZEN_NO_TIMER = 1

# Completion codes of a play that counts and of one that did until a better one came, and beatmap ranked statuses.
COMPLETED_COUNTED = 3
COMPLETED_SUPERSEDED = 2
RANKED = 2
APPROVED = 3
LISTED_STATUSES = (RANKED, APPROVED)

# Country code of an unknown country.
UNKNOWN_COUNTRY = "xx"

# Time windows in seconds.
ACTIVITY_WINDOW = 60 * 24 * 60 * 60  # 60 days
DAY = 24 * 60 * 60
WEEK = 7 * DAY
YEAR = 365 * DAY
RUN_INTERVAL = 30 * 60  # the refresh runs every half hour

# Feed length of the homepage feeds and the trending list.
FEED_LENGTH = 10

# Message of the audit row and staff notice for an applied freeze timer.
FREEZE_MESSAGE = "has been automatically restricted due to a pending freeze."

# Default actor recorded on audit rows written by the refresh.
DEFAULT_ACTOR = "freeze-timer"

# Default cache key prefixes: B for board counters, S for site caches.
DEFAULT_BOARD_PREFIX = "boards"
DEFAULT_SITE_PREFIX = "site"

# Default schema that holds the live score tables in the storage catalogue.
DEFAULT_LIVE_SCHEMA = "game"

# Listed combined modes: combined_mode = play_mode + 4 * rx.
# (combined_mode, rx, play_mode, board, mode_name, high-pp threshold)
MODES = [
    (0, 0, 0, "leaderboard", "std", 700),
    (1, 0, 1, "leaderboard", "taiko", 700),
    (2, 0, 2, "leaderboard", "ctb", 700),
    (3, 0, 3, "leaderboard", "mania", 600),
    (4, 1, 0, "relaxboard", "std", 1300),
    (5, 1, 1, "relaxboard", "taiko", 800),
    (6, 1, 2, "relaxboard", "ctb", 700),
    (8, 2, 0, "autoboard", "std", 500),
]

MODES_SCHEMA = T.StructType(
    [
        T.StructField("combined_mode", T.IntegerType(), False),
        T.StructField("rx", T.IntegerType(), False),
        T.StructField("play_mode", T.IntegerType(), False),
        T.StructField("board", T.StringType(), False),
        T.StructField("mode_name", T.StringType(), False),
        T.StructField("pp_threshold", T.IntegerType(), False),
    ]
)

# Score variants: (rx, score table, whitelist bit, first id the table issues)
VARIANTS = [
    (0, "scores", 1, 500000000),
    (1, "scores_relax", 2, 0),
    (2, "scores_ap", 2, 6148914691236517204),
]

VARIANTS_SCHEMA = T.StructType(
    [
        T.StructField("rx", T.IntegerType(), False),
        T.StructField("score_table", T.StringType(), False),
        T.StructField("whitelist_bit", T.IntegerType(), False),
        T.StructField("id_offset", T.LongType(), False),
    ]
)

SCORE_TABLES = tuple(v[1] for v in VARIANTS)


def _literal(value) -> str:
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return str(value)


def _inline_table(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A constant table as an inline relation.

    Spark plans it as a local table scan, so joining or broadcasting it needs
    no job of its own (unlike a table built from a parallelised list).
    """
    values = ", ".join("(" + ", ".join(_literal(v) for v in row) + ")" for row in rows)
    names = ", ".join(f.name for f in schema.fields)
    df = spark.sql(f"SELECT * FROM VALUES {values} AS t({names})")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def modes_df(spark: SparkSession) -> DataFrame:
    """The eight listed combined modes as a tiny dimension table."""
    return _inline_table(spark, MODES, MODES_SCHEMA)


def variants_df(spark: SparkSession) -> DataFrame:
    """The three score variants as a tiny dimension table."""
    return _inline_table(spark, VARIANTS, VARIANTS_SCHEMA)
