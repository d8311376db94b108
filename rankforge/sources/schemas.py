"""Declared column types of every source and state table."""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "STRING": T.StringType(),
}


def _struct(spec: str) -> T.StructType:
    """StructType from ``"name TYPE, ..."``; works before any session exists."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


SCORE_COLUMNS = (
    "id BIGINT, userid BIGINT, beatmap_md5 STRING, play_mode INT, completed INT, "
    "pp DOUBLE, time BIGINT, mods INT, accuracy DOUBLE"
)

SCHEMAS: dict[str, T.StructType] = {
    "users": _struct(
        "id BIGINT, username STRING, country STRING, privileges BIGINT, whitelist INT, "
        "donor_expire BIGINT, can_custom_badge INT, frozen BIGINT, ban_datetime BIGINT, "
        "register_datetime BIGINT, latest_activity BIGINT"
    ),
    "user_stats": _struct(
        "user_id BIGINT, mode INT, pp BIGINT, latest_pp_awarded BIGINT, playtime BIGINT"
    ),
    "beatmaps": _struct(
        "beatmap_id BIGINT, beatmapset_id BIGINT, beatmap_md5 STRING, song_name STRING, ranked INT"
    ),
    "scores": _struct(SCORE_COLUMNS),
    "scores_relax": _struct(SCORE_COLUMNS),
    "scores_ap": _struct(SCORE_COLUMNS),
    "scores_first": _struct("scoreid BIGINT, userid BIGINT, beatmap_md5 STRING, rx INT, mode INT"),
    "user_badges": _struct("user BIGINT, badge INT"),
    "board_entries": _struct(
        "board STRING, mode_name STRING, country STRING, user_id BIGINT, pp BIGINT"
    ),
    "table_counters": _struct("table_schema STRING, table_name STRING, auto_increment BIGINT"),
    "admin_logs": _struct("id BIGINT, userid BIGINT, text STRING, datetime BIGINT, through STRING"),
    "user_stats_history": _struct(
        "user_id BIGINT, mode INT, pp BIGINT, latest_pp_awarded BIGINT, taken_at BIGINT"
    ),
}

# Columns that identify a row; a row with any of them NULL cannot be used.
KEY_COLUMNS: dict[str, tuple[str, ...]] = {
    "users": ("id",),
    "user_stats": ("user_id", "mode"),
    "beatmaps": ("beatmap_id", "beatmap_md5"),
    "scores": ("id", "userid", "beatmap_md5"),
    "scores_relax": ("id", "userid", "beatmap_md5"),
    "scores_ap": ("id", "userid", "beatmap_md5"),
    "scores_first": ("scoreid", "rx", "mode"),
    "user_badges": ("user", "badge"),
    "board_entries": ("board", "mode_name", "user_id"),
    "table_counters": ("table_schema", "table_name"),
    "admin_logs": ("id",),
}

# Tables every refresh reads; the history is only for reports on the past.
SOURCE_TABLES = tuple(KEY_COLUMNS)
