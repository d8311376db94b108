"""Structured Streaming versions of the refresh jobs.

Source tables are read as streams of appended files; tables that only
describe the world (accounts, levels) are read as static tables and joined
to each micro-batch. Every stream runs with ``availableNow`` until the
input present at start is consumed, and keeps its progress in a checkpoint,
so stopping and restarting neither loses nor repeats rows:

* append outputs go to a file sink, which commits each micro-batch
  exactly once through its own log;
* running aggregates (complete mode) are rewritten whole by
  ``foreachBatch``, which is idempotent when a batch is replayed;
* feeds keep only the newest rows: ``foreachBatch`` writes version ``n``
  from version ``n - 1`` plus the batch, so a replayed batch rewrites the
  same version;
* side effects with ids (audit rows) are written per batch id, and their
  ids continue from the high-water mark the previous batch left, so a
  replayed batch gets the same ids.

No stream uses a watermark: late rows may be arbitrarily old and must still
count. De-duplication state therefore grows with the number of distinct keys;
it is kept in the RocksDB state store, partitioned by key across tasks. The
first-place feed needs none: it stores first places and the newest plays as tables.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankforge import config as C
from rankforge.functions import columns as X
from rankforge.operators import accounts, feeds, leaderboards as lb, stats
from rankforge.operators.plays import PLAY_COLUMNS
from rankforge.plans import storage as S
from rankforge.plans.queries import DEFAULT_AS_OF
from rankforge.plans.refresh import audit_high_water as refresh_high_water
from rankforge.plans.runs import dataset_folder
from rankforge.sources.schemas import SCHEMAS
from rankforge.sources.tables import Tables, table_path

FILES_PER_TRIGGER = 64


def read_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` as a stream of its files (a folder, or one ``name.parquet`` file)."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", FILES_PER_TRIGGER)
    path = table_path(root, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def play_streams(spark: SparkSession, root: str, columns: list[str] | None = None,
                 where: Callable[[DataFrame], object] | None = None) -> DataFrame:
    """The three score tables as one stream tagged with ``rx`` (not de-duplicated)."""
    cols = columns or PLAY_COLUMNS
    parts = []
    for rx, table, _, _ in C.VARIANTS:
        df = read_stream(spark, root, table)
        if where is not None:
            df = df.filter(where(df))
        parts.append(df.select(F.lit(rx).cast("int").alias("rx"), *cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _folder(spark: SparkSession, root: str, job: str) -> str:
    return dataset_folder(spark, root, f"streams/{job}")


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _append(df: DataFrame, folder: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Run ``df`` into a Parquet file sink (exactly once) and read the result."""
    out = os.path.join(folder, name)
    writer = df.writeStream.format("parquet").option("path", out).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    _run(writer, os.path.join(folder, "checkpoints", name))
    return df.sparkSession.read.schema(df.schema).parquet(out)


def _complete(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Run an aggregating stream, rewriting its whole result each micro-batch."""
    out = os.path.join(folder, name)

    def write(batch: DataFrame, batch_id: int) -> None:
        S.write_table(batch, out)

    _run(df.writeStream.outputMode("complete").foreachBatch(write), os.path.join(folder, "checkpoints", name))
    return df.sparkSession.read.parquet(out)


def _previous(spark: SparkSession, path: str) -> DataFrame:
    """What the batch before stored; starting anew without it would lose its rows."""
    if not S.table_complete(spark, path):
        raise RuntimeError(f"the state of the previous batch is missing: {path}")
    return spark.read.parquet(path)


def _latest_version(spark: SparkSession, folder: str) -> str | None:
    versions = [
        d for d in S.list_dirs(spark, folder)
        if d.startswith("v=") and S.table_complete(spark, os.path.join(folder, d))
    ]
    if not versions:
        return None
    return os.path.join(folder, max(versions, key=lambda d: int(d[2:])))


def _top_k_state(df: DataFrame, folder: str, name: str, merge: Callable[[DataFrame], DataFrame],
                 empty: DataFrame) -> DataFrame:
    """Keep a bounded feed current: version n = merge(version n-1 + batch n)."""
    spark = df.sparkSession
    state = os.path.join(folder, name)

    def write(batch: DataFrame, batch_id: int) -> None:
        prev_path = os.path.join(state, f"v={batch_id - 1}")
        prev = _previous(spark, prev_path) if batch_id else empty
        S.write_table(merge(prev.unionByName(batch)), os.path.join(state, f"v={batch_id}"))

    _run(df.writeStream.outputMode("append").foreachBatch(write), os.path.join(folder, "checkpoints", name))
    latest = _latest_version(spark, state)
    return spark.read.parquet(latest) if latest else empty


def _feed_rank(df: DataFrame, order: list, key_cols: list[str], k: int = C.FEED_LENGTH) -> DataFrame:
    w = Window.partitionBy("combined_mode").orderBy(*order)
    return (
        df.dropDuplicates(key_cols)
        .drop("position")
        .withColumn("position", F.row_number().over(w).cast("int"))
        .filter(F.col("position") <= k)
    )


# Queries


def stream_dedup_plays(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the three score tables into one play table, each (rx, id) once.

    The table is partitioned by variant, so readers of one variant skip the
    other variants' files.
    """
    plays = play_streams(spark, root).dropDuplicates(["rx", "id"])
    stored = _append(plays, _folder(spark, root, "dedup_plays"), "plays", partition_by=["rx"])
    return stored.select(F.col("rx").cast("int").alias("rx"), *PLAY_COLUMNS)


def stream_play_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running per-variant submission counters: distinct ids and highest id bound."""
    ids = play_streams(spark, root, ["id"]).dropDuplicates(["rx", "id"])
    per_rx = ids.groupBy("rx").agg(F.count(F.lit(1)).alias("plays"), F.max("id").alias("max_id"))
    counts = _complete(per_rx, _folder(spark, root, "play_counts"), "counts")
    variants = F.broadcast(C.variants_df(spark))
    return variants.join(counts, "rx", "left").select(
        "score_table",
        F.coalesce(F.col("plays"), F.lit(0).cast("bigint")).alias("plays"),
        F.coalesce(F.col("max_id") + F.lit(1).cast("bigint") - F.col("id_offset"), F.lit(0).cast("bigint")).alias(
            "id_bound"
        ),
    )


def stream_trending_beatmaps(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """The week's most played listed levels, maintained as plays stream in."""
    t = Tables(spark, root)
    week = play_streams(
        spark, root, ["id", "beatmap_md5"], where=lambda df: X.since(df["time"], as_of, C.WEEK)
    ).dropDuplicates(["rx", "id"])
    per_hash = week.groupBy("beatmap_md5").agg(F.count(F.lit(1)).alias("play_count"))
    counts = _complete(per_hash, _folder(spark, root, f"trending/{as_of}"), "per_hash")
    maps = feeds.listed_maps(t.beatmaps)
    joined = counts.join(maps, "beatmap_md5", "inner")
    w = Window.orderBy(F.col("play_count").desc(), F.col("beatmap_id").asc())
    return (
        joined.withColumn("position", F.row_number().over(w).cast("int"))
        .filter(F.col("position") <= C.FEED_LENGTH)
        .select(*feeds.TRENDING_COLUMNS)
    )


def stream_high_pp_feed(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Per-mode feed of the newest high-pp plays of the last day, kept current."""
    t = Tables(spark, root)
    min_threshold = min(m[5] for m in C.MODES)
    recent = play_streams(
        spark, root,
        ["id", "userid", "beatmap_md5", "play_mode", "pp", "time", "mods", "accuracy"],
        where=lambda df: (df["completed"] == C.COMPLETED_COUNTED)
        & X.since(df["time"], as_of, C.DAY)
        & (df["pp"] >= min_threshold),
    )
    modes = F.broadcast(C.modes_df(spark).select(
        "combined_mode", F.col("rx").alias("_mrx"), F.col("play_mode").alias("_mpm"), "pp_threshold"
    ))
    players = t.users.filter(X.is_public("privileges")).select(F.col("id").alias("_uid"), "username", "country")
    maps = feeds.listed_maps(t.beatmaps).withColumnRenamed("beatmap_md5", "_md5")
    rows = (
        recent.join(modes, (F.col("rx") == F.col("_mrx")) & (F.col("play_mode") == F.col("_mpm")), "inner")
        .filter(F.col("pp") >= F.col("pp_threshold"))
        .join(players, F.col("userid") == F.col("_uid"), "inner")
        .join(maps, F.col("beatmap_md5") == F.col("_md5"), "inner")
        .select(F.lit(0).cast("int").alias("position"), *[c for c in feeds.HIGH_PP_COLUMNS if c != "position"])
        .withColumn("pp", X.round_half_even("pp"))
    )
    empty = spark.createDataFrame([], rows.schema)

    def merge(df: DataFrame) -> DataFrame:
        order = [F.col("time").desc(), F.col("id").desc(), F.col("beatmap_id").asc()]
        return _feed_rank(df, order, ["combined_mode", "id", "beatmap_id"])

    feed = _top_k_state(rows, _folder(spark, root, f"high_pp/{as_of}"), "feed", merge, empty)
    return feed.select(*feeds.HIGH_PP_COLUMNS)


#: Plays are kept while they may be among this many newest first places of a mode. More than the
#: feed shows, so that it stays full when accounts or levels in it go.
FIRST_PLACE_RESERVE = 10 * C.FEED_LENGTH


def stream_first_place_feed(spark: SparkSession, root: str) -> DataFrame:
    """Per-mode feed of the newest first places; a first place joins a play arriving later, or earlier.

    One stream stores the first places, the next goes through the plays. Once
    every mode of a variant has enough first places, an older play of that variant
    can no longer enter the feed, whichever first place may still arrive for it.
    So only the newest plays are kept, and no play waits in a state store.
    """
    t = Tables(spark, root)
    folder = _folder(spark, root, "first_places")
    firsts = _append(read_stream(spark, root, "scores_first"), folder, "firsts")
    stream = play_streams(spark, root, feeds.FIRST_PLACE_PLAY)
    kept = os.path.join(folder, "newest_plays")
    empty = spark.createDataFrame([], stream.schema)

    def write(batch: DataFrame, batch_id: int) -> None:
        before = _previous(spark, os.path.join(kept, f"v={batch_id - 1}")) if batch_id else empty
        plays = before.unionByName(batch)
        newest = feeds.newest_first_places(firsts, plays, t.users, t.beatmaps, FIRST_PLACE_RESERVE)
        last = newest.filter(F.col("position") == FIRST_PLACE_RESERVE).select("combined_mode", "score_time")
        # NULL, and so no limit, for a variant with a mode that has fewer.
        oldest = C.modes_df(spark).join(last, "combined_mode", "left").groupBy(F.col("rx").alias("_rx")).agg(
            F.when(F.count("score_time") == F.count(F.lit(1)), F.min("score_time")).alias("oldest")
        )
        may_enter = F.coalesce(F.col("time") >= F.col("oldest"), F.lit(True))
        S.write_table(
            plays.join(F.broadcast(oldest), F.col("rx") == F.col("_rx")).filter(may_enter).select(*stream.columns),
            os.path.join(kept, f"v={batch_id}"),
        )

    _run(stream.writeStream.outputMode("append").foreachBatch(write), os.path.join(folder, "checkpoints", "newest_plays"))
    latest = _latest_version(spark, kept)
    plays = spark.read.parquet(latest) if latest else empty
    return feeds.name_first_places(feeds.newest_first_places(firsts, plays, t.users, t.beatmaps), t.users, t.beatmaps)


#: Changes are merged into the stored boards once they reach this share of them, or this many batches.
MERGE_SHARE, MERGE_BATCHES = 0.25, 100


def stream_leaderboard_updates(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Apply board changes as statistics rows stream in; store and return the board state.

    The latest row of a player and mode counts: that of the latest micro-batch,
    and within one the row with the latest pp award. Each batch stores only its own changes.
    Readers see the stored boards with the changes since; these are merged into
    the boards only when they have become many, so the work of a start follows
    the number of new rows, not that of all rows ever seen.
    """
    t = Tables(spark, root)
    folder = _folder(spark, root, f"leaderboards/{as_of}")
    changes_folder, boards_folder = os.path.join(folder, "changes"), os.path.join(folder, "boards")

    def write(batch: DataFrame, batch_id: int) -> None:
        row = F.struct("latest_pp_awarded", "pp")
        newest = batch.groupBy("user_id", "mode").agg(F.max(row).alias("row")).select("user_id", "mode", "row.*")
        changes = lb.leaderboard_changes(lb.rank_eligibility(t.users, newest, as_of))
        S.write_table(changes.withColumn("batch", F.lit(batch_id)), os.path.join(changes_folder, str(batch_id)))

    stream = read_stream(spark, root, "user_stats")
    _run(stream.writeStream.outputMode("append").foreachBatch(write), os.path.join(folder, "checkpoints", "changes"))

    # A folder of boards is named for the last batch merged into it.
    merged = [int(d) for d in S.list_dirs(spark, boards_folder) if S.table_complete(spark, os.path.join(boards_folder, d))]
    last = max(merged, default=-1)
    boards = spark.read.parquet(os.path.join(boards_folder, str(last))) if merged else t.board_entries
    newer = sorted(int(d) for d in S.list_dirs(spark, changes_folder) if int(d) > last)
    if not newer:
        return boards
    changes = spark.read.parquet(*(os.path.join(changes_folder, str(n)) for n in newer))
    latest = changes.groupBy(*lb.BOARD_KEY).agg(F.max(F.struct("batch", "pp", "op")).alias("row")).select(*lb.BOARD_KEY, "row.pp", "row.op")
    state = lb.merge_leaderboards(boards, latest)
    if merged and len(newer) <= MERGE_BATCHES and changes.count() <= MERGE_SHARE * boards.count():
        return state
    target = os.path.join(boards_folder, str(newer[-1]))
    S.write_table(state, target)
    return spark.read.parquet(target)


def stream_country_activity(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Country list maintained as statistics rows stream in; replaced whole each batch."""
    t = Tables(spark, root)
    counts = stats.country_activity(t.users, read_stream(spark, root, "user_stats"), as_of)
    return _complete(counts, _folder(spark, root, f"country_activity/{as_of}"), "country_list")


def stream_new_registrations(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Public accounts registered in the last day, and all public accounts, each id once."""
    users = read_stream(spark, root, "users").filter(X.is_public("privileges")).dropDuplicates(["id"])
    totals = users.groupBy().agg(
        F.count_if(X.since("register_datetime", as_of, C.DAY)).cast("bigint").alias("cnt"),
        F.count(F.lit(1)).cast("bigint").alias("registered_users"),
    )
    out = _complete(totals, _folder(spark, root, f"new_registrations/{as_of}"), "totals")
    return spark.range(1).select(
        F.coalesce(out.select("cnt").scalar(), F.lit(0).cast("bigint")).alias("cnt"),
        F.coalesce(out.select("registered_users").scalar(), F.lit(0).cast("bigint")).alias("registered_users"),
    )


def stream_freeze_restrictions(spark: SparkSession, root: str, as_of: int = DEFAULT_AS_OF,
                               actor: str = C.DEFAULT_ACTOR) -> DataFrame:
    """Restrict accounts as their rows stream in, with audit rows, events and evictions once each.

    Each micro-batch writes its restricted accounts, audit rows, events and
    updated account rows under its batch id. Audit ids continue after the
    stored log and the high-water mark of the previous batch, so a replayed
    batch gets the same ids and overwrites its own rows. Evictions are applied to
    the stored boards once the stream has caught up.
    """
    t = Tables(spark, root)
    folder = _folder(spark, root, f"freeze/{as_of}")

    def out(kind: str, batch_id: int) -> str:
        return os.path.join(folder, kind, f"batch={batch_id}")

    def prior_ids(batch_id: int) -> DataFrame:
        """Source log ids plus the high-water mark left by the previous batch."""
        ids = t.admin_logs.select("id")
        previous = out("high_water", batch_id - 1)
        if batch_id:
            ids = ids.unionByName(_previous(spark, previous).select("id"))
        return ids

    def write(batch: DataFrame, batch_id: int) -> None:
        S.write_table(accounts.restrictions(batch, as_of), out("restricted", batch_id))
        prior = prior_ids(batch_id)
        S.write_table(accounts.freeze_audit_log(batch, prior, as_of, actor), out("audit", batch_id))
        audit = spark.read.parquet(out("audit", batch_id))
        S.write_table(refresh_high_water(prior, audit), out("high_water", batch_id))
        S.write_table(accounts.ban_events(batch, as_of), out("events", batch_id))
        S.write_table(accounts.restrict_expired_freezes(batch, as_of), out("users", batch_id))

    stream = read_stream(spark, root, "users")
    _run(stream.writeStream.outputMode("append").foreachBatch(write), os.path.join(folder, "checkpoints", "users"))

    restricted_path = os.path.join(folder, "restricted")
    if not S.list_dirs(spark, restricted_path):
        return accounts.restrictions(t.users.limit(0), as_of)
    restricted = spark.read.parquet(restricted_path).drop("batch")
    due = restricted.select(F.col("user_id").alias("id"), "country")
    S.write_table(accounts.evict_accounts(t.board_entries, due), os.path.join(folder, "boards"))
    return restricted.select("user_id", "username", "country", "old_privileges", "new_privileges")
