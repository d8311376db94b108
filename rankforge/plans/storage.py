"""Where jobs keep their state, and how they write it safely.

State lives under a shared folder that every executor can reach. It is
taken from the session: ``rankforge.state.dir`` if set, else a folder of the
application inside the session's checkpoint folder (``spark.checkpoint.dir``).
Nothing here falls back to a machine-local temporary folder.

Writes follow one rule: a folder becomes visible to readers only once it is
complete. A table that is replaced keeps a folder per version
(:func:`replace_table`). A table gets a ``_COMMITTED`` marker after its files (Spark's own
``_SUCCESS`` file can be switched off) and a run folder a ``_COMPLETE`` marker
written last. Readers ignore folders without their marker.
"""

from __future__ import annotations

import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

STATE_DIR_CONF = "rankforge.state.dir"
COMPLETE_MARKER = "_COMPLETE"
TABLE_MARKER = "_COMMITTED"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's reliable checkpoint folder, if one is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    return None


def state_root(spark: SparkSession) -> str:
    """Root folder of stored state; raises when the session names none.

    Set ``rankforge.state.dir`` to keep state across applications (the
    periodic refresh reads the previous run's boards and accounts from
    there). Without it, state lives in a folder of this application inside
    the checkpoint folder, so separate applications never see each other's
    runs.
    """
    explicit = spark.conf.get(STATE_DIR_CONF, None)
    if explicit:
        return explicit
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return os.path.join(base, "rankforge", f"app-{spark.sparkContext.applicationId}")
    raise RuntimeError(
        f"no state folder: set {STATE_DIR_CONF} or spark.checkpoint.dir to a shared folder"
    )


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    Used where later steps must all see one fixed copy of a result whose
    recomputation is not guaranteed to be identical.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark) is None:
        raise RuntimeError("spark.checkpoint.dir is not set")
    # Persist first: writing the checkpoint then reads the persisted blocks
    # instead of computing the input a second time.
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist(blocking=False)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small marker file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


class WorkTables:
    """Intermediate tables of one job, in a new folder of their own.

    Several steps read such a table, and each can be dropped after its last reader.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = os.path.join(state_root(spark), purpose, uuid.uuid4().hex)

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        path = os.path.join(self.folder, name)
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables this object stored."""
        jvm = self.spark.sparkContext._jvm
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(os.path.join(self.folder, name))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet, replacing any earlier, possibly partial, copy."""
    df.write.mode("overwrite").parquet(path)
    touch(df.sparkSession, os.path.join(path, TABLE_MARKER))


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest committed version of the table at ``path``, if there is one."""
    for number in sorted(_versions(spark, path), reverse=True):
        folder = os.path.join(path, f"v{number}")
        if table_complete(spark, folder):
            return folder
    return None


def _versions(spark: SparkSession, path: str) -> list[int]:
    return [int(name[1:]) for name in list_dirs(spark, path) if name[:1] == "v" and name[1:].isdigit()]


def replace_table(df: DataFrame, path: str) -> str:
    """Write ``df`` as the next version of the table at ``path``; returns the version's folder.

    Readers see the version before it until the new one's marker exists, so a
    crash never leaves them without a table, and ``df`` may read that version.
    Earlier versions stay. Only one writer may replace a table at a time.
    """
    spark = df.sparkSession
    folder = os.path.join(path, f"v{max(_versions(spark, path), default=0) + 1}")
    write_table(df, folder)
    return folder


def table_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table folder was fully committed."""
    return exists(spark, os.path.join(path, TABLE_MARKER))
