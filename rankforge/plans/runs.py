"""Run folders: the stored outputs of one refresh at one as-of time.

Layout under a state folder::

    runs/T=<as_of>/<table>/v1/  one Parquet table per output, with _COMMITTED
    runs/T=<as_of>/_COMPLETE    written last: the run is visible

A run only reads state from complete runs strictly before its own time, so
its own partial output never feeds back into it. An interrupted run is
resumed by running it again: every output whose table was committed is read
back instead of recomputed, and every other output is written as a new version,
so appended rows (audit log, events) are never duplicated.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from rankforge.plans import storage as S

RUN_PREFIX = "T="


def dataset_folder(spark: SparkSession, source_dir: str, purpose: str) -> str:
    """State folder of one purpose for one source folder, under the state root."""
    tag = hashlib.sha1(os.path.abspath(source_dir).encode("utf-8")).hexdigest()[:12]
    return os.path.join(S.state_root(spark), purpose, tag)


class RunStore:
    """Outputs of one run at ``as_of`` inside ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str, as_of: int):
        self.spark = spark
        self.state_dir = state_dir
        self.as_of = int(as_of)
        self.folder = os.path.join(state_dir, "runs", f"{RUN_PREFIX}{self.as_of}")

    def path(self, name: str) -> str:
        return os.path.join(self.folder, name)

    def version(self, name: str) -> str | None:
        """Folder that holds output ``name`` at present."""
        return S.current_version(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        return self.version(name) is not None

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write output ``name``, in place of any earlier copy, and return it read back (schema known, not inferred)."""
        return self.spark.read.schema(df.schema).parquet(S.replace_table(df, self.path(name)))

    def load(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.version(name) or self.path(name))

    def save_once(self, name: str, compute) -> DataFrame:
        """Read output ``name`` if a committed copy exists, else compute and save it."""
        if self.has(name):
            return self.load(name)
        return self.save(name, compute())

    def is_complete(self) -> bool:
        return S.exists(self.spark, os.path.join(self.folder, S.COMPLETE_MARKER))

    def mark_complete(self) -> None:
        S.touch(self.spark, os.path.join(self.folder, S.COMPLETE_MARKER), str(self.as_of))

    def latest_complete_run(self) -> "RunStore | None":
        """The newest complete run strictly before this one; older folders are not looked at."""
        names = S.list_dirs(self.spark, os.path.join(self.state_dir, "runs"))
        times = (n.removeprefix(RUN_PREFIX) for n in names if n.startswith(RUN_PREFIX))
        for t in sorted((int(t) for t in times if t.isdigit()), reverse=True):
            if t < self.as_of:
                store = RunStore(self.spark, self.state_dir, t)
                if store.is_complete():
                    return store
        return None
