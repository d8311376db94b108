"""Parquet tables whose versions share unchanged files.

Deleting a few rows from a very large table should not write all of it
again. A :class:`FileTable` is a list of Parquet files. A deletion writes
new files only in place of those that hold matching rows, and then a new list;
readers see the old list until the new one is complete.
"""

from __future__ import annotations

import os
import re
import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.plans import storage as S


class FileTable:
    """The table delivered at ``source``, with later versions under ``folder``.

    The file names are held by Spark's driver, as for any Parquet table.
    """

    def __init__(self, spark: SparkSession, source: str, folder: str):
        self.spark, self.source, self.folder = spark, source, folder
        self.schema = spark.read.parquet(source).schema

    def files(self) -> list[str]:
        listed = S.current_version(self.spark, os.path.join(self.folder, "files"))
        if listed is None:
            return _files(self.spark.read.parquet(self.source))
        return [row.path for row in self.spark.read.parquet(listed).collect()]

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*self.files())

    def delete(self, condition: Column) -> tuple[int, int]:
        """Delete the rows that meet ``condition``; returns how many were deleted and kept.

        NULL does not meet it. Other rows stay as stored, repeated ones included.
        """
        gone = F.coalesce(condition, F.lit(False))
        files = self.files()
        # One row per file; only the columns of the condition are read.
        counts = self.read().groupBy(F.col("_metadata.file_path").alias("path")).agg(
            F.count_if(gone).alias("deleted"), F.count_if(~gone).alias("kept")
        ).collect()
        touched = {_plain(row.path) for row in counts if row.deleted}
        if touched:
            part = os.path.join(self.folder, "data", uuid.uuid4().hex)
            self.spark.read.schema(self.schema).parquet(*sorted(touched)).where(~gone).write.parquet(part)
            files = [f for f in files if f not in touched] + _files(self.spark.read.parquet(part))
            listing = self.spark.createDataFrame([(f,) for f in files], "path string")
            S.replace_table(listing.coalesce(1), os.path.join(self.folder, "files"))
        return sum(row.deleted for row in counts), sum(row.kept for row in counts)


def _files(df: DataFrame) -> list[str]:
    return [_plain(f) for f in df.inputFiles()]


def _plain(url: str) -> str:
    """A file's path as readers take it; Spark reports paths as URLs, with and without an empty host."""
    return re.sub(r"^([\w+.-]+):///", r"\1:/", unquote(url))
