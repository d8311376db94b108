"""Reading the source tables.

Each table is read with its declared schema, so a file whose columns do not
read as the declared types fails at scan time instead of producing wrong
values later. Reads stay lazy: projections and filters applied by the jobs
are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from rankforge.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: a ``name.parquet`` file or folder."""
    return os.path.join(root, f"{name}.parquet")


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table with its declared column types; a missing column fails."""
    schema = SCHEMAS[name]
    missing = set(schema.names) - set(spark.read.parquet(table_path(root, name)).columns)
    if missing:
        raise ValueError(f"{table_path(root, name)} lacks the columns {', '.join(sorted(missing))}")
    return spark.read.schema(schema).parquet(table_path(root, name))


@dataclass
class Tables:
    """Lazily loaded source tables of one data folder.

    Every attribute access returns the same DataFrame object, so a plan that
    uses a table twice reads it through one logical relation and Spark can
    reuse the scan.
    """

    spark: SparkSession
    root: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = load_table(self.spark, self.root, name)
        return self._cache[name]

    def override(self, **frames: DataFrame) -> "Tables":
        """A copy in which the named tables are replaced by the given frames."""
        copy = Tables(self.spark, self.root, dict(self._cache))
        copy._cache.update(frames)
        return copy
