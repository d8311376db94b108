"""Reading source tables straight from the game's relational database.

The read is split into ``num_partitions`` range queries on a numeric key
column, so the database is scanned in parallel by many tasks instead of
through one connection. Columns are cast to the declared types, so the
jobs see exactly the schema of the Parquet sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.sources.schemas import SCHEMAS

# Column used to split each table's read into ranges; ``user`` is renamed on read.
PARTITION_COLUMNS = {
    "users": "id",
    "user_stats": "user_id",
    "beatmaps": "beatmap_id",
    "scores": "id",
    "scores_relax": "id",
    "scores_ap": "id",
    "scores_first": "scoreid",
    "user_badges": "user",
    "admin_logs": "id",
}


def load_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read table ``name`` over JDBC in ``num_partitions`` key ranges, with declared types.

    ``lower_bound`` and ``upper_bound`` only shape the ranges; rows outside
    them are still read, by the first and last range.
    """
    schema = SCHEMAS[name]
    raw = spark.read.jdbc(
        url,
        name,
        column=PARTITION_COLUMNS[name],
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
