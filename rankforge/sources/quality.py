"""Loading the source tables for a run: typed read, quarantine and de-duplication.

Per table, rows whose key columns are NULL are quarantined (written aside
unchanged), and among the others every exact repeat of an identical row is
dropped. The kept rows are stored for the jobs. One aggregation over all
columns yields both the distinct rows and their multiplicities, so every
count in the report comes from that single pass.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.plans import storage as S
from rankforge.sources.schemas import KEY_COLUMNS, SOURCE_TABLES
from rankforge.sources.tables import load_table, table_path


def load_tables(spark: SparkSession, source_dir: str, out_dir: str,
                tables: tuple[str, ...] = SOURCE_TABLES) -> DataFrame:
    """Read, check and store every source table; return the per-table report.

    ``out_dir/kept`` is a source folder for the jobs; ``out_dir/quarantine``
    has the rows set aside, unchanged and with their repeats.
    """
    reports = []
    for name in tables:
        df = load_table(spark, source_dir, name)
        keyless = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in KEY_COLUMNS[name]])
        kept = table_path(os.path.join(out_dir, "kept"), name)
        S.write_table(df.filter(~keyless).distinct(), kept)
        S.write_table(df.filter(keyless), table_path(os.path.join(out_dir, "quarantine"), name))
        read = df.agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(keyless).alias("rows_quarantined"))
        stored = spark.read.schema(df.schema).parquet(kept).agg(F.count(F.lit(1)).alias("rows_kept"))
        reports.append(read.crossJoin(stored).select(  # one row each
            F.lit(name).alias("table_name"), "rows_read", "rows_quarantined",
            (F.col("rows_read") - F.col("rows_quarantined") - F.col("rows_kept")).alias("rows_repeated"), "rows_kept",
        ))
    return reduce(lambda a, b: a.unionByName(b), reports)
