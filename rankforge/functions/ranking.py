"""Ranking within groups that may be far too large for one task.

A window ``row_number().over(partitionBy(board).orderBy(...))`` sends each
group to a single task. Global leaderboards are only eight groups, each
potentially holding a large share of all players, so that plan does not
scale. :func:`dense_position` computes the same numbering with a range
partitioned sort instead:

1. ``orderBy(group, sort keys)`` range-partitions and sorts the rows. The
   sort keys must make every row distinct, so Spark's sampled range bounds
   can split even the largest group across many tasks.
2. ``monotonically_increasing_id`` numbers rows inside each sorted partition.
3. Per (partition, group) the first row number and the row count are
   aggregated. That table has at most ``partitions + groups`` rows, because
   each sorted partition holds a contiguous key range.
4. A running sum over it gives each (partition, group) the count of its
   group's rows in earlier partitions; joined back, the position is that
   offset plus the row's index within the group's run in its partition. The
   table is broadcast only if it is small; with very many groups both sides
   are shuffled.

The sort is materialised once by a checkpoint so that the numbering is
computed from one fixed sorted copy, even if tasks are retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankforge.plans.storage import reliable_checkpoint


#: Most rows of (partition, group) offsets that are broadcast.
MAX_BROADCAST_RUNS = 500_000


def dense_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    out_col: str = "rank",
) -> DataFrame:
    """Number rows 1, 2, ... within each group by ``order_cols``.

    ``group_cols`` plus ``order_cols`` must be unique per row. The result is
    the rows of ``df`` with an extra BIGINT column ``out_col``.
    """
    group_exprs = [F.col(c).asc_nulls_first() for c in group_cols]
    ordered = df.orderBy(*group_exprs, *order_cols)
    numbered = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_seq", F.monotonically_increasing_id()
    )
    numbered = reliable_checkpoint(numbered)

    runs = reliable_checkpoint(numbered.groupBy("_pid", *group_cols).agg(
        F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n")
    ))
    few = runs.count() <= MAX_BROADCAST_RUNS
    # Each group's runs in partition order; the running sum of earlier runs
    # is the group's offset in that partition.
    w = Window.partitionBy(*group_cols).orderBy("_pid")
    runs = runs.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("_n")

    group_names = [f"_group{i}" for i in range(len(group_cols))]
    runs = runs.select(
        F.col("_pid").alias("_run_pid"), *(F.col(c).alias(n) for c, n in zip(group_cols, group_names)), "_first", "_offset"
    )
    # NULL group values (e.g. the global scope) must match each other.
    cond = [F.col("_pid") == F.col("_run_pid")] + [F.col(c).eqNullSafe(F.col(n)) for c, n in zip(group_cols, group_names)]
    joined = numbered.join(F.broadcast(runs) if few else runs, on=cond, how="inner")

    return joined.withColumn(
        out_col, (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast("bigint")
    ).select(*df.columns, out_col)
