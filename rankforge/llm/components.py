"""Connected components of a graph too large for one machine.

Edges are contracted in rounds until every component is a star around its
smallest node. A round joins edges with each node's smallest neighbour, so a
node with very many neighbours is an ordinary skewed join key and never a
group inside one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankforge.plans.storage import reliable_checkpoint


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Edges (a, b), each with ``low``, the smallest of ``a`` and all its neighbours."""
    lowest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return edges.join(lowest, "a")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node each node of ``edges`` (a, b) is connected to.

    Returns (node, root), one row for every node that is not itself the
    smallest of its component. Edges may repeat, run either way or be loops;
    both ends must be non-NULL. No edges give no rows.
    """
    a, b, low = F.col("a"), F.col("b"), F.col("low")
    edges = reliable_checkpoint(
        edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    )
    before = _state(edges)
    while before[0]:
        both = edges.union(edges.select(b.alias("a"), a.alias("b")))
        wide = _to_smallest(both).where(b > a).select(b.alias("a"), low.alias("b")).distinct()
        near = _to_smallest(wide)
        edges = reliable_checkpoint(
            near.select(b.alias("a"), low.alias("b")).union(near.select(a, low.alias("b"))).where(a != b).distinct()
        )
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(a.alias("node"), b.alias("root"))
