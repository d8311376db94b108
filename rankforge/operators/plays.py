"""The combined play table of the three score variants.

Scores of each variant live in their own table: vanilla (rx 0), relax (rx 1)
and autopilot (rx 2). A play is identified by (rx, id); a row repeated within
one table is one play. Jobs call :func:`plays` with only the columns and the
filter they need, so column pruning and predicate pushdown reach each
table's Parquet scan *before* the de-duplication shuffle, which then only
moves the selected rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankforge import config as C
from rankforge.sources.schemas import SCHEMAS

PLAY_COLUMNS = [f.name for f in SCHEMAS["scores"].fields]


def tag_variants(score_tables: Sequence[DataFrame], columns: Sequence[str] | None = None,
                 where: Callable[[DataFrame], Column] | None = None) -> DataFrame:
    """Bag union of the score tables with an ``rx`` column; no de-duplication."""
    cols = list(columns) if columns is not None else PLAY_COLUMNS
    parts = []
    for (rx, _, _, _), df in zip(C.VARIANTS, score_tables):
        if where is not None:
            df = df.filter(where(df))
        parts.append(df.select(F.lit(rx).cast("int").alias("rx"), *cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def plays(score_tables: Sequence[DataFrame], columns: Sequence[str] | None = None,
          where: Callable[[DataFrame], Column] | None = None) -> DataFrame:
    """Distinct plays, one row per (rx, id), with the requested columns.

    ``where`` is applied to each score table first. Repeated rows are exact
    copies, so filtering before de-duplication keeps the same plays.
    """
    cols = list(columns) if columns is not None else PLAY_COLUMNS
    if "id" not in cols:
        cols = ["id", *cols]
    # Repeated rows of a play are identical, so a distinct over the projected
    # columns keeps one row per (rx, id). Unlike dropDuplicates on the key,
    # which needs first() over the other columns and falls back to a
    # sort-based aggregate for strings, this is a plain hash aggregate.
    return tag_variants(score_tables, cols, where).distinct()


def all_plays(scores: DataFrame, scores_relax: DataFrame, scores_ap: DataFrame) -> DataFrame:
    """Every play of the three variants once, every column as stored."""
    return plays([scores, scores_relax, scores_ap]).select("rx", *PLAY_COLUMNS)
