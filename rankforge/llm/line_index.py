"""Removal of lines that many documents share, with an index that grows by batches.

The index holds, for every distinct line, in how many documents it occurs. It
is a family of sorted runs: each batch of documents adds one run, and whenever
a level holds :data:`FAN_OUT` runs they are merged into one run of the next
level, so few runs are read however many batches came in. A batch is cleaned
by joining its lines with the runs.

Only built-in functions are used, so all work stays in generated JVM code.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.plans.storage import reliable_checkpoint, state_root

FAN_OUT = 4
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SPACE = " \t\n\x0b\x0c\r"
_KEY = ["high", "low"]


def line_keys(text: Column) -> Column:
    """The lines of a text in a form that ignores outer white space and A-Z case."""
    folded = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.transform(F.split(folded, "\n", -1), lambda line: F.btrim(line, F.lit(_SPACE)))


def _hashes(column: str) -> list[Column]:
    """128 bits of hash: two 64-bit hashes of different seeds."""
    return [F.xxhash64(column).alias("high"), F.xxhash64(F.lit(1), column).alias("low")]


class LineIndex:
    """Counts of documents per line, kept as levels of sorted runs.

    ``folder`` is where runs are stored; the default is a new folder below the
    session's state folder, which all executors reach.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or posixpath.join(state_root(spark), "line-index", uuid.uuid4().hex)
        self.levels: list[list[str]] = []
        self.written = 0

    def _write(self, counts: DataFrame, level: int) -> None:
        path = posixpath.join(self.folder, f"run-{self.written:06d}-level-{level}")
        self.written += 1
        counts.sortWithinPartitions(*_KEY).write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def _counts(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema("high bigint, low bigint, documents bigint").parquet(*paths)

    def add(self, documents: DataFrame) -> None:
        """Add a batch of documents (column ``text``) as a new run, then merge full levels."""
        lines = documents.select(F.explode(F.array_distinct(line_keys(F.col("text")))).alias("line"))
        self._write(
            lines.where("line != ''").select(*_hashes("line")).groupBy(*_KEY)
            .agg(F.count(F.lit(1)).alias("documents")), 0,
        )
        level = 0
        while level < len(self.levels) and len(self.levels[level]) >= FAN_OUT:
            full, self.levels[level] = self.levels[level], []
            self._write(self._counts(full).groupBy(*_KEY).agg(F.sum("documents").alias("documents")), level + 1)
            level += 1

    def frequent(self, min_documents: int) -> DataFrame:
        """Hashes of the lines found in at least ``min_documents`` documents of all batches."""
        runs = [path for level in self.levels for path in level]
        if not runs:
            return self.spark.createDataFrame([], "high bigint, low bigint")
        total = self._counts(runs).groupBy(*_KEY).agg(F.sum("documents").alias("documents"))
        return total.where(F.col("documents") >= min_documents).select(*_KEY)

    def clean(self, documents: DataFrame, min_documents: int) -> DataFrame:
        """Drop the lines of ``documents`` that at least ``min_documents`` indexed documents hold.

        Returns all columns of ``documents`` with ``text`` cleaned, plus
        ``n_lines`` (before) and ``n_dropped``; columns of these two names are
        replaced. Blank lines always stay. A NULL text is one empty line.
        Equal texts lose equal lines, so decisions are made once per distinct
        text and need no document id.
        """
        text = F.coalesce(F.col("text"), F.lit(""))
        named = F.struct(F.xxhash64(text).alias("high"), F.xxhash64(F.lit(1), text).alias("low"))
        lines = documents.select(named.alias("of"), F.posexplode(line_keys(F.col("text"))).alias("at", "line"))
        # Stored first: the join can then split the rows of a very common line over tasks.
        frequent = reliable_checkpoint(self.frequent(min_documents))
        hits = lines.where("line != ''").select("of", "at", *_hashes("line")).join(frequent, _KEY, "left_semi")
        dropped = hits.groupBy("of").agg(F.sort_array(F.collect_set("at")).alias("_dropped")).select(
            F.col("of.high").alias("_high"), F.col("of.low").alias("_low"), "_dropped"
        )
        plain = documents.drop("n_lines", "n_dropped")
        joined = plain.join(
            dropped, (F.xxhash64(text) == F.col("_high")) & (F.xxhash64(F.lit(1), text) == F.col("_low")), "left"
        )
        n_dropped = F.coalesce(F.size("_dropped"), F.lit(0)).cast("bigint")
        cleaned = F.when(F.col("_dropped").isNull(), text).otherwise(_without(text, F.col("_dropped")))
        return joined.select(
            *(cleaned.alias(c) if c == "text" else joined[c] for c in plain.columns),
            (F.length(text) - F.length(F.translate(text, "\n", "")) + 1).cast("bigint").alias("n_lines"),
            n_dropped.alias("n_dropped"),
        )


def _without(text: Column, dropped: Column) -> Column:
    """The text without the lines at the sorted positions ``dropped``.

    Joins the stretches between dropped lines, so the work is proportional to
    the number of lines. ``lines`` and ``cuts`` are bound by one-element
    transforms, which evaluates them once.
    """

    def stretches(lines: Column, cuts: Column) -> Column:
        return F.flatten(F.transform(
            F.sequence(F.lit(1), F.size(cuts) - 1),
            lambda i: F.slice(lines, F.get(cuts, i - 1) + 2, F.get(cuts, i) - F.get(cuts, i - 1) - 1),
        ))

    bound = F.struct(
        F.split(text, "\n", -1).alias("lines"),
        F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(F.split(text, "\n", -1)))).alias("cuts"),
    )
    kept = F.transform(F.array(bound), lambda x: stretches(x["lines"], x["cuts"]))
    return F.array_join(F.get(kept, F.lit(0)), "\n")
