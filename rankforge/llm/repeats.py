"""Removal of long byte strings that occur more than once in a corpus.

A byte goes if any string of :data:`LENGTH` bytes around it also starts
somewhere else, in the same text or another. Comparing all such strings would
shuffle one row per byte, so they are first told apart by an anchor: the
smallest hash among the short grams inside the string. Equal strings have equal
anchors, and neighbouring strings mostly share theirs, so a *run* of strings
with one anchor is one row.

1. Runs whose anchor occurs once are unique and need nothing more.
2. Runs that are equal as a whole repeat with all their strings.
3. Only for anchors with differing runs, such as at the ends of a copied
   passage, are the strings themselves hashed and counted, once per distinct run.

Every step is a join or an aggregation on hashes, so a passage found in a large
share of all texts is a common key, never a group inside one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.llm.arrays import Texts, byte_hashes, sliced
from rankforge.plans.storage import WorkTables

LENGTH = 200
GRAM = 64

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_RUN = {"first": pa.int32(), "last": pa.int32(), "anchor": pa.int64(), "whole": pa.int64()}
_ID = ["high", "low"]


def _smallest_within(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of each ``size`` consecutive values, by doubling the stretch."""
    reach = 1
    while 2 * reach <= size:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = size - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _runs(length: int, gram: int) -> Column:
    def run(texts: pa.Array) -> pa.Array:
        parts = []
        for part in sliced(texts):
            flat = Texts(part)
            starts = np.arange(max(0, len(flat.data) - gram + 1))
            grams = byte_hashes(flat.data, starts, starts + gram)
            # The low bits hold the position: of equal grams the leftmost is the anchor, so
            # a string that repeats within one run of bytes gets another anchor each time.
            low_bits = np.uint64((1 << len(flat.data).bit_length()) - 1)
            at, anchor = starts[:0], starts[:0]
            if len(flat.data) >= length:
                lowest = _smallest_within((grams & ~low_bits) | starts.astype(np.uint64), length - gram + 1)
                at = np.arange(len(lowest))
                at = at[flat.owner(at) == flat.owner(at + length - 1)]
                anchor = (lowest[at] & low_bits).astype(np.int64)
            new = np.ones(len(at), bool)
            new[1:] = (np.diff(anchor) != 0) | (np.diff(at) > 1)
            first = at[new]
            last = at[np.append(np.flatnonzero(new)[1:], len(at)) - 1] if len(at) else at
            begin = flat.bounds[flat.owner(first)]
            columns = [
                first - begin, last - begin, grams[anchor[new]].view(np.int64),
                byte_hashes(flat.data, first, last + length).view(np.int64),
            ]
            rows = pa.StructArray.from_arrays(
                [pa.array(c).cast(t) for c, t in zip(columns, _RUN.values())], list(_RUN)
            )
            parts.append(pa.ListArray.from_arrays(np.searchsorted(first, flat.bounds).astype(np.int32), rows))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.struct(list(_RUN.items()))))

    return F.arrow_udf(run, "array<struct<first:int,last:int,anchor:bigint,whole:bigint>>").asNondeterministic()("text")


def _strings(length: int) -> Column:
    def run(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = []
        for text, spans in zip(texts, ranges.to_pylist()):
            data = np.frombuffer(text.as_py().encode(), np.uint8)
            at = np.concatenate([np.arange(s["first"], s["last"] + 1) for s in spans])
            hashes = byte_hashes(data, at, at + length).view(np.int64)
            rows.append(pa.StructArray.from_arrays([pa.array(at).cast(pa.int32()), pa.array(hashes)], ["at", "string"]))
        bounds = np.cumsum([0, *map(len, rows)]).astype(np.int32)
        kind = pa.struct([("at", pa.int32()), ("string", pa.int64())])
        return pa.ListArray.from_arrays(bounds, pa.concat_arrays(rows) if rows else pa.array([], kind))

    return F.arrow_udf(run, "array<struct<at:int,string:bigint>>").asNondeterministic()("text", "open")


def _cut(length: int) -> Column:
    def run(texts: pa.Array, ranges: pa.Array, single: pa.Array) -> pa.Array:
        rows = []
        for text, spans, at in zip(texts, ranges.to_pylist(), single.to_pylist()):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            steps = np.zeros(len(data) + 1, np.int64)
            starts = [s["first"] for s in spans or []] + (at or [])
            ends = [s["last"] + length for s in spans or []] + [a + length for a in at or []]
            np.add.at(steps, np.array(starts, int), 1)
            np.add.at(steps, np.array(ends, int), -1)
            gone = np.cumsum(steps[:-1]) > 0
            spans_gone = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
            rows.append({"n_spans": spans_gone, "kept": data[~gone].tobytes()})
        return pa.array(rows, pa.struct([("n_spans", pa.int64()), ("kept", pa.binary())]))

    return F.arrow_udf(run, "struct<n_spans:bigint,kept:binary>").asNondeterministic()("text", "closed", "hits")


@contextmanager
def _dropped_shuffles(spark: SparkSession) -> Iterator[None]:
    """Nothing needs shuffled rows once a table is written, so Spark drops them at once."""
    before = spark.conf.get(_DROP_SHUFFLES, None)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.unset(_DROP_SHUFFLES) if before is None else spark.conf.set(_DROP_SHUFFLES, before)


def without_repeats(documents: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Add ``kept``, the bytes of ``text`` outside repeated strings, and ``n_spans``, the stretches removed.

    All rows of ``documents`` stay; columns of these two names are replaced. A
    NULL text is empty. ``kept`` is binary, since a cut may split a character.
    Equal texts are cut alike, so texts are told apart by their hashes.
    """
    text = F.coalesce("text", F.lit(""))
    named = [F.xxhash64(text).alias("high"), F.xxhash64(F.lit(1), text).alias("low")]
    texts = documents.select(text.alias("text"), *named)
    place = F.struct("first", "last")
    spark = documents.sparkSession
    work = WorkTables(spark, "repeats")
    with _dropped_shuffles(spark):
        runs = work.store("runs", texts.select(*_ID, F.inline(_runs(length, gram))))
        # Stored first, so that the join can split the runs of a very common anchor over tasks.
        anchors = work.store("anchors", runs.groupBy("anchor").agg(
            F.count(F.lit(1)).alias("n"), (F.min("whole") != F.max("whole")).alias("differ")
        ).where("n > 1").drop("n"))
        shared = work.store("shared", runs.join(anchors, "anchor").drop("anchor"))
        work.drop("runs", "anchors")
        # Equal runs repeat as a whole, and one of them speaks for all when strings are compared.
        equal = work.store("equal", shared.where("differ").groupBy("whole").agg(
            F.count(F.lit(1)).alias("n"), F.min(F.struct(*_ID, "first", "last")).alias("one")
        ))
        openly = equal.select("one.*").groupBy(*_ID).agg(F.collect_set(place).alias("open"))
        # Equal texts have equal strings at equal places, which must count once.
        one_each = texts.join(openly, _ID).dropDuplicates(_ID)
        strings = work.store("strings", one_each.select(*_ID, F.inline(_strings(length))))
        repeated = strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("string")
        hits = strings.join(repeated, "string", "left_semi").groupBy(*_ID).agg(F.collect_set("at").alias("hits"))
        hits = work.store("hits", hits)
        work.drop("strings")
        copied = shared.where("differ").join(equal.where("n > 1").select("whole"), "whole", "left_semi")
        closed = shared.where(~F.col("differ")).unionByName(copied).groupBy(*_ID).agg(F.collect_set(place).alias("closed"))
        found = work.store("found", closed.join(hits, _ID, "full").select(
            F.col("high").alias("_high"), F.col("low").alias("_low"), "closed", "hits"
        ))
        work.drop("shared", "equal", "hits")
    plain = documents.drop("kept", "n_spans").select(F.struct("*").alias("row"), text.alias("text"), *named)
    joined = plain.join(found, (F.col("high") == F.col("_high")) & (F.col("low") == F.col("_low")), "left")
    return joined.select("row", _cut(length).alias("cut")).select("row.*", "cut.*")
