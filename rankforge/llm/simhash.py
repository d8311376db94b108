"""SimHash fingerprints of whole texts.

A fingerprint has 64 bits. Each bit is the majority vote of that bit over the
hashes of all word shingles, so texts that share most shingles differ in few
bits. :func:`fingerprint` computes it; :func:`groups` links near fingerprints.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankforge.llm.components import connected_components
from rankforge.plans.storage import reliable_checkpoint

_FOLD = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_CHUNK = 1 << 16


def _vote(hashes: np.ndarray) -> int:
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _CHUNK):
        bits = np.unpackbits(hashes[i: i + _CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def text_fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """Fingerprint of one UTF-8 text as a signed 64-bit number; 0 without words."""
    words = text.translate(_FOLD).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(words))
    cuts = map(slice, starts[: len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    hashes = map(xxhash.xxh64_intdigest, map(joined.__getitem__, cuts), repeat(seed))
    return _vote(np.fromiter(hashes, np.uint64, len(words) - size + 1))


def fingerprint(text: Column | str, shingle: int = 3) -> Column:
    """SimHash of each text over word shingles, repeats included.

    A-Z are lower-cased, words are split at ASCII white space, and a shingle
    is hashed with XXH64. A text with fewer words than a shingle is hashed
    whole; NULL and texts without words get 0.
    """

    @F.arrow_udf("bigint")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text_fingerprint(t.as_buffer().to_pybytes(), shingle) if t.is_valid else 0
             for t in texts.cast(pa.binary())], pa.int64()
        )

    return run.asNondeterministic()(text)


def _shared_blocks(fingerprints: DataFrame, distance: int, blocks: int) -> DataFrame:
    """Each fingerprint with its block keys; fingerprints within ``distance`` share one at least.

    The 64 bits are split into ``blocks`` blocks. Differing bits touch at most
    ``distance`` of them, so the others agree: a key is the value of one choice
    of ``blocks - distance`` blocks.
    """
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    choices = [sum(chosen) for chosen in combinations(masks, blocks - distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in choices]
    keys = F.array(*(F.struct(F.lit(i).alias("choice"), F.col("fp").bitwiseAND(F.lit(m)).alias("value"))
                     for i, m in enumerate(signed)))
    return fingerprints.select("fp", F.explode(keys).alias("key")).select("fp", "key.choice", "key.value")


def near_pairs(fingerprints: DataFrame, distance: int = 2, blocks: int = 4, crowded: int = 200) -> DataFrame:
    """Links (a, b) that connect all fingerprints differing in at most ``distance`` bits.

    ``fingerprints`` has distinct values in ``fp``. Fingerprints are joined on
    shared blocks and verified by Hamming distance. A block value held by more
    than ``crowded`` fingerprints would give a quadratic number of pairs; its
    members are linked through the values half-way between them instead: each
    is sent to every value at up to ``distance / 2`` bits, where those that meet
    are within ``distance``. Both ways lose no link, so the connected
    components are exact. ``distance`` must be 2 (or 0 for equal ones only).
    """
    if distance not in (0, 2):
        raise ValueError("distance must be 0 or 2")
    if distance == 0:
        return fingerprints.select(F.col("fp").alias("a"), F.col("fp").alias("b")).limit(0)
    keyed = reliable_checkpoint(_shared_blocks(fingerprints, distance, blocks))
    key = ["choice", "value"]
    shared = keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    small = keyed.join(shared.where(F.col("n") <= crowded).select(*key), key, "left_semi")
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = (
        small.withColumnRenamed("fp", "a").join(small.withColumnRenamed("fp", "b"), key)
        .where((F.col("a") > F.col("b")) & (differing <= distance)).select("a", "b")
    )
    members = keyed.join(shared.where(F.col("n") > crowded).select(*key), key, "left_semi").select("fp").distinct()
    flips = F.array(F.lit(0).cast("bigint"), *(F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)))
    # At most 65 fingerprints can meet at one value.
    meeting = members.select("fp", F.explode(flips).alias("flip")).select(
        "fp", F.min("fp").over(Window.partitionBy(F.col("fp").bitwiseXOR(F.col("flip")))).alias("b")
    )
    return pairs.union(meeting.where("fp > b").select("fp", "b")).distinct()


def groups(fingerprints: DataFrame, distance: int = 2) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` reachable over near fingerprints.

    ``fingerprints`` has one row per document with ``doc_id`` and ``fp``. Only
    distinct fingerprints are compared, so any number of equal texts costs one.
    A NULL ``doc_id`` joins its group but never names it; a group without ids
    has a NULL ``component_id``.
    """
    fingerprints = reliable_checkpoint(fingerprints)
    distinct = reliable_checkpoint(fingerprints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(near_pairs(distinct.select("fp"), distance))
    rooted = distinct.join(roots, distinct.fp == roots.node, "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fp", "component_id")
    return fingerprints.join(named, "fp")


def without_near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``documents`` with one document of each group of near-equal ones, that of the smallest ``doc_id``.

    Rows that repeat an id are one document and stay or go together. A row
    without an id cannot be told from others and stays.
    """
    found = groups(documents.select("doc_id", fingerprint("text", shingle).alias("fp")), distance)
    return documents.join(found.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(
        documents.columns
    )
