"""Hard negatives for contrastive training.

For an anchor and a positive (a near row of its own label), a hard negative is a
row of another label that scores almost as high as the positive, but not higher.

Every row is turned by one fixed random rotation and kept as the signs of its
components, one bit each, with two numbers: how far the vector runs along its
code, and how much of it is left over at a right angle. A count of common bits
estimates a score from them, and the Cauchy-Schwarz inequality bounds what the
leftover can change. Only rows whose interval reaches the wanted scores are
scored exactly, in integers, so the results are those of a full comparison.

Anchors meet all rows in blocks of bounded size, one pair of blocks per group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankforge.plans.storage import reliable_checkpoint

#: Rows and anchors that meet in one group.
ROWS, ANCHORS = 50_000, 5_000
#: Each component of a rotated anchor is rounded to this many bits before bits are counted.
ANCHOR_BITS = 6
_INDEX = "id bigint, label bigint, vector array<double>, code binary, along double, across double"


@cache
def rotation(size: int) -> np.ndarray:
    """The same random rotation in every task."""
    if not size:
        return np.zeros((0, 0))
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words."""
    padded = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), bool)
    padded[:, : bits.shape[1]] = bits
    return np.packbits(padded, axis=1).view("<u8")


def _matrix(lists: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    flat = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), size)


def _encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.array([len(v) for v in batch["vector"]], int)
        codes, along, across = [b""] * len(batch), np.zeros(len(batch)), np.zeros(len(batch))
        for size in set(sizes.tolist()) - {0}:
            at = np.flatnonzero(sizes == size)
            turned = _matrix(batch["vector"].take(pa.array(at)), size) @ rotation(size)
            along[at] = np.abs(turned).sum(axis=1) / np.sqrt(size)
            across[at] = np.sqrt(np.maximum((turned**2).sum(axis=1) - along[at] ** 2, 0))
            for i, code in zip(at.tolist(), _packed(turned > 0)):
                codes[i] = code.tobytes()
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(codes, pa.binary()), pa.array(along), pa.array(across)],
            ["id", "label", "vector", "code", "along", "across"],
        )


def index(rows: DataFrame, scale: int = 256) -> DataFrame:
    """Rows (``id``, ``label``, ``vector``) with whole-number components and their codes.

    A component x becomes floor(scale * x). Rows with a NULL id, label or vector,
    or with a component that is NULL or not finite, are left out.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    valid = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable)
    return reliable_checkpoint(valid.select(
        F.col("id").cast("bigint").alias("id"), F.col("label").cast("bigint").alias("label"), whole.alias("vector")
    ).mapInArrow(_encode, _INDEX))


class _Rows:
    """A block of indexed rows, by ascending id."""

    def __init__(self, table: pa.Table, size: int):
        table = table.sort_by("id")
        self.size = size
        self.ids, self.labels = table["id"].to_numpy(), table["label"].to_numpy()
        self.vectors = _matrix(table["vector"], size)
        self.codes = np.frombuffer(b"".join(table["code"].to_pylist()), "<u8").reshape(len(table), -(-size // 64))
        self.along, self.across = table["along"].to_numpy(), table["across"].to_numpy()

    def bounds(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible score of each row with an anchor."""
        if not self.size:
            return np.zeros(len(self.ids)), np.zeros(len(self.ids))
        turned = anchor @ rotation(self.size)
        low = turned.min()
        step = (turned.max() - low) / (2**ANCHOR_BITS - 1) or 1.0
        rounded = np.rint((turned - low) / step).astype(np.int64)
        planes = _packed((rounded >> np.arange(ANCHOR_BITS)[:, None] & 1).astype(bool))
        common = sum(np.bitwise_count(self.codes & plane).sum(axis=1, dtype=np.int64) << i for i, plane in enumerate(planes))
        ones = np.bitwise_count(self.codes).sum(axis=1, dtype=np.int64)
        # The rounded anchor's length along the code: components at one-bits count up, the others down.
        whole = low * self.size + step * rounded.sum()
        along_code = (2 * (low * ones + step * common) - whole) / np.sqrt(self.size)
        length = np.sqrt(anchor @ anchor)
        slack = np.linalg.norm(turned - (low + step * rounded)) + 1e-9 * length
        rest = np.sqrt(np.maximum(length**2 - np.maximum(np.abs(along_code) - slack, 0) ** 2, 0))
        estimate = self.along * along_code
        reach = self.along * slack + self.across * rest + 1e-9 * length * (self.along + self.across) + 1e-6
        return estimate - reach, estimate + reach

    def scores(self, anchor: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Exact scores of some rows."""
        vectors = self.vectors[at] if len(at) < len(self.ids) else self.vectors
        if self.size * np.abs(anchor).max(initial=0) * np.abs(vectors).max(initial=0) < 2**53:
            return (vectors @ anchor).astype(np.int64)
        return vectors.astype(np.int64) @ anchor.astype(np.int64)


def _best(scores: np.ndarray, at: np.ndarray, count: int) -> np.ndarray:
    """Which of the rows ``at``, given in order of their ids, come first."""
    if len(scores) > count:
        least = np.partition(scores, len(scores) - count)[len(scores) - count]
        ahead, tied = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        chosen = np.append(ahead, tied[: count - len(ahead)])
    else:
        chosen = np.arange(len(scores))
    return chosen[np.lexsort((at[chosen], -scores[chosen]))]


def _meet(index: DataFrame, anchors: DataFrame, find: Callable, extra: str, output: str) -> DataFrame:
    """``find(rows, anchor, ...)`` for every anchor and every block of rows of its vector size."""
    row_blocks = max(1, -(-index.count() // ROWS))
    anchor_blocks = max(1, -(-anchors.count() // ANCHORS))

    def blocks(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        return df.withColumns({
            own: F.pmod(F.xxhash64("id"), F.lit(count)), "size": F.size("vector"),
            other: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(others - 1).cast("bigint"))),
        })

    def run(anchor_table: pa.Table, row_table: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(anchor_table) and len(row_table):
            rows = _Rows(row_table, row_table["size"][0].as_py())
            vectors = _matrix(anchor_table["vector"], rows.size)
            columns = (anchor_table[c].to_pylist() for c in ("id", "label", *extra.split()))
            for vector, *anchor in zip(vectors, *columns):
                found += find(rows, vector, *anchor)
        return pa.Table.from_pylist([dict(zip(names, f)) for f in found], kinds)

    names = [part.split()[0] for part in output.split(", ")]
    kinds = pa.schema([(name, pa.int64()) for name in names])
    keys = ["size", "anchor_block", "row_block"]
    # New names keep the anchors' columns apart from those of the rows they come from.
    own = anchors.select(*(F.col(c).alias(c) for c in ("id", "label", "vector", *extra.split())))
    left = blocks(own, "anchor_block", anchor_blocks, "row_block", row_blocks)
    right = blocks(index, "row_block", row_blocks, "anchor_block", anchor_blocks)
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, output)


def _first(df: DataFrame, group: list[str], score: str, row: str, count: int) -> DataFrame:
    """The first ``count`` rows of each group, numbered by ``place``."""
    order = Window.partitionBy(*group).orderBy(F.col(score).desc(), row)
    return df.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)


def positives(index: DataFrame, anchors: DataFrame, count: int = 5) -> DataFrame:
    """The ``count`` best rows of each anchor's own label: ``anchor_id``, ``positive_id``, ``positive_score``.

    Higher scores come first, then smaller ids. Rows with the anchor's id are not its positives.
    """

    def find(rows: _Rows, vector: np.ndarray, anchor_id: int, label: int) -> Iterator[tuple]:
        at = np.flatnonzero((rows.labels == label) & (rows.ids != anchor_id))
        if len(at) > count:
            low, high = rows.bounds(vector)
            at = at[high[at] >= np.partition(low[at], len(at) - count)[len(at) - count]]
        scores = rows.scores(vector, at)
        for i in _best(scores, at, count).tolist():
            yield anchor_id, int(rows.ids[at[i]]), int(scores[i])

    met = _meet(index, anchors, find, "", "anchor_id bigint, positive_id bigint, positive_score bigint")
    return _first(met, ["anchor_id"], "positive_score", "positive_id", count).drop("place")


def hard_negatives(index: DataFrame, anchors: Column, count: int = 5, share: tuple[int, int] = (80, 100)) -> DataFrame:
    """The ``count`` best hard negatives of every anchor and each of its ``count`` positives.

    ``index`` comes from :func:`index`; ``anchors`` is a condition on it. Negatives
    have another label and a score from ``share`` (a fraction) of the positive's up
    to the positive's own. Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``; an anchor without
    positives or negatives gives no row. Vectors of different sizes do not meet.
    """
    chosen = index.where(anchors)
    pairs = reliable_checkpoint(positives(index, chosen, count))
    lists = pairs.groupBy(F.col("anchor_id").alias("id")).agg(  # at most ``count`` each
        F.collect_list(F.struct("positive_id", "positive_score")).alias("found")
    )
    paired = chosen.join(lists, "id").select(
        "id", "label", "vector", F.col("found.positive_id").alias("positive_ids"), F.col("found.positive_score").alias("positive_scores")
    )
    part, whole = share

    def find(rows: _Rows, vector: np.ndarray, anchor_id: int, label: int, ids: list[int], limits: list[int]) -> Iterator[tuple]:
        low, high = rows.bounds(vector)
        reached = (high * whole >= part * min(limits)) & (low <= max(limits))
        at = np.flatnonzero((rows.labels != label) & reached)
        scores = rows.scores(vector, at)
        for positive_id, limit in zip(ids, limits):
            within = np.flatnonzero((whole * scores <= whole * limit) & (whole * scores >= part * limit))
            for i in within[_best(scores[within], at[within], count)].tolist():
                yield anchor_id, positive_id, int(rows.ids[at[i]]), limit, int(scores[i])

    met = _meet(index, paired, find, "positive_ids positive_scores",
                "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint")
    return _first(met, ["anchor_id", "positive_id"], "negative_score", "negative_id", count).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), "negative_id", "positive_score", "negative_score"
    )
