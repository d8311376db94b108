"""Finds benchmark passages in training documents by winnowing.

A window is a run of :data:`WINDOW` consecutive benchmark words; a shorter
item is one window as a whole. Looking up every window of the corpus would
hash and search each of its positions. Winnowing needs far fewer look-ups: the
fingerprint of a window is the smallest hash among its :data:`GRAM`-word
grams, which stays the same over a stretch of neighbouring windows and is
looked up once for all of them. Two equal windows have equal fingerprints, so
every shared window is found. Around a shared fingerprint the whole windows
are then compared, which extends the hit to all words that are shared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankforge.llm.arrays import LOWER, Texts, byte_hashes, covered, sliced, span_hashes
from rankforge.plans.storage import reliable_checkpoint

WINDOW = 13
GRAM = 5
#: Benchmark windows held by an executor's worker at once, at some 100 bytes each.
BLOCK_WINDOWS = 1_000_000

_WORD = np.ones(256, bool)
_WORD[[*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = False

_FOUND = "struct<n_words:bigint,hit:array<struct<start:int,end:int>>,items:array<string>>"
_FOUND_ARROW = pa.struct([
    ("n_words", pa.int64()),
    ("hit", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ("items", pa.list_(pa.string())),
])


class _Words:
    """Hashes of the words (letters and digits, A-Z lower-cased) of several texts."""

    def __init__(self, texts: pa.Array):
        flat = Texts(texts)
        data = LOWER[flat.data]
        starts, ends = flat.runs(_WORD[data])
        self.hashes = byte_hashes(data, starts, ends)
        self.of = flat.owner(starts)
        self.bounds = np.searchsorted(starts, flat.bounds)

    def fingerprints(self, length: int) -> np.ndarray:
        """The smallest gram hash of the window of ``length`` words at each word."""
        gram = min(GRAM, length)
        first = np.arange(max(0, len(self.hashes) - gram + 1))
        grams = span_hashes(self.hashes, first, first + gram)
        count = max(0, len(self.hashes) - length + 1)
        lowest = grams[:count].copy()
        for i in range(1, length - gram + 1):
            np.minimum(lowest, grams[i: i + count], out=lowest)
        return lowest

    def within(self, first: np.ndarray, length: int) -> np.ndarray:
        """Those of the windows that do not cross into the next text."""
        return first[self.of[first] == self.of[first + length - 1]]


def _benchmark_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = _Words(batch.column("text"))
        sizes = np.diff(words.bounds)
        for length in np.unique(np.minimum(sizes[sizes > 0], WINDOW)).tolist():
            lowest = words.fingerprints(length)
            first = words.within(np.arange(len(lowest)), length)
            if length < WINDOW:
                first = first[sizes[words.of[first]] == length]
            yield pa.RecordBatch.from_pydict({
                "item": batch.column("item").take(pa.array(words.of[first])),
                "length": pa.array(np.full(len(first), length), pa.int32()),
                "window": pa.array(span_hashes(words.hashes, first, first + length).view(np.int64)),
                "fingerprint": pa.array(lowest[first].view(np.int64)),
            })


class _Block:
    """Benchmark windows, sorted for look-ups."""

    def __init__(self, windows: pa.Table):
        lengths = windows.column("length").to_numpy()
        hashes = windows.column("window").to_numpy().view(np.uint64)
        fingerprints = windows.column("fingerprint").to_numpy().view(np.uint64)
        self.items = windows.column("item").to_pylist()
        self.by_length = {}
        for length in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == length)
            rows = rows[np.argsort(hashes[rows], kind="stable")]
            self.by_length[length] = np.unique(fingerprints[rows]), hashes[rows], rows

    def search(self, words: _Words) -> tuple[np.ndarray, dict[int, set[str]]]:
        """Which words lie in a benchmark window, and the items found by text."""
        hit, items = np.zeros(len(words.hashes), bool), {}
        for length, (fingerprints, hashes, rows) in self.by_length.items():
            lowest = words.fingerprints(length)
            changes = np.flatnonzero(np.diff(lowest, prepend=~lowest[:1]))
            shared = _among(lowest[changes], fingerprints)
            near = np.repeat(shared, np.diff(np.append(changes, len(lowest))))
            first = words.within(np.flatnonzero(near), length)
            windows = span_hashes(words.hashes, first, first + length)
            same = _among(windows, hashes)
            first, windows = first[same], windows[same]
            hit |= covered(first, length, len(hit))
            lows, highs = np.searchsorted(hashes, windows), np.searchsorted(hashes, windows, "right")
            for text, low, high in set(zip(words.of[first].tolist(), lows.tolist(), highs.tolist())):
                items.setdefault(text, set()).update(self.items[row] for row in rows[low:high])
        return hit, items


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values occur in a non-empty sorted array."""
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _search(block: Broadcast):
    """A function of text and earlier findings that adds the findings of one block."""

    @F.arrow_udf(_FOUND)
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        index = _Block(block.value)
        for texts, earlier in batches:
            rows = []
            for part in sliced(texts):
                words = _Words(part)
                hit, items = index.search(words)
                for i in range(len(part)):
                    own, ids = hit[words.bounds[i]: words.bounds[i + 1]], items.get(i, set()) - {None}
                    before = earlier[len(rows)].as_py()
                    if before:
                        ids |= set(before["items"])
                        for span in before["hit"]:
                            own[span["start"]: span["end"]] = True
                    edges = []
                    if own.any():
                        edges = np.flatnonzero(np.diff(own.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
                    rows.append({
                        "n_words": len(own), "items": sorted(ids),
                        "hit": [{"start": int(start), "end": int(end)} for start, end in edges],
                    })
            yield pa.array(rows, _FOUND_ARROW)

    return run.asNondeterministic()


def find_passages(documents: DataFrame, benchmark: DataFrame, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Add to each document what it shares with the benchmark.

    ``documents`` has ``text``; ``benchmark`` has ``item_id`` and ``text``.
    Adds ``n_words``, ``hit`` (the words that lie in a benchmark window, as
    ranges from ``start`` to before ``end``) and ``items`` (ids of the items
    whose windows occur, as sorted distinct strings); columns of these names
    are replaced. NULL texts have no words. An item without an id marks words
    but is not listed.

    The benchmark is searched in blocks of about ``block_windows`` windows. One
    that fits a block, the usual case, takes one pass over the documents and
    no shuffle; a larger one takes a pass for each block.
    """
    spark = documents.sparkSession
    windows = reliable_checkpoint(
        benchmark.select(F.col("item_id").cast("string").alias("item"), "text").mapInArrow(
            _benchmark_windows, "item string, length int, window bigint, fingerprint bigint"
        )
    )
    blocks = max(1, -(-windows.count() // block_windows))
    out = documents.drop("n_words", "hit", "items").withColumn("_found", F.lit(None).cast(_FOUND))
    for i in range(blocks):
        part = windows.where(F.pmod(F.hash("item", "window"), F.lit(blocks)) == i)
        out = out.withColumn("_found", _search(spark.sparkContext.broadcast(part.toArrow()))("text", "_found"))
        if i + 1 < blocks:
            out = reliable_checkpoint(out)
    return out.select(*(c for c in out.columns if c != "_found"), "_found.*")


def hit_words(hit: Column | str) -> Column:
    """Number of words in the ranges that :func:`find_passages` returns."""
    return F.aggregate(hit, F.lit(0).cast("bigint"), lambda n, span: n + span["end"] - span["start"])


def contaminated(n_hit: str, n_words: str) -> Column:
    """Whether benchmark words make up a twentieth of a document or more."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))
