"""Groups of spelling variants among the words of a corpus.

Two words are near if one edit (a letter inserted, deleted or replaced) leads
from one to the other. Near words are found by composing automata: the
vocabulary's minimal acceptor, a transducer that makes one edit, and the
acceptor again accept exactly the near pairs.

No task holds the whole acceptor. A word is cut into stretches of a few letters,
and one edit touches only one of them. So the composition starts once for every
state that is left open: the words that agree in everything around one stretch. Each
such group is a partition of its own with few words, whatever the vocabulary's size.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankforge.plans.storage import reliable_checkpoint

_FOLD = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
#: Letters of a stretch: a group has at most as many words as such a stretch can be spelt.
STRETCH = 4
#: Distinct words a task counts before it passes them on, and states it keeps for reuse.
_COUNTED, _STATES = 500_000, 200_000


def word_counts(texts: DataFrame, text: str = "text", min_length: int = 6) -> DataFrame:
    """How often (``n``) each ``word`` of at least ``min_length`` letters occurs; A-Z are lower-cased.

    A word is a longest run of the letters A-Z, a-z and U+00C0 to U+00FF. NULL has none.
    """
    pattern = re.compile(f"[a-z\\u00C0-\\u00FF]{{{min_length},}}")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict(
                {"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())}
            )

        for rows in batches:
            for value in rows.column(0):
                if value.is_valid:
                    counts.update(pattern.findall(value.as_py().encode().translate(_FOLD).decode()))
                if len(counts) > _COUNTED:
                    yield batch()
                    counts.clear()
        yield batch()

    return texts.select(text).mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor:
    """Minimal acyclic acceptors that share their states, composed with one edit.

    A state is known by whether a word ends there and where each letter leads,
    so equal endings are one state and are compared once.
    """

    def __init__(self) -> None:
        self.states: list[tuple[bool, dict[str, int]]] = []
        self.numbers: dict[tuple, int] = {}
        self.endings: dict[tuple[int, int], list[str]] = {}

    def add(self, words: list[str], depth: int = 0) -> int:
        """The first state of the acceptor of sorted, distinct ``words``, all equal up to ``depth``."""
        final = bool(words) and len(words[0]) == depth
        arcs = tuple((letter, self.add(list(group), depth + 1))
                     for letter, group in groupby(words[final:], key=lambda w: w[depth]))
        number = self.numbers.setdefault((final, arcs), len(self.states))
        if number == len(self.states):
            self.states.append((final, dict(arcs)))
        return number

    def common(self, a: int, b: int) -> list[str]:
        """Endings accepted from both states."""
        key = min(a, b), max(a, b)
        if key not in self.endings:
            (end_a, arcs_a), (end_b, arcs_b) = self.states[a], self.states[b]
            self.endings[key] = [""] * (end_a and end_b) + [
                c + rest for c in arcs_a.keys() & arcs_b.keys() for rest in self.common(arcs_a[c], arcs_b[c])
            ]
        return self.endings[key]

    def replaced(self, at: int) -> Iterator[tuple[str, str]]:
        """Pairs accepted from one state that differ in one letter."""
        arcs = sorted(self.states[at][1].items())
        for i, (c, to) in enumerate(arcs):
            for d, other in arcs[:i]:
                yield from ((c + rest, d + rest) for rest in self.common(to, other))
            yield from ((c + a, c + b) for a, b in self.replaced(to))

    def inserted(self, short: int, long: int) -> Iterator[tuple[str, str]]:
        """Pairs of a word from ``short`` and one from ``long`` that has one letter more.

        Of equal letters in a row the last counts as the added one.
        """
        arcs = self.states[short][1]
        for c, to in self.states[long][1].items():
            yield from ((rest, c + rest) for rest in self.common(short, to) if rest[:1] != c)
            if c in arcs:
                yield from ((c + a, c + b) for a, b in self.inserted(arcs[c], to))


def _open_stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word once per stretch: what surrounds it as ``key``, and the letters in it.

    A word of n letters also appears with the cuts of words of n - 1, which it may
    extend by one letter.
    """
    for batch in batches:
        rows = []
        for word in batch.column(0).to_pylist():
            for size in {len(word), max(len(word) - 1, 1)}:
                parts = -(-size // STRETCH)
                for i in range(parts):
                    start, end = size * i // parts, len(word) - (size - size * (i + 1) // parts)
                    around = f"{size} {i} {word[:start]} {word[end:]}"
                    rows.append((xxhash.xxh3_128_digest(around), word[start:end], len(word) == size, word))
        columns = zip(*rows) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.string(), pa.bool_(), pa.string()))],
            ["key", "open", "short", "word"],
        )


def _compose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs of rows that arrive sorted by key."""
    acceptor, pairs = Acceptor(), []

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def batch() -> pa.RecordBatch:
        made = pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.string()) for i in range(2)], ["word", "other"])
        pairs.clear()
        return made

    for _, group in groupby(rows(), key=lambda row: row[0]):
        group = list(group)
        if len(group) == 1:
            continue
        short, long = ({row[1]: row[3] for row in group if row[2] == kind} for kind in (True, False))
        if short:
            first = acceptor.add(sorted(short))
            pairs += ((short[a], short[b]) for a, b in acceptor.replaced(first))
            if long:
                pairs += ((short[a], long[b]) for a, b in acceptor.inserted(first, acceptor.add(sorted(long))))
        if len(acceptor.states) > _STATES:
            acceptor = Acceptor()
        if len(pairs) > 10_000:
            yield batch()
    yield batch()


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (``word``, ``other``) of the distinct non-NULL ``words`` that one edit tells apart, both ways round."""
    stretches = words.select("word").mapInArrow(_open_stretches, "key binary, open string, short boolean, word string")
    pairs = stretches.repartition("key").sortWithinPartitions("key").mapInArrow(_compose, "word string, other string")
    return pairs.union(pairs.select("other", "word")).distinct()


def roots(forms: DataFrame) -> DataFrame:
    """Where the links (``word``, ``form``) lead from each word in the end, as ``root``.

    Links must not run in circles. Each round doubles the length of the steps.
    """
    links = reliable_checkpoint(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = reliable_checkpoint(links.join(onward, "root", "left").select("word", "root", "next"))
        links = longer.select("word", F.coalesce("next", "root").alias("root"))
        if longer.where(F.col("next").isNotNull()).isEmpty():
            return links


def variant_groups(counts: DataFrame, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Every word of ``counts`` (``word``, ``n``) that occurs ``min_count`` times, with the spelling it varies.

    ``form`` is the most frequent near word (ties: the smallest by code points) if
    it occurs at least ``ratio`` times as often, else NULL; ``form_n`` is its
    count. ``root`` is where forms of forms end, the word itself if it has none.
    ``n_near`` counts the near words. ``ratio`` must be over 1. NULL is no word.
    """
    words = reliable_checkpoint(counts.where(F.col("word").isNotNull() & (F.col("n") >= min_count)).select("word", "n"))
    other = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    # Of structs the smallest count, negated, and then the smallest word comes first.
    best = near_words(words).join(other, "other").groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("form"))).alias("best")
    )
    common = -F.col("best.n") >= ratio * F.col("n")
    found = reliable_checkpoint(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(common, F.col("best.form")).alias("form"), F.when(common, -F.col("best.n")).alias("form_n"),
    ))
    ends = roots(found.where(F.col("form").isNotNull()))
    return found.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
