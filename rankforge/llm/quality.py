"""Quality rules for documents, run as a short-circuit cascade.

Every rule sees the measurements it needs of whole texts and rejects some of
them. Rules differ in cost and in how much they reject, and a document that
one rule rejects needs no other. :func:`rule_order` therefore times the rules
on a sample, and :func:`assess` runs them by rejection per cost, each on the
documents that all earlier ones have let pass. The verdict does not depend on
the order, only the time does.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankforge.llm.arrays import (
    WHITE_SPACE, Texts, byte_hashes, covered, repeated, sliced, span_hashes,
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_SYMBOLS_PER_WORD = 0.1
MIN_LETTER_WORDS = 0.8
WORD_LENGTH = (2.5, 12.0)
MIN_INSULTS = 2
#: At least one insult for so many words.
WORDS_PER_INSULT = 200

#: Beginnings of insults that are known without labelled documents; :func:`rankforge.llm.abuse.learn`
#: adds those of any language. Their repeated use marks an abusive text.
INSULTS = (
    "clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless",
)

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
_LETTER = np.zeros(256, bool)
_LETTER[ord("A"): ord("Z") + 1] = _LETTER[ord("a"): ord("z") + 1] = _LETTER[0x80:] = True

MEASURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


class Words(Texts):
    """Texts with their words: runs of anything but ASCII white space."""

    def __init__(self, texts: pa.Array):
        super().__init__(texts)
        self.texts = texts
        self.in_word = ~WHITE_SPACE[self.data]
        self.starts, self.ends = self.runs(self.in_word)
        self.of = self.owner(self.starts)
        self.n_words = np.bincount(self.of, minlength=self.count)


def measure(words: Words) -> dict[str, np.ndarray]:
    """The base measurements of each text."""
    data = words.data
    in_line = data != 10
    line_starts, line_ends = words.runs(in_line)
    word_bytes = np.concatenate([[0], np.cumsum(words.in_word)])
    with_word = word_bytes[line_ends] > word_bytes[line_starts]
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    line_of = words.owner(line_starts)
    salt = np.arange(words.count, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    _, later = repeated(byte_hashes(data, line_starts, line_ends) ^ salt[line_of])

    first = np.arange(max(0, len(words.of) - 2))
    first = first[words.of[first] == words.of[first + 2]]
    triples = span_hashes(byte_hashes(data, words.starts, words.ends), first, first + 3)
    twice, _ = repeated(triples ^ salt[words.of[first]])
    in_repeat = covered(first[twice], 3, len(words.of))
    return {
        "n_words": words.n_words,
        "word_chars": words.total(words.in_word & ((data & 0xC0) != 0x80)),
        "n_symbols": words.total(_SYMBOL[data]),
        "n_dup_lines": np.bincount(line_of[later], minlength=words.count),
        "n_repeat_words": np.bincount(words.of[in_repeat], minlength=words.count),
    }


def _too_many_symbols(words: Words) -> np.ndarray:
    return words.total(_SYMBOL[words.data]) > MAX_SYMBOLS_PER_WORD * words.n_words


def _few_letters(words: Words) -> np.ndarray:
    letters = np.concatenate([[0], np.cumsum(_LETTER[words.data])])
    with_letter = letters[words.ends] > letters[words.starts]
    return np.bincount(words.of[with_letter], minlength=words.count) < MIN_LETTER_WORDS * words.n_words


def _odd_word_length(words: Words) -> np.ndarray:
    chars = words.total(words.in_word & ((words.data & 0xC0) != 0x80))
    return (chars < WORD_LENGTH[0] * words.n_words) | (chars > WORD_LENGTH[1] * words.n_words)


def telling_share(n, n_words):
    """Whether ``n`` insults among so many words mark an abusive text; takes numbers or arrays."""
    return (n >= MIN_INSULTS) & (n * WORDS_PER_INSULT >= n_words)


def _abusive(words: Words, insults: Sequence[str] = INSULTS) -> np.ndarray:
    spaced = pc.binary_join_element_wise(" ", pc.fill_null(words.texts, ""), "")
    found = pc.count_substring_regex(spaced, rf"[^\pL](?:{'|'.join(insults)})", ignore_case=True)
    return telling_share(found.to_numpy(zero_copy_only=False), words.n_words)


#: Each rule takes texts and says which of them it rejects.
RULES: dict[str, Callable[[Words], np.ndarray]] = {
    "symbols": _too_many_symbols,
    "letters": _few_letters,
    "word_length": _odd_word_length,
    "abuse": _abusive,
}


def _rules(insults: Sequence[str]) -> dict[str, Callable[[Words], np.ndarray]]:
    return RULES | {"abuse": partial(_abusive, insults=insults)}


def rule_order(texts: DataFrame, fraction: float = 0.02, insults: Sequence[str] = INSULTS) -> list[str]:
    """The rules by rejected documents per second, measured on a sample of ``texts``.

    ``texts`` has the column ``text``. Tasks time the rules where the data
    lie; only one row per rule reaches the driver. With nothing to measure
    the order is that of :data:`RULES`.
    """
    rules = _rules(insults)

    def trial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spent, rejected = dict.fromkeys(RULES, 0.0), dict.fromkeys(RULES, 0)
        for batch in batches:
            for part in sliced(batch.column(0)):
                words = Words(part)
                for name, rule in rules.items():
                    began = time.perf_counter()
                    rejected[name] += int(rule(words).sum())
                    spent[name] += time.perf_counter() - began
        yield pa.RecordBatch.from_pydict(
            {"rule": list(RULES), "seconds": list(spent.values()), "rejected": list(rejected.values())}
        )

    sample = texts.select("text").sample(fraction=fraction, seed=7)
    measured = (
        sample.mapInArrow(trial, "rule string, seconds double, rejected bigint")
        .groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected"))
    )
    rate = {r.rule: r.rejected / max(r.seconds, 1e-9) for r in measured.collect()}
    return sorted(RULES, key=lambda name: -rate.get(name, 0.0))


def assess(text: Column | str, order: list[str], insults: Sequence[str] = INSULTS) -> Column:
    """Measurements and verdict of each text as one struct column.

    Fields: the base measurements (:data:`MEASURES`), ``base_failed`` (under
    :data:`MIN_WORDS` words, or over half of the words in repeated three-word
    windows) and ``kept`` (passed the base rules and every rule in ``order``).
    NULL and empty texts have no words and fail. ``insults`` are beginnings of
    abusive words, letters only.
    """
    rules = _rules(insults)

    @F.arrow_udf(f"struct<{MEASURES.replace(' ', ':').replace(',:', ',')},base_failed:boolean,kept:boolean>")
    def run(texts: pa.Array) -> pa.Array:
        parts = []
        for part in sliced(texts):
            words = Words(part)
            out = measure(words)
            failed = (out["n_words"] < MIN_WORDS) | (
                100 * out["n_repeat_words"] > MAX_REPEATED_PERCENT * out["n_words"]
            )
            alive = np.flatnonzero(~failed)
            for name in order:
                if not len(alive):
                    break
                left = words if len(alive) == len(part) else Words(part.take(pa.array(alive)))
                alive = alive[~rules[name](left)]
            kept = np.zeros(len(part), bool)
            kept[alive] = True
            columns = {**out, "base_failed": failed, "kept": kept}
            parts.append(pa.StructArray.from_arrays([pa.array(v) for v in columns.values()], list(columns)))
        return pa.concat_arrays(parts) if parts else pa.array([], run.returnType)

    return run.asNondeterministic()(text)
