"""Words of abuse in any language, learned from labelled documents.

Languages inflect and join their insults, so words are known by their
beginnings. A beginning marks abuse if far more toxic than other documents of
one language use it, and if it is rare in the harmless documents of every
language, since texts are judged without knowing their language.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankforge.llm.arrays import byte_hashes, sliced, span_hashes
from rankforge.llm.quality import INSULTS, Words, telling_share

#: About so many toxic and so many harmless documents of each language are learned from.
TOXIC_SAMPLE, HARMLESS_SAMPLE = 250, 1000
LENGTHS = range(3, 13)
MIN_DOCUMENTS = 3
#: How much more often toxic texts must use a beginning than harmless ones.
MIN_RATIO = 10
#: Log-likelihood ratio of its use in toxic and harmless documents; chance reaches 20 once in 100,000 words.
MIN_EVIDENCE = 20.0

_WORD = re.compile(r"[^\W\d_]+")


def sample(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled documents (``lang``, ``toxic``, ``text``), a bounded number of each language and label.

    Documents are drawn by a hash of their id, so the same tables give the same sample.
    """
    known = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang")).join(
        labels.where("toxic IS NOT NULL").select("doc_id", (F.col("toxic") == 1).alias("toxic")), "doc_id"
    )
    sizes = known.groupBy("lang", "toxic").agg(F.count("*").alias("n_labelled"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 31)) / F.lit(1 << 31)
    wanted = F.when(F.col("toxic"), TOXIC_SAMPLE).otherwise(HARMLESS_SAMPLE)
    drawn = known.join(F.broadcast(sizes), ["lang", "toxic"]).where(place * F.col("n_labelled") < wanted)
    return documents.select("doc_id", "text").join(
        F.broadcast(drawn.select("doc_id", "lang", "toxic")), "doc_id"
    ).select("lang", "toxic", "text")


def _outline(texts: pa.Array) -> pa.Array:
    """The smallest hash of three words in a row, which near copies of a text mostly share."""
    parts = []
    for part in sliced(texts):
        words = Words(part)
        first = np.arange(max(0, len(words.of) - 2))
        first = first[words.of[first] == words.of[first + 2]]
        smallest = np.full(len(part), np.iinfo(np.int64).max)
        hashes = span_hashes(byte_hashes(words.data, words.starts, words.ends), first, first + 3)
        np.minimum.at(smallest, words.of[first], hashes.view(np.int64))
        parts.append(pa.array(smallest))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.int64())


def _uses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents, uses, and documents with repeated use of each beginning; the empty one stands for all words."""
    for batch in batches:
        documents, uses, repeats = Counter(), Counter(), Counter()
        for lang, toxic, text in zip(*(column.to_pylist() for column in batch.columns)):
            words = _WORD.findall((text or b"").decode(errors="replace").lower())
            found = Counter({"": len(words)})
            for word, n in Counter(words).items():
                for length in LENGTHS[:max(0, len(word) - LENGTHS[0] + 1)]:
                    found[word[:length]] += n
            for beginning, n in found.items():
                documents[lang, toxic, beginning] += 1
                uses[lang, toxic, beginning] += n
                repeats[lang, toxic, beginning] += bool(telling_share(n, len(words)))
        langs, toxics, beginnings = zip(*documents) if documents else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.string()), pa.array(toxics, pa.bool_()), pa.array(beginnings, pa.string()),
             pa.array(documents.values(), pa.int64()), pa.array(uses.values(), pa.int64()),
             pa.array(repeats.values(), pa.int64())],
            ["lang", "toxic", "beginning", "documents", "uses", "repeats"],
        )


def _evidence(toxic: int, n_toxic: int, harmless: int, n_harmless: int) -> float:
    """Log-likelihood ratio of two shares against a common one."""
    def fit(used: int, n: int, share: float) -> float:
        return sum(k * math.log(p) for k, p in ((used, share), (n - used, 1 - share)) if k)

    common = (toxic + harmless) / (n_toxic + n_harmless)
    return 2 * (fit(toxic, n_toxic, toxic / n_toxic) - fit(toxic, n_toxic, common)
                + fit(harmless, n_harmless, harmless / n_harmless) - fit(harmless, n_harmless, common))


def learn(documents: DataFrame, labels: DataFrame) -> list[str]:
    """Beginnings of abusive words, in lower case and letters only.

    ``documents`` has the columns ``doc_id``, ``lang`` and ``text``, ``labels`` has
    ``doc_id`` and ``toxic``. The words known without labels come first, then the
    most telling ones.
    """
    def total(column: str, toxic: bool) -> Column:
        return F.coalesce(F.sum(F.when(F.col("toxic") == toxic, F.col(column))), F.lit(0))

    texts = sample(documents, labels).withColumn("outline", F.arrow_udf(_outline, "bigint")("text")).dropDuplicates(["lang", "toxic", "outline"])
    counts = texts.select("lang", "toxic", F.col("text").cast("binary")).mapInArrow(
        _uses, "lang string, toxic boolean, beginning string, documents bigint, uses bigint, repeats bigint"
    ).groupBy("lang", "beginning").agg(
        total("documents", True).alias("toxic"), total("documents", False).alias("harmless"),
        total("repeats", True).alias("toxic_repeats"), total("repeats", False).alias("harmless_repeats"),
        total("uses", True).alias("toxic_uses"), total("uses", False).alias("harmless_uses"),
    ).persist()
    try:
        sizes = counts.where("beginning = ''").select(
            "lang", F.col("toxic").alias("n_toxic"), F.col("harmless").alias("n_harmless"),
            F.col("toxic_uses").alias("toxic_words"), F.col("harmless_uses").alias("harmless_words"),
        )
        toxic_rate = F.col("toxic_uses") / F.greatest("toxic_words", F.lit(1))
        # One more use than seen, as few harmless texts do not prove that a word is rare.
        telling = (F.col("toxic") >= MIN_DOCUMENTS) & (
            toxic_rate >= MIN_RATIO * (F.col("harmless_uses") + 1) / (F.col("harmless_words") + 1)
        )
        found = (
            counts.where("beginning != ''").join(F.broadcast(sizes), "lang").groupBy("beginning").agg(
                F.max(F.col("harmless_uses") / F.greatest("harmless_words", F.lit(1))).alias("harmless_rate"),
                F.collect_list(F.when(telling, F.struct(
                    toxic_rate.alias("rate"), "n_toxic", "n_harmless", "toxic", "harmless", "toxic_repeats", "harmless_repeats"
                ))).alias("languages"),
            )
            .select("beginning", F.filter("languages", lambda x: x["rate"] >= MIN_RATIO * F.col("harmless_rate")).alias("languages"))
            .where(F.size("languages") > 0).collect()
        )
    finally:
        counts.unpersist()
    # Of beginnings with the same evidence, the one with most uses covers most forms of the word.
    evidence = {
        r.beginning: max(
            (_evidence(used, x.n_toxic, harmless, x.n_harmless), x.rate) for x in r.languages
            for used, harmless in ((x.toxic, x.harmless), (x.toxic_repeats, x.harmless_repeats))
        ) for r in found
    }
    chosen = list(INSULTS)
    for word in sorted(evidence, key=lambda w: (evidence[w], len(w), w), reverse=True):
        if evidence[word][0] >= MIN_EVIDENCE and not any(word.startswith(c) or c.startswith(word) for c in chosen):
            chosen.append(word)
    return chosen
