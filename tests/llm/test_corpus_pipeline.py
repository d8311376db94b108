"""Document operators against plain Python, and every stage of the corpus pipeline. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from rankforge.llm import abuse, quality, simhash
from rankforge.llm.line_index import LineIndex

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def words(text):
    return [w for w in SPACE.split(text or "") if w]


def odd_texts(count: int) -> list[str | None]:
    rng = random.Random(9)
    marks = ["a", "b", "é", "日本", "#", "*x", "\t", "\n", "\n\n", "\r\n", " ", "\x0b", "\xa0", "<a>", "Word", "word", "A"]
    texts = ["".join(rng.choice(marks) + rng.choice(("", " ")) for _ in range(rng.randrange(120))) for _ in range(count)]
    return [None, "", " \n ", "x " * 60, *texts]


def test_quality_measures_match_plain_python(spark):
    texts = odd_texts(150)
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    for row in df.select("i", quality.assess("text", list(quality.RULES)).alias("r")).collect():
        text, found = texts[row.i] or "", words(texts[row.i])
        windows = Counter(zip(found, found[1:], found[2:]))
        repeated = {i + k for i, w in enumerate(zip(found, found[1:], found[2:])) if windows[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if words(line)]
        failed = len(found) < 50 or 100 * len(repeated) > 50 * len(found)
        assert tuple(row.r)[:-1] == (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)),
                                     len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and row.r.kept)


def test_shared_lines_match_plain_python(spark):
    texts = odd_texts(150)
    folded = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))

    def key(line: str) -> str:
        return line.strip("\x20\x09\x0a\x0b\x0c\x0d").encode().translate(folded).decode()

    holders = Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")})
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    index = LineIndex(spark)
    for i in range(3):
        index.add(df.where(f"doc_id % 3 = {i}"))
    for row in index.clean(df, 4).collect():
        lines = (texts[row.doc_id] or "").split("\n")
        kept = [line for line in lines if not key(line) or holders[key(line)] < 4]
        assert (row.text, row.n_lines, row.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_fingerprints_match_plain_python(spark):
    texts = odd_texts(100)
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    for row in df.select("i", simhash.fingerprint("text").alias("fp")).collect():
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(texts[row.i])]
        shingles = [" ".join(found[i: i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert row.fp % 2**64 == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Clean documents 0 to 39, and one of each kind that a stage should deal with."""
    rng = random.Random(13)
    letters = "abcdefghijklmnoprstuvw"
    vocabulary = ["".join(rng.choice(letters) for _ in range(rng.randrange(3, 9))) for _ in range(4000)]

    def prose(count: int = 90) -> str:
        return " ".join(rng.choice(vocabulary) for _ in range(count))

    texts = {i: prose() for i in range(40)}
    for i in range(12):
        texts[i] += "\nAll rights are reserved by us"
    passage = prose(40)
    texts |= {50: texts[20], 51: f"{prose(30)} {passage} {prose(30)}", 52: "too short", 53: "same words again " * 40, 54: None, 55: ""}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    rows += [(20, texts[20], "en", "web", len(texts[20])), (None, texts[21], None, None, None)]
    folder = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


#: What each stage removes from the made-up corpus if it runs alone.
REMOVED = {
    "quality rules": {52, 53, 54, 55}, "line dedup": set(), "near-duplicate removal": {50, 55}, "benchmark decontamination": {51},
}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_remove_what_they_should_and_keep_the_rest(spark, corpus, name, stage):
    # An extra column with a name that stages use for themselves.
    documents = spark.read.parquet(f"{corpus}/documents.parquet").withColumn("n_words", F.lit("mine"))
    kept = stage(spark, documents, corpus)
    assert kept.columns == documents.columns
    ids = [row.doc_id for row in kept.collect()]
    before = {row.doc_id for row in documents.collect()}
    assert before - set(ids) == REMOVED[name]
    assert ids.count(20) == 2 and ids.count(None) == 1
    if name == "line dedup":
        assert not kept.where("text LIKE '%All rights%'").count()
    assert stage(spark, documents.limit(0), corpus).count() == 0


def test_pipeline_packs_what_all_stages_keep(spark, corpus):
    pieces = corpus_pipeline.run(spark, corpus).collect()
    assert {p.doc_id for p in pieces} == {*range(40), None}
    for doc_id in range(40):
        own = sorted((p.start, p.length) for p in pieces if p.doc_id == doc_id)
        assert sum(length for _, length in own) == next(p.doc_tokens for p in pieces if p.doc_id == doc_id) * (2 if doc_id == 20 else 1)


def test_no_labels_teach_no_words(spark):
    documents = spark.createDataFrame([], "doc_id bigint, lang string, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert set(abuse.learn(documents, labels)) == set(quality.INSULTS)
