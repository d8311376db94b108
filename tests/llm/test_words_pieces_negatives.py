"""Spelling variants, SentencePiece coding and hard negatives against brute force. All rows are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, sentencepiece_model_pb2

from rankforge.llm import negatives, pieces, spelling

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def test_near_words_match_brute_force(spark):
    rng = random.Random(2)
    words = {"".join(rng.choice("ab") for _ in range(rng.randrange(1, 12))) for _ in range(300)}
    words |= {"a" * 70, "a" * 71, "b" + "a" * 70, "é" * 9, "é" * 8 + "e", "x"}
    found = [tuple(r) for r in spelling.near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_words_are_counted_over_whole_texts(spark):
    texts = [(None, 1), ("", 2), ("Éclair éclair ABCDEF abcdef1abcdef short " * 3, 3), ("abcdef", 3), ("x" * 100_000, 4)]
    counts = {r.word: r.n for r in spelling.word_counts(spark.createDataFrame(texts, "text string, n int")).collect()}
    assert counts == {"Éclair": 3, "éclair": 3, "abcdef": 10, "x" * 100_000: 1}


def test_forms_lead_to_roots(spark):
    counts = [("kitten", 3000), ("kittens", 500), ("kittenss", 90), ("kittensss", 5), ("kittem", 3000), ("kittep", 9), ("lonely", 7), ("rarely", 4), (None, 99)]
    rows = {r.word: tuple(r)[1:] for r in spelling.variant_groups(spark.createDataFrame(counts, "word string, n bigint")).collect()}
    assert rows == {
        "kitten": (None, "kitten", 3000, 3, None), "kittem": (None, "kittem", 3000, 2, None),
        "kittens": ("kitten", "kitten", 500, 2, 3000), "kittenss": ("kittens", "kitten", 90, 2, 500),
        "kittensss": ("kittenss", "kitten", 5, 1, 90), "kittep": ("kittem", "kittem", 9, 2, 3000),
        "lonely": (None, "lonely", 7, 0, None),
    }
    assert spelling.variant_groups(spark.createDataFrame([], "word string, n bigint")).count() == 0


@pytest.mark.parametrize("rule", ["identity", "nfkc", "nmt_nfkc_cf"])
@pytest.mark.parametrize("spaces", [True, False])
def test_rewriting_equals_the_library(rule, spaces):
    library = SentencePieceNormalizer(
        rule_name=rule, add_dummy_prefix=spaces, escape_whitespaces=spaces, remove_extra_whitespaces=spaces
    )
    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(library.serialized_model_proto())
    rewriter, rng = pieces.Rewriter(model.normalizer_spec), random.Random(5)
    for _ in range(1500):
        text = "".join(rng.choice("  Aaé①ﬁ㍿ｶﾞがé​\t日ⅧẞİŒ😀") for _ in range(rng.randrange(20)))
        new, places = rewriter.rewrite(text.encode())
        assert new.decode() == library.normalize(text)
        assert len(places) == len(new) + 1 and (np.diff(places) >= 0).all()


def test_pieces_keep_their_places(spark):
    texts = [None, "", " ", "a  b ▁c é\x00\tz\n", "日本語 😀😀", "word " * 20_000]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "ids int, text string")
    rows = df.select("ids", pieces.encode("text", MODEL).alias("p")).select("ids", "p", pieces.decode("p.ids", MODEL).alias("back"))
    library = pieces.coder(MODEL).library
    for row in rows.collect():
        text = texts[row.ids] or ""
        expected = library.encode(text, return_type="proto").pieces
        assert row.p.ids == [p.id for p in expected]
        assert row.p.places == ([p.begin for p in expected] + [len(text.encode())] if text else [])
        assert row.back == (library.decode(row.p.ids) if text else "")


def test_score_intervals_hold_every_score():
    rng = np.random.default_rng(4)
    for size in (1, 3, 64, 100):
        vectors = np.floor(rng.normal(size=(500, size)) * rng.choice([1, 300], size=(500, 1)))
        vectors[:5] = 0
        batch = pa.RecordBatch.from_pydict({"id": range(500), "label": [0] * 500, "vector": pa.array(vectors.tolist(), pa.list_(pa.float64()))})
        rows = negatives._Rows(pa.Table.from_batches(negatives._encode([batch])), size)
        for anchor in vectors[::50]:
            low, high = rows.bounds(anchor)
            assert (low <= vectors @ anchor).all() and (vectors @ anchor <= high).all()


@pytest.mark.parametrize("blocks", [(50_000, 5_000), (40, 3)])
def test_hard_negatives_match_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(negatives, "ROWS", blocks[0])
    monkeypatch.setattr(negatives, "ANCHORS", blocks[1])
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(6, 7))
    made = [(i, int(rng.integers(3)), (centres[i % 6] + rng.normal(size=7) * 0.2).tolist()) for i in range(250)]
    made += [(1000 + i, i % 3, made[0][2]) for i in range(60)]  # many equal rows
    rows = {i: (label, np.floor(256 * np.array(v, "f4").astype(float)).astype(int)) for i, label, v in made}
    odd = [(2000, None, made[0][2]), (2001, 1, None), (2002, 1, [float("nan")] * 7), (2003, 1, [None] * 7), (2004, 1, [1.0, 2.0]),
           (2010, 1, []), (None, 1, made[0][2])]
    expected = set()
    for a in (i for i in rows if i % 10 == 0):
        scores = {i: int(v @ rows[a][1]) for i, (_, v) in rows.items()}
        order = sorted(rows, key=lambda i: (-scores[i], i))
        for p in [i for i in order if rows[i][0] == rows[a][0] and i != a][:5]:
            fit = [i for i in order if rows[i][0] != rows[a][0] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            expected |= {(a, p, n, i, scores[p], scores[i]) for n, i in enumerate(fit[:5], 1)}
    index = negatives.index(spark.createDataFrame(made + odd, "id bigint, label int, vector array<float>"))
    found = [tuple(r) for r in negatives.hard_negatives(index, F.col("id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    assert negatives.hard_negatives(index.limit(0), F.col("id") % 10 == 0).count() == 0
