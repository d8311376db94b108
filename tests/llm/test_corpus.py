"""Corpus operators against brute force, round trips and odd rows. All texts are made up."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from rankforge.llm import chat, contamination, html, language, packing, quality, queries, repeats, simhash, token_store
from rankforge.llm.components import connected_components
from rankforge.llm.line_index import LineIndex
from rankforge.llm.tokens import Encoder

ODD = [None, "", " \n\t", "x", "é" * 500, "one two three", "one two three", "a\n\nb\r\n", "word " * 3000]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def frame(spark, texts):
    """Documents with an extra column named like a result."""
    return spark.createDataFrame(
        [(i if i % 7 else None, t, i) for i, t in enumerate(texts, 1)], "doc_id bigint, text string, n_words int"
    )


def test_links_of_near_fingerprints_match_brute_force(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(12)]
    values = {0, *base}
    for value in base:
        for _ in range(25):
            value ^= 1 << rng.randrange(64)
            values.add(value)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    parent = {v: v for v in signed}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for i, a in enumerate(signed):
        for b in signed[:i]:
            if ((a ^ b) % (1 << 64)).bit_count() <= 2:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    fingerprints = spark.createDataFrame([(v,) for v in signed], "fp bigint")
    for crowded in (200, 2):  # the second sends nearly all links the other way
        found = {r.node: r.root for r in connected_components(simhash.near_pairs(fingerprints, crowded=crowded)).collect()}
        assert {v: found.get(v, v) for v in signed} == {v: root(v) for v in signed}


def test_components_without_edges(spark):
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_shared_lines_over_several_batches(spark):
    texts = [f"Common line \nown {i}\n\n  COMMON LINE" for i in range(6)] + ODD
    documents = frame(spark, texts)
    index = LineIndex(spark)
    for i in range(5):
        index.add(documents.where(f"n_words % 5 = {i}"))
    assert [len(level) for level in index.levels] == [1, 1]
    kept = {r.n_words: (r.text, r.n_dropped) for r in index.clean(documents, 6).collect()}
    assert kept[1] == ("own 0\n", 2)
    assert kept[7] == ("", 0) and kept[14] == ("a\n\nb\r\n", 0)
    assert len(kept) == len(texts)


def test_benchmark_in_blocks_equals_one_pass(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)]
    items = [" ".join(rng.choices(words, k=n)) for n in (1, 4, 12, 13, 14, 40)] + [None, ""]
    texts = [" ".join(rng.choices(words, k=30)) + ", " + (item or "").upper() for item in items * 3] + ODD
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    split = re.compile(r"[a-z0-9é]+")
    windows = {}
    for i, item in enumerate(items):
        own = split.findall(item or "")
        for at in range(max(1, len(own) - 12) if own else 0):
            windows.setdefault(tuple(own[at: at + 13]), set()).add(str(i))
    expected = []
    for text in texts:
        own, hit, ids = split.findall((text or "").lower()), set(), set()
        for window, of in windows.items():
            for at in range(len(own) - len(window) + 1):
                if tuple(own[at: at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    ids |= of
        expected.append((len(own), len(hit), sorted(ids)))
    documents = frame(spark, texts).drop("doc_id").withColumnRenamed("n_words", "row")
    for block in (1_000_000, 20):
        found = contamination.find_passages(documents, benchmark, block).withColumn("n", contamination.hit_words("hit"))
        assert [(r.n_words, r.n, r["items"]) for r in found.orderBy("row").collect()] == expected


def test_repeated_strings_match_brute_force(spark):
    rng = random.Random(9)
    passage = "".join(rng.choices("abcdefgh", k=60))
    texts = ["".join(rng.choices("abcdefgh", k=50)) + passage[i:] + "xyz" * i for i in range(0, 40, 3)] + ODD[:7] + [passage] * 2
    size = 20
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i: i + size] for d in data for i in range(len(d) - size + 1))
    expected = []
    for d in data:
        gone = {j for i in range(len(d) - size + 1) if count[d[i: i + size]] > 1 for j in range(i, i + size)}
        expected.append(bytes(b for i, b in enumerate(d) if i not in gone))
    cut = repeats.without_repeats(frame(spark, texts), length=size, gram=6).orderBy("n_words").collect()
    assert [bytes(r.kept) for r in cut] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(name):
    rng = random.Random(2)
    marks = ["a", "É", " ", "  ", "\n", "\t", ".", ",", "'s", "1", "\r\n", "...", "½", "_", "\x01", "Σ", "<|endoftext|>", "\x0b", "\xa0", "日本", "́", "İ", "EVİ,"]
    encoder, plain = Encoder(tokenizer(name), remembered=500), Tokenizer.from_file(tokenizer(name))
    for _ in range(3000):
        text = "".join(rng.choices(marks, k=rng.randrange(25)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once(spark):
    plain = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    documents = frame(spark, ODD * 3).drop("doc_id").withColumnRenamed("n_words", "doc_id")
    pieces = packing.pack(documents, tokenizer("byte_bpe_50k.json"), capacity=64).orderBy("doc_id", "start").collect()
    for i, text in enumerate(ODD * 3, 1):
        ids = b"".join(bytes(p.ids) for p in pieces if p.doc_id == i)
        assert np.frombuffer(ids, "<u4").tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for spans in map(sorted, sequences.values()):
        assert spans[0][0] == 0 and sum(spans[-1]) <= 64 and all(a + n == b for (a, n), (b, _) in pairwise(spans))


def test_token_store_round_trip(spark, tmp_path):
    documents = frame(spark, ODD)
    folder = str(tmp_path / "store")
    token_store.write_store(documents, folder, tokenizer("word_bpe_49k.json"))
    read = token_store.read_store(spark, folder).orderBy("start").collect()
    encoder = Encoder(tokenizer("word_bpe_49k.json"))
    rows = sorted(documents.collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    assert [(r.doc_id, bytes(r.ids)[:-4]) for r in read] == [(r.doc_id, encoder.encode(r.text or "")) for r in rows]
    assert [r.start for r in read] == [sum(r.n_tokens for r in read[:i]) for i in range(len(read))]


def test_chat_stores_shared_turns_once(spark):
    told = {
        1: [("system", "Be kind."), ("user", "Hi"), ("assistant", "Hello </turn> ### \\ there")],
        2: [("system", "Be kind."), ("user", "Hi"), ("assistant", "Good day")],
        3: [("system", "Be kind."), ("user", "Hi")], 4: [(None, None), ("user: x", ""), ("assistant", None)],
    }
    told[5] = told[1]
    rows = [(c, i, role, text) for c, turns in told.items() for i, (role, text) in enumerate(turns)]
    parts, members = chat.format_conversations(
        spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"))
    assert sum(p.text.count("Be kind.") for p in parts.collect()) == 1
    for r in chat.read_conversations(parts, members).collect():
        assert [tuple(t) for t in r.turns] == [(a or "", b or "") for a, b in told[r.conv_id]]
        assert r.loss_text == "".join(b or "" for a, b in told[r.conv_id] if a == "assistant")

    path = tokenizer("byte_bpe_50k.json")
    tokens = {t.part: t for t in chat.tokenized(parts, path).collect()}
    stream = [i for t in sorted(tokens.values(), key=lambda t: t.offset) for i in t.ids]
    text = {p.part: p for p in parts.collect()}
    plain = Tokenizer.from_file(path)
    whole = "".join(p.text for p in sorted(text.values(), key=lambda p: p.offset))
    for part, t in tokens.items():
        assert stream[t.offset: t.offset + len(t.ids)] == t.ids
        # What a part attends to is the text before it, in order and without gaps in the position ids.
        seen = [i for a in t.attends for i in stream[a.begin: a.end]]
        assert t.position == len(seen)
        assert plain.decode(seen) == "".join(whole[a.begin: a.end] for a in text[part].attends)
        assert [plain.decode(t.ids[s.begin: s.end]) for s in t.loss] == [text[part].text[s.begin: s.end] for s in text[part].loss]


def test_main_text_of_pages():
    long = "This is the text of the article and it goes on for a while with all of the words that make it one."
    framed = f"<nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>{long}<p>Short.<div class='comments'>{long}</div></article>"
    assert html.main_text(framed) == f"A & B\n{long}\nShort."
    assert html.main_text(f"<p>{long}</p><p>And so.</p><ul><li><a href=x>One</a><li><a href=y>Two</a></ul>") == f"{long}\nAnd so."
    assert html.main_text("") == html.main_text("<script>x</script>") == ""


@pytest.mark.parametrize("page", [
    "<p class=notice>Cookies.<p>{0}", "<table><tr><td class=menu>Home<td>{0}</table>", "<ul><li class=ads>Buy.<li>{0}</ul>",
    "<dl><dt class=menu>Home<dd>{0}</dl>", "<article class='post comments-open'><p>{0}</article>",
    "<div class='content related'><p>{0}</div>", "<div class='related'><article><p>{0}</article></div>",
    "<div class=with-sidebar><p>{0}</p></div>", "<title>My page</title><p>{0}", "<form id=page><main><p>{0}</main></form>",
    "<p>{0}</p><div class=cookie-notice>{0}</div><section id=post-comments><article><p>{0}</article></section>",
    "<article><p>{0}<form><p>{0}</form></article>",
])
def test_pages_keep_their_text_and_nothing_else(page):
    long = "This is the text of the article and it goes on for a while with all of the words that make it one."
    assert html.main_text(page.format(long)) == long


def test_deeply_nested_pages_take_linear_time():
    """Reading twice the tags takes about twice as long."""
    import time

    def seconds(depth: int) -> float:
        start = time.perf_counter()
        html.main_text("<div><b>" * depth + "x" + "</div>" * depth)
        return time.perf_counter() - start

    seconds(1000)
    assert seconds(40_000) < 16 * seconds(10_000)


def test_article_tags_do_not_replace_the_block_rules():
    long = "This is the text of the page and it goes on for a while with all of the words that make it one."
    teasers = "<article><h3>Other</h3><p>A teaser.</p></article>" * 2
    assert long in html.main_text(f"<div>{long}</div>{teasers}").split("\n")
    links = "<ul><li><a href=x>One</a><li><a href=y>Two</a></ul>"
    assert html.main_text(f"<article><p>{long}</p>{links}<p>Filed under</p>{links}</article>") == long


@pytest.mark.parametrize("text", [
    "Это обычный текст страницы, который продолжается довольно долго и рассказывает о погоде в горах.",
    "山の天気は変わりやすいので、出かける前に必ず予報を確かめてください。",
    "Roses so red\nViolets so blue\nSugar so sweet",
])
def test_no_page_loses_all_its_text(text):
    menu = "<ul><li><a href=x>One</a><li><a href=y>Two</a></ul>"
    lines = "".join(f"<p>{line}</p>" for line in text.split("\n"))
    assert html.main_text(f"{menu}{lines}<footer>Imprint</footer>") == text


def test_language_of_held_out_texts(spark):
    rng = random.Random(4)
    words = {"en": "the and with that this from have".split(), "de": "der und mit dass diese von haben".split()}
    rows = [(" ".join(rng.choices(words[lang], k=20)), lang) for lang in words for _ in range(60)]
    model = language.train(spark.createDataFrame(rows[::2], "text string, lang string"))
    held = spark.createDataFrame([*rows[1::2], (None, "und"), ("12 !", "und")], "text string, lang string")
    found = held.select("lang", language.identify("text", model).alias("r")).select("lang", "r.*").collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in found)


def test_quality_verdict_does_not_depend_on_the_order(spark):
    good = " ".join(f"word{i}" for i in range(150))
    documents = frame(spark, [good, good + " idiot moron", good.replace(" ", "### "), *ODD])
    orders = [list(quality.RULES), list(quality.RULES)[::-1], quality.rule_order(documents, 1.0)]
    for order in orders:
        kept = documents.select("n_words", quality.assess("text", order)["kept"].alias("kept")).where("kept").collect()
        assert [r.n_words for r in kept] == [1]


def test_abuse_in_any_language_is_learned_from_labels(spark, tmp_path):
    # The languages, their insults and the labels are made up for this test.
    rng = random.Random(8)
    insults = {"aa": ["Grobmux", "grobmuxen"], "bb": ["жабрук", "Жабруки"]}
    documents, labels = [], []
    for i in range(240):
        lang, toxic = ("aa", "bb")[i % 2], i % 6 < 2
        words = ["".join(rng.choices("abcdefgh" if lang == "aa" else "абвгдежз", k=5)) for _ in range(80)]
        words[10:60:10] = rng.choices([f"«{w}»" for w in insults[lang]] if toxic else words, k=5)
        documents.append((i, lang, " ".join(words)))
        if i < 160:
            labels.append((i, 1, int(toxic)))
    spark.createDataFrame(documents, "doc_id bigint, lang string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r.doc_id: r.kept for r in queries.document_quality(spark, str(tmp_path)).collect()}
    assert kept == {i: i % 6 >= 2 for i in range(240)}
