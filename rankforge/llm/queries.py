"""Corpus preparation over the stored tables, with production parameters.

Every function takes the session and the folder of the source tables, works
on whole tables and whole texts, and returns one row per document, page or
piece. Texts themselves are reported as digests.
"""

from __future__ import annotations

import os
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.llm import (
    abuse, contamination, html, language, packing, pieces, quality, repeats, simhash, token_store,
)
from rankforge.llm.line_index import LineIndex
from rankforge.plans.storage import state_root

MIN_SHARED_DOCUMENTS = 10


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, folder, "pages")
    return pages.select("page_id", "url", html.extract("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and quality verdict of every document."""
    documents = table(spark, folder, "documents").select("doc_id", "lang", "text")
    insults = abuse.learn(documents, table(spark, folder, "labels"))
    order = quality.rule_order(documents, insults=insults)
    return documents.select("doc_id", quality.assess("text", order, insults).alias("r")).select("doc_id", "r.*")


def shared_line_removal(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """Every document without the lines that ten or more documents share."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    index = LineIndex(spark)
    for i in range(batches):
        index.add(documents.where(F.pmod(F.hash("doc_id"), F.lit(batches)) == i))
    return index.clean(documents, MIN_SHARED_DOCUMENTS).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the group of near-equal documents it belongs to."""
    documents = table(spark, folder, "documents")
    return simhash.groups(documents.select("doc_id", simhash.fingerprint("text").alias("fp"))).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the benchmark passages it holds and whether they contaminate it."""
    found = contamination.find_passages(
        table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark")
    )
    return found.select(
        "doc_id", "n_words", contamination.hit_words("hit").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
    ).withColumn("contaminated", contamination.contaminated("n_hit", "n_words"))


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document as pieces of training sequences of 2048 tokens.

    ``tokenizers`` is the folder of tokenizer files; the default is that of the
    environment variable TOKENIZER_DIR.
    """
    pieces = packing.pack(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def stored_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's place and token ids, read back from a newly written token store."""
    store = posixpath.join(state_root(spark), "token-store", uuid.uuid4().hex)
    documents = table(spark, folder, "documents")
    token_store.write_store(documents, store, tokenizer_file("word_bpe_49k.json", tokenizers))
    return token_store.read_store(spark, store).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document.

    A quarter of the documents, chosen by a checksum of their id, is held out:
    the model never learns from them.
    """
    documents = table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn(
        "fold", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    )
    model = language.train(documents.where("fold != 2"))
    return documents.select(
        "doc_id", F.coalesce(F.col("fold") == 2, F.lit(False)).alias("held_out"), language.identify("text", model).alias("r")
    ).select("doc_id", "held_out", "r.*")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 200-byte strings that occur elsewhere in the corpus."""
    cut = repeats.without_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return cut.select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def piece_round_trips(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded into SentencePiece ids and decoded again.

    ``n_placed`` is the number of its bytes that the pieces cover.
    """
    model = tokenizer_file("piece_bpe_32k.model", tokenizers)
    documents = table(spark, folder, "documents").select("doc_id", pieces.encode("text", model).alias("p"))
    ids = F.col("p.ids")
    covered = F.try_element_at("p.places", F.lit(-1)) - F.try_element_at("p.places", F.lit(1))
    return documents.select(
        "doc_id", F.size(ids).cast("bigint").alias("n_tokens"), F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(pieces.decode(ids, model), 256).alias("decoded_sha256"), F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_placed"),
    )
