"""From raw documents to training sequences.

:data:`STAGES` clean the documents step by step; the last one packs what is
left. Every stage takes and returns a DataFrame, which is stored before the
next one reads it, so a lost executor never repeats earlier stages. All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.llm import abuse, contamination, packing, quality, queries, simhash
from rankforge.llm.line_index import LineIndex
from rankforge.plans.storage import state_root


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    insults = abuse.learn(docs, queries.table(spark, folder, "labels"))
    order = quality.rule_order(docs, insults=insults)
    return docs.where(quality.assess("text", order, insults)["kept"])


def without_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that ten or more of them share; ``n_chars`` follows the text."""
    index = LineIndex(spark)
    index.add(docs)
    cleaned = index.clean(docs, queries.MIN_SHARED_DOCUMENTS)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-equal ones."""
    return simhash.without_near_duplicates(docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no telling share of benchmark passages."""
    found = contamination.find_passages(docs.select(F.struct("*").alias("row"), "text"),
                                        queries.table(spark, folder, "benchmark"))
    hit = found.withColumn("n_hit", contamination.hit_words("hit"))
    return hit.where(~contamination.contaminated("n_hit", "n_words")).select("row.*")


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens, packed into sequences."""
    return packing.pack(docs, queries.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_shared_lines),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``; returns the packed pieces."""
    store = posixpath.join(state_root(spark), "corpus", uuid.uuid4().hex)
    docs = queries.table(spark, folder, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = posixpath.join(store, f"stage-{i + 1}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
