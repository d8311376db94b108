"""Token ids of a corpus in compressed blocks with access to single documents.

Short id arrays compress badly one by one. They are compressed one by one all
the same, so that a document can be read alone, but with a dictionary trained
on other documents, which supplies the context that short arrays lack.

A store is a folder with two Parquet tables:

- ``dictionary``: one row, the dictionary and its hash;
- ``blocks``: rows in corpus order, each with the compressed documents of a
  stretch of ids back to back (``data``), an index of them (``doc_ids``,
  ``n_tokens`` and the byte ``offsets`` where they end), the hash of the
  dictionary, the ``part`` it belongs to and the ids of that part ``before`` it.

Spark writes both, so they can lie in any store that it reaches, and blocks of
lost or repeated tasks never appear.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankforge.llm.tokens import END_ID, encoder

#: Documents that the compression dictionary is trained on.
TRAINING_DOCUMENTS = 1000
DICTIONARY_BYTES = 64 << 10
BLOCK_BYTES = 1 << 20
#: Text pieces each Python worker remembers, at some 200 bytes each; writing a store needs little memory otherwise.
REMEMBERED = 1_000_000
#: Of each training document, so many bytes; a dictionary serves the start of an array.
TRAINING_BYTES = 8 << 10

_BLOCKS = (
    "part int, before bigint, dictionary_hash string, doc_ids array<{id}>, n_tokens array<bigint>, "
    "offsets array<int>, data binary"
)


def _ids(text: str | None, tokenizer_path: str) -> bytes:
    return encoder(tokenizer_path, REMEMBERED).encode(text or "") + np.array([END_ID], "<u4").tobytes()


def _trained(documents: DataFrame, tokenizer_path: str) -> tuple[str, bytes]:
    """The hash and bytes of a dictionary; empty if there is too little to train on."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples = [_ids(t, tokenizer_path)[:TRAINING_BYTES] for b in batches for t in b.column(0).to_pylist()]
        try:
            made = zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
        except zstandard.ZstdError:
            made = b""
        yield pa.RecordBatch.from_pydict({"dictionary": pa.array([made], pa.binary())})

    sample = documents.select("text").limit(TRAINING_DOCUMENTS).coalesce(1)
    made = sample.mapInArrow(run, "dictionary binary").first()
    data = bytes(made.dictionary) if made else b""
    return hashlib.sha256(data).hexdigest(), data


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def write_store(documents: DataFrame, folder: str, tokenizer_path: str) -> None:
    """Tokenise ``documents`` (``doc_id``, ``text``) and store them in ascending ``doc_id`` order.

    Each document ends with the end-of-text id 1. NULL texts are empty; NULL
    ids come first; rows of equal id are ordered by text. ``folder`` must be new.
    """
    spark = documents.sparkSession
    digest, dictionary = _trained(documents, tokenizer_path)
    spark.createDataFrame([(digest, dictionary)], "hash string, dictionary binary").write.parquet(f"{folder}/dictionary")
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = _dictionary(dictionary)
        compress = zstandard.ZstdCompressor(**({"dict_data": shared} if shared else {})).compress
        part, before = TaskContext.get().partitionId(), 0
        doc_ids, sizes, ends, data, kind = [], [], [], bytearray(), None

        def block() -> pa.RecordBatch:
            columns = {
                "part": pa.array([part], pa.int32()), "before": pa.array([before - sum(sizes)], pa.int64()),
                "dictionary_hash": pa.array([digest]), "doc_ids": pa.array([doc_ids], pa.list_(kind)),
                "n_tokens": pa.array([sizes], pa.list_(pa.int64())), "offsets": pa.array([ends], pa.list_(pa.int32())),
                "data": pa.array([bytes(data)], pa.binary()),
            }
            for held in (doc_ids, sizes, ends, data):
                held.clear()
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = _ids(text.as_py(), tokenizer_path)
                data += compress(ids)
                doc_ids.append(doc_id)
                sizes.append(len(ids) // 4)
                ends.append(len(data))
                before += sizes[-1]
                if len(data) >= BLOCK_BYTES:
                    yield block()
        if doc_ids:
            yield block()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, _BLOCKS.format(id=kind)).write.parquet(f"{folder}/blocks")


def read_store(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a store: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before this one; ``ids`` are
    little-endian unsigned 32-bit numbers.
    """
    stored = spark.read.parquet(f"{folder}/dictionary").first()
    digest, dictionary = stored.hash, bytes(stored.dictionary)
    blocks = spark.read.parquet(f"{folder}/blocks")
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = _dictionary(dictionary)
        decompress = zstandard.ZstdDecompressor(**({"dict_data": shared} if shared else {})).decompress
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row] for name in batch.schema.names}
                if block["dictionary_hash"].as_py() != digest:
                    raise ValueError(f"{folder}: a block was written with another dictionary")
                data, ends = block["data"].as_buffer(), block["offsets"].as_py()
                sizes = np.array(block["n_tokens"].as_py())
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([block["part"].as_py()] * len(ends), pa.int32()),
                    "doc_id": block["doc_ids"].values,
                    "before": block["before"].as_py() + np.cumsum(sizes) - sizes,
                    "n_tokens": sizes,
                    "ids": pa.array([decompress(data[a:b]) for a, b in zip([0, *ends], ends)], pa.binary()),
                })

    # One row per written part: some thousands at most.
    totals = blocks.groupBy("part").agg(F.sum(F.aggregate(
        "n_tokens", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    documents = blocks.mapInArrow(run, f"part int, doc_id {kind}, before bigint, n_tokens bigint, ids binary")
    return documents.join(F.broadcast(bases), "part").select(
        "doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids"
    )
