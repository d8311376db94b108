"""Packs tokenised documents into training sequences of equal size.

Attention costs the square of a document's length, so sequences with the same
number of tokens differ in cost. Documents are assigned from the longest to
the shortest, each to the sequence that is cheapest so far and has room. Only
when no sequence has room for a whole document is it cut.

Each task packs its own documents, some thousands at a time: nothing is
shuffled, and memory does not depend on the size of the table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from rankforge.llm.tokens import END_ID, encoder

CAPACITY = 2048
#: Tokens packed together; at most one sequence in each such pool is padded.
POOL_TOKENS = 4_000_000
#: Cost of a piece of n tokens: n * LINEAR + n * n.
LINEAR = 1024

PIECES = (
    "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
)


def assign(lengths: np.ndarray, capacity: int = CAPACITY) -> Iterator[tuple[int, int, int, int]]:
    """Places pieces of under ``capacity`` tokens in as few sequences as can hold them.

    Yields (piece, start within it, length, sequence). A piece is cut only if
    no sequence has room for all of it.
    """
    count = -(-int(lengths.sum()) // capacity)
    room, cost = np.full(count, capacity), np.zeros(count)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        start, left = 0, int(lengths[piece])
        while left:
            cheapest = int(np.where(room >= left, cost, np.inf).argmin())
            if room[cheapest] < left:
                cheapest = int(room.argmax())
            length = min(left, int(room[cheapest]))
            yield piece, start, length, cheapest
            room[cheapest] -= length
            cost[cheapest] += length * (LINEAR + length)
            start, left = start + length, left - length


def pack(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut and pack all ``documents`` (``doc_id``, ``text``) into sequences.

    Returns one row per piece: ``doc_id``, ``start`` (the document's tokens
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (place in that sequence).
    Every document ends with the end-of-text id 1, so a NULL or empty text
    still gives one token. Other columns are ignored.
    """
    size = 4

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode
        end = np.array([END_ID], "<u4").tobytes()
        next_id = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        pool: list[tuple] = []
        pooled = 0

        def batch() -> pa.RecordBatch:
            columns = zip(*rows) if rows else [[] for _ in schema]
            made = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)
            rows.clear()
            return made

        def pack_pool() -> None:
            nonlocal next_id, pooled
            used: dict[int, int] = {}
            for piece, start, length, sequence in assign(np.array([len(p[2]) // size for p in pool]), capacity):
                doc_id, before, ids, total = pool[piece]
                offset = used.get(sequence, 0)
                part = ids[size * start: size * (start + length)]
                rows.append((doc_id, before + start, length, part, total, next_id + sequence, offset))
                used[sequence] = offset + length
            next_id += len(used)
            pool.clear()
            pooled = 0

        for texts in batches:
            schema = pa.schema([
                ("doc_id", texts.schema.field("doc_id").type), ("start", pa.int64()), ("length", pa.int64()),
                ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
            ])
            for doc_id, text in zip(texts.column("doc_id").to_pylist(), texts.column("text")):
                ids = encode(text.as_py() or "") + end
                total = len(ids) // size
                full = total - total % capacity
                for start in range(0, full, capacity):
                    part = ids[size * start: size * (start + capacity)]
                    rows.append((doc_id, start, capacity, part, total, next_id, 0))
                    next_id += 1
                if full < total:
                    pool.append((doc_id, full, ids[size * full:], total))
                    pooled += total - full
                if pooled >= POOL_TOKENS:
                    pack_pool()
                if len(rows) >= 2000:
                    yield batch()
        if pool:
            pack_pool()
        if rows:
            yield batch()

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {PIECES}")
