"""SentencePiece ids of whole texts, each with its place in the original text.

Before a text is cut into pieces, the model rewrites it: a compiled character
map replaces the longest string it knows at each place, and white space becomes
a visible mark. :class:`Rewriter` does the same and records which byte of the
original every byte of the rewritten text comes from. The pieces cover the
rewritten text from end to end, so their lengths project each one back.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

_SPACE, _MARK = 0x20, "▁".encode()
_UNKNOWN, _USER_DEFINED, _BYTE = 2, 4, 6


class CharacterMap:
    """A compiled map from strings to their replacements.

    It starts with the size of a double-array trie, whose leaves hold the places
    of the zero-ended replacements behind it. A unit holds the byte that leads
    to it, the offset of its children, and a flag that says whether a key ends there.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if compiled else []
        self.replacements = compiled[4 + size:]
        self.first = np.zeros(256, bool)
        if self.units:
            root = self._children(0)
            self.first[[b for b in range(1, 256) if self._leads(root ^ b, b)]] = True

    def _children(self, at: int) -> int:
        unit = self.units[at]
        return at ^ (unit >> 10) << ((unit & 1 << 9) >> 6)

    def _leads(self, at: int, byte: int) -> bool:
        return at < len(self.units) and self.units[at] & (1 << 31 | 0xFF) == byte

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest key at a place."""
        found, children = None, self._children(0)
        for end in range(at, len(data)):
            node = children ^ data[end]
            if not self._leads(node, data[end]):
                break
            children = self._children(node)
            if self.units[node] >> 8 & 1:
                found = end + 1 - at, self.units[children] & (1 << 31) - 1
        if found is None:
            return None
        start = found[1]
        return found[0], self.replacements[start: self.replacements.index(b"\0", start)]


class Rewriter:
    """Rewrites texts as a model's normaliser does; ``spec`` is that part of the model file."""

    def __init__(self, spec):
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.spec = spec

    def rewrite(self, data: bytes) -> tuple[bytes, np.ndarray]:
        """The rewritten UTF-8 text, and the original place of each of its bytes and of its end."""
        source = np.frombuffer(data, np.uint8)
        places = np.arange(len(source))
        # All bytes of a character come from its first one.
        places = np.maximum.accumulate(np.where(source & 0xC0 == 0x80, 0, places)) if len(source) else places
        parts, done = [], 0
        for at in np.flatnonzero(self.map.first[source]).tolist():
            found = self.map.longest(data, at) if at >= done else None
            if found:
                length, new = found
                parts += [(source[done:at], places[done:at]), (np.frombuffer(new, np.uint8), np.full(len(new), at))]
                done = at + length
        parts.append((source[done:], places[done:]))
        text, places = map(np.concatenate, zip(*parts))
        end = len(data)
        if self.spec.remove_extra_whitespaces:
            space = text == _SPACE
            kept = ~space
            kept[1:] |= ~space[:-1]
            if len(text) and space[0]:
                kept[0] = False
            if kept.any() and space[np.flatnonzero(kept)[-1]]:
                last = np.flatnonzero(kept)[-1]
                end, kept[last] = int(places[last]), False
            text, places = text[kept], places[kept]
        if not len(text):
            return b"", np.array([end])
        if self.spec.add_dummy_prefix:
            text, places = np.append(np.uint8(_SPACE), text), np.append(places[0], places)
        if self.spec.escape_whitespaces:
            places = np.repeat(places, np.where(text == _SPACE, len(_MARK), 1))
            return text.tobytes().replace(b" ", _MARK), np.append(places, end)
        return text.tobytes(), np.append(places, end)


class PieceCoder:
    """Encodes and decodes texts with one model file."""

    def __init__(self, path: str):
        self.library = SentencePieceProcessor(model_file=path)
        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(self.library.serialized_model_proto())
        self.rewriter = Rewriter(model.normalizer_spec)
        self.lengths = np.array([1 if p.type == _BYTE else len(p.piece.encode()) for p in model.pieces])
        # The length of an unknown piece does not follow from its id, and user-defined pieces escape the map.
        self.unsized = np.array([p.type == _UNKNOWN for p in model.pieces])
        self.own_places = model.trainer_spec.treat_whitespace_as_suffix or any(p.type == _USER_DEFINED for p in model.pieces)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text, and the bytes where its pieces start, with the end of the last one."""
        ids = np.array(self.library.encode(text), np.int32)
        if not len(ids):
            return ids, np.zeros(0, np.int32)
        if self.own_places or self.unsized[ids].any():
            pieces = self.library.encode(text, return_type="proto").pieces
            return ids, np.array([*(p.begin for p in pieces), pieces[-1].end], np.int32)
        _, places = self.rewriter.rewrite(text.encode())
        return ids, places[np.append(0, np.cumsum(self.lengths[ids]))].astype(np.int32)


@cache
def coder(path: str) -> PieceCoder:
    """The worker's coder for a model file; tasks that follow each other share it."""
    return PieceCoder(path)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    bounds = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(bounds, np.concatenate([np.zeros(0, np.int32), *arrays]))


def encode(text: Column | str, model_path: str) -> Column:
    """``ids`` of each text and ``places``, the bytes where its pieces start and the last one ends.

    Piece i covers the UTF-8 bytes from ``places[i]`` to ``places[i + 1]``. A
    character that the model spells out in bytes belongs to the last of them. NULL
    and empty texts have neither ids nor places. No begin or end ids are added.
    """
    kind = pa.struct([("ids", pa.list_(pa.int32())), ("places", pa.list_(pa.int32()))])

    @F.arrow_udf("struct<ids:array<int>,places:array<int>>")
    def run(texts: pa.Array) -> pa.Array:
        found = [coder(model_path).encode(t.as_py() or "") for t in texts]
        columns = [_lists([f[i] for f in found]).cast(kind.field(i).type) for i in range(2)]
        return pa.StructArray.from_arrays(columns, fields=list(kind))

    return run.asNondeterministic()(text)


def decode(ids: Column | str, model_path: str) -> Column:
    """The text of each list of ids; NULL and empty lists give an empty one."""

    @F.arrow_udf("string")
    def run(lists: pa.Array) -> pa.Array:
        library = coder(model_path).library
        return pa.array([library.decode(x.values.to_numpy().tolist()) if x.is_valid and len(x) else "" for x in lists], pa.string())

    return run.asNondeterministic()(ids)
