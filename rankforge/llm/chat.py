"""Formats conversations for training, storing shared beginnings once.

Conversations that start with the same turns form a tree. Written out depth
first, every turn of the tree appears once: conversations are sorted by their
turns, and each adds only what the one before does not share with it. Such an
addition is a *part*. Parts follow each other in one stream of characters.

A model trained on the stream must see each part behind its own beginning
only. A part therefore carries the position of its first character in its
conversation and the stretches of earlier parts that precede it there, which
are all that it may attend to. :func:`tokenized` gives the same stream in token
ids, with position ids and the stretches counted in tokens.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankforge.functions.ranking import dense_position
from rankforge.llm.tokens import encoder
from rankforge.plans.storage import reliable_checkpoint

#: A turn is written "### role: text</turn>" and a line end.
_CONTROL = r"(\\|###|</turn>|:)"
_TEXT_CONTROL = r"(\\|###|</turn>)"
_TURN = re.compile(r"### ((?:\\.|[^\\:])*): ((?:\\.|[^\\])*?)</turn>\n", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
ASSISTANT = "assistant"

_PREFIX_IDS = "array<binary>"
_JOINED = "struct<text:string,loss:array<struct<begin:int,end:int>>>"
_PARSED = "struct<turns:array<struct<role:string,text:string>>,loss_text:string,formatted_chars:bigint>"

_TOKENS = "struct<ids:array<int>,loss:array<struct<begin:int,end:int>>,turns:map<int,int>>"

#: Conversations whose lengths one task adds up.
_STRETCH = 10_000


def _escaped(column: Column, control: str) -> Column:
    return F.regexp_replace(F.coalesce(column, F.lit("")), control, r"\\$1")


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def _prefix_ids(turns: pa.Array) -> pa.Array:
    """For each turn a hash of the conversation up to its end."""
    out = []
    for conversation in turns:
        so_far, ids = hashlib.blake2b(digest_size=16), []
        for turn in conversation.as_py():
            so_far.update(turn.encode())  # every turn ends with an unescaped mark
            ids.append(so_far.copy().digest())
        out.append(ids)
    return pa.array(out, pa.list_(pa.binary()))


def format_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Format ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``) as a stream of parts.

    Returns two tables:

    - parts: ``part``, ``offset`` (in the stream), ``position`` (in its
      conversation), ``text``, ``loss`` (stretches of ``text`` to learn, from
      ``begin`` to before ``end``: the assistant's texts) and ``attends``
      (``part, begin, end``: stretches of the stream that precede the part);
    - members: ``conv_id`` and the ``part`` that ends the conversation. Equal
      conversations share it.

    Rows are taken in the order of ``turn``, NULL first, ties by role and text.
    NULL roles and texts are empty. All lengths count code points.
    """
    turns = F.transform(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))),
        lambda t: F.struct(
            F.concat(F.lit("### "), _escaped(t["role"], _CONTROL), F.lit(": ")).alias("head"),
            _escaped(t["text"], _TEXT_CONTROL).alias("body"),
            F.coalesce(t["role"] == ASSISTANT, F.lit(False)).alias("learn"),
        ),
    )
    grouped = conversations.groupBy("conv_id").agg(turns.alias("turns"))
    whole = F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit("</turn>\n")))
    told = grouped.withColumn("path", F.arrow_udf(_prefix_ids, _PREFIX_IDS).asNondeterministic()(whole)).withColumn(
        "leaf", F.element_at("path", -1)
    )
    told = reliable_checkpoint(told)
    distinct = told.groupBy("leaf").agg(F.first("path").alias("path"), F.first("turns").alias("turns"))
    ranked = reliable_checkpoint(dense_position(distinct, [], [F.col("path")], "part"))

    # Each turn of the tree belongs to the first conversation that passes through it.
    turn = ranked.select("part", F.posexplode(F.arrays_zip("path", "turns")).alias("depth", "at")).select(
        "part", "depth", F.col("at.path").alias("node"),
        (F.length("at.turns.head") + F.length("at.turns.body") + len("</turn>\n")).cast("bigint").alias("length"),
    )
    owners = turn.groupBy("node").agg(F.min("part").alias("owner"))
    placed = reliable_checkpoint(turn.join(owners, "node").select("part", "depth", "owner", "length"))

    new = placed.where("owner = part").groupBy("part").agg(F.sum("length").alias("length"), F.min("depth").alias("first"))
    starts = _running_offset(new)
    # Where in the stream each turn of each conversation lies: its owner's start plus
    # the owner's turns in between, which are also turns of this conversation.
    inside = Window.partitionBy("part", "owner").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    spread = placed.withColumn("before", F.coalesce(F.sum("length").over(inside), F.lit(0)))
    stretches = (
        spread.where("owner != part").groupBy("part", "owner")
        .agg(F.min("depth").alias("depth"), F.max(F.col("before") + F.col("length")).alias("length"))
        .join(starts.select(F.col("part").alias("owner"), "offset"), "owner")
        .groupBy("part").agg(
            F.sort_array(F.collect_list(F.struct(
                "depth", F.col("owner").alias("part"), F.col("offset").alias("begin"),
                (F.col("offset") + F.col("length")).alias("end"),
            ))).alias("attends"), F.sum("length").alias("position"),
        )
    )
    parts = ranked.join(starts, "part").join(stretches, "part", "left").select(
        "part", "offset", F.coalesce("position", F.lit(0).cast("bigint")).alias("position"),
        F.slice("turns", F.col("first") + 1, F.size("turns")).alias("turns"),
        F.coalesce(F.transform("attends", lambda a: a.dropFields("depth")),
                   F.array().cast("array<struct<part:bigint,begin:bigint,end:bigint>>")).alias("attends"),
    )
    joined = F.arrow_udf(_joined, _JOINED).asNondeterministic()("turns")
    parts = parts.withColumn("r", joined).select("part", "offset", "position", "r.text", "r.loss", "attends")
    members = told.select("conv_id", "leaf").join(ranked.select("leaf", "part"), "leaf").select("conv_id", "part")
    return parts, members


def _running_offset(lengths: DataFrame) -> DataFrame:
    """Add ``offset``, the sum of ``length`` over all smaller ``part`` numbers.

    Sums are taken within stretches of :data:`_STRETCH` parts and then over the
    stretches, so no task sees more than a small share of the parts.
    """
    lengths = lengths.withColumn("stretch", F.floor(F.col("part") / _STRETCH))
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    totals = lengths.groupBy("stretch").agg(F.sum("length").alias("total")).select(
        "stretch", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base")
    )
    inside = Window.partitionBy("stretch").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return lengths.withColumn("inside", F.coalesce(F.sum("length").over(inside), F.lit(0))).join(
        totals, "stretch"
    ).select("part", "first", "length", (F.col("base") + F.col("inside")).alias("offset"))


def _joined(turns: pa.Array) -> pa.Array:
    """The text of consecutive turns and where the assistant speaks in it."""
    rows = []
    for part in turns:
        text, loss, length = [], [], 0
        for turn in part.as_py():
            begin = length + len(turn["head"])
            length = begin + len(turn["body"]) + len("</turn>\n")
            text += [turn["head"], turn["body"], "</turn>\n"]
            if turn["learn"]:
                loss.append({"begin": begin, "end": begin + len(turn["body"])})
        rows.append({"text": "".join(text), "loss": loss})
    span = pa.struct([("begin", pa.int32()), ("end", pa.int32())])
    return pa.array(rows, pa.struct([("text", pa.string()), ("loss", pa.list_(span))]))


def _token_ids(tokenizer_path: str) -> Column:
    """Ids of each part, the stretches of them to learn, and the ids up to the end of each turn by its end in the text."""
    span = pa.struct([("begin", pa.int32()), ("end", pa.int32())])
    kind = pa.struct([("ids", pa.list_(pa.int32())), ("loss", pa.list_(span)), ("turns", pa.map_(pa.int32(), pa.int32()))])

    def run(texts: pa.Array, losses: pa.Array) -> pa.Array:
        encode, rows = encoder(tokenizer_path).encode, []
        for text, loss in zip(texts.to_pylist(), losses.to_pylist()):
            ends = {m.end() for m in _TURN.finditer(text)}
            learned = {s["begin"]: s["end"] for s in loss}
            # No token spans two turns or reaches out of a text to learn, so shared turns always have the same ids.
            cuts = sorted({0, *ends, *learned, *learned.values()})
            ids = [np.frombuffer(encode(text[i:j]), "<u4") for i, j in zip(cuts, cuts[1:])]
            at = dict(zip(cuts, np.cumsum([0, *map(len, ids)]).tolist()))
            rows.append({
                "ids": np.concatenate([np.zeros(0, "<u4"), *ids]).astype(np.int32),
                "loss": [{"begin": at[i], "end": at[j]} for i, j in learned.items()],
                "turns": [(end, at[end]) for end in sorted(ends)],
            })
        return pa.array(rows, kind)

    return F.arrow_udf(run, _TOKENS).asNondeterministic()("text", "loss")


def tokenized(parts: DataFrame, tokenizer_path: str) -> DataFrame:
    """The parts of :func:`format_conversations` in token ids.

    Returns ``part``, ``ids``, ``offset`` (ids before it in the stream),
    ``position`` (position id of its first token; the others count on),
    ``loss`` (stretches of ``ids`` to learn) and ``attends`` (``part, begin, end``: the
    stretches of ids in the stream that precede the part in its conversation).
    """
    coded = reliable_checkpoint(parts.select("part", "attends", F.col("offset").alias("char_offset"), _token_ids(tokenizer_path).alias("t")))
    starts = reliable_checkpoint(_running_offset(
        coded.select("part", F.lit(0).alias("first"), F.size("t.ids").cast("bigint").alias("length"))
    ).select("part", "offset"))
    owners = coded.join(starts, "part").select(
        F.col("part").alias("owner"), F.col("offset").alias("begin"), F.col("t.turns").alias("turns")
    )
    # A stretch runs from the start of its part to the end of one of its turns.
    needed = coded.select("part", F.posexplode("attends").alias("i", "a")).select(
        "part", "i", F.col("a.part").alias("owner"), (F.col("a.end") - F.col("a.begin")).cast("int").alias("chars")
    )
    length = F.element_at("turns", F.col("chars"))
    stretches = needed.join(owners, "owner").groupBy("part").agg(
        F.sort_array(F.collect_list(F.struct("i", F.col("owner").alias("part"), "begin", (F.col("begin") + length).alias("end")))).alias("before"),
        F.sum(length).alias("position"),
    )
    return coded.join(starts, "part").join(stretches, "part", "left").select(
        "part", "t.ids", "offset", F.coalesce("position", F.lit(0).cast("bigint")).alias("position"), "t.loss",
        F.coalesce(F.transform("before", lambda a: a.dropFields("i")),
                   F.array().cast("array<struct<part:bigint,begin:bigint,end:bigint>>")).alias("attends"),
    )


def _parsed(pieces: pa.Array) -> pa.Array:
    rows = []
    for conversation in pieces:
        text, learned = [], []
        for piece in conversation.as_py():
            begin, end = piece["begin"], piece["end"]
            text.append(piece["text"][begin:end])
            learned += [unescaped(piece["text"][s["begin"]: s["end"]]) for s in piece["loss"] if begin <= s["begin"] < end]
        whole = "".join(text)
        rows.append({
            "turns": [{"role": unescaped(role), "text": unescaped(body)} for role, body in _TURN.findall(whole)],
            "loss_text": "".join(learned), "formatted_chars": len(whole),
        })
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    return pa.array(rows, pa.struct([
        ("turns", pa.list_(turn)), ("loss_text", pa.string()), ("formatted_chars", pa.int64())]))


def read_conversations(parts: DataFrame, members: DataFrame) -> DataFrame:
    """Put every conversation together again from the stream.

    Returns ``conv_id``, ``turns`` (role and text), ``loss_text`` (all texts to
    learn, joined) and ``formatted_chars``.
    """
    own = F.struct("part", F.col("offset").alias("begin"), (F.col("offset") + F.length("text")).alias("end"))
    needed = parts.select(F.col("part").alias("last"), F.posexplode(F.concat("attends", F.array(own))).alias("i", "piece"))
    held = parts.select("part", "offset", "text", "loss")
    pieces = needed.join(held, F.col("piece.part") == F.col("part")).groupBy("last").agg(
        F.sort_array(F.collect_list(F.struct(
            "i", (F.col("piece.begin") - F.col("offset")).alias("begin"),
            (F.col("piece.end") - F.col("offset")).alias("end"), "text", "loss",
        ))).alias("pieces")
    )
    read = pieces.select(F.col("last").alias("part"), F.arrow_udf(_parsed, _PARSED).asNondeterministic()("pieces").alias("r"))
    return members.join(read, "part").select("conv_id", "r.*")


def digests(read: DataFrame) -> DataFrame:
    """One row per conversation of :func:`read_conversations` with hashes in place of texts."""
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
