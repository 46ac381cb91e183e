"""Chat formatting for training, with the opening turns that conversations share
written only once.

Conversations form a prefix tree of turns.  A turn belongs to the conversation with the
smallest id among those that open alike up to it, so what a conversation owns is one
branch: its last turns.  The branches are laid out depth-first in one long sequence of
tokens.  Each turn says where its tokens stand there, at which position of its
conversation they begin, and which intervals of the sequence they attend to: those of
the turns before it.  Training on the layout sees every conversation whole.

Template: ``[INST]role[/INST]text</s>`` for every turn.  In roles and texts a backslash
goes into each control string, behind any that are there, and comes out again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callboard.llm.batches import record_batches
from callboard.llm.bpe import decode_tokens, encode
from callboard.session import reliable_checkpoint

TURN, SAID, END = "[INST]", "[/INST]", "</s>"
CONTROLS = (TURN, SAID, END, "<s>")
TRAINED_ROLE = "assistant"

_ESCAPE = re.compile("|".join(f"{re.escape(c[0])}(?=\\\\*{re.escape(c[1:])})" for c in CONTROLS))
_UNESCAPE = re.compile("|".join(f"(?<={re.escape(c[0])})\\\\(?=\\\\*{re.escape(c[1:])})" for c in CONTROLS))
_FORMATTED = re.compile(f"{re.escape(TURN)}(.*?){re.escape(SAID)}(.*){re.escape(END)}", re.DOTALL)


def escape(text: str) -> str:
    """Text without control strings."""
    return _ESCAPE.sub(lambda first: first[0] + "\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub("", text)


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """A turn by the template: what precedes the text, the text, and what follows."""
    return TURN + escape(role) + SAID, escape(text), END


class ChatForest(NamedTuple):
    """The tree's turns, once each: ``alone`` those of conversations that share none, and
    ``shared`` all others.

    Columns: ``conv_id`` and ``turn_no`` (from 1) in the conversation that owns the turn,
    ``start`` (its first token's place in the whole sequence), ``position`` (that token's
    number in the conversation, from 0), ``token_ids`` (little-endian unsigned 32-bit
    integers), ``loss_from`` and ``loss_to`` (the trained tokens among them) and
    ``attends`` (intervals ``start`` to ``end`` of earlier tokens).

    ``paths`` has one row per conversation and owner of some of its turns: ``conv_id``,
    ``owner``, ``first`` and ``last`` (numbers of these turns) and ``tokens``.
    """

    alone: DataFrame
    shared: DataFrame
    paths: DataFrame


def _given(conversations: DataFrame) -> DataFrame:
    """The turns with what puts them in order.  ``content`` stands for role and text."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    return conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint"),
        F.col("turn").cast("bigint"),
        role.alias("role"),
        F.substring(text, 1, 32).alias("opening"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("content"),
        text.alias("text"),
    )


def _in_order(turns: DataFrame) -> DataFrame:
    """Each conversation in one partition, its turns in order."""
    return turns.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_first("turn"), "role", "opening", "content"
    )


def _token_counts(turns: DataFrame, rank_path: str) -> DataFrame:
    """Replaces ``text`` by the number of tokens of the formatted turn."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = zip(batch.column("role"), batch.column("text"))
            counts = [sum(len(encode(p, rank_path)) for p in format_turn(r.as_py(), t.as_py())) for r, t in texts]
            yield pa.RecordBatch.from_arrays(
                [*batch.drop_columns("text").columns, pa.array(counts, pa.int64())],
                [*batch.drop_columns("text").schema.names, "tokens"],
            )

    return turns.mapInArrow(
        run, "conv_id bigint, turn bigint, role string, opening string, content binary, tokens bigint"
    )


def _tree_nodes(turns: DataFrame) -> DataFrame:
    """Numbers the turns and names their nodes in the tree: conversations that open
    alike have equal names up to where they part."""
    schema = pa.schema([("conv_id", pa.int64()), ("turn_no", pa.int64()), ("node", pa.binary()), ("tokens", pa.int64())])

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        conversation, number, node = None, 0, b""
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("conv_id", "content", "tokens"))
            for conv_id, content, tokens in zip(*columns):
                if conv_id != conversation:
                    conversation, number, node = conv_id, 0, b""
                number += 1
                node = hashlib.blake2b(node + content, digest_size=16).digest()
                yield conv_id, number, node, tokens

    return _in_order(turns).mapInArrow(
        lambda batches: record_batches(nodes(batches), schema), "conv_id bigint, turn_no bigint, node binary, tokens bigint"
    )


def _laid_out(branches: DataFrame) -> DataFrame:
    """Adds ``start``: the tokens of all branches before this one, depth-first.

    Sorted by range, so a tree may span partitions; only their totals are summed in one
    place.
    """
    part = reliable_checkpoint(branches.repartitionByRange("route").select("*", F.spark_partition_id().alias("part")))
    totals = part.groupBy("part").agg(F.sum("tokens").alias("total"))
    before = F.coalesce(F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    earlier = Window.partitionBy("part").orderBy("route").rowsBetween(Window.unboundedPreceding, -1)
    return part.join(totals.select("part", before.alias("before")), "part").select(
        "owner", (F.col("before") + F.coalesce(F.sum("tokens").over(earlier), F.lit(0))).alias("start")
    )


def _placed(turns: DataFrame, layout: DataFrame) -> DataFrame:
    """Each conversation's turns in order, behind its place in the layout, so that one
    shuffle brings both together."""
    none = F.lit(None)
    places = layout.select(
        "conv_id",
        none.cast("bigint").alias("turn"),
        *[none.cast("string").alias(c) for c in ("role", "opening")],
        none.cast("binary").alias("content"),
        none.cast("string").alias("text"),
        F.struct("first", "start", "position", "attends", "alone").alias("layout"),
    )
    return _in_order(turns.withColumn("layout", none.cast(places.schema["layout"].dataType)).unionByName(places))


def _as_tokens(placed: DataFrame, alone: bool, rank_path: str) -> DataFrame:
    """The owned turns of the conversations that share none, or of the others."""
    columns = {
        "conv_id": pa.int64(),
        "turn_no": pa.int64(),
        "start": pa.int64(),
        "position": pa.int64(),
        "token_ids": pa.binary(),
        "loss_from": pa.int64(),
        "loss_to": pa.int64(),
        "attends": pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])),
    }

    def owned(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                for row in batch.slice(at, 1024).to_pylist():
                    if row["layout"]:
                        place = row["layout"]
                        number, start, position = 0, place["start"], place["position"]
                        continue
                    number += 1
                    if number < place["first"] or place["alone"] != alone:
                        continue
                    pieces = [encode(piece, rank_path) for piece in format_turn(row["role"], row["text"])]
                    ids = np.array(sum(pieces, []), "<u4")
                    trained = len(pieces[1]) if row["role"] == TRAINED_ROLE else 0
                    own = [{"start": place["start"], "end": start}] if start > place["start"] else []
                    yield (
                        row["conv_id"], number, start, position, ids.tobytes(),
                        len(pieces[0]), len(pieces[0]) + trained, place["attends"] + own,
                    )
                    start, position = start + len(ids), position + len(ids)

    return placed.mapInArrow(
        lambda batches: record_batches(owned(batches), pa.schema(columns)),
        "conv_id bigint, turn_no bigint, start bigint, position bigint, token_ids binary, loss_from bigint, "
        "loss_to bigint, attends array<struct<start: bigint, end: bigint>>",
    )


def chat_forest(conversations: DataFrame, rank_path: str) -> ChatForest:
    """Format all conversations as one prefix tree.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns go by number, nulls first; of equal numbers by role, then text.  Null roles
    and texts count as empty.  Rows without ``conv_id`` belong to no conversation and
    are left out.  Equal conversations own one branch together.  An empty table gives
    empty results.
    """
    turns = _given(conversations)
    nodes = reliable_checkpoint(_tree_nodes(_token_counts(turns, rank_path)))
    owners = nodes.groupBy("node").agg(F.min("conv_id").alias("owner"))
    paths = reliable_checkpoint(
        nodes.join(owners, "node")
        .groupBy("conv_id", "owner")
        .agg(F.min("turn_no").alias("first"), F.max("turn_no").alias("last"), F.sum("tokens").alias("tokens"))
    )
    # One entry per branch that a conversation passes through.  A branch comes before
    # those that leave it, and of these the ones that leave it last come first.
    steps = F.sort_array(F.collect_list(F.struct("first", "owner", "tokens")))
    routes = paths.groupBy("conv_id").agg(steps.alias("steps"), F.max("last").alias("turns"))
    own = F.element_at("steps", -1)
    branches = routes.where(own["owner"] == F.col("conv_id")).select(
        F.col("conv_id").alias("owner"),
        F.flatten(F.transform("steps", lambda s: F.array(-s["first"], s["owner"]))).alias("route"),
        own["tokens"].alias("tokens"),
    )
    readers = paths.groupBy("owner").agg(F.count("*").alias("readers"))
    starts = reliable_checkpoint(_laid_out(branches).join(readers, "owner"))
    before = F.col("owner") != F.col("conv_id")
    interval = F.struct(F.col("start"), (F.col("start") + F.col("tokens")).alias("end"))
    layout = (
        paths.join(starts, "owner")
        .groupBy("conv_id")
        .agg(
            F.max(F.when(~before, F.col("first"))).alias("first"),
            F.max(F.when(~before, F.col("start"))).alias("start"),
            F.coalesce(F.sum(F.when(before, F.col("tokens"))), F.lit(0)).alias("position"),
            (F.max("readers") + F.count("*") == 2).alias("alone"),
            F.sort_array(F.collect_list(F.when(before, F.struct("first", interval.alias("at"))))).alias("held"),
        )
        .select(
            "conv_id",
            F.coalesce("first", F.lit((1 << 63) - 1)).alias("first"),  # it owns none of its turns
            "start",
            "position",
            F.col("held.at").alias("attends"),
            "alone",
        )
    )
    placed = _placed(turns, layout)
    return ChatForest(_as_tokens(placed, True, rank_path), _as_tokens(placed, False, rank_path), paths)


def read_conversations(forest: ChatForest, rank_path: str) -> DataFrame:
    """Put every conversation together again from the tokens of the tree.

    Columns: ``conv_id``, ``turn_no``, ``formatted`` (the turn by the template) and
    ``trained`` (the text under the loss mask), both as bytes.  The rows of a
    conversation lie together and in order in one partition.
    """
    columns = ["turn_no", "token_ids", "loss_from", "loss_to"]
    numbers = F.explode(F.sequence("first", "last")).alias("turn_no")
    held = forest.shared.select(F.col("conv_id").alias("owner"), *columns)
    joined = forest.paths.select("conv_id", "owner", numbers).join(held, ["owner", "turn_no"]).select("conv_id", *columns)

    def decoded(turns: DataFrame) -> DataFrame:
        formatted = decode_tokens(turns, rank_path).withColumnRenamed("decoded", "formatted")
        loss = F.expr("substring(token_ids, cast(4 * loss_from + 1 as int), cast(4 * (loss_to - loss_from) as int))")
        trained = decode_tokens(formatted.withColumn("token_ids", loss), rank_path)
        return trained.select("conv_id", "turn_no", "formatted", F.col("decoded").alias("trained"))

    return decoded(forest.alone.select("conv_id", *columns)).union(decoded(joined.repartition("conv_id").sortWithinPartitions("conv_id", "turn_no")))


def conversation_digests(read: DataFrame) -> DataFrame:
    """One row per conversation of ``read_conversations``: ``n_turns``, ``turns_sha256``
    (role and text of every turn, each followed by a line break), ``loss_chars`` and
    ``loss_sha256`` (the trained texts, unescaped) and ``formatted_chars``."""
    columns = [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string())]
    columns += [("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        conversation = None
        result = lambda: (conversation, n, turns.hexdigest(), trained_chars, loss.hexdigest(), chars)
        for batch in batches:
            names = ("conv_id", "formatted", "trained")
            for conv_id, formatted, trained in zip(*(batch.column(c) for c in names)):
                if conv_id.as_py() != conversation:
                    if conversation is not None:
                        yield result()
                    conversation, n, trained_chars, chars = conv_id.as_py(), 0, 0, 0
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                whole = formatted.as_py().decode()
                role, text = map(unescape, _FORMATTED.fullmatch(whole).groups())
                learned = unescape(trained.as_py().decode())
                turns.update(f"{role}\n{text}\n".encode())
                loss.update(learned.encode())
                n, chars, trained_chars = n + 1, chars + len(whole), trained_chars + len(learned)
        if conversation is not None:
            yield result()

    return read.mapInArrow(
        lambda batches: record_batches(digests(batches), pa.schema(columns)),
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )
