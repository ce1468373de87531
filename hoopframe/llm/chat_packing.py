"""Pack conversations into a prefix tree, so that shared turns are stored and trained on only once.

Turns with the same history are deduplicated into one node, owned by the first conversation that contains it. The
nodes a conversation owns form a branch. Sorting branches by fork point puts the tree in depth-first order, and a
running total of their lengths gives every token its offset in a single stream, which is split into fixed-size
packs. No task ever holds the whole tree, a large group of conversations, or all of one long conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from hoopframe.llm.bpe import BytePairCodec
from hoopframe.llm.chat_template import parse_turn, render_turn, unescape
from hoopframe.llm.columns import map_rows, materialize_and_cleanup, sanitize_text
from hoopframe.llm.flat import flatten_lists
from hoopframe.operators.joins import join_skewed
from hoopframe.operators.ranking import number_rows, with_running_total

TOKENISED_SCHEMA = "chat struct<conv_id: long>, depth int, digest decimal(28), token_ids array<int>, loss_mask array<boolean>"
DECODED_SCHEMA = "start long, depth int, role string, text string, loss_text string, formatted_chars long"
TRAINED_ROLE = "assistant"
TURN_BATCH_SIZE = 1024


class PackedChats(NamedTuple):
    """A token stream split into ``packs``, with the stream ``spans`` that make up each of the ``conversations``.

    Every ``start`` and ``end`` is a stream offset, and intervals are half-open. Offset ``p`` is token
    ``p % pack_size`` of pack ``p // pack_size``.
    """

    packs: DataFrame
    conversations: DataFrame
    pack_size: int


def pack_conversations(
    turns: DataFrame, codec: BytePairCodec, pack_size: int = 8192
) -> PackedChats:
    """Tokenise and pack rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Shared prefixes of any length are emitted once. Each ``pack`` has ``pack_size`` ``token_ids`` (the last may have
    fewer) and lists the ``nodes`` it overlaps. A token attends to the earlier tokens of its node and to the node's
    ``ancestors``, which are stream intervals that may lie in earlier packs. ``position_ids`` count along that path,
    so they match the unpacked conversation. ``loss_mask`` covers assistant text; weight it by a node's
    ``n_conversations`` to match training without deduplication. The result does not depend on partitioning.
    Histories are identified by 88-bit hashes.

    Rows are ordered by turn (nulls last), then by role and text. A null role or text is treated as empty, duplicate
    rows are separate turns, and rows with a null ``conv_id`` form one conversation. Empty input yields no packs. A
    conversation may have any length, but each turn must fit in a task's memory.
    """
    text_columns = (sanitize_text(name).alias(name) for name in ("role", "text"))
    sanitized = turns.select(
        struct(col("conv_id").cast("long").alias("conv_id")).alias("chat"),
        "turn",
        *text_columns,
    )
    numbered = number_rows(
        sanitized, ["chat"], ["turn NULLS LAST", "role", "text"], "place"
    )
    digest = "cast(xxhash64(place, role, text) AS decimal(19)) * 16777216 + (hash(place, role, text) >> 8) AS digest"
    hashed = numbered.selectExpr("chat", "place - 1 AS depth", digest, "role", "text")
    tokenised = materialize_and_cleanup(
        map_rows(hashed, partial(_tokenise, codec), TOKENISED_SCHEMA)
    )

    turn_owners = materialize_and_cleanup(
        _assign_turn_owners(
            materialize_and_cleanup(
                tokenised.selectExpr(
                    "chat", "depth", "digest", "size(token_ids) AS length"
                )
            )
        )
    )
    paths = materialize_and_cleanup(_build_conversation_spans(turn_owners))
    packs = _build_packs(
        _build_nodes(turn_owners, paths).join(tokenised, ["chat", "depth"]), pack_size
    )
    return PackedChats(packs, paths.select("chat.conv_id", "spans"), pack_size)


def _tokenise(codec: BytePairCodec, rows: Iterator[dict]) -> Iterator[dict]:
    """Encode each turn's header, body and footer separately, so that no token crosses a loss mask boundary."""
    for turns in batched(rows, TURN_BATCH_SIZE):
        parts = [
            part for turn in turns for part in render_turn(turn["role"], turn["text"])
        ]
        ids, offsets = flatten_lists(
            codec.encode(pa.array(parts, pa.string()), match_added=False)
        )
        loss_flags = [
            flag
            for turn in turns
            for flag in (False, turn["role"] == TRAINED_ROLE, False)
        ]
        mask = np.repeat(loss_flags, np.diff(offsets))
        for turn, start, end in zip(turns, offsets[::3], offsets[3::3]):
            yield turn | {"token_ids": ids[start:end], "loss_mask": mask[start:end]}


def _assign_turn_owners(turns: DataFrame) -> DataFrame:
    """Add each turn's ``position`` in its conversation, and the ``owner`` and ``n_conversations`` of its node."""
    with_offsets = with_running_total(turns, ["chat"], ["depth"], "length", "stop")
    with_history = materialize_and_cleanup(
        with_running_total(with_offsets, ["chat"], ["depth"], "digest", "history")
    )
    node_key = ["depth", "history"]
    owners = with_history.groupBy(*node_key).agg(
        F.min("chat").alias("owner"), expr("count(*) AS n_conversations")
    )
    return (
        join_skewed(with_history, owners, node_key)
        .selectExpr("*", "stop - length AS position")
        .drop("digest", "history")
    )


def _build_conversation_spans(turn_owners: DataFrame) -> DataFrame:
    """Compute each conversation's stream ``spans``, one per branch on its path."""
    segments = materialize_and_cleanup(
        turn_owners.groupBy("chat", "owner").agg(
            F.min("position").alias("fork"), F.max("stop").alias("stop")
        )
    )
    # Depth-first sort key: a branch is followed by its child branches, deepest fork first.
    sort_key = "transform(sort_array(collect_list(struct(fork, owner))), at -> struct(-at.fork, at.owner)) AS route"
    branch_length = expr("max(stop - fork) FILTER (WHERE owner = chat) AS length")
    branches = materialize_and_cleanup(
        segments.groupBy("chat")
        .agg(expr(sort_key), branch_length, F.max("stop").alias("stop"))
        .dropna()
    )
    shifts = with_running_total(branches, [], ["route"], "length", "end").selectExpr(
        "chat AS owner", "end - stop AS shift"
    )
    spans = "sort_array(collect_list(named_struct('start', fork + shift, 'end', stop + shift))) AS spans"
    return (
        join_skewed(segments, shifts, "owner")
        .groupBy("chat")
        .agg(expr(spans), expr("max(shift) AS shift"))
    )


def _build_nodes(turn_owners: DataFrame, paths: DataFrame) -> DataFrame:
    ancestor_spans = "transform(spans, span -> named_struct('start', span.start, 'end', least(span.end, position + shift)))"
    node = f"""named_struct('start', position + shift, 'end', stop + shift, 'depth', depth,
        'n_conversations', n_conversations, 'ancestors', filter({ancestor_spans}, span -> span.start < span.end)) AS node"""
    return join_skewed(turn_owners.filter("owner = chat"), paths, "chat").selectExpr(
        "chat", "depth", "position", node
    )


def _build_packs(nodes: DataFrame, pack_size: int) -> DataFrame:
    size = f"{int(pack_size)}L"
    pieces = nodes.selectExpr(
        "*",
        f"explode(sequence(node.start DIV {size}, (node.end - 1) DIV {size})) AS pack",
    )
    start = f"greatest(pack * {size} - node.start, 0)"
    end = f"least((pack + 1) * {size}, node.end) - node.start"
    piece = """struct(node, slice(token_ids, skipped + 1, length) AS ids, slice(loss_mask, skipped + 1, length) AS mask,
                      position + skipped AS position)"""
    pieces = pieces.selectExpr(
        "*", f"int({start}) AS skipped", f"int({end} - {start}) AS length"
    )
    positions = "flatten(transform(pieces, one -> sequence(one.position, one.position + size(one.ids) - 1)))"
    return (
        pieces.groupBy("pack")
        .agg(expr(f"sort_array(collect_list({piece})) AS pieces"))
        .selectExpr(
            *(
                "pack",
                "flatten(pieces.ids) AS token_ids",
                f"{positions} AS position_ids",
            ),
            *("flatten(pieces.mask) AS loss_mask", "pieces.node AS nodes"),
        )
    )


def unpack_conversations(packed: PackedChats, codec: BytePairCodec) -> DataFrame:
    """Reconstruct conversations from the packs, as one row per turn with ``conv_id`` and ``DECODED_SCHEMA``.

    ``depth`` orders the turns. ``loss_text`` is the unescaped text covered by the loss mask.
    """
    size = f"{int(packed.pack_size)}L"
    start = f"greatest(node.start - pack * {size}, 0)"
    end = f"least(node.end - pack * {size}, {size})"
    slice_expr = f"slice({{}}, int({start}) + 1, int({end} - {start}))".format
    piece = f"struct(node.start, node.depth, struct(pack, {slice_expr('token_ids')} ids, {slice_expr('loss_mask')} mask) AS piece)"
    pieces = packed.packs.selectExpr(
        f"inline(transform(nodes, node -> {piece}))"
    ).groupBy("start", "depth")
    nodes = pieces.agg(expr("sort_array(collect_list(piece)) AS pieces"))
    nodes = nodes.selectExpr(
        "start", "depth", "flatten(pieces.ids) AS ids", "flatten(pieces.mask) AS mask"
    )
    turns = map_rows(nodes, partial(_decode, codec), DECODED_SCHEMA).selectExpr(
        "*", f"start DIV {size} AS pack"
    )

    spans = packed.conversations.selectExpr("conv_id", "explode(spans) AS span")
    spans_by_pack = spans.selectExpr(
        "*",
        f"explode(sequence(span.start DIV {size}, (span.end - 1) DIV {size})) AS pack",
    )
    return (
        join_skewed(spans_by_pack, turns, "pack")
        .filter("start >= span.start AND start < span.end")
        .drop("pack", "span")
    )


def _decode(codec: BytePairCodec, rows: Iterator[dict]) -> Iterator[dict]:
    for nodes in batched(rows, TURN_BATCH_SIZE):
        id_lists = (
            [node["ids"] for node in nodes],
            [node["ids"][node["mask"]] for node in nodes],
        )
        for node, formatted, loss_text in zip(
            nodes, *(codec.decode(pa.array(ids)) for ids in id_lists)
        ):
            role, text = parse_turn(formatted)
            yield node | {
                "role": role,
                "text": text,
                "loss_text": unescape(loss_text),
                "formatted_chars": len(formatted),
            }
