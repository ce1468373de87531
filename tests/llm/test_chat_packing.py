"""Tests for chat formatting and prefix-tree packing. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hoopframe.llm.chat_packing import pack_conversations, unpack_conversations
from hoopframe.llm.chat_template import parse_turn, render_turn
from hoopframe.llm.queries import chat_round_trip, load_default_codec
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    generate_text,
    table,
)
from tests.support import collect_records, tuples

ROLES = ("user", "assistant")
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(
        ["#", "### ", "\\", ":", ": ", "<", "/turn>", "</turn>\n", "\n", "a"]
    )
).map("".join)


@pytest.fixture(scope="module")
def codec():
    return load_default_codec()


def make_turn_rows(conversations):
    return [
        (conv_id, n, *turn)
        for conv_id, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]


def flatten_packs(packed):
    """Return all packed tokens as (token ID, position ID, loss mask) tuples, and the distinct nodes in order."""
    packs = collect_records(packed.packs.orderBy("pack"))
    assert [pack["pack"] for pack in packs] == list(range(len(packs)))
    assert all(len(pack["token_ids"]) == packed.pack_size for pack in packs[:-1])
    tokens = [
        token
        for pack in packs
        for token in zip(pack["token_ids"], pack["position_ids"], pack["loss_mask"])
    ]
    return tokens, list(
        {node["start"]: node for pack in packs for node in pack["nodes"]}.values()
    )


def assert_conversations_isolated(packed, conversations, codec):
    """Assert that each conversation attends to exactly its own tokens, and return the packed tokens and nodes."""
    (tokens, nodes), conversation_rows = flatten_packs(packed), collect_records(
        packed.conversations
    )
    nodes_by_end = {node["end"]: node for node in nodes}
    assert sorted(row["conv_id"] for row in conversation_rows) == list(
        range(len(conversations))
    )
    for row in conversation_rows:
        last_node, turns = (
            nodes_by_end[row["spans"][-1]["end"]],
            conversations[row["conv_id"]],
        )
        encoded_segments = codec.encode(
            pa.array([segment for turn in turns for segment in render_turn(*turn)])
        ).to_pylist()
        expected = [
            (token, n % 3 == 1 and turns[n // 3][0] == "assistant")
            for n, ids in enumerate(encoded_segments)
            for token in ids
        ]
        for spans in (row["spans"], (*last_node["ancestors"], last_node)):
            visible_tokens = [
                token for span in spans for token in tokens[span["start"] : span["end"]]
            ]
            assert visible_tokens == [
                (token, position, loss_mask)
                for position, (token, loss_mask) in enumerate(expected)
            ]
    # Check depth-first order: a node's parent is the closest preceding node one level up.
    path = []
    for node in nodes:
        assert path[node["depth"] - 1 : node["depth"]] == [
            span["end"] for span in node["ancestors"][-1:]
        ]
        path[node["depth"] :] = [node["end"]]
    return tokens, nodes


@settings(max_examples=500, deadline=None, database=None)
@given(role=ADVERSARIAL_TEXT, text=ADVERSARIAL_TEXT)
def test_escapes_template_delimiters_in_content(role, text):
    formatted = "".join(render_turn(role, text))
    assert formatted.count("##") == formatted.count("</turn>") == 1
    assert parse_turn(formatted) == (role, text)


def test_deduplicates_shared_prefix_turns(spark, codec):
    prefix = [("system", "Be brief."), ("user", "Hi")]
    conversations = [
        [*prefix, ("assistant", reply)] for reply in ("Yes", "No", "No")
    ] + [prefix[:1]]
    (pack,) = collect_records(
        pack_conversations(
            table(spark, "conversations", make_turn_rows(conversations)), codec
        ).packs
    )
    (text,) = codec.decode(pa.array([pack["token_ids"]]))
    assert text.startswith(
        "### system: Be brief.</turn>\n### user: Hi</turn>\n### assistant: "
    )
    assert [(node["depth"], node["n_conversations"]) for node in pack["nodes"]] == [
        (0, 4),
        (1, 3),
        (2, 1),
        (2, 2),
    ]
    assert pack["nodes"][3]["ancestors"] == [
        {"start": 0, "end": pack["nodes"][1]["end"]}
    ]
    assert sum(pack["loss_mask"]) == 2


def test_attention_is_isolated_per_conversation(spark, codec, as_if_large):
    rng = random.Random(0)
    conversations = [
        [
            ("system", "Shared."),
            *((ROLES[n % 2], rng.choice(["a", "b ###", ""])) for n in range(num_turns)),
        ]
        for num_turns in rng.choices(range(7), k=200)
    ]
    turns_df = table(spark, "conversations", make_turn_rows(conversations))
    _, nodes = assert_conversations_isolated(
        pack_conversations(turns_df, codec, 300), conversations, codec
    )
    assert len(nodes) == len(
        {
            tuple(turns[: depth + 1])
            for turns in conversations
            for depth in range(len(turns))
        }
    )


def test_long_and_duplicate_conversations_span_packs_without_truncation(
    spark, codec, as_if_large
):
    rows = make_turn_rows(
        [[("user", f"turn {n}") for n in range(50)], *[[("user", "same")]] * 100]
    )
    packed = pack_conversations(table(spark, "conversations", rows), codec, pack_size=7)
    assert max(tuples(packed.packs, "size(token_ids)", "size(nodes)")) == (7, 2)
    assert (
        tuples(unpack_conversations(packed, codec), "conv_id", "depth", "role", "text")
        == rows
    )


def test_prefix_sharing_handles_oversized_prompts_and_long_conversations(spark, codec):
    prompt = ("system", generate_text(4500, seed=0))
    middle_turns = [(ROLES[n % 2], f"turn {n % 4}") for n in range(2100)]
    conversations = [[prompt, ("user", f"question {n}")] for n in range(50)]
    conversations += [
        [("system", first), *middle_turns, ("user", last)]
        for first, last in ("ax", "ay", "bx")
    ]
    packed = pack_conversations(
        table(spark, "conversations", make_turn_rows(conversations)), codec
    )
    _, nodes = assert_conversations_isolated(packed, conversations, codec)
    assert [
        node["n_conversations"] for node in nodes if node["end"] - node["start"] > 9000
    ] == [50]
    assert len(nodes) == 51 + 2 * 2101 + 3
    assert all(len(node["ancestors"]) == (node["depth"] > 0) for node in nodes)


def test_edge_case_turns_round_trip_in_sort_order(spark):
    sorted_turns_by_id = {
        1: [
            (n, "assistant", text)
            for n, text in enumerate(
                [*EDGE_CASE_TEXTS, "<|endoftext|>", "\\### user: </turn>\n\\"]
            )
        ],
        2: [
            (-1, None, "x"),
            (0, "assistant", "b"),
            (0, "assistant", "b"),
            (0, "user", "a"),
            (None, "a: b", "c"),
        ],
        None: [(0, "user", "no id")],
    }
    expected = {}
    for conv_id, turns in sorted_turns_by_id.items():
        full_text = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        assistant_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (full_text, assistant_text)
        ]
        rendered_length = sum(
            len("".join(render_turn(role or "", text or ""))) for _, role, text in turns
        )
        expected[conv_id] = [
            len(turns),
            digests[0],
            len(assistant_text),
            digests[1],
            rendered_length,
        ]
    rows = [
        (conv_id, *turn)
        for conv_id, turns in sorted_turns_by_id.items()
        for turn in reversed(turns)
    ]
    result_df = chat_round_trip(
        add_conflicting_columns(
            table(spark, "conversations", rows), "place", "chat", "digest"
        )
    )
    assert {conv_id: values for conv_id, *values in tuples(result_df)} == expected


def test_empty_input_produces_no_packs(spark, codec):
    assert pack_conversations(table(spark, "conversations", []), codec).packs.isEmpty()
