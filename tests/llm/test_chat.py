"""Tests for chat layout detection and formatting. All conversations are synthetic."""

import json
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st

from tests.llm.corpora import sample_rows, sorted_rows, with_conflicting_columns
from viewledger.llm import queries
from viewledger.llm.chat_format import ChatTemplate
from viewledger.llm.chat_layouts import (
    Layout,
    LayoutRegistry,
    TurnSpec,
    field_paths,
    fingerprint,
)

TEMPLATE = ChatTemplate()
CONTROL_TOKENS = [
    TEMPLATE.turn_start,
    TEMPLATE.text_start,
    TEMPLATE.turn_end,
    *TEMPLATE.reserved,
]
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*CONTROL_TOKENS, "\\", "<", "<|im_", "end|>", "\n", "😀"])
).map("".join)
SAMPLE_TURNS = [("user", "Hi"), ("assistant", "Yes")]


def records(spark, rows: list[tuple]):
    return spark.createDataFrame(
        rows, "conv_id long, position long, record string"
    ).coalesce(2)


def digests(conv_id: int | None, turns: list[tuple[str, str]]) -> tuple:
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    full_digest, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
    )
    return (
        conv_id,
        len(turns),
        full_digest,
        len(loss_text),
        loss_digest,
        len(TEMPLATE.render(turns)[0]),
    )


def test_query_round_trips_all_sample_conversations(spark, test_data):
    turns_by_conv = defaultdict(list)
    rows = sample_rows(test_data, "conversations", "conv_id", "turn", "role", "text")
    for conv_id, _, role, text in sorted(rows):
        turns_by_conv[conv_id].append((role, text))
    result = queries.formatted_conversations(spark, str(test_data / "sf0.01"))
    assert sorted_rows(result) == sorted_rows(
        digests(*conversation) for conversation in turns_by_conv.items()
    )


@trials(deadline=None)
@given(
    st.lists(
        st.tuples(st.just("assistant") | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4
    )
)
def test_render_escapes_control_tokens_and_round_trips(turns):
    text, loss_spans = TEMPLATE.render(turns)
    assert TEMPLATE.parse(text) == turns
    assert [text.count(token) for token in CONTROL_TOKENS] == [len(turns)] * 3 + [0] * 5
    assistant_texts = [content for role, content in turns if role == "assistant"]
    assert [
        TEMPLATE.unescape(text[start:end]) for start, end in loss_spans
    ] == assistant_texts


def test_fingerprint_depends_only_on_field_paths():
    same_paths = [{"a": [{"b": 1}], "c": None}, {"c": "x", "a": [{"b": 2}, {"b": 3}]}]
    different_paths = [
        {"a": {"b": 1}, "c": 1},
        {"a": 1, "a.b": 1, "c": 1},
        {"a": [{"b": 1}]},
    ]
    fingerprints = [
        fingerprint(field_paths(record)) for record in same_paths + different_paths
    ]
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == 4


def test_normalizes_layouts_to_canonical_turns(spark):
    parts = [{"type": "text", "text": "Yes"}]
    cases = [
        ({"prompt": "Hi", "completion": "Yes", "id": 7}, SAMPLE_TURNS),
        ({"instruction": "Hi", "input": "", "output": "Yes"}, SAMPLE_TURNS),
        (
            {"instruction": "Hi", "input": "x", "output": 4},
            [("user", "Hi\n\nx"), ("assistant", "4")],
        ),
        (
            {"system": "Be", "question": "Hi", "answer": "Yes"},
            [("system", "Be"), *SAMPLE_TURNS],
        ),
        (
            {
                "conversations": [
                    {"from": "human", "value": "Hi"},
                    {"from": "gpt", "value": "Yes"},
                ]
            },
            SAMPLE_TURNS,
        ),
        (
            {
                "messages": [
                    {"role": "user", "content": "Hi"},
                    {"role": "assistant", "content": parts},
                ],
            },
            SAMPLE_TURNS,
        ),
        ({"contents": [{"role": "model", "parts": parts}]}, SAMPLE_TURNS[1:]),
        ({"role": None, "text": None}, [("", "")]),
        ({"ask": "Hi"}, SAMPLE_TURNS[:1]),
        ({"unknown": "Hi"}, None),
        ([1], None),
    ]
    pinned = {
        fingerprint(frozenset({"ask"})): Layout(
            "own", (), (TurnSpec(("ask",), role="user"),)
        )
    }
    rows = [(n, 0, json.dumps(record)) for n, (record, _) in enumerate(cases)]
    parsed_rows = (
        LayoutRegistry(pinned=pinned).canonical_turns(records(spark, rows)).collect()
    )
    assert [row.turns for row in parsed_rows] == [turns for _, turns in cases]
    assert all(
        row.fingerprint and bool(row.layout) == bool(row.turns) for row in parsed_rows
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    long_text = "</s>\\" * 300_000
    turns = [
        (1, 0, None, None),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "b"),
        (1, 1, "user", "a"),
        (1, 9000, "assistant", long_text),
        (1, None, "user", "😀"),
        (None, 0, "assistant", ""),
    ]
    rows = [
        (n, pos, json.dumps({"role": role, "text": text}))
        for n, pos, role, text in turns
    ]
    rows = [*reversed(rows), (1, 2, None), (1, 3, '{"cut'), (2, 0, "{}")]
    turns_df = LayoutRegistry().canonical_turns(
        with_conflicting_columns(records(spark, rows))
    )
    expected = [
        digests(
            conv_id,
            [(role or "", text or "") for n, _, role, text in turns if n == conv_id],
        )
        for conv_id in (1, None)
    ]
    assert sorted_rows(TEMPLATE.audit(TEMPLATE.format(turns_df))) == expected
    assert TEMPLATE.audit(TEMPLATE.format(turns_df.limit(0))).collect() == []


def test_splits_long_conversation_into_bounded_parts(spark):
    turns = [(("user", "assistant")[n % 2], f"turn {n}") for n in range(3000)]
    rows = [(1, n, [turn]) for n, turn in enumerate(turns)]
    ddl = "conv_id long, position long, turns array<struct<role: string, text: string>>"
    parts_df = TEMPLATE.format(
        spark.createDataFrame(rows, ddl), section_positions=500, part_chars=2000
    )
    assert max(len(row.text) for row in parts_df.collect()) < 4000
    assert sorted_rows(TEMPLATE.audit(parts_df)) == [digests(1, turns)]


def test_is_whole_is_set_only_for_single_part_conversations(spark):
    positions_by_conv = {
        1: [0, 9],
        2: [0, 10],
        3: [-10, 3],
        4: [5, None],
        5: [20],
        None: [1, 2, 3],
    }
    turns_by_conv = {
        n: [("assistant", f"{pos} " * 10) for pos in positions]
        for n, positions in positions_by_conv.items()
    }
    rows = [
        (n, pos, [turn])
        for n, positions in positions_by_conv.items()
        for pos, turn in zip(positions, turns_by_conv[n])
    ]
    ddl = "conv_id long, position long, turns array<struct<role: string, text: string>>"
    parts_df = TEMPLATE.format(
        spark.createDataFrame(rows, ddl), section_positions=10, part_chars=60
    )
    assert sorted_rows(parts_df.filter("is_whole").select("conv_id")) == [(1,)]
    assert sorted_rows(TEMPLATE.audit(parts_df)) == [
        digests(n, turns) for n, turns in turns_by_conv.items()
    ]


def test_rejects_overlapping_control_tokens():
    with pytest.raises(ValueError, match="end of one marker"):
        ChatTemplate(turn_start="###")
