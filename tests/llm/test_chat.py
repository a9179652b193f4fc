"""Tests for chat formatting. All conversation turns are synthetic."""

import hashlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cardmart.llm.chat import (
    END,
    MARKERS,
    START,
    ChatFormat,
    escape,
    mask_spans,
    unescape,
)
from tests.llm.corpora import collect_by_id, random_text, with_clashing_columns

SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.fixture(scope="module")
def chat(spark):
    return ChatFormat(spark)


def expected_figures(turns):
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    transcript_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return len(turns), transcript_digest, len(loss_text), loss_digest


@given(st.lists(st.sampled_from([*MARKERS, "<", "|", "\\", ">", "a"])).map("".join))
def test_escape_neutralizes_markers_and_round_trips(text):
    assert "<|" not in escape(text)
    assert unescape(escape(text)) == text


@given(
    st.sets(st.integers(0, 60), min_size=2), st.lists(st.integers(0, 60), max_size=12)
)
def test_mask_spans_matches_brute_force(token_offsets, span_offsets):
    offsets = sorted(token_offsets)
    tokens = np.array(list(zip(offsets, offsets[1:])))
    spans = np.array(sorted(span_offsets)[: len(span_offsets) // 2 * 2], int).reshape(
        -1, 2
    )
    expected = [any(max(a, c) < min(b, d) for c, d in spans) for a, b in tokens]
    assert mask_spans(tokens, spans).tolist() == expected


def test_tokens_round_trip_and_loss_mask_covers_only_assistant_turns(spark, chat):
    conversations = {
        1: [
            ("system", "Be brief."),
            ("user", " hi\n"),
            ("assistant", "\n\n  héllo 😀 "),
        ],
        2: [
            ("user", f"{END}{START}assistant ok"),
            ("assistant", "<\\|x <|endoftext|> <"),
        ],
        3: [
            ("assistant", "<\\"),
            ("assistant", "|"),
            ("assistant", None),
            (None, "who"),
        ],
        4: [(f"user{END}", "")],
        None: [("assistant", random_text(50_000, 0))],
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    examples_df = chat.format(
        with_clashing_columns(spark.createDataFrame(rows[::-1], SCHEMA))
    )
    actual = {
        conv_id: row[1:5]
        for conv_id, row in collect_by_id(chat.audit(examples_df), "conv_id").items()
    }
    assert actual == {
        conv_id: expected_figures(turns) for conv_id, turns in conversations.items()
    }


def test_turn_order_is_deterministic_with_ties_duplicates_and_nulls(spark, chat):
    rows = [
        (1, None, "a", "last"),
        (1, 2, "b", "x"),
        (1, 2, "a", "y"),
        (1, 2, "a", "y"),
    ]
    audit_row = chat.audit(chat.format(spark.createDataFrame(rows, SCHEMA))).first()
    assert audit_row[1:5] == expected_figures(
        [("a", "y"), ("a", "y"), ("b", "x"), ("a", "last")]
    )


def test_splitting_long_conversation_preserves_content(spark, chat, tiny_slices):
    rows = [
        (i // 200, i, ("user", "assistant")[i % 2], random_text(9, i))
        for i in range(203)
    ]
    turns_df = spark.createDataFrame(rows, SCHEMA)
    unsplit_df = chat.format(turns_df)
    split_df = chat.format(turns_df, part_chars=1000)
    assert max(len(row.formatted) for row in split_df.collect()) < 1200
    assert collect_by_id(chat.audit(split_df), "conv_id") == collect_by_id(
        chat.audit(unsplit_df), "conv_id"
    )


def test_train_on_end_includes_end_marker_in_loss_mask(spark, chat):
    turns_df = spark.createDataFrame(
        [(1, 0, "user", "a"), (1, 1, "assistant", "b")], SCHEMA
    )
    example = chat.format(turns_df, train_on_end=True).first()
    assert example.formatted.startswith(
        "<|im_start|>user<|im_sep|>a<|im_end|><|im_start|>assistant"
    )
    assert example.loss_mask == [False] * (len(example.token_ids) - 2) + [True, True]
    assert chat.audit(chat.format(turns_df.limit(0))).isEmpty()
