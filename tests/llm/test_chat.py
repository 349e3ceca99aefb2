"""Tests for replaying chat events and rendering conversations. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starcast.llm.__main__ import main
from starcast.llm.chat import (
    ChatMessage,
    ChatTemplate,
    audit_conversations,
    format_conversations,
    turns_to_events,
)
from starcast.sources.tables import create_literal_df
from tests.helpers import assert_same_rows
from tests.llm.corpora import with_clashing_columns

EVENT_SCHEMA = (
    "conv_id long, turn long, seq long, kind string, role string, text string"
)
TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATES = [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>")]
TEXT_FRAGMENTS = [
    "\\",
    "<",
    "turn>",
    "/",
    "assistant",
    "😀",
    *TEMPLATES[0].markers,
    *TEMPLATES[1].markers,
]
ADVERSARIAL_TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=6).map(
    "".join
)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("template", TEMPLATES)
@given(
    st.lists(
        st.builds(
            ChatMessage,
            ADVERSARIAL_TEXT_STRATEGY | st.just("assistant"),
            ADVERSARIAL_TEXT_STRATEGY | st.text(),
        ),
        max_size=5,
    )
)
def test_adversarial_text_cannot_inject_turns_or_shift_loss_mask(template, messages):
    text, spans = template.render(messages)
    assert list(template.parse(text)) == messages
    assert {text.count(marker) for marker in template.markers} == {len(messages)}
    assistant_texts = [
        message.text for message in messages if message.role == "assistant"
    ]
    assert [
        template.unescape(text[start:stop]) for start, stop in spans
    ] == assistant_texts


def test_rejects_markers_that_could_overlap():
    with pytest.raises(ValueError, match="first character"):
        ChatTemplate(opening="### ")


def test_out_of_order_events_resolve_to_final_messages(spark):
    events = [
        (0, "message", "user", "Whta is"),
        (1, "message", "assistant", None),
        (1, "delta", None, "No id"),
        (0, "edit", None, "What is 1+1?"),
        (1, "regenerate", None, "It"),
        (1, "delta", None, " is"),
        (1, "typing", None, "ignored"),
        (1, None, None, "ignored"),
        (1, "delta", None, " is"),
        (1, "delta", None, " 2."),
        (2, "message", "user", "sent by mistake"),
        (2, "delete", None, None),
        (3, "delta", "assistant", "start was lost"),
    ]
    rows = [(1, turn, seq, *rest) for seq, (turn, *rest) in enumerate(events)] * 2
    rows += [(2, 0, 0, "message", "user", "gone"), (2, 0, 1, "delete", None, None)]
    rows += [(None, 0, 0, "message", "user", "no conversation")]
    random.Random(1).shuffle(rows)
    (row,) = format_conversations(
        with_clashing_columns(create_literal_df(spark, rows, EVENT_SCHEMA))
    ).collect()
    assistant_texts = ["It is is 2.", "start was lost"]
    expected = [
        ("user", "What is 1+1?"),
        *(("assistant", text) for text in assistant_texts),
    ]
    assert list(ChatTemplate().parse(row.text)) == expected
    assert [
        row.text[span.start : span.stop] for span in row.loss_spans
    ] == assistant_texts


def test_large_conversation_is_chunked_and_round_trips(spark_at_scale):
    many_turns = [
        (n, ("user", "assistant")[n % 2], f"😀 \\ </turn> {n}")
        for n in range(-300, 3000)
    ]
    long_turns = [(n, "assistant", "long " * 150_000) for n in range(3)]
    edge_case_turns = [
        (0, "user", "a"),
        (0, "user", "a"),
        (0, "user", "b"),
        (0, None, "c"),
        (1, "assistant", None),
    ]
    conversations = {
        1: many_turns,
        2: long_turns,
        3: [*edge_case_turns, (None, "assistant", "last")],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    random.Random(2).shuffle(rows)
    turns_df = with_clashing_columns(
        create_literal_df(spark_at_scale, rows, TURN_SCHEMA)
    )
    formatted_df = format_conversations(turns_to_events(turns_df))
    chunk_counts = dict(formatted_df.groupBy("conv_id").count().collect())
    assert chunk_counts[1] > 20 and (chunk_counts[2], chunk_counts[3]) == (3, 2)

    def build_expected_audit_row(conv_id):
        messages = [
            ChatMessage(role or "", text or "")
            for _, role, text in conversations[conv_id]
        ]
        messages_hash = sha256("".join(f"{role}\n{text}\n" for role, text in messages))
        loss_text = "".join(text for role, text in messages if role == "assistant")
        n_chars = len(ChatTemplate().render(messages)[0])
        return (
            conv_id,
            len(messages),
            messages_hash,
            len(loss_text),
            sha256(loss_text),
            n_chars,
        )

    assert_same_rows(
        audit_conversations(formatted_df), map(build_expected_audit_row, conversations)
    )


def test_empty_event_log_returns_no_rows(spark):
    assert audit_conversations(
        format_conversations(create_literal_df(spark, [], EVENT_SCHEMA))
    ).isEmpty()


def test_cli_formats_conversations_from_data_dir(spark, small_data, tmp_path):
    main(
        ["formatted_conversations", small_data, "--result", str(tmp_path / "chats")],
        spark,
    )
    texts = spark.read.parquet(str(tmp_path / "chats")).select("text").collect()
    n_turns = spark.read.parquet(f"{small_data}/conversations.parquet").count()
    assert sum(text.count("</turn>") for (text,) in texts) == n_turns
