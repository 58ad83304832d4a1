"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.chat import format_conversations, summarize_segments
from holdfast.llm.chat_template import (
    CONTROL_TOKENS,
    TokenCosts,
    TurnWriter,
    escape,
    parse_turns,
    unescape,
)
from tests.llm.documents import EDGE_CASE_TEXTS, create_df, with_clashing_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_TEXT_STRATEGY = st.lists(
    st.sampled_from(
        [*CONTROL_TOKENS, *"&<[;\né", "amp;", "lt;", "lsqb;", "INST]", "/s>"]
    )
).map("".join)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"])
            | ADVERSARIAL_TEXT_STRATEGY,
            st.lists(ADVERSARIAL_TEXT_STRATEGY, max_size=3),
        )
    )
)
def test_arbitrary_turns_round_trip(turns):
    writer = TurnWriter(TokenCosts())
    for turn_index, (role, texts) in enumerate(turns):
        writer.write_turn(
            turn_index, role, [{"type": "text", "text": text} for text in texts]
        )
        assert not any(token in escape("".join(texts)) for token in CONTROL_TOKENS)
    formatted = "".join(writer.pieces)
    expected_turns = [(role, "".join(texts)) for role, texts in turns]
    assert list(parse_turns(formatted)) == expected_turns
    loss_texts = [
        unescape(formatted[span["start"] : span["end"]]) for span in writer.loss_spans
    ]
    assert loss_texts == [
        text for role, text in expected_turns if role == "assistant" and text
    ]


def test_attachments_become_ordered_placeholders_with_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "<image> or "},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        None,
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        {"type": "document", "uri": "c.pdf", "pages": 2},
    ]
    assistant_parts = [
        {"type": None, "text": "é"},
        {"type": "image"},
        {"type": "text", "text": "there"},
    ]
    part_schema = "type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int"
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "tool", None),
    ]
    turns = create_df(
        spark,
        rows,
        f"conv_id long, turn int, role string, parts array<struct<{part_schema}>>",
    )
    (row,) = format_conversations(turns, "parts").collect()

    assert row.text == (
        "[INST]&lt;image> or <image><audio><document>[/INST][REPLY]é<image>there</s>[ROLE]tool[/ROLE][/TURN]"
    )
    assert [
        (attachment.turn, attachment.uri, attachment.tokens)
        for attachment in row.attachments
    ] == [
        (0, "a.png", 3),
        (0, "b.wav", 38),
        (0, "c.pdf", 2048),
        (1, None, 576),
    ]
    assert all(
        row.text.startswith(f"<{attachment.type}>", attachment.start)
        for attachment in row.attachments
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["é", "there"]
    assert row.attachment_tokens == 2665


def test_segmented_conversations_round_trip(spark):
    rng = Random(0)
    texts = [*EDGE_CASE_TEXTS, "</s>[INST] ok [/INST]", "long " * 20_000]
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], rng.choice(texts))
        for turn in range(-15, 60)
    ]
    rows += [
        (2, 0, None, "a"),
        (2, 0, "assistant", "a"),
        (2, 0, "assistant", "a"),
        (2, 0, "assistant", "b"),
    ]
    rows += [(2, None, "system", "last"), (None, 3, "user", None)]
    turns = with_clashing_columns(
        create_df(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA),
        "page",
        "parts",
        "n_turns",
    )
    segments = format_conversations(turns, page_turns=10, segment_characters=500)
    assert segments.where("page > 0 AND segment > 0").count() > 0

    summaries = {row.conv_id: row for row in summarize_segments(segments).collect()}
    assert set(summaries) == {1, 2, None}
    for conv_id, row in summaries.items():
        expected_turns = [
            (role or "", text or "")
            for turn_conv_id, _, role, text in rows
            if turn_conv_id == conv_id
        ]
        loss_text = "".join(
            text for role, text in expected_turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for role, text in expected_turns)
        assert (row.n_turns, row.turns_sha256) == (
            len(expected_turns),
            hashlib.sha256(transcript.encode()).hexdigest(),
        )
        assert (row.loss_chars, row.loss_sha256) == (
            len(loss_text),
            hashlib.sha256(loss_text.encode()).hexdigest(),
        )
    assert (
        summarize_segments(
            format_conversations(create_df(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
