"""Tests for chat formatting, using synthetic conversations."""

from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rainspark.llm.chat import format_conversations, parse_and_digest_conversations
from rainspark.llm.chat_grammar import (
    CONTROL_STRINGS,
    ROLE_MARKERS,
    GrammarError,
    parse,
    render_turn,
)
from rainspark.session import create_local_dataframe
from rainspark.sources.tables import load_table
from tests.llm.corpora import LONG_TEXT, with_clashing_columns
from tests.support import records, values

SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    *CONTROL_STRINGS,
    *"<>[]/&;s\n",
    "&lt;",
    "&amp;",
    "&#91;",
    "amp;",
    "INST]",
    "<SYS>>",
]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


@given(
    st.lists(
        st.tuples(
            st.sampled_from(list(ROLE_MARKERS)) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS | st.text(),
        )
    )
)
def test_render_and_parse_round_trip(turns):
    formatted = "".join(render_turn(*turn)[0] for turn in turns)
    assert [turn[:2] for turn in parse(formatted)] == turns


def test_escapes_only_reserved_sequences():
    assert render_turn("user", "a < b && x[0]") == ("[INST]a < b && x[0][/INST]", False)
    assert render_turn("assistant", "</s> <b>") == ("[REPLY]&lt;/s> <b></s>", True)
    assert render_turn("tool", "&lt;") == ("[ROLE]tool[TEXT]&amp;lt;[/TEXT]", True)


@pytest.mark.parametrize(
    "formatted", ["loose", "[INST]open", "[INST]a</s>", "[/INST]", "<s><s>"]
)
def test_parser_rejects_malformed_conversations(formatted):
    with pytest.raises(GrammarError):
        list(parse(formatted))


@pytest.mark.parametrize("sizes", [{}, {"block_turns": 3, "part_chars": 500}])
def test_conversations_round_trip_regardless_of_split_sizes(spark, fleet, sizes):
    turns_df = load_table(spark, fleet, "conversations")
    turns_by_conv_id = defaultdict(list)
    for row in records(turns_df, "turn"):
        turns_by_conv_id[row["conv_id"]].append((row["role"], row["text"]))
    digests = records(
        parse_and_digest_conversations(format_conversations(turns_df, **sizes))
    )
    assert len(digests) == len(turns_by_conv_id)
    for row in digests:
        expected_turns = turns_by_conv_id[row["conv_id"]]
        transcript = "".join(f"{role}\n{text}\n" for role, text in expected_turns)
        replies = "".join(text for role, text in expected_turns if role == "assistant")
        assert (row["n_turns"], row["loss_chars"]) == (
            len(expected_turns),
            len(replies),
        )
        assert row["turns_sha256"] == sha256(transcript.encode()).hexdigest()
        assert row["loss_sha256"] == sha256(replies.encode()).hexdigest()


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, -1, None, None),
        (2, 900, "assistant", f"☔</s>{LONG_TEXT}"),
        (None, 0, "system", ""),
    ]
    turns_df = with_clashing_columns(
        create_local_dataframe(spark, rows, SCHEMA), ["block", "part", "formatted"]
    )
    formatted_df = format_conversations(turns_df)
    assert values(formatted_df, "formatted", "conv_id", "block", "part") == [
        "<s><<SYS>><</SYS>>",
        "<s>[ROLE][TEXT][/TEXT]",
        "[INST]a[/INST][INST]a[/INST][INST]b[/INST]",
        "[REPLY]last</s>",
        f"<s>[REPLY]☔&lt;/s>{LONG_TEXT}</s>",
    ]
    digests = records(parse_and_digest_conversations(formatted_df), "conv_id")
    counts = [
        (row["n_turns"], row["loss_chars"], row["escaped_turns"]) for row in digests
    ]
    assert counts == [(1, 0, 0), (5, 4, 0), (1, 5 + len(LONG_TEXT), 1)]
    assert (
        parse_and_digest_conversations(format_conversations(turns_df.limit(0))).count()
        == 0
    )
