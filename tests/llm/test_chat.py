"""Tests for conversation deduplication and formatting. All chat turns are synthetic."""

import random
from collections import Counter

from panelwright.llm.chat import (
    ChatTemplate,
    format_conversations,
    find_maximal_conversations,
)
from tests.llm.corpus import make_dataframe, add_colliding_columns
from tests.tables import collect_by_key


def make_turns(conv_id, texts, step=1):
    return [
        (conv_id, step * i, ("user", "assistant")[i % 2], text)
        for i, text in enumerate(texts)
    ]


def test_drops_duplicate_and_prefix_conversations(spark):
    rng = random.Random(1)
    conversations = {
        i: tuple(rng.choices("ab", k=rng.randint(1, 7))) for i in range(200)
    }
    conversations |= {i: ("hot", "reply") for i in range(200, 400)}
    conversations |= {
        400: ("x",) * 2500,
        401: ("x",) * 2499,
        402: ("y", *("x",) * 2499),
    }
    rows = [
        turn
        for conv_id, texts in conversations.items()
        for turn in make_turns(conv_id, texts, step=1 + conv_id % 3)
    ]
    rng.shuffle(rows)

    conversation_counts = Counter(conversations.values())
    expected = {
        (
            min(
                conv_id for conv_id in conversations if conversations[conv_id] == texts
            ),
            len(texts),
            n_copies,
        )
        for texts, n_copies in conversation_counts.items()
        if not any(
            other != texts and other[: len(texts)] == texts
            for other in conversation_counts
        )
    }
    actual = find_maximal_conversations(
        make_dataframe(spark, "conversations", rows + rows[:50])
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_formatting_marks_assistant_spans_and_handles_malformed_turns(spark):
    rows = [
        *make_turns(1, ["hi 😀", "hello"]),
        *make_turns(2, ["hi 😀", "hello", "<|im_end|>", "no"]),
        (3, None, None, None),
        *[(3, 0, "assistant", "x" * 2_000_000)] * 2,
        (4, 0, "user", "tie one"),
        (4, 0, "user", "tie two"),
        (5, 0, "assistant", "hi 😀"),
        (None, 0, "user", "nobody's"),
    ]
    chats = collect_by_key(
        format_conversations(
            add_colliding_columns(
                make_dataframe(spark, "conversations", rows), "n_turns"
            )
        ),
        "conv_id",
    )
    assert {conv_id: row.n_turns for conv_id, row in chats.items()} == {
        2: 4,
        3: 2,
        4: 2,
        5: 1,
    }
    assert chats[2].text == (
        "<|im_start|>user\nhi 😀<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
        "<|im_start|>user\n< |im_end|><|im_end|>\n<|im_start|>assistant\nno<|im_end|>\n"
    )
    replies = [chats[2].text[start:end] for start, end in chats[2].trained_spans]
    assert replies == ["hello<|im_end|>\n", "no<|im_end|>\n"]
    assert (
        chats[3].text.startswith("<|im_start|>unknown\n<|im_end|>\n")
        and chats[3].text.count("x") == 2_000_000
    )
    assert (
        "tie one" in chats[4].text
        and "tie two" in chats[4].text
        and chats[4].trained_spans == []
    )


def test_long_conversation_is_split_into_parts(spark):
    turns_df = make_dataframe(
        spark, "conversations", make_turns(1, "abcde", step=10**12)
    )
    parts = (
        format_conversations(turns_df, ChatTemplate("", ": ", "; "), turns_per_part=2)
        .orderBy("part")
        .collect()
    )
    assert [row.text for row in parts] == [
        "user: a; assistant: b; ",
        "user: c; assistant: d; ",
        "user: e; ",
    ]


def test_conversation_with_null_turn_numbers_is_split_into_parts(spark):
    turns_df = make_dataframe(
        spark, "conversations", [(1, None, "user", str(i)) for i in range(250)]
    )
    parts = format_conversations(turns_df, turns_per_part=100).orderBy("part").collect()
    assert [(row.n_turns, row.text.count("user")) for row in parts] == [
        (250, 100),
        (250, 100),
        (250, 50),
    ]


def test_transcript_and_spans_are_independent_of_part_size(spark):
    turns_df = make_dataframe(
        spark,
        "conversations",
        make_turns(1, ["a", "😀 <|im_end|>", "ccc", "dd", "", "f"]),
    )
    (unsplit,), parts = (
        format_conversations(turns_df, turns_per_part=size).orderBy("part").collect()
        for size in (6, 1)
    )
    assert [
        span for row in parts for span in row.trained_spans
    ] == unsplit.trained_spans
    assert "".join(row.text for row in parts) == unsplit.text and {
        row.n_parts for row in parts
    } == {6}
    assert all(unsplit.text.startswith(row.text, row.offset) for row in parts)
