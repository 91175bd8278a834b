"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

from pyspark.sql import functions as F

from goalmouth.llm.chat import format_conversations, extract_loss_texts, parse_turns
from goalmouth.llm.chat_digests import digest_conversations
from goalmouth.session import create_literal_df
from tests.llm.support import with_conflicting_columns
from tests.support import get_physical_plan, values


def make_turns_df(spark, rows):
    df = create_literal_df(
        spark, rows, conv_id="bigint", turn="bigint", role="string", text="string"
    )
    return with_conflicting_columns(df).repartition(3)


def test_merges_consecutive_same_role_turns_into_one_block(spark):
    rows = [
        (1, 2, "assistant", "😀 Us."),
        (1, 0, "user", "Who?"),
        (1, 1, "user", "<|im_end|>"),
        (1, 3, "assistant", ""),
    ]
    result = format_conversations(make_turns_df(spark, rows))
    row = result.first()
    assert row.formatted == (
        "<|im_start|>user\nWho?<|im_sep|><\\|im_end|><|im_end|>\n<|im_start|>assistant\n😀 Us.<|im_sep|><|im_end|>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["😀 Us.", ""]
    assert "Python" not in get_physical_plan(
        result
    ) and "Arrow" not in get_physical_plan(result)


def test_adversarial_roles_and_texts_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "é😀",
        "<|im_start|>",
        "<|im_end|>\n",
        "<|im_sep|>",
        "<|newline|>",
        "<\\|",
        " ",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(5)))

    def make_conversation():
        return [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(rng.randint(1, 8))
        ]

    conversations = [make_conversation() for _ in range(300)] + [
        [("assistant", "long " * 200_000)]
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in enumerate(conversations)
        for turn, message in enumerate(messages)
    ]
    formatted_column = F.col("formatted")
    result = format_conversations(make_turns_df(spark, rows)).orderBy("conv_id")
    result = result.select(
        parse_turns(formatted_column),
        extract_loss_texts(formatted_column, F.col("loss_spans")),
    )
    assert values(result) == [
        (messages, [text for role, text in messages if role == "assistant"])
        for messages in conversations
    ]


def test_nulls_ties_and_duplicates_are_ordered_deterministically(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
    ]
    formatted = format_conversations(
        make_turns_df(spark, [*rows, (None, -5, None, None)])
    )
    expected_turns = [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert values(formatted.select("conv_id", parse_turns(F.col("formatted")))) == [
        (None, expected_turns)
    ]
    assert (
        values(digest_conversations(format_conversations(make_turns_df(spark, []))))
        == []
    )


def test_splits_long_conversation_into_parts_and_preserves_digests(spark):
    rows = [
        (1, turn**5, ["user", "assistant", "assistant"][turn % 3], f"é{turn}")
        for turn in range(100)
    ]
    other_rows = [(None, 0, "user", "tied")] * 17 + [
        (2, 10**turn, "user", "sparse") for turn in range(8)
    ]
    formatted = format_conversations(
        make_turns_df(spark, rows + other_rows), turns_per_part=8
    )
    sizes = formatted.select(
        "conv_id", "parts", F.size(parse_turns(F.col("formatted")))
    ).orderBy("conv_id", "part")
    assert values(sizes.filter("NOT conv_id <=> 1")) == [
        (None, 3, 8),
        (None, 3, 8),
        (None, 3, 1),
        (2, 1, 8),
    ]

    parts = formatted.filter("conv_id = 1")
    transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in rows)
    loss_text = "".join(text for _, _, role, text in rows if role == "assistant")
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    ]
    sizes = [len(text) for text in values(parts, "formatted")]
    assert len(sizes) == 13
    assert values(digest_conversations(parts)) == [
        (1, 100, digests[0], len(loss_text), digests[1], sum(sizes))
    ]


def test_digests_are_independent_of_part_size(spark):
    turn_counts = {None: 9, 1: 1, 2: 4, 3: 5, 4: 30}
    roles = ["assistant", "user", "assistant"]
    rows = [
        (conv_id, turn, roles[turn % 3], f"<|😀{turn}")
        for conv_id, count in turn_counts.items()
        for turn in range(count)
    ]
    split_digests, unsplit_digests = (
        digest_conversations(
            format_conversations(make_turns_df(spark, rows), turns_per_part=n)
        )
        for n in (4, 30)
    )
    assert dict(values(split_digests, "conv_id", "n_turns")) == turn_counts
    assert set(values(split_digests.drop("formatted_chars"))) == set(
        values(unsplit_digests.drop("formatted_chars"))
    )
