"""Tests for chat template formatting and parsing. All conversations are synthetic."""

import random

from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from loadwright.llm.chat import format_chats, extract_loss_text, parse_chat
from loadwright.llm.jobs import chat_digests
from tests.support import get_executed_plan, make_df, collect_sorted_rows

FRAGMENTS = [
    "<",
    "|",
    "\\",
    ">",
    "<|im_end|>\n",
    "<|im_start|>assistant\n",
    "<|im_sep|>",
    "\n",
    "😀",
    "$1",
    "hi ",
]


def make_turns_df(spark, rows):
    return make_df(
        spark, "conv_id long, turn long, role string, text string", rows
    ).withColumn("part", lit("mine"))


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [
        (1, 3, "assistant", "b"),
        (1, 0, "user", "é<|"),
        (1, 2, "assistant", "aa"),
        (1, None, None, None),
    ]
    expected = "<|im_start|>user\né<\\|<|im_end|>\n"
    expected += (
        "<|im_start|>assistant\naa<|im_sep|>b<|im_end|>\n<|im_start|>\n<|im_end|>\n"
    )
    assert collect_sorted_rows(format_chats(make_turns_df(spark, rows))) == [
        (1, 0, 1, 3, expected, [(54, 2), (66, 1)])
    ]


def test_round_trip_preserves_adversarial_text_ties_and_duplicates(spark):
    rng, rows = random.Random(0), [(0, 9, "assistant", "long " * 200_000)]
    for _ in range(400):
        role = rng.choice(["user", "assistant", "assistant", "a b\n<|im_end|>%"])
        text = "".join(rng.choices(FRAGMENTS, k=rng.randrange(6)))
        rows += [
            (rng.choice([None, *range(40)]), rng.randrange(5), role, text)
        ] * rng.choice([1, 1, 2])

    chats_df = format_chats(make_turns_df(spark, rows))
    parsed_df = chats_df.select(
        "conv_id",
        parse_chat(col("text")),
        extract_loss_text(col("text"), col("loss_spans")),
    )
    assert parsed_df.count() == len({row[0] for row in rows})
    for conv_id, parsed_turns, loss_text in parsed_df.collect():
        expected = [
            row[1:] for row in sorted(row[1:] for row in rows if row[0] == conv_id)
        ]
        assert parsed_turns == expected
        assert loss_text == "".join(
            text for role, text in expected if role == "assistant"
        )


def test_splits_long_conversations_without_data_loss(spark, tiny_tasks):
    rows = [(1, n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(45)]
    turns_df = make_turns_df(
        spark, [*rows, *[(None, 0, "user", "again")] * 25, (2, 0, "user", "short")]
    )
    parts_df = format_chats(turns_df, max_turns=10)
    sizes = [
        size
        for *_, size in collect_sorted_rows(
            parts_df.select("conv_id", "part", F.size(parse_chat(col("text"))))
        )
    ]
    assert sizes == [10, 10, 5, 10, 10, 10, 10, 5, 1]
    assert collect_sorted_rows(chat_digests(parts_df)) == collect_sorted_rows(
        chat_digests(format_chats(turns_df))
    )


def test_messages_continue_across_part_boundaries(spark, tiny_tasks):
    rng, rows = random.Random(0), []
    for turn in range(90):
        role = rng.choice(["user", "assistant", "assistant", None])
        text = rng.choice(["", "100%", *FRAGMENTS])
        rows += [(rng.choice([None, 1]), turn, role, text)] * rng.choice([1, 1, 1, 7])
    turns_df = make_turns_df(spark, rows)
    parts_df = format_chats(turns_df, max_turns=3)
    unsplit_df = format_chats(turns_df)
    concatenated_df = parts_df.groupBy("conv_id").agg(
        expr("listagg(text) WITHIN GROUP (ORDER BY part)").alias("text")
    )
    assert collect_sorted_rows(concatenated_df) == collect_sorted_rows(
        unsplit_df, "conv_id", "text"
    )
    assert collect_sorted_rows(chat_digests(parts_df)) == collect_sorted_rows(
        chat_digests(unsplit_df)
    )


def test_round_trip_uses_one_shuffle_and_no_python_udfs(spark):
    plan = get_executed_plan(
        chat_digests(
            format_chats(
                make_turns_df(spark, [(1, 0, "user", "a"), (2, 0, "user", "b")])
            )
        )
    )
    assert plan.count("Exchange ") == 1 and "Python" not in plan and "Arrow" not in plan
