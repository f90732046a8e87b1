r"""Turning rows of chat turns into training texts with loss masks, with built-in functions only.

A message is `<|im_start|>ROLE\nTEXT<|im_end|>\n`. Neighbouring turns of one role share a message, in which
`<|im_sep|>` parts their texts. Inside a text, `<|` becomes `<\|`, `<\|` becomes `<\\|` and so on, so no text can
forge a marker and every text can be restored. Roles are URL-encoded, which leaves the usual ones as they are.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    floor,
    isnull,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    url_decode,
    url_encode,
    when,
)

from loadwright.operators.ordering import OrderedGroups
from loadwright.scratch import snapshot

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
MAX_TURNS = 2_000
TURN_ORDER = ("unnumbered", "turn", "role", "text")
# Whether a part resumes a message of the part before it, and whether its last message runs on into the next.
CONTINUATION_FLAGS = ("resumes", "runs_on")


def format_chats(
    turns: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Format `turns` (`conv_id`, `turn`, `role`, `text`); other columns play no part.

    The result has `conv_id`, `part`, `n_parts`, `n_messages`, `text` and `loss_spans`: the `start`, from 0, and
    `length` in characters of each text of the `trained_roles`. A conversation of more than `max_turns` turns comes
    as several parts, numbered from 0, so that no task has to hold it whole. Put end to end, their texts are that of
    the whole conversation: a message may run on into the next part, and is counted in the one where it begins.

    Turns are ordered by `turn`, null last, and then by role and text. A null role or text is empty, a repeated row
    is another turn, and the rows without a `conv_id` are one conversation.
    """
    cleaned = turns.select(
        "conv_id",
        isnull("turn").alias("unnumbered"),
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    collected = sort_array(collect_list(struct(*TURN_ORDER)))
    parts = _split_conversations(cleaned, max_turns).groupBy(
        "conv_id", "part", "n_parts"
    )
    chats = parts.agg(
        _merge_consecutive_turns(collected).alias("messages"),
        *(bool_or(edge).alias(edge) for edge in CONTINUATION_FLAGS),
    )

    def pieces_of(message: Column, number: Column) -> Column:
        resumes = col("resumes") & (number == 0)
        runs_on = col("runs_on") & (number == size("messages") - 1)
        return _build_message_segments(message, trained_roles, resumes, runs_on)

    return chats.withColumn("pieces", flatten(transform("messages", pieces_of))).select(
        "conv_id",
        "part",
        "n_parts",
        (size("messages") - col("resumes").cast("long")).alias("n_messages"),
        expr(
            "array_join(transform(pieces, piece -> concat(piece.before, piece.text, piece.after)), '') AS text"
        ),
        _compute_loss_spans(col("pieces")).alias("loss_spans"),
    )


def parse_chat(text: Column) -> Column:
    """The turns of a formatted text as an array of `role` and `text`: the inverse of `format_chats`.

    In a part that is read by itself, the turns of a message that began in an earlier part have a null role.
    """

    def turns_of(message: Column) -> Column:
        header = substring_index(message, "\n", 1)
        is_resumed = message.startswith(SEPARATOR)
        role = when(~is_resumed, url_decode(substr(header, lit(len(START) + 1))))
        skipped = when(is_resumed, len(SEPARATOR)).otherwise(F.length(header) + 1)
        texts = split(substr(message, skipped + 1), re.escape(SEPARATOR))
        return transform(
            texts,
            lambda escaped: struct(role.alias("role"), unescape(escaped).alias("text")),
        )

    return flatten(transform(array_remove(split(text, re.escape(END)), ""), turns_of))


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """All that lies under the loss mask, unescaped and with nothing between the spans."""
    spans = transform(
        loss_spans,
        lambda span: unescape(substr(text, span["start"] + 1, span["length"])),
    )
    return array_join(spans, "")


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(?=\\*\|)", r"<\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(?=\\*\|)", "<")


def _split_conversations(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add `part`, `n_parts` and the `OPEN_EDGES`. Only the turns of overlong conversations have to be numbered."""
    sizes = turns.groupBy(col("conv_id").alias("long_id")).agg(
        ceil(count("*") / max_turns).alias("n_parts")
    )
    overlong = snapshot(sizes.where("n_parts > 1"))
    is_listed = col("conv_id").eqNullSafe(col("long_id"))
    single = {"part": lit(0).cast("long"), "n_parts": lit(1).cast("long")}
    single |= dict.fromkeys(CONTINUATION_FLAGS, lit(False))
    if not overlong.count:
        return turns.withColumns(single)

    distinct = (
        turns.join(overlong.rows, is_listed)
        .groupBy("conv_id", *TURN_ORDER, "n_parts")
        .count()
    )
    ordered = OrderedGroups.of(
        snapshot(distinct).rows, ["conv_id"], TURN_ORDER, hot_from=max_turns
    )
    role, number = col("role"), col("number")
    placed = (
        ordered.with_previous("before", role)
        .with_next("after", role)
        .with_running_total("so_far", col("count"))
    )
    first = col("so_far") - col("count")
    last = col("so_far") - 1
    parted = placed.rows.withColumn("number", explode(sequence(first, last))).select(
        *turns.columns,
        floor(number / max_turns).alias("part"),
        "n_parts",
        (
            (number % max_turns == 0)
            & ((number > first) | role.eqNullSafe(col("before")))
        ).alias("resumes"),
        (
            ((number + 1) % max_turns == 0)
            & ((number < last) | role.eqNullSafe(col("after")))
        ).alias("runs_on"),
    )
    return (
        turns.join(overlong.rows, is_listed, "left_anti")
        .withColumns(single)
        .unionByName(parted)
    )


def _merge_consecutive_turns(turns: Column) -> Column:
    """Fold sorted turns into messages, each with a `role` and the escaped `texts` of a run of turns."""

    def add(messages: Column, turn: Column) -> Column:
        last = try_element_at(messages, lit(-1))
        text = escape(turn["text"])
        extended = last.withField("texts", array_append(last["texts"], text))
        continued = array_append(F.slice(messages, 1, size(messages) - 1), extended)
        begun = array_append(
            messages, struct(turn["role"].alias("role"), array(text).alias("texts"))
        )
        return when(last["role"] == turn["role"], continued).otherwise(begun)

    return aggregate(
        turns, array().cast("array<struct<role: string, texts: array<string>>>"), add
    )


def _build_message_segments(
    message: Column, trained_roles: Sequence[str], resumes: Column, runs_on: Column
) -> Column:
    """Each text of a message with the markers `before` and `after` it. Its header or end may lie in another part."""
    header = concat(lit(START), url_encode(message["role"]), lit("\n"))
    return transform(
        message["texts"],
        lambda text, number: struct(
            when((number == 0) & ~resumes, header).otherwise(SEPARATOR).alias("before"),
            text.alias("text"),
            when((number == size(message["texts"]) - 1) & ~runs_on, END)
            .otherwise("")
            .alias("after"),
            message["role"].isin(*trained_roles).alias("trained"),
        ),
    )


def _compute_loss_spans(pieces: Column) -> Column:
    def advance(so_far: Column, piece: Column) -> Column:
        start = so_far["end"] + F.length(piece["before"])
        length = F.length(piece["text"])
        span = struct(start.alias("start"), length.alias("length"))
        spans = when(piece["trained"], array_append(so_far["spans"], span)).otherwise(
            so_far["spans"]
        )
        return struct(
            (start + length + F.length(piece["after"])).alias("end"),
            spans.alias("spans"),
        )

    nothing = expr(
        "struct(0 AS end, cast(array() AS array<struct<start: int, length: int>>) AS spans)"
    )
    return aggregate(pieces, nothing, advance)["spans"]
