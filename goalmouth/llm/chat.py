"""Format conversations as training text with a loss mask, using only native Spark expressions.

    <|im_start|>user
    Who won?<|im_sep|>And by how much?<|im_end|>
    <|im_start|>assistant
    North Town, by one goal.<|im_end|>

Consecutive turns with the same role share a block, joined by a separator. In roles and texts, a backslash is
inserted after every "<" that precedes a pipe or a backslash. This escaping prevents special token injection and
lets every turn be parsed back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalmouth.operators.numbering import with_position
from goalmouth.operators.sizes import prepare_lookup

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"

# A role ends at the first newline, so newlines within a role are replaced with this token.
_ROLE_SEPARATOR = "<|newline|>"


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def escape(text: Column) -> Column:
    """Reversibly escape text so that it contains no "<|" sequence."""
    return _replace(_replace(text, "<\\", "<\\\\"), "<|", "<\\|")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return _replace(text, "<\\", "<")


def _group_turns_by_role(turns: Column) -> Column:
    """Group sorted turns into (role, texts) blocks, merging consecutive turns with the same role."""

    def add_turn(blocks: Column, turn: Column) -> Column:
        def make_block(texts: Column) -> Column:
            return F.struct(turn["role"].alias("role"), texts.alias("texts"))

        last = F.try_element_at(blocks, F.lit(-1))
        previous = F.slice(blocks, 1, F.size(blocks) - 1)
        merged_texts = F.array_append(last["texts"], turn["text"])
        merged = F.when(
            last["role"] == turn["role"],
            F.array_append(previous, make_block(merged_texts)),
        )
        return merged.otherwise(
            F.array_append(blocks, make_block(F.array(turn["text"])))
        )

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role: string, texts: array<string>>>"),
        add_turn,
    )


def _format_block(block: Column, trained_roles: Sequence[str]) -> Column:
    """Return an (opening, body, closing, trained) struct for each text in a block."""
    header = F.concat(
        F.lit(START),
        _replace(escape(block["role"]), "\n", _ROLE_SEPARATOR),
        F.lit("\n"),
    )
    return F.transform(
        block["texts"],
        lambda text, index: F.struct(
            F.when(index == 0, header).otherwise(SEPARATOR).alias("opening"),
            escape(text).alias("body"),
            F.when(index == F.size(block["texts"]) - 1, END)
            .otherwise("")
            .alias("closing"),
            block["role"].isin(list(trained_roles)).alias("trained"),
        ),
    )


def _loss_spans(pieces: Column) -> Column:
    def accumulate_spans(acc: Column, piece: Column) -> Column:
        start = acc["length"] + F.length(piece["opening"])
        end = start + F.length(piece["body"])
        appended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(piece["trained"], appended).otherwise(acc["spans"])
        return F.struct(
            (end + F.length(piece["closing"])).alias("length"), spans.alias("spans")
        )

    initial = F.struct(F.lit(0), F.array()).cast(
        "struct<length: int, spans: array<struct<start: int, end: int>>>"
    )
    return F.aggregate(pieces, initial, accumulate_spans, lambda acc: acc["spans"])


def _with_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each turn's `part` and its conversation's number of `parts`. Only long conversations are sorted for this."""
    turns = turns.withColumn("conversation", F.struct("conv_id"))
    long_convs = prepare_lookup(
        turns.groupBy("conversation").count().filter(F.col("count") > turns_per_part)
    )
    single_part_exprs = ("conv_id", "turn", "0L AS part", "1L AS parts")
    if long_convs.isEmpty():
        return turns.selectExpr(*single_part_exprs)
    numbered = with_position(
        turns.join(long_convs, "conversation"), ["conv_id", "turn"], "position"
    )
    starts = prepare_lookup(
        numbered.groupBy("conversation").agg(F.min("position").alias("start"))
    )
    multi_part = numbered.join(starts, "conversation").selectExpr(
        "conv_id",
        "turn",
        f"(position - start) DIV {turns_per_part:d}",
        f"ceil(count / {turns_per_part:d})",
    )
    return (
        turns.join(long_convs, "conversation", "left_anti")
        .selectExpr(*single_part_exprs)
        .union(multi_part)
    )


def format_conversations(
    turns: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format rows of (`conv_id`, `turn`, `role`, `text`) as `conv_id`, `part`, `parts`, `formatted` and `loss_spans`.

    A span is the zero-based (start, end) of one text of a trained role, in code points, excluding special tokens.

    A conversation of up to `turns_per_part` turns produces one row, part 0 of 1. Longer conversations are split
    into well-formed parts, so that no task has to collect an entire oversized conversation.

    Null roles and texts become empty strings, rows with a null `conv_id` form one conversation, and null turn
    numbers sort last. Ties are broken by role, then text. Duplicate rows are kept.
    """
    text_cols = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    df = turns.select(
        "conv_id",
        F.struct(F.isnull("turn").alias("unnumbered"), "turn", *text_cols).alias(
            "turn"
        ),
    )
    keys = ("conv_id", "part", "parts")
    collected = (
        _with_parts(df, turns_per_part)
        .groupBy(*keys)
        .agg(F.expr("sort_array(collect_list(turn)) AS turns"))
    )
    rendered = F.flatten(
        F.transform(
            _group_turns_by_role(F.col("turns")),
            lambda block: _format_block(block, trained_roles),
        )
    )
    # Explode a single-element array so the pieces are evaluated once for both output columns.
    pieces = collected.select(*keys, F.explode(F.array(rendered)).alias("pieces"))
    texts = F.transform(
        "pieces",
        lambda piece: F.concat(piece["opening"], piece["body"], piece["closing"]),
    )
    formatted = F.array_join(texts, "")
    spans = _loss_spans(F.col("pieces"))
    return pieces.select(*keys, formatted.alias("formatted"), spans.alias("loss_spans"))


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into an array of (role, text) structs, one per input turn."""

    def parse_block(block: Column) -> Column:
        header = F.substring_index(block, "\n", 1)
        role = unescape(
            _replace(F.substr(header, F.lit(len(START) + 1)), _ROLE_SEPARATOR, "\n")
        )
        texts = F.split(F.substr(block, F.length(header) + 2), re.escape(SEPARATOR))
        return F.transform(
            texts,
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    blocks = F.filter(F.split(formatted, re.escape(END)), lambda block: block != "")
    return F.flatten(F.transform(blocks, parse_block))


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return an array of the unescaped texts covered by the loss mask."""
    return F.transform(
        loss_spans,
        lambda span: unescape(
            F.substr(formatted, span.start + 1, span.end - span.start)
        ),
    )
