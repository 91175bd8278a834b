"""Digests for reconciling formatted conversations with their source data."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalmouth.llm.batches import map_rows
from goalmouth.llm.chat import extract_loss_texts, parse_turns
from goalmouth.llm.corpus import id_field

_DIGEST_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def _digest_sorted_parts(parts: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, conv_parts in groupby(parts, itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for _, turns, lines, masked_chars, masked, chars in conv_parts:
            turns_hash.update(lines)
            loss_hash.update(masked)
            n_turns = n_turns + turns
            loss_chars = loss_chars + masked_chars
            formatted_chars = formatted_chars + chars
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars


def digest_conversations(parts: DataFrame) -> DataFrame:
    """Parse the output of `format_conversations` and return one row of counts and checksums per `conv_id`.

    The columns are `n_turns`; `turns_sha256` of each turn's role and text, both followed by a newline; `loss_chars`
    and `loss_sha256` of the texts covered by the loss mask; and `formatted_chars`.

    Single-part conversations are hashed without a shuffle. Spark's `sha2` needs the full text as one value, so
    multi-part conversations are streamed in order through an incremental hash, with a few parts in memory at a time.
    """
    formatted = F.col("formatted")
    masked = F.array_join(extract_loss_texts(formatted, F.col("loss_spans")), "")
    parsed = F.struct(
        parse_turns(formatted).alias("turns"),
        masked.alias("masked"),
        F.length(formatted).alias("chars"),
    )
    part_stats = parts.select(
        "conv_id", "part", "parts", F.inline(F.array(parsed))
    ).selectExpr(
        "part",
        "parts",
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"binary(array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')) AS lines",
        "bigint(length(masked)) AS loss_chars",
        "binary(masked) AS masked",
        "bigint(chars) AS formatted_chars",
    )
    digest_exprs = (
        "sha2(lines, 256) AS turns_sha256",
        "loss_chars",
        "sha2(masked, 256) AS loss_sha256",
    )
    single_part = part_stats.filter("parts = 1").selectExpr(
        "conv_id", "n_turns", *digest_exprs, "formatted_chars"
    )
    multi_part = (
        part_stats.filter("parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    schema = f"{id_field(parts, 'conv_id')}, {_DIGEST_SCHEMA}"
    return single_part.union(
        map_rows(multi_part.drop("part", "parts"), _digest_sorted_parts, schema)
    )
