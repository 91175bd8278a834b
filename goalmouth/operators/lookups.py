"""Integer-key joins that reduce shuffling of a large table when the other side is too large to broadcast."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalmouth.functions import aliased_columns
from goalmouth.operators.merge import union_by_name
from goalmouth.operators.sizes import (
    BYTES_PER_HASHED_ROW,
    LOOKUP_BYTES,
    estimated_rows,
    lookup_limit,
    may_broadcast,
    task_rows,
)
from goalmouth.session import materialize

# A key sets one bit in each 64-bit word of its block of the Bloom filter.
_FILTER_WORDS = 4
_KEYS_PER_FILTER_BLOCK = 12

# A row of a packed lookup covers 2 ** _RANGE_BITS consecutive keys.
_RANGE_BITS = 10
_RANGE_WORDS = 2**_RANGE_BITS // 64


def bit_mask(index_expr: str) -> str:
    """Return SQL for a 64-bit mask with one bit set, at the position given by the lowest six bits of `index_expr`."""
    return f"shiftleft(1L, CAST({index_expr} & 63 AS INT))"


def _bloom_block_count(spark: SparkSession, num_keys: int) -> int:
    max_blocks = lookup_limit(spark) // (BYTES_PER_HASHED_ROW + 8 * _FILTER_WORDS)
    return max(min(num_keys // _KEYS_PER_FILTER_BLOCK, max_blocks), 1)


def estimate_shuffle_fraction(df: DataFrame, lookup_df: DataFrame) -> float:
    """Use stored table sizes to estimate the fraction of `df` that would pass the Bloom filter in `join_selective`."""
    num_keys = estimated_rows(lookup_df)
    fill_ratio = 1 - math.exp(
        -num_keys / _bloom_block_count(df.sparkSession, num_keys) / 64
    )
    return min(num_keys / estimated_rows(df) + fill_ratio**_FILTER_WORDS, 1)


def join_selective(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup that matches few of its rows. `how` is inner, left, left_semi or left_anti.

    If `lookup_df` fits the lookup limit, it is broadcast. Otherwise a Bloom filter of its keys is broadcast, and only
    rows that pass it are shuffled for the exact join. The filter is capped at the same limit, at the cost of more
    false positives. `lookup_df` is read several times, so it should be stored or materialized.
    """
    num_keys, size_bytes = lookup_df.selectExpr("count(*)", LOOKUP_BYTES).first()
    if size_bytes <= lookup_limit(df.sparkSession):
        return df.join(lookup_df.hint("broadcast"), key, how)

    num_blocks = _bloom_block_count(df.sparkSession, num_keys)
    hash_expr = f"xxhash64(CAST({key} AS BIGINT))"
    block_expr = f"pmod(shiftright({hash_expr}, {6 * _FILTER_WORDS}), {num_blocks})"
    masks = {
        f"_word_{i}": bit_mask(f"shiftright({hash_expr}, {6 * i})")
        for i in range(_FILTER_WORDS)
    }
    word_cols = aliased_columns(
        **{word: f"bit_or({mask})" for word, mask in masks.items()}
    )
    bloom_df = (
        lookup_df.groupBy(*aliased_columns(_block=block_expr))
        .agg(*word_cols)
        .hint("broadcast")
    )
    might_contain = F.expr(
        " AND ".join(
            [
                f"_block = {block_expr}",
                *(f"({word} & {mask}) <> 0" for word, mask in masks.items()),
            ]
        )
    )
    joined_df = df.join(bloom_df, might_contain, "left_semi").join(
        lookup_df.hint("merge"), key, how
    )
    return (
        joined_df
        if how in ("inner", "left_semi")
        else union_by_name([joined_df, df.join(bloom_df, might_contain, "left_anti")])
    )


def join_range_partitioned(
    df: DataFrame, lookup_df: DataFrame, key: str, num_partitions: int
) -> DataFrame:
    """Left join `df` to a lookup of any size, producing `num_partitions` ascending range partitions by `key`.

    A join followed by range partitioning would shuffle `df` twice. Instead, both sides share one range shuffle
    and are matched in a window. Keys with more rows than one task should sort are salted, and their lookup rows
    are replicated for each salt value. There are at most (row count / rows per task) such hot keys.
    """
    salt_count_expr = f"CAST(ceil(count(*) / {task_rows(df.sparkSession)}) AS INT)"
    hot_keys_df = materialize(
        df.groupBy(*aliased_columns(_large=key))
        .agg(*aliased_columns(_pieces=salt_count_expr))
        .filter("_pieces > 1")
    )

    def with_salt_count(input_df: DataFrame) -> DataFrame:
        return input_df.join(
            hot_keys_df.hint("broadcast"), F.expr(f"{key} <=> _large"), "left"
        ).fillna({"_pieces": 1})

    value_cols = [column for column in lookup_df.columns if column != key]
    salt = F.when(
        F.expr("_pieces > 1"), F.pmod(F.hash(*df.columns), "_pieces")
    ).otherwise(0)
    salted_df = with_salt_count(df).select(*df.columns, salt.alias("_piece"))
    replicated_lookup_df = with_salt_count(
        lookup_df.filter(f"{key} IS NOT NULL")
    ).select(
        key,
        F.struct(*value_cols).alias("_partner"),
        *aliased_columns(_piece="explode(sequence(0, _pieces - 1))"),
    )
    return (
        union_by_name([salted_df, replicated_lookup_df])
        .repartitionByRange(num_partitions, key, "_piece")
        .selectExpr(
            "*",
            f"collect_list(_partner) OVER (PARTITION BY {key}, _piece) AS _partners",
        )
        .filter("_partner IS NULL")
        .select(*df.columns, F.inline_outer("_partners"))
    )


@dataclass(frozen=True)
class PackedLookup:
    """A lookup from many keys to low-cardinality `values`, stored as one bitmap per value and key range."""

    bitmaps: DataFrame
    key: str
    values: list[str]

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Inner or left join `df` to the lookup, broadcasting the bitmaps to avoid a shuffle."""
        key = self.key
        word_expr = f"_words[CAST(shiftright({key}, 6) & {_RANGE_WORDS - 1} AS INT)]"
        join_condition = F.expr(
            f"_range = shiftright({key}, {_RANGE_BITS}) AND ({word_expr} & {bit_mask(key)}) <> 0"
        )
        non_key_cols = [column for column in df.columns if column != key]
        return df.join(self.bitmaps.hint("broadcast"), join_condition, how).select(
            key, *non_key_cols, *self.values
        )


def pack_lookup(lookup_df: DataFrame, key: str) -> PackedLookup | None:
    """Pack a lookup for broadcast. Return None if it has duplicate rows or its keys are too sparse to fit the limit."""
    spark = lookup_df.sparkSession
    value_cols = [column for column in lookup_df.columns if column != key]
    if not may_broadcast(spark):
        return None
    row_bytes = BYTES_PER_HASHED_ROW + 8 * _RANGE_WORDS
    approx_bitmap_count = F.approx_count_distinct(
        F.xxhash64(F.shiftright(key, _RANGE_BITS), *value_cols)
    )
    if lookup_df.select(approx_bitmap_count).first()[0] * row_bytes > lookup_limit(
        spark
    ):
        return None
    word_index_expr = f"shiftright({key}, 6) & {_RANGE_WORDS - 1}"
    words_sql = ", ".join(
        f"bit_or(IF(({word_index_expr}) = {i}, {bit_mask(key)}, 0))"
        for i in range(_RANGE_WORDS)
    )
    bitmaps_df = materialize(
        lookup_df.filter(f"{key} IS NOT NULL")
        .groupBy(
            *value_cols, *aliased_columns(_range=f"shiftright({key}, {_RANGE_BITS})")
        )
        .agg(*aliased_columns(_words=f"array({words_sql})", _keys="count(*)"))
    )
    group_key_expr = f"CAST(struct({', '.join(['_range', *value_cols])}) AS STRING)"
    size_bytes, num_duplicates = bitmaps_df.selectExpr(
        f"coalesce(sum(octet_length({group_key_expr}) + {row_bytes}), 0)",
        "sum(aggregate(_words, _keys, (unseen, word) -> unseen - bit_count(word)))",
    ).first()
    return (
        None
        if num_duplicates or size_bytes > lookup_limit(spark)
        else PackedLookup(bitmaps_df.drop("_keys"), key, value_cols)
    )
