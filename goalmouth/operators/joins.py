"""Helpers for joins that Spark plans poorly by default: joins to aggregated lookups and to small key lists."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

_MAX_LISTED_KEYS = 1000
_MAX_RANGES = 32


def join_grouped(
    df: DataFrame, grouped_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup that was just aggregated by the join keys.

    Spark splits a skewed partition only if both sides come directly from a shuffle, but it would reuse the
    lookup's existing partitioning. Wrapping the keys in `greatest` hides that partitioning and forces a shuffle.
    """
    return df.join(
        grouped_df.withColumns({key: F.greatest(key, key) for key in keys}),
        list(keys),
        how,
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose `key` is in `keys_df`. Small key lists use an IN filter to enable file skipping."""
    key_values = [row[0] for row in keys_df.select(key).take(_MAX_LISTED_KEYS + 1)]
    if len(key_values) > _MAX_LISTED_KEYS:
        return df.join(keys_df, key, "left_semi")
    return df.filter(F.col(key).isin(key_values))


def covering_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a predicate that matches at least every `key` in `keys_df`, for data skipping on sorted files.

    Integer keys produce a few ranges, split at the largest gaps, so a few old ids among many new ones stay cheap
    to scan. Other key types produce an IN list if there are few enough values.
    """
    key_col = F.col(key)
    if not isinstance(keys_df.schema[key].dataType, IntegralType):
        key_values = [
            row[0] for row in keys_df.select(key).distinct().take(_MAX_LISTED_KEYS + 1)
        ]
        return (
            F.lit(True)
            if len(key_values) > _MAX_LISTED_KEYS or None in key_values
            else key_col.isin(key_values)
        )
    for shift in (8, 16, 24, 63):
        buckets_df = keys_df.groupBy(F.shiftright(key_col.cast("bigint"), shift)).agg(
            F.min(key), F.max(key)
        )
        ranges = [row[1:] for row in buckets_df.take(_MAX_LISTED_KEYS + 1)]
        if len(ranges) <= _MAX_LISTED_KEYS:
            break
    null_condition = key_col.isNull() if (None, None) in ranges else F.lit(False)
    ranges = sorted(set(ranges) - {(None, None)})
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    slice_bounds = pairwise(
        sorted({0, *indices_by_gap[: _MAX_RANGES - 1], len(ranges)})
    )
    return reduce(
        operator.or_,
        (
            key_col.between(ranges[start][0], ranges[stop - 1][1])
            for start, stop in slice_bounds
        ),
        null_condition,
    )
