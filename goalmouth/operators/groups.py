"""Helpers for separating groups that fit in one task from oversized groups that need distributed processing."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from goalmouth.operators.sizes import prepare_lookup
from goalmouth.session import materialize

GROUP_LIMIT_SETTING = "spark.goalmouth.maxGroupRows"
DEFAULT_GROUP_LIMIT = 1_000_000


def group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task may process."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def _oversized_group_keys(df: DataFrame, keys: Sequence[str], weight: int) -> DataFrame:
    return (
        df.groupBy(*keys)
        .count()
        .where(f"count * {weight} > {group_limit(df.sparkSession)}")
        .drop("count")
    )


def has_large_group(keys_df: DataFrame, weight: int = 1) -> bool:
    """Return whether any key's row count in `keys_df`, multiplied by `weight`, exceeds the group limit."""
    return not _oversized_group_keys(keys_df, keys_df.columns, weight).isEmpty()


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], census: DataFrame, weight: int = 1
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into rows of groups within the limit and rows of oversized groups (None if there are none).

    `census` gives a cheap upper bound on group sizes, so the common case costs one narrow scan. It must have
    some or all of the key columns, and at least as many rows per key value as `df`. Keys must be non-null.
    Row counts are multiplied by `weight`.
    """
    if not has_large_group(census, weight):
        return df, None
    df = materialize(df)
    oversized_keys_df = prepare_lookup(_oversized_group_keys(df, keys, weight))
    if oversized_keys_df.isEmpty():
        return df, None
    return df.join(oversized_keys_df, list(keys), "left_anti"), df.join(
        oversized_keys_df, list(keys), "left_semi"
    )


def map_whole_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    order: Sequence[str] = (),
    spread: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Apply `func` to pandas DataFrames that each hold many complete groups, sorted by `keys` and `order`.

    Unlike `applyInPandas`, this allows vectorising across thousands of small groups. A task holds one Arrow batch
    and one group in memory at a time, so check group sizes first. Spark sizes partitions by bytes; `spread` keeps
    all cores busy on small but compute-heavy inputs, and `tasks` sets the partition count explicitly.
    """
    keys = list(keys)

    def process_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer: list[pd.DataFrame] = []
        for batch in batches:
            last_group_start = int(
                (batch[keys] != batch[keys].iloc[-1]).any(axis=1).sum()
            )
            if last_group_start or (
                buffer and (buffer[-1][keys].iloc[-1] != batch[keys].iloc[0]).any()
            ):
                yield func(
                    pd.concat(
                        [*buffer, batch.iloc[:last_group_start]], ignore_index=True
                    )
                )
                buffer = []
            buffer.append(batch.iloc[last_group_start:])
        if buffer:
            yield func(pd.concat(buffer, ignore_index=True))

    if spread and not tasks:
        tasks = 2 * df.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = df.repartition(tasks, *keys) if tasks else df.repartition(*keys)
    return repartitioned_df.sortWithinPartitions(*keys, *order).mapInPandas(
        process_batches, schema
    )
