"""Union, deduplication and upsert helpers for merging incoming rows into existing data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalmouth.functions import aliased_columns, quote_identifier


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _one_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    values_sql = ", ".join(
        quote_identifier(column) for column in df.columns if column not in keys
    )
    deduplicated_df = df.groupBy(*keys).agg(
        *aliased_columns(
            _row=f"{agg_func}(struct({values_sql}), struct({', '.join(order_by)}))"
        )
    )
    return deduplicated_df.select(*keys, "_row.*")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row. Partial aggregation before the shuffle avoids hot-key skew."""
    return _one_per_key(df, keys, order_by, "min_by")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the last row. See `first_per_key`."""
    return _one_per_key(df, keys, order_by, "max_by")


def filter_new_rows(
    existing_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return incoming rows with non-null keys not in `existing_df`, like `INSERT ... ON CONFLICT DO NOTHING`."""
    return incoming_df.dropna(subset=list(keys)).join(
        existing_df.select(*keys), list(keys), "left_anti"
    )


def upsert(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
) -> DataFrame:
    """Overwrite `update_cols` in matched rows, even with null, and insert rows for new keys.

    `incoming_df` must have one row per key. The result has the existing columns plus `action`: inserted, updated or kept.
    """
    changes_df = incoming_df.select(*keys, F.struct(*update_cols).alias("_new"))
    merged_df = existing_df.withColumn("_stored", F.lit(True)).join(
        changes_df, list(keys), "full"
    )
    output_exprs = {column: column for column in existing_df.columns}
    output_exprs.update(
        {column: f"IF(_new IS NULL, {column}, _new.{column})" for column in update_cols}
    )
    action_expr = "CASE WHEN _new IS NULL THEN 'kept' WHEN _stored THEN 'updated' ELSE 'inserted' END"
    return merged_df.select(*aliased_columns(**output_exprs, action=action_expr))
