"""Row numbers and running totals over a whole table without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalmouth.functions import aliased_columns
from goalmouth.session import materialize


def with_monotonic_id(
    df: DataFrame, order: Sequence[str | Column], alias: str
) -> DataFrame:
    """Add a unique, non-consecutive ID that increases with `order`. Materialize the result before reusing it."""
    return df.orderBy(*order).withColumn(alias, F.monotonically_increasing_id())


def with_position(
    df: DataFrame, order: Sequence[str | Column], alias: str
) -> DataFrame:
    """Add a consecutive, zero-based row number ordered by `order`.

    Rows are range-partitioned and materialized, then each partition's IDs are offset by the row count of the
    preceding partitions. There is one offset row per partition, which keeps the window and the broadcast small.
    """
    ranges_df = materialize(
        with_monotonic_id(df, order, alias).withColumn("_range", F.spark_partition_id())
    )
    counts_df = ranges_df.groupBy("_range").agg(
        *aliased_columns(size="count(*)", lowest=f"min({alias})")
    )
    offsets_df = counts_df.selectExpr(
        "_range", "sum(size) OVER (ORDER BY _range) - size - lowest AS _shift"
    )
    result_df = ranges_df.join(offsets_df.hint("broadcast"), "_range").withColumn(
        alias, F.expr(f"{alias} + _shift")
    )
    return result_df.drop("_range", "_shift")


def with_prefix_sum(df: DataFrame, key: str, value_col: str, alias: str) -> DataFrame:
    """Add the exclusive prefix sum of `value_col` by unique `key`, using partition offsets as in `with_position`."""
    ranges_df = materialize(
        df.repartitionByRange(key).withColumn("_range", F.spark_partition_id())
    )
    totals_df = ranges_df.groupBy("_range").agg(F.sum(value_col).alias("size"))
    offsets_df = totals_df.selectExpr(
        "_range", "sum(size) OVER (ORDER BY _range) - size AS _shift"
    )
    local_sum = F.sum(value_col).over(
        Window.partitionBy("_range").orderBy(key)
    ) - F.col(value_col)
    result_df = ranges_df.join(offsets_df.hint("broadcast"), "_range").withColumn(
        alias, local_sum + F.col("_shift")
    )
    return result_df.drop("_range", "_shift")
