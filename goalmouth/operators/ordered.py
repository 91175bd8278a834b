"""Running totals and rolling windows over ordered groups of any size.

A window function processes each group in a single task. That is fastest for a club with a few hundred matches,
but does not scale to a skewed key holding a third of the table. Large groups are therefore split into blocks
of consecutive rows. Each block is windowed independently, using the totals of the preceding blocks or a copy
of their last few rows. Both strategies produce the same results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalmouth.functions import aliased_columns
from goalmouth.operators.groups import group_limit, split_by_group_size
from goalmouth.operators.numbering import with_position

_CARRY_OVER = {
    "sum": "coalesce({own} + {earlier}, {own}, {earlier})",
    "max": "greatest({own}, {earlier})",
}


@dataclass(frozen=True)
class Windows:
    """Window functions over groups that fit in one task. Each takes `new_column="expression"` pairs."""

    keys: Sequence[str]
    order: Sequence[str]

    def running_sum(
        self, df: DataFrame, within: Sequence[str] = (), **exprs: str
    ) -> DataFrame:
        """Add running sums that include the current row, additionally partitioned by `within`."""
        return self._running(df, "sum", within, exprs)

    def running_max(
        self, df: DataFrame, within: Sequence[str] = (), **exprs: str
    ) -> DataFrame:
        """Add running maxima that include the current row, additionally partitioned by `within`."""
        return self._running(df, "max", within, exprs)

    def trailing_sum(self, df: DataFrame, size: int, **exprs: str) -> DataFrame:
        """Add rolling sums over the current and `size - 1` preceding rows. The input must be unfiltered."""
        over = self._over(frame=f"ROWS {size - 1} PRECEDING")
        return self._looking_back(
            df, size - 1, {name: f"sum({expr}) {over}" for name, expr in exprs.items()}
        )

    def previous(self, df: DataFrame, **exprs: str) -> DataFrame:
        """Add values lagged by one row (null for a group's first row). The input must be unfiltered."""
        return self._looking_back(
            df, 1, {name: f"lag({expr}) {self._over()}" for name, expr in exprs.items()}
        )

    def _partition(self) -> list[str]:
        return list(self.keys)

    def _over(self, within: Sequence[str] = (), frame: str = "") -> str:
        order_sql = ", ".join(f"{column} NULLS LAST" for column in self.order)
        return f"OVER (PARTITION BY {', '.join([*self._partition(), *within])} ORDER BY {order_sql} {frame})"

    def _running(
        self, df: DataFrame, agg_func: str, within: Sequence[str], exprs: dict[str, str]
    ) -> DataFrame:
        over = self._over(within, "ROWS UNBOUNDED PRECEDING")
        return df.select(
            "*",
            *aliased_columns(
                **{name: f"{agg_func}({expr}) {over}" for name, expr in exprs.items()}
            ),
        )

    def _looking_back(
        self, df: DataFrame, lookback: int, exprs: dict[str, str]
    ) -> DataFrame:
        return df.select("*", *aliased_columns(**exprs))


@dataclass(frozen=True)
class _BlockWindows(Windows):
    """Block-wise window functions over rows that have a consecutive `_position` and a `_block` ID."""

    block_rows: int

    def _partition(self) -> list[str]:
        return [*self.keys, "_block"]

    def _running(
        self, df: DataFrame, agg_func: str, within: Sequence[str], exprs: dict[str, str]
    ) -> DataFrame:
        group_keys = [*self.keys, *within]
        window = f"PARTITION BY {', '.join(group_keys)} ORDER BY _block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        carry_exprs = {
            f"_{name}": f"{agg_func}({agg_func}({expr})) OVER ({window})"
            for name, expr in exprs.items()
        }
        carry_df = df.groupBy(*group_keys, "_block").agg(
            *aliased_columns(**carry_exprs)
        )
        combined_cols = {
            name: F.expr(_CARRY_OVER[agg_func].format(own=name, earlier=f"_{name}"))
            for name in exprs
        }
        partial_df = super()._running(df, agg_func, within, exprs)
        return (
            partial_df.join(carry_df, [*group_keys, "_block"])
            .withColumns(combined_cols)
            .drop(*carry_exprs)
        )

    def _looking_back(
        self, df: DataFrame, lookback: int, exprs: dict[str, str]
    ) -> DataFrame:
        target_blocks_sql = (
            f"explode(sequence(_block, (_position + {lookback}) DIV {self.block_rows}))"
        )
        replicated_df = super()._looking_back(
            df.withColumn("_block", F.expr(target_blocks_sql)), lookback, exprs
        )
        return replicated_df.filter(f"_block = _position DIV {self.block_rows}")


def over_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    calculate: Callable[[DataFrame, Windows], DataFrame],
    census: DataFrame,
) -> DataFrame:
    """Apply `calculate` to the groups defined by `keys`, each sorted ascending by `order` with nulls last.

    `order` must uniquely identify each row within its group. See `split_by_group_size` for `census`.
    """
    small_groups_df, large_groups_df = split_by_group_size(df, keys, census)
    small_result_df = calculate(small_groups_df, Windows(keys, order))
    if large_groups_df is None:
        return small_result_df

    spark = df.sparkSession
    numbered_df = with_position(
        large_groups_df, [*keys, *map(F.asc_nulls_last, order)], "_position"
    )
    block_rows = min(
        group_limit(spark),
        math.ceil(numbered_df.count() / (4 * spark.sparkContext.defaultParallelism)),
    )
    blocks_df = numbered_df.withColumn("_block", F.expr(f"_position DIV {block_rows}"))
    large_result_df = calculate(
        blocks_df, _BlockWindows(keys, ["_position"], block_rows)
    )
    return small_result_df.unionByName(large_result_df.drop("_position", "_block"))
