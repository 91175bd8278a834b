"""Trailing window frames over timelines of any length, built as a single lazy plan.

Unlike `ordered`, this triggers no job while building the plan, so it can define a view, and filters on the key
are pushed down to the scan. Row counts per key are computed in the plan. Keys within the group limit use a plain
window, and adaptive query execution prunes the other branch if it is empty.

Oversized timelines are split into blocks that are windowed independently. Only the first few rows of each block get
incorrect results. Their predecessors all lie at block boundaries, so a second window over those rows corrects them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalmouth.functions import aliased_columns
from goalmouth.operators.groups import group_limit


@dataclass(frozen=True)
class Timelines:
    """Windows partitioned by `key` and ordered by `time` (nulls last), then by the integer tiebreaker `serial`.

    `looking_back` takes a SQL window specification and returns window expressions that read at most `reach`
    preceding rows. The `number` column holds the 1-based row number within each `key` and `period`.
    """

    key: str
    time: str
    serial: str
    period: str
    number: str
    reach: int
    looking_back: Callable[[str], Mapping[str, str]]

    def frame(self, df: DataFrame, long_keys: DataFrame | None) -> DataFrame:
        """Add the window columns. `long_keys` lists the keys over the group limit, or is None if there cannot be any."""
        if long_keys is None:
            return self._in_one_window(df, self.key)
        # There are at most (row count / group limit) oversized keys, so they are safe to broadcast.
        # Keep both join key columns so that Spark can push a key filter down to both sides.
        flagged_df = df.join(
            long_keys.toDF("_long").hint("broadcast"),
            F.col(self.key) == F.col("_long"),
            "left",
        )
        windowed_df = self._in_one_window(
            flagged_df.filter("_long IS NULL").drop("_long"), self.key
        )
        oversized_df = flagged_df.filter("_long IS NOT NULL")
        return windowed_df.unionByName(
            self._in_blocks(self._with_block(oversized_df)).select(windowed_df.columns)
        )

    def _ordered(self, *partition_cols: str) -> str:
        return f"PARTITION BY {', '.join(partition_cols)} ORDER BY {self.time} NULLS LAST, {self.serial}"

    def _in_one_window(self, df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number_expr = (
            f"bigint(row_number() OVER ({self._ordered(*partition_cols, self.period)}))"
        )
        return df.select(
            "*",
            *aliased_columns(
                **self.looking_back(self._ordered(*partition_cols)),
                **{self.number: row_number_expr},
            ),
        )

    def _with_block(self, df: DataFrame) -> DataFrame:
        """Assign block ids by row position, which is exact across timestamps and interpolated within ties."""
        df = df.withColumn("_time", F.struct(F.isnull(self.time), self.time))
        offset_expr = f"sum(count(*)) OVER (PARTITION BY {self.key}, _long ORDER BY _time) - count(*)"
        time_stats_df = df.groupBy(self.key, "_long", "_time").agg(
            *aliased_columns(
                _before=offset_expr,
                _rows="count(*)",
                _low=f"double(min({self.serial}))",
                _high=f"max({self.serial})",
            )
        )
        position_expr = (
            f"_before + floor(_rows * (({self.serial} - _low) / (_high - _low + 1)))"
        )
        block_expr = f"({position_expr}) DIV {group_limit(df.sparkSession)} AS _block"
        return df.join(time_stats_df, [self.key, "_long", "_time"]).selectExpr(
            *df.columns, block_expr
        )

    def _in_blocks(self, df: DataFrame) -> DataFrame:
        block_window = self._ordered(self.key, "_block")
        block_period_window = f"PARTITION BY {self.key}, _block, {self.period}"
        boundary_cols = aliased_columns(
            _opens=f"row_number() OVER ({block_window}) <= {self.reach}",
            _closes=f"lead({self.serial}, {self.reach}) OVER ({block_window}) IS NULL",
            _period_rows=f"IF({self.number} = 1, count(*) OVER ({block_period_window}), NULL)",
        )
        flagged_df = self._in_one_window(df, self.key, "_block").select(
            "*", *boundary_cols
        )
        # Interior rows stay partitioned by block, while each key's boundary rows share one window partition.
        keyed_df = flagged_df.withColumn(
            "_inside", F.expr("IF(_opens OR _closes OR _period_rows > 0, NULL, _block)")
        )
        cross_block_exprs = self.looking_back(self._ordered(self.key, "_inside"))
        corrected_exprs = {
            name: f"IF(_opens, {expr}, {name})"
            for name, expr in cross_block_exprs.items()
        }
        boundary_period_window = self._ordered(self.key, "_inside", self.period)
        corrected_exprs["_earlier"] = (
            f"sum(_period_rows) OVER ({boundary_period_window}) - _period_rows"
        )
        corrected_df = keyed_df.withColumns(
            {name: F.expr(expr) for name, expr in corrected_exprs.items()}
        )
        return corrected_df.withColumn(
            self.number,
            F.expr(f"{self.number} + max(_earlier) OVER ({block_period_window})"),
        )
