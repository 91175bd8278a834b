"""SQL-style ranking (with gaps after ties) within groups that may be as large as the whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def _over(keys: Sequence[str], scores: Sequence[str]) -> str:
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(f'{score} DESC' for score in scores)})"


def with_rank(
    df: DataFrame, keys: Sequence[str], scores: Sequence[str], alias: str
) -> DataFrame:
    """Rank rows within each group by descending score. Key and score columns must be non-null.

    Only the counts per distinct score are sorted, so this suits low-cardinality scores such as points
    or rounded goals. The input rows are never shuffled by the group keys alone.
    """
    counts_df = df.groupBy(*keys, *scores).count()
    ranks_df = counts_df.selectExpr(
        *keys, *scores, f"sum(count) {_over(keys, scores)} - count + 1 AS {alias}"
    )
    return df.join(ranks_df, [*keys, *scores]).select(*df.columns, alias)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], scores: Sequence[str], k: int, alias: str
) -> DataFrame:
    """Return the rows ranked in the top `k` of each group, including ties.

    If `k` is within the window group limit threshold, Spark prunes each input partition to its top `k`
    before the shuffle.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = df.selectExpr(
            "*", f"CAST(rank() {_over(keys, scores)} AS BIGINT) AS {alias}"
        )
    else:
        ranked_df = with_rank(df, keys, scores, alias)
    return ranked_df.filter(f"{alias} <= {k:d}")
