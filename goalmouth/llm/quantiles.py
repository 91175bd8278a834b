"""A mergeable quantile sketch stored as a table of counts per logarithmic bucket (DDSketch, Masson et al., 2019).

A sketch has at most a few thousand buckets regardless of input size, and every quantile estimate has a relative
error of at most 1%. Merging sums the counts, so the result is independent of partitioning and merge order, and
the stored sketch of one crawl can be merged with that of the next.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01

_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_MIN_VALUE = 1e-9
_ZERO_BUCKET = math.floor(math.log(_MIN_VALUE, _GAMMA)) - 1


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build per-group sketches of a non-negative column, as `keys`, `bucket` and `n`. Nulls are ignored."""
    bucket = F.when(
        F.col(value_col) >= _MIN_VALUE, F.ceil(F.log(_GAMMA, value_col))
    ).otherwise(_ZERO_BUCKET)
    return (
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(F.count("*").alias("n"))
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same `keys` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Merge sketches by `keys` and return each group's count `n` and one quantile column per named probability."""
    window = Window.partitionBy(*keys)
    estimate = F.when(
        F.col("bucket") > _ZERO_BUCKET, 2 * F.pow(_GAMMA, "bucket") / (_GAMMA + 1)
    ).otherwise(0.0)
    cdf = merge_sketches(sketches, keys).withColumns(
        {
            "reached": F.sum("n").over(window.orderBy("bucket"))
            / F.sum("n").over(window),
            "middle": estimate,
        }
    )
    quantiles = [
        F.min(F.when(cdf.reached >= prob, cdf.middle)).alias(name)
        for name, prob in probabilities.items()
    ]
    return cdf.groupBy(*keys).agg(F.sum("n").alias("n"), *quantiles)
