"""Size-based tuning of join strategies and partitioning."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from goalmouth.session import materialize, materialize_as_parquet

_MIN_BYTES_PER_TASK = 100_000
_STORED_BYTES_PER_ROW = 24
_SCAN_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_SHUFFLE_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SHUFFLE_TASKS_SETTING = "spark.sql.shuffle.partitions"

# Session config is shared across threads, so each must restore its overrides before the next applies its own.
_RESIZE_LOCK = Lock()

BYTES_PER_HASHED_ROW = 48
LOOKUP_BYTES = f"coalesce(sum(octet_length(CAST(struct(*) AS STRING)) + {BYTES_PER_HASHED_ROW}), 0)"

LOOKUP_LIMIT_SETTING = "spark.goalmouth.maxLookupBytes"
DEFAULT_LOOKUP_LIMIT = 16 << 20

TASK_ROWS_SETTING = "spark.goalmouth.rowsPerTask"
DEFAULT_TASK_ROWS = 500_000


def stored_bytes(df: DataFrame) -> int:
    """Return a stored table's size in bytes from plan statistics, without scanning it."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def estimated_rows(df: DataFrame) -> int:
    """Estimate a stored table's row count from its size, without scanning it."""
    return stored_bytes(df) // _STORED_BYTES_PER_ROW + 1


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a table's on-disk size is within the session's broadcast threshold."""
    return stored_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def may_broadcast(spark: SparkSession) -> bool:
    """Return whether broadcast joins are enabled for the session."""
    return spark._jconf.autoBroadcastJoinThreshold() >= 0


def lookup_limit(spark: SparkSession) -> int:
    """Return the broadcast size limit for computed lookup tables, in bytes."""
    return int(spark.conf.get(LOOKUP_LIMIT_SETTING, str(DEFAULT_LOOKUP_LIMIT)))


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Materialize the lookup side of a join and mark it for broadcast if its measured size is within the limit.

    A larger lookup uses a sort-merge join with its own shuffle, which lets Spark split skewed keys.
    """
    df = materialize(df)
    size_bytes = df.selectExpr(LOOKUP_BYTES).first()[0]
    return df.hint(
        "broadcast" if size_bytes <= lookup_limit(df.sparkSession) else "merge"
    )


def task_rows(spark: SparkSession) -> int:
    """Return the target number of rows per sort task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def sort_task_count(df: DataFrame, row_count: int | None = None) -> int:
    """Return the number of tasks needed to sort `df` in memory. Triggers a count unless `row_count` is given.

    Spark sizes tasks by compressed bytes, but a sort needs ten to twenty times that much memory.
    """
    row_count = df.count() if row_count is None else row_count
    return max(math.ceil(row_count / task_rows(df.sparkSession)), 1)


@contextmanager
def _override_setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def limit_scan_partition_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the session's scan partition size at what one task can sort in memory."""
    max_bytes = task_rows(spark) * _STORED_BYTES_PER_ROW
    if spark._jconf.filesMaxPartitionBytes() <= max_bytes:
        yield
        return
    with _override_setting(spark, _SCAN_BYTES_SETTING, max_bytes):
        yield


def materialize_in_small_tasks(
    aggregated_df: DataFrame, source_df: DataFrame
) -> DataFrame:
    """Compute a summary of a large table now and store it, with more tasks for more rows instead of larger ones.

    This is for sums that pass through nearly as many groups as the table has rows, all of which a task holds in
    memory. Only the session's settings size the tasks of a sum. The summary of a small table stays lazy.
    """
    spark = source_df.sparkSession
    num_tasks = sort_task_count(source_df)
    if num_tasks <= spark.sparkContext.defaultParallelism:
        return aggregated_df
    with (
        _RESIZE_LOCK,
        limit_scan_partition_size(spark),
        _override_setting(
            spark, _SHUFFLE_BYTES_SETTING, task_rows(spark) * _STORED_BYTES_PER_ROW
        ),
        _override_setting(
            spark,
            _SHUFFLE_TASKS_SETTING,
            max(num_tasks, int(spark.conf.get(_SHUFFLE_TASKS_SETTING))),
        ),
    ):
        return materialize_as_parquet(aggregated_df, "summary")


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a table if its files are so small that a scan would leave most cores idle.

    Intended for expensive per-row processing. Larger tables are returned unchanged.
    """
    spark = df.sparkSession
    size_bytes = stored_bytes(df)
    target_partitions = min(
        size_bytes // _MIN_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    scan_partitions = size_bytes // spark._jconf.filesOpenCostInBytes() + 1
    return (
        df.repartition(target_partitions, key)
        if target_partitions >= 2 * scan_partitions
        else df
    )


def repartition_large_files(df: DataFrame, key: str) -> DataFrame:
    """Repartition rows from non-splittable files if the average file exceeds twice the scan partition size."""
    target_partitions = (
        stored_bytes(df) // df.sparkSession._jconf.filesMaxPartitionBytes()
    )
    return (
        df.repartition(target_partitions, key)
        if target_partitions > 2 * len(df.inputFiles()) > 0
        else df
    )
