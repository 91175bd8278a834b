"""Compaction of the small files produced by repeated loads, leaving the data unchanged."""

from __future__ import annotations

from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalmouth.functions import aliased_columns
from goalmouth.plans.views import refresh_published_views
from goalmouth.schema import WAREHOUSE_TABLES
from goalmouth.session import run_concurrently
from goalmouth.sources.warehouse import Segment, Warehouse

TARGET_FILE_BYTES = 128 << 20


class ChecksumMismatchError(RuntimeError):
    """Raised when compacted files do not contain the same rows as their source files."""


def _checksum(df: DataFrame, name: str) -> tuple[int, int]:
    """Return the row count and the sum of row hashes. Both are additive across a table's partitions."""
    # xxhash64 skips nulls, so include a null flag for each column.
    hash_args = ", ".join(
        f"{column}, {column} IS NULL" for column in WAREHOUSE_TABLES[name].columns
    )
    row_count, hash_sum = df.selectExpr(
        "count(*)", f"sum(CAST(xxhash64({hash_args}) AS DECIMAL(28, 0)))"
    ).first()
    return row_count, int(hash_sum or 0)


def _merge_small_files(
    warehouse: Warehouse, name: str, target_bytes: int
) -> list[Segment]:
    small_files_df = warehouse.data_files(name).filter(
        (F.col("bytes") < target_bytes) & ~F.col("linked")
    )
    seasons_df = small_files_df.groupBy("season_folder").agg(
        *aliased_columns(
            files="collect_list(file)",
            needed=f"ceil(sum(bytes) / {target_bytes:d})",
            sizes="sort_array(collect_list(bytes))",
        )
    )
    plan = (
        seasons_df.filter(f"get(sizes, 0) + get(sizes, 1) <= {target_bytes:d}")
        .drop("sizes")
        .collect()
    )
    if not plan:
        return warehouse.segments[name]

    def merge(
        season_folder: str, files: list[str], num_output_files: int
    ) -> tuple[list[Segment], int, int]:
        df = warehouse.read_files(name, files)
        row_count, hash_sum = _checksum(df, name)
        return (
            warehouse.write_merged(
                name, df, num_output_files, season_folder, row_count
            ),
            row_count,
            hash_sum,
        )

    outputs, counts, hash_sums = zip(
        *run_concurrently(warehouse.spark, [partial(merge, *season) for season in plan])
    )
    new_segments = list(chain(*outputs))
    if _checksum(warehouse.with_segments({name: new_segments})[name], name) != (
        sum(counts),
        sum(hash_sums),
    ):
        raise ChecksumMismatchError(
            f"{[segment.path for segment in new_segments]} differ from the files they merge"
        )
    segments = [
        *warehouse.without_files(
            name, [file for season in plan for file in season.files]
        ),
        *new_segments,
    ]
    if all(season.needed == 1 for season in plan):
        return segments
    # Merged rows take up less space, so another pass may reduce a season's file count further.
    return _merge_small_files(
        warehouse.with_segments({name: segments}), name, target_bytes
    )


def compact(warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES) -> Warehouse:
    """Compact each season's files under `target_bytes` into as few as possible, and publish all tables atomically.

    Linked files and files that already meet the target size are skipped, so the cost scales with the data loaded
    since the last compaction. A season is also skipped if its two smallest files together exceed the target.
    Nothing is written if there is nothing to compact.
    """
    if not warehouse.version:
        raise FileNotFoundError(f"no warehouse at {warehouse.root}")
    jobs = [
        partial(_merge_small_files, warehouse, name, target_bytes)
        for name in WAREHOUSE_TABLES
    ]
    staged = warehouse.with_segments(
        dict(zip(WAREHOUSE_TABLES, run_concurrently(warehouse.spark, jobs)))
    )
    return (
        warehouse
        if staged.segments == warehouse.segments
        else refresh_published_views(staged.commit(warehouse.checked))
    )
