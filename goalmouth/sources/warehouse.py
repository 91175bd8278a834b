"""Versioned Parquet storage for the six warehouse tables.

    <root>/shots/load=<id>/season_name=<name>/part-*.parquet
    <root>/_commits/<version>/commit.json

Loads are incremental: each appends folders for its delivery and never modifies those of earlier loads.
A single commit record lists the folders of all six tables; new folders are invisible until it is written.
Updates are copy-on-write: affected files are rewritten, and the commit marks the originals as dropped.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goalmouth.operators.lookups import join_selective
from goalmouth.operators.merge import union_by_name
from goalmouth.operators.sizes import sort_task_count
from goalmouth.schema import WAREHOUSE_TABLES, to_ddl
from goalmouth.session import create_empty_df, run_concurrently, materialize_as_parquet
from goalmouth.sources.commits import CommitLog
from goalmouth.sources.files import NULL_PARTITION, Folder
from goalmouth.sources.tables import SEASON_PARTITIONED_TABLES, Tables, parquet_path

# Files are clustered by these columns for data skipping: Parquet min/max statistics prune most files in a
# lookup by match, and dictionary filtering prunes those without the requested team.
# Each sort order ends with the primary key so that a very large match can span several files.
_SORT_COLUMNS = {
    "seasons": ("season_name", "season_id"),
    "teams": ("team_id",),
    "players": ("player_id",),
    "league_matches": ("season_name", "season_id", "match_date", "match_id"),
    "shots": ("season_name", "match_id", "team_id", "shot_id"),
    "team_match_stats": ("season_name", "match_id", "team_id", "stat_id"),
}

# Identifies a file as `<parent folder>/<file name>`. Spark uses filters on this to prune files before reading.
_FILE_PATH_EXPR = "substring_index(_metadata.file_path, '/', -2)"


@dataclass(frozen=True)
class Segment:
    """A folder of data files that holds part of one table.

    A `linked` segment is external to the warehouse and has a fully qualified path. In a `seasonal` segment,
    every row is stored in its season's partition. Files in `dropped` are logically deleted.
    """

    path: str
    linked: bool = False
    seasonal: bool = False
    dropped: tuple[str, ...] = ()


# The segments of each table, as serialized in commit records.
Manifest = dict[str, list[dict]]


def _parse_manifest(manifest: Manifest) -> dict[str, list[Segment]]:
    return {
        name: [
            Segment(**entry | {"dropped": tuple(entry.get("dropped", ()))})
            for entry in entries
        ]
        for name, entries in manifest.items()
    }


def _exclude_dropped_files(
    df: DataFrame, segments: Sequence[Segment], located: bool = True
) -> DataFrame:
    """Filter dropped files out of a segment scan and, if `located`, add each row's source file as `_file`."""
    if dropped_files := [file for segment in segments for file in segment.dropped]:
        df = df.filter(~F.expr(_FILE_PATH_EXPR).isin(dropped_files))
    return df.withColumn("_file", F.expr(_FILE_PATH_EXPR)) if located else df


class Warehouse(Tables):
    """An immutable warehouse snapshot: a committed version, or an uncommitted draft based on one.

    `checked` indicates that the snapshot is known to satisfy the warehouse constraints.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        version: int,
        segments: Mapping[str, Sequence[Segment]],
        checked: bool = False,
    ):
        super().__init__(self._read_all)
        self.spark = spark
        self.root = root
        self.version = version
        self.segments = {
            name: list(segments.get(name, ())) for name in WAREHOUSE_TABLES
        }
        self.checked = checked

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Warehouse:
        """Open the latest committed version. If there are no commits, all six tables are empty."""
        root = Folder(spark, root).full_path()
        version, content = CommitLog(spark, root).latest()
        return cls(
            spark,
            root,
            version,
            _parse_manifest(content.get("tables", {})),
            content.get("checked", False),
        )

    @classmethod
    def copy_of(cls, spark: SparkSession, source_folder: str, root: str) -> Warehouse:
        """Create a warehouse as a shallow clone of a folder of Parquet tables, or open it if it already exists.

        The clone references the source files without copying data. This is safe because loads never modify files.
        """
        warehouse = cls.open(spark, root)
        if warehouse.version:
            return warehouse
        source_folder = Folder(spark, source_folder).full_path()
        linked_segments = {
            name: [Segment(parquet_path(source_folder, name), linked=True)]
            for name in WAREHOUSE_TABLES
        }
        return warehouse.with_segments(linked_segments).commit()

    def read(
        self, name: str, columns: Sequence[str] | None = None, season: str | None = None
    ) -> DataFrame:
        """Read the selected columns of a table, optionally pruned to one season's partitions."""
        df = (
            self[name]
            if season is None
            else self.with_season(name).filter(F.col("season_name") == season)
        )
        return df.select(*(columns or WAREHOUSE_TABLES[name].columns))

    def stores_season(self, name: str) -> bool:
        return bool(self.segments[name]) and all(
            segment.seasonal for segment in self.segments[name]
        )

    def with_season(self, name: str, how: str = "inner") -> DataFrame:
        if name not in SEASON_PARTITIONED_TABLES:
            raise ValueError(f"{name} is not kept by season")
        if all(segment.linked for segment in self.segments[name]):
            return super().with_season(name, how)
        managed_df = self._read_own(name)
        if self.stores_season(name):
            return managed_df
        missing_season_df = union_by_name(
            [
                managed_df.filter("season_name IS NULL").drop("season_name"),
                *self._read_linked(name),
            ]
        )
        return managed_df.filter("season_name IS NOT NULL").unionByName(
            self.join_season(missing_season_df, how)
        )

    def write_segment(
        self, name: str, df: DataFrame, bulk: bool = False, files: int | None = None
    ) -> Segment:
        """Write `df` as a new, uncommitted segment of a table.

        For matches, shots and team stats, a missing `season_name` column is looked up in this snapshot. Every
        file is sorted. Setting `bulk` or a target number of `files` also sorts across files, at the cost of
        a shuffle.
        """
        table = WAREHOUSE_TABLES[name]
        is_partitioned = name in SEASON_PARTITIONED_TABLES
        select_exprs = [
            f"CAST({field.name} AS {field.type}) AS {field.name}"
            for field in table.fields
        ]
        if is_partitioned:
            df = df if "season_name" in df.columns else self.join_season(df, "left")
            select_exprs.append("season_name")
        typed_df = df.selectExpr(*select_exprs)
        if files:
            typed_df = typed_df.repartitionByRange(files, *_SORT_COLUMNS[name])
        writer = (typed_df.orderBy if bulk else typed_df.sortWithinPartitions)(
            *_SORT_COLUMNS[name]
        ).write
        path = f"{name}/load={uuid.uuid4().hex}"
        (writer.partitionBy("season_name") if is_partitioned else writer).parquet(
            f"{self.root}/{path}"
        )
        all_have_season = is_partitioned and not Folder(self.spark, self.root).exists(
            f"{path}/season_name={NULL_PARTITION}"
        )
        return Segment(path, seasonal=all_have_season)

    def write_merged(
        self, name: str, df: DataFrame, files: int, season_folder: str, row_count: int
    ) -> list[Segment]:
        """Compact the rows of one `season_folder` into the given number of sorted `files` with disjoint ranges.

        If a file is too large for one task to sort in memory, smaller ranges are sorted, staged and concatenated.
        """
        ranges_per_file = math.ceil(sort_task_count(df, row_count) / files)
        if ranges_per_file == 1:
            return [self.write_segment(name, df, files=files)]
        sort_columns = [
            column
            for column in _SORT_COLUMNS[name]
            if column in WAREHOUSE_TABLES[name].columns
        ]
        ranges_df = df.select(*WAREHOUSE_TABLES[name].columns).repartitionByRange(
            files * ranges_per_file, *sort_columns
        )
        part_files = sorted(
            map(
                unquote,
                materialize_as_parquet(
                    ranges_df.sortWithinPartitions(*sort_columns), "sorted-ranges"
                ).inputFiles(),
            )
        )

        def concat_ranges(start: int) -> Segment:
            part_dfs = map(
                self.spark.read.schema(ranges_df.schema).parquet,
                part_files[start : start + ranges_per_file],
            )
            path = f"{name}/load={uuid.uuid4().hex}"
            union_by_name(part_dfs).coalesce(1).write.parquet(
                f"{self.root}/{path}/{season_folder}"
            )
            return Segment(
                path,
                seasonal=season_folder not in ("", f"season_name={NULL_PARTITION}"),
            )

        return run_concurrently(
            self.spark,
            [
                partial(concat_ranges, start)
                for start in range(0, len(part_files), ranges_per_file)
            ],
        )

    def data_files(self, name: str) -> DataFrame:
        """List a table's files without opening them: `file`, `bytes`, `season_folder`, `segment` and `linked`."""

        def list_files(
            segments: list[Segment], paths: list[str], segment_path: Column
        ) -> DataFrame:
            files_df = _exclude_dropped_files(
                self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True),
                segments,
            )
            season_folder = F.regexp_extract("path", "/(season_name=[^/]*)/[^/]*$", 1)
            return files_df.select(
                "_file",
                "length",
                season_folder,
                segment_path,
                F.lit(segments[0].linked),
            )

        dfs = [
            list_files([segment], [segment.path], F.lit(segment.path))
            for segment in self.segments[name]
            if segment.linked
        ]
        if managed_segments := [
            segment for segment in self.segments[name] if not segment.linked
        ]:
            load_folder = F.regexp_extract("path", f".*/({name}/load=[^/]+)/", 1)
            dfs.append(
                list_files(
                    managed_segments,
                    [f"{self.root}/{segment.path}" for segment in managed_segments],
                    load_folder,
                )
            )
        schema = "file string, bytes bigint, season_folder string, segment string, linked boolean"
        return reduce(
            lambda acc, df: acc.union(df), dfs, create_empty_df(self.spark, schema)
        )

    def read_files(self, name: str, files: Collection[str]) -> DataFrame:
        """Read the given files of a table, keeping any `season_name` partition column unless a segment is linked."""
        return (
            self._scan(name, located=True)
            .filter(F.col("_file").isin(list(files)))
            .drop("_file")
        )

    def with_file(self, name: str) -> DataFrame:
        """Read a table with each row's source file in `_file`."""
        return self._scan(name, located=True).select(
            *WAREHOUSE_TABLES[name].columns, "_file"
        )

    def without_files(self, name: str, files: Collection[str]) -> list[Segment]:
        """Return a table's segments with `files` marked as dropped, omitting segments with no files left."""
        if not files:
            return list(self.segments[name])
        is_dropped = F.col("file").isin(list(files))
        dropped_files = F.collect_list(F.when(is_dropped, F.col("file")))
        segments_df = (
            self.data_files(name)
            .groupBy("segment")
            .agg(dropped_files, F.bool_and(is_dropped))
        )
        dropped_by_segment = {
            path: sorted(dropped)
            for path, dropped, all_dropped in segments_df.collect()
            if not all_dropped
        }
        retained_segments = (
            segment
            for segment in self.segments[name]
            if segment.path in dropped_by_segment
        )
        return [
            replace(
                segment, dropped=(*segment.dropped, *dropped_by_segment[segment.path])
            )
            for segment in retained_segments
        ]

    def without_rows(self, name: str, deletes_df: DataFrame) -> list[Segment]:
        """Return a table's segments after deleting the keys in `deletes_df`, rewriting only the affected files.

        The table is scanned for those files unless `deletes_df` has a `_file` column, which must then cover them all.
        """
        key = WAREHOUSE_TABLES[name].key
        keys_df = deletes_df.select(key)
        matched_df = (
            deletes_df
            if "_file" in deletes_df.columns
            else join_selective(self.with_file(name), keys_df, key, "left_semi")
        )
        affected_files = [
            file for (file,) in matched_df.select("_file").distinct().collect()
        ]
        if not affected_files:
            return list(self.segments[name])
        retained_df = join_selective(
            self.read_files(name, affected_files), keys_df, key, "left_anti"
        )
        actions = [
            partial(self.without_files, name, affected_files),
            partial(self.write_segment, name, retained_df),
        ]
        retained_segments, rewritten_segment = run_concurrently(self.spark, actions)
        return [*retained_segments, rewritten_segment]

    def with_segments(self, segments: Mapping[str, Sequence[Segment]]) -> Warehouse:
        """Return a draft snapshot with the segments of the given tables replaced."""
        return self._passing_on(
            Warehouse(
                self.spark, self.root, self.version, {**self.segments, **segments}
            )
        )

    def listing(self) -> Manifest:
        """Return this snapshot's segments as a serializable manifest."""
        return {
            name: [asdict(segment) for segment in segments]
            for name, segments in self.segments.items()
        }

    def with_listing(self, manifest: Manifest) -> Warehouse:
        """Return the draft snapshot described by a saved manifest."""
        return self.with_segments(_parse_manifest(manifest))

    def added_since(self, baseline: Warehouse) -> Warehouse:
        """Return a snapshot of the segments added or changed since `baseline`. After inserts, it holds the new rows."""
        return self.with_segments(
            {
                name: [
                    segment
                    for segment in segments
                    if segment not in baseline.segments[name]
                ]
                for name, segments in self.segments.items()
            }
        )

    def commit(self, checked: bool = False, report: Mapping | None = None) -> Warehouse:
        """Atomically commit all six tables as the next version. `report` is stored in the commit record."""
        content = {"tables": self.listing(), "checked": checked, "report": report}
        commit = CommitLog(self.spark, self.root).publish(content, after=self.version)
        return self._passing_on(
            Warehouse(self.spark, self.root, commit.version, self.segments, checked)
        )

    def unused_folders(self) -> list[str]:
        """List folders this snapshot does not reference: those of failed or running loads, and superseded ones.

        The warehouse never deletes them. They can be removed once no load is running and no job reads an older version.
        """
        root_dir = Folder(self.spark, self.root)
        existing_paths = [
            f"{name}/{folder}"
            for name in WAREHOUSE_TABLES
            for folder in root_dir.names(name)
        ]
        referenced_paths = {
            segment.path for segments in self.segments.values() for segment in segments
        }
        return [
            f"{self.root}/{path}"
            for path in existing_paths
            if path not in referenced_paths
        ]

    def _passing_on(self, snapshot: Warehouse) -> Warehouse:
        """Share already opened, unchanged tables with a newer snapshot to avoid listing their files again."""
        opened = self._opened.copy()
        snapshot._opened |= {
            name: opened[name]
            for name in opened
            if snapshot.segments[name] == self.segments[name]
        }
        return snapshot

    def _read_all(self, name: str) -> DataFrame:
        return (
            self._scan(name).drop("season_name")
            if name in SEASON_PARTITIONED_TABLES
            else self._scan(name)
        )

    def _scan(self, name: str, located: bool = False) -> DataFrame:
        """Read all segments of a table, keeping any `season_name` partition column unless a segment is linked."""
        dfs = self._read_linked(name, located)
        if len(dfs) < len(self.segments[name]):
            managed_df = self._read_own(name, located)
            dfs.append(
                managed_df.drop("season_name")
                if dfs and name in SEASON_PARTITIONED_TABLES
                else managed_df
            )
        if not dfs:
            return create_empty_df(
                self.spark,
                to_ddl(
                    WAREHOUSE_TABLES[name].types
                    | ({"_file": "string"} if located else {})
                ),
            )
        return union_by_name(dfs)

    def _read_linked(self, name: str, located: bool = False) -> list[DataFrame]:
        schema = to_ddl(WAREHOUSE_TABLES[name].types)
        linked_segments = [segment for segment in self.segments[name] if segment.linked]
        return [
            _exclude_dropped_files(
                self.spark.read.schema(schema).parquet(segment.path), [segment], located
            )
            for segment in linked_segments
        ]

    @staticmethod
    def _folders(name: str) -> dict[str, str]:
        return (
            {"load": "string", "season_name": "string"}
            if name in SEASON_PARTITIONED_TABLES
            else {"load": "string"}
        )

    def _read_own(self, name: str, located: bool = False) -> DataFrame:
        reader = self.spark.read.schema(
            to_ddl(WAREHOUSE_TABLES[name].types | self._folders(name))
        )
        managed_segments = [
            segment for segment in self.segments[name] if not segment.linked
        ]
        df = reader.option("basePath", f"{self.root}/{name}").parquet(
            *(f"{self.root}/{segment.path}" for segment in managed_segments)
        )
        return _exclude_dropped_files(df, managed_segments, located).drop("load")
