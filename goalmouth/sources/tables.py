"""Storage-agnostic access to tables by name."""

from __future__ import annotations

from collections.abc import Callable
from copy import copy
from threading import Lock
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalmouth.operators.lookups import (
    PackedLookup,
    join_range_partitioned,
    pack_lookup,
)
from goalmouth.operators.sizes import fits_broadcast
from goalmouth.schema import WAREHOUSE_TABLES, to_ddl

# The tables whose rows each belong to one season.
SEASON_PARTITIONED_TABLES = ("league_matches", "shots", "team_match_stats")


class Tables:
    """A collection of lazily opened tables, accessed by name: `tables["shots"]`."""

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self._read = read_table
        self._opened: dict[str, DataFrame] = {}
        self._locks: dict[str, Lock] = {}
        self._packing = Lock()
        self._may_pack = True
        self._packed: PackedLookup | None = None
        self.may_start_jobs = True

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks.setdefault(name, Lock()):
            if name not in self._opened:
                self._opened[name] = self._read(name)
            return self._opened[name]

    def stores_season(self, name: str) -> bool:
        """Return whether `with_season` can read this table without a join."""
        return False

    def with_season(self, name: str, how: str = "inner") -> DataFrame:
        """Read matches, shots or team stats with their `season_name`.

        Rows whose match or season does not exist are dropped unless `how` is "left".
        """
        return self.join_season(self[name], how)

    def join_season(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add `season_name` by joining on `season_id` if present, otherwise on `match_id`."""
        if "season_id" in df.columns:
            return df.join(
                self["seasons"].select("season_id", "season_name"), "season_id", how
            )
        if packed_lookup := self.packed_seasons():
            return packed_lookup.join(df, how)
        return df.join(self.match_lookup(), "match_id", how)

    def shuffles_for_season(self, name: str) -> bool:
        """Return whether joining shots or team stats to their season requires a shuffle."""
        return not (
            self.stores_season(name) or self.has_few_matches() or self.packed_seasons()
        )

    def in_match_ranges(self, name: str, num_partitions: int) -> DataFrame:
        """Read shots or team stats with their `season_name`, if any, range-partitioned by ascending `match_id`."""
        df = self[name].select(*WAREHOUSE_TABLES[name].columns)
        return join_range_partitioned(
            df, self.match_lookup(), "match_id", num_partitions
        )

    def packed_seasons(self) -> PackedLookup | None:
        """Return the match-to-season lookup as bitmaps, built once, if it can only be broadcast in that form."""
        with self._packing:
            if self._may_pack and not self.has_few_matches():
                self._packed, self._may_pack = (
                    pack_lookup(self.match_lookup(), "match_id"),
                    False,
                )
            return self._packed

    def unpacked(self) -> Self:
        """Return a copy that builds query plans without triggering Spark jobs."""
        tables = copy(self)
        tables._packed, tables._may_pack, tables.may_start_jobs = None, False, False
        return tables

    def packed_ahead(self) -> Self:
        """Like `unpacked`, but precompute the season bitmaps for those plans if the shots table needs them."""
        tables = self.unpacked()
        tables._packed = None if self.stores_season("shots") else self.packed_seasons()
        return tables

    def has_few_matches(self) -> bool:
        """Return whether the match table is small enough to broadcast."""
        return fits_broadcast(self["league_matches"])

    def match_lookup(self, *columns: str) -> DataFrame:
        """Return a lookup of `match_id`, the given columns and `season_name` for matches whose season exists.

        Spark cannot infer that the season join adds no rows, so without the broadcast hint it would shuffle
        the shots before discovering that the lookup is small.
        """
        lookup_df = self.with_season("league_matches").select(
            "match_id", *columns, "season_name"
        )
        return lookup_df.hint("broadcast") if self.has_few_matches() else lookup_df

    def of_season(self, season: str) -> Tables:
        """Filter the tables to one season name, for jobs that join every row to its season."""
        return _SingleSeasonTables(self, season)


class _SingleSeasonTables(Tables):
    """A single-season view of the tables. Uses partition pruning where they are partitioned by season."""

    def __init__(self, base_tables: Tables, season: str):
        super().__init__(self._read_narrowed)
        self._whole = base_tables
        self._in_season = F.col("season_name") == season

    def _read_narrowed(self, name: str) -> DataFrame:
        if name == "seasons":
            return self._whole[name].filter(self._in_season)
        if name == "league_matches" or self.stores_season(name):
            return self.with_season(name).drop("season_name")
        return self._whole[name]

    def stores_season(self, name: str) -> bool:
        return self._whole.stores_season(name)

    def with_season(self, name: str, how: str = "inner") -> DataFrame:
        return self._whole.with_season(name, how).filter(self._in_season)

    def in_match_ranges(self, name: str, num_partitions: int) -> DataFrame:
        return self._whole.in_match_ranges(name, num_partitions).filter(self._in_season)

    def has_few_matches(self) -> bool:
        return self._whole.has_few_matches()


def parquet_path(folder: str, name: str) -> str:
    """Return the path of table `name` in a folder of plain Parquet tables."""
    return f"{folder}/{name}.parquet"


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a plain Parquet table. Raw datasets use the file schema, which may include extra columns."""
    reader = spark.read
    if name in WAREHOUSE_TABLES:
        reader = reader.schema(to_ddl(WAREHOUSE_TABLES[name].types))
    return reader.parquet(parquet_path(folder, name))
