"""Verify on a copy of the warehouse that an interrupted load can be restarted safely."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from goalmouth.functions import aliased_columns
from goalmouth.ingest.clean import clean_datasets
from goalmouth.operators.merge import union_by_name
from goalmouth.plans.load import count_rows, load, open_working_copy
from goalmouth.schema import WAREHOUSE_TABLES
from goalmouth.session import create_literal_df
from goalmouth.sources.tables import Tables
from goalmouth.sources.warehouse import Warehouse

_CHECKSUMS_PER_TABLE = 4096


class _SimulatedFailure(Exception):
    """Raised mid-load to simulate an application crash."""


def _compute_row_hashes(
    before: Tables, after: Tables, measures_by_table: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    def hash_rows(
        tables: Tables, name: str, hash_column: str, measures: Mapping[str, str]
    ) -> DataFrame:
        table = WAREHOUSE_TABLES[name]
        # xxhash64 skips nulls, so include a null indicator for each column.
        hash_inputs = ", ".join(
            f"{column}, {column} IS NULL" for column in table.columns
        )
        columns = {
            "table_name": f"'{name}'",
            "key": table.key,
            hash_column: f"xxhash64({hash_inputs})",
        }
        return tables[name].select(*aliased_columns(**columns, **measures))

    old_hashes = [hash_rows(before, name, "old", {}) for name in WAREHOUSE_TABLES]
    new_hashes = [
        hash_rows(after, name, "new", measures_by_table.get(name, {}))
        for name in WAREHOUSE_TABLES
    ]
    return union_by_name(old_hashes + new_hashes).selectExpr(
        "*", f"pmod(xxhash64(key), {_CHECKSUMS_PER_TABLE}) AS bucket"
    )


def compare_buckets(
    before: Tables, after: Tables, **measures_by_table: Mapping[str, str]
) -> DataFrame:
    """Compare checksums of 64-bit row hashes per `table_name` and key `bucket`, flagging mismatches in `differs`.

    The same scan computes each bucket's `row_count` in `after` and sums any measure expressions passed per
    table, e.g. `shots={"xg": "xg_value"}`.
    """
    # Sum the high and low 32 bits of the hashes separately to avoid overflow.
    checksums = ("count({})", "sum(shiftright({}, 32))", "sum({} & 4294967295)")
    differs_expr = " OR ".join(
        f"{checksum.format('old')} <> {checksum.format('new')}"
        for checksum in checksums
    )
    sum_exprs = {
        column: f"sum({column})"
        for measures in measures_by_table.values()
        for column in measures
    }
    buckets = _compute_row_hashes(before, after, measures_by_table).groupBy(
        "table_name", "bucket"
    )
    return buckets.agg(
        *aliased_columns(differs=differs_expr, row_count="count(new)", **sum_exprs)
    )


def count_changed_rows(
    before: Tables, after: Tables, buckets: DataFrame | None = None
) -> DataFrame:
    """Count inserted, deleted and updated rows per table as `rows_changed`, omitting unchanged tables.

    Keys and row hashes are shuffled only for buckets that `compare_buckets` flags. Pass its result as
    `buckets` to avoid recomputing it.
    """
    buckets = compare_buckets(before, after) if buckets is None else buckets
    return (
        _compute_row_hashes(before, after, {})
        .join(
            buckets.filter("differs").hint("broadcast"),
            ["table_name", "bucket"],
            "left_semi",
        )
        .groupBy("table_name", "key")
        .agg(
            *aliased_columns(changed="count(old) <> count(new) OR max(old) <> max(new)")
        )
        .filter("changed")
        .groupBy("table_name")
        .agg(*aliased_columns(rows_changed="count(*)"))
    )


def compare_snapshots(before: Warehouse, after: Warehouse) -> DataFrame:
    """Return each table's final `row_count` and `rows_changed`. The diff skips shared files, which cannot differ."""
    change_counts = count_changed_rows(
        before.added_since(after), after.added_since(before)
    )
    row_counts = create_literal_df(
        after.spark, count_rows(after).items(), table_name="string", row_count="bigint"
    )
    return row_counts.join(change_counts, "table_name", "left").fillna(0)


def verify_load_restart(
    spark: SparkSession, folder: str, stop_after: str = "league_matches"
) -> DataFrame:
    """Interrupt a load after a given table, resume from persisted state, rerun it, and compare committed snapshots.

    Both `changed_by_` columns should be 0, showing that the load is atomic and idempotent.
    """

    def inject_failure(merged_tables: Sequence[str]) -> None:
        if stop_after in merged_tables:
            raise _SimulatedFailure

    initial = open_working_copy(spark, folder)
    clean = clean_datasets(spark, folder)

    def load_and_reopen(**options) -> Warehouse:
        with suppress(_SimulatedFailure):
            load(Warehouse.open(spark, initial.root), clean, **options)
        return Warehouse.open(spark, initial.root)

    stopped = load_and_reopen(delivery_name="drill", after_step=inject_failure)
    restarted = load_and_reopen(delivery_name="drill")
    repeated = load_and_reopen()
    stop_diff = compare_snapshots(initial, stopped).toDF(
        "table_name", "rows_after_stop", "changed_by_stop"
    )
    repeat_diff = compare_snapshots(repeated, restarted).toDF(
        "table_name", "rows_after_restart", "changed_by_repeat"
    )
    return stop_diff.join(repeat_diff, "table_name")
