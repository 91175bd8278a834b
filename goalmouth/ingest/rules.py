"""Validate the warehouse constraints: primary key, unique, not null, foreign key and maximum length.

Parquet enforces none of them, so a load runs this validation before publishing. Each constraint type is
checked across all six tables in a single query, and values are pre-aggregated before the shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from goalmouth.functions import aliased_columns
from goalmouth.operators.lookups import bit_mask
from goalmouth.operators.merge import union_by_name
from goalmouth.schema import WAREHOUSE_TABLES, Table
from goalmouth.session import create_literal_df, run_concurrently
from goalmouth.sources.source import Source, open_tables
from goalmouth.sources.tables import Tables

log = logging.getLogger(__name__)


class RuleResult(NamedTuple):
    """Counts of checked and violating rows or values for one rule. `longest` is set only for length rules."""

    table_name: str
    rule: str
    column_name: str
    checked: int
    violations: int
    longest: int | None = None


@dataclass(frozen=True)
class RuleReport:
    """Validation report with one result per declared rule, regardless of table size."""

    findings: Sequence[RuleResult]

    @property
    def broken(self) -> list[RuleResult]:
        return [result for result in self.findings if result.violations]

    @property
    def holds(self) -> bool:
        return not self.broken

    def explain(self, table_name: str | None = None) -> str:
        """Format the rule violations as a message, optionally filtered to one table."""
        return "; ".join(
            f"{result.table_name}.{result.column_name} breaks {result.rule} in {result.violations} of {result.checked} rows"
            for result in self.broken
            if table_name in (None, result.table_name)
        )


def _compute_column_counts(tables: Tables) -> dict[str, dict[str, int | None]]:
    """Compute each table's row count and, per constrained column, its non-null count, over-length count and max length.

    Values are replaced by their lengths so the tables can be unioned by the position of those columns.
    """
    constrained_fields = {
        name: [field for field in table.fields if field.required or field.max_length]
        for name, table in WAREHOUSE_TABLES.items()
    }

    def select_lengths(table_name: str) -> DataFrame:
        exprs = [f"'{table_name}' AS owner"]
        for i, field in enumerate(constrained_fields[table_name]):
            length_expr = (
                f"length({field.name})"
                if field.max_length
                else f"IF({field.name} IS NULL, NULL, 0)"
            )
            exprs += [
                f"{length_expr} AS length_{i}",
                f"{length_expr} > {field.max_length or 0} AS over_{i}",
            ]
        return tables[table_name].selectExpr(*exprs)

    metric_templates = {
        "filled": "count(length_{})",
        "too_long": "count_if(over_{})",
        "longest": "max(length_{})",
    }
    positions = range(max(map(len, constrained_fields.values())))
    agg_exprs = {
        f"{metric}_{i}": template.format(i)
        for i in positions
        for metric, template in metric_templates.items()
    }
    stats_df = (
        union_by_name(map(select_lengths, constrained_fields))
        .groupBy("owner")
        .agg(*aliased_columns(row_count="count(*)", **agg_exprs))
    )
    empty_stats = {
        name: None if name.startswith("longest") else 0 for name in stats_df.columns
    }
    stats_by_table = dict.fromkeys(constrained_fields, empty_stats) | {
        row.owner: row.asDict() for row in stats_df.collect()
    }
    return {
        name: {"row_count": row["row_count"]}
        | {
            f"{metric}_{field.name}": row[f"{metric}_{i}"]
            for i, field in enumerate(constrained_fields[name])
            for metric in metric_templates
        }
        for name, row in stats_by_table.items()
    }


def _keys(tables: Tables, table_names: Iterable[str]) -> DataFrame:
    return union_by_name(
        tables[name].selectExpr(
            f"'{name}' AS owner", f"{WAREHOUSE_TABLES[name].key} key"
        )
        for name in table_names
    )


def _count_duplicate_keys(tables: Tables) -> dict[str, int]:
    """Count duplicate primary keys (under `table`) and natural keys (under `table.unique`), excluding first occurrences.

    Primary keys are grouped into bitmaps of up to 64 consecutive values, with one bit per key.
    """
    natural_keys = [
        tables[name].select(
            *aliased_columns(
                owner=f"'{name}.unique'",
                natural_key=f"to_json(array({', '.join(table.unique)}))",
            )
        )
        for name, table in WAREHOUSE_TABLES.items()
        if table.unique
    ]
    keys = union_by_name([_keys(tables, WAREHOUSE_TABLES), *natural_keys])
    grouped = keys.groupBy(
        "owner", "natural_key", *aliased_columns(word="shiftright(key, 6)")
    )
    duplicate_counts = grouped.agg(
        *aliased_columns(
            repeats=f"count(*) - coalesce(bit_count(bit_or({bit_mask('key')})), 1)"
        )
    )
    return dict(
        duplicate_counts.filter("repeats > 0").groupBy("owner").sum("repeats").collect()
    )


def _count_orphaned_keys(tables: Tables, parents: Tables) -> dict[str, int]:
    """Count non-null foreign key values missing from the parent table, keyed by `table.column`."""
    foreign_keys = [
        (table, field)
        for table in WAREHOUSE_TABLES.values()
        for field in table.fields
        if field.parent
    ]
    child_keys = union_by_name(
        tables[table.name].selectExpr(
            f"'{table.name}.{field.name}' AS link",
            f"'{field.parent}' AS owner",
            f"{field.name} AS key",
        )
        for table, field in foreign_keys
    )
    parent_keys = _keys(parents, sorted({field.parent for _, field in foreign_keys}))
    key_counts = (
        child_keys.filter("key IS NOT NULL").groupBy("link", "owner", "key").count()
    )
    return dict(
        key_counts.join(parent_keys, ["owner", "key"], "left_anti")
        .groupBy("link")
        .sum("count")
        .collect()
    )


def _evaluate_rules(
    table: Table,
    column_stats: dict,
    duplicate_counts: dict[str, int],
    orphan_counts: dict[str, int],
) -> Iterator[RuleResult]:
    make_result = partial(RuleResult, table.name)
    row_count = column_stats["row_count"]
    yield make_result(
        "primary_key", table.key, row_count, duplicate_counts.get(table.name, 0)
    )
    if table.unique:
        yield make_result(
            "unique",
            ",".join(table.unique),
            row_count,
            duplicate_counts.get(f"{table.name}.unique", 0),
        )
    for field in table.fields:
        column = field.name
        if field.required:
            yield make_result(
                "not_null",
                column,
                row_count,
                row_count - column_stats[f"filled_{column}"],
            )
        if field.parent:
            yield make_result(
                "foreign_key",
                column,
                column_stats[f"filled_{column}"],
                orphan_counts.get(f"{table.name}.{column}", 0),
            )
        if field.max_length:
            length_stats = (
                column_stats[f"{metric}_{column}"]
                for metric in ("filled", "too_long", "longest")
            )
            yield make_result("max_length", column, *length_stats)


def check_rules(
    spark: SparkSession, tables: Tables, parents: Tables | None = None
) -> RuleReport:
    """Validate all six warehouse tables.

    If `parents` is given, foreign keys are checked against it, so `tables` may contain only new rows.
    """
    checks = [
        partial(_compute_column_counts, tables),
        partial(_count_duplicate_keys, tables),
    ]
    checks.append(partial(_count_orphaned_keys, tables, parents or tables))
    column_stats, duplicate_counts, orphan_counts = run_concurrently(spark, checks)
    results_per_table = (
        _evaluate_rules(table, column_stats[name], duplicate_counts, orphan_counts)
        for name, table in WAREHOUSE_TABLES.items()
    )
    report = RuleReport([result for results in results_per_table for result in results])
    if report.holds:
        log.info("all %d warehouse rules hold", len(report.findings))
    else:
        log.warning("warehouse rules are broken: %s", report.explain())
    return report


def check_constraints(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the warehouse constraints, log the outcome and return one row per rule, whether it passed or failed."""
    column_types = dict(
        zip(
            RuleResult._fields,
            ("string", "string", "string", "bigint", "bigint", "int"),
        )
    )
    return create_literal_df(
        spark, check_rules(spark, open_tables(spark, source)).findings, **column_types
    )
