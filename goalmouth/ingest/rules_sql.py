"""DuckDB SQL queries that validate the warehouse constraints."""

from collections.abc import Iterator

from goalmouth.schema import WAREHOUSE_TABLES, Table


def _generate_rule_checks(
    table: Table, prefix: str
) -> Iterator[tuple[str, str, str, str, str]]:
    yield "primary_key", table.key, "count(*)", f"count(*) - count(DISTINCT {table.key})", "NULL"
    if table.unique:
        unique_columns = ",".join(table.unique)
        yield "unique", unique_columns, "count(*)", f"count(*) - count(DISTINCT ({unique_columns}))", "NULL"
    for field in table.fields:
        column = field.name
        if field.required:
            yield "not_null", column, "count(*)", f"count(*) FILTER ({column} IS NULL)", "NULL"
        if field.parent:
            parent_keys = f"SELECT {WAREHOUSE_TABLES[field.parent].key} FROM {prefix}{field.parent}"
            orphan_count = f"count({column}) FILTER ({column} NOT IN ({parent_keys}))"
            yield "foreign_key", column, f"count({column})", orphan_count, "NULL"
        if field.max_length:
            too_long_count = f"count(*) FILTER (length({column}) > {field.max_length})"
            yield "max_length", column, f"count({column})", too_long_count, f"max(length({column}))"


def build_rule_report_query(prefix: str = "") -> str:
    """Build the query that validates the six warehouse tables, with `prefix` prepended to their names."""
    return "\nUNION ALL\n".join(
        f"""SELECT '{name}' AS table_name, '{rule}' AS rule, '{column}' AS column_name, {checked} AS checked,
            {violations} AS violations, {longest}::INT AS longest FROM {prefix}{name}"""
        for name, table in WAREHOUSE_TABLES.items()
        for rule, column, checked, violations, longest in _generate_rule_checks(
            table, prefix
        )
    )


RULE_REPORT = build_rule_report_query()
