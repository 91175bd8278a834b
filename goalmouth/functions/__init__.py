"""Column expressions built as Spark SQL strings.

Every function takes SQL expressions (usually column names) and returns one, for use in `selectExpr`,
`where` or `aliased_columns`. Never pass them user input; compare such values using `Column` literals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert `name="expression"` pairs to aliased columns for `select` and `agg`."""
    return [
        F.expr(f"{expression} AS {quote_identifier(name)}")
        for name, expression in expressions.items()
    ]


def quote_identifier(name: str) -> str:
    """Quote a column name that may contain special characters."""
    return "`" + name.replace("`", "``") + "`"


def let(name: str, value: str, body: str) -> str:
    """Evaluate `value` once and bind it to `name` in `body`. Spark would otherwise recompute it at each use."""
    return f"transform(array({value}), {name} -> {body})[0]"
