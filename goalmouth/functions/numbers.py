"""Numeric rounding and parsing. Both are exact because rankings and classifications depend on the last digit."""

from __future__ import annotations

# A plain cast to double would also accept NaN, Infinity, 1d and hexadecimal.
_DECIMAL_PATTERN = r"^\s*[-+]?(\d++\.?\d*+|\.\d++)([eE][-+]?\d++)?\s*$"


def rounded(value: str, places: int) -> str:
    """Round a decimal half away from zero and cast it to double."""
    return f"CAST(round({value}, {places}) AS DOUBLE)"


def ratio(numerator: str, denominator: str, places: int) -> str:
    """Divide decimals or integers and round once, half away from zero. Division by zero returns null.

    Uses integer division to avoid double rounding, since Spark's `/` rounds the quotient before `round` is applied.
    """
    scale_factor = 10**places
    scaled_quotient = f"({2 * scale_factor}BD * abs({numerator}) + abs({denominator})) DIV nullif(2BD * abs({denominator}), 0)"
    return f"IF(({numerator} < 0) = ({denominator} < 0), 1, -1) * ({scaled_quotient}) / {scale_factor}D"


def percent(part: str, total: str, places: int) -> str:
    """Return `part` as a percentage of `total`, with the same rounding as `ratio`."""
    return ratio(f"100 * ({part})", total, places)


def round_to_four_places(value: str) -> str:
    """Round a raw double half to even, to the warehouse's four decimal places. NaN becomes null."""
    return f"rint(nanvl({value}, NULL) * 10000D) / 10000D"


def parse_number(text: str, sql_type: str) -> str:
    """Parse a string as an int, bigint or double; null unless it is a valid base-10 number of that type."""
    cast_expr = f"try_cast({text} AS {sql_type})"
    return (
        f"IF({text} RLIKE r'{_DECIMAL_PATTERN}', {cast_expr}, NULL)"
        if sql_type == "double"
        else cast_expr
    )
