"""SQL fragments shared by the DuckDB analysis queries."""

SEASON_SHOTS = (
    "shots JOIN league_matches USING (match_id) JOIN seasons USING (season_id)"
)
GOALS = "count(*) FILTER (is_goal)"


def rounded_ratio(numerator: str, denominator: str, scale: int) -> str:
    """Divide values with up to four decimal places, rounding half away from zero. Avoids DuckDB's inexact `/`."""
    dividend = f"CAST(abs({numerator}) * 10000 AS HUGEINT) * {10**scale}"
    divisor = f"nullif(CAST(abs({denominator}) * 10000 AS HUGEINT), 0)"
    rounded_quotient = f"{dividend} // {divisor} + CAST(2 * ({dividend} % {divisor}) >= {divisor} AS INT)"
    return f"CAST(sign({numerator}) * sign({denominator}) * ({rounded_quotient}) AS DOUBLE) / {10**scale}"
