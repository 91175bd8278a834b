"""Strict JSON parsing for string columns."""

from __future__ import annotations

import uuid

# The envelope's sentinel keys are random so that input cannot close the envelope and inject an identical one.
_OPENING, _CLOSING = (f"{prefix}{uuid.uuid4().hex[:12]}" for prefix in ("from", "to"))


def parse_json(text: str, schema: str, **options: str) -> str:
    """Parse JSON with the given schema. Select this as its own column, then call `extract_valid_value` on it.

    On its own, `from_json` ignores content after the first value and returns partial results for malformed input.
    Wrapping the input in an envelope with a closing sentinel makes both cases detectable.
    """
    parser_options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": "damaged",
        **options,
    }
    options_sql = ", ".join(
        f"'{name}', '{value}'" for name, value in parser_options.items()
    )
    envelope = (
        f"""concat('{{"found":{{"{_OPENING}":[', {text}, '],"{_CLOSING}":[]}}}}')"""
    )
    return f"from_json({envelope}, 'found MAP<STRING, ARRAY<{schema}>>, damaged STRING', map({options_sql}))"


def extract_valid_value(parsed: str) -> str:
    """Extract the value from a `parse_json` column; null unless the input was exactly one valid value."""
    has_sentinels = f"map_keys({parsed}.found) = array('{_OPENING}', '{_CLOSING}')"
    values = f"{parsed}.found['{_OPENING}']"
    return f"IF({has_sentinels} AND {parsed}.damaged IS NULL AND size({values}) = 1, {values}[0], NULL)"
