"""SQL expressions for cleaning raw string columns."""

from __future__ import annotations

# Strings that represent a missing value in source files.
MISSING_MARKERS = ("", "None", "NA", "null", "nan")

_WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def is_missing_marker(text: str) -> str:
    """Check whether a string is a missing-value marker."""
    return f"array_contains(array{MISSING_MARKERS!r}, {text})"


def null_if_missing(text: str) -> str:
    """Replace missing-value markers with null and leave other strings unchanged."""
    return f"IF({is_missing_marker(text)}, NULL, {text})"


def strip_whitespace(text: str) -> str:
    """Strip surrounding whitespace, including the tabs, line breaks and non-breaking spaces that `trim` leaves."""
    return rf"regexp_replace({text}, r'\A{_WHITE_SPACE}++|(?<!{_WHITE_SPACE}){_WHITE_SPACE}++\z', '')"


def parse_timestamp(text: str) -> str:
    """Parse `yyyy-MM-dd HH:mm:ss` as TIMESTAMP_NTZ; null for other formats and invalid timestamps."""
    return f"IF({text} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({text} AS TIMESTAMP_NTZ), NULL)"
