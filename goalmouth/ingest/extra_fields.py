"""Handle schema drift by inferring extra provider fields from the records and keeping them as string columns.

Each column is named after its field. Characters are percent-encoded only if the name is reserved, differs from
another only by case or contains special characters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A feed with more distinct keys than this is using keys as data and would produce too many columns for a table.
MAX_EXTRA_FIELDS = 10_000

_EMPTY_KEY_PLACEHOLDER = "%"


def get_last_map_value(map_column: str, key: str) -> Column:
    """Look up a key in a map parsed from JSON. For duplicate keys, return the last value, as struct parsing does."""
    reverse_position = F.array_position(F.reverse(F.map_keys(map_column)), key).cast(
        "int"
    )
    return F.get(F.reverse(F.map_values(map_column)), reverse_position - 1)


def _map_keys_to_columns(
    keys: Collection[str], reserved_names: Iterable[str]
) -> dict[str, str]:
    name_counts = Counter(name.lower() for name in [*keys, *reserved_names])

    def encode_column_name(key: str) -> str:
        escape_pattern = (
            r"^.|[^a-z0-9_]"
            if name_counts[key.lower()] > 1 or key.startswith("_")
            else r"[^A-Za-z0-9_]"
        )
        return (
            re.sub(
                escape_pattern,
                lambda match: "".join(f"%{byte:02X}" for byte in match[0].encode()),
                key,
            )
            or _EMPTY_KEY_PLACEHOLDER
        )

    return {key: encode_column_name(key) for key in sorted(keys)}


def column_to_field_key(column: str) -> str:
    """Decode an extra column's name back to its original field key."""
    return "" if column == _EMPTY_KEY_PLACEHOLDER else unquote(column)


def infer_extra_columns(
    df: DataFrame,
    map_column: str,
    declared_keys: Collection[str],
    reserved_names: Iterable[str],
) -> list[Column]:
    """Return a column for each distinct key in `map_column` that is not in `declared_keys`, avoiding `reserved_names`."""
    keys_df = df.select(F.explode(F.map_keys(map_column)).alias("key")).filter(
        ~F.col("key").isin(list(declared_keys))
    )
    extra_keys = [row.key for row in keys_df.distinct().take(MAX_EXTRA_FIELDS + 1)]
    if len(extra_keys) > MAX_EXTRA_FIELDS:
        raise ValueError(
            f"the records have more than {MAX_EXTRA_FIELDS} different fields"
        )
    return [
        get_last_map_value(map_column, key).alias(name)
        for key, name in _map_keys_to_columns(extra_keys, reserved_names).items()
    ]
