"""Parse and serialize the Python dict literals in source CSV files, such as `{'id': '8', 'note': None}`.

Literals are converted to JSON with built-in string functions and parsed by Spark's JSON parser, so all
processing stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalmouth.functions import let
from goalmouth.functions.json_text import parse_json, extract_valid_value

# These patterns use \x27 for the single quote, which cannot appear inside a raw SQL string.
_STRING = r'(?:\x27(?:[^\x27\\\r\n]++|\\(?s:.))*+\x27|"(?:[^"\\\r\n]++|\\(?s:.))*+")'
_DIGITS = r"\d(?:_?\d)*+"
_DECIMAL = rf"(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][-+]?{_DIGITS})?"
_NUMBER = rf"(?:[-+]\s*+)?(?:0[xX](?:_?\p{{XDigit}})++|0[oO](?:_?[0-7])++|0[bB](?:_?[01])++|{_DECIMAL})"
_SCALAR = rf"(?:[uUbB]?{_STRING}|{_NUMBER}|None|True|False)"
_SCALARS = rf"(?:\s*+{_SCALAR}\s*+(?:,|(?=[)}}])))++\s*+"
# A flat set, or a flat tuple used as a key, is matched as a single token.
_TOKEN = rf"{_SCALAR}|\{{{_SCALARS}\}}|\({_SCALARS}\)(?=\s*+:)|\S"
# Fast path that skips tokenization for nearly all input: flat dicts with no escapes and None only as a value.
_PLAIN_STRING = (
    r'(?:\x27(?:[^\x27\\\r\nN]++|N(?!one))*+\x27|"(?:[^"\\\r\nN]++|N(?!one))*+")'
)
_PLAIN_DICT = rf"\A\{{(?:{_PLAIN_STRING}: (?:{_PLAIN_STRING}|None|-?(?:0|[1-9]\d*+)(?:\.\d++)?)(?:, (?=\x27))?)*+\}}\z"
_ESCAPE_OR_TEXT = (
    r"\\(?:x\p{XDigit}{2}|U00(?:0\p{XDigit}|10)\p{XDigit}{4}|[0-7]{1,3}|(?s:.))|[^\\]++"
)


def _escapes_to_json(text: str) -> str:
    """Convert Python escape sequences that JSON does not support. Unrecognized escapes keep their backslash."""
    segment_expr = r"""CASE
        WHEN piece RLIKE r'\A\\[xU].' THEN
            regexp_replace(hex(encode(decode(unhex(lpad(substr(piece, 3), 8, '0')), 'UTF-32'), 'UTF-16BE')),
                           '....', r'\\u$0')
        WHEN piece RLIKE r'\A\\[0-7]' THEN concat(r'\u', lpad(conv(substr(piece, 2), 8, 16), 4, '0'))
        WHEN piece = r'\a' THEN r'\u0007'
        WHEN piece = r'\v' THEN r'\u000B'
        WHEN piece RLIKE r'\A\\\n' THEN ''
        WHEN piece RLIKE r'\A\\[^\\\x27"bfnrtuxUN]' THEN concat('\\', piece)
        ELSE piece END"""
    segments = f"regexp_extract_all({text}, r'{_ESCAPE_OR_TEXT}', 0)"
    return rf"IF(contains({text}, '\\'), array_join(transform({segments}, piece -> {segment_expr}), ''), {text})"


def _number_to_json(token: str) -> str:
    """Convert a Python numeric literal, such as +1, .5, 1., 1_000 or 0x1F, to JSON."""
    unsigned = r"""CASE WHEN digits RLIKE '^0[xob]'
        THEN conv(substr(digits, 3), CASE substr(digits, 2, 1) WHEN 'x' THEN 16 WHEN 'o' THEN 8 ELSE 2 END, 10)
        WHEN digits RLIKE '[.e]|^0+$'
        THEN regexp_replace(regexp_replace('0' || digits, r'^0+(?=\d)', ''), r'\.(?!\d)', '.0')
        ELSE digits END"""
    signed = f"""IF(digits RLIKE '^0(x.{{17}}|o.{{22}}|b.{{65}})', '"' || digits || '"',
        IF(startswith({token}, '-'), '-', '') || {unsigned})"""
    return let("digits", rf"lower(regexp_replace({token}, r'^[-+]\s*|_', ''))", signed)


def _tokens_to_json(tokens: str) -> str:
    """Convert a tokenized literal to JSON. Invalid Python tokens pass through for the JSON parser to reject."""
    is_key = f"get({tokens}, i + 1) <=> ':'"
    scalar_pattern = r"""r'\A[-+.\w\x27"]'"""
    token_expr = rf"""CASE
        WHEN token RLIKE r'\A[uUbB]?[\x27"].' THEN regexp_replace(token, r'\A\w', '')
        WHEN token RLIKE r'\A[-+.\s]*+\d' THEN format_string(IF({is_key}, '"%s"', '%s'), {_number_to_json("token")})
        WHEN token = 'None' AND NOT {is_key} THEN 'null'
        WHEN token IN ('None', 'True', 'False') THEN concat('"', token, '"')
        WHEN length(token) > 1 THEN IF(startswith(token, '('), btrim(to_json(array(token)), '[]'), '[]')
        WHEN token = '(' THEN IF(get({tokens}, i + 2) = ')' AND get({tokens}, i + 1) RLIKE {scalar_pattern}, '', '{{"tuple":[')
        WHEN token = ')' THEN IF(get({tokens}, i - 2) = '(' AND {tokens}[i - 1] RLIKE {scalar_pattern}, '', ']}}')
        WHEN token = ',' AND get({tokens}, i + 1) IN ('}}', ']', ')')
            AND {tokens}[i - 1] NOT IN ('{{', '[', '(') THEN ''
        WHEN token IN (chr(39), '"') THEN '?'
        ELSE token END"""
    has_balanced_parens = " = ".join(
        f"size(array_remove({tokens}, '{paren}'))" for paren in "()"
    )
    json_expr = f"array_join(transform({tokens}, (token, i) -> {token_expr}), ' ')"
    return f"IF(get({tokens}, 0) = '{{' AND {has_balanced_parens}, {json_expr}, NULL)"


def _dict_text_to_json(text: str) -> str:
    tokens = f"regexp_extract_all({_escapes_to_json(text)}, r'{_TOKEN}', 0)"
    json_expr = let("tokens", tokens, _tokens_to_json("tokens"))
    return f"IF({text} RLIKE r'{_PLAIN_DICT}', replace({text}, 'None', 'null'), {json_expr})"


def _parse_lenient_json(json_expr: str, schema: str) -> Column:
    return F.expr(
        parse_json(
            json_expr,
            schema,
            allowSingleQuotes="true",
            allowUnquotedControlChars="true",
        )
    )


def decode_dict_maps(rows: DataFrame, column: str) -> DataFrame:
    """Parse a dict literal column into a string map with all its keys; null unless it is exactly one valid dict."""
    parsed_df = rows.withColumn(
        column, _parse_lenient_json(_dict_text_to_json(column), "MAP<STRING, STRING>")
    )
    return parsed_df.withColumn(column, F.expr(extract_valid_value(column)))


def decode_dict_columns(rows: DataFrame, **columns: Mapping[str, str]) -> DataFrame:
    """Parse dict literal columns into structs of strings, given each column's keys and their defaults.

    Missing keys and malformed literals fall back to the defaults, and None becomes null. The defaults are
    prepended to each dict, so a later value for the same key overrides them.
    """
    # Convert all columns in one expression, since repeating it per column would slow down query planning.
    json_df = rows.selectExpr(
        "*",
        f"transform(array({', '.join(columns)}), _cell -> {_dict_text_to_json('_cell')}) AS _json",
    )
    parsed_columns, decoded_columns = {}, {}
    for index, (column, defaults) in enumerate(columns.items()):
        default_entries = "".join(
            f'"{key}": "{default}", ' for key, default in defaults.items()
        )
        json_expr = f"concat('{{{default_entries}', substr(_json[{index}], 2))"
        parsed_columns[column] = _parse_lenient_json(
            json_expr, f"STRUCT<{', '.join(f'{key}: STRING' for key in defaults)}>"
        )
        default_fields = ", ".join(
            f"'{default}' AS {key}" for key, default in defaults.items()
        )
        decoded_columns[column] = F.expr(
            f"coalesce({extract_valid_value(column)}, struct({default_fields}))"
        )
    return (
        json_df.withColumns(parsed_columns).withColumns(decoded_columns).drop("_json")
    )


def _to_python_literal(text: str) -> str:
    escaped = rf"regexp_replace({text}, r'[\\\x27]', r'\\$0')"
    for code_point, escape in ((0, r"\x00"), (10, r"\n"), (13, r"\r")):
        escaped = f"replace({escaped}, chr({code_point}), r'{escape}')"
    return f"coalesce(concat(chr(39), {escaped}, chr(39)), 'None')"


def encode_dict(map_expr: str) -> str:
    """Serialize a string map as a Python dict literal; a null map stays null."""
    items = f"transform(map_entries({map_expr}), item -> concat({_to_python_literal('item.key')}, ': ', {_to_python_literal('item.value')}))"
    return f"concat('{{', array_join({items}, ', '), '}}')"
