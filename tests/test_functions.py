"""Test column expressions against Python and NumPy reference results."""

import ast
import math
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from goalmouth.functions.dict_text import (
    decode_dict_columns,
    decode_dict_maps,
    encode_dict,
)
from goalmouth.functions.football import last_club, primary_role, season_label
from goalmouth.functions.json_text import parse_json, extract_valid_value
from goalmouth.functions.numbers import (
    round_to_four_places,
    parse_number,
    percent,
    ratio,
)
from goalmouth.functions.text import parse_timestamp, strip_whitespace
from goalmouth.session import create_literal_df
from tests.support import few_examples, values

pieces = st.sampled_from(
    [
        "'",
        '"',
        "\\",
        "None",
        "True",
        ", }",
        ":",
        "\xa0",
        "\\x41",
        "\n",
        "\U000e0067",
        "$1",
    ]
)
edge_case_text = st.lists(pieces | st.text(max_size=3), max_size=5).map("".join)


def evaluate(spark, expression, inputs, data_type="string"):
    df = create_literal_df(spark, [[value] for value in inputs], cell=data_type)
    return [row[0] for row in df.selectExpr(expression).collect()]


def decode(spark, inputs):
    return values(
        decode_dict_maps(
            create_literal_df(spark, [[text] for text in inputs], cell="string"), "cell"
        ),
        "cell",
    )


def decode_dict_field(spark, inputs, key):
    df = create_literal_df(spark, [[text] for text in inputs], cell="string")
    return values(decode_dict_columns(df, cell={key: "default"}), f"cell.{key}")


def test_ratio_rounds_half_away_from_zero_without_double_rounding(spark):
    denominators = (-16000, 1, 3, 1250, 160000, 800000)
    pairs = [
        (num, Decimal(denom) / 10000)
        for num in range(-30, 31)
        for denom in denominators
    ]
    pairs.append((5 * 10**10, Decimal("100000000000000.0001")))
    df = create_literal_df(spark, pairs, top="bigint", bottom="decimal(26,4)")
    for (num, denom), (actual,) in zip(
        pairs, df.selectExpr(ratio("top", "bottom", 3)).collect(), strict=True
    ):
        exact = num / Fraction(denom)
        assert (
            actual
            == math.copysign(math.floor(abs(exact) * 1000 + Fraction(1, 2)), exact)
            / 1000
        )


def test_percent_avoids_floating_point_rounding_errors(spark):
    assert evaluate(spark, percent("cell", "80", 1), [23, 65], "bigint") == [28.8, 81.3]
    assert evaluate(spark, percent("1", "cell", 1), [0], "bigint") == [None]


def test_round_to_four_places_matches_numpy_on_ties(spark):
    ties = [(step + 0.5) / 10000 for step in range(-100, 10000)]
    assert evaluate(
        spark, round_to_four_places("cell"), [*ties, math.nan, None], "double"
    ) == [*np.round(ties, 4), None, None]


def test_parse_number_accepts_only_plain_numeric_strings(spark):
    inputs = [
        "7",
        " -7 ",
        "7.0",
        "1e3",
        ".5",
        "1d",
        "0x1p3",
        "NaN",
        "Infinity",
        "",
        "3000000000",
        None,
    ]
    assert evaluate(spark, parse_number("cell", "int"), inputs) == [7, -7, *[None] * 10]
    assert evaluate(spark, parse_number("cell", "double"), inputs) == [
        7,
        -7,
        7,
        1000,
        0.5,
        *[None] * 5,
        3e9,
        None,
    ]


def test_parse_timestamp_requires_valid_datetime_in_exact_format(spark):
    valid = ["2024-02-29 23:59:59", "2024-03-10 02:30:00", "1582-10-10 00:00:00"]
    invalid = [
        "2023-02-29 10:00:00",
        "2023-08-11",
        "2023-08-11 15:00:60",
        "2023-08-11 15:00:00\n",
        "0000-01-01 00:00:00",
    ]
    assert evaluate(spark, parse_timestamp("cell"), valid + invalid) == [
        *map(datetime.fromisoformat, valid),
        *[None] * len(invalid),
    ]


def test_strip_whitespace_matches_python_strip(spark):
    inputs = [f"{chr(code)} a{chr(code)}b {chr(code)}" for code in range(0x3001)]
    assert evaluate(spark, strip_whitespace("cell"), inputs) == [
        text.strip() for text in inputs
    ]


def test_derives_primary_role_last_club_and_season_label(spark):
    positions = ["gk", "D M S", "\xa0f m", "M", "S", "G", "", None]
    assert evaluate(spark, primary_role("cell"), positions) == [
        "GK",
        "DF",
        "FW",
        "MF",
        *["Unknown"] * 4,
    ]
    assert evaluate(
        spark, last_club("cell"), ["North Town, South City", " One ", None]
    ) == ["South City", "One", None]
    assert evaluate(spark, season_label("cell"), [2023, 2008, 1999], "int") == [
        "2023_24",
        "2008_09",
        "1999_00",
    ]


@few_examples
@given(
    st.lists(
        st.dictionaries(
            edge_case_text, edge_case_text | st.none() | st.booleans() | st.integers()
        ),
        min_size=15,
    )
)
def test_decodes_arbitrary_dict_repr(spark, dicts):
    expected = [
        {key: None if value is None else str(value) for key, value in item.items()}
        for item in dicts
    ]
    assert decode(spark, [*map(repr, dicts), *map(ascii, dicts)]) == expected * 2


@few_examples
@given(
    st.lists(st.dictionaries(edge_case_text, edge_case_text | st.none()), min_size=15)
)
def test_encoded_dicts_are_python_literals(spark, dicts):
    encoded = evaluate(
        spark,
        encode_dict("cell"),
        [list(item.items()) for item in dicts],
        "map<string,string>",
    )
    assert [ast.literal_eval(text) for text in encoded] == dicts


@pytest.mark.filterwarnings("ignore:invalid escape sequence")
def test_decodes_hand_written_dict_literals(spark):
    inputs = [r"{'a': '\101\a\v\d\/'}", " { 'a' : 'x' , } ", "{'a': 'one', 'a': 'two'}"]
    inputs.append("{'b': {'a': [None]}, 'a': 'é'}")
    assert decode_dict_field(spark, inputs, "a") == [
        ast.literal_eval(text)["a"] for text in inputs
    ]


def test_decoding_matches_literal_eval_for_numeric_formats_and_extra_entries(spark):
    numbers = [".5", "1.", "+1", "- 2.5", "1_000", "01.50", "00", "1.e2", "1E-2"]
    numbers += ["0x1F", "0o17", "-0b11", "(3)", "u'4'"]
    extras = [
        "1: 2",
        "-.5: None",
        "None: True",
        "'t': (1, ('x', [2]), )",
        "'t': ()",
        "(1, 'a'): 2",
        "'s': {1, 'a'}",
    ]
    inputs = [f"{{'h': {number}, 'a': 1.25}}" for number in numbers] + [
        f"{{{extra}, 'h': 7}}" for extra in extras
    ]
    assert list(map(float, decode_dict_field(spark, inputs, "h"))) == [
        float(ast.literal_eval(text)["h"]) for text in inputs
    ]


def test_decodes_long_title_without_truncation(spark):
    title = "King's \\ \xa0None " * 20_000
    assert decode_dict_field(spark, [repr({"title": title})], "title") == [title]


def test_malformed_dicts_decode_to_null_or_default(spark):
    # These inputs are intentionally malformed.
    inputs = [
        "",
        "junk",
        "{'a': 1",
        "{'a': 1} x",
        "{'a': 1}{}",
        "{'a': 1}, {}",
        "{'a': 1}]",
        "[{'a': 1}]",
    ]
    inputs += ["{'a'}", "{,}", "{ ,}", "{'a': null}", "{'a': nan}", "{a: 1}"]
    inputs += [r"{'a': '\xZZ'}", "{'a': 'line\nbreak'}", "{'a': 01}", None]
    inputs += [
        "{'a': 1}], 'x': [1",
        "{'a': 1}], 'x': [{}",
        "{'a': 1}]}, 'found': {'x': [{}",
    ]
    inputs += ["{'a': (1, 2]}}", "{'a': 1 2}"]
    inputs += [
        "{'a': --1}",
        "{'a': 1__0}",
        "{'a': .}",
        "{'a': (,)}",
        "{'a': 1'b': 2}",
        "{'a': Nonesuch}",
    ]
    assert decode(spark, inputs) == [None] * len(inputs)
    assert decode_dict_field(spark, inputs, "a") == ["default"] * len(inputs)


def test_missing_key_returns_default_and_none_returns_null(spark):
    inputs = [
        "{'h': '2'}",
        "{'h': 2.50}",
        "{}",
        "{'H': 1}",
        "{'h': None}",
        "{'h': 'None'}",
        "{'h': True}",
    ]
    assert decode_dict_field(spark, inputs, "h") == [
        "2",
        "2.5",
        "default",
        "default",
        None,
        "None",
        "True",
    ]


def test_parse_json_rejects_malformed_input_and_schema_mismatches(spark):
    # All inputs except the first two are intentionally invalid.
    inputs = [
        '[{"n": 1}]',
        " []\n",
        '[{"n": 1}, {"n": "x"}]',
        '[{"n": 1}',
        '[{"n": 1}] x',
        "[], []",
        "[]]}",
        '{"n": 1}',
    ]
    inputs += ["[{'n': 1}]", '[{"n": 1, "other": NaN}]', "[7]", "null", "", None]
    inputs += [
        '[{"n": 1}]],"x":[1',
        '[{"n": 1}]],"x":[[]',
        '[]]},"found":{"x":[[{"n": 1}]',
    ]
    parsed_df = create_literal_df(
        spark, [[text] for text in inputs], cell="string"
    ).selectExpr(f"{parse_json('cell', 'ARRAY<STRUCT<n: INT>>')} AS parsed")
    assert [
        row[0] for row in parsed_df.selectExpr(extract_valid_value("parsed")).collect()
    ] == [[(1,)], [], *[None] * 15]
