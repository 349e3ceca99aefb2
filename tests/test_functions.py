"""Example-based and property-based tests for column expressions."""

from __future__ import annotations

import math
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starcast.functions import encoders, stars, text
from tests.helpers import assert_same_rows

STRING_MAP_TYPE = "map<string,string>"


def evaluate_expression(spark, expression, data_type, values):
    df = spark.createDataFrame(list(enumerate(values)), f"place int, x {data_type}")
    return [result for _, result in sorted(df.select("place", expression).collect())]


ENCODER_CASES = {
    "finite": (
        encoders.finite,
        "double",
        [
            (1.5, 1.5),
            (math.nan, None),
            (math.inf, None),
            (-math.inf, None),
            (None, None),
        ],
    ),
    "text": (
        encoders.text_code,
        "string",
        [
            ("AZ", 155),
            ("ZA", 155),
            ("", 0),
            ("é", 233),
            ("😀", 128512),
            (",", 44),
            (None, None),
        ],
    ),
    "list": (
        encoders.list_code,
        "string",
        [
            ("a, b", 227),
            ("None", 400),
            (",", 0),
            ("", 0),
            (None, 0),
            ("z," * 200_000, 24_400_000),
        ],
    ),
    "date": (
        encoders.date_code,
        "string",
        [("2015-09-28", 2052), ("2015-9", 2024), ("1-" * 50_000 + "1", 50_001)]
        + [
            (invalid, None)
            for invalid in ("", "2015-", "-1", "2015/09", "2015-09\n", "1.5", "٢", None)
        ],
    ),
    "flag": (
        partial(encoders.attribute_flag, key="k"),
        STRING_MAP_TYPE,
        [
            ({"k": "True"}, 1),
            ({"k": "False"}, 0),
            ({"K": "True"}, -1),
            ({}, -1),
            (None, -1),
        ]
        + [({"k": invalid}, None) for invalid in ("true", " True", "None", "", None)],
    ),
    "number": (
        partial(encoders.attribute_number, key="it's"),
        STRING_MAP_TYPE,
        [({"it's": "2"}, 2), ({"it's": "2.50"}, 2.5), ({}, -1), (None, -1)]
        + [
            ({"it's": invalid}, None)
            for invalid in ("None", "2.", ".5", "-1", "1e1", " 2", "2\n", None)
        ],
    ),
    "keys": (
        encoders.key_count,
        STRING_MAP_TYPE,
        [({"a": "1", "b": None}, 2), ({}, 0), (None, 0)],
    ),
    "weekend": (
        partial(encoders.listed_days, days=encoders.WEEKEND),
        STRING_MAP_TYPE,
        [
            ({"Monday": "9-17", "Sunday": None}, 1),
            ({"sunday": "9-17"}, 0),
            ({}, 0),
            (None, -1),
        ],
    ),
    "weekdays": (
        partial(encoders.listed_days, days=encoders.WEEKDAYS),
        STRING_MAP_TYPE,
        [({"Monday": "9-17", "Friday": "9-17", "Sunday": "9-17"}, 2), (None, -1)],
    ),
}


@pytest.mark.parametrize("name", ENCODER_CASES)
def test_encoder(spark, name):
    encode, data_type, cases = ENCODER_CASES[name]
    values, expected = zip(*cases)
    assert evaluate_expression(spark, encode("x"), data_type, values) == list(expected)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text(), min_size=30, max_size=60))
def test_text_code_sums_code_points(spark, texts):
    expected = [sum(map(ord, value)) for value in texts]
    assert (
        evaluate_expression(spark, encoders.text_code("x"), "string", texts) == expected
    )


def test_clamp_does_not_round_and_preserves_null_and_nan(spark):
    scores = [5.3, 0.2, 3.14159, None, math.nan]
    clamped = evaluate_expression(spark, stars.clamp(F.col("x")), "double", scores)
    assert_same_rows([clamped], [(5.0, 1.0, 3.14159, None, math.nan)])


def test_scores_are_blended_before_clamping(spark):
    prediction = stars.clamp(stars.blend_scores(F.col("x"), F.lit(3.0)))
    assert evaluate_expression(spark, prediction, "double", [6.0]) == [4.5]


def test_error_buckets_include_lower_bound(spark):
    errors = [0.0, 0.99, 1.0, -1.0, 3.99, 4.0, 1e300, None]
    buckets = evaluate_expression(
        spark, stars.error_bucket(F.col("x")), "double", errors
    )
    assert buckets == [0, 0, 1, 1, 3, 4, 4, None]


def test_parse_list_items_trims_spaces_only(spark):
    parsed = evaluate_expression(
        spark, text.parse_list_items(F.col("x")), "string", [" a,a , ,b\t,A,", "", None]
    )
    assert parsed == [["a", "b\t", "A"], [], None]


def test_map_to_string_sorts_by_key(spark):
    maps = [{"a b": "", "a": "1", "B": None}, {}, None]
    assert evaluate_expression(
        spark, text.map_to_string(F.col("x")), STRING_MAP_TYPE, maps
    ) == ["B;a=1;a b=", "", None]
