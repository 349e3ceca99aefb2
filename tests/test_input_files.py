"""Tests for reading and validating raw files. All lines are synthetic, many deliberately invalid."""

from __future__ import annotations

import gzip
import json
import math

import pytest

from starcast.plans import loading
from starcast.sources.inputs import (
    BUSINESSES_JSON,
    PAIRS_CSV,
    RATINGS_CSV,
    USERS_JSON,
    RejectedLineError,
)
from starcast.sources.lines import read_lines
from starcast.sources.schemas import NUMBERED_LINE
from tests.helpers import assert_same_rows, with_line_numbers

HEADER = "user_id,business_id,stars"


def judge(spark, input_file, lines):
    return sorted(
        input_file.judge(
            spark.createDataFrame(with_line_numbers(lines), NUMBERED_LINE)
        ).collect()
    )


def assert_outcomes(spark, input_file, lines_by_outcome):
    expected = [
        (line, outcome) for outcome, lines in lines_by_outcome.items() for line in lines
    ]
    rows = judge(spark, input_file, [line for line, _ in expected])
    assert [(line, row.outcome) for (line, _), row in zip(expected, rows)] == expected


def test_rating_line_outcomes(spark):
    invalid_stars = [
        "",
        "five",
        "NaN",
        "0.99",
        "5.01",
        "4.",
        "+4",
        "4e0",
        "4d",
        "\t4",
        '"4"',
        "٤",
    ]
    assert_outcomes(
        spark,
        RATINGS_CSV,
        {
            "header": [HEADER, HEADER],
            "blank": ["", "   "],
            "malformed": ["\t", "u", "u,b", "u;b;4", ","],
            "no_id": [",b,4", "u,,4", ",,"],
            "bad_value": [
                f"{HEADER} ",
                '"u,v",b,4',
                *(f"u,b,{stars}" for stars in invalid_stars),
            ],
            "accepted": [
                "u,b,1",
                "u,b,5.0",
                "u,b, 03.5 ",
                "u,b,4,more,,",
                " , ,4",
                '"u",b,4',
            ],
        },
    )


def test_pair_line_stars_are_optional_and_kept_when_valid(spark):
    rows = judge(
        spark, PAIRS_CSV, [HEADER, "u", "u,", "u,b", "u,b,five", '" u",b ,4,x']
    )
    assert [row.outcome for row in rows[:3]] == ["header", "malformed", "no_id"]
    assert [
        (row.outcome, row.user_id, row.business_id, row.stars) for row in rows[3:]
    ] == [
        ("accepted", "u", "b", None),
        ("accepted", "u", "b", None),
        ("accepted", '" u"', "b ", 4.0),
    ]


def test_user_line_outcomes(spark):
    valid_line = '{"user_id":"u"}'

    def lines_with_field(name, *values):
        return [f'{{"user_id":"u","{name}":{value}}}' for value in values]

    assert_outcomes(
        spark,
        USERS_JSON,
        {
            "blank": ["", "  "],
            "malformed": [
                *(
                    "\t",
                    "null",
                    "7",
                    '"text"',
                    "[]",
                    f"[{valid_line}]",
                    valid_line[:-1],
                    "{'user_id':'u'}",
                ),
                *(
                    valid_line + suffix
                    for suffix in (
                        "x",
                        "}",
                        "]",
                        ",",
                        valid_line,
                        f",{valid_line}",
                        ' "',
                    )
                ),
                valid_line + ',{"_end":"end"}]',
                '{"user_id":"u",}',
                '{"user_id":"u}',
                '{"user_id":"u","friends":"' + '\\"' * 300_000,
                *lines_with_field("average_stars", "NaN", "Infinity", "01", "+1"),
                *lines_with_field("name", r'"\q"', '"raw\ttab"'),
            ],
            "no_id": [
                "{}",
                '{"user_id":null}',
                '{"user_id":"","fans":"x"}',
                '{"User_id":"u"}',
            ],
            "bad_value": [
                *lines_with_field(
                    "average_stars", '"4"', '"NaN"', '""', "true", "[4]", "{}"
                ),
                *lines_with_field(
                    "fans", '"3"', "3.0", "1e2", 2**63, "false", '3,"fans":"3"'
                ),
            ],
            "accepted": [
                f" {valid_line}\t",
                '{ "fans" : 1 , "user_id" : "u" }',
                *lines_with_field("average_stars", "null", "4", "-1e3", "1e999"),
                *lines_with_field("fans", "null", -(2**63), 2**63 - 1, '"x","fans":3'),
                *lines_with_field(
                    "name", r'"a\":\"b\\"', '{"fans":"x"}', '"}]"', '["a",":"]'
                ),
            ],
        },
    )


def test_string_fields_decode_strings_and_keep_other_types_as_compact_json(spark):
    friends = '"\\é😀, ' * 50_000
    line = (
        '{"user_id":"first","user_id":"\\u0075","elite":[2016, {"b": 1, "a": "x y"}],'
        f'"member_since":true,"average_stars":1e999,"friends":{json.dumps(friends)}}}'
    )
    (row,) = judge(spark, USERS_JSON, [line])
    assert (row.user_id, row.elite, row.member_since) == (
        "u",
        '[2016,{"b":1,"a":"x y"}]',
        "true",
    )
    assert (row.average_stars, row.fans, row.friends) == (math.inf, None, friends)


def test_string_fields_preserve_number_formatting(spark):
    line = (
        '{"business_id":1.50,"address":12345678.5,"city":0.0001,"state":"-1.0 \\"2.0\\"",'
        '"categories":[1E2, {"3.0": -0}],"latitude":0.0001,"attributes":{"a":1e999,"b":[2.50]}}'
    )
    (row,) = judge(spark, BUSINESSES_JSON, [line])
    assert (row.business_id, row.address, row.city) == ("1.50", "12345678.5", "0.0001")
    assert (row.state, row.categories) == ('-1.0 "2.0"', '[1E2,{"3.0":-0}]')
    assert (row.latitude, row.attributes) == (0.0001, {"a": "1e999", "b": "[2.50]"})


def test_json_keys_can_be_renamed_swapped_and_dropped(spark):
    renames = {"the.id": "user_id", "cool": "fans", "fans": "cool", "elite": "unused"}
    line = (
        '{"the.id":"u","user_id":"hidden","cool":1,"fans":2,"elite":"2016","useful":3}'
    )
    accepted, rejected = judge(
        spark, USERS_JSON.renaming(renames), [line, '{"user_id":"u"}']
    )
    fields = ("user_id", "fans", "cool", "elite", "useful")
    assert [accepted[name] for name in fields] == ["u", 1, 2, None, 3]
    assert rejected.outcome == "no_id"
    with pytest.raises(ValueError, match="same name"):
        judge(spark, USERS_JSON.renaming({"a": "fans", "b": "fans"}), [])


def test_business_map_fields_are_parsed_and_validated(spark):
    mixed_types_json = '{"k":"a","t":true,"n":2,"z":null,"o":{"x": 1},"k":"b"}'
    json_values = [mixed_types_json, "{}", "null", '"{}"', "[]", "1"]
    rows = judge(
        spark,
        BUSINESSES_JSON,
        [f'{{"business_id":"b","attributes":{value}}}' for value in json_values],
    )
    assert [row.outcome for row in rows] == ["accepted"] * 3 + ["bad_value"] * 3
    expected_map = {"k": "b", "t": "true", "n": "2", "z": None, "o": '{"x":1}'}
    assert [row.attributes for row in rows[:3]] == [expected_map, {}, None]


def test_load_deduplicates_map_keys(spark, tmp_path):
    line = '{"business_id":"b","hours":{"k":"1","j":"2","k":null}}'
    (tmp_path / "business.json").write_text(line)
    (row,) = loading.load_business_json(
        spark, str(tmp_path), str(tmp_path / "out")
    ).collect()
    assert (row.hours_text, row.attributes_text) == ("j=2;k", None)
    stored_df = spark.read.parquet(str(tmp_path / "out" / "businesses"))
    assert stored_df.first().hours == {"j": "2", "k": None}


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    lines = [f"line {number} é" * (number % 3) for number in range(3000)]
    (tmp_path / "a.txt").write_text("\n".join(lines[:101]), encoding="utf-8")
    (tmp_path / "b.txt").write_text(
        "\r\n".join(lines[101:2900]) + "\r\n", encoding="utf-8"
    )
    (tmp_path / "c.txt.gz").write_bytes(gzip.compress("\n".join(lines[2900:]).encode()))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    assert sorted(read_lines(session, str(tmp_path)).collect()) == with_line_numbers(
        lines
    )


def test_load_quarantines_rejected_lines_and_rerun_overwrites_both_outputs(
    spark, tmp_path
):
    input_path = tmp_path / "ratings.csv"
    output_dir = tmp_path / "out"

    def load_lines(*lines):
        input_path.write_text("\n".join([HEADER, *lines]))
        loading.load_ratings_csv(spark, str(tmp_path), str(output_dir))
        tables = ("ratings", "quarantine/rating_lines")
        return [
            spark.read.parquet(str(output_dir / table)).collect() for table in tables
        ]

    ratings, rejected = load_lines("u,b,4", "u,b", "", "u,b,4", "u,b,9")
    assert_same_rows(ratings, [("u", "b", 4.0)] * 2)
    assert_same_rows(rejected, [(3, "malformed", "u,b"), (6, "bad_value", "u,b,9")])
    assert load_lines("v,c,1") == [[("v", "c", 1.0)], []]


@pytest.mark.parametrize(
    ("load", "good_line"),
    [
        (loading.load_ratings_csv, "u,b,4"),
        (loading.load_pairs_csv, "u,b"),
        (loading.load_user_json, '{"user_id":"u"}'),
        (loading.load_business_json, '{"business_id":"b"}'),
    ],
)
def test_strict_mode_raises_on_rejected_line_and_preserves_table(
    spark, tmp_path, load, good_line
):
    input_path = tmp_path / "input.txt"
    output_dir = str(tmp_path / "out")
    input_path.write_text(f"{good_line} \n\n{good_line}\n")
    loaded_df = load(
        spark, str(tmp_path), output_dir, source=str(input_path), strict=True
    )
    input_path.write_text(f"{good_line}\n\nbroken\nbroken too\n")
    with pytest.raises(RejectedLineError, match="line 3: malformed"):
        load(spark, str(tmp_path), output_dir, source=str(input_path), strict=True)
    assert loaded_df.count() == 1


def test_audit_writes_all_rejected_lines(spark, awkward_data, tmp_path):
    counts_df = loading.input_file_audit(spark, awkward_data, str(tmp_path))
    rejected_df = spark.read.parquet(str(tmp_path / "rejected_lines")).where(
        "raw_line IS NOT NULL"
    )
    assert_same_rows(
        rejected_df.groupBy("file_name", "outcome").count(),
        counts_df.where(
            "outcome IN ('malformed', 'no_id', 'bad_value') AND n_lines > 0"
        ),
    )
