"""Tests for strict JSON parsing. The malformed and mistyped payloads are synthetic."""

import json
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct, when
from pyspark.sql.types import StructType

from freshet.functions.json import extract_object_fields, parse_object, to_json_message

FLAT_SCHEMA = "whole bigint, small int, real double, flag boolean, text string"


def decoded(spark, payloads: list[str | None], ddl: str) -> list[tuple | None]:
    """Return each payload's parsed fields in input order, or None if it is not a JSON object."""
    schema = StructType.fromDDL(ddl)
    parsed = parse_object(col("payload"), schema)
    df = spark.createDataFrame([(payload,) for payload in payloads], "payload string")
    typed_df = df.select(
        when(parsed.isNotNull(), struct(*extract_object_fields(parsed, schema)))
    )
    return [row[0] for row in typed_df.collect()]


def test_accepts_only_a_single_complete_object(spark):
    invalid_payloads = [
        None,
        "",
        "  ",
        "null",
        "7",
        '"text"',
        "[]",
        '[{"whole": 1}]',
        '{"whole": 1',
        '{"whole": 1, "text": "cut',
        '{"whole": "mistyped", "text": "cut',
        '{"whole": 1} trailing',
        '{"whole": 1}}',
        '{"whole": 1}]',
        '{"whole": 1},{"whole": 2}',
        '{"whole": 1}{"whole": 2}',
        '{"whole": 1,}',
        "{'whole': 1}",
        "{whole: 1}",
        '{"real": NaN}',
        '{"whole": 01}',
        '{"unknown": [1, 2}',
        '{"whole": 1},',
        '{"whole":2},null],"closed":true} junk',
        '{"whole":3},null],"x":[1',
        '{"whole":4}],"x":[',
        '{"whole":5}]}} junk',
        '{"whole":6}]},"body":{"x":[{"whole":7}',
    ]
    assert decoded(spark, invalid_payloads, FLAT_SCHEMA) == [None] * len(
        invalid_payloads
    )
    assert decoded(spark, ["{}", ' \n{"whole": 1}\t'], "whole bigint") == [
        (None,),
        (1,),
    ]


def test_parses_large_and_deeply_nested_objects(spark):
    long_key = "n" * 60_000
    extra_fields = [
        '"x": ' + "9" * 1200,
        '"x": ' + "[" * 1100 + "]" * 1100,
        f'"{long_key}": 1',
        '"x": {"y": "\\":", "' + '\\"😀\\u00e9' * 30_000 + '" : []}',
        '"x": "' + "s" * 21_000_000 + '"',
    ]
    payloads = [
        f'{{{field}, "whole": 1, "small": {small}}}'
        for field in extra_fields
        for small in (2, [])
    ]
    assert decoded(spark, payloads, "whole bigint, small int") == [
        (1, 2),
        (1, None),
    ] * len(extra_fields)

    nested = "[" * 100_000 + "]" * 100_000
    edge_cases = [
        f'{{"x": {nested}, "whole": 1}}',
        f'{{"whole": {nested}}}',
        '{"whole": ' + "9" * 1200 + "}",
    ]
    assert decoded(spark, edge_cases, "whole bigint") == [(1,), (None,), (None,)]
    malformed = [
        f'{{"{long_key}\\x": 1}}',
        f'{{"{long_key}\n": 1}}',
        f'{{"{long_key}": 1',
        f'{{"x": {nested[1:]}}}',
    ]
    assert decoded(spark, malformed, "whole bigint") == [None] * len(malformed)


def test_type_mismatch_does_not_affect_other_fields(spark):
    payloads = [
        '{"whole": "1", "small": 2, "real": 3, "flag": true, "text": "a"}',
        '{"whole": 1.0, "small": 2147483648, "real": "NaN", "flag": "true", "text": 5}',
        '{"whole": 9223372036854775808, "small": [1], "real": {}, "flag": 1, "text": [1, {}]}',
        '{"whole": "", "small": -0, "real": 1e2, "flag": null, "text": false}',
    ]
    assert decoded(spark, payloads, FLAT_SCHEMA) == [
        (None, 2, 3.0, True, "a"),
        (None, None, None, None, "5"),
        (None, None, None, None, "[1,{}]"),
        (None, 0, 100.0, None, "false"),
    ]


def test_keys_match_exactly_and_duplicates_use_last_value(spark):
    payloads = [
        '{"Whole": 1, "whole ": 2}',
        '{"whole": 1, "whole": 2}',
        '{"whole": 1, "whole": "x"}',
        '{"whole": "x", "whole": 3}',
        '{"whole": 1, "whole": null}',
    ]
    assert decoded(spark, payloads, "whole bigint") == [
        (None,),
        (2,),
        (None,),
        (3,),
        (None,),
    ]


def test_validates_arrays_and_structs_per_element(spark):
    payloads = [
        '{"items": [{"n": 1, "inner": {"name": "a"}}, null]}',
        '{"items": [{"n": "1", "inner": {"name": 2}}, 5, {"n": 3, "inner": "x"}]}',
        '{"items": {"n": 1}}',
    ]
    assert decoded(
        spark, payloads, "items array<struct<n int, inner struct<name string>>>"
    ) == [
        ([(1, ("a",)), None],),
        ([(None, ("2",)), None, (3, None)],),
        (None,),
    ]


def test_timestamps_must_be_complete_and_valid(spark):
    cases = {
        "2024-03-12T09:30:42": datetime(2024, 3, 12, 9, 30, 42),
        "2024-03-12 09:30:42.5Z": datetime(2024, 3, 12, 9, 30, 42, 500000),
        "2024-03-12T09:30:42.332345+02:00": datetime(2024, 3, 12, 7, 30, 42, 332345),
        "2024-03-12": None,
        "2024-03-12T09:30": None,
        "2023-02-29T09:30:42": None,
        "2024-03-12T24:00:00": None,
        "2024-03-12T09:30:42.1234567": None,
        "2024-03-12T09:30:42\n": None,
        "": None,
    }
    payloads = [json.dumps({"at": text}) for text in cases]
    assert decoded(spark, payloads, "at timestamp") == [
        (timestamp,) for timestamp in cases.values()
    ]


JSON_VALUES = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(2**65), 2**65),
    st.floats(-1e15, 1e15),
    st.text(max_size=5),
    st.lists(st.integers(0, 9), max_size=2),
)
FIELD_NAMES = st.sampled_from(["whole", "small", "real", "flag", "other"])


@given(st.lists(st.dictionaries(FIELD_NAMES, JSON_VALUES), min_size=40, max_size=60))
def test_parsing_matches_python_reference(spark, objects):
    def int_or_none(value: object, bits: int) -> int | None:
        return value if type(value) is int and -(2**bits) <= value < 2**bits else None

    expected = [
        (
            int_or_none(obj.get("whole"), 63),
            int_or_none(obj.get("small"), 31),
            float(obj["real"]) if type(obj.get("real")) in (int, float) else None,
            obj["flag"] if type(obj.get("flag")) is bool else None,
            None,
        )
        for obj in objects
    ]
    assert decoded(spark, list(map(json.dumps, objects)), FLAT_SCHEMA) == expected


def test_rejects_unsupported_types(spark):
    with pytest.raises(TypeError, match="binary"):
        parse_object(col("payload"), StructType.fromDDL("blob binary"))


def test_serialization_preserves_nulls_and_microseconds(spark):
    row = (None, "naïve 文", datetime(2024, 3, 12, 9, 0, 0, 1))
    df = spark.createDataFrame([row], "missing int, text string, at timestamp")
    assert json.loads(df.select(to_json_message(struct("*"))).first()[0]) == {
        "missing": None,
        "text": "naïve 文",
        "at": "2024-03-12T09:00:00.000001Z",
    }
