"""Tests for parsing numbers, IDs, timestamps and words from dirty text. All data is synthetic."""

import datetime
import math
import re
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelrank.functions import engagement, text, values, vectors


@pytest.fixture(scope="module")
def apply(table):
    """Return a helper that evaluates a column function on each input value."""

    def evaluate(function, inputs, data_type="string"):
        df = table(f"value {data_type}", [(value,) for value in inputs])
        return [row[0] for row in df.select(function(F.col("value"))).collect()]

    return evaluate


def test_parses_valid_numbers_and_returns_null_for_invalid(apply):
    valid = {
        "1": 1.0,
        " -2.5 ": -2.5,
        "+.5": 0.5,
        "3.": 3.0,
        "15E-1": 1.5,
        "1e-999": 0.0,
    }
    assert apply(values.as_number, valid) == list(valid.values())

    invalid = [None, "", " ", ".", "NaN", "inf", "1e999", "1,25", "1d", "0x1p3"]
    invalid += ["\t1", "1\n", "٣"]
    assert apply(values.as_number, invalid) == [None] * len(invalid)


def test_ids_keep_64_bit_precision_and_truncate_fractions(apply):
    expected = {
        " 12 ": 12,
        "+12.0": 12,
        "-12.9": -12,
        "12.99999999999999999999999": 12,
        "-.9": 0,
        "1.29e1": 12,
        "1e-999999999": 0,
        "9007199254740993.0": 2**53 + 1,
        "9.007199254740993e15": 2**53 + 1,
        "9223372036854775807.5": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "9.3e18": None,
        "1e999999999": None,
        "id12": None,
        "": None,
    }
    assert apply(values.as_id, expected) == list(expected.values())


@pytest.mark.usefixtures("unusual_session")
def test_timestamps_are_timezone_naive(apply):
    dst_gap_time = datetime.datetime(2024, 3, 10, 2, 30, 0, 500000)
    assert apply(values.as_time, ["2024-03-10 02:30:00.5"]) == [dst_gap_time]
    assert apply(engagement.hour_start, [dst_gap_time], "timestamp_ntz") == [
        datetime.datetime(2024, 3, 10, 2)
    ]


def test_invalid_timestamps_parse_to_null(apply):
    invalid = [
        "2024-04-01",
        "2024-04-01T10:00:00",
        "2023-02-29 10:00:00",
        "2024-04-01 24:00:00",
    ]
    invalid += [
        "0000-01-01 00:00:00",
        "2024-4-1 10:00:00",
        "2024-04-01 10:00:00.1234567",
    ]
    assert apply(values.as_time, invalid) == [None] * len(invalid)


def test_weeks_start_on_monday_and_null_timestamps_map_to_minus_one(apply):
    timestamps = [
        datetime.datetime(2024, 4, 1, 0),
        datetime.datetime(2024, 4, 7, 23),
        None,
    ]
    assert apply(engagement.day_of_week, timestamps, "timestamp_ntz") == [0, 6, -1]
    assert apply(engagement.hour_of_day, timestamps, "timestamp_ntz") == [0, 23, -1]


@pytest.mark.parametrize(
    ("texts", "expected"),
    [
        (["1", " -2 ", None], "bigint"),
        (["1", "2.0"], "double"),
        (["9223372036854775808"], "double"),
        ([None], "double"),
        (["1", "2.5", "x"], "string"),
    ],
)
def test_single_nonconforming_value_widens_inferred_type(table, texts, expected):
    df = table("value string", [(value,) for value in texts])
    assert df.agg(values.infer_column_type(F.col("value"))).first()[0] == expected


def _has_stable_unicode_category(character):
    return unicodedata.ucd_3_2_0.category(character) == unicodedata.category(character)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text(
            st.characters(exclude_categories=["Cs", "Cn"]).filter(
                _has_stable_unicode_category
            )
        )
    )
)
def test_text_normalization_follows_unicode_rules(apply, texts):
    texts = [*texts, "a,b İstanbul ΟΔΟΣ ½½ [搞笑,日常] x\x1cyz 𠀀 𠀀𠀁"]
    normalized = [re.sub(r"[^\w\s]", "", value.lower()) for value in texts]
    assert apply(text.normalize_text, texts) == normalized
    expected_tokens = [
        [word for word in line.split() if len(word) > 1] for line in normalized
    ]
    assert apply(text.words, normalized) == expected_tokens


@pytest.mark.parametrize("size", [1, 9, 100])
def test_dot_product(table, size):
    left = [float(number) for number in range(size)]
    df = table("a array<float>, b array<float>", [(left, [0.5] * size), (left, None)])
    products = df.select(vectors.dot_product("a", "b", size)).collect()
    assert [row[0] for row in products] == [sum(left) / 2, None]


def test_valid_vectors_require_expected_size_and_finite_values(apply):
    arrays = [[1.0, 2.0], [1.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
    results = apply(
        lambda value: vectors.is_valid_vector(value, 2), arrays, "array<float>"
    )
    assert results == [True, False, False, False, False]
