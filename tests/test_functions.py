"""Tests for column expressions, compared with Python's parsers where available. Malformed values are synthetic."""

import csv
import io
import math
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from pricepanel.functions import dates, numbers, paths
from pricepanel.functions.csv_text import csv_fields, csv_lines

few_examples = settings(max_examples=15, deadline=None, derandomize=True, database=None)


def apply(spark, function, values, data_type="string"):
    df = spark.createDataFrame(
        [(value,) for value in values], f"value {data_type}"
    ).coalesce(1)
    return df.select(function(col("value"))).toArrow()[0].to_pylist()


def assert_maps(spark, function, cases, data_type="string"):
    assert dict(zip(cases, apply(spark, function, cases, data_type))) == cases


def test_parse_iso_date_requires_full_format(spark):
    valid = [
        "2020-02-29",
        "2020-02-29T23:59:59",
        "2020-02-29 00:00",
        "2020-02-29T10:00:00.123+05:30",
        "2020-02-29T10Z",
    ]
    invalid = [None, "", "2020", "2020-2-9", "2019-02-29", "0000-01-01"]
    invalid += [" 2020-02-29", "2020-02-29\n", "2020-02-29 late"]
    assert_maps(
        spark,
        dates.parse_iso_date,
        dict.fromkeys(valid, date(2020, 2, 29)) | dict.fromkeys(invalid),
    )


@few_examples
@given(st.lists(st.integers(dates.FIRST_MS, dates.LAST_MS), min_size=20))
def test_epoch_ms_to_date_matches_python(spark, timestamps):
    expected = [date(1970, 1, 1) + timedelta(ms // dates.DAY_MS) for ms in timestamps]
    assert apply(spark, dates.epoch_ms_to_date, timestamps, "bigint") == expected


@pytest.mark.parametrize("zone", ["UTC", "+05:30"])
def test_epoch_ms_to_date_returns_null_when_out_of_range(spark, zone):
    timestamps = [dates.FIRST_MS - 1, dates.LAST_MS + 1, 2**63 - 1, -(2**63), None]
    assert_maps(
        spark,
        lambda ms: dates.epoch_ms_to_date(ms, zone),
        dict.fromkeys(timestamps),
        "bigint",
    )


@few_examples
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=20))
def test_finite_prices_round_trip_through_strings(spark, prices):
    assert apply(spark, numbers.coerce_price, map(repr, prices)) == prices


def test_malformed_prices_and_volumes_coerce_to_null(spark):
    invalid_cases = dict.fromkeys(
        [
            None,
            "",
            "-",
            ".",
            "1,250.50",
            "12d",
            "1f",
            "NaN",
            "Infinity",
            "0x10",
            "1e",
            "1 2",
            "true",
        ]
    )
    assert_maps(
        spark,
        numbers.coerce_price,
        invalid_cases | {" 1.5 ": 1.5, "+2.": 2.0, "-.5E1": -5.0},
    )
    volume_cases = {
        "120.0": 120,
        "1.2e2": 120,
        "-3": -3,
        "9007199254740993.0": 2**53 + 1,
        "1.5": None,
        "1e19": None,
    }
    assert_maps(spark, numbers.coerce_volume, invalid_cases | volume_cases)


def test_non_finite_values_become_null(spark):
    values = [math.nan, math.inf, -math.inf, -1.0, 0.0, 2.0, None]
    assert apply(spark, numbers.null_if_not_finite, values, "double") == [
        None,
        None,
        None,
        -1.0,
        0.0,
        2.0,
        None,
    ]
    assert apply(spark, numbers.positive_or_null, values, "double") == [
        None,
        None,
        None,
        None,
        None,
        2.0,
        None,
    ]


def test_ticker_from_filename_strips_only_last_extension(spark):
    cases = {
        "a.b/ABC.N0000.json": "ABC.N0000",
        "00012.TXT": "00012",
        "a.b/ABC": "ABC",
        "A %20.json.txt": "A %20.json",
    }
    assert_maps(
        spark, lambda path: paths.ticker_from_filename(paths.file_name(path)), cases
    )


@few_examples
@given(
    st.lists(
        st.lists(
            st.lists(st.text('a1 ,"\r\né', max_size=5), min_size=2, max_size=4),
            max_size=4,
        ),
        min_size=20,
    ),
    st.sampled_from(["\n", "\r\n", "\n\n", "\r\n \r\n"]),
)
def test_csv_parsing_round_trips_python_writer_output(spark, files, line_separator):
    def to_csv_text(rows):
        buffers = [io.StringIO() for _ in rows]
        for buffer, fields in zip(buffers, rows):
            csv.writer(buffer).writerow(fields)
        return line_separator.join(
            buffer.getvalue().removesuffix("\r\n") for buffer in buffers
        )

    assert (
        apply(
            spark,
            lambda content: transform(csv_lines(content), csv_fields),
            map(to_csv_text, files),
        )
        == files
    )
