"""Tests for parsing raw downloads. All payloads, including the corrupt ones, are synthetic."""

import json
import random
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, concat, count, lit, repeat

from pricepanel.operators import payloads, records
from pricepanel.operators.manifest import build_manifest
from pricepanel.plans import ingest, ingest_sql, ingest_steps
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_download,
    collect_rows,
    table,
    write_tables,
)

NEW_YEAR_MS = 1704067200000
NEW_YEAR = date(2024, 1, 1)
VALID_RECORD_JSON = f'{{"tradeDate":{NEW_YEAR_MS},"close":10}}'

# Each case is (file content, expected status, expected array length, expected bar count).
PAYLOAD_CASES = [
    (None, "error", 0, 0),
    ("", "empty_file", 0, 0),
    (" \t\r\n\x1f\x85\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}", "empty_file", 0, 0),
    (b"\xff\xfe\n", "empty_file", 0, 0),
    (b"\xff\xef\xbf\xbd", "invalid_json", 0, 0),
    (b"\xef\xbb\xbf", "invalid_json", 0, 0),
    (" [\r\n] ", "empty_array", 0, 0),
    (f"[{VALID_RECORD_JSON},{VALID_RECORD_JSON}]", "has_data", 2, 2),
    (
        f"[1,{VALID_RECORD_JSON},null,[{VALID_RECORD_JSON}],{json.dumps(VALID_RECORD_JSON)}]",
        "has_data",
        5,
        1,
    ),
    (f'{{"z":[{VALID_RECORD_JSON}],"a":[]}}', "has_data", 1, 1),
    (f'{{"z":[],"a":[{VALID_RECORD_JSON}]}}', "empty_array", 0, 0),
    (f'{{"s":"[2]","a":[{VALID_RECORD_JSON}]}}', "has_data", 1, 1),
    (f'{{"a":1,"b":[],"a":[{VALID_RECORD_JSON}]}}', "has_data", 1, 1),
    (f'{{"a":[{VALID_RECORD_JSON}],"b":[],"a":1}}', "empty_array", 0, 0),
    (f'{{"a":{{"b":[{VALID_RECORD_JSON}]}}}}', "invalid_json", 0, 0),
    (f'{{"a":[tru],"b":[{VALID_RECORD_JSON}]}}', "invalid_json", 0, 0),
    (f'{{"series":[{VALID_RECORD_JSON}],"sour', "has_data", 1, 1),
    ("null", "invalid_json", 0, 0),
    ("42", "invalid_json", 0, 0),
    ('"[1]"', "invalid_json", 0, 0),
    ('"[1]" x', "has_data", 1, 0),
    (f"<pre>[{VALID_RECORD_JSON}]</pre>", "has_data", 1, 1),
    (f"200 OK [{VALID_RECORD_JSON}]", "has_data", 1, 1),
    (f"[{VALID_RECORD_JSON}] [{VALID_RECORD_JSON}]", "invalid_json", 0, 0),
    (f'[{VALID_RECORD_JSON}],"value":[{VALID_RECORD_JSON}]', "invalid_json", 0, 0),
    (f"[{VALID_RECORD_JSON}]}}}} []", "invalid_json", 0, 0),
    (f"[{VALID_RECORD_JSON},]", "invalid_json", 0, 0),
    (f"[{VALID_RECORD_JSON}", "invalid_json", 0, 0),
    ("[{'d':1,'v':1}]", "invalid_json", 0, 0),
    ('[{"d":1,"v":1,"open":NaN}]', "has_data", 1, 1),
    (b"\xef\xbb\xbf" + f"[{VALID_RECORD_JSON}]".encode(), "has_data", 1, 1),
    (
        b"\xff" + f"[{VALID_RECORD_JSON}]".encode().replace(b"clo", b"clo\xe2\x82"),
        "has_data",
        1,
        1,
    ),
]

# Each case pairs a record (T is a timestamp placeholder) with its rejection reason or its parsed close and volumes.
RECORD_CASES = [
    ('{"d":T,"v":7}', (7.0, None, None)),
    ('{"tradeDate":0,"date":" T ","close":"7.5"}', (7.5, None, None)),
    ('{"tradeDate":-0.0,"d":{},"date":T.9,"close":1e1}', (10.0, None, None)),
    ('{"tradeDate":0e0,"d":1.7040672e12,"close":".5"}', (0.5, None, None)),
    ('{"d":1,"d":T,"close":1,"close":2}', (2.0, None, None)),
    ('{"d":T,"close":0,"v":7}', (0.0, None, None)),
    ('{"d":T,"close":null,"v":"0"}', (0.0, None, None)),
    ('{"d":T,"close":"n/a","v":7}', (None, None, None)),
    ('{"d":T,"close":"12d","shareVolume":true}', (None, None, None)),
    ('{"d":T,"close":"NaN","shareVolume":0,"tradeVolume":"3.0"}', (None, 0, 3)),
    ('{"d":T,"close":false,"shareVolume":1.5,"tradeVolume":1.2e2}', (None, None, 120)),
    (
        '{"d":T,"v":1,"shareVolume":9223372036854775807,"tradeVolume":9223372036854775808}',
        (1.0, 2**63 - 1, None),
    ),
    ('{"d":T,"v":1,"shareVolume":"1e-30","tradeVolume":"-4"}', (1.0, None, -4)),
    ("[]", "not_object"),
    ("{}", "no_date"),
    ('{"date":0,"close":7}', "no_date"),
    ('{"Date":T,"close":7}', "no_date"),
    ('{"tradeDate":"2024-01-01","d":T,"close":7}', "bad_date"),
    ('{"d":"T.0","close":7}', "bad_date"),
    ('{"d":T000,"close":7}', "bad_date"),
    ('{"d":1e300}', "bad_date"),
    ('{"d":true,"close":7}', "bad_date"),
    ('{"d":T,"v":0}', "no_close"),
    ('{"d":T,"close":null,"v":""}', "no_close"),
]


def make_numbered_downloads(spark, contents):
    return table(
        spark,
        "raw_files",
        (make_download(f"{n}.json", content) for n, content in enumerate(contents)),
    )


def test_payloads_have_expected_status_and_counts(spark):
    files = make_numbered_downloads(spark, [content for content, *_ in PAYLOAD_CASES])
    profiles = {
        int(row.ticker): (row.status, row.rows)
        for row in build_manifest(files).collect()
    }
    bar_case_ids = [
        int(row.ticker) for row in records.normalize_prices(files).collect()
    ]
    assert [
        (case[0], *profiles[n], bar_case_ids.count(n))
        for n, case in enumerate(PAYLOAD_CASES)
    ] == PAYLOAD_CASES


def test_records_are_parsed_or_rejected_with_reason(spark):
    content = (
        "["
        + ",".join(text.replace("T", str(NEW_YEAR_MS)) for text, _ in RECORD_CASES)
        + "]"
    )
    files = make_numbered_downloads(spark, [content])
    parsed = (
        records.drop_json_columns(records.read_records(files))
        .orderBy("position")
        .collect()
    )
    outcomes = [
        row.reason or (row.close, row.share_volume, row.trade_volume) for row in parsed
    ]
    assert list(zip((text for text, _ in RECORD_CASES), outcomes)) == RECORD_CASES
    assert {row.trade_date for row in parsed if row.reason is None} == {NEW_YEAR}


def test_manifest_date_range_includes_rejected_records(spark):
    files = make_numbered_downloads(
        spark, [f'[{{"date":0}},{{"d":{NEW_YEAR_MS}}},{{"d":"soon"}}]']
    )
    assert collect_rows(
        build_manifest(files).select("rows", "start_date", "end_date")
    ) == [(3, date(1970, 1, 1), NEW_YEAR)]


def test_local_dates_roll_over_at_exchange_midnight(spark):
    timestamps = [
        NEW_YEAR_MS + 66_599_999,
        NEW_YEAR_MS + 66_600_000,
        -1,
        253402300799999,
    ]
    files = make_numbered_downloads(
        spark, [json.dumps([{"d": ms, "v": 1} for ms in timestamps])]
    )
    local_dates = [NEW_YEAR, date(2024, 1, 2), date(1970, 1, 1), None]
    expected = list(
        zip(local_dates, [NEW_YEAR, NEW_YEAR, date(1969, 12, 31), date.max])
    )
    for zone in ("+05:30", "Asia/Kolkata"):
        assert_same_rows(
            records.read_local_date_bars(files, zone).select("trade_date", "utc_date"),
            expected,
        )


def _mutate_text(rng: random.Random, text: bytes) -> bytes:
    fragments = [bytes([byte]) for byte in b'[]{}",:\\ \n0e.-']
    fragments += [b"\xff", b"\xc3", b"\xe2\x82", b"\xed\xa0\x80", b"null"]
    for _ in range(rng.randint(0, 3)):
        start = rng.randint(0, len(text))
        text = (
            text[:start]
            + rng.choice([b"", *fragments])
            + text[start + rng.choice([0, 0, 1, 4]) :]
        )
    return text


def _json_shape(text: str) -> tuple[str | None, int | None]:
    """Parse with ``json.loads`` and return the root type and the length of the root array or first array field."""
    try:
        value = json.loads(text)
    except ValueError:
        return None, None
    json_type = {list: "array", dict: "object"}.get(type(value), "scalar")
    arrays = [
        item
        for item in (value.values() if json_type == "object" else [value])
        if isinstance(item, list)
    ]
    return json_type, len(arrays[0]) if arrays else None


def test_decoding_and_strict_parsing_match_python_on_fuzzed_files(spark):
    rng = random.Random(0)
    seeds = [
        f"[{VALID_RECORD_JSON},2]",
        '{"a":"[1]","b":{"c":[]},"d":[1,{}],"a":3,"e":[]}',
        '"a [é] \\" b"',
        "-1.5e3",
        "[[],[[]]]",
    ]
    contents = [_mutate_text(rng, rng.choice(seeds).encode()) for _ in range(5000)]
    texts = payloads.read_payload_text(
        payloads.list_downloads(make_numbered_downloads(spark, contents))
    )
    documents = payloads.unwrap_record_lists(payloads.parse_payloads(texts))
    for ticker, text, *shape in documents.select(
        "ticker", "text", "top_kind", array_size("records")
    ).collect():
        assert text == contents[int(ticker)].decode(errors="ignore").strip()
        assert tuple(shape) == _json_shape(text), text


def test_large_download_is_not_truncated(spark):
    records_json = json.dumps(
        [{"d": NEW_YEAR_MS + n * 1000, "v": n + 1} for n in range(150_000)]
    )
    files = make_numbered_downloads(
        spark, [records_json, f'{{"series":{records_json}}}', f"<p>{records_json}</p>"]
    )
    totals = (
        records.normalize_prices(files)
        .groupBy("ticker")
        .agg(count("*"), F.max("close"))
    )
    assert_same_rows(totals, [(ticker, 150_000, 150_000.0) for ticker in "012"])


def test_wrapped_array_can_exceed_variant_size_limit(spark):
    record = json.dumps({"d": NEW_YEAR_MS, "v": 1, "note": "x" * 100_000})
    content = concat(
        lit('{"series":['),
        repeat(lit(f"{record},"), "id"),
        lit(f'{record}],"tags":[]}}'),
    )
    files = spark.range(1399, 1400).select(
        lit("A.json"), lit(0), content.cast("binary")
    )
    parsed = records.read_records(
        files.toDF("relative_path", "filesize_bytes", "content")
    )
    assert_same_rows(parsed.groupBy("status").sum("close"), [("has_data", 1400.0)])


def test_rejected_records_are_quarantined_with_their_json(spark, data_dir):
    rejected = ingest.rejected_records(spark, data_dir)
    assert_matches_sql(
        rejected.drop("record"), ingest_sql.REJECTED_RECORD_REASONS, data_dir
    )
    for row in rejected.collect():
        assert isinstance(json.loads(row.record), dict) == (row.reason != "not_object")


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (ingest_steps.project_canonical_bars, "close"),
        (ingest_steps.resolve_close_field, "raw_close"),
    ],
)
def test_raw_closes_can_be_inspected_before_coercion(spark, awkward_dir, query, column):
    assert {"n/a", "true", "7.5", "0", "10", None} <= {
        row[column] for row in query(spark, awkward_dir).collect()
    }


def test_raw_keys_are_projected_to_canonical_columns(spark, tmp_path):
    raw_fields = {
        "open": 1,
        "high": "2",
        "low": 3.5,
        "close": "n/a",
        "turnover": 5,
        "shareVolume": 6,
        "tradeVolume": 7,
    }
    content = json.dumps(
        [raw_fields | {"tradeDate": 8, "v": 9, "other": 10}, {"date": "11", "v": 12}]
    )
    projected = ingest_steps.project_canonical_bars(
        spark, write_tables(tmp_path, raw_files=[make_download("A.json", content)])
    )
    expected = [
        ("8", "1", "2", "3.5", "n/a", "5", "6", "7"),
        ('"11"', None, None, None, "12", None, None, None),
    ]
    assert_same_rows(
        projected,
        [
            ("A.json", position, "A", *values)
            for position, values in enumerate(expected)
        ],
    )
