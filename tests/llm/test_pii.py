"""Test regex-based and weakly supervised PII detection. All data and credentials are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from pricepanel.llm import queries
from pricepanel.llm.pii import (
    estimate_reliabilities,
    fit_span_classifier,
    redact_personal_data,
)
from tests.llm.corpora import documents, sort_rows, prose, read_rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    return (
        16 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}
REDACTION_CASES = {
    "Write to ann@example.org or \U0001f600 bo@example.com.": "Write to [EMAIL] or \U0001f600 [EMAIL].",
    "\ufeffFrom 203.0.113.7\ufeff paid by 4111 1111 1111 1111": "\ufeffFrom [IP]\ufeff paid by [CARD]",
    "+1 (202) 555-0143, or call (202) 555-0143": "[PHONE], or call [PHONE]",
    "+12025550143@example.org": "[PHONE]",
    "mail ann [at] example [dot] org": "mail [EMAIL]",
    "my amex card 378282246310005": "my amex card [CARD]",
    "SSN: 219-09-9999": "SSN: [SSN]",
    'password=hunter2hunter2 token = "0a1b2c3d4e5f"': 'password=[SECRET] token = "[SECRET]"',
    "Dear Zorba Quill, meet Sarah Plimsoll": "Dear [NAME], meet [NAME]",
    "lives at 12 Madeup Street": "lives at [ADDRESS]",
}
NON_PII_TEXTS = [
    "The GNU General Public License, version 3. Retied Retied and Plain Words.",
    "order 4111111111111112 and 9807915762804491, on 2020-01-31 at 10:15:00, grew +3.14159",
    "build 999.1.2.3, colour: burgundy, commit=0a1b2c3d4e5f, password=changeme1, see https://example.org/a1b2c3d4e5",
    "",
    None,
]


def reference_spans(text):
    return [
        (match.start(), match.end(), kind)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_span_classifier(
        documents(spark, list(enumerate([*REDACTION_CASES, *NON_PII_TEXTS] * 5)))
    )


def test_spans_flagged_certain_match_reference_rules(spark, classifier):
    rng = random.Random(6)
    tokens = "a@b.c _ @ . . + +49 - ( ) 0 00255 256 1.2 4111111111111111 4111-1111 x é \U0001f600 ٣".split()
    texts = [
        "".join(rng.choices([*tokens, " ", " ", "\n"], k=rng.randrange(25)))
        for _ in range(4000)
    ]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "300.1.2.3.4",
        "5 4111111111111111",
        None,
    ]
    actual = (
        documents(spark, list(enumerate(texts)))
        .select("text", classifier.spans(col("text")))
        .collect()
    )
    for text, spans in actual:
        assert [span[:3] for span in spans if span.certain] == reference_spans(
            text
        ), text
    assert {
        span.kind for _, spans in actual for span in spans if span.certain
    } == REFERENCE_RULES.keys()


@pytest.mark.parametrize("trained", [True, False])
def test_redacts_only_personal_data(spark, classifier, trained):
    expected = REDACTION_CASES | {text: text for text in NON_PII_TEXTS}
    docs = documents(spark, [(None, text) for text in expected] * 2).withColumn(
        "n_chars", lit(-1).cast("long")
    )
    result = redact_personal_data(
        docs, classifier if trained else fit_span_classifier(documents(spark, []))
    )
    assert result.dtypes == docs.dtypes
    rows = [
        (redacted, -1 if redacted == text else len(redacted), "clean")
        for text, redacted in expected.items()
    ]
    assert sort_rows(result.select("text", "n_chars", "clean").collect()) == sort_rows(
        rows * 2
    )


def test_handles_long_tokens_and_many_spans(spark, classifier):
    filler = prose(random.Random(7), 50_000)
    texts = [
        "7" * 300_000,
        "a" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
        "é a@b.org" * 20_000 + " " + filler,
    ]
    result = redact_personal_data(
        documents(spark, list(enumerate(texts))), classifier
    ).select("doc_id", "text")
    expected = [*texts[:2], "[EMAIL]", "é [EMAIL]" * 20_000 + " " + filler]
    assert [row.text for row in sorted(result.collect())] == expected


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    accuracy = np.array([0.95, 0.6, 0.8, 0.7])
    truth = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 4)) < accuracy, truth, -truth) * (
        rng.random((50_000, 4)) < 0.8
    )
    vote_patterns, inverse, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    reliability, pii_probs = estimate_reliabilities(
        vote_patterns, counts, np.full(4, 0.75)
    )
    assert reliability == pytest.approx(accuracy, abs=0.02)
    assert np.mean((pii_probs[inverse] > 0.5) == (truth[:, 0] > 0)) > np.mean(
        (votes.sum(1) > 0) == (truth[:, 0] > 0)
    )


def test_report_on_sample_data_matches_reference_without_python_operators(
    spark, sample_dir
):
    report = queries.personal_data(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Exchange", report._jdf.queryExecution().executedPlan().toString()
    )
    rows_by_id = {row.doc_id: row for row in report.collect()}
    secret_count = 0
    for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text"):
        base_spans, row = [
            f"{kind}:{start}:{end}" for start, end, kind in reference_spans(text)
        ], rows_by_id[doc_id]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(kind in span for span in base_spans)
            for kind in REFERENCE_RULES
        )
        secrets = [
            f"secret:{m.start(1)}:{m.end(1)}"
            for m in re.finditer(r'(?:password=|token = ")(\w+)', text)
        ]
        assert row.spans == ",".join(base_spans + secrets)
        secret_count += len(secrets)
    assert secret_count
