"""Detect and redact PII with weak supervision, using only native Spark expressions.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote (:mod:`pricepanel.llm.pii_labelers`).
No manual labels are needed: expectation-maximisation estimates each labeler's reliability from labeler agreement
across the corpus, and a logistic span classifier is trained on the resulting soft labels.

Votes and features have low cardinality, so one aggregation reduces any corpus to at most 97,200 counts, from which
both models are fitted exactly. Texts are scanned but never shuffled.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    exp,
    flatten,
    inline,
    least,
    length,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from pricepanel.functions.binding import let
from pricepanel.llm.documents import with_text
from pricepanel.llm.expressions import (
    merge_spans,
    split_around_spans,
    prefix_scan,
    total,
)
from pricepanel.llm.pii_labelers import RECOGNIZERS, PII_TYPES, LABELERS
from pricepanel.llm.training import fit_logistic, sigmoid

_CONTEXT_CHARS = 40
# Weight of each labeler's prior accuracy, as a pseudo-count of votes.
_PRIOR_VOTES = 20
_RELIABILITY_RANGE = 0.55, 0.99
# Soft label assigned when all labelers abstain.
_NO_VOTE_PROBABILITY = 0.1
# Span features: labeler votes, log2 length (0 to 7), digit ratio bucket (0 to 4), and an intercept.
_FEATURE_SCALES = np.array([1] * len(LABELERS) + [1 / 8, 1 / 4, 1])


def _find_candidate_spans(text: Column) -> Column:
    """Return each recognizer's leftmost non-overlapping matches, with their offsets and surrounding context."""
    prefilters = sorted({recognizer.needs for recognizer in RECOGNIZERS})

    def find_matches(recognizer_index: int, prefilter_hits: Column) -> Column:
        recognizer = RECOGNIZERS[recognizer_index]

        def with_gaps(values: Column) -> Column:
            gaps = split(text, recognizer.pattern).alias("gaps")
            return when(
                size(values) > 0,
                struct(
                    lit(recognizer_index).alias("finder"), values.alias("values"), gaps
                ),
            )

        values = regexp_extract_all(text, lit(recognizer.pattern), 0)
        return when(
            prefilter_hits[prefilters.index(recognizer.needs)], let(values, with_gaps)
        )

    def build_spans(result: Column) -> Column:
        values, gaps = result["values"], result["gaps"]
        offset_deltas = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(
            prefix_scan(offset_deltas, lambda a, b: a + b),
            lambda end, i: struct(
                result["finder"].alias("finder"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                substring(gaps[i], -_CONTEXT_CHARS, _CONTEXT_CHARS).alias("before"),
                substring(gaps[i + 1], 1, _CONTEXT_CHARS).alias("after"),
            ),
        )

    prefilter_checks = array(*(text.rlike(prefilter) for prefilter in prefilters))
    results = let(
        prefilter_checks,
        lambda hits: array(*(find_matches(i, hits) for i in range(len(RECOGNIZERS)))),
    )
    return flatten(
        transform(F.filter(results, lambda result: result.isNotNull()), build_spans)
    )


def candidates(text: Column) -> Column:
    """Return candidate spans as structs of ``finder``, ``start``, ``end``, a ``certain`` flag and ``features``."""

    def extract_features(match: Column) -> Column:
        recognizer_index = match["finder"]
        value = match["value"]
        votes = (
            when(
                recognizer_index == i,
                recognizer.votes(value, match["before"], match["after"]),
            )
            for i, recognizer in enumerate(RECOGNIZERS)
        )
        certainty_checks = (
            when(recognizer_index == i, recognizer.certain(value))
            for i, recognizer in enumerate(RECOGNIZERS)
            if recognizer.certain
        )
        length_bucket = least(log2(length(value)).cast("int"), lit(7))
        digit_ratio_bucket = (
            4 * length(regexp_replace(value, "[^0-9]", "")) / length(value)
        ).cast("int")
        return struct(
            *(match[name].alias(name) for name in ("finder", "start", "end")),
            coalesce(*certainty_checks, lit(False)).alias("certain"),
            concat(
                coalesce(*votes), array(length_bucket, digit_ratio_bucket, lit(1))
            ).alias("features"),
        )

    return transform(_find_candidate_spans(text), extract_features)


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, priors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy, excluding abstentions, and the PII probability for each row of votes.

    ``counts`` holds the number of spans for each row of ``votes``. Expectation-maximisation starts from ``priors``,
    and a labeler whose votes never overlap with another's keeps its prior.
    """
    reliability = priors
    for _ in range(1000):
        pii_probability = sigmoid(votes @ np.log(reliability / (1 - reliability)))[
            :, None
        ]
        expected_correct = counts @ (
            (votes > 0) * pii_probability + (votes < 0) * (1 - pii_probability)
        )
        updated = np.clip(
            (expected_correct + _PRIOR_VOTES * priors)
            / (counts @ (votes != 0) + _PRIOR_VOTES),
            *_RELIABILITY_RANGE,
        )
        if np.abs(updated - reliability).max() < 1e-9:
            break
        reliability = updated
    return reliability, np.where(
        votes.any(axis=1), pii_probability[:, 0], _NO_VOTE_PROBABILITY
    )


@dataclass(frozen=True)
class SpanClassifier:
    """PII classifier with one row of labeler ``reliabilities`` and feature ``weights`` per entry in ``RECOGNIZERS``."""

    reliabilities: np.ndarray
    weights: np.ndarray

    def spans(self, text: Column, threshold: float = 0.5) -> Column:
        """Return the PII spans in the full text, sorted by kind and start. Null and empty texts have no spans.

        Each span has ``start`` and exclusive ``end`` offsets in code points, a ``kind`` and a ``probability``. Spans
        marked ``certain`` (any e-mail address, and valid IP addresses, card numbers and international phone numbers)
        are kept regardless of score. Spans of different kinds may overlap.
        """
        weights = lit(self.weights.tolist())
        kind_ranks = lit(
            [PII_TYPES.index(recognizer.kind) for recognizer in RECOGNIZERS]
        )

        def score_span(span: Column) -> Column:
            logit = total(
                zip_with(span["features"], weights[span["finder"]], lambda x, w: x * w),
                "double",
            )
            return struct(
                kind_ranks[span["finder"]].alias("kind_rank"),
                span["start"].alias("start"),
                span["end"].alias("end"),
                lit([recognizer.kind for recognizer in RECOGNIZERS])[
                    span["finder"]
                ].alias("kind"),
                span["certain"].alias("certain"),
                (1 / (1 + exp(-logit))).alias("probability"),
            )

        scored_spans = transform(candidates(text), score_span)
        accepted_spans = F.filter(
            scored_spans,
            lambda span: span["certain"] | (span["probability"] > threshold),
        )
        return transform(
            sort_array(accepted_spans), lambda span: span.dropFields("kind_rank")
        )


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit a classifier on the votes for all candidate spans in ``docs.text``. Rows are not deduplicated.

    Each recognizer gets its own reliabilities and weights. If it has no matches, for example on empty input, its
    classifier falls back to a vote weighted by the labelers' prior accuracies.
    """
    candidate_spans = docs.select(inline(candidates(col("text"))))
    feature_counts = sorted(
        candidate_spans.groupBy("finder", "features").count().collect()
    )
    priors = np.array(list(LABELERS.values()))
    reliabilities, weights = [], []
    for i in range(len(RECOGNIZERS)):
        rows = np.array(
            [
                [*features, count]
                for recognizer_index, features, count in feature_counts
                if recognizer_index == i
            ],
            float,
        )
        features, counts = np.hsplit(rows.reshape(-1, len(_FEATURE_SCALES) + 1), [-1])
        reliability, soft_labels = estimate_reliabilities(
            features[:, : len(priors)], counts[:, 0], priors
        )
        prior_weights = np.append(np.log(reliability / (1 - reliability)), [0, 0, -0.5])
        fitted_weights = fit_logistic(
            features * _FEATURE_SCALES,
            soft_labels,
            counts[:, 0],
            prior_weights,
            ridge=1.0,
        )
        reliabilities.append(reliability)
        weights.append(fitted_weights * _FEATURE_SCALES)
    return SpanClassifier(np.array(reliabilities), np.array(weights))


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a tag such as ``[EMAIL]``. Overlapping spans use the first span's tag."""

    def replace_with_tags(merged_spans: Column) -> Column:
        # UTF-32 is fixed-width, so offsets map directly to bytes. Prepending a BOM preserves any BOM in the text.
        segments = split_around_spans(
            encode(text, "UTF-32"), merged_spans, unit_bytes=4
        )
        decoded = transform(
            segments,
            lambda segment: decode(concat(lit(b"\0\0\xfe\xff"), segment), "UTF-32"),
        )
        tags = transform(
            merged_spans, lambda span: concat(lit("["), upper(span["kind"]), lit("]"))
        )
        return array_join(
            zip_with(decoded, tags, lambda segment, tag: concat_ws("", segment, tag)),
            "",
        )

    return let(
        spans,
        lambda bound_spans: when(
            size(bound_spans) > 0, let(merge_spans(bound_spans), replace_with_tags)
        ).otherwise(text),
    )


def redact_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Redact ``text`` independently in each row of ``docs``, updating ``n_chars`` if present.

    Rows with null, empty or PII-free text are unchanged. All other columns are preserved, regardless of name.
    """
    redacted_text = redact_spans(col("text"), classifier.spans(col("text")))
    rows = docs.select(struct("*").alias("row"), redacted_text.alias("clean"))
    return rows.select(
        with_text(col("row"), col("clean"), docs.columns).alias("row")
    ).select("row.*")
