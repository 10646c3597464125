"""Test suffix-sort substring deduplication against brute-force sliding-window counts."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pricepanel.llm import queries
from pricepanel.llm.repeats import remove_repeats
from pricepanel.llm.suffix_sort import SuffixOrder, multikey_quicksort
from tests.llm.corpora import documents, sort_rows, prose, read_rows


def reference_remove_repeats(rows, length):
    texts = list({(doc_id, (text or "").encode()) for doc_id, text in rows})
    windows = [
        [hash(text[i : i + length]) for i in range(len(text) - length + 1)]
        for _, text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, text), doc_windows in zip(texts, windows):
        spans = []
        for start in (
            start for start, window in enumerate(doc_windows) if counts[window] > 1
        ):
            span_start = spans.pop()[0] if spans and spans[-1][1] >= start else start
            spans.append((span_start, start + length))
        offsets = [0, *(offset for span in spans for offset in span), len(text)]
        yield doc_id, len(text), spans, b"".join(
            text[a:b] for a, b in zip(offsets[::2], offsets[1::2])
        )


def reference_shared_positions(rows, length):
    """Yield each document's word positions covered by a ``length``-word window shared with another document."""
    windows, docs_by_window = {}, defaultdict(set)
    for document in {(doc_id, (text or "").encode()) for doc_id, text in rows}:
        words = document[1].split()
        windows[document] = [
            b" ".join(words[i : i + length]) for i in range(len(words) - length + 1)
        ]
        for window in windows[document]:
            docs_by_window[window].add(document)
    for (doc_id, _), doc_windows in windows.items():
        starts = [
            start
            for start, window in enumerate(doc_windows)
            if len(docs_by_window[window]) > 1
        ]
        yield doc_id, sorted({start + i for start in starts for i in range(length)})


def make_edge_case_texts(rng, length):
    def make_text(size):
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=size))

    source = make_text(12 * length)
    common = make_text(2 * length)
    duplicate = prose(rng, length)
    texts = [
        source,
        *[duplicate] * 40,
        *(
            make_text(rng.randrange(length)) + common + make_text(length)
            for _ in range(60)
        ),
    ]
    for size in [length - 1, length, length + 1] * 8:
        passage = make_text(size)
        texts += [
            f"{make_text(rng.randrange(length))}<{passage}>",
            f"[{passage}]{make_text(rng.randrange(length))}",
        ]
    for _ in range(25):
        start = rng.randrange(len(source))
        texts.append(
            make_text(rng.randrange(9))
            + source[start : start + rng.randrange(2 * length)]
            + make_text(5)
        )
    repeat = make_text(length)
    cross_doc = make_text(length)
    texts += [
        repeat + "|" + repeat,
        cross_doc,
        make_text(length) + cross_doc[:9],
        cross_doc[9:] + make_text(length),
    ]
    texts += [
        "x" * length,
        "y" * (length + 1),
        "ha " * length,
        "ha " * (length // 3),
        "\0" * 3 * length,
        None,
        "",
    ]
    texts += [
        make_text(period) * (2 * length // period + 1)
        for period in (2, 7, length // 2, length - 1)
    ]
    return texts + ["".join(rng.choices("01", k=3 * length)) for _ in range(8)]


@pytest.mark.parametrize(
    ("length", "bucket_runs"), [(400, 30_000), (400, 5), (16, 5), (51, 40)]
)
def test_removal_matches_reference_regardless_of_bucket_size(
    spark, length, bucket_runs
):
    rng = random.Random(length + bucket_runs)
    texts = make_edge_case_texts(rng, length)
    unshared = prose(rng, 200)
    rows = [
        *enumerate(texts),
        (-1, unshared),
        (-1, unshared),
        (0, prose(rng, 99)),
        (None, texts[0][: length + 3]),
    ]
    result = remove_repeats(documents(spark, rows), length, bucket_runs).collect()
    actual = [
        (doc_id, size, list(map(tuple, spans)), deduped)
        for doc_id, size, spans, deduped in result
    ]
    assert sort_rows(actual) == sort_rows(reference_remove_repeats(rows, length))


def test_removes_repeats_from_long_texts(spark):
    long_text = prose(random.Random(2), 500_000)
    rows = [(1, long_text), (2, "é" * 400_000), (3, "<" + long_text[-900_000:] + ">")]
    deduped = dict(
        remove_repeats(documents(spark, rows)).select("doc_id", "kept").collect()
    )
    assert deduped == {1: long_text[:-900_000].encode(), 2: b"", 3: b"<>"}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_input_has_no_repeats(spark, rows):
    assert sort_rows(remove_repeats(documents(spark, rows)).collect()) == [
        (i, 0, [], b"") for i, _ in rows
    ]


@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(0, 149), st.sampled_from([0, 1, 255])),
        max_size=40,
    )
)
def test_quicksort_ranks_match_builtin_sort(mutations):
    strings = [
        (group, (bytes(offset) + bytes([byte]) + bytes(200))[: 70 + 40 * group])
        for group, offset, byte in mutations
    ]
    lengths = np.array([len(string) for _, string in strings], np.int64)
    groups = np.array([group for group, _ in strings], np.int64)
    ranks = multikey_quicksort(
        b"".join(string for _, string in strings),
        np.cumsum(lengths) - lengths,
        lengths,
        groups,
    )
    assert ranks.tolist() == [sorted(strings).index(string) for string in strings]


def test_rejects_repeat_length_below_minimum():
    with pytest.raises(ValueError, match="at least 16"):
        SuffixOrder(15)


@pytest.mark.parametrize("length", [51, 16])
def test_shared_passages_match_reference(spark, length):
    rng = random.Random(length)

    def to_words(letters):
        return letters and "".join(
            word + rng.choice([" ", "\n", "\t\r\n"])
            for word in letters.replace(" ", "é")
        )

    periodic = [
        "p" * 5 * length,
        "P" + "p" * length,
        "qrs" * 3 * length,
        ("rsq" * length)[:length],
        "u" * 4 * length,
    ]
    texts = [*map(to_words, make_edge_case_texts(rng, length) + periodic)]
    unshared = prose(rng, 200)
    rows = [
        *enumerate(texts),
        (-1, unshared),
        (-1, unshared),
        (0, texts[0] + "end"),
        (None, texts[0][: 5 * length]),
    ]
    result = remove_repeats(documents(spark, rows), shared_words=length).collect()
    actual = [
        (row.doc_id, [position for span in row.shared for position in range(*span)])
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(reference_shared_positions(rows, length))


def test_detects_long_shared_passages(spark):
    words = prose(random.Random(3), 200_000).split()
    rows = [
        (1, " ".join(words)),
        (2, "\n".join(["<", *words[50_000:], ">"])),
        (3, "ha " * 300_000),
        (4, "ha\t" * 51),
    ]
    shared = dict(
        remove_repeats(documents(spark, rows), shared_words=51)
        .select("doc_id", "shared")
        .collect()
    )
    assert shared == {
        1: [(50_000, 200_000)],
        2: [(1, 150_001)],
        3: [(0, 300_000)],
        4: [(0, 51)],
    }


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, " \n")]])
def test_corpus_without_words_has_no_shared_passages(spark, rows):
    result = remove_repeats(documents(spark, rows), shared_words=51).select(
        "doc_id", "shared"
    )
    assert sort_rows(result.collect()) == [(i, []) for i, _ in rows]


def test_report_includes_shared_passages_below_removal_threshold(spark, tmp_path):
    over, under, intra_doc = (
        " ".join(f"{letter}{i}" for i in range(n))
        for letter, n in zip("abc", (51, 50, 51))
    )
    texts = [
        f"one {over} two",
        f"three {over}",
        f"four {under} five",
        f"six {under} seven",
        f"{intra_doc} and {intra_doc}",
    ]
    documents(spark, [*enumerate(texts)]).select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report = queries.repeated_passages(spark, str(tmp_path)).orderBy("doc_id")
    actual = report.select("n_removed", "n_shared_words", "shares_passage").collect()
    assert actual == [(0, 51, True)] * 2 + [(0, 0, False)] * 3


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    shared = {
        doc_id: (len(positions), bool(positions))
        for doc_id, positions in reference_shared_positions(rows, 51)
    }
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
            *shared[doc_id],
        )
        for doc_id, size, spans, deduped in reference_remove_repeats(rows, 400)
    ]
    assert sort_rows(
        queries.repeated_passages(spark, sample_dir).collect()
    ) == sort_rows(expected)
