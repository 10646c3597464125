"""Test the suffix-array search against a brute-force reference implementation."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pricepanel.llm import queries, queries_sql
from pricepanel.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    build_suffix_array,
)
from pricepanel.storage import scratch
from tests.llm.corpora import (
    assert_equals_sql,
    documents,
    frame,
    sort_rows,
    prose,
    with_conflicting_columns,
)


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def reference_search(text, items, window):
    words = split_words(text)
    matched_positions = set()
    matches = []
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in items
    ):
        candidates = []
        for doc_start, item_start in (
            (i, j)
            for j in range(len(item_words))
            for i in range(len(words))
            if words[i] == item_words[j]
        ):
            length = 0
            while item_start + length < len(item_words) and words[
                doc_start + length : doc_start + length + 1
            ] == [item_words[item_start + length]]:
                length += 1
            if length >= min(window, len(item_words)):
                matched_positions.update(range(doc_start, doc_start + length))
                candidates.append((-length, doc_start, item_start))
        if candidates:
            length, doc_start, item_start = min(candidates)
            matches.append(
                (
                    None if item_id is None else str(item_id),
                    -length,
                    doc_start,
                    item_start,
                )
            )
    return len(words), sorted(matched_positions), sort_rows(matches)


def benchmark(spark, items):
    return with_conflicting_columns(
        frame(spark, items, item_id=pa.int64(), text=pa.string())
    )


def make_edge_case_corpus():
    rng = random.Random(3)
    items = [(item_id, prose(rng, 25)) for item_id in (2, 10, 11)]
    items += [
        (4, "Short, odd ITEM"),
        (5, None),
        (6, "?!"),
        (7, "la " * 30),
        (None, "no id here"),
        items[0],
    ]
    items += [(8, " ".join(rng.choices("xy", k=40)))]
    first_words = items[0][1].split()
    second_words = items[1][1].split()
    texts = [" ".join(first_words[3 : 3 + size]) for size in (9, 10, 11)] + [
        " ".join(second_words[:5]),
        " ".join(second_words[5:12]),
    ]
    texts += [
        "--".join(first_words) + " " + prose(rng, 9) + "\n" + " ".join(second_words),
        " ".join(first_words).upper(),
        None,
        "",
        "...",
    ]
    texts += [
        "a short odd item.",
        "short odd",
        "shortodd item",
        "la " * 9,
        "la " * 70,
        "No_ID_here",
    ]
    texts += [" ".join(rng.choices("xy", k=60)) for _ in range(20)] + [
        prose(rng, 60) for _ in range(20)
    ]
    return [*enumerate(texts), (1, texts[1]), (None, texts[2])], items


@pytest.mark.parametrize(
    ("window", "block_bytes"),
    [(10, 2**20), (10, 300), (3, 2**20), (1, 2**20), (20, 2**20)],
)
def test_spans_and_longest_matches_are_exact(spark, window, block_bytes):
    rows, items = make_edge_case_corpus()
    result = find_contamination(
        documents(spark, rows), benchmark(spark, items), window, block_bytes
    )
    actual = [
        (
            doc_id,
            word_count,
            [position for span in spans for position in range(*span)],
            sort_rows(matches),
        )
        for doc_id, word_count, spans, matches in result.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, *reference_search(text, items, window)) for doc_id, text in rows
    )


@pytest.mark.parametrize("block_bytes", [2**20, 300])
def test_drops_only_contaminated_rows(spark, block_bytes):
    rows, items = make_edge_case_corpus()
    docs = documents(spark, rows)
    filtered_docs = drop_contaminated(
        docs, benchmark(spark, items), block_bytes=block_bytes
    )
    assert filtered_docs.dtypes == docs.dtypes
    expected = [
        (doc_id, text, "spans")
        for doc_id, text in rows
        if not reference_search(text, items, 10)[1]
    ]
    assert sort_rows(
        filtered_docs.select("doc_id", "text", "spans").collect()
    ) == sort_rows(expected)


def test_finds_contamination_at_end_of_long_document(spark):
    rng = random.Random(4)
    benchmark_text = prose(rng, 12)
    docs = documents(
        spark, [(1, f"{prose(rng, 500_000)} {benchmark_text}"), (2, "short")]
    )
    actual = (
        find_contamination(docs, benchmark(spark, [(9, benchmark_text)]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.matches for row in actual] == [[("9", 12, 500_000, 0)], []]


def test_finds_overlapping_repeats_with_large_vocabulary(spark):
    rng = random.Random(5)
    items = [(i, " ".join(rng.choices("xy", k=i))) for i in range(30)]
    rows = [(i, " ".join(rng.choices("xxxxyyyyz", k=i))) for i in range(80)]
    unrelated_item = 99, " ".join(f"w{i}" for i in range(70_000))
    result = find_contamination(
        documents(spark, rows), benchmark(spark, [*items, unrelated_item]), window=6
    )
    for (_, text), (_, word_count, spans, matches) in zip(
        rows, result.orderBy("doc_id").collect(), strict=True
    ):
        actual = (
            word_count,
            [position for span in spans for position in range(*span)],
            sort_rows(matches),
        )
        assert actual == reference_search(text, items, 6)


def test_multi_block_search_does_not_materialize_document_text(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: tmp_path.as_uri())
    rng = random.Random(6)
    items = [(i, prose(rng, 30)) for i in range(3)]
    rows = [(i, f"{prose(rng, 50_000)} {text}") for i, text in items]
    actual = find_contamination(
        documents(spark, rows), benchmark(spark, items), block_bytes=1
    ).collect()
    assert sorted(row.matches for row in actual) == [
        [(str(i), 30, 50_000, 0)] for i in range(3)
    ]
    assert (
        0
        < sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
        < len(rows[0][1]) / 10
    )


def test_empty_tables(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).count()
        == 0
    )
    assert find_contamination(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    ).collect() == [(1, 2, [], [])]


@given(st.lists(st.sampled_from([0, 1, 1, 1, 2, 100_000]), max_size=60))
def test_suffixes_are_sorted_up_to_sentinel(ids):
    ids = [*ids, 0]
    suffix_array = build_suffix_array(np.array(ids, np.int32)).tolist()
    suffixes = [ids[start : ids.index(0, start)] for start in suffix_array]
    assert suffixes == sorted(suffixes)
    assert sorted(suffix_array) == [
        position for position, word_id in enumerate(ids) if word_id
    ]


def test_benchmark_overlap_matches_sql_on_sample_data(spark, sample_dir):
    assert_equals_sql(
        queries.benchmark_overlap(spark, sample_dir),
        queries_sql.BENCHMARK_OVERLAP,
        sample_dir,
    )
