"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit, xxhash64

from pricepanel.llm import queries
from pricepanel.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    simhash,
    spanning_forest,
)
from tests.llm.corpora import documents, sort_rows, prose, read_rows


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def reference_components(points, max_distance):
    points = np.array(sorted(set(points)), np.uint64)
    roots = {}
    for root in points.tolist():
        stack = [root]
        while stack:
            if (point := stack.pop()) not in roots:
                roots[point] = root
                stack += points[
                    np.bitwise_count(points ^ np.uint64(point)) <= max_distance
                ].tolist()
    return roots


def reference_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    roots = reference_components([value for _, value in fingerprints], 2)
    min_doc_ids = {}
    for doc_id, value in sorted(pair for pair in fingerprints if pair[0] is not None):
        min_doc_ids.setdefault(roots[value], doc_id)
    return [
        (doc_id, value, min_doc_ids.get(roots[value])) for doc_id, value in fingerprints
    ]


def make_edge_case_corpus():
    rng, texts = random.Random(1), []
    for _ in range(6):
        words = prose(rng, 600).split()
        for _ in range(30):
            words[rng.randrange(len(words))] = prose(rng, 1)
            texts.append(" ".join(words))
    texts += [prose(rng, 30) for _ in range(100)] + ["the same short text"] * 150
    texts += [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "ÉÉ two",
        "éé two",
        "a\xa0b\x0bc\x1cd",
        prose(rng, 40_000),
    ]
    return [
        *enumerate(texts),
        (0, texts[0]),
        (5, "another text under a used id"),
        (None, texts[1]),
        (None, "no id"),
    ]


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 9])
def test_spanning_forest_matches_reference_for_dense_and_sparse_points(max_distance):
    rng = random.Random(max_distance)
    points = {rng.getrandbits(64) for _ in range(1500)} | {0, 2**64 - 1}
    for centre, count, max_flips in [
        (point, 2, 3) for point in sorted(points)[:500]
    ] + [(12345, 1500, 4)]:
        points |= {
            centre
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, max_flips)))
            for _ in range(count)
        }
    actual = dict(
        spanning_forest(np.array(sorted(points), np.uint64), max_distance).T.tolist()
    )
    assert actual == {
        point: root
        for point, root in reference_components(points, max_distance).items()
        if point != root
    }


def test_groups_are_merged_across_small_overlapping_shards(spark):
    rows = make_edge_case_corpus()
    actual = near_duplicate_groups(documents(spark, rows), shard_size=8).collect()
    expected = reference_groups(rows)
    assert sort_rows(
        (doc_id, value % 2**64, group_id) for doc_id, value, group_id in actual
    ) == sort_rows(expected)
    assert (
        len({value for _, value, _ in expected})
        > len({group_id for *_, group_id in expected}) + 20
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    rows = make_edge_case_corpus()
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    roots = reference_components([reference_fingerprint(text) for _, text in rows], 2)
    expected = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        expected.setdefault(roots[reference_fingerprint(text)], (doc_id, text, "key"))
    assert sort_rows(deduped_df.select("doc_id", "text", "key").collect()) == sort_rows(
        expected.values()
    )


def test_single_shingle_matches_spark_xxhash64(spark):
    assert (
        spark.range(1)
        .select(simhash(lit("Über  ALL")) == xxhash64(lit("Über all")))
        .first()[0]
    )


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    expected = reference_groups(read_rows(sample_dir, "documents", "doc_id", "text"))
    actual = queries.simhash_groups(spark, sample_dir).collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, f"{value:016x}", group_id) for doc_id, value, group_id in expected
    )
