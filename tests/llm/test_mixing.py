"""Test source mixing against iterative target redistribution and sequential block allocation."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from pricepanel.llm import queries
from pricepanel.llm.mixing import (
    apportion,
    round_robin_weights,
    weights_by_name,
    plan_mix,
)
from tests.llm.corpora import (
    frame,
    sort_rows,
    prose,
    read_rows,
    with_conflicting_columns,
)


def make_source_docs(spark, rows):
    return with_conflicting_columns(
        frame(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())
    )


def reference_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[rank % 3] for rank, name in enumerate(names)}
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        if not (
            over_cap := [name for name in weights if shares[name] > 3 * sizes[name]]
        ):
            return sizes, shares | capped
        for name in over_cap:
            capped[name] = 3 * sizes[name]
            del weights[name]


def assert_meets_targets(usage, rows):
    sizes, targets = reference_targets(rows)
    assert sort_rows((row.doc_id, row.size, row.source) for row in usage) == sort_rows(
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in rows
    )
    sampled_words = Counter()
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 3 * row.size
        assert (
            row.size == 0
            or abs(row.taken / row.size - row.target / row.source_size) <= 1
        )
        sampled_words[row.source] += row.taken
    assert dict(sampled_words) == pytest.approx(targets, rel=0.005, abs=1)


def make_edge_case_corpus():
    rng = random.Random(5)
    sources = ["hot"] * 60 + [
        "Z",
        "a",
        "é",
        "é",
        "\U0001f600",
        "\uffff",
        "",
        None,
        None,
    ] * 3
    rows = [
        (doc_id, prose(rng, rng.randrange(300)), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (200, None, "hot"),
        (201, " \n", "blank"),
        (202, "a\xa0b\x0bc", "A"),
        (203, prose(rng, 90_000), "long"),
    ]
    return [*rows, rows[0], (1, "another text", "a"), (None, "no id at all", None)]


@pytest.mark.parametrize(
    "targets", [[53, 24, 23], [1, 1, 1, 1], [1000, 0, 1, 2, 3, 40.5] + [7] * 20]
)
def test_quotas_match_highest_quotient_apportionment(spark, targets):
    allocated, quotas = Counter(), {}
    for block in range(103):
        rank = max(
            range(len(targets)),
            key=lambda rank: (targets[rank] / (2 * allocated[rank] + 1), -rank),
        )
        quotas.setdefault((block // 7, rank), [allocated[rank], 0])[1] += 1
        allocated[rank] += 1
    targets_df = frame(
        spark, list(enumerate(targets)), source_rank=pa.int32(), target=pa.float64()
    )
    assert sorted(apportion(targets_df, 103, 7).collect()) == sorted(
        (*key, *quota) for key, quota in quotas.items()
    )


def test_edge_cases_meet_targets_regardless_of_partitioning(spark, session_settings):
    rows = make_edge_case_corpus()
    usage = (
        plan_mix(make_source_docs(spark, rows), round_robin_weights(5, 2, 1))
        .usage()
        .collect()
    )
    assert_meets_targets(usage, rows)
    session_settings({"spark.sql.shuffle.partitions": "13"})
    for seed, should_match in (0, True), (1, False):
        rerun = (
            plan_mix(
                make_source_docs(spark, rows[::-1]),
                round_robin_weights(5, 2, 1),
                seed=seed,
            )
            .usage()
            .collect()
        )
        assert (sort_rows(rerun) == sort_rows(usage)) == should_match


def test_shards_match_quotas_and_source_text(spark):
    rows = make_edge_case_corpus()
    docs = make_source_docs(spark, rows)
    mix = plan_mix(
        docs,
        weights_by_name({"hot": 6, "long": 13, None: 0.5}),
        share=0.6,
        block_words=50,
        shard_words=10_000,
    )
    chunks = mix.texts(docs).collect()
    words = {(doc_id, source): (text or "").split() for doc_id, text, source in rows}
    word_counts = Counter()
    for chunk in chunks:
        assert (
            chunk.text.split()
            == words[chunk.doc_id, chunk.source][chunk.first_word :][: chunk.words]
        )
        assert (chunk.key, chunk.size) == ("key", "size")
        word_counts[chunk.shard, chunk.source] += chunk.words
    quotas = mix.quotas.join(mix.sources, "source_rank").collect()
    assert word_counts == {
        (quota.shard, quota.source): 50 * quota.blocks for quota in quotas
    }
    assert sum(size for (shard, _), size in word_counts.items() if shard == 0) == 10_000
    assert {chunk.repeat for chunk in chunks if chunk.source == "hot"} >= {0, 1}


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "a")]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    docs = make_source_docs(spark, rows)
    mix = plan_mix(docs, round_robin_weights(5, 2, 1))
    assert [(row.target, row.taken) for row in mix.usage().collect()] == [(0, 0)] * len(
        rows
    )
    assert mix.texts(docs).count() == 0


def test_report_meets_targets_on_sample_data(spark, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text", "source")
    assert_meets_targets(queries.source_mix(spark, sample_dir).collect(), rows)
