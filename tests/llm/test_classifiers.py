"""Test the toxicity and quality classifiers, including held-out accuracy. The insults are made-up words."""

import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from pricepanel.llm import batches, queries, toxicity
from pricepanel.llm.quality import (
    fit_quality,
    fit_temperature,
    train_network,
    train_word_vectors,
)
from pricepanel.llm.toxicity import (
    TEXT_START,
    WORD_BYTES,
    Bigrams,
    Lookup,
    drop_toxic,
    fit_toxicity,
    train_kneser_ney,
    encode_words,
)
from pricepanel.llm.training import labelled_sample, sigmoid
from pricepanel.session import broadcast_value
from tests.llm.corpora import documents, frame, labels, prose, read_rows
from tests.support import assert_same_rows

INSULTS = "blorp", "snarkle", "ZÜNK", "zünk", "grumbo"


def toxic_text(rng, size):
    return " ".join(
        rng.choice(INSULTS) if position % 25 == 3 else prose(rng, 1)
        for position in range(size)
    )


def junk_text(rng, size):
    words = prose(rng, size).split()
    return rng.choice(
        [
            " | ".join(words),
            "!! ".join(words).upper(),
            " ".join(sorted(words[:5] * (size // 5))),
        ]
    )


def make_labelled_corpus(spark, make_minority_text, usual_label):
    """Return documents, training labels and ground truth for 400 texts plus edge cases.

    Every fifth text is in the minority class. The training labels cover the first 300 texts and also include
    duplicate, invalid and unmatched rows.
    """
    rng = random.Random(8)
    rows = [
        (i, (prose if i % 5 else make_minority_text)(rng, rng.randrange(60, 200)))
        for i in range(400)
    ]
    true_labels = {i: usual_label if i % 5 else 1 - usual_label for i in range(400)}
    rows += [
        (400, None),
        (401, ""),
        (402, prose(rng, 150_000)),
        (403, make_minority_text(rng, 20_000)),
        rows[305],
        (None, "no id"),
    ]
    train_labels = [
        *list(true_labels.items())[:300],
        (7, true_labels[7]),
        (None, 1),
        (310, None),
        (311, 7),
        (999, 1),
    ]
    return (
        documents(spark, rows),
        labels(spark, train_labels),
        true_labels | {402: usual_label, 403: 1 - usual_label},
    )


def collect_scores(docs, model):
    scored = docs.select("doc_id", model.score(col("text"))).collect()
    assert len(scored) == docs.count() and all(0 <= score <= 1 for _, score in scored)
    assert len(set(scored)) == len(dict(scored))
    return dict(scored)


def test_drops_only_toxic_documents(spark):
    docs, train_labels, true_labels = make_labelled_corpus(
        spark, toxic_text, usual_label=0
    )
    model = fit_toxicity(docs, train_labels)
    scores = collect_scores(docs, model)
    assert {i: int(scores[i] >= 0.5) for i in true_labels} == true_labels
    assert scores[400] == scores[401] < 0.5
    assert (
        collect_scores(
            documents(spark, [(1, "ba blorpish do snarkled gu grumbos hi")]), model
        )[1]
        > 0.5
    )
    filtered_docs = drop_toxic(docs, model)
    assert filtered_docs.dtypes == docs.dtypes
    assert {row.doc_id for row in filtered_docs.collect()} == {
        i for i in true_labels if not true_labels[i]
    } | {400, 401, None}


def test_toxicity_training_uses_all_labelled_documents(spark):
    rows = [(i, f"w{i // 2}") for i in range(24_000)]
    model = fit_toxicity(
        documents(spark, rows), labels(spark, [(i, 0) for i, _ in rows])
    )
    assert len(model.models.value.bigrams.keys) == 12_000
    assert collect_scores(documents(spark, [(1, "a")]), model)[1] == pytest.approx(
        1 / 24_003
    )


def test_models_too_large_to_broadcast_give_the_same_scores(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_BLOCK_BYTES", 2**17)
    docs, train_labels, _ = make_labelled_corpus(spark, toxic_text, usual_label=0)
    broadcast_model = fit_toxicity(docs, train_labels)
    stored_model = fit_toxicity(docs, train_labels, max_broadcast_entries=10)
    expected = docs.select("doc_id", broadcast_model.score(col("text")))
    assert_same_rows(stored_model.scored(docs).select("row.doc_id", "score"), expected)
    assert (
        stored_model.scored(documents(spark, [(1, None)])).first().score
        == collect_scores(docs, broadcast_model)[400]
    )
    with pytest.raises(ValueError, match="too large"):
        stored_model.score(col("text"))


def test_training_limits_broadcast_and_collect_sizes(spark, monkeypatch):
    def spy_broadcast(df):
        row_counts.append(df.count())
        return original_broadcast(df)

    def spy_lookup_of(entries, absent):
        row_counts.append(len(entries))
        return original_lookup_of(entries, absent)

    rows = [
        (i, " ".join(f"the w{i // 2}x{n}" for n in range(150)) + " blorp" * (i < 10))
        for i in range(40)
    ]
    docs = documents(spark, rows)
    train_labels = labels(spark, [(i, int(i < 10)) for i, _ in rows])
    expected = fit_toxicity(docs, train_labels)
    row_counts = []
    original_broadcast = broadcast
    original_lookup_of = Lookup.of
    original_settings = spark.conf.getAll
    with monkeypatch.context() as patch:
        patch.setattr(toxicity, "_BROADCAST_WORDS", 100, raising=False)
        # Deserializing a broadcast in this process gives its classes' methods their own copy of the module globals.
        patch.setitem(Lookup.collect.__globals__, "_ENTRIES_PER_FETCH", 1000)
        patch.setattr(F, "broadcast", spy_broadcast)
        patch.setattr(Lookup, "of", spy_lookup_of)
        model = fit_toxicity(docs, train_labels)
    assert max(row_counts) < 2000 < len(model.models.value.contexts.keys)
    for lookup, expected_lookup in zip(model.models.value, expected.models.value):
        assert np.array_equal(lookup.keys, expected_lookup.keys) and np.array_equal(
            lookup.rows, expected_lookup.rows
        )
    assert collect_scores(docs, model) == collect_scores(docs, expected)
    assert spark.conf.getAll == original_settings


def test_broadcast_does_not_copy_model_arrays(spark):
    lookup = Lookup(np.arange(1_000_000), np.ones((1_000_001, 2), np.float32))
    tracemalloc.start()
    broadcast_lookup = broadcast_value(spark, lookup)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < lookup.keys.nbytes / 4
    assert all(map(np.array_equal, broadcast_lookup.value, lookup))


def test_quality_classifier_separates_junk_from_prose(spark):
    docs, train_labels, true_labels = make_labelled_corpus(
        spark, junk_text, usual_label=1
    )
    scores = collect_scores(docs, fit_quality(docs, train_labels))
    assert (
        np.mean([(scores[i] >= 0.5) == true_labels[i] for i in range(300, 400)]) >= 0.98
    )
    assert scores[400] == scores[401]


@pytest.mark.parametrize(("fit", "highest"), [(fit_toxicity, 0.49), (fit_quality, 0.5)])
def test_empty_training_set_gives_constant_scores(spark, fit, highest):
    model = fit(documents(spark, []), labels(spark, []))
    scores = collect_scores(documents(spark, [(1, "a b"), (2, None)]), model)
    assert scores[1] == scores[2] <= highest
    assert collect_scores(documents(spark, []), model) == {}


def test_training_without_toxic_labels_drops_no_documents(spark):
    docs = documents(spark, [(1, "a b a b"), (2, "a b c"), (3, None)])
    assert (
        drop_toxic(
            docs, fit_toxicity(docs, labels(spark, [(1, 0), (2, 0), (3, 0)]))
        ).count()
        == 3
    )


def test_language_models_are_normalized_and_agree_on_rare_words(spark):
    rng = random.Random(9)
    rows = [
        ((prose if i % 4 else toxic_text)(rng, 80), int(i % 4 == 0)) for i in range(80)
    ] + [("rarity", 1)]
    models = train_kneser_ney(frame(spark, rows, text=pa.string(), label=pa.int32()))

    def encode_text(text):
        return encode_words(
            batches.to_shard(pa.array([text.lower()])).words(WORD_BYTES).values
        )

    words = np.unique(encode_text(" ".join(text for text, _ in rows) + " unseen"))
    for context in TEXT_START, *encode_text("ba blorp rarity unseen"):
        indices = np.arange(len(words))
        probs = models.probabilities(
            Bigrams(
                indices, np.full(len(words), -1), indices, np.append(words, context)
            )
        )
        assert probs.sum(axis=0) == pytest.approx([1, 1], abs=1e-4)
    rare_probs, insult_probs = probs[
        np.searchsorted(words, encode_text("rarity blorp"))
    ]
    assert (
        rare_probs[1] / rare_probs[0] == pytest.approx(1, abs=0.1)
        and insult_probs[1] / insult_probs[0] > 20
    )


def test_insult_in_non_toxic_context_counts_as_non_toxic(spark):
    rows = (
        [(f"c{i} blorp", 1) for i in range(40)]
        + [(f"c{i} blor", 0) for i in range(400)]
        + [("dear blorp", 0)] * 9
    )
    models = train_kneser_ney(frame(spark, rows, text=pa.string(), label=pa.int32()))
    context, word = encode_words(
        batches.to_shard(pa.array(["dear blorp"])).words(WORD_BYTES).values
    )[:, None]
    assert models.bigrams.get(context << 1 ^ word)[0] == pytest.approx([8, 0], abs=0.5)


def test_lookup_sums_counts_of_colliding_keys(spark):
    lookup = Lookup.collect(
        frame(spark, [(5, 1.0), (5, 2.0), (-6, 4.0)], key=pa.int64(), n=pa.float64()),
        absent=[9],
    )
    assert lookup.get(np.array([-6, 7, 5])).tolist() == [[4], [9], [3]]


def test_words_in_similar_contexts_have_similar_vectors(spark):
    texts = ["the cat sat", "the dog sat", "we ran home", "", None] * 2
    vectors = train_word_vectors(documents(spark, list(enumerate(texts))))
    hashes = batches.to_shard(pa.array(["cat dog ran"])).words(WORD_BYTES).hashes()
    cat, dog, ran = vectors[(hashes >> np.uint64(40)) % np.uint64(len(vectors))]
    assert cat @ dog == pytest.approx(1) and abs(cat @ ran) < 0.5


def test_network_learns_xor():
    features = np.random.default_rng(0).normal(5, 3, (900, 2))
    targets = ((features[:, 0] > 5) ^ (features[:, 1] > 5)).astype(int)
    network = train_network(features[:700], targets[:700], np.ones(700))
    assert np.mean((network.logits(features[700:]) > 0) == targets[700:]) > 0.95


def test_temperature_scaling_calibrates_overconfident_logits():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    targets = (rng.random(20_000) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, targets, np.ones(20_000)) == pytest.approx(
        3, rel=0.05
    )


def test_sample_respects_limits_and_preserves_weighted_class_proportions(spark):
    docs = documents(spark, [(i, "x" * (9 if i < 80 else 99)) for i in range(100)])
    sample = labelled_sample(
        docs,
        labels(spark, [(i, int(i >= 80)) for i in range(100)]),
        max_documents=10,
        max_bytes=450,
    )
    assert sorted(sample.groupBy("label", "weight").count().collect()) == [
        (0, 8.0, 10),
        (1, 5.0, 4),
    ]


@pytest.mark.parametrize(
    ("report", "column", "threshold"),
    [(queries.toxicity_scores, "toxic", 0.5), (queries.quality_scores, "quality", 0.3)],
)
def test_held_out_accuracy_on_sample_data(spark, sample_dir, report, column, threshold):
    large_sample_dir = sample_dir.replace("sf0.01", "sf0.1")
    predictions = {row.doc_id: row for row in report(spark, large_sample_dir).collect()}
    for doc_id, row in predictions.items():
        assert (row.held_out, row.predicted) == (
            zlib.crc32(str(doc_id).encode()) % 5 == 0,
            row.score >= threshold,
        )
    for expected_label in 0, 1:
        class_rows = [
            predictions[i]
            for i, label in read_rows(large_sample_dir, "labels", "doc_id", column)
            if label == expected_label
        ]
        assert (
            np.mean(
                [row.predicted == expected_label for row in class_rows if row.held_out]
            )
            > 0.88
        )
