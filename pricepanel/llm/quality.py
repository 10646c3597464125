"""Score document quality with random-indexing word vectors and a small neural network.

Each word has a sparse random index vector derived from its hash. Its word vector is the sum of its neighbours' index
vectors across the corpus, so words in similar contexts get similar vectors. Punctuation runs also count as words.
Each document's word vectors are pooled and passed to a network with one hidden layer. The resulting logits are
converted to probabilities using temperature scaling, fitted on held-out examples.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from pricepanel.llm import batches
from pricepanel.llm.training import (
    fit_logistic,
    labelled_sample,
    sigmoid,
    smooth_labels,
)

TOKEN_BYTE_CLASSES = batches.build_byte_class_table(rb"[0-9A-Za-z\x80-\xff]", rb"[!-~]")
_INDEX_SIGNS = 1, -1, 1, -1
_MATRIX_PARTS = 256
_CALIBRATION_FOLDS = 5


def _hashes_to_slots(hashes: np.ndarray, num_slots: int) -> np.ndarray:
    return (hashes >> np.uint64(40)).astype(np.int64) % num_slots


def _accumulate_context_vectors(sums: np.ndarray, words: batches.Words) -> None:
    """Add the index vectors of each word's left and right neighbours to its row of ``sums``, in place."""
    num_slots, vector_size = sums.shape
    hashes = words.hashes()
    has_previous = np.ones(len(hashes) + 1, bool)
    has_previous[words.offsets] = False
    right_indices = np.flatnonzero(has_previous)
    for word_indices, context_indices in (right_indices - 1, right_indices), (
        right_indices,
        right_indices - 1,
    ):
        row_offsets = _hashes_to_slots(hashes[word_indices], num_slots) * vector_size
        context_hashes = hashes[context_indices].view(np.int64)
        for i, sign in enumerate(_INDEX_SIGNS):
            np.add.at(
                sums.reshape(-1),
                row_offsets + ((context_hashes >> 10 * i & 1023) * vector_size >> 10),
                np.int32(sign),
            )


def train_word_vectors(
    docs: DataFrame, num_slots: int = 2**15, vector_size: int = 64
) -> np.ndarray:
    """Train L2-normalised word vectors on ``docs``. Words are hashed into ``num_slots`` rows to fix the matrix size.

    Each task accumulates a local matrix, which is split into blocks that are then summed across tasks in parallel.
    """
    if num_slots % _MATRIX_PARTS:
        raise ValueError(f"The slots must be a multiple of {_MATRIX_PARTS}")

    def compute_partial_sums(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_slots, vector_size), np.int32)
        for batch in record_batches:
            for _, shard in batches.shards(batch["text"]):
                _accumulate_context_vectors(sums, shard.words(TOKEN_BYTE_CLASSES))
        blocks = [block.tobytes() for block in np.split(sums, _MATRIX_PARTS)]
        yield pa.record_batch({"part": np.arange(_MATRIX_PARTS), "sums": blocks})

    def merge_partial_sums(
        key: tuple[pa.Scalar, ...], record_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = sum(
            np.frombuffer(block.as_py(), np.int32).astype(np.int64)
            for batch in record_batches
            for block in batch["sums"]
        )
        yield pa.record_batch(
            {"part": [key[0].as_py()], "sums": [sums.astype(np.float32).tobytes()]}
        )

    schema = "part long, sums binary"
    block_sums = (
        docs.select("text")
        .mapInArrow(compute_partial_sums, schema)
        .groupBy("part")
        .applyInArrow(merge_partial_sums, schema)
    )
    vectors = np.zeros((num_slots, vector_size), np.float32)
    for block_index, sums in block_sums.collect():
        vectors.reshape(_MATRIX_PARTS, -1)[block_index] = np.frombuffer(
            sums, np.float32
        )
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def compute_pooled_features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return one row per text: its mean word vector, followed by four length and lexical diversity features."""
    features = np.zeros((len(texts), vectors.shape[1] + 4))
    for row_slice, shard in batches.shards(texts):
        words = shard.words(TOKEN_BYTE_CLASSES)
        for row, slots in zip(
            features[row_slice],
            np.split(
                _hashes_to_slots(words.hashes(), len(vectors)), words.offsets[1:-1]
            ),
        ):
            if num_words := len(slots):
                unique_slots, counts = np.unique(slots, return_counts=True)
                row[:-4] = (counts / num_words).astype(np.float32) @ vectors[
                    unique_slots
                ]
                adjacent_repeats = np.count_nonzero(slots[1:] == slots[:-1])
                row[-4:] = (
                    np.log(num_words),
                    np.log(len(unique_slots) / num_words),
                    adjacent_repeats / num_words,
                    np.sqrt(counts @ counts) / num_words,
                )
    return features


class Network(NamedTuple):
    """Feed-forward network with one ReLU hidden layer."""

    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def hidden(self, features: np.ndarray) -> np.ndarray:
        """Return the hidden layer activations."""
        return np.maximum(features @ self.hidden_weights + self.hidden_bias, 0)

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1."""
        return self.hidden(features) @ self.output_weights + self.output_bias

    def gradient(
        self, features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
    ) -> "Network":
        """Return the gradient of the weighted cross-entropy loss with respect to each parameter."""
        activations = self.hidden(features)
        output_grad = sample_weights * (
            sigmoid(activations @ self.output_weights + self.output_bias) - labels
        )
        hidden_grad = np.outer(output_grad, self.output_weights) * (activations > 0)
        return Network(
            features.T @ hidden_grad,
            hidden_grad.sum(axis=0),
            activations.T @ output_grad,
            output_grad.sum(keepdims=True),
        )


def train_network(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    hidden_size: int = 32,
    num_steps: int = 300,
    seed: int = 0,
) -> Network:
    """Train on standardised features using Adam with weight decay. The returned network accepts unscaled features."""
    input_size = features.shape[1]
    rng = np.random.default_rng(seed)
    network = Network(
        rng.normal(0, input_size**-0.5, (input_size, hidden_size)),
        np.zeros(hidden_size),
        np.zeros(hidden_size),
        np.zeros(1),
    )
    if not len(labels):
        return network
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 1e-3)
    scaled_features = (features - mean) / std
    weight_decay = 0.5 / len(labels)
    moments = [np.zeros((2, *param.shape)) for param in network]
    for step in range(1, num_steps + 1):
        grads = network.gradient(
            scaled_features, labels, sample_weights / sample_weights.sum()
        )
        for param, grad, decay, (first_moment, second_moment) in zip(
            network, grads, (weight_decay, 0, weight_decay, 0), moments
        ):
            grad += decay * param
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= (
                0.02
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
    raw_weights = network.hidden_weights / std[:, None]
    return network._replace(
        hidden_weights=raw_weights, hidden_bias=network.hidden_bias - mean @ raw_weights
    )


def fit_temperature(
    logits: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> float:
    """Fit the temperature for ``logits`` that maximises the likelihood of ``labels``. Return 1 for empty input."""
    inverse_temperature = fit_logistic(
        logits[:, None], smooth_labels(labels), sample_weights, np.ones(1), ridge=1.0
    )[0]
    return float(1 / np.clip(inverse_temperature, 0.05, 20))


@dataclass(frozen=True)
class QualityModel:
    """Quality classifier consisting of broadcast word vectors, a network and a calibration temperature."""

    vectors: Broadcast
    network: Network
    temperature: float

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is high quality. Null and blank texts use all-zero features."""

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            logits = self.network.logits(
                compute_pooled_features(texts, self.vectors.value)
            )
            return pa.array(sigmoid(logits / self.temperature).round(12))

        return quality(text)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_bytes: int = 2**28,
) -> QualityModel:
    """Train word vectors on all of ``docs``, and the network on documents whose ``label`` is 1 (high quality) or 0.

    The sample is limited to ``max_documents`` and ``max_bytes`` per class, with a fifth held out for temperature
    calibration. Features use only the text, and duplicates count as one example. Rows with a null label or id are
    ignored. With no training examples, every text scores 0.5.
    """
    vectors = docs.sparkSession.sparkContext.broadcast(train_word_vectors(docs))

    @arrow_udf("binary")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in compute_pooled_features(texts, vectors.value)],
            pa.binary(),
        )

    sample = labelled_sample(docs, labels, max_documents, max_bytes)
    examples = sample.select(
        xxhash64("text").alias("digest"),
        "label",
        "weight",
        extract_features("text").alias("features"),
    )
    table = (
        examples.distinct()
        .toArrow()
        .sort_by([("digest", "ascending"), ("label", "ascending")])
    )
    features = np.frombuffer(b"".join(table["features"].to_pylist())).reshape(
        -1, vectors.value.shape[1] + 4
    )
    targets = table["label"].to_numpy()
    sample_weights = table["weight"].to_numpy()
    sample_weights = sample_weights * len(sample_weights) / max(sample_weights.sum(), 1)

    is_held_out = np.arange(len(targets)) % _CALIBRATION_FOLDS == _CALIBRATION_FOLDS - 1
    network = train_network(
        features[~is_held_out], targets[~is_held_out], sample_weights[~is_held_out]
    )
    return QualityModel(
        vectors,
        network,
        fit_temperature(
            network.logits(features[is_held_out]),
            targets[is_held_out],
            sample_weights[is_held_out],
        ),
    )
