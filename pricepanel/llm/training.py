"""Shared classifier training utilities: labelled text selection and logistic regression on small feature sets."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from pricepanel.llm.documents import text_or_empty
from pricepanel.storage.scratch import materialize, materialize_with_counts

_MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a narrow DataFrame if ``row_count`` is small enough, to avoid shuffling the large side of a join."""
    return broadcast(df) if row_count <= _MAX_BROADCAST_ROWS else df


def _get_valid_labels(labels: DataFrame) -> DataFrame:
    return (
        labels.select("doc_id", col("label").cast("int"))
        .filter(col("label").isin(0, 1))
        .dropna()
        .distinct()
    )


def get_labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the full ``text`` and ``label`` of every document whose ``doc_id`` is labelled 0 or 1."""
    valid_labels, counts = materialize_with_counts(
        _get_valid_labels(labels), "labels", labels=lit(True)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts.join(
        broadcast_if_small(valid_labels, counts["labels"]), "doc_id"
    ).drop("doc_id")


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Draw a stratified sample of full texts, with at most ``max_documents`` ids and ``max_bytes`` of text per label.

    ``labels`` has ``doc_id`` and ``label`` columns; rows with a null id or a label other than 0 or 1 are ignored.
    Returns ``text``, ``label`` and a ``weight`` that restores the class proportions. Ids are sampled by hash, so the
    result is deterministic. Only the sampled ids are broadcast, and no text is shuffled.
    """
    valid_labels = _get_valid_labels(labels)
    sort_keys = xxhash64("doc_id"), col("doc_id")
    candidates = reduce(
        DataFrame.union,
        (
            valid_labels.filter(col("label") == label)
            .orderBy(*sort_keys)
            .limit(max_documents)
            for label in (0, 1)
        ),
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    sizes = (
        texts.join(broadcast(candidates), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.sum(octet_length("text") + 1).alias("bytes"), sort_keys[0].alias("draw"))
        .filter(col("bytes") <= max_bytes)
    )
    ids = sizes.toArrow().to_pandas().sort_values(["draw", "doc_id"])
    ids = ids[ids.groupby("label")["bytes"].cumsum() <= max_bytes]
    class_counts = ids["label"].map(
        dict(valid_labels.groupBy("label").count().collect())
    )
    ids = ids[["doc_id", "label"]].assign(
        weight=class_counts / ids["label"].map(ids["label"].value_counts())
    )
    sampled_ids = docs.sparkSession.createDataFrame(
        pa.Table.from_pandas(ids, preserve_index=False)
    )
    return materialize(
        texts.join(broadcast(sampled_ids), "doc_id").drop("doc_id"), "labelled-sample"
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def smooth_labels(labels: np.ndarray, counts: np.ndarray | int = 1) -> np.ndarray:
    """Return Platt scaling targets, which cap the confidence for a class with n examples at (n + 1) / (n + 2).

    ``counts`` is the number of examples each label represents.
    """
    positives = np.sum(counts * labels)
    negatives = np.sum(counts * (1 - labels))
    return np.where(labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    prior: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """Fit logistic regression coefficients to ``targets`` in [0, 1], with a ``ridge`` penalty centred on ``prior``."""

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        return weights @ (
            np.logaddexp(0, logits) - targets * logits
        ) + ridge / 2 * np.sum((coefficients - prior) ** 2)

    fitted = prior.astype(float)
    for _ in range(100):
        probs = sigmoid(features @ fitted)
        gradient = features.T @ (weights * (probs - targets)) + ridge * (fitted - prior)
        hessian = (
            features.T * (weights * probs * (1 - probs))
        ) @ features + ridge * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(fitted)
        while loss(fitted - step) > current_loss:
            step /= 2
        fitted -= step
        if np.abs(step).max() < 1e-9:
            break
    return fitted
