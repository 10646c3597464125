"""Score toxicity by comparing two Kneser-Ney bigram models, one for toxic and one for non-toxic text.

Toxic text consists mostly of non-toxic words. Independently trained models differ mainly through sampling noise and
class imbalance, which masks the few informative words. The models therefore pool their counts: each class gets its
prior share of an n-gram's pooled count, shifted towards the observed share only as far as there is evidence that the
word is class-specific. A rare word backs off to the counts of all words with the same stem, and a rare stem to the
counts of all labelled text, which are common to both models and do not affect the comparison.

Bigrams are deduplicated per document, in both training and scoring, so repetition does not count as evidence.

Training uses every labelled text, so the models grow with the corpus. They are broadcast if they fit in worker memory.
Larger models stay in Spark tables, and each block of texts fetches the entries it needs with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    exp,
    lit,
    log,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from pricepanel.llm import batches
from pricepanel.llm.training import fit_logistic, get_labelled_texts, smooth_labels
from pricepanel.session import broadcast_value, session_defaults
from pricepanel.storage.scratch import materialize, materialize_with_counts

WORD_BYTES = batches.build_byte_class_table(rb"[0-9a-z\x80-\xff]")
TEXT_START = 0
# About 100 MB in each Python worker.
MAX_BROADCAST_ENTRIES = 6_000_000

# Likelihood-ratio statistic at which a word's observed class counts get a credibility weight of 0.5.
_EVIDENCE = 8.0
# Cap on the effective sample size, since word occurrences are correlated by document, topic and language.
_MOST_WITNESSES = 40
# Mixture weight of the toxic model in a toxic text; the rest of the text follows the non-toxic model.
_TOXIC_SHARE = 0.1
# Pseudo-count of neutral bigrams added to each text's length, so a single word cannot dominate a very short text.
_NEUTRAL_LENGTH = 20
# A stem is a fixed-length byte prefix of a word. Its hash forms the upper bits of the word's code.
_STEM_BYTES, _WORD_BITS = 4, 32
_TASKS_PER_WORD = 8
_SHARD_BYTES, _BLOCK_BYTES = 2**19, 2**22
_BROADCAST_WORDS = 250_000
# Fetching and sorting entries needs several times their size in memory.
_ENTRIES_PER_FETCH = 400_000
# Every training step materializes its result, so its shuffle files can be cleaned up as soon as it finishes.
_SHORT_LIVED_SHUFFLES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Bigrams(NamedTuple):
    """The distinct bigrams of each text in a shard. ``context`` and ``word`` are indices into ``codes``."""

    text: np.ndarray
    context: np.ndarray
    word: np.ndarray
    codes: np.ndarray


def encode_words(words: pa.Array) -> np.ndarray:
    """Encode each word as an int64, with the stem hash in the upper bits and the word hash in the lower bits."""
    stem_hashes = batches.hash_values(pc.binary_slice(words, 0, _STEM_BYTES))
    return (
        stem_hashes << _WORD_BITS | batches.hash_values(words) >> 64 - _WORD_BITS
    ).view(np.int64)


def _extract_bigrams(texts: pa.Array) -> Iterator[tuple[slice, Bigrams]]:
    for rows in batches.slice_by_size(batches.byte_sizes(texts), _SHARD_BYTES):
        words = batches.to_shard(pc.utf8_lower(texts[rows])).words(WORD_BYTES)
        encoded = words.values.dictionary_encode()
        codes = np.append(TEXT_START, encode_words(encoded.dictionary))
        word_idx = np.append(0, encoded.indices.to_numpy() + 1)
        context_idx = word_idx.copy()
        context_idx[words.offsets] = 0
        text_idx = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
        packed = np.sort(
            (text_idx * len(codes) + context_idx[:-1]) * len(codes) + word_idx[1:]
        )
        text_and_context, word_idx = np.divmod(
            packed[np.diff(packed, prepend=-1) != 0], len(codes)
        )
        yield rows, Bigrams(*np.divmod(text_and_context, len(codes)), word_idx, codes)


class Lookup(NamedTuple):
    """A lookup table from sorted 64-bit keys to numeric rows. The last row is the default for missing keys."""

    keys: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, absent: list[float]) -> "Lookup":
        """Build from a key column followed by one value column per default in ``absent``, summing on key collisions."""
        keys, *columns = table.columns
        unique_keys, inverse = np.unique(keys.to_numpy(), return_inverse=True)
        rows = np.tile(np.float32(absent), (len(unique_keys) + 1, 1))
        for sums, column in zip(rows[:-1].T, columns):
            sums[:] = np.bincount(inverse, column.to_numpy())
        return cls(unique_keys, rows)

    @classmethod
    def collect(cls, table: DataFrame, absent: list[float]) -> "Lookup":
        """Like :meth:`of`, for a DataFrame that fits in memory. Collects one range of hashed keys at a time."""
        key = table[0]
        size, min_key, max_key = table.agg(
            F.count("*"), zeroifnull(F.min(key)), zeroifnull(F.max(key))
        ).first()
        keys = np.empty(size, np.int64)
        rows = np.tile(np.float32(absent), (size + 1, 1))
        offset = 0
        num_chunks = size // _ENTRIES_PER_FETCH + 1
        for start, end in pairwise(
            min_key + (max_key + 1 - min_key) * i // num_chunks
            for i in range(num_chunks + 1)
        ):
            chunk = cls.of(table.filter(key.between(start, end - 1)).toArrow(), absent)
            chunk_slice = slice(offset, offset + len(chunk.keys))
            keys[chunk_slice], rows[chunk_slice], offset = (
                chunk.keys,
                chunk.rows[:-1],
                chunk_slice.stop,
            )
        return cls(keys[:offset], rows[: offset + 1])

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the row for each key, or the default row if the key is missing."""
        order = np.argsort(keys)
        indices = np.empty(len(keys), int)
        indices[order] = np.searchsorted(self.keys, keys[order])
        if len(self.keys):
            indices[self.keys.take(indices, mode="clip") != keys] = -1
        return self.rows.take(indices, axis=0)


def _build_lookup_keys(bigrams: Bigrams) -> list[np.ndarray]:
    """Return the lookup keys of ``bigrams`` for each :class:`KneserNey` table."""
    codes = bigrams.codes
    return [
        codes[bigrams.context] << 1 ^ codes[bigrams.word],
        codes,
        codes,
        codes >> _WORD_BITS,
    ]


class KneserNey(NamedTuple):
    """Interpolated Kneser-Ney models of non-toxic and toxic text, with a discount of one pooled count.

    ``P(word | context) = (discounted count + backoff mass * P(word)) / total context count``. ``P(word)`` is computed
    the same way from the word's continuation count (the number of contexts it follows), and backs off to a per-stem
    floor. Singletons are discounted to zero, so they need no entry.
    """

    bigrams: Lookup
    contexts: Lookup
    words: Lookup
    stems: Lookup

    def probabilities(self, bigrams: Bigrams) -> np.ndarray:
        """Return ``P(word | context)`` for each bigram under the non-toxic and toxic models."""
        counts, contexts, words, stems = map(
            Lookup.get, self, _build_lookup_keys(bigrams)
        )
        context = contexts.take(bigrams.context, axis=0)
        return (
            counts + context[:, :2] * (words + stems).take(bigrams.word, axis=0)
        ) / context[:, 2:]

    def log_ratios(self, texts: pa.Array) -> np.ndarray:
        """Return each text's per-bigram log-likelihood ratio of toxic to non-toxic."""
        ratios = np.zeros(len(texts))
        for rows, bigrams in _extract_bigrams(texts):
            non_toxic, toxic = self.probabilities(bigrams).T
            bigram_log_ratios = np.log1p(_TOXIC_SHARE * (toxic / non_toxic - 1))
            num_texts = rows.stop - rows.start
            lengths = np.bincount(bigrams.text, minlength=num_texts) + _NEUTRAL_LENGTH
            ratios[rows] = (
                np.bincount(bigrams.text, bigram_log_ratios, num_texts) / lengths
            )
        return ratios.round(6)


class StoredKneserNey(NamedTuple):
    """A :class:`KneserNey` too large for memory, stored as Spark ``tables`` with their default rows in ``absent``."""

    tables: list[DataFrame]
    absent: list[list[float]]

    def with_log_ratio(self, rows: DataFrame, text: Column) -> DataFrame:
        """Add the log-likelihood ``ratio`` of each ``text``. Results match the in-memory models exactly."""
        absent = self.absent

        def get_block_keys(group_key: tuple, texts: pa.Table) -> pa.Table:
            by_table = zip(
                *(
                    _build_lookup_keys(bigrams)
                    for _, bigrams in _extract_bigrams(texts["text"].combine_chunks())
                )
            )
            keys = [np.sort(pd.unique(np.concatenate(parts))) for parts in by_table]
            table_ids = np.repeat(np.arange(len(keys)), list(map(len, keys)))
            return pa.table(
                {
                    "block": pa.repeat(group_key[0], len(table_ids)),
                    "table": table_ids,
                    "key": np.concatenate(keys),
                }
            )

        def score_block(texts: pa.Table, matched: pa.Table) -> pa.Table:
            parts = (
                matched.filter(pc.equal(matched["table"], i)).drop(["block", "table"])
                for i in range(len(absent))
            )
            ratios = KneserNey(*map(Lookup.of, parts, absent)).log_ratios(
                texts["text"].combine_chunks()
            )
            return pa.table({"place": texts["place"], "ratio": ratios})

        indexed = rows.withColumn("place", monotonically_increasing_id())
        indexed, totals = materialize_with_counts(
            indexed, "texts", bytes=zeroifnull(octet_length(text)) + 8
        )
        block = pmod(xxhash64("place"), lit(totals["bytes"] // _BLOCK_BYTES + 1))
        blocks = indexed.select(
            block.alias("block"), "place", make_valid_utf8(text).alias("text")
        ).groupBy("block")
        tagged = (
            table.withColumn("table", lit(i).cast("long"))
            for i, table in enumerate(self.tables)
        )
        entries = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tagged
        )
        matched = blocks.applyInArrow(
            get_block_keys, "block long, table long, key long"
        ).join(entries, ["key", "table"])
        ratios = blocks.cogroup(matched.groupBy("block")).applyInArrow(
            score_block, "place long, ratio double"
        )
        return indexed.join(ratios, "place").drop("place")


def _count_bigrams(examples: DataFrame) -> DataFrame:
    """Compute the document frequency (``documents``) and ``toxic_share`` of each ``context`` and ``word`` pair."""

    def explode_bigrams(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for block in batches.slice_by_size(
                batches.byte_sizes(batch["text"]), _BLOCK_BYTES
            ):
                texts, labels = batch["text"][block], batch["label"][block].to_numpy()
                shards = [
                    (b.codes[b.context], b.codes[b.word], labels[rows][b.text])
                    for rows, b in _extract_bigrams(texts)
                ]
                context, word, label = map(np.concatenate, zip(*shards))
                order = np.lexsort((context, word))
                yield pa.record_batch(
                    {
                        "context": context[order],
                        "word": word[order],
                        "label": label[order],
                    }
                )

    # Rows compress far better when clustered by word. Each word is salted across only a few tasks to keep runs long.
    return (
        examples.select(make_valid_utf8("text").alias("text"), "label")
        .mapInArrow(explode_bigrams, "context long, word long, label int")
        .withColumn("part", pmod("context", lit(_TASKS_PER_WORD)))
        .repartition("word", "part")
        .groupBy("word", "part", "context")
        .agg(F.count("*").alias("documents"), avg("label").alias("toxic_share"))
        .drop("part")
        .sortWithinPartitions("word")
    )


def _split_count_by_class(count: Column | float, toxic_share: Column | float) -> list:
    """Split a pooled count into its non-toxic and toxic parts."""
    return [count * (1 - toxic_share), count * toxic_share]


def _credibility_weight() -> Column:
    """Return a 0-1 weight for how significantly ``toxic_share`` over ``followed`` contexts differs from ``prior``."""
    shares = zip(
        _split_count_by_class(1, col("toxic_share")),
        _split_count_by_class(1, col("prior")),
    )
    kl_divergence = sum(
        when(share > 0, share * log(share / prior)).otherwise(0.0)
        for share, prior in shares
    )
    effective_sample_size = 1 / (1 / col("followed") + 1 / _MOST_WITNESSES)
    return 1 / (1 + exp(_EVIDENCE / 2 - effective_sample_size * kl_divergence))


def _smoothed_toxic_share() -> Column:
    """Shrink the observed ``toxic_share`` towards ``prior``, using ``trust`` as the credibility weight."""
    return col("prior") + col("trust") * (col("toxic_share") - col("prior"))


def _count_continuations(pairs: DataFrame, base_rate: float) -> DataFrame:
    """Compute each word's continuation count (``followed``), ``toxic_share``, stem ``prior`` and ``trust`` weight."""
    num_contexts = col("followed")
    words = (
        pairs.groupBy("word")
        .agg(F.count("*").alias("followed"), avg("toxic_share").alias("toxic_share"))
        .withColumn("stem", shiftright("word", _WORD_BITS))
    )
    toxic_share = (F.sum(num_contexts * col("toxic_share")) + base_rate) / (
        F.sum(num_contexts) + 1
    )
    stems = words.groupBy("stem").agg(
        F.sum(num_contexts).alias("followed"), toxic_share.alias("toxic_share")
    )
    stems = stems.withColumn("prior", lit(base_rate)).withColumn(
        "trust", _credibility_weight()
    )
    priors = stems.select("stem", _smoothed_toxic_share().alias("prior"))
    return words.join(materialize(priors, "stem-shares"), "stem").withColumn(
        "trust", _credibility_weight()
    )


def _with_credibility(pairs: DataFrame, words: DataFrame, pair_count: int) -> DataFrame:
    """Join each bigram to its word's ``prior`` and credibility weight (``trust``).

    The vocabulary grows with the corpus, so only frequent words are broadcast. They cover most bigrams and all skewed
    join keys. The remaining bigrams go through a sort-merge join.
    """
    is_frequent = col("followed") > pair_count / _BROADCAST_WORDS
    frequent, rare = (
        words.filter(cond).select("word", "prior", "trust")
        for cond in (is_frequent, ~is_frequent)
    )
    remaining = pairs.join(broadcast(frequent), "word", "left_anti")
    return pairs.join(broadcast(frequent), "word").unionByName(
        remaining.join(rare.hint("merge"), "word")
    )


def train_kneser_ney(
    examples: DataFrame, max_entries: int = MAX_BROADCAST_ENTRIES
) -> KneserNey | StoredKneserNey:
    """Count and smooth the bigrams of ``text`` by ``label``. Models exceeding ``max_entries`` stay in Spark tables."""
    pairs, counts = materialize_with_counts(
        _count_bigrams(examples), "bigram-counts", pairs=lit(True)
    )
    base_rate = pairs.agg(
        (zeroifnull(F.sum("toxic_share")) + 0.5) / (F.count("*") + 1)
    ).first()[0]
    words = materialize(_count_continuations(pairs, base_rate), "word-counts")
    doc_freq, num_contexts, prior = map(col, ("documents", "followed", "prior"))

    def sum_by_class(count: Column | float, toxic_share: Column) -> list[Column]:
        # Reserve one pseudo-count at each backoff level for unseen events.
        parts = zip(
            _split_count_by_class(count, toxic_share),
            _split_count_by_class(1, base_rate),
        )
        return [
            zeroifnull(F.sum(class_count)) + pseudo_count
            for class_count, pseudo_count in parts
        ]

    def scale(columns: list[Column], factors: np.ndarray) -> list[Column]:
        return [column * factor for column, factor in zip(columns, factors.tolist())]

    sums = words.agg(
        *sum_by_class(1, _smoothed_toxic_share()),
        *sum_by_class(num_contexts, _smoothed_toxic_share()),
        *sum_by_class(1, prior),
    ).first()
    backoff_mass, total_mass, stem_mass = np.reshape(sums, (3, 2))
    floor = backoff_mass / total_mass / stem_mass
    continuations = words.filter(num_contexts > 1).select(
        "word",
        *scale(
            _split_count_by_class(num_contexts - 1, _smoothed_toxic_share()),
            1 / total_mass,
        ),
    )
    stem_floors = words.select(
        "stem", *scale(_split_count_by_class(1, prior), floor)
    ).distinct()

    weighted_pairs = _with_credibility(pairs, words, counts["pairs"])
    contexts = weighted_pairs.groupBy("context").agg(
        F.max(doc_freq).alias("most"),
        *sum_by_class(1, _smoothed_toxic_share()),
        *sum_by_class(doc_freq, _smoothed_toxic_share()),
    )
    bigram_key = shiftleft("context", 1).bitwiseXOR(col("word"))
    bigrams = weighted_pairs.filter(doc_freq > 1).select(
        bigram_key, *_split_count_by_class(doc_freq - 1, _smoothed_toxic_share())
    )
    model_dfs = (
        bigrams,
        contexts.filter(col("most") > 1).drop("most"),
        continuations,
        stem_floors,
    )
    defaults = [
        [0, 0],
        [1, 1, 1, 1],
        [0, 0],
        list(floor * _split_count_by_class(1, base_rate)),
    ]
    tables, sizes = zip(*map(_store_entries, model_dfs))
    if sum(size["entries"] for size in sizes) > max_entries:
        return StoredKneserNey(list(tables), defaults)
    return KneserNey(*map(Lookup.collect, tables, defaults))


def _store_entries(table: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Materialize a lookup table with single-precision values and count its ``entries``."""
    names = [f"value_{i}" for i in range(1, len(table.columns))]
    entries = table.toDF("key", *names).withColumns(
        {name: col(name).cast("float") for name in names}
    )
    return materialize_with_counts(entries, "model-entries", entries=lit(True))


def _log_ratio(text: Column, models: Broadcast) -> Column:
    @arrow_udf("double")
    def log_likelihood_ratio(texts: pa.Array) -> pa.Array:
        return pa.array(models.value.log_ratios(texts))

    return log_likelihood_ratio(make_valid_utf8(text))


def _with_log_ratio(
    rows: DataFrame, text: Column, models: Broadcast | StoredKneserNey
) -> DataFrame:
    if isinstance(models, StoredKneserNey):
        return models.with_log_ratio(rows, text)
    return rows.withColumn("ratio", _log_ratio(text, models))


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models and the linear calibration that maps their log-likelihood ratio to log-odds.

    :meth:`scored` supports models of any size. The methods that return a column require broadcast models.
    """

    models: Broadcast | StoredKneserNey
    slope: float
    intercept: float

    def log_ratio(self, text: Column) -> Column:
        """Return the full text's per-bigram log-likelihood ratio of toxic to non-toxic, or 0 if it is null or empty."""
        if isinstance(self.models, StoredKneserNey):
            raise ValueError(
                "These models were too large to broadcast; use scored(), or raise max_broadcast_entries"
            )
        return _log_ratio(text, self.models)

    def score(self, text: Column) -> Column:
        """Return the probability that a text is toxic. The score is deterministic and never null."""
        return self._probability(self.log_ratio(text))

    def scored(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``score``, with its columns nested in a ``row`` struct to avoid name collisions."""
        ratios = _with_log_ratio(
            docs.select(struct("*").alias("row")), col("row.text"), self.models
        )
        return ratios.select("row", self._probability(col("ratio")).alias("score"))

    def _probability(self, ratio: Column) -> Column:
        return 1 / (1 + exp(-self.intercept - self.slope * ratio))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> ToxicityModel:
    """Fit a toxicity model on all documents whose ``label`` is 1 (toxic) or 0, using only their text.

    Models exceeding ``max_broadcast_entries`` score with a join, which gives the same results but needs more time and
    disk. Rows with a null label or id are ignored. Unless both classes are present, every text gets the same score,
    which is below 0.5 if there are no toxic examples or no examples at all.
    """
    examples = get_labelled_texts(docs, labels)
    with session_defaults(docs.sparkSession, _SHORT_LIVED_SHUFFLES):
        models = train_kneser_ney(examples, max_broadcast_entries)
    if isinstance(models, KneserNey):
        models = broadcast_value(docs.sparkSession, models)
    # Ratios are averages rounded to six decimals, so the histogram's size is bounded regardless of corpus size.
    histogram = (
        _with_log_ratio(examples, col("text"), models)
        .groupBy("ratio", "label")
        .count()
        .toArrow()
    )
    ratio, label, count = (
        column.to_numpy()
        for column in histogram.sort_by("label").sort_by("ratio").columns
    )
    if len(set(label)) < 2:
        return ToxicityModel(
            models, 0.0, float(np.log(count.sum() + 2) * (1 if label.any() else -1))
        )
    stddev = np.sqrt(np.cov(ratio, fweights=count, ddof=0)) if np.ptp(ratio) else 1.0
    features = np.column_stack([ratio / stddev, np.ones(len(ratio))])
    slope, intercept = fit_logistic(
        features, smooth_labels(label, count), count, np.zeros(2), ridge=1e-3
    )
    return ToxicityModel(models, float(slope / stddev), float(intercept))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose text scores below ``threshold``, preserving all columns. Rows are scored independently."""
    return model.scored(docs).filter(col("score") < threshold).select("row.*")
