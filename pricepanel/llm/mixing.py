"""Mix data sources to target weights using only native Spark expressions.

The mix is a sequence of shards, each with the same number of fixed-size word blocks. Blocks are allocated by the
Sainte-Laguë method: each goes to the source with the highest quotient ``target / (2 * allocated blocks + 1)``.
Every shard gets an integer quota per source, and every prefix of the shard sequence stays close to the target weights.

Each source's documents are concatenated in a seeded order, repeated up to the repeat limit, and split into blocks.
Quotas consume these blocks in order, so no document repeats until all others from its source have been used.

Only tables with one row per source are sorted in a single task. Document offsets are computed per bucket to avoid skew
from large sources.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from pricepanel.llm.documents import (
    document_key,
    deduplicate_by_document_key,
    text_or_empty,
    with_text,
)
from pricepanel.session import get_shuffle_partitions
from pricepanel.storage.scratch import materialize

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_MAX_BLOCK_WORDS = 2048
_MIN_BLOCKS_PER_SOURCE = 500
# Bin size, in words, for the range join between documents and the quotas they overlap.
_RANGE_BIN_WORDS = 2**15


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Look up each source's weight by name. The key ``None`` matches documents with a null source."""
    cases = (
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return coalesce(*cases, lit(float(default)))


def round_robin_weights(*weights: float) -> Column:
    """Assign ``weights`` round-robin to the sources in name order."""
    return get(
        lit([float(weight) for weight in weights]), col("source_rank") % len(weights)
    )


def _div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def compute_source_targets(
    source_sizes: DataFrame, weight: Column, share: float, max_repeats: int
) -> DataFrame:
    """Add ``source_rank``, ``weight`` and ``target`` to a table of ``source`` and ``source_size``.

    A budget of ``share`` times the total size is allocated by weight. Each target is capped at ``max_repeats`` times
    its source size, and the excess is redistributed (water-filling). With sources ordered by when they reach their cap,
    capping each prefix gives a level of words per unit weight for the rest. The maximum level is the one that iterative
    redistribution would converge to.
    """
    global_window = Window.partitionBy()
    cap = max_repeats * col("source_size")
    saturation_window = Window.orderBy(
        try_divide(cap, "weight").asc_nulls_last(), "source_rank"
    )
    capped_words = zeroifnull(
        F.sum(cap).over(saturation_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    reverse_window = Window.orderBy(
        try_divide(cap, "weight").desc_nulls_first(), desc("source_rank")
    )
    level = try_divide(
        share * F.sum("source_size").over(global_window) - capped_words,
        F.sum("weight").over(reverse_window),
    )
    target = least(
        cap.cast("double"),
        col("weight") * zeroifnull(F.max("level").over(global_window)),
    )
    return (
        source_sizes.withColumn(
            "source_rank",
            row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1,
        )
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn("level", level)
        .withColumn("target", target)
        .drop("level")
    )


def apportion(targets: DataFrame, num_blocks: int, blocks_per_shard: int) -> DataFrame:
    """Allocate ``num_blocks`` by ``target`` using the Sainte-Laguë method, in shards of ``blocks_per_shard``.

    Returns the positive quotas as ``shard``, ``source_rank``, ``blocks`` and ``first_block``, the block offset within
    the source. Ties go to the lower rank. Rounding changes each source's allocation by less than one block, so all but
    the last few blocks of a shard are guaranteed, and only the quotients for those few need ranking.
    """
    global_window = Window.partitionBy()
    shard_window = Window.partitionBy("shard")
    active_sources = targets.filter(col("target") > 0).select(
        "source_rank",
        "target",
        (col("target") / F.sum("target").over(global_window)).alias("portion"),
        count("*").over(global_window).alias("parties"),
    )
    shard_ids = sequence(
        lit(0), lit(max(num_blocks - 1, 0) // blocks_per_shard).cast("long")
    )
    cumulative_blocks = least((col("shard") + 1) * blocks_per_shard, lit(num_blocks))

    def round_allocation(block_count: Column) -> Column:
        return floor(col("portion") * greatest(block_count, lit(0)) + 0.5)

    quotient = col("target") / (2 * col("held") + 1)
    allocations = (
        active_sources.repartition("source_rank")
        .withColumn("shard", explode(shard_ids))
        .withColumn("certain", round_allocation(cumulative_blocks - col("parties")))
        .withColumn(
            "contested", cumulative_blocks - F.sum("certain").over(shard_window)
        )
        .withColumn(
            "held",
            explode(
                sequence(
                    "certain", round_allocation(cumulative_blocks + col("parties"))
                )
            ),
        )
        .withColumn(
            "place",
            row_number().over(shard_window.orderBy(quotient.desc(), "source_rank")),
        )
        .groupBy("shard", "source_rank")
        .agg(
            (F.min("certain") + count_if(col("place") <= col("contested"))).alias(
                "seats"
            )
        )
    )
    prev_allocation = lag("seats", default=0).over(
        Window.partitionBy("source_rank").orderBy("shard")
    )
    quotas = allocations.select(
        "shard",
        "source_rank",
        prev_allocation.alias("first_block"),
        (col("seats") - prev_allocation).alias("blocks"),
    )
    return quotas.filter(col("blocks") > 0)


def _assign_word_offsets(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Add the source columns and ``start``, each document's word offset within its source's seeded order.

    Buckets (the ``lane`` column) are contiguous ranges of that order, so the bucket count does not affect the result.
    """
    bucket_bits = get_shuffle_partitions(doc_sizes.sparkSession).bit_length() + 2
    bucketed = doc_sizes.withColumn("draw", xxhash64(lit(seed), "key")).withColumn(
        "lane", struct("source", shiftright("draw", 64 - bucket_bits).alias("number"))
    )

    def word_offset(window: Window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("size")

    bucket_offsets = (
        bucketed.groupBy("lane")
        .agg(F.sum("size").alias("size"))
        .select(
            "lane",
            word_offset(Window.partitionBy("lane.source").orderBy("lane.number")).alias(
                "lane_start"
            ),
        )
        .join(sources, col("lane.source").eqNullSafe(col("source")))
    )
    start = col("lane_start") + word_offset(
        Window.partitionBy("lane").orderBy("draw", "key")
    )
    return (
        bucketed.drop("source")
        .join(bucket_offsets, "lane")
        .select("key", "size", start.alias("start"), *sources.columns)
    )


def _explode_range_bins(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    bins = sequence(
        _div(col(start_col), _RANGE_BIN_WORDS), _div(col(end_col) - 1, _RANGE_BIN_WORDS)
    )
    return df.withColumn("stretch", explode(bins))


def _pieces(
    documents: DataFrame, quotas: DataFrame, block_words: int, max_repeats: int
) -> DataFrame:
    """Split each repetition of a document at its source's quota boundaries, using a binned range join."""
    repeated_docs = (
        documents.filter(col("size") > 0)
        .withColumn("repeat", explode(sequence(lit(0), lit(max_repeats - 1))))
        .withColumn("begin", col("repeat") * col("source_size") + col("start"))
        .withColumn("end", col("begin") + col("size"))
    )
    start_block = col("first_block")
    end_block = col("first_block") + col("blocks")
    quota_ranges = quotas.withColumns(
        {"quota_begin": start_block * block_words, "quota_end": end_block * block_words}
    )
    overlap_start = greatest("begin", "quota_begin")
    overlap_end = least("end", "quota_end")
    return (
        _explode_range_bins(repeated_docs, "begin", "end")
        .join(
            _explode_range_bins(quota_ranges, "quota_begin", "quota_end"),
            ["source_rank", "stretch"],
        )
        .filter(
            (overlap_start < overlap_end)
            & (_div(overlap_start, _RANGE_BIN_WORDS) == col("stretch"))
        )
        .withColumns(
            {
                "first_word": overlap_start - col("begin"),
                "words": overlap_end - overlap_start,
            }
        )
        .select("key", "start", "size", "shard", "repeat", "first_word", "words")
    )


@dataclass(frozen=True)
class MixPlan:
    """A mixing plan: ``sources`` with their targets, per-shard ``quotas``, and the document ``pieces`` filling them."""

    block_words: int
    sources: DataFrame
    quotas: DataFrame
    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and words ``taken`` per input row."""
        sampled_counts = self.pieces.groupBy("key", "start").agg(
            F.sum("words").alias("taken")
        )
        return self.documents.join(sampled_counts, ["key", "start"], "left").select(
            "key.doc_id",
            "source",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Build the mixed corpus: one ``docs`` row per piece, plus ``shard``, ``repeat``, ``first_word`` and ``words``.

        A document that crosses a quota boundary is split between words, and ``text`` holds only that piece. The four
        added columns overwrite existing columns of the same name. Rows with the same id, source and text all take their
        remaining columns from the first such row.
        """
        text = col("row.text")
        first_word = col("first_word")
        word_count = col("words")
        words = regexp_extract_all(
            text,
            lit(
                f"[{_WHITESPACE_CHARS}]*+[^{_WHITESPACE_CHARS}]++[{_WHITESPACE_CHARS}]*+"
            ),
            0,
        )
        sliced_text = array_join(
            F.slice(words, (first_word + 1).cast("int"), word_count.cast("int")), ""
        )
        sampled_text = when(word_count == col("size"), text).otherwise(sliced_text)
        row = with_text(col("row"), col("taken"), docs.columns)
        for name in "shard", "repeat", "first_word", "words":
            row = row.withField(name, col(name))
        pieces = (
            deduplicate_by_document_key(docs, "source")
            .join(self.pieces, "key")
            .withColumn("taken", sampled_text)
        )
        return pieces.select(row.alias("row")).select("row.*")


def plan_mix(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_repeats: int = 3,
    block_words: int | None = None,
    shard_words: int = 2**24,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix with ``share`` times the total word count of ``docs``, which must have a ``source`` column.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_rank`` (0-based, by name, nulls last),
    such as :func:`weights_by_name`. Null and negative weights are treated as 0. Words are split on ASCII whitespace,
    and each is sampled at most ``max_repeats`` times. The default block size is 2,048 words, reduced as needed to give
    every source 500 blocks.

    Documents with a null source are grouped as one source. Null and blank texts have size 0 and are never sampled.
    Every row counts as a document, even with a duplicate or null id. Extra columns are ignored, and empty input gives
    an empty mix. The plan is deterministic for the same rows and seed, regardless of row order or partitioning.
    """
    word_count = regexp_count(text_or_empty(), lit(f"[^{_WHITESPACE_CHARS}]+")).cast(
        "long"
    )
    doc_sizes = materialize(
        docs.select(
            document_key("source").alias("key"), "source", word_count.alias("size")
        ),
        "sizes",
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        compute_source_targets(source_sizes, weight, share, max_repeats), "targets"
    )

    total_words, min_target = (
        sources.filter(col("target") > 0)
        .agg(F.sum("target"), F.min("target"))
        .fillna(0)
        .first()
    )
    block_words = block_words or min(
        _MAX_BLOCK_WORDS, max(1, int(min_target / _MIN_BLOCKS_PER_SOURCE))
    )
    quotas = apportion(
        sources, round(total_words / block_words), math.ceil(shard_words / block_words)
    )
    documents = materialize(_assign_word_offsets(doc_sizes, sources, seed), "laid-out")
    return MixPlan(
        block_words,
        sources,
        quotas,
        documents,
        _pieces(documents, quotas, block_words, max_repeats),
    )
