"""Predefined reports built on the corpus operators. Each takes a Spark session and a directory of Parquet tables."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from pricepanel.llm import (
    captures,
    decontamination,
    mixing,
    pii,
    quality,
    repeats,
    search,
    simhash,
    toxicity,
    warc,
)
from pricepanel.llm.expressions import total
from pricepanel.storage.scratch import scratch_path

SOURCE_WEIGHTS = 5, 2, 1
# Pages have no capture timestamp, so use a fixed one to keep the archives reproducible.
CAPTURED_AT = datetime(2020, 1, 1, tzinfo=UTC)


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``embeddings``, ``pages`` or ``conversations``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are excluded from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Load ``doc_id`` and ``label_col`` (aliased to ``label``) from ``labels``, excluding held-out documents."""
    return (
        load(spark, data_dir, "labels")
        .filter(~held_out())
        .select("doc_id", col(label_col).alias("label"))
    )


def _predict_labels(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored_docs = docs.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored_docs.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _total_span_length(spans_col: str) -> Column:
    return total(transform(spans_col, lambda span: span["end"] - span["start"]))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, plus per-type counts and a digest of the spans marked ``certain``."""

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    def count_spans(spans: Column, kind: str) -> Column:
        return (
            size(F.filter(spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = load(spark, data_dir, "documents")
    detections = docs.select(
        "doc_id", pii.fit_span_classifier(docs).spans(col("text")).alias("found")
    )
    certain_spans = F.filter("found", lambda span: span["certain"])
    return detections.select(
        "doc_id",
        *(
            count_spans(certain_spans, kind)
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity probability and its predicted label at a threshold of 0.5."""
    docs = load(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, load_training_labels(spark, data_dir, "toxic"))
    scored_docs = model.scored(docs.select("doc_id", "text")).select(
        "row.doc_id", "score"
    )
    return _predict_labels(scored_docs, col("score"), threshold=0.5)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a corpus-sized mix weighted by ``SOURCE_WEIGHTS``."""
    mix = mixing.plan_mix(
        load(spark, data_dir, "documents"),
        mixing.round_robin_weights(*SOURCE_WEIGHTS),
        max_repeats=3,
    )
    return mix.usage().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing repeats of at least 400 bytes, and a digest of the remaining text.

    Also count the words in passages of over 50 words shared with another document, regardless of byte length.
    """
    return repeats.remove_repeats(
        load(spark, data_dir, "documents"), min_bytes=400, shared_words=51
    ).select(
        "doc_id",
        "n_bytes",
        _total_span_length("spans").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        _total_span_length("shared").alias("n_shared_words"),
        (size("shared") > 0).alias("shares_passage"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability of being high quality and its predicted label at a lenient 0.3 threshold."""
    docs = load(spark, data_dir, "documents")
    model = quality.fit_quality(docs, load_training_labels(spark, data_dir, "quality"))
    return _predict_labels(docs, model.score(col("text")), threshold=0.3)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words per document are covered by benchmark 10-grams, and a digest of the matched item ids."""
    docs = load(spark, data_dir, "documents")
    benchmark = load(spark, data_dir, "benchmark")
    item_ids = array_distinct("matches.item_id")
    return decontamination.find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        _total_span_length("spans").alias("n_hit"),
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash of three-word shingles and its near-duplicate group (links of up to two bits)."""
    groups = simhash.near_duplicate_groups(
        load(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def warc_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives in shared scratch storage, then read them back and report each page's capture."""
    archive_dir = scratch_path(spark, "archives")
    warc.write_archives(
        load(spark, data_dir, "pages"), archive_dir, CAPTURED_AT, min_revisit_bytes=100
    )
    page_captures = captures.assemble_captures(
        warc.read_records(spark, archive_dir, with_content=False)
    )
    page_id = captures.metadata_field("page-id").cast("long")
    return captures.resolve_revisits(page_captures, page_id).withColumnRenamed(
        "label", "page_id"
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th embedding, return the top 20 others by inner product, with components quantized to 1/64."""
    vector = search.quantize(col("embedding"), scale=64).alias("vector")
    vectors = load(spark, data_dir, "embeddings").select("vec_id", vector)
    queries = vectors.filter(col("vec_id") % 20 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return search.build_index(vectors).top_k(queries, k=20, skip_own=True)
