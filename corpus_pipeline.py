"""From raw documents to a training mix: drop toxic text, near copies and benchmark leaks, redact, and mix the sources.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except the
last preserve the input columns. See the operator docstrings for how nulls, duplicates and empty tables are handled.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pricepanel.llm import decontamination, mixing, pii, simhash, toxicity
from pricepanel.llm.queries import SOURCE_WEIGHTS, load, load_training_labels
from pricepanel.session import build_session
from pricepanel.storage.output import store_table
from pricepanel.storage.scratch import materialize_steps


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on ``labels`` and drop documents with a predicted probability above 0.5."""
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(docs, load_training_labels(spark, sf_dir, "toxic"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (three-word shingles, Hamming distance <= 2), keeping the smallest id per cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item or contain a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, load(spark, sf_dir, "benchmark"), window=10
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags and update ``n_chars`` where the text changed. No documents are dropped."""
    return pii.redact_personal_data(docs, pii.fit_span_classifier(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Return one row per sampled copy, with its ``shard``."""
    return mixing.plan_mix(
        docs, mixing.round_robin_weights(*SOURCE_WEIGHTS), max_repeats=3
    ).texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the ``STAGES`` to ``documents``.

    Each stage's output is materialized as Parquet in the shared directory and deleted once the next one is written.
    """
    steps = [(name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES]
    return materialize_steps(load(spark, sf_dir, "documents"), steps)


def main() -> None:
    """Run the pipeline from the command line or under ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the mix")
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this many local cores instead of the configured cluster",
    )
    args = parser.parse_args()
    store_table(run(build_session(args.cores), args.tables), args.output)


if __name__ == "__main__":
    main()
