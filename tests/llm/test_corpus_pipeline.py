"""Test that each pipeline stage affects only the documents it targets. All test text is synthetic."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpora import frame, sort_rows, prose, with_conflicting_columns
from tests.llm.test_classifiers import toxic_text


def write_tables(spark, folder, docs, labels, benchmark):
    docs_df = frame(
        spark, docs, doc_id=pa.int64(), text=pa.string(), source=pa.string()
    )
    tables = {
        "documents": with_conflicting_columns(
            docs_df.withColumn("n_chars", length("text").cast("long"))
        ),
        "labels": frame(spark, labels, doc_id=pa.int64(), toxic=pa.int32()),
        "benchmark": frame(spark, benchmark, item_id=pa.int64(), text=pa.string()),
    }
    for name, table in tables.items():
        table.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    rng = random.Random(11)
    clean = [(i, prose(rng, 120), ["a", "b", None][i % 3]) for i in range(200)]
    clean += [
        (200, None, "a"),
        (None, prose(rng, 50), "b"),
        (201, prose(rng, 30_000), "b"),
    ]
    toxic = [(i, toxic_text(rng, 120), "a") for i in range(300, 360)]
    duplicates = [
        clean[0],
        (400, clean[1][1].upper().replace("É", "é").replace("Ä", "ä"), "b"),
        (401, "", None),
    ]
    duplicates.append((402, clean[-1][1] + " postscript", "a"))
    benchmark_text = prose(rng, 30)
    filler = prose(rng, 80)
    contaminated = [(500, f"{prose(rng, 90)} {benchmark_text}", "a")]
    with_pii = [(600, f"{filler} ann@example.org", "b")]
    labels = [(row[0], 0) for row in clean[:150]] + [(row[0], 1) for row in toxic[:45]]
    data_dir = write_tables(
        spark,
        tmp_path,
        clean + toxic + duplicates + contaminated + with_pii,
        labels,
        [(1, benchmark_text), (None, None)],
    )

    redacted = [(600, f"{filler} [EMAIL]", "b")]
    expected_by_stage = [
        clean + duplicates + contaminated + with_pii,
        clean + contaminated + with_pii,
        clean + with_pii,
        clean + redacted,
    ]
    docs = input_docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (name, stage), expected_rows in zip(corpus_pipeline.STAGES, expected_by_stage):
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        assert docs.dtypes == input_docs.dtypes
        assert sort_rows(
            docs.select("doc_id", "text", "source").collect()
        ) == sort_rows(expected_rows), name

    mixed_rows = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    assert all(row.n_chars == len(row.text) for row in mixed_rows)
    word_counts = [
        sum(len(row.text.split()) for row in mixed_rows if row.source == source)
        for source in ("a", "b", None)
    ]
    assert word_counts[0] == pytest.approx(3 * 67 * 120, rel=0.01) and word_counts[
        1
    ] == pytest.approx(2 * word_counts[2], rel=0.01)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).count()
        == 0
    )
