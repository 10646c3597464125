"""Helpers for building small test corpora. All texts, names, addresses and numbers in this directory are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

SYLLABLES = "ba do fé gu hi jo ku lä me no pi qua ro su ti vo".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row label weight score size start spans hash shard fingerprint found clean taken number count".split()


def prose(rng: random.Random, words: int) -> str:
    """Generate synthetic text with a few frequent words and many rare ones."""
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.choice([1, 2, 3]))) for _ in range(words)
    )


def frame(
    spark: SparkSession, rows: list[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame from ``rows`` with multiple partitions."""
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    return spark.createDataFrame(table).repartition(3)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus columns that may collide with an operator's internal ones."""
    return with_conflicting_columns(
        frame(spark, rows, doc_id=pa.int64(), text=pa.string())
    )


def labels(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``label``, plus a dummy ``text`` column."""
    return frame(spark, rows, doc_id=pa.int64(), label=pa.int32()).withColumn(
        "text", lit("not the document")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add any missing ``CONFLICTING_COLUMNS`` and a map column whose name requires quoting."""
    extra_columns = (
        lit(name).alias(name) for name in CONFLICTING_COLUMNS if name not in df.columns
    )
    return df.select(
        "*", *extra_columns, create_map(lit("a"), lit(1)).alias("odd.name")
    )


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    return list(
        zip(
            *pq.read_table(Path(data_dir, f"{table}.parquet"), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples, sorted by ``repr`` so that nulls can be compared with other values."""
    return sorted(map(tuple, rows), key=repr)


def assert_equals_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns and rows as DuckDB running ``sql`` on the text tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in "documents", "benchmark", "embeddings", "pages":
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert sort_rows(result.collect()) == sort_rows(expected.fetchall())
