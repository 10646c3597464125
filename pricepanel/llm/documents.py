"""Shared helpers for document tables, whose only required columns are ``doc_id`` and ``text``.

Ids may be duplicated or null. Documents are keyed on both id and text, so joining a result back to the input never
duplicates or drops rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    nullif,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def document_key(*extra_cols: str) -> Column:
    """Build a composite key from ``doc_id`` and a hash of ``text`` and ``extra_cols``. Keys sort by id, nulls last."""
    digest = xxhash64("text", col("text").isNull(), *extra_cols)
    fields = {
        "anonymous": col("doc_id").isNull(),
        "doc_id": col("doc_id"),
        "digest": digest,
    }
    # Make the fields nullable to match materialized keys. Otherwise a join casts the key and shuffles the texts again.
    return struct(
        *(nullif(field, lit(None)).alias(name) for name, field in fields.items())
    )


def with_text(row: Column, text: Column, columns: list[str]) -> Column:
    """Replace ``text`` in a row struct. If ``columns`` includes ``n_chars``, recompute it where the text changed."""
    if "n_chars" not in columns:
        return row.withField("text", text)
    n_chars = when(text.eqNullSafe(row["text"]), row["n_chars"]).otherwise(length(text))
    return row.withField("text", text).withField("n_chars", n_chars)


def deduplicate_by_document_key(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate on :func:`document_key`, returning ``key`` and a ``row`` struct of all columns to avoid name clashes.

    Among rows that differ only in non-key columns, the one that sorts first by those columns is kept. Duplicates are
    dropped before the shuffle, and a subsequent join on ``key`` needs no additional shuffle.
    """
    tiebreaker = to_json(col("row").dropFields("text"))
    ranked = docs.select(
        document_key(*extra_cols).alias("key"), struct("*").alias("row")
    ).withColumn(
        "number", row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
    )
    return ranked.filter(col("number") == 1).drop("number")
