"""Prevent Spark from evaluating expensive expressions more than once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, however often they are referenced downstream.

    Predicate pushdown inlines projected expressions into a filter, which would repeat expensive work such as parsing.
    Spark does not push filters on these columns below the ``inline`` generator used here.
    """
    new_columns = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(new_columns)))
