"""Read and write the long panel and the returns panel as Parquet."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from pricepanel.functions.dates import convert_trade_date, epoch_ms_to_date
from pricepanel.operators.panel import sort_panel, with_all_bar_columns
from pricepanel.schemas import BAR_COLUMNS, RETURN_COLUMNS
from pricepanel.session import session_defaults
from pricepanel.storage import filesystem
from pricepanel.storage.output import replace_output
from pricepanel.storage.scratch import materialize


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    if ("trade_date", "bigint") in df.dtypes:
        # pandas writes nanosecond timestamps, which Spark can only read as longs.
        return df.withColumn(
            "trade_date", epoch_ms_to_date(expr("trade_date div 1000000"))
        )
    return df


def _read_parquet_with_fallback(spark: SparkSession, path: str) -> DataFrame:
    """Read a panel, with a fallback for sessions that reject nanosecond timestamps.

    The fallback temporarily enables ``nanosAsLong`` and materializes a copy with ``trade_date`` converted to a date.
    """
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"No such panel: {path}")
    try:
        return _read_parquet(spark, path)
    except AnalysisException as error:
        if error.getCondition() != "PARQUET_TYPE_ILLEGAL":
            raise
    with session_defaults(spark, {"spark.sql.legacy.parquet.nanosAsLong": "true"}):
        return materialize(_read_parquet(spark, path), "converted-panel")


def scan_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read a long or returns panel.

    Panels written by other tools are conformed to the declared schema: ``trade_date`` may be a timezone-naive
    timestamp, value columns may be missing, and unknown columns such as a pandas index are dropped.
    """
    df = _read_parquet_with_fallback(spark, path)
    return_columns = [name for name in RETURN_COLUMNS if name in df.columns]
    return with_all_bar_columns(df).select(*BAR_COLUMNS, *return_columns)


def write_panel(panel: DataFrame, path: str) -> int:
    """Overwrite the long panel and return its row count. Sorting lets single-ticker lookups skip most files."""
    return replace_output(sort_panel(panel), path)


def write_returns(
    returns: DataFrame, path: str, dates_as_timestamps: bool = False
) -> int:
    """Overwrite the returns panel and return its row count.

    If ``dates_as_timestamps`` is set, dates are stored as timezone-naive timestamps at midnight.
    """
    if dates_as_timestamps:
        returns = returns.withColumn(
            "trade_date", convert_trade_date(col("trade_date"), "timestamp")
        )
    return replace_output(returns, path)
