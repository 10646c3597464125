"""Parse per-ticker CSV files with varying schemas from a DataFrame of ``file_name`` and ``content``."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    col,
    count,
    get,
    isnull,
    lit,
    ltrim,
    posexplode_outer,
    split,
    when,
)

from pricepanel.functions.csv_text import (
    csv_fields,
    csv_lines,
    data_line_count,
    first_line,
)
from pricepanel.functions.dates import parse_iso_date
from pricepanel.functions.paths import is_price_file, ticker_from_filename
from pricepanel.operators.panel import keep_selected_prices
from pricepanel.operators.records import coerce_values
from pricepanel.schemas import BAR_COLUMNS

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


class PriceFiles(ABC):
    """A set of per-ticker price files from which a panel can be assembled."""

    @abstractmethod
    def having_file(self, tickers: DataFrame) -> DataFrame:
        """Return the ``tickers`` that have a file, even one without bars. Does not read file contents."""

    @abstractmethod
    def bars(self, tickers: DataFrame | None = None) -> DataFrame:
        """Read the bars for ``tickers``, or for all tickers by default."""


def with_ticker_from_filename(bar_files: DataFrame) -> DataFrame:
    """Filter to ``.csv`` files and derive ``ticker`` from the file name, ignoring any ticker in the content."""
    file_name = col("file_name")
    return bar_files.filter(is_price_file(file_name)).withColumn(
        "ticker", ticker_from_filename(file_name)
    )


def parse_price_files(bar_files: DataFrame) -> DataFrame:
    """Parse one bar per data line, resolving columns by header name. Missing or unparseable values become null."""
    csv_columns = BAR_COLUMNS[1:]
    lines = csv_lines(ltrim("content", lit(_BYTE_ORDER_MARK)))
    files_df = (
        with_ticker_from_filename(bar_files)
        .select("ticker", lines.alias("lines"))
        .withColumn("header", csv_fields(get("lines", 0)))
        .withColumns(
            {
                name: array_position("header", name).cast("int") - 1
                for name in csv_columns
            }
        )
    )
    raw_bars = (
        files_df.select(
            "ticker",
            *csv_columns,
            posexplode_outer("lines").alias("line_number", "line")
        )
        .filter(col("line_number") > 0)
        .withColumn("fields", csv_fields(col("line")))
        .select("ticker", *(get("fields", name).alias(name) for name in csv_columns))
    )
    return coerce_values(raw_bars).withColumn(
        "trade_date", parse_iso_date(col("trade_date"))
    )


class PriceFileTable(PriceFiles):
    """Price files backed by a DataFrame with one row per file."""

    def __init__(self, bar_files: DataFrame) -> None:
        self._files = with_ticker_from_filename(bar_files)

    def having_file(self, tickers: DataFrame) -> DataFrame:
        return keep_selected_prices(tickers, self._files)

    def bars(self, tickers: DataFrame | None = None) -> DataFrame:
        return parse_price_files(
            self._files
            if tickers is None
            else keep_selected_prices(self._files, tickers)
        )


def find_missing_tickers(tickers: DataFrame, bar_files: DataFrame) -> DataFrame:
    """Return the ``tickers`` that have no price data, with the reason: ``no_file`` or ``no_rows``."""
    counts = with_ticker_from_filename(bar_files).select(
        "ticker", data_line_count(col("content")).alias("data_lines")
    )
    reason = when(isnull("data_lines"), "no_file").when(
        col("data_lines") == 0, "no_rows"
    )
    return (
        tickers.join(counts, "ticker", "left")
        .select("ticker", reason.alias("reason"))
        .dropna(subset="reason")
    )


def profile_headers(bar_files: DataFrame) -> DataFrame:
    """Count files and data lines per distinct header, and list its missing and extra columns against the bar schema."""
    content = col("content")
    header_stats = (
        with_ticker_from_filename(bar_files)
        .groupBy(first_line(content).alias("header"))
        .agg(
            count("*").alias("files"),
            F.sum(data_line_count(content)).alias("data_lines"),
        )
    )
    column_names = split("header", ",")
    return header_stats.withColumns(
        {
            "missing": array_join(
                array_except(lit(list(BAR_COLUMNS)), column_names), ","
            ),
            "extra": array_join(
                F.filter(column_names, lambda name: ~name.isin(*BAR_COLUMNS)), ","
            ),
        }
    )
