"""Individual steps for building, writing and inspecting the long-format panel and its returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, first

from pricepanel.functions import dates, numbers
from pricepanel.operators import panel, price_files, records, returns, series
from pricepanel.operators.selection import selected_tickers
from pricepanel.plans.settings import PREVIEW_TICKER
from pricepanel.schemas import BAR_KEY
from pricepanel.sources import panels, ticker_store
from pricepanel.sources.tables import load_files, load_panel, load_table
from pricepanel.storage.scratch import scratch_path


def _load_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_panel(spark, data_dir).select(*BAR_KEY, "close")


def scan_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the long-format panel, allowing for files written by other tools."""
    return panels.scan_panel(spark, f"{data_dir}/price_bars.parquet")


def convert_trade_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the panel's trade dates to timezone-naive midnight timestamps."""
    trade_timestamp = dates.convert_trade_date(col("trade_date"), "timestamp")
    return load_panel(spark, data_dir).withColumn("trade_date", trade_timestamp)


def stamp_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ticker from each price file's name."""
    return price_files.with_ticker_from_filename(
        load_table(spark, data_dir, "bar_files")
    ).select("file_name", "ticker")


def project_known_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the bar schema columns that are present in the feed."""
    return panel.project_known_columns(load_table(spark, data_dir, "bar_feed"))


def union_price_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the bars from the stored panel, price files and downloads without deduplicating."""
    file_bars = price_files.parse_price_files(load_files(spark, data_dir, "bar_files"))
    downloaded_bars = records.normalize_prices(load_files(spark, data_dir, "raw_files"))
    return panel.union_price_sets(
        [load_panel(spark, data_dir), file_bars, downloaded_bars]
    )


def keep_selected_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the stored panel to the selected tickers."""
    tickers = selected_tickers(load_table(spark, data_dir, "ticker_picks"))
    return panel.keep_selected_prices(load_panel(spark, data_dir), tickers)


def require_nonempty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price files for the selected tickers, raising an error if there are none."""
    tickers = selected_tickers(load_table(spark, data_dir, "ticker_picks"))
    files = stamp_ticker(spark, data_dir).select("ticker", "file_name")
    return panel.require_nonempty(panel.keep_selected_prices(files, tickers))


def sort_within_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the panel within each ticker for the per-ticker writer."""
    return panel.sort_within_ticker(load_panel(spark, data_dir))


def sort_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the panel by ticker and date."""
    return panel.sort_panel(load_panel(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five bars parsed from the price files."""
    return panel.preview_rows(
        price_files.parse_price_files(load_files(spark, data_dir, "bar_files"))
    )


def previous_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each close with the previous row's close and the last known prior close."""
    return returns.with_previous_close(_load_closes(spark, data_dir)).select(
        *BAR_KEY, "close", "prev_close", "prev_known_close"
    )


def pct_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the simple return for each close."""
    return returns.daily_returns(_load_closes(spark, data_dir)).drop("close_log_return")


def log_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log return for each close."""
    return returns.daily_returns(_load_closes(spark, data_dir)).drop("close_pct_return")


def null_if_not_finite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace non-finite simple returns (e.g. after a zero close) with null so the column can be averaged."""
    finite_return = numbers.null_if_not_finite(col("close_pct_return"))
    return pct_return(spark, data_dir).withColumn("close_pct_return", finite_return)


def ticker_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all closes and returns for the preview ticker."""
    ticker_closes = _load_closes(spark, data_dir).filter(
        col("ticker") == PREVIEW_TICKER
    )
    return returns.ticker_returns(returns.daily_returns(ticker_closes), PREVIEW_TICKER)


def per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase each ticker's daily closes to 100 on its first day using a custom window expression."""
    closes = series.day_closes(load_panel(spark, data_dir))
    return series.with_ticker_windows(
        closes,
        lambda window: {"rebased": 100 * col("close") / first("close").over(window)},
    )


def write_prices_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel as per-ticker CSV files and read them back."""
    output_dir = scratch_path(spark, "store")
    ticker_store.write_prices_by_ticker(load_panel(spark, data_dir), output_dir)
    return ticker_store.scan_price_csvs(spark, output_dir)


def write_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel sorted by ticker and date, then read it back."""
    path = scratch_path(spark, "panel")
    panels.write_panel(load_panel(spark, data_dir), path)
    return panels.scan_panel(spark, path)


def write_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the returns panel with dates as midnight timestamps for pandas compatibility, then read it back."""
    path = scratch_path(spark, "returns")
    panels.write_returns(
        returns.daily_returns(load_panel(spark, data_dir)),
        path,
        dates_as_timestamps=True,
    )
    return spark.read.parquet(path)
