"""DuckDB SQL equivalents of the queries in :mod:`pricepanel.plans.panel_steps`."""

from pricepanel.plans.returns_sql import DAILY_RETURNS
from pricepanel.plans.shared_sql import (
    BAR_COLUMNS_SQL,
    DAILY_SERIES_CTES,
    DOWNLOADS_CTES,
    SELECTED_TICKERS_CTE,
    PRICE_FILES_CTES,
    TIEBREAK_ORDER,
    VALUE_COLUMNS_SQL,
    bar_returns,
    not_nan,
)
from pricepanel.schemas import PRICE_COLUMNS

SCAN_PANEL = WRITE_PANEL = f"SELECT {BAR_COLUMNS_SQL} FROM price_bars"

WRITE_PRICES_BY_TICKER = f"""
SELECT * REPLACE ({", ".join(f"{not_nan(name)} AS {name}" for name in PRICE_COLUMNS)}) FROM price_bars"""

SORT_PANEL = SORT_WITHIN_TICKER = (
    f"SELECT {BAR_COLUMNS_SQL} FROM price_bars ORDER BY ticker, trade_date, {TIEBREAK_ORDER}"
)

CONVERT_TRADE_DATE = (
    "SELECT * REPLACE (trade_date::TIMESTAMP AS trade_date) FROM price_bars"
)

STAMP_TICKER = f"WITH {PRICE_FILES_CTES} SELECT file_name, ticker FROM price_files"

PROJECT_KNOWN_COLUMNS = f"SELECT ticker, {VALUE_COLUMNS_SQL} FROM bar_feed"

UNION_PRICE_SETS = f"""
WITH {DOWNLOADS_CTES}, {PRICE_FILES_CTES}
SELECT {BAR_COLUMNS_SQL} FROM price_bars UNION ALL SELECT {BAR_COLUMNS_SQL} FROM file_bars UNION ALL SELECT {BAR_COLUMNS_SQL} FROM raw_bars"""

KEEP_SELECTED_PRICES = f"WITH {SELECTED_TICKERS_CTE} SELECT {BAR_COLUMNS_SQL} FROM price_bars JOIN picked USING (ticker)"

REQUIRE_NONEMPTY = f"WITH {SELECTED_TICKERS_CTE}, {PRICE_FILES_CTES} SELECT ticker, file_name FROM price_files JOIN picked USING (ticker)"

PREVIEW_ROWS = f"""
WITH {PRICE_FILES_CTES} SELECT {BAR_COLUMNS_SQL} FROM file_bars ORDER BY ticker, trade_date NULLS FIRST, {TIEBREAK_ORDER} LIMIT 5"""

PREVIOUS_CLOSE = f"""
WITH {bar_returns("price_bars")}
SELECT ticker, trade_date, close, prev_close, prev_filled AS prev_known_close FROM bar_returns"""

PCT_RETURN = (
    f"SELECT ticker, trade_date, close, close_pct_return FROM ({DAILY_RETURNS})"
)

LOG_RETURN = (
    f"SELECT ticker, trade_date, close, close_log_return FROM ({DAILY_RETURNS})"
)

NULL_IF_NOT_FINITE = f"""
SELECT ticker, trade_date, close, CASE WHEN isfinite(close_pct_return) THEN close_pct_return END AS close_pct_return
FROM ({DAILY_RETURNS})"""

TICKER_RETURNS = f"""
SELECT trade_date, close, close_pct_return, close_log_return FROM ({DAILY_RETURNS}) WHERE ticker = 'QOVAZ.N0000'"""

PER_TICKER = f"""
WITH {DAILY_SERIES_CTES}
SELECT *, 100 * close / arg_min(close, trade_date) OVER (PARTITION BY ticker) AS rebased FROM day_closes"""

WRITE_RETURNS = (
    f"SELECT * REPLACE (trade_date::TIMESTAMP AS trade_date) FROM ({DAILY_RETURNS})"
)
