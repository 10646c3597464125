"""DuckDB SQL equivalents of the queries in :mod:`pricepanel.plans.returns`."""

from pricepanel.plans.shared_sql import (
    BAR_COLUMNS_SQL,
    DAILY_SERIES_CTES,
    FEED_CTES,
    TIEBREAK_ORDER,
    VALUE_COLUMNS_SQL,
    bar_returns,
    pct_return,
    is_positive_finite,
)

_BAR_RETURNS = bar_returns("price_bars")

DAILY_RETURNS = f"WITH {_BAR_RETURNS} SELECT {BAR_COLUMNS_SQL}, close_pct_return, close_log_return FROM bar_returns"

UNFILLED_RETURNS = f"""
WITH {_BAR_RETURNS}
SELECT ticker, trade_date, close, prev_close, (trade_date - prev_date)::INTEGER AS gap_days,
       {pct_return("price", "prev_close")} AS close_pct_return
FROM bar_returns"""

TICKER_RETURNS_PREVIEW = f"""
WITH {_BAR_RETURNS}
SELECT trade_date, close, close_pct_return, close_log_return FROM bar_returns
WHERE ticker = 'QOVAZ.N0000' AND place <= 10"""

PANEL_PREVIEW = f"SELECT {BAR_COLUMNS_SQL} FROM price_bars ORDER BY ticker, trade_date, {TIEBREAK_ORDER} LIMIT 5"

INCREMENTAL_RETURNS = f"""
WITH {_BAR_RETURNS}
SELECT ticker, trade_date, close, close_pct_return, close_log_return FROM bar_returns
WHERE trade_date >= DATE '2019-12-01'"""

UPSERT_BAR_FEED = f"""
WITH {FEED_CTES}
SELECT {BAR_COLUMNS_SQL}, 'kept' AS change FROM price_bars ANTI JOIN winners USING (ticker, trade_date)
UNION ALL SELECT {BAR_COLUMNS_SQL}, 'updated' FROM winners SEMI JOIN price_bars USING (ticker, trade_date)
UNION ALL SELECT {BAR_COLUMNS_SQL}, 'inserted' FROM winners ANTI JOIN price_bars USING (ticker, trade_date)"""

RESTATED_RETURNS = f"""
WITH {DAILY_SERIES_CTES},
merged AS (
    SELECT ticker, trade_date, max(close) AS new_close,
           lag(max(close)) OVER (PARTITION BY ticker ORDER BY trade_date) AS new_previous
    FROM ({UPSERT_BAR_FEED}) WHERE {is_positive_finite("close")} GROUP BY ticker, trade_date)
SELECT ticker, trade_date, close AS old_close, new_close, log_return AS old_return,
       ln(new_close / new_previous) AS new_return
FROM days LEFT JOIN merged USING (ticker, trade_date)
WHERE close IS DISTINCT FROM new_close OR prev_close IS DISTINCT FROM new_previous"""

BAR_REVISION_HISTORY = f"""
WITH {FEED_CTES},
starts AS (
    SELECT * FROM usable_records
    QUALIFY ({VALUE_COLUMNS_SQL}) IS DISTINCT FROM
            lag(({VALUE_COLUMNS_SQL})) OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at, record_id))
SELECT ticker, trade_date, (row_number() OVER w)::INTEGER AS version, record_id, fetched_at AS valid_from,
       lead(fetched_at) OVER w AS valid_to, {VALUE_COLUMNS_SQL}
FROM starts WINDOW w AS (PARTITION BY ticker, trade_date ORDER BY fetched_at, record_id)"""

BARS_KNOWN_AT = f"""
WITH {FEED_CTES}
SELECT {BAR_COLUMNS_SQL} FROM usable_records WHERE fetched_at <= TIMESTAMPTZ '2020-02-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, record_id DESC) = 1"""

FEED_LATENESS = f"""
WITH {FEED_CTES},
delays AS (SELECT epoch_us(max(fetched_at) OVER (ORDER BY record_id)) - epoch_us(fetched_at) AS delay FROM deliveries)
SELECT ceil(delay / 86400000000)::BIGINT AS days_late, count(*) AS records FROM delays GROUP BY ALL"""
