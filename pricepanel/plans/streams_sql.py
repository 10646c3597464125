"""DuckDB SQL equivalents of the final results of :mod:`pricepanel.plans.streams`."""

from pricepanel.plans.shared_sql import (
    BAR_COLUMNS_SQL,
    DAILY_SERIES_CTES,
    DOWNLOADS_CTES,
    FEED_CTES,
    log_return,
    pct_return,
    is_positive_finite,
)

STREAM_RAW_INGEST = f"WITH {DOWNLOADS_CTES} SELECT relative_path, position, {BAR_COLUMNS_SQL} FROM raw_bars"

STREAM_CLEAN_FEED = f"WITH {FEED_CTES} SELECT record_id, fetched_at, {BAR_COLUMNS_SQL} FROM usable_records"

STREAM_LIVE_RETURNS = f"""
WITH {FEED_CTES},
lagged AS (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS previous FROM winners)
SELECT ticker, trade_date, record_id, close, {pct_return("close", "previous")} AS close_pct_return,
       {log_return("close", "previous")} AS close_log_return
FROM lagged"""

STREAM_UNIVERSE = f"""
WITH {FEED_CTES}
SELECT ticker, count(*) AS rows, min(trade_date) AS start_date, max(trade_date) AS end_date,
       if(count(*) >= 50, 'yes', 'no') AS include, list(fetched_at ORDER BY fetched_at)[50] AS qualified_at
FROM deliveries GROUP BY ticker"""

STREAM_HOURLY_CANDLES = f"""
WITH {FEED_CTES}
SELECT ticker, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS records,
       first(close ORDER BY fetched_at, record_id) AS open, max(close) AS high, min(close) AS low,
       last(close ORDER BY fetched_at, record_id) AS close
FROM deliveries
WHERE {is_positive_finite("close")} AND epoch_us(fetched_at) - trade_ms::HUGEINT * 1000 BETWEEN 0 AND 86399999999 GROUP BY ALL"""

STREAM_FETCH_BURSTS = f"""
WITH {FEED_CTES},
pauses AS (
    SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (PARTITION BY ticker ORDER BY fetched_at) AS pause
    FROM deliveries),
bursts AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY ticker ORDER BY fetched_at) AS burst FROM pauses)
SELECT ticker, min(fetched_at) AS first_at, max(fetched_at) AS last_at, count(*) AS records
FROM bursts GROUP BY ticker, burst"""

STREAM_PRICE_ALERTS = f"""
WITH {FEED_CTES}, {DAILY_SERIES_CTES}
SELECT record_id, fed.ticker, fed.trade_date, fed.close, base.trade_date AS base_date, base.close AS base_close,
       fed.close / base.close AS ratio
FROM usable_records AS fed ASOF JOIN day_closes AS base ON fed.ticker = base.ticker AND fed.trade_date > base.trade_date
WHERE NOT isnan(ratio) AND (ratio > 1.2 OR ratio < 0.8)"""
