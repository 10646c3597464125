"""DuckDB SQL equivalents of the queries in :mod:`pricepanel.plans.series`."""

from pricepanel.plans.shared_sql import DAILY_SERIES_CTES, is_positive_finite

PER_TICKER_SMOOTHING = f"""
WITH RECURSIVE {DAILY_SERIES_CTES},
moves AS MATERIALIZED (
    SELECT *, greatest(close - prev_close, 0) AS rise, greatest(prev_close - close, 0) AS fall FROM days),
smoothed AS (
    SELECT ticker, day, trade_date, close, close AS ema, NULL::DOUBLE AS gain, NULL::DOUBLE AS loss
    FROM moves WHERE day = 1
    UNION ALL
    SELECT moves.ticker, moves.day, moves.trade_date, moves.close, (19 * ema + 2 * moves.close) / 21,
           coalesce((13 * gain + rise) / 14, rise), coalesce((13 * loss + fall) / 14, fall)
    FROM smoothed JOIN moves ON moves.ticker = smoothed.ticker AND moves.day = smoothed.day + 1)
SELECT ticker, trade_date, close, ema AS ema_20, 100 * gain / nullif(gain + loss, 0) AS rsi_14 FROM smoothed"""

ROLLING_VOLATILITY = f"""
WITH {DAILY_SERIES_CTES}
SELECT ticker, trade_date, CASE WHEN count(close) OVER short = 20 THEN avg(close) OVER short END AS average_20,
       CASE WHEN count(log_return) OVER short = 20 THEN stddev(log_return) OVER short * sqrt(252) END AS volatility_20,
       CASE WHEN count(log_return) OVER long = 60 THEN stddev(log_return) OVER long * sqrt(252) END AS volatility_60
FROM days
WINDOW short AS (PARTITION BY ticker ORDER BY day ROWS 19 PRECEDING),
       long AS (PARTITION BY ticker ORDER BY day ROWS 59 PRECEDING)"""

YEARLY_HIGHS_LOWS = f"""
WITH {DAILY_SERIES_CTES}
SELECT *, max(close) OVER w AS prior_high, min(close) OVER w AS prior_low, count(*) OVER w AS prior_days,
       coalesce(close > prior_high, false) AS new_high, coalesce(close < prior_low, false) AS new_low
FROM day_closes
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date
             RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)"""

MAX_DRAWDOWNS = f"""
WITH {DAILY_SERIES_CTES},
peaks AS (SELECT *, max(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS peak FROM day_closes),
troughs AS (
    SELECT ticker, peak, close / peak AS ratio, CASE WHEN ratio < 1 THEN trade_date END AS trough_date FROM peaks
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY ratio, trade_date) = 1)
SELECT ticker, 1 - ratio AS max_drawdown,
       max(trade_date) FILTER (trade_date < trough_date AND close = peak) AS peak_date, trough_date,
       min(trade_date) FILTER (trade_date > trough_date AND close >= peak) AS recovery_date
FROM troughs JOIN day_closes USING (ticker) GROUP BY ALL"""

RETURN_RISK_SUMMARY = f"""
WITH {DAILY_SERIES_CTES},
years AS (
    SELECT ticker, year(trade_date)::INTEGER AS year, count(*) AS n, avg(pct_return) AS mean_return,
           stddev(pct_return) * sqrt(252) AS volatility,
           list(pct_return ORDER BY pct_return)[:ceil(count(*) / 20)::INTEGER] AS tail
    FROM day_returns GROUP BY 1, 2 HAVING n >= 20)
SELECT * EXCLUDE (tail), tail[-1] AS var_95, list_avg(tail) AS shortfall_95 FROM years"""

MONTHLY_BARS = f"""
WITH day_bars AS (
    SELECT ticker, trade_date, max(open) FILTER {is_positive_finite("open")} AS open, max(high) FILTER {is_positive_finite("high")} AS high,
           min(low) FILTER {is_positive_finite("low")} AS low, max(close) AS close, max(turnover) AS turnover,
           max(share_volume) AS share_volume, max(trade_volume) AS trade_volume
    FROM price_bars WHERE {is_positive_finite("close")} GROUP BY ALL)
SELECT ticker, date_trunc('month', trade_date)::DATE AS month, count(*) AS days, arg_min(open, trade_date) AS open,
       max(high) AS high, min(low) AS low, arg_max(close, trade_date) AS close, sum(turnover) AS turnover,
       sum(share_volume)::BIGINT AS share_volume, sum(trade_volume)::BIGINT AS trade_volume
FROM day_bars GROUP BY ALL"""

_MONTH_COLUMNS = ", ".join(
    f"max(change) FILTER (month(month) = {n}) AS m{n:02d}" for n in range(1, 13)
)

MONTHLY_RETURN_GRID = f"""
WITH {DAILY_SERIES_CTES},
changes AS (
    SELECT own.*, own.close / before.close - 1 AS change
    FROM month_closes AS own LEFT JOIN month_closes AS before
      ON before.ticker = own.ticker AND before.month = own.month - INTERVAL 1 MONTH),
years AS (
    SELECT ticker, year(month)::INTEGER AS year, {_MONTH_COLUMNS}, arg_max(close, month) AS close
    FROM changes GROUP BY ALL)
SELECT own.* EXCLUDE (close), own.close / before.close - 1 AS year_return
FROM years AS own LEFT JOIN years AS before ON before.ticker = own.ticker AND before.year = own.year - 1"""

MONTHLY_LIQUIDITY = f"""
WITH {DAILY_SERIES_CTES},
trading AS (
    SELECT ticker, trade_date, max(turnover) AS value, max(share_volume) AS shares
    FROM price_bars WHERE {is_positive_finite("close")} GROUP BY ALL)
SELECT ticker, date_trunc('month', trade_date)::DATE AS month, count(*) AS active_days,
       sum(value) / sum(shares) AS vwap, median(value) AS median_turnover,
       1000000 * avg(abs(log_return) / value) AS illiquidity
FROM trading JOIN days USING (ticker, trade_date) WHERE {is_positive_finite("value")} AND shares > 0 GROUP BY ALL"""

ADJUSTED_RETURNS = f"""
WITH {DAILY_SERIES_CTES},
actions AS (SELECT DISTINCT ticker, ex_date, kind, amount FROM corporate_actions WHERE {is_positive_finite("amount")}),
paired AS (
    SELECT *, ex_date > prev_date AND ex_date <= trade_date AS is_due FROM days LEFT JOIN actions USING (ticker)),
adjusted AS (
    SELECT ticker, trade_date, close,
           close / coalesce(product(amount) FILTER (kind = 'split' AND ex_date > trade_date), 1) AS adjusted_close,
           coalesce(product(amount) FILTER (kind = 'split' AND is_due), 1)
           * (close + coalesce(sum(amount) FILTER (kind = 'dividend' AND is_due), 0))
           / prev_close AS gross_return
    FROM paired GROUP BY ticker, trade_date, close, prev_close)
SELECT *, coalesce(product(gross_return) OVER (PARTITION BY ticker ORDER BY trade_date), 1) AS wealth FROM adjusted"""

RENAMED_SERIES = f"""
WITH RECURSIVE {DAILY_SERIES_CTES},
renames AS (SELECT ticker AS old, renamed_to AS new FROM listings WHERE renamed_to IS NOT NULL),
walks AS (
    SELECT DISTINCT ticker, ticker AS reached, [ticker] AS visited FROM day_closes
    UNION ALL
    SELECT ticker, new, list_append(visited, new) FROM walks JOIN renames ON reached = old WHERE new NOT IN visited),
ended AS (SELECT * FROM walks WHERE reached NOT IN (SELECT old FROM renames)),
joined AS (
    SELECT coalesce(reached, ticker) AS final_ticker, trade_date, ticker,
           coalesce(len(visited) - 1, 0)::INTEGER AS hops, close
    FROM day_closes LEFT JOIN ended USING (ticker)
    QUALIFY row_number() OVER (PARTITION BY final_ticker, trade_date ORDER BY hops, ticker) = 1)
SELECT *, ln(close / lag(close) OVER (PARTITION BY final_ticker ORDER BY trade_date)) AS log_return FROM joined"""

SHARE_CLASS_SPREAD = f"""
WITH {DAILY_SERIES_CTES},
listed AS (SELECT * FROM day_closes JOIN listings USING (ticker)),
ratios AS (
    SELECT x.ticker, n.ticker AS voting_ticker, x.trade_date, max(n.trade_date) AS voting_date,
           arg_max(x.close / n.close, n.trade_date) AS ratio
    FROM listed AS x JOIN listed AS n ON x.issuer_id = n.issuer_id AND x.trade_date - n.trade_date BETWEEN 0 AND 7
    WHERE x.share_class = 'X' AND n.share_class = 'N' GROUP BY ALL)
SELECT *, avg(ratio) OVER (PARTITION BY ticker, voting_ticker ORDER BY trade_date ROWS 19 PRECEDING) AS average_ratio
FROM ratios"""
