"""DuckDB reference queries for :mod:`pricepanel.plans.market`, except those that need linear algebra."""

from pricepanel.plans.shared_sql import DAILY_SERIES_CTES, is_positive_finite

EQUAL_WEIGHT_INDEX = f"""
WITH {DAILY_SERIES_CTES}
SELECT trade_date, count(*) AS tickers, count(*) FILTER (close > prev_close) AS advancers,
       count(*) FILTER (close < prev_close) AS decliners, avg(log_return) AS market_return,
       100 * exp(sum(avg(log_return)) OVER (ORDER BY trade_date)) AS level
FROM day_returns GROUP BY trade_date"""

SECTOR_WEIGHTED_RETURNS = f"""
WITH {DAILY_SERIES_CTES}
SELECT coalesce(listings.sector, 'unknown') AS sector, trade_date, count(*) AS tickers,
       sum(prev_close * shares_issued) AS start_value,
       sum(prev_close * shares_issued * pct_return) / start_value AS weighted_return,
       start_value / sum(start_value) OVER (PARTITION BY trade_date) AS value_share
FROM day_returns JOIN listings USING (ticker) WHERE shares_issued > 0 GROUP BY 1, 2"""

TOP_MOVERS = f"""
WITH {DAILY_SERIES_CTES}
SELECT trade_date, if(pct_return > 0, 'gain', 'loss') AS side,
       (row_number() OVER (PARTITION BY trade_date, side ORDER BY abs(pct_return) DESC, ticker))::INTEGER AS rank,
       ticker, close, pct_return
FROM day_returns WHERE pct_return <> 0 QUALIFY rank <= 5"""

MARKET_BETAS = f"""
WITH {DAILY_SERIES_CTES},
points AS (SELECT ticker, log_return AS y, market_return AS x FROM day_returns JOIN market USING (trade_date)),
lines AS (
    SELECT ticker, count(*) AS n, CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS beta,
           avg(y) - beta * avg(x) AS alpha,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) ** 2 END AS r_squared
    FROM points GROUP BY ticker HAVING n >= 50)
SELECT lines.*, sqrt(sum((y - alpha - beta * x) ** 2) / (count(*) - 2)) AS residual_volatility
FROM lines JOIN points USING (ticker) GROUP BY ALL"""

CAPPED_INDEX_WEIGHTS = f"""
WITH RECURSIVE day_turnover AS (
    SELECT ticker, trade_date, max(turnover) AS turnover FROM price_bars WHERE {is_positive_finite("turnover")} GROUP BY ALL),
members AS MATERIALIZED (
    SELECT date_trunc('month', trade_date)::DATE AS month, ticker, sum(turnover) AS turnover
    FROM day_turnover GROUP BY ALL),
passes AS (
    SELECT month, 0 AS pass, greatest(0.05, 2 / count(*)) AS cap, 1 / sum(turnover) AS scale FROM members GROUP BY month
    UNION ALL
    SELECT month, pass + 1, cap,
           (1 - cap * count(*) FILTER (scale * turnover > cap)) / sum(turnover) FILTER (scale * turnover <= cap)
    FROM passes JOIN members USING (month) WHERE pass < 21 GROUP BY month, pass, cap)
SELECT month, ticker, turnover, least(cap, scale * turnover) AS weight
FROM members JOIN passes USING (month) WHERE pass = 21"""

ACTION_EVENT_STUDY = f"""
WITH {DAILY_SERIES_CTES},
anchors AS (
    SELECT ticker, ex_date, kind, min(day) AS day_zero FROM corporate_actions JOIN day_returns USING (ticker)
    WHERE trade_date - ex_date BETWEEN 0 AND 7 GROUP BY ALL)
SELECT kind, (day - day_zero)::INTEGER AS day_offset, count(*) AS events,
       avg(log_return - market_return) AS mean_abnormal,
       sum(mean_abnormal) OVER (PARTITION BY kind ORDER BY day_offset) AS cumulative
FROM anchors JOIN day_returns USING (ticker) JOIN market USING (trade_date)
WHERE abs(day - day_zero) <= 5 GROUP BY 1, 2"""

MOMENTUM_QUINTILES = f"""
WITH {DAILY_SERIES_CTES},
entrants AS (
    SELECT last.ticker, (last.month + INTERVAL 1 MONTH)::DATE AS month, late.close / early.close AS signal,
           next.close / last.close - 1 AS outcome
    FROM month_closes AS last
    JOIN month_closes AS late ON late.ticker = last.ticker AND late.month = last.month - INTERVAL 1 MONTH
    JOIN month_closes AS early ON early.ticker = last.ticker AND early.month = last.month - INTERVAL 12 MONTH
    LEFT JOIN month_closes AS next ON next.ticker = last.ticker AND next.month = last.month + INTERVAL 1 MONTH
    WHERE last.month < (SELECT max(month) FROM month_closes)),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY signal, ticker) AS rank,
           count(*) OVER (PARTITION BY month) AS n
    FROM entrants)
SELECT month, (5 * (rank - 1) // n + 1)::INTEGER AS quintile, count(*) AS tickers, count(outcome) AS priced,
       avg(outcome) AS mean_return
FROM ranked GROUP BY ALL"""

_PEER_PAIRS = f"""{DAILY_SERIES_CTES},
listed AS (SELECT * FROM day_returns JOIN listings USING (ticker)),
pairs AS MATERIALIZED (
    SELECT a.ticker, b.ticker AS peer, count(*) AS common_days,
           round(corr(a.log_return, b.log_return), 12) AS correlation
    FROM listed AS a JOIN listed AS b USING (industry_id, trade_date) WHERE a.ticker <> b.ticker GROUP BY ALL
    HAVING count(*) >= 60 AND min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return))"""

CORRELATED_PEERS = f"""
WITH {_PEER_PAIRS}
SELECT ticker, (row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, peer))::INTEGER AS rank, peer,
       common_days, correlation
FROM pairs QUALIFY rank <= 3"""

CORRELATION_GROUPS = f"""
WITH RECURSIVE {_PEER_PAIRS},
edges AS (SELECT ticker AS source, peer FROM pairs WHERE correlation >= 0.6),
reach AS (
    SELECT DISTINCT ticker, ticker AS reached FROM day_closes
    UNION SELECT ticker, peer FROM reach JOIN edges ON reached = source)
SELECT ticker, min(reached) AS group_ticker, count(*) AS group_size,
       (SELECT count(*) FROM edges WHERE source = ticker) AS links
FROM reach GROUP BY ticker"""
