"""DuckDB SQL equivalents of the queries in :mod:`pricepanel.plans.quality`."""

from pricepanel.plans.returns_sql import UPSERT_BAR_FEED
from pricepanel.plans.shared_sql import (
    BAR_COLUMNS_SQL,
    DAILY_SERIES_CTES,
    REVERSE_TIEBREAK_ORDER,
    VALUE_COLUMNS_SQL,
    not_nan,
    is_positive_finite,
)

ONE_BAR_PER_DAY = f"""
SELECT {BAR_COLUMNS_SQL}, count(*) OVER day AS row_count, count(DISTINCT ({VALUE_COLUMNS_SQL})) OVER day AS versions
FROM price_bars WINDOW day AS (PARTITION BY ticker, trade_date)
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY {REVERSE_TIEBREAK_ORDER}) = 1"""

BAR_QUALITY_ROLLUP = """
WITH dated AS (SELECT * RENAME (ticker AS symbol), year(trade_date)::INTEGER AS bar_year FROM price_bars)
SELECT ['ticker_year', 'ticker', 'year', 'all'][grouping(symbol, bar_year) + 1] AS level,
       coalesce(symbol, '') AS ticker, coalesce(bar_year, 0) AS year, count(*) AS bars,
       count(*) - count(DISTINCT (symbol, trade_date)) AS repeated,
       count(*) FILTER (close IS NULL) AS null_close, count(*) FILTER (close <= 0) AS nonpositive_close,
       count(*) FILTER (open IS NULL OR high IS NULL OR low IS NULL) AS missing_range,
       count(*) FILTER (high < low) AS inverted_range, count(*) FILTER (close < low OR close > high) AS close_outside,
       count(*) FILTER (share_volume IS NULL OR share_volume <= 0) AS no_volume
FROM dated GROUP BY CUBE (symbol, bar_year) HAVING count(*) > 0"""

STALE_PRICE_RUNS = f"""
WITH {DAILY_SERIES_CTES},
islands AS (
    SELECT *, day - row_number() OVER (PARTITION BY ticker, close ORDER BY day) AS island,
           max(day) OVER (PARTITION BY ticker) AS last_day
    FROM days)
SELECT ticker, min(trade_date) AS start_date, max(trade_date) AS end_date, count(*) AS days, close,
       max(day) = max(last_day) AS ongoing
FROM islands GROUP BY ticker, close, island HAVING count(*) >= 5"""

RETURN_OUTLIERS = f"""
WITH {DAILY_SERIES_CTES},
usual AS (
    SELECT ticker, median(log_return) AS centre, mad(log_return) AS spread FROM day_returns
    GROUP BY ticker HAVING count(*) >= 50 AND spread > 0)
SELECT ticker, trade_date, close, prev_close, log_return, (log_return - centre) / (1.4826 * spread) AS score
FROM day_returns JOIN usual USING (ticker) WHERE abs(score) > 6"""

MISSING_SESSIONS = """
WITH lives AS (SELECT ticker, min(trade_date) AS born, max(trade_date) AS gone FROM price_bars GROUP BY ticker),
sessions AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS number FROM trading_days WHERE is_open),
missed AS (
    SELECT ticker, trade_date, number - row_number() OVER (PARTITION BY ticker ORDER BY number) AS island
    FROM lives JOIN sessions ON trade_date BETWEEN born AND gone ANTI JOIN price_bars USING (ticker, trade_date))
SELECT ticker, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS sessions
FROM missed GROUP BY ticker, island"""

CALENDAR_FILLED_CLOSES = f"""
WITH {DAILY_SERIES_CTES},
lives AS (SELECT ticker, min(trade_date) AS born, max(trade_date) AS gone FROM day_closes GROUP BY ticker),
grid AS (SELECT ticker, trade_date FROM lives JOIN trading_days ON trade_date BETWEEN born AND gone WHERE is_open)
SELECT grid.ticker, grid.trade_date, close, known.trade_date AS source_date,
       (grid.trade_date - known.trade_date)::INTEGER AS age_days
FROM grid ASOF JOIN day_closes AS known ON grid.ticker = known.ticker AND grid.trade_date >= known.trade_date"""

CLOSED_DAY_BARS = """
WITH closed AS (
    SELECT trade_date,
           (SELECT max(trade_date) FROM trading_days WHERE is_open AND trade_date < own.trade_date) AS last_session
    FROM trading_days AS own WHERE NOT is_open),
traded AS (SELECT DISTINCT ticker, trade_date AS last_session, true AS has_bar FROM price_bars)
SELECT ticker, trade_date, count(*) AS bars, last_session, last_session NOTNULL AND has_bar ISNULL AS session_is_free
FROM price_bars JOIN closed USING (trade_date) LEFT JOIN traded USING (ticker, last_session) GROUP BY ALL"""

SLIPPED_DECIMALS = """
SELECT * FROM (
    SELECT ticker, trade_date, low, high, close, close / 10 ** unnest(range(-9, 10)) AS repaired_close FROM price_bars
    WHERE low > 0 AND close NOT BETWEEN low AND high)
WHERE repaired_close <> close AND repaired_close BETWEEN low * 0.999 AND high * 1.001"""

SPLIT_CHECK = f"""
WITH {DAILY_SERIES_CTES},
splits AS (SELECT DISTINCT ticker, ex_date, amount FROM corporate_actions WHERE kind = 'split' AND {is_positive_finite("amount")}),
due AS (
    SELECT ticker, trade_date, product(amount) AS amount FROM day_returns JOIN splits USING (ticker)
    WHERE ex_date > prev_date AND ex_date <= trade_date GROUP BY ALL),
around AS (
    SELECT *, list(close) OVER (PARTITION BY ticker ORDER BY day ROWS BETWEEN 2 PRECEDING AND 1 FOLLOWING) AS near
    FROM days)
SELECT ticker, trade_date, coalesce(amount, 1) AS announced, prev_close / close AS observed,
       CASE WHEN announced = 1 THEN 'unannounced'
            WHEN observed BETWEEN 0.8 * announced AND 1.25 * announced
                 AND abs(ln(observed / announced)) < abs(ln(observed)) THEN 'confirmed'
            ELSE 'contradicted' END AS verdict
FROM around LEFT JOIN due USING (ticker, trade_date)
WHERE announced <> 1 OR len(near) = 4 AND (list_min(near[:2]) / list_max(near[3:]) >= 1.4
                                           OR list_max(near[:2]) / list_min(near[3:]) <= 1 / 1.4)"""

_WITHOUT_NAN = ", ".join(
    f"{not_nan(name)} AS {name}"
    for name in ("open", "high", "low", "close", "turnover")
)

CURATED_PANEL = f"""
WITH merged AS (SELECT * REPLACE ({_WITHOUT_NAN}) FROM ({UPSERT_BAR_FEED})),
shifted AS (
    SELECT *, [close / 10 ** places FOR places IN range(-9, 10)
               IF places <> 0 AND close / 10 ** places BETWEEN low * 0.999 AND high * 1.001] AS fitting
    FROM merged),
repaired AS (
    SELECT * REPLACE (coalesce(if(low > 0 AND close NOT BETWEEN low AND high, fitting[1], NULL), close) AS close)
    FROM shifted),
priced AS MATERIALIZED (SELECT {BAR_COLUMNS_SQL} FROM repaired WHERE {is_positive_finite("close")}),
late AS ({CLOSED_DAY_BARS.replace("price_bars", "priced")}),
moved AS (
    SELECT ticker, coalesce(last_session, trade_date) AS trade_date, {VALUE_COLUMNS_SQL}
    FROM priced LEFT JOIN late USING (ticker, trade_date) WHERE coalesce(session_is_free, true)),
curated AS MATERIALIZED (SELECT {BAR_COLUMNS_SQL} FROM ({ONE_BAR_PER_DAY.replace("price_bars", "moved")})),
checked AS MATERIALIZED ({SPLIT_CHECK.replace("price_bars", "curated")}),
adjusted AS (
    SELECT curated.*, verdict AS split_status, close / coalesce((
        SELECT product(announced) FROM checked AS later
        WHERE later.ticker = curated.ticker AND later.trade_date > curated.trade_date AND verdict = 'confirmed'
    ), 1) AS adjusted_close
    FROM curated LEFT JOIN checked USING (ticker, trade_date))
SELECT *, ln(adjusted_close / lag(adjusted_close) OVER (PARTITION BY ticker ORDER BY trade_date)) AS log_return
FROM adjusted"""
