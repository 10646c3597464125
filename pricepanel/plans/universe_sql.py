"""DuckDB SQL equivalents of the queries in :mod:`pricepanel.plans.universe`."""

from pricepanel.plans.shared_sql import (
    BAR_COLUMNS_SQL,
    SELECTED_TICKERS_CTE,
    PRICE_FILES_CTES,
    STORED_MANIFEST_CTE,
)

SELECT_UNIVERSE = f"""
WITH {STORED_MANIFEST_CTE}
SELECT ticker, relative_path, rows, start_date, end_date,
       if(rows >= 100 AND start_date <= DATE '2018-01-01', 'yes', 'no') AS include
FROM candidates"""

SELECTION_RULE_AUDIT = f"""
WITH {STORED_MANIFEST_CTE}
SELECT ticker, relative_path, (end_date - start_date)::INTEGER AS span_days, rows >= 50 AS rows_ok,
       coalesce(start_date <= DATE '2018-01-01', false) AS start_ok, coalesce(span_days >= 365, true) AS span_ok,
       if(rows_ok AND start_ok AND span_ok, 'yes', 'no') AS include
FROM candidates"""

SELECTION_THRESHOLD_SWEEP = f"""
WITH {STORED_MANIFEST_CTE},
grid AS (
    SELECT [50, 100, 250][i // 9 + 1] AS min_rows, ['off', '2017-01-01', '2018-01-01'][i // 3 % 3 + 1] AS latest_start,
           [0, 365, 730][i % 3 + 1] AS min_span_days
    FROM range(27) AS settings(i))
SELECT min_rows, latest_start, min_span_days, count(ticker) AS files, count(DISTINCT ticker) AS tickers,
       coalesce(sum(rows), 0)::BIGINT AS records
FROM grid LEFT JOIN candidates
  ON rows >= min_rows AND (latest_start = 'off' OR start_date <= try_cast(latest_start AS DATE))
     AND (min_span_days = 0 OR coalesce(end_date - start_date >= min_span_days, true))
GROUP BY ALL"""

UNIVERSE_CHANGES = f"""
WITH {SELECTED_TICKERS_CTE},
fresh AS (SELECT ticker, bool_or(include = 'yes') AS passes FROM ({SELECT_UNIVERSE}) GROUP BY ticker)
SELECT ticker, CASE WHEN picked.ticker IS NULL THEN 'added' WHEN passes THEN 'kept' ELSE 'dropped' END AS change,
       CASE WHEN change = 'dropped' THEN if(passes IS NULL, 'no_data', 'failed_rules') END AS reason
FROM picked FULL JOIN fresh USING (ticker) WHERE passes OR picked.ticker IS NOT NULL"""

POINT_IN_TIME_UNIVERSE = """
WITH months AS (
    SELECT ticker, unnest(generate_series(date_trunc('month', min(trade_date)),
                                          (SELECT max(trade_date) FROM price_bars), INTERVAL 1 MONTH))::DATE AS month
    FROM price_bars GROUP BY ticker)
SELECT ticker, month, count(*) AS rows_so_far, max(trade_date) AS last_date,
       if(rows_so_far >= 100 AND last_date >= month, 'yes', 'no') AS include
FROM months JOIN price_bars USING (ticker) WHERE trade_date <= last_day(month) GROUP BY ticker, month"""

ASSEMBLE_PANEL = f"WITH {SELECTED_TICKERS_CTE}, {PRICE_FILES_CTES} SELECT {BAR_COLUMNS_SQL} FROM file_bars JOIN picked USING (ticker)"

MISSING_SELECTED_TICKERS = f"""
WITH {SELECTED_TICKERS_CTE}, {PRICE_FILES_CTES}
SELECT ticker, if(lines IS NULL, 'no_file', 'no_rows') AS reason
FROM picked LEFT JOIN price_files USING (ticker) WHERE lines IS NULL OR len(lines) < 2"""

CSV_LAYOUT_CENSUS = rf"""
WITH {PRICE_FILES_CTES}
SELECT regexp_split_to_array(content, '\r?\n')[1] AS header, count(*) AS files,
       sum(len(lines[2:]))::BIGINT AS data_lines,
       coalesce(array_to_string([name FOR name IN string_split('{BAR_COLUMNS_SQL}', ', ')
                                 IF name NOT IN string_split(header, ',')], ','), '') AS missing,
       coalesce(array_to_string([name FOR name IN string_split(header, ',')
                                 IF name NOT IN string_split('{BAR_COLUMNS_SQL}', ', ')], ','), '') AS extra
FROM price_files GROUP BY header"""

SELECTION_LIST_AUDIT = """
WITH entries AS (
    SELECT ticker, count(*) FILTER (lower(include) = 'yes') AS yes_entries,
           count(*) FILTER (lower(include) = 'no') AS no_entries, count(*) - yes_entries - no_entries AS unclear_entries
    FROM ticker_picks WHERE ticker IS NOT NULL GROUP BY ticker),
judged AS (
    SELECT *, yes_entries > 0 AS selected, yes_entries > 0 AND no_entries > 0 AS conflicting,
           ticker IN (SELECT ticker FROM listings) AS listed
    FROM entries)
SELECT *, (SELECT min(ticker) FROM listings WHERE NOT listed AND lower(trim(ticker)) = lower(trim(judged.ticker)))
       AS suggested_ticker
FROM judged"""
