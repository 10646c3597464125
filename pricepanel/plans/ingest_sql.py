"""DuckDB reference queries for :mod:`pricepanel.plans.ingest`."""

from pricepanel.plans.shared_sql import (
    BAR_COLUMNS_SQL,
    DOWNLOADS_CTES,
    PRICE_FILES_CTES,
    STORED_MANIFEST_CTE,
    VALUE_COLUMNS_SQL,
    bar_returns,
    epoch_ms_to_date,
    json_type_name,
    is_positive_finite,
)

BUILD_MANIFEST = f"WITH {DOWNLOADS_CTES} SELECT * FROM manifest"

NORMALIZE_PRICES = f"WITH {DOWNLOADS_CTES} SELECT {BAR_COLUMNS_SQL} FROM raw_bars"

RAW_TO_RETURNS = f"""
WITH {DOWNLOADS_CTES}, {bar_returns("raw_panel")}
SELECT {BAR_COLUMNS_SQL}, close_pct_return, close_log_return FROM bar_returns"""

RETURNS_FROM_DOWNLOADS = RAW_TO_RETURNS

STAGE_COUNTS = f"""
WITH {DOWNLOADS_CTES}
SELECT 'files' AS stage, '' AS ticker, count(*) AS n FROM manifest
UNION ALL SELECT 'candidates', '', count(*) FROM manifest WHERE status = 'has_data'
UNION ALL SELECT 'selected', '', count(*) FROM long_enough
UNION ALL SELECT 'bars', '', count(*) FROM raw_bars
UNION ALL SELECT 'panel', '', count(*) FROM raw_panel
UNION ALL SELECT 'returns', '', count(*) FROM raw_panel
UNION ALL SELECT 'ticker_bars', manifest.ticker, count(position)
          FROM manifest LEFT JOIN raw_bars USING (relative_path) WHERE status = 'has_data' GROUP BY ALL"""

REFRESH_TICKER_STORE = f"""
WITH {DOWNLOADS_CTES}, {PRICE_FILES_CTES}
SELECT {BAR_COLUMNS_SQL}, 'new' AS origin FROM raw_bars
UNION ALL
SELECT {BAR_COLUMNS_SQL}, 'kept' FROM file_bars WHERE ticker NOT IN (SELECT ticker FROM raw_records WHERE is_object)"""

INCREMENTAL_MANIFEST = f"""
WITH {DOWNLOADS_CTES}, {STORED_MANIFEST_CTE},
compared AS (
    SELECT relative_path,
           CASE WHEN stored.status IS NULL THEN 'new' WHEN manifest.status IS NULL THEN 'gone'
                WHEN stored.filesize_bytes = manifest.filesize_bytes THEN 'same' ELSE 'changed' END AS change,
           CASE WHEN change IN ('new', 'changed') THEN manifest ELSE stored END AS entry
    FROM manifest FULL JOIN stored USING (relative_path))
SELECT relative_path, change, entry.ticker, entry.status, entry.rows, entry.start_date, entry.end_date,
       entry.filesize_bytes
FROM compared"""

LOCAL_DATE_BARS = f"""
WITH {DOWNLOADS_CTES}
SELECT ticker, {epoch_ms_to_date("stamp_ms + 19800000")} AS trade_date, raw_bars.trade_date AS utc_date, {VALUE_COLUMNS_SQL}
FROM raw_bars"""

NEWEST_DOWNLOAD_BARS = f"""
WITH {DOWNLOADS_CTES}
SELECT {BAR_COLUMNS_SQL}, relative_path FROM raw_bars JOIN raw_files USING (relative_path)
QUALIFY rank() OVER (PARTITION BY ticker, trade_date ORDER BY modified_at DESC, relative_path) = 1"""

REJECTED_RECORD_REASONS = f"""
WITH {DOWNLOADS_CTES} SELECT relative_path, position, ticker, reason FROM raw_records WHERE reason IS NOT NULL"""

PAYLOAD_PARSE_REPORT = f"""
WITH {DOWNLOADS_CTES}
SELECT relative_path, parsed_as, top_kind, list_key,
       count(*) FILTER (is_object) AS objects, count(*) FILTER (NOT is_object) AS others
FROM documents LEFT JOIN raw_records USING (relative_path) GROUP BY ALL"""

RAW_KEY_CENSUS = f"""
WITH {DOWNLOADS_CTES}
SELECT member.key AS field, {json_type_name("member.type")} AS json_type,
       count(*) AS records, count(DISTINCT relative_path) AS files,
       member.key IN ('tradeDate', 'd', 'date', 'open', 'high', 'low', 'close', 'v', 'turnover', 'shareVolume',
                      'tradeVolume') AS known
FROM raw_records, json_each(record) AS member WHERE is_object GROUP BY ALL"""

TICKER_FILE_COLLISIONS = f"""
WITH {DOWNLOADS_CTES}
SELECT ticker, count(*) AS files, count(DISTINCT content) AS versions, sum(filesize_bytes)::BIGINT AS total_bytes,
       first(relative_path ORDER BY modified_at DESC, relative_path) AS newest_path
FROM downloads GROUP BY ticker HAVING count(*) > 1"""

RECONCILE_RAW_WITH_PANEL = f"""
WITH {DOWNLOADS_CTES},
fresh AS (SELECT ticker, trade_date, list(DISTINCT close ORDER BY close) AS raw FROM raw_bars GROUP BY ALL),
kept AS (SELECT ticker, trade_date, list(DISTINCT close ORDER BY close) AS panel FROM price_bars GROUP BY ALL),
spans AS (SELECT ticker, min(trade_date) AS start_date, max(trade_date) AS end_date FROM fresh GROUP BY ALL)
SELECT ticker, start_date, end_date,
       count(*) FILTER (raw::VARCHAR = panel::VARCHAR) AS same_days,
       count(*) FILTER (raw::VARCHAR <> panel::VARCHAR) AS different_days,
       count(*) FILTER (panel IS NULL) AS raw_only_days, count(*) FILTER (raw IS NULL) AS panel_only_days
FROM fresh FULL JOIN kept USING (ticker, trade_date) JOIN spans USING (ticker)
WHERE trade_date BETWEEN start_date AND end_date GROUP BY ALL"""

INGEST_SKIP_REPORT = f"""
WITH any_files AS (SELECT * REPLACE (relative_path || '.json' AS relative_path) FROM raw_files),
{DOWNLOADS_CTES.replace("raw_files", "any_files")},
found AS (
    SELECT relative_path[:-6] AS path, status AS now, parsed_as, count(position) AS found_rows,
           count(*) FILTER (is_object) AS objects, count(position) FILTER (reason IS NULL) AS bars
    FROM documents LEFT JOIN raw_records USING (relative_path) GROUP BY ALL)
SELECT relative_path, ticker,
       CASE WHEN now IS NULL THEN 'vanished' WHEN now = 'error' THEN 'unreadable'
            WHEN parsed_as = 'none' THEN 'unparsable' WHEN now = 'invalid_json' THEN 'no_list'
            WHEN objects = 0 THEN 'no_rows' WHEN bars = 0 THEN 'all_dropped' ELSE 'written' END AS outcome,
       rows AS listed_rows, coalesce(found_rows, 0) AS found_rows, coalesce(bars, 0) AS bars
FROM manifest_rows LEFT JOIN found ON path = relative_path WHERE status = 'has_data'"""

IDENTIFY_STRAY_DOWNLOADS = f"""
WITH {DOWNLOADS_CTES},
file_points AS (
    SELECT DISTINCT relative_path, ticker, trade_date, close FROM raw_bars ANTI JOIN listings USING (ticker)
    WHERE {is_positive_finite("close")}),
strays AS (SELECT relative_path, ticker, count(*) AS points FROM file_points GROUP BY ALL),
panel_points AS (SELECT DISTINCT ticker AS owner, trade_date, close FROM price_bars),
overlap AS (
    SELECT relative_path AS path, owner, count(*) AS shared
    FROM file_points JOIN panel_points USING (trade_date, close) GROUP BY ALL)
SELECT strays.*, count(owner) AS candidates, first(owner ORDER BY shared DESC, owner) AS matched_ticker,
       max(shared) AS shared_points
FROM strays LEFT JOIN overlap ON path = relative_path AND shared >= 10 AND 2 * shared >= points GROUP BY ALL"""
