"""DuckDB reference queries for :mod:`pricepanel.plans.ingest_steps`, except steps that return numbers as text."""

from pricepanel.plans.shared_sql import DOWNLOADS_CTES, epoch_ms_to_date, json_type_name

TICKER_FROM_FILENAME = (
    f"WITH {DOWNLOADS_CTES} SELECT relative_path, ticker FROM downloads"
)

RELATIVE_PATH = """
SELECT relative_path, CASE WHEN relative_path LIKE 'downloads/%' THEN relative_path[11:] END AS path_in_folder
FROM raw_files"""

READ_PAYLOAD_TEXT = f"WITH {DOWNLOADS_CTES} SELECT relative_path, text FROM downloads"

PARSE_PAYLOADS = f"""
WITH {DOWNLOADS_CTES} SELECT relative_path, CASE WHEN parsed_as = 'whole' THEN top_kind END AS top_kind FROM documents"""

SALVAGE_EMBEDDED_ARRAYS = (
    f"WITH {DOWNLOADS_CTES} SELECT relative_path, parsed_as FROM documents"
)

UNWRAP_RECORD_LISTS = f"""
WITH {DOWNLOADS_CTES} SELECT relative_path, list_key, len(records)::INTEGER AS elements FROM documents"""

CLASSIFY_PAYLOADS = f"WITH {DOWNLOADS_CTES} SELECT relative_path, status FROM documents"

EXPLODE_RECORDS = f"""
WITH {DOWNLOADS_CTES}
SELECT relative_path, position, {json_type_name("coalesce(json_type(record), 'NULL')")} AS json_type FROM elements"""

RESOLVE_DATE_FIELD = f"""
WITH {DOWNLOADS_CTES} SELECT relative_path, position, try_cast(stamp_ms AS BIGINT) AS stamp_ms FROM raw_records"""

DROP_MISSING_DATES = f"""
WITH {DOWNLOADS_CTES}
SELECT relative_path, position, trade_date FROM raw_records WHERE reason IS NULL OR reason = 'no_close'"""

DROP_MISSING_CLOSES = f"WITH {DOWNLOADS_CTES} SELECT relative_path, position, trade_date, close FROM raw_bars"

COERCE_PRICE = f"WITH {DOWNLOADS_CTES} SELECT relative_path, position, open, high, low, close, turnover FROM typed_records"

COERCE_VOLUME = f"WITH {DOWNLOADS_CTES} SELECT relative_path, position, share_volume, trade_volume FROM typed_records"

EPOCH_MS_TO_DATE = f"""
SELECT record_id, {epoch_ms_to_date("trade_ms")} AS utc_date, {epoch_ms_to_date("trade_ms::HUGEINT + 19800000")} AS local_date
FROM bar_feed"""

RECORD_COUNTS = f"WITH {DOWNLOADS_CTES} SELECT relative_path, rows FROM manifest"

DATE_COVERAGE = (
    f"WITH {DOWNLOADS_CTES} SELECT relative_path, start_date, end_date FROM manifest"
)

JOIN_MANIFEST_PAYLOADS = """
SELECT ticker, relative_path, raw_files.filesize_bytes, modified_at
FROM manifest_rows JOIN raw_files USING (relative_path) WHERE status = 'has_data'"""
