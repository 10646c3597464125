"""DuckDB SQL equivalents of the queries in :mod:`pricepanel.plans.selection_steps`."""

from pricepanel.plans.shared_sql import SELECTED_TICKERS_CTE, STORED_MANIFEST_CTE
from pricepanel.plans.universe_sql import SELECTION_RULE_AUDIT

PARSE_ISO_DATE = (
    f"WITH {STORED_MANIFEST_CTE} SELECT relative_path, start_date, end_date FROM stored"
)

FORMAT_ISO_DATE = f"""
WITH {STORED_MANIFEST_CTE}
SELECT relative_path, coalesce(start_date::VARCHAR, '') AS start_date, coalesce(end_date::VARCHAR, '') AS end_date
FROM stored"""

DEFAULT_ROW_COUNT = "SELECT relative_path, coalesce(rows, 0) AS rows FROM manifest_rows"

SORT_MANIFEST = (
    f"WITH {STORED_MANIFEST_CTE} SELECT * FROM stored ORDER BY relative_path"
)

FILTER_HAS_DATA = (
    f"WITH {STORED_MANIFEST_CTE} SELECT * FROM stored WHERE status = 'has_data'"
)

SPAN_DAYS = f"SELECT relative_path, span_days FROM ({SELECTION_RULE_AUDIT})"

RULE_MIN_ROWS = f"SELECT relative_path, rows_ok FROM ({SELECTION_RULE_AUDIT})"

RULE_MIN_START = f"SELECT relative_path, start_ok FROM ({SELECTION_RULE_AUDIT})"

RULE_MIN_SPAN = f"SELECT relative_path, span_ok FROM ({SELECTION_RULE_AUDIT})"

FLAG_INCLUDED = f"""
WITH {STORED_MANIFEST_CTE}
SELECT ticker, relative_path, rows, start_date, end_date, include
FROM candidates JOIN ({SELECTION_RULE_AUDIT}) USING (ticker, relative_path)"""

RANK_BY_COVERAGE = f"""
WITH {STORED_MANIFEST_CTE}
SELECT ticker, relative_path, rows, start_date, end_date, if(rows >= 50, 'yes', 'no') AS include
FROM candidates ORDER BY rows DESC, ticker, relative_path"""

SELECTED_TICKERS = f"WITH {SELECTED_TICKERS_CTE} SELECT ticker FROM picked"

WRITE_MANIFEST = f"WITH {STORED_MANIFEST_CTE} SELECT * FROM stored"

WRITE_SELECTION = FLAG_INCLUDED
