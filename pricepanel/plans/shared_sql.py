"""Shared DuckDB SQL common table expressions (CTEs) and macros used by the ``*_sql`` modules."""

VALUE_COLUMNS_SQL = "open, high, low, close, turnover, share_volume, trade_volume"
BAR_COLUMNS_SQL = f"ticker, trade_date, {VALUE_COLUMNS_SQL}"


def not_nan(column: str) -> str:
    """Return SQL that replaces NaN with null."""
    return f"nullif({column}, 'nan'::DOUBLE)"


def is_positive_finite(column: str) -> str:
    """Return a SQL predicate that checks whether the column is positive and finite."""
    return f"({column} > 0 AND isfinite({column}))"


def parse_iso_date(text: str) -> str:
    """Return SQL that parses a ``YYYY-MM-DD`` string with an optional time as a date, or null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d.*)?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text}[:10] AS DATE) END"


def epoch_ms_to_date(epoch_ms: str) -> str:
    """Return SQL that converts epoch milliseconds to a UTC date, or null outside the years 1 to 9999."""
    in_range = f"{epoch_ms} BETWEEN -62135596800000 AND 253402300799999"
    return f"CASE WHEN {in_range} THEN DATE '1970-01-01' + floor(({epoch_ms}) / 86400000)::INTEGER END"


def price(text: str) -> str:
    """Return SQL that parses a decimal string as a double."""
    pattern = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS DOUBLE) END"


def volume(text: str) -> str:
    """Return SQL that parses a whole-number string as a 64-bit integer."""
    return f"CASE WHEN {price(text)} % 1 = 0 THEN try_cast({text} AS BIGINT) END"


def json_type_name(duckdb_type: str) -> str:
    """Return SQL that maps the DuckDB type of a JSON value to the standard JSON type name."""
    return (
        f"CASE WHEN {duckdb_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' "
        f"WHEN {duckdb_type} = 'VARCHAR' THEN 'string' ELSE lower({duckdb_type}) END"
    )


def pct_return(close: str, prev_close: str) -> str:
    """Return SQL for the simple return. A move away from a zero close gives signed infinity."""
    return not_nan(
        f"CASE WHEN {prev_close} <> 0 THEN {close} / {prev_close} - 1 "
        f"WHEN {prev_close} = 0 AND {close} <> 0 THEN sign({close}) * 'inf'::DOUBLE END"
    )


def log_return(close: str, prev_close: str) -> str:
    """Return SQL for the log return. Non-finite results become null."""
    return f"ln(CASE WHEN {is_positive_finite(f'({close} / {prev_close})')} THEN {close} / {prev_close} END)"


_TIEBREAK_KEYS = [
    *map(not_nan, ("close", "open", "high", "low", "turnover")),
    "share_volume",
    "trade_volume",
]
TIEBREAK_ORDER = ", ".join(f"{key} NULLS FIRST" for key in _TIEBREAK_KEYS)
REVERSE_TIEBREAK_ORDER = ", ".join(f"{key} DESC NULLS LAST" for key in _TIEBREAK_KEYS)


def bar_returns(panel: str) -> str:
    """Build the ``bar_returns`` CTE: each bar in ``panel`` with its previous close and date, and both returns."""
    return f"""
numbered_bars AS MATERIALIZED (
    SELECT {BAR_COLUMNS_SQL}, {not_nan("close")} AS price,
           row_number() OVER (PARTITION BY ticker ORDER BY trade_date, {TIEBREAK_ORDER}) AS place
    FROM {panel}),
filled_bars AS (
    SELECT *, last_value(price IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY place) AS filled FROM numbered_bars),
lagged_bars AS (
    SELECT *, lag(price) OVER w AS prev_close, lag(filled) OVER w AS prev_filled, lag(trade_date) OVER w AS prev_date
    FROM filled_bars WINDOW w AS (PARTITION BY ticker ORDER BY place)),
bar_returns AS (
    SELECT *, {pct_return("filled", "prev_filled")} AS close_pct_return,
           {log_return("price", "prev_close")} AS close_log_return
    FROM lagged_bars)"""


DAILY_SERIES_CTES = f"""
day_closes AS (
    SELECT ticker, trade_date, max(close) AS close FROM price_bars WHERE {is_positive_finite("close")} GROUP BY ALL),
lagged_days AS (
    SELECT *, lag(close) OVER w AS prev_close, lag(trade_date) OVER w AS prev_date, row_number() OVER w AS day
    FROM day_closes WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)),
days AS (SELECT *, ln(close / prev_close) AS log_return, close / prev_close - 1 AS pct_return FROM lagged_days),
day_returns AS (SELECT * FROM days WHERE prev_close IS NOT NULL),
market AS (SELECT trade_date, avg(log_return) AS market_return FROM day_returns GROUP BY ALL),
month_closes AS (
    SELECT ticker, date_trunc('month', trade_date)::DATE AS month, arg_max(close, trade_date) AS close
    FROM day_closes GROUP BY ALL)"""

FEED_CTES = f"""
deliveries AS (SELECT DISTINCT *, {epoch_ms_to_date("nullif(trade_ms, 0)")} AS trade_date FROM bar_feed),
usable_records AS (SELECT * FROM deliveries WHERE trade_date IS NOT NULL AND close IS NOT NULL),
winners AS (
    SELECT * FROM usable_records
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, record_id DESC) = 1)"""

STORED_MANIFEST_CTE = f"""
stored AS (
    SELECT * REPLACE ({parse_iso_date("start_date")} AS start_date, {parse_iso_date("end_date")} AS end_date) FROM manifest_rows),
candidates AS (SELECT * REPLACE (coalesce(rows, 0) AS rows) FROM stored WHERE status = 'has_data')"""

SELECTED_TICKERS_CTE = "picked AS (SELECT DISTINCT ticker FROM ticker_picks WHERE lower(include) = 'yes' AND ticker IS NOT NULL)"


def _cast_value_columns(column_exprs: dict[str, str]) -> str:
    return ", ".join(
        f"{(volume if name.endswith('_volume') else price)(text)} AS {name}"
        for name, text in column_exprs.items()
    )


_CSV_FIELD = """("(?:[^"]|"")*"|[^,]*),"""
_CSV_COLUMN_EXPRS = {
    name: f"""trim(fields[list_position(names, '{name}')], '"')"""
    for name in BAR_COLUMNS_SQL.split(", ")
}

PRICE_FILES_CTES = rf"""
price_files AS (
    SELECT file_name[:-5] AS ticker, file_name, content,
           [line FOR line IN regexp_split_to_array(content, '\r?\n') IF trim(line, E' \t') <> ''] AS lines
    FROM bar_files WHERE ends_with(file_name, '.csv')),
price_lines AS (
    SELECT ticker, [trim(name, '"') FOR name IN string_split(lines[1], ',')] AS names,
           regexp_extract_all(unnest(lines[2:]) || ',', '{_CSV_FIELD}', 1) AS fields
    FROM price_files),
file_bars AS (
    SELECT ticker, {parse_iso_date(_CSV_COLUMN_EXPRS["trade_date"])} AS trade_date,
           {_cast_value_columns({name: _CSV_COLUMN_EXPRS[name] for name in VALUE_COLUMNS_SQL.split(", ")})}
    FROM price_lines)"""

_WHITESPACE_PATTERN = r"[\s\x0B\x1C-\x1F\x{85}\p{Z}]"
_RAW_COLUMN_NAMES = {name: f"raw_{name}" for name in VALUE_COLUMNS_SQL.split(", ")}


def _is_truthy(value: str) -> str:
    return f"""coalesce(({value})::VARCHAR NOT IN ('null', 'false', '0', '0.0', '-0.0', '""', '[]', '{{}}'), false)"""


DOWNLOADS_CTES = rf"""
downloads AS (
    SELECT *, regexp_extract(relative_path, '([^/]*)\.[^.]*$', 1) AS ticker,
           regexp_replace(decode(content, 'ignore'), '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g') AS text
    FROM raw_files WHERE regexp_matches(relative_path, '(?i)\.(json|txt)$')),
attempts AS MATERIALIZED (
    SELECT *, regexp_extract(text, '(?s)\[.*\]') AS embedded,
           CASE WHEN json_valid(text) THEN 'whole' WHEN json_valid(embedded) THEN 'salvaged'
                ELSE 'none' END AS parsed_as,
           CASE parsed_as WHEN 'whole' THEN text WHEN 'salvaged' THEN embedded END AS parsed
    FROM downloads),
wrapped_lists AS (
    SELECT relative_path, arg_min(member.key, member.id) AS list_key, arg_min(member.value, member.id) AS list
    FROM attempts, json_each(parsed) AS member WHERE parsed[1] = '{{' AND member.type = 'ARRAY' GROUP BY ALL),
documents AS MATERIALIZED (
    SELECT relative_path, ticker, filesize_bytes, parsed_as, list_key,
           CASE WHEN parsed[1] = '[' THEN 'array' WHEN parsed[1] = '{{' THEN 'object'
                WHEN parsed IS NOT NULL THEN 'scalar' END AS top_kind,
           json_extract(CASE WHEN top_kind = 'array' THEN parsed ELSE list::VARCHAR END, '$[*]') AS records,
           CASE WHEN text IS NULL THEN 'error' WHEN text = '' THEN 'empty_file' WHEN records IS NULL THEN 'invalid_json'
                WHEN len(records) = 0 THEN 'empty_array' ELSE 'has_data' END AS status
    FROM attempts LEFT JOIN wrapped_lists USING (relative_path)),
elements AS (
    SELECT relative_path, ticker, (generate_subscripts(records, 1) - 1)::INTEGER AS position, unnest(records) AS record
    FROM documents),
raw_records AS MATERIALIZED (
    SELECT *, coalesce(json_type(record) = 'OBJECT', false) AS is_object,
           CASE WHEN {_is_truthy("record -> '$.tradeDate'")} THEN record -> '$.tradeDate'
                WHEN {_is_truthy("record -> '$.d'")} THEN record -> '$.d' ELSE record -> '$.date' END AS raw_date,
           CASE WHEN json_type(raw_date) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                     OR regexp_full_match(raw_date::VARCHAR, '" *[+-]?\d+ *"')
                THEN trunc(try_cast(raw_date ->> '$' AS DOUBLE)) END AS stamp_ms,
           {epoch_ms_to_date("stamp_ms")} AS trade_date,
           record ->> '$.open' AS raw_open, record ->> '$.high' AS raw_high, record ->> '$.low' AS raw_low,
           coalesce(record ->> '$.close',
                    CASE WHEN {_is_truthy("record -> '$.v'")} THEN record ->> '$.v' END) AS raw_close,
           record ->> '$.turnover' AS raw_turnover,
           record ->> '$.shareVolume' AS raw_share_volume, record ->> '$.tradeVolume' AS raw_trade_volume,
           CASE WHEN NOT is_object THEN 'not_object' WHEN NOT {_is_truthy("raw_date")} THEN 'no_date'
                WHEN trade_date IS NULL THEN 'bad_date' WHEN raw_close IS NULL THEN 'no_close' END AS reason
    FROM elements),
typed_records AS (SELECT *, {_cast_value_columns(_RAW_COLUMN_NAMES)} FROM raw_records),
raw_bars AS (SELECT * FROM typed_records WHERE reason IS NULL),
manifest AS (
    SELECT documents.ticker, relative_path, status, count(position) AS rows,
           min(trade_date) AS start_date, max(trade_date) AS end_date, filesize_bytes
    FROM documents LEFT JOIN raw_records USING (relative_path) GROUP BY ALL),
long_enough AS (SELECT DISTINCT ticker FROM manifest WHERE rows >= 100 AND start_date <= DATE '2018-01-01'),
raw_panel AS (SELECT * FROM raw_bars SEMI JOIN long_enough USING (ticker))"""
