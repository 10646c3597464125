"""Explicit schemas for every table that the library reads or writes. Schemas are never inferred."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE, TIMESTAMP = DateType(), TimestampType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``columns``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


PRICE_COLUMNS = ("open", "high", "low", "close", "turnover")
VOLUME_COLUMNS = ("share_volume", "trade_volume")
VALUE_COLUMNS = PRICE_COLUMNS + VOLUME_COLUMNS
BAR_KEY = ("ticker", "trade_date")
BAR_COLUMNS = BAR_KEY + VALUE_COLUMNS
RETURN_COLUMNS = ("close_pct_return", "close_log_return")

BAR_VALUES_SCHEMA = schema(
    **dict.fromkeys(PRICE_COLUMNS, DOUBLE), **dict.fromkeys(VOLUME_COLUMNS, BIGINT)
)
BARS_SCHEMA = schema(schema(ticker=STRING, trade_date=DATE), BAR_VALUES_SCHEMA)
RETURNS_SCHEMA = schema(BARS_SCHEMA, **dict.fromkeys(RETURN_COLUMNS, DOUBLE))

RAW_FILES_SCHEMA = schema(
    relative_path=STRING, filesize_bytes=BIGINT, modified_at=TIMESTAMP, content=BINARY
)
BINARY_FILE_DDL = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
MANIFEST_SCHEMA = schema(
    ticker=STRING,
    relative_path=STRING,
    status=STRING,
    rows=BIGINT,
    start_date=DATE,
    end_date=DATE,
    filesize_bytes=BIGINT,
)
SELECTION_SCHEMA = schema(
    ticker=STRING,
    relative_path=STRING,
    rows=BIGINT,
    start_date=DATE,
    end_date=DATE,
    include=STRING,
)
BAR_FEED_SCHEMA = schema(
    schema(record_id=BIGINT, fetched_at=TIMESTAMP, ticker=STRING, trade_ms=BIGINT),
    BAR_VALUES_SCHEMA,
)

INPUT_TABLE_SCHEMAS = {
    "raw_files": RAW_FILES_SCHEMA,
    "manifest_rows": schema(
        ticker=STRING,
        relative_path=STRING,
        status=STRING,
        rows=BIGINT,
        start_date=STRING,
        end_date=STRING,
        filesize_bytes=BIGINT,
    ),
    "bar_files": schema(file_name=STRING, content=STRING),
    "ticker_picks": schema(ticker=STRING, include=STRING),
    "price_bars": BARS_SCHEMA,
    "bar_feed": BAR_FEED_SCHEMA,
    "listings": schema(
        ticker=STRING,
        issuer_id=BIGINT,
        share_class=STRING,
        sector=STRING,
        industry_id=BIGINT,
        shares_issued=BIGINT,
        renamed_to=STRING,
    ),
    "corporate_actions": schema(
        action_id=BIGINT, ticker=STRING, ex_date=DATE, kind=STRING, amount=DOUBLE
    ),
    "trading_days": schema(trade_date=DATE, is_open=BOOLEAN),
}
