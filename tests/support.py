"""Helpers for building small test tables and comparing results regardless of row order."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from pricepanel.plans.shared_sql import DAILY_SERIES_CTES
from pricepanel.schemas import INPUT_TABLE_SCHEMAS

NOON = datetime(2020, 1, 1, 12, tzinfo=UTC)


def day(offset: int) -> date:
    """Return the date ``offset`` days after 2020-01-01."""
    return date(2020, 1, 1) + timedelta(offset)


def to_epoch_ms(utc_date: date, hours: float = 18.5) -> int:
    """Convert a UTC date and time of day to epoch milliseconds."""
    return (utc_date - date(1970, 1, 1)).days * 86_400_000 + int(hours * 3_600_000)


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLE_SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Return the result of :func:`make_arrow_table` as a Spark DataFrame."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(data_dir: Path, **rows: Iterable[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet, leaving unspecified tables empty."""
    for name in INPUT_TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])),
            data_dir / f"{name}.parquet",
            write_statistics=False,
        )
    return str(data_dir)


def make_download(
    path: str, content: str | bytes | None, modified_at: datetime = NOON
) -> dict:
    """Build a ``raw_files`` row."""
    data = content.encode() if isinstance(content, str) else content
    return {
        "relative_path": path,
        "filesize_bytes": len(data or b""),
        "modified_at": modified_at,
        "content": data,
    }


def closes(
    ticker: str, prices: Sequence[float | None], first_day: int = 0
) -> list[dict]:
    """Build ``price_bars`` rows from closing prices on consecutive days."""
    return [
        {"ticker": ticker, "trade_date": day(first_day + i), "close": price}
        for i, price in enumerate(prices)
    ]


def make_feed_rows(*records: tuple[int, int, int, float]) -> list[dict]:
    """Build ``bar_feed`` rows for ticker A from ``(id, minutes after noon, session day, close)`` tuples."""
    return [
        {
            "record_id": record_id,
            "fetched_at": NOON + timedelta(minutes=minutes),
            "ticker": "A",
        }
        | {"trade_ms": to_epoch_ms(day(session_day)), "close": close}
        for record_id, minutes, session_day, close in records
    ]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLE_SCHEMAS:
            connection.execute(
                f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def reference_daily_returns(data_dir: str) -> pd.DataFrame:
    """Compute daily returns in DuckDB, independently of Spark, ordered by ticker and trade date."""
    return run_sql(
        f"WITH {DAILY_SERIES_CTES} FROM day_returns ORDER BY ticker, trade_date",
        data_dir,
    ).to_pandas()


def collect_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Convert a DataFrame, Arrow table or iterable of rows to a list of tuples, preserving order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return [tuple(row) for row in result]


def _sort_key(row: tuple) -> tuple:
    """Return a sort key with non-float values first, so rounding errors cannot reorder rows that have a key."""
    exact = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    floats = [
        (
            (0, value)
            if isinstance(value, float) and not math.isnan(value)
            else (1, repr(value))
        )
        for value in row
    ]
    return exact, floats


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b and type(a) is type(b)


def assert_same_rows(actual, expected, tolerance: float = 1e-11) -> None:
    """Assert that two results have the same rows in any order, including duplicates, within a float tolerance."""
    actual = sorted(collect_rows(actual), key=_sort_key)
    expected = sorted(collect_rows(expected), key=_sort_key)
    for got, want in zip(actual, expected):
        assert all(
            _values_match(a, b, tolerance) for a, b in zip(got, want, strict=True)
        ), f"{got} is not {want}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as the reference SQL result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def write_files(base_dir: Path, contents: dict[str, str]) -> str:
    """Write text files under ``base_dir``, creating parent directories as needed."""
    for name, content in contents.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_text(content, encoding="utf-8")
    return str(base_dir)


def read_csv_lines(output_dir: Path | str) -> list[str]:
    """Read the lines of Spark's CSV part files in filename order, keeping only the first header."""
    parts = [
        path.read_text(encoding="utf-8").splitlines()
        for path in sorted(Path(output_dir).glob("part-*.csv"))
    ]
    assert len({lines[0] for lines in parts}) == 1
    return parts[0][:1] + [line for lines in parts for line in lines[1:]]


def series_folder(store_dir: Path | str, ticker: str) -> Path:
    """Return a ticker's partition directory in a per-ticker store."""
    (partition_dir,) = Path(store_dir).glob(f"series/*/symbol={ticker}")
    return partition_dir


class SimulatedStop(Exception):
    """Raised by a test to simulate the job being killed."""


def stop(*arguments: object, **options: object) -> None:
    """Raise :class:`SimulatedStop`. Patch this over any function to interrupt the job at that call."""
    raise SimulatedStop
