"""Per-ticker price store: one directory per ticker, with nine-column CSV part files whose names sort in date order.

Ticker ``ABC`` is stored in ``series/shard=<two hex digits>/symbol=ABC``. Sharding keeps directory listings small, and
long series are split across multiple tasks and part files. A ticker with no bars has a single header-only part file.

On a local or mounted disk, Hadoop may spawn a process per file and directory, and commits the directories serially on
one machine. To avoid this, tasks write single-part series directly to such disks, replacing each file atomically.
"""

import math
import os
import uuid
from collections.abc import Iterator
from contextlib import suppress
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    make_valid_utf8,
    md5,
    raise_error,
    struct,
    substring,
    substring_index,
    to_csv,
)

from pricepanel.functions.numbers import format_price
from pricepanel.functions.paths import PRICE_FILE_SUFFIX, sanitize_folder_name
from pricepanel.operators.ordered_groups import MAX_UNSLICED_ROWS
from pricepanel.operators.panel import (
    keep_selected_prices,
    series_sort_keys,
    sort_within_ticker,
    union_price_sets,
)
from pricepanel.operators.price_files import (
    PriceFiles,
    parse_price_files,
    with_ticker_from_filename,
)
from pricepanel.schemas import (
    BAR_COLUMNS,
    BARS_SCHEMA,
    BINARY_FILE_DDL,
    PRICE_COLUMNS,
    STRING,
    schema,
)
from pricepanel.session import (
    session_defaults,
    get_shuffle_partitions,
    estimate_task_count,
)
from pricepanel.sources.csv_tables import CSV_DIALECT
from pricepanel.sources.folders import Folder
from pricepanel.storage import filesystem
from pricepanel.storage.output import batch_file_listing, writer
from pricepanel.storage.scratch import materialize, materialize_with_counts

_FOLDER_KEY = ["shard", "symbol"]
_HEADER = f"{','.join(BAR_COLUMNS)}\n".encode()
# Temporary file prefix. Readers skip names that start with an underscore.
_UNFINISHED = "_unfinished-"
# Spark's partition discovery time is quadratic in the number of directories.
_FOLDERS_PER_SCAN = 10_000
# Series with at most this many bars are not worth splitting across tasks, however small the other series are.
_ALWAYS_SHORT = 1000
# Each part file gets its own parser, and the default buffer of a million characters is far larger than most files.
_PARSER_BUFFER = 2**14


def _with_partition_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            "shard": substring(md5("ticker"), 1, 2),
            "symbol": sanitize_folder_name(col("ticker")),
        }
    )


def _partition_path() -> Column:
    return concat(lit("shard="), "shard", lit("/symbol="), "symbol")


def _csv_fields() -> list[Column | str]:
    return [
        format_price(col(name)).alias(name) if name in PRICE_COLUMNS else name
        for name in BAR_COLUMNS
    ]


def _join_lines_by_series(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, bytes]]:
    """Yield the (``ticker``, ``folder``) key and concatenated ``line`` values for each run of rows sharing that key."""
    for batch in batches:
        keys = batch.select(["ticker", "folder"])
        lines = batch["line"].to_numpy(zero_copy_only=False)
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["folder"]).run_ends.to_pylist()]
        ):
            yield keys.slice(start, 1), b"".join(lines[start:end])


def _write_single_parts(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one part file per ticker. Skip and yield tickers whose directories hold anything besides a single part."""
    for series_key, chunks in groupby(_join_lines_by_series(batches), itemgetter(0)):
        folder = f"{root}/{series_key['folder'][0].as_py()}"
        os.makedirs(folder, exist_ok=True)
        part, *extra_files = [
            name for name in os.listdir(folder) if not name.startswith(_UNFINISHED)
        ] or ["part-00000.csv"]
        if extra_files or not (part.startswith("part-") and part.endswith(".csv")):
            yield series_key.select(["ticker"])
            continue
        with open(f"{folder}/{_UNFINISHED}{uuid.uuid4().hex}", "xb") as temp_file:
            temp_file.write(_HEADER)
            temp_file.writelines(chunk for _, chunk in chunks)
        os.replace(temp_file.name, f"{folder}/{part}")


def _has_part_file(root: str, folder: Column) -> Column:
    """Check whether a directory under ``root`` contains a file Spark would read (neither hidden nor empty)."""

    def has_data_file(path: str) -> bool:
        with suppress(FileNotFoundError), os.scandir(path) as entries:
            visible_entries = (
                entry for entry in entries if not entry.name.startswith(("_", "."))
            )
            return any(
                entry.is_file() and entry.stat().st_size for entry in visible_entries
            )
        return False

    @arrow_udf("boolean")
    def has_data_file_udf(folders: pa.Array) -> pa.Array:
        return pa.array(
            (
                name is not None and has_data_file(f"{root}/{name}")
                for name in folders.to_pylist()
            ),
            pa.bool_(),
        )

    return has_data_file_udf(folder)


class TickerStore(PriceFiles):
    """Price series stored under ``store_dir``, partitioned by ticker. Overwrites affect only the tickers written."""

    def __init__(self, spark: SparkSession, store_dir: str) -> None:
        self._spark = spark
        self._path = f"{store_dir}/series"

    def exists(self) -> bool:
        """Return whether the store contains any tickers."""
        return any(
            name.startswith("shard=")
            for name in filesystem.iter_child_names(self._spark, self._path)
        )

    def having_file(self, tickers: DataFrame) -> DataFrame:
        if root := self._disk_path():
            return (
                _with_partition_columns(tickers)
                .filter(_has_part_file(root, _partition_path()))
                .drop(*_FOLDER_KEY)
            )
        listing = self._load_files(
            self._spark.read.format("binaryFile").schema(BINARY_FILE_DDL)
        )
        folders = listing.select(
            substring_index(substring_index("path", "/", -3), "/", 2).alias("folder")
        )
        return (
            _with_partition_columns(tickers)
            .join(folders, _partition_path() == folders["folder"], "left_semi")
            .drop(*_FOLDER_KEY)
        )

    def bars(self, tickers: DataFrame | None = None) -> DataFrame:
        reader = self._spark.read.format("csv").options(
            **CSV_DIALECT, enforceSchema=False
        )
        reader = reader.option("inputBufferSize", _PARSER_BUFFER)
        if tickers is None:
            stored_bars = self._load_files(reader.schema(BARS_SCHEMA))
        else:
            stored_bars = self._load_folders(
                reader.schema(schema(BARS_SCHEMA, **dict.fromkeys(_FOLDER_KEY, STRING)))
            )
            # Dynamic partition pruning requires a filter on the ticker list, so use one to drop null tickers.
            stored_bars = stored_bars.join(
                _with_partition_columns(tickers.filter(col("ticker") >= "")),
                _FOLDER_KEY,
                "left_semi",
            )
        return stored_bars.select(*BAR_COLUMNS).fillna({"ticker": ""})

    def replace(self, bars: DataFrame) -> None:
        """Overwrite the series of each ticker in ``bars``. The input is read repeatedly and should be cheap to scan."""
        bars = bars.select(*BAR_COLUMNS)
        if self._disk_path():
            remaining_tickers = self._write_short_series(bars)
            if remaining_tickers.isEmpty():
                return
            bars = bars.join(
                remaining_tickers, col("ticker").eqNullSafe(col("name")), "left_semi"
            )
        sorted_bars = sort_within_ticker(_with_partition_columns(bars), _FOLDER_KEY)
        self._writer(sorted_bars.select(*_csv_fields(), *_FOLDER_KEY)).csv(self._path)

    def clear(self, tickers: DataFrame) -> None:
        """Overwrite each ticker's series with a header-only file. ``tickers`` must be distinct."""
        if self._disk_path():
            repartitioned = tickers.dropna(subset="ticker").repartition(
                self._spark.sparkContext.defaultParallelism, "ticker"
            )
            tickers = self._write_lines(repartitioned, lit("")).union(
                tickers.select("ticker").filter(isnull("ticker"))
            )
            if tickers.isEmpty():
                return
        headers = _with_partition_columns(tickers).select(
            *(lit(name).alias(name) for name in BAR_COLUMNS), *_FOLDER_KEY
        )
        self._writer(headers).option("header", False).csv(self._path)

    def _disk_path(self) -> str | None:
        """Return the store's path if it is on a local or mounted disk, otherwise None."""
        scheme, _, path = filesystem.qualify_path(self._spark, self._path).partition(
            ":"
        )
        return path if scheme == "file" else None

    def _write_short_series(self, bars: DataFrame) -> DataFrame:
        """Write the series that fit in a single task and return the remaining tickers in a ``name`` column."""
        bar_counts = bars.groupBy(col("ticker").alias("name")).count()
        bar_counts, totals = materialize_with_counts(
            bar_counts, "series-sizes", bars=col("count")
        )
        max_rows = min(
            MAX_UNSLICED_ROWS,
            math.ceil(totals["bars"] / get_shuffle_partitions(self._spark)),
        )
        deferred_tickers = bar_counts.filter(
            (col("count") > max(max_rows, _ALWAYS_SHORT)) | isnull("name")
        ).select("name")
        deferred_tickers = materialize(deferred_tickers, "long-series")
        sorted_bars = (
            bars.join(
                deferred_tickers, col("ticker").eqNullSafe(col("name")), "left_anti"
            )
            .repartition(estimate_task_count(self._spark, totals["bars"]), "ticker")
            .sortWithinPartitions("ticker", *series_sort_keys())
        )
        line = concat(to_csv(struct(*_csv_fields()), CSV_DIALECT), lit("\n"))
        return deferred_tickers.union(self._write_lines(sorted_bars, line))

    def _write_lines(self, rows: DataFrame, line: Column) -> DataFrame:
        """Write each ticker's contiguous ``rows`` to one part file and return tickers needing a partition overwrite."""
        lines = _with_partition_columns(rows).select(
            "ticker",
            _partition_path().alias("folder"),
            line.cast("binary").alias("line"),
        )
        root = self._disk_path()
        os.makedirs(root, exist_ok=True)
        skipped_tickers = materialize(
            lines.mapInArrow(partial(_write_single_parts, root), "ticker string"),
            "unwritten",
        )
        self._spark.catalog.refreshByPath(self._path)
        return skipped_tickers

    def _load_files(self, reader: DataFrameReader) -> DataFrame:
        """Load all part files without partition columns."""
        with batch_file_listing(self._spark):
            return reader.option("recursiveFileLookup", True).load(self._path)

    def _load_folders(self, reader: DataFrameReader) -> DataFrame:
        """Load all part files with ``shard`` and ``symbol`` columns. Large stores are loaded in batches of shards."""
        names = filesystem.list_child_names(self._spark, self._path)
        shards = [f"{self._path}/{name}" for name in names if name.startswith("shard=")]
        # Tickers are hash-partitioned, so one shard's size is representative of the rest.
        shard_size = (
            len(filesystem.list_child_names(self._spark, shards[0])) if shards else 0
        )
        batch_size = math.ceil(_FOLDERS_PER_SCAN / max(1, shard_size))
        with batch_file_listing(self._spark):
            if len(shards) <= batch_size:
                return reader.load(self._path)
            reader = reader.option("basePath", self._path)
            with session_defaults(
                self._spark,
                {"spark.sql.sources.parallelPartitionDiscovery.threshold": "1"},
            ):
                return reduce(
                    DataFrame.union,
                    (
                        reader.load(shards[i : i + batch_size])
                        for i in range(0, len(shards), batch_size)
                    ),
                )

    @staticmethod
    def _writer(rows: DataFrame) -> DataFrameWriter:
        dynamic_overwrite_writer = (
            writer(rows).mode("overwrite").option("partitionOverwriteMode", "dynamic")
        )
        return dynamic_overwrite_writer.partitionBy(*_FOLDER_KEY).options(**CSV_DIALECT)


class _FlatCsvFolder(PriceFiles):
    """A flat directory of ``<ticker>.csv`` files whose column layouts may differ."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._folder = Folder.at(spark, location)
        listing = self._folder.list_files(spark, recursive=False)
        self.files = with_ticker_from_filename(
            listing.withColumn("file_name", col("relative_path"))
        )

    def having_file(self, tickers: DataFrame) -> DataFrame:
        return keep_selected_prices(tickers, self.files)

    def bars(self, tickers: DataFrame | None = None) -> DataFrame:
        files = (
            self.files if tickers is None else keep_selected_prices(self.files, tickers)
        )
        read_error = raise_error(
            concat(lit("Cannot read the price file "), "file_name")
        )
        text = make_valid_utf8(coalesce(col("content").cast("string"), read_error))
        return parse_price_files(self._folder.read(files).withColumn("content", text))


class PriceFolder(PriceFiles):
    """A directory with a :class:`TickerStore`, external ``<ticker>.csv`` files, or both. The store takes precedence."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        store = TickerStore(spark, location)
        self._parts: list[PriceFiles] = [store] if store.exists() else []
        names = filesystem.iter_child_names(spark, location)
        if not self._parts or any(name.endswith(PRICE_FILE_SUFFIX) for name in names):
            csv_folder = _FlatCsvFolder(spark, location)
            if self._parts:
                csv_folder.files = csv_folder.files.subtract(
                    store.having_file(csv_folder.files)
                )
            self._parts.append(csv_folder)

    def having_file(self, tickers: DataFrame) -> DataFrame:
        return reduce(
            DataFrame.unionByName,
            (source.having_file(tickers) for source in self._parts),
        )

    def bars(self, tickers: DataFrame | None = None) -> DataFrame:
        return union_price_sets(source.bars(tickers) for source in self._parts)


def scan_price_csvs(spark: SparkSession, location: str) -> DataFrame:
    """Read all bars in a :class:`PriceFolder`. Tickers are strings, so ``00000022`` keeps its leading zeros."""
    return PriceFolder(spark, location).bars()


def write_prices_by_ticker(bars: DataFrame, store_dir: str) -> None:
    """Materialize ``bars`` once and overwrite the stored series of its tickers, leaving other tickers unchanged."""
    TickerStore(bars.sparkSession, store_dir).replace(
        materialize(bars.select(*BAR_COLUMNS), "bars")
    )
