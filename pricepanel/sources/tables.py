"""Readers for the input tables, each stored as a ``<name>.parquet`` file or folder in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from pricepanel.operators.manifest import with_parsed_dates
from pricepanel.schemas import INPUT_TABLE_SCHEMAS
from pricepanel.storage import filesystem


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the long panel, ``price_bars``."""
    return load_table(spark, data_dir, "price_bars")


def load_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``manifest_rows`` with its dates parsed."""
    return with_parsed_dates(load_table(spark, data_dir, "manifest_rows"))


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition a table with one file per row for parsing. The first column must hold the file name.

    The content compresses so well that one input split can take minutes to parse. The table is therefore
    repartitioned if it has fewer partitions than there are cores; otherwise it is not shuffled.
    """
    cores = files.sparkSession.sparkContext.defaultParallelism
    return (
        files.repartition(cores, files.columns[0])
        if files.rdd.getNumPartitions() < cores
        else files
    )


def load_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``raw_files`` or ``bar_files``, partitioned for parallel parsing."""
    return repartition_files(load_table(spark, data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int = 64 * 2**30
) -> DataFrame:
    """Stream an input table's Parquet files, reading about ``max_batch_bytes`` per micro-batch."""
    if not filesystem.exists(spark, f"{data_dir}/{name}.parquet"):
        raise FileNotFoundError(f"No table {name} in {data_dir}")
    reader = spark.readStream.schema(INPUT_TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    # The streaming file source accepts a single file only through a glob pattern, hence the braces.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
