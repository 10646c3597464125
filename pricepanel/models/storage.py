"""Model persistence. Models have few parameters, so they are stored as JSON and applied as column expressions."""

from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import SparkSession

from pricepanel.storage import filesystem


@dataclass(frozen=True)
class Saveable:
    """Base class for dataclasses whose fields are plain numbers, strings, lists and dictionaries."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fields to a JSON file."""
        filesystem.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an instance from a JSON file written by :meth:`save`."""
        fields = filesystem.read_json(spark, path)
        if fields is None:
            raise FileNotFoundError(
                f"No complete {cls.__name__} has been saved at {path}"
            )
        return cls(**fields)
