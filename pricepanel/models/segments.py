"""Ticker segmentation using k-means on volatility, trading frequency and staleness."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    datediff,
    lit,
    stddev_pop,
)

from pricepanel.models.storage import Saveable
from pricepanel.operators.series import day_returns
from pricepanel.storage.scratch import materialize

FEATURES = ("volatility", "frequency", "flat_share")

# K-means can converge to a poor local optimum. Retry with a new seed if a cluster is empty or explained variance is low.
_MAX_INITIALIZATIONS = 10
_MIN_EXPLAINED_VARIANCE = 0.5


def build_ticker_features(panel: DataFrame, min_returns: int = 50) -> DataFrame:
    """Compute each ticker's mean absolute log return, returns per calendar day, and fraction of zero returns."""
    num_returns = count("*")
    features = (
        day_returns(panel)
        .groupBy("ticker")
        .agg(
            num_returns.alias("n"),
            avg(F.abs("log_return")).alias("volatility"),
            (num_returns / datediff(F.max("trade_date"), F.min("prev_date"))).alias(
                "frequency"
            ),
            (count_if(col("log_return") == 0) / num_returns).alias("flat_share"),
        )
    )
    return features.filter(col("n") >= min_returns).drop("n")


def _standardize_features(means: list[float], scales: list[float]) -> list[Column]:
    return [
        (col(name) - mean) / scale if scale else lit(0.0)
        for name, mean, scale in zip(FEATURES, means, scales)
    ]


@dataclass(frozen=True)
class SegmentationModel(Saveable):
    """Feature ``means`` and standard deviations (``scales``), and the cluster ``centres`` in standardized units."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, features: DataFrame, num_clusters: int = 4) -> Self:
        """Cluster the rows of :func:`build_ticker_features`. Segments are numbered by ascending volatility."""
        num_tickers, means, scales = features.agg(
            count("*"), array(*map(avg, FEATURES)), array(*map(stddev_pop, FEATURES))
        ).first()
        total_sum_of_squares = num_tickers * sum(map(bool, scales))
        if total_sum_of_squares == 0:
            return cls(means, scales, [[0.0] * len(FEATURES)])

        vectors = features.select(
            array_to_vector(array(*_standardize_features(means, scales))).alias(
                "features"
            )
        )
        attempts = []
        for seed in range(_MAX_INITIALIZATIONS):
            model = KMeans(
                k=num_clusters, seed=seed, maxIter=100, tol=0.01, solver="row"
            ).fit(vectors)
            num_empty = min(num_clusters, num_tickers) - sum(
                map(bool, model.summary.clusterSizes)
            )
            unexplained_ratio = model.summary.trainingCost / total_sum_of_squares
            attempts.append(
                (
                    num_empty,
                    unexplained_ratio,
                    sorted(c.tolist() for c in model.clusterCenters()),
                )
            )
            if num_empty == 0 and unexplained_ratio <= 1 - _MIN_EXPLAINED_VARIANCE:
                break
        return cls(means, scales, min(attempts)[-1])

    def assign(self, features: DataFrame) -> DataFrame:
        """Add the ``segment`` with the nearest cluster centre. Also works for tickers not seen in training."""
        standardized = _standardize_features(self.means, self.scales)
        distances = array(
            *(
                sum((x - c) ** 2 for x, c in zip(standardized, centre))
                for centre in self.centres
            )
        )
        return features.withColumn(
            "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
        )


def fit_and_assign(panel: DataFrame, model_dir: str) -> DataFrame:
    """Segment the panel's tickers and write the model to ``model.json``."""
    features = materialize(build_ticker_features(panel), "traits")
    model = SegmentationModel.fit(features)
    model.save(panel.sparkSession, f"{model_dir}/model.json")
    return model.assign(features)
