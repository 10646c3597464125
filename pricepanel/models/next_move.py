"""Logistic regression that predicts the direction of a ticker's next price move from its earlier bars."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    floor,
    last,
    log,
    nullifzero,
    signum,
    tanh,
    try_divide,
    zeroifnull,
)

from pricepanel.functions.returns import log_return
from pricepanel.models.linear import LinearModel
from pricepanel.models.storage import Saveable
from pricepanel.operators.series import (
    day_closes,
    preceding_days_window,
    date_ordered_window,
    with_day_returns,
)
from pricepanel.storage.scratch import materialize_with_counts

logger = logging.getLogger(__name__)

FEATURES = (
    "last_move",
    "last_return",
    "week",
    "month",
    "open_to_close",
    "close_in_range",
    "close_to_average",
)

# Probabilities are binned to this many decimal places to bound the number of ROC points. Values in a bin count as ties.
_ROC_DIGITS = 5


@dataclass(frozen=True)
class HoldoutReport(Saveable):
    """The number of holdout ``moves`` and their ROC AUC, which is None unless both classes are present.

    ``training_moves`` is 0 if there was not enough data to train the model.
    """

    moves: int
    area_under_roc: float | None
    training_moves: int


def _normalize_change(change: Column, scale: float) -> Column:
    """Scale a log price change to [-1, 1] so that outliers such as decimal errors cannot dominate. Nulls become 0."""
    return tanh(zeroifnull(change) / scale)


def build_move_features(panel: DataFrame) -> DataFrame:
    """Build the ``went_up`` label and features for each daily close that differs from the previous one.

    Features use strictly earlier days only.
    """
    close = col("close")
    daily_bars = with_day_returns(
        day_closes(
            panel,
            open=F.max("open"),
            middle=(F.max("high") + F.min("low")) / 2,
            average=try_divide(F.max("turnover"), F.max("share_volume")),
        )
    )

    def lag(value: Column, offset: int = 1) -> Column:
        return F.lag(value, offset).over(date_ordered_window())

    direction = nullifzero(signum("log_return"))
    features = {
        "last_move": zeroifnull(
            last(direction, ignorenulls=True).over(preceding_days_window())
        ),
        "last_return": _normalize_change(lag(col("log_return")), 0.03),
        "week": _normalize_change(log(col("prev_close") / lag(close, 6)), 0.06),
        "month": _normalize_change(log(col("prev_close") / lag(close, 21)), 0.12),
        "open_to_close": _normalize_change(lag(log_return(close, col("open"))), 0.03),
        "close_in_range": _normalize_change(
            lag(log_return(close, col("middle"))), 0.015
        ),
        "close_to_average": _normalize_change(
            lag(log_return(close, col("average"))), 0.015
        ),
    }
    moves = daily_bars.withColumns(features).filter(close != col("prev_close"))
    return moves.select(
        "ticker", "trade_date", (close > col("prev_close")).alias("went_up"), *FEATURES
    )


def score_moves(moves: DataFrame, model: LinearModel) -> DataFrame:
    """Predict ``prob_up`` for each row of :func:`build_move_features`."""
    return moves.select(
        "ticker",
        "trade_date",
        "went_up",
        (1 / (1 + exp(-model.column()))).alias("prob_up"),
    )


def evaluate(predictions: DataFrame, training_moves: int) -> HoldoutReport:
    """Report the ROC AUC: the probability that a random up move scores higher than a random down move."""
    ups, downs = col("ups"), col("downs")
    bins = predictions.groupBy(
        floor(col("prob_up") * 10**_ROC_DIGITS).alias("level")
    ).agg(
        count_if("went_up").cast("double").alias("ups"),
        count_if(~col("went_up")).cast("double").alias("downs"),
    )
    ranked = bins.withColumn(
        "downs_beaten", F.sum(downs).over(Window.orderBy("level")) - downs / 2
    )
    auc = try_divide(F.sum(ups * col("downs_beaten")), F.sum(ups) * F.sum(downs))
    return HoldoutReport(
        *ranked.agg(zeroifnull(F.sum(ups + downs)).cast("bigint"), auc).first(),
        training_moves,
    )


def train_and_score(panel: DataFrame, cutoff: date, model_dir: str) -> DataFrame:
    """Train on the moves before ``cutoff`` and score the rest. Writes ``model.json`` and ``report.json``.

    If the training set lacks either class, every probability is 0.5 and the report shows zero ``training_moves``.
    """
    spark = panel.sparkSession
    is_train = col("trade_date") < cutoff
    went_up = col("went_up")
    moves, counts = materialize_with_counts(
        build_move_features(panel),
        "moves",
        ups=is_train & went_up,
        downs=is_train & ~went_up,
    )
    model = LinearModel(0.0, {})
    if counts["ups"] and counts["downs"]:
        model = LinearModel.fit(
            LogisticRegression(regParam=0.01, tol=1e-4),
            moves.filter(is_train),
            FEATURES,
            went_up,
        )
    model.save(spark, f"{model_dir}/model.json")

    predictions = score_moves(moves.filter(~is_train), model)
    report = evaluate(predictions, sum(counts.values()) if model.weights else 0)
    report.save(spark, f"{model_dir}/report.json")
    logger.info("Next-move model in %s: %s", model_dir, report)
    return predictions
