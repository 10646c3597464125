"""Monthly cross-sectional return analysis: momentum portfolios and factor regressions."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    floor,
    isnotnull,
    log,
    transform,
    when,
    zip_with,
)

from pricepanel.functions.dates import month_number
from pricepanel.operators.ordered_groups import (
    MAX_UNSLICED_ROWS,
    OrderedGroups,
    count_before,
)
from pricepanel.operators.series import month_closes, filter_priced_bars, ticker_window
from pricepanel.storage.scratch import materialize

# A feature is treated as collinear if the other features explain all but this fraction of its variance.
_COLLINEARITY_TOLERANCE = 1e-11
# A feature is treated as constant if its standard deviation is within rounding error.
_ROUNDING_TOLERANCE = 1e-13


def _get_formation_closes(closes: DataFrame) -> DataFrame:
    """Return the closes 13, 2 and 1 months earlier per ticker and ``month``, plus its ``outcome_close`` if any."""
    month_window = ticker_window().orderBy("number")
    offsets = {"close_13": -12, "close_2": -1, "outcome_close": 1}
    shifted_closes = closes.withColumn("number", month_number("month")).select(
        "ticker",
        add_months("month", 1).alias("month"),
        col("close").alias("close_1"),
        *(
            F.max("close").over(month_window.rangeBetween(offset, offset)).alias(name)
            for name, offset in offsets.items()
        ),
    )
    return shifted_closes.dropna(subset=["close_13", "close_2"])


def momentum_quintiles(
    panel: DataFrame, max_unsliced_rows: int = MAX_UNSLICED_ROWS
) -> DataFrame:
    """Rank tickers into quintiles by past-year return, excluding the last month, and compute each quintile's return.

    Membership does not depend on the holding month's prices: members with no close are counted but not ``priced``.
    """
    last_date = filter_priced_bars(panel).agg(F.max("trade_date")).scalar()
    signals = materialize(
        _get_formation_closes(month_closes(panel))
        .filter(col("month") <= last_date)
        .select(
            "month",
            "ticker",
            (col("close_2") / col("close_13")).alias("signal"),
            (col("outcome_close") / col("close_1") - 1).alias("outcome"),
        ),
        "momentum",
    )
    monthly_groups = OrderedGroups.of(
        signals, ["month"], [col("signal"), col("ticker")], max_unsliced_rows
    )
    monthly_counts = signals.groupBy("month").count()
    quintile = (floor(5 * col("weaker") / col("count")) + 1).cast("int")
    return (
        monthly_groups.with_columns(weaker=count_before())
        .rows()
        .join(broadcast(monthly_counts), "month")
        .groupBy("month", quintile.alias("quintile"))
        .agg(
            count("*").alias("tickers"),
            count("outcome").alias("priced"),
            avg("outcome").alias("mean_return"),
        )
    )


def fit_grouped_ols(
    df: DataFrame,
    group_col: str,
    target_col: str,
    feature_cols: Sequence[str],
    min_rows: int,
) -> DataFrame:
    """Fit ordinary least squares per ``group_col``, returning ``n``, ``intercept`` and one slope per feature.

    Each group is aggregated to means and covariances, so groups can be any size. The normal equations are solved by
    Gauss-Jordan elimination in column expressions. Groups with fewer than ``min_rows`` or no unique solution get nulls.
    """
    model_cols = [*feature_cols, target_col]
    moments = df.groupBy(group_col).agg(
        count("*").alias("n"),
        array(*map(avg, model_cols)).alias("means"),
        *(
            covar_pop(a, b).alias(f"cov_{a}_{b}")
            for a, b in combinations_with_replacement(sorted(model_cols), 2)
        ),
    )
    covariances = array(
        *(
            array(*(f"cov_{min(a, b)}_{max(a, b)}" for b in model_cols))
            for a in feature_cols
        )
    )
    equations = moments.withColumn("system", when(col("n") >= min_rows, covariances))
    for i, feature in enumerate(feature_cols):
        min_pivot = _COLLINEARITY_TOLERANCE * col(f"cov_{feature}_{feature}") + F.pow(
            _ROUNDING_TOLERANCE * (1 + F.abs(col("means")[i])), 2
        )
        equations = equations.withColumn(
            "system", _apply_gauss_jordan_step(col("system"), i, min_pivot)
        )

    slopes = [col("system")[i][len(feature_cols)] for i in range(len(feature_cols))]
    intercept = col("means")[len(feature_cols)] - sum(
        slope * col("means")[i] for i, slope in enumerate(slopes)
    )
    return equations.select(group_col, "n", intercept, *slopes).toDF(
        group_col, "n", "intercept", *feature_cols
    )


def _apply_gauss_jordan_step(
    matrix: Column, pivot_index: int, min_pivot: Column
) -> Column:
    """Apply one Gauss-Jordan step to an augmented matrix. Return null unless the pivot exceeds ``min_pivot``."""
    pivot_row = matrix[pivot_index]
    pivot = matrix[pivot_index][pivot_index]

    def reduce_row(row: Column, row_index: Column) -> Column:
        def reduce_entry(entry: Column, pivot_row_entry: Column) -> Column:
            return when(row_index == pivot_index, entry / pivot).otherwise(
                entry - row[pivot_index] * pivot_row_entry / pivot
            )

        return zip_with(row, pivot_row, reduce_entry)

    return when(pivot > min_pivot, transform(matrix, reduce_row))


def factor_premia(
    panel: DataFrame, listings: DataFrame, min_tickers: int = 10
) -> DataFrame:
    """Estimate monthly size, momentum and short-term reversal premia by cross-sectional regression."""
    close_1 = col("close_1")
    close_2 = col("close_2")
    features = {
        "size": log(close_1 * col("shares_issued")),
        "momentum": log(close_2 / col("close_13")),
        "reversal": log(close_1 / close_2),
    }
    observations = (
        _get_formation_closes(month_closes(panel))
        .filter(isnotnull("outcome_close"))
        .join(listings.filter(col("shares_issued") > 0), "ticker")
        .withColumns({**features, "outcome": log(col("outcome_close") / close_1)})
    )
    premia = fit_grouped_ols(
        observations, "month", "outcome", list(features), min_tickers
    )
    return premia.withColumnRenamed("n", "tickers")
