"""Corporate action analytics: splits, dividends, ticker renames and share classes."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    log,
    posexplode,
    product,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from pricepanel.analytics.market import with_market_return
from pricepanel.functions.numbers import is_positive_finite
from pricepanel.operators.graphs import resolve_roots
from pricepanel.operators.series import (
    as_sorted_array,
    day_closes,
    day_returns,
    date_ordered_window,
    cumulative_window,
    repartition_by_ticker,
    ticker_window,
)
from pricepanel.session import get_shuffle_partitions


def _join_closes_with_actions(panel: DataFrame, actions: DataFrame) -> DataFrame:
    """Return daily closes with the ``split`` and ``dividend`` effective that day and the split-adjusted close.

    Actions are deduplicated. An action with no close on its ex-date takes effect on the ticker's next close.
    """
    kind, amount = col("kind"), col("amount")
    events = (
        actions.filter(
            kind.isin("split", "dividend")
            & isnotnull("ex_date")
            & is_positive_finite(amount)
        )
        .select("ticker", col("ex_date").alias("trade_date"), kind, amount)
        .distinct()
        .groupBy("ticker", "trade_date")
        .agg(
            product(when(kind == "split", amount)).alias("split"),
            F.sum(when(kind == "dividend", amount)).alias("dividend"),
        )
    )
    # In descending date order, each close sorts before the actions effective on it and after all later actions.
    descending_window = ticker_window().orderBy(desc("trade_date"), isnull("close"))
    reverse_frame = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    close_date = when(isnotnull("close"), col("trade_date"))
    timeline = repartition_by_ticker(
        day_closes(panel).unionByName(events, allowMissingColumns=True), panel
    ).withColumns(
        {
            "effective": F.min(close_date).over(reverse_frame),
            "later_splits": product("split").over(reverse_frame),
        }
    )
    return (
        timeline.filter(isnotnull("effective"))
        .groupBy("ticker", col("effective").alias("trade_date"))
        .agg(
            F.max("close").alias("close"),
            F.max(try_divide("close", coalesce("later_splits", lit(1.0)))).alias(
                "adjusted_close"
            ),
            coalesce(product("split"), lit(1.0)).alias("split"),
            zeroifnull(F.sum("dividend")).alias("dividend"),
        )
    )


def adjusted_returns(panel: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute split-adjusted daily closes, gross returns including dividends, and a cumulative wealth index."""
    gross_return = (
        col("split")
        * (col("close") + col("dividend"))
        / lag("close").over(date_ordered_window())
    )
    return (
        _join_closes_with_actions(panel, actions)
        .withColumn("gross_return", gross_return)
        .withColumn(
            "wealth",
            coalesce(product("gross_return").over(cumulative_window()), lit(1.0)),
        )
        .drop("split", "dividend")
    )


def check_splits(
    panel: DataFrame,
    actions: DataFrame,
    tolerance: float = 1.25,
    min_factor: float = 1.4,
) -> DataFrame:
    """Validate ``announced`` split ratios against the ``observed`` ratio of previous to current unadjusted close.

    A split is ``confirmed`` if the ratios agree within a factor of ``tolerance`` and adjusting reduces the day's move;
    otherwise it is ``contradicted``. A day with no announced split is flagged ``unannounced`` if the previous two
    closes are both above, or both below, the current and next close by a factor of at least ``min_factor``.
    """
    close = col("close")
    announced = col("announced")
    observed = col("observed")
    second_prev_close, prev_close, next_close = (
        lag(close, offset).over(date_ordered_window()) for offset in (2, 1, -1)
    )
    price_ratios = [
        before / after
        for before in (second_prev_close, prev_close)
        for after in (close, next_close)
    ]
    is_level_shift = (least(*price_ratios) >= min_factor) | (
        greatest(*price_ratios) <= 1 / min_factor
    )
    daily_ratios = _join_closes_with_actions(panel, actions).select(
        "ticker",
        "trade_date",
        col("split").alias("announced"),
        (prev_close / close).alias("observed"),
        (second_prev_close.isNotNull() & next_close.isNotNull() & is_level_shift).alias(
            "is_step"
        ),
    )
    residual_move = F.abs(log(observed / announced))
    verdict = (
        when(announced == 1, when(col("is_step"), "unannounced"))
        .when(
            (residual_move <= math.log(tolerance))
            & (residual_move < F.abs(log(observed))),
            "confirmed",
        )
        .when(observed.isNotNull(), "contradicted")
    )
    return (
        daily_ratios.withColumn("verdict", verdict)
        .dropna(subset="verdict")
        .drop("is_step")
    )


def event_study(
    panel: DataFrame, actions: DataFrame, max_offset: int = 5, max_delay_days: int = 7
) -> DataFrame:
    """Compute mean market-adjusted log returns by action kind, up to ``max_offset`` returns before and after day 0.

    Day 0 is the ticker's first return on the ex-date or within ``max_delay_days`` after it.
    """
    returns = day_returns(panel)
    events = (
        actions.filter(isnotnull("ex_date"))
        .select("ticker", "ex_date", "kind")
        .distinct()
    )
    return_series = returns.groupBy("ticker").agg(
        as_sorted_array("log_return").alias("days")
    )
    aligned_events = (
        events.join(return_series, "ticker")
        .withColumn(
            "day_zero",
            size(F.filter("days.trade_date", lambda date: date < col("ex_date"))),
        )
        .withColumn("anchor_date", get("days", "day_zero")["trade_date"])
    )
    event_window = transform(
        sequence(lit(-max_offset), lit(max_offset)),
        lambda offset: get("days", col("day_zero") + offset),
    )
    is_within_max_delay = datediff("anchor_date", "ex_date") <= max_delay_days
    event_days = aligned_events.select(
        "kind",
        posexplode(when(is_within_max_delay, event_window)).alias("place", "day"),
    ).select("kind", (col("place") - max_offset).alias("day_offset"), "day.*")
    mean_returns = (
        with_market_return(event_days, returns)
        .groupBy("kind", "day_offset")
        .agg(
            count("*").alias("events"),
            avg(col("log_return") - col("market_return")).alias("mean_abnormal"),
        )
    )
    return mean_returns.withColumn(
        "cumulative",
        F.sum("mean_abnormal").over(Window.partitionBy("kind").orderBy("day_offset")),
    )


def stitch_renamed_tickers(panel: DataFrame, listings: DataFrame) -> DataFrame:
    """Merge the daily closes of each rename chain into one series keyed by ``final_ticker``.

    On overlapping dates, prefer the ticker nearest the end of the chain. Tickers whose chain has a cycle stay separate.
    """
    rename_edges = (
        listings.filter(isnotnull("renamed_to"))
        .select("ticker", "renamed_to")
        .toDF("node", "target")
    )
    ticker_roots = resolve_roots(rename_edges).withColumnRenamed("node", "ticker")
    source = struct(zeroifnull("hops").cast("int").alias("hops"), "ticker", "close")
    merged_closes = (
        day_closes(panel)
        .join(ticker_roots, "ticker", "left")
        .groupBy(coalesce("root", "ticker").alias("final_ticker"), "trade_date")
        .agg(F.min(source).alias("source"))
        .select(
            "final_ticker", "trade_date", "source.ticker", "source.hops", "source.close"
        )
    )
    prev_close = lag("close").over(
        Window.partitionBy("final_ticker").orderBy("trade_date")
    )
    return merged_closes.withColumn("log_return", log(col("close") / prev_close))


def share_class_spread(
    panel: DataFrame, listings: DataFrame, max_age_days: int = 7, average_days: int = 20
) -> DataFrame:
    """Compute the price ratio of each non-voting share to each voting share of its issuer, and its moving average.

    Voting closes are forward-filled for up to ``max_age_days``. Exploding those dates turns the as-of join into an
    equi-join on issuer and date.
    """

    def filter_listings(share_class: str) -> DataFrame:
        return listings.filter(col("share_class") == share_class).select(
            "ticker", "issuer_id"
        )

    def get_closes(shares: DataFrame) -> DataFrame:
        # When the listings are small enough to broadcast, Spark pushes the semi join below the aggregation.
        return (
            day_closes(panel).join(shares, "ticker", "left_semi").join(shares, "ticker")
        )

    days_to_next = datediff(
        lead("trade_date").over(date_ordered_window()), "trade_date"
    )
    voting_closes = (
        get_closes(
            filter_listings("N").join(
                filter_listings("X").select("issuer_id").distinct(), "issuer_id"
            )
        )
        .withColumn("max_age", least(days_to_next - 1, lit(max_age_days)))
        .withColumn("age", explode(sequence(lit(0), "max_age")))
        .withColumnsRenamed(
            {
                "ticker": "voting_ticker",
                "trade_date": "voting_date",
                "close": "voting_close",
            }
        )
        .withColumn("trade_date", date_add("voting_date", "age"))
    )
    # This join fans out for issuers with many listings, so AQE must not coalesce its partitions by input size.
    num_partitions = get_shuffle_partitions(panel.sparkSession)
    join_keys = ["issuer_id", "trade_date"]
    ratios = (
        get_closes(filter_listings("X"))
        .repartition(num_partitions, *join_keys)
        .join(voting_closes.repartition(num_partitions, *join_keys), join_keys)
        .withColumn("ratio", col("close") / col("voting_close"))
        .select("ticker", "voting_ticker", "trade_date", "voting_date", "ratio")
    )
    rolling_window = (
        Window.partitionBy("ticker", "voting_ticker")
        .orderBy("trade_date")
        .rowsBetween(1 - average_days, 0)
    )
    return ratios.withColumn("average_ratio", avg("ratio").over(rolling_window))
