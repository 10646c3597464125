"""Align the tickers' irregular time series with the exchange calendar.

Sessions are indexed from 1, so the sessions between two dates form an integer range and tickers never need a cross
join with the calendar. The calendar has one row per date, so it is always small enough to broadcast.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    date_add,
    datediff,
    explode,
    get,
    inline,
    lead,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from pricepanel.functions.dates import span_days
from pricepanel.operators.series import day_closes, date_ordered_window


def _index_sessions(trading_days: DataFrame) -> DataFrame:
    window = Window.orderBy("trade_date")
    return trading_days.filter("is_open").select(
        row_number().over(window).alias("session"),
        col("trade_date").alias("session_date"),
        lead("trade_date").over(window).alias("next_session_date"),
    )


def _with_session_counts(rows: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add the number of sessions up to each row's trade date, exclusive (``before``) and inclusive (``through``)."""
    day_offsets = sequence(
        lit(0), zeroifnull(datediff("next_session_date", "session_date") - 1)
    )
    calendar = sessions.select(
        "session", "session_date", explode(day_offsets).alias("days_after")
    ).select(
        date_add("session_date", "days_after").alias("trade_date"),
        (col("session") - (col("days_after") == 0).cast("int")).alias("before"),
        col("session").alias("through"),
    )
    last_session = sessions.agg(F.max(struct("session", "session_date"))).scalar()
    fallback_count = when(
        col("trade_date") > last_session["session_date"], last_session["session"]
    ).otherwise(0)
    joined = rows.join(broadcast(calendar), "trade_date", "left")
    return joined.withColumns(
        {name: coalesce(name, fallback_count) for name in ("before", "through")}
    )


def _with_session_date(
    rows: DataFrame, sessions: DataFrame, number: str, name: str
) -> DataFrame:
    dates = sessions.select(
        col("session").alias(number), col("session_date").alias(name)
    )
    return rows.join(broadcast(dates), number)


def find_missing_sessions(panel: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Find the gaps (consecutive sessions without a bar) between each ticker's first and last bar."""
    sessions = _index_sessions(trading_days)
    before = col("before")
    through = col("through")
    traded_sessions = collect_set(when(through > before, through))
    # The sessions just outside the ticker's date range act as sentinels that bound the gaps at both ends.
    boundaries = sort_array(
        concat(traded_sessions, array(F.min(before), F.max(through) + 1))
    ).alias("fences")
    ticker_boundaries = (
        _with_session_counts(panel, sessions).groupBy("ticker").agg(boundaries)
    )

    candidate_gaps = transform(
        "fences",
        lambda bound, i: struct(
            (bound + 1).alias("first"), (get("fences", i + 1) - 1).alias("last")
        ),
    )
    return (
        ticker_boundaries.select(
            "ticker",
            inline(F.filter(candidate_gaps, lambda gap: gap["first"] <= gap["last"])),
        )
        .transform(_with_session_date, sessions, "first", "gap_start")
        .transform(_with_session_date, sessions, "last", "gap_end")
        .withColumn("sessions", (col("last") - col("first") + 1).cast("bigint"))
        .select("ticker", "gap_start", "gap_end", "sessions")
    )


def forward_fill_closes(panel: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Forward-fill each ticker's close over every session from its first daily close to its last, and add its age."""
    sessions = _index_sessions(trading_days)
    fill_end_session = coalesce(lead("before").over(date_ordered_window()), "through")
    filled = (
        _with_session_counts(day_closes(panel), sessions)
        .withColumn("last_served", fill_end_session)
        .filter(col("before") < col("last_served"))
        .withColumn("session", explode(sequence(col("before") + 1, "last_served")))
        .withColumnRenamed("trade_date", "source_date")
    )
    age_days = span_days(col("source_date"), col("trade_date")).alias("age_days")
    filled_with_dates = _with_session_date(filled, sessions, "session", "trade_date")
    return filled_with_dates.select(
        "ticker", "trade_date", "close", "source_date", age_days
    )


def find_closed_day_bars(panel: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Count each ticker's ``bars`` on days when the exchange was closed, and add the preceding ``last_session``.

    ``session_is_free`` means the ticker has no bar on that session, so these bars probably belong to it but are dated late.
    """

    def latest_session(window: WindowSpec) -> Column:
        return F.max(when(col("is_open"), col("trade_date"))).over(window)

    calendar = trading_days.withColumn(
        "last_session", latest_session(Window.orderBy("trade_date"))
    )
    daily_counts = (
        panel.groupBy("ticker", "trade_date")
        .agg(count("*").alias("bars"))
        .join(broadcast(calendar), "trade_date")
        .withColumn(
            "session_is_free",
            ~latest_session(date_ordered_window()).eqNullSafe(col("last_session")),
        )
    )
    return daily_counts.filter(~col("is_open")).select(
        "ticker", "trade_date", "bars", "last_session", "session_is_free"
    )
