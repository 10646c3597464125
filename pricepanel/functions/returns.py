"""Simple and log return calculations that handle missing, zero and negative prices."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import log, signum, try_divide, when

from pricepanel.functions.numbers import nan_to_null, null_if_not_finite


def pct_return(close: Column, prev_close: Column) -> Column:
    """Compute the simple return ``close / prev_close - 1`` as a fraction, never NaN.

    The result is null if either price is missing or both are zero. If only ``prev_close`` is zero, the result is
    infinity with the sign of ``close``.
    """
    signed_infinity = when(close != 0, signum(close) * math.inf)
    return nan_to_null(
        when(prev_close == 0, signed_infinity).otherwise(
            try_divide(close, prev_close) - 1
        )
    )


def log_return(close: Column, prev_close: Column) -> Column:
    """Compute ``ln(close / prev_close)``. Return null unless the ratio is positive and finite."""
    return null_if_not_finite(log(try_divide(close, prev_close)))
