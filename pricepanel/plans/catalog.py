"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pricepanel.plans import (
    estimates,
    ingest,
    ingest_steps,
    market,
    panel_steps,
    quality,
    returns,
    selection_steps,
    series,
    streams,
    universe,
)

Query = Callable[[SparkSession, str], DataFrame]

_MAIN_MODULES = (ingest, universe, returns, quality, series, market, estimates, streams)
_STEP_MODULES = (ingest_steps, selection_steps, panel_steps)


def catalog() -> dict[str, Query]:
    """Return every public function of the query modules, keyed by name."""
    return {
        name: member
        for module in _MAIN_MODULES + _STEP_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
