"""Tests that each catalog query expressible in SQL matches the columns, types and rows of its reference SQL."""

from importlib import import_module

import pytest

from pricepanel.plans.catalog import catalog
from tests.support import assert_matches_sql

# These queries are tested separately against NumPy, a brute-force search or their documented error bounds.
QUERIES_WITHOUT_SQL = {"pricepanel.plans.estimates"} | {
    "rejected_records",
    "resolve_close_field",
    "project_canonical_bars",
    "repeat_trade_index",
    "factor_premia",
    "principal_factors",
    "portfolio_backtest",
    "min_variance_portfolio",
}
QUERIES_WITH_SQL = [
    query
    for name, query in catalog().items()
    if not {name, query.__module__} & QUERIES_WITHOUT_SQL
]


def get_reference_sql(query) -> str:
    return getattr(import_module(f"{query.__module__}_sql"), query.__name__.upper())


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), get_reference_sql(query), data_dir)
