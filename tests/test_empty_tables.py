"""Tests that every query handles empty input tables."""

import pytest

from pricepanel.operators.panel import EmptyPanelError
from pricepanel.plans.catalog import catalog
from tests.support import write_tables

QUERIES_REQUIRING_PANEL = {"raw_to_returns", "assemble_panel", "require_nonempty"}
FIXED_ROW_COUNTS = {"stage_counts": 6, "selection_threshold_sweep": 27}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", catalog())
def test_query_handles_empty_tables(spark, empty_dir, name):
    if name in QUERIES_REQUIRING_PANEL:
        with pytest.raises(EmptyPanelError):
            catalog()[name](spark, empty_dir)
    else:
        assert len(catalog()[name](spark, empty_dir).collect()) == FIXED_ROW_COUNTS.get(
            name, 0
        )
