"""Default parameters for the predefined queries."""

from datetime import UTC, date, datetime
from itertools import product

from pricepanel.operators.selection import HistoryRules

STANDARD_RULES = HistoryRules(min_rows=100, latest_start=date(2018, 1, 1))
AUDITED_RULES = HistoryRules(
    min_rows=50, latest_start=date(2018, 1, 1), min_span_days=365
)
RULE_SWEEP_GRID = [
    HistoryRules(*thresholds)
    for thresholds in product(
        (50, 100, 250), (None, date(2017, 1, 1), date(2018, 1, 1)), (0, 365, 730)
    )
]

COST_RATE = 0.005
EXCHANGE_ZONE = "+05:30"
MAIN_DOWNLOAD_FOLDER = "downloads"
PREVIEW_TICKER = "QOVAZ.N0000"
LATEST_LOAD_START = date(2019, 12, 1)
HELD_OUT_START = date(2019, 1, 1)
AUDIT_TIMESTAMP = datetime(2020, 2, 1, tzinfo=UTC)
