"""A small market dataset consisting mostly of edge cases. All data, including the corrupt text, is synthetic."""

import json
import math
from datetime import UTC, date, datetime, timedelta
from itertools import product
from pathlib import Path

import numpy as np

from tests.support import NOON, make_download, to_epoch_ms, write_tables

FIRST_DAY = date(2017, 10, 1)
LAST_DAY = date(2020, 1, 10)
DAYS = [FIRST_DAY + timedelta(n) for n in range((LAST_DAY - FIRST_DAY).days + 1)]
SESSIONS = [day for day in DAYS if day.weekday() < 5]
HOT = "QOVAZ.N0000"
EDGE_CASE_CLOSES = [
    None,
    10.0,
    11.0,
    None,
    math.nan,
    22.0,
    0.0,
    0.0,
    5.0,
    -5.0,
    -10.0,
    0.0,
    -1.0,
    math.inf,
    math.inf,
    3.0,
]


def _make_bar(
    ticker: str, day: date, close: float | None, **overrides: float | None
) -> dict:
    price = close if close and 0 < close < math.inf else 1.0
    defaults = {
        "open": price,
        "high": price * 1.01,
        "low": price * 0.99,
        "turnover": price * 500,
    }
    volumes = {"share_volume": 500, "trade_volume": 5}
    return (
        {"ticker": ticker, "trade_date": day, "close": close}
        | defaults
        | volumes
        | overrides
    )


def _make_price_bars(rng: np.random.Generator) -> list[dict]:
    market_returns = rng.normal(0, 0.015, len(SESSIONS))

    def simulate_bars(
        ticker: str, noise_std: float, trade_prob: float = 0.9
    ) -> list[dict]:
        prices = np.round(
            50
            * np.exp(
                np.cumsum(market_returns + rng.normal(0, noise_std, len(SESSIONS)))
            ),
            2,
        )
        return [
            _make_bar(ticker, day, price)
            for day, price in zip(SESSIONS, prices.tolist())
            if rng.random() < trade_prob
        ]

    bars = [
        bar
        for n in range(12)
        for bar in simulate_bars(f"T{n:02d}.N0000", 0.004 + 0.002 * n)
    ]
    bars += (
        simulate_bars(HOT, 0.01, trade_prob=1)
        + simulate_bars("T00.X0000", 0.01, trade_prob=0.5)
        + simulate_bars("thin.N0000", 0.02, trade_prob=0.08)
    )
    bars += (
        simulate_bars("00000022", 0.01)[:120] + simulate_bars("É (1)%20", 0.01)[-70:]
    )
    bars += [
        bar | {"ticker": ticker}
        for bar in bars
        if bar["ticker"] == "T01.N0000"
        for ticker in ("TWIN.A", "TWIN.B")
    ]
    bars += [_make_bar("FROZEN", day, 7.0) for day in SESSIONS[::2]]
    bars += [
        _make_bar("DOUBLING", day, 2.0**n, turnover=1.0)
        for n, day in enumerate(SESSIONS[100:162])
    ]
    bars += [
        _make_bar("WILD", day, close)
        for day, close in zip(SESSIONS[-34:], EDGE_CASE_CLOSES)
    ]
    bars += [
        _make_bar("LONE", DAYS[6], 1.5),
        _make_bar("UNPRICED", SESSIONS[3], None),
        _make_bar("UNPRICED", SESSIONS[40], -2.0),
    ]
    bars += [
        _make_bar("OUTSIDE", day, 4.0 + n)
        for n, day in enumerate([DAYS[0], DAYS[300], DAYS[307], DAYS[-1]])
    ]
    for day in (SESSIONS[0], SESSIONS[-30]):
        bars += [
            _make_bar(HOT, day, close, open=open_price)
            for close in (None, 49.0, 51.0)
            for open_price in (None, 1.0, 1.0, 2.0)
        ]
    anomalies = [
        {"high": 0.5},
        {"low": None},
        {"open": -1.0},
        {"turnover": None},
        {"share_volume": 0},
        {"close": 5000.0},
    ]
    anomalies += [
        {"share_volume": None, "trade_volume": None},
        {"share_volume": 2**40},
        {"turnover": math.inf},
    ]
    for index, anomaly in zip(range(17, len(bars), 83), anomalies * 6):
        bars[index] = bars[index] | anomaly
    return bars + bars[::50]


def _make_raw_files() -> list[dict]:
    history = [
        {
            "open": 9,
            "high": 1.1e1,
            "low": "8.5",
            "close": 10 + n % 7,
            "shareVolume": n,
            "tradeDate": to_epoch_ms(day),
        }
        for n, day in enumerate(SESSIONS[:110])
    ]
    trade_ms = to_epoch_ms(SESSIONS[5])
    edge_case_records = [
        *(3, "halted", None, True, [history[0]], {}),
        {"d": trade_ms, "v": 7},
        {"tradeDate": 0, "date": str(trade_ms), "close": "7.5"},
        {"tradeDate": "2018-01-01", "d": trade_ms, "close": 7},
        {"date": 0, "close": 7},
        {"date": "0", "close": 7},
        {"tradeDate": trade_ms, "close": 0, "v": 7},
        {"tradeDate": trade_ms, "close": None, "v": "0"},
        {"tradeDate": trade_ms, "v": 0},
        {
            "tradeDate": trade_ms + 0.75,
            "close": "n/a",
            "open": "12d",
            "turnover": "1,250.50",
        },
        {"d": trade_ms * 1000, "v": 1},
        {"d": trade_ms, "close": True, "shareVolume": 1.5, "tradeVolume": "3.0"},
        {"TradeDate": trade_ms, "Close": 1},
        {"tradeDate": [], "d": False, "date": -1, "close": {"a": 1}},
        {"date": 253402300799999, "close": -1},
    ]
    short_json = json.dumps(history[:3])
    contents = {
        f"a/{HOT}.json": json.dumps(history, indent=2),
        f"downloads/b/{HOT}.TXT": json.dumps(edge_case_records),
        f"downloads/c/{HOT}.json": "[]",
        "downloads/00000022.json": json.dumps(
            {"note": "[2]", "series": history, "alerts": []}
        ),
        "by hand/É (1)%20.Json": f"<pre>{short_json}</pre>",
        'a, "b"/T01.N0000.json': b"\xef\xbb\xbf" + short_json.encode(),
        "x/T01.N0000.json": b"\xff"
        + short_json.encode().replace(b"close", b"clo\xfese")
        + b"\xc3",
        "T02.N0000.json": '[{"close": 1}]',
        "T03.N0000.json": "[1, 2]",
        "T04.N0000.txt": f"200 OK {short_json}",
        "doubled.json": short_json + short_json,
        "cut.json": short_json[:-9],
        "nested.json": '{"a": {"b": ' + short_json + "}}",
        "first-empty.json": '{"z": [], "a": ' + short_json + "}",
        "a/scalar.json": '"[1]"',
        "b/scalar.json": "null",
        "a/blank.json": "",
        "b/blank.json": "",
        "c/blank.json": " \t\r\n\N{NO-BREAK SPACE}",
        "d/blank.json": None,
        "T05.N0000.json.bak": short_json,
        "json": short_json,
    }
    return [
        make_download(path, content, NOON + timedelta(hours=len(path) % 3))
        for path, content in contents.items()
    ]


def _make_manifest_rows(files: list[dict]) -> list[dict]:
    cases = [
        ("has_data", 100, "2018-01-01", "2019-01-01"),
        ("has_data", 99, "2017-01-01T00:00:00", "2017-12-31 23:59"),
        ("has_data", None, "2016-02-29", None),
        ("has_data", 250, "2018-01-02", "2021-01-01"),
        ("has_data", 300, None, "2019-01-01"),
        ("has_data", 300, "2017", "2017-02-30"),
        ("has_data", 300, "", "01/02/2019"),
        ("has_data", 300, "2017-06-01", "2016-06-01"),
        ("HAS_DATA", 300, "2017-01-01", "2020-01-01"),
        ("has_data ", 300, "2017-01-01", "2020-01-01"),
        ("empty_array", 0, None, None),
        ("has_data", 50, "2016-01-01", "2019-01-01"),
    ]
    rows = []
    for n, ((status, row_count, start, end), file) in enumerate(zip(cases, files)):
        path = file["relative_path"] if n % 4 else f"gone/{n}.json"
        metadata = {
            "status": status,
            "rows": row_count,
            "start_date": start,
            "end_date": end,
        }
        size = file["filesize_bytes"] + n % 2
        rows.append(
            {
                "ticker": f"T{n % 7:02d}.N0000",
                "relative_path": path,
                **metadata,
                "filesize_bytes": size,
            }
        )
    return rows


def _make_bar_files() -> list[dict]:
    header = "ticker,trade_date,open,high,low,close,turnover,share_volume,trade_volume"
    line = "WRONG,2019-01-02,1,2,0.5,1.5,1e3,120.0,7"
    contents = {
        "T00.N0000.csv": f"{header}\n{line}\n{line}\n\n,2019-01-03 00:00:00,,,,junk,,1.5,\n",
        "T02.N0000.csv": f"{header}\r\n{line}\r\n\r\n",
        "T03.N0000.csv": 'remark,close,Open,trade_date\n"a, ""b""","2.5",3,2019-02-30\nshort\n,-1,,2019-01-04T10:00:00',
        "T05.N0000.csv": f"{header}\r\n \r\n",
        "T06.N0000.csv.bak": f"{header}\n{line}\n",
        "T07.N0000.CSV": f"{header}\n{line}\n",
        "00000022.csv": f"{header}\n{line}",
        "0123.csv": "trade_date,close\n2019-01-02,8",
        "nothing.csv": "",
    }
    return [
        {"file_name": name, "content": content} for name, content in contents.items()
    ]


def _make_ticker_picks() -> list[dict]:
    picks = [
        ("T00.N0000", "yes"),
        ("T00.N0000", "no"),
        ("T00.N0000", "Yes"),
        ("T01.N0000", " yes"),
        ("T02.N0000", "y"),
    ]
    picks += [(f"T{n:02d}.N0000", "YES") for n in (3, 5, 6, 7)] + [
        ("t02.n0000", "yes"),
        ("T04.N0000", None),
    ]
    picks += [("00000022", "yes"), ("nothing", "yes"), (None, "yes")]
    return [{"ticker": ticker, "include": include} for ticker, include in picks]


def make_feed_records() -> list[dict]:
    """Build a feed with snapshots, corrections, tied timestamps, invalid records and duplicate deliveries."""
    rng = np.random.default_rng(1)
    records = []

    def add_record(
        ticker: str, trade_ms: int | None, fetched_at: datetime, close: float | None
    ) -> None:
        bar = _make_bar(ticker, LAST_DAY, close)
        records.append(
            bar
            | {
                "record_id": 10**10 + len(records),
                "fetched_at": fetched_at,
                "trade_ms": trade_ms,
            }
        )

    for day in [*SESSIONS[-3:], LAST_DAY + timedelta(3), LAST_DAY + timedelta(30)]:
        session_start = datetime.fromtimestamp(to_epoch_ms(day) / 1000, UTC)
        for minute in (
            -1,
            0,
            30,
            60,
            60,
            89.99,
            120.5,
            *range(300, 400, 10),
            24 * 60 - 1e-5,
            24 * 60,
        ):
            add_record(
                HOT,
                to_epoch_ms(day),
                session_start + timedelta(minutes=minute),
                float(rng.choice([30, 45, 45, 60])),
            )
        for ticker in ("T00.N0000", "NEW.N0000", "WILD"):
            add_record(
                ticker,
                to_epoch_ms(day),
                session_start + timedelta(hours=15),
                float(rng.choice([0, -3, 2, 3, 3, 40])),
            )
    late_fetched_at = datetime(2020, 3, 1, tzinfo=UTC)
    for day, close in [
        (SESSIONS[0], 0.0),
        (SESSIONS[200], 1.0),
        (SESSIONS[200], 2.0),
        (DAYS[300], 9.0),
        (DAYS[0], 1.0),
    ]:
        add_record(HOT, to_epoch_ms(day), late_fetched_at, close)
    add_record("FROZEN", to_epoch_ms(SESSIONS[2]), late_fetched_at, 7.0)
    for trade_ms in (None, 0, to_epoch_ms(LAST_DAY) * 1000, -(2**63)):
        add_record("UNUSABLE", trade_ms, late_fetched_at, 1.0)
    add_record("UNUSABLE", to_epoch_ms(LAST_DAY), late_fetched_at, None)
    return records + records[::7] + records[::21]


def _make_listings() -> list[dict]:
    renames = {
        "T05.N0000": "T06.N0000",
        "T06.N0000": "thin.N0000",
        "thin.N0000": "UNLISTED",
        "T07.N0000": "T06.N0000",
    }
    renames |= {
        "T08.N0000": "T09.N0000",
        "T09.N0000": "T08.N0000",
        "T10.N0000": "T09.N0000",
        "FROZEN": "FROZEN",
    }
    tickers = [f"T{n:02d}.N0000" for n in range(12)]
    tickers += [
        "T00.X0000",
        "thin.N0000",
        "TWIN.A",
        "TWIN.B",
        "FROZEN",
        "DOUBLING",
        "WILD",
        HOT,
        "NEVER.TRADED",
    ]
    return [
        {
            "ticker": ticker,
            "issuer_id": 0 if ticker.startswith(("T00", "thin")) else n,
            "share_class": "X" if ticker == "T00.X0000" else "N",
            "sector": ["banks", "Banks", None, "unknown"][n % 4],
            "industry_id": None if n == 11 else int(n % 5 == 3),
            "shares_issued": {3: None, 17: 0}.get(n, 10**6 * (n + 1)),
            "renamed_to": renames.get(ticker),
        }
        for n, ticker in enumerate(tickers)
    ]


def _make_corporate_actions() -> list[dict]:
    actions = [("split", SESSIONS[50], 2.0)] * 2 + [
        ("split", SESSIONS[50], 3.0),
        ("dividend", SESSIONS[50], 2.0),
    ]
    actions += [
        ("dividend", DAYS[300], 0.5),
        ("dividend", DAYS[301], 0.5),
        ("dividend", None, 1.0),
    ]
    actions += [
        ("split", FIRST_DAY - timedelta(3), 5.0),
        ("split", LAST_DAY + timedelta(9), 1.5),
    ]
    actions += [
        ("split", SESSIONS[90], 0.0),
        ("Split", SESSIONS[91], 2.0),
        ("meeting", SESSIONS[-2], None),
    ]
    ticker_actions = product(("T00.N0000", "thin.N0000", "LONE", "UNLISTED"), actions)
    return [
        {
            "action_id": n,
            "ticker": ticker,
            "kind": kind,
            "ex_date": ex_date,
            "amount": amount,
        }
        for n, (ticker, (kind, ex_date, amount)) in enumerate(ticker_actions)
    ]


def write(folder: Path) -> str:
    """Write all tables to ``folder``. The trading calendar covers a narrower date range than the price bars."""
    files = _make_raw_files()
    return write_tables(
        folder,
        raw_files=files,
        manifest_rows=_make_manifest_rows(files),
        bar_files=_make_bar_files(),
        ticker_picks=_make_ticker_picks(),
        price_bars=_make_price_bars(np.random.default_rng(0)),
        bar_feed=make_feed_records(),
        listings=_make_listings(),
        corporate_actions=_make_corporate_actions(),
        trading_days=[
            {"trade_date": day, "is_open": day.weekday() < 5 and day.day != 13}
            for day in DAYS[12:-9]
        ],
    )
