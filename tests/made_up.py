"""Synthetic input tables for the tests. All names, prices and error messages are fictitious."""

import math
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = math.nan, math.inf
RUN_DATE = date(2021, 6, 8)

_TEXT = pa.string()
_DAY = pa.date32()
_MOMENT = pa.timestamp("us", "UTC")
_INT = pa.int32()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_PRICE_FIELDS = ("adj_close", "close_px", "high_px", "low_px", "open_px", "volume")
_PRICE_CELLS_TYPE = pa.list_(
    pa.struct({"yahoo": _TEXT} | dict.fromkeys(_PRICE_FIELDS, _DOUBLE))
)
_TREND_POINTS_TYPE = pa.list_(pa.struct({"week_start": _DAY, "trend": _INT}))
TABLE_SCHEMAS = {
    "universe": {"bloomberg_ticker": _TEXT},
    "ticker_map": {
        "map_order": _LONG,
        "ticker": _TEXT,
        "bloomberg_ticker": _TEXT,
        "yahoo": _TEXT,
    },
    "prices_raw": {
        "yahoo": _TEXT,
        "trade_date": _DAY,
        "adj_close": _DOUBLE,
        "fetched_at": _MOMENT,
    },
    "prices_wide": {
        "batch_id": _LONG,
        "symbols": _TEXT,
        "fetched_at": _MOMENT,
        "trade_date": _DAY,
        "cells": _PRICE_CELLS_TYPE,
        "error_text": _TEXT,
    },
    "targets": {
        "ticker": _TEXT,
        "friday_date": _INT,
        "data_type": _TEXT,
        "target": _DOUBLE,
    },
    "target_files": {"file_id": _LONG, "received_at": _MOMENT, "csv_text": _TEXT},
    "candidate_scores": {
        "model_name": _TEXT,
        "ticker": _TEXT,
        "friday_date": _INT,
        "raw_score": _DOUBLE,
    },
    "trend_search_list": {"ticker": _TEXT, "search_word": _TEXT, "trend_topics": _TEXT},
    "search_denylist": {"search_word": _TEXT},
    "trends_raw": {
        "trend_topics": _TEXT,
        "week_start": _DAY,
        "trend": _INT,
        "fetched_at": _MOMENT,
    },
    "trend_responses": {
        "response_id": _LONG,
        "trend_topics": _TEXT,
        "fetched_at": _MOMENT,
        "points": _TREND_POINTS_TYPE,
        "error_text": _TEXT,
    },
    "trend_cache": {
        "run_date": _DAY,
        "ticker": _TEXT,
        "trend_topics": _TEXT,
        "week_start": _DAY,
        "trend": _INT,
    },
}

# Tickers that expose bugs in CSV handling, trimming, case folding and code point ordering.
EDGE_CASE_TICKERS = [
    "NULL",
    "NaN",
    "1E5",
    "007",
    " pad ",
    "t1",
    "a,b",
    'q"uote',
    "back\\slash",
    "#hash",
    "two\nlines",
    "\N{FULLWIDTH LATIN CAPITAL LETTER Z}",
    "\N{ROCKET}",
]
TICKER_NAMES = [*[f"T{number}" for number in range(240)], *EDGE_CASE_TICKERS, "ZZIDX"]
TRADING_DAYS = [
    day for n in range(92) if (day := date(2021, 3, 8) + timedelta(n)).weekday() < 5
]
SUNDAYS = [date(2020, 5, 17) + timedelta(weeks=n) for n in range(57)]


def at(day: date, hours: float = 0) -> datetime:
    """Return the timestamp ``hours`` after midnight UTC on ``day``."""
    return datetime.combine(day, time(), UTC) + timedelta(hours=hours)


def to_yyyymmdd(day: date) -> int:
    return int(f"{day:%Y%m%d}")


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    schema = pa.schema(TABLE_SCHEMAS[name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(input_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables as Parquet files. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_table(input_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(input_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build a small dataset with a learnable target and every permitted data quality issue."""
    rng = Random(7)
    closes = {ticker: _make_close_prices(rng, ticker) for ticker in TICKER_NAMES}
    targets = _make_targets(rng, closes)
    tables = {
        "universe": [
            (f"{ticker} XA",)
            for ticker in [*TICKER_NAMES[1:], "T2", "unmapped", "old", "gone"]
        ],
        "ticker_map": _make_ticker_map(),
        "prices_raw": _make_price_log(rng, closes),
        "prices_wide": _make_vendor_responses(rng, closes),
        "targets": targets + rng.sample(targets, 100),
        "target_files": _make_label_files(),
        "candidate_scores": _make_candidate_scores(rng, targets),
        "trend_search_list": _make_search_list(),
        "search_denylist": [("word 6",)],
        "trends_raw": _make_trend_log(rng),
        "trend_responses": _make_trend_responses(rng),
        "trend_cache": _make_trend_cache(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    tables["prices_raw"] += _make_split_history()
    return tables


def _make_close_prices(rng: Random, ticker: str) -> dict[date, float]:
    """Generate prices in multiples of 0.25, so sums are exact and indicators often tie."""
    steps = {"T1": [0], "T2": [1, 2], "T3": [-8]}.get(ticker, [-3, -1, 0, 1, 3])
    price, closes = rng.randint(20, 60), {}
    for day in TRADING_DAYS[-9:] if ticker == "T4" else TRADING_DAYS:
        price += rng.choice(steps) / 4
        if rng.random() > 0.01 and not (ticker == "T5" and day.month == 5):
            closes[day] = price
    return closes


def _make_ticker_map() -> list[tuple]:
    rows = [
        ("old", "old XA", "T10.Y"),
        *[(ticker, f"{ticker} XA", f"{ticker}.Y") for ticker in TICKER_NAMES],
    ]
    rows += [
        ("T11", "T11 XA", None),
        ("T12", None, "T12.Y"),
        (None, None, None),
        ("", "", ""),
        # Remap T13's symbol to T14, so T14 has two symbols.
        (None, "T14 XA", "T13.Y"),
        ("T14", "T14 XA", "T14.Y"),
        ("gone", "gone XA", "gone.Y"),
    ]
    rows += [(None, f"chain {(n + 1) // 2}", f"chain {n // 2}") for n in range(30)]
    return [(3 * index - 10, *row) for index, row in enumerate(rows)]


def _make_price_log(rng: Random, closes: dict[str, dict[date, float]]) -> list[tuple]:
    log = []
    for ticker, series in closes.items():
        for day, price in series.items():
            # A Friday price delayed by 48 hours just misses the weekend cutoff.
            delay = rng.choices([22, 48, 95.99, 96, 600], [95, 2, 1, 1, 1])[0]
            log.append((f"{ticker}.Y", day, price, at(day, delay)))
            if rng.random() < 0.03 and ticker not in ("T1", "T2", "T3"):
                revised = rng.choice(
                    [None, NAN, INF, -INF, 0.0, -price, price, price + 0.25]
                )
                log.append(
                    (f"{ticker}.Y", day, revised, at(day, delay + rng.choice([1, 300])))
                )
    log += [
        ("T20.Y", day, 5.0, at(day, 22))
        for day in (date(2005, 11, 30), date(2005, 12, 1))
    ]
    log += [
        ("never priced", TRADING_DAYS[0], NAN, at(TRADING_DAYS[0])),
        ("", TRADING_DAYS[0], 1.0, at(TRADING_DAYS[0])),
    ]
    log += [("T5.Y", date(2021, 5, 12), None, at(RUN_DATE))]
    # Add data skew: one frequently polled symbol accounts for a third of the rows.
    log += [
        ("ZZIDX.Y", day, 9 + n / 4, at(day, n / 10))
        for day in TRADING_DAYS
        for n in range(130)
    ]
    return log + rng.sample(log, 500)


def _make_split_history() -> list[tuple]:
    """Generate two stock splits, each of which restates only part of the preceding history."""
    downloads = {
        1: TRADING_DAYS[:30],
        2: TRADING_DAYS[10:40],
        8: TRADING_DAYS[20:35] + TRADING_DAYS[36:],
    }
    return [
        ("split.Y", day, (40 + day.day) / split_factor, at(days[-1], 22))
        for split_factor, days in downloads.items()
        for day in days
    ]


def _make_vendor_responses(
    rng: Random, closes: dict[str, dict[date, float]]
) -> list[tuple]:
    def make_response(
        batch_id: int, tickers: list[str], day: date, fetched_at: datetime
    ) -> tuple:
        cells = [None, (None, *[1.0] * 6)]
        for ticker in tickers:
            close = rng.choice(
                [closes[ticker].get(day, 30.0)] * 3 + [31.25, -1.0, NAN, INF, None]
            )
            cells.append((f"{ticker}.Y", close, 1.0, NAN, None, -INF, 0.0))
        requested_symbols = (
            "  ".join(f"{ticker}.Y" for ticker in tickers) + " absent.Y "
        )
        return batch_id, requested_symbols, fetched_at, day, cells, None

    batches = {
        1: (TICKER_NAMES[:30], at(RUN_DATE, 23)),
        2: (TICKER_NAMES[25:40], at(RUN_DATE, 23)),
        3: (TICKER_NAMES[38:50], at(RUN_DATE, 23.5)),
        4: (TICKER_NAMES[50:60], at(TRADING_DAYS[-3], 22)),
    }
    rows = [
        make_response(batch_id, tickers, day, fetched_at)
        for batch_id, (tickers, fetched_at) in batches.items()
        for day in (*TRADING_DAYS[-4:], RUN_DATE, None)
    ]
    return [
        *rows,
        rows[0],
        (3, "T38.Y lost.Y", at(RUN_DATE, 23.6), None, None, "timed out"),
        (5, "T60.Y", at(RUN_DATE), RUN_DATE, [], None),
        (6, "", at(RUN_DATE), RUN_DATE, None, ""),
    ]


def _make_targets(rng: Random, closes: dict[str, dict[date, float]]) -> list[tuple]:
    """Generate targets that tend to be higher for tickers whose price recently fell."""
    rows = []
    for ticker, series in closes.items():
        days = list(series)
        for index, day in enumerate(days):
            if day.weekday() == 4 or day == date(2021, 5, 13):
                price_change = series[day] - series[days[max(index - 14, 0)]]
                target = (
                    min(max(round(2 - price_change / 2 + rng.gauss(0, 0.7)), 0), 4) / 4
                )
                data_type = "train" if day < date(2021, 5, 20) else "validation"
                data_type = rng.choices([data_type, "Train", None], [98, 1, 1])[0]
                target = rng.choices([target, NAN, INF, None], [97, 1, 1, 1])[0]
                is_constant_era = day == date(2021, 4, 16)
                rows.append(
                    (
                        f"{ticker} XA",
                        to_yyyymmdd(day),
                        data_type,
                        0.5 if is_constant_era else target,
                    )
                )
    return [
        *rows,
        ("unpriced XA", 20210528, "validation", 1.0),
        ("T7 XA", 20200103, "train", 0.0),
    ]


def _make_label_files() -> list[tuple]:
    # These files are intentionally malformed.
    header = "ticker,friday_date,data_type,target"
    csv_texts = [
        f"{header}\nT7 XA,20210528,validation,1\nT7 XA,20210528,train,0\n\nnew XA,20210604,train,1",
        "\N{BYTE ORDER MARK}"
        'target,"ticker",note,data_type,friday_date\r\n0.25,"a,b XA","x ""y""",train,20210507\r\n'
        '\r\n 0.50 , T8 XA ,,validation,20210528\r\n1,"open,,train,20210507\r\n',
        f"{header}\n,20210528,train,1\nA,20210230,train,1\nA,2021-05-28,train,1\nA,20210528,Train,1"
        "\nA,20210528,train,1.01\nA,20210528,train,.5\nA,20210528,train,NaN\nA,20210528\n \n",
        f"{header},target\nA,20210528,train,1,1",
        "ticker,friday_date,target\nA,20210528,1",
        f"\n{header}\nA,20210528,train,1",
        f"{header}\nnew XA,20210604,validation,0.75",
        header,
        "",
        None,
    ]
    return [
        (90 - index, at(RUN_DATE, index // 7), text)
        for index, text in enumerate(csv_texts)
    ]


def _make_candidate_scores(rng: Random, targets: list[tuple]) -> list[tuple]:
    rows = []
    for model, coverage, noise in (
        ("sharp", 0.8, 0.2),
        ("Blunt", 0.5, 1),
        ("\N{ROCKET}", 0.01, 1),
    ):
        for ticker, friday_date, _, target in targets:
            if rng.random() < coverage and (model, friday_date) != ("Blunt", 20210423):
                base = target if target is not None and math.isfinite(target) else 0.5
                score = round(rng.gauss(base, noise), 1)
                score = rng.choices([score, NAN, -INF, None], [97, 1, 1, 1])[0]
                rows.append((model, ticker, friday_date, score))
    rows += [("flat", f"{ticker} XA", 20210604, 0.5) for ticker in TICKER_NAMES[:30]]
    rows += [("mute", "T7 XA", 20210604, None), ("sharp", "t7 xa", 20210604, 0.3)]
    return rows + rng.sample(rows, 100)


def _make_search_list() -> list[tuple]:
    rows = [(f"T{n}", f"word {n}", f"/t/{n}") for n in range(30)]
    rows += [(ticker, None, "/t/shared") for ticker in EDGE_CASE_TICKERS]
    return [
        *rows,
        rows[0],
        ("T1", "another word", "/t/2"),
        ("T6", "word 6", "/t/1"),
        ("T7", "word 6", "/t/7"),
        ("T31", "NASDAQ:CZR", "/t/1"),
        ("T32", "no topic", None),
        ("T33", "no readings", "/t/none"),
        (None, "no ticker", "/t/1"),
        ("unknown", "not in the map", "/t/1"),
    ]


def _sample_search_interest(rng: Random) -> int | None:
    return rng.choices([0, rng.randint(1, 5), None], [30, 69, 1])[0]


def _make_trend_log(rng: Random) -> list[tuple]:
    log = []
    for topic in [*range(30), "shared"]:
        for week in {3: SUNDAYS[-8:], 4: SUNDAYS[:-6], 5: SUNDAYS[::2]}.get(
            topic, SUNDAYS
        ):
            n_fetches = rng.choices([1, 2], [9, 1])[0]
            log += [
                (f"/t/{topic}", week, _sample_search_interest(rng), at(week, n))
                for n in range(n_fetches)
            ]
    return log + rng.sample(log, 50)


def _make_trend_responses(rng: Random) -> list[tuple]:
    failure_counts = {1: 4, 2: 5, 8: 6, 9: 1, 10: 2, 15: 3, "shared": 2}
    errors = ["busy", "busy: try: later", "timed out", ":", ""]
    rows = []
    for topic in [*range(29), "shared"]:
        minute = rng.randrange(60)
        for attempt in range(failure_counts.get(topic, 0) + (0 if topic == 10 else 2)):
            points = [
                (week, _sample_search_interest(rng))
                for week in (*SUNDAYS, SUNDAYS[-3], None)
            ] + [None]
            points = {9: [], 16: None, 17: [(None, 3)]}.get(topic, points)
            error = (
                rng.choice(errors) if attempt < failure_counts.get(topic, 0) else None
            )
            minute += rng.choice([0, 5, 6])
            fetched_at = at(RUN_DATE) + timedelta(minutes=minute)
            rows.append((len(rows), f"/t/{topic}", fetched_at, points, error))
    return rows


def _make_trend_cache(rng: Random) -> list[tuple]:
    cache_keys = [
        (RUN_DATE, "T0", "/t/another"),
        (RUN_DATE, "T12", "/t/12"),
        (RUN_DATE, "T100", "/t/unlisted"),
        (RUN_DATE, "unknown", "/t/1"),
        (date(2021, 6, 1), "T20", "/t/20"),
    ]
    rows = [
        (*key, week, _sample_search_interest(rng))
        for key in cache_keys
        for week in SUNDAYS
    ]
    return rows + rng.sample(rows, 20)
