"""Generate a small market dataset of edge cases. All data is synthetic, including the malformed payloads and files."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from math import inf, nan
from pathlib import Path

from barwright.schemas import VALUE_COLUMNS
from tests.support import append_to_table, price

NOW = datetime(2026, 2, 25, 20)
FEED_DAYS = [
    day
    for days_ago in range(1700, -1, -1)
    if (day := NOW.date() - timedelta(days=days_ago)).weekday() < 5
]
STORE_DAYS = FEED_DAYS[:-2]
MALFORMED_SYMBOLS = [
    "walk",
    " WALK\t",
    "A/B C",
    "ÖRE",
    "TOOLONGSYMBOL",
    "X1",
    "WALK\n",
    'Q"U,O',
    "",
]
ERROR_RESPONSES = [
    None,
    "",
    "{}",
    "[]",
    "null",
    "<html>down</html>",
    '{"Time Series (Daily)": {"2026-02-25": {"1. op',
    '{"Note": null}',
    '{"Note": "slow \\u2013 down"}',
    '{"Error Message": "no such symbol", "Note": "too"}',
    '{"Information": "pay first"}',
    '{"Time Series (Daily)": [], "Global Quote": "{}"}',
    '{"Time Series (Daily)": {}, "Global Quote": {}} trailing',
]


def make_daily_body(bars: dict[date | str, list]) -> str:
    """Build a provider's daily time series response. Each bar lists its open, high, low, close and volume."""
    series = {
        str(day): {
            f"{i}. {name}": str(value)
            for i, (name, value) in enumerate(zip(VALUE_COLUMNS, bar), 1)
        }
        for day, bar in bars.items()
    }
    return json.dumps(
        {
            "Meta Data": {"Note": "nested keys do not count"},
            "Time Series (Daily)": series,
        }
    )


def make_quote_body(
    quote_price: object, volume: object = 100, trading_day: object = None
) -> str:
    fields = {
        "05. price": quote_price,
        "06. volume": volume,
        "07. trading day": trading_day,
        "08. previous price": 1,
    }
    return json.dumps(
        {
            "Global Quote": {
                name: str(value) for name, value in fields.items() if value is not None
            }
        }
    )


def _generate_random_walk(
    rng: random.Random, start: float, count: int, digits: int = 2
) -> list[float]:
    closes = [start]
    while len(closes) < count:
        closes.append(closes[-1] * (1 + rng.gauss(0, 0.025)))
    return [round(close, digits) for close in closes]


def _generate_price_histories(rng: random.Random) -> dict[str, dict[date, float]]:
    def assign_dates(closes: list[float], lag_days: int = 0) -> dict[date, float]:
        return dict(zip(STORE_DAYS[-len(closes) - lag_days :], closes))

    walk = _generate_random_walk(rng, 80, 330)
    walk_with_zeros = _generate_random_walk(rng, 30, 140)
    walk_with_zeros[50] = walk_with_zeros[-37] = walk_with_zeros[-8] = 0
    return {
        "MKT.IDX": assign_dates(_generate_random_walk(rng, 4000, 400)),
        "LONG": assign_dates(_generate_random_walk(rng, 20, 1150)),
        "WALK": assign_dates(walk),
        "WALK.B": assign_dates(
            [round(close * 2 + rng.gauss(0, 0.4), 2) for close in walk[-200:]]
        ),
        "WALK.C": assign_dates(
            [round(close / 2 + rng.gauss(0, 0.1), 2) for close in walk[-120:]]
        ),
        "DEAR": assign_dates(_generate_random_walk(rng, 9e4, 130)),
        "PENNY": assign_dates([rng.choice([0.01, 0.02, 0.03]) for _ in range(150)]),
        "FROZEN": assign_dates([12.3] * 130),
        "QUIET": assign_dates([500 + rng.choice([0, 0, 0.01]) for _ in range(90)]),
        "RISING": assign_dates([10 + step // 2 for step in range(70)]),
        "DOUBLING": assign_dates([0.0001 * 2**step for step in range(36)]),
        "HOLED": assign_dates(walk_with_zeros),
        "ZEROS": assign_dates([0] * 35),
        "FROMZERO": assign_dates([0, 0, *_generate_random_walk(rng, 5, 36)]),
        "NEGATIVE": assign_dates([round(rng.gauss(2, 3), 2) for _ in range(65)]),
        "THIN": {
            day: close
            for day, close in assign_dates(
                _generate_random_walk(rng, 7, 400, 4)
            ).items()
            if rng.random() < 0.3
        },
        "STALE": assign_dates(_generate_random_walk(rng, 15, 45), lag_days=330),
        "LAGGING": assign_dates(_generate_random_walk(rng, 15, 80), lag_days=2),
        "STRAY": {date(1970, 1, 1): 3.0}
        | assign_dates(_generate_random_walk(rng, 40, 29)),
        "SHORT": assign_dates(_generate_random_walk(rng, 40, 29)),
        "FOURTEEN": assign_dates(_generate_random_walk(rng, 40, 14)),
        "TWO": assign_dates([200, 202.01]),
        "ONE": assign_dates([1.005]),
        "EMPTY": {},
    }


def _generate_store_tables(
    rng: random.Random, histories: dict[str, dict[date, float]]
) -> tuple[list, list]:
    stocks, prices = [], []
    for i, (symbol, closes) in enumerate(
        [*histories.items(), ("orphan", histories["DEAR"])]
    ):
        stock_id = i * 3_000_000_000 + 7
        if symbol != "orphan":
            sector = ["Banking", " banking\t", None, "Energy", "", "all"][i % 6]
            market_cap = [
                Decimal("1000.50"),
                None,
                Decimal(0),
                Decimal(77),
                Decimal(-5),
            ][i % 5]
            stocks.append(
                (
                    stock_id,
                    symbol,
                    None if i % 4 else 'Æ, "B" & Co',
                    "X",
                    sector,
                    None,
                    market_cap,
                    i % 2 == 0,
                    None,
                    None,
                )
            )
        for day, close in closes.items():
            spread = rng.choice([0, 0.01, 0.5]) if rng.random() < 0.99 else -1
            bar = [
                price(value) for value in (close, close + spread, close - spread, close)
            ]
            adjusted_close = price(close / 2) if rng.random() < 0.2 else None
            loaded_at = rng.choice([None, datetime(2026, 1, 2, 3, 4, 5, 6)])
            prices.append(
                (
                    len(prices),
                    stock_id,
                    day,
                    *bar,
                    adjusted_close,
                    rng.choice([0, 100, 100, 2**33, rng.randrange(9999)]),
                    loaded_at,
                    loaded_at,
                )
            )
    rng.shuffle(prices)
    return stocks, prices


def _generate_bar(
    rng: random.Random, close: float, bad_values: list, error_rate: float = 0.03
) -> list:
    values = [round(close * factor, 2) for factor in (1.01, 1.02, 0.97, 1)] + [
        rng.choice([100, 200, 300, 350, 10**6])
    ]
    if rng.random() < error_rate:
        values[1], values[2] = values[2], values[1]
    return [
        rng.choice(bad_values) if rng.random() < error_rate else value
        for value in values
    ]


def _generate_raw_bars(rng: random.Random, feeds: dict[str, dict[date, float]]) -> list:
    rows = []
    for symbol, closes in feeds.items():
        for day, close in closes.items():
            for _ in range(
                rng.choice([1, 2, 9])
                if symbol == "MKT.IDX"
                else rng.choice([0, 1, 1, 1, 1, 2])
            ):
                *prices, _ = _generate_bar(
                    rng,
                    close + rng.choice([0, 0, 0, 1]),
                    [None, nan, inf, -inf, 0.0, -1.0, 1e9, 1.00005, close * 10],
                )
                rows.append(
                    [
                        symbol,
                        day,
                        *prices,
                        rng.choice([None, -1, 100, 100, 200, 300, 2**40]),
                    ]
                )
    rows += [["NULLS", day, None, None, None, None, None] for day in FEED_DAYS[-30:]]
    rows += [
        ["LATESTART", day, None, 9.0, None, 8.0 + i % 3 if i > 5 else None, 1]
        for i, day in enumerate(FEED_DAYS[-40:])
    ]
    rows.sort(key=lambda row: row[1] + timedelta(days=rng.choice([0] * 9 + [30])))
    rows_with_ids = [
        (i * 40_000 - 99, *row, NOW - timedelta(hours=rng.randrange(999)))
        for i, row in enumerate(rows)
    ]
    return rows_with_ids + rng.sample(rows_with_ids, 200) + [rows_with_ids[-1]] * 50


def _generate_daily_payloads(
    rng: random.Random, feeds: dict[str, dict[date, float]]
) -> list:
    bodies = [(rng.choice(["WALK", "FAILING"]), body) for body in ERROR_RESPONSES]
    for symbol, closes in feeds.items():
        for _ in range(5 if symbol == "MKT.IDX" else rng.choice([0, 1, 1, 2])):
            bad_values = ["None", "-", "NaN", "1,204.50", "", "999999999", "12.5"]
            bars = {
                day: _generate_bar(rng, close, bad_values)
                for day, close in list(closes.items())[-rng.choice([60, 100]) :]
            }
            bodies.append(
                (
                    symbol,
                    make_daily_body(
                        bars | {"2026-02-30": [1] * 5, "2026-2-3": [1] * 5}
                    ),
                )
            )
    duplicate_date_body = make_daily_body(
        {"2026-02-24": [1, 3, 1, 2, 5], "twice": [2, 4, 2, 3, 6]}
    ).replace("twice", "2026-02-24")
    bodies += [
        (
            "REPEATED",
            duplicate_date_body.replace(
                '"4. close": "3"', '"4. close": "3", "9. close": "3.5", "close": "7"'
            ),
        ),
        ("NOVOLUME", make_daily_body({"2026-02-24": [1, 3, 1, 2]})),
        ("NOBARS", make_daily_body({})),
        (
            "NOTED",
            make_daily_body({"2026-02-24": [1, 3, 1, 2, 5]}).replace(
                "Meta Data", "Information"
            ),
        ),
    ]
    rows = [
        (
            2**32 + i,
            symbol,
            rng.choice(["compact", "full"]),
            NOW - timedelta(hours=rng.choice([-1, 3, 24, 30])),
            body,
        )
        for i, (symbol, body) in enumerate(bodies)
    ]
    return rows + rng.sample(rows, 8)


def _generate_quote_payloads(
    rng: random.Random, feeds: dict[str, dict[date, float]]
) -> list:
    rows = []
    for quote_id in range(300):
        symbol = rng.choice(["MKT.IDX"] * 12 + list(feeds))
        quote_price = round(
            next(reversed(feeds[symbol].values()), 1)
            * rng.choice([0.9, 0.95, 1, 1.05, 1.1]),
            4,
        )
        body = make_quote_body(
            rng.choice([quote_price] * 9 + [0, -1, "NaN", "n/a"]),
            rng.choice([5, "5.5", "", "7.0"]),
        )
        error_body = rng.choice([*ERROR_RESPONSES, '{"Global Quote": {}}'])
        timestamp = rng.choice(
            [NOW - timedelta(minutes=30 * rng.randrange(260))] * 20
            + [datetime(2025, 3, 9, 2, 30)]
        )
        rows.append(
            (quote_id, symbol, timestamp, body if rng.random() < 0.8 else error_body)
        )
    return rows + rng.sample(rows, 30) + _generate_polled_quotes(first_id=len(rows))


def _generate_polled_quotes(first_id: int) -> list:
    """Generate bursts of quotes with a trading day field, around midnight and in the hour skipped by a DST change."""
    rng, rows = random.Random(first_id), []
    for quote_id in range(first_id, first_id + 150):
        timestamp = rng.choice([NOW, datetime(2025, 3, 9)]) + timedelta(
            minutes=20 * rng.randrange(18)
        )
        trading_day = rng.choice(
            [timestamp.date()] * 8 + [date(2026, 2, 24), f"{timestamp.date()} 00:00"]
        )
        volume = rng.choice([rng.randrange(1000)] * 6 + [-1, "5.5", 2**63, 2**53 + 1])
        body = make_quote_body(
            rng.choice([rng.randrange(90, 110)] * 9 + [0]), volume, trading_day
        )
        rows.append((quote_id, rng.choice(["MKT.IDX", "mkt.idx"]), timestamp, body))
    return rows + rng.sample(rows, 20)


def _generate_processed_files(
    rng: random.Random, feeds: dict[str, dict[date, float]]
) -> list:
    headers = [
        ["", *VALUE_COLUMNS, "symbol"],
        ["", "volume", "close", "date", "low", "high", "open"],
        ["date", *VALUE_COLUMNS[:4]],
    ]
    files = [
        ("WALK_transformed.csv", content)
        for content in (None, "", ",open,high,low,close,volume\n")
    ]
    for symbol, closes in [
        *feeds.items(),
        ("FRESH", feeds["FRESH"]),
        ("fresh ", feeds["FRESH"]),
    ]:
        header = rng.choices(headers, [6, 3, 1])[0]
        lines = [",".join(header)]
        for day, close in list(closes.items())[-12:] * 2:
            fields = dict(
                zip(
                    VALUE_COLUMNS,
                    _generate_bar(
                        rng, close, ["", "NaN", "inf", "n/a", "1e+16", "0.5", "1.00005"]
                    ),
                )
            )
            date_str = rng.choice([str(day)] * 8 + [f"{day} 00:00:00", "2026-02-30"])
            line = ",".join(
                str(
                    fields.get(
                        name,
                        date_str if name == "date" or "date" not in header else "7",
                    )
                )
                for name in header
            )
            lines.append(rng.choice([line] * 20 + ["", line.rsplit(",", 3)[0]]))
        files.append(
            (
                symbol + rng.choice(["_transformed.csv"] * 9 + ["_clean.csv"]),
                rng.choice(["\n", "\r\n"]).join(lines) + "\n",
            )
        )
    rows = [
        (file_id, name, NOW - timedelta(hours=rng.randrange(3)), content)
        for file_id, (name, content) in enumerate(files)
    ]
    return rows + rng.sample(rows, 4)


def _generate_symbol_selections(rng: random.Random, symbols: list[str]) -> list[list]:
    selections = [
        ["WALK"],
        ["WALK", "WALK.B"],
        ["WALK.B", "WALK.C", "FROZEN"],
        ["FROZEN", "STALE"],
        ["ONE", "WALK"],
        [None],
        ["EMPTY", "walk"],
    ]
    selections += [
        ["QUIET", "FROZEN"],
        ["LONG", "MKT.IDX", "THIN", "STALE"],
        ["TWO", "DEAR"],
        ["HOLED", "PENNY", "DEAR", "QUIET"],
    ]
    return selections + [
        rng.choices([*symbols, None, "NOSUCH"], k=rng.randrange(2, 7))
        for _ in range(25)
    ]


def _generate_store_copies(rng: random.Random) -> list[tuple]:
    months = [date(1970, 1, 1), date(2026, 1, 1), date(2026, 2, 1)]
    commit_times = [
        None,
        *(NOW - timedelta(days=days_ago) for days_ago in (-1, 0, 6, 7, 8, 400)),
    ]
    return [
        (
            2**33 + i,
            rng.choice([0, i // 3]),
            rng.choice(months),
            NOW,
            rng.choice(commit_times),
            size,
        )
        for i, size in enumerate(rng.choices([None, 0, 2**40], k=120))
    ]


def build(data_dir: Path, seed: int = 7) -> Path:
    rng = random.Random(seed)
    histories = _generate_price_histories(rng)
    stocks, prices = _generate_store_tables(rng, histories)
    new_symbol_feeds = {
        symbol: dict(zip(FEED_DAYS[-45:], _generate_random_walk(rng, 25, 45)))
        for symbol in ["FRESH", *MALFORMED_SYMBOLS]
    }
    feeds = {
        symbol: closes
        | dict.fromkeys(FEED_DAYS[-2:], next(reversed(closes.values()), 1))
        for symbol, closes in histories.items()
    }
    feeds |= new_symbol_feeds
    selections = _generate_symbol_selections(rng, [*histories, "FRESH"])
    date_bounds = [None, None, date(1970, 1, 1), *STORE_DAYS[-90::29], date(2030, 1, 1)]
    tables = {
        "stocks": stocks,
        "daily_prices": prices,
        "raw_bars": _generate_raw_bars(rng, feeds),
        "daily_payloads": _generate_daily_payloads(rng, feeds),
        "quote_payloads": _generate_quote_payloads(rng, feeds),
        "processed_files": _generate_processed_files(rng, feeds),
        "watchlists": [
            (2**33 + i, symbol, None)
            for i, symbols in enumerate(selections)
            for symbol in symbols
        ],
        "dashboard_requests": [
            (
                request_id,
                NOW - timedelta(hours=rng.randrange(900)),
                symbols,
                rng.choice(date_bounds),
                rng.choice(date_bounds),
            )
            for request_id, symbols in enumerate([None, [], *selections, *selections])
        ],
        "store_copies": _generate_store_copies(rng),
    }
    for name, rows in tables.items():
        append_to_table(data_dir, name, rows)
    return data_dir
