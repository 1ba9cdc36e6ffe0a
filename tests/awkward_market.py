"""A small market dataset of edge cases: nulls, ties, duplicates, orphaned IDs and hot keys.

All names, articles and malformed messages are synthetic test data.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from marketspark.sources import feeds, warehouse
from tests.support import write_file

BIG_ID = 5_000_000_000
LISTED_SYMBOLS = [
    *"AAA AAB BBB2 CCC DDD EEE FFF GGG ĐAB Mixed".split(),
    "L" * 21,
    "QUIET",
]
STOCK_IDS = {symbol: BIG_ID + 3 * i for i, symbol in enumerate(LISTED_SYMBOLS)}
TRADED_SYMBOLS = [*["AAA"] * 6, *LISTED_SYMBOLS[:-1], "NOPE", "aaa", " AAA"]
FACT_STOCK_IDS = [*list(STOCK_IDS.values())[:-1], 404]
EDGE_CASE_PRICES = [None, math.nan, math.inf, -math.inf, 0.0, -4.5, 10.00005, 123.45675]

# Times near the local trading session boundaries, UTC midnight and a daylight saving transition.
BASE_TIMESTAMPS = [
    datetime(2025, 3, 3, 2, 20),
    datetime(2025, 3, 7, 7, 50),
    datetime(2025, 3, 7, 23, 50),
    datetime(2025, 3, 9, 1, 50),
    datetime(2025, 3, 10, 2, 20),
]

# Synthetic fragments of crawled text.
WORDS = (
    "AAA $BBB2 (CCC) AAAX aab Mixed DDD_EEE éFFF gains Again RISK commission falls strong <b> </p> "
    "<3 > <i &amp;amp; &lt;b&gt; &nbsp; &copy; &#39; \xa0 \t \r\n é 📈 higher upbeat resilient"
).split(" ")
WORDS += ["COMPANY\xa01", "company 0", "Company 10"]


def write_edge_case_market(output_dir: Path, seed: int = 1) -> None:
    """Write each table as a directory of three Parquet files, with rows in random order."""
    chance = _MarketRandom(seed)
    generators = {
        feeds.TICKS: _generate_ticks,
        feeds.TICK_MESSAGES: _generate_messages,
        feeds.MINUTE_BARS: _generate_bars,
        feeds.RAW_NEWS: _generate_articles,
        feeds.RAW_COMPANY_INFO: _generate_company_records,
        warehouse.DIM_SECTOR: _generate_sectors,
        warehouse.DIM_COMPANY: _generate_companies,
        warehouse.DIM_STOCK: _generate_stocks,
        warehouse.DIM_NEWS_SOURCE: _generate_news_sources,
        warehouse.FACT_DAILY_PRICES: _generate_daily_prices,
        warehouse.FACT_NEWS: _generate_news_facts,
        warehouse.FACT_PREDICTIONS: _generate_predictions,
    }
    for table, generate_rows in generators.items():
        records = [
            dict(zip(table.schema.names, row, strict=True))
            for row in generate_rows(chance)
        ]
        chance.shuffle(records)
        for part in range(3):
            write_file(
                table,
                records[part::3],
                output_dir / f"{table.name}.parquet/{part}.parquet",
            )


class _MarketRandom(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.15 else value

    def price(self):
        return (
            self.choice(EDGE_CASE_PRICES)
            if self.random() < 0.2
            else round(self.uniform(9, 11), 2)
        )

    def volume(self):
        return self.choice([None, 0, -5, 100, 100, 700, 4_000_000_000])

    def minute(self):
        return self.choice(BASE_TIMESTAMPS) + timedelta(minutes=self.randrange(45))

    def instant(self):
        return self.minute() + timedelta(
            microseconds=self.choice([0, 0, 400, 999, 59_999_999])
        )

    def sender_date(self, event_time):
        return (event_time + timedelta(hours=self.choice([0, 0, 7, -5]))).date()

    def text(self):
        return " ".join(self.choices(WORDS, k=self.choice([0, 1, 4, 30])))

    def url(self):
        return self.maybe(
            f"https://news.example/{self.choice([0, self.randrange(40)])}"
        )


def _generate_ticks(chance):
    for i in range(900):
        event_time = chance.instant()
        tick = (
            chance.choice(TRADED_SYMBOLS),
            chance.sender_date(event_time),
            event_time,
            chance.price(),
        )
        volume_and_source = chance.volume(), chance.maybe(
            chance.choice(["north", "south"])
        )
        yield BIG_ID + 7 * i, *tick, *volume_and_source
        if i % 10 == 0:
            yield BIG_ID + 7 * (i * 37 % 900) + 1, *tick, *volume_and_source


def _generate_messages(chance):
    utc_offsets = {"Z": 0, "": 0, "+07:00": 420, "-05:30": -330}
    invalid_fields = [
        ("symbol", "  "),
        ("symbol", None),
        ("event_time", "2025-02-30T01:00:00Z"),
        ("event_time", 17),
        ("price", math.nan),
        ("price", "1,5"),
        ("volume", "many"),
        ("volume", 1e30),
    ]
    for i in range(500):
        event_time = chance.instant()
        tz_suffix = chance.choice(list(utc_offsets))
        local_time = (event_time + timedelta(minutes=utc_offsets[tz_suffix])).isoformat(
            chance.choice("T ")
        )
        tick = {
            "symbol": chance.choice(TRADED_SYMBOLS),
            "event_time": local_time + tz_suffix,
            "price": chance.choice(
                [round(chance.uniform(9, 11), 2)] * 5 + ["1.05e1", 0, -2]
            ),
            "volume": chance.choice([None, 100, "200", 3.7, -3.7]),
            "source": chance.choice([None, "", "north"]),
            "meta": {"price": 1},
        }
        tick.update(chance.choices(invalid_fields, k=chance.choice([0] * 8 + [1, 2])))
        payload = json.dumps(tick)
        malformed_payloads = [
            None,
            "",
            "null",
            payload[:-1],
            f"[{payload}]",
            f"{payload} x",
            payload * 2,
        ]
        payload = (
            chance.choice(malformed_payloads) if chance.random() < 0.1 else payload
        )
        received_at = event_time + timedelta(
            seconds=chance.choice([1, 1, 2, -90, 600, 601, 90_000])
        )
        for _ in range(chance.choice([1, 1, 1, 2, 4])):
            yield BIG_ID + i, i % 3, received_at, tick["symbol"], payload


def _generate_bars(chance):
    minutes = [chance.minute() for _ in range(900)]
    for key in sorted(
        {(chance.choice(TRADED_SYMBOLS), chance.sender_date(m), m) for m in minutes}
    ):
        prices = [1e15 if chance.random() < 0.01 else chance.price() for _ in range(4)]
        yield *key, chance.maybe(
            key[2] + timedelta(minutes=1)
        ), *prices, chance.volume()


def _generate_articles(chance):
    for i in range(160):
        tags = chance.choices(
            [*TRADED_SYMBOLS, "đab", "", None], k=chance.choice([0, 1, 1, 2, 3])
        )
        article = (
            BIG_ID + i,
            chance.choice(["wire", "wire", "Wire", "post", "newcomer"]),
            date(2025, 3, chance.choice([7, 8, 10])),
            chance.maybe(
                chance.choice(
                    [chance.instant(), BASE_TIMESTAMPS[1].replace(microsecond=i)]
                )
            ),
            chance.url(),
            chance.maybe(chance.text()),
            chance.maybe(chance.text()),
            chance.maybe(tags),
        )
        yield from [article] * chance.choice([1, 1, 3])


def _generate_company_records(chance):
    symbols = [*TRADED_SYMBOLS, " ", "", *(f"new{i} " for i in range(12))]
    for i in range(70):
        yield (
            BIG_ID + i,
            chance.choice(symbols),
            chance.maybe(chance.choice(["Company 0", "Company 1", "Fresh", "fresh"])),
            chance.maybe(chance.choice(["HOSE", "FAR"])),
            chance.maybe(chance.choice(["Power", "power", "", "Toys"])),
            chance.maybe(chance.choice(["Wind", "Dolls"])),
            None,
            chance.maybe(chance.choice(BASE_TIMESTAMPS[:2])),
        )


def _generate_sectors(chance):
    return [(1, "Power"), (3, ""), (5, "All Sectors"), (7, "Unknown"), (9, "Empty")]


def _generate_companies(chance):
    for company_id, sector_id in enumerate([1, 1, 3, 5, 7, None, 404, 1, 7]):
        exchange = ["HOSE", "hose", "HOSE", None][company_id % 4]
        yield company_id, f"Company {company_id % 2}", exchange, chance.maybe(
            "Wind"
        ), sector_id, None


def _generate_stocks(chance):
    for symbol, company_id in zip(
        LISTED_SYMBOLS, [1, 0, 0, 2, 3, 4, 5, 6, None, 404, 7, 1], strict=True
    ):
        yield STOCK_IDS[symbol], symbol, company_id, chance.maybe(BASE_TIMESTAMPS[0])


def _generate_news_sources(chance):
    return [
        (2, "wire", "https://news.example"),
        (4, "post", None),
        (BIG_ID, "silent", None),
    ]


def _generate_dates():
    return [
        date(2025, 3, 3) - timedelta(days=days_ago) for days_ago in range(0, 130, 2)
    ]


def _generate_daily_prices(chance):
    flat_price_id, zero_price_id, null_price_id, single_day_id, inactive_id = (
        FACT_STOCK_IDS[1:6]
    )
    fixed_prices = {
        flat_price_id: Decimal("10.1"),
        zero_price_id: Decimal(0),
        null_price_id: None,
    }
    date_overrides = {
        single_day_id: _generate_dates()[:1],
        inactive_id: _generate_dates()[40:],
    }
    keys = [
        (stock_id, day)
        for stock_id in FACT_STOCK_IDS
        for day in date_overrides.get(stock_id, _generate_dates())
    ]
    for i, (stock_id, day) in enumerate(keys):
        valid_prices = [
            Decimal(chance.randrange(90_000, 110_000)).scaleb(-4) for _ in range(25)
        ]
        prices = chance.choices(
            [*valid_prices, None, None, Decimal(0), Decimal(-3)], k=4
        )
        prices = [fixed_prices[stock_id]] * 4 if stock_id in fixed_prices else prices
        created_at = chance.maybe(BASE_TIMESTAMPS[0])
        yield BIG_ID + i, stock_id, int(
            f"{day:%Y%m%d}"
        ), *prices, chance.volume(), created_at


def _generate_news_facts(chance):
    for i in range(220):
        day = date(2025, 3, 6) - timedelta(days=chance.randrange(140))
        yield (
            BIG_ID + i,
            chance.maybe(chance.choice([BIG_ID, chance.choice(FACT_STOCK_IDS)])),
            chance.choice([2, 4, 404, None]),
            chance.maybe(int(f"{day:%Y%m%d}")),
            chance.maybe(chance.choice(BASE_TIMESTAMPS)),
            f"Headline {i}",
            chance.maybe(chance.text()),
            chance.choice([chance.url(), f"https://news.example/old/{i}"]),
            chance.maybe(Decimal(chance.randrange(-1100, 1100)).scaleb(-3)),
            chance.maybe(chance.choice(BASE_TIMESTAMPS)),
            None,
            None,
        )


def _generate_predictions(chance):
    models = [
        ("moving_average_baseline", "v1"),
        ("moving_average_baseline", "V1"),
        ("drift", "v1"),
    ]
    keys = {
        (
            chance.choice(FACT_STOCK_IDS),
            day,
            day + timedelta(days=horizon_days),
            *chance.choice(models),
        )
        for day in _generate_dates()[:4]
        for horizon_days in (1, 2)
        for _ in range(25)
    }
    for i, (stock_id, prediction_date, target_date, *model) in enumerate(sorted(keys)):
        predicted_close = chance.maybe(
            Decimal(chance.randrange(90_000, 110_000)).scaleb(-4)
        )
        confidence = chance.maybe(Decimal(chance.randrange(4000, 10_000)).scaleb(-4))
        created_at = chance.maybe(chance.choice(BASE_TIMESTAMPS[:2]))
        yield BIG_ID + i, stock_id, prediction_date, target_date, predicted_close, confidence, *model, created_at
