"""Eight months of synthetic market data, including the invalid and duplicate rows seen in real feeds."""

import numpy as np
import pandas as pd

from marketwake import config
from tests.builders import (
    FeedDirectory,
    make_price_fetch,
    make_instrument,
    news,
    make_oil_response,
)

DAYS = pd.bdate_range("2025-09-01", "2026-04-30").strftime("%Y-%m-%d").tolist()
KEYWORD_BY_CATEGORY = dict(
    zip(
        config.EVENT_CATEGORIES,
        ["shelling", "embargo", "hijack", "enrichment", "summit"],
    )
)
KEYWORD_BY_SEVERITY = {
    1: "routine",
    2: "limited",
    3: "serious",
    4: "grave",
    5: "extreme",
}


def write_market_feeds(feeds: FeedDirectory) -> None:
    rng = np.random.default_rng(11)
    severities = np.where(np.arange(len(DAYS)) // 10 % 4 == 3, 4, 1) + rng.integers(
        0, 2, len(DAYS)
    )
    severities[::3] = np.maximum(severities[::3], 2)
    market_returns, oil_returns = rng.normal(0, 0.004, (2, len(DAYS))) * severities
    _write_events(feeds, rng, severities.tolist())
    _write_bars(feeds, rng, market_returns, oil_returns)
    quotes = [
        ("EPCBRENT", date_str, round(price, 2))
        for date_str, price in _prices_from_returns(oil_returns).items()
    ]
    invalid_quotes = [
        ("EPCBRENT", DAYS[5], "NA"),
        ("EPCBRENT", DAYS[9], -1),
        (None, DAYS[11], 70),
    ]
    feeds.deliver(
        "oil_responses",
        [make_oil_response(1, "2026-05-01", invalid_quotes + quotes)] * 2,
    )


def _prices_from_returns(returns):
    return dict(zip(DAYS, (80 * np.exp(returns.cumsum())).tolist()))


def _write_bars(feeds, rng, market_returns, oil_returns):
    def sample_noise(stddev):
        return rng.normal(0, stddev, len(DAYS))

    closes = {
        f"T{n}": _prices_from_returns(
            market_returns + (n - 3) / 3 * oil_returns + sample_noise(0.004 * (n + 1))
        )
        for n in range(8)
    }
    closes |= {
        config.MARKET_BENCHMARK: _prices_from_returns(market_returns),
        "TWIN": _prices_from_returns(market_returns + sample_noise(0.001)),
    }
    closes["T7"] |= {
        DAYS[20]: float("nan"),
        DAYS[40]: 0.0,
        DAYS[60]: None,
        DAYS[80]: 8e4,
        "2026-02-30": 1.0,
    }
    closes |= {
        "FLAT": dict.fromkeys(DAYS, 5.0),
        "SHORT": _prices_from_returns(sample_noise(0.01)[:30]),
    }
    subsectors = {"FLAT": "idle", "SHORT": None, "T0": "tanker", "T1": "tanker"}
    instruments = [
        make_instrument(
            ticker_sk,
            ticker,
            subsector=subsectors.get(ticker, "major"),
            is_benchmark=ticker == "ZMKT",
        )
        for ticker_sk, ticker in enumerate(closes)
    ]
    closes["unlisted"] = _prices_from_returns(market_returns)
    bars = [
        bar
        for fetch_id, (ticker, prices) in enumerate(closes.items())
        for bar in make_price_fetch(fetch_id, ticker, DAYS[-1], prices)
    ]
    feeds.deliver("dim_ticker", instruments)
    feeds.deliver("price_bars", bars + bars[:50])


def _write_events(feeds, rng, severities):
    events = []
    for date_str, max_severity in zip(DAYS, severities):
        for severity in (max_severity, 1):
            category = str(rng.choice(config.EVENT_CATEGORIES))
            summary = f"{KEYWORD_BY_CATEGORY[category]} reported".title()
            description = f"A {KEYWORD_BY_SEVERITY[severity]} development."
            location = "Red Sea" if rng.random() < 0.3 else None
            events.append(
                news(
                    len(events),
                    date_str,
                    severity,
                    summary,
                    category,
                    description=description,
                    location=location,
                )
            )
    for date_str in (DAYS[0], DAYS[-1]):
        events.append(
            news(len(events), date_str, None, None, None, date_confidence=None)
        )
        events.append(
            news(
                len(events),
                date_str,
                0,
                "",
                "Sanctions",
                description="filler " * 3000 + "EMBARGO",
            )
        )
    feeds.deliver("news_events", events)
