"""Test data builders. All symbols, prices, events and model replies are synthetic."""

import json
from datetime import UTC, date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketwake.sources.feeds import FEED_SCHEMAS, feed_path


def day(text):
    return date.fromisoformat(text)


def utc_timestamp(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    return spark.createDataFrame(
        make_arrow_table(FEED_SCHEMAS.get(schema, schema), rows)
    )


def collect_tuples(df, *columns):
    """Collect the selected columns of a DataFrame as sorted tuples, nulls first."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def evaluate(spark, data_type, values, expression):
    """Evaluate `expression` for each of `values`, which are exposed as column `x`."""
    df = make_df(spark, f"position int, x {data_type}", list(enumerate(values)))
    return [
        value
        for _, value in collect_tuples(
            df.select("position", expression.alias("result"))
        )
    ]


class FeedDirectory:
    """A directory of initially empty feeds. Each non-empty delivery adds one Parquet file."""

    def __init__(self, folder: Path):
        self.dir = str(folder)
        self._deliveries = count()
        for name in FEED_SCHEMAS:
            self.deliver(name, [])

    def deliver(self, name, rows):
        folder = Path(feed_path(self.dir, name))
        folder.mkdir(parents=True, exist_ok=True)
        if rows:
            pq.write_table(
                make_arrow_table(FEED_SCHEMAS[name], rows),
                folder / f"{next(self._deliveries)}.parquet",
            )


def make_price_fetch(fetch_id, symbol, ingest_date, closes):
    """Build the vendor rows for one request. `closes` maps ISO date strings to closing prices."""
    metadata = {
        "fetch_id": fetch_id,
        "symbol": symbol,
        "ingest_date": day(ingest_date),
        "start_date": day("2025-01-01"),
    }
    return [
        {
            **metadata,
            "row_pos": position,
            "bar_date": f"{date_str} 00:00:00-05:00",
            **_make_bar(price),
        }
        for position, (date_str, price) in enumerate(closes.items())
    ]


def make_price_file(file_id, symbol, ingest_date, closes):
    rows = [
        {"date": date_str, **_make_bar(price)} for date_str, price in closes.items()
    ]
    return (
        file_id,
        symbol,
        day(ingest_date),
        json.dumps({"meta": {"row_count": len(rows)}, "rows": rows}),
    )


def make_instrument(ticker_sk, ticker, **values):
    defaults = {
        "company_name": f"{ticker} Corp",
        "subsector": "major",
        "is_benchmark": False,
    }
    return {
        "ticker_sk": ticker_sk,
        "ticker": ticker,
        "valid_from": utc_timestamp("2025-01-01"),
        **defaults,
        **values,
    }


def make_oil_response(response_id, fetched_at, records, desk="crude", http_status=200):
    """Build an oil API response row from `records`, given as (product, period, value) tuples."""
    data = [
        {"period": period, "product": product, "units": "$/BBL", "value": value}
        for product, period, value in records
    ]
    return (
        response_id,
        desk,
        utc_timestamp(fetched_at),
        http_status,
        json.dumps({"response": {"data": data}}),
    )


def make_event(
    event_date, severity=3, summary="Port strike", category="sanctions", **values
):
    defaults = {
        "event_category": category,
        "event_summary": summary,
        "date_confidence": "exact",
    }
    return {"event_date": event_date, "severity": severity, **defaults, **values}


def news(event_id, event_date, *event_args, **values):
    metadata = {
        "event_id": event_id,
        "desk": "watch",
        "file_date": day(event_date),
        "landed_at": utc_timestamp(event_date),
    }
    return {**metadata, **make_event(event_date, *event_args, **values)}


def make_event_file(file_id, file_date, written_at, events, desk="field"):
    body = json.dumps(
        {"event_date": file_date, "event_count": len(events), "events": events},
        indent=2,
    )
    return file_id, desk, day(file_date), utc_timestamp(written_at), body


def make_reply(
    reply_id,
    content,
    start="2025-01-06",
    end="2025-01-08",
    fetched_at="2025-01-13",
    http_status=200,
):
    """Build a model reply row. `content` is either raw response text or a list of events to serialize as JSON."""
    text = content if isinstance(content, str) else json.dumps(content)
    body = json.dumps({"candidates": [{"content": {"parts": [{"text": text}]}}]})
    return (
        reply_id,
        "probe",
        day(start),
        day(end),
        utc_timestamp(fetched_at),
        http_status,
        body,
    )


def _make_bar(price):
    prices = dict.fromkeys(["open", "high", "low", "close", "adj_close"], price)
    return {**prices, "volume": 1000, "dividends": 0.0, "stock_splits": 0.0}
