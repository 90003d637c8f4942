"""Test the source readers on synthetic and deliberately malformed documents."""

import math
from decimal import Decimal

from marketwake.operators.events import validate_replies
from marketwake.periods import DateRange
from marketwake.sources import event_files, price_files
from marketwake.sources.event_replies import parse_replies
from marketwake.sources.oil_responses import parse_oil_records
from marketwake.sources.vendor_bars import normalize_bars
from tests.builders import (
    utc_timestamp,
    day,
    make_event,
    make_event_file,
    make_df,
    make_oil_response,
    make_price_file,
    make_reply,
    collect_tuples,
)


def test_normalize_bars_renames_columns_and_keeps_exchange_local_date(spark):
    raw_df = make_df(
        spark,
        "Datetime string, `Adj Close` double",
        [("2025-03-04 20:30:00-05:00", 1.5), ("NaT", 2.5)],
    )
    assert collect_tuples(
        normalize_bars(raw_df), "adj_close", "date_text", "trade_date"
    ) == [
        (1.5, "2025-03-04", day("2025-03-04")),
        (2.5, "NaT", None),
    ]


def test_malformed_field_does_not_affect_other_fields_or_bars(spark):
    body = """{"meta": 5, "rows": [{"date": "2025-01-02", "open": NaN, "close": "7", "volume": 1200.0, "extra": {}},
               "junk", {"date": "2025-1-3", "open": "NaN", "close": 7, "volume": 1.5}]}"""
    files_df = make_df(spark, "price_files", [(1, "AAA", day("2025-01-03"), body)])
    bars_df = price_files.explode_price_bars(price_files.parse_price_files(files_df))
    first, second, third = collect_tuples(
        bars_df, "bar_pos", "trade_date", "close", "volume", "open"
    )
    assert first[:4] == (0, day("2025-01-02"), None, 1200) and math.isnan(first[4])
    assert (second, third) == ((1, None, None, None, None), (2, None, 7.0, None, None))


def test_distinguishes_unreadable_price_files_from_empty_files(spark):
    bodies = [
        '{"rows": []}',
        '{"rows": [{"open": 1}, {"op',
        None,
        '{"meta": {}}',
        '{"rows": {}}',
        '{"rows": [{}]}',
    ]
    files_df = make_df(
        spark,
        "price_files",
        [(n, "AAA", day("2025-01-03"), body) for n, body in enumerate(bodies)],
    )
    documents_df = price_files.parse_price_files(files_df)
    problems = collect_tuples(
        price_files.find_files_without_bars(documents_df), "file_id", "problem"
    )
    assert problems == [(0, "empty_file")] + [
        (n, "unreadable_file") for n in (1, 2, 3, 4)
    ]
    assert collect_tuples(price_files.explode_price_bars(documents_df), "file_id") == [
        (5,)
    ]


def test_read_price_folder_loads_partitioned_files_in_feed_format(spark, tmp_path):
    for encoded_symbol in ("0700", "CL%3DF"):
        partition_dir = tmp_path / f"symbol={encoded_symbol}" / "ingest_date=2025-01-03"
        partition_dir.mkdir(parents=True)
        (partition_dir / "prices.json").write_text(
            make_price_file(0, "", "2025-01-03", {"2025-01-02": 5.0})[3]
        )
    files_df = price_files.read_price_folder(spark, str(tmp_path))
    bars_df = price_files.explode_price_bars(price_files.parse_price_files(files_df))
    assert collect_tuples(bars_df, "symbol", "ingest_date", "close") == [
        (symbol, day("2025-01-03"), 5.0) for symbol in ("0700", "CL=F")
    ]


def test_keeps_latest_event_file_per_date_even_if_unreadable(spark):
    malformed_events = [
        make_event("x", 3.0, actors="A"),
        7,
        make_event(20250106, "3", actors=[None]),
    ]
    files = [
        make_event_file(
            1, "2025-01-06", "2025-01-07", [make_event("2025-01-06", summary="old")]
        ),
        make_event_file(2, "2025-01-06", "2025-01-07", malformed_events),
        make_event_file(3, "2025-01-07", "2025-01-08", [make_event("2025-01-07")]),
        (4, "field", day("2025-01-07"), utc_timestamp("2025-01-09"), '{"events": ['),
    ]
    documents_df = event_files.get_latest_event_documents(
        make_df(spark, "event_files", files)
    )
    events_df = event_files.explode_events(documents_df)
    assert collect_tuples(
        events_df, "file_id", "event_pos", "event_date", "severity", "actors"
    ) == [
        (2, 0, "x", 3, ["A"]),
        (2, 1, None, None, None),
        (2, 2, "20250106", None, [None]),
    ]
    assert collect_tuples(
        event_files.find_unreadable_documents(documents_df), "file_id"
    ) == [(4,)]


def test_reads_event_folder_for_date_range_and_ignores_missing_dates(spark, tmp_path):
    for date_str, truncate_at in (
        ("2025-01-06", None),
        ("2025-01-08", 40),
        ("2025-01-20", None),
    ):
        partition_dir = tmp_path / f"event_date={date_str}"
        partition_dir.mkdir()
        (partition_dir / "events.json").write_text(
            make_event_file(0, date_str, date_str, [make_event("2024-12-31")])[4][
                :truncate_at
            ]
        )
    files_df = event_files.read_event_folder(spark, str(tmp_path))
    documents_df = event_files.get_latest_event_documents(
        files_df, DateRange(day("2025-01-06"), day("2025-01-08"))
    )
    actual = collect_tuples(
        event_files.explode_events(documents_df), "desk", "file_date", "event_date"
    )
    assert actual == [("main", day("2025-01-06"), "2024-12-31")]
    assert collect_tuples(
        event_files.find_unreadable_documents(documents_df), "file_date"
    ) == [(day("2025-01-08"),)]


def test_parses_oil_prices_only_from_numbers_and_plain_decimal_strings(spark):
    values = [
        "79.10",
        80.0000005,
        "-0.0000005",
        1e-7,
        "1e3",
        " 5",
        "5.",
        "NA",
        True,
        None,
        "1" + "0" * 12,
    ]
    responses = [
        make_oil_response(
            1, "2025-01-03", [("EPCWTI", "2025-01-02", value) for value in values]
        ),
        make_oil_response(
            2, "2025-01-03", [("EPCWTI", "2025-01-02", "1")], http_status=503
        ),
    ]
    records_df = parse_oil_records(make_df(spark, "oil_responses", responses))
    prices = [price for _, price in collect_tuples(records_df, "record_pos", "price")]
    assert (
        prices
        == [Decimal(text) for text in ("79.1", "80.000001", "-0.000001", "0")]
        + [None] * 7
    )


def test_parse_replies_repairs_json_and_classifies_failures(spark):
    single_event_json = '[{"event_summary": "a"}]'
    expected_by_text = {
        f"\n ```json\n{single_event_json}\n``` Hope this helps.": ("ok", ["a"]),
        f"```\n{single_event_json}": ("ok", ["a"]),
        '[{"event_summary": "“A” isn’t"}, {}]': ("ok", ['"A" isn\'t', None]),
        " [] ": ("ok", []),
        "Nothing happened.": ("empty_response", []),
        f"Here it is: ```json{single_event_json}```": ("empty_response", []),
        f"{single_event_json} and more": ("empty_response", []),
        single_event_json[:-3]: ("empty_response", []),
        '{"event_summary": "a"}': ("error", []),
        "[{}, 3]": ("error", []),
        "[null]": ("error", []),
    }
    expected_by_response = {
        (None, "{}"): ("error", []),
        (429, "{}"): ("http_error", []),
        (200, None): ("empty_response", []),
        (200, '{"candidates": ['): ("empty_response", []),
        (200, '{"candidates": []}'): ("error", []),
        (200, '{"candidates": [{"content": {"parts": [{"text": []}]}}]}'): (
            "error",
            [],
        ),
    }
    replies = [make_reply(n, text) for n, text in enumerate(expected_by_text)]
    replies += [
        (*make_reply(100 + n, "")[:5], *response)
        for n, response in enumerate(expected_by_response)
    ]
    parsed_df = parse_replies(make_df(spark, "event_replies", replies + replies[:2]))
    actual = [
        row[1:]
        for row in collect_tuples(
            parsed_df, "reply_id", "status", "events.event_summary"
        )
    ]
    assert actual == [*expected_by_text.values(), *expected_by_response.values()]


def test_validates_category_before_severity(spark):
    severities = [3, 3.0, "3", 3.5, True, 0, 6, None]
    events = [make_event("2025-01-06", severity) for severity in severities]
    events += [
        make_event("2025-01-06", 9, category=category)
        for category in ("Sanctions", None)
    ]
    validated_df = validate_replies(
        parse_replies(make_df(spark, "event_replies", [make_reply(1, events)]))
    )
    [(reasons, periods)] = collect_tuples(
        validated_df, "events.reject_reason", "events.ingest_period"
    )
    assert reasons == [None] * 2 + ["severity"] * 6 + ["category"] * 2
    assert periods == ["2025-01-06/2025-01-08"] * 2 + [None] * 8
