import json

from marketwake.plans import oil
from tests.builders import day, make_oil_response, collect_tuples


def make_brent_records(*quotes):
    return [
        ("EPCBRENT", f"2025-01-{day_of_month:02d}", value)
        for day_of_month, value in quotes
    ]


def test_rerun_overwrites_only_its_desk_and_failed_call_overwrites_nothing(
    spark, feeds, lake
):
    morning_responses = [
        make_oil_response(i, "2025-01-03 08:00", make_brent_records((2, "NA")), desk)
        for i, desk in enumerate("ab")
    ]
    feeds.deliver("oil_responses", morning_responses)
    oil.ingest_oil_snapshots(spark, feeds.dir, lake.root)
    assert lake.last_report("bronze_oil")["records_saved"] == 2
    feeds.deliver("oil_responses", [make_oil_response(3, "2025-01-03 23:59", [], "a")])
    feeds.deliver(
        "oil_responses",
        [make_oil_response(4, "2025-01-03 23:59", [], "b", http_status=500)],
    )
    assert collect_tuples(
        oil.ingest_oil_snapshots(spark, feeds.dir, lake.root), "desk", "price"
    ) == [("b", None)]

    [(records_json,)] = collect_tuples(
        lake.bronze_oil.read().filter("desk = 'b'"), "records"
    )
    assert json.loads(records_json) == [
        {"period": "2025-01-02", "product": "EPCBRENT", "units": "$/BBL", "value": "NA"}
    ]
    report = lake.last_report("bronze_oil")
    assert (report["records_saved"], report["set_aside"]) == (0, {"failed_call": 1})


def test_brent_load_never_updates_existing_prices(spark, feeds, lake):
    feeds.deliver(
        "oil_responses",
        [
            make_oil_response(
                1, "2025-01-04", make_brent_records((3, None), (3, "70"), (2, "71"))
            )
        ],
    )
    oil.load_brent_prices(spark, feeds.dir, lake.root, today=day("2025-01-20"))
    feeds.deliver(
        "oil_responses",
        [
            make_oil_response(
                2, "2025-01-21", make_brent_records((6, "75"), (3, "72"), (2, "73"))
            )
        ],
    )
    brent_df = oil.load_brent_prices(
        spark, feeds.dir, lake.root, today=day("2025-01-21")
    )
    assert collect_tuples(brent_df, "day(price_date)", "price", "response_id") == [
        (2, 71, 1),
        (3, None, 1),
        (6, 75, 2),
    ]
    report = lake.last_report("brent_prices")
    assert (report["rows_offered"], report["rows_inserted"]) == (3, 1)


def test_late_arriving_response_is_loaded_exactly_once(spark, feeds, lake):
    feeds.deliver(
        "oil_responses",
        [make_oil_response(2, "2025-01-31", make_brent_records((30, "75")))],
    )
    oil.load_brent_prices(spark, feeds.dir, lake.root, today=day("2025-02-01"))
    feeds.deliver(
        "oil_responses",
        [make_oil_response(1, "2025-01-10", make_brent_records((9, "70")))] * 2,
    )
    for expected_source_rows in (1, 0):
        brent_df = oil.load_brent_prices(
            spark, feeds.dir, lake.root, today=day("2025-02-02")
        )
        assert collect_tuples(brent_df, "day(price_date)", "price") == [
            (9, 70),
            (30, 75),
        ]
        assert lake.last_report("brent_prices")["rows_offered"] == expected_source_rows


def test_response_with_duplicate_json_key_is_ingested(spark, feeds, lake):
    *metadata, body = make_oil_response(1, "2025-01-03", make_brent_records((2, "71")))
    feeds.deliver(
        "oil_responses", [(*metadata, body.replace('"units"', '"units": "x", "units"'))]
    )
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    assert collect_tuples(
        oil.ingest_oil_snapshots(spark, feeds.dir, lake.root), "price"
    ) == [(71,)]


def test_fact_stays_in_sync_with_bronze_after_reruns_and_late_responses(
    spark, feeds, lake
):
    def deliver_and_refresh(*responses):
        feeds.deliver("oil_responses", responses)
        return collect_tuples(
            oil.refresh_oil_fact(spark, feeds.dir, lake.root),
            "date_sk % 100",
            "price",
            "day(ingest_date)",
        )

    first_response = make_oil_response(
        1, "2025-01-04", make_brent_records((2, 70), (3, 71))
    )
    morning_response = make_oil_response(
        3, "2025-01-07 08:00", make_brent_records((2, 80), (3, 81), (6, 82))
    )
    assert deliver_and_refresh(first_response, morning_response) == [
        (2, 80, 7),
        (3, 81, 7),
        (6, 82, 7),
    ]
    assert deliver_and_refresh(
        make_oil_response(4, "2025-01-07 20:00", make_brent_records((3, None)))
    ) == [(2, 70, 4), (3, None, 7)]
    late_responses = [
        make_oil_response(2, "2025-01-07 06:00", make_brent_records((6, 1))),
        make_oil_response(0, "2025-01-02", make_brent_records((1, 69), (2, 1))),
    ]
    assert deliver_and_refresh(morning_response, *late_responses) == [
        (1, 69, 2),
        (2, 70, 4),
        (3, None, 7),
    ]
    assert lake.last_report("bronze_oil")["records_saved"] == 3


def test_refresh_deletes_rows_that_rebuild_loaded_from_superseded_response(
    spark, feeds, lake
):
    morning_response = make_oil_response(
        1, "2025-01-07 08:00", make_brent_records((2, 70))
    )
    feeds.deliver(
        "oil_responses",
        [
            morning_response,
            make_oil_response(2, "2025-01-07 20:00", make_brent_records((3, 71))),
        ],
    )
    for job in (oil.refresh_oil_fact, oil.build_oil_fact, oil.refresh_oil_fact):
        fact_df = job(spark, feeds.dir, lake.root)
    assert collect_tuples(fact_df, "date_sk", "price") == [(20250103, 71)]
