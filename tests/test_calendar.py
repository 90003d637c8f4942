import pytest
from dateutil.easter import easter
from pyspark.sql.functions import col

from marketwake import periods
from marketwake.operators import calendar
from marketwake.periods import DateRange
from tests.builders import day, evaluate, make_df, collect_tuples

TODAY = day("2025-03-17")


@pytest.fixture(scope="module")
def dim_date(spark):
    closures_df = make_df(
        spark, "market_closures", [(day("2025-01-09"), "mourning")] * 2 + [(None, None)]
    )
    rows = calendar.build_date_dimension(
        calendar.build_trading_calendar(spark, closures_df)
    ).collect()
    return {row.full_date.isoformat(): row for row in rows}


def test_calendar_has_expected_day_counts(dim_date):
    flags = ("is_weekend", "is_us_holiday", "is_us_trading_day")
    totals = [sum(row[flag] for row in dim_date.values()) for flag in flags]
    assert [len(dim_date), *totals] == [2191, 626, 80, 1505]


@pytest.mark.parametrize(
    ("text", "weekday", "week", "holiday", "trading"),
    [
        pytest.param("2025-01-05", 0, 1, False, False, id="Sunday"),
        pytest.param("2025-01-09", 4, 2, True, False, id="one-off closure"),
        pytest.param("2025-04-18", 5, 16, True, False, id="Good Friday"),
        pytest.param("2025-10-13", 1, 42, True, True, id="federal only"),
        pytest.param("2025-12-29", 1, 1, False, True, id="next year's week"),
        pytest.param("2026-07-03", 5, 27, True, False, id="observed on Friday"),
        pytest.param("2027-01-01", 5, 53, True, False, id="week 53"),
        pytest.param("2027-12-31", 5, 52, True, True, id="Saturday New Year"),
    ],
)
def test_edge_case_dates_have_expected_attributes(
    dim_date, text, weekday, week, holiday, trading
):
    row = dim_date[text]
    assert (row.day_of_week, row.week_of_year) == (weekday, week)
    assert (row.is_us_holiday, row.is_us_trading_day) == (holiday, trading)


def test_good_friday_matches_dateutil_from_1900_to_2299(spark):
    calendar_df = calendar.build_trading_calendar(
        spark, None, DateRange(day("1900-01-01"), day("2299-12-31"))
    )
    easter_dates = collect_tuples(
        calendar_df.filter("is_us_holiday AND month(full_date) IN (3, 4)"),
        "full_date + 2",
    )
    assert easter_dates == [(easter(year),) for year in range(1900, 2300)]


def test_weeks_align_to_range_start_and_reversed_range_has_no_periods(spark):
    ranges = [
        [day("2025-01-01"), day("2025-01-10")],
        [day("2025-01-10"), day("2025-01-01")],
    ]
    weeks, reversed_range_weeks = evaluate(
        spark, "array<date>", ranges, calendar.week_periods(col("x")[0], col("x")[1])
    )
    assert [(week["unit_start"].day, week["unit_end"].day) for week in weeks] == [
        (1, 7),
        (8, 10),
    ]
    assert reversed_range_weeks is None
    assert calendar.month_spine(spark, DateRange(*ranges[1])).isEmpty()


def test_resolves_event_windows():
    assert periods.resolve_event_window("routine", TODAY) == DateRange(
        day("2025-03-03"), day("2025-03-16")
    )
    assert periods.resolve_event_window("backfill", TODAY) == DateRange(
        day("2025-01-01"), TODAY
    )
    assert periods.get_trailing_days(TODAY, 20).whole_months() == DateRange(
        day("2025-02-01"), day("2025-03-31")
    )
    with pytest.raises(ValueError):
        periods.resolve_event_window("weekly", TODAY)


def test_price_load_days_follow_option_precedence():
    assert periods.resolve_price_load_days(TODAY, True, [TODAY], TODAY) is None
    assert periods.resolve_price_load_days(
        TODAY, False, [TODAY, None, TODAY], day("2025-01-02")
    ) == (TODAY,)
    assert periods.resolve_price_load_days(TODAY, False, [], TODAY) == ()
    assert periods.resolve_price_load_days(TODAY, trade_date=TODAY) == (TODAY,)
    assert periods.resolve_price_load_days(TODAY) == (day("2025-03-16"),)
