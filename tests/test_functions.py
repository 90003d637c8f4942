import math
from decimal import ROUND_HALF_EVEN, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, parse_json

from marketwake.functions import dates, documents, events, numbers
from tests.builders import utc_timestamp, day, evaluate, make_df, collect_tuples

fast_hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def test_parses_only_valid_dates_in_exact_format(spark):
    texts = ["2025-01-03", "20250103", "2025-02-30", "2025-1-3", "2025"]
    texts += [" 2025-01-03", "2025-01-03\n", "2025-0103", None]
    expected_date = day("2025-01-03")
    assert (
        evaluate(spark, "string", texts, dates.parse_iso_date(col("x")))
        == [expected_date] + [None] * 8
    )
    assert (
        evaluate(spark, "string", texts, dates.parse_iso_or_compact_date(col("x")))
        == [expected_date, expected_date] + [None] * 7
    )


def test_date_key_round_trip(spark):
    days = [day("2025-01-15"), day("2028-02-29"), day("2030-12-31")]
    assert evaluate(spark, "date", days, dates.date_key("x")) == [
        20250115,
        20280229,
        20301231,
    ]
    assert (
        evaluate(spark, "date", days, dates.date_from_key(dates.date_key("x"))) == days
    )


def test_utc_date_conversion_ignores_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    timestamps = [
        utc_timestamp("2025-03-01 00:00"),
        utc_timestamp("2025-03-01 23:59:59.999999"),
        utc_timestamp("1969-12-31 12:00"),
    ]
    df = make_df(session, "x timestamp", [(timestamp,) for timestamp in timestamps])
    assert collect_tuples(
        df.select(
            dates.utc_date("x").alias("day"), dates.ceil_to_utc_date("x").alias("from")
        )
    ) == [
        (day("1969-12-31"), day("1970-01-01")),
        (day("2025-03-01"), day("2025-03-01")),
        (day("2025-03-01"), day("2025-03-02")),
    ]


def test_fixed_point_rounds_half_to_even_and_returns_null_for_overflow_or_non_finite(
    spark,
):
    values = [
        1.0000005,
        1.0000015,
        -12.5078125,
        999999999999.5,
        1e12,
        math.nan,
        math.inf,
        None,
    ]
    expected = [
        Decimal(text) for text in ("1", "1.000002", "-12.507812", "999999999999.5")
    ] + [None] * 4
    assert evaluate(spark, "double", values, numbers.to_fixed_point("x", 6)) == expected


@fast_hypothesis_settings
@given(
    st.lists(
        st.floats(-1e11, 1e11)
        | st.integers(-(10**13), 10**13).map(lambda n: float(f"{n}5e-7")),
        min_size=200,
    )
)
def test_fixed_point_rounds_from_shortest_float_repr(spark, values):
    expected = [
        Decimal(repr(value)).quantize(Decimal("1e-6"), ROUND_HALF_EVEN)
        for value in values
    ]
    assert evaluate(spark, "double", values, numbers.to_fixed_point("x", 6)) == expected


@fast_hypothesis_settings
@given(st.lists(st.tuples(*[st.integers(-(10**18) + 1, 10**18 - 1)] * 2), min_size=100))
def test_percent_change_is_exact(spark, unscaled_pairs):
    def exact_percent_change(old, new):
        change = Fraction(10**6 * (new - old), old)
        return Decimal(
            int(abs(change) + Fraction(1, 2)) * (1 if change > 0 else -1)
        ).scaleb(-4)

    # Add an exact rounding tie and a near-tie that differs by less than the precision of decimal division.
    unscaled_pairs += [
        (64_000_000, 64_000_032),
        (2 * 10**17 + 1, 2 * 10**17 + 1 + 10**11),
    ]
    price_pairs = [
        [Decimal(price).scaleb(-6) for price in pair] for pair in unscaled_pairs
    ]
    change_col = numbers.percent_change(col("x")[0], col("x")[1])
    expected = [
        exact_percent_change(old, new) if old else None for old, new in unscaled_pairs
    ]
    assert evaluate(spark, "array<decimal(18,6)>", price_pairs, change_col) == expected


def test_log_ratio_is_null_unless_ratio_is_finite_and_positive(spark):
    pairs = [[2.0, 1.0], [-2.0, -1.0], [0.0, 1.0], [1.0, 0.0], [-1.0, 1.0]]
    pairs += [[math.nan, 1.0], [1e300, 1e-300], [None, 1.0]]
    log_ratios = evaluate(
        spark, "array<double>", pairs, numbers.log_ratio("x[0]", "x[1]")
    )
    assert log_ratios == [math.log(2)] * 2 + [None] * 6


def test_is_json_requires_exactly_one_strict_json_value(spark):
    valid = ['{"a": 1}', " [] ", "null", '"text"', "3", '{"a": 1, "a": 2}']
    # Intentionally malformed JSON.
    malformed = [
        '{"a": 1} x',
        '{"a": 1}]',
        "1, 2",
        "{'a': 1}",
        '{"a": 1,}',
        '{"a": NaN}',
        '{"a": [1',
        "",
        None,
    ]
    assert (
        evaluate(spark, "string", valid + malformed, documents.is_json(col("x")))
        == [True] * 6 + [False] * 9
    )


def test_rejects_json_injection_that_escapes_wrapper(spark):
    # Intentionally malformed JSON.
    suffixes = ['],"x":[1', '],"values":[{}', '],"closed":true}', '],"x":[]}}']
    suffixes += [']},"y":{"values":[{}', '],"x":[]},"y":{"z":[1']
    texts = ['{"rows": []}' + suffix for suffix in suffixes]
    assert not any(evaluate(spark, "string", texts, documents.is_json(col("x"))))
    assert not any(
        evaluate(
            spark,
            "string",
            texts,
            documents.parse_document(col("x"), "struct<rows array<string>>"),
        )
    )


def test_schema_mismatch_nulls_only_affected_field(spark):
    parsed_col = documents.parse_document(
        col("x"), "struct<head struct<n string>, items array<struct<name string>>>"
    )
    texts = [
        '{"head": "odd", "items": [{"name": "a"}, 7, null, [], {"name": true}]}',
        "[1]",
    ]
    expected_items = [{"name": "a"}, None, None, None, {"name": "true"}]
    assert evaluate(spark, "string", texts, parsed_col) == [
        {"head": None, "items": expected_items},
        None,
    ]


def test_variant_extraction_requires_matching_json_type(spark):
    texts = ["3", "3.0", "3e0", "3.5", '"3"', "true", "300", "null", "[3]"]
    variant_col = parse_json("x")
    assert (
        evaluate(spark, "string", texts, documents.json_integer(variant_col, "tinyint"))
        == [3, 3, 3] + [None] * 6
    )
    assert evaluate(spark, "string", texts, documents.json_number(variant_col)) == [
        3,
        3,
        3,
        3.5,
        None,
        None,
        300,
        None,
        None,
    ]
    string_arrays = evaluate(
        spark,
        "string",
        ['["a", null]', '"a"', "[]", "null"],
        documents.json_strings(variant_col),
    )
    assert string_arrays == [["a", None], ["a"], [], None]


def test_fingerprint_keeps_separator_for_null_inputs(spark):
    pairs = [["2025-01-06", "Tanker held"], [None, None]]
    hashes = evaluate(
        spark, "array<string>", pairs, events.fingerprint(col("x")[0], col("x")[1])
    )
    assert hashes == [
        "aecf4ecb4afc75eba3abdd215148571a",
        "336d5ebc5436534e61d16e63ddfca327",
    ]


def test_significance_filter_drops_low_severity_and_case_sensitive_approximate_events(
    spark,
):
    rows = [
        (1, 2, None),
        (2, 2, "Approximate"),
        (3, 5, "approximate"),
        (4, 1, "exact"),
        (5, None, "exact"),
    ]
    significant_df = make_df(
        spark, "id int, severity tinyint, date_confidence string", rows
    ).filter(events.is_significant())
    assert collect_tuples(significant_df, "id") == [(1,), (2,)]


def test_keywords_match_within_single_column(spark):
    rows = [(1, "Taiwan STRAIT", None), (2, None, "straitened")]
    rows += [(3, "Red", "sea"), (4, "red  sea", ""), (5, None, None)]
    flagged_df = make_df(
        spark, "id int, location string, event_summary string", rows
    ).withColumn("flag", events.mentions_keyword())
    assert collect_tuples(flagged_df, "id", "flag") == [
        (1, True),
        (2, True),
        (3, False),
        (4, False),
        (5, False),
    ]
