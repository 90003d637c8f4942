"""Check the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from marketwake.catalog import discover_jobs

JOBS = discover_jobs()


@pytest.fixture
def plan_at_scale(spark, sample, capsys):
    """Return a function that gets a job's physical plan with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain(job_name):
        JOBS[job_name](session, sample.dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_shuffle_keys(plan):
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Arguments: hashpartitioning\((.*?), \d+\)", plan)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "mart_daily_signals",
        "mart_event_study",
        "mart_category_impact",
        "abnormal_returns",
        "signal_regression",
    ],
)
def test_plan_avoids_python_udfs_and_shuffle_joins_on_date(plan_at_scale, name):
    plan = plan_at_scale(name)
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|InPandas|SinglePartition", plan
    )
    shuffle_join_keys = re.findall(
        r"(?:SortMerge|ShuffledHash)Join\nLeft keys \[\d\]: \[(\w+)#", plan
    )
    assert set(shuffle_join_keys) == {"symbol"}


def test_per_ticker_aggregation_reuses_snapshot_merge_partitioning(plan_at_scale):
    bar_and_dimension_keys = [
        ["symbol", "ingest_date", "trade_date"],
        ["symbol"],
        ["symbol"],
    ]
    assert extract_shuffle_keys(plan_at_scale("monthly_bars")) == bar_and_dimension_keys


def test_scans_prune_unused_columns(plan_at_scale):
    plan = plan_at_scale("chokepoint_day_test")
    columns = set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan)))
    )
    assert "adj_close" in columns and not columns & {
        "open",
        "volume",
        "description",
        "actors",
        "company_name",
    }
    assert "GreaterThanOrEqual(severity,2)" in plan


def test_benchmark_filter_is_pushed_down_to_scan(plan_at_scale):
    assert "EqualTo(symbol,ZMKT)" in plan_at_scale("daily_return_panel")


@pytest.mark.parametrize(
    "name", ["top_movers_per_event", "top_events_per_week", "latest_oil_observations"]
)
def test_top_n_limit_is_applied_before_shuffle(plan_at_scale, name):
    assert re.search(r"row_number\(\), \d\d+, Partial", plan_at_scale(name))


@pytest.mark.parametrize(
    ("name", "documents"), [("oil_price_changes", 1), ("check_bronze_files", 2)]
)
def test_filters_do_not_duplicate_json_parsing(plan_at_scale, name, documents):
    typed_and_fallback_parses = 2
    assert (
        plan_at_scale(name).count("from_json(") == documents * typed_and_fallback_parses
    )


@pytest.mark.parametrize(
    "name", ["scan_price_files", "scan_event_files", "parse_oil_responses"]
)
def test_scan_output_reuses_json_parsed_for_report(plan_at_scale, name):
    assert "from_json(" not in plan_at_scale(name)


def test_ticker_universe_is_joined_to_requests_once_after_all_exchanges(plan_at_scale):
    plan = plan_at_scale("price_ingest_report")
    [join_node_id] = re.findall(r"\((\d+)\) \w+Join\nLeft keys \[1\]: \[shard#", plan)
    assert max(
        map(int, re.findall(r"\((\d+)\) Exchange", plan.partition("Subqueries")[0]))
    ) < int(join_node_id)
