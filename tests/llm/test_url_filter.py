import pytest

from marketwake.llm import jobs
from marketwake.llm.url_filter import Rule, classify_urls
from tests.llm.corpora import read_sample_table

SCHEMA = "page_id long, url string, is_bad boolean"

# Synthetic URLs with their expected host, path, rule and verdict.
URL_RULE_CASES = [
    ("https://Shop.COM/A?b=/c", "shop.com", "/A", "com/", "allow"),
    ("http://example.com/en/1#x", "example.com", "/en/1", "example.com/en/", "block"),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://awww.example.com/en/",
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://x.net/es/a://b", "x.net", "/es/a://b", "net/es/", "block"),
    ("http://x.net/ES/", "x.net", "/ES/", None, "allow"),
    ("http://x.net:80/fr/", "x.net:80", "/fr/", None, "allow"),
    ("http://É.com?q=/en/", "É.com", "", None, "allow"),
    ("x://h\n.org/" + "a/" * 5000, "h\n.org", "/" + "a/" * 5000, None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def collect_url_verdicts(spark, rows, rules=()):
    pages_df = spark.createDataFrame(
        [(page_id, *row) for page_id, row in enumerate(rows)], SCHEMA
    )
    return sorted(
        classify_urls(
            pages_df.selectExpr("*", "1 AS host", "2 AS shape"), rules
        ).collect()
    )


def test_longest_matching_rule_determines_verdict(spark):
    verdicts = collect_url_verdicts(
        spark, [(url, None) for url, *_ in URL_RULE_CASES * 2], jobs.URL_RULES
    )
    assert [(row.host, row.path, row.rule, row.verdict) for row in verdicts] == [
        case[1:] for case in URL_RULE_CASES * 2
    ]


def test_templates_generalise_labels_to_unlabelled_urls(spark):
    rows = [
        (f"http://a.org/{section}/{n}.html", False)
        for section in ("news", "sport", "arts")
        for n in range(6)
    ]
    rows += [(f"http://a.org/ads/{n}.html", True) for n in range(10)]
    rows += [
        (f"http://b.org/{user}/{tab}", tab == "promo")
        for user in "klmnopqrstuv"
        for tab in ("promo", "posts")
    ]
    rows += [(f"http://mixed.org/p/{n}", n % 2 == 0) for n in range(20)] + [
        ("http://sparse.org/1", True)
    ]
    unlabelled = {
        "http://a.org/ads/77.html": ("/ads/*", "block"),
        "http://a.org/ads/78.html": ("/ads/*", "allow"),
        "http://a.org/weather/1.html": ("/*/*", "allow"),
        "http://b.org/newcomer/promo": ("/*/promo", "block"),
        "http://b.org/newcomer/posts": ("/*/posts", "allow"),
        "http://c.org/ads/77.html": ("/*/*", "allow"),
        "http://mixed.org/p/99": ("/*/*", "allow"),
        "http://sparse.org/2": ("/*", "allow"),
    }
    verdicts = collect_url_verdicts(
        spark,
        rows + [(url, None) for url in unlabelled],
        [Rule("allow", "a.org", "/ads/78")],
    )[len(rows) :]
    assert [(row.template, row.verdict) for row in verdicts] == list(
        unlabelled.values()
    )
    assert verdicts[0].purity == pytest.approx((10 + 33 / 74 / 19) / 11)


def test_empty_input_returns_no_verdicts(spark):
    assert collect_url_verdicts(spark, []) == []


def test_sample_blocks_only_rule_matches_and_spam_hosts(spark, sample):
    verdicts = jobs.url_verdicts(spark, sample.dir).toPandas()
    assert sorted(verdicts.page_id) == sorted(
        read_sample_table(sample, "pages").page_id
    )
    blocked_by_template = verdicts[verdicts.rule.isna() & (verdicts.verdict == "block")]
    assert blocked_by_template.host.str.contains("|".join(jobs.SPAM_WORDS)).all()
