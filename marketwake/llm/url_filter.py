"""URL filtering with manual rules, falling back to path templates learned from labelled pages.

Each host's paths form a prefix tree. Numbers and ids are replaced with wildcards up front. Then, level by level, a
branch keeps its literal segment only if its bad-page rate differs significantly from its parent's; all other branches
are merged, along with their subtrees, into one wildcard. Each remaining leaf is a template, which is blocked if its
smoothed bad-page rate is high.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    when,
)

from marketwake.llm.frames import (
    SIGNIFICANT_DEVIANCE,
    deviance,
    join_lookup,
    lower_ascii,
)
from marketwake.workspace import materialize

WILDCARD = "*"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Matches long hexadecimal ids (including UUIDs) and numbers.
VARIABLE_PART_PATTERN = r"(?i)[0-9a-f][0-9a-f-]{15,}|[0-9]+"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching paths that start with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule] = (), min_purity: float = 0.8
) -> DataFrame:
    """Classify each row of `pages` (page_id, url, is_bad); `is_bad` is null for unlabelled pages.

    Returns `page_id`, `host`, `path`, the longest matching `rule`, the `verdict`, and the path's `template` with its
    `purity`. If no rule matches, a URL is blocked when that purity is at least `min_purity`. Ties between rules of
    equal length go to the longer host, then to the block rule.

    A null URL or one without `://` gets an empty host and path, so all such URLs are grouped as a single host.
    Duplicate rows are preserved and each of their labels is counted. If there are no labels, only rules block URLs.
    """
    host, path = (
        coalesce(regexp_extract("url", HOST_AND_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    parsed = pages.select(
        "page_id", lower_ascii(host).alias("host"), path.alias("path"), "is_bad"
    )
    urls = materialize(
        parsed.withColumn(
            "shape", regexp_replace("path", VARIABLE_PART_PATTERN, WILDCARD)
        )
    )
    matched_rule = _match_longest_rule(rules)
    learned_verdict = when(col("purity") >= min_purity, "block").otherwise("allow")
    return join_lookup(urls, learn_path_templates(urls), ["host", "shape"]).select(
        "page_id",
        "host",
        "path",
        matched_rule["name"].alias("rule"),
        coalesce(matched_rule["verdict"], learned_verdict).alias("verdict"),
        "template",
        "purity",
    )


def learn_path_templates(
    urls: DataFrame, max_depth: int = 6, smoothing: float = 1.0
) -> DataFrame:
    """Return the `template` and `purity` for each `host` and `shape` in `urls` (host, shape, is_bad).

    The tree has up to `max_depth` levels, and the last treats the remainder of a deeper path as one segment. Purity is
    the template's bad-label rate after adding `smoothing` pseudo-counts at the rate of the host's other templates,
    which is smoothed towards the global rate in the same way.
    """
    label_counts = urls.groupBy("host", "shape").agg(
        count("is_bad").alias("labelled"), count_if("is_bad").alias("bad")
    )
    segments = F.slice(split("shape", "/", max_depth + 1), 2, max_depth)
    shapes = materialize(
        label_counts.withColumns({"segments": segments, "template": lit("")})
    )
    depth, num_labelled, num_bad = shapes.agg(
        F.max(size("segments")), F.sum("labelled"), F.sum("bad")
    ).first()
    for level in range(depth or 0):
        shapes = materialize(
            _extend_templates(shapes.withColumn("segment", get("segments", level)))
        )

    templates = materialize(_count_labels(shapes, ["host", "template"]))
    global_rate = (num_bad or 0) / ((num_labelled or 0) + 1)
    host_prior = (col("host_bad") - col("bad") + smoothing * global_rate) / (
        col("host_labelled") - col("labelled") + smoothing
    )
    purity = (col("bad") + smoothing * host_prior) / (col("labelled") + smoothing)
    scored_templates = join_lookup(
        templates, _count_labels(templates, ["host"], "host_"), "host"
    ).withColumn("purity", purity)
    scored_shapes = join_lookup(
        shapes,
        scored_templates.select("host", "template", "purity"),
        ["host", "template"],
    )
    return scored_shapes.select("host", "shape", "template", "purity")


def _extend_templates(shapes: DataFrame) -> DataFrame:
    """Append `segment` to each template if its bad rate differs significantly from the parent's, else a wildcard."""
    node_keys = ["host", "template"]
    branches = materialize(
        _count_labels(
            shapes.filter("segment IS NOT NULL"), [*node_keys, "segment"]
        ).filter("labelled > 0")
    )
    parent_rate = col("parent_bad") / col("parent_labelled")
    significant_branches = (
        join_lookup(branches, _count_labels(branches, node_keys, "parent_"), node_keys)
        .filter(
            deviance(col("bad"), col("labelled"), parent_rate) >= SIGNIFICANT_DEVIANCE
        )
        .select(*node_keys, "segment", col("segment").alias("name"))
    )
    new_template = concat("template", lit("/"), coalesce("name", lit(WILDCARD)))
    extended = join_lookup(
        shapes.filter("segment IS NOT NULL"),
        significant_branches,
        [*node_keys, "segment"],
    ).withColumn("template", new_template)
    return extended.drop("name").unionByName(shapes.filter("segment IS NULL"))


def _count_labels(df: DataFrame, keys: Sequence[str], prefix: str = "") -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(prefix + name) for name in ("labelled", "bad"))
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        host_matches = (col("host") == rule.host) | col("host").endswith(
            f".{rule.host}"
        )
        result = struct(
            lit(rule.host + rule.path).alias("name"), lit(rule.verdict).alias("verdict")
        )
        return when(host_matches & col("path").startswith(rule.path), result)

    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    return coalesce(
        *map(match_rule, sorted_rules),
        lit(None).cast("struct<name: string, verdict: string>"),
    )
