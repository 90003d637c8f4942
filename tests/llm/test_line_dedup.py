import os
import re
from collections import Counter

import duckdb
import pytest

from marketwake.llm import jobs
from marketwake.llm.line_dedup import (
    LineIndex,
    deduplicate_lines,
    hash_lines,
    apply_deduplicated_text,
)
from marketwake.sql_twins import SqlEquivalents
from tests.comparison import diff_tables
from tests.llm.corpora import EDGE_CASE_TEXTS, documents

SCHEMA = "doc_id long, text string"

ROWS = [
    (5, "Shared Line One\nshort\nonly here in five\n"),
    (2, "shared line one\nshort\n\tSHARED LINE ONE \r\nÉcole élémentaire"),
    (9, "école élémentaire\nÉCOLE élémentaire\n😀😀😀😀😀😀😀😀😀\n0123456789"),
    (9, "a second text with the same id\n0123456789"),
    (11, "😀😀😀😀😀😀😀😀😀\n0123456789\n\u00a0shared line one"),
    (12, "shared line one\n" * 20_000 + "the end"),
    *[(13, "shared line one")] * 2,
    (None, "shared line one"),
    (-(2**62), "only here in five"),
    *enumerate(EDGE_CASE_TEXTS * 2, 100),
]


def brute_force_dedup(rows):
    def normalize(line):
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\x0b\x0c\r")
        )

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for line in (text or "").split("\n"):
            first_doc_ids.setdefault(normalize(line), doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id is None
            or len(normalize(line)) < 10
            or first_doc_ids[normalize(line)] == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def outcome(deduplicated_df):
    return Counter(
        map(
            tuple,
            deduplicated_df.select(
                "document.doc_id", "text", "n_lines", "n_dropped"
            ).collect(),
        )
    )


@pytest.mark.parametrize("batches", [1, 5])
def test_matches_brute_force_for_any_batch_count(spark, batches):
    deduplicated_df = deduplicate_lines(
        spark.createDataFrame(ROWS, SCHEMA), batches=batches
    )
    assert outcome(deduplicated_df) == Counter(brute_force_dedup(ROWS))


def test_index_compacts_persists_and_replays_batches_idempotently(spark, tmp_path):
    rows = [
        (n, f"a line of batch {n}\na line of batch {n // 2}\nin every single batch")
        for n in range(5)
    ]
    actual, level_sizes = Counter(), []
    for row in rows:
        index = LineIndex(
            spark, os.path.relpath(tmp_path / "crawl's lines"), buckets=2, fanout=2
        )
        actual += outcome(
            index.deduplicate(spark.createDataFrame([row], SCHEMA), f"batch {row[0]}")
        )
        level_sizes.append(list(map(len, index.levels)))
    assert actual == Counter(brute_force_dedup(rows))
    assert level_sizes == [[1], [0, 1], [1, 1], [0, 0, 1], [1, 0, 1]]
    assert (
        outcome(index.deduplicate(spark.createDataFrame(rows[1:2], SCHEMA), "batch 1"))
        <= actual
    )
    assert list(map(len, index.levels)) == level_sizes[-1]


def test_index_runs_use_bucketed_sort_merge_join_without_python_udfs(spark, tmp_path):
    lines_df = hash_lines(documents(spark, ["a line that is long enough"]))
    index = LineIndex(spark, str(tmp_path))
    index.admit(lines_df, "first")
    plan = index.unseen(lines_df)._jdf.queryExecution().executedPlan().toString()
    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )
    assert not re.search("Python|Arrow|Pandas", plan)


def test_rewritten_documents_preserve_input_columns(spark):
    rows = [
        (1, "a repeated line", 15, "x", 7),
        (2, "a repeated line\nrest", 20, "y", 8),
        (3, None, None, None, None),
    ]
    df = spark.createDataFrame(
        rows, f"{SCHEMA}, n_chars long, document string, n_dropped int"
    )
    rewritten_df = apply_deduplicated_text(deduplicate_lines(df))
    assert rewritten_df.dtypes == df.dtypes
    assert sorted(map(tuple, rewritten_df.collect())) == [
        rows[0],
        (2, "rest", 4, "y", 8),
        rows[2],
    ]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(documents(spark, [])).collect() == []


def test_sample_matches_sql_equivalent(spark, sample):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample.dir}/documents.parquet").create_view("documents")
    expected = conn.sql(SqlEquivalents().statement("repeated_lines")).to_arrow_table()
    assert not diff_tables(jobs.repeated_lines(spark, sample.dir).toArrow(), expected)


def test_text_is_hashed_per_document_not_per_line(spark):
    plan = (
        hash_lines(documents(spark, ["one\ntwo"]))
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    per_line_plan, per_document_plan = plan.split("Generate")
    assert "xxhash64(text" in per_document_plan and "xxhash64(text" not in per_line_plan
