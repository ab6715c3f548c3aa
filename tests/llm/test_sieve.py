"""Test that broadcast, Bloom-filtered and full shuffle joins return the same rows."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reticent.llm import sieve
from reticent.llm.sieve import bloom_filtered_join
from reticent.llm.warc import write_archive
from tests.llm.corpus import (
    make_documents,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)

ROWS = [(n, f"text {n}") for n in range(-5, 200)] + [
    (None, "no id"),
    (7, None),
    (14, "text 14"),
]


def _make_findings(spark, end_id: int = 300) -> DataFrame:
    return spark.range(0, end_id, 7).selectExpr(
        "nullif(id, 21) AS doc_id", "id * 2 AS finding"
    )


def _max_shuffled_rows(df: DataFrame) -> int:
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    max_rows = 0
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            max_rows = max(
                max_rows, node.metrics().apply("shuffleRecordsWritten").value()
            )
        stack += map(node.children().apply, range(node.children().size()))
    return max_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize(
    "limits", [{}, {"_WORDS": 1}, {"MAX_SIEVED_KEYS": 10}], ids=str
)
def test_matches_plain_join_with_sparse_dense_or_skipped_bloom_filter(
    scattered, monkeypatch, limits, how
):
    for name, value in limits.items():
        monkeypatch.setattr(sieve, name, value)
    docs = with_conflicting_columns(make_documents(scattered, ROWS))
    findings = _make_findings(scattered)
    joined = bloom_filtered_join(docs, findings, how)
    expected = docs.join(findings, "doc_id", how)
    assert joined.dtypes == expected.dtypes
    assert collect_sorted(joined) == collect_sorted(expected)


def test_handles_empty_findings_or_documents(scattered):
    joined = bloom_filtered_join(
        make_documents(scattered, ROWS), _make_findings(scattered, 0), "left"
    )
    assert joined.filter(F.col("finding").isNull()).count() == len(ROWS)
    assert bloom_filtered_join(
        make_documents(scattered, []), _make_findings(scattered), "left"
    ).isEmpty()


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_unmatched_documents_are_not_shuffled(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    docs = session.range(5000).selectExpr("id AS doc_id", "string(id) AS text")
    assert (
        0
        < _max_shuffled_rows(bloom_filtered_join(docs, _make_findings(session), how))
        < 50
    )


def test_detects_warc_revisits_with_bloom_filtered_join(scattered, tmp_path):
    rows = [
        (n, f"https://example.org/{n}", generate_text(n % 4, 300)) for n in range(6)
    ]
    pages = scattered.createDataFrame(rows, "page_id long, url string, html string")
    archive = write_archive(pages, str(tmp_path / "archive"))
    revisits = archive.index.filter("record_type = 'revisit'")
    assert collect_sorted(revisits, "page_id", "refers_to") == [(0, 4), (1, 5)]
    assert collect_sorted(archive.pages()) == rows
