"""Test queries against their SQL definitions, and the pipeline on a synthetic corpus."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reticent.definitions import build_definition
from reticent.llm import queries
from reticent.llm.tables import read_corpus_table
from reticent.operators.execution import checkpoint_as_table
from tests.llm.corpus import (
    make_documents,
    mutate_text,
    sort_rows,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    "query", [queries.nearest_vectors, queries.substring_dedup, queries.near_duplicates]
)
def test_query_matches_sql_definition(spark, medium_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{medium_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(build_definition(query.__name__)).arrow().read_all()
    result = query(spark, medium_dir).toArrow()
    assert result.column_names == expected.column_names
    assert result.schema.types == expected.schema.types
    assert_same_rows(result, collect_rows(expected))


def test_contamination_query_flags_documents_containing_benchmark_items(
    spark, medium_dir
):
    docs, items = (
        read_corpus_table(spark, medium_dir, n) for n in ("documents", "benchmark")
    )
    passages = [" ".join(item.text.split()) for item in items.collect()]
    texts = {doc.doc_id: " ".join(doc.text.split()) for doc in docs.collect()}
    verbatim_ids = {
        doc_id for doc_id, text in texts.items() if any(p in text for p in passages)
    }
    result = queries.benchmark_contamination(spark, medium_dir).collect()
    flagged_ids = {row.doc_id for row in result if row.contaminated}
    assert len(result) == len(texts)
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )


def _make_documents_with_metadata(spark, rows):
    metadata_cols = {
        "lang": F.lit("en"),
        "source": F.lit("site"),
        "n_chars": F.length("text"),
    }
    return make_documents(spark, rows).withColumns(metadata_cols)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Return a synthetic corpus directory and the documents expected after each of stages 1-4."""
    passage = generate_text(1000, 51)
    item = generate_text(1001, 30)
    unique_text = generate_text(1002, 90)
    docs = {n: generate_text(n, 150) for n in range(60)} | {
        None: generate_text(99, 150)
    }
    docs |= {n: generate_text(n, 150).replace(" ", "### ") for n in range(60, 80)} | {
        80: None,
        81: "",
    }
    docs |= {
        100: docs[1],
        101: mutate_text(docs[2], 1, 2),
        102: f"{generate_text(102, 90)} {passage}",
    }
    docs |= {
        103: f"{passage}\n{unique_text}",
        104: passage,
        105: f"{generate_text(105, 99)} {mutate_text(item, 1, 3)}",
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": _make_documents_with_metadata(
            spark, [*docs.items(), (5, docs[5])]
        ),
        "labels": spark.range(80).selectExpr("id AS doc_id", "int(id < 60) AS quality"),
        "benchmark": spark.createDataFrame([(1, item)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    high_quality = {n: text for n, text in docs.items() if n not in range(60, 82)}
    deduplicated = {n: text for n, text in high_quality.items() if n not in (100, 101)}
    without_repeats = {n: text for n, text in deduplicated.items() if n != 104} | {
        103: unique_text
    }
    decontaminated = {n: text for n, text in without_repeats.items() if n != 105}
    expected_by_stage = [
        [*high_quality.items(), (5, docs[5])],
        deduplicated.items(),
        without_repeats.items(),
        decontaminated.items(),
    ]
    return str(data_dir), expected_by_stage


def test_each_stage_removes_expected_content(spark, planted):
    data_dir, expected_by_stage = planted
    docs = with_conflicting_columns(read_corpus_table(spark, data_dir, "documents"))
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        result = checkpoint_as_table(stage(spark, docs, data_dir))
        assert result.dtypes == docs.dtypes
        actual = collect_sorted(result, "doc_id", "text", "n_chars", "row")
        assert actual == sort_rows((n, text, len(text), "mine") for n, text in expected)
        docs = result


def test_full_pipeline_packs_remaining_documents(spark, planted):
    data_dir, expected_by_stage = planted
    first_chunks = corpus_pipeline.run(spark, data_dir).filter("start = 0")
    assert collect_sorted(first_chunks, "doc_id") == sort_rows(
        (doc_id,) for doc_id, _ in expected_by_stage[-1]
    )


@pytest.mark.parametrize(
    "stage, left",
    [
        (corpus_pipeline.keep_good_documents, [None, 3, 3, 4]),
        (corpus_pipeline.drop_near_duplicates, [None, 1, 2, 3, 4]),
        (corpus_pipeline.cut_repeated_passages, [None, 1, 2, 3, 3, 4]),
        (corpus_pipeline.drop_contaminated, [None, 1, 2, 3, 3, 4]),
    ],
)
def test_stages_leave_retained_edge_case_rows_unchanged(spark, planted, stage, left):
    texts = {
        None: generate_text(1, 60),
        1: None,
        2: "",
        3: generate_text(3, 60),
        4: generate_text(4, 100_000),
    }
    null_cols = dict.fromkeys(("lang", "source"), F.lit(None).cast("string"))
    null_cols["n_chars"] = F.lit(None).cast("long")
    docs = make_documents(spark, [*texts.items(), (3, texts[3])]).withColumns(null_cols)
    assert collect_sorted(stage(spark, docs, planted[0])) == [
        (n, texts[n], None, None, None) for n in left
    ]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_accept_an_empty_table(spark, planted, stage):
    assert (
        stage(spark, _make_documents_with_metadata(spark, []), planted[0]).collect()
        == []
    )
