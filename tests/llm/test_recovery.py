"""Test that operators return the same rows after recomputing lost shuffle and cache data."""

from __future__ import annotations

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from reticent.llm.chosen_path import ChosenPathJoin
from reticent.llm.decontamination import flag_contamination
from reticent.llm.packing import pack_documents
from reticent.llm.pivot_search import build_index
from reticent.llm.suffix_sort import remove_repeated_windows
from reticent.llm.suffix_trees import remove_repeats
from reticent.llm.tokenizer import resolve_tokenizer_path
from reticent.llm.warc import write_archive
from reticent.operators import execution
from reticent.sources.folders import new_temp_path
from tests.llm.corpus import make_documents, mutate_text, generate_text, collect_sorted


def _index_and_search(docs: DataFrame) -> DataFrame:
    vectors = docs.selectExpr(
        "doc_id AS vec_id", "array(doc_id % 7, doc_id % 5 - 2) AS embedding"
    )
    return build_index(vectors).search(vectors, k=3)


def _round_trip_archive(docs: DataFrame) -> DataFrame:
    pages = docs.selectExpr(
        "doc_id AS page_id", "'https://example.org/' AS url", "text AS html"
    )
    return write_archive(
        pages, new_temp_path(docs.sparkSession), min_revisit_bytes=100
    ).pages()


def _decontaminate(docs: DataFrame) -> DataFrame:
    return flag_contamination(docs, docs.filter("doc_id < 2").toDF("item_id", "text"))


OPERATORS = {
    "near_duplicates": ChosenPathJoin().classes,
    "suffix_sort": remove_repeated_windows,
    "suffix_trees": remove_repeats,
    "packing": lambda docs: pack_documents(
        docs, resolve_tokenizer_path(), group_bytes=10_000
    ),
    "decontamination": _decontaminate,
    "search": _index_and_search,
    "archive": _round_trip_archive,
}


def _simulate_shuffle_loss(df: DataFrame) -> int:
    """Run the shuffles in `df`'s plan, then drop every other map output and all cached blocks.

    Return the number of map outputs dropped.
    """
    jsc = df.sparkSession.sparkContext._jsc
    env = jsc.sc().env()
    first_shuffle_id = jsc.sc().newShuffleId()
    df._jdf.queryExecution().toRdd()
    tracker = env.mapOutputTracker()
    shuffle_server_id = env.blockManager().shuffleServerId()
    num_lost = 0
    for shuffle_id in range(first_shuffle_id, jsc.sc().newShuffleId()):
        num_outputs = tracker.getNumAvailableOutputs(shuffle_id)
        for map_index in range(0, num_outputs, 2):
            tracker.unregisterMapOutput(shuffle_id, map_index, shuffle_server_id)
        num_lost += num_outputs - tracker.getNumAvailableOutputs(shuffle_id)
    for cached_rdd in jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    return num_lost


@pytest.mark.parametrize("name", OPERATORS)
def test_recovers_from_shuffle_loss_before_each_checkpoint(spark, monkeypatch, name):
    texts = [generate_text(n, 120) for n in range(24)]
    texts += [
        *texts[:4],
        *(mutate_text(text, n, 1) for n, text in enumerate(texts[:8])),
    ]
    docs = make_documents(spark, enumerate(texts))
    expected = collect_sorted(OPERATORS[name](docs))
    original_checkpoint = DataFrame.checkpoint
    original_through_table = execution._through_table
    loss_counts = []

    def checkpoint_after_loss(df: DataFrame) -> DataFrame:
        loss_counts.append(_simulate_shuffle_loss(df))
        return original_checkpoint(df)

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_after_loss)
    monkeypatch.setattr(
        execution,
        "_through_table",
        lambda df, folder: original_through_table(checkpoint_after_loss(df), folder),
    )
    assert collect_sorted(execution.checkpoint(OPERATORS[name](docs))) == expected
    assert expected and sum(loss_counts) > 0
