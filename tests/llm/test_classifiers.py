"""Tests for the quality and toxicity classifiers. The junk text and insults are synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reticent.llm import queries
from reticent.llm.cotraining import cotrain
from reticent.llm.lexicon import FOLDS
from reticent.llm.tables import read_corpus_table
from reticent.llm.toxicity import FEATURES, extract_dense_features, train_toxicity
from tests.llm.corpus import (
    make_documents,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)

_PAGE_SCHEMA = "doc_id long, text string, source string, lang string, n_chars long"


def _make_labels(spark, rows, label_col: str):
    return spark.createDataFrame(list(rows), f"doc_id long, {label_col} int").coalesce(
        1
    )


def _roc_auc(rows) -> float:
    scores, labels = np.array(rows, float).T
    return float(
        np.mean(np.sign(scores[labels == 1, None] - scores[labels == 0]) + 1) / 2
    )


def test_quality_on_held_out_labels(spark, medium_dir):
    docs, labels = (
        read_corpus_table(spark, medium_dir, n) for n in ("documents", "labels")
    )
    scored = cotrain(docs, labels.filter("doc_id % 2 = 0")).score(docs)
    held_out = scored.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        held_out.groupBy("quality").agg(F.avg(F.col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.05


@pytest.fixture(scope="module")
def quality_model(spark):
    """Train on six sites. Odd-numbered sites are low quality; only sites 0 to 3 are labelled."""
    rows = [
        (
            n,
            generate_text(n, 80).replace(" ", "$$$ " if n % 2 else " "),
            f"site{n % 6}",
            "en",
            500,
        )
        for n in range(900)
    ]
    labels = [(n, 1 - n % 2) for n in range(150) if n % 6 < 4]
    edge_case_labels = [
        (None, 1),
        (800, None),
        (801, 7),
        (802, 0),
        (802, 1),
        (5000, 0),
        labels[0],
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, _PAGE_SCHEMA).coalesce(2)
    )
    return cotrain(docs, _make_labels(spark, labels + edge_case_labels, "quality"))


def test_metadata_view_learns_unlabelled_sites_from_text_pseudo_labels(
    spark, quality_model
):
    rows = [(n, generate_text(1, 80), f"site{n}", "en", 500) for n in (4, 5, 6)]
    docs = spark.createDataFrame(rows, _PAGE_SCHEMA)
    scores = dict(collect_sorted(quality_model.score(docs), "doc_id", "metadata_score"))
    assert scores[4] > 0.9 and scores[5] < 0.1 and 0.3 < scores[6] < 0.7
    assert min(quality_model.taught) > 0


def test_quality_handles_edge_case_rows(spark, quality_model):
    good_row = (1, generate_text(1, 80), "site0", "en", 500)
    long_row = (
        4,
        generate_text(2, 3000) + generate_text(3, 200_000).replace(" ", "$$$ "),
        None,
        None,
        None,
    )
    rows = [
        (None, *good_row[1:]),
        good_row,
        good_row,
        (2, None, *good_row[2:]),
        (3, " ", None, "en", 0),
        long_row,
    ]
    scored = quality_model.score(
        with_conflicting_columns(spark.createDataFrame(rows, _PAGE_SCHEMA))
    )
    expected = [(doc_id, text == good_row[1], "mine") for doc_id, text, *_ in rows]
    assert collect_sorted(scored, "doc_id", "keep", "score") == expected


def test_quality_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a text", "s", "en", 6)], _PAGE_SCHEMA)
    labels = _make_labels(spark, [], "quality")
    assert collect_sorted(
        cotrain(docs, labels).score(docs), "quality_score", "keep"
    ) == [(0.5, True)]
    assert cotrain(docs.limit(0), labels).score(docs.limit(0)).collect() == []


def test_toxicity_on_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    scored = queries.toxicity_scores(spark, medium_dir)
    docs, labels = (
        read_corpus_table(spark, medium_dir, n) for n in ("documents", "labels")
    )
    labelled = scored.join(labels, "doc_id")
    assert (
        _roc_auc(collect_sorted(labelled.filter("held_out"), "score", "toxic")) >= 0.9
    )

    flipped = labelled.selectExpr("doc_id", "if(held_out, 1 - toxic, toxic) AS toxic")
    flipped.write.parquet(str(tmp_path / "labels.parquet"))
    docs.select("doc_id", "text").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted(
        queries.toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted(scored)


@pytest.fixture(scope="module")
def toxicity_model(spark):
    insults = ["snorkwit", "blargface", "grobbles"]
    label_rows = [(n, int(n % 5 == 0)) for n in range(500)]
    rows = [
        (n, f"{generate_text(n, 20 + n % 21)} {insults[n % 3] * label}")
        for n, label in label_rows
    ]
    labels = _make_labels(spark, [(None, 1), (1, None), *label_rows], "toxic")
    return train_toxicity(
        with_conflicting_columns(make_documents(spark, rows)), labels, trees=5
    )


def test_toxicity_handles_obfuscated_words_and_edge_case_rows(spark, toxicity_model):
    toxic_words = [
        (1, "SN0RKW1T"),
        (2, "bl@rgf4ce"),
        *[(3, "grobbling")] * 2,
        (None, "snorkwit"),
    ]
    rows = [
        (doc_id, f"{generate_text(900, 30)} {word}") for doc_id, word in toxic_words
    ]
    rows += [
        (4, generate_text(1, 100_000) + " snorkwit" * 5000),
        (5, generate_text(901, 30)),
        (6, ""),
        (7, None),
    ]
    scored = toxicity_model.score(with_conflicting_columns(make_documents(spark, rows)))
    expected = [
        (None, 1),
        (1, 1),
        (2, 1),
        (3, 1),
        (3, 1),
        (4, 1),
        (5, 0),
        (6, 0),
        (7, 0),
    ]
    assert (
        collect_sorted(scored.filter("score BETWEEN 0 AND 1"), "doc_id", "predicted")
        == expected
    )
    assert toxicity_model.score(make_documents(spark, [])).collect() == []


def test_dense_features_match_hand_computed_values(toxicity_model):
    texts = [
        "You are a SN0RKWIT, sooo b a d!",
        "snorkwit one two three four five you",
        "snorkwit",
    ]
    matrix = extract_dense_features(
        pa.array(texts), toxicity_model.lexicon, np.full(3, FOLDS)
    )
    features = dict(zip(FEATURES, matrix.T))
    assert features["strong_term_density"] == pytest.approx([1 / 18, 1 / 17, 1 / 11])
    assert features["second_person_density"] == pytest.approx([1 / 18, 1 / 17, 0])
    for name in (
        "addressed_term_density",
        *(n for n in FEATURES if n.endswith("_rate")),
    ):
        assert features[name] == pytest.approx([1 / 18, 0, 0])
    assert features["capital_share"] == pytest.approx([8 / 91, 0, 0])
    assert features["punctuation_share"] == pytest.approx([2 / 91, 0, 0])


@pytest.mark.parametrize("labels, score", [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)])
def test_toxicity_without_both_classes(spark, labels, score):
    docs = make_documents(spark, [(1, "a text")])
    model = train_toxicity(docs, _make_labels(spark, labels, "toxic"))
    assert collect_sorted(model.score(docs)) == [(1, score, int(score))]
