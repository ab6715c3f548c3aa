"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory.
All stages except the last preserve the input columns, regardless of their names. Empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reticent.llm.chosen_path import ChosenPathJoin
from reticent.llm.cotraining import cotrain
from reticent.llm.decontamination import flag_contamination
from reticent.llm.packing import pack_documents
from reticent.llm.spans import WORDS
from reticent.llm.suffix_sort import remove_repeated_windows
from reticent.llm.tables import read_corpus_table
from reticent.llm.tokenizer import resolve_tokenizer_path
from reticent.operators.execution import checkpoint_as_table


def _with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` and nest the full row in a `row` struct to avoid column name collisions."""
    return docs.select(*columns, F.struct("*").alias("row"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the co-trained quality classifier. Texts with no words are dropped."""
    model = cotrain(docs, read_corpus_table(spark, sf_dir, "labels"))
    scored = model.score(
        _with_row_struct(docs, "text", *model.categories, *model.sizes)
    )
    return scored.filter("keep").select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster (lowest `doc_id`), plus all rows with a null ID."""
    return ChosenPathJoin(threshold=0.8, shingle_words=5).drop_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each passage of 50+ words and update `n_chars`.

    Documents left with no words by the removal are dropped. Unaffected documents, including rows
    with a null text or ID, pass through unchanged.
    """
    deduped = remove_repeated_windows(
        _with_row_struct(docs, "doc_id", "text"), 50, WORDS, keep_first=True
    )
    text = F.col("kept_bytes").cast("string")
    is_unchanged = F.col("n_removed") == 0
    updated_row = F.col("row").withField("text", text)
    updated_row = updated_row.withField(
        "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
    )
    return (
        deduped.filter(is_unchanged | text.rlike(r"\S"))
        .select(F.when(is_unchanged, F.col("row")).otherwise(updated_row).alias("row"))
        .select("row.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with a null text or ID are kept."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    flagged = flag_contamination(_with_row_struct(docs, "doc_id", "text"), benchmark)
    return flagged.filter("NOT contaminated").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize, chunk and pack documents into 2048-token sequences, treating null text as empty."""
    return pack_documents(docs, resolve_tokenizer_path())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_as_table(stage(spark, docs, sf_dir))
    return docs
