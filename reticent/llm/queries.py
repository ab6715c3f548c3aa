"""Queries that apply the corpus operators to full tables with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reticent.llm.chosen_path import ChosenPathJoin
from reticent.llm.cotraining import cotrain
from reticent.llm.decontamination import flag_contamination
from reticent.llm.packing import pack_documents
from reticent.llm.pivot_search import build_index
from reticent.llm.suffix_sort import remove_repeated_windows
from reticent.llm.suffix_trees import remove_repeats
from reticent.llm.tables import read_corpus_table
from reticent.llm.token_counts import chars_within_budget, prefix_token_counts
from reticent.llm.tokenizer import resolve_tokenizer_path
from reticent.llm.toxicity import train_toxicity
from reticent.llm.warc import write_archive
from reticent.sources.folders import new_temp_path


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors of every 20th embedding by inner product.

    Embeddings are quantized in steps of 1/64, and self-matches are excluded.
    """
    quantize_expr = "transform(embedding, x -> if(abs(x) < double('inf'), floor(64 * double(x)), NULL))"
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.selectExpr("vec_id", f"{quantize_expr} AS embedding")
    return build_index(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's combined and per-view quality probabilities and its `keep` flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = cotrain(docs, read_corpus_table(spark, data_dir, "labels")).score(docs)
    return scored.select(
        "doc_id", "keep", "quality_score", "content_score", "metadata_score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark item and similarity."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged = flag_contamination(docs, benchmark)
    return flagged.select("doc_id", "contaminated", "item_id", "similarity")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(
        read_corpus_table(spark, data_dir, "documents"), resolve_tokenizer_path()
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20 or more words, keeping the first occurrence.

    Returns each document's word counts and a checksum of its remaining text.
    """
    normalized_text = F.regexp_replace(
        F.col("kept_bytes").cast("string"), r"\s(?:\s+|(?<! ))", " "
    )
    space_count_expr = "octet_length(kept) - octet_length(replace(kept, ' '))"
    return (
        remove_repeats(read_corpus_table(spark, data_dir, "documents"), min_words=20)
        .select("doc_id", "n_removed", F.trim(normalized_text).alias("kept"))
        .selectExpr(
            "doc_id",
            f"n_removed + {space_count_expr} + int(kept != '') AS n_words",
            "n_removed",
            "sha2(kept, 256) AS kept_sha256",
        )
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return the record metadata."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archive = write_archive(pages, out_dir or new_temp_path(spark))
    return archive.read(archive.index).drop("url", "payload")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with a shingle similarity of 0.85 or more."""
    return ChosenPathJoin(threshold=0.85).classes(
        read_corpus_table(spark, data_dir, "documents")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every occurrence of any 400-byte substring that appears more than once.

    Returns each document's byte and span counts and a checksum of its remaining bytes.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_windows(docs, window=400).selectExpr(
        "doc_id",
        "n_removed + length(kept_bytes) AS n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of the documents from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = train_toxicity(docs, labels.filter(~is_held_out)).score(docs)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def token_counts(spark: SparkSession, data_dir: str, limit: int = 1024) -> DataFrame:
    """Return each document's token count, whether it exceeds `limit`, and where to truncate it."""
    counts = prefix_token_counts(
        read_corpus_table(spark, data_dir, "documents"), resolve_tokenizer_path()
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
        chars_within_budget(limit).alias("chars_within_limit"),
    )
