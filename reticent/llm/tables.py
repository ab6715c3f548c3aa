"""Read the input tables for the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark`, `pages` or `embeddings` table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")
