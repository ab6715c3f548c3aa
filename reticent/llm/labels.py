"""Sample labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reticent.operators.execution import checkpoint_lookup_table


def sample_labels(labels: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Return a (`doc_id`, `label`) lookup table of at most `max_rows` documents, sampled by hash.

    Labels other than 0 and 1 are ignored, and documents with conflicting labels are dropped.
    """
    return checkpoint_lookup_table(
        labels.select(
            F.col("doc_id").cast("long"), F.col(label_col).cast("double").alias("label")
        )
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
