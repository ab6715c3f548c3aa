"""Helpers for building small test corpora. All text is generated from random syllables."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ka lo mi ne su ra ti vo ber dun gel hé ñu pol wes zor".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "anchor component_id end group ids kept key length n_removed n_tokens node offset payload "
    "rank row score spans start words"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate `num_words` random words. Different seeds share no long word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` random words in `text` with unique tokens."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_documents(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Create a DataFrame from `(doc_id, text)` pairs."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(
        partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    return sort_rows(df.select(*(columns or "*")).collect())


def sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
