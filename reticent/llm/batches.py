"""Pass rows to NumPy code in chunks of bounded size, regardless of text length."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reticent.llm.arrays import lengths_to_bounds, run_start_mask
from reticent.operators.execution import spread

# Text processing needs tens of bytes of working memory per input byte.
CHUNK_BYTES = 2**20

_ROW_BYTES = 16

_ARROW_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_ARROW_BYTES = "8m"

BatchFunction = Callable[[pa.RecordBatch], Mapping[str, Any]]


def text_bytes(column: str = "text") -> Column:
    """Convert a text column to valid UTF-8 bytes, keeping its name; nulls become empty."""
    return F.make_valid_utf8(F.coalesce(column, F.lit(""))).cast("binary").alias(column)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` as UTF-8 bytes."""
    return docs.select(F.col("doc_id").cast("long"), text_bytes())


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few MiB, unless the session already sets a size.

    With Spark's default, each task holds several copies of a 64 MiB batch off-heap.
    """
    if spark.conf.get(_ARROW_BYTES, None) is None:
        spark.conf.set(_ARROW_BYTES, _MAX_ARROW_BYTES)


def iter_chunks(
    column: pa.Array, size: int = CHUNK_BYTES, group_keys: np.ndarray | None = None
) -> Iterator[slice]:
    """Yield slices of about `size` bytes of a binary column, keeping `group_keys` runs intact."""
    byte_offsets = lengths_to_bounds(
        pc.binary_length(column).fill_null(0).to_numpy() + _ROW_BYTES
    )
    starts = (
        np.arange(len(column))
        if group_keys is None
        else np.flatnonzero(run_start_mask(group_keys))
    )
    chunk_starts = starts[run_start_mask(byte_offsets[starts] // size)].tolist()
    return (slice(start, end) for start, end in pairwise([*chunk_starts, len(column)]))


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input already sorted by `key` so that no group spans two batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = int(
            np.flatnonzero(run_start_mask(batch[key].to_numpy()))[-1]
        )
        if last_group_start or (buffered and buffered[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def map_chunks(
    df: DataFrame,
    func: BatchFunction,
    schema: str,
    payload_column: str = "text",
    size: int = CHUNK_BYTES,
    key: str | None = None,
) -> DataFrame:
    """Apply `func` to chunks holding about `size` bytes of `payload_column` each.

    `func` returns columns by name. With an integer `key` column, rows are repartitioned by it
    and each chunk holds whole groups. The caller must ensure that group sizes are bounded.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches, key) if key else batches:
            for row_slice in iter_chunks(
                batch[payload_column], size, batch[key].to_numpy() if key else None
            ):
                yield pa.RecordBatch.from_pydict(func(batch[row_slice]), arrow_schema)
        pa.default_memory_pool().release_unused()

    limit_arrow_batches(df.sparkSession)
    if key:
        df = spread(df, key).sortWithinPartitions(key)
    return df.mapInArrow(process_partition, spark_schema)
