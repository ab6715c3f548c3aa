"""Utilities for checkpointing, size measurement, concurrent jobs and result verification."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import wraps
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reticent.errors import VerificationError
from reticent.sources.folders import new_temp_path, scratch_folder, get_shared_dir

# Maximum measured, uncompressed size of a broadcast table.
MAX_BROADCAST_BYTES = 32 * 2**20

# Thresholds used by `with_small_broadcasts`, for measured size and Spark's estimate. The estimate
# uses compressed bytes and ignores exploded rows, so the actual table can be 100x larger.
SMALL_BROADCAST_BYTES = 2 * 2**20
SMALL_ESTIMATE_BYTES = 128 * 2**10

# Number of loop iterations between size estimate resets; see `checkpoint_with_stats`.
_STEPS_PER_TABLE = 6

_MAX_BROADCAST_CONF = "reticent.maxBroadcastBytes"
_AUTO_BROADCAST_CONF = "spark.sql.autoBroadcastJoinThreshold"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def _through_table(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def checkpoint_as_table(df: DataFrame) -> DataFrame:
    """Like `checkpoint`, but stored as Parquet for compression and column pruning."""
    return _through_table(df, new_temp_path(df.sparkSession))


def checkpoint_with_stats(df: DataFrame) -> DataFrame:
    """Checkpoint `df` via a temporary Parquet table so that Spark gets accurate size statistics.

    A plain checkpoint inherits the size estimate of its plan. Each self-join squares that
    estimate, so in a long loop it grows until the planner stalls on the arithmetic.
    """
    with scratch_folder(df.sparkSession) as folder:
        return checkpoint(_through_table(df, folder))


@dataclass(frozen=True)
class SizedCheckpoint:
    """A checkpoint, with the `count` and broadcast eligibility of its rows matching `condition`."""

    rows: DataFrame
    condition: str
    count: int
    is_small: bool

    @property
    def lookup(self) -> DataFrame:
        """Return the matching rows for use in a join, with a broadcast hint if they are small."""
        filtered_df = self.rows.filter(self.condition)
        return F.broadcast(filtered_df) if self.is_small else filtered_df


def _row_size_expr(df: DataFrame) -> str:
    size_exprs = [str(8 + 8 * len(df.columns))]
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length({name}), 0)")
        elif dtype.startswith(("struct", "array", "map")):
            size_exprs.append(f"coalesce(octet_length(to_json({name})), 0)")
    return " + ".join(size_exprs)


def measure(df: DataFrame, condition: str = "true", step: int = 1) -> SizedCheckpoint:
    """Checkpoint `df`, collecting the count and size of rows matching `condition` in the same job.

    Iterative callers pass `step` so that the size estimate is reset at step 0 and every few steps.
    """
    observed_df = df.observe(
        "size",
        F.expr(f"count_if({condition})"),
        F.expr(f"sum(if({condition}, {_row_size_expr(df)}, 0))"),
    )
    checkpointed_df = checkpoint(observed_df)
    if step % _STEPS_PER_TABLE == 0:
        checkpointed_df = checkpoint_with_stats(checkpointed_df)
    # Avoid `Observation`: it blocks on a listener event, which can be dropped under load.
    metrics = observed_df._jdf.queryExecution().observedMetrics().apply("size")
    conf = df.sparkSession.conf
    max_bytes = int(conf.get(_MAX_BROADCAST_CONF, None) or MAX_BROADCAST_BYTES)
    is_small = (
        conf.get(_AUTO_BROADCAST_CONF) != "-1" and (metrics.get(1) or 0) <= max_bytes
    )
    return SizedCheckpoint(checkpointed_df, condition, metrics.get(0), is_small)


def checkpoint_lookup_table(df: DataFrame) -> DataFrame:
    """Checkpoint a lookup table, adding a broadcast hint only if its measured size is small."""
    return measure(df).lookup


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of partitions needed to use all cores."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores, round-robin or by `keys`, before a step with high fan-out.

    Adaptive query execution sizes partitions by their current data, ignoring downstream growth.
    """
    return df.repartition(get_parallelism(df.sparkSession), *keys)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that straggler tasks do not leave cores idle."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [pool.submit(wrap_target(step)) for step in steps]
        return [future.result() for future in futures]


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, clean up each step's shuffle files as soon as its result is materialized.

    Otherwise shuffle files accumulate across steps until the next garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def with_small_broadcasts(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Lower the session's broadcast thresholds while `job` runs. It must materialize its result.

    The driver builds every broadcast and retains it until garbage collection. Thresholds suited
    to a single join are too high for a job that runs several full policy audits concurrently.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
        previous_conf = {
            key: spark.conf.get(key, None)
            for key in (_MAX_BROADCAST_CONF, _AUTO_BROADCAST_CONF)
        }
        auto_threshold = (
            spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
        )
        spark.conf.set(_MAX_BROADCAST_CONF, SMALL_BROADCAST_BYTES)
        spark.conf.set(_AUTO_BROADCAST_CONF, min(auto_threshold, SMALL_ESTIMATE_BYTES))
        try:
            return job(spark, *args, **kwargs)
        finally:
            for key, value in previous_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return wrapper


def require_empty(df: DataFrame, message: str) -> None:
    """Raise `VerificationError` if `df`, a DataFrame of violations, is not empty."""
    if not df.isEmpty():
        raise VerificationError(message)
