"""Run a stream in micro-batches with exactly-once writes to a store."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from reticent.operators.rows import empty_dataframe
from reticent.sources.store import Store

_ARRIVALS_TABLE = "arrivals"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. Without an `interval`, the stream processes available data and stops."""

    files_per_batch: int | None = None
    interval: str | None = None


def run_stream(
    stream: DataFrame,
    store: Store,
    on_batch: Callable[[DataFrame, int], None],
    trigger_config: TriggerConfig,
) -> None:
    """Call `on_batch` with each micro-batch's new or updated rows and its version, starting at 1.

    Each batch is first materialized as a version of `arrivals`. This runs the stateful operators
    only once and gives `on_batch` a static table, on which adaptive execution can split skewed
    keys. On restart, Spark replays the incomplete batch; `on_batch` must write under the given
    version, so that committed writes are kept and only the rest are redone. If the stream ends
    before any data arrives, `on_batch` receives an empty batch 0 to store its initial state.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if store.versions(_ARRIVALS_TABLE, [version]):
            # The state store commits only when the batch is consumed, even on a replay.
            batch_df.write.format("noop").mode("append").save()
        on_batch(store.write(_ARRIVALS_TABLE, batch_df, version), version)

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", store.path("progress"))
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not store.versions(_ARRIVALS_TABLE, [1]):
        on_batch(empty_dataframe(store.spark, stream.schema), 0)
