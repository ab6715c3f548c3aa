"""The audit log, normalized into distinct statements and narrow request rows that reference them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reticent.access.catalog import explode_accesses
from reticent.operators.execution import (
    checkpoint,
    checkpoint_as_table,
    run_concurrently,
)
from reticent.sources.tables import read_table

REQUEST_COLUMNS = ("request_id", "principal", "ts")

# Use 128 bits of SHA-256 so an attacker cannot craft a statement that matches another's digest.
_STATEMENT_DIGEST_EXPR = (
    "unhex(left(sha2(to_json(array(touches)), 256), 32)) AS statement"
)


def _distinct_statement_accesses(requests: DataFrame) -> DataFrame:
    statements = (
        requests.select("touches")
        .distinct()
        .selectExpr(_STATEMENT_DIGEST_EXPR, "touches")
    )
    return checkpoint(explode_accesses(statements, "statement"))


@dataclass(frozen=True)
class AuditLog:
    """Audit log split into `requests` and their accesses (`touches`), keyed by `statement` digest.

    Applications send the same statements repeatedly. Anything that depends only on a request's
    accesses is computed once per statement, which avoids exploding the log (by far the largest
    table) or shuffling its arrays.
    """

    requests: DataFrame
    touches: DataFrame

    @classmethod
    def of(
        cls,
        requests: DataFrame,
        columns: Sequence[str] = REQUEST_COLUMNS,
        materialize: Callable[[DataFrame], DataFrame] = checkpoint,
    ) -> AuditLog:
        """Deduplicate `requests` on statement and `columns`, and store them with `materialize`."""
        return cls(
            *run_concurrently(
                requests.sparkSession,
                lambda: materialize(
                    requests.selectExpr(*columns, _STATEMENT_DIGEST_EXPR).distinct()
                ),
                lambda: _distinct_statement_accesses(requests),
            )
        )

    @classmethod
    def of_batch(
        cls, batch: DataFrame, columns: Sequence[str] = REQUEST_COLUMNS
    ) -> AuditLog:
        """Wrap a stored, already deduplicated micro-batch without shuffling or copying requests."""
        return cls(
            batch.selectExpr(*columns, _STATEMENT_DIGEST_EXPR),
            _distinct_statement_accesses(batch),
        )

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        columns: Sequence[str] = REQUEST_COLUMNS,
    ) -> AuditLog:
        """Read the full log, storing requests as a compressed table that supports column pruning."""
        return cls.of(
            read_table(spark, data_dir, "access_requests"), columns, checkpoint_as_table
        )

    @classmethod
    def read_with_repeats(
        cls,
        spark: SparkSession,
        data_dir: str,
        columns: Sequence[str] = REQUEST_COLUMNS,
    ) -> AuditLog:
        """Like `read`, but skip the deduplication shuffle, for callers that group by request."""
        requests = read_table(spark, data_dir, "access_requests")
        return cls(
            *run_concurrently(
                spark,
                lambda: checkpoint_as_table(
                    requests.selectExpr(*columns, _STATEMENT_DIGEST_EXPR)
                ),
                lambda: _distinct_statement_accesses(requests),
            )
        )
