"""Feature extraction for audit log requests, independent of misuse labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reticent.access.audit_log import REQUEST_COLUMNS, AuditLog
from reticent.access.catalog import COLUMN_KEYS, resolve_columns
from reticent.functions.times import to_utc_ntz
from reticent.operators.execution import checkpoint_lookup_table

# Audit log columns required by `extract_request_features`.
REQUEST_INPUT_COLUMNS = (*REQUEST_COLUMNS, "est_rows")

# First and last hour of the working day (inclusive), in UTC.
OFFICE_HOURS = (7, 18)

_STATEMENT_FEATURES = {
    "reads_secrets": "is_sensitive",
    "reads_names": "attribute_name = 'full_name'",
    "reads_views": "object_kind = 'view'",
    "reads_everything": "is_wildcard",
    "writes": "privilege IN ('INSERT', 'UPDATE', 'DELETE')",
}


def with_statement_features(audit_log: AuditLog, catalog: DataFrame) -> DataFrame:
    """Return the logged requests with features describing what each statement accesses."""
    accesses = audit_log.touches.selectExpr(
        "*", "privilege = 'SELECT' AND column_name = '*' AS is_wildcard"
    )
    column_metadata = catalog.select(
        *COLUMN_KEYS, "object_kind", "attribute_name", "is_sensitive"
    )
    features = (
        resolve_columns(accesses, column_metadata, "left")
        .groupBy("statement")
        .agg(
            F.expr("count(column_name) AS n_columns"),
            *(
                F.expr(f"bool_or({expr}) AS {name}")
                for name, expr in _STATEMENT_FEATURES.items()
            ),
        )
    )
    enriched_requests = audit_log.requests.join(
        checkpoint_lookup_table(features), "statement", "left"
    )
    return enriched_requests.fillna(
        {"n_columns": 0, **dict.fromkeys(_STATEMENT_FEATURES, False)}
    )


def with_time_features(requests: DataFrame) -> DataFrame:
    """Add the UTC timestamp and the off-hours and weekend flags to `requests`."""
    return requests.withColumn("clock", to_utc_ntz("ts")).selectExpr(
        "*",
        f"hour(clock) NOT BETWEEN {OFFICE_HOURS[0]} AND {OFFICE_HOURS[1]} AS at_night",
        "weekday(clock) >= 5 AS at_weekend",
    )


def extract_request_features(audit_log: AuditLog, catalog: DataFrame) -> DataFrame:
    """Return the logged requests with statement and time features."""
    return with_time_features(with_statement_features(audit_log, catalog)).drop(
        "statement"
    )
