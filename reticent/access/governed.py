"""Restrict DataFrames to the columns that a principal is authorized to read.

This only filters a job's output. It is not a security boundary against direct file access.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reticent.access.catalog import COLUMN_KEYS, select_targets
from reticent.access.policy import Policy
from reticent.errors import AccessDenied


def select_readable_columns(
    objects: Mapping[str, DataFrame],
    principal: str,
    policy: Policy,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Return the given tables and views with only the columns that `principal` may read.

    Objects with no readable columns are omitted. If `strict` is set, raise `AccessDenied` instead
    of dropping anything.
    """
    column_names = sorted({column for df in objects.values() for column in df.columns})
    is_requested = F.col("object_name").isin(list(objects)) & F.col("column_name").isin(
        column_names
    )
    reader = policy.hierarchy.principals.filter(F.col("principal") == principal)
    allowed = policy.allowed(
        reader, select_targets(policy.catalog.filter(is_requested))
    )
    # Safe to collect: the size is bounded by the objects and column names passed in.
    readable_columns = set(allowed.select(*COLUMN_KEYS).collect())
    readable_objects = {}
    for name, df in objects.items():
        forbidden_columns = [
            column for column in df.columns if (name, column) not in readable_columns
        ]
        if strict and forbidden_columns:
            raise AccessDenied(principal, name, forbidden_columns)
        if forbidden_columns != df.columns:
            readable_objects[name] = df.drop(*forbidden_columns)
    return readable_objects


def register_authorized_views(
    principal: str, objects: Mapping[str, DataFrame], policy: Policy
) -> None:
    """Register `objects` as temp views restricted to the columns that `principal` may read.

    Forbidden columns and objects do not resolve. Views from earlier calls are replaced or dropped.
    """
    readable_objects = select_readable_columns(objects, principal, policy)
    for name, df in objects.items():
        if name in readable_objects:
            readable_objects[name].createOrReplaceTempView(name)
        else:
            df.sparkSession.catalog.dropTempView(name)
