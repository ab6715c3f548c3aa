"""Group targets that every policy entry treats identically into bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reticent.access.catalog import (
    PATTERN_KEYS,
    TARGET_KEYS,
    all_targets,
    named_targets,
    with_match_patterns,
)
from reticent.operators.execution import measure
from reticent.operators.joins import fan_out_join

_BUNDLE_KEYS = ["privilege", "object_name", "bundle"]


def _count_per_bundle(members: DataFrame, count_col: str, *keys: str) -> DataFrame:
    counts = members.groupBy(*keys, *_BUNDLE_KEYS).agg(
        F.expr(f"count(1) AS {count_col}")
    )
    return counts.withColumnRenamed("bundle", "column_name")


class ColumnBundles:
    """Catalog targets, bundled so that a wide table costs no more to evaluate than a narrow one.

    An object's columns that no entry references by name always have the same effect. They form
    one bundle, evaluated as a target with column `*`. Every other target is its own bundle.
    """

    def __init__(self, catalog: DataFrame, entries: DataFrame):
        targets = all_targets(catalog)
        column_patterns = (
            entries.filter("column_name <> '*'")
            .select(*TARGET_KEYS)
            .distinct()
            .toDF(*PATTERN_KEYS)
        )
        named_targets = (
            with_match_patterns(targets)
            .filter("entry_column <> '*'")
            .join(column_patterns, PATTERN_KEYS)
        )
        singleton_bundles = named_targets.selectExpr(
            *TARGET_KEYS, "column_name AS bundle"
        ).distinct()
        self._members = measure(
            targets.join(singleton_bundles, TARGET_KEYS, "left").fillna("*", ["bundle"])
        )

    @property
    def targets(self) -> DataFrame:
        """One representative target per bundle, with the bundle size in `n_targets`."""
        return _count_per_bundle(self._members.rows, "n_targets")

    def touched(self, accesses: DataFrame, key: str) -> DataFrame:
        """Return the bundles accessed per `key`, with the count of accessed targets in `n_named`.

        An access that matches no target gets a null column, which no entry covers.
        """
        resolved = named_targets(accesses, self._members.rows, "left").distinct()
        return _count_per_bundle(resolved, "n_named", key)

    def spell_out(self, df: DataFrame) -> DataFrame:
        """Expand each bundle-level row into one row per target in the bundle."""
        bundle_rows = df.withColumnRenamed("column_name", "bundle")
        return (
            fan_out_join(bundle_rows, self._members, _BUNDLE_KEYS)
            .select(*df.columns)
            .drop("n_targets")
        )
