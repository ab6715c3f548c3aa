"""Bulk computation of attribute closures under the catalog's functional dependencies.

An attribute set is stored as (`owner`, `attribute`) rows, called facts. The owner is a statement,
view or user. Neither the sets nor the dependencies are collected, so both may be of any size.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reticent.access.catalog import COLUMN_KEYS
from reticent.functions.sets import to_sorted_set, to_sorted_string
from reticent.operators.execution import (
    checkpoint,
    run_concurrently,
    checkpoint_lookup_table,
    measure,
)
from reticent.operators.graph import shortest_paths
from reticent.operators.joins import null_safe_join, union_by_name
from reticent.operators.ordering import first_row_per_group

FACT_KEYS = ["owner", "attribute"]

# An attribute is treated as a hot key if it is a premise of more than this many dependencies.
HOT_ATTRIBUTE_THRESHOLD = 32

Transformation = Callable[[DataFrame], DataFrame]


class _Rules:
    """Dependencies stored as one row per premise, for joining against facts.

    A hot attribute such as an employee ID can be a premise of many dependencies and known to many
    owners. To avoid a join explosion, such a premise is flagged `is_deferred` and checked only
    for owners that match all of the dependency's non-deferred (leading) premises.
    """

    def __init__(self, premises: DataFrame):
        self._deferred, self._leading = run_concurrently(
            premises.sparkSession,
            lambda: measure(premises.filter("is_deferred")),
            lambda: checkpoint_lookup_table(premises.filter("NOT is_deferred")),
        )

    def applicable(self, facts: DataFrame) -> DataFrame:
        match_keys = ["owner", *COLUMN_KEYS, "conclusion", "n_premises"]
        agg_exprs = [F.expr("sum(n_known) AS n_known")]
        agg_exprs += [F.expr("max(since) AS since")] if "since" in facts.columns else []
        facts = facts.selectExpr("*", "1L AS n_known")
        candidates = (
            facts.join(self._leading, "attribute")
            .groupBy(*match_keys, "n_leading")
            .agg(*agg_exprs)
        )
        candidates = candidates.filter("n_known = n_leading")
        if not self._deferred.count:
            return candidates
        deferred_matches = (
            candidates.select(*match_keys)
            .join(self._deferred.lookup, match_keys[1:])
            .join(facts, FACT_KEYS)
        )
        return (
            union_by_name(candidates, deferred_matches)
            .groupBy(*match_keys)
            .agg(*agg_exprs)
            .filter("n_known = n_premises")
        )


def _explode_premises(attribute_columns: DataFrame) -> DataFrame:
    """Return one row per declared dependency and premise (left-hand side attribute)."""
    premises = attribute_columns.withColumn(
        "left_side", to_sorted_set("determined_by")
    ).selectExpr(
        *COLUMN_KEYS,
        "attribute AS conclusion",
        "size(left_side) AS n_premises",
        "explode(left_side) AS attribute",
    )
    usage_counts = premises.groupBy("attribute").agg(F.expr("count(1) AS n_uses"))
    # Each window partition comes from one row, so it is small. Its rarest premise is never deferred.
    window = Window.partitionBy(*COLUMN_KEYS)
    is_rarest = F.row_number().over(window.orderBy("n_uses", "attribute")) == 1
    return (
        null_safe_join(premises, usage_counts, ["attribute"])
        .withColumn(
            "is_deferred", (F.col("n_uses") > HOT_ATTRIBUTE_THRESHOLD) & ~is_rarest
        )
        .withColumn("n_leading", F.expr("count_if(NOT is_deferred)").over(window))
        .drop("n_uses")
    )


def _with_transitive_conclusions(premises: DataFrame) -> DataFrame:
    """Extend each dependency with the conclusions reachable through single-premise dependencies."""
    edges = premises.filter("n_premises = 1").selectExpr(
        "attribute AS src", "conclusion AS dst"
    )
    paths = shortest_paths(edges.distinct()).selectExpr("src AS conclusion", "dst")
    transitive = premises.join(paths, "conclusion").withColumn(
        "conclusion", F.col("dst")
    )
    return union_by_name(premises, transitive.drop("dst")).distinct()


def _iterate_to_fixpoint(facts: DataFrame, apply_rules: Transformation) -> DataFrame:
    """Apply rules until convergence and return the facts added or given an earlier `since`.

    Each row records the `step` that produced it. Owners with no changes in a step have converged
    and are filtered out, which keeps later iterations small.
    """
    since_columns = ["since"] if "since" in facts.columns else []
    known_facts = facts.selectExpr(*FACT_KEYS, *since_columns, "0 AS step")
    deltas = []
    for step in count(1):
        derived = apply_rules(known_facts).selectExpr(
            "owner", "conclusion", *since_columns, str(step)
        )
        merged = first_row_per_group(
            known_facts.union(derived), FACT_KEYS, [*since_columns, "step"]
        )
        state = measure(merged, f"step = {step}", step)
        deltas.append(state.rows.filter(state.condition))
        if not state.count:
            return union_by_name(*deltas)
        known_facts = null_safe_join(
            state.rows, state.lookup.select("owner"), ["owner"], "left_semi"
        )


class Dependencies:
    """The catalog's sensitive attributes and functional dependencies (keyed by declaring column)."""

    def __init__(self, catalog: DataFrame):
        attribute_columns = catalog.filter("attribute_name IS NOT NULL")
        attribute_columns = attribute_columns.withColumnRenamed(
            "attribute_name", "attribute"
        )
        self.columns = attribute_columns.select(
            *COLUMN_KEYS, "object_kind", "attribute"
        )
        self.premises = checkpoint(_explode_premises(attribute_columns))
        involved_attributes = self.premises.selectExpr(
            "explode(array(attribute, conclusion)) AS attribute"
        )
        sensitive_attributes = attribute_columns.filter("is_sensitive").select(
            "attribute", "is_sensitive"
        )
        self._declared, self._chained, self._sides, self._secrets = run_concurrently(
            catalog.sparkSession,
            lambda: _Rules(self.premises),
            lambda: _Rules(_with_transitive_conclusions(self.premises)),
            lambda: checkpoint_lookup_table(involved_attributes.distinct()),
            lambda: checkpoint_lookup_table(sensitive_attributes.distinct()),
        )

    def involved(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose `attribute` appears on either side of any dependency."""
        return null_safe_join(df, self._sides, ["attribute"], "left_semi")

    def only_sensitive(self, df: DataFrame) -> DataFrame:
        return null_safe_join(df, self._secrets, ["attribute"], "left_semi")

    def applicable(self, facts: DataFrame) -> DataFrame:
        """Return, per owner, the dependencies whose premises are all in its distinct `facts`."""
        return self._declared.applicable(facts)

    def derive(self, facts: DataFrame) -> DataFrame:
        """Return the additional facts implied by `facts`, which must be distinct.

        An optional `since` column records when each fact became known. A derived fact takes the
        latest `since` of its premises. Any fact, including an input fact, is emitted again when
        it is derived with an earlier `since`.
        Transitive chains are precomputed on the catalog, so a chain of any length needs only one
        iteration over the much larger facts table.
        """
        return _iterate_to_fixpoint(self.involved(facts), self._chained.applicable)

    def derive_stepwise(
        self, facts: DataFrame, rule_filter: Transformation
    ) -> DataFrame:
        """Like `derive`, but one hop per step, using only dependencies that pass `rule_filter`."""
        return _iterate_to_fixpoint(
            self.involved(facts), lambda df: rule_filter(self.applicable(df))
        )

    def closure(self, facts: DataFrame) -> DataFrame:
        """Return the input and derived facts, flagged with `is_given` and `is_sensitive`."""
        all_facts = union_by_name(
            facts.selectExpr(*FACT_KEYS, "true AS is_given"),
            self.derive(facts).selectExpr(*FACT_KEYS, "false AS is_given"),
        )
        return all_facts.join(self._secrets, "attribute", "left").fillna(
            False, ["is_sensitive"]
        )


def summarize_closure(closure: DataFrame) -> DataFrame:
    """Summarize `closure` per owner, with an accept/reject decision and attributes as strings."""

    def collect_attributes(condition: str, alias: str) -> Column:
        return to_sorted_string(
            f"collect_list(if({condition}, attribute, NULL))"
        ).alias(alias)

    return closure.groupBy("owner").agg(
        collect_attributes("is_given", "attributes"),
        collect_attributes("true", "closure"),
        F.expr("int(count_if(NOT is_given)) AS n_inferred"),
        F.expr("if(bool_or(is_sensitive), 'reject', 'accept') AS decision"),
        collect_attributes("is_sensitive AND is_given", "asked_sensitive"),
        collect_attributes("is_sensitive AND NOT is_given", "inferred_sensitive"),
    )
