"""Analysis of the attributes that requests and users can infer through functional dependencies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reticent.access.audit_log import AuditLog
from reticent.access.catalog import COLUMN_KEYS, resolve_columns, select_targets
from reticent.access.policy import Policy
from reticent.dependencies.closure import FACT_KEYS, Dependencies, summarize_closure
from reticent.functions.sets import to_sorted_string
from reticent.operators.execution import checkpoint, checkpoint_lookup_table, measure
from reticent.operators.joins import union_by_name
from reticent.operators.ordering import with_row_number

_EMPTY_REQUEST_DEFAULTS = {
    "attributes": "",
    "closure": "",
    "n_inferred": 0,
    "decision": "accept",
    "asked_sensitive": "",
    "inferred_sensitive": "",
}


class RequestInference:
    """Computes the requested and inferable attributes of logged requests, ignoring permissions."""

    def __init__(self, audit_log: AuditLog, dependencies: Dependencies):
        self.dependencies = dependencies
        self._requests = audit_log.requests.withColumnRenamed("statement", "owner")
        resolved = resolve_columns(audit_log.touches, dependencies.columns)
        self.asked = checkpoint(
            resolved.selectExpr("statement AS owner", "attribute").distinct()
        )
        self.closure = dependencies.closure(self.asked)

    def _rejected(self) -> DataFrame:
        sensitive_by_owner = self.closure.filter("is_sensitive").groupBy("owner")
        return sensitive_by_owner.agg(
            F.expr("count_if(is_given) AS n_asked"),
            F.expr("min(if(is_given, attribute, NULL)) AS asked_secret"),
        )

    def verdicts(self) -> DataFrame:
        """Return one row per request with its closure summary."""
        summaries = self._requests.join(
            checkpoint_lookup_table(summarize_closure(self.closure)), "owner", "left"
        )
        return summaries.fillna(_EMPTY_REQUEST_DEFAULTS).drop("owner")

    def accepted(self) -> DataFrame:
        """Return accepted requests with a non-null principal; `owner` joins to their attributes."""
        requests = self._requests.filter("principal IS NOT NULL")
        return requests.join(
            checkpoint_lookup_table(self._rejected().select("owner")),
            "owner",
            "left_anti",
        )

    def _removals_to_try(self, rejected: DataFrame) -> DataFrame:
        """Return the candidate single removals that could make each rejected attribute set safe.

        A set with one directly requested sensitive attribute must drop that attribute, and a set
        with several cannot be fixed by one removal. Otherwise, the removal must break an
        applicable dependency.
        """
        inference_only = self.closure.join(
            rejected.filter("n_asked = 0"), "owner", "left_semi"
        )
        matched_rules = checkpoint(
            self.dependencies.applicable(inference_only).select("owner", *COLUMN_KEYS)
        )
        premises = matched_rules.join(self.dependencies.premises, COLUMN_KEYS).join(
            self.asked, FACT_KEYS
        )
        attribute_removals = union_by_name(
            rejected.filter("n_asked = 1").selectExpr(
                "owner", "asked_secret AS removed"
            ),
            premises.selectExpr("owner", "attribute AS removed"),
        )
        return union_by_name(
            attribute_removals.selectExpr(
                "owner", "'attribute' AS removal_kind", "removed"
            ),
            matched_rules.selectExpr(
                "owner", "'object' AS removal_kind", "object_name AS removed"
            ),
        ).distinct()

    def _safe_removals(self, rejected: DataFrame) -> DataFrame:
        candidates = checkpoint(self._removals_to_try(rejected))
        facts = (
            candidates.join(self.asked, "owner")
            .filter("removal_kind = 'object' OR attribute <> removed")
            .selectExpr("struct(owner, removal_kind, removed) AS owner", "attribute")
        )
        is_object_retained = (
            "owner.removal_kind = 'attribute' OR object_name <> owner.removed"
        )
        derived = self.dependencies.derive_stepwise(
            facts, lambda rules: rules.filter(is_object_retained)
        )
        unsafe_removals = self.dependencies.only_sensitive(derived).select("owner.*")
        return candidates.join(unsafe_removals, candidates.columns, "left_anti")

    def repairs(self) -> DataFrame:
        """Return each attribute or object whose removal makes a rejected attribute set safe."""
        rejected = checkpoint(self._rejected())
        attributes_by_owner = (
            self.asked.join(rejected, "owner", "left_semi")
            .groupBy("owner")
            .agg(F.expr("sort_array(collect_list(attribute)) AS attributes"))
        )
        attribute_sets = checkpoint(
            attributes_by_owner.join(self._requests.groupBy("owner").count(), "owner")
            .groupBy("attributes")
            .agg(F.expr("min(owner) AS owner"), F.expr("sum(count) AS n_requests"))
        )
        safe_removals = self._safe_removals(
            rejected.join(attribute_sets, "owner", "left_semi")
        )
        return (
            attribute_sets.join(safe_removals, "owner", "left")
            .fillna({"removal_kind": "none", "removed": ""})
            .withColumn("attributes", to_sorted_string("attributes"))
            .select("attributes", "removal_kind", "removed", "n_requests")
        )

    def first_disclosures(self) -> DataFrame:
        """Find the first request at which each principal can infer each sensitive attribute.

        Attributes accumulate across accepted requests. To avoid replaying the history, each gets
        the row number of its first request as `since`, which propagates through the closure.
        """
        numbered_requests = checkpoint(
            with_row_number(
                self.accepted(), ["principal"], ["ts", "request_id"], "n_requests"
            )
        )
        facts = (
            numbered_requests.groupBy("principal", "owner")
            .agg(F.expr("min(n_requests) AS since"))
            .join(self.asked, "owner")
            .groupBy(F.expr("principal AS owner"), "attribute")
            .agg(F.expr("min(since) AS since"))
        )
        disclosures = (
            self.dependencies.only_sensitive(self.dependencies.derive(facts))
            .groupBy(
                F.expr("owner AS principal"), F.expr("attribute AS attribute_name")
            )
            .agg(F.expr("min(since) AS n_requests"))
        )
        return disclosures.join(numbered_requests, ["principal", "n_requests"]).select(
            "principal", "attribute_name", "request_id", "ts", "n_requests"
        )


def find_derivable_secrets(policy: Policy, dependencies: Dependencies) -> DataFrame:
    """Find sensitive attributes that each user cannot read but can infer from readable columns.

    Lookup tables hold no per-person data, so they enable dependencies but add no initial facts.
    """
    columns = dependencies.involved(dependencies.columns)
    allowed = policy.allowed(policy.users, select_targets(columns))
    declaring_columns = dependencies.premises.selectExpr(
        *COLUMN_KEYS, "true AS declares"
    ).distinct()
    allowed_columns = allowed.join(
        checkpoint_lookup_table(columns.join(declaring_columns, COLUMN_KEYS, "left")),
        COLUMN_KEYS,
    )
    readable = measure(
        allowed_columns.selectExpr("principal AS owner", *columns.columns, "declares"),
        "declares",
    )
    known_facts = (
        readable.rows.filter("object_kind <> 'lookup'").select(*FACT_KEYS).distinct()
    )
    derived = dependencies.derive_stepwise(
        known_facts,
        lambda rules: rules.join(readable.lookup, ["owner", *COLUMN_KEYS], "left_semi"),
    )
    return dependencies.only_sensitive(derived).selectExpr(
        "owner AS principal", "attribute AS attribute_name", "step AS rounds"
    )
