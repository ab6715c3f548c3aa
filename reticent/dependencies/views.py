"""Detection of views that indirectly disclose sensitive attributes through dependencies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reticent.dependencies.closure import FACT_KEYS, Dependencies, summarize_closure
from reticent.operators.execution import checkpoint
from reticent.operators.joins import null_safe_join, union_by_name


class ViewInference:
    """Compute the closure of each view in `catalog`; reject it if that adds a sensitive attribute."""

    def __init__(self, catalog: DataFrame, dependencies: Dependencies):
        self._dependencies = dependencies
        views = catalog.filter("object_kind = 'view'")
        self._views = views.selectExpr("object_name AS owner").distinct()
        attributes = (
            catalog.select("object_name", "attribute_name")
            .dropna()
            .distinct()
            .toDF(*FACT_KEYS)
        )
        self._shown = checkpoint(
            null_safe_join(attributes, self._views, ["owner"], "left_semi")
        )
        self._closure = checkpoint(dependencies.closure(self._shown))
        self._rejected = self._closure.filter("is_sensitive AND NOT is_given").select(
            "owner"
        )

    @property
    def rejected(self) -> DataFrame:
        return self._rejected.distinct().toDF("object_name")

    def decisions(self) -> DataFrame:
        """Return one row per view with its attributes, closure and `decision`."""
        rejected = self._rejected.selectExpr("owner", "'reject' AS decision").distinct()
        summaries = summarize_closure(self._closure).drop(
            "decision", "asked_sensitive", "n_inferred"
        )
        return (
            self._views.join(summaries, "owner", "left")
            .join(rejected, "owner", "left")
            .fillna({"decision": "accept"})
            .fillna("")
            .withColumnRenamed("owner", "view_name")
        )

    def _first_links(self) -> DataFrame:
        """Pair each rejected view (`owner`) with the objects that extend its closure in one step."""
        exposed = self._shown.join(self._rejected, "owner", "left_semi")
        inferred = self._dependencies.applicable(exposed).withColumnRenamed(
            "conclusion", "attribute"
        )
        return (
            inferred.join(exposed, FACT_KEYS, "left_anti")
            .select("owner", "object_name")
            .distinct()
        )

    def grants_to_revoke(self, grants: DataFrame) -> DataFrame:
        """Return `grants` on rejected views and the same principals' grants on `_first_links`.

        `cause` is 'view' for grants on a rejected view and 'link' otherwise.
        """
        view_grants = grants.join(self.rejected, "object_name", "left_semi")
        grantees = view_grants.selectExpr("principal", "object_name AS owner")
        links = grantees.join(self._first_links(), "owner")
        link_grants = grants.join(links, ["principal", "object_name"], "left_semi")
        return (
            union_by_name(view_grants.selectExpr("*", "true AS is_view"), link_grants)
            .groupBy(*grants.columns)
            .agg(F.expr("if(bool_or(is_view), 'view', 'link') AS cause"))
        )
