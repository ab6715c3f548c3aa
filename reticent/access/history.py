"""Privilege history and point-in-time lookups.

Instead of recomputing the policy for every timestamp, each membership and entry carries a
validity period. A path through the role hierarchy is valid while all of its edges are, so a
single transitive closure over periods covers every point in time.
"""

from __future__ import annotations

from copy import copy

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reticent.access.catalog import ENTRY_KEYS, TARGET_KEYS, with_covering_entries
from reticent.access.logs import (
    IS_DROP_OBJECT_OP,
    EDGE_KEYS,
    IS_EDGE_OP,
    IS_ENTRY_OP,
    filter_valid_edges,
)
from reticent.access.policy import Policy
from reticent.operators.execution import (
    SizedCheckpoint,
    checkpoint,
    run_concurrently,
    checkpoint_lookup_table,
    measure,
)
from reticent.operators.joins import join_through, union_by_name
from reticent.operators.ordering import last_row_per_group, with_preceding_aggregates
from reticent.operators.periods import (
    MAX_JOINED_PERIODS,
    NON_EMPTY_PERIOD,
    PERIOD_COLUMNS,
    checkpoint_right_periods,
    fan_out_overlapping,
    compute_flag_deltas,
    flags_at,
    join_overlapping,
    periods_where,
    reachable_periods,
    with_open_counts,
)

_MIN_TIMESTAMP = "TIMESTAMP '0001-01-01'"
_HOLDER_KEYS = ["principal", "holder"]
_RULE_KEYS = ["holder", *TARGET_KEYS]


def edge_periods(membership_log: DataFrame, principals: DataFrame) -> DataFrame:
    """Return the maximal contiguous periods during which each membership was active."""
    latest_per_ts = last_row_per_group(
        membership_log.filter(IS_EDGE_OP), [*EDGE_KEYS, "ts"], ["seq"]
    )
    return filter_valid_edges(
        periods_where(latest_per_ts, EDGE_KEYS, "op = 'ADD'"), principals
    )


def entry_periods(policy_log: DataFrame) -> DataFrame:
    """Return each grant and denial, valid until its entry's next event or its object's next drop."""
    events = policy_log.filter(f"{IS_ENTRY_OP} OR {IS_DROP_OBJECT_OP}")
    newest_first = [F.desc("ts"), F.desc("seq")]
    next_drop = ("min", f"if({IS_DROP_OBJECT_OP}, ts, NULL)")
    events = with_preceding_aggregates(
        events, ["object_name"], newest_first, dropped=next_drop
    )
    # Among duplicate events, all but one get a zero-length period and are filtered out below.
    events = with_preceding_aggregates(
        events.filter(IS_ENTRY_OP), ENTRY_KEYS, newest_first, replaced=("min", "ts")
    )
    return (
        events.filter("op <> 'REVOKE'")
        .selectExpr(
            *ENTRY_KEYS,
            "op",
            "ts AS valid_from",
            "least(dropped, replaced) AS valid_to",
        )
        .filter(NON_EMPTY_PERIOD)
    )


def _period_counts(
    periods: SizedCheckpoint, keys: list[str], count_col: str
) -> SizedCheckpoint:
    return measure(periods.rows.groupBy(*keys).agg(F.expr(f"count(1) AS {count_col}")))


def _match_rules_at_attempts(
    attempts: DataFrame, holdings: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return the rules that apply to each attempt via its `holder`, as one-microsecond periods."""
    holdings = holdings.selectExpr("*", "true AS is_held")
    active_holdings = (
        flags_at(attempts, holdings, _HOLDER_KEYS, "is_held")
        .filter("is_held")
        .distinct()
    )
    matched_rules = flags_at(
        checkpoint(active_holdings), rules, _RULE_KEYS, "is_deny"
    ).filter("is_deny IS NOT NULL")
    return matched_rules.selectExpr(
        "*", "ts AS valid_from", "ts + INTERVAL 1 MICROSECOND AS valid_to"
    )


class PolicyHistory:
    """All historical states of `policy`. Principals and the catalog are treated as static."""

    def __init__(self, policy: Policy):
        self.catalog = policy.catalog
        self._principals = policy.hierarchy.principals

        def build_membership_periods() -> tuple[DataFrame, DataFrame]:
            log = policy.hierarchy.membership_log.filter("member_name <> role_name")
            edges = checkpoint(edge_periods(log, self._principals))
            role_edges = edges.filter("member_kind = 'role'").select(
                *EDGE_KEYS, *PERIOD_COLUMNS
            )
            return edges, reachable_periods(
                role_edges.toDF("src", "dst", *PERIOD_COLUMNS)
            )

        (self._edges, self._role_periods), self._entries, self.bundles = (
            run_concurrently(
                policy.catalog.sparkSession,
                build_membership_periods,
                lambda: checkpoint(entry_periods(policy.policy_log)),
                lambda: policy.bundles,
            )
        )

    def only_denials(self) -> PolicyHistory:
        """Return a copy containing only denials, for queries that do not depend on grants."""
        denial_history = copy(self)
        denial_history._entries = self._entries.filter("op = 'DENY'")
        return denial_history

    def ever_covered(self, targets: DataFrame) -> DataFrame:
        """Return the `targets` that were covered by an entry at any point in time."""
        return self._rules(targets).select(*TARGET_KEYS).distinct()

    def _rules(self, targets: DataFrame) -> DataFrame:
        return with_covering_entries(targets, self._entries).select(
            *_RULE_KEYS, "is_deny", *PERIOD_COLUMNS
        )

    def _holdings(self, principals: DataFrame, rules: DataFrame) -> DataFrame:
        """Return the periods during which each of `principals` held each `holder` in `rules`.

        Periods derived from different memberships of the same principal may overlap.
        """
        requested = self._principals.join(principals, "principal", "left_semi").select(
            "principal"
        )
        holders = checkpoint_lookup_table(rules.select("holder").distinct())
        direct = self._edges.select(*EDGE_KEYS, *PERIOD_COLUMNS).toDF(
            *_HOLDER_KEYS, *PERIOD_COLUMNS
        )
        direct = direct.join(requested, "principal", "left_semi")
        role_paths = self._role_periods.toDF("via", "holder", *PERIOD_COLUMNS).join(
            holders, "holder"
        )
        self_holdings = requested.selectExpr(
            "principal", "principal AS holder", f"{_MIN_TIMESTAMP} AS valid_from"
        )
        first_hops = direct.withColumnRenamed("holder", "via")
        inherited = fan_out_overlapping(
            first_hops, checkpoint_right_periods(role_paths), ["via"]
        ).drop("via")
        return union_by_name(
            union_by_name(direct, self_holdings).join(holders, "holder"), inherited
        ).distinct()

    def entries_met(self, attempts: DataFrame, targets: DataFrame) -> DataFrame:
        """Add `is_deny` to each attempt from the entries its principal held on its target at `ts`.

        Each attempt is returned at least once per distinct value, or once with null if no entry
        matches or its target is not in `targets`.

        History is built only for paths from a principal through a holder to an attempted target.
        If a membership or entry changed so often that joining its history to all of its users
        would blow up the row count, point-in-time lookups at the attempt timestamps are used.
        """
        rules, attempt_keys = run_concurrently(
            attempts.sparkSession,
            lambda: measure(self._rules(targets)),
            lambda: checkpoint(attempts.select(*ENTRY_KEYS).distinct()),
        )
        holdings = measure(
            self._holdings(attempt_keys.select("principal").distinct(), rules.rows)
        )
        period_counts = run_concurrently(
            attempts.sparkSession,
            lambda: _period_counts(holdings, _HOLDER_KEYS, "n_held"),
            lambda: _period_counts(rules, _RULE_KEYS, "n_ruled"),
        )
        paths = measure(
            join_through(attempt_keys, *period_counts, "holder"),
            f"n_held * n_ruled > {MAX_JOINED_PERIODS}",
        )
        low_churn_paths = paths.rows.filter(f"NOT {paths.condition}").join(
            holdings.lookup, _HOLDER_KEYS
        )
        matches = join_overlapping(low_churn_paths, rules.lookup, _RULE_KEYS)
        if paths.count:
            high_churn_attempts = attempts.select(*ENTRY_KEYS, "ts").join(
                paths.lookup, ENTRY_KEYS
            )
            matches = union_by_name(
                matches,
                _match_rules_at_attempts(
                    checkpoint(high_churn_attempts), holdings.rows, rules.rows
                ),
            )
        return flags_at(
            attempts,
            matches.select(*ENTRY_KEYS, "is_deny", *PERIOD_COLUMNS),
            ENTRY_KEYS,
            "is_deny",
        )

    def allowed_periods(self, principals: DataFrame, targets: DataFrame) -> DataFrame:
        """Return the maximal contiguous periods in which each principal was allowed each target."""
        rules = checkpoint_right_periods(self._rules(targets))
        held_rules = fan_out_overlapping(
            self._holdings(principals, rules.rows), rules, ["holder"]
        )
        states = with_open_counts(
            compute_flag_deltas(held_rules, ENTRY_KEYS, "is_deny"), ENTRY_KEYS, ["ts"]
        )
        return periods_where(states, ENTRY_KEYS, "n_plain > 0 AND n_flagged = 0")
