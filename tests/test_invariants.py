"""Tests for invariants that must hold for any input data."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reticent.access.audits import repeated_grants
from reticent.access.catalog import ENTRY_KEYS, all_targets
from reticent.access.logs import append_to_log
from reticent.access.policy import Policy
from reticent.aggregates.guards import guarded_averages
from reticent.operators.execution import checkpoint
from tests.support import assert_same_rows, make_dataframe, collect_rows

MAX_MONEY = Decimal("999999999999999.9999")
AMOUNT_STRATEGY = st.none() | st.decimals(-MAX_MONEY, MAX_MONEY, places=4)


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    groups=st.lists(st.lists(AMOUNT_STRATEGY, min_size=1, max_size=6), max_size=20),
    k=st.integers(1, 4),
)
def test_group_mean_is_exact_or_suppressed(spark, groups, k):
    def expected_stats(amounts: list[Decimal | None]) -> tuple:
        non_null = [Fraction(amount) for amount in amounts if amount is not None]
        if len(non_null) < k:
            return None, None
        return Decimal(int(sum(non_null) / len(non_null) * 10_000)).scaleb(-4), len(
            non_null
        )

    rows = [(n, amount) for n, amounts in enumerate(groups) for amount in amounts]
    averages_df = guarded_averages(
        make_dataframe(spark, rows, "n int, pay decimal(19,4)"), ["n"], "pay", k
    )
    assert_same_rows(
        averages_df, [(n, *expected_stats(amounts)) for n, amounts in enumerate(groups)]
    )


@pytest.fixture(scope="module")
def policy(spark, awkward_dir):
    return Policy.read(spark, awkward_dir)


def _collect_allowed_access(policy: Policy) -> set[tuple]:
    return set(collect_rows(policy.allowed(targets=all_targets(policy.catalog))))


def _apply_policy_entries(policy: Policy, op: str, entries_df) -> Policy:
    changes_df = entries_df.selectExpr(*ENTRY_KEYS, f"'{op}' AS op")
    return policy.with_policy_log(
        checkpoint(append_to_log(policy.policy_log, changes_df))
    )


def test_deny_never_adds_access(policy):
    assert _collect_allowed_access(
        _apply_policy_entries(policy, "DENY", policy.policy_log.filter("seq < 900"))
    ) < _collect_allowed_access(policy)


def test_revoking_redundant_grant_preserves_effective_access(policy):
    redundant_df = checkpoint(
        repeated_grants(policy.entries, policy.hierarchy).orderBy(ENTRY_KEYS).limit(1)
    )
    updated_policy = _apply_policy_entries(policy, "REVOKE", redundant_df)
    assert updated_policy.entries.count() == policy.entries.count() - 1
    assert _collect_allowed_access(updated_policy) == _collect_allowed_access(policy)
