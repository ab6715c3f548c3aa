"""Tests for extreme policies that exercise code paths typical data never reaches."""

from __future__ import annotations

import random

import pytest

from reticent.dependencies.closure import Dependencies
from reticent.registry import QUERIES
from tests.brute_force import earliest_known_times
from tests.support import (
    assert_same_rows,
    at,
    run_reference_query,
    make_dataframe,
    collect_rows,
    table,
    write_database,
)

USERS = [("ann", "user"), ("bo", "user")]
SENSITIVE_COLUMN = ("ledger", "pay", "table", "pay", True)


def _with_row_ids(rows: list[tuple]) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def _assert_matches_reference(spark, data_dir: str, name: str) -> None:
    expected = collect_rows(run_reference_query(data_dir, name))
    assert expected
    assert_same_rows(QUERIES[name](spark, data_dir), expected)


@pytest.fixture(scope="module")
def restless_dir(tmp_path_factory) -> str:
    """Write user and role memberships and policy entries that each change hundreds of times."""
    rng = random.Random(1)

    def sample_times():
        return (at(rng.randrange(3000)) for _ in range(900))

    memberships = [(at(0), "ADD", "bo", "team"), (at(0), "ADD", "staff", "team")]
    for edge in [("ann", "staff"), ("team", "staff")]:
        memberships += [
            (ts, rng.choice(["ADD", "DROP"]), *edge) for ts in sample_times()
        ]
    ops = ["GRANT", "GRANT", "GRANT", "DENY", "REVOKE", "DROP_OBJECT"]
    entries = [
        (ts, rng.choice(ops), "staff", "SELECT", "ledger", "*") for ts in sample_times()
    ]
    entries += [
        (ts, rng.choice(ops[2:5]), "bo", "SELECT", "ledger", "pay")
        for ts in sample_times()
    ]
    entries.append((at(2000), "GRANT", "ann", "SELECT", "*", "*"))
    targets = [("SELECT", "ledger", "pay")]
    requests = [(ts, ts, rng.choice(["ann", "bo"]), targets) for ts in sample_times()]
    return write_database(
        tmp_path_factory.mktemp("restless"),
        db_principals=[*USERS, ("staff", "role"), ("team", "role")],
        object_columns=[SENSITIVE_COLUMN],
        membership_log=_with_row_ids(memberships),
        policy_log=_with_row_ids(entries),
        access_requests=_with_row_ids(requests),
    )


@pytest.mark.parametrize(
    "name", ["authorize_requests_at_time", "sensitive_access_periods"]
)
def test_high_churn_policy_matches_reference(spark, restless_dir, name):
    _assert_matches_reference(spark, restless_dir, name)


@pytest.fixture(scope="module")
def deep_dir(tmp_path_factory) -> str:
    """Write a database with chains of 120 roles, 120 views and 120 functional dependencies."""
    depth = 120
    edges = [
        ("ann", "r0"),
        ("bo", "r60"),
        *((f"r{n}", f"r{n + 1}") for n in range(depth)),
    ]
    catalog = [(*SENSITIVE_COLUMN, None, [f"a{depth}"]), ("start", "c", "table", "a0")]
    for n in range(depth):
        source = (f"v{n - 1}" if n else "ledger", "pay", "direct")
        catalog.append((f"v{n}", "pay", "view", None, False, [source]))
        catalog.append(
            (f"codes{n}", "c", "lookup", f"a{n + 1}", False, None, [f"a{n}"])
        )
    entries = [("DENY", f"r{depth}", "ledger"), ("GRANT", "r30", f"v{depth - 1}")]
    requests = [
        (at(1), at(1), user, [("SELECT", name, "*")])
        for user in ("ann", "bo")
        for name in ("start", "ledger", f"v{depth - 1}")
    ]
    return write_database(
        tmp_path_factory.mktemp("deep"),
        db_principals=USERS + [(f"r{n}", "role") for n in range(depth + 1)],
        object_columns=catalog,
        membership_log=_with_row_ids([(at(0), "ADD", *edge) for edge in edges]),
        policy_log=_with_row_ids(
            [(at(0), op, role, "SELECT", obj, "*") for op, role, obj in entries]
        ),
        access_requests=_with_row_ids(requests),
    )


@pytest.mark.parametrize(
    "name",
    [
        "view_bypass_remediation",
        "authorize_requests",
        "role_edge_impact",
        "fd_decision",
    ],
)
def test_deep_chains_match_reference(spark, deep_dir, name):
    _assert_matches_reference(spark, deep_dir, name)


def _write_role_cycle(data_dir, size: int) -> str:
    """Write a role cycle with one user; the farthest role can read `ledger` from minute 5."""
    edges = [("ann", "r0"), *((f"r{n}", f"r{(n + 1) % size}") for n in range(size))]
    targets = [("SELECT", "ledger", "pay")]
    return write_database(
        data_dir,
        db_principals=USERS + [(f"r{n}", "role") for n in range(size)],
        object_columns=[SENSITIVE_COLUMN],
        membership_log=_with_row_ids(
            [(at(0), "ADD", *edge) for edge in edges]
            + [(at(10), "DROP", "r7", "r8"), (at(20), "ADD", "r7", "r8")]
        ),
        policy_log=[(0, at(5), "GRANT", f"r{size - 1}", "SELECT", "ledger", "*")],
        access_requests=[(n, at(n), at(n), "ann", targets) for n in (4, 5, 10, 20)],
    )


def test_cycle_detection_and_edge_impact_on_large_role_cycle(spark, tmp_path):
    data_dir = _write_role_cycle(tmp_path, 2000)
    roles = [f"r{n}" for n in range(2000)]
    assert_same_rows(
        QUERIES["role_cycles"](spark, data_dir), [(r, "r0", 2000) for r in roles]
    )
    impact = [(member, role, 1, 1, 0) for member, role in zip(roles, roles[1:])]
    assert_same_rows(
        QUERIES["role_edge_impact"](spark, data_dir),
        [*impact, ("r1999", "r0", 0, 0, 0)],
    )


def test_point_in_time_authorization_with_temporarily_broken_role_cycle(
    spark, tmp_path
):
    decisions_df = QUERIES["authorize_requests_at_time"](
        spark, _write_role_cycle(tmp_path, 400)
    )
    expected = [(4, "no_grant"), (5, "allowed"), (10, "no_grant"), (20, "allowed")]
    assert_same_rows(decisions_df.select("request_id", "decision"), expected)


def test_closure_with_skewed_determinant_matches_brute_force(spark):
    rng = random.Random(2)
    names = [f"a{n}" for n in range(40)]
    dependencies = [
        (
            rng.sample(names, rng.randint(0, 2)) + ["key", "year"][: rng.randint(1, 2)],
            name,
        )
        for name in rng.choices([*names, "year"], k=90)
    ] + [([rng.choice(names)], name) for name in rng.choices([*names, "key"], k=10)]
    catalog = [
        (f"rule{n}", "c", "lookup", dependent, False, None, determinant)
        for n, (determinant, dependent) in enumerate(dependencies)
    ]
    facts_by_owner = [
        {
            name: rng.randrange(50)
            for name in rng.choices([*names, *["key", "year"] * 8], k=6)
        }
        for _ in range(30)
    ]
    rows = [
        (n, *fact) for n, facts in enumerate(facts_by_owner) for fact in facts.items()
    ]
    derived_df = Dependencies(table(spark, "object_columns", catalog)).derive(
        make_dataframe(spark, rows, "owner bigint, attribute string, since bigint")
    )
    expected = [
        (n, *fact)
        for n, facts in enumerate(facts_by_owner)
        for fact in earliest_known_times(facts, dependencies).items() - facts.items()
    ]
    assert_same_rows(derived_df.groupBy("owner", "attribute").min("since"), expected)


def test_closure_of_long_chain_with_shared_determinant_attribute(spark):
    catalog = [
        (f"codes{n}", "c", "lookup", f"a{n + 1}", False, None, ["key", f"a{n}"])
        for n in range(34)
    ]
    facts_df = make_dataframe(
        spark, [(1, "key"), (1, "a0"), (2, "a0")], "owner bigint, attribute string"
    )
    derived_df = Dependencies(table(spark, "object_columns", catalog)).derive(facts_df)
    assert_same_rows(derived_df, [(1, f"a{step}", step) for step in range(1, 35)])
