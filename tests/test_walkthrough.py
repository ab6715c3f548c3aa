"""Walkthrough tests on a twelve-employee dataset with hand-calculated expected results.

All people are fictional. Log timestamps are given as minute offsets.
"""

from __future__ import annotations

import pytest

from reticent.access.audit_log import AuditLog
from reticent.access.audits import changed_privileges
from reticent.access.history import PolicyHistory
from reticent.access.policy import Policy
from reticent.access.requests import authorize_at_request_time
from reticent.access.views import find_bypasses, trace_lineage
from reticent.aggregates.attacks import run_tracker_attack
from reticent.aggregates.guards import guarded_averages
from reticent.anonymity.classes import small_equivalence_classes
from reticent.dependencies.closure import Dependencies
from reticent.dependencies.inference import RequestInference
from reticent.dependencies.profiling import derivable_bonuses
from reticent.linkage.attacks import profile_join_keys, join_on_unique_keys
from reticent.linkage.pseudonyms import build_random_map
from reticent.linkage.releases import pseudonymized_releases, split_releases
from reticent.operators.execution import checkpoint
from reticent.personnel.lookups import compute_bonuses, get_job_positions
from tests.support import assert_same_rows, at, money, collect_rows, table

STAFF = [
    (1, "Orla", 120_000, 10, "Manager"),
    (2, "Bram", 110_000, 20, "Developer"),
    (3, "Ines", 100_000, 30, "Analyst"),
    (4, "Teo", 90_000, 10, "Analyst"),
    (5, "Wren", 80_000, 20, "Developer"),
    (6, "Juno", 70_000, 30, "Manager"),
    (7, "Kit", 65_000, 10, "Analyst"),
    (8, "Lumi", 72_000, 20, "Developer"),
    (9, "Noor", 60_000, 20, "Developer"),
    (10, "Pax", 90_000, 20, "Developer"),
    (11, "Remy", 75_000, 20, "Developer"),
    (12, "Sol", 85_000, 20, "Developer"),
]
CATALOG = [
    ("employees", "emp_id", "table", "emp"),
    ("employees", "full_name", "table", "full_name"),
    ("employees", "salary", "table", "salary", True),
    ("employees", "dept_id", "table", "dept", False, None, ["emp"]),
    ("employees", "title", "table", "title"),
    ("admin_map", "emp_id", "table", "emp"),
    ("departments", "dept_name", "lookup", "dept"),
    ("titles", "grade", "lookup", "grade", False, None, ["title"]),
    ("bonus_map", "bonus", "lookup", "bonus", True, None, ["dept", "grade"]),
    (
        "payroll",
        "full_name",
        "view",
        "full_name",
        False,
        [("employees", "full_name", "direct")],
    ),
    ("payroll", "salary", "view", "salary", True, [("employees", "salary", "direct")]),
]
USERS = ["clerk", "chief", "reader", "writer", "lead"]
ROLES = ["everyone", "admins", "readers", "writers", "leads"]
MEMBERSHIPS = [
    (1, "ADD", "clerk", "everyone"),
    (1, "ADD", "chief", "admins"),
    (1, "ADD", "reader", "readers"),
    (1, "ADD", "writer", "writers"),
    (1, "ADD", "leads", "readers"),
    (1, "ADD", "leads", "writers"),
    (1, "ADD", "lead", "leads"),
    (30, "DROP", "leads", "writers"),
]
POLICY_ENTRIES = [
    (1, "GRANT", "everyone", "SELECT", "employees", "*"),
    (1, "DENY", "everyone", "SELECT", "employees", "salary"),
    (1, "GRANT", "admins", "SELECT", "employees", "*"),
    (1, "GRANT", "readers", "SELECT", "employees", "*"),
    (1, "GRANT", "writers", "INSERT", "employees", "*"),
    (10, "GRANT", "everyone", "SELECT", "payroll", "*"),
    (20, "REVOKE", "everyone", "SELECT", "payroll", "*"),
    (40, "DENY", "everyone", "SELECT", "admin_map", "*"),
    (40, "DENY", "everyone", "CREATE VIEW", "*", "*"),
    (50, "GRANT", "everyone", "SELECT", "titles", "*"),
    (50, "GRANT", "everyone", "SELECT", "bonus_map", "*"),
    (60, "DROP_OBJECT", "*", "*", "titles", "*"),
]
INSERT = ("INSERT", "employees", "*")


def read(object_name: str, column: str = "*") -> tuple[str, str, str]:
    return "SELECT", object_name, column


def create_employees_df(spark, n_employees: int = 12):
    rows = [
        (emp_id, name, money(salary), *job)
        for emp_id, name, salary, *job in STAFF[:n_employees]
    ]
    return table(spark, "employees", rows)


@pytest.fixture(scope="module")
def policy(spark):
    def create_log_df(name, rows):
        return table(
            spark,
            name,
            [(seq, at(minute), *row) for seq, (minute, *row) in enumerate(rows)],
        )

    principals = [(name, "user") for name in USERS] + [(name, "role") for name in ROLES]
    return Policy.of(
        table(spark, "db_principals", principals),
        create_log_df("membership_log", MEMBERSHIPS),
        create_log_df("policy_log", POLICY_ENTRIES),
        table(spark, "object_columns", CATALOG),
    )


def test_authorization_uses_policy_as_of_request_time(spark, policy):
    cases = [
        (0, "chief", [read("employees")], "no_grant"),
        (1, "chief", [read("employees")], "allowed"),
        (
            5,
            "clerk",
            [read("employees", "emp_id"), read("employees", "full_name")],
            "allowed",
        ),
        (5, "clerk", [read("employees", "salary")], "denied"),
        (5, "clerk", [read("employees")], "denied"),
        (15, "clerk", [read("payroll")], "allowed"),
        (20, "clerk", [read("payroll")], "no_grant"),
        (25, "reader", [read("employees")], "allowed"),
        (25, "reader", [INSERT], "no_grant"),
        (25, "writer", [INSERT], "allowed"),
        (25, "writer", [read("employees")], "no_grant"),
        (25, "lead", [read("employees"), INSERT], "allowed"),
        (30, "lead", [read("employees")], "allowed"),
        (30, "lead", [INSERT], "no_grant"),
        (45, "clerk", [read("admin_map")], "denied"),
        (45, "clerk", [("CREATE VIEW", "*", "*")], "denied"),
        (55, "clerk", [read("titles"), read("bonus_map")], "allowed"),
        (
            55,
            "clerk",
            [read("titles"), read("bonus_map"), read("departments")],
            "no_grant",
        ),
        (60, "clerk", [read("titles")], "no_grant"),
    ]
    rows = [
        (n, at(minute), None, user, targets)
        for n, (minute, user, targets, _) in enumerate(cases)
    ]
    log = AuditLog.of(table(spark, "access_requests", rows))
    decisions_df = authorize_at_request_time(log, PolicyHistory(policy))
    assert_same_rows(
        decisions_df.select("request_id", "decision"),
        enumerate(case[-1] for case in cases),
    )


def test_view_bypasses_deny_until_its_grant_is_revoked(policy):
    lineage = trace_lineage(policy.catalog)
    assert collect_rows(find_bypasses(policy.at(at(15)), lineage)) == [
        ("clerk", "payroll", "salary", "employees", "salary", True)
    ]
    assert find_bypasses(policy.at(at(20)), lineage).isEmpty()


def test_composite_role_privilege_loss_propagates_to_members(policy):
    policy_before = policy.at(at(25))
    assert_same_rows(
        policy_before.hierarchy.holdings()
        .filter("principal = 'lead'")
        .drop("principal"),
        [("lead", 0), ("leads", 1), ("readers", 2), ("writers", 2)],
    )
    assert_same_rows(
        changed_privileges(policy.at(at(30)), since=at(25)),
        [(name, *INSERT, "lost", "NONE") for name in ("lead", "leads")],
    )


def test_releases_are_linkable_by_emp_id_but_not_by_pseudonym(spark):
    employees = create_employees_df(spark, 8)
    raw_releases = split_releases(employees)
    assert_same_rows(
        join_on_unique_keys(
            raw_releases["names"], raw_releases["salaries"], ["emp_id"]
        ),
        [(emp_id, name, money(salary)) for emp_id, name, salary, *_ in STAFF[:8]],
    )
    pseudonymized = pseudonymized_releases(
        employees, checkpoint(build_random_map(create_employees_df(spark, 6)))
    )
    assert pseudonymized["names"].count() == pseudonymized["salaries"].count() == 6
    matches = profile_join_keys(pseudonymized["names"], pseudonymized["salaries"])
    assert collect_rows(matches.select("matching_pairs")) == [(0,)] * 4


def test_department_and_title_determine_the_bonus(spark, policy):
    reads = [read("employees", "dept_id"), read("employees", "title")]
    rows = [
        (1, at(0), None, "clerk", reads),
        (2, at(0), None, "clerk", [*reads, read("admin_map")]),
    ]
    log = AuditLog.of(table(spark, "access_requests", rows))
    inference = RequestInference(log, Dependencies(policy.catalog))
    assert_same_rows(
        inference.verdicts().select("closure", "decision", "inferred_sensitive"),
        [
            ("bonus,dept,grade,title", "reject", "bonus"),
            ("bonus,dept,emp,grade,title", "reject", "bonus"),
        ],
    )
    # Removing dept does not fix a request that includes the employee key, which determines dept.
    assert_same_rows(
        inference.repairs().select("attributes", "removed"),
        [
            ("dept,title", removed)
            for removed in ("dept", "title", "titles", "bonus_map")
        ]
        + [("dept,emp,title", removed) for removed in ("title", "titles", "bonus_map")],
    )


def test_confidential_bonuses_are_derivable_from_lookup_tables(spark):
    employees = create_employees_df(spark, 8)
    departments = table(spark, "departments", [(10, "Sales"), (20, "IT"), (30, "HR")])
    titles = table(
        spark, "titles", [("Manager", "A"), ("Developer", "B"), ("Analyst", "C")]
    )
    bonus_rows = [
        (10, "A", money(5000)),
        (20, "B", money(4000)),
        (30, "C", money(2000)),
    ]
    bonus_map = table(spark, "bonus_map", bonus_rows)
    expected = [(1, 5000), (2, 4000), (3, 2000), (5, 4000), (8, 4000)]
    derived = derivable_bonuses(
        get_job_positions(employees, departments), departments, titles, bonus_map
    )
    assert_same_rows(compute_bonuses(employees, titles, bonus_map), expected)
    assert_same_rows(derived.select("emp_id", "bonus"), expected)


def test_groups_smaller_than_three_are_suppressed(spark):
    assert_same_rows(
        guarded_averages(create_employees_df(spark), ["dept_id"], "salary"),
        [(10, money("91666.6666"), 3), (20, money("81714.2857"), 7), (30, None, None)],
    )
    assert_same_rows(
        small_equivalence_classes(create_employees_df(spark), ["dept_id", "title"], 3),
        [
            (10, "Manager", 1),
            (10, "Analyst", 2),
            (30, "Manager", 1),
            (30, "Analyst", 1),
        ],
    )


def test_tracker_attack_recovers_suppressed_salary(spark):
    recovered = run_tracker_attack(
        create_employees_df(spark), ["emp_id"], "salary", "emp_id <= 6"
    )
    assert collect_rows(recovered.filter("emp_id = 9")) == [
        (9, True, 630_000, 447_000, 60_000)
    ]
