"""Three small synthetic databases with expected results computed by hand, independently of SQL."""

from __future__ import annotations
from datetime import date

import pytest

from reticent.registry import QUERIES
from tests.support import at, money, write_database

_DAY = date(2025, 1, 1)

_EMPLOYEES = [
    (1, "Ada", money(100), 1, "Clerk", 0, None),
    (2, "Ben", money(100), 1, "Clerk", 1, ["legal"]),
    (3, "Cas", money(200), 1, "Clerk", 2, []),
    (4, "Dee", money(900), 1, "Chief", None, None),
    (5, "Eli", money(300), 2, "Clerk", 1, ["legal", "medical"]),
    (6, "Fay", money(1500), 2, "Intern", 0, [None]),
    (7, "Gus", money(400), 9, "Clerk", 3, None),
    (8, "Abe", money(-50), None, None, 0, None),
]
_CHANGES = [
    ("INSERT", 10, "Ivy", money(700), 1, "Clerk"),
    ("INSERT", 1, None, money(5)),
    ("INSERT", None, "x" * 101, money(1)),
    ("UPDATE", 2, None, money(1500), 3, None, ["salary"]),
    ("UPDATE", 5, None, None, 3, None, ["dept_id", "title"]),
    ("UPDATE", 3, None, None, None, "Chief", ["full_name", "title"]),
    ("DELETE", 7),
    ("UPDATE", 6, None, money(400), None, None, ["salary"]),
]
_COHORTS = {
    1: [1, 2, 3, 4, 5],
    2: [1, 2, 3, 4, 4],
    3: [1, 99],
    4: [1, 2, 3, 4, 5, 6],
    5: [99],
}
_PERSONNEL_INPUTS = {
    "employees": _EMPLOYEES,
    "departments": [(1, "Sales", "N"), (2, "Sales", "S"), (3, "Labs", None)],
    "titles": [("Clerk", "A"), ("Chief", "B"), ("Intern", None)],
    "bonus_map": [
        (1, "A", money(10)),
        (2, "A", money(20)),
        (1, "B", None),
        (9, "A", money(90)),
    ],
    "admin_map": [(1, "n1", "s3"), (2, "n2", "s2"), (3, "n3", "s1"), (4, "X", "X")]
    + [(5, "X", "Y"), (6, None, "s6"), (20, "n20", "s20")],
    "employee_changes": [
        (n, at(n), at(n), "hr", *row) for n, row in enumerate(_CHANGES)
    ]
    * 2,
    "cohort_members": [
        (cohort, key) for cohort, keys in _COHORTS.items() for key in keys
    ],
    "db_principals": [("svc_reporting", "user", 1, ["legal"]), ("front_desk", "user")],
    "nation": [(0, "North")],
    "customer": [
        (n, 0, x, "A") for n, x in enumerate([1.00005, 2.0, -4.0, None, float("nan")])
    ]
    + [(9, 9, 1.0, "A")],
}

_EDGES = [
    ("ann", "all_staff", "user"),
    ("bo", "roster_leads", "user"),
    ("roster_leads", "roster_writers", "role"),
    ("roster_leads", "all_staff", "role"),
    ("temps", "all_staff", "role"),
]
_READ_GRANTS = [
    ("all_staff", "employees", "*"),
    ("all_staff", "v_pay", "*"),
    ("ann", "v_pay", "salary"),
    ("ann", "v_staff_names", "*"),
    ("ann", "admin_map", "emp_id"),
    ("bo", "v_total", "*"),
    ("bo", "admin_map", "*"),
    ("bo", "gone", "*"),
    ("front_desk", "v_staff_names", "full_name"),
    ("front_desk", "employees", "*"),
    ("ghost", "employees", "*"),
]
_PAY = ("v_pay", "salary")
_SALARY = ("employees", "salary")
_NAME_COLUMN = ("employees", "full_name")
_ACCESS_INPUTS = {
    "employees": _EMPLOYEES[:2],
    "db_principals": [(name, "user") for name in ("ann", "bo", "front_desk")]
    + [
        (name, "role")
        for name in ("all_staff", "roster_leads", "roster_writers", "temps")
    ],
    "membership_log": [
        *((n, at(0), "ADD", *edge[:2]) for n, edge in enumerate(_EDGES)),
        (5, at(10), "ADD", "ann", "roster_writers"),
        (6, at(20), "DROP", "ann", "roster_writers"),
        (7, at(0), "ADD", "ghost", "all_staff"),
        (8, at(0), "ADD", "ann", "bo"),
    ],
    "object_columns": [
        (*_NAME_COLUMN, "table", "full_name"),
        (*_SALARY, "table", "salary", True),
        ("admin_map", "emp_id", "table", "emp_id"),
        ("admin_map", "name_public_id", "table"),
        ("v_staff_names", "emp_id", "view", "emp_id"),
        (
            "v_staff_names",
            "full_name",
            "view",
            "full_name",
            False,
            [(*_NAME_COLUMN, "direct")],
        ),
        ("v_pay", "emp_id", "view", "emp_id"),
        (*_PAY, "view", "salary", True, [(*_SALARY, "direct")]),
        ("v_total", "total", "view", None, None, [(*_PAY, "aggregate")]),
    ],
    "policy_log": [
        *(
            (n, at(0), "GRANT", grantee, "SELECT", *target)
            for n, (grantee, *target) in enumerate(_READ_GRANTS)
        ),
        (20, at(0), "GRANT", "roster_writers", "INSERT", "employees", "*"),
        (21, at(15), "DENY", "all_staff", "SELECT", *_SALARY),
        (22, at(0), "DENY", "ann", "SELECT", "employees", "Salary"),
    ],
    "access_requests": [
        (1, at(14), at(14), "ann", [("SELECT", "v_pay", "*")], 1),
        (2, at(15), at(15), "ann", [("SELECT", *_PAY)], 2),
        (3, at(16), at(16), "bo", [("SELECT", *_PAY), ("SELECT", *_SALARY)], 3),
        (4, at(17), at(17), "bo", [("INSERT", "employees", "*")], None),
        (5, at(18), at(18), "front_desk", [("SELECT", "v_pay", "emp_id")], 5),
    ],
}
_EXPECTED_ACCESS = {
    "membership_state": [(*edge, n, at(0)) for n, edge in enumerate(_EDGES)],
    "membership_history": [(*edge[:2], at(0), None) for edge in _EDGES]
    + [("ann", "roster_writers", at(10), at(20))],
    "role_closure": [(*edge[:2], 1) for edge in _EDGES]
    + [("bo", "roster_writers", 2), ("bo", "all_staff", 2)],
    "equivalent_roles": [
        ("all_staff", "all_staff", 2, 4),
        ("temps", "all_staff", 2, 4),
    ],
    "unused_privileges": [
        (user, "SELECT", name, column_count)
        for user, column_counts in {
            "ann": {"employees": 1, "v_staff_names": 2, "admin_map": 1},
            "bo": {"employees": 1, "v_pay": 2, "v_total": 1, "admin_map": 2},
            "front_desk": {"v_staff_names": 1, "employees": 2},
        }.items()
        for name, column_count in column_counts.items()
    ],
    "privilege_origins": [
        ("ann", *_SALARY, "DENY", "all_staff", 1, 1),
        ("ann", *_PAY, "ALLOW", "ann", 0, 2),
        ("bo", *_SALARY, "DENY", "all_staff", 2, 1),
        ("bo", *_PAY, "ALLOW", "all_staff", 2, 1),
        ("front_desk", *_SALARY, "ALLOW", "front_desk", 0, 1),
    ],
    "grant_deny_conflicts": [("all_staff", "all_staff", "SELECT", "employees", 2, 1)],
    "redundant_grants": [("ann", "SELECT", *_PAY, 1, "all_staff")],
    "dangling_policy_entries": [
        ("ghost", "SELECT", "employees", "*", "GRANT", "unknown_principal"),
        ("bo", "SELECT", "gone", "*", "GRANT", "unknown_object"),
        ("ann", "SELECT", "employees", "Salary", "DENY", "unknown_column"),
    ],
    "sensitive_access_periods": [
        *((user, *_SALARY, at(0), at(15)) for user in ("ann", "bo")),
        *((user, *_PAY, at(0), None) for user in ("ann", "bo")),
        ("front_desk", *_SALARY, at(0), None),
    ],
    "governed_view_read": [("Ada", None), ("Ben", None)],
    "view_lineage_closure": [
        ("v_staff_names", "full_name", *_NAME_COLUMN, 1, True),
        (*_PAY, *_SALARY, 1, True),
        ("v_total", "total", *_PAY, 1, False),
        ("v_total", "total", *_SALARY, 2, False),
    ],
    "view_bypass_audit": [
        *((user, *_PAY, *_SALARY, True) for user in ("ann", "bo")),
        ("bo", "v_total", "total", *_SALARY, False),
    ],
    "view_bypass_reads": [(2, *_SALARY, "ann", at(15), "v_pay")],
    "view_bypass_remediation": [("all_staff", "v_pay", "*", 2), ("ann", *_PAY, 1)],
    "sensitive_column_readers": [(*_SALARY, 1, 2, 2, 2)],
    "secure_view_columns": [
        (role, "v_pay", "emp_id", "salary")
        for role in ("all_staff", "roster_leads", "temps")
    ],
    "linkable_view_pairs": [("v_staff_names", "v_pay", "emp_id", 1)],
    "pseudonym_map_readers": [("bo", "emp_id,name_public_id", 2)],
    "role_hierarchy_change": [
        ("ann", "user", False, False, False, False),
        ("bo", "user", False, True, False, False),
        ("front_desk", "user", True, False, True, False),
        ("all_staff", "role", False, False, False, False),
        ("temps", "role", False, False, False, False),
        ("roster_leads", "role", False, True, False, False),
        ("roster_writers", "role", False, True, False, True),
    ],
    "guarded_usage_statistics": [
        ("v_pay", _DAY, 2.75, 3),
        ("employees", _DAY, None, None),
    ],
}

_INFERENCE_GRANTS = [
    ("ann", "*"),
    ("bo", "staff"),
    ("bo", "rates"),
    ("cy", "v_posts"),
    ("cy", "titles"),
]
_INFERENCE_INPUTS = {
    "db_principals": [("ann", "user"), ("bo", "user")],
    "object_columns": [
        *(("staff", column, "table", column) for column in ("title", "dept")),
        *(("v_posts", column, "view", column) for column in ("title", "dept")),
        ("titles", "grade", "lookup", "grade", False, None, ["title"]),
        ("rates", "bonus", "lookup", "bonus", True, None, ["dept", "grade"]),
    ],
    "policy_log": [
        (n, at(0), "GRANT", grantee, "SELECT", obj, "*")
        for n, (grantee, obj) in enumerate(_INFERENCE_GRANTS)
    ],
    "access_requests": [
        (1, at(1), at(1), "ann", [("SELECT", "staff", "title")]),
        (2, at(2), at(2), "ann", [("SELECT", "staff", "dept")]),
        (3, at(3), at(3), "bo", [("SELECT", "staff", "*")]),
        (
            4,
            at(4),
            at(4),
            "bo",
            [("SELECT", "staff", "*"), ("SELECT", "rates", "bonus")],
        ),
        (5, at(5), at(5), None, []),
    ],
}
_EXPECTED_INFERENCE = {
    "fd_closure": [
        (1, "title", "grade,title", 1),
        (2, "dept", "dept", 0),
        (3, "dept,title", "bonus,dept,grade,title", 2),
        (4, "bonus,dept,title", "bonus,dept,grade,title", 1),
        (5, "", "", 0),
    ],
    "fd_decision": [(n, "accept", "", "") for n in (1, 2, 5)]
    + [(3, "reject", "", "bonus"), (4, "reject", "bonus", "")],
    "fd_repair": [
        *(("dept,title", "attribute", name, 1) for name in ("dept", "title")),
        *(("dept,title", "object", name, 1) for name in ("titles", "rates")),
        ("bonus,dept,title", "none", "", 1),
    ],
    "cumulative_inference": [("ann", "bonus", 2, at(2), 2)],
    "user_inference_exposure": [("ann", "bonus", 2)],
    "dependency_inference_control": [
        ("cy", "v_posts", "*", "view"),
        ("cy", "titles", "*", "link"),
    ],
}

# Total row counts for long reports where only some of the rows were computed by hand.
_EXPECTED_ROW_COUNTS = {"quasi_identifier_risk": 31, "fd_discovery": 80}


def test_valid_pseudonym_map_passes_join_and_unlinkability_audits(spark, tmp_path):
    data_dir = write_database(
        tmp_path, employees=_EMPLOYEES, admin_map=_PERSONNEL_INPUTS["admin_map"][:3]
    )
    assert QUERIES["pseudonym_join_audit"](spark, data_dir).isEmpty()
    assert (
        QUERIES["unlinkability_check"](spark, data_dir).filter("is_linkable").isEmpty()
    )


def test_undefined_view_error_lists_defined_views(spark, empty_dir):
    with pytest.raises(
        LookupError, match="sales.v_summary has no definition.*v_staff_names"
    ):
        QUERIES["governed_view_read"](spark, empty_dir, view="sales.v_summary")
