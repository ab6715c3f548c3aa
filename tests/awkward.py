"""Generators for a small random database full of edge cases.

All names and values are synthetic. Low cardinality makes ties, duplicates, cycles
and conflicts common.
"""

from __future__ import annotations

import random
from datetime import timedelta

from tests.support import BASE_TIMESTAMP, money

USERS = [
    "front_desk",
    "svc_reporting",
    "",
    "Ünal",
    "ünal",
    *(f"user{n}" for n in range(9)),
]
ROLES = [
    "all_staff",
    "roster_leads",
    "roster_writers",
    *(f"role{n}" for n in range(11)),
]
TABLES = ["employees", "admin_map", "ledger"]
LOOKUPS = ["rates", "codes", "zones", "bands", "tiers"]
VIEWS = [f"view{n}" for n in range(9)]
OBJECTS = TABLES + LOOKUPS + VIEWS
COLUMNS = ["emp_id", "full_name", "salary", "dept_id", "title", "Title"]
SECRETS = ["pay", "bonus", "rate", "fee", "levy"]
ATTRIBUTES = ["full_name", "a,b", "", "É", *"abcdefg"]
PRIVILEGES = ["SELECT"] * 7 + ["INSERT", "UPDATE", "DELETE", "CREATE VIEW"]
TITLES = [
    "Clerk",
    "Clerk",
    "Clerk",
    "clerk",
    "Clerk ",
    "Chief",
    "",
    "𝔸" * 50,
    "x" * 51,
    None,
]
NAMES = ["Ada", "Ada", " Ada", "", "Ｂo", "𝔸" * 100, "n" * 101, "50000.0000"]
SALARIES = [
    0,
    "-0.5",
    "-1000",
    "-1000.0001",
    "0.0001",
    50000,
    50000,
    "999999999999999.9999",
]
DEPARTMENTS = [1, 1, 1, 1, 2, 2, 3, 4, 5, 6, -7, 99, None]
COMPARTMENTS = ["legal", "Legal", "medical", "", None]


class _RandomDataGenerator(random.Random):
    def moment(self):
        """Pick a timestamp from a small set that includes the queries' exact time boundaries."""
        day = self.choice([0, 1, 2, 30, 31, 89, 90, 90, 91, 120, 150])
        return BASE_TIMESTAMP + timedelta(
            days=day, minutes=self.choice([0, 0, 0, 9, 10, 39, 69, 1439])
        )

    def several(self, values, max_size):
        return (
            None
            if self.random() < 0.1
            else self.choices(values, k=self.randint(0, max_size))
        )

    def salary(self):
        return money(
            self.choice(SALARIES) if self.random() < 0.5 else self.randint(1, 90_000)
        )

    def as_log(self, rows):
        """Assign random IDs unrelated to event time, duplicate some rows and shuffle."""
        log_rows = [
            (row_id, *row)
            for row_id, row in zip(self.sample(range(9999), len(rows)), rows)
        ]
        log_rows += self.choices(log_rows, k=len(rows) // 8)
        return self.sample(log_rows, len(log_rows))


def _generate_personnel_tables(rng: _RandomDataGenerator) -> dict:
    emp_ids = list(range(-5, 75))
    pseudonyms = [f"id-{n}" for n in range(400)] + [None] * 20
    changes = [
        (
            rng.moment(),
            BASE_TIMESTAMP,
            rng.choice([*USERS, "ghost", None]),
            rng.choice(
                ["INSERT", "UPDATE"] * 4
                + ["DELETE", "DELETE", "insert", "SELECT", None]
            ),
            rng.choice([3] * 30 + [200] * 20 + list(range(50, 110)) + [None]),
            rng.choice([*NAMES, None]),
            None if rng.random() < 0.1 else rng.salary(),
            rng.choice(DEPARTMENTS),
            rng.choice(TITLES),
            rng.several([*COLUMNS, None], 4),
        )
        for _ in range(400)
    ]
    cohorts = [{*emp_ids[offset:], *range(300, 311)} for offset in (0, 2, 3)] + [{900}]
    for _ in range(16):
        base_cohort = set(rng.sample([*emp_ids[:30], 900], rng.randint(1, 16)))
        cohorts += [
            base_cohort ^ set(rng.sample(emp_ids[:30], rng.randint(0, 2)))
            for _ in range(4)
        ]
    members = [
        (n, emp_id)
        for n, cohort in enumerate(rng.sample(cohorts, len(cohorts)))
        for emp_id in cohort
    ]
    members += [(n, 0) for n in range(50)]
    return {
        "employees": [
            (
                emp_id,
                rng.choice(NAMES),
                rng.salary(),
                rng.choice(DEPARTMENTS),
                rng.choice(TITLES[: rng.choice([3, 3, 10])]),
                rng.choice([0, 1, 2, 3, None]),
                rng.several(COMPARTMENTS, 3),
            )
            for emp_id in emp_ids
        ]
        + [
            (emp_id, "Twin", money(emp_id % 2), 8 + emp_id % 3, None)
            for emp_id in range(300, 311)
        ],
        "admin_map": [
            (emp_id, rng.choice(pseudonyms), rng.choice(pseudonyms))
            for emp_id in range(3, 85)
        ]
        + [(0, "twice", "twice")],
        "departments": [
            (
                dept_id,
                rng.choice(["Stores", "Stores", "stores", "d" * 51, None]),
                rng.choice(["N", "*", None]),
            )
            for dept_id in [1, 2, 3, 4, 5, -7, 8]
        ],
        "titles": [
            ("Clerk", "A"),
            ("clerk", "B"),
            ("Chief", None),
            ("", "AB"),
            ("x" * 51, "A"),
        ],
        "bonus_map": [
            (dept_id, grade, rng.choice([money(0), money(dept_id), None]))
            for dept_id in [1, 2, 3, 4, 8, 99]
            for grade in rng.sample(["A", "B", "AB"], 2)
        ],
        "employee_changes": rng.as_log(changes),
        "cohort_members": members,
    }


def _generate_catalog(rng: _RandomDataGenerator) -> list[tuple]:
    def generate_source():
        source = (
            rng.choice([*TABLES, *OBJECTS, "gone", None]),
            rng.choice([*COLUMNS, None]),
            rng.choice(["direct"] * 5 + ["aggregate", None]),
        )
        return None if rng.random() < 0.05 else source

    rows = []
    for name in OBJECTS:
        kind = "view" if name in VIEWS else "lookup" if name in LOOKUPS else "table"
        for column in rng.sample(COLUMNS, 5 if name in TABLES else rng.randint(2, 4)):
            sensitive_attributes = SECRETS if kind == "lookup" else SECRETS[:1] * 2
            attribute = rng.choice(
                [*ATTRIBUTES, *sensitive_attributes, "full_name", None]
            )
            has_sources = kind == "view" or rng.random() < 0.1
            has_determinants = rng.random() < (0.9 if kind == "lookup" else 0.1)
            declared_kind = "table" if rng.random() < 0.05 else kind
            is_sensitive = attribute in [*SECRETS, None] and rng.random() < 0.8
            sensitive_flag = True if is_sensitive else rng.choice([False, None])
            sources = (
                [generate_source() for _ in range(rng.randint(0, 3))]
                if has_sources
                else None
            )
            determinants = None
            if has_determinants:
                determinants = rng.choices(
                    [*ATTRIBUTES, None], k=rng.choice([1, 2, 2, 3])
                )
            rows.append(
                (
                    name,
                    column,
                    declared_kind,
                    attribute,
                    sensitive_flag,
                    sources,
                    determinants,
                )
            )
    return rows


def _generate_access_tables(rng: _RandomDataGenerator) -> dict:
    catalog = _generate_catalog(rng)
    columns = [*catalog, *catalog[:5] * 2, ("gone", "title"), ("ledger", "lost")]

    def generate_target(wildcard_rate: float):
        privilege = rng.choice(PRIVILEGES)
        name, column = rng.choice(columns)[:2]
        if privilege == "CREATE VIEW" or rng.random() < wildcard_rate:
            name = "*"
        is_object_level = rng.random() < (0.4 if privilege == "SELECT" else 0.9)
        return privilege, name, "*" if is_object_level else column

    def generate_access():
        fields = [
            None if rng.random() < 0.01 else field for field in generate_target(0.02)
        ]
        return None if rng.random() < 0.01 else tuple(fields)

    def generate_accesses():
        return [generate_access() for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 5]))]

    principals = [*USERS, *ROLES, "ghost"]
    memberships = [
        (rng.choice(principals), rng.choice([*ROLES, *ROLES[:3], "user1", "ghost"]))
        for _ in range(60)
    ] + [("roster_leads", "roster_writers")] * 3
    entries = [
        (rng.choice([*principals, *ROLES]), *generate_target(0.04)) for _ in range(150)
    ]
    entry_ops = (
        ["GRANT"] * 40 + ["DENY"] * 3 + ["REVOKE"] * 5 + ["DROP_OBJECT", "grant"]
    )
    denied_entries = [
        (rng.choice(ROLES), "SELECT", *rng.choice(catalog[:15])[:2]) for _ in range(16)
    ]
    return {
        "db_principals": [
            (
                name,
                "user",
                rng.choice([0, 1, 2, 3, 3, None]),
                rng.several(COMPARTMENTS, 6),
            )
            for name in USERS
        ]
        + [(name, "role") for name in ROLES],
        "object_columns": catalog,
        "membership_log": rng.as_log(
            [
                (
                    rng.moment(),
                    rng.choice(["ADD"] * 6 + ["DROP", "DROP", "add"]),
                    *rng.choice(memberships),
                )
                for _ in range(160)
            ]
        ),
        "policy_log": rng.as_log(
            [
                (rng.moment(), rng.choice(entry_ops), *rng.choice(entries))
                for _ in range(300)
            ]
            + [(rng.moment(), "DENY", *entry) for entry in denied_entries]
        ),
        "access_requests": rng.as_log(
            [
                (
                    rng.moment(),
                    BASE_TIMESTAMP,
                    rng.choice(
                        [*USERS, *["svc_reporting"] * 8, "role1", "ghost", None]
                    ),
                    None if rng.random() < 0.02 else generate_accesses(),
                    rng.choice([0, 1, 7, -3, 2**63 - 1, None]),
                    None,
                    rng.choice([True, False, None]),
                )
                for _ in range(900)
            ]
        ),
    }


def _generate_customer_tables(rng: _RandomDataGenerator) -> dict:
    balances = [
        None,
        float("nan"),
        float("inf"),
        1e14,
        -1e300,
        0.00005,
        -0.00015,
        2.00025,
        -7.5,
        1e13,
    ]
    return {
        "nation": [(0, "North"), (1, "South"), (2, "South")],
        "customer": [
            (
                customer_id,
                rng.choice([0, 1, 2, 9, None]),
                rng.choice(balances),
                rng.choice(["A", "a", None]),
            )
            for customer_id in range(120)
        ],
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = _RandomDataGenerator(seed)
    tables = {
        **_generate_personnel_tables(rng),
        **_generate_access_tables(rng),
        **_generate_customer_tables(rng),
    }
    tables["object_columns"] += [
        ("v_staff_names", "full_name", "view", "full_name"),
        (
            "v_anon_pay",
            "salary",
            "view",
            "pay",
            True,
            [("v_staff_names", "full_name", "direct")],
        ),
        ("v_dept_pay", "avg_salary", "view"),
        (
            "v_report",
            "total",
            "view",
            None,
            None,
            [("v_anon_pay", "salary", "aggregate")],
        ),
    ]
    grants = [
        ("front_desk", "v_staff_names"),
        ("role1", "v_anon_pay"),
        ("all_staff", "v_dept_pay"),
    ]
    tables["policy_log"] += [
        (-n, BASE_TIMESTAMP, "GRANT", principal, "SELECT", view, "*")
        for n, (principal, view) in enumerate(grants, 1)
    ]
    return tables
