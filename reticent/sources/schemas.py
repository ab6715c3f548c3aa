"""Schemas and constraints for all input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from reticent.functions.money import MONEY


@dataclass(frozen=True)
class TableSchema:
    """Column types, primary key, other required columns, and maximum lengths in code points."""

    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)


TABLES = {
    "employees": TableSchema(
        {
            "emp_id": "bigint",
            "full_name": "string",
            "salary": MONEY,
            "dept_id": "bigint",
            "title": "string",
            "label_level": "int",
            "label_compartments": "array<string>",
        },
        key=("emp_id",),
        required=("full_name", "salary"),
        max_length={"full_name": 100, "title": 50},
    ),
    "admin_map": TableSchema(
        {"emp_id": "bigint", "name_public_id": "string", "salary_public_id": "string"},
        key=("emp_id",),
    ),
    "departments": TableSchema(
        {"dept_id": "bigint", "dept_name": "string", "division": "string"},
        key=("dept_id",),
        max_length={"dept_name": 50},
    ),
    "titles": TableSchema(
        {"title_name": "string", "grade": "string"},
        key=("title_name",),
        max_length={"title_name": 50, "grade": 1},
    ),
    "bonus_map": TableSchema(
        {"dept_id": "bigint", "grade": "string", "bonus": MONEY},
        key=("dept_id", "grade"),
        max_length={"grade": 1},
    ),
    "employee_changes": TableSchema(
        {
            "change_id": "bigint",
            "ts": "timestamp",
            "logged_at": "timestamp",
            "principal": "string",
            "op": "string",
            "emp_id": "bigint",
            "full_name": "string",
            "salary": MONEY,
            "dept_id": "bigint",
            "title": "string",
            "set_columns": "array<string>",
        }
    ),
    "cohort_members": TableSchema({"cohort_id": "bigint", "emp_id": "bigint"}),
    "db_principals": TableSchema(
        {
            "principal": "string",
            "kind": "string",
            "clearance": "int",
            "compartments": "array<string>",
        },
        key=("principal",),
    ),
    "membership_log": TableSchema(
        {
            "seq": "bigint",
            "ts": "timestamp",
            "op": "string",
            "member_name": "string",
            "role_name": "string",
        }
    ),
    "policy_log": TableSchema(
        {
            "seq": "bigint",
            "ts": "timestamp",
            "op": "string",
            "principal": "string",
            "privilege": "string",
            "object_name": "string",
            "column_name": "string",
        }
    ),
    "object_columns": TableSchema(
        {
            "object_name": "string",
            "column_name": "string",
            "object_kind": "string",
            "attribute_name": "string",
            "is_sensitive": "boolean",
            "sources": "array<struct<source_object:string,source_column:string,kind:string>>",
            "determined_by": "array<string>",
        },
        key=("object_name", "column_name"),
    ),
    "access_requests": TableSchema(
        {
            "request_id": "bigint",
            "ts": "timestamp",
            "logged_at": "timestamp",
            "principal": "string",
            "touches": "array<struct<privilege:string,object_name:string,column_name:string>>",
            "est_rows": "bigint",
            "reason": "string",
            "flagged": "boolean",
        }
    ),
    "customer": TableSchema(
        {
            "c_custkey": "bigint",
            "c_nationkey": "bigint",
            "c_acctbal": "double",
            "c_mktsegment": "string",
        },
        key=("c_custkey",),
    ),
    "nation": TableSchema(
        {"n_nationkey": "bigint", "n_name": "string"}, key=("n_nationkey",)
    ),
}

PERSONNEL_TABLES = ("employees", "admin_map", "departments", "titles", "bonus_map")
POLICY_TABLES = ("db_principals", "membership_log", "policy_log", "object_columns")
