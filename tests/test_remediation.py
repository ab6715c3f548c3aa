"""Test the remediation jobs on a small synthetic policy against hand-computed results."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reticent.plans import remediation
from reticent.sources.store import Store
from tests.support import (
    assert_same_rows,
    at,
    run_reference_query,
    money,
    collect_rows,
    run_sql,
    read_stored_rows,
    write_database,
)


def _make_view_column_entry(
    view: str, column: str, source: str = "employees", kind: str = "direct"
) -> tuple:
    return view, column, "view", column, column == "salary", [(source, column, kind)]


_CATALOG = [
    *(
        ("employees", c, "table", c, c == "salary")
        for c in ("emp_id", "full_name", "salary")
    ),
    ("admin_map", "emp_id", "table", "emp_id"),
    ("rates", "bonus", "lookup", "bonus", True, None, ["dept", "grade"]),
    ("rates", "fee", "lookup", "fee", True, None, ["dept", "site"]),
    *(
        _make_view_column_entry("v_staff_names", column)
        for column in ("emp_id", "full_name")
    ),
    *(
        _make_view_column_entry("v_staff_pay", column)
        for column in ("emp_id", "salary")
    ),
    _make_view_column_entry("v_totals", "salary", "v_staff_pay", "aggregate"),
    _make_view_column_entry("v_anon_names", "full_name", "v_staff_names"),
    _make_view_column_entry("v_anon_pay", "salary"),
    _make_view_column_entry("v_dept_pay", "salary", kind="aggregate"),
    *(
        _make_view_column_entry("v_full", column)
        for column in ("emp_id", "full_name", "salary")
    ),
    _make_view_column_entry("v_only_pay", "salary"),
    *(
        _make_view_column_entry("v_posts", column)
        for column in ("dept", "grade", "room", "site")
    ),
]
_POLICY_ENTRIES = [
    ("GRANT", "all_staff", "SELECT", "v_staff_names", "*"),
    ("GRANT", "bo", "SELECT", "v_staff_pay", "*"),
    ("GRANT", "all_staff", "SELECT", "v_dept_pay", "*"),
    ("DENY", "ann", "SELECT", "v_anon_names", "*"),
    ("GRANT", "cy", "SELECT", "v_anon_names", "full_name"),
    ("DENY", "ann", "SELECT", "employees", "salary"),
    ("GRANT", "all_staff", "SELECT", "v_full", "*"),
    ("DENY", "bo", "SELECT", "v_full", "emp_id"),
    ("GRANT", "cy", "SELECT", "v_full", "salary"),
    ("GRANT", "ann", "SELECT", "v_only_pay", "*"),
    ("GRANT", "bo", "SELECT", "v_posts", "*"),
    ("GRANT", "cy", "SELECT", "v_posts", "grade"),
    ("GRANT", "bo", "SELECT", "rates", "*"),
    ("GRANT", "cy", "SELECT", "safe.v_posts", "*"),
    ("GRANT", "bo", "SELECT", "admin_map", "*"),
    ("GRANT", "cy", "SELECT", "admin_map", "*"),
    ("GRANT", "ann", "CREATE VIEW", "*", "*"),
    ("GRANT", "roster_writers", "INSERT", "employees", "*"),
]
_MEMBERSHIP_EDGES = [("ann", "all_staff"), ("bo", "all_staff"), ("bo", "roster_leads")]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Ann and Bo are staff and Cy is not. Ann is denied salary access, and Bo is a roster lead."""
    edges = [*_MEMBERSHIP_EDGES, ("roster_leads", "roster_writers")]
    return write_database(
        tmp_path_factory.mktemp("leaky"),
        employees=[(n, f"name {n}", money(n), 1) for n in (1, 2, 3)],
        db_principals=[(name, "user") for name in ("ann", "bo", "cy")]
        + [(name, "role") for name in ("all_staff", "roster_leads", "roster_writers")],
        membership_log=[(n, at(n), "ADD", *edge) for n, edge in enumerate(edges)],
        policy_log=[(n, at(n), *entry) for n, entry in enumerate(_POLICY_ENTRIES)] * 2,
        object_columns=_CATALOG,
        access_requests=[
            (
                1,
                at(0),
                at(0),
                "ann",
                [("SELECT", "v_full", "emp_id"), ("CREATE VIEW", "*", "*")],
            ),
            (2, at(0), at(0), "roster_leads", [("INSERT", "employees", "*")]),
            (
                3,
                at(0),
                at(0),
                "bo",
                [("SELECT", "rates", "*"), ("SELECT", "v_full", "emp_id")],
            ),
            (
                4,
                at(0),
                at(0),
                "bo",
                [("SELECT", "v_posts", "*"), ("SELECT", "admin_map", "*")],
            ),
        ],
    )


def _copy_database_with_outputs(data_dir: str, store: Store, target_dir: Path) -> str:
    """Copy the database, replacing its logs and catalog with any that a job wrote to `store`."""
    shutil.copytree(data_dir, target_dir, copy_function=shutil.copyfile)
    for name in filter(
        store.exists, ("policy_log", "membership_log", "object_columns")
    ):
        pq.write_table(
            pq.read_table(store.location(name)), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def _assert_append_only(data_dir: str, store: Store, log_name: str) -> None:
    old_rows = collect_rows(run_sql(data_dir, f"FROM {log_name}"))
    new_rows = read_stored_rows(store, log_name)
    added_rows = set(new_rows) - set(old_rows)
    assert len(new_rows) - len(old_rows) == len({row[0] for row in added_rows}) > 0
    for col_index in (0, 1):
        assert min(row[col_index] for row in added_rows) > max(
            row[col_index] for row in old_rows
        )


def test_keyed_views_are_replaced_by_anonymized_releases(spark, data_dir, tmp_path):
    assert_same_rows(
        remediation.replace_keyed_releases(spark, data_dir, tmp_path),
        [
            ("v_staff_names", "withdrawn", 1, 0, 2, 0),
            ("v_staff_pay", "withdrawn", 1, 0, 1, 0),
            ("v_totals", "withdrawn", 0, 0, 0, 0),
            ("v_anon_names", "published", 2, 1, 1, 2),
            ("v_anon_pay", "published", 0, 1, 0, 2),
            ("v_dept_pay", "published", 1, 1, 2, 2),
        ],
    )
    store = Store(spark, tmp_path)
    _assert_append_only(data_dir, store, "policy_log")
    assert (
        store.read("policy_log").filter("object_name = 'v_dept_pay'").distinct().count()
        == 1
    )
    pseudonyms = {
        row[0]: row[2] for row in read_stored_rows(store, "restricted/admin_map")
    }
    assert read_stored_rows(store, "public/v_anon_pay") == sorted(
        (pseudonyms[n], n) for n in (1, 2, 3)
    )
    assert read_stored_rows(store, "public/v_dept_pay") == [(1, 2, 3)]


def test_leaking_views_are_replaced_by_secure_views(spark, data_dir, tmp_path):
    assert_same_rows(
        remediation.publish_secure_views(spark, data_dir, tmp_path),
        [
            ("v_full", "emp_id", "kept", 1),
            ("v_full", "full_name", "kept", 2),
            ("v_full", "salary", "bypass", 0),
            ("v_only_pay", "salary", "bypass", 0),
            ("v_posts", "dept", "kept", 1),
            ("v_posts", "grade", "inference", 0),
            ("v_posts", "room", "kept", 1),
            ("v_posts", "site", "inference", 0),
        ],
    )
    deployed_dir = _copy_database_with_outputs(
        data_dir, Store(spark, tmp_path), tmp_path / "deployed"
    )
    active_entries = [
        row[:5]
        for row in collect_rows(run_reference_query(deployed_dir, "policy_state"))
    ]
    assert sorted(
        row for row in active_entries if row[2].endswith(("v_full", "v_posts", "rates"))
    ) == [
        ("all_staff", "SELECT", "safe.v_full", "*", "GRANT"),
        ("bo", "SELECT", "safe.v_full", "emp_id", "DENY"),
        ("bo", "SELECT", "safe.v_posts", "*", "GRANT"),
        ("bo", "SELECT", "v_full", "emp_id", "DENY"),
        ("cy", "SELECT", "v_full", "salary", "GRANT"),
    ]


@pytest.mark.parametrize("database", ["small_dir", "awkward_dir"])
def test_publish_secure_views_leaves_no_grants_to_revoke(
    request, spark, database, tmp_path
):
    source_dir = request.getfixturevalue(database)
    report = collect_rows(remediation.publish_secure_views(spark, source_dir, tmp_path))
    audits = ("view_bypass_remediation", "dependency_inference_control")
    revoked = [
        row
        for name in audits
        for row in collect_rows(run_reference_query(source_dir, name))
    ]
    assert {row[0] for row in report} == {row[1] for row in revoked if row[3] != "link"}
    deployed_dir = _copy_database_with_outputs(
        source_dir, Store(spark, tmp_path), tmp_path / "deployed"
    )
    assert [run_reference_query(deployed_dir, name).num_rows for name in audits] == [
        0,
        0,
    ]


def test_unused_grants_are_revoked_once(spark, data_dir, tmp_path):
    assert_same_rows(
        remediation.least_privilege_remediation(spark, data_dir, tmp_path).drop(
            "privilege"
        ),
        [
            ("all_staff", "v_staff_names", "*", 2, 2),
            ("all_staff", "v_dept_pay", "*", 2, 2),
            ("ann", "v_only_pay", "*", 1, 1),
            ("bo", "v_staff_pay", "*", 1, 1),
            ("bo", "rates", "*", 1, 1),
            ("cy", "v_anon_names", "full_name", 1, 1),
            ("cy", "v_full", "salary", 1, 1),
            ("cy", "v_posts", "grade", 1, 1),
            ("cy", "safe.v_posts", "*", 1, 0),
            ("cy", "admin_map", "*", 1, 1),
        ],
    )
    deployed_dir = _copy_database_with_outputs(
        data_dir, Store(spark, tmp_path), tmp_path / "deployed"
    )
    assert remediation.least_privilege_remediation(spark, deployed_dir).isEmpty()


def test_deploy_security_repairs_applies_all_repairs_and_is_idempotent(
    spark, data_dir, tmp_path
):
    first_store = Store(spark, tmp_path / "first")
    second_store = Store(spark, tmp_path / "second")
    assert_same_rows(
        remediation.deploy_security_repairs(spark, data_dir, first_store.root),
        [
            ("bypass", "v_full", 1, 0),
            ("bypass", "v_only_pay", 1, 0),
            ("inference", "v_posts", 1, 0),
            ("linkage", "v_staff_pay", 1, 0),
            ("map", "admin_map", 2, 1),
            ("insert", "employees", 1, 0),
            ("create_view", "*", 1, 0),
        ],
    )
    for log_name in ("policy_log", "membership_log"):
        _assert_append_only(data_dir, first_store, log_name)
    deployed_dir = _copy_database_with_outputs(
        data_dir, first_store, tmp_path / "deployed"
    )
    rerun_df = remediation.deploy_security_repairs(
        spark, deployed_dir, second_store.root
    )
    assert_same_rows(rerun_df, [("map", "admin_map", 1, 1)])
    for name in ("policy_log", "membership_log", "object_columns"):
        before, after = (
            sorted(map(str, read_stored_rows(store, name)))
            for store in (first_store, second_store)
        )
        assert after == before


def test_empty_database_needs_no_repairs(spark, empty_dir):
    assert remediation.deploy_security_repairs(spark, empty_dir).isEmpty()
