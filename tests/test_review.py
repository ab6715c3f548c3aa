"""End-to-end tests of the security review, using a run that is interrupted and resumed twice."""

from __future__ import annotations

import shutil
import uuid
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reticent.access.audits import dangling_entries
from reticent.access.policy import Policy
from reticent.errors import InputChanged, SchemaError
from reticent.plans.jobs import randomized_release
from reticent.plans.review import STAGES, security_review_run
from reticent.sources.store import Store
from tests.support import (
    assert_same_rows,
    run_reference_query,
    collect_rows,
    run_sql,
    stopping_at,
    read_stored_rows,
    write_database,
)


@pytest.fixture(scope="module")
def review(spark, small_dir, tmp_path_factory):
    out_dir = tmp_path_factory.mktemp("review")
    stores = {
        job.__name__: Store(spark, out_dir / "run-000001" / job.__name__)
        for job in STAGES
    }
    release_store = Store(spark, out_dir / "run-000001" / "releases")
    with stopping_at(stores["build_employee_database"].path("result")):
        security_review_run(spark, small_dir, out_dir)
    initial_map = read_stored_rows(
        stores["build_employee_database"], "database/admin_map"
    )
    with stopping_at(release_store.path("public/salaries")):
        security_review_run(spark, small_dir, out_dir)
    randomized_map = read_stored_rows(
        stores["randomized_release"], "restricted/admin_map"
    )
    summary = collect_rows(security_review_run(spark, small_dir, out_dir))
    return SimpleNamespace(
        out_dir=out_dir,
        stores=stores,
        releases=release_store,
        summary=summary,
        built_map=initial_map,
        drawn_map=randomized_map,
    )


def test_resumed_review_matches_uninterrupted_result(spark, small_dir, review):
    assert_same_rows(
        run_reference_query(small_dir, "security_review_run"), review.summary
    )
    assert_same_rows(
        security_review_run(spark, small_dir, review.out_dir), review.summary
    )
    assert [list(store.versions("result")) for store in review.stores.values()] == [
        [0]
    ] * 7


def test_stored_pseudonyms_are_preserved_on_resume(review):
    build_store = review.stores["build_employee_database"]
    randomization_store = review.stores["randomized_release"]
    assert read_stored_rows(build_store, "database/admin_map") == review.built_map
    assert (
        read_stored_rows(randomization_store, "restricted/admin_map")
        == review.drawn_map
    )


def test_fresh_review_does_not_reuse_previous_run(spark, small_dir, tmp_path):
    admin_maps = []
    for run_name, fresh in [("run-000001", False), ("run-000002", True)]:
        store = Store(spark, tmp_path / run_name / "build_employee_database")
        with stopping_at(store.path("result")):
            security_review_run(spark, small_dir, tmp_path, fresh)
        admin_maps.append(set(read_stored_rows(store, "database/admin_map")))
    assert len(admin_maps[0]) == len(admin_maps[1]) and admin_maps[0] != admin_maps[1]


def test_review_rejects_invalid_schema_before_writing(spark, tmp_path):
    data_dir = write_database(tmp_path / "data")
    pq.write_table(pa.table({"cohort_id": [1]}), f"{data_dir}/cohort_members.parquet")
    with pytest.raises(SchemaError, match="cohort_members: emp_id is missing"):
        security_review_run(spark, data_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_randomized_releases_are_linkable_only_via_admin_map(small_dir, review):
    store = review.releases
    names, salaries = (
        read_stored_rows(store, f"public/{name}") for name in ("names", "salaries")
    )
    pseudonyms = {emp_id: pair for emp_id, *pair in review.drawn_map}
    employees = collect_rows(
        run_sql(small_dir, "SELECT emp_id, full_name, salary FROM employees")
    )
    assert names == sorted(
        (pseudonyms[emp_id][0], name) for emp_id, name, _ in employees
    )
    assert salaries == sorted(
        (pseudonyms[emp_id][1], salary) for emp_id, _, salary in employees
    )

    old_map = collect_rows(run_sql(small_dir, "FROM admin_map"))
    new_ids = {str(uuid.UUID(value)) for pair in pseudonyms.values() for value in pair}
    assert pseudonyms.keys() == {row[0] for row in employees + old_map}
    assert len(new_ids) == 2 * len(pseudonyms) and not new_ids & {
        value for row in old_map for value in row
    }


def test_public_outputs_exclude_employee_id(review):
    columns = {
        tuple(pq.read_schema(f).names)
        for f in review.out_dir.glob("**/public/**/part-*")
    }
    assert columns == {
        ("name_public_id", "full_name"),
        ("salary_public_id", "salary"),
        ("dept_id", "safe_avg_salary", "group_size"),
    }
    for keyed_table in ("restricted/keyed/names", "restricted/keyed/salaries"):
        assert review.releases.versions(keyed_table) and not review.releases.exists(
            keyed_table
        )


def test_new_policy_allows_releases_and_denies_admin_map(spark, small_dir, review):
    old_policy = Policy.read(spark, small_dir)
    new_policy = old_policy.with_policy_log(
        review.stores["randomized_release"].read("policy_log")
    )
    object_names_sql = (
        "'admin_map', 'v_anon_names', 'v_anon_pay', 'v_staff_names', 'v_staff_pay', '*'"
    )
    privileges_df = new_policy.privileges(
        new_policy.roles.filter("principal = 'all_staff'")
    )
    assert_same_rows(
        privileges_df.filter(f"object_name IN ({object_names_sql})")
        .groupBy("object_name", "effect")
        .count(),
        [("admin_map", "DENY", 3), ("*", "DENY", 1)]
        + [("v_anon_names", "ALLOW", 2), ("v_anon_pay", "ALLOW", 2)],
    )
    added_df = new_policy.entries.join(old_policy.policy_log, "seq", "left_anti")
    assert dangling_entries(
        added_df, old_policy.hierarchy.principals, old_policy.catalog
    ).isEmpty()


def test_review_does_not_resume_when_input_changed(
    spark, awkward_dir, review, tmp_path
):
    with pytest.raises(InputChanged):
        security_review_run(spark, awkward_dir, review.out_dir)
    data_dir = shutil.copytree(awkward_dir, tmp_path / "data")
    with stopping_at(
        tmp_path / "out" / "run-000001" / "build_employee_database" / "result"
    ):
        security_review_run(spark, data_dir, tmp_path / "out")
    with pytest.raises(InputChanged):
        security_review_run(spark, write_database(data_dir), tmp_path / "out")


def test_rerun_replaces_completed_randomized_release(spark, awkward_dir, tmp_path):
    first, second = (
        collect_rows(randomized_release(spark, awkward_dir, tmp_path)) for _ in "12"
    )
    assert len(first) == len(second) and not {row[1] for row in first} & {
        row[1] for row in second
    }
    published = read_stored_rows(Store(spark, tmp_path), "public/names")
    assert published == sorted(row[1:3] for row in second if row[0] == "names")


@pytest.mark.parametrize(
    "stage", ["view_bypass_remediation", "dependency_inference_control"]
)
def test_stage_appends_one_revoke_per_result_entry(small_dir, review, stage):
    old_rows = collect_rows(run_sql(small_dir, "FROM policy_log"))
    new_rows = read_stored_rows(review.stores[stage], "policy_log")
    added_rows = set(new_rows) - set(old_rows)
    revoked = [row[:3] for row in read_stored_rows(review.stores[stage], "result")]
    assert (
        len(new_rows) - len(old_rows)
        == len({row[0] for row in added_rows})
        == len(revoked)
        > 0
    )
    assert {row[2:] for row in added_rows} == {
        ("REVOKE", principal, "SELECT", *target) for principal, *target in revoked
    }
    for col_index in (0, 1):
        assert min(row[col_index] for row in added_rows) > max(
            row[col_index] for row in old_rows
        )
