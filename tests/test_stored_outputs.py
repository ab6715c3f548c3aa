"""Tests for persisted job outputs and for results that have no SQL reference query."""

from __future__ import annotations

import hmac
import json
import math
import uuid
from collections import Counter, defaultdict
from pathlib import Path
from statistics import fmean

import pytest
from pyspark.errors import AnalysisException

from reticent.access.governed import register_authorized_views
from reticent.access.policy import Policy
from reticent.access.queries import governed_read, governed_write
from reticent.aggregates import queries as aggregates
from reticent.aggregates.sketches import monthly_reader_sketches, reader_estimates
from reticent.anonymity.queries import k_anonymize, local_recoding_release
from reticent.anonymity.recoding import recode_locally
from reticent.database import load_tables_and_views
from reticent.definitions import build_definition
from reticent.errors import AccessDenied
from reticent.functions.secrets import TRIAL_SECRET
from reticent.linkage import queries as linkage
from reticent.personnel import queries as personnel
from reticent.sources.store import Store
from reticent.sources.tables import read_tables
from tests.brute_force import replay_changes
from tests.support import (
    assert_same_rows,
    run_reference_query,
    make_dataframe,
    money,
    collect_rows,
    run_sql,
    read_stored_rows,
    write_database,
)


def _replay_employee_changes(data_dir: str, change_ids: set[int] | None = None):
    changes = run_reference_query(data_dir, "judged_changes").to_pylist()
    selected = [
        row for row in changes if change_ids is None or row["change_id"] in change_ids
    ]
    return replay_changes(run_sql(data_dir, "FROM employees").to_pylist(), selected)


def _collect_by_emp_id(df) -> dict[int, dict]:
    return {row["emp_id"]: row for row in df.toArrow().to_pylist()}


def test_merge_matches_sequential_replay(spark, awkward_dir, tmp_path):
    expected, rejected = _replay_employee_changes(awkward_dir)
    for _ in range(2):
        personnel.merge_employee_changes(spark, awkward_dir, tmp_path)
    store = Store(spark, tmp_path)
    assert _collect_by_emp_id(store.read("employees")) == expected
    assert_same_rows(
        store.read("quarantine").select("change_id", "verdict"), rejected.items()
    )


def test_governed_write_applies_only_accepted_changes(spark, awkward_dir, tmp_path):
    decisions = dict(
        collect_rows(
            governed_write(spark, awkward_dir, tmp_path).drop("principal", "op")
        )
    )
    accepted = {
        change_id for change_id, decision in decisions.items() if decision == "accepted"
    }
    store = Store(spark, tmp_path)
    assert (
        accepted
        and _collect_by_emp_id(store.read("employees"))
        == _replay_employee_changes(awkward_dir, accepted)[0]
    )
    assert_same_rows(
        store.read("rejected_changes").select("change_id", "decision"),
        [item for item in decisions.items() if item[0] not in accepted],
    )


def test_append_new_employees_is_idempotent(spark, awkward_dir, tmp_path):
    first, second = (
        collect_rows(personnel.append_new_employees(spark, awkward_dir, tmp_path))
        for _ in "12"
    )
    assert Counter(first) == Counter(second)
    inserts = run_sql(
        awkward_dir,
        "SELECT DISTINCT change_id FROM employee_changes WHERE op = 'INSERT'",
    )
    rejected_df = (
        Store(spark, tmp_path).read("refused_inserts").filter("verdict <> 'valid'")
    )
    assert rejected_df.count() + sum(is_new for *_, is_new in first) == inserts.num_rows


def test_extract_omits_denied_columns_and_strict_mode_writes_nothing(
    spark, small_dir, tmp_path
):
    with pytest.raises(
        AccessDenied, match="front_desk may not read .*salary"
    ) as exc_info:
        governed_read(spark, small_dir, tmp_path, strict=True)
    assert not list(tmp_path.iterdir())
    result = governed_read(spark, small_dir, tmp_path)
    allowed_columns = [
        column for column in result.columns if column not in exc_info.value.columns
    ]
    assert Store(spark, tmp_path).read("extract").columns == allowed_columns


def test_sql_views_expose_only_data_authorized_for_principal(spark, small_dir):
    session = spark.newSession()
    objects = load_tables_and_views(session, small_dir)
    policy = Policy.read(session, small_dir)
    register_authorized_views("front_desk", objects, policy)
    assert (
        session.sql(
            "SELECT full_name FROM employees JOIN v_dept_pay USING (dept_id)"
        ).count()
        > 0
    )
    for statement in ("SELECT salary FROM employees", "SELECT * FROM admin_map"):
        with pytest.raises(AnalysisException):
            session.sql(statement)
    register_authorized_views("nobody", objects, policy)
    assert not session.catalog.listTables()


def _assert_ids_not_reused(ids: list[str], old_map: list[tuple]) -> None:
    assert ids and len({uuid.UUID(value) for value in ids}) == len(ids)
    assert not set(ids) & {value for row in old_map for value in row[1:3]}


def test_extend_pseudonyms_preserves_existing_identifiers(spark, awkward_dir, tmp_path):
    old_map = collect_rows(run_sql(awkward_dir, "FROM admin_map"))
    unmapped_ids = run_sql(
        awkward_dir, "SELECT emp_id FROM employees EXCEPT SELECT emp_id FROM admin_map"
    )
    extended = collect_rows(linkage.extend_pseudonyms(spark, awkward_dir, tmp_path))
    assert Counter(row[:3] for row in extended if not row[3]) == Counter(old_map)
    assert_same_rows(unmapped_ids, [row[:1] for row in extended if row[3]])
    _assert_ids_not_reused(
        [value for row in extended if row[3] for value in row[1:3]], old_map
    )
    assert_same_rows(linkage.extend_pseudonyms(spark, awkward_dir, tmp_path), extended)


def test_rotation_replaces_every_identifier(spark, awkward_dir, tmp_path):
    old_map = collect_rows(run_sql(awkward_dir, "FROM admin_map"))
    first, second = (
        linkage.rotate_pseudonyms(spark, awkward_dir, tmp_path) for _ in "12"
    )
    assert_same_rows(first, collect_rows(first))
    assert_same_rows(first.select("emp_id"), [row[:1] for row in old_map])
    _assert_ids_not_reused(
        [
            value
            for row in collect_rows(first) + collect_rows(second)
            for value in row[1:]
        ],
        old_map,
    )


def test_keyed_pseudonyms_change_with_secret_and_epoch(spark, small_dir, tmp_path):
    # Dummy secrets for testing only.
    keys = [
        ("first-made-up-secret", 0),
        ("first-made-up-secret", 1),
        ("second-made-up-secret", 0),
    ]
    maps = [
        collect_rows(linkage.keyed_pseudonym_map(spark, small_dir, tmp_path, *key))
        for key in keys
    ]
    ids = [value for mapping in maps for row in mapping for value in row[1:]]
    assert len(set(ids)) == len(ids)
    files = (path for path in Path(tmp_path).rglob("*") if path.is_file())
    assert not any(b"made-up-secret" in path.read_bytes() for path in files)


def test_releases_are_stored_in_pseudonym_order_without_emp_id(
    scattered, small_dir, tmp_path
):
    linkage.pseudonymized_release(scattered, small_dir, tmp_path)
    store = Store(scattered, tmp_path)
    assert store.read("public/names").columns == ["name_public_id", "full_name"]
    assert store.read("public/salaries").columns == ["salary_public_id", "salary"]
    for name in ("public/names", "public/salaries"):
        ids = [public_id or "" for public_id, _ in read_stored_rows(store, name)]
        assert ids == sorted(ids)
    unmapped_count = run_sql(
        small_dir, "SELECT count(*) FROM employees ANTI JOIN admin_map USING (emp_id)"
    )
    assert read_stored_rows(store, "report") == collect_rows(unmapped_count)


def test_public_release_omits_suppression_reason(spark, small_dir, tmp_path):
    result = aggregates.complementary_suppression(spark, small_dir, tmp_path)
    assert_same_rows(
        Store(spark, tmp_path).read("public/averages"),
        collect_rows(result.drop("status")),
    )


def test_noise_can_be_removed_with_the_secret(spark, awkward_dir):
    def compute_noise(dept_id: int | None, statistic: str) -> float:
        label = {"release": "department_totals", "of": statistic, "dept_id": dept_id}
        text = json.dumps(
            {k: v for k, v in label.items() if v is not None}, separators=(",", ":")
        )
        digest = hmac.digest(TRIAL_SECRET.encode(), text.encode(), "sha256").hex()
        return (1 if digest < "8" else -1) * math.log(
            (int(digest[1:14], 16) + 0.5) / 2**52
        )

    clamped = defaultdict(list)
    for dept_id, salary in collect_rows(
        run_sql(awkward_dir, "SELECT dept_id, salary FROM employees")
    ):
        clamped[dept_id].append(float(min(max(salary, 0), 200_000)))
    released = collect_rows(aggregates.noisy_aggregate(spark, awkward_dir))
    assert Counter(row[0] for row in released) == Counter(clamped.keys())
    for key, count, total in released:
        assert count - 2 * compute_noise(key, "noisy_count") == pytest.approx(
            len(clamped[key])
        )
        assert total - 400_000 * compute_noise(key, "noisy_sum") == pytest.approx(
            sum(clamped[key])
        )


def test_noise_is_calibrated_and_deterministic_per_release(spark, medium_dir):
    clamped_sum = "sum(least(greatest(salary, 0), 200000))::DOUBLE"
    exact_rows = collect_rows(
        run_sql(
            medium_dir,
            f"SELECT dept_id, count(*), {clamped_sum} FROM employees GROUP BY 1",
        )
    )
    noisy = {
        row[0]: row
        for row in collect_rows(aggregates.noisy_aggregate(spark, medium_dir))
    }
    assert len(noisy) == len(exact_rows) > 200
    count_noise, sum_noise = (
        [(noisy[row[0]][col_index] - row[col_index]) / scale for row in exact_rows]
        for col_index, scale in [(1, 2), (2, 400_000)]
    )
    for noise in (count_noise, sum_noise):
        assert 0.8 < fmean(map(abs, noise)) < 1.2 and abs(fmean(noise)) < 0.3
    assert abs(fmean(a * b for a, b in zip(count_noise, sum_noise))) < 0.5
    assert_same_rows(aggregates.noisy_aggregate(spark, medium_dir), noisy.values())
    other_release_df = aggregates.noisy_aggregate(spark, medium_dir, release="other")
    assert not set(collect_rows(other_release_df)) & set(noisy.values())


@pytest.mark.parametrize("database", ["awkward_dir", "medium_dir"])
def test_reader_estimates_are_within_tolerance(request, spark, database):
    data_dir = request.getfixturevalue(database)
    query = f"""SELECT object_name, column_name, period, count(DISTINCT principal)
                FROM (SELECT *, unnest([strftime(ts, '%Y-%m'), 'all']) AS period
                      FROM ({build_definition("named_targets")}))
                WHERE privilege = 'SELECT' AND principal IS NOT NULL GROUP BY ALL"""
    exact_counts = {row[:3]: row[3] for row in collect_rows(run_sql(data_dir, query))}
    estimates = {
        row[:3]: row[3]
        for row in collect_rows(aggregates.approx_column_readers(spark, data_dir))
    }
    assert estimates == pytest.approx(exact_counts, rel=0.04)


def test_reader_sketches_merge_across_overlapping_logs(spark, awkward_dir):
    requests, catalog = read_tables(
        spark, awkward_dir, "access_requests", "object_columns"
    )
    early, late, full = (
        monthly_reader_sketches(requests.filter(predicate), catalog)
        for predicate in ("request_id < 6000", "request_id > 4000", "true")
    )
    assert_same_rows(
        reader_estimates(early.union(late)), collect_rows(reader_estimates(full))
    )


@pytest.mark.parametrize("database", ["awkward_dir", "medium_dir"])
def test_salary_deciles_are_observed_values_within_one_percent_rank_error(
    request, spark, database
):
    data_dir = request.getfixturevalue(database)
    query = """SELECT grade, list(salary)
                FROM employees LEFT JOIN titles ON title = title_name GROUP BY grade"""
    salaries = dict(collect_rows(run_sql(data_dir, query)))
    bands = collect_rows(aggregates.approx_salary_bands(spark, data_dir))
    assert Counter(row[:2] for row in bands) == Counter(
        (g, d) for g in salaries for d in range(1, 10)
    )
    for grade, decile, n, bound in bands:
        assert n == len(salaries[grade]) and bound in salaries[grade]
        assert (
            sum(salary <= bound for salary in salaries[grade])
            >= (decile / 10 - 0.01) * n - 1
        )
        assert (
            sum(salary < bound for salary in salaries[grade])
            <= (decile / 10 + 0.01) * n + 1
        )


def test_k_anonymize_reports_suppressed_employee_count(spark, small_dir, tmp_path):
    n_released = k_anonymize(spark, small_dir, tmp_path).count()
    n_employees = run_sql(small_dir, "FROM employees").num_rows
    assert read_stored_rows(Store(spark, tmp_path), "report") == [
        (n_employees - n_released,)
    ]


def test_release_is_empty_with_fewer_than_k_employees(spark, tmp_path):
    data_dir = write_database(
        tmp_path, employees=[(1, "a", money(1)), (2, "b", money(1))]
    )
    assert k_anonymize(spark, data_dir).isEmpty()
    assert local_recoding_release(spark, data_dir).isEmpty()


def test_local_recoding_generalizes_one_class_to_include_a_singleton(spark):
    rows = [(emp_id, 1, "North", "Clerk", "A", money(emp_id)) for emp_id in range(7)]
    rows += [(10 + n, n, "South", f"Chief {n}", "B", money(50 + n)) for n in (2, 3, 4)]
    rows += [(20, 9, "South", None, None, money(99))]
    schema = (
        "emp_id bigint, dept_id bigint, division string, title string, grade string"
    )
    recoded_df = recode_locally(
        make_dataframe(spark, rows, f"{schema}, salary decimal(19,4)"), 3
    )
    assert_same_rows(
        recoded_df,
        [(emp_id, "1", "Clerk", 0, 2, 0, 0) for emp_id in (0, 1, 2)]
        + [(emp_id, "1", "Clerk", 3, 6, 0, 0) for emp_id in (3, 4, 5, 6)]
        + [(emp_id, "South", "*", 52, 99, 1, 2) for emp_id in (12, 13, 14, 20)],
    )
