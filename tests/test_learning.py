"""Tests for model accuracy on held-out data and recovery of known patterns in synthetic data."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from statistics import fmean, median

import pytest
from pyspark.sql import functions as F

from reticent.access.audit_log import AuditLog
from reticent.definitions import build_definition
from reticent.learning import queries
from reticent.learning.anomalies import COUNT_EXPRS, rank_anomalous_days
from reticent.learning.features import REQUEST_INPUT_COLUMNS, extract_request_features
from reticent.learning.misuse import MisuseModel
from reticent.learning.role_mining import mine_roles
from reticent.sources.store import Store
from reticent.sources.tables import read_table
from tests.awkward import generate_edge_case_tables
from tests.support import (
    make_dataframe,
    money,
    collect_rows,
    run_sql,
    read_stored_rows,
    write_database,
)


def area_under_roc(labeled_scores: list[tuple[float, bool]]) -> float:
    positives, negatives = (
        [s for s, label in labeled_scores if label == target]
        for target in (True, False)
    )
    return fmean((p > n) + (p == n) / 2 for p in positives for n in negatives)


def test_salary_model_outperforms_median_baseline(spark, medium_dir, tmp_path):
    rows = collect_rows(queries.salary_inference_model(spark, medium_dir, tmp_path))
    train_median = median(
        float(salary) for _, held_out, salary, _ in rows if not held_out
    )
    holdout = [
        (float(salary), predicted)
        for _, held_out, salary, predicted in rows
        if held_out
    ]
    model_mae = fmean(abs(salary - predicted) for salary, predicted in holdout)
    baseline_mae = fmean(abs(salary - train_median) for salary, _ in holdout)
    assert len(holdout) >= 500 and model_mae < 0.6 * baseline_mae
    report = read_stored_rows(Store(spark, tmp_path), "report")
    assert report == [pytest.approx((len(holdout), model_mae, baseline_mae), rel=0.01)]


def test_held_out_salaries_do_not_influence_predictions(spark, awkward_dir, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    tables["employees"] = [
        (emp_id, name, salary if emp_id % 5 else money(7), *rest)
        for emp_id, name, salary, *rest in tables["employees"]
    ]
    before, after = (
        dict(
            collect_rows(
                queries.salary_inference_model(spark, d).select(
                    "emp_id", "predicted_salary"
                )
            )
        )
        for d in (awkward_dir, write_database(tmp_path, **tables))
    )
    assert None not in before.values() and before == pytest.approx(after)


def test_predicts_zero_without_training_rows(spark, tmp_path):
    data_dir = write_database(tmp_path, employees=[(5, "a", money(9))])
    assert collect_rows(queries.salary_inference_model(spark, data_dir)) == [
        (5, True, 9, 0.0)
    ]


def test_training_includes_zero_and_negative_salaries(spark, tmp_path):
    def fit_and_predict(salary: int) -> float:
        employees = [
            (1, "a", money(1000)),
            (2, "b", money(1000)),
            (3, "c", money(salary)),
        ]
        data_dir = write_database(tmp_path / str(salary), employees=employees)
        return queries.salary_inference_model(spark, data_dir).first().predicted_salary

    negative, zero, equal = map(fit_and_predict, (-1000, 0, 1000))
    assert negative < zero < equal == pytest.approx(1000)


def test_misuse_model_generalizes_to_later_requests_and_is_persisted(
    spark, medium_dir, tmp_path
):
    rows = collect_rows(queries.request_misuse_classifier(spark, medium_dir, tmp_path))
    labels = dict(
        collect_rows(
            run_sql(medium_dir, "SELECT request_id, flagged FROM access_requests")
        )
    )
    assert sorted(row[0] for row in rows) == sorted(labels)
    auc = area_under_roc(
        [
            (score, labels[request_id])
            for request_id, is_training, score in rows
            if not is_training
        ]
    )
    store = Store(spark, tmp_path)
    assert auc > 0.85
    assert read_stored_rows(store, "report")[0][2] == pytest.approx(auc)

    log = AuditLog.read(spark, medium_dir, REQUEST_INPUT_COLUMNS)
    features_df = extract_request_features(
        log, read_table(spark, medium_dir, "object_columns")
    )
    rescored_df = (
        MisuseModel.load(store).score(features_df).select("request_id", "score")
    )
    assert dict(collect_rows(rescored_df)) == {
        request_id: score for request_id, _, score in rows
    }


def _get_scores_with_verdicts(spark, data_dir, label_fn) -> dict[int, float]:
    tables = generate_edge_case_tables(seed=1)
    tables["access_requests"] = [
        (*row[:-1], label_fn(row)) for row in tables["access_requests"]
    ]
    scored_df = queries.request_misuse_classifier(
        spark, write_database(data_dir, **tables)
    )
    return dict(collect_rows(scored_df.select("request_id", "score")))


def test_labels_after_training_cutoff_do_not_influence_scores(spark, tmp_path):
    original_scores = _get_scores_with_verdicts(
        spark, tmp_path / "a", lambda row: row[-1]
    )
    relabeled_scores = _get_scores_with_verdicts(
        spark,
        tmp_path / "b",
        lambda row: row[-1] if row[1] < queries.TRAINING_ENDS else True,
    )
    assert all(0 <= score <= 1 for score in original_scores.values())
    assert original_scores == pytest.approx(relabeled_scores)


@pytest.mark.parametrize("only_verdict", [True, None])
def test_single_class_or_null_labels_give_constant_scores(
    spark, tmp_path, only_verdict
):
    assert set(
        _get_scores_with_verdicts(spark, tmp_path, lambda _: only_verdict).values()
    ) == {0.5}


def _get_granted_permissions(proposal: list[tuple]) -> set[tuple]:
    permissions = defaultdict(list)
    for kind, role, _, *target in proposal:
        if kind == "permission":
            permissions[role].append(target)
    return {
        (principal, *target)
        for kind, role, principal, *direct_target in proposal
        for target in {
            "member": permissions[role],
            "direct": [direct_target],
            "permission": [],
        }[kind]
    }


def test_mined_roles_cover_observed_usage_with_fewer_privileges(
    spark, medium_dir, tmp_path
):
    user_filter = (
        "principal IN (SELECT principal FROM db_principals WHERE kind = 'user')"
    )
    used = f"""SELECT n.* EXCLUDE (request_id, ts) FROM ({build_definition("named_targets")}) n
               JOIN ({build_definition("authorize_requests")}) USING (request_id, principal)
               WHERE decision = 'allowed' AND {user_filter}"""
    allowed = f"""SELECT * EXCLUDE (effect) FROM ({build_definition("effective_privileges")})
                  WHERE effect = 'ALLOW' AND {user_filter}"""
    used, allowed = (
        set(collect_rows(run_sql(medium_dir, statement)))
        for statement in (used, allowed)
    )
    proposal = collect_rows(queries.role_mining(spark, medium_dir, tmp_path))
    granted = _get_granted_permissions(proposal)
    assert used <= granted <= allowed and len(granted) < 0.6 * len(allowed)

    (report,) = Store(spark, tmp_path).read("report").collect()
    assert (report.privileges_now, report.privileges_proposed) == (
        len(allowed),
        len(granted),
    )
    assert report.roles < len({row[0] for row in used}) / 3
    assert report.direct_grants < 0.2 * len(used)


def test_role_mining_recovers_known_roles_when_all_users_have_full_access(spark):
    jobs = [
        ["ledger", "budget", "taxes"],
        ["stock", "orders"],
        ["rota", "leave", "desks", "keys"],
    ]
    used = [
        (f"user{n}", "SELECT", name, "c") for n in range(30) for name in jobs[n % 3]
    ]
    used.append(("user0", "SELECT", "keys", "c"))
    allowed = [
        (f"user{n}", "SELECT", name, "c")
        for n in range(30)
        for job in jobs
        for name in job
    ]
    schema = (
        "principal string, privilege string, object_name string, column_name string"
    )
    proposal = collect_rows(
        mine_roles(
            make_dataframe(spark, used, schema), make_dataframe(spark, allowed, schema)
        )
    )
    objects_by_role = defaultdict(set)
    for kind, role, _, _, name, _ in proposal:
        if kind == "permission":
            objects_by_role[role].add(name)
    assert sorted(map(sorted, objects_by_role.values())) == sorted(map(sorted, jobs))
    assert _get_granted_permissions(proposal) == set(used)


def test_role_mining_continues_after_low_coverage_iteration(spark):
    used = [
        (f"user{n}", "SELECT", f"team{n % 4}", f"c{c}")
        for n in range(60)
        for c in range(30)
    ]
    used += [(f"user{n}", "SELECT", "canteen", "menu") for n in range(60)]
    schema = (
        "principal string, privilege string, object_name string, column_name string"
    )
    proposal = collect_rows(
        mine_roles(
            make_dataframe(spark, used, schema), make_dataframe(spark, used, schema)
        )
    )
    assert len({row[1] for row in proposal}) == 5 and "direct" not in {
        row[0] for row in proposal
    }
    assert _get_granted_permissions(proposal) == set(used)


def test_unsupervised_anomaly_scores_rank_flagged_days_higher(spark, medium_dir):
    ranked = (
        queries.access_anomaly_scores(spark, medium_dir)
        .orderBy("anomaly_rank")
        .collect()
    )
    labels_sql = """SELECT principal, ts::DATE, bool_or(flagged) FROM access_requests
              JOIN db_principals USING (principal) WHERE kind = 'user' GROUP BY ALL"""
    labels = {row[:2]: row[2] for row in collect_rows(run_sql(medium_dir, labels_sql))}
    assert [row.anomaly_rank for row in ranked] == list(range(1, len(labels) + 1))
    assert [row.score for row in ranked] == sorted(
        (row.score for row in ranked), reverse=True
    )
    labeled_scores = [
        (row.score, labels[row.principal, row.request_date]) for row in ranked
    ]
    assert area_under_roc(labeled_scores) > 0.75


def test_anomaly_scores_are_relative_to_peer_group(spark):
    role_by_user = {
        f"{role}{n}": role for role in ("porter", "clerk") for n in range(7)
    }
    rows = [
        (user, day, 9 if role == "porter" or (user, day) == ("clerk3", 4) else 0)
        for user, role in role_by_user.items()
        for day in range(10)
    ]
    daily_counts_df = make_dataframe(
        spark, rows, "principal string, day int, n_at_night bigint"
    ).withColumns(
        {
            "request_date": F.expr("date_add(DATE '2025-01-01', day)"),
            **{name: F.lit(9) for name in COUNT_EXPRS if name != "n_at_night"},
        }
    )
    memberships = [(user, role, 1) for user, role in role_by_user.items()]
    ranked_df = rank_anomalous_days(
        daily_counts_df,
        make_dataframe(
            spark, memberships, "principal string, holder string, depth int"
        ),
    )
    anomalies_df = ranked_df.filter("score > 0").select(
        "anomaly_rank", "principal", "request_date", "main_signal"
    )
    assert collect_rows(anomalies_df) == [(1, "clerk3", date(2025, 1, 5), "night_work")]
