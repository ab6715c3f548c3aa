"""Test job shuffles, checkpoints and broadcasts on a small synthetic policy and audit log."""

from __future__ import annotations

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from reticent.access import queries as access
from reticent.access.audit_log import AuditLog
from reticent.access.history import PolicyHistory
from reticent.access.policy import Policy
from reticent.access.requests import Authorizer
from reticent.dependencies.closure import Dependencies
from reticent.learning import queries as learning
from reticent.learning.role_mining import mine_roles
from reticent.linkage.attacks import alignment_scores
from reticent.operators import execution, joins, ordering
from reticent.plans import jobs, remediation, review
from reticent.streaming import queries as streaming
from tests.support import assert_same_rows, at, make_dataframe, table, write_database


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Ann reads a denied column via a view, then is refused five times. Requests are duplicated."""
    entries = [
        ("GRANT", "ann", "SELECT", "v_pay", "*"),
        ("DENY", "ann", "SELECT", "pay", "*"),
    ]
    object_names = ["v_pay", *["pay"] * 4, "v_rooms"]
    requests = [
        (n, at(n), at(n), "ann", [("SELECT", name, "c")])
        for n, name in enumerate(object_names)
    ]
    return write_database(
        tmp_path_factory.mktemp("scaling"),
        db_principals=[("ann", "user")],
        policy_log=[(n, at(0), *entry) for n, entry in enumerate(entries)],
        object_columns=[
            *((t, "c", "table") for t in ("pay", "rooms")),
            *(
                (f"v_{t}", "c", "view", None, None, [(t, "c", "direct")])
                for t in ("pay", "rooms")
            ),
        ],
        access_requests=requests * 2,
    )


def _assert_limits_broadcast_size(job, spark, data_dir, monkeypatch) -> None:
    """Assert that an 8 MB table would not be broadcast during `job`, but would be afterwards.

    The job is interrupted when it opens its store.
    """
    session = spark.newSession()
    lookup_df = session.range(500_000)

    def get_broadcast_flags() -> tuple[bool, bool]:
        plan = (
            session.range(10**9)
            .join(lookup_df, "id")
            ._jdf.queryExecution()
            .sparkPlan()
            .toString()
        )
        return execution.measure(lookup_df).is_small, "Broadcast" in plan

    def interrupt_job(*_):
        raise InterruptedError(get_broadcast_flags())

    monkeypatch.setattr(f"{job.__module__}.Store", interrupt_job)
    with pytest.raises(InterruptedError) as exc_info:
        job(session, data_dir)
    assert exc_info.value.args == ((False, False),)
    assert get_broadcast_flags() == (True, True)


def test_deploy_security_repairs_limits_broadcast_size(spark, data_dir, monkeypatch):
    job = remediation.deploy_security_repairs
    _assert_limits_broadcast_size(job, spark, data_dir, monkeypatch)


@pytest.fixture
def checkpoints(monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame checkpointed during the test."""
    captured_dfs = []
    original_checkpoint = DataFrame.checkpoint

    def checkpoint_spy(df: DataFrame) -> DataFrame:
        captured_dfs.append(checkpointed_df := original_checkpoint(df))
        return checkpointed_df

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_spy)
    return captured_dfs


def test_size_estimates_stay_bounded_across_role_mining_iterations(spark, checkpoints):
    usage_rows = [(f"user{n}", "SELECT", f"team{n % 3}", "c") for n in range(12)]
    usage_rows += [
        (f"lead{n}", "SELECT", f"team{team}", "c")
        for n in range(5)
        for team in range(3)
    ]
    usage_rows += [(f"guest{n}", "SELECT", "team0", "c") for n in range(4)]
    schema = (
        "principal string, privilege string, object_name string, column_name string"
    )
    mine_roles(
        make_dataframe(spark, usage_rows, schema),
        make_dataframe(spark, usage_rows, schema),
    )
    state_dfs = [df for df in checkpoints if {"is_open", "seed"} <= set(df.columns)]
    plans = [
        df._jdf.queryExecution().optimizedPlan()
        for df in state_dfs
        if "fit" not in df.columns
    ]
    assert len(plans) > 1
    assert all(plan.stats().sizeInBytes() < 10**24 for plan in plans)


def _get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute `df` and return the number of rows written by each shuffle."""
    df.collect()
    pending = [df._jdf.queryExecution().executedPlan()]
    counts = []
    while pending:
        node = pending.pop()
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        pending += map(node.children().apply, range(node.children().size()))
    return counts


@pytest.fixture
def shuffling(spark):
    """Return a session with automatic broadcast joins and adaptive query execution disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def test_roles_without_entry_for_target_are_not_shuffled(shuffling):
    pairs_df = shuffling.range(1000).selectExpr(
        "id % 10 AS member", "id div 10 AS target"
    )
    memberships_df = shuffling.range(300).selectExpr(
        "id % 10 AS member", "id div 10 AS role"
    )
    rules_df = shuffling.range(100).selectExpr("id AS target", "id % 30 AS role")
    masked_df = pairs_df.join(
        joins.build_link_masks(rules_df, ["target"], "role"), "target"
    )
    joined_df = joins.join_through(
        masked_df,
        execution.measure(memberships_df),
        execution.measure(rules_df),
        "role",
    )
    assert max(_get_shuffle_row_counts(joined_df)) < 3000
    expected = [
        (member, target, target % 30) for member in range(10) for target in range(100)
    ]
    assert_same_rows(joined_df.select("member", "target", "role"), expected)


def test_closure_is_computed_once_for_sessions_with_same_attributes(
    spark, tmp_path, monkeypatch
):
    catalog = [("posts", name, "table", name) for name in ("dept", "grade")]
    catalog.append(("rates", "bonus", "lookup", "bonus", True, None, ["dept", "grade"]))
    requests = [
        (n, at(n), at(n), f"user{n // 2}", [("SELECT", *catalog[n % 2][:2])])
        for n in range(40)
    ]
    input_dir = write_database(
        tmp_path, object_columns=catalog, access_requests=requests
    )
    original_derive = Dependencies.derive
    fact_counts = []

    def derive_spy(dependencies: Dependencies, facts: DataFrame) -> DataFrame:
        fact_counts.append(facts.count())
        return original_derive(dependencies, facts)

    monkeypatch.setattr(Dependencies, "derive", derive_spy)
    alerts_df = streaming.stream_session_inference(spark, input_dir)
    expected = [(f"user{n}", at(2 * n), at(2 * n + 1), 2, "bonus") for n in range(20)]
    assert_same_rows(alerts_df, expected)
    assert max(fact_counts) == 2


@pytest.fixture
def attempts(monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame of access attempts passed to `PolicyHistory.entries_met`."""
    captured_dfs = []
    original_entries_met = PolicyHistory.entries_met

    def entries_met_spy(
        history: PolicyHistory, attempts_df: DataFrame, targets: DataFrame
    ) -> DataFrame:
        captured_dfs.append(attempts_df)
        return original_entries_met(history, attempts_df, targets)

    monkeypatch.setattr(PolicyHistory, "entries_met", entries_met_spy)
    return captured_dfs


def test_anomaly_scoring_prunes_statement_column_before_authorization(
    spark, data_dir, attempts
):
    daily_scores_df = learning.access_anomaly_scores(spark, data_dir)
    assert_same_rows(
        daily_scores_df.select("principal", "n_requests", "n_refused"), [("ann", 6, 5)]
    )
    assert ["statement" in df.columns for df in attempts] == [False]


def test_publish_secure_views_limits_broadcast_size(spark, data_dir, monkeypatch):
    _assert_limits_broadcast_size(
        remediation.publish_secure_views, spark, data_dir, monkeypatch
    )


def test_stream_refusal_bursts_does_not_checkpoint_batch(spark, data_dir, checkpoints):
    assert_same_rows(
        streaming.stream_refusal_bursts(spark, data_dir), [("ann", at(0), 6, 4, 1)]
    )
    assert not [df for df in checkpoints if "ts" in df.columns]


def test_stream_authorize_requests_does_not_checkpoint_batch(
    spark, data_dir, checkpoints
):
    decisions_df = streaming.stream_authorize_requests(spark, data_dir).select(
        "request_id", "decision"
    )
    assert_same_rows(decisions_df, enumerate(["allowed", *["denied"] * 4, "no_grant"]))
    assert not [df for df in checkpoints if "request_id" in df.columns]


def test_only_non_default_decisions_are_checkpointed(spark, data_dir, checkpoints):
    targets = [("SELECT", "v_pay", "c"), ("SELECT", "rooms", "c")]
    rows = [(n, at(n), at(n), "ann", targets[:n]) for n in (1, 2)]
    audit_log = AuditLog.of(table(spark, "access_requests", rows))
    decisions_df = Authorizer(Policy.read(spark, data_dir)).decide(audit_log)
    expected = [(1, "allowed", 0), (2, "no_grant", 0)]
    assert_same_rows(
        decisions_df.select("request_id", "decision", "denied_targets"), expected
    )
    assert [df.count() for df in checkpoints if "decision" in df.columns] == [1]


def test_replay_defers_deduplication_to_final_step(spark, data_dir, attempts):
    decisions_df = access.authorize_requests_at_time(spark, data_dir).select(
        "request_id", "decision"
    )
    assert_same_rows(decisions_df, enumerate(["allowed", *["denied"] * 4, "no_grant"]))
    assert [df.count() for df in attempts] == [12]


def test_distinct_statement_log_skips_redundant_deduplication(shuffling, data_dir):
    authorizer = Authorizer(Policy.read(shuffling, data_dir))
    from_statements_df, from_requests_df = (
        authorizer.exercised(AuditLog.read(shuffling, data_dir, columns))
        for columns in (["principal"], ["principal", "request_id"])
    )
    assert len(_get_shuffle_row_counts(from_statements_df)) < len(
        _get_shuffle_row_counts(from_requests_df)
    )
    assert_same_rows(from_statements_df, [("ann", "SELECT", "v_pay", "c")])


def test_alignment_scores_uses_fixed_size_blocks(spark, monkeypatch):
    monkeypatch.setattr(ordering, "BLOCK_ROWS", 50)
    original_checkpoint = ordering.checkpoint_as_table
    captured_dfs = []

    def checkpoint_spy(df: DataFrame) -> DataFrame:
        captured_dfs.append(blocks_df := original_checkpoint(df))
        return blocks_df

    monkeypatch.setattr(ordering, "checkpoint_as_table", checkpoint_spy)
    people_df = spark.range(600).selectExpr(
        "id", "string(id % 7) AS name", "id * 37 % 101 AS pay"
    )
    by_name = sorted(range(600), key=lambda n: n % 7)
    by_pay = sorted(range(600), key=lambda n: n * 37 % 101)
    rank_diffs = [abs(by_name.index(n) - by_pay.index(n)) for n in range(600)]
    scores_df = alignment_scores(people_df, "id", {"value": ("name", "pay")})
    assert_same_rows(scores_df, [("value", 600, rank_diffs.count(0), sum(rank_diffs))])
    assert (
        max(n for df in captured_dfs for _, n in df.groupBy("_block").count().collect())
        <= 75
    )


def test_view_bypass_remediation_limits_broadcast_size(spark, data_dir, monkeypatch):
    _assert_limits_broadcast_size(
        jobs.view_bypass_remediation, spark, data_dir, monkeypatch
    )


def test_view_bypass_reads_checks_only_columns_with_deny_history(
    spark, data_dir, attempts
):
    reads_df = access.view_bypass_reads(spark, data_dir)
    assert_same_rows(reads_df, [(0, "pay", "c", "ann", at(0), "v_pay")])
    assert_same_rows(attempts[0].select("object_name").distinct(), [("pay",)])


def test_security_review_limits_broadcast_size(spark, data_dir, monkeypatch):
    _assert_limits_broadcast_size(
        review.security_review_run, spark, data_dir, monkeypatch
    )
