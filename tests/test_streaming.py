"""Tests for streaming queries with out-of-order micro-batches and mid-batch failures."""

from __future__ import annotations

import shutil
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from reticent.definitions import build_definition
from reticent.sources.store import Store
from reticent.streaming import live, queries
from reticent.streaming.batches import TriggerConfig
from reticent.streaming.employees import AVERAGES_TABLE
from tests.awkward import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    run_reference_query,
    make_dataframe,
    collect_rows,
    run_sql,
    stopping_at,
    write_database,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)

# Stream name -> (source logs, output path at which to inject a write failure).
STREAMS = {
    "stream_authorize_requests": (["access_requests"], "decisions"),
    "stream_refusal_bursts": (["access_requests"], "alerts/changes"),
    "stream_session_inference": (["access_requests"], "slots/changes"),
    "stream_policy_state": (["policy_log"], "entries/changes"),
    "stream_sensitive_readers": (["policy_log", "membership_log"], "arrivals"),
    "stream_employee_merge": (["employee_changes"], "quarantine"),
    "stream_guarded_averages": (["employee_changes"], "restricted/department_totals"),
}


class IncrementalLogFeed:
    """A copy of a database whose selected logs are delivered incrementally in three parts."""

    def __init__(self, source: str, target_dir: Path, logs: list[str]):
        ignore_logs = shutil.ignore_patterns(*(f"{log}.parquet" for log in logs))
        self.data_dir = str(shutil.copytree(source, target_dir, ignore=ignore_logs))
        self._logs = {log: pq.read_table(f"{source}/{log}.parquet") for log in logs}

    def deliver(self, part: int) -> None:
        for log, rows in self._logs.items():
            log_dir = Path(self.data_dir, f"{log}.parquet")
            log_dir.mkdir(exist_ok=True)
            pq.write_table(rows[part::3], log_dir / f"{part}.parquet")


@pytest.fixture(scope="module")
def resumed(spark, awkward_dir, tmp_path_factory):
    """Yield futures of each stream's final rows and store after recovery from a failed second batch."""

    def run_with_restart(name: str, work_dir: Path):
        logs, failure_path = STREAMS[name]
        feed = IncrementalLogFeed(awkward_dir, work_dir / "data", logs)

        def run():
            return getattr(queries, name)(
                spark, feed.data_dir, work_dir / "out", ONE_FILE_PER_BATCH
            )

        feed.deliver(0)
        run()
        feed.deliver(1)
        with stopping_at(work_dir / "out" / failure_path):
            run()
        feed.deliver(2)
        return run().toArrow(), Store(spark, work_dir / "out")

    with ThreadPoolExecutor(len(STREAMS)) as pool:
        yield {
            name: pool.submit(run_with_restart, name, tmp_path_factory.mktemp(name))
            for name in STREAMS
        }


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_reference_after_late_data_and_restart(
    awkward_dir, resumed, name
):
    result, _ = resumed[name].result()
    expected = run_reference_query(awkward_dir, name)
    assert expected.num_rows > 0 and result.column_names == expected.column_names
    assert_same_rows(result, collect_rows(expected))


def test_small_groups_are_suppressed_in_every_published_version(resumed):
    _, store = resumed["stream_guarded_averages"].result()
    assert len(store.versions(AVERAGES_TABLE)) == 3
    assert store.read_appended(AVERAGES_TABLE).filter("group_size < 3").isEmpty()


def test_each_invalid_change_is_quarantined_once(awkward_dir, resumed):
    _, store = resumed["stream_employee_merge"].result()
    verdicts = collect_rows(
        run_reference_query(awkward_dir, "validate_employee_changes")
    )
    quarantined = store.read_appended("quarantine").select(
        "change_id", "op", "emp_id", "verdict"
    )
    assert_same_rows(quarantined, [row for row in verdicts if row[3] != "valid"])


def test_assigned_pseudonyms_are_stable_across_batches(spark, awkward_dir, tmp_path):
    feed = IncrementalLogFeed(awkward_dir, tmp_path / "data", ["employee_changes"])
    maps = []
    for part in range(3):
        feed.deliver(part)
        maps.append(
            collect_rows(
                queries.stream_pseudonym_assignment(
                    spark, feed.data_dir, tmp_path / "out"
                )
            )
        )
    assert set(maps[0]) < set(maps[1]) < set(maps[2])

    original = collect_rows(run_sql(awkward_dir, "SELECT *, false FROM admin_map"))
    verdicts = collect_rows(
        run_reference_query(awkward_dir, "validate_employee_changes")
    )
    inserted_ids = {
        key for _, op, key, verdict in verdicts if (op, verdict) == ("INSERT", "valid")
    }
    added = [row for row in maps[2] if row[3]]
    assert set(maps[2]) - set(added) == set(original)
    assert sorted(row[0] for row in added) == sorted(
        inserted_ids - {row[0] for row in original}
    )
    assert len({uuid.UUID(value) for row in added for value in row[1:3]}) == 2 * len(
        added
    )


def _make_session_feed(spark, tmp_path):
    """Build a function that streams one clerk's (minute, column) requests and returns the alerts."""
    catalog = [
        ("staff", "dept", "table", "dept"),
        ("staff", "grade", "table", "grade"),
        ("rates", "bonus", "lookup", "bonus", True, None, ["dept", "grade"]),
    ]
    source = write_database(tmp_path / "source", object_columns=catalog)
    data_dir = IncrementalLogFeed(
        source, tmp_path / "data", ["access_requests"]
    ).data_dir
    log_dir = Path(data_dir, "access_requests.parquet")
    log_dir.mkdir()

    def process_requests(*requests):
        rows = [
            (n, at(n), None, "clerk", [("SELECT", "staff", column)])
            for n, column in requests
        ]
        pq.write_table(
            make_arrow_table("access_requests", rows),
            log_dir / f"{requests[0][0]}.parquet",
        )
        return queries.stream_session_inference(spark, data_dir, tmp_path / "out")

    return process_requests


def test_late_request_merges_two_sessions(spark, tmp_path):
    process_requests = _make_session_feed(spark, tmp_path)
    assert_same_rows(
        process_requests(
            (0, "dept"), (29, "grade"), (59, "dept"), (70, "grade"), (100, "dept")
        ),
        [("clerk", at(0), at(29), 2, "bonus"), ("clerk", at(59), at(70), 2, "bonus")],
    )
    assert_same_rows(
        process_requests((30, "unknown")), [("clerk", at(0), at(70), 5, "bonus")]
    )


def test_single_file_log_is_processed_as_one_batch(spark, small_dir):
    expected = collect_rows(run_reference_query(small_dir, "stream_policy_state"))
    assert_same_rows(queries.stream_policy_state(spark, small_dir), expected)


def test_streams_return_initial_state_without_input_files(spark, tmp_path):
    logs_by_stream = {name: logs for name, (logs, _) in STREAMS.items()}
    logs_by_stream["stream_pseudonym_assignment"] = ["employee_changes"]

    def assert_initial_state(name: str, logs: list[str]) -> None:
        tables = generate_edge_case_tables(seed=1) | dict.fromkeys(logs, [])
        source = write_database(tmp_path / name / "source", **tables)
        data_dir = IncrementalLogFeed(source, tmp_path / name / "data", logs).data_dir
        for log in logs:
            Path(data_dir, f"{log}.parquet").mkdir()
        statement = (
            build_definition(name)
            if name in STREAMS
            else "SELECT *, false FROM admin_map"
        )
        expected = run_sql(source, statement)
        result = getattr(queries, name)(spark, data_dir).toArrow()
        assert result.schema.types == expected.schema.types
        assert_same_rows(result, collect_rows(expected))

    with ThreadPoolExecutor(len(logs_by_stream)) as pool:
        list(pool.map(assert_initial_state, logs_by_stream, logs_by_stream.values()))


def test_stream_recovers_from_failure_during_compaction(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(live, "MAX_LAYERS", 1)
    feed = IncrementalLogFeed(awkward_dir, tmp_path / "data", ["policy_log"])
    for part in range(3):
        feed.deliver(part)
    run = partial(
        queries.stream_policy_state, spark, feed.data_dir, tmp_path, ONE_FILE_PER_BATCH
    )
    with stopping_at(tmp_path / "entries" / "snapshots"):
        run()
    assert_same_rows(
        run(), collect_rows(run_reference_query(awkward_dir, "stream_policy_state"))
    )
    assert list(Store(spark, tmp_path).versions("entries/snapshots")) == [2, 3]


def test_role_closure_is_recomputed_only_when_role_hierarchy_changes(spark, tmp_path):
    source = write_database(
        tmp_path / "source",
        db_principals=[
            ("ann", "user"),
            ("bo", "user"),
            ("team", "role"),
            ("staff", "role"),
        ],
        object_columns=[("ledger", "pay", "table", "pay", True)],
        policy_log=[(1, at(0), "GRANT", "staff", "SELECT", "ledger", "*")],
        membership_log=[
            (1, at(0), "ADD", "team", "staff"),
            (2, at(1), "ADD", "bo", "team"),
            (3, at(2), "DROP", "team", "staff"),
            (4, at(0), "ADD", "ann", "staff"),
        ],
    )
    feed = IncrementalLogFeed(source, tmp_path / "data", ["membership_log"])
    for part, readers in enumerate([["ann"], ["ann", "bo"], ["ann"]]):
        feed.deliver(part)
        result = queries.stream_sensitive_readers(
            spark, feed.data_dir, tmp_path / "out"
        )
        assert_same_rows(result, [(reader, "ledger", "pay") for reader in readers])
    assert list(Store(spark, tmp_path / "out").versions("inherited_roles")) == [1, 3]


def test_session_lookback_spans_multiple_days(spark, tmp_path):
    process_requests = _make_session_feed(spark, tmp_path)
    assert process_requests(
        (0, "dept"), *((n, "other") for n in range(25, 7000, 25))
    ).isEmpty()
    assert_same_rows(
        process_requests((7000, "grade")), [("clerk", at(0), at(7000), 281, "bonus")]
    )


def test_single_row_batch_reads_and_writes_only_its_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(live, "MAX_LAYERS", 2)
    table = live.LiveTable(Store(spark, tmp_path), "totals", ["key"])
    initial_df = spark.range(50_000).selectExpr("id AS key", "1L AS n")
    all_files = set(table.start_from(initial_df).inputFiles())
    batch_df = make_dataframe(spark, [(7, 1)], "key bigint, n bigint")
    partition_files = set(table.filed_with(batch_df, 0).inputFiles())
    assert len(partition_files) == 1 and len(all_files) >= 8
    # Corrupt the other partitions so that any attempt to read them fails.
    for uri in all_files - partition_files:
        Path(urlsplit(uri).path).write_text("unreadable")
    for version in (1, 2, 3):
        result = table.fold(
            version, batch_df, lambda df: df.groupBy("key").sum("n").toDF("key", "n")
        )
        assert_same_rows(result, [(7, 1 + version)])
    assert len(list(tmp_path.glob("totals/snapshots/v*2-*/_partition=*"))) == 1


def test_live_table_reads_are_consistent_across_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(live, "MAX_LAYERS", 2)
    table = live.LiveTable(Store(spark, tmp_path), "pairs", ["key"])
    schema = "key string, n bigint"
    table.start_from(make_dataframe(spark, [("a", 0), ("b", 0), (None, 0)], schema))
    batches = [
        (["a"], [("a", 1), ("a", 2)]),
        (["b", "c"], [("c", 3)]),
        ([None, "a"], [(None, 4)]),
    ]
    for version, (keys, rows) in enumerate(batches, start=1):
        table.replace(
            version,
            make_dataframe(spark, zip(keys), "key string"),
            make_dataframe(spark, rows, schema),
        )
    assert_same_rows(table.read(1), [("a", 1), ("a", 2), ("b", 0), (None, 0)])
    assert_same_rows(table.read(2), [("a", 1), ("a", 2), ("c", 3), (None, 0)])
    assert_same_rows(table.read(), [("c", 3), (None, 4)])
