from __future__ import annotations

from types import SimpleNamespace

import pytest

from reticent.errors import SchemaError, VerificationError
from reticent.functions.secrets import random_id
from reticent.operators.execution import require_empty
from reticent.sources.folders import get_shared_dir
from reticent.sources.store import Store
from reticent.sources.tables import conform_to_schema
from tests.support import assert_same_rows, make_dataframe, collect_rows, stopping_at


def test_schema_error_lists_all_missing_and_mistyped_columns(spark):
    departments_df = make_dataframe(spark, [], "dept_id string, dept_name string")
    with pytest.raises(SchemaError, match="dept_id is string.*; division is missing"):
        conform_to_schema(departments_df, "departments")


def test_conform_to_schema_widens_integers_and_drops_extra_columns(spark):
    nation_df = make_dataframe(
        spark, [("x", "North", 1)], "note string, n_name string, n_nationkey int"
    )
    assert conform_to_schema(nation_df, "nation").dtypes == [
        ("n_nationkey", "bigint"),
        ("n_name", "string"),
    ]


def test_interrupted_write_leaves_previous_version_readable(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.write("numbers", spark.range(2))
    with stopping_at(tmp_path / "numbers"):
        store.write("numbers", spark.range(5, 9))
    assert_same_rows(store.read("numbers"), [(0,), (1,)])
    store.write("numbers", spark.range(7, 8))
    assert_same_rows(store.read("numbers"), [(7,)])
    assert_same_rows(store.read_appended("numbers"), [(0,), (1,), (7,)])


def test_write_with_explicit_version_is_idempotent(spark, tmp_path):
    store = Store(spark, tmp_path)
    first_df, second_df = (
        store.write("ids", spark.range(3).select(random_id().alias("id")), 4)
        for _ in "12"
    )
    assert_same_rows(second_df, collect_rows(first_df))
    assert store.next_version("ids") == 5


def test_withdrawn_table_is_unreadable_until_rewritten(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.withdraw("view")
    store.write("view", spark.range(1))
    store.withdraw("view")
    with pytest.raises(LookupError):
        store.read("view")
    store.write("view", spark.range(3, 4))
    assert_same_rows(store.read("view"), [(3,)])


def test_release_is_withdrawn_when_verification_fails(spark, tmp_path):
    store = Store(spark, tmp_path)
    with pytest.raises(VerificationError), store.withdrawn_on_error("release"):
        require_empty(store.write("release", spark.range(1)), "leak")
    assert not store.exists("release")


def _make_session_stub(master: str, conf: dict[str, str]):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_dir(_make_session_stub("yarn", {"spark.checkpoint.dir": "/shared"}))
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(_make_session_stub("yarn", {}))
