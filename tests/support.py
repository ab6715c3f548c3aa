"""Helpers for building small test databases and comparing query results."""

from __future__ import annotations

import pickletools
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from reticent.definitions import build_definition
from reticent.sources.schemas import TABLES
from reticent.sources.store import Store

BASE_TIMESTAMP = datetime(2025, 1, 1, tzinfo=timezone.utc)


def at(minutes: float) -> datetime:
    return BASE_TIMESTAMP + timedelta(minutes=minutes)


def money(amount: int | str) -> Decimal:
    return Decimal(amount).quantize(Decimal("0.0001"))


def _arrow_type(dtype: str) -> pa.DataType:
    if dtype.startswith("array<"):
        return pa.list_(_arrow_type(dtype[len("array<") : -1]))
    if dtype.startswith("struct<"):
        fields = (field.split(":") for field in dtype[len("struct<") : -1].split(","))
        return pa.struct(
            [(name, _arrow_type(field_type)) for name, field_type in fields]
        )
    return {
        "bigint": pa.int64(),
        "int": pa.int32(),
        "double": pa.float64(),
        "boolean": pa.bool_(),
        "string": pa.string(),
        "timestamp": pa.timestamp("us", "UTC"),
        "decimal(19,4)": pa.decimal128(19, 4),
    }[dtype]


def _rows_to_arrow(
    rows: Iterable[Sequence], columns: Iterable[Sequence[str]]
) -> pa.Table:
    schema = pa.schema([(column, _arrow_type(dtype)) for column, dtype in columns])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the schema of table `name`, padding short rows with nulls."""
    return _rows_to_arrow(rows, TABLES[name].columns.items())


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Rows under `columns`, which read like "name string, amount decimal(19,4)"."""
    return spark.createDataFrame(
        _rows_to_arrow(rows, (c.split(" ") for c in schema.split(", ")))
    )


def write_database(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write every declared table to `data_dir` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC regardless of the system time zone."""
    columns = (result.toArrow() if isinstance(result, DataFrame) else result).columns
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_same_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    assert Counter(collect_rows(result)) == Counter(expected)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).arrow().read_all()


def run_reference_query(data_dir: str, name: str) -> pa.Table:
    """Run the reference SQL definition `name` in DuckDB and return its result."""
    return run_sql(data_dir, build_definition(name))


def read_stored_rows(store: Store, name: str) -> list[tuple]:
    """Read the rows of a stored table in part-file order."""
    files = sorted(Path(store.location(name)).glob("part-*"))
    return [row for file in files for row in collect_rows(pq.read_table(file))]


_UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
]


def assert_scalable(df: DataFrame) -> None:
    """Assert the plan has no Cartesian product, nested loop join or row-at-a-time Python UDF."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [operator for operator in _UNSCALABLE_OPERATORS if operator in plan]


def with_plan_check(action: Callable, get_df: Callable[..., DataFrame]) -> Callable:
    """Wrap a method to check a DataFrame's plan before materialization replaces it with a scan."""

    def wrapper(instance, *args, **kwargs):
        assert_scalable(get_df(instance))
        return action(instance, *args, **kwargs)

    return wrapper


def with_pickle_by_value_check(dumps: Callable) -> Callable:
    """Wrap the task serializer to fail if unpickling a task would import `reticent`."""

    def wrapper(serializer, task) -> bytes:
        pickled = dumps(serializer, task)
        stack = []
        memo = []
        for opcode, argument, _ in pickletools.genops(pickled):
            if opcode.name == "STACK_GLOBAL":
                assert not stack[-2].startswith("reticent"), stack[-2:]
            if opcode.name == "MEMOIZE":
                memo.append(stack[-1])
            elif opcode.name != "FRAME":
                stack.append(
                    memo[argument] if opcode.name.endswith("GET") else argument
                )
        return pickled

    return wrapper


_failure_points: set[str] = set()


def with_fault_injection(write: Callable) -> Callable:
    """Wrap `Store.write` to fail on the table paths registered by `stopping_at`."""

    def wrapper(store, name, *args, **kwargs):
        if store.path(name) not in _failure_points:
            return write(store, name, *args, **kwargs)
        previous_location = store.location(name)
        result = write(store, name, *args, **kwargs)
        if store.location(name) != previous_location:
            Path(store.location(name), "_SUCCESS").unlink()
            raise RuntimeError("stopped here")
        return result

    return wrapper


@contextmanager
def stopping_at(table_path: Path | str) -> Iterator[None]:
    """Inject and expect a write failure that leaves data files without a `_SUCCESS` marker."""
    _failure_points.add(str(table_path))
    try:
        with pytest.raises(Exception, match="stopped here"):
            yield
    finally:
        _failure_points.remove(str(table_path))
