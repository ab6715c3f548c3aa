"""Schema-validated readers for the input tables.

Each table is stored at `<data_dir>/<name>.parquet`, as a single file or a directory of files.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reticent.errors import SchemaError
from reticent.operators.execution import run_concurrently
from reticent.sources.folders import is_empty_dir, is_dir
from reticent.sources.schemas import TABLES

# (stored type, declared type) pairs that can be cast losslessly.
_TYPE_WIDENINGS = {
    ("int", "bigint"),
    ("smallint", "bigint"),
    ("smallint", "int"),
    ("tinyint", "int"),
}


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select and cast the declared columns of table `name`, raising `SchemaError` on a mismatch.

    Reading Parquet with an explicit schema would fill a missing column with nulls, and an audit
    of that column would silently find nothing, so the stored schema is validated instead.
    """
    actual = dict(df.dtypes)
    expected = TABLES[name].columns
    mismatches = [
        f"{column} is {actual.get(column, 'missing')}, expected {dtype}"
        for column, dtype in expected.items()
        if actual.get(column) != dtype
        and (actual.get(column), dtype) not in _TYPE_WIDENINGS
    ]
    if mismatches:
        raise SchemaError(f"{name}: {'; '.join(mismatches)}")
    return df.selectExpr(
        *(
            c if actual[c] == dtype else f"CAST({c} AS {dtype}) AS {c}"
            for c, dtype in expected.items()
        )
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table and conform it to its declared schema."""
    return conform_to_schema(spark.read.parquet(f"{data_dir}/{name}.parquet"), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables concurrently, validating every schema before returning."""
    return run_concurrently(
        spark, *(partial(read_table, spark, data_dir, name) for name in names)
    )


def fingerprint_table_files(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Hash the paths, sizes and modification times of the tables' files without opening them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load([f"{data_dir}/{name}.parquet" for name in names])
    return files.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a log table with its declared schema, picking up new files as they arrive.

    Existing files are validated against the schema first.
    """
    path = f"{data_dir}/{name}.parquet"
    if not is_empty_dir(spark, path):
        read_table(spark, data_dir, name)
    if not is_dir(spark, path):
        # The file stream source accepts only directories and globs; this glob matches just the file.
        path = f"{data_dir}/{{{name}}}.parquet"
    reader = spark.readStream.schema(
        ", ".join(map(" ".join, TABLES[name].columns.items()))
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
