"""The secret pseudonym map, which assigns each person one independent ID per release.

Random IDs are regenerated each time a DataFrame is evaluated, so the result of any function
here that generates them must be written to storage before it is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reticent.functions.secrets import hmac_sha256, random_id
from reticent.operators.joins import null_safe_join, union_by_name
from reticent.operators.rows import append_rows

# The map's public ID column for each domain (one domain per release).
ID_COLUMNS = {"name": "name_public_id", "salary": "salary_public_id"}


def _random_id_columns() -> dict[str, Column]:
    return {column: random_id() for column in ID_COLUMNS.values()}


def build_random_map(people: DataFrame) -> DataFrame:
    """Build a map with new random IDs for each row of `people`."""
    return people.select("emp_id").withColumns(_random_id_columns())


def build_keyed_map(people: DataFrame, secret: str, epoch: int) -> DataFrame:
    """Build a map of HMAC IDs reproducible from `secret`; changing `epoch` rotates every ID."""
    spark = people.sparkSession
    return people.select("emp_id").withColumns(
        {
            column: hmac_sha256(
                spark, secret, F.expr(f"concat('{domain}:{epoch:d}:', emp_id)")
            )
            for domain, column in ID_COLUMNS.items()
        }
    )


def find_unmapped_keys(people: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the keys in `people` that are missing from the map."""
    return people.select("emp_id").join(mapping, "emp_id", "left_anti")


def extend_map(mapping: DataFrame, people: DataFrame) -> DataFrame:
    """Append a row with random IDs for each unmapped person, leaving existing rows unchanged."""
    return append_rows(
        mapping, find_unmapped_keys(people, mapping), defaults=_random_id_columns()
    )


def flag_new_rows(mapping: DataFrame, original_map: DataFrame) -> DataFrame:
    """Add `is_new`, which is true if the row's key is missing from `original_map`."""
    flagged = mapping.join(
        original_map.selectExpr("emp_id", "false AS is_new"), "emp_id", "left"
    )
    return flagged.fillna(True, ["is_new"])


def explode_public_ids(mapping: DataFrame) -> DataFrame:
    """Explode the ID columns into one row per `emp_id` and distinct non-null `public_id`."""
    distinct_ids_sql = f"array_distinct(array({', '.join(ID_COLUMNS.values())}))"
    exploded = mapping.selectExpr("emp_id", f"explode({distinct_ids_sql}) AS public_id")
    return exploded.filter("public_id IS NOT NULL")


def find_map_problems(mapping: DataFrame, people: DataFrame) -> DataFrame:
    """Validate the map for use in a release, returning one row per key and `problem`."""
    public_ids = explode_public_ids(mapping)
    duplicate_ids = public_ids.groupBy("public_id").count().filter("count > 1")
    violations = {
        "unmapped": find_unmapped_keys(people, mapping),
        "leaver": mapping.join(people, "emp_id", "left_anti"),
        "null_id": mapping.filter("name_public_id IS NULL OR salary_public_id IS NULL"),
        "same_ids": mapping.filter("name_public_id = salary_public_id"),
        "shared_id": null_safe_join(public_ids, duplicate_ids, ["public_id"])
        .select("emp_id")
        .distinct(),
    }
    problem_dfs = [
        df.selectExpr("emp_id", f"'{name}' AS problem")
        for name, df in violations.items()
    ]
    return union_by_name(*problem_dfs)
