"""Build and publish the names and salaries releases."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from reticent.linkage import pseudonyms
from reticent.operators.execution import run_concurrently, require_empty
from reticent.operators.joins import union_by_name
from reticent.sources.store import Store

# The (pseudonym column, value column) of each release.
RELEASE_COLUMNS = {
    "names": ("name_public_id", "full_name"),
    "salaries": ("salary_public_id", "salary"),
}
PSEUDONYM_MAP_PATH = "restricted/admin_map"


def split_releases(employees: DataFrame) -> dict[str, DataFrame]:
    """Split `employees` into releases keyed by the real `emp_id`, which leaves them linkable."""
    return {
        name: employees.select(value_column, "emp_id")
        for name, (_, value_column) in RELEASE_COLUMNS.items()
    }


def pseudonymized_releases(
    employees: DataFrame, mapping: DataFrame
) -> dict[str, DataFrame]:
    """Build each release keyed by its own pseudonym, excluding unmapped employees."""
    mapped = employees.join(mapping, "emp_id")
    return {name: mapped.select(*columns) for name, columns in RELEASE_COLUMNS.items()}


def sorted_releases(employees: DataFrame, mapping: DataFrame) -> dict[str, DataFrame]:
    """Build pseudonymized releases sorted by their own columns, so row position leaks nothing.

    `emp_id` is only a tiebreaker, which lets a large group of equal rows span several files.
    """
    mapped = employees.join(mapping, "emp_id")
    return {
        name: mapped.orderBy(*columns, "emp_id").select(*columns)
        for name, columns in RELEASE_COLUMNS.items()
    }


def _release_path(name: str, is_keyed: bool) -> str:
    return f"restricted/keyed/{name}" if is_keyed else f"public/{name}"


def publish_releases(
    store: Store, releases: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Replace each release by name and return the published data, read back from the store.

    Withdrawing a release does not delete its files, so a release that contains `emp_id` is
    written to `restricted/keyed/<name>`, never to `public/`.
    """

    def replace_release(name: str) -> DataFrame:
        is_keyed = "emp_id" in releases[name].columns
        store.withdraw(_release_path(name, not is_keyed))
        store.write(_release_path(name, is_keyed), releases[name])
        return store.read(_release_path(name, is_keyed))

    published = run_concurrently(
        store.spark, *(partial(replace_release, name) for name in releases)
    )
    return dict(zip(releases, published, strict=True))


def store_fresh_map(
    store: Store, employees: DataFrame, old_map: DataFrame, version: int
) -> DataFrame:
    """Generate and store new pseudonyms for everyone, unless this map `version` already exists."""
    people = union_by_name(
        old_map.select("emp_id"), pseudonyms.find_unmapped_keys(employees, old_map)
    )
    mapping = store.write(
        PSEUDONYM_MAP_PATH, pseudonyms.build_random_map(people), version
    )
    require_empty(
        pseudonyms.find_unmapped_keys(employees, mapping),
        "people joined since the map was drawn",
    )
    return mapping


def publish_unlinkable(
    store: Store,
    employees: DataFrame,
    mapping: DataFrame,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Withdraw both releases, republish them using `mapping`, and return their union.

    `aliases` optionally overrides the published names. Both are withdrawn if any ID is repeated.
    """
    aliases = {name: aliases[name] if aliases else name for name in RELEASE_COLUMNS}
    paths = [
        _release_path(alias, is_keyed)
        for alias in aliases.values()
        for is_keyed in (True, False)
    ]
    for path in paths:
        store.withdraw(path)
    with store.withdrawn_on_error(*paths):
        sorted_dfs = sorted_releases(employees, mapping)
        stored_dfs = publish_releases(
            store, {aliases[name]: df for name, df in sorted_dfs.items()}
        )
        published = union_releases(
            {name: stored_dfs[alias] for name, alias in aliases.items()}
        )
        duplicate_ids = published.groupBy("public_id").count().filter("count > 1")
        require_empty(duplicate_ids, "the releases share an identifier")
    return published


def union_releases(releases: Mapping[str, DataFrame]) -> DataFrame:
    """Union all pseudonymized releases, with `release_name` and `public_id` columns."""
    return union_by_name(
        *(
            releases[name].selectExpr(
                f"'{name}' AS release_name", f"{id_column} AS public_id", value_column
            )
            for name, (id_column, value_column) in RELEASE_COLUMNS.items()
        )
    )
