"""Named, versioned Parquet outputs with atomic writes.

Each write goes to its own directory, `<root>/<name>/v<version>-<attempt>`, and is committed
once Spark writes its success marker there. Nothing is overwritten, renamed or deleted, so
this works on object stores, and readers never see a partially written version.
Only one job may write to a store at a time. Expiring old versions is left to the storage
system's retention policy.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reticent.sources.folders import (
    create_marker,
    new_temp_path,
    read_text,
    list_subdirs_with_marker,
    write_text,
)

_SUCCESS_MARKER = "_SUCCESS"
_METADATA_FILE = "note.json"
_WITHDRAWN = "withdrawn"


def _version_prefix(version: int) -> str:
    return f"v{version:08d}-"


class Store:
    """Versioned output store for one job. `root` defaults to a new path in the shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_temp_path(spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(
        self, name: str, candidates: Iterable[int] | None = None
    ) -> dict[int, str]:
        """Map committed versions to their paths, oldest first, optionally limited to `candidates`."""
        prefix = (
            "v"
            if candidates is None
            else f"{{{','.join(map(_version_prefix, candidates))}}}"
        )
        version_dirs = list_subdirs_with_marker(
            self.spark, self.path(name), _SUCCESS_MARKER, prefix
        )
        return {
            int(d[1:].partition("-")[0]): f"{self.path(name)}/{d}" for d in version_dirs
        }

    def next_version(self, name: str) -> int:
        return max(self.versions(name), default=-1) + 1

    def location(self, name: str, version: int | None = None) -> str | None:
        """Return the path of `version` (default: latest), or None if it is missing or withdrawn."""
        candidates = None if version is None else [version]
        latest_dir = max(self.versions(name, candidates).values(), default=None)
        return (
            None
            if latest_dir is None or latest_dir.endswith(_WITHDRAWN)
            else latest_dir
        )

    def exists(self, name: str) -> bool:
        return self.location(name) is not None

    def _new_folder(self, name: str, version: int) -> str:
        return f"{self.path(name)}/{_version_prefix(version)}{uuid.uuid4().hex[:12]}"

    def write(
        self,
        name: str,
        df: DataFrame,
        version: int | None = None,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Write `df` as the next version of `name` and return the stored rows.

        Writing an explicit `version` is idempotent: if it is already committed, it is left
        unchanged. This makes a step safe to retry even when its output is nondeterministic.
        """
        if version is None:
            version = self.next_version(name)
            version_dir = None
        else:
            version_dir = self.location(name, version)
        if version_dir is None:
            version_dir = self._new_folder(name, version)
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.parquet(version_dir, partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(version_dir)

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Read the given `version` of `name` (default: latest)."""
        version_dir = self.location(name, version)
        if version_dir is None:
            raise LookupError(f"{self.root} has no table named {name}")
        return self.spark.read.parquet(version_dir)

    def read_appended(self, name: str) -> DataFrame:
        """Read the union of all versions of an append-only table."""
        return self.spark.read.parquet(*self.versions(name).values())

    def write_note(self, name: str, metadata: dict, version: int) -> None:
        """Write a small JSON document as `version` of `name`, unless it is already committed."""
        if not self.versions(name, [version]):
            version_dir = self._new_folder(name, version)
            write_text(
                self.spark, f"{version_dir}/{_METADATA_FILE}", json.dumps(metadata)
            )
            create_marker(self.spark, f"{version_dir}/{_SUCCESS_MARKER}")

    def read_note(self, name: str, version: int | None = None) -> dict | None:
        """Return the JSON document for `version` of `name` (default: latest), or None if absent."""
        version_dir = self.location(name, version)
        return version_dir and json.loads(
            read_text(self.spark, f"{version_dir}/{_METADATA_FILE}")
        )

    def withdraw(self, name: str) -> None:
        """Write a tombstone that hides `name` until it is written again, like dropping a view."""
        if self.exists(name):
            tombstone_dir = f"{self.path(name)}/{_version_prefix(self.next_version(name))}{_WITHDRAWN}"
            create_marker(self.spark, f"{tombstone_dir}/{_SUCCESS_MARKER}")

    @contextmanager
    def withdrawn_on_error(self, *names: str) -> Iterator[None]:
        """Withdraw all of `names` if the block that writes or verifies them raises."""
        try:
            yield
        except Exception:
            for name in names:
                self.withdraw(name)
            raise
