"""A versioned table with incremental upserts by key, whose cost scales with the batch size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reticent.operators.execution import checkpoint, get_parallelism
from reticent.operators.joins import null_safe_join, union_by_name
from reticent.operators.rows import empty_dataframe
from reticent.sources.folders import list_subdir_suffixes
from reticent.sources.store import Store

# A partition is compacted when it has more than this many layers.
MAX_LAYERS = 16

_PARTITION_COLUMN = "_partition"


class LiveTable:
    """A merge-on-read table in which each batch replaces all rows for a set of `key` values.

    Rows are hash-partitioned by the `filed_by` expressions, which default to the key. The partition
    count is the session's parallelism at the first write. A batch appends a layer, holding the
    affected keys and their new rows, only to the partitions it changes, and compacts any that
    exceed `MAX_LAYERS`. Each version's manifest lists every partition's layers and is written
    last, so a batch replayed after a restart sees the same state.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        key: Sequence[str],
        filed_by: Sequence[str] | None = None,
    ):
        self._store = store
        self._name = name
        self._key = list(key)
        self._filed_by = filed_by or key

    def _manifest(self, version: int | None) -> dict | None:
        return self._store.read_note(
            f"{self._name}/manifests", version and max(version, 0)
        )

    def _partition(self, manifest: dict) -> Column:
        return F.expr(
            f"pmod(xxhash64({', '.join(self._filed_by)}), {manifest['partitions']})"
        )

    def _add_layer(
        self, manifest: dict, kind: str, rows: DataFrame, version: int
    ) -> DataFrame:
        """Write `rows` as a partitioned layer and register it in `manifest`."""
        name = f"{self._name}/{kind}"
        partitioned = rows.withColumn(
            _PARTITION_COLUMN, self._partition(manifest)
        ).hint("rebalance", _PARTITION_COLUMN)
        stored = self._store.write(name, partitioned, version, _PARTITION_COLUMN)
        version_dir = self._store.location(name, version)
        for partition in list_subdir_suffixes(
            self._store.spark, version_dir, f"{_PARTITION_COLUMN}="
        ):
            layer = f"{kind}/{version_dir.rpartition('/')[2]}/{_PARTITION_COLUMN}={partition}"
            manifest["layers"].setdefault(partition, []).append(layer)
        return stored

    def _rows(self, manifest: dict, partitions: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        partition_layers = [
            manifest["layers"].get(partition, []) for partition in partitions
        ]
        paths = [
            self._store.path(f"{self._name}/{layer}")
            for layers in partition_layers
            for layer in layers
        ]
        if not paths:
            return empty_dataframe(self._store.spark, schema)
        layer_schema = (
            StructType(list(schema)).add("_clears", "boolean").add("_version", "long")
        )
        stored = self._store.spark.read.schema(layer_schema).parquet(*paths)
        rows = stored.filter("_clears IS NULL")
        if max(map(len, partition_layers)) > 1:
            latest_versions = (
                stored.filter("_clears")
                .groupBy(*self._key)
                .agg(F.expr("max(_version) AS _last"))
            )
            rows = null_safe_join(rows, latest_versions, self._key, "left").filter(
                "_version <=> _last"
            )
        return rows.select(*schema.names)

    def _blank(self, rows: DataFrame) -> dict:
        """Return an empty manifest, saving the layout first in case settings change on restart."""
        layout = {
            "schema": rows.schema.jsonValue(),
            "partitions": get_parallelism(self._store.spark),
        }
        self._store.write_note(f"{self._name}/layout", layout, 0)
        return self._store.read_note(f"{self._name}/layout", 0) | {"layers": {}}

    def start_from(self, rows: DataFrame) -> DataFrame:
        """Write `rows` as the initial snapshot unless one exists, and return version 0."""
        if not self._manifest(0):
            manifest = self._blank(rows)
            self._add_layer(manifest, "snapshots", rows, 0)
            self._store.write_note(f"{self._name}/manifests", manifest, 0)
        return self.read(0)

    def replace(self, version: int, keys: DataFrame, rows: DataFrame) -> DataFrame:
        """Replace all rows for `keys` with `rows`, and return the rows as written."""
        manifest = self._manifest(version - 1) or self._blank(rows)
        changes = union_by_name(rows, keys.selectExpr(*self._key, "true AS _clears"))
        versioned = changes.selectExpr("*", f"{version}L AS _version")
        stored = self._add_layer(manifest, "changes", versioned, version)
        to_compact = [
            part
            for part, layers in manifest["layers"].items()
            if len(layers) > MAX_LAYERS
        ]
        if to_compact:
            snapshot = self._rows(manifest, to_compact)
            manifest["layers"] |= {partition: [] for partition in to_compact}
            self._add_layer(manifest, "snapshots", snapshot, version)
        self._store.write_note(f"{self._name}/manifests", manifest, version)
        return stored.filter("_clears IS NULL").select(*rows.columns)

    def fold(
        self, version: int, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Merge `rows` with the existing rows for the same keys, and return the merged rows.

        If `combine` drops all new rows for a key, that key is neither updated nor returned.
        """
        rows = checkpoint(combine(rows))
        keys = rows.select(*self._key).distinct()
        if self._manifest(version - 1):
            rows = combine(union_by_name(rows, self.matching(keys, version - 1)))
        return self.replace(version, keys, rows)

    def filed_with(self, keys: DataFrame, version: int) -> DataFrame:
        """Return all rows in the partitions that `keys` hash to, as of `version`."""
        manifest = self._manifest(version)
        partition_ids = keys.select(self._partition(manifest)).distinct().collect()
        return self._rows(manifest, (str(row[0]) for row in partition_ids))

    def matching(self, keys: DataFrame, version: int) -> DataFrame:
        """Return the rows that match a row of `keys` on all its columns, as of `version`."""
        return null_safe_join(
            self.filed_with(keys, version), keys, keys.columns, "left_semi"
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the full table as of `version`, or the latest version by default."""
        manifest = self._manifest(version)
        if manifest is None:
            raise LookupError(f"{self._store.root} has no table named {self._name}")
        return self._rows(manifest, manifest["layers"])
