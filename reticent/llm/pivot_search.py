"""Exact top-k maximum inner product search using a pivot-distance index (Jagadish et al. 2005).

Vectors are augmented with one component that gives them all the same norm, which reduces the
problem to nearest-neighbour search. Each vector is keyed by its nearest pivot and its distance to
that pivot, and each pivot's keys are range-partitioned into annuli. By the triangle inequality,
the gap between a query's and an annulus's distances to the pivot is a lower bound on the distance
between them. A query scans annuli in order of that bound, in rounds of increasing size, and stops
at the first one that cannot beat its k-th score. Pivots are fitted on a sample and affect only
speed, not recall: every vector is indexed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from reticent.llm.arrays import RaggedArray, concat_ranges
from reticent.llm.batches import iter_chunks
from reticent.operators.execution import (
    checkpoint,
    checkpoint_as_table,
    measure,
    spread,
)

_NUM_RINGS = 4
_BATCH_ROWS = 512
_FIRST_WAVE, _WAVE_GROWTH = 8, 8

# Tolerance on distance bounds, relative to the norms involved; far larger than any rounding error.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class _VectorSpace:
    """The `dimension`, `dtype` and maximum norm (`radius`) of the indexed vectors."""

    dimension: int
    dtype: type
    radius: float

    @property
    def no_score(self) -> int | float:
        return np.iinfo(np.int64).min if self.dtype is np.int64 else -np.inf

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        """Convert a list array to a matrix, truncating or zero-padding rows to `dimension`."""
        columns = concat_ranges(0, vectors.value_lengths().to_numpy())
        rows = vectors.value_parent_indices().to_numpy()
        in_bounds = columns < self.dimension
        matrix = np.zeros((len(vectors), self.dimension), self.dtype)
        matrix[rows[in_bounds], columns[in_bounds]] = vectors.flatten().to_numpy()[
            in_bounds
        ]
        return matrix

    def unpack(self, packed: bytes | np.ndarray) -> np.ndarray:
        return np.frombuffer(packed, self.dtype).reshape(-1, self.dimension)

    def lift(self, matrix: np.ndarray) -> np.ndarray:
        residual = self.radius**2 - np.square(matrix, dtype=float).sum(axis=1)
        return np.column_stack((matrix, np.sqrt(np.maximum(residual, 0))))

    def scores(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Compute inner products, using the floating-point fast path for integers only if exact."""
        if np.linalg.norm(queries.astype(float), axis=1).max() * self.radius >= 2**52:
            return queries @ vectors.T
        return (queries.astype(float) @ vectors.astype(float).T).astype(self.dtype)


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    sq_norms = np.square(points).sum(axis=1)[:, None] + np.square(pivots).sum(axis=1)
    return np.sqrt(np.maximum(sq_norms - 2 * points @ pivots.T, 0))


def _fit_pivots(sample: np.ndarray, num_pivots: int) -> tuple[np.ndarray, np.ndarray]:
    """Return k-means centroids and the distance quantiles that split each cluster into rings."""
    pivots = sample[:num_pivots].copy()
    for _ in range(8):
        nearest = _distances(sample, pivots).argmin(axis=1)
        for pivot in np.unique(nearest):
            pivots[pivot] = sample[nearest == pivot].mean(axis=0)
    used = np.unique(nearest)
    levels = np.arange(1, _NUM_RINGS) / _NUM_RINGS
    keys = np.linalg.norm(sample - pivots[nearest], axis=1)
    return pivots[used], np.array(
        [np.quantile(keys[nearest == pivot], levels) for pivot in used]
    )


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, _BATCH_ROWS)
            for start in range(0, len(batch), _BATCH_ROWS)
        )


def _clean_vectors(vectors: DataFrame, id_alias: str) -> DataFrame:
    is_invalid = (
        "exists(embedding, x -> NOT coalesce(abs(double(x)) < double('inf'), false))"
    )
    return (
        vectors.filter(f"vec_id IS NOT NULL AND NOT {is_invalid}")
        .groupBy(F.col("vec_id").cast("long").alias(id_alias))
        .agg(F.min("embedding").alias("embedding"))
    )


def _infer_dtype(vectors: DataFrame) -> type:
    is_integral = isinstance(
        vectors.schema["embedding"].dataType.elementType, IntegralType
    )
    return np.int64 if is_integral else np.float64


@dataclass(frozen=True)
class _IndexDirectory:
    """Index metadata: the pivots, and each annulus's id, min and max key, and block count."""

    space: _VectorSpace
    pivots: np.ndarray
    annuli: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    blocks: np.ndarray

    def locate(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Precompute query-to-pivot distances so that every round sorts annuli identically."""
        for batch in _split_batches(batches):
            queries = self.space.matrix(batch["embedding"])
            distances = _distances(
                np.pad(queries.astype(float), ((0, 0), (0, 1))), self.pivots
            )
            packed = (
                RaggedArray.from_matrix(matrix).to_binary()
                for matrix in (queries, distances)
            )
            yield pa.record_batch(
                [batch["query_id"], *packed], ["query_id", "query", "distances"]
            )

    def visit(
        self, probe_range: slice, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield one row per annulus and batch of queries that must scan it in this round."""
        for batch in _split_batches(batches):
            queries = self.space.unpack(RaggedArray.from_binary(batch["query"]).values)
            min_scores = batch["floor"].fill_null(self.space.no_score).to_numpy()
            sq_norms = (
                np.square(queries, dtype=float).sum(axis=1) + self.space.radius**2
            )
            radii = np.sqrt(
                np.maximum(sq_norms - 2.0 * min_scores, 0)
            ) + _TOLERANCE * np.sqrt(sq_norms)
            distances = RaggedArray.from_binary(
                batch["distances"], float
            ).values.reshape(len(batch), -1)
            keys = distances[:, self.annuli // _NUM_RINGS]
            bounds = np.maximum(keys - self.outer, self.inner - keys)
            to_scan = np.zeros(bounds.shape, bool)
            np.put_along_axis(
                to_scan, np.argsort(bounds, kind="stable")[:, probe_range], True, axis=1
            )
            to_scan &= bounds <= radii[:, None]
            for annulus in np.flatnonzero(to_scan.any(axis=0)):
                rows = to_scan[:, annulus]
                visit = {
                    "annulus": self.annuli[annulus],
                    "blocks": self.blocks[annulus],
                    "low": (keys[rows, annulus] - radii[rows]).min(),
                    "high": (keys[rows, annulus] + radii[rows]).max(),
                    "query_ids": batch["query_id"].to_numpy()[rows].tobytes(),
                    "queries": queries[rows].tobytes(),
                    "floors": min_scores[rows].tobytes(),
                }
                yield pa.RecordBatch.from_pylist([visit])


def _scan_block(
    space: _VectorSpace, k: int, skip_own: bool, visit: dict
) -> pa.RecordBatch:
    """Return each query's top `k` matches in one block, scanning only the candidate key range."""
    keys = np.frombuffer(visit["keys"])
    key_range = slice(
        keys.searchsorted(visit["low"]), keys.searchsorted(visit["high"], "right")
    )
    ids = np.frombuffer(visit["ids"], np.int64)[key_range]
    query_ids = np.frombuffer(visit["query_ids"], np.int64)
    scores = space.scores(
        space.unpack(visit["queries"]), space.unpack(visit["vectors"])[key_range]
    )
    min_scores = np.frombuffer(visit["floors"], space.dtype)
    if len(ids) > k + 1:
        min_scores = np.maximum(min_scores, np.partition(scores, -k - 1)[:, -k - 1])
    is_candidate = scores >= min_scores[:, None]
    if skip_own:
        is_candidate &= query_ids[:, None] != ids
    rows, columns = np.nonzero(is_candidate)
    order = np.lexsort((ids[columns], -scores[rows, columns], rows))
    top_k = order[np.arange(len(rows)) - rows.searchsorted(rows) < k]
    rows, columns = rows[top_k], columns[top_k]
    matches = {
        "query_id": query_ids[rows],
        "vec_id": ids[columns],
        "score": scores[rows, columns],
    }
    return pa.record_batch(matches)


def _pack_block(block: pa.Table) -> pa.Table:
    block = block.sort_by("key")
    packed = {
        "keys": block["key"].to_numpy().tobytes(),
        "ids": block["vec_id"].to_numpy().tobytes(),
        "vectors": RaggedArray.from_binary(block["vector"]).values.tobytes(),
    }
    return pa.Table.from_pylist(
        [block.select(["annulus", "block"])[:1].to_pylist()[0] | packed]
    )


@dataclass(frozen=True)
class PivotIndex:
    """A table of vector `blocks`, each sorted by key, and a directory of bounded size."""

    blocks: DataFrame
    directory: _IndexDirectory

    def search(self, queries: DataFrame, k: int, skip_own: bool = True) -> DataFrame:
        """Return each query's top `k` matches as `query_id`, 1-based `rank`, `vec_id` and `score`.

        `queries` must have the columns and numeric type of the indexed table; invalid and duplicate
        rows are handled as in `build_index`. `skip_own` excludes matches with the query's own id.
        Ties go to the smaller `vec_id`, and all vectors are returned if there are fewer than `k`.
        Query batches are shuffled to the blocks they need, so the number of queries is unlimited.
        """
        space = self.directory.space
        if k < 1 or _infer_dtype(queries) is not space.dtype:
            raise ValueError(
                "k must be positive, and queries of the index's number type"
            )
        spark = queries.sparkSession
        score_type = "long" if space.dtype is np.int64 else "double"
        match_schema = f"query_id long, vec_id long, score {score_type}"
        visit_schema = (
            "annulus long, blocks long, low double, high double, "
            "query_ids binary, queries binary, floors binary"
        )

        def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in iter_chunks(batch["vectors"]):
                    yield from map(
                        partial(_scan_block, space, k, skip_own),
                        batch[rows].to_pylist(),
                    )

        query_distances = checkpoint(
            _clean_vectors(queries, "query_id").mapInArrow(
                self.directory.locate, "query_id long, query binary, distances binary"
            )
        )
        window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        top_k = spark.range(0).selectExpr(
            "id AS query_id",
            "id AS vec_id",
            f"CAST(id AS {score_type}) AS score",
            "0 AS rank",
        )
        probe_range = slice(0, _FIRST_WAVE)
        while probe_range.start < len(self.directory.annuli):
            min_scores = top_k.filter(F.col("rank") == k).selectExpr(
                "query_id", "score AS floor"
            )
            # Sort so that a retried task gets the same query batches.
            visits = (
                query_distances.join(min_scores, "query_id", "left")
                .sortWithinPartitions("query_id")
                .mapInArrow(partial(self.directory.visit, probe_range), visit_schema)
                .withColumn("block", F.expr("explode(sequence(0, blocks - 1))"))
                .transform(spread, "annulus", "block")
            )
            matches = visits.join(self.blocks, ["annulus", "block"]).mapInArrow(
                scan, match_schema
            )
            ranked = (
                top_k.drop("rank")
                .union(matches)
                .withColumn("rank", F.row_number().over(window))
            )
            top_k = checkpoint(ranked.filter(F.col("rank") <= k))
            probe_range = slice(probe_range.stop, probe_range.stop * _WAVE_GROWTH)
        return top_k.select("query_id", "rank", "vec_id", "score")


def build_index(
    vectors: DataFrame,
    block_rows: int = 2048,
    max_pivots: int = 1024,
    sample_rows: int = 8192,
) -> PivotIndex:
    """Index the `embedding` of every `vec_id`, fitting pivots on at most `sample_rows` rows.

    Integer components give exact scores as long as the scores fit in 64 bits. Each annulus is
    split into blocks of about `block_rows` rows, so heavily duplicated vectors do not cause skew.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Short and
    empty vectors are zero-padded. Duplicate ids keep the lexicographically smallest vector. Other
    columns are ignored, and an empty index returns no matches.
    """
    valid_df = checkpoint(_clean_vectors(vectors, "vec_id"))
    count, dimension, radius = valid_df.selectExpr(
        "count(*)",
        "greatest(max(size(embedding)), 1)",
        "coalesce(sqrt(max(reduce(embedding, 0D, (total, x) -> total + double(x) * x))), 0D)",
    ).first()
    space = _VectorSpace(dimension, _infer_dtype(vectors), radius)
    sampled = (
        valid_df.orderBy(F.xxhash64("vec_id")).limit(sample_rows).toArrow()["embedding"]
    )
    sample = (
        space.matrix(sampled.combine_chunks()) if count else np.zeros((1, dimension))
    )
    num_pivots = min(max_pivots, 2 * count // (_NUM_RINGS * block_rows) + 1)
    pivots, ring_edges = _fit_pivots(space.lift(sample), num_pivots)

    def assign_annuli(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            matrix = space.matrix(batch["embedding"])
            distances = _distances(space.lift(matrix), pivots)
            pivot = distances.argmin(axis=1)
            key = distances.min(axis=1)
            annulus = _NUM_RINGS * pivot + (key[:, None] > ring_edges[pivot]).sum(
                axis=1
            )
            columns = [
                batch["vec_id"],
                RaggedArray.from_matrix(matrix).to_binary(),
                annulus,
                key,
            ]
            yield pa.record_batch(columns, ["vec_id", "vector", "annulus", "key"])

    schema = "vec_id long, vector binary, annulus long, key double"
    keyed_df = checkpoint(valid_df.mapInArrow(assign_annuli, schema))
    annuli = measure(
        keyed_df.groupBy("annulus").agg(
            F.min("key").alias("inner"),
            F.max("key").alias("outer"),
            F.ceil(F.count("*") / block_rows).alias("blocks"),
        )
    )
    blocks = (
        keyed_df.join(annuli.lookup.select("annulus", "blocks"), "annulus")
        .withColumn("block", F.expr("pmod(xxhash64(vec_id), blocks)"))
        .groupBy("annulus", "block")
        .applyInArrow(
            _pack_block,
            "annulus long, block long, keys binary, ids binary, vectors binary",
        )
    )
    metadata = (
        column.to_numpy() for column in annuli.rows.toArrow().sort_by("annulus").columns
    )
    return PivotIndex(
        checkpoint_as_table(blocks), _IndexDirectory(space, pivots, *metadata)
    )
