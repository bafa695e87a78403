"""Exact top-k inner-product search as a Voronoi kNN join (Lu et al., 2012).

Data vectors are mapped onto a sphere by adding one coordinate, and queries are normalised onto it, so a larger
inner product means a smaller distance. Both are assigned to the cell of their nearest pivot. Each cell is
summarised by the radius of its queries and the distances of its k + 1 nearest data vectors. These summaries alone
give each cell a search radius that contains all results for its queries. Neighbouring cells are grouped, and a data
vector is replicated only to groups with a cell whose search radius covers it. Each group is then searched locally
using the integer vectors.

To handle skew, each group is split into tiles with a bounded number of queries and data vectors, which spreads a
dense cell across many tasks. Unclustered data, such as uniform high-dimensional vectors, cannot be pruned, so
every tile must be computed.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    floor,
    forall,
    row_number,
    when,
    xxhash64,
)

from tallylake.llm import arrays
from tallylake.scratch import materialise

# Capped because pivots are broadcast and their summaries (k + 1 distances each) are collected to the driver.
MAX_PIVOTS = 1_024
# Added to each distance bound. Rounding error on the unit sphere is far smaller.
_DISTANCE_TOLERANCE = 1e-6
_MIN_GROUPS = 8
# Number of rows whose distances or scores a task holds in memory at a time.
_ROWS_PER_CHUNK = 512

_GROUPED_VECTOR_SCHEMA = "vec_id long, vector array<long>, group long"


class _CellSummary(NamedTuple):
    """The pivot, query radius, search radius (``reach``) and group of each cell."""

    centres: np.ndarray
    radii: np.ndarray
    reach: np.ndarray
    groups: np.ndarray


@dataclass(frozen=True)
class _SphereTransform:
    """Maps vectors of up to ``width`` dimensions onto the unit sphere. ``radius`` bounds the data vectors' norms."""

    width: int
    radius: float

    def data(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        scaled = _to_matrix(vectors, self.width) / self.radius
        return np.c_[scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]

    def queries(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Normalise queries to unit length. A zero vector stays at the origin, equidistant from all data vectors."""
        matrix = _to_matrix(vectors, self.width + 1).astype(float)
        return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)


def quantise_vector(vector: Column, scale: int = 64) -> Column:
    """Map each component x to floor(scale * x), or to null if x is null, not finite or would overflow 64 bits."""

    def quantise_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return F.transform(vector, quantise_component)


def top_k_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 20,
    pivots: int | None = None,
    tile_queries: int = 4_096,
    tile_data: int = 4_096,
) -> DataFrame:
    """Return each query's ``k`` largest inner products as (query_id, rank, vec_id, score).

    Both inputs are (vec_id, vector) with integer components. Ties go to the smaller vec_id. A query never matches
    its own id, and matches all other rows if there are fewer than k. Rows with a null id, vector or component are
    dropped. Short vectors are zero-padded. Duplicate ids are resolved by keeping the greatest vector. Raises
    ValueError if the norms are so large that a score could overflow 64 bits. ``pivots`` defaults to eight times
    the square root of the number of queries; neither it nor the tile sizes affect the result.
    """
    spark = data.sparkSession
    queries = materialise(_clean_vectors(queries))
    data = materialise(_clean_vectors(data))
    (n_queries, query_width, max_query_norm), (n_data, data_width, radius) = (
        _compute_vector_stats(queries),
        _compute_vector_stats(data),
    )
    if not n_queries or not n_data or k < 1:
        return spark.createDataFrame(
            [], "query_id long, rank int, vec_id long, score long"
        )
    if max_query_norm * radius >= 2**62:
        raise ValueError(
            "The vectors are so long that their inner products could exceed 64 bits."
        )
    sphere = _SphereTransform(max(query_width, data_width), max(radius, 1.0))
    n_pivots = min(pivots or 8 * math.isqrt(n_queries), MAX_PIVOTS)
    pivot_sample = (
        queries.orderBy(xxhash64("vec_id"), "vec_id").limit(n_pivots).toArrow()
    )
    centres = np.unique(sphere.queries(pivot_sample["vector"]), axis=0)
    n_groups = max(math.ceil(n_queries / tile_queries), _MIN_GROUPS)
    cells = spark.sparkContext.broadcast(
        tuple(_summarise_cells(queries, data, sphere, centres, n_groups, k))
    )
    grouped_queries = queries.mapInArrow(
        partial(_assign_query_groups, sphere, cells), _GROUPED_VECTOR_SCHEMA
    )
    replicas = data.mapInArrow(
        partial(_replicate_to_groups, sphere, cells), _GROUPED_VECTOR_SCHEMA
    )

    grids = _count_tiles_per_group(grouped_queries, "rows", tile_queries).join(
        _count_tiles_per_group(replicas, "columns", tile_data), "group"
    )
    grids = broadcast(spark.createDataFrame(grids.toArrow()))
    exact_dtype = np.float64 if max_query_norm * radius < 2**52 else np.int64
    tiles = _tiles(grouped_queries, grids, "row", "column").cogroup(
        _tiles(replicas, grids, "column", "row")
    )
    candidates = tiles.applyInArrow(
        lambda query_tile, data_tile: _compute_tile_top_k(
            query_tile, data_tile, sphere.width, k, exact_dtype
        ),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _clean_vectors(rows: DataFrame) -> DataFrame:
    typed_df = rows.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    valid_df = typed_df.where(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    return valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _compute_vector_stats(rows: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, maximum dimension and maximum L2 norm."""
    norm_expr = "sqrt(aggregate(vector, 0d, (total, x) -> total + double(x) * x))"
    return rows.selectExpr("count(*)", "max(size(vector))", f"max({norm_expr})").first()


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[
        np.arange(width)
        < arrays.combine_chunks(vectors).value_lengths().to_numpy()[:, None]
    ] = arrays.flatten_to_numpy(vectors)
    return matrix


def _pairwise_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squared_distances = (
        np.square(points).sum(axis=1)[:, None]
        + np.square(centres).sum(axis=1)
        - 2 * points @ centres.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _summarise_cells(
    queries: DataFrame,
    data: DataFrame,
    sphere: _SphereTransform,
    centres: np.ndarray,
    n_groups: int,
    k: int,
) -> _CellSummary:
    """Compute each cell's search radius, an upper bound on the distance from its pivot to its queries' results.

    If k + 1 data vectors are within d of the pivot, they are within d + radius of each query, and at most one of
    them is the query itself. Any closer vector is therefore within d + 2 * radius of the pivot.
    """
    broadcast_centres = data.sparkSession.sparkContext.broadcast(centres)

    def assign_cells(
        rows: DataFrame, transform: Callable[[pa.Array], np.ndarray]
    ) -> DataFrame:
        def assign_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, distances in _with_distances(
                batches, transform, broadcast_centres.value
            ):
                yield pa.record_batch(
                    {
                        "cell": distances.argmin(axis=1),
                        "distance": distances.min(axis=1),
                    }
                )

        return rows.mapInArrow(assign_batches, "cell long, distance double")

    rank = row_number().over(Window.partitionBy("cell").orderBy("distance"))
    nearest = (
        assign_cells(data, sphere.data)
        .withColumn("rank", rank)
        .where(col("rank") <= k + 1)
        .toArrow()
    )
    pivot_distances = _pairwise_distances(centres, centres)
    data_cells = nearest["cell"].to_numpy()
    data_distances = nearest["distance"].to_numpy()
    (radii, search_radii), query_counts = np.full((2, len(centres)), -np.inf), np.zeros(
        len(centres)
    )
    summaries = (
        assign_cells(queries, sphere.queries)
        .groupBy("cell")
        .agg(F.count("*"), F.max("distance"))
    )
    for cell, query_count, radius in summaries.collect():
        knn_bound = (
            np.partition(pivot_distances[cell, data_cells] + data_distances, k)[k]
            if len(data_cells) > k
            else np.inf
        )
        radii[cell], query_counts[cell] = radius + _DISTANCE_TOLERANCE, query_count
        search_radii[cell] = knn_bound + 2 * radii[cell] + _DISTANCE_TOLERANCE
    return _CellSummary(
        centres, radii, search_radii, _partition_cells(centres, query_counts, n_groups)
    )


def _partition_cells(
    centres: np.ndarray, query_counts: np.ndarray, count: int
) -> np.ndarray:
    """Assign cells to groups by repeatedly bisecting the group with the most queries along its principal axis."""
    groups = np.zeros(len(centres), np.int64)
    for new_group in range(1, min(count, len(centres))):
        largest_group = np.where(
            np.bincount(groups) > 1, np.bincount(groups, query_counts), -1
        ).argmax()
        members = np.flatnonzero(groups == largest_group)
        centred = centres[members] - centres[members].mean(axis=0)
        members = members[
            np.argsort(centred @ np.linalg.svd(centred, full_matrices=False).Vh[0])
        ]
        split_index = np.searchsorted(
            np.cumsum(query_counts[members]), query_counts[members].sum() / 2
        )
        groups[members[max(split_index, 1) :]] = new_group
    return groups


def _with_distances(
    batches: Iterator[pa.RecordBatch],
    transform: Callable[[pa.Array], np.ndarray],
    centres: np.ndarray,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_CHUNK):
            chunk = batch.slice(offset, _ROWS_PER_CHUNK)
            yield chunk, _pairwise_distances(transform(chunk["vector"]), centres)


def _assign_query_groups(
    sphere: _SphereTransform, shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Label each query with the group of its cell."""
    cells = _CellSummary(*shared.value)
    for chunk, distances in _with_distances(batches, sphere.queries, cells.centres):
        # Rounding may break ties differently than in the summary pass, so only consider cells whose radius covers the query.
        eligible_distances = np.where(distances <= cells.radii, distances, np.inf)
        yield chunk.append_column(
            "group", pa.array(cells.groups[eligible_distances.argmin(axis=1)])
        )


def _replicate_to_groups(
    sphere: _SphereTransform, shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each data vector once for every group with a cell whose search radius covers it."""
    cells = _CellSummary(*shared.value)
    cell_order = np.argsort(cells.groups)
    group_starts, _ = arrays.find_runs(cells.groups[cell_order])
    for chunk, distances in _with_distances(
        batches, sphere.data, cells.centres[cell_order]
    ):
        in_range = np.logical_or.reduceat(
            distances <= cells.reach[cell_order], group_starts, axis=1
        )
        for group in np.flatnonzero(in_range.any(axis=0)):
            replicas = chunk.filter(in_range[:, group])
            yield replicas.append_column(
                "group", pa.array(np.full(len(replicas), group))
            )


def _count_tiles_per_group(placed: DataFrame, name: str, size: int) -> DataFrame:
    return placed.groupBy("group").agg(ceil(F.count("*") / size).alias(name))


def _tiles(placed: DataFrame, grids: DataFrame, own: str, every: str) -> GroupedData:
    """Hash-partition vectors along the ``own`` axis of their group's grid and replicate them along the ``every`` axis."""
    axis_exprs = [
        f"pmod(xxhash64(vec_id), {own}s) as {own}",
        f"explode(sequence(0, {every}s - 1)) as {every}",
    ]
    return (
        placed.join(grids, "group")
        .selectExpr("group", *axis_exprs, "vec_id", "vector")
        .groupBy("group", "row", "column")
    )


def _compute_tile_top_k(
    queries: pa.Table, data: pa.Table, width: int, k: int, exact_dtype: type
) -> pa.Table:
    """Find the top k + 1 matches for each query in one tile, then drop self-matches."""
    data = data.sort_by("vec_id")
    query_matrix, data_matrix = (
        _to_matrix(table["vector"], width).astype(exact_dtype)
        for table in (queries, data)
    )
    chunks = np.array_split(query_matrix, len(query_matrix) // _ROWS_PER_CHUNK + 1)
    columns, scores = map(
        np.concatenate,
        zip(*(_top_k_per_row(chunk @ data_matrix.T, k + 1) for chunk in chunks)),
    )
    query_ids = queries["vec_id"].to_numpy().repeat(min(k + 1, len(data)))
    vec_ids = data["vec_id"].to_numpy()[columns]
    top_matches = pa.table(
        {"query_id": query_ids, "vec_id": vec_ids, "score": scores.astype(np.int64)}
    )
    return top_matches.filter(query_ids != vec_ids)


def _top_k_per_row(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened column indices and values of each row's top ``count`` scores. Ties go to the lower index."""
    top_mask = np.ones(scores.shape, bool)
    if scores.shape[1] > count:
        cutoff = np.partition(scores, -count, axis=1)[:, [-count]]
        above, tied = scores > cutoff, scores == cutoff
        top_mask = above | tied & (
            tied.cumsum(axis=1, dtype=np.int32)
            <= count - above.sum(axis=1, keepdims=True)
        )
    return np.nonzero(top_mask)[1], scores[top_mask]
