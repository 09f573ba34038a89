"""Exact top-k inner product search, using branch-and-bound over dimension-major vectors."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulastat.llm.arrays import chunks, parent_row_indices, positions_in_row
from aulastat.sinks import materialize

BLOCK_DIMENSIONS = 8

_HITS_SCHEMA = pa.schema(dict.fromkeys(["query_id", "vec_id", "score"], pa.int64()))
# Batch sizes at which the score matrix fits in the CPU cache.
_QUERIES_AT_ONCE, _CANDIDATES_AT_ONCE = 64, 1024
# Below this fraction of unpruned pairs, sparse scoring is cheaper than matrix multiplication.
_SPARSE_THRESHOLD = 0.04
_NO_SCORE = np.iinfo(np.int64).min


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, tile_rows: int = 16_384
) -> DataFrame:
    """Return each query's top `k` candidates as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs have a `vec_id` and an integer `vector`; other columns are ignored. A query never
    matches its own id, and ties go to the smaller id. Both sides are hash-partitioned into buckets
    of about `tile_rows` and searched one pair of buckets (a tile) at a time, so nothing is broadcast
    and duplicate vectors do not cause skew. Only `k` rows per query and tile are merged.

    Rows are dropped if the id, the vector or a component is null, or if the vector is so large
    that a score could overflow 64 bits. Missing dimensions count as zero. Rows are deduplicated by
    id, keeping the greatest vector. If either input is empty, so is the result.
    """
    queries, candidates = materialize(_clean_vectors(queries)), materialize(
        _clean_vectors(candidates)
    )
    grid_rows, grid_cols = (
        max(1, ceil(df.count() / tile_rows)) for df in (queries, candidates)
    )

    def assign_bucket(n_buckets: int) -> Column:
        return F.pmod(F.hash("vec_id"), F.lit(n_buckets))

    def explode_buckets(n_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        return (
            _search_tile(left, right, k)
            if len(left) and len(right)
            else _HITS_SCHEMA.empty_table()
        )

    left = queries.select(
        "*",
        assign_bucket(grid_rows).alias("row"),
        explode_buckets(grid_cols).alias("column"),
    )
    right = candidates.select(
        "*",
        explode_buckets(grid_rows).alias("row"),
        assign_bucket(grid_cols).alias("column"),
    )
    tiles = left.groupBy("row", "column").cogroup(right.groupBy("row", "column"))
    hits = tiles.applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


class VerticalVectors:
    """Vectors as `blocks[block, dimension, vector]`, with the L2 norm `remaining` after each block."""

    def __init__(self, dimension_major: np.ndarray):
        shape = (-1, BLOCK_DIMENSIONS, dimension_major.shape[1])
        self.blocks = np.ascontiguousarray(dimension_major).reshape(shape)
        squared_norms = np.square(self.blocks, dtype=np.float64).sum(axis=1)
        suffix_sums = np.zeros_like(squared_norms)
        suffix_sums[:-1] = np.cumsum(squared_norms[:0:-1], axis=0)[::-1]
        # Overestimate the norms slightly, so that a rounding error can never prune a hit.
        self.remaining = np.sqrt(suffix_sums) * (1 + 1e-9)


def find_pairs_above_threshold(
    queries: VerticalVectors, candidates: VerticalVectors, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, candidate index and score of every pair above its query's threshold.

    After each block of dimensions, a score can increase by at most the product of the two
    remaining norms (Cauchy-Schwarz). Candidates that cannot exceed any threshold are pruned; once
    few pairs are left, pairs are scored and pruned individually.
    """
    columns = np.arange(candidates.blocks.shape[2])
    scores = np.zeros((len(thresholds), len(columns)), queries.blocks.dtype)
    clipped_thresholds = np.maximum(thresholds, -(1 << 62)).astype(scores.dtype)
    blocks = iter(range(len(queries.blocks)))
    for block in blocks:
        scores += queries.blocks[block].T @ candidates.blocks[block][:, columns]
        max_gain = np.outer(
            queries.remaining[block], candidates.remaining[block, columns]
        )
        active = max_gain > clipped_thresholds[:, None] - scores
        if np.count_nonzero(active) <= _SPARSE_THRESHOLD * active.size:
            break
        if not (column_mask := active.any(axis=0)).all():
            columns = columns[column_mask]
            scores = scores[:, column_mask]
            active = active[:, column_mask]
    query, column = np.nonzero(active)
    score = scores[query, column]
    candidate = columns[column]
    for block in blocks:
        score += (
            queries.blocks[block][:, query] * candidates.blocks[block][:, candidate]
        ).sum(0)
        max_gain = (
            queries.remaining[block, query] * candidates.remaining[block, candidate]
        )
        active = max_gain > clipped_thresholds[query] - score
        query = query[active]
        candidate = candidate[active]
        score = score[active]
    return query, candidate, score.astype(np.int64)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_vectors = typed_vectors.where(
        F.col("vec_id").isNotNull() & (squared_norm < 2.0**62)
    )
    return valid_vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    # Sorted by id, a later candidate loses every tie, so it must strictly exceed the threshold.
    candidates = candidates.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = candidates["vec_id"].to_numpy()
    vectors = pa.concat_arrays(
        [*queries["vector"].chunks, *candidates["vector"].chunks]
    )
    query_matrix, candidate_matrix = np.hsplit(
        _to_dimension_major(vectors), [len(query_ids)]
    )
    # A small first batch initialises the thresholds, so that full-size batches can be pruned.
    splits = range(_CANDIDATES_AT_ONCE // 8, len(vec_ids), _CANDIDATES_AT_ONCE)
    candidate_batches = list(
        zip(
            np.split(vec_ids, splits),
            map(VerticalVectors, np.hsplit(candidate_matrix, splits)),
        )
    )
    query_chunks = chunks(len(query_ids), _QUERIES_AT_ONCE)
    return pa.concat_tables(
        _search(
            query_ids[chunk],
            VerticalVectors(query_matrix[:, chunk]),
            candidate_batches,
            k,
        )
        for chunk in query_chunks
    )


def _search(
    query_ids: np.ndarray,
    queries: VerticalVectors,
    candidate_batches: list[tuple[np.ndarray, VerticalVectors]],
    k: int,
) -> pa.Table:
    top_hits = np.empty((3, 0), np.int64)
    thresholds = np.full(len(query_ids), _NO_SCORE)
    for vec_ids, candidates in candidate_batches:
        query, candidate, score = find_pairs_above_threshold(
            queries, candidates, thresholds
        )
        new_hits = np.stack([query, vec_ids[candidate], score])[
            :, query_ids[query] != vec_ids[candidate]
        ]
        query, vec_id, score = top_hits = np.hstack([top_hits, new_hits])
        top_hits = top_hits[:, np.lexsort((vec_id, -score, query))]
        rank = 1 + positions_in_row(np.bincount(query))
        thresholds[top_hits[0, rank == k]] = top_hits[2, rank == k]
        top_hits = top_hits[:, rank <= k]
    return pa.table(
        [query_ids[top_hits[0]], top_hits[1], top_hits[2]], schema=_HITS_SCHEMA
    )


def _to_dimension_major(vectors: pa.ListArray) -> np.ndarray:
    """Return one row per dimension, by descending sum of squares, in a dtype that keeps scores exact."""
    sizes = vectors.value_lengths().to_numpy()
    n_blocks = max(1, ceil(sizes.max() / BLOCK_DIMENSIONS))
    matrix = np.zeros((n_blocks * BLOCK_DIMENSIONS, len(sizes)), np.int64)
    matrix[positions_in_row(sizes), parent_row_indices(sizes)] = (
        vectors.flatten().to_numpy()
    )
    squares = np.square(matrix, dtype=np.float64)
    matrix = matrix[np.argsort(-squares.sum(axis=1), kind="stable")]
    return matrix.astype(np.float64) if squares.sum(axis=0).max() < 2**52 else matrix
