"""Implicit-feedback alternating least squares (ALS), optimized for far more users than items.

User factors are never stored: each task computes them on demand from user histories and the
broadcast item factors. Only each block's contribution to the item normal equations is shuffled,
and its size is bounded by the catalogue. The equations match those of Spark's ALS.

A `history` is a non-empty array of distinct `item` IDs, each with a positive `rating`.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ITEMS_PER_GROUP = 16
# Maximum number of elements in one of a task's working arrays.
_SLICE_VALUES = 1 << 19
# Sentinel item position for the term shared by all item equations.
_SHARED_POSITION = -1
_TERMS_SCHEMA = "group int, position int, users int, packed binary"


@dataclass(frozen=True)
class ItemFactors:
    """Item factor matrix, with one row of `values` per ID in `items` (sorted ascending)."""

    items: np.ndarray
    values: np.ndarray
    regularization: float


def initialize_factors(
    users: DataFrame, rank: int, regularization: float
) -> ItemFactors:
    """Create seeded random unit-norm factors for the items that occur in any `history`."""
    distinct_items = users.select(F.explode("history.item")).distinct().collect()
    items = np.sort(np.int32([item for (item,) in distinct_items]))
    item_matrix = np.random.default_rng(1).standard_normal((len(items), rank))
    return ItemFactors(
        items,
        item_matrix / np.linalg.norm(item_matrix, axis=1)[:, None],
        regularization,
    )


def run_als_iteration(blocks: DataFrame, factors: ItemFactors) -> ItemFactors:
    """Solve for user factors, then item factors. Each partition must fit in a task's memory."""
    factors_bc = _broadcast_factors(blocks.sparkSession, factors)
    rank = factors.values.shape[1]
    regularization = factors.regularization
    updated_factors = (
        blocks.select("history")
        .mapInArrow(
            lambda batches: _compute_block_terms(
                batches, ItemFactors(**factors_bc.value)
            ),
            _TERMS_SCHEMA,
        )
        .withColumn("block", F.spark_partition_id())
        .groupBy("group")
        .applyInArrow(
            lambda terms: _solve_items(terms, rank, regularization),
            "position int, packed binary",
        )
    )
    item_matrix = np.stack(
        [np.frombuffer(packed) for _, packed in sorted(updated_factors.collect())]
    )
    factors_bc.destroy()
    return ItemFactors(factors.items, item_matrix, regularization)


def with_recommendations(
    users: DataFrame, factors: ItemFactors, limit: int
) -> DataFrame:
    """Replace `history` with `recommendations`: each user's top `limit` unseen items."""
    factors_bc = _broadcast_factors(users.sparkSession, factors)

    def recommend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            top_items = _top_unseen_items(
                batch["history"], ItemFactors(**factors_bc.value), limit
            )
            yield batch.drop_columns("history").append_column(
                "recommendations", top_items
            )

    recommendations_ddl = "recommendations array<struct<item: int, rating: float>>"
    return users.mapInArrow(
        recommend, f"{users.drop('history').schema.toDDL()}, {recommendations_ddl}"
    )


def _broadcast_factors(spark: SparkSession, factors: ItemFactors) -> Broadcast:
    """Broadcast the fields as a dict, since executors would have to import an instance's class."""
    return spark.sparkContext.broadcast(vars(factors))


def _entries(histories: pa.ListArray, factors: ItemFactors) -> tuple[np.ndarray, ...]:
    """Return the histories in CSR form: offsets, item factor row indices and ratings."""
    items, ratings = (field.to_numpy() for field in histories.flatten().flatten())
    offsets = histories.offsets.to_numpy()
    return offsets - offsets[0], np.searchsorted(factors.items, items), ratings


def _solve_users(
    offsets: np.ndarray,
    positions: np.ndarray,
    ratings: np.ndarray,
    factors: ItemFactors,
) -> np.ndarray:
    """Solve for user factors. A history shorter than the rank needs only one equation per entry."""
    item_matrix = factors.values
    lengths = np.diff(offsets)
    rank = item_matrix.shape[1]
    gram = item_matrix.T @ item_matrix
    user_factors = np.empty((len(lengths), rank))
    for length in np.unique(lengths):
        regularized_gram = gram + factors.regularization * length * np.eye(rank)
        inverse = np.linalg.inv(regularized_gram)
        same_length_users = np.flatnonzero(lengths == length)
        batch_size = max(1, _SLICE_VALUES // (length * rank))
        for user_idx in np.split(
            same_length_users, range(batch_size, len(same_length_users), batch_size)
        ):
            entries = offsets[user_idx, None] + np.arange(length)
            history_factors = item_matrix[positions[entries]]
            weights = ratings[entries, None]
            if length < rank:
                basis = (
                    (history_factors.reshape(-1, rank) @ inverse)
                    .reshape(history_factors.shape)
                    .mT
                )
                system = np.eye(length) + weights * (history_factors @ basis)
                solution = basis @ np.linalg.solve(system, 1 + weights)
            else:
                system = regularized_gram + history_factors.mT @ (
                    weights * history_factors
                )
                solution = np.linalg.solve(system, history_factors.mT @ (1 + weights))
            user_factors[user_idx] = solution[..., 0]
    return user_factors


def _compute_block_terms(
    batches: Iterator[pa.RecordBatch], factors: ItemFactors
) -> Iterator[pa.RecordBatch]:
    """Yield one user block's contribution to the normal equations of each item group."""
    if not (histories := [batch["history"] for batch in batches]):
        return
    offsets, positions, ratings = _entries(pa.concat_arrays(histories), factors)
    user_factors = _solve_users(offsets, positions, ratings, factors)
    user_idx = np.repeat(np.arange(len(user_factors)), np.diff(offsets))
    counts = np.bincount(positions, minlength=len(factors.items))
    entries_by_item = np.split(
        np.argsort(positions, kind="stable"), np.cumsum(counts)[:-1]
    )
    shared_term = (_SHARED_POSITION, len(user_factors), _pack_gram_matrix(user_factors))
    for start in range(0, len(counts), _ITEMS_PER_GROUP):
        terms = [shared_term]
        for position in start + np.flatnonzero(
            counts[start : start + _ITEMS_PER_GROUP]
        ):
            entries = entries_by_item[position]
            sqrt_ratings = np.sqrt(ratings[entries, None])
            rows = np.hstack(
                [
                    sqrt_ratings * user_factors[user_idx[entries]],
                    sqrt_ratings + 1 / sqrt_ratings,
                ]
            )
            terms.append((position, len(rows), _pack_gram_matrix(rows)))
        term_positions, user_counts, packed = zip(*terms)
        int_fields = {
            "group": [start] * len(terms),
            "position": term_positions,
            "users": user_counts,
        }
        columns = {name: np.int32(values) for name, values in int_fields.items()}
        yield pa.record_batch({**columns, "packed": packed})


def _solve_items(terms: pa.Table, rank: int, regularization: float) -> pa.Table:
    """Solve for a group's item factors, summing terms in block order for deterministic results."""
    gram_sums, user_counts = {}, {}
    for term in terms.sort_by("block").to_pylist():
        position, num_users = term["position"], term["users"]
        gram = _unpack_gram_matrix(
            term["packed"], num_users, rank + (position != _SHARED_POSITION)
        )
        gram_sums[position] = gram_sums.get(position, 0) + gram
        user_counts[position] = user_counts.get(position, 0) + num_users
    shared_gram = gram_sums.pop(_SHARED_POSITION)
    ridge = regularization * np.eye(rank)
    packed = [
        np.linalg.solve(
            shared_gram + gram[:-1, :-1] + user_counts[position] * ridge, gram[-1, :-1]
        ).tobytes()
        for position, gram in gram_sums.items()
    ]
    return pa.table({"position": np.int32(list(gram_sums)), "packed": packed})


def _pack_gram_matrix(rows: np.ndarray) -> bytes:
    """Serialize a Gram matrix as its lower triangle, or as the input rows if that is smaller."""
    num_rows, num_cols = rows.shape
    payload = (
        rows
        if 2 * num_rows <= num_cols
        else (rows.T @ rows)[np.tri(num_cols, dtype=bool)]
    )
    return payload.astype(np.float32).tobytes()


def _unpack_gram_matrix(packed: bytes, num_rows: int, num_cols: int) -> np.ndarray:
    payload = np.frombuffer(packed, np.float32).astype(np.float64)
    if 2 * num_rows <= num_cols:
        rows = payload.reshape(num_rows, num_cols)
        return rows.T @ rows
    gram = np.empty((num_cols, num_cols))
    lower_mask = np.tri(num_cols, dtype=bool)
    gram[lower_mask] = gram.T[lower_mask] = payload
    return gram


def _top_unseen_items(
    histories: pa.ListArray, factors: ItemFactors, limit: int
) -> pa.ListArray:
    offsets, positions, ratings = _entries(histories, factors)
    user_factors = _solve_users(offsets, positions, ratings, factors).astype(np.float32)
    item_matrix = factors.values.astype(np.float32)
    num_users = len(user_factors)
    user_idx = np.repeat(np.arange(num_users), np.diff(offsets))
    top_positions = np.empty((num_users, min(limit, len(item_matrix))), np.intp)
    top_scores = np.empty(top_positions.shape, np.float32)
    batch_size = max(1, _SLICE_VALUES // len(item_matrix))
    for start in range(0, num_users, batch_size):
        stop = min(start + batch_size, num_users)
        scores = user_factors[start:stop] @ item_matrix.T
        rows = np.arange(stop - start)
        seen_entries = slice(offsets[start], offsets[stop])
        scores[user_idx[seen_entries] - start, positions[seen_entries]] = -np.inf
        for k in range(top_positions.shape[1]):
            top_positions[start:stop, k] = best_idx = scores.argmax(axis=1)
            top_scores[start:stop, k] = scores[rows, best_idx]
            scores[rows, best_idx] = -np.inf
    is_unseen = np.isfinite(top_scores)
    fields = [factors.items[top_positions[is_unseen]], top_scores[is_unseen]]
    result_offsets = np.int32([0, *np.cumsum(is_unseen.sum(axis=1))])
    return pa.ListArray.from_arrays(
        result_offsets, pa.StructArray.from_arrays(fields, ["item", "rating"])
    )
