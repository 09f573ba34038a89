"""Test branch-and-bound top-k search against brute-force scoring."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from aulastat.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from aulastat.llm.top_k import top_inner_products
from tests.comparing import assert_same_rows, sorted_rows
from tests.llm.texts import add_conflicting_columns
from tests.tables import create_df

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    def rank_candidates(query_id, query):
        others = (
            (vec_id, vector) for vec_id, vector in candidates if vec_id != query_id
        )
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in others
        ]
        return enumerate(sorted(scores)[:k], 1)

    return [
        (query_id, rank, vec_id, -score)
        for query_id, query in queries
        for rank, (score, vec_id) in rank_candidates(query_id, query)
    ]


def test_nearest_vectors_matches_sql_with_null_and_non_finite_values(
    spark, data_root, tmp_path
):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet")
    invalid_vectors = [
        None,
        *([0.1] * 63 + [value] for value in (None, np.nan, np.inf, -np.inf)),
    ]
    invalid_rows = [
        {"vec_id": -20 * (n + 1), "embedding": vector}
        for n, vector in enumerate(invalid_vectors)
    ]
    embeddings = pa.concat_tables(
        [table, pa.Table.from_pylist(invalid_rows, table.schema)]
    )
    pq.write_table(embeddings, tmp_path / "embeddings.parquet")
    assert_same_rows(
        nearest_vectors(spark, tmp_path), pa.table(duckdb.sql(NEAREST_VECTORS_SQL))
    )


@pytest.mark.parametrize("scale", [3, 2**27])
def test_handles_ties_duplicates_and_variable_lengths_across_tiles(spark, scale):
    rng = np.random.default_rng(scale)
    vectors = [
        rng.integers(-scale, scale, rng.integers(20)).tolist() for _ in range(600)
    ]
    rows = list(enumerate(vectors + [vectors[1]] * 300))
    queries_df, candidates_df = (
        create_df(spark, VECTOR_SCHEMA, data) for data in (rows[::3], rows)
    )
    actual_df = top_inner_products(queries_df, candidates_df, k=5, tile_rows=250)
    assert sorted_rows(actual_df) == brute_force_top_k(rows[::3], rows, 5)


def test_handles_invalid_rows_duplicate_ids_and_empty_input(spark):
    valid_rows = [(1, [1, 2]), (2, [-1, -1]), (3, [])]
    edge_case_rows = [
        (1, [1, 2]),
        (2, [-5, 0]),
        (None, [1]),
        (4, None),
        (5, [1, None]),
        (6, [2**40]),
    ]
    df = add_conflicting_columns(
        create_df(spark, VECTOR_SCHEMA, valid_rows + edge_case_rows),
        "score",
        "row",
        "query_id",
    )
    assert sorted_rows(top_inner_products(df, df, k=20)) == brute_force_top_k(
        valid_rows, valid_rows, 20
    )
    assert top_inner_products(df, df.limit(0), k=3).isEmpty()
    assert top_inner_products(df.limit(0), df, k=3).isEmpty()
