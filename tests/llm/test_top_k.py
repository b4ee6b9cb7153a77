from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from starmill.llm import queries, statements, top_k
from starmill.llm.top_k import SearchLayout, find_top_inner_products
from tests.llm.support import table
from tests.support.comparison import assert_same_rows

SCHEMA = "vec_id long, vector array<long>"
SMALL_LAYOUT = SearchLayout(shard_rows=64, bucket_rows=16, block_rows=8)


def brute_force_top_k(query_vectors, vectors, k):
    for query_id, query in query_vectors:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


def make_sample_vectors(kind: str) -> np.ndarray:
    rng = np.random.default_rng(7)
    noise = rng.normal(size=(300, 6))
    return {
        "uneven lengths": noise * rng.lognormal(3, 1.5, (300, 1)),
        "tight clusters": 200 * np.eye(6)[np.arange(300) % 6] + 5 * noise,
        "ties and zeros": noise * (np.arange(300) % 3 > 0)[:, None],
        "opposed to all": np.abs(20 * noise)
        * np.where(np.arange(300) == 0, -1, 1)[:, None],
        "beyond doubles": 10**9 + 3 * noise,
    }[kind].astype(np.int64)


@pytest.mark.parametrize(
    "kind",
    [
        "uneven lengths",
        "tight clusters",
        "ties and zeros",
        "opposed to all",
        "beyond doubles",
    ],
)
def test_pruned_search_matches_brute_force(spark, kind):
    rows = list(enumerate(make_sample_vectors(kind).tolist()))
    result_df = find_top_inner_products(
        table(spark, rows[::10], SCHEMA),
        table(spark, rows, SCHEMA),
        5,
        skip_own=True,
        layout=SMALL_LAYOUT,
    )
    assert sorted(result_df.collect()) == list(brute_force_top_k(rows[::10], rows, 5))


def test_candidate_pruning_depends_on_local_threshold():
    def make_matrix(*values):
        return top_k._VectorMatrix(
            pa.table({"id": range(len(values)), "vector": values}), 2
        )

    query = make_matrix([10, 0])
    bucket = make_matrix([0, 10], [9, 1], [-8, 0], [3, 0])

    def get_candidates(threshold):
        return [
            indices.tolist()
            for _, indices in top_k._generate_candidates(
                query, bucket, np.array([threshold])
            )
        ]

    assert get_candidates(-1) == [[0, 1, 2, 3]]
    assert get_candidates(50) == [[0, 1, 2]]
    assert get_candidates(90) == [[1, 3]]
    assert get_candidates(101) == []


def test_handles_ragged_invalid_and_duplicate_vectors(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (3, []), (4, [2, 2, 2])]
    ignored_rows = [
        (None, [9, 9]),
        (5, None),
        (6, [1, None]),
        (7, [2**62, 0]),
        (1, [1, 2]),
        (4, [1, 9]),
    ]
    df = table(spark, valid_rows + ignored_rows, SCHEMA).selectExpr(
        "*", "'x' AS length", "1 AS shard"
    )
    result_df = find_top_inner_products(
        df, df, 20, skip_own=True, layout=SearchLayout(2, 1, 3)
    )
    assert sorted(result_df.collect()) == list(
        brute_force_top_k(valid_rows, valid_rows, 20)
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [], SCHEMA)
    single_row_df = table(spark, [(1, [1])], SCHEMA)
    assert find_top_inner_products(empty_df, single_row_df, 3).collect() == []
    assert find_top_inner_products(single_row_df, empty_df, 3).collect() == []


def test_query_excludes_non_finite_vectors(spark, tmp_path):
    rows = [
        (0, [0.5, -0.01]),
        (1, [1.0, 1.0]),
        (2, [float("nan"), 1.0]),
        (20, [float("inf"), 1.0]),
    ]
    embeddings_df = table(spark, rows, "vec_id long, embedding array<float>")
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert queries.query_nearest_embeddings(spark, str(tmp_path)).collect() == [
        (0, 1, 1, 31 * 64)
    ]


def test_query_matches_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view("embeddings")
    actual = queries.query_nearest_embeddings(spark, data_dir).toArrow()
    assert_same_rows(connection, actual, statements.NEAREST_EMBEDDINGS_SQL)
