import numpy as np
import pytest

from specimenflow.llm import queries, sql
from specimenflow.llm.vector_search import (
    _TopK,
    _Page,
    build_vector_index,
    to_fixed_point,
)
from tests.compare import count_rows, get_executed_plan
from tests.llm.corpora import assert_equals_sql, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        scores = {
            i: sum(a * b for a, b in zip(v, vectors[query_id]))
            for i, v in vectors.items()
        }
        top_k = sorted(
            (i for i in scores if i != query_id), key=lambda i: (-scores[i], i)
        )[:k]
        rows += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(top_k, start=1)
        ]
    return sorted(rows)


@pytest.mark.parametrize(("bits", "spread"), [(1, 500), (6, 2), (8, 2**29)])
def test_search_is_exact_with_many_duplicate_vectors(spark, bits, spread):
    matrix = np.random.default_rng(bits).integers(-spread, spread + 1, (450, 8))
    matrix[::3] = spread
    vectors = dict(enumerate(matrix.tolist(), start=-20))
    df = spark.createDataFrame(list(vectors.items()), VECTOR_SCHEMA)
    index = build_vector_index(df, bits, page_rows=100)
    neighbors_df = index.search(df.filter("vec_id % 10 = 0"), block_rows=16)
    assert sorted(count_rows(neighbors_df)) == brute_force_knn(
        vectors, [i for i in vectors if i % 10 == 0], 10
    )
    assert index.page_count == 5
    assert not any(
        node in get_executed_plan(neighbors_df) for node in ("Broadcast", "Cartesian")
    )


def test_search_handles_edge_case_vectors(spark):
    valid_vectors = {1: [1, 2], 2: [3], 3: [], 4: [0, 0, 7], 5: [-1, -1]}
    invalid_rows = [(6, None), (7, [1, None]), (None, [9, 9]), (8, [2**62, 1])]
    duplicate_id_rows = [(1, [1, 2]), (2, [4])]
    df = spark.createDataFrame(
        [*valid_vectors.items(), *invalid_rows, *duplicate_id_rows], VECTOR_SCHEMA
    )
    df = with_conflicting_columns(df)
    index = build_vector_index(df, page_rows=3)
    assert sorted(count_rows(index.search(df)).elements()) == brute_force_knn(
        valid_vectors, valid_vectors, 10
    )
    assert index.search(df.limit(0)).isEmpty()
    assert build_vector_index(df.limit(0)).search(df).isEmpty()


def test_fixed_point_rounds_down_and_nulls_non_finite_or_overflowing_values(spark):
    values = [-0.0001, 0.5, float("nan"), float("-inf"), 1e30, None]
    df = spark.createDataFrame([(values,)], "v array<float>")
    assert df.select(to_fixed_point("v", 1024)).first()[0] == [
        -1,
        512,
        None,
        None,
        None,
        None,
    ]


def test_distance_bounds_are_valid_and_prune_most_candidates(spark):
    matrix = (np.random.default_rng(0).normal(size=(3001, 32)) * 100).astype(int)
    df = spark.createDataFrame(list(enumerate(matrix[1:].tolist())), VECTOR_SCHEMA)
    page = _Page.of(build_vector_index(df).pages.toArrow().to_struct_array()[0])
    ((lower, upper),) = page.bounds(matrix[:1])
    distances = -matrix[1:] @ matrix[0]
    top_k = _TopK(query_id=-1, k=10)
    assert np.all(lower <= distances) and np.all(distances <= upper)
    assert top_k.read(page, matrix[0], lower, upper) < 100
    assert top_k.ids.tolist() == np.argsort(distances, kind="stable")[:10].tolist()


def test_nearest_embeddings_matches_reference_sql(spark, sample_folder):
    result = queries.nearest_embeddings(spark, sample_folder)
    assert_equals_sql(result, sample_folder, "embeddings", sql.NEAREST_EMBEDDINGS)
