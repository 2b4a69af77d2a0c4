"""Tests for approximate nearest neighbour search, checked against a brute-force search."""

import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from barlake.functions.literals import create_local_df
from barlake.llm.neighbours import build_index, iter_cells_by_distance, find_neighbours
from barlake.llm.queries import nearest_neighbours
from barlake.schemas import DOUBLE, LONG, record
from tests.llm.support import read_sample_table, with_conflicting_columns
from tests.support import INF, NAN, rows, sample_data_dir


def make_vectors_df(spark, records):
    return create_local_df(
        spark, records, record(vec_id=LONG, embedding=ArrayType(DOUBLE))
    )


def brute_force_neighbours(
    vectors: np.ndarray, query_ids, k: int
) -> dict[tuple[int, int], float]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    score_by_pair = {}
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        score_by_pair |= {
            (query_id, vec_id): scores[vec_id] for vec_id in ranked_ids[:k]
        }
    return score_by_pair


def test_iter_cells_yields_every_cell_in_distance_order():
    left_distances = np.random.default_rng(0).random(7)
    right_distances = np.array([3.0, 0.1, 0.1, 0.5])
    cells = list(iter_cells_by_distance(left_distances, right_distances))
    assert sorted(cells) == list(range(28))
    assert np.all(
        np.diff(np.add.outer(left_distances, right_distances).ravel()[cells]) >= 0
    )


def test_job_meets_recall_target_with_exact_scores(spark):
    table = read_sample_table("embeddings", "sf0.1").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    expected = brute_force_neighbours(vectors, range(0, len(vectors), 50), 5)
    result_df = nearest_neighbours(spark, sample_data_dir("sf0.1"))
    assert result_df.columns == ["query_id", "rank", "vec_id", "score"]
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]

    actual = {
        (query_id, vec_id): score for query_id, _, vec_id, score in rows(result_df)
    }
    assert len(actual) == len(expected) and len(
        actual.keys() & expected.keys()
    ) >= 0.93 * len(expected)
    for pair in actual.keys() & expected.keys():
        assert actual[pair] == pytest.approx(expected[pair], abs=1e-14)


def test_clustered_vectors_need_few_candidates(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 16))[np.arange(3000) % 30] + rng.normal(
        0, 0.1, (3000, 16)
    )
    vectors_df = make_vectors_df(spark, enumerate(vectors.tolist()))
    index = build_index(vectors_df, sample_rows=500, shard_rows=400)
    n_candidates = index.candidates_for(recall=0.98, k=5)
    actual = rows(
        index.search(vectors_df.where("vec_id < 100"), 5, n_candidates),
        "query_id",
        "vec_id",
    )

    assert index.cell_sizes.sum() == 3000 and n_candidates < 300
    assert (
        len(set(actual) & brute_force_neighbours(vectors, range(100), 5).keys())
        >= 0.95 * 500
    )


def test_skewed_cell_is_split_and_ties_break_by_smaller_id(spark):
    vectors = np.random.default_rng(2).normal(size=(300, 5))
    vectors[::3] = vectors[0]
    vectors_df = make_vectors_df(spark, enumerate(vectors.tolist()))
    index = build_index(vectors_df, shard_rows=20)
    result_df = index.search(
        vectors_df.where("vec_id % 10 = 0"), k=4, candidates=300, block_rows=8
    )

    assert max(n for _, n in rows(index._sharded().groupBy("shard").count())) < 45
    expected = brute_force_neighbours(vectors, range(0, 300, 10), 4)
    assert [(query_id, vec_id) for query_id, _, vec_id, _ in rows(result_df)] == list(
        expected
    )


def test_invalid_rows_are_ignored(spark):
    valid_records = [
        (0, [1.0, 0.0]),
        (1, [1e200, 1e200]),
        (2, [-1e-200, 0.0]),
        (2, [-1e-200, 0.0]),
    ]
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [-INF, 1.0]]
    records = [*valid_records, (None, [1.0, 0.0]), *enumerate(invalid_vectors, start=3)]
    vectors_df = with_conflicting_columns(
        make_vectors_df(spark, records), "cell", "score", "count", "length"
    )
    index = build_index(vectors_df)
    actual = rows(index.search(vectors_df, 5, index.candidates_for(0.9, 5)))

    assert [row[:3] for row in actual] == [
        (0, 1, 1),
        (0, 2, 2),
        (1, 1, 0),
        (1, 2, 2),
        (2, 1, 1),
        (2, 2, 0),
    ]
    assert [score for *_, score in actual[:2]] == pytest.approx([0.5**0.5, -1])


def test_vectors_only_match_vectors_of_same_dimension(spark):
    vectors = [[1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [1.0, 2.0, 3.0], [3.0, 2.0, 1.0]]
    vectors_df = make_vectors_df(spark, enumerate(vectors))
    actual = rows(
        find_neighbours(vectors_df, vectors_df, k=2, recall=0.9), "query_id", "vec_id"
    )
    assert actual == [(0, 1), (0, 2), (1, 0), (1, 2), (2, 0), (2, 1), (3, 4), (4, 3)]
    with pytest.raises(ValueError, match="one length"):
        build_index(vectors_df)
    with pytest.raises(ValueError, match="length 2"):
        build_index(vectors_df.where("vec_id < 3")).search(vectors_df, 1, 10)


def test_shuffle_size_scales_linearly_for_clustered_vectors(spark):
    def count_shuffled_entries(n_rows: int) -> int:
        rng = np.random.default_rng(1)
        vectors = rng.normal(size=(n_rows // 20, 16)).repeat(20, axis=0)
        vectors_df = make_vectors_df(
            spark, enumerate(rng.normal(vectors, 0.01).tolist())
        )
        index = build_index(vectors_df, shard_rows=100)
        return index._in_blocks(vectors_df.where("vec_id % 10 = 0"), 20, block_rows=16)[
            1
        ].count()

    small_count = count_shuffled_entries(2000)
    large_count = count_shuffled_entries(8000)
    assert large_count < 5 * small_count and large_count < 2 * 8000


def test_empty_index_returns_no_rows(spark):
    index = build_index(make_vectors_df(spark, []))
    queries_df = make_vectors_df(spark, [(0, [1.0])])
    assert rows(index.search(queries_df, 5, index.candidates_for(0.9, 5))) == []
    assert find_neighbours(make_vectors_df(spark, []), queries_df, 5, 0.9).isEmpty()
