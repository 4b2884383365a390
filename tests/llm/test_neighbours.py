"""Tests for nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from plumeline.llm import neighbours, queries
from plumeline.llm.neighbours import (
    CrossPolytopeTables,
    exact_neighbours,
    nearest_neighbours,
)
from plumeline.operators.relational import create_local_df
from tests.compare import assert_same_rows
from tests.llm.builders import with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors: dict, query_ids, count=10):
    rows = []
    for query_id in query_ids:
        distances = [
            (math.dist(vectors[query_id], v), i)
            for i, v in vectors.items()
            if i != query_id
        ]
        rows += [
            (query_id, r + 1, i, score)
            for r, (score, i) in enumerate(sorted(distances)[:count])
        ]
    return rows


def compute_recall(neighbours_df, vectors, query_ids):
    """Return recall@10, asserting that each query has ten rows with exact scores, nearest first."""
    rows = sorted(map(tuple, neighbours_df.collect()))
    assert [row[:2] for row in rows] == [
        (q, r) for q in sorted(query_ids) for r in range(1, 11)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], row[3], row[2]))
    for query_id, _, neighbour_id, score in rows:
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[neighbour_id]), rel=1e-12
        )
    exact_pairs = {
        (row[0], row[2]) for row in brute_force_neighbours(vectors, query_ids)
    }
    return len(exact_pairs & {(row[0], row[2]) for row in rows}) / len(exact_pairs)


def test_fast_transform_matches_hadamard_matrix():
    matrix = [[(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)]
    assert neighbours.hadamard_transform(np.eye(16)).tolist() == matrix


def test_finds_clustered_vectors_with_small_candidate_sets():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(100, 30)), 20, axis=0) + rng.normal(
        0, 0.1, (2000, 30)
    )
    index = CrossPolytopeTables.around(vectors[::10], tables=16, seed=0)
    for cluster, candidates in enumerate(
        index.candidates(vectors, vectors[::20], least=1)
    ):
        assert np.count_nonzero(candidates // 20 == cluster) >= 18
        assert len(candidates) < 200


def test_recall_on_provided_embeddings(spark, given_dir):
    table = pq.read_table(f"{given_dir}/embeddings.parquet").to_pydict()
    vectors = dict(zip(table["vec_id"], table["embedding"]))
    neighbours_df = queries.embedding_neighbours(spark, given_dir)
    assert [dtype for _, dtype in neighbours_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert (
        compute_recall(neighbours_df, vectors, [i for i in vectors if i % 100 == 0])
        >= 0.9
    )


def test_recall_on_unnormalized_vectors_across_shards_and_blocks(spark, configure):
    configure({neighbours.MAX_SHARD_COMPONENTS.key: 64 * 100})
    rng = np.random.default_rng(2)
    points = 50 + rng.normal(size=(800, 12)) * rng.lognormal(size=(800, 1))
    vectors = dict(enumerate(points.tolist()))
    vectors_df = create_local_df(spark, list(vectors.items()), VECTORS_SCHEMA)
    queries_df = vectors_df.filter("vec_id % 5 = 0")
    approx_df = nearest_neighbours(vectors_df, queries_df)
    exact_df = exact_neighbours(vectors_df, queries_df)
    recall = compute_recall(approx_df, vectors, range(0, 800, 5))
    assert recall >= 0.9
    assert neighbours.measure_recall(approx_df, exact_df) == pytest.approx(recall)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = {
        0: [1.0, 0.0],
        1: [-1.0, 0.0],
        2: [0.0, 9.0],
        3: [0.0, -9.0],
        4: [1.0, 0.0],
    }
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid.items(),
        *enumerate(invalid, 10),
        (None, [1.0, 1.0]),
        (2, valid[2]),
        (3, [5.0, 5.0]),
    ]
    vectors_df = with_conflicting_columns(create_local_df(spark, rows, VECTORS_SCHEMA))
    assert_same_rows(
        nearest_neighbours(vectors_df, vectors_df), brute_force_neighbours(valid, valid)
    )


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    vectors_df = create_local_df(
        spark, [(i, [0.5, 2.0, 1.0]) for i in range(300)], VECTORS_SCHEMA
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 3"), count=4
    )
    assert_same_rows(
        neighbours_df, [(3, rank + 1, i, 0.0) for rank, i in enumerate([0, 1, 2, 4])]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors_df = create_local_df(spark, rows, VECTORS_SCHEMA)
    assert nearest_neighbours(vectors_df, vectors_df).collect() == []
