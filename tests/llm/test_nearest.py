"""Test exact nearest-neighbour search against a brute-force reference."""

import numpy as np
import pytest

from ridecast.llm.nearest import (
    METRICS,
    VectorBlock,
    SearchSettings,
    quantize,
    prune_candidates,
    top_k,
)
from tests.llm.support import make_dataframe, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_nearest_neighbours(
    queries: list[tuple], candidates: list[tuple], settings: SearchSettings
):
    def score(left: list[int], right: list[int]) -> int:
        value = sum(x * y for x, y in zip(left, right))
        if settings.metric == "euclidean":
            value = 2 * value - sum(x * x for x in left + right)
        return max(-(2**63), min(value, 2**63 - 1))

    neighbours = []
    for query_id, query_vector in queries:
        ranked = sorted(
            (-score(query_vector, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, -value)
            for rank, (value, vec_id) in enumerate(ranked[: settings.k], 1)
        ]
    return sorted(neighbours)


@pytest.mark.parametrize("metric", METRICS)
@pytest.mark.parametrize("block_bytes", [2_000, 2**24])
def test_top_k_matches_brute_force_with_ties_duplicates_and_edge_cases(
    spark, metric, block_bytes
):
    random_vectors = np.random.default_rng(1).integers(-3, 4, (400, 11)).tolist()
    edge_case_vectors = [
        [],
        [5],
        [0] * 11,
        [1] * 13,
        [2**62] * 11,
        [-(2**63)] * 11,
        [2**31 + 1] * 2,
    ]
    rows = list(
        enumerate(edge_case_vectors + random_vectors + [random_vectors[3]] * 200)
    )
    invalid_rows = [(None, [9] * 11), (900, None), (901, [9, None])]
    settings = SearchSettings(k=5, metric=metric, block_bytes=block_bytes)

    queries_df = make_dataframe(spark, rows[:30] + invalid_rows, VECTOR_SCHEMA)
    candidates_df = with_conflicting_columns(
        make_dataframe(spark, rows + rows[20:22] + invalid_rows, VECTOR_SCHEMA)
    )
    expected = brute_force_nearest_neighbours(rows[:30], rows + rows[20:22], settings)
    assert (
        sorted(map(tuple, top_k(queries_df, candidates_df, settings).collect()))
        == expected
    )


@pytest.mark.parametrize("metric", METRICS)
def test_finer_levels_tighten_bounds_and_prune_most_candidates(metric):
    random_walks = np.random.default_rng(2).integers(-9, 10, (2_000, 64)).cumsum(axis=1)
    candidates = VectorBlock(np.arange(2_000), random_walks)
    queries = VectorBlock(np.arange(5), random_walks[:5])
    bounds = [
        query_level @ candidate_level.T
        for query_level, candidate_level in zip(queries.levels, candidates.levels)
    ]
    assert len(bounds) == 4
    for coarse, fine in zip(bounds, [*bounds[1:], random_walks[:5] @ random_walks.T]):
        assert np.all(coarse >= fine - 1e-6)
    assert (
        max(
            map(
                len,
                prune_candidates(queries, candidates, SearchSettings(metric=metric)),
            )
        )
        < 100
    )


def test_top_k_handles_fewer_than_k_candidates_and_empty_input(spark):
    vectors_df = make_dataframe(spark, [(1, [1, 2]), (2, [3, 4])], VECTOR_SCHEMA)
    assert sorted(map(tuple, top_k(vectors_df, vectors_df).collect())) == [
        (1, 1, 2, 11),
        (2, 1, 1, 11),
    ]
    assert (
        top_k(vectors_df, vectors_df.limit(0)).isEmpty()
        and top_k(vectors_df.limit(0), vectors_df).isEmpty()
    )


def test_quantize_floors_components_and_maps_non_finite_values_to_null(spark):
    rows = [([0.5, -0.0001, 3e38],), ([float("nan"), float("-inf"), None],), (None,)]
    quantized_df = make_dataframe(spark, rows, "embedding array<float>").select(
        quantize("embedding", 1024)
    )
    assert [row[0] for row in quantized_df.collect()] == [
        [512, -1, 2**63 - 1],
        [None] * 3,
        None,
    ]
