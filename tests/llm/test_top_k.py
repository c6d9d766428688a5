import math

import numpy as np
import pytest

from tests.llm.support import assert_query_matches_sql, with_extra_columns
from tests.support import assert_rows, count_shuffled_rows
from tillroll.llm import top_k
from tillroll.sources.tables import small_table


def make_vectors_df(spark, rows):
    return small_table(spark, rows, "vec_id bigint, vector array<bigint>")


def brute_force_top_k(queries, rows, k):
    for query_id, query in queries:
        scores = (
            (sum(a * b for a, b in zip(query, vec)), n)
            for n, vec in rows
            if n != query_id
        )
        nearest = sorted(
            (-max(min(score, 2**63 - 1), 1 - 2**63), n) for score, n in scores
        )[:k]
        yield from (
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(nearest, 1)
        )


def test_sample_embeddings_match_reference_sql(spark):
    assert_query_matches_sql(spark, "nearest_embeddings", "sf0.1")


def test_handles_ties_and_skew_across_many_tiles(spark, like_a_cluster):
    matrix = np.random.default_rng(0).integers(-2, 3, (900, 4))
    matrix[::3] = [2, -1, 0, 1]
    rows = list(enumerate(matrix.tolist()))
    df = make_vectors_df(spark, rows)
    result = top_k.top_k_inner_products(df.filter("vec_id % 5 = 0"), df, 7, 20, 16, 100)
    assert_rows(result, brute_force_top_k(rows[::5], rows, 7))


def test_clustered_rows_are_routed_only_to_relevant_groups(spark, monkeypatch):
    rng = np.random.default_rng(1)
    matrix = np.repeat(1000 * np.eye(16, dtype=int), 100, 0) + rng.integers(
        -20, 20, (1600, 16)
    )
    rows = list(enumerate(matrix.tolist()))
    routed_dfs = []
    route_rows = top_k.route_rows

    def route_rows_spy(*args):
        routed_dfs.append(route_rows(*args))
        return routed_dfs[-1]

    monkeypatch.setattr(top_k, "route_rows", route_rows_spy)
    result = top_k.top_k_inner_products(
        make_vectors_df(spark, rows[::10]), make_vectors_df(spark, rows), 5, 64, 10
    )
    assert_rows(result, brute_force_top_k(rows[::10], rows, 5))
    assert routed_dfs[0].select("group").distinct().count() == 16
    assert routed_dfs[0].count() < 3 * len(rows)


def test_queries_are_replicated_only_to_non_empty_slices_of_their_group(spark):
    rng = np.random.default_rng(2)
    matrix = np.repeat(1000 * np.eye(16, dtype=int), 100, 0) + rng.integers(
        -20, 20, (1600, 16)
    )
    rows = list(enumerate(matrix.tolist()))
    tile_options = {"n_pivots": 64, "queries_per_tile": 10, "rows_per_tile": 10}
    result = top_k.top_k_inner_products(
        make_vectors_df(spark, rows[::10]),
        make_vectors_df(spark, rows),
        1,
        **tile_options
    )
    full_replication_count = 160 * 160
    assert count_shuffled_rows(result) < full_replication_count / 2
    assert_rows(result, brute_force_top_k(rows[::10], rows, 1))


@pytest.mark.parametrize("k", [2, 20])
def test_handles_edge_case_vectors(spark, k):
    rows = [
        (1, [1, 2]),
        (2, [3]),
        (2, [3]),
        (2, [0, 5]),
        (3, []),
        (4, [0, 0]),
        (5, [-1, -2, 9]),
    ]
    rows += [(6, [2**55 + 1, 1]), (7, [2**62, 2**62]), (8, [-(2**62), 0])]
    invalid_rows = [(None, [1, 1]), (9, None), (10, [1, None])]
    df = with_extra_columns(
        make_vectors_df(spark, rows + invalid_rows), "cell group score number"
    )
    expected = brute_force_top_k(rows[:2] + rows[3:], rows, k)
    assert_rows(top_k.top_k_inner_products(df, df, k), expected)


def test_empty_and_single_row_inputs_return_no_neighbors(spark):
    single = make_vectors_df(spark, [(0, [1])])
    empty = make_vectors_df(spark, [])
    for queries, corpus in (single, empty), (empty, single), (single, single):
        assert top_k.top_k_inner_products(queries, corpus, 5).collect() == []


def test_quantize_rounds_down_and_drops_invalid_embeddings(spark):
    rows = [[0.5, -0.001], None, [1.0, None], [math.nan], [-math.inf], []]
    df = small_table(spark, enumerate(rows), "vec_id bigint, embedding array<float>")
    assert_rows(top_k.quantize(df), [(0, [128, -1]), (5, [])])
