"""Tests comparing no-random-access (NRA) top-k search with brute-force scoring."""

from math import inf, nan
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql, collect_sorted
from tests.llm.texts import table
from tillwater.llm.queries import nearest_embeddings
from tillwater.llm.queries_sql import NEAREST_EMBEDDINGS
from tillwater.llm.top_k import (
    SortedLists,
    find_top_k_rows,
    quantise,
    top_inner_products,
)

VECTORS_SCHEMA = "vec_id long, vector array<long>"
RESULT_COLUMNS = "query_id", "rank", "vec_id", "score"


def brute_force_top_k(vectors, k):
    for query_id, query in sorted(vectors.items()):
        scores = {
            vec_id: sum(map(int.__mul__, query, vector))
            for vec_id, vector in vectors.items()
        }
        top_ids = sorted(
            set(scores) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        )


@settings(max_examples=100, deadline=None, database=None)
@given(st.integers(1, 60), st.integers(1, 6), st.integers(1, 4), st.integers(0, 99))
def test_score_bounds_converge_to_exact_top_k_with_ties(num_rows, dim, max_abs, seed):
    rng = np.random.default_rng(seed)
    k = min(num_rows, 3)
    vectors, queries = (
        rng.integers(-max_abs, max_abs, (n, dim)) * 1.0 for n in (num_rows, 9)
    )
    expected = np.argsort(-queries @ vectors.T, kind="stable")[:, :k]
    assert (
        np.sort(find_top_k_rows(SortedLists(vectors), queries, k)) == np.sort(expected)
    ).all()


def test_scan_stops_early_when_no_other_candidate_can_reach_top_k():
    vectors = np.ones((1600, 4))
    vectors[[5, 700]] = 50
    sorted_lists = SortedLists(vectors)
    assert find_top_k_rows(sorted_lists, np.ones((1, 4)), 2).tolist() == [[5, 700]]
    assert sorted_lists.depth == 100


def test_tiled_search_handles_duplicates_short_vectors_and_large_components(
    large_spark,
):
    rng = Random(3)
    vectors = {
        vec_id: [rng.randint(-3, 3) for _ in range(rng.randint(0, 4))]
        for vec_id in range(60)
    }
    vectors |= dict.fromkeys(range(60, 90), [2, 2, 2, 2]) | {
        -1: [2**31, 1],
        -2: [2**31 - 1, 2],
    }
    invalid_rows = [(None, [1]), (200, None), (201, [1, None]), (202, [2**62])]
    df = table(
        large_spark,
        VECTORS_SCHEMA,
        [*vectors.items(), (60, [2, 2, 2, 2]), *invalid_rows],
    )
    df = df.withColumns({"shard": F.lit("clash"), "score": F.lit(None)})
    result_df = top_inner_products(df, df, k=3, tile_values=120)
    assert collect_sorted(result_df, *RESULT_COLUMNS) == list(
        brute_force_top_k(vectors, 3)
    )


def test_quantisation_rounds_down_and_excludes_non_finite_vectors(spark):
    embeddings = [
        (1, [0.5, -0.001]),
        (2, [1.0, 1.0]),
        (3, [nan, 0.0]),
        (4, [-inf, 0.0]),
    ]
    df = table(spark, "vec_id long, vector array<float>", embeddings)
    df = df.withColumn("vector", quantise(F.col("vector")))
    assert collect_sorted(top_inner_products(df, df), *RESULT_COLUMNS) == [
        (1, 1, 2, 32512),
        (2, 1, 1, 32512),
    ]


def test_empty_queries_or_candidates_return_no_rows(spark):
    empty_df = table(spark, VECTORS_SCHEMA, [])
    single_row_df = table(spark, VECTORS_SCHEMA, [(1, [1])])
    assert (
        top_inner_products(empty_df, single_row_df).isEmpty()
        and top_inner_products(single_row_df, empty_df).isEmpty()
    )


def test_nearest_embeddings_match_reference_sql(spark, sample_folder):
    assert_matches_sql(
        nearest_embeddings(spark, sample_folder), NEAREST_EMBEDDINGS, sample_folder
    )
